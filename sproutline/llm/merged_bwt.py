"""Merging Burrows-Wheeler transforms to find what strings have in common.

A transform lists, for all suffixes in sorted order, the symbol before each.
Transforms of several shards are merged by refining their interleaving: reading
the symbols in the present order and sorting them stably gives the order by one
symbol more. Neighbours that were never told apart share that many symbols, so
the merge also yields the common prefixes, and no suffix is sorted again.

A symbol here is a stretch of ``width`` bytes, which makes for few rounds. Only
equality matters, so symbols are ordered by number, not by alphabet.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from sproutline.llm.hashing import window_hashes

SHARD_BYTES = 1 << 18


def stable_order(values: np.ndarray) -> np.ndarray:
    """Stable sorting order of 32-bit numbers, by two radix sorts."""
    low = np.argsort(values.astype(np.uint16), kind="stable")
    return low[np.argsort((values[low] >> np.uint32(16)).astype(np.uint16), kind="stable")]


@dataclass
class Transform:
    """The suffixes of a shard in sorted order, and the symbol before each (0 at a string's start)."""
    suffixes: np.ndarray
    before: np.ndarray
    strings: int


def shard_transform(symbols: np.ndarray, first: np.ndarray, last: np.ndarray, width: int, depth: int) -> Transform:
    """Transform of the strings at ``first..last`` (ends included), sorted by ``depth`` symbols.

    The last ``width`` suffixes of a string are shorter than a symbol; they come
    first, each different from all others.
    """
    ends = (last[:, None] + np.arange(1 - width, 1)).ravel()
    within = np.arange(first[0], last[-1] + 1)
    starts = np.zeros(len(within), bool)
    starts[(first[:, None] + np.arange(width)).ravel() - first[0]] = True
    is_end = np.zeros(len(within), bool)
    is_end[ends - first[0]] = True
    order = np.concatenate([ends, within[~is_end]])
    for _ in range(depth):
        order = order[~starts[order - first[0]]] - width
        order = np.concatenate([ends, order[stable_order(symbols[order])]])
    at_start = starts[order - first[0]]
    return Transform(order, np.where(at_start, 0, symbols[np.where(at_start, first[0], order - width)]), len(first))


def merge_transforms(shards: list[Transform], width: int, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes in merged order, and the number of the interval of equal
    prefixes of ``depth`` symbols that each lies in."""
    sizes = [len(s.suffixes) for s in shards]
    shard = np.repeat(np.arange(len(shards), dtype=np.uint16), sizes)
    ends = np.repeat(np.arange(len(shards), dtype=np.uint16), [s.strings * width for s in shards])
    before, interval = np.concatenate([s.before for s in shards]), np.zeros(len(shard), np.int32)
    symbols = np.empty_like(before)
    for _ in range(depth):
        symbols[np.argsort(shard, kind="stable")] = before
        inner = np.flatnonzero(symbols)
        inner = inner[stable_order(symbols[inner])]
        sorted_symbols, sorted_intervals = symbols[inner], interval[inner]
        new = np.ones(len(inner), bool)
        new[1:] = (sorted_symbols[1:] != sorted_symbols[:-1]) | (sorted_intervals[1:] != sorted_intervals[:-1])
        shard = np.concatenate([ends, shard[inner]])
        interval = np.concatenate([np.arange(len(ends), dtype=np.int32), len(ends) - 1 + np.cumsum(new, dtype=np.int32)])
    merged = np.empty(len(shard), np.int64)
    merged[np.argsort(shard, kind="stable")] = np.concatenate([s.suffixes for s in shards])
    return merged, interval


def repeated_starts(strings: list[bytes], weights: np.ndarray, window: int, width: int) -> list[np.ndarray]:
    """For each string, where windows of ``window`` bytes begin that occur more than once.

    A string of weight n counts as n equal strings. ``width`` divides ``window``.
    """
    depth = window // width
    lengths = np.array([len(s) for s in strings])
    first = np.concatenate([[0], np.cumsum(lengths + 1)[:-1]])
    data = np.frombuffer(b"\0".join(strings) + b"\0" * (width + 1), np.uint8).astype(np.uint64)
    _, symbols = np.unique(window_hashes(data, width), return_inverse=True)
    symbols = symbols.astype(np.uint32) + np.uint32(1)
    shards, cuts = [], np.flatnonzero(np.diff(first // SHARD_BYTES, prepend=-1))
    for a, b in zip(cuts, [*cuts[1:], len(strings)]):
        shards.append(shard_transform(symbols, first[a:b], first[a:b] + lengths[a:b], width, depth))
    suffixes, interval = merge_transforms(shards, width, depth)
    owner = np.repeat(np.arange(len(strings)), lengths + 1)
    often = np.bincount(interval, weights=weights[owner[suffixes]]) > 1
    marked = np.zeros(len(owner), bool)
    marked[suffixes[often[interval]]] = True
    return [np.flatnonzero(marked[s:s + max(0, n - window + 1)]) for s, n in zip(first.tolist(), lengths.tolist())]
