"""Hashes of words and of windows of consecutive items, in NumPy."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import xxhash

FIRST, SECOND = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
HALF = np.uint64(32)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


@lru_cache(maxsize=2)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``size`` powers of ``FIRST`` and of its inverse, modulo 2**64."""
    tables = []
    for base in (int(FIRST), pow(int(FIRST), -1, 1 << 64)):
        table = np.full(size, base, np.uint64)
        table[0] = 1
        tables.append(np.cumprod(table, dtype=np.uint64))
    return tables[0], tables[1]


def text_word_hashes(text: bytes) -> np.ndarray:
    """Hash of each word of ``text`` (cut at ASCII white space), for all words at once.

    A word's hash is a polynomial of its bytes: the difference of two running
    sums, shifted back to the word's start.
    """
    data = np.frombuffer(text, np.uint8)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = (data != 32) & (data - np.uint8(9) > 4)  # bytes 9 to 13 wrap to 0 to 4
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = powers(max(1 << 16, 1 << len(data).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * up[:len(data)], out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * down[starts] * SECOND
    return hashes ^ hashes >> HALF


def distinct(hashes: np.ndarray) -> np.ndarray:
    """The different ones of ``hashes``, sorted."""
    hashes = np.sort(hashes)
    new = np.ones(len(hashes), bool)
    np.not_equal(hashes[1:], hashes[:-1], out=new[1:])
    return hashes[new]


def found_in(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which of ``hashes`` are among ``known`` (sorted, perhaps far more of them)."""
    if not len(known):
        return np.zeros(len(hashes), bool)
    return known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes


def paired(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One hash for each ordered pair of hashes."""
    mixed = left * FIRST + right
    mixed ^= mixed >> HALF
    mixed *= SECOND
    mixed ^= mixed >> HALF
    return mixed


def window_hashes(items: np.ndarray, size: int) -> np.ndarray:
    """Hash of each window of ``size`` consecutive item hashes, built by doubling."""
    count, length = len(items) - size + 1, 1
    if count <= 0:
        return np.empty(0, np.uint64)
    while 2 * length <= size:
        items = paired(items[:-length], items[length:])
        length *= 2
    if length < size:
        items = paired(items[:count], items[size - length:size - length + count])
    return items


def sliding(values: np.ndarray, size: int, better) -> np.ndarray:
    """Minimum or maximum (``better``) of each window of ``size`` values."""
    count, length = len(values) - size + 1, 1
    while 2 * length <= size:
        values = better(values[:-length], values[length:])
        length *= 2
    return better(values[:count], values[size - length:size - length + count])


def local_minima(hashes: np.ndarray, reach: int) -> np.ndarray:
    """Positions that hold the smallest hash of some window of ``reach`` neighbours.

    Equal stretches of two texts choose the same positions, and each window of
    ``reach`` hashes has at least one of them.
    """
    if len(hashes) < reach:
        return np.empty(0, np.int64)
    least = sliding(hashes, reach, np.minimum)
    edge = np.zeros(reach - 1, np.uint64)
    return np.flatnonzero(sliding(np.concatenate([edge, least, edge]), reach, np.maximum) == hashes)


def leftmost_smallest(hashes: np.ndarray, reach: int) -> np.ndarray:
    """Position of the smallest hash of each window of ``reach`` hashes, the leftmost if it recurs."""
    if len(hashes) < reach:
        return np.empty(0, np.int32)

    def smaller(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.where(hashes[right] < hashes[left], right, left)

    return sliding(np.arange(len(hashes), dtype=np.int32), reach, smaller)


def covered(starts: np.ndarray, size: int, length: int) -> np.ndarray:
    """Which of ``length`` items lie in a window of ``size`` that begins at one of ``starts``."""
    change = np.zeros(length + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + size, -1)
    return np.cumsum(change[:-1]) > 0
