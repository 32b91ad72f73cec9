"""Benchmark decontamination by templates.

A question that was copied with other numbers, names or units still gives its
answer away. Words of these kinds become typed placeholders; windows of the
resulting templates are looked up in those of the benchmark; and where they
match, each value of the benchmark must stand for one value of the document
throughout, as it does in a question with new parameters.

A word added, dropped or replaced breaks the windows around it and shifts those
behind it, so an item's windows are added up over neighbouring shifts. Names are
told by their capitals, which a copy in other letter case has elsewhere; so windows
are also looked up with the names' own words.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sproutline.llm.hashing import found_in, window_hashes
from sproutline.llm.tokenizing import Remembered

WINDOW = 5  # template words; one changed word breaks as many windows
LEAST_WORDS = 8  # in matching windows, unless the whole item is shorter
LEAST_ORDINARY = 4  # words of an item that are not placeholders; an item with fewer could be any text
COVERAGE = 0.5  # share of an item's windows that must match in one stretch of text
BLOCK_ITEMS = 20_000  # benchmark items compared in one pass over the documents

NUMBER = re.compile(r"[+-]?\d[\d.,:/]*%?")
UNITS = frozenset("mm cm m km in ft mi g kg mg lb oz t l ml s min h ms hz kw w v a j pa bar c f k usd eur "
                  "meters metres miles feet inches grams kilograms pounds liters litres seconds minutes hours days "
                  "weeks months years dollars euros cents".split())
# The low two bits of a word's code tell whether it is capitalised and whether it ends a sentence.
CAPITAL, ENDS = np.uint64(1), np.uint64(2)
NAME, PLACEHOLDERS = np.uint64(4), np.uint64(16)  # codes of placeholders are below PLACEHOLDERS
NUMBER_CODE, UNIT_CODE = 8, 12


def bare(word: str) -> str:
    return word.strip(".,;:!?\"'()[]").casefold()


def word_code(word: str) -> int:
    """Template code of one word, with its two flags."""
    plain = bare(word)
    flags = int(word[:1].isupper()) | 2 * word.endswith((".", "!", "?", ":"))
    if NUMBER.fullmatch(plain):
        return NUMBER_CODE | flags & 2
    if plain in UNITS:
        return UNIT_CODE | flags & 2
    return max(xxhash.xxh3_64_intdigest(plain) & ~3, int(PLACEHOLDERS)) | flags


CODES = Remembered(word_code)


def template(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of a text's words, with and without placeholders for names; a
    capitalised word within a sentence is a name."""
    codes = np.fromiter(map(CODES.__getitem__, words), np.uint64, len(words))
    within = np.zeros(len(codes), bool)
    within[1:] = (codes[:-1] & ENDS) == 0
    plain = codes & ~np.uint64(3)
    return np.where(within & (codes & CAPITAL > 0) & (plain >= PLACEHOLDERS), NAME, plain), plain


def template_windows(forms: tuple[np.ndarray, np.ndarray], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the windows of both forms, each different one once, and where they begin."""
    named, plain = (window_hashes(codes, size) for codes in forms)
    other = np.flatnonzero(named != plain)
    return np.concatenate([named, plain[other]]), np.concatenate([np.arange(len(named)), other])


@dataclass
class BenchmarkBlock:
    """Items of the benchmark, their bare words, and the sorted hashes of their template windows."""
    ids: list
    words: list[list[str]]
    templates: list[np.ndarray]  # with placeholders for names
    windows: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]  # by length: hashes, items, offsets


def indexed(ids: list, texts: list[str | None]) -> BenchmarkBlock:
    words = [(t or "").split() for t in texts]
    templates = [template(w) for w in words]
    by_length = defaultdict(list)
    for item, forms in enumerate(templates):
        if np.count_nonzero(forms[0] >= PLACEHOLDERS) >= LEAST_ORDINARY:
            size = min(WINDOW, len(forms[0]))
            hashes, starts = template_windows(forms, size)
            by_length[size].append((hashes, np.full(len(hashes), item), starts))
    windows = {}
    for size, parts in by_length.items():
        hashes, items, offsets = map(np.concatenate, zip(*parts))
        order = np.argsort(hashes, kind="stable")
        windows[size] = hashes[order], items[order], offsets[order]
    return BenchmarkBlock(ids, [list(map(bare, w)) for w in words], [named for named, _ in templates], windows)


def most_matched(item: list[str], codes: np.ndarray, size: int, places: dict[int, set[int]], found: list[str], least: float) -> int:
    """The most windows of an item that match in one stretch of text, if ``least`` do.

    ``places`` has the matching windows by their shift against the text. Shifts up
    to the item's length apart belong together as long as each value in the
    placeholders of their windows stands for one value of the text.
    """
    shifts = np.array(sorted(places))
    low, high = np.searchsorted(shifts, shifts - len(item)), np.searchsorted(shifts, shifts + len(item), "right")
    sums = np.cumsum([0, *(len(places[s]) for s in shifts.tolist())])
    slots, best = codes < PLACEHOLDERS, 0
    for i in np.argsort(-np.diff(sums), kind="stable").tolist():
        if sums[high[i]] - sums[low[i]] < max(least, best + 1):
            continue
        values: dict[str, str] = {}
        matched: set[int] = set()
        for shift in sorted(shifts[low[i]:high[i]].tolist(), key=lambda s: abs(s - shifts[i])):
            new, more = places[shift] - matched, dict(values)
            inside = {k for start in new for k in range(start, start + size) if slots[k]}
            if all(more.setdefault(item[k], value) == value for k in inside for value in [bare(found[k + shift])]):
                values, matched = more, matched | new
        best = max(best, len(matched))
        if best == len(item) - size + 1:
            break
    return best if best >= least else 0


def verbatim(item: list[str], size: int, places: dict[int, set[int]], found: list[str]) -> dict[int, set[int]]:
    """Those of the matching windows whose values are the item's own."""
    same = {shift: {s for s in starts if all(item[k] == bare(found[k + shift]) for k in range(s, s + size))}
            for shift, starts in places.items()}
    return {shift: starts for shift, starts in same.items() if starts}


def matching_items(text: str, block: BenchmarkBlock, coverage: float = COVERAGE) -> list[tuple[int, float]]:
    """``(item, share of its windows)`` of the items that the text holds."""
    words = text.split()
    forms, best = template(words), {}
    for size, (known, items, offsets) in block.windows.items():
        hashes, positions = template_windows(forms, size)
        at = np.flatnonzero(found_in(hashes, known))
        if not len(at):
            continue
        hashes, positions = hashes[at], positions[at]
        different = np.unique(hashes)
        first, last = np.searchsorted(known, different), np.searchsorted(known, different, "right")
        entries = np.concatenate([np.arange(a, b) for a, b in zip(first.tolist(), last.tolist())])
        # Most items have too few windows anywhere in the text.
        for item, count in zip(*(x.tolist() for x in np.unique(items[entries], return_counts=True))):
            own, length = block.words[item], len(block.words[item])
            windows = length - size + 1
            least = max(coverage * windows, min(length, LEAST_WORDS) - size + 1)
            if count < least:
                continue
            starts = defaultdict(list)
            for entry in entries[items[entries] == item].tolist():
                starts[int(known[entry])].append(int(offsets[entry]))
            places: dict[int, set[int]] = defaultdict(set)
            for position, value in zip(positions.tolist(), hashes.tolist()):
                for start in starts.get(value, ()):
                    places[position - start].add(start)
            most = most_matched(own, block.templates[item], size, places, words, least)
            if most < windows and (same := verbatim(own, size, places, words)):
                most = max(most, most_matched(own, block.templates[item], size, same, words, least))
            if most:
                best[item] = most / windows
    return sorted(best.items())


def find_contamination(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """``doc_id, item_id, coverage``: documents that hold benchmark items, and no others.

    The benchmark is compared in blocks of ``BLOCK_ITEMS`` items, each in one
    pass over the documents, so that what executors hold stays bounded. Null or
    empty texts on either side match nothing, nor do items that are hardly more
    than numbers, names and units; repeated rows are reported each.
    """
    blocks = max(1, -(-benchmark.count() // BLOCK_ITEMS))
    found = None
    for number in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).select("item_id", "text").toPandas()
        shared = docs.sparkSession.sparkContext.broadcast(indexed(rows["item_id"].tolist(), rows["text"].tolist()))

        def compare(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            block = shared.value
            for batch in batches:
                hits = [(row, block.ids[item], share) for row, text in enumerate(batch.column("text"))
                        for item, share in matching_items(text.as_py() or "", block, coverage)]
                rows, items, shares = zip(*hits) if hits else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(items, pa.int64()), pa.array(shares, pa.float64())],
                    ["doc_id", "item_id", "coverage"])

        part = docs.select("doc_id", "text").mapInArrow(compare, "doc_id bigint, item_id bigint, coverage double")
        found = part if found is None else found.unionByName(part)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    return docs.join(find_contamination(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti")
