"""Removal of byte strings that occur more than once, wherever they stand.

Every window of the searched length has a landmark, the smallest hash of the
short strings in it, so equal windows have equal landmarks. Only windows whose
landmark occurs again can repeat. The text around such landmarks is gathered by
landmark, equal pieces as one with a weight, and the Burrows-Wheeler transforms
of the pieces are merged (see :mod:`merged_bwt`) to find the repeated windows.

A line that many documents share is a landmark with more pieces than one merge
should hold. Its windows are parted by how far into them the landmark stands, and
each half is gathered by all the text that its windows have in common, until every
merge is small enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sproutline.llm.hashing import found_in, leftmost_smallest, local_minima, window_hashes
from sproutline.llm.merged_bwt import repeated_starts
from sproutline.llm.repeated import document_key, keep_repeated, whole_groups
from sproutline.llm.scratch import materialise
from sproutline.llm.word_windows import merged

WINDOW = 200
SYMBOL = 50  # bytes; divides WINDOW
LANDMARK = 64  # bytes hashed at each position
BLOCK_PIECES = 8_000  # pieces whose transforms are merged together
CHUNK = 5_000  # pieces cut from a text at once
# ``times`` pieces with ``windows`` windows each begin at ``start``; the landmark stands ``lead`` bytes
# into a piece, and from ``nearest`` to ``farthest`` bytes into the windows gathered with it.
PIECES = ("document bigint, start int, windows int, times bigint, landmark bigint, piece bigint, "
          "lead int, nearest int, farthest int, text binary")
PIECE_COLUMNS = [column.split()[0] for column in PIECES.split(", ")]


def as_bytes(text: pa.Scalar) -> bytes:
    return (text.as_py() or "").encode("utf-8")


def landmark_hashes(text: bytes) -> np.ndarray:
    return window_hashes(np.frombuffer(text, np.uint8).astype(np.uint64), min(LANDMARK, WINDOW))


def landmarks(docs: DataFrame, window: int) -> DataFrame:
    """``document, landmark, times``: the different landmarks of every text with a window."""
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in enumerate(batch.column("text")):
                text = as_bytes(text)
                if len(text) >= window:
                    hashes = landmark_hashes(text)
                    values, times = np.unique(hashes[local_minima(hashes, window - LANDMARK + 1)], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(values), batch.column("document")[row].as_py(), np.int64)), pa.array(values.view(np.int64)),
                         pa.array(times)], ["document", "landmark", "times"])

    return docs.mapInArrow(merged(choose), "document bigint, landmark bigint, times bigint")


def owned_windows(hashes: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions that hold the leftmost smallest hash of a window of ``reach`` hashes,
    and the first and last such window of each."""
    owner = leftmost_smallest(hashes, reach)
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    return owner[first], first, np.append(first[1:], len(owner)) - 1


def digests(parts: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, parts), np.uint64, len(parts)).view(np.int64)


def pieces(docs: DataFrame, repeated: DataFrame, window: int) -> DataFrame:
    """The text that holds the windows of each repeated landmark, as ``PIECES``.

    In periodic text, equal pieces whose windows follow each other are one row.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in enumerate(batch.column("text")):
                text, known = as_bytes(text), np.sort(np.array(batch.column("landmarks")[row].values, np.int64).view(np.uint64))
                hashes = landmark_hashes(text)
                at, low, high = owned_windows(hashes, window - LANDMARK + 1)
                some = np.flatnonzero(found_in(hashes[at], known))
                for begin in range(0, len(some), CHUNK):
                    own = some[begin:begin + CHUNK]
                    parts = [text[a:b + window] for a, b in zip(low[own].tolist(), high[own].tolist())]
                    names, new = digests(parts), np.ones(len(own), bool)
                    new[1:] = (names[1:] != names[:-1]) | (low[own[1:]] != high[own[:-1]] + 1)
                    kept = np.flatnonzero(new)
                    times, own = np.diff(kept, append=len(own)), own[kept]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(own), batch.column("document")[row].as_py(), np.int64)), pa.array(low[own].astype(np.int32)),
                         pa.array((high - low + 1)[own].astype(np.int32)), pa.array(times), pa.array(hashes[at[own]].view(np.int64)),
                         pa.array(names[kept]), pa.array((at - low)[own].astype(np.int32)), pa.array(np.zeros(len(own), np.int32)),
                         pa.array(np.full(len(own), window - LANDMARK, np.int32)), pa.array([parts[k] for k in kept.tolist()], pa.binary())],
                        PIECE_COLUMNS)

    known = repeated.groupBy("document").agg(F.collect_set("landmark").alias("landmarks"))
    return (docs.join(known.hint("shuffle_hash"), "document").select("document", "text", "landmarks")
            .mapInArrow(merged(cut, 20_000), PIECES))


def halves(found: DataFrame, window: int) -> DataFrame:
    """Each piece in two, by how far into its windows the landmark stands.

    All windows of a half hold the landmark and the same stretch of text around
    it, whose hash is the new landmark. Equal windows stay together. A half with
    one distance left has whole windows for landmarks.
    """
    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                middle = (r["nearest"] + r["farthest"]) // 2
                for near, far in ((r["nearest"], middle), (middle + 1, r["farthest"])):
                    first, last = max(0, r["lead"] - far), min(r["windows"] - 1, r["lead"] - near)
                    if first <= last:
                        text, common = r["text"][first:last + window], r["text"][r["lead"] - near:r["lead"] - far + window]
                        rows.append((r["document"], r["start"] + first, last - first + 1, r["times"], *digests([common, text]).tolist(),
                                     r["lead"] - first, near, far, text))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), batch.schema)], PIECE_COLUMNS)

    return found.select(PIECE_COLUMNS).mapInArrow(part, PIECES)


def repeated_in_pieces(texts: DataFrame, window: int) -> DataFrame:
    """``landmark, piece, first, count``: runs of windows of a piece that occur more than once."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "landmark", BLOCK_PIECES):
            found = repeated_starts(table["text"].to_pylist(), table["weight"].to_numpy(), window, SYMBOL)
            rows, first, count = [], [], []
            for row, starts in enumerate(found):
                if len(starts):
                    cuts = np.concatenate([[0], np.flatnonzero(np.diff(starts) > 1) + 1, [len(starts)]])
                    rows += [row] * (len(cuts) - 1)
                    first += starts[cuts[:-1]].tolist()
                    count += np.diff(cuts).tolist()
            keys = table.select(["landmark", "piece"]).take(pa.array(rows, pa.int64())).combine_chunks()
            yield from (keys.append_column("first", pa.array(first, pa.int32())).append_column("count", pa.array(count, pa.int32()))
                        .combine_chunks().to_batches())

    return (texts.repartition("landmark").sortWithinPartitions("landmark")
            .mapInArrow(search, "landmark bigint, piece bigint, first int, count int"))


def repeated_runs(docs: DataFrame, window: int) -> DataFrame:
    """``document, runs``: where runs of repeated windows begin and how many windows they have."""
    marks = materialise(landmarks(docs, window), "landmarks")
    found = materialise(pieces(docs, keep_repeated(marks, "landmark", F.col("times")), window), "pieces")
    runs = found.where("times > 1").select("document", "start", (F.col("windows") * F.col("times")).cast("int").alias("count"))
    while True:
        # One place stands for all equal pieces; as part of the join key it spreads a very common piece.
        placed = found.withColumn("place", F.xxhash64("document", "start"))
        weights = materialise(placed.groupBy("landmark", "piece").agg(F.sum("times").alias("weight"), F.min("place").alias("place")), "piece-weights")
        # A landmark with a single piece needs no merge: its windows repeat if the piece does.
        mixed = materialise(weights.groupBy("landmark").agg(F.count(F.lit(1)).alias("pieces")).where("pieces > 1"), "mixed-landmarks")
        crowded = F.col("pieces") > BLOCK_PIECES
        texts = (placed.select("landmark", "piece", "place", "text")
                 .join(weights.join(mixed.where(~crowded), "landmark"), ["landmark", "piece", "place"]))
        partly = materialise(repeated_in_pieces(texts, window), "repeated-in-pieces")
        alone = weights.where("weight > 1").join(mixed, "landmark", "left_anti").select("landmark", "piece")
        places = found.where("times = 1").select("document", "start", "windows", "landmark", "piece")
        runs = (runs.unionByName(places.join(partly, ["landmark", "piece"]).select("document", (F.col("start") + F.col("first")).alias("start"), "count"))
                .unionByName(places.join(alone, ["landmark", "piece"], "left_semi").select("document", "start", F.col("windows").alias("count"))))
        if mixed.where(crowded).isEmpty():
            return runs.groupBy("document").agg(F.collect_set(F.struct("start", "count")).alias("runs"))
        found = materialise(halves(found.join(mixed.where(crowded).select("landmark"), "landmark", "left_semi"), window), "halved-pieces")


def remove_repeated_bytes(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept``: each whole text, as UTF-8, without
    the bytes of any string of ``window`` bytes that also begins elsewhere.

    All copies go, judged on the input; matches end with their document. ``kept``
    is binary, since a cut can fall within a character. A null text is an empty
    one; shorter texts stay whole; repeated rows repeat all their strings.
    """
    docs = docs.select("doc_id", document_key().alias("document"), "text")
    runs = materialise(repeated_runs(docs.select("document", "text"), window), "repeated-runs")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row, text in enumerate(batch.column("text")):
                text, found = as_bytes(text), batch.column("runs")[row].as_py() or []
                kept, end, removed, spans = [], 0, 0, 0
                for start, stop in sorted((r["start"], r["start"] + r["count"] - 1 + window) for r in found):
                    if start > end or not spans:
                        kept.append(text[end:start])
                        spans += 1
                    removed += max(0, stop - max(start, end))
                    end = max(end, stop)
                rows.append((len(text), removed, spans, b"".join([*kept, text[end:]])))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(zip(*rows), types))],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (docs.join(runs.hint("shuffle_hash"), "document", "left").select("doc_id", "text", "runs")
            .mapInArrow(remove, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"))
