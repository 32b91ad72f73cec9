"""Similarity join of documents by the Jaccard similarity of their word shingles.

Two documents link when their shingle sets are similar enough; the result is
each document's component. No link is lost, and no group of copies is expanded
into all its pairs:

1. Documents with equal sets are one from then on.
2. Documents that share a least hash are compared with the smallest of them.
   This joins nearly all copies, however many there are.
3. Similar sets share one of their first shingles in any fixed order (prefix
   filtering); frequent shingles come last in it. For each such shingle that
   still occurs in different components, the documents are points in an R-tree:
   shingles are hashed into groups, and the group counts are the coordinates.
   The sum of the coordinates' minima bounds the overlap of two sets, and of a
   set with all those below a node. What passes must also be possible by the
   two sets' parities (each element of only one of them flips one bit) and by
   what follows the shared shingle in either set.
4. Pairs that pass the bounds are compared in full. First only those with a
   typical document of each shingle's group, which join most of what is left of large
   groups of near copies; then those of each other document with the one that its
   bounds put closest, so that it is not compared with every copy in a large class;
   then all pairs not yet known to be joined. Only the links of all steps together
   are followed to the end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sproutline.llm.components import connected_components, near_components
from sproutline.llm.hashing import FIRST, distinct, found_in, text_word_hashes, window_hashes
from sproutline.llm.repeated import whole_groups
from sproutline.llm.scratch import materialise, passing_tables
from sproutline.llm.word_windows import merged

GROUPS = 64  # coordinates of a point
PARITY_BITS = 1024
SEEDS = 4  # least hashes in step 2
SMALL = 32  # points; the pairs of such a group are bounded without a tree
LEAF = 512  # points in a leaf of the R-tree
GROUP_ROWS = 20_000  # rows searched together, unless one shingle has more
FREQUENT = 50  # sets; shingles of more sets come last in the order
FREQUENT_KEPT = 1_000_000  # of the most frequent shingles, so that they can be broadcast; others keep their place
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the ``size``-word shingles, after lower-casing A-Z.

    A text with fewer words is one shingle; one without words has none.
    """
    words = text_word_hashes((text or "").encode("utf-8").translate(LOWER))
    return distinct(window_hashes(words, min(size, len(words)))) if len(words) else words


def least_overlap(size_a, size_b, least: Fraction):
    """Smallest common part of two sets of these sizes that makes them similar."""
    return -(-(size_a + size_b) * least.numerator // (least.numerator + least.denominator))


def prefix_length(size: int, least: Fraction) -> int:
    """How many first elements two similar sets must have one in common of."""
    return size - -(-size * least.numerator // least.denominator) + 1


def count_vector(hashes: np.ndarray) -> np.ndarray:
    """How many elements fall into each group, in the smallest type that holds the counts."""
    counts = np.bincount((hashes >> np.uint64(40)) % np.uint64(GROUPS), minlength=GROUPS)
    return counts.astype(np.min_scalar_type(int(counts.max())))


def read_counts(column: pa.ChunkedArray) -> np.ndarray:
    """Rows of counts, written in different types."""
    values = column.to_pylist()
    sizes, counts = np.array([len(v) // GROUPS for v in values]), np.empty((len(values), GROUPS), np.int32)
    for size in np.unique(sizes):
        own = np.flatnonzero(sizes == size)
        counts[own] = np.frombuffer(b"".join([values[i] for i in own]), f"u{size}").reshape(-1, GROUPS)
    return counts


def parities(hashes: np.ndarray) -> np.ndarray:
    """For each of ``PARITY_BITS`` groups, whether it has an odd number of elements."""
    return np.packbits(np.bincount((hashes >> np.uint64(20)) % np.uint64(PARITY_BITS), minlength=PARITY_BITS).astype(np.uint8) & 1)


class CountTree:
    """An R-tree over count vectors, packed by splitting at the median of the widest coordinate."""

    def __init__(self, points: np.ndarray, rows: np.ndarray):
        self.most, self.smallest, self.rows = points[rows].max(axis=0), int(points[rows].sum(axis=1).min()), rows
        self.children = []
        if len(rows) > LEAF:
            widest = (self.most - points[rows].min(axis=0)).argmax()
            rows = rows[np.argsort(points[rows, widest], kind="stable")]
            self.children = [CountTree(points, half) for half in np.array_split(rows, 2)]

    def search(self, points: np.ndarray, row: int, least: Fraction) -> Iterator[np.ndarray]:
        """Rows whose overlap with ``row`` may suffice."""
        point = points[row]
        if np.minimum(point, self.most).sum() < least_overlap(int(point.sum()), self.smallest, least):
            return
        if self.children:
            for child in self.children:
                yield from child.search(points, row, least)
        else:
            near = points[self.rows]
            yield self.rows[np.minimum(point, near).sum(axis=1) >= least_overlap(int(point.sum()) + near.sum(axis=1), 0, least)]


def described(docs: DataFrame, size: int, least: Fraction) -> DataFrame:
    """``doc_id, n_shingles, set_key, counts, parity, seeds, first``: each document's set in brief."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = np.arange(1, 2 * SEEDS, 2, dtype=np.uint64) * FIRST
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part, rows = batch.slice(start, 500), []
                for text in part.column("text"):
                    hashes = shingles(text.as_py(), size)
                    seeds = [int((hashes * turn).min().view(np.int64)) for turn in turns] if len(hashes) else []
                    first = hashes[:prefix_length(len(hashes), least)] if len(hashes) else hashes
                    rows.append((len(hashes), xxhash.xxh3_128_digest(hashes.tobytes()), count_vector(hashes).tobytes(),
                                 parities(hashes).tobytes(), seeds, first.view(np.int64)))
                types = (pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(c, t) for c, t in zip(zip(*rows), types))],
                                                 ["doc_id", "n_shingles", "set_key", "counts", "parity", "seeds", "first"])

    return docs.select("doc_id", "text").mapInArrow(
        describe, "doc_id bigint, n_shingles bigint, set_key binary, counts binary, parity binary, seeds array<bigint>, first array<bigint>")


def similar_pairs(pairs: DataFrame, docs: DataFrame, size: int, least: Fraction) -> DataFrame:
    """Those of ``pairs (a, b)`` whose whole sets are similar enough, as a written table."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, left = None, np.empty(0, np.uint64)
        for batch in batches:
            similar = []
            for row, a in enumerate(batch.column("a").to_pylist()):
                if a != known:
                    known, left = a, shingles(batch.column("text_a")[row].as_py(), size)
                right = shingles(batch.column("text_b")[row].as_py(), size)
                common = np.count_nonzero(found_in(left, right))
                similar.append(common * least.denominator >= (len(left) + len(right) - common) * least.numerator)
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    with passing_tables(docs.sparkSession) as write:
        pairs = write(pairs.distinct(), "candidate-pairs")
        wanted = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
        texts = write(docs.select("doc_id", "text").join(wanted.hint("shuffle_hash"), "doc_id", "left_semi")
                      .dropDuplicates(["doc_id"]), "candidate-texts")
        both = (pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
                .join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a"))
        return materialise(both.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a bigint, b bigint"), "similar-pairs")


def prefix_rows(docs: DataFrame, frequent: np.ndarray, size: int, least: Fraction) -> DataFrame:
    """``doc_id, component, shingle, place``: a row for each of a set's first shingles, the frequent ones last."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = shared.value
        for batch in batches:
            for row, text in enumerate(batch.column("text")):
                hashes = shingles(text.as_py(), size)
                if len(hashes):
                    often = found_in(hashes, common)
                    first = np.concatenate([hashes[~often], hashes[often]])[:prefix_length(len(hashes), least)]
                    names = [pa.array(np.full(len(first), batch.column(c)[row].as_py(), np.int64)) for c in ("doc_id", "component")]
                    yield pa.RecordBatch.from_arrays([*names, pa.array(first.view(np.int64)), pa.array(np.arange(len(first)))],
                                                     ["doc_id", "component", "shingle", "place"])

    return docs.select("doc_id", "component", "text").mapInArrow(
        merged(choose), "doc_id bigint, component bigint, shingle bigint, place bigint")


class Candidates:
    """Documents that share a shingle with others, as arrays with one row for each shingle and document."""

    def __init__(self, table: pa.Table, least: Fraction):
        self.least = least
        self.keys, self.ids, self.components = (table[c].to_numpy() for c in ("shingle", "doc_id", "component"))
        self.points = read_counts(table["counts"])
        self.parity = np.frombuffer(b"".join(table["parity"].to_pylist()), np.uint64).reshape(len(self.ids), -1)
        self.sizes = self.points.sum(axis=1)
        self.place = table["place"].to_numpy()
        self.rest = self.sizes - self.place

    def possible(self, left: np.ndarray, right: np.ndarray, first_shared: bool = True) -> np.ndarray:
        """Which pairs of rows can be similar; with ``first_shared``, if no earlier shingle is common to both.

        Where one is, the pair is found with that one.
        """
        needed = least_overlap(self.sizes[left], self.sizes[right], self.least)
        apart = np.bitwise_count(self.parity[left] ^ self.parity[right]).sum(axis=1, dtype=np.int64)
        rest = np.minimum(self.rest[left], self.rest[right]) if first_shared else needed
        return ((self.components[left] != self.components[right]) & (rest >= needed)
                & (self.sizes[left] + self.sizes[right] - apart >= 2 * needed))

    def centre_pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Each row with the most typical one of its shingle and size, where both pass the bounds.

        Frequent shingles come last, so the row with the fewest others before the
        shared one has the least text of its own. Sizes are banded twice, half a
        band apart, so that sets of nearly one size share a band at least once.
        """
        for shift in (0, 0.5):
            band = np.floor(4 * np.log2(self.sizes) + shift)
            order = np.lexsort((self.ids, self.place, band, self.keys))
            starts = np.ones(len(order), bool)
            starts[1:] = (np.diff(self.keys[order]) != 0) | (np.diff(band[order]) != 0)
            left = order[np.flatnonzero(starts)[np.cumsum(starts) - 1]]
            near = self.possible(left, order, first_shared=False)
            yield self.overlapping(left[near], order[near])

    def overlapping(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pairs whose points allow enough overlap."""
        near = np.minimum(self.points[left], self.points[right]).sum(axis=1) >= least_overlap(self.sizes[left], self.sizes[right], self.least)
        return left[near], right[near]

    def close_neighbours(self, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of ``rows`` with one shingle that pass the bounds: the leaf step for many small groups at once."""
        keys = self.keys[rows]
        for distance in range(1, SMALL):
            same = np.flatnonzero(keys[distance:] == keys[:-distance])
            if not len(same):
                return
            left, right = rows[same], rows[same + distance]
            near = self.possible(left, right)
            yield self.overlapping(left[near], right[near])

    def tree_neighbours(self, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The same for one large group, by searching its R-tree.

        Rows of the group's largest component need no search of their own: the
        others find them. So a large class of copies costs as much as it has strangers.
        """
        _, which, sizes = np.unique(self.components[rows], return_inverse=True, return_counts=True)
        searched = np.ones(len(self.ids), bool)
        searched[rows[which == sizes.argmax()]] = False
        tree = CountTree(self.points, rows)
        for row in rows[searched[rows]].tolist():
            near = np.concatenate([np.empty(0, np.int64), *tree.search(self.points, row, self.least)])
            near = near[~searched[near] | (self.ids[near] > self.ids[row])]
            left = np.full(len(near), row)
            kept = self.possible(left, near)
            yield left[kept], near[kept]


    def large_groups(self) -> Iterator[np.ndarray]:
        """The rows of each shingle that more than ``SMALL`` documents have."""
        order = np.argsort(self.keys, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(self.keys[order])) + 1):
            if len(rows) > SMALL:
                yield rows

    def closest_pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Each row of a large group outside its largest component, with the one most similar to it by their parities."""
        for rows in self.large_groups():
            for left, near in self.tree_neighbours(rows):
                if len(near):
                    apart = np.bitwise_count(self.parity[left] ^ self.parity[near]).sum(axis=1, dtype=np.int64)
                    best = np.lexsort((self.ids[near], apart / (self.sizes[left] + self.sizes[near])))[:1]
                    yield left[:1], near[best]

    def all_pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All pairs of rows with one shingle that pass the bounds."""
        _, group, size = np.unique(self.keys, return_inverse=True, return_counts=True)
        yield from self.close_neighbours(np.flatnonzero(size[group] <= SMALL))
        for rows in self.large_groups():
            yield from self.tree_neighbours(rows)


def bounded_pairs(rows: DataFrame, least: Fraction,
                  choose: Callable[[Candidates], Iterator[tuple[np.ndarray, np.ndarray]]] = Candidates.all_pairs) -> DataFrame:
    """``a, b``: documents of different components that share a shingle and pass the bounds,
    all of them or those that ``choose`` picks."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "shingle", GROUP_ROWS):
            found = Candidates(table, least)
            near = [*choose(found)]
            if near:
                pairs = np.sort(np.stack([found.ids[np.concatenate(side)] for side in zip(*near)], axis=1), axis=1)
                pairs = np.unique(pairs, axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return (rows.select("shingle", "doc_id", "component", "place", "counts", "parity").repartition("shingle")
            .sortWithinPartitions("shingle", "doc_id").mapInArrow(search, "a bigint, b bigint"))


def link_similar(docs: DataFrame, size: int = 5, least: Fraction = Fraction(4, 5)) -> DataFrame:
    """``doc_id, n_shingles, component_id``: the class of every document.

    Documents link when the Jaccard similarity of their sets of ``size``-word
    shingles is at least ``least``; ``component_id`` is the smallest ``doc_id``
    that links lead to. A document without words links with nothing. Rows with a
    null ``doc_id`` get a null component; rows that repeat an id are one document.
    """
    with passing_tables(docs.sparkSession) as write:
        described_docs = write(described(docs, size, least), "described")
        brief = materialise(described_docs.select("doc_id", "n_shingles", "set_key"), "set-keys")
        sets = (described_docs.where("n_shingles > 0 and doc_id is not null").groupBy("set_key")
                .agg(F.min("doc_id").alias("doc_id"), *(F.any_value(c).alias(c) for c in ("counts", "parity", "seeds"))))
        sets = materialise(sets, "distinct-sets")
        often = (described_docs.select("doc_id", "first").join(sets.select("doc_id"), "doc_id", "left_semi")
                 .select(F.explode("first").alias("shingle")).groupBy("shingle").count().where(F.col("count") > FREQUENT)
                 .orderBy(F.desc("count"), "shingle").limit(FREQUENT_KEPT).select("shingle").toPandas()["shingle"])
    frequent = np.sort(often.to_numpy(np.int64).view(np.uint64))

    seeds = sets.select("doc_id", F.posexplode("seeds").alias("turn", "seed"))
    nearest = seeds.groupBy("turn", "seed").agg(F.min("doc_id").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1")
    stars = seeds.join(nearest, ["turn", "seed"]).where("doc_id > a").select("a", F.col("doc_id").alias("b"))
    links = similar_pairs(stars, docs, size, least)
    seeded = materialise(near_components(links), "seed-components")
    labels = (sets.select("doc_id").join(seeded.withColumnRenamed("node", "doc_id"), "doc_id", "left")
              .withColumn("component", F.coalesce("component", "doc_id")))
    chosen = docs.select("doc_id", "text").join(labels.hint("shuffle_hash"), "doc_id")

    def apart(rows: DataFrame) -> DataFrame:
        mixed = (rows.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                 .where("low < high").select("shingle"))
        return rows.join(mixed, "shingle", "left_semi").distinct()

    def with_bounds(rows: DataFrame) -> DataFrame:
        return rows.join(sets.select("doc_id", "counts", "parity"), "doc_id")

    with passing_tables(docs.sparkSession) as write:
        # Shingles of one component only are most of them, and stay so when components grow.
        with passing_tables(docs.sparkSession) as write_all:
            first = write(apart(write_all(prefix_rows(chosen, frequent, size, least), "first-shingles")), "shared-shingles")
        rows = first
        for choose in (Candidates.centre_pairs, Candidates.closest_pairs):
            links = links.unionByName(similar_pairs(bounded_pairs(with_bounds(rows), least, choose), docs, size, least))
            joined = materialise(near_components(links), "joined-components")
            rows = apart(first.drop("component").join(joined.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                         .withColumn("component", F.coalesce("component", "doc_id")))
        links = links.unionByName(similar_pairs(bounded_pairs(with_bounds(rows), least), docs, size, least))
    final = connected_components(links.unionByName(joined.select(F.col("node").alias("a"), F.col("component").alias("b"))))
    classes = sets.select("set_key", "doc_id").join(final.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "set_key", F.coalesce("component", "doc_id").alias("component_id"))
    return (brief.join(classes, "set_key", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")))


def keep_one_of_each(docs: DataFrame, size: int = 5, least: Fraction = Fraction(4, 5)) -> DataFrame:
    """``docs`` with one document of each class, the one with the smallest ``doc_id``."""
    others = link_similar(docs, size, least).where("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti")
