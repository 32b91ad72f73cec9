"""Exact deduplication with a heavy-hitter split.

A few texts can make up a large share of a crawl. Their digests are found with
the Misra-Gries frequent-items summary, counted exactly, and their winners are
broadcast, so that no row of a heavy group is shuffled. All other digests are
grouped by an ordinary shuffle, in which no group can be large.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sproutline.llm.scratch import materialise

# A digest held by more than this share of the rows is heavy; so at most 1 / HEAVY_SHARE are.
HEAVY_SHARE = 0.001


def text_digest(text: str = "text"):
    """SHA-256 of the text after lower-casing A-Z only; null counts as empty."""
    lowered = F.translate(F.coalesce(F.col(text), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.sha2(lowered, 256)


def mark_exact_copies(docs: DataFrame, heavy_share: float = HEAVY_SHARE) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of documents with equal texts (see :func:`text_digest`) the one with the
    largest ``doc_id`` is kept. A null ``doc_id`` loses to any other; if all of
    a group's ids are null, ``keep_id`` is null and none is kept. Rows that
    repeat the winner's ``doc_id`` are the same document and share its mark. An
    empty table gives an empty result; other columns are ignored.
    """
    digests = materialise(docs.select("doc_id", F.unhex(text_digest()).alias("digest")), "digests")
    winner = (F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))

    frequent = digests.freqItems(["digest"], heavy_share).select(F.explode("digest_freqItems").alias("digest"))
    heavy = (digests.join(F.broadcast(frequent), "digest", "left_semi").groupBy("digest").agg(*winner))
    heavy = materialise(heavy, "heavy-digests")

    rest = digests.join(F.broadcast(heavy), "digest", "left_anti")
    marked = (digests.join(F.broadcast(heavy), "digest")
              .unionByName(rest.join(rest.groupBy("digest").agg(*winner), "digest")))
    return marked.select("doc_id", "keep_id", "group_size",
                         F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False)).alias("kept"),
                         F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that :func:`mark_exact_copies` drops."""
    dropped = mark_exact_copies(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti")
