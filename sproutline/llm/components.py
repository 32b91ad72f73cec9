"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sproutline.llm.scratch import materialise


def least_neighbour(links: DataFrame) -> DataFrame:
    """``source, target`` with ``least``: the smallest of a source and its targets."""
    least = links.groupBy("source").agg(F.min("target").alias("least"))
    least = least.select("source", F.least("source", "least").alias("least"))
    return links.join(least, "source")


def only_stars(links: DataFrame) -> bool:
    """Whether each source has one target, and no target is a source."""
    ends = links.select(F.col("source").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("into")).unionByName(
        links.select(F.col("target").alias("node"), F.lit(0).alias("out"), F.lit(1).alias("into")))
    return ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("into").alias("into")).where("out + into > 1 and out > 0").isEmpty()


def near_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links (a, b)``: a small node that links lead to.

    Takes a fixed few steps instead of searching to the end, so nodes of one
    component may get different ones, while nodes that get the same one are
    always joined. That is enough to tell which pairs need no comparison.
    """
    both = links.select(F.col("a").alias("node"), F.col("b").alias("other")).unionByName(
        links.select(F.col("b").alias("node"), F.col("a").alias("other")))
    first = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("component"))
    second = (both.join(first.withColumnRenamed("node", "other"), "other").groupBy("node").agg(F.min("component").alias("component")))
    second = materialise(second, "near-components")
    onward = second.where("node <> component").select(F.col("node").alias("component"), F.col("component").alias("further"))
    return second.join(onward, "component", "left").select("node", F.coalesce("further", "component").alias("component"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links (a, b)``: the smallest node that links lead to.

    Alternates large-star and small-star steps, which shorten all paths at once,
    so that few rounds are needed. Each round is written out, and they end as soon
    as every node has one link, to a node without any.
    """
    stars = materialise(links.where("a <> b").select(F.greatest("a", "b").alias("source"), F.least("a", "b").alias("target"))
                        .distinct(), "links")
    while not only_stars(stars):
        both = stars.unionByName(stars.select(F.col("target").alias("source"), F.col("source").alias("target")))
        large = (least_neighbour(both).where(F.col("target") > F.col("source"))
                 .select(F.col("target").alias("source"), F.col("least").alias("target")).distinct())
        small = least_neighbour(materialise(large, "large-stars"))
        stars = (small.select(F.col("target").alias("source"), F.col("least").alias("target"))
                 .unionByName(small.select("source", F.col("least").alias("target"))).where("source <> target").distinct())
        stars = materialise(stars, "small-stars")
    return stars.select(F.col("source").alias("node"), F.col("target").alias("component")).unionByName(
        stars.select(F.col("target").alias("node"), F.col("target").alias("component")).distinct())
