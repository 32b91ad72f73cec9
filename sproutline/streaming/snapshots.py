"""Tables that a stream keeps up to date by key, one complete snapshot per micro-batch.

Micro-batch ``n`` merges its rows into the snapshot of batch ``n - 1`` and writes
the result as its own. A replayed batch starts from the same snapshot and
replaces its own one, so it changes nothing. Snapshots take turns in a few
folders: storage and reading cost depend on the number of keys, not on how many
batches or runs there have been.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TURNS = 4  # a reader has the time of so many batches, less two, to read a snapshot
VERSION = "_version"


def turn_path(path: str, batch_id: int, turns: int) -> str:
    return f"{path.rstrip('/')}/turn={batch_id % turns}"


def write_version(df: DataFrame, path: str, batch_id: int, turns: int = TURNS) -> None:
    df.withColumn(VERSION, F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(turn_path(path, batch_id, turns))


def read_version(spark: SparkSession, path: str, batch_id: int, turns: int = TURNS) -> DataFrame:
    """The snapshot of ``batch_id``; an error if its folder has been used again since."""
    found = spark.read.parquet(turn_path(path, batch_id, turns))
    first = found.select(VERSION).first()
    if first and first[0] != batch_id:
        raise ValueError(f"{path} has version {first[0]} where {batch_id} is needed: the stream was set back too far")
    return found.drop(VERSION)


def merge_batch(rows: DataFrame, batch_id: int, path: str, keys: Sequence[str], merge: dict[str, Callable[[str], Column]]) -> None:
    """Merge micro-batch ``batch_id`` into the table at ``path``.

    ``rows`` have the table's columns; of each key's rows, old and new, ``merge``
    keeps one value per column (its smallest, greatest or sum). Every batch of a
    query must be merged, also an empty one.
    """
    if batch_id > 0:
        rows = read_version(rows.sparkSession, path, batch_id - 1).unionByName(rows)
    merged = rows.groupBy(*keys).agg(*(keep(name).alias(name) for name, keep in merge.items()))
    write_version(merged, path, batch_id)


def read_keyed_table(spark: SparkSession, path: str) -> DataFrame:
    """The latest complete snapshot; one that is still being written is passed over."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/turn=*/_SUCCESS")
    files = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done)
    table = spark.read.parquet(*(file.getPath().getParent().toString() for file in files))
    latest = table.agg(F.max(VERSION)).first()[0]
    return table.where(F.col(VERSION) == F.lit(latest)).drop(VERSION)
