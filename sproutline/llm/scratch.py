"""Intermediate tables shared by executors and driver."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sproutline.session import delete_at_exit, scratch_root
from sproutline.sources.tables import table_path

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "documents"))


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A path in a new folder under ``spark.checkpoint.dir``, which is deleted when the
    application ends, whether or not its session was stopped first."""
    folder = f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex}"
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(target)
    delete_at_exit(spark, folder)
    return f"{folder}/data"


def _write(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return the written table.

    Later steps survive the loss of executors without recomputing what came
    before, and the shuffle files of this step are dropped as soon as it is done.
    """
    return _write(df, scratch_folder(df.sparkSession, label))


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Gives a :func:`materialise` whose tables are deleted at the end of the block, not
    of the application. What is read from them must be written elsewhere before that."""
    made = []

    def write(df: DataFrame, label: str) -> DataFrame:
        made.append(scratch_folder(spark, label))
        return _write(df, made[-1])

    try:
        yield write
    finally:
        for path in made:
            target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def broadcast_if_small(df: DataFrame, most_rows: int) -> DataFrame:
    """``df`` (an already written table) with a broadcast hint if it has at most
    ``most_rows`` rows; beyond that Spark joins it by shuffling."""
    return F.broadcast(df) if df.count() <= most_rows else df
