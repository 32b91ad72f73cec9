"""Count-based rolling scores on a stream with few, hot keys, one micro-batch at a time.

The stateful scorer in ``rolling_state`` puts all of a key's rows of a
micro-batch in one task. With few keys (the six parameters) that leaves most
workers idle, so here a micro-batch is cut by time instead:

* :func:`in_time_blocks` moves the raw records into blocks of consecutive times
  of about equal size, each sorted in record order. This is the only shuffle of
  the whole batch;
* :func:`score_blocks` scores each block on its own, an Arrow batch at a time.
  A worker holds the latest ``size`` readings of each key. Only a key's first
  ``size - 1`` readings of a block lack a part of their window;
* :func:`join_blocks` scores those again, behind the latest readings of the
  blocks before and of the previous micro-batch. They are at most
  ``blocks x keys x size`` rows, however large the batch is.

The state is one row per key with its latest readings, a snapshot per
micro-batch (see :mod:`~sproutline.streaming.snapshots`). A replayed batch reads
the same snapshot and overwrites its own, so its scores and the next state do
not change. The snapshots of the last ``TAILS`` batches are there, as many as
Spark keeps of a checkpoint's history by default, so that the stream can be set
back as far. Streams keyed by something with many values (field and parameter)
should use ``rolling_chunks``, which cuts a batch by key.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sproutline.config import RECORD_ORDER, WINDOW_SIZE
from sproutline.streaming.rolling_chunks import RECENT, STATE_TYPE, sorted_scorer, state_rows
from sproutline.streaming.rolling_state import STAT_FIELDS, window_statistics
from sproutline.streaming.snapshots import read_version, write_version

# As in rolling_state: executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TAILS = 100
BLOCK = "_block"
MOST_BLOCKS = 1024
LEAST_ROWS = 50_000  # of a block, unless the batch has fewer; smaller ones do not pay for their task
BLOCK_ROWS = 500_000  # of a block, once every core has one
STAT_NAMES = [field.name for field in STAT_FIELDS]


def in_time_blocks(records: DataFrame, order: Sequence[str], least_rows: int = LEAST_ROWS) -> DataFrame:
    """``records`` with ``_block``, one sorted partition for each block.

    The first column of ``order`` is a time; rows of one time share a block.
    """
    seconds = F.coalesce(F.col(order[0]).cast("double"), F.lit(-math.inf))
    steps = [i / MOST_BLOCKS for i in range(1, MOST_BLOCKS)]
    rows, times = records.agg(F.count(F.lit(1)), F.percentile_approx(seconds, steps)).first()
    cores = records.sparkSession.sparkContext.defaultParallelism
    count = min(MOST_BLOCKS, max(-(-rows // BLOCK_ROWS), min(cores, -(-rows // least_rows))))
    bounds = sorted({times[i * MOST_BLOCKS // count - 1] for i in range(1, count)} - {-math.inf})
    if bounds:
        cut = Bucketizer(splits=[-math.inf, *bounds, math.inf], inputCol="_seconds", outputCol=BLOCK)
        records = cut.transform(records.withColumn("_seconds", seconds)).drop("_seconds")
    else:
        records = records.withColumn(BLOCK, F.lit(0))
    return (records.withColumn(BLOCK, F.col(BLOCK).cast("int")).repartitionById(len(bounds) + 1, F.col(BLOCK))
            .sortWithinPartitions(*order))


def key_groups(batch: pa.RecordBatch, keys: Sequence[str]) -> list[np.ndarray]:
    """The rows of each key, in their order."""
    codes = np.zeros(batch.num_rows, np.int64)
    for name in keys:
        column = batch.column(name).dictionary_encode(null_encoding="encode")
        codes = np.unique(codes * len(column.dictionary) + column.indices.to_numpy(), return_inverse=True)[1]
    order = np.argsort(codes, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(codes[order])) + 1)


def block_scorer(keys: Sequence[str], value: str, size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Scores a sorted block as if nothing came before it; then returns the latest
    readings of each key that has ``size`` of them in the block."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        latest, schema, block = {}, None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            values, block = batch.column(value).to_numpy(zero_copy_only=False), batch.column(BLOCK)[0].as_py()
            found = {name: np.empty(len(values), np.int32 if name == "window_count" else float) for name in STAT_NAMES}
            for rows in key_groups(batch, keys):
                key = tuple(batch.column(name)[int(rows[0])].as_py() for name in keys)
                before = latest.get(key, values[:0])
                for name, part in window_statistics(before, values[rows], size).items():
                    found[name][rows] = part
                latest[key] = np.concatenate([before, values[rows]])[-size:]
            columns = {name: batch.column(name) for name in batch.schema.names}
            columns[RECENT] = pa.nulls(len(values), pa.list_(pa.float64()))
            scored = pa.RecordBatch.from_pydict(columns | {name: pa.array(part) for name, part in found.items()})
            schema = scored.schema
            yield scored
        whole = [((*key, block), recent) for key, recent in latest.items() if len(recent) == size]
        if whole:
            yield state_rows(whole, [*keys, BLOCK], schema)

    return score


def _with_scores(columns: T.StructType) -> T.StructType:
    known = [T.StructField(f.name, f.dataType) for f in columns if f.name != RECENT]
    return T.StructType([*known, T.StructField(RECENT, STATE_TYPE), *STAT_FIELDS])


def score_blocks(readings: DataFrame, keys: Sequence[str] = ("parameter",), value: str = "v", size: int = WINDOW_SIZE) -> DataFrame:
    """Score each block of ``readings`` (in the partitions that :func:`in_time_blocks`
    made) on its own. Persist the result and pass it to :func:`join_blocks`."""
    return readings.mapInArrow(block_scorer(list(keys), value, size), _with_scores(readings.schema))


def join_blocks(scored: DataFrame, batch_id: int, state_root: str, keys: Sequence[str] = ("parameter",),
                order: Sequence[str] = RECORD_ORDER, value: str = "v", size: int = WINDOW_SIZE) -> DataFrame:
    """The readings whose window began before their block, with whole windows, and a
    row with ``_recent`` for every key seen so far. Persist the result and pass it to
    :func:`whole_windows`."""
    edges = scored.where(F.col(RECENT).isNotNull() | (F.col("window_count") < size)).drop(*STAT_NAMES)
    if batch_id > 0:
        prior = read_version(scored.sparkSession, state_root, batch_id - 1, TAILS).withColumn(BLOCK, F.lit(-1))
        edges = edges.unionByName(prior, allowMissingColumns=True)
    ordered = edges.repartition(*keys).sortWithinPartitions(*keys, BLOCK, F.col(RECENT).isNotNull(), *order)
    return ordered.mapInArrow(sorted_scorer(list(keys), value, size), _with_scores(edges.schema))


def whole_windows(scored: DataFrame, joined: DataFrame, batch_id: int, state_root: str,
                  keys: Sequence[str] = ("parameter",), size: int = WINDOW_SIZE) -> DataFrame:
    """Write the states among ``joined`` as those after ``batch_id``, and return all readings of the batch, scored."""
    write_version(joined.where(F.col(RECENT).isNotNull()).select(*keys, RECENT), state_root, batch_id, TAILS)
    return (scored.where(F.col("window_count") == size)
            .unionByName(joined.where(F.col(RECENT).isNull())).drop(RECENT, BLOCK))
