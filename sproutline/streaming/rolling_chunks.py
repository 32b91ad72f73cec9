"""Count-based rolling scores on a stream with many keys, in bounded memory.

The stateful scorer in ``rolling_state`` gets all rows of a key's micro-batch at
once, because state functions see them unsorted. After a stop, one busy key can
have a backlog that no worker can hold. Here Spark sorts each micro-batch by key
and record order, spilling to disk as needed, with each key's state in front of
its rows. One pass over the sorted Arrow batches then scores them: a worker holds
one batch and the current key's latest readings, however many rows a key has.

The state is one row per key, kept as a snapshot per micro-batch (see
:mod:`~sproutline.streaming.snapshots`), so a replayed batch gives the same
scores and the same state.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sproutline.config import RECORD_ORDER, WINDOW_SIZE
from sproutline.streaming.rolling_state import STAT_FIELDS, window_statistics
from sproutline.streaming.snapshots import read_version, write_version

# As in rolling_state: executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECENT = "_recent"  # a key's latest values; only rows that hold a state have them
STATE_TYPE = T.ArrayType(T.DoubleType())


def key_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Rows at which a new key begins, the first row included."""
    changed = np.zeros(batch.num_rows, bool)
    changed[:1] = True
    for name in keys:
        column = batch.column(name)
        missing = column.is_null().to_numpy(zero_copy_only=False)
        differs = pc.fill_null(pc.not_equal(column[1:], column[:-1]), False).to_numpy(zero_copy_only=False)
        changed[1:] |= differs | (missing[1:] != missing[:-1])
    return np.flatnonzero(changed)


def state_rows(ended: list[tuple[tuple, np.ndarray]], keys: Sequence[str], schema: pa.Schema) -> pa.RecordBatch:
    """A row with the latest values of each key, and nulls in all other columns."""
    known = {name: [key[i] for key, _ in ended] for i, name in enumerate(keys)}
    known[RECENT] = [recent.tolist() for _, recent in ended]
    return pa.RecordBatch.from_arrays(
        [pa.array(known[f.name], f.type) if f.name in known else pa.nulls(len(ended), f.type) for f in schema], names=schema.names)


def sorted_scorer(keys: Sequence[str], value: str, size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Scores batches sorted by key; returns their rows, and a row with the new state after each key.

    A state among a key's rows replaces what was known of the key before it.
    """
    names = [field.name for field in STAT_FIELDS]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, recent, schema = None, np.zeros(0), None
        for batch in batches:
            if not batch.num_rows:
                continue
            values = batch.column(value).to_numpy(zero_copy_only=False)
            carried, ended = batch.column(RECENT), []
            found = [window_statistics(recent[:0], values[:0], size)]
            held = np.flatnonzero(carried.is_valid().to_numpy(zero_copy_only=False))
            starts = np.union1d(key_starts(batch, keys), held).tolist()
            for first, last in zip(starts, [*starts[1:], batch.num_rows]):
                key = tuple(batch.column(name)[first].as_py() for name in keys)
                if key != current:
                    if current is not None:
                        ended.append((current, recent))
                    current, recent = key, np.zeros(0)
                if carried[first].is_valid:
                    recent, first = np.array(carried[first].as_py(), float), first + 1
                if first < last:
                    found.append(window_statistics(recent, values[first:last], size))
                    recent = np.concatenate([recent, values[first:last]])[-size:]
            rows = batch.filter(carried.is_null())
            columns = {name: rows.column(name) for name in rows.schema.names}
            columns |= {name: pa.array(np.concatenate([part[name] for part in found])) for name in names}
            scored = pa.RecordBatch.from_pydict(columns)
            schema = scored.schema
            yield scored
            if ended:
                yield state_rows(ended, keys, schema)
        if current is not None:
            yield state_rows([(current, recent)], keys, schema)

    return score


def scores_and_states(batch: DataFrame, batch_id: int, state_root: str, keys: Sequence[str], order: Sequence[str] = RECORD_ORDER,
                      value: str = "v", size: int = WINDOW_SIZE) -> DataFrame:
    """The rows of micro-batch ``batch_id`` with ``window_count, rolling_mean, rolling_std,
    zscore, delta_value``, and a row with ``_recent`` for every key seen so far.

    Persist the result and pass it to :func:`keep_states`.
    """
    rows = batch.withColumn(RECENT, F.lit(None).cast(STATE_TYPE))
    if batch_id > 0:
        rows = rows.unionByName(read_version(batch.sparkSession, state_root, batch_id - 1), allowMissingColumns=True)
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in batch.schema] + [T.StructField(RECENT, STATE_TYPE)] + STAT_FIELDS)
    ordered = rows.repartition(*keys).sortWithinPartitions(*keys, F.col(RECENT).isNull(), *order)
    return ordered.mapInArrow(sorted_scorer(list(keys), value, size), schema)


def keep_states(scored: DataFrame, batch_id: int, state_root: str, keys: Sequence[str]) -> DataFrame:
    """Write the states among ``scored`` as those after ``batch_id``, and return the scored rows."""
    write_version(scored.where(F.col(RECENT).isNotNull()).select(*keys, RECENT), state_root, batch_id)
    return scored.where(F.col(RECENT).isNull()).drop(RECENT)
