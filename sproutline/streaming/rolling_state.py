"""Count-based rolling scores on an unbounded stream.

Spark rejects row-count window frames on streams, so each key carries its
latest readings as state (``applyInPandasWithState``). Rows of a key inside a
micro-batch are sorted by the record order and scored with NumPy against the
carried values, so scores do not depend on where batches are cut, and the
state (checkpointed with the query) survives restarts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sproutline.config import RECORD_ORDER, WINDOW_SIZE

# The state function ships to Python workers with its code (not by module name),
# so executors need NumPy and pandas but not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STATE_SCHEMA = T.StructType([T.StructField("values", T.ArrayType(T.DoubleType()))])
STAT_FIELDS = [
    T.StructField("window_count", T.IntegerType()),
    T.StructField("rolling_mean", T.DoubleType()),
    T.StructField("rolling_std", T.DoubleType()),
    T.StructField("zscore", T.DoubleType()),
    T.StructField("delta_value", T.DoubleType()),
]
_CHUNK = 512  # windows at a time, few enough for a processor's cache


def _growing_windows(values: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of ``values`` up to each one from ``start`` on."""
    inside = np.tri(len(values), dtype=bool)[start:]
    n = inside.sum(axis=1)
    mean = np.where(inside, values, 0.0).sum(axis=1) / n
    dev = np.where(inside, values - mean[:, None], 0.0)
    std = np.sqrt((dev * dev).sum(axis=1) / n)
    same = np.logical_and.accumulate(values == values[0])[start:] & np.isfinite(values[0])
    return np.where(same, values[0], mean), np.where(same, 0.0, std)


def window_statistics(history: np.ndarray, values: np.ndarray, size: int) -> dict[str, np.ndarray]:
    """Statistics of each of ``values`` against the previous readings.

    ``history`` holds the key's latest readings before ``values`` (at most
    ``size``). A window whose readings are all equal has mean equal to them and
    deviation exactly 0, as exact arithmetic gives.
    """
    prior = history[-(size - 1):] if size > 1 else history[:0]
    allv = np.concatenate([prior, values])
    start = len(prior)
    n_new = len(values)
    mean = np.empty(n_new)
    std = np.empty(n_new)
    short = min(n_new, size - 1 - start)  # values whose window is not full yet
    if short > 0:
        mean[:short], std[:short] = _growing_windows(allv[:start + short], start)
    else:
        short = 0
    if short < n_new:
        full = allv[start + short - (size - 1):]
        windows = np.lib.stride_tricks.sliding_window_view(full, size)
        changes = np.concatenate([[0], np.cumsum(full[1:] != full[:-1])])
        constant = (changes[size - 1:] == changes[:len(windows)]) & np.isfinite(full[size - 1:])
        for lo in range(0, len(windows), _CHUNK):
            win = windows[lo:lo + _CHUNK]
            m = win.sum(axis=1) / size
            dev = win - m[:, None]
            mean[short + lo:short + lo + len(win)] = m
            std[short + lo:short + lo + len(win)] = np.sqrt(np.einsum("ij,ij->i", dev, dev) / size)
        mean[short:][constant] = full[size - 1:][constant]
        std[short:][constant] = 0.0
    with np.errstate(invalid="ignore", divide="ignore"):
        z = np.where((std > 0) & ~np.isnan(std), np.abs((values - mean) / std), 0.0)
    first = history[-1:] if len(history) else values[:1]
    delta = values - np.concatenate([first, values[:-1]])
    if len(history) == 0 and n_new:
        delta[0] = 0.0
    window_count = np.minimum(np.arange(len(history) + 1, len(history) + n_new + 1), size)
    return {"window_count": window_count.astype(np.int32), "rolling_mean": mean, "rolling_std": std,
            "zscore": z, "delta_value": delta}


def _scorer(order: Sequence[str], value: str, size: int):
    def score(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(batches), ignore_index=True)
        if pdf.empty:
            return
        pdf = pdf.sort_values(list(order), kind="stable", ignore_index=True)
        history = np.asarray(state.get[0], dtype=float) if state.exists else np.zeros(0)
        values = pdf[value].to_numpy(dtype=float)
        stats = window_statistics(history, values, size)
        for k, v in stats.items():
            pdf[k] = v
        state.update((np.concatenate([history, values])[-size:].tolist(),))
        yield pdf
    return score


def stream_rolling_scores(stream: DataFrame, keys: Sequence[str] = ("parameter",),
                          order: Sequence[str] = RECORD_ORDER, value: str = "v",
                          size: int = WINDOW_SIZE) -> DataFrame:
    """Add ``window_count, rolling_mean, rolling_std, zscore, delta_value`` to a
    stream (or a batch frame), scoring each row against its key's latest
    ``size`` readings carried across micro-batches. Append mode, no timeout."""
    out = T.StructType(list(stream.schema.fields) + STAT_FIELDS)
    return stream.groupBy(*keys).applyInPandasWithState(
        _scorer(order, value, size), out, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
