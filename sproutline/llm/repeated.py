"""Keys that occur more than once, found without gathering a key's rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sproutline.llm.scratch import materialise


def document_key():
    """One number for a document, also where ids are null or repeated."""
    return F.xxhash64("doc_id", "text")


def keep_repeated(rows: DataFrame, key: str, times: Column | None = None) -> DataFrame:
    """The rows whose ``key`` another row has too; a row may count ``times`` times.

    Counting combines rows before the shuffle. The counted keys are written, so
    that Spark can split the rows of a very common key among tasks when joining.
    """
    often = rows.groupBy(key).agg(F.sum(F.lit(1) if times is None else times).alias("rows")).where(F.col("rows") > 1).select(key)
    return rows.join(materialise(often, "repeated-keys"), key, "left_semi")


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int) -> Iterator[pa.Table]:
    """Batches sorted by ``key`` as tables of about ``rows`` rows that split no key's rows."""
    waiting: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        waiting = table if waiting is None else pa.concat_tables([waiting, table])
        if waiting.num_rows >= rows:
            keys = waiting[key].to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))  # the last key may go on
            if cut:
                yield waiting.slice(0, cut)
                waiting = waiting.slice(cut)
    if waiting is not None and waiting.num_rows:
        yield waiting
