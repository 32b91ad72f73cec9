"""Keyed stream tables: merging, replayed batches and bounded storage, on rows made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from sproutline.streaming.snapshots import TURNS, merge_batch, read_keyed_table

MERGE = {"n": F.sum, "last": F.max}


def contents(spark, path):
    return {r.key: (r.n, r["last"]) for r in read_keyed_table(spark, path).collect()}


def test_batches_merge_and_a_replay_changes_nothing(spark, tmp_path):
    path, expected = f"file://{tmp_path}/table", {}
    for batch_id in range(2 * TURNS + 1):
        rows = [(key, 1, batch_id) for key in ("a", None, f"k{batch_id % 3}") if batch_id != 3]  # batch 3 is empty
        batch = spark.createDataFrame(rows, "key string, n long, last int")
        for _ in range(2):
            merge_batch(batch, batch_id, path, ["key"], MERGE)
        for key, n, last in rows:
            expected[key] = (expected.get(key, (0, 0))[0] + n, last)
        assert contents(spark, path) == expected
    assert len(os.listdir(tmp_path / "table")) == TURNS


def test_unfinished_and_overwritten_snapshots(spark, tmp_path):
    path = f"file://{tmp_path}/table"
    for batch_id in range(TURNS + 1):
        merge_batch(spark.createDataFrame([("a", 1, batch_id)], "key string, n long, last int"), batch_id, path, ["key"], MERGE)
    os.remove(tmp_path / "table" / "turn=0" / "_SUCCESS")  # as if the latest one were still being written
    assert contents(spark, path) == {"a": (TURNS, TURNS - 1)}
    with pytest.raises(ValueError, match="set back too far"):
        merge_batch(spark.createDataFrame([("a", 1, 1)], "key string, n long, last int"), 1, path, ["key"], MERGE)
