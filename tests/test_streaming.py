"""Streaming scores equal batch scores, however the input is cut into micro-batches
and across a stop and restart from the checkpoint."""

import datetime as dt
import json
import os
import random
import tempfile
import time

import numpy as np
import pyarrow as pa
import pytest

from sproutline.operators.decode import decode_readings, fill_defaults
from sproutline.operators.rolling import flag_anomalies, rolling_scores
from sproutline.schemas import SENSOR_RECORDS
from sproutline.sources.tables import read_table_stream
from sproutline.streaming import pipelines as P
from sproutline.streaming import rolling_batches
from sproutline.streaming.rolling_chunks import RECENT, sorted_scorer
from sproutline.streaming.rolling_state import window_statistics

T0 = dt.datetime(2026, 3, 1)


def made_up_records(n=1500, seed=11):
    """Broker records invented for the test: two parameters, spikes, a malformed
    value, a null value and retried records."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        param = rng.choice(["soil_moisture", "humidity"])
        value = rng.gauss(40, 3) if rng.random() > 0.03 else 95
        body = {"device_id": f"dev-{rng.randrange(5)}", "field_id": rng.choice(["fld-1", "fld-2", "", None]),
                "timestamp": "2026-03-01T00:00:00Z", "parameter": param, "value": round(value, 2), "unit": "%"}
        if i % 97 == 0:
            body["value"] = None
        text = json.dumps(body) if i % 211 else "{oops"
        rows.append((f"sensor.{param}", 0, i, T0 + dt.timedelta(seconds=30 * i), text.encode()))
        if i % 53 == 0:
            rows.append((f"sensor.{param}", 0, i + 100_000, T0 + dt.timedelta(seconds=30 * i), text.encode()))
    rows.sort(key=lambda r: (r[3], r[0], r[1], r[2]))
    return rows


def write_slices(spark, rows, dest, cuts):
    os.makedirs(dest, exist_ok=True)
    base = time.time() - 1000
    bounds = [0, *cuts, len(rows)]
    for i in range(len(bounds) - 1):
        piece = spark.createDataFrame(rows[bounds[i]:bounds[i + 1]], SENSOR_RECORDS).toPandas()
        path = f"{dest}/slice-{i:03d}.parquet"
        piece.to_parquet(path, index=False, coerce_timestamps="us", allow_truncated_timestamps=True)
        os.utime(path, (base + i, base + i))


def batch_scores(spark, rows, keys):
    df = spark.createDataFrame(rows, SENSOR_RECORDS)
    scored = flag_anomalies(rolling_scores(fill_defaults(decode_readings(df)), keys=keys))
    return {(r.topic, r.offset): r for r in scored.collect()}


@pytest.mark.parametrize("method", ["blocks", "chunks", "state"])
@pytest.mark.parametrize("keys,cuts", [(("parameter",), [1, 400, 401, 1200]),
                                       (("field_key", "parameter"), [700])])
def test_stream_equals_batch_across_restart(spark, keys, cuts, method):
    rows = made_up_records()
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src, out, chk = f"{run}/src", f"{run}/out", f"{run}/chk"
    half = len(cuts) // 2 + 1
    write_slices(spark, rows[:cuts[half - 1]], src, cuts[:half - 1])
    P.start_scoring(read_table_stream(spark, src, "sensor_records", 1), out, chk, keys=keys,
                    available_now=True, method=method).awaitTermination()
    rest = rows[cuts[half - 1]:]
    write_slices(spark, rest, f"{run}/src2", [c - cuts[half - 1] for c in cuts[half:]])
    for name in sorted(os.listdir(f"{run}/src2")):
        os.replace(f"{run}/src2/{name}", f"{src}/later-{name}")
    P.start_scoring(read_table_stream(spark, src, "sensor_records", 1), out, chk, keys=keys,
                    available_now=True, method=method).awaitTermination()
    streamed = P.read_scores(spark, out).collect()
    expected = batch_scores(spark, rows, keys)
    assert len(streamed) == len(expected)
    for r in streamed:
        e = expected[(r.topic, r.offset)]
        assert r.window_count == e.window_count
        assert r.is_anomaly == e.is_anomaly
        for c in ("rolling_mean", "rolling_std", "zscore", "delta_value"):
            assert r[c] == pytest.approx(e[c], rel=1e-9, abs=1e-9), (c, r, e)
    points = P.read_points(spark, out)
    assert points.count() == len(expected)
    assert P.read_alerts(spark, out).count() == sum(1 for e in expected.values() if e.is_anomaly)


def test_late_batch_scores_alike_with_all_methods(spark):
    rows = made_up_records(300)
    found = {}
    for method in ("blocks", "chunks", "state"):
        run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        write_slices(spark, rows[:100] + rows[200:] + rows[100:200], f"{run}/src", [100, 200])
        P.start_scoring(read_table_stream(spark, f"{run}/src", "sensor_records", 1), f"{run}/out", f"{run}/chk",
                        available_now=True, method=method).awaitTermination()
        found[method] = {(r.topic, r.offset): (r.window_count, r.delta_value) for r in P.read_scores(spark, f"{run}/out").collect()}
    for method in ("blocks", "chunks"):
        assert found[method].keys() == found["state"].keys()
        for key, (count, change) in found[method].items():
            assert (count, change) == (found["state"][key][0], pytest.approx(found["state"][key][1])), key


def test_folders_are_reused_without_changing_scores(spark, monkeypatch):
    monkeypatch.setattr(rolling_batches, "TAILS", 2)
    rows = made_up_records(600)
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src, out, chk = f"{run}/src", f"{run}/out", f"{run}/chk"
    write_slices(spark, rows, src, [50, 150, 200, 300, 400, 500])
    P.start_scoring(read_table_stream(spark, src, "sensor_records", 1), out, chk,
                    available_now=True).awaitTermination()
    assert sorted(n for n in os.listdir(f"{chk}/rolling_tail") if n.startswith("turn=")) == ["turn=0", "turn=1"]
    expected = batch_scores(spark, rows, ("parameter",))
    streamed = P.read_scores(spark, out).collect()
    assert len(streamed) == len(expected)
    for r in streamed:
        e = expected[(r.topic, r.offset)]
        assert r.window_count == e.window_count
        assert r.zscore == pytest.approx(e.zscore, rel=1e-9, abs=1e-9)


def test_window_statistics_independent_of_cut():
    rng = np.random.default_rng(0)
    x = np.where(rng.random(400) < 0.05, 95.0, rng.normal(40, 2, 400))
    whole = window_statistics(np.zeros(0), x, 100)
    for cut in (1, 99, 100, 250):
        a = window_statistics(np.zeros(0), x[:cut], 100)
        b = window_statistics(x[:cut][-100:], x[cut:], 100)
        for k in whole:
            np.testing.assert_allclose(np.concatenate([a[k], b[k]]), whole[k], rtol=1e-12, atol=1e-12)


def test_sorted_scorer_holds_one_piece_of_a_key_at_a_time():
    """A key's backlog spans many batches, and each is answered before the next is read."""
    rng = np.random.default_rng(1)
    keys = [None] * 7 + ["a"] * 2500 + ["b"] * 3 + ["c"]
    values, state = rng.normal(40, 2, len(keys)), [1.0, 2.0, 3.0]
    asked = []

    def pieces():
        # "c" has a state from before and no new rows.
        table = pa.table({"field": keys, "v": [*values[:-1], None], RECENT: pa.array([None] * (len(keys) - 1) + [state], pa.list_(pa.float64()))})
        for batch in table.to_batches(max_chunksize=100):
            asked.append(batch.num_rows)
            yield batch

    scored, states = [], {}
    for batch in sorted_scorer(["field"], "v", 100)(pieces()):
        for row in batch.to_pylist():
            if row[RECENT] is None:
                scored.append(row)
            else:
                states[row["field"]] = row[RECENT]
        assert len(scored) >= sum(asked) - 1
    assert states["c"] == state and states["a"] == values[2407:2507].tolist() and states[None] == values[:7].tolist()
    whole = np.concatenate([window_statistics(np.zeros(0), part, 100)["zscore"] for part in (values[:7], values[7:2507], values[2507:2510])])
    np.testing.assert_allclose([row["zscore"] for row in scored], whole, rtol=1e-12, atol=1e-12)


def test_stream_scorer_runs_where_workers_cannot_import_the_package(tmp_path):
    """Python workers start outside the repository: the state function must travel by value."""
    import subprocess
    import sys
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    script = tmp_path / "run.py"
    script.write_text(f"""
import sys, tempfile
sys.path.insert(0, {repo!r})
from pyspark.sql import functions as F
from sproutline.session import build_session
from sproutline.streaming.rolling_state import stream_rolling_scores
spark = build_session("local[2]")
src = tempfile.mkdtemp(dir={str(tmp_path)!r})
spark.range(50).select(F.lit("p").alias("parameter"), F.col("id").cast("double").alias("v"),
                       F.timestamp_seconds("id").alias("kafka_time"), F.lit("t").alias("topic"),
                       F.lit(0).alias("partition"), F.col("id").alias("offset")).write.mode("overwrite").parquet(src)
stream = spark.readStream.schema(spark.read.parquet(src).schema).parquet(src)
q = (stream_rolling_scores(stream).writeStream.format("memory").queryName("scores")
     .outputMode("append").trigger(availableNow=True).start())
q.awaitTermination()
print("ROWS", spark.table("scores").count())
""")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run([sys.executable, str(script)], cwd=str(tmp_path), env=env,
                         capture_output=True, text=True, timeout=600)
    assert "ROWS 50" in out.stdout, out.stderr[-3000:]


def test_blocks_of_a_batch_score_like_the_whole(spark, tmp_path):
    """A hot key's rows spread over many blocks, a rare key has a few in some of them."""
    rows = made_up_records(1200)
    records = spark.createDataFrame(rows, SENSOR_RECORDS)
    blocks = rolling_batches.in_time_blocks(records, P.RAW_ORDER, least_rows=300)
    assert blocks.select("_block").distinct().count() == blocks.rdd.getNumPartitions() > 1
    largest = blocks.groupBy("_block").count().agg({"count": "max"}).first()[0]
    assert largest < 0.75 * len(rows)
    readings = fill_defaults(decode_readings(blocks, keep=("_block",)))
    scored = rolling_batches.score_blocks(readings).persist()
    joined = rolling_batches.join_blocks(scored, 0, str(tmp_path)).persist()
    expected = batch_scores(spark, rows, ("parameter",))
    found = rolling_batches.whole_windows(scored, joined, 0, str(tmp_path)).collect()
    assert len(found) == len(expected)
    for r in found:
        e = expected[(r.topic, r.offset)]
        assert r.window_count == e.window_count
        for c in ("rolling_mean", "rolling_std", "zscore", "delta_value"):
            assert r[c] == pytest.approx(e[c], rel=1e-9, abs=1e-9), (c, r, e)
