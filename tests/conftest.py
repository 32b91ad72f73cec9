import math
import os
import tempfile

import duckdb
import pytest

from sproutline.session import build_session

PROJECT_TABLES = ("sensor_records", "device_messages", "envelopes", "farm_fields", "crop_calendar",
                  "irrigation_requests", "ndvi_pixels", "harvests", "weather_daily", "inspected_hours")


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app="sproutline-tests", shuffle_partitions=8)
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf001}/{t}.parquet'")
    return con


def _norm(v):
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def same_value(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(same_value(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(same_value(a[k], b[k], rel, abs_tol) for k in a)
    return a == b


def assert_same_rows(spark_rows, duck_rows, columns, key=None, tolerances=None):
    """Compare two row sets (dicts) as multisets, matching rows by ``key`` when given."""
    tolerances = tolerances or {}
    assert len(spark_rows) == len(duck_rows), (len(spark_rows), len(duck_rows))

    def sort_key(r):
        return tuple((x is None, str(_norm(x))) for x in (r[c] for c in (key or columns)))

    s = sorted(spark_rows, key=sort_key)
    d = sorted(duck_rows, key=sort_key)
    bad = []
    for rs, rd in zip(s, d):
        for c in columns:
            tol = tolerances.get(c, 1e-9)
            if not same_value(rs[c], rd[c], rel=tol, abs_tol=tol):
                bad.append((c, rs[c], rd[c], {k: rs[k] for k in (key or [])}))
    assert not bad, bad[:10]
