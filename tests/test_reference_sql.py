"""Each job at sf0.01 against an independent DuckDB statement of what it computes."""

import pytest

from sproutline.plans import fields
from sproutline.plans import reference_sql as R
from tests.conftest import assert_same_rows


def test_irrigation_matches_reference_sql(spark, sf001, duck):
    """Rounded depths may differ by one unit in the last place at exact decimal ties."""
    for job, sql, key in ((fields.irrigation_optimizer, R.IRRIGATION_OPTIMIZER_SQL, ["request_id"]),
                          (fields.irrigation_water_budget, R.IRRIGATION_WATER_BUDGET_SQL, ["field_id", "day"])):
        result = job(spark, sf001)
        got = [r.asDict() for r in result.collect()]
        rel = duck.sql(sql)
        want = [dict(zip(rel.columns, r)) for r in rel.fetchall()]
        assert_same_rows(got, want, result.columns, key=key,
                         tolerances={"recommended_water_mm": 0.0101, "total_water_mm": 0.0101, "max_water_mm": 0.0101})
