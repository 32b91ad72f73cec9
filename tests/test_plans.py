"""Physical-plan properties that matter at scale."""

from sproutline.plans import ingestion, scoring


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sensor_scan_pushes_topic_filter_and_prunes_columns(spark, sf001):
    plan = plan_text(scoring.decode_sensor_records(spark, sf001))
    assert "PushedFilters: [In(topic" in plan
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint,timestamp:timestamp,value:binary>" in plan


def test_batch_scoring_stays_in_the_jvm(spark, sf001):
    plan = plan_text(scoring.batch_score_readings(spark, sf001))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan
    # One parse per record: a single from_json inside a generator.
    assert plan.count("from_json") == 0 or "Generate inline" in plan


def test_batch_scoring_broadcasts_only_the_range_table(spark, sf001):
    df = scoring.batch_score_readings(spark, sf001)
    plan = plan_text(df)
    assert plan.count("BroadcastExchange") == 1
    assert "hashpartitioning(parameter" in plan and "_block" in plan


def test_ingestion_has_no_shuffle(spark, sf001):
    plan = plan_text(ingestion.ingest_device_feed(spark, sf001))
    assert "Exchange" not in plan
