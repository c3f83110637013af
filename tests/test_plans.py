"""Physical plans: no Python evaluation, pruned scans, map-side dedup."""

import os

from cardflow import jobs
from cardflow.operators import cleanse
from cardflow.sources import inputs, landing


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_build_is_jvm_only_with_partial_group_limit(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    bronze = landing.bronze_ingest(inputs.read_card_txns(spark, data_dir), inputs.read_landing_files(spark, data_dir))
    plan = plan_text(cleanse.build_silver(bronze, "2024-07-01"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "WindowGroupLimit" in plan
    assert "BroadcastHashJoin" in plan


def test_reports_prune_columns_and_push_filters(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    df = jobs.category_fraud_loss(spark, data_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(is_fraud), EqualTo(is_fraud,1)]" in plan
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert read_schema.count(":") == 3


def test_snapshot_read_pushes_time_filter(spark, data_root):
    whole = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = plan_text(jobs.snapshot_as_of(spark, os.path.join(data_root, "sf0.001")))
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", whole)
    assert "LessThanOrEqual(load_date" in plan and "LessThanOrEqual(ingestion_timestamp" in plan
