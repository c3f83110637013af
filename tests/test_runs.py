"""Scheduled runs end to end on the smallest tables."""

import os

from pyspark.sql import functions as F

from cardflow import jobs
from cardflow.operators.reconcile import VALIDATIONS


def test_dashboard_refresh_stores_every_tile(spark, data_root):
    out = {r.tile: r.row_count for r in jobs.dashboard_refresh_job(spark, os.path.join(data_root, "sf0.001")).collect()}
    assert len(out) == 20
    assert out["kpi_value"] == 1 and out["top_merchants"] == 10 and out["layer_row_counts"] == 2


def test_maintenance_run_shrinks_live_files(spark, data_root):
    out = jobs.table_maintenance(spark, os.path.join(data_root, "sf0.01")).collect()
    assert [r.table_name for r in out] == ["bronze.transactions", "gold.monthly_summary", "silver.transactions"]
    assert out[0].files_before > out[0].live_files and all(r.live_files == 1 and r.row_count > 0 for r in out)


def test_reconcile_layers_stores_seven_verdicts(spark, data_root):
    out = jobs.reconcile_layers(spark, os.path.join(data_root, "sf0.001"))
    rows = out.collect()
    assert [r.validation_type for r in rows] == list(VALIDATIONS) or \
        sorted(r.validation_type for r in rows) == sorted(VALIDATIONS)
    assert {(r.pipeline_name, r.batch_id, r.executed_by) for r in rows} == {("txn_recon", "ALL", "svc_recon_01")}
    assert out.filter(F.col("status").isin("PASS", "FAIL")).count() == 7


def test_dashboard_tiles_equal_the_single_queries(spark, data_root):
    from cardflow.testing import normalized

    data_dir = os.path.join(data_root, "sf0.001")
    jobs.dashboard_refresh_job(spark, data_dir).collect()
    store = jobs.layers(spark, data_dir).lake.store
    for name in ("kpi_value", "kpi_fraud_rate", "top_merchants", "fraud_by_amount_band", "validation_pass_rate"):
        stored = sorted(normalized(store.read("dashboard", name).collect()), key=repr)
        single = sorted(normalized(getattr(jobs, name)(spark, data_dir).collect()), key=repr)
        assert stored == single, name


def test_jobs_over_empty_inputs(spark, scratch):
    from cardflow.schemas import INPUTS

    data_dir = f"{scratch}/empty"
    for name, schema in INPUTS.items():
        spark.createDataFrame([], schema).write.parquet(f"{data_dir}/{name}.parquet")
    assert jobs.silver_build(spark, data_dir).count() == 0
    assert jobs.monthly_summary(spark, data_dir).count() == 0
    assert jobs.silver_merge_batch(spark, data_dir).count() == 0
    assert jobs.gold_incremental_refresh(spark, data_dir).count() == 0
    assert jobs.daily_batch_run(spark, data_dir).count() == 0
    assert jobs.kpi_value(spark, data_dir).first()[0] is None
    assert jobs.kpi_transactions(spark, data_dir).first()[0] == "0"
    assert {r.status for r in jobs.reconcile_layers(spark, data_dir).collect()} == {"PASS"}
    assert jobs.row_accounting(spark, data_dir).count() == 5
    assert jobs.manifest_reconcile(spark, data_dir).count() == 0
    assert jobs.file_profile(spark, data_dir).count() == 0
    assert jobs.headline_metrics(spark, data_dir).count() == 1
    for name in ("transaction_versions", "monthly_revisions", "card_activity", "double_counted_purchases", "withdraw_batch", "fraud_scoring"):
        assert getattr(jobs, name)(spark, data_dir).count() == 0, name
