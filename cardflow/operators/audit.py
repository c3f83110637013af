"""The results history: recording verdicts and reporting on them.

Verdicts are stored partitioned by ``batch_id``. Recording a batch again
replaces that batch's partition and leaves other batches as they were, so
the history is complete and a rerun adds no copies.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.functions.money import rounded_ratio
from cardflow.functions.timeparse import utc_date, utc_text
from cardflow.schemas import RESULTS

PASS_MARK = "✅ PASS"
FAIL_MARK = "❌ FAIL"


def with_audit_columns(results: DataFrame, pipeline: str, batch_id: str,
                       run_ts: datetime | str, executed_by: str | None) -> DataFrame:
    """Verdict rows with the run's timestamp, pipeline, batch and account."""
    if "details" not in results.columns:
        results = results.withColumn("details", F.lit(None).cast("string"))
    out = results.withColumns({
        "validation_timestamp": F.lit(run_ts).cast("timestamp"),
        "pipeline_name": F.lit(pipeline),
        "batch_id": F.lit(batch_id),
        "executed_by": F.lit(executed_by).cast("string"),
    })
    return out.select(*RESULTS.names)


def record_results(store, results: DataFrame, pipeline: str, batch_id: str,
                   run_ts: datetime | str, executed_by: str | None,
                   layer: str = "recon", name: str = "reconciliation_results") -> DataFrame:
    """Store verdicts in the history, replacing only this batch's earlier verdicts."""
    rows = with_audit_columns(results, pipeline, batch_id, run_ts, executed_by)
    store.write(rows.repartition(1, "batch_id"), layer, name, partition_by=("batch_id",),
                replace_partitions=True, mode="overwrite")
    return store.read(layer, name, RESULTS)


def validation_status_counts(results: DataFrame) -> DataFrame:
    return results.groupBy("status").agg(F.count(F.lit(1)).alias("total_validations"))


def validation_report(results: DataFrame) -> DataFrame:
    """Verdicts with a pass/fail mark and UTC time text, newest first."""
    mark = F.when(F.col("status") == "PASS", PASS_MARK).otherwise(FAIL_MARK)
    return (results.orderBy(F.col("validation_timestamp").desc_nulls_last())
            .select("validation_type", mark.alias("status"),
                    utc_text(F.col("validation_timestamp")).alias("validation_time")))


def validation_pass_rate(results: DataFrame) -> DataFrame:
    """Per batch: whole-percent pass rate and an n-of-m summary."""
    agg = results.groupBy("batch_id").agg(
        F.count_if(F.col("status") == "PASS").alias("passes"),
        F.count(F.lit(1)).alias("total"))
    pct = rounded_ratio(F.col("passes"), F.col("total"), 100)
    return agg.select(
        "batch_id",
        F.concat(pct.cast("string"), F.lit("%")).alias("validation_pass_rate"),
        F.concat(F.col("passes").cast("string"), F.lit("/"), F.col("total").cast("string"),
                 F.lit(" Checks Passed")).alias("validation_summary"))


def validation_log(results: DataFrame) -> DataFrame:
    """The audit log with names, details and executors, newest first."""
    return (results.orderBy(F.col("validation_timestamp").desc_nulls_last())
            .select(F.col("validation_type").alias("validation_name"), "status", "details",
                    "validation_timestamp", "executed_by"))


def validation_history(results: DataFrame) -> DataFrame:
    """Occurrences per (UTC day, validation, status), newest day first."""
    agg = results.groupBy(utc_date(F.col("validation_timestamp")).alias("validation_date"),
                          F.col("validation_type").alias("validation_name"), "status").agg(
        F.count(F.lit(1)).alias("occurrence_count"))
    return agg.orderBy(F.col("validation_date").desc_nulls_last(),
                       F.col("validation_name").asc_nulls_last(), F.col("status").asc_nulls_last())
