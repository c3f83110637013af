"""Each query against its reference SQL, run by DuckDB over the same tables."""

import os

import pytest

from cardflow import jobs
from cardflow.reference_sql import reference_files
from cardflow.testing import compare

STREAMING = {"bronze_stream_ingest", "silver_stream_upsert", "monthly_summary_stream"}
SLOW = {"silver_merge_batch", "gold_incremental_refresh"}
ORDERED = {
    "category_totals", "monthly_fraud_split", "monthly_fraud_amount", "fraud_by_amount_band",
    "transaction_trend", "top_fraud_segments", "top_merchants", "category_fraud_rate",
    "category_fraud_loss", "high_risk_merchants", "validation_history", "snapshot_history",
    "merchant_monthly_fraud",
    "row_accounting", "layer_row_counts", "critical_null_counts",
}
BATCH = sorted(set(reference_files()) - STREAMING - SLOW)


def _job(name):
    return getattr(jobs, name, None) or getattr(jobs, name + "_job")


@pytest.mark.parametrize("name", BATCH)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    assert compare(_job(name)(spark, data_dir), data_dir, name, ordered=name in ORDERED) == []
