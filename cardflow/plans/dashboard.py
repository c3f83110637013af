"""The scheduled dashboard refresh: every tile recomputed and stored in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.operators import audit, reconcile as rc, reports


def dashboard_tiles(bronze: DataFrame, silver: DataFrame, gold: dict[str, DataFrame],
                    results: DataFrame) -> dict[str, DataFrame]:
    """Every tile of the dashboard, by name, over the stored layers and verdict history.

    Trends and rankings read the small gold tables instead of the transactions.
    """
    layers = {"Bronze": bronze, "Silver": silver}
    return {
        "kpi_transactions": reports.kpi_transactions(silver),
        "kpi_value": reports.kpi_value(silver),
        "kpi_fraud_loss": reports.kpi_fraud_loss(silver),
        "kpi_fraud_rate": reports.kpi_fraud_rate(silver),
        "transaction_trend": reports.transaction_trend(gold["monthly_summary"]),
        "monthly_fraud_split": reports.monthly_fraud_split(silver),
        "monthly_fraud_amount": reports.monthly_fraud_amount(silver),
        "fraud_by_amount_band": reports.fraud_by_amount_band(silver),
        "top_fraud_segments": reports.top_fraud_segments(gold["fraud_summary"]),
        "top_merchants": reports.top_merchants(gold["merchant_summary"]),
        "category_fraud_rate": reports.category_fraud_rate(silver),
        "category_fraud_loss": reports.category_fraud_loss(silver),
        "high_risk_merchants": reports.high_risk_merchants(silver),
        "dq_status_share": reports.dq_status_share(silver),
        "layer_row_counts": rc.layer_row_counts(layers),
        "layer_amount_totals": rc.layer_amount_totals(layers),
        "layer_freshness": rc.layer_freshness(layers),
        "validation_report": audit.validation_report(results),
        "validation_pass_rate": audit.validation_pass_rate(results),
        "validation_status_counts": audit.validation_status_counts(results),
    }


def dashboard_refresh(store, bronze: DataFrame, silver: DataFrame, gold: dict[str, DataFrame],
                      results: DataFrame) -> DataFrame:
    """Store each tile (replacing the previous one) and list the tiles with row counts."""
    spark = silver.sparkSession
    counts = []
    for name, tile in dashboard_tiles(bronze, silver, gold, results).items():
        stored = store.write(tile, "dashboard", name)
        counts.append(stored.agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("tile"), "row_count"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
