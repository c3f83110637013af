"""Dashboard tiles: KPIs, trends, fraud insights, rankings and previews.

All of them read the silver layer or a gold table. Money is summed in
cents and rounded once; currency text is ``$`` plus the cent-rounded amount
with thousands separators. Rankings break ties on the full grouping key
with nulls last, so a top-k is reproducible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardflow.functions.encode import encoded_value
from cardflow.functions.money import (
    avg_cents, cents, cents_to_double, currency_text, hundredths_text, percent_2dp,
    rounded_ratio,
)

# Amount bands for the fraud-by-amount tile: exclusive upper edge and label.
AMOUNT_BANDS = ((50, "$0-$50"), (100, "$50-$100"), (200, "$100-$200"),
                (500, "$200-$500"), (1000, "$500-$1K"))
TOP_BAND = "Over $1K"


def _is_fraud():
    return F.col("is_fraud") == 1


def total_records(silver: DataFrame) -> DataFrame:
    return silver.agg(F.count(F.lit(1)).alias("total_records"))


def total_fraud(silver: DataFrame) -> DataFrame:
    return silver.agg(F.sum("is_fraud").cast("long").alias("total_fraud_transactions"))


def fraud_percentage(silver: DataFrame) -> DataFrame:
    """100 * label sum / all rows, half up to 2 decimals."""
    return silver.agg(percent_2dp(F.coalesce(F.sum("is_fraud"), F.lit(0)),
                                  F.count(F.lit(1))).alias("fraud_percentage"))


def kpi_transactions(silver: DataFrame) -> DataFrame:
    return silver.agg(F.format_number(F.count(F.lit(1)), 0).alias("total_transactions"))


def kpi_value(silver: DataFrame) -> DataFrame:
    """Total amount as currency text; null when there are no rows."""
    total = F.coalesce(F.sum(cents("amt")), F.lit(0).cast("long"))
    return silver.agg(F.when(F.count(F.lit(1)) > 0, currency_text(total))
                      .alias("total_transaction_value"))


def kpi_fraud_loss(silver: DataFrame) -> DataFrame:
    """Amount on fraud rows as currency text ('$0.00' if none; null if no rows)."""
    loss = F.coalesce(F.sum(F.when(_is_fraud(), cents("amt")).otherwise(F.lit(0))),
                      F.lit(0).cast("long"))
    return silver.agg(F.when(F.count(F.lit(1)) > 0, currency_text(loss)).alias("total_fraud_loss"))


def kpi_fraud_rate(silver: DataFrame) -> DataFrame:
    """The fraud percentage with exactly 2 decimals and '%'."""
    h = rounded_ratio(F.coalesce(F.sum("is_fraud"), F.lit(0)), F.count(F.lit(1)), 10_000)
    return silver.agg(F.concat(hundredths_text(h), F.lit("%")).alias("fraud_rate"))


def _month_year():
    return F.when(F.col("transaction_year").isNotNull(), F.concat(
        F.col("transaction_year").cast("string"), F.lit("-"),
        F.lpad(F.col("transaction_month").cast("string"), 2, "0")))


def _by_month(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("transaction_year").asc_nulls_first(),
                      F.col("transaction_month").asc_nulls_first())


def monthly_fraud_split(silver: DataFrame) -> DataFrame:
    """Per month: fraud and legitimate counts; null labels count in neither."""
    agg = silver.groupBy("transaction_year", "transaction_month").agg(
        F.count_if(_is_fraud()).alias("fraud_transactions"),
        F.count_if(F.col("is_fraud") == 0).alias("legitimate_transactions"))
    return _by_month(agg).select(_month_year().alias("month_year"),
                                 "fraud_transactions", "legitimate_transactions")


def monthly_fraud_amount(silver: DataFrame) -> DataFrame:
    """Per month: fraud amount (0 without fraud) and fraud count."""
    agg = silver.groupBy("transaction_year", "transaction_month").agg(
        F.sum(F.when(_is_fraud(), cents("amt")).otherwise(F.lit(0))).alias("_cents"),
        F.count_if(_is_fraud()).alias("fraud_count"))
    return _by_month(agg).select(
        _month_year().alias("month_year"),
        cents_to_double(F.coalesce(F.col("_cents"), F.lit(0).cast("long"))).alias("fraud_amount"),
        "fraud_count")


def amount_band(amount=None):
    """Band label of an amount; 1000 exactly and null fall in the top band."""
    amt = F.col("amt") if amount is None else amount
    expr = None
    for edge, label in AMOUNT_BANDS:
        expr = F.when(amt < edge, label) if expr is None else expr.when(amt < edge, label)
    return expr.otherwise(TOP_BAND)


def fraud_by_amount_band(silver: DataFrame) -> DataFrame:
    """Per amount band: rows, fraud count and fraud rate; smallest band first."""
    agg = silver.groupBy(amount_band().alias("transaction_range")).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(_is_fraud()).alias("fraud_count"),
        F.min("amt").alias("_min_amt"))
    return agg.orderBy(F.col("_min_amt").asc_nulls_last()).select(
        "transaction_range", "total_transactions", "fraud_count",
        percent_2dp(F.col("fraud_count"), F.col("total_transactions")).alias("fraud_rate_pct"))


def merchant_monthly_fraud(silver: DataFrame) -> DataFrame:
    """Per merchant and month: rows, fraud count, fraud amount and fraud rate.

    Shows when a merchant's fraud rate rose. One aggregation, combined on the
    map side, so a merchant holding a large share of rows costs no skew.
    """
    agg = silver.groupBy("merchant", "transaction_year", "transaction_month").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(_is_fraud()).alias("fraud_count"),
        F.sum(F.when(_is_fraud(), cents("amt")).otherwise(F.lit(0))).alias("_loss"))
    return (agg.orderBy(F.col("merchant").asc_nulls_last(), F.col("transaction_year").asc_nulls_first(),
                        F.col("transaction_month").asc_nulls_first())
            .select("merchant", _month_year().alias("month_year"), "total_transactions", "fraud_count",
                    cents_to_double(F.coalesce(F.col("_loss"), F.lit(0).cast("long"))).alias("fraud_amount"),
                    percent_2dp(F.col("fraud_count"), F.col("total_transactions")).alias("fraud_rate_pct")))


def dq_status_counts(silver: DataFrame) -> DataFrame:
    return silver.groupBy("dq_status").agg(F.count(F.lit(1)).alias("total_records"))


def dq_status_share(silver: DataFrame) -> DataFrame:
    """Per quality status: rows and their share of all rows.

    The grand total is a window over the already grouped rows (one per
    status), so the single window partition holds a handful of rows.
    """
    counts = silver.groupBy("dq_status").agg(F.count(F.lit(1)).alias("record_count"))
    total = F.sum("record_count").over(Window.partitionBy())
    return counts.select("dq_status", "record_count",
                         percent_2dp(F.col("record_count"), total).alias("percentage"))


def transaction_trend(monthly: DataFrame) -> DataFrame:
    """Monthly count and amount, oldest first, the null month first."""
    return _by_month(monthly).select("transaction_year", "transaction_month",
                                     "total_transactions", "total_amount")


def top_fraud_segments(fraud: DataFrame, k: int = 10) -> DataFrame:
    """The k (category, state) rows with the most fraud."""
    return (fraud.orderBy(F.col("fraud_count").desc_nulls_last(),
                          F.col("category").asc_nulls_last(), F.col("state").asc_nulls_last())
            .limit(k).select("category", "state", "fraud_count", "fraud_percentage"))


def top_merchants(merchants: DataFrame, k: int = 10) -> DataFrame:
    """The k (merchant, category) rows with the highest revenue."""
    return (merchants.orderBy(F.col("total_revenue").desc_nulls_last(),
                              F.col("merchant").asc_nulls_last(), F.col("category").asc_nulls_last())
            .limit(k).select("merchant", "category", "total_revenue"))


def category_fraud_rate(silver: DataFrame, min_rows: int = 100, k: int = 10) -> DataFrame:
    """Categories with at least ``min_rows`` rows, by rounded fraud rate, top k."""
    agg = silver.groupBy("category").agg(
        F.count_if(_is_fraud()).alias("fraud_count"),
        F.count(F.lit(1)).alias("total_transactions"))
    ranked = (agg.filter(F.col("total_transactions") >= min_rows)
              .withColumn("fraud_rate_pct", percent_2dp(F.col("fraud_count"), F.col("total_transactions"))))
    return (ranked.orderBy(F.col("fraud_rate_pct").desc_nulls_last(), F.col("category").asc_nulls_last())
            .limit(k).select("category", "fraud_count", "total_transactions", "fraud_rate_pct"))


def category_fraud_loss(silver: DataFrame, k: int = 10) -> DataFrame:
    """Fraud rows only, per category: amount, count and average; top k by amount."""
    agg = silver.filter(_is_fraud()).groupBy("category").agg(
        F.sum(cents("amt")).alias("_cents"),
        F.count(F.lit(1)).alias("fraud_count"),
        F.count("amt").alias("_n_amt"))
    out = agg.select("category", cents_to_double(F.col("_cents")).alias("fraud_amount"), "fraud_count",
                     avg_cents(F.col("_cents"), F.col("fraud_count")).alias("avg_fraud_amount"))
    return (out.orderBy(F.col("fraud_amount").desc_nulls_last(), F.col("category").asc_nulls_last())
            .limit(k))


def high_risk_merchants(silver: DataFrame, min_rows: int = 50, k: int = 15) -> DataFrame:
    """Merchants with at least ``min_rows`` rows, by rounded fraud rate, top k."""
    agg = silver.groupBy("merchant").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(_is_fraud()).alias("fraud_transactions"),
        F.sum(cents("amt")).alias("_revenue"),
        F.sum(F.when(_is_fraud(), cents("amt")).otherwise(F.lit(0))).alias("_loss"))
    ranked = (agg.filter(F.col("total_transactions") >= min_rows)
              .withColumn("fraud_rate_pct", percent_2dp(F.col("fraud_transactions"),
                                                        F.col("total_transactions"))))
    top = (ranked.orderBy(F.col("fraud_rate_pct").desc_nulls_last(), F.col("merchant").asc_nulls_last())
           .limit(k))
    return top.select("merchant", "total_transactions", "fraud_transactions", "fraud_rate_pct",
                      currency_text(F.col("_revenue")).alias("total_revenue"),
                      currency_text(F.coalesce(F.col("_loss"), F.lit(0).cast("long"))).alias("fraud_loss"))


def sample_rows(df: DataFrame, n: int = 10, label: str | None = None) -> DataFrame:
    """Up to ``n`` rows of ``df``, led by a constant ``source`` column when labelled."""
    cols = ([F.lit(label).alias("source")] if label is not None else []) + [F.col(c) for c in df.columns]
    return df.limit(n).select(*cols)


def distinct_count(df: DataFrame, *columns: str, skip_nulls: bool = True, name: str = "n") -> DataFrame:
    """One row: the number of distinct values of ``columns``.

    A grouping by the columns (combined on the map side) followed by a
    count: one pruned scan per count and no row expansion, unlike several
    ``count(DISTINCT ...)`` in one aggregate.
    """
    source = df.select(*columns)
    if skip_nulls:
        for c in columns:
            source = source.filter(F.col(c).isNotNull())
    return source.groupBy(*columns).agg(F.lit(1).alias("_one")).agg(F.count(F.lit(1)).alias(name))


def unique_counts(silver: DataFrame) -> DataFrame:
    """Exact distinct cards, merchants and (merchant, category) pairs (nulls as values)."""
    from cardflow.operators.reconcile import side_by_side

    wide = side_by_side({
        "c": distinct_count(silver, "cc_num", name="unique_customers"),
        "m": distinct_count(silver, "merchant", name="unique_merchants"),
        "p": distinct_count(silver, "merchant", "category", skip_nulls=False,
                            name="unique_merchant_categories")})
    return wide.select(F.col("c_unique_customers").alias("unique_customers"),
                       F.col("m_unique_merchants").alias("unique_merchants"),
                       F.col("p_unique_merchant_categories").alias("unique_merchant_categories"))


def approx_unique_counts(silver: DataFrame, lg_k: int = 14) -> DataFrame:
    """HyperLogLog sketch estimates of the three distinct counts.

    ``lg_k = 14`` gives a relative standard error of about 0.8%. The
    sketches are object aggregates updated in O(1) per row and merged
    map-side, so the cost does not grow with the sketch size per row. A
    (merchant, category) pair is sketched through its length-prefixed
    encoding, so a null in either part is a value of its own.
    """
    # The sketch skips empty text, which is a merchant like any other, so the encoded name is counted.
    merchant = F.when(F.col("merchant").isNotNull(), encoded_value(F.col("merchant"), T.StringType(), "merchant"))
    pair = F.concat(encoded_value(F.col("merchant"), T.StringType(), "merchant"),
                    encoded_value(F.col("category"), T.StringType(), "category"))

    def estimate(col):
        return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)), F.lit(0)).cast("double")

    return silver.agg(estimate(F.col("cc_num")).alias("approx_customers"),
                      estimate(merchant).alias("approx_merchants"),
                      estimate(pair).alias("approx_merchant_categories"))


def headline_metrics(silver: DataFrame, monthly: DataFrame, merchants: DataFrame) -> DataFrame:
    """The one-row results table of a run."""
    base = silver.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.sum("is_fraud").cast("long").alias("fraud_transactions"),
        F.sum(cents("amt")).alias("_cents"),
        F.min(F.when(F.col("transaction_timestamp").isNotNull(),
                     F.struct("transaction_year", "transaction_month"))).alias("_first"),
        F.max(F.when(F.col("transaction_timestamp").isNotNull(),
                     F.struct("transaction_year", "transaction_month"))).alias("_last"),
    )
    peak = (monthly.filter(F.col("transaction_year").isNotNull())
            .orderBy(F.col("total_amount").desc_nulls_last(), F.col("transaction_year").asc(),
                     F.col("transaction_month").asc()).limit(1)
            .select(F.concat(F.col("transaction_year").cast("string"), F.lit("-"),
                             F.lpad(F.col("transaction_month").cast("string"), 2, "0")).alias("peak_month"),
                    F.col("total_amount").alias("peak_month_amount")))
    top = (merchants.orderBy(F.col("total_revenue").desc_nulls_last(), F.col("merchant").asc_nulls_last(),
                             F.col("category").asc_nulls_last()).limit(1)
           .select(F.col("merchant").alias("top_merchant"),
                   F.col("total_revenue").alias("top_merchant_revenue")))

    def ym(c):
        return F.concat(F.col(c + ".transaction_year").cast("string"), F.lit("-"),
                        F.lpad(F.col(c + ".transaction_month").cast("string"), 2, "0"))

    row = base.select(
        "total_records", "fraud_transactions",
        percent_2dp(F.coalesce(F.col("fraud_transactions"), F.lit(0)), F.col("total_records")).alias("fraud_pct"),
        cents_to_double(F.col("_cents")).alias("total_amount"),
        ym("_first").alias("first_month"), ym("_last").alias("last_month"))
    # Frames of at most one row each, folded into one row without a join.
    from cardflow.operators.reconcile import side_by_side

    wide = side_by_side({"base": row, "peak": peak, "top": top,
                         "cards": distinct_count(silver, "cc_num", name="unique_customers"),
                         "merchants": distinct_count(silver, "merchant", name="unique_merchants")})
    b = lambda c: F.col(f"base_{c}").alias(c)
    return wide.select(b("total_records"), b("fraud_transactions"), b("fraud_pct"), b("total_amount"),
                       F.col("cards_unique_customers").alias("unique_customers"),
                       F.col("merchants_unique_merchants").alias("unique_merchants"),
                       b("first_month"), b("last_month"),
                       *[F.col(f"peak_{c}").alias(c) for c in peak.columns],
                       *[F.col(f"top_{c}").alias(c) for c in top.columns])
