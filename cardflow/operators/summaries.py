"""Gold summary tables computed from the silver layer.

Counts are rows; amounts are exact sums of cents rounded to the cent; an
average is that sum over the number of non-null amounts, rounded half up;
fraud counts sum the label, ignoring nulls (null when every label is null).
Null grouping values form their own group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.functions.money import avg_cents, cents, cents_to_double, percent_2dp

MONTH_KEYS = ("transaction_year", "transaction_month")
#: Columns of the cleaned layer that the monthly summary reads.
MONTHLY_COLUMNS = (*MONTH_KEYS, "amt", "is_fraud")
CUSTOMER_KEYS = ("cc_num", "first", "last", "gender", "state")
MERCHANT_KEYS = ("merchant", "category")
SEGMENT_KEYS = ("category", "state")


def _totals(df: DataFrame, keys, count_name, total_name, avg_name, fraud_name) -> DataFrame:
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name),
        F.sum(cents("amt")).alias("_cents"),
        F.count("amt").alias("_n_amt"),
        F.sum("is_fraud").cast("long").alias(fraud_name),
    )
    return agg.select(
        *keys, count_name,
        cents_to_double(F.col("_cents")).alias(total_name),
        avg_cents(F.col("_cents"), F.col("_n_amt")).alias(avg_name),
        fraud_name,
    )


def monthly_summary(silver: DataFrame) -> DataFrame:
    """Per (year, month): transactions, amount, average amount, fraud count."""
    return _totals(silver, MONTH_KEYS, "total_transactions", "total_amount",
                   "avg_transaction_amount", "fraud_transactions")


def customer_summary(silver: DataFrame) -> DataFrame:
    """Per card holder as stored (card, names, gender, state): totals and fraud."""
    return _totals(silver, CUSTOMER_KEYS, "total_transactions", "total_spent",
                   "avg_spent", "fraud_transaction_count")


def merchant_summary(silver: DataFrame) -> DataFrame:
    """Per (merchant, category) as stored: totals, average and fraud."""
    return _totals(silver, MERCHANT_KEYS, "total_transactions", "total_revenue",
                   "avg_transaction", "fraud_transactions")


def fraud_summary(silver: DataFrame) -> DataFrame:
    """Per (category, state): rows, fraud count, fraud percentage and amount."""
    agg = silver.groupBy(*SEGMENT_KEYS).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("is_fraud").cast("long").alias("fraud_count"),
        F.sum(cents("amt")).alias("_cents"),
    )
    return agg.select(
        *SEGMENT_KEYS, "total_transactions", "fraud_count",
        percent_2dp(F.col("fraud_count"), F.col("total_transactions")).alias("fraud_percentage"),
        cents_to_double(F.col("_cents")).alias("total_transaction_amount"),
    )


def category_totals(silver: DataFrame) -> DataFrame:
    """Per category: rows and amount, largest amount first (ties by category)."""
    agg = silver.groupBy("category").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum(cents("amt")).alias("_cents"),
    )
    return (agg.select("category", "total_transactions",
                       cents_to_double(F.col("_cents")).alias("total_amount"))
            .orderBy(F.col("total_amount").desc_nulls_last(), F.col("category").asc_nulls_last()))


GOLD_TABLES = {
    "monthly_summary": monthly_summary,
    "customer_summary": customer_summary,
    "merchant_summary": merchant_summary,
    "fraud_summary": fraud_summary,
}
