"""Data-quality views of how transactions arrive and who holds a card."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardflow.functions.money import percent_2dp
from cardflow.functions.timeparse import parse_utc_timestamp, utc_date
from cardflow.session import shared_dir


def late_arrivals(bronze: DataFrame) -> DataFrame:
    """Per load batch: rows, rows whose transaction time precedes the previous batch's landing.

    A late row makes the merge rewrite an older month, so the share of late
    rows per batch sizes the merge's work. Batches are summarised first (one
    row each) and the previous batch's landing time is a window over those
    summary rows, in batch order; the summary is kept once and joined back
    as a size-checked broadcast.
    """
    batched = bronze.filter(F.col("batch_id").isNotNull())
    per_batch = batched.groupBy("batch_id").agg(F.max("ingestion_timestamp").alias("_landed"))
    ordered = Window.orderBy("batch_id")
    shared_dir(bronze.sparkSession)
    prev = per_batch.select("batch_id", F.lag("_landed").over(ordered).alias("_prev_landed")).checkpoint()
    ts = parse_utc_timestamp(F.col("trans_date_trans_time"))
    late = ts < F.col("_prev_landed")
    rows = batched.join(prev, "batch_id").select("batch_id", ts.alias("_ts"), late.alias("_late"))
    agg = rows.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("_late")).alias("late_rows"),
        F.min(F.when(F.col("_late"), F.col("_ts"))).alias("_oldest"))
    oldest = F.date_format(utc_date(F.col("_oldest")), "yyyy-MM")
    return agg.orderBy("batch_id").select(
        "batch_id", "total_rows", "late_rows",
        percent_2dp(F.col("late_rows"), F.col("total_rows")).alias("late_pct"),
        oldest.alias("oldest_late_month"))


def card_holder_drift(silver: DataFrame) -> DataFrame:
    """Cards held under more than one (first, last, gender, state) variant.

    Such a card gives several rows in the customer summary. Variants are
    counted per card after a first grouping by card and variant, so the
    per-card step sees one row per variant, never the card's transactions.
    """
    variants = silver.groupBy("cc_num", "first", "last", "gender", "state").agg(
        F.count(F.lit(1)).alias("n"))
    per_card = variants.groupBy("cc_num").agg(
        F.count(F.lit(1)).alias("holder_variants"),
        F.sum("n").alias("total_transactions"),
        F.array_join(F.array_sort(F.collect_set("state")), ",").alias("states"))
    return per_card.filter(F.col("holder_variants") > 1)


def volume_gaps(silver: DataFrame, weeks: int = 8) -> DataFrame:
    """Transactions of every day, and whether they are less than half of what the weekday usually brings.

    A row on each day from the first transaction to the last, days without any
    included. ``usual_transactions`` is the median of the same weekday in the
    ``weeks`` before, null where these begin before the first day. Later days
    never change a day's row. Only one row per day is joined and sorted.
    """
    day = F.make_date("transaction_year", "transaction_month", "transaction_day")
    held = silver.where("transaction_timestamp is not null").groupBy(day.alias("day")).agg(F.count("*").alias("n"))
    days = held.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null").select(
        F.explode(F.sequence("first", "last")).alias("transaction_date"))
    volume = days.join(held, F.col("day") == F.col("transaction_date"), "left").select(
        "transaction_date", F.coalesce("n", F.lit(0)).cast("long").alias("transactions"))
    weekday = Window.partitionBy(F.dayofweek("transaction_date")).orderBy("transaction_date").rowsBetween(-weeks, -1)
    before = F.sort_array(F.collect_list("transactions").over(weekday))
    usual = F.when(F.size(before) == weeks, (before[(weeks - 1) // 2] + before[weeks // 2]) / 2)
    return volume.withColumn("usual_transactions", usual).withColumn("is_short", F.col("transactions") < F.col("usual_transactions") / 2)
