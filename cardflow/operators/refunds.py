"""Refunds, which cleaning drops, matched with the purchases they pay back."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardflow.functions.money import cents
from cardflow.operators.cleanse import derive_silver_columns, drop_null_keys, latest_copies

#: Amounts are compared bit by bit, over this many bits of their cents.
AMOUNT_BITS = 48
#: Level at which a refund meets purchases of just its amount.
EXACT = -1


def match_refunds(bronze: DataFrame, silver: DataFrame, as_of: date | str) -> DataFrame:
    """One row per refund with the purchase that it most likely reverses, null if there is none.

    A purchase qualifies with the same card and merchant, a time not after the
    refund's, and at least its amount. One of just that amount comes first, then
    the latest, then the smallest ``trans_num``. Spaces around the merchant
    don't matter; a refund without a merchant or time matches nothing.

    Pairs of refunds and purchases are never formed. A number x exceeds m
    if at one bit x has 1, m has 0, and all higher bits agree. So a purchase
    is listed once for each 1 in its amount, a refund looks once at each 0 in
    the amount just below its own, and the latest purchase of a list is read off in
    order of time.
    """
    refunds = derive_silver_columns(latest_copies(drop_null_keys(bronze)), as_of).where("amt < 0").select(
        "trans_num", "cc_num", F.col("transaction_timestamp").alias("refund_timestamp"), (-F.col("amt")).alias("refund_amount"),
        F.trim("merchant").alias("shop"))
    asking = refunds.where("shop is not null and refund_timestamp is not null")
    bought = silver.join(asking.select("cc_num", "shop").distinct(), [
        silver["cc_num"] == asking["cc_num"], F.trim(silver["merchant"]) == asking["shop"]], "left_semi")

    def listed(rows: DataFrame, amount, has_bit: int) -> DataFrame:
        level = F.explode(F.concat(F.array(F.lit(EXACT)), F.sequence(F.lit(0), F.lit(AMOUNT_BITS - 1))))
        rows = rows.withColumn("bits", amount).withColumn("level", level)
        higher = F.call_function("shiftright", F.col("bits"), F.greatest("level", F.lit(0)))
        # At a bit's level a refund asks for the number with that bit set; at the exact level for its own amount.
        asked = F.when(F.col("level") == EXACT, F.col("bits") + 1 - has_bit).otherwise(higher.bitwiseOR(F.lit(1).cast("long")))
        return rows.withColumn("node", asked).where((F.col("level") == EXACT) | (higher % 2 == has_bit))

    purchase = F.struct("trans_num", F.col("transaction_timestamp").alias("at"), "amt")
    lists = listed(bought.where("transaction_timestamp is not null").select(
        "cc_num", F.trim("merchant").alias("shop"), F.col("transaction_timestamp").alias("time"), purchase.alias("purchase"),
        F.lit(None).cast("string").alias("refund"), "amt"), cents("amt"), 1)
    asks = listed(asking.select("cc_num", "shop", F.col("refund_timestamp").alias("time"), F.lit(None).cast(
        lists.schema["purchase"].dataType).alias("purchase"), F.col("trans_num").alias("refund"), F.col("refund_amount").alias("amt")),
        cents("amt") - 1, 0)
    by_time = Window.partitionBy("cc_num", "shop", "level", "node").orderBy(
        "time", F.col("refund").isNotNull(), F.desc("purchase.trans_num")).rowsBetween(Window.unboundedPreceding, 0)
    found = (lists.unionByName(asks).withColumn("latest", F.last("purchase", ignorenulls=True).over(by_time))
             .where("refund is not null and latest is not null"))
    order = F.struct(F.col("level") != EXACT, -F.unix_micros("latest.at"), "latest.trans_num")
    best = found.groupBy("refund").agg(F.min_by("latest", order).alias("best"))
    return refunds.join(best, F.col("trans_num") == F.col("refund"), "left").select(
        "trans_num", "cc_num", "refund_timestamp", "refund_amount", F.col("best.trans_num").alias("purchase_trans_num"),
        F.col("best.at").alias("purchase_timestamp"), F.col("best.amt").alias("purchase_amount"))
