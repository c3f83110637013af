"""Purchases seen in the light of others: what a card did just before, purchases counted twice, and where cards were stolen."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardflow.functions.money import cents, cents_to_double

DAY = 86_400
#: A card's transactions are handled in stretches of this many days, so that a very busy card is spread over tasks.
STRETCH_DAYS = 7
EARTH_KM = 6_371


def distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance of two places given in degrees."""
    def half_sine(a: Column, b: Column) -> Column:
        return F.pow(F.sin(F.radians(a - b) / 2), F.lit(2))

    chord = half_sine(lat, other_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half_sine(lon, other_lon)
    # Rounding can carry the chord of opposite places just past 1.
    return 2 * EARTH_KM * F.asin(F.sqrt(F.when(chord > 1, 1.0).otherwise(chord)))


def card_activity(silver: DataFrame, stretch_days: int = STRETCH_DAYS) -> DataFrame:
    """For each transaction, what its card did before: ``txns_24h``, ``amount_24h``, ``seconds_since_last``, ``km_since_last``.

    Only strictly earlier transactions count, those exactly 24 hours older
    included. The distance is to the place of the latest earlier one with
    coordinates; of several at that time, the one with the smallest
    ``trans_num``. It is null if either place is unknown. Transactions
    without a time have no activity, and are part of none.

    Time is cut into stretches. The last day of each is repeated in the next,
    and what is known from before that day comes from one summary row per card
    and stretch. Sums over 24 hours are differences of running sums,
    so a card's cost grows in proportion to its transactions.
    """
    second = F.unix_timestamp("transaction_timestamp")
    length = stretch_days * DAY
    rows = (silver.select("trans_num", "cc_num", "transaction_timestamp", "amt", "merch_lat", "merch_long", second.alias("second"))
            .withColumn("place", F.when(F.col("merch_lat").isNotNull() & F.col("merch_long").isNotNull(), F.struct("merch_lat", "merch_long")))
            .withColumn("stretch", F.floor(F.col("second") / length)))
    timed = rows.where("second is not null")

    moments = timed.groupBy("cc_num", "stretch", "second").agg(
        F.min(F.when(F.col("place").isNotNull(), F.struct("trans_num", "place")))["place"].alias("place"))
    seen = moments.groupBy("cc_num", "stretch").agg(
        F.max("second").alias("last"), F.max(F.when(F.col("place").isNotNull(), F.struct("second", "place"))).alias("stop"))
    earlier = Window.partitionBy("cc_num").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    seen = seen.select("cc_num", "stretch", F.max("last").over(earlier).alias("known_last"), F.max("stop").over(earlier).alias("known_stop"))

    guests = timed.where(F.col("second") >= (F.col("stretch") + 1) * length - DAY).withColumn("stretch", F.col("stretch") + 1)
    both = timed.withColumn("own", F.lit(True)).unionByName(guests.withColumn("own", F.lit(False)))
    same_time = Window.partitionBy("cc_num", "stretch", "second").orderBy(F.col("place").isNull(), "trans_num")
    both = both.withColumn("stop", F.when(F.col("place").isNotNull() & (F.row_number().over(same_time) == 1), F.struct("second", "place")))
    by_time = Window.partitionBy("cc_num", "stretch").orderBy("second")
    before, day_before = (by_time.rangeBetween(Window.unboundedPreceding, -gap) for gap in (1, DAY + 1))

    def of_day(value: Column) -> Column:
        return F.coalesce(F.sum(value).over(before), F.lit(0)) - F.coalesce(F.sum(value).over(day_before), F.lit(0))

    both = (both.withColumn("txns_24h", of_day(F.lit(1))).withColumn("cents_24h", of_day(cents("amt")))
            .withColumn("last", F.max("second").over(before)).withColumn("last_stop", F.max("stop").over(before)))
    found = both.where("own").join(seen, ["cc_num", "stretch"])
    at = F.coalesce("last_stop", "known_stop")["place"]
    columns = ("trans_num", "cc_num", "transaction_timestamp")
    active = found.select(
        *columns, F.col("txns_24h").cast("long").alias("txns_24h"), cents_to_double(F.col("cents_24h")).alias("amount_24h"),
        (F.col("second") - F.coalesce("last", "known_last")).alias("seconds_since_last"),
        distance_km(F.col("merch_lat"), F.col("merch_long"), at["merch_lat"], at["merch_long"]).alias("km_since_last"))
    untimed = rows.where("second is null").select(
        *columns, *[F.lit(None).cast(active.schema[c].dataType).alias(c) for c in active.columns[3:]])
    return active.unionByName(untimed)


def double_counted_purchases(silver: DataFrame) -> DataFrame:
    """Purchases that several transaction keys hold, with what the surplus keys add to the totals.

    Rows are one purchase if card, time, amount and merchant agree, whatever
    their keys. Spaces around the merchant don't matter, and rows without a
    merchant agree with each other. Rows without a time match nothing.
    """
    same = silver.where(F.col("transaction_timestamp").isNotNull()).groupBy(
        "cc_num", "transaction_timestamp", F.trim("merchant").alias("merchant"), "amt")
    found = same.agg(F.count("*").alias("copies"), F.sort_array(F.collect_list("trans_num")).alias("trans_nums")).where("copies > 1")
    return found.select("cc_num", "transaction_timestamp", "merchant", "amt", "copies",
                        F.round(F.col("amt") * (F.col("copies") - 1), 2).alias("excess_amount"), "trans_nums")


def compromise_points(silver: DataFrame, days: int = 30) -> DataFrame:
    """Per merchant, how many purchases came within ``days`` before their card's first fraud, against the average of all merchants.

    ``lift`` is that share of the merchant's purchases over the share among all. What a
    card does from its first fraud on does not count, nor do rows without a
    time or merchant. Spaces around the merchant don't matter.

    Purchases are summed per merchant and card before they meet in a merchant,
    so a merchant with very many of them costs one row per card.
    """
    timed = silver.where("transaction_timestamp is not null")
    frauds = timed.where("is_fraud = 1").groupBy("cc_num").agg(F.min("transaction_timestamp").alias("first_fraud"))
    left = F.unix_micros("first_fraud") - F.unix_micros("transaction_timestamp")
    per_card = (timed.select("cc_num", "transaction_timestamp", F.trim("merchant").alias("merchant")).where("merchant != ''")
                .join(frauds, "cc_num", "left").where("first_fraud is null or transaction_timestamp < first_fraud")
                .groupBy("merchant", "cc_num").agg(F.count("*").alias("n"), F.count_if(left <= days * DAY * 1_000_000).alias("soon")))
    merchants = per_card.groupBy("merchant").agg(
        F.sum("n").alias("purchases"), F.sum("soon").alias("before_fraud"), F.count_if(F.col("soon") > 0).alias("cards_before_fraud"))
    usual = merchants.agg(F.nullif(F.sum("before_fraud") / F.sum("purchases"), F.lit(0.0)).alias("usual"))
    return merchants.join(F.broadcast(usual)).select(
        "merchant", "purchases", "before_fraud", "cards_before_fraud", (F.col("before_fraud") / F.col("purchases") / F.col("usual")).alias("lift"))
