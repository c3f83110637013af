"""A copy of the cleaned layer for people who must not learn who the card holders are."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Cards that must share traits for them to be shown.
MIN_CARDS = 5
TRAITS = ("state", "gender", "birth_decade")
HASH_BLOCK = 64


def keyed_hash(message: Column, key: bytes) -> Column:
    """HMAC-SHA256 of a text as lower-case hex."""
    key = (hashlib.sha256(key).digest() if len(key) > HASH_BLOCK else key).ljust(HASH_BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message.cast("binary")), 256))), 256)


def shown_traits(silver: DataFrame, min_cards: int = MIN_CARDS) -> DataFrame:
    """Per card the traits of its holder that at least ``min_cards`` cards share, others null.

    A card's traits are those of its latest transaction, one without a time
    being the oldest, ties going to the smallest ``trans_num``. Cards that
    share all three with too few others leave out the state. If too few of
    these agree in the rest, all three are null.
    """
    order = F.struct(F.coalesce(-F.unix_micros("transaction_timestamp"), F.lit(2**63 - 1)), "trans_num")
    decade = (F.floor(F.year("dob") / 10) * 10).cast("int")
    latest = F.min_by(F.struct("state", "gender", decade.alias("birth_decade")), order)
    cards = silver.groupBy("cc_num").agg(latest.alias("traits")).select("cc_num", "traits.*")
    # Groups of traits are few, so they are counted apart instead of gathering their cards.
    groups = cards.groupBy(*TRAITS).agg(F.count("*").alias("cards"))
    rare = F.col("cards") < min_cards
    fewer = groups.where(rare).groupBy("gender", "birth_decade").agg((F.sum("cards") >= min_cards).alias("enough"))
    shown = groups.alias("g").join(fewer.alias("f"), F.expr("g.gender <=> f.gender and g.birth_decade <=> f.birth_decade"), "left").select(
        *[F.col(f"g.{c}").alias(f"own_{c}") for c in TRAITS], F.when(~rare, F.col("g.state")).alias("state"),
        *[F.when(~rare | F.col("enough"), F.col(f"g.{c}")).alias(c) for c in TRAITS[1:]])
    same = [F.col(f"c.{c}").eqNullSafe(F.col(f"own_{c}")) for c in TRAITS]
    return cards.alias("c").join(shown.alias("s"), same).select("cc_num", *[f"s.{c}" for c in TRAITS])


def anonymous_copy(silver: DataFrame, key: bytes, min_cards: int = MIN_CARDS) -> DataFrame:
    """Transactions with a token for the card and only those traits of its holder that enough cards share.

    The same ``key`` gives the same tokens again; without it they cannot be
    worked out from card numbers.
    """
    traits = shown_traits(silver, min_cards)
    day = F.make_date("transaction_year", "transaction_month", "transaction_day")
    rows = silver.select("cc_num", day.alias("transaction_date"), "merchant", "category", "amt", "is_fraud")
    return rows.join(traits, "cc_num").select(
        keyed_hash(F.col("cc_num").cast("string"), key).alias("card_token"), "transaction_date", "merchant", "category", "amt", "is_fraud", *TRAITS)
