"""Cleaning the raw layer into the silver layer, and accounting for what it drops.

Order of the steps: rows with a null key are dropped; one row survives per
``trans_num`` (latest ``ingestion_timestamp`` with null oldest, then the
greatest ``source_file``, then the remaining columns so the pick is
deterministic); descriptive text is re-cased; the transaction time is
parsed as UTC; date parts and age are derived; rows with ``amt <= 0`` or an
age of 18 or less are dropped (a null fails); ``dq_status`` flags a null
amount or merchant.

The survivor is taken with ``row_number() = 1`` over the key window. Spark
plans that as a partial ``WindowGroupLimit`` before the shuffle, so each
map task forwards at most one row per key and a hot key cannot flood one
reducer. Rows of keys that occur once need no window and are not shuffled
(split_repeated); row_accounting counts these same survivors. The flags of single rows
(flag_duplicates, rejected_rows) use the same order through a grouped ``max``
of a struct, which is partially aggregated on the map side as well.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardflow.functions.money import cents, cents_to_double, int_div
from cardflow.functions.text import TITLE_COLUMNS, UPPER_COLUMNS, title_case, upper_case
from cardflow.functions.timeparse import normalized_time_text, parse_utc_timestamp
from cardflow.schemas import SILVER_COLUMNS

KEY = "trans_num"
ORDER_LEAD = ("ingestion_timestamp", "source_file")
REJECT_REASONS = ("null_key", "duplicate", "bad_amount", "bad_age")
OUTCOMES = REJECT_REASONS + ("kept",)
MIN_AGE_EXCLUSIVE = 18
DAYS_PER_YEAR = 365
# Most identical copies one task expands back into rows (see annotate_copies).
CHUNK_ROWS = 100_000
# Most keys that are sent to every task (see split_repeated and among).
LISTED_KEYS = 3_000_000


def survivor_columns(columns: list[str], key: str = KEY) -> list[str]:
    """Columns in survivor-order priority: lineage time, file, then the rest."""
    rest = [c for c in columns if c not in ORDER_LEAD and c != key]
    return [c for c in ORDER_LEAD if c in columns] + rest


def survivor_order(columns: list[str], key: str = KEY) -> list[Column]:
    """Descending sort with nulls last: the first row is the survivor."""
    return [F.col(c).desc_nulls_last() for c in survivor_columns(columns, key)]


def drop_null_keys(df: DataFrame, key: str = KEY) -> DataFrame:
    return df.filter(F.col(key).isNotNull())


def dedup_by_key(df: DataFrame, key: str = KEY) -> DataFrame:
    """One row per key: the latest copy under the survivor order."""
    w = Window.partitionBy(key).orderBy(*survivor_order(df.columns, key))
    return df.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


def split_repeated(df: DataFrame, key: str = KEY) -> tuple[DataFrame | None, DataFrame]:
    """Rows whose key occurs once, and all others.

    Only the others have to meet rows of the same key, so only they need a
    shuffle; finding them shuffles no more than hashes of keys. Keys with the
    same hash count as repeated, which costs a little and changes nothing.
    If more keys repeat than every task can list, all rows are among the others.
    """
    repeated = (df.groupBy(F.xxhash64(key).alias("_hash")).agg(F.count(F.lit(1)).alias("_rows"))
                .where("_rows > 1").select("_hash"))
    if repeated.count() > LISTED_KEYS:
        return None, df
    hashed = df.withColumn("_hash", F.xxhash64(key))
    once, others = (hashed.join(F.broadcast(repeated), "_hash", how).drop("_hash") for how in ("left_anti", "left_semi"))
    return once, others


def among(df: DataFrame, keys: DataFrame, key: str = KEY) -> DataFrame:
    """Rows of ``df`` whose key is in ``keys``; ``df`` is shuffled only if there are more than every task can list."""
    return df.join(F.broadcast(keys) if keys.count() <= LISTED_KEYS else keys, key, "left_semi")


def latest_copies(df: DataFrame, key: str = KEY) -> DataFrame:
    """As ``dedup_by_key``, for large tables: rows of keys that occur once are not shuffled."""
    once, others = split_repeated(df, key)
    latest = dedup_by_key(others, key)
    return latest if once is None else once.unionByName(latest)


def standardize_case(df: DataFrame, upper=UPPER_COLUMNS, title=TITLE_COLUMNS) -> DataFrame:
    """Upper-case and title-case the descriptive columns in place; no trimming."""
    changes = {c: upper_case(F.col(c)) for c in upper if c in df.columns}
    changes.update({c: title_case(F.col(c)) for c in title if c in df.columns})
    return df.withColumns(changes)


def parse_timestamp(df: DataFrame, src: str = "trans_date_trans_time",
                    dst: str = "transaction_timestamp") -> DataFrame:
    """Adds the parsed UTC time; the source text is kept."""
    return df.withColumn(dst, parse_utc_timestamp(F.col(src)))


def add_date_parts(df: DataFrame, src: str = "trans_date_trans_time") -> DataFrame:
    """Year, month and day of the parsed time, read from the validated text (UTC)."""
    norm = normalized_time_text(F.col(src))
    ok = F.col("transaction_timestamp").isNotNull()
    return df.withColumns({
        "transaction_year": F.when(ok, F.substring(norm, 1, 4).cast("int")),
        "transaction_month": F.when(ok, F.substring(norm, 6, 2).cast("int")),
        "transaction_day": F.when(ok, F.substring(norm, 9, 2).cast("int")),
    })


def age_years(dob: Column, as_of: date | str) -> Column:
    """Whole 365-day periods from birth to ``as_of``."""
    return F.floor(F.datediff(F.lit(as_of).cast("date"), dob) / F.lit(DAYS_PER_YEAR)).cast("long")


def add_age(df: DataFrame, as_of: date | str, dob: str = "dob") -> DataFrame:
    return df.withColumn("customer_age", age_years(F.col(dob), as_of))


def valid_row() -> Column:
    """The validity rule: positive amount and an age above 18; a null fails."""
    return F.coalesce((F.col("amt") > 0) & (F.col("customer_age") > MIN_AGE_EXCLUSIVE), F.lit(False))


def filter_valid(df: DataFrame) -> DataFrame:
    return df.filter(valid_row())


def flag_quality(df: DataFrame, required=("amt", "merchant")) -> DataFrame:
    """``dq_status`` is FAILED when a required value is null, else PASSED."""
    any_null = F.lit(False)
    for c in required:
        any_null = any_null | F.col(c).isNull()
    return df.withColumn("dq_status", F.when(any_null, "FAILED").otherwise("PASSED"))


def derive_silver_columns(df: DataFrame, as_of: date | str) -> DataFrame:
    """Re-casing and derived columns of one surviving raw row (no filtering)."""
    out = standardize_case(df)
    out = parse_timestamp(out)
    out = add_date_parts(out)
    out = add_age(out, as_of)
    return flag_quality(out)


def build_silver(bronze: DataFrame, as_of: date | str) -> DataFrame:
    """The silver layer: one valid, standardised row per transaction key."""
    survivors = latest_copies(drop_null_keys(bronze))
    cleaned = filter_valid(derive_silver_columns(survivors, as_of))
    return cleaned.select(*SILVER_COLUMNS)


def _copy_groups(bronze: DataFrame, key: str = KEY) -> DataFrame:
    """Identical raw rows collapsed to one with their multiplicity ``_copies``."""
    return bronze.groupBy(*bronze.columns).agg(F.count(F.lit(1)).alias("_copies"))


def _chunks(copies: Column, chunk_rows: int) -> Column:
    """Chunk numbers 0..ceil(copies / chunk_rows) - 1 of a group of copies."""
    last = int_div(copies.cast("long") - 1, F.lit(chunk_rows).cast("long"))
    return F.explode(F.sequence(F.lit(0).cast("long"), last))


def annotate_copies(bronze: DataFrame, key: str = KEY, chunk_rows: int | None = None) -> DataFrame:
    """Distinct raw rows with ``_copies``, ``copy_count`` and ``_best`` (is the survivor).

    Exact copies are collapsed first and keys are summarised with a grouped
    ``max`` of the survivor-order struct; both aggregate partially on the map
    side, and the join back is a sort-merge join that AQE splits when one key
    holds many distinct rows.

    With ``chunk_rows``, a group of more than ``chunk_rows`` identical rows is
    split into chunks (``_chunk``) before the join: the key summary is
    repeated once per chunk of the key's largest group and the join matches
    on (key, chunk), so the chunks of a hot group hash to different tasks and
    no task expands more than ``chunk_rows`` copies. Nearly every row has one
    chunk, so this costs no extra shuffle.
    """
    cols = list(bronze.columns)
    groups = _copy_groups(bronze, key)
    order_cols = survivor_columns(cols, key)
    order_struct = F.struct(*[F.col(c) for c in order_cols])
    per_key = groups.groupBy(F.col(key).alias("_key")).agg(
        F.sum("_copies").alias("copy_count"),
        F.max(order_struct).alias("_top"),
        F.max("_copies").alias("_largest"),
    )
    match = F.col(key).eqNullSafe(F.col("_key"))
    if chunk_rows is not None:
        groups = groups.withColumn("_chunk", _chunks(F.col("_copies"), chunk_rows))
        per_key = per_key.withColumn("_key_chunk", _chunks(F.col("_largest"), chunk_rows))
        match = match & (F.col("_chunk") == F.col("_key_chunk"))
    joined = groups.join(per_key, on=match, how="inner").drop("_key", "_key_chunk", "_largest")
    best = F.col(key).isNotNull() & (order_struct == F.col("_top"))
    return joined.withColumn("_best", best).drop("_top")


def _expand(annotated: DataFrame, chunk_rows: int) -> DataFrame:
    """One output row per raw row (``_copy`` numbers them from 1), chunk by chunk."""
    start = F.col("_chunk") * F.lit(chunk_rows) + 1
    end = F.least(F.col("_chunk") * F.lit(chunk_rows) + F.lit(chunk_rows), F.col("_copies"))
    return annotated.withColumn("_copy", F.explode(F.sequence(start.cast("long"), end.cast("long"))))


def flag_duplicates(bronze: DataFrame, key: str = KEY, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Every raw row plus ``copy_count`` and ``is_surplus``; one non-surplus row per key.

    Rows without a key are copies of none: they are counted together, take no
    part in the join, and are never surplus.
    """
    cols = bronze.columns
    once, others = split_repeated(drop_null_keys(bronze, key), key)
    rows = _expand(annotate_copies(others, key, chunk_rows), chunk_rows)
    flagged = rows.select(*cols, F.col("copy_count").cast("long").alias("copy_count"),
                          (~(F.col("_best") & (F.col("_copy") == 1))).alias("is_surplus"))
    if once is not None:
        flagged = flagged.unionByName(once.select(*cols, F.lit(1).cast("long").alias("copy_count"), F.lit(False).alias("is_surplus")))
    keyless = bronze.filter(F.col(key).isNull())
    number = keyless.agg(F.count(F.lit(1))).scalar()
    return flagged.unionByName(keyless.select(*cols, number.alias("copy_count"),
                                              F.lit(False).alias("is_surplus")))


def _survivor_outcome(as_of: date | str) -> Column:
    """What the validity rule makes of a surviving row."""
    age = age_years(F.col("dob"), as_of)
    return (F.when(~F.coalesce(F.col("amt") > 0, F.lit(False)), "bad_amount")
            .when(~F.coalesce(age > MIN_AGE_EXCLUSIVE, F.lit(False)), "bad_age")
            .otherwise("kept"))


def classify_rows(bronze: DataFrame, as_of: date | str, key: str = KEY,
                  chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Every raw row with ``outcome``: the first reject reason that applies, else 'kept'."""
    cols = bronze.columns
    once, others = split_repeated(drop_null_keys(bronze, key), key)
    rows = _expand(annotate_copies(others, key, chunk_rows), chunk_rows)
    surplus = ~(F.col("_best") & (F.col("_copy") == 1))
    outcome = F.when(surplus, "duplicate").otherwise(_survivor_outcome(as_of))
    keyless = bronze.filter(F.col(key).isNull())
    classified = rows.select(*cols, outcome.alias("outcome"))
    if once is not None:
        classified = classified.unionByName(once.select(*cols, _survivor_outcome(as_of).alias("outcome")))
    return (classified
            .unionByName(keyless.select(*cols, F.lit("null_key").alias("outcome"))))


def rejected_rows(bronze: DataFrame, as_of: date | str, key: str = KEY,
                  chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Raw rows the silver layer does not keep, with ``reject_reason``."""
    classified = classify_rows(bronze, as_of, key, chunk_rows)
    return (classified.filter(F.col("outcome") != "kept")
            .withColumnRenamed("outcome", "reject_reason"))


def row_accounting(bronze: DataFrame, as_of: date | str, key: str = KEY) -> DataFrame:
    """Rows and amount per outcome; all five outcomes present, in a fixed order.

    Duplicates are what the survivors leave of all rows with a key, so the
    only rows shuffled are one per key and map task, and nothing is joined
    back to the raw rows.
    """
    totals = [F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(cents("amt")), F.lit(0).cast("long")).alias("c")]
    raw = bronze.groupBy(F.when(F.col(key).isNull(), "null_key").otherwise("duplicate").alias("outcome")).agg(*totals)
    judged = (latest_copies(drop_null_keys(bronze, key), key)
              .groupBy(_survivor_outcome(as_of).alias("outcome")).agg(*totals))
    moved = judged.select(F.inline(F.array(
        F.struct("outcome", "n", "c"),
        F.struct(F.lit("duplicate").alias("outcome"), (-F.col("n")).alias("n"), (-F.col("c")).alias("c")))))
    sums = raw.unionByName(moved).groupBy("outcome").agg(F.sum("n").alias("row_count"), F.sum("c").alias("cents"))
    spark = bronze.sparkSession
    frame = spark.createDataFrame([(o, i) for i, o in enumerate(OUTCOMES)], "outcome string, _pos int")
    out = F.broadcast(frame).join(sums, on="outcome", how="left")
    return out.orderBy("_pos").select(
        "outcome",
        F.coalesce(F.col("row_count"), F.lit(0).cast("long")).alias("row_count"),
        cents_to_double(F.coalesce(F.col("cents"), F.lit(0).cast("long"))).alias("total_amount"),
    )
