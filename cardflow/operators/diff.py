"""Content comparison of two layers: table fingerprints and per-key differences.

The source (raw) side is compared after the same re-casing the cleaning
step applies, over the landed transaction columns only, so a row that the
cleaning step kept unchanged hashes the same on both sides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.functions.encode import fingerprint_sum, row_hash_column
from cardflow.operators.cleanse import KEY, standardize_case
from cardflow.schemas import TXN_COLUMNS


def comparable_source(src: DataFrame, columns: Sequence[str] = tuple(TXN_COLUMNS)) -> DataFrame:
    """Raw rows restricted to ``columns`` and re-cased as the cleaning step does."""
    return standardize_case(src.select(*columns))


def hashed(df: DataFrame, columns: Sequence[str], key: str = KEY) -> DataFrame:
    """``key`` and the row hash over ``columns``."""
    return df.select(F.col(key), row_hash_column(df, list(columns)).alias("_h"))


def fingerprint(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row: ``rows`` and ``fingerprint`` of ``df`` over ``columns``."""
    h = row_hash_column(df, list(columns))
    return df.agg(F.count(F.lit(1)).alias("rows"), fingerprint_sum(h).alias("fingerprint"))


def check_content_hash(src: DataFrame, dst: DataFrame,
                       columns: Sequence[str] = tuple(TXN_COLUMNS)) -> DataFrame:
    """Verdict on equal fingerprints and row counts of the two layers."""
    s = fingerprint(comparable_source(src, columns), columns).select(F.lit(0).alias("_side"), "*")
    d = fingerprint(dst.select(*columns), columns).select(F.lit(1).alias("_side"), "*")
    both = s.unionByName(d).agg(
        F.max(F.when(F.col("_side") == 0, F.col("rows"))).alias("sr"),
        F.max(F.when(F.col("_side") == 1, F.col("rows"))).alias("dr"),
        F.max(F.when(F.col("_side") == 0, F.col("fingerprint"))).alias("src_fingerprint"),
        F.max(F.when(F.col("_side") == 1, F.col("fingerprint"))).alias("dst_fingerprint"))
    same = (F.col("sr") == F.col("dr")) & (F.col("src_fingerprint") == F.col("dst_fingerprint"))
    return both.select(F.lit("Content Hash").alias("validation_type"),
                       F.when(same, "PASS").otherwise("FAIL").alias("status"),
                       "src_fingerprint", "dst_fingerprint")


def row_diff(src: DataFrame, dst: DataFrame, key: str = KEY,
             columns: Sequence[str] = tuple(TXN_COLUMNS)) -> DataFrame:
    """Keys whose multisets of row hashes differ: 'missing', 'unexpected' or 'changed'.

    Both sides are stacked and counted per (key, hash), then per key: two
    aggregations with map-side combine and no join, so a hot key is
    spread over hash values and pre-aggregated before any shuffle.
    """
    s = hashed(comparable_source(src, columns), columns, key).select(
        key, "_h", F.lit(1).alias("_s"), F.lit(0).alias("_d"))
    d = hashed(dst.select(*columns), columns, key).select(
        key, "_h", F.lit(0).alias("_s"), F.lit(1).alias("_d"))
    per_hash = s.unionByName(d).groupBy(key, "_h").agg(
        F.sum("_s").alias("_sc"), F.sum("_d").alias("_dc"))
    per_key = per_hash.groupBy(key).agg(
        F.sum("_sc").alias("src_rows"), F.sum("_dc").alias("dst_rows"),
        F.max((F.col("_sc") != F.col("_dc")).cast("int")).alias("_differs"))
    kind = (F.when(F.col("dst_rows") == 0, "missing")
            .when(F.col("src_rows") == 0, "unexpected").otherwise("changed"))
    return per_key.filter(F.col("_differs") == 1).select(
        key, kind.alias("diff"), F.col("src_rows").cast("long"), F.col("dst_rows").cast("long"))
