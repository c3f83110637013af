"""Row content hashes and order-independent table fingerprints.

Each value is written as ``<length>:<text>`` and a null as ``~``, so that
moving a null to another column changes the encoding. Text forms are fixed
per type: strings as stored, integers in decimal, the amount with exactly
2 decimals and other doubles with exactly 6 (half up), dates as
``yyyy-MM-dd`` and timestamps as whole microseconds since the epoch (UTC).
The row hash is the lower-case hex SHA-256 of the concatenated encodings.

A table fingerprint is the sum over rows of the first 15 hex digits of the
row hash, as an exact decimal. A sum, unlike XOR, does not cancel repeated
rows, and it is the same for any row order or partitioning.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY_COLUMNS = frozenset({"amt"})
NULL_MARK = "~"


def value_text(col: Column, dtype: T.DataType, name: str) -> Column:
    """The canonical text of one value, by type."""
    if isinstance(dtype, T.StringType):
        return col
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType)):
        return col.cast("string")
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        scale = 2 if name in MONEY_COLUMNS else 6
        # A compact decimal (precision 18, backed by a long) covers every
        # realistic value; wider values fall back to a 38-digit decimal.
        compact = col.try_cast(f"decimal(18,{scale})").cast("string")
        wide = col.try_cast(f"decimal(38,{scale})").cast("string")
        return F.coalesce(compact, wide, col.cast("string"))
    if isinstance(dtype, T.DateType):
        return col.cast("string")
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(col).cast("string")
    if isinstance(dtype, T.BooleanType):
        return F.when(col, F.lit("true")).otherwise(F.lit("false"))
    return col.cast("string")


def encoded_value(col: Column, dtype: T.DataType, name: str) -> Column:
    text = value_text(col, dtype, name)
    return F.when(col.isNull(), F.lit(NULL_MARK)).otherwise(
        F.concat(F.length(text).cast("string"), F.lit(":"), text))


def row_hash_column(df: DataFrame, columns: Iterable[str] | None = None) -> Column:
    """SHA-256 hex of the row encoding over ``columns`` (default: all, in order)."""
    cols = list(columns) if columns is not None else df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = [encoded_value(F.col(c), types[c], c) for c in cols]
    return F.sha2(F.concat(*parts), 256)


def with_row_hash(df: DataFrame, columns: Iterable[str] | None = None,
                  name: str = "row_hash") -> DataFrame:
    """All columns of ``df`` plus the row hash over ``columns``."""
    return df.withColumn(name, row_hash_column(df, columns))


def hash_prefix_parts(h: Column) -> list[Column]:
    """The first 15 hex digits of a hash as three 20-bit integers, most significant first."""
    return [F.conv(F.substring(h, 1 + 5 * i, 5), 16, 10).cast("long") for i in range(3)]


def hash_prefix_value(h: Column) -> Column:
    """The first 15 hex digits of a hash as an exact integer (below 2**60)."""
    hi, mid, lo = hash_prefix_parts(h)
    return hi * F.lit(1 << 40) + mid * F.lit(1 << 20) + lo


def fingerprint_sum(h: Column) -> Column:
    """Aggregate: the table fingerprint of a hash column, as decimal text ('0' if empty).

    Each 20-bit part is summed as a long (exact below 2**43 rows, so the
    sums stay on the fast hash-aggregate path) and the parts are combined
    once, as a 38-digit decimal, after aggregation.
    """
    sums = [F.coalesce(F.sum(p), F.lit(0).cast("long")).cast("decimal(38,0)") for p in hash_prefix_parts(h)]
    total = sums[0] * F.lit(1 << 40).cast("decimal(38,0)") + \
        sums[1] * F.lit(1 << 20).cast("decimal(38,0)") + sums[2]
    return total.cast("decimal(38,0)").cast("string")
