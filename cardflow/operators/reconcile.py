"""Validations between the raw and cleaned layers, and layer-level profiles.

Each check returns one row with ``validation_type`` and ``status``. The
two layers are summarised with one aggregate each and the verdicts are
computed from those rows: the work is a fixed number of scans, and the
only shuffle is the key grouping of the duplicate check.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.functions.encode import fingerprint_sum, row_hash_column
from cardflow.functions.money import cents, cents_to_double
from cardflow.functions.timeparse import utc_date
from cardflow.operators.cleanse import KEY, split_repeated
from cardflow.operators.diff import comparable_source
from cardflow.schemas import TXN_COLUMNS

# Names of the stored verdicts, in the order they are reported.
VALIDATIONS = (
    "Row Count Validation", "Schema Validation", "Aggregate Validation", "Hash Validation",
    "Duplicate Validation", "Business Rule Validation", "Content Hash Validation",
)
CRITICAL_COLUMNS = ("trans_num", "amt", "trans_date_trans_time")


def _status(ok: Column) -> Column:
    return F.when(ok, "PASS").otherwise("FAIL")


def side_by_side(frames: Mapping[str, DataFrame]) -> DataFrame:
    """One-row frames as one row: each column ``c`` of frame ``tag`` becomes ``tag_c``.

    The frames are stacked with a side tag and folded by one aggregate, so
    combining them never needs a join.
    """
    columns = {tag: df.schema.fields for tag, df in frames.items()}
    parts = []
    for i, (tag, df) in enumerate(frames.items()):
        cols = [F.lit(i).alias("_side")]
        for other, fields in columns.items():
            for f in fields:
                name = f"{other}_{f.name}"
                cols.append(F.col(f.name).alias(name) if other == tag else F.lit(None).cast(f.dataType).alias(name))
        parts.append(df.select(*cols))
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    aggs = [F.max(F.when(F.col("_side") == i, F.col(f"{tag}_{f.name}"))).alias(f"{tag}_{f.name}")
            for i, (tag, fields) in enumerate(columns.items()) for f in fields]
    return stacked.agg(*aggs)


def _pair(src: DataFrame, dst: DataFrame, names: Sequence[str]) -> DataFrame:
    """Two one-row frames with the same columns as one row of src_* and dst_* columns."""
    return side_by_side({"src": src.select(*names), "dst": dst.select(*names)})


def _rows(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows"))


def _amount(df: DataFrame) -> DataFrame:
    return df.agg(F.sum(cents("amt")).alias("cents"))


def check_row_count(src: DataFrame, dst: DataFrame) -> DataFrame:
    p = _pair(_rows(src), _rows(dst), ["rows"])
    return p.select(F.lit("Row Count").alias("validation_type"),
                    _status(F.col("src_rows") == F.col("dst_rows")).alias("status"),
                    "src_rows", "dst_rows")


def missing_columns(src_columns: Sequence[str], dst_columns: Sequence[str]) -> list[str]:
    """Source column names absent from the target, case-sensitive, sorted."""
    present = set(dst_columns)
    return sorted(c for c in src_columns if c not in present)


def check_schema(src: DataFrame, dst: DataFrame) -> DataFrame:
    """Every source column name must exist in the target; types are ignored."""
    missing = missing_columns(src.columns, dst.columns)
    spark = src.sparkSession
    return spark.createDataFrame(
        [("Schema", "PASS" if not missing else "FAIL", ",".join(missing))],
        "validation_type string, status string, missing_columns string")


def check_aggregate(src: DataFrame, dst: DataFrame) -> DataFrame:
    """Equal total amounts at two decimals; two null totals also pass."""
    p = _pair(_amount(src), _amount(dst), ["cents"])
    return p.select(F.lit("Aggregate").alias("validation_type"),
                    _status(F.col("src_cents").eqNullSafe(F.col("dst_cents"))).alias("status"),
                    cents_to_double(F.col("src_cents")).alias("src_total"),
                    cents_to_double(F.col("dst_cents")).alias("dst_total"))


def check_hash_count(src: DataFrame, dst: DataFrame) -> DataFrame:
    """Compares the number of row hashes, one per row on each side."""
    p = _pair(_rows(src), _rows(dst), ["rows"])
    return p.select(F.lit("Hash").alias("validation_type"),
                    _status(F.col("src_rows") == F.col("dst_rows")).alias("status"),
                    F.col("src_rows").alias("src_hashes"), F.col("dst_rows").alias("dst_hashes"))


def _duplicate_key_count(df: DataFrame, key: str = KEY) -> DataFrame:
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
            .agg(F.count(F.lit(1)).alias("duplicate_keys")))


def check_duplicates(df: DataFrame, key: str = KEY) -> DataFrame:
    """Counts keys (null is one value) held by more than one row; PASS at 0."""
    return _duplicate_key_count(df, key).select(
        F.lit("Duplicate").alias("validation_type"),
        _status(F.col("duplicate_keys") == 0).alias("status"), "duplicate_keys")


def check_business_rule(df: DataFrame) -> DataFrame:
    """Counts rows with ``amt <= 0``; a null amount is no violation."""
    return df.agg(F.count_if(F.col("amt") <= 0).alias("violations")).select(
        F.lit("Business Rule").alias("validation_type"),
        _status(F.col("violations") == 0).alias("status"), "violations")


def duplicate_keys(df: DataFrame, key: str = KEY) -> DataFrame:
    """Each key held by more than one row, with its row count."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("duplicate_count"))
            .filter(F.col("duplicate_count") > 1))


def negative_amount_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count_if(F.col("amt") < 0).alias("negative_amount_count"))


def null_profile(df: DataFrame) -> DataFrame:
    """One wide row: the null count of every column under its own name."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])


def critical_null_counts(df: DataFrame, columns: Sequence[str] = CRITICAL_COLUMNS) -> DataFrame:
    """(column_name, null_count) for ``columns`` in order, from one scan."""
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)])
    items = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"))
                      for i, c in enumerate(columns)])
    return wide.select(F.inline(items))


def schema_compare(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Column name, 1-based position and type name of every column of each layer."""
    rows = []
    for layer, df in layers.items():
        for i, field in enumerate(df.schema.fields, start=1):
            rows.append((layer, field.name, i, field.dataType.simpleString()))
    spark = next(iter(layers.values())).sparkSession
    return spark.createDataFrame(rows, "layer string, column_name string, position int, data_type string")


def _stack_layers(layers: Mapping[str, DataFrame], agg_for) -> DataFrame:
    parts = [agg_for(df).select(F.lit(i).alias("_pos"), F.lit(name).alias("layer"), "*")
             for i, (name, df) in enumerate(layers.items())]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("_pos").drop("_pos")


def layer_row_counts(layers: Mapping[str, DataFrame]) -> DataFrame:
    return _stack_layers(layers, lambda df: df.agg(F.count(F.lit(1)).alias("row_count")))


def layer_amount_totals(layers: Mapping[str, DataFrame]) -> DataFrame:
    return _stack_layers(layers, lambda df: df.agg(
        cents_to_double(F.sum(cents("amt"))).alias("total_amount")))


def layer_fraud_counts(layers: Mapping[str, DataFrame]) -> DataFrame:
    return _stack_layers(layers, lambda df: df.agg(F.sum("is_fraud").cast("long").alias("fraud_count")))


def layer_freshness(layers: Mapping[str, DataFrame]) -> DataFrame:
    return _stack_layers(layers, lambda df: df.agg(F.max("ingestion_timestamp").alias("last_updated")))


def load_summary(bronze: DataFrame) -> DataFrame:
    return bronze.agg(F.min("ingestion_timestamp").alias("first_load"),
                      F.max("ingestion_timestamp").alias("last_load"),
                      F.count_distinct("batch_id").alias("total_batches"))


def time_coverage(silver: DataFrame) -> DataFrame:
    """Earliest and latest transaction time and the calendar days between them (UTC)."""
    agg = silver.agg(F.min("transaction_timestamp").alias("earliest_transaction"),
                     F.max("transaction_timestamp").alias("latest_transaction"))
    return agg.select("earliest_transaction", "latest_transaction",
                      F.datediff(utc_date(F.col("latest_transaction")),
                                 utc_date(F.col("earliest_transaction"))).alias("days_span"))


def gold_tie_out(monthly: DataFrame, silver: DataFrame) -> DataFrame:
    """Monthly gold totals beside silver totals."""
    g = monthly.agg(F.sum("total_transactions").alias("rows"),
                    F.sum(cents("total_amount")).alias("cents"))
    s = silver.agg(F.count(F.lit(1)).alias("rows"), F.sum(cents("amt")).alias("cents"))
    p = _pair(g, s, ["rows", "cents"])
    return p.select(F.col("src_rows").cast("long").alias("gold_total_transactions"),
                    cents_to_double(F.col("src_cents")).alias("gold_total_amount"),
                    F.col("dst_rows").alias("silver_total_transactions"),
                    cents_to_double(F.col("dst_cents")).alias("silver_total_amount"))


def layer_metrics(df: DataFrame, compare_columns: Sequence[str], standardize: bool,
                  key: str = KEY) -> DataFrame:
    """One row per layer: rows, cent total, amount-rule violations and fingerprint."""
    body = comparable_source(df, compare_columns) if standardize else df.select(*compare_columns)
    h = row_hash_column(body, list(compare_columns))
    return body.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(cents("amt")).alias("cents"),
        F.count_if(F.col("amt") <= 0).alias("nonpositive"),
        fingerprint_sum(h).alias("fingerprint"),
    )


def reconcile(src: DataFrame, dst: DataFrame, key: str = KEY,
              compare_columns: Sequence[str] = tuple(TXN_COLUMNS)) -> DataFrame:
    """Seven verdicts between the raw (src) and cleaned (dst) layers.

    Both layers are summarised by one aggregate each, plus the key grouping
    of the duplicate check on the target; the seven rows are unpacked from
    the combined one-row result.
    """
    row = side_by_side({"src": layer_metrics(src, compare_columns, True, key),
                        "dst": layer_metrics(dst, compare_columns, False, key),
                        "dup": _duplicate_key_count(dst, key)})
    missing = missing_columns(src.columns, dst.columns)
    rows_ok = F.col("src_rows") == F.col("dst_rows")
    amount_ok = F.col("src_cents").eqNullSafe(F.col("dst_cents"))
    content_ok = rows_ok & (F.col("src_fingerprint") == F.col("dst_fingerprint"))

    def verdict(name: str, ok: Column, details: Column) -> Column:
        return F.struct(F.lit(name).alias("validation_type"), _status(ok).alias("status"),
                        details.alias("details"))

    def fmt(template: str, *cols: Column) -> Column:
        return F.format_string(template, *cols)

    checks = F.array(
        verdict(VALIDATIONS[0], rows_ok, fmt("source rows %d, target rows %d",
                                             F.col("src_rows"), F.col("dst_rows"))),
        verdict(VALIDATIONS[1], F.lit(not missing),
                F.lit("missing columns: " + (",".join(missing) if missing else "none"))),
        verdict(VALIDATIONS[2], amount_ok,
                fmt("source total %s, target total %s",
                    cents_to_double(F.col("src_cents")).cast("decimal(38,2)").cast("string"),
                    cents_to_double(F.col("dst_cents")).cast("decimal(38,2)").cast("string"))),
        verdict(VALIDATIONS[3], rows_ok, fmt("source hashes %d, target hashes %d",
                                             F.col("src_rows"), F.col("dst_rows"))),
        verdict(VALIDATIONS[4], F.col("dup_duplicate_keys") == 0,
                fmt("repeated keys in target: %d", F.col("dup_duplicate_keys"))),
        verdict(VALIDATIONS[5], F.col("dst_nonpositive") == 0,
                fmt("target rows with amt <= 0: %d", F.col("dst_nonpositive"))),
        verdict(VALIDATIONS[6], content_ok,
                fmt("source fingerprint %s, target fingerprint %s",
                    F.col("src_fingerprint"), F.col("dst_fingerprint"))),
    )
    return row.select(F.inline(checks))


def _batch_metrics(df: DataFrame, compare_columns: Sequence[str], standardize: bool,
                   key: str = KEY) -> DataFrame:
    """Per load batch (null batch one group): rows, cents, rule violations, fingerprint parts."""
    from cardflow.functions.encode import hash_prefix_parts

    from cardflow.operators.cleanse import standardize_case

    body = df.select(*compare_columns, "batch_id")
    body = standardize_case(body) if standardize else body
    h = row_hash_column(body, list(compare_columns))
    parts = hash_prefix_parts(h)
    return body.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(cents("amt")).alias("cents"),
        F.count_if(F.col("amt") <= 0).alias("nonpositive"),
        *[F.sum(p).alias(f"fp{i}") for i, p in enumerate(parts)])


def reconcile_by_batch(src: DataFrame, dst: DataFrame, key: str = KEY,
                       compare_columns: Sequence[str] = tuple(TXN_COLUMNS)) -> DataFrame:
    """The seven verdicts for every load batch, from one grouped pass over each layer.

    Batch b compares the raw rows loaded in b with the cleaned rows whose
    surviving copy came from b; a null batch is a batch of its own. Each
    layer is aggregated once by batch (partial aggregation, one row per
    batch), so the cost does not grow with the number of batches; the
    per-batch summaries are small and are joined on the batch.
    """
    src_cols = list(compare_columns) + ["batch_id"]
    s = _batch_metrics(src.select(*src_cols), compare_columns, True, key)
    d = _batch_metrics(dst.select(*src_cols), compare_columns, False, key)
    # A key held in two batches repeats in both, so keys are counted over the whole layer first.
    repeated = split_repeated(dst.select(key, "batch_id"), key)[1]
    dups = (repeated.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.collect_set(F.struct("batch_id")).alias("held")).filter("n > 1")
            .select(F.explode("held").alias("held")).select("held.batch_id").groupBy("batch_id").agg(F.count(F.lit(1)).alias("duplicate_keys")))

    def tagged(df, tag):
        return df.select(F.col("batch_id").alias(f"{tag}_batch"),
                         *[F.col(c).alias(f"{tag}_{c}") for c in df.columns if c != "batch_id"])

    joined = tagged(s, "src").join(tagged(d, "dst"), F.col("src_batch").eqNullSafe(F.col("dst_batch")), "full_outer")
    joined = joined.withColumn("batch_id", F.coalesce(F.col("src_batch"), F.col("dst_batch")))
    joined = joined.join(tagged(dups, "dup"), F.col("batch_id").eqNullSafe(F.col("dup_batch")), "left")
    zero = F.lit(0).cast("long")
    src_rows = F.coalesce(F.col("src_rows"), zero)
    dst_rows = F.coalesce(F.col("dst_rows"), zero)

    def fingerprint(tag):
        parts = [F.coalesce(F.col(f"{tag}_fp{i}"), zero).cast("decimal(38,0)") for i in range(3)]
        return (parts[0] * F.lit(1 << 40).cast("decimal(38,0)") + parts[1] * F.lit(1 << 20).cast("decimal(38,0)")
                + parts[2]).cast("decimal(38,0)")

    missing = missing_columns(src.columns, dst.columns)
    rows_ok = src_rows == dst_rows
    def verdict(name: str, ok: Column) -> Column:
        return F.struct(F.lit(name).alias("validation_type"), _status(ok).alias("status"))

    checks = F.array(
        verdict(VALIDATIONS[0], rows_ok),
        verdict(VALIDATIONS[1], F.lit(not missing)),
        verdict(VALIDATIONS[2], F.col("src_cents").eqNullSafe(F.col("dst_cents"))),
        verdict(VALIDATIONS[3], rows_ok),
        verdict(VALIDATIONS[4], F.coalesce(F.col("dup_duplicate_keys"), zero) == 0),
        verdict(VALIDATIONS[5], F.coalesce(F.col("dst_nonpositive"), zero) == 0),
        verdict(VALIDATIONS[6], rows_ok & (fingerprint("src") == fingerprint("dst"))),
    )
    out = joined.select("batch_id", src_rows.alias("src_rows"), dst_rows.alias("dst_rows"),
                        F.inline(checks))
    return out.select("batch_id", "validation_type", "status", "src_rows", "dst_rows")
