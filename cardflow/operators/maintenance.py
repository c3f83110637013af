"""Upkeep of stored tables, planned over their file inventory.

The inventory (``table_files``) lists every data file of each stored
table with the version that added it and the version that superseded it.
Repeated listings of one path are copies and count once. From it we
profile live files, plan compaction of small files per partition, rebuild
the version history, and list files past the retention period.

``compact_table_files`` does the rewrite itself for a Parquet table this
library stores: it reads the table and writes the same rows as fewer,
larger files to a new location.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardflow.functions.encode import hash_prefix_value, row_hash_column

TARGET_BYTES = 134_217_728
RETENTION_HOURS = 168


def distinct_files(inventory: DataFrame) -> DataFrame:
    """One row per file path (listings of one path are exact copies)."""
    return inventory.dropDuplicates(["file_path"])


def _live():
    return F.col("removed_version").isNull()


def file_profile(inventory: DataFrame) -> DataFrame:
    """Per table: live files, bytes, rows, rows per file and empty files."""
    files = distinct_files(inventory)
    live = _live()
    agg = files.groupBy("table_name").agg(
        F.count_if(live).alias("live_files"),
        F.coalesce(F.sum(F.when(live, F.col("size_bytes"))), F.lit(0).cast("long")).alias("live_bytes"),
        F.sum(F.when(live, F.col("n_rows"))).alias("live_rows"),
        F.count_if(live & F.col("n_rows").isNotNull()).alias("_known"),
        F.count_if(live & (F.col("n_rows") == 0)).alias("empty_files"))
    return agg.select(
        "table_name", "live_files", "live_bytes", "live_rows",
        F.when(F.col("_known") > 0, F.col("live_rows") / F.col("_known")).alias("avg_rows_per_file"),
        "empty_files")


def compaction_plan(inventory: DataFrame, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Per (table, partition) with at least two small live files: what to rewrite.

    ``files_after`` is the fewest files of at most ``target_bytes`` that can
    hold the bytes, since compaction re-chunks rows rather than whole files.
    """
    small = distinct_files(inventory).filter(_live() & (F.col("size_bytes") < target_bytes))
    agg = small.groupBy("table_name", "partition_value").agg(
        F.count(F.lit(1)).alias("files_before"),
        F.sum("size_bytes").alias("bytes_before"),
        F.sum("n_rows").alias("rows_before"))
    planned = F.greatest(F.lit(1).cast("long"),
                         F.ceil(F.col("bytes_before") / F.lit(target_bytes)).cast("long"))
    return (agg.filter(F.col("files_before") >= 2)
            .withColumn("files_after", planned))


def snapshot_history(inventory: DataFrame) -> DataFrame:
    """Per (table, version): commit time, operation, files and rows added, files removed."""
    files = distinct_files(inventory)
    adds = files.select("table_name", F.col("added_version").alias("version"),
                        F.col("added_at").alias("_ts"), "operation", "n_rows",
                        F.lit(1).alias("_add"))
    removes = files.filter(F.col("removed_version").isNotNull()).select(
        "table_name", F.col("removed_version").alias("version"), F.col("removed_at").alias("_ts"),
        F.lit(None).cast("string").alias("operation"), F.lit(None).cast("long").alias("n_rows"),
        F.lit(0).alias("_add"))
    is_add = F.col("_add") == 1
    agg = adds.unionByName(removes).groupBy("table_name", "version").agg(
        F.coalesce(F.min(F.when(is_add, F.col("_ts"))), F.min(F.when(~is_add, F.col("_ts"))))
        .alias("committed_at"),
        F.max(F.when(is_add, F.col("operation"))).alias("operation"),
        F.count_if(is_add).alias("files_added"),
        F.sum(F.when(is_add, F.col("n_rows"))).alias("rows_added"),
        F.count_if(~is_add).alias("files_removed"))
    return agg.orderBy(F.col("table_name").asc_nulls_last(), F.col("version").desc_nulls_last())


def apply_retention(inventory: DataFrame, now: datetime | str,
                    hours: int = RETENTION_HOURS) -> DataFrame:
    """Superseded files removed more than ``hours`` before ``now``: safe to delete."""
    cutoff = F.lit(now).cast("timestamp") - F.make_dt_interval(F.lit(0), F.lit(hours))
    return (distinct_files(inventory)
            .filter(F.col("removed_at").isNotNull() & (F.col("removed_at") < cutoff))
            .select("file_path", "table_name", "removed_version", "removed_at", "size_bytes"))


def stored_file_sizes(df: DataFrame) -> DataFrame:
    """Per data file of a file-based table: its path, size and row count."""
    return df.select(F.col("_metadata.file_path").alias("file_path"),
                     F.col("_metadata.file_size").alias("size_bytes")).groupBy(
        "file_path", "size_bytes").agg(F.count(F.lit(1)).alias("n_rows"))


def stored_copies(copies: dict[str, DataFrame]) -> DataFrame:
    """Per named copy of a stored table: its files, bytes, rows and a fingerprint of the rows in any order."""
    parts = []
    for name, df in copies.items():
        files = df.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"),
                          hash_prefix_value(row_hash_column(df)).cast("decimal(20,0)").alias("hash"))
        files = files.groupBy("file", "size").agg(F.count(F.lit(1)).alias("n"), F.sum("hash").alias("hash"))
        parts.append(files.agg(
            F.count(F.lit(1)).alias("file_count"), F.sum("size").alias("total_bytes"), F.sum("n").alias("row_count"),
            F.sum("hash").cast("string").alias("fingerprint")).select(F.lit(name).alias("copy"), "*"))
    return reduce(DataFrame.unionByName, parts)


def compact_table_files(spark: SparkSession, src_path: str, dst_path: str,
                        target_bytes: int = TARGET_BYTES, partition_by: tuple[str, ...] = (),
                        schema: StructType | None = None) -> DataFrame:
    """Rewrite a Parquet table as files of about ``target_bytes`` at a new path.

    Sizes and row counts come from the stored files' metadata (one small
    aggregate). An unpartitioned table is spread round-robin over the
    planned number of files, so output files come out even. A partitioned
    table is rebalanced on its partition columns, which lets AQE split a
    large partition over several writers, and each file is capped at the
    number of rows that fills ``target_bytes``. ``schema`` keeps the types of
    partition columns, which are guessed without it. Returns the compacted table.
    """
    src = (spark.read.schema(schema) if schema else spark.read).parquet(src_path)
    sizes = stored_file_sizes(src).agg(F.sum("size_bytes").alias("b"), F.sum("n_rows").alias("r")).first()
    total, rows = int(sizes["b"] or 0), int(sizes["r"] or 0)
    n_files = max(1, -(-total // target_bytes))
    writer_rows = max(1, (target_bytes * rows) // total) if total and rows else 0
    if partition_by:
        out = src.hint("rebalance", *partition_by)
    else:
        out = src.repartition(n_files)
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("maxRecordsPerFile", writer_rows)
    writer.parquet(dst_path)
    return spark.read.schema(src.schema).parquet(dst_path).select(*src.columns)
