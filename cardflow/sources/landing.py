"""Raw-layer (bronze) ingest and the landing-manifest reports.

Each transaction row gets its file lineage from the landing manifest:
``ingestion_timestamp`` is the file's ``landed_at``, ``load_date`` its UTC
date and ``batch_id`` its load batch. Rows of files missing from the
manifest are kept with null lineage. The manifest has one row per file;
Spark broadcasts it while it is small, and splits hot files in a sorted join beyond that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.functions.timeparse import utc_date
from cardflow.schemas import BRONZE_COLUMNS, TXN_COLUMNS


def lineage_of(manifest: DataFrame) -> DataFrame:
    """Per landed file: its lineage columns."""
    return manifest.select(
        "source_file",
        F.col("landed_at").alias("ingestion_timestamp"),
        utc_date(F.col("landed_at")).alias("load_date"),
        "batch_id",
    )


def add_lineage(txns: DataFrame, manifest: DataFrame) -> DataFrame:
    """Every transaction row with its file lineage; unlisted files give nulls."""
    joined = txns.join(lineage_of(manifest), on="source_file", how="left")
    return joined.select(*BRONZE_COLUMNS)


def bronze_ingest(txns: DataFrame, manifest: DataFrame) -> DataFrame:
    """The raw layer: landed rows unchanged, repeats kept, plus lineage."""
    return add_lineage(txns.select(*TXN_COLUMNS), manifest)


def manifest_reconcile(txns: DataFrame, manifest: DataFrame) -> DataFrame:
    """One row per file seen in the rows or the manifest, with its state.

    ``file_state`` is 'unlisted' (rows but no manifest entry), 'empty'
    (listed, no rows), 'unassigned' (listed with rows, null batch) or 'ok'.
    """
    counts = txns.groupBy("source_file").agg(F.count(F.lit(1)).alias("row_count"))
    listed = manifest.select("source_file", "batch_id", "landed_at", F.lit(True).alias("listed"))
    both = counts.join(listed, on="source_file", how="full_outer")
    row_count = F.coalesce(F.col("row_count"), F.lit(0).cast("long"))
    in_manifest = F.coalesce(F.col("listed"), F.lit(False))
    state = (F.when(~in_manifest, "unlisted")
             .when(row_count == 0, "empty")
             .when(F.col("batch_id").isNull(), "unassigned")
             .otherwise("ok"))
    return both.select(
        "source_file", in_manifest.alias("in_manifest"), row_count.alias("row_count"),
        "batch_id", "landed_at", state.alias("file_state"))


def list_landed_files(spark, path: str, pattern: str = "*.csv") -> DataFrame:
    """Files present in a landing folder: path, size and modification time.

    Reads file metadata through the ``binaryFile`` source with the content
    column pruned, so no file body is read; it shows whether files arrived
    before a load is started.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", True).load(path))
    return files.select(F.col("path").alias("source_file"), F.col("length").alias("n_bytes"),
                        F.col("modificationTime").alias("modified_at"))


def landing_inventory(manifest: DataFrame) -> DataFrame:
    """Per load batch (null batch one row): files, bytes and arrival window."""
    return manifest.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("file_count"),
        F.sum("n_bytes").alias("total_bytes"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )


def table_shape(tables: dict[str, DataFrame], columns: dict[str, int] | None = None) -> DataFrame:
    """Row and column count of each named table, in the order given; ``columns`` overrides the counts of ``tables``."""
    columns = columns or {name: len(df.columns) for name, df in tables.items()}
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count",
            F.lit(columns[name]).cast("int").alias("column_count"))
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
