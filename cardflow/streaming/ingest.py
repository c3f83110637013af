"""Continuous raw-layer ingest of landed files.

Landed files are read with a declared schema by the file stream source,
oldest modification time first, each file's rows taken whole. A micro-batch
takes a number of files or, where files are small and many, of bytes. Rows get
their lineage from the landing manifest, which is read anew for every
micro-batch, so files listed while the query runs get theirs too. Each
micro-batch is stored in a folder of its own, named by its number. After a
stop the query resumes from the checkpoint, and a micro-batch that runs again
replaces its own folder, so no file is stored twice and none is skipped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cardflow.schemas import BRONZE, CARD_TXNS
from cardflow.session import join_path
from cardflow.sources.landing import add_lineage


def landed_stream(spark: SparkSession, landing_path: str, fmt: str = "parquet",
                  max_files_per_trigger: int = 1, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Landed rows as a stream, ``max_files_per_trigger`` files per micro-batch, or ``max_bytes_per_trigger`` if given."""
    limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_bytes_per_trigger is None else ("maxBytesPerTrigger", max_bytes_per_trigger)
    reader = spark.readStream.schema(CARD_TXNS).format(fmt).option(*limit)
    if fmt == "csv":
        reader = reader.option("header", True)
    return reader.load(landing_path)


def start_bronze_ingest(spark: SparkSession, landing_path: str, manifest: Callable[[], DataFrame],
                        bronze_path: str, checkpoint: str, fmt: str = "parquet",
                        max_files_per_trigger: int = 1, available_now: bool = True,
                        max_bytes_per_trigger: int | None = None):
    """Start the ingest query; returns the running ``StreamingQuery``.

    ``manifest`` reads the landing manifest as it is when called.
    """
    def store(rows: DataFrame, number: int) -> None:
        (add_lineage(rows, manifest()).hint("rebalance", "batch_id").write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("batch_id").parquet(join_path(bronze_path, f"micro_batch={number}")))

    writer = (landed_stream(spark, landing_path, fmt, max_files_per_trigger, max_bytes_per_trigger).writeStream
              .foreachBatch(store).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_bronze_ingest(spark: SparkSession, landing_path: str, manifest: Callable[[], DataFrame],
                      bronze_path: str, checkpoint: str, fmt: str = "parquet",
                      max_files_per_trigger: int = 1, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Ingest every file landed so far, then return the raw layer as stored."""
    query = start_bronze_ingest(spark, landing_path, manifest, bronze_path, checkpoint, fmt,
                                max_files_per_trigger, max_bytes_per_trigger=max_bytes_per_trigger)
    query.awaitTermination()
    return read_bronze(spark, bronze_path)


def read_bronze(spark: SparkSession, bronze_path: str) -> DataFrame:
    """The raw layer that the ingest has written so far."""
    return spark.read.schema(BRONZE).parquet(bronze_path).select(*BRONZE.names)
