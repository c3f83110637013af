"""Continuous upsert of the cleaned layer from the raw layer, and monthly totals.

The raw layer is read as a file stream; each micro-batch is merged into
the cleaned layer by transaction key with the same month-partitioned merge
as the batch job (``plans.merge``). The merge keeps, per key, the latest
copy under a total order, so applying rows again or in another grouping
gives the same table: a micro-batch replayed after a restart is harmless
and late rows of old transactions are merged, never dropped.

Each micro-batch also appends the months it touched to a small event
table. The monthly stream reads those events and recomputes just those
months of the monthly gold table from the cleaned layer's month
partitions; recomputing is idempotent, so repeated events change nothing.
"""

from __future__ import annotations

from datetime import date

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardflow.plans.merge import MONTH, MonthlyGold, SilverMerge
from cardflow.schemas import BRONZE
from cardflow.session import join_path
from cardflow.sources.storage import TableStore

TOUCHED = T.StructType([T.StructField("epoch", T.LongType()), T.StructField(MONTH, T.IntegerType())])


def raw_stream(spark: SparkSession, bronze_path: str, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Raw rows with a load batch, as a stream over the stored raw layer.

    Without a limit a micro-batch takes all files that wait. Each micro-batch
    rewrites the months it touches, so a backlog of many parts would have the
    same months rewritten once for every part.
    """
    reader = spark.readStream.schema(BRONZE)
    if max_bytes_per_trigger is not None:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(bronze_path).filter(F.col("batch_id").isNotNull())


def start_silver_upsert(spark: SparkSession, bronze_path: str, store: TableStore, as_of: date | str,
                        checkpoint: str, events_path: str, max_bytes_per_trigger: int | None = None):
    """Start the upsert query; returns the running ``StreamingQuery``."""
    merge = SilverMerge(spark, store, as_of)

    def upsert(batch: DataFrame, epoch: int) -> None:
        def announce(months: list) -> None:
            if months:
                touched = [(int(epoch), m) for m in months]
                spark.createDataFrame(touched, TOUCHED).coalesce(1).write.mode("append").parquet(events_path)

        # The merge reads the micro-batch several times; keep it rather than re-read the files.
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            merge.apply_batch(batch, announce)
        finally:
            batch.unpersist()

    return (raw_stream(spark, bronze_path, max_bytes_per_trigger).writeStream
            .foreachBatch(upsert).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def run_silver_upsert(spark: SparkSession, bronze_path: str, store: TableStore, as_of: date | str,
                      checkpoint: str, events_path: str, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Drain the raw stream into the cleaned layer and return it."""
    start_silver_upsert(spark, bronze_path, store, as_of, checkpoint, events_path,
                        max_bytes_per_trigger).awaitTermination()
    return SilverMerge(spark, store, as_of).silver()


def start_monthly_stream(spark: SparkSession, store: TableStore, as_of: date | str,
                         events_path: str, checkpoint: str):
    """Start the monthly-totals query over touched-month events."""
    merge = SilverMerge(spark, store, as_of)
    monthly = MonthlyGold(spark, store)

    def refresh(events: DataFrame, epoch: int) -> None:
        # One value per calendar month reaches the driver: a short list.
        months = [r[0] for r in events.select(MONTH).distinct().collect()]
        if months:
            monthly.refresh_months(merge.silver_by_month(), months)

    events = spark.readStream.schema(TOUCHED).parquet(events_path)
    return (events.writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def run_monthly_stream(spark: SparkSession, store: TableStore, as_of: date | str,
                       events_path: str, checkpoint: str) -> DataFrame:
    start_monthly_stream(spark, store, as_of, events_path, checkpoint).awaitTermination()
    return MonthlyGold(spark, store).read()


def stream_paths(root: str) -> dict[str, str]:
    """Folders of one streaming deployment under ``root``."""
    return {
        "events": join_path(root, "events", "touched_months"),
        "upsert_checkpoint": join_path(root, "checkpoints", "silver_upsert"),
        "monthly_checkpoint": join_path(root, "checkpoints", "monthly_summary"),
    }
