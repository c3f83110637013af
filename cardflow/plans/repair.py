"""Repair of stored layers whose raw rows no longer match the landed files."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.functions.encode import row_hash_column
from cardflow.plans.lakehouse import Lakehouse
from cardflow.schemas import BRONZE

REPAIRS_TABLE = ("recon", "repaired_batches")


def damaged_batches(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """Load batches whose stored rows differ from the landed ones: ``landed_rows``, ``missing_rows``, ``surplus_rows``.

    Rows are compared over all columns, repeats counted, by the first 128 bits of their hashes.
    Copies are counted before the shuffle, and nothing is joined.
    """
    def hashed(rows: DataFrame, held: int) -> DataFrame:
        rows = rows.select(*BRONZE.names)
        return rows.select("batch_id", F.unhex(F.substring(row_hash_column(rows), 1, 32)).alias("hash"), F.lit(held).alias("held"), F.lit(1 - held).alias("came"))

    copies = hashed(stored, 1).unionByName(hashed(landed, 0)).groupBy("batch_id", "hash").agg(
        F.sum("held").alias("held"), F.sum("came").alias("came"))
    return copies.groupBy("batch_id").agg(
        F.sum("came").alias("landed_rows"), F.sum(F.greatest(F.col("came") - F.col("held"), F.lit(0))).alias("missing_rows"),
        F.sum(F.greatest(F.col("held") - F.col("came"), F.lit(0))).alias("surplus_rows")).where("missing_rows + surplus_rows > 0")


def repair_layers(lake: Lakehouse, txns: DataFrame, manifest: DataFrame, as_of: date | str) -> DataFrame:
    """Reload the damaged batches, and no others, and rebuild the cleaned and gold layers if there were any.

    Returns the batches with their damage, kept as a table. The raw layer is
    repaired last: a run that was stopped before finds the damage again.
    """
    landed, stored = lake.landed(txns, manifest), lake.bronze()
    found = lake.store.write(damaged_batches(stored, landed), *REPAIRS_TABLE)
    batches = [row[0] for row in found.select("batch_id").collect()]
    if batches:
        damaged = F.coalesce(F.col("batch_id").isin([b for b in batches if b is not None]), F.lit(None in batches))
        sound = stored.where(~damaged).unionByName(landed.where(damaged))
        lake.refresh_gold(lake.build_silver(as_of, sound))
        lake.ingest_bronze(txns, manifest, batches)
    return found
