"""The stored layers of the transaction pipeline under one root folder.

* ``bronze/transactions``: raw rows with lineage, partitioned by ``batch_id``
  so that loading a batch again replaces exactly that batch.
* ``silver/transactions``: the cleaned layer.
* ``gold/<summary>``: the four summary tables, each replaced whole.
* ``recon/reconciliation_results``: verdict history, partitioned by batch.

Landed rows mostly come batch by batch and are stored as they come. If the
input mixes many batches in each file, every task would write a small file
into every batch, so the rows are then dealt by ``batch_id`` first; AQE splits
a hot batch over several writers. Other writes add no shuffle of their own: silver rows come out of
the key shuffle of deduplication, already spread by key hash, and gold
tables come out of their aggregations, whose small partitions AQE
coalesces into fewer files.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.operators.cleanse import build_silver
from cardflow.operators.summaries import GOLD_TABLES
from cardflow.schemas import BRONZE, SILVER
from cardflow.sources.csv_files import BAD_RECORD, read_csv
from cardflow.sources.landing import bronze_ingest
from cardflow.sources.storage import TableStore, gathered

BRONZE_TABLE = ("bronze", "transactions")
SILVER_TABLE = ("silver", "transactions")
RESULTS_TABLE = ("recon", "reconciliation_results")
QUARANTINE_TABLE = ("bronze", "quarantine")
REJECTED_TABLE = ("bronze", "rejected")
ERASED_TABLE = ("privacy", "erased_cards")
#: ``source_file`` of the row that keeps a batch's partition from being left as it was when no other rows remain.
MARKER = "(no file)"


def _card_hash(card: Column) -> Column:
    return F.sha2(card.cast("string"), 256)


class Lakehouse:
    """Writes and reads the pipeline's layer tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = TableStore(spark, root)

    # Erased card holders ----------------------------------------------------
    def keep_out(self, cards: DataFrame) -> None:
        """Leave the cards of ``cards`` (``cc_num``) out of every later load; they are listed by hash."""
        erased = cards.select(_card_hash(F.col("cc_num")).alias("card_hash"))
        if self.store.exists(*ERASED_TABLE):
            erased = erased.unionByName(self.store.read(*ERASED_TABLE))
        self.store.write(erased.distinct(), *ERASED_TABLE)

    def without_erased(self, rows: DataFrame) -> DataFrame:
        """``rows`` without those of erased cards."""
        if not self.store.exists(*ERASED_TABLE):
            return rows
        return rows.join(self.store.read(*ERASED_TABLE), _card_hash(F.col("cc_num")) == F.col("card_hash"), "left_anti")

    def landed(self, txns: DataFrame, manifest: DataFrame) -> DataFrame:
        """Landed rows with their lineage, as the raw layer should hold them."""
        return self.without_erased(bronze_ingest(txns, manifest))

    # Bronze ---------------------------------------------------------------
    def ingest_bronze(self, txns: DataFrame, manifest: DataFrame,
                      batches: Iterable[str] | None = None) -> DataFrame:
        """Load landed rows; with ``batches`` only those batches, each replacing its partition.

        Rows of files without a batch are loaded with every call. They replace
        each other as a whole, so a file that has been assigned to a batch
        since leaves them; that batch is then loaded as well.
        """
        bronze = self.landed(txns, manifest)
        replace = batches is not None
        if replace:
            wanted = {b for b in batches if b is not None} | self._newly_assigned(manifest)
            bronze = bronze.filter(F.col("batch_id").isin(list(wanted)) | F.col("batch_id").isNull())
            bronze = bronze.unionByName(self._markers([*wanted, None]))
        self._write_bronze(bronze, replace)
        return self.bronze()

    def _newly_assigned(self, manifest: DataFrame) -> set[str]:
        """Batches of files whose stored rows have no batch yet."""
        if not self.store.exists(*BRONZE_TABLE):
            return set()
        waiting = self.bronze().where("batch_id is null").select("source_file").distinct()
        assigned = manifest.where("batch_id is not null").join(waiting, "source_file", "left_semi")
        return {row[0] for row in assigned.select("batch_id").distinct().collect()}

    def _markers(self, batches: Iterable[str | None]) -> DataFrame:
        """A row for each batch that stands for its partition; readers skip it."""
        names = {"source_file": MARKER}
        return self.spark.createDataFrame(
            [tuple((names | {"batch_id": b}).get(f.name) for f in BRONZE.fields) for b in batches], BRONZE)

    def _write_bronze(self, rows: DataFrame, replace: bool) -> None:
        self.store.write(gathered(rows, "batch_id"), *BRONZE_TABLE, partition_by=("batch_id",), replace_partitions=replace)

    def load_csv(self, path: str, manifest: DataFrame) -> DataFrame:
        """Load the CSV files below ``path`` into the raw layer; records that don't fit go to the quarantine.

        The rows of each file replace those that an earlier load of it left in
        either table. Files are parsed once and staged. Returns the raw layer.
        """
        landed = self.store.write(read_csv(self.spark, path), "staging", "landed_csv")
        files = landed.select("source_file").distinct()
        bad = landed.where(F.col(BAD_RECORD).isNotNull()).select("source_file", BAD_RECORD)
        if self.store.exists(*QUARANTINE_TABLE):
            bad = bad.unionByName(self.quarantine().join(files, "source_file", "left_anti"))
        self.store.write(bad, *QUARANTINE_TABLE)

        rows = self.landed(landed.where(F.col(BAD_RECORD).isNull()), manifest)
        replace = self.store.exists(*BRONZE_TABLE)
        if replace:
            stored = self.bronze()
            held = stored.join(files, "source_file", "left_semi").select("batch_id").unionByName(rows.select("batch_id"))
            touched = [row[0] for row in held.distinct().collect()]
            same = F.col("batch_id").isin([b for b in touched if b is not None])
            same = same | F.col("batch_id").isNull() if None in touched else same
            rows = rows.unionByName(stored.where(same).join(files, "source_file", "left_anti").select(*BRONZE.names))
            rows = self.store.write(rows.unionByName(self._markers(touched)), "staging", "bronze")
        self._write_bronze(rows, replace)
        return self.bronze()

    def quarantine(self) -> DataFrame:
        """Landed records that did not fit, whole, with the file each came in."""
        return self.store.read(*QUARANTINE_TABLE)

    def rewrite_bronze(self, rows: DataFrame) -> None:
        """Replace the whole raw layer with ``rows`` out of it, which come batch by batch and so need no shuffle."""
        self.store.write(rows, *BRONZE_TABLE, partition_by=("batch_id",))

    def remove_batch(self, batch_id: str) -> DataFrame:
        """Take a batch's rows out of the raw layer."""
        self._write_bronze(self._markers([batch_id]), True)
        return self.bronze()

    def bronze(self) -> DataFrame:
        return self.store.read(*BRONZE_TABLE, BRONZE).filter(~F.col("source_file").eqNullSafe(MARKER))

    # Silver ---------------------------------------------------------------
    def build_silver(self, as_of: date | str, bronze: DataFrame | None = None) -> DataFrame:
        """Rebuild the cleaned layer from the stored raw layer."""
        silver = build_silver(bronze if bronze is not None else self.bronze(), as_of)
        self.store.write(silver, *SILVER_TABLE)
        return self.silver()

    def silver(self) -> DataFrame:
        return self.store.read(*SILVER_TABLE, SILVER)

    # Gold -----------------------------------------------------------------
    def refresh_gold(self, silver: DataFrame | None = None,
                     names: Iterable[str] = tuple(GOLD_TABLES)) -> dict[str, DataFrame]:
        """Recompute and replace each named gold table whole.

        Every table has its own pass, which scans only the columns it groups
        and sums; one shared pass would repeat each row for every table.
        """
        silver = silver if silver is not None else self.silver()
        return {name: self.store.write(GOLD_TABLES[name](silver), "gold", name) for name in names}

    def gold(self, name: str) -> DataFrame:
        return self.store.read("gold", name)

    # Catalog --------------------------------------------------------------
    def register(self, tables: Iterable[tuple[str, str]] | None = None) -> list[str]:
        """Expose stored layer tables in the session catalog as ``layer.table``."""
        tables = list(tables) if tables is not None else [
            t for t in [BRONZE_TABLE, SILVER_TABLE, RESULTS_TABLE] + [("gold", n) for n in GOLD_TABLES]
            if self.store.exists(*t)]
        return [self.store.register(layer, name) for layer, name in tables]


def catalog_inventory(spark: SparkSession, databases: Iterable[str]) -> DataFrame:
    """Every table of the given catalog databases with its row count, in name order."""
    parts = []
    for db in databases:
        for table in sorted(spark.catalog.listTables(db), key=lambda t: t.name):
            counted = spark.table(f"`{db}`.`{table.name}`").agg(F.count(F.lit(1)).alias("row_count"))
            parts.append(counted.select(F.lit(db).alias("layer"), F.lit(table.name).alias("table_name"),
                                        "row_count"))
    if not parts:
        return spark.createDataFrame([], "layer string, table_name string, row_count bigint")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
