"""Runnable jobs: one function per query, each taking (spark, data_dir).

``data_dir`` holds the input tables as ``<name>.parquet``. Jobs that build
or store layers write under a fresh folder in the cluster's shared folder
(``spark.checkpoint.dir``). Reporting jobs read the stored bronze and
silver layers, built once per input folder and Spark application, the way
dashboards read the stored tables of the last pipeline run.

Fixed run parameters of the transaction pipeline are module constants.
"""

from __future__ import annotations

import hashlib
import os
import secrets
from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.functions.encode import with_row_hash
from cardflow.operators import (
    anonymous, arrivals, audit, cleanse, diff, history, maintenance, purchases, reconcile as rc, refunds, reports, summaries,
)
from cardflow.plans import batches as batch_plan, erasure
from cardflow.plans.batches import batch_ids, merge_batches
from cardflow.plans.dashboard import dashboard_refresh
from cardflow.plans.lakehouse import BRONZE_TABLE, REJECTED_TABLE, RESULTS_TABLE, Lakehouse
from cardflow.plans.merge import MonthlyGold, SilverMerge
from cardflow.plans.upkeep import run_upkeep
from cardflow.schemas import BRONZE, RESULTS
from cardflow.session import join_path, run_dir, shared_dir
from cardflow.sources import inputs
from cardflow.sources import landing

# Run parameters of the transaction pipeline.
AS_OF = "2024-07-01"
RECON_TIME = datetime(2024, 7, 1, tzinfo=timezone.utc)
RECON_PIPELINE = "txn_recon"
RECON_BATCH = "ALL"
RECON_EXECUTOR = "svc_recon_01"
SNAPSHOT_TIME = datetime(2024, 1, 1, tzinfo=timezone.utc)
MODEL_TIME = datetime(2024, 1, 1, tzinfo=timezone.utc)
MAINTENANCE_NOW = datetime(2024, 7, 1, tzinfo=timezone.utc)
SAMPLE_SIZE = 10

_LAYERS: dict[tuple, "Layers"] = {}


class Layers:
    """Stored bronze and silver layers of one input folder, plus lazily stored gold."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.lake = Lakehouse(spark, run_dir(spark, "layers"))
        txns = inputs.read_card_txns(spark, data_dir)
        manifest = inputs.read_landing_files(spark, data_dir)
        self.bronze = self.lake.ingest_bronze(txns, manifest)
        self.silver = self.lake.build_silver(AS_OF)
        self._stored: set[str] = set()

    def gold(self, name: str) -> DataFrame:
        """The stored gold table, computed and stored on first use; always a fresh read."""
        if name not in self._stored:
            self.refresh_gold([name])
        return self.lake.gold(name)

    def refresh_gold(self, names) -> dict[str, DataFrame]:
        out = self.lake.refresh_gold(self.silver, names=names)
        self._stored.update(out)
        return out


def _signature(spark: SparkSession, data_dir: str) -> str:
    """Tells the state of the input tables apart by the size and time of their files."""
    parts = [data_dir]
    for name in ("card_txns", "landing_files"):
        path = spark._jvm.org.apache.hadoop.fs.Path(join_path(data_dir, f"{name}.parquet"))
        found = path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)
        parts += sorted(f"{f.getPath()}:{f.getLen()}:{f.getModificationTime()}" for f in found)
    return hashlib.sha1("|".join(parts).encode()).hexdigest()


def layers(spark: SparkSession, data_dir: str) -> Layers:
    """The stored layers for ``data_dir``, built on first use in this application."""
    shared_dir(spark)
    key = (spark.conf.get("spark.app.id", None) or id(spark), _signature(spark, data_dir))
    if key not in _LAYERS:
        _LAYERS[key] = Layers(spark, data_dir)
    return _LAYERS[key]


def _fresh_lake(spark: SparkSession, name: str) -> Lakehouse:
    shared_dir(spark)
    return Lakehouse(spark, run_dir(spark, name))


def _txns(spark, data_dir):
    return inputs.read_card_txns(spark, data_dir)


def _manifest(spark, data_dir):
    return inputs.read_landing_files(spark, data_dir)


def _bronze(spark, data_dir):
    return layers(spark, data_dir).bronze


def _silver(spark, data_dir):
    return layers(spark, data_dir).silver


def _layer_pair(spark, data_dir):
    lay = layers(spark, data_dir)
    return {"Bronze": lay.bronze, "Silver": lay.silver}


# Raw and cleaned layer builds -------------------------------------------------

def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every landed row with its file lineage and store the raw layer."""
    lake = _fresh_lake(spark, "bronze_ingest")
    return lake.ingest_bronze(_txns(spark, data_dir), _manifest(spark, data_dir))


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the cleaned layer from a freshly stored raw layer.

    Prints the null count of every column of the stored layer.
    """
    lake = _fresh_lake(spark, "silver_build")
    lake.ingest_bronze(_txns(spark, data_dir), _manifest(spark, data_dir))
    silver = lake.build_silver(AS_OF)
    profile = rc.null_profile(silver).first().asDict()
    print("silver null counts: " + ", ".join(f"{k}={v}" for k, v in profile.items()))
    return silver


def snapshot_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned layer as it stood at SNAPSHOT_TIME: only rows loaded by then."""
    bronze = _bronze(spark, data_dir)
    # The date repeats the time's condition in a form that lets the scan skip files and row groups.
    loaded = bronze.filter((F.col("load_date") <= F.lit(SNAPSHOT_TIME.date()))
                           & (F.col("ingestion_timestamp") <= F.lit(SNAPSHOT_TIME)))
    return cleanse.build_silver(loaded, AS_OF)


def silver_merge_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each load batch into the cleaned layer in order, then read it."""
    lake = _fresh_lake(spark, "silver_merge_batch")
    bronze = lake.ingest_bronze(_txns(spark, data_dir), _manifest(spark, data_dir))
    return merge_batches(spark, lake, bronze, AS_OF).silver()


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge batches in order, recomputing only the touched months of monthly gold."""
    lake = _fresh_lake(spark, "gold_incremental_refresh")
    bronze = lake.ingest_bronze(_txns(spark, data_dir), _manifest(spark, data_dir))
    monthly = MonthlyGold(spark, lake.store)
    merge_batches(spark, lake, bronze, AS_OF, monthly)
    return monthly.read()


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every raw row the cleaned layer does not keep, with its reason."""
    lay = layers(spark, data_dir)
    rows = cleanse.rejected_rows(lay.bronze, AS_OF)
    return lay.lake.store.write(rows, "silver", "rejected_rows")


def flag_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleanse.flag_duplicates(_bronze(spark, data_dir))


def row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleanse.row_accounting(_bronze(spark, data_dir), AS_OF)


def row_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_row_hash(_bronze(spark, data_dir))


def transaction_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every version of each transaction as later loads corrected it."""
    lay = layers(spark, data_dir)
    return lay.lake.store.write(history.transaction_versions(lay.bronze), "silver", "transaction_versions")


def monthly_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each load batch revised the monthly totals reported before it."""
    return history.monthly_revisions(_bronze(spark, data_dir), AS_OF)


def card_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the card of each cleaned transaction did just before."""
    return purchases.card_activity(_silver(spark, data_dir))


def fraud_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and store a fraud model on the transactions before MODEL_TIME, and score all later ones with the stored model.

    Prints the share of pairs of a fraud and another transaction that the scores rank correctly.
    """
    from cardflow.operators import fraud_model

    silver = _silver(spark, data_dir)
    path = join_path(run_dir(spark, "fraud_scoring"), "model")
    fraud_model.train(silver, MODEL_TIME).write().save(path)
    scores = fraud_model.score(silver, PipelineModel.load(path), MODEL_TIME)
    print(f"fraud scores rank {fraud_model.share_ranked(scores, silver):.1%} of pairs correctly")
    return scores


def double_counted_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases that the cleaned layer holds under several transaction keys."""
    return purchases.double_counted_purchases(_silver(spark, data_dir))


def compromise_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants whose customers suffer their first fraud soon after buying there."""
    return purchases.compromise_points(_silver(spark, data_dir))


def match_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The purchase that each refund reverses."""
    return refunds.match_refunds(_bronze(spark, data_dir), _silver(spark, data_dir), AS_OF)


def anonymous_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a copy of the cleaned layer without card numbers or names.

    The key of the card tokens comes from the environment variable
    CARDFLOW_TOKEN_KEY; without it each run has a random key of its own.
    """
    key = os.environ.get("CARDFLOW_TOKEN_KEY", "").encode() or secrets.token_bytes(32)
    lay = layers(spark, data_dir)
    return lay.lake.store.write(anonymous.anonymous_copy(lay.silver, key), "shared", "transactions")


# Landing ---------------------------------------------------------------------

def manifest_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.manifest_reconcile(_txns(spark, data_dir), _manifest(spark, data_dir))


def landing_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.landing_inventory(_manifest(spark, data_dir))


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    names = ("card_txns", "landing_files", "recon_results", "table_files")
    return landing.table_shape({n: inputs.read_input(spark, data_dir, n) for n in names},
                               {n: len(inputs.stored_columns(spark, data_dir, n)) for n in names})


# Gold -------------------------------------------------------------------------

def _gold(name):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return layers(spark, data_dir).refresh_gold([name])[name]
    job.__name__ = name
    job.__doc__ = f"Store and return the {name.replace('_', ' ')} gold table."
    return job


monthly_summary = _gold("monthly_summary")
customer_summary = _gold("customer_summary")
merchant_summary = _gold("merchant_summary")
fraud_summary = _gold("fraud_summary")


def category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.category_totals(_silver(spark, data_dir))


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the four gold tables and list each with its row count."""
    lay = layers(spark, data_dir)
    stored = lay.refresh_gold(list(summaries.GOLD_TABLES))
    parts = [t.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
             for n, t in stored.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def transaction_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.transaction_trend(layers(spark, data_dir).gold("monthly_summary"))


def top_fraud_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_fraud_segments(layers(spark, data_dir).gold("fraud_summary"))


def top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_merchants(layers(spark, data_dir).gold("merchant_summary"))


def headline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = layers(spark, data_dir)
    return reports.headline_metrics(lay.silver, lay.gold("monthly_summary"), lay.gold("merchant_summary"))


def gold_tie_out(spark: SparkSession, data_dir: str) -> DataFrame:
    lay = layers(spark, data_dir)
    return rc.gold_tie_out(lay.gold("monthly_summary"), lay.silver)


# Dashboard tiles over silver ----------------------------------------------------

def _over_silver(fn, name):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(_silver(spark, data_dir))
    job.__name__ = name
    job.__doc__ = (fn.__doc__ or name).strip().splitlines()[0]
    return job


total_records = _over_silver(reports.total_records, "total_records")
total_fraud = _over_silver(reports.total_fraud, "total_fraud")
fraud_percentage = _over_silver(reports.fraud_percentage, "fraud_percentage")
kpi_transactions = _over_silver(reports.kpi_transactions, "kpi_transactions")
kpi_value = _over_silver(reports.kpi_value, "kpi_value")
kpi_fraud_loss = _over_silver(reports.kpi_fraud_loss, "kpi_fraud_loss")
kpi_fraud_rate = _over_silver(reports.kpi_fraud_rate, "kpi_fraud_rate")
monthly_fraud_split = _over_silver(reports.monthly_fraud_split, "monthly_fraud_split")
monthly_fraud_amount = _over_silver(reports.monthly_fraud_amount, "monthly_fraud_amount")
fraud_by_amount_band = _over_silver(reports.fraud_by_amount_band, "fraud_by_amount_band")
dq_status_counts = _over_silver(reports.dq_status_counts, "dq_status_counts")
merchant_monthly_fraud = _over_silver(reports.merchant_monthly_fraud, "merchant_monthly_fraud")
dq_status_share = _over_silver(reports.dq_status_share, "dq_status_share")
category_fraud_rate = _over_silver(reports.category_fraud_rate, "category_fraud_rate")
category_fraud_loss = _over_silver(reports.category_fraud_loss, "category_fraud_loss")
high_risk_merchants = _over_silver(reports.high_risk_merchants, "high_risk_merchants")
unique_counts = _over_silver(reports.unique_counts, "unique_counts")
approx_unique_counts = _over_silver(reports.approx_unique_counts, "approx_unique_counts")
null_profile = _over_silver(rc.null_profile, "null_profile")
check_duplicates = _over_silver(rc.check_duplicates, "check_duplicates")
check_business_rule = _over_silver(rc.check_business_rule, "check_business_rule")
duplicate_keys = _over_silver(rc.duplicate_keys, "duplicate_keys")
negative_amount_count = _over_silver(rc.negative_amount_count, "negative_amount_count")
critical_null_counts = _over_silver(rc.critical_null_counts, "critical_null_counts")
time_coverage = _over_silver(rc.time_coverage, "time_coverage")


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sample_rows(_silver(spark, data_dir), SAMPLE_SIZE, "Silver")


# Layer comparisons --------------------------------------------------------------

def _pairwise(fn, name):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        lay = layers(spark, data_dir)
        return fn(lay.bronze, lay.silver)
    job.__name__ = name
    job.__doc__ = (fn.__doc__ or name).strip().splitlines()[0]
    return job


check_row_count = _pairwise(rc.check_row_count, "check_row_count")
check_schema = _pairwise(rc.check_schema, "check_schema")
check_aggregate = _pairwise(rc.check_aggregate, "check_aggregate")
check_hash_count = _pairwise(rc.check_hash_count, "check_hash_count")
check_content_hash = _pairwise(diff.check_content_hash, "check_content_hash")
row_diff = _pairwise(diff.row_diff, "row_diff")


def _layered(fn, name):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(_layer_pair(spark, data_dir))
    job.__name__ = name
    job.__doc__ = (fn.__doc__ or name).strip().splitlines()[0]
    return job


layer_row_counts = _layered(rc.layer_row_counts, "layer_row_counts")
layer_amount_totals = _layered(rc.layer_amount_totals, "layer_amount_totals")
layer_fraud_counts = _layered(rc.layer_fraud_counts, "layer_fraud_counts")
layer_freshness = _layered(rc.layer_freshness, "layer_freshness")
schema_compare = _layered(rc.schema_compare, "schema_compare")


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load batch, rows that landed after the previous batch had landed."""
    return arrivals.late_arrivals(_bronze(spark, data_dir))


def volume_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose transactions never or only partly arrived."""
    return arrivals.volume_gaps(_silver(spark, data_dir))


def card_holder_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards held under more than one holder variant."""
    return arrivals.card_holder_drift(_silver(spark, data_dir))


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rc.load_summary(_bronze(spark, data_dir))


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven validations between the layers, stored in the verdict history."""
    lay = layers(spark, data_dir)
    verdicts = rc.reconcile(lay.bronze, lay.silver)
    stored = audit.record_results(lay.lake.store, verdicts, RECON_PIPELINE, RECON_BATCH,
                                  RECON_TIME, RECON_EXECUTOR)
    return stored.filter(F.col("batch_id") == RECON_BATCH)


def reconcile_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven verdicts for every load batch, to show which batch fails which check."""
    lay = layers(spark, data_dir)
    return rc.reconcile_by_batch(lay.bronze, lay.silver)


def layer_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored layer table with its row count; layers never reconciled before are reconciled first."""
    lay = layers(spark, data_dir)
    if lay.lake.store.exists(*RESULTS_TABLE):
        results = lay.lake.store.read(*RESULTS_TABLE, RESULTS)
    else:
        results = reconcile_layers(spark, data_dir)
    tables = [("bronze", "transactions", lay.bronze), ("silver", "transactions", lay.silver)]
    tables += [("gold", n, lay.gold(n)) for n in summaries.GOLD_TABLES]
    tables.append(("recon", "reconciliation_results", results))
    parts = [t.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count")
             for layer, name, t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Verdict history --------------------------------------------------------------

def _over_results(fn, name):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(inputs.read_recon_results(spark, data_dir))
    job.__name__ = name
    job.__doc__ = (fn.__doc__ or name).strip().splitlines()[0]
    return job


validation_status_counts = _over_results(audit.validation_status_counts, "validation_status_counts")
validation_report = _over_results(audit.validation_report, "validation_report")
validation_pass_rate = _over_results(audit.validation_pass_rate, "validation_pass_rate")
validation_log = _over_results(audit.validation_log, "validation_log")
validation_history = _over_results(audit.validation_history, "validation_history")


# File upkeep --------------------------------------------------------------------

def _inventory(spark, data_dir):
    return inputs.read_table_files(spark, data_dir)


def file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return maintenance.file_profile(_inventory(spark, data_dir))


def compact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which small files of the listed tables to rewrite, per partition, into how many."""
    return maintenance.compaction_plan(_inventory(spark, data_dir))


def compact_raw_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the stored raw layer, which has small files for every batch, as few large ones; compare both copies."""
    path = layers(spark, data_dir).lake.store.path(*BRONZE_TABLE)
    compacted = maintenance.compact_table_files(spark, path, run_dir(spark, "compacted"), schema=BRONZE)
    return maintenance.stored_copies({"stored": spark.read.schema(BRONZE).parquet(path).select(*BRONZE.names),
                                      "compacted": compacted})


def snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return maintenance.snapshot_history(_inventory(spark, data_dir))


def apply_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the superseded files past the retention period; those that this run's storage holds are deleted."""
    expired = maintenance.apply_retention(_inventory(spark, data_dir), MAINTENANCE_NOW)
    layers(spark, data_dir).lake.store.delete_listed(expired)
    return expired


def table_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled upkeep of the stored layers: compact, delete expired files, profile what is left."""
    lake = _fresh_lake(spark, "table_maintenance")
    lake.ingest_bronze(_txns(spark, data_dir), _manifest(spark, data_dir))
    lake.refresh_gold(lake.build_silver(AS_OF), names=["monthly_summary"])
    return run_upkeep(lake, datetime.now(timezone.utc))


# Scheduled runs ------------------------------------------------------------------

def daily_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the latest load batch end to end on top of the layers of earlier batches.

    Earlier batches are loaded in bulk (the merge's end state equals a full
    build), then the latest batch goes through the incremental path.
    """
    lake = _fresh_lake(spark, "daily_batch_run")
    txns, manifest = _txns(spark, data_dir), _manifest(spark, data_dir)
    all_batches = batch_ids(landing.bronze_ingest(txns, manifest))
    if not all_batches:
        return spark.createDataFrame([], RESULTS)
    latest, earlier = all_batches[-1], all_batches[:-1]
    if earlier:
        bronze = lake.ingest_bronze(txns, manifest, batches=earlier)
        merge = SilverMerge(spark, lake.store, AS_OF)
        merge.bootstrap(bronze)
        MonthlyGold(spark, lake.store).rebuild(merge.silver())
    return batch_plan.daily_batch_run(spark, lake, txns, manifest, latest, AS_OF,
                                datetime.now(timezone.utc), RECON_PIPELINE, RECON_EXECUTOR)


def withdraw_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the largest load batch back out of all stored layers and return the cleaned layer without it."""
    lake = _fresh_lake(spark, "withdraw_batch")
    bronze = lake.ingest_bronze(_txns(spark, data_dir), _manifest(spark, data_dir))
    merge = SilverMerge(spark, lake.store, AS_OF)
    merge.bootstrap(bronze)
    batch_plan.load_gold(spark, lake, merge)
    sizes = bronze.where("batch_id is not null").groupBy("batch_id").count()
    largest = sizes.orderBy(F.desc("count"), F.desc("batch_id")).first()
    return batch_plan.withdraw_batch(spark, lake, largest["batch_id"], AS_OF) if largest else merge.silver()


def erase_card_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the three busiest cards from all stored layers and their earlier versions."""
    lake = _fresh_lake(spark, "erase_card_holders")
    bronze = lake.ingest_bronze(_txns(spark, data_dir), _manifest(spark, data_dir))
    lake.store.write(cleanse.rejected_rows(bronze, AS_OF), *REJECTED_TABLE)
    lake.refresh_gold(lake.build_silver(AS_OF))
    busiest = bronze.groupBy("cc_num").count().orderBy(F.desc("count"), "cc_num").limit(3)
    return erasure.erase_card_holders(lake, busiest.select("cc_num"), AS_OF)


def dashboard_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute and store every dashboard tile; list tiles with their row counts."""
    lay = layers(spark, data_dir)
    gold = {name: lay.gold(name) for name in ("monthly_summary", "merchant_summary", "fraud_summary")}
    return dashboard_refresh(lay.lake.store, lay.bronze, lay.silver, gold,
                             inputs.read_recon_results(spark, data_dir))


dashboard_refresh_job.__name__ = "dashboard_refresh"


# Streaming -----------------------------------------------------------------------

def _stream_lake(spark: SparkSession, data_dir: str, name: str):
    """A fresh lake with the raw layer stored, to be read as a stream."""
    lake = _fresh_lake(spark, name)
    lake.ingest_bronze(_txns(spark, data_dir), _manifest(spark, data_dir))
    return lake


def silver_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the raw layer as a stream into the cleaned layer, upserting by key."""
    from cardflow.streaming import upsert

    lake = _stream_lake(spark, data_dir, "silver_stream_upsert")
    paths = upsert.stream_paths(lake.store.root)
    return upsert.run_silver_upsert(spark, lake.store.path("bronze", "transactions"), lake.store,
                                    AS_OF, paths["upsert_checkpoint"], paths["events"])


def monthly_summary_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals kept current from the silver upsert stream."""
    from cardflow.streaming import upsert

    lake = _stream_lake(spark, data_dir, "monthly_summary_stream")
    paths = upsert.stream_paths(lake.store.root)
    upsert.run_silver_upsert(spark, lake.store.path("bronze", "transactions"), lake.store,
                             AS_OF, paths["upsert_checkpoint"], paths["events"])
    return upsert.run_monthly_stream(spark, lake.store, AS_OF, paths["events"],
                                     paths["monthly_checkpoint"])
