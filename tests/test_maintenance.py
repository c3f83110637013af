"""File upkeep planned over a hand-made inventory (made up for the tests)."""

from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cardflow import jobs
from cardflow.operators import diff, maintenance
from cardflow.plans import upkeep
from cardflow.plans.lakehouse import BRONZE_TABLE, Lakehouse
from cardflow.schemas import LANDING_FILES, TABLE_FILES, TXN_COLUMNS
from cardflow.sources.storage import TableStore
from tests.rows import bronze_df, txn

UTC = timezone.utc
NOW = datetime(2024, 7, 1, tzinfo=UTC)
MB = 1024 * 1024


def inventory(spark, rows):
    return spark.createDataFrame(rows, TABLE_FILES)


def f(path, table="t", part=None, add=0, added=None, rem=None, removed=None, size=MB, rows=10, op="WRITE"):
    return (path, table, part, add, added or NOW - timedelta(days=30), rem, removed, size, rows, op)


def test_retention_keeps_recent_and_live(spark):
    inv = inventory(spark, [
        f("a", rem=1, removed=NOW - timedelta(hours=169)),
        f("b", rem=1, removed=NOW - timedelta(hours=167)),
        f("c"),
        f("a", rem=1, removed=NOW - timedelta(hours=169)),
    ])
    assert [r.file_path for r in maintenance.apply_retention(inv, NOW).collect()] == ["a"]


def test_profile_counts_copies_once(spark):
    inv = inventory(spark, [f("a", rows=0), f("a", rows=0), f("b", rows=None), f("c", rows=6),
                            f("d", rem=1, removed=NOW)])
    r = maintenance.file_profile(inv).first()
    assert (r.live_files, r.live_bytes, r.live_rows, r.avg_rows_per_file, r.empty_files) == (3, 3 * MB, 6, 3.0, 1)


def test_compaction_plan(spark):
    inv = inventory(spark, [f(f"p{i}", part="d=1", size=10 * MB, rows=100) for i in range(5)]
                    + [f("big", part="d=1", size=200 * MB)] + [f("lone", part="d=2")])
    plan = maintenance.compaction_plan(inv)
    rows = plan.collect()
    assert [(r.partition_value, r.files_before, r.bytes_before, r.rows_before, r.files_after) for r in rows] == \
        [("d=1", 5, 50 * MB, 500, 1)]


def test_compacting_a_stored_table_keeps_rows_and_fingerprint(spark, scratch):
    df = spark.range(0, 5000).select((F.col("id") % 97).alias("k"), F.col("id").cast("string").alias("v"))
    src = f"{scratch}/src"
    df.repartition(40).write.parquet(src)
    out = maintenance.compact_table_files(spark, src, f"{scratch}/dst", target_bytes=64 * 1024)
    before = spark.read.parquet(src)
    assert len(out.inputFiles()) < len(before.inputFiles())
    fp = lambda d: diff.fingerprint(d, ["k", "v"]).first().asDict()
    assert fp(out) == fp(before)


def test_compacting_a_partitioned_table_keeps_rows(spark, scratch):
    df = spark.range(0, 6000).select((F.col("id") % 3).alias("p"), F.col("id").cast("string").alias("v"))
    src = f"{scratch}/psrc"
    df.repartition(30).write.partitionBy("p").parquet(src)
    out = maintenance.compact_table_files(spark, src, f"{scratch}/pdst", target_bytes=32 * 1024,
                                          partition_by=("p",))
    before = spark.read.parquet(src)
    assert len(out.inputFiles()) < len(before.inputFiles())
    fp = lambda d: diff.fingerprint(d, ["p", "v"]).first().asDict()
    assert fp(out.select("p", "v")) == fp(before.select("p", "v"))


def test_compacting_the_raw_layer_changes_files_only(spark, data_root):
    stored, compacted = jobs.compact_raw_layer(spark, f"{data_root}/sf0.001").collect()
    assert (stored["copy"], compacted["copy"]) == ("stored", "compacted")
    assert compacted.file_count == 1 < stored.file_count
    assert stored.row_count > 0 and (stored.row_count, stored.fingerprint) == (compacted.row_count, compacted.fingerprint)


def test_stored_tables_are_compacted_under_their_readers(spark, scratch):
    lake = Lakehouse(spark, scratch)
    rows = bronze_df(spark, [txn(f"k{k}", file=f"f{k % 4}", batch=None) for k in range(40)])
    batches = {"f0": "B0", "f1": "B1", "f2": "B2", "f3": None}
    manifest = spark.createDataFrame([(name, batch, NOW, 1, "feed") for name, batch in batches.items()], LANDING_FILES)
    txns = rows.select(*TXN_COLUMNS)
    reader = lake.ingest_bronze(txns, manifest)
    silver = lake.build_silver("2024-07-01")
    lake.refresh_gold(silver, ["monthly_summary"])
    report = {r.table_name: r for r in upkeep.compact_layers(lake).collect()}
    raw = report["bronze.transactions"]
    assert (raw.files_before, raw.files_after, raw.rows_before, raw.rows_after) == (4, 1, 40, 40)
    assert all(r.fingerprint_before == r.fingerprint_after and r.files_after == 1 for r in report.values())
    assert reader.count() == 40

    now = datetime.now(UTC)
    assert upkeep.delete_expired(lake, upkeep.COMPACTED, now + timedelta(hours=167)) == 0
    assert upkeep.delete_expired(Lakehouse(spark, scratch), upkeep.COMPACTED, now + timedelta(hours=169)) == 0
    assert reader.count() == 40
    listed = lake.store.files(*BRONZE_TABLE).where("removed_at is not null")
    assert lake.store.delete_listed(listed.unionByName(inventory(spark, [f("elsewhere.parquet")]))) == 4
    assert lake.store.files(*BRONZE_TABLE).where("removed_at is not null").count() == 0
    assert lake.bronze().count() == 40

    again = lake.ingest_bronze(txns, manifest, ["B1"])
    assert sorted(r.trans_num for r in again.collect()) == sorted(f"k{k}" for k in range(40))


def test_compaction_puts_whole_files_together(spark, scratch):
    store = TableStore(spark, scratch)
    store.write(spark.range(0, 4000, 1, 4).select("id", F.expr("id div 1000").alias("part")), "silver", "numbers")
    size = store.files("silver", "numbers").agg(F.sum("size_bytes")).first()[0]
    done = store.compact("silver", "numbers", target_bytes=size // 2 + 1)
    placed = store.read("silver", "numbers").withColumn("file", F.input_file_name())
    spread = placed.groupBy("part").agg(F.count_distinct("file").alias("files"), F.count("id").alias("rows"))
    assert (done["files_before"], done["files_after"]) == (4, 2)
    assert sorted(spread.collect()) == [(part, 1, 1000) for part in range(4)]


def test_several_tasks_can_read_a_compacted_file(spark, scratch):
    store = TableStore(spark, scratch)
    store.write(spark.range(0, 2_500_000, 1, 4).select(F.xxhash64("id").alias("value")), "gold", "t")
    assert store.compact("gold", "t")["files_after"] == 1
    [path] = store.read("gold", "t").inputFiles()
    assert pq.ParquetFile(path.removeprefix("file://")).num_row_groups > 1
