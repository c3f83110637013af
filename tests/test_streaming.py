"""Continuous ingest resumes from its checkpoint without loss or doubling."""

import os

from pyspark.sql import functions as F

from cardflow.schemas import CARD_TXNS, LANDING_FILES
from cardflow.sources import inputs, landing
from cardflow.streaming.ingest import run_bronze_ingest
from cardflow.testing import normalized
from tests.rows import bronze_df, txn


def test_ingest_resumes_after_stop(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.001")
    txns, manifest = inputs.read_card_txns(spark, data_dir), inputs.read_landing_files(spark, data_dir)
    files = sorted(r[0] for r in txns.select("source_file").distinct().collect())
    landing_dir, bronze_dir, ckpt = f"{scratch}/landing", f"{scratch}/bronze", f"{scratch}/ckpt"
    for i, name in enumerate(files):
        txns.filter(F.col("source_file") == name).coalesce(1).write.parquet(f"{landing_dir}/f{i:03d}")
        if i == 1:
            first = run_bronze_ingest(spark, f"{landing_dir}/*", lambda: manifest, bronze_dir, ckpt)
            assert first.count() == txns.filter(F.col("source_file").isin(files[:2])).count()
    out = run_bronze_ingest(spark, f"{landing_dir}/*", lambda: manifest, bronze_dir, ckpt)
    again = run_bronze_ingest(spark, f"{landing_dir}/*", lambda: manifest, bronze_dir, ckpt)
    expected = landing.bronze_ingest(txns, manifest)
    key = lambda rows: sorted(normalized(rows), key=repr)
    assert key(out.collect()) == key(expected.collect())
    assert again.count() == expected.count()


def test_ingest_of_landed_csv_files(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.001")
    txns, manifest = inputs.read_card_txns(spark, data_dir), inputs.read_landing_files(spark, data_dir)
    (txns.write.option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(f"{scratch}/landing"))
    out = run_bronze_ingest(spark, f"{scratch}/landing", lambda: manifest, f"{scratch}/bronze", f"{scratch}/ckpt",
                            fmt="csv", max_files_per_trigger=2)
    expected = landing.bronze_ingest(txns, manifest)
    key = lambda df: sorted(normalized(df.fillna("").collect()), key=repr)
    assert key(out) == key(expected)


def test_files_listed_while_the_ingest_runs_get_their_batch(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.001")
    txns, manifest = inputs.read_card_txns(spark, data_dir), inputs.read_landing_files(spark, data_dir)
    files = [r[0] for r in manifest.where("batch_id is not null").join(txns, "source_file").select("source_file")
             .distinct().orderBy("source_file").limit(2).collect()]
    for k, name in enumerate(files):
        txns.filter(F.col("source_file") == name).coalesce(1).write.parquet(f"{scratch}/landing/f{k}")
    reads = []

    def growing_manifest():
        reads.append(len(reads))
        return manifest.limit(0) if len(reads) == 1 else manifest

    out = run_bronze_ingest(spark, f"{scratch}/landing/*", growing_manifest, f"{scratch}/bronze", f"{scratch}/ckpt")
    listed = {r.source_file: r.batch_id for r in out.select("source_file", "batch_id").distinct().collect()}
    assert len(reads) == 2 and sorted(listed) == files
    assert sum(batch is not None for batch in listed.values()) == 1


def test_many_small_files_are_taken_together(spark, scratch):
    manifest = spark.createDataFrame([], LANDING_FILES)
    for k in range(6):
        bronze_df(spark, [txn(f"k{k}")]).select(*CARD_TXNS.names).coalesce(1).write.parquet(f"{scratch}/landing/f{k}")
    out = run_bronze_ingest(spark, f"{scratch}/landing/*", lambda: manifest, f"{scratch}/bronze", f"{scratch}/ckpt",
                            max_bytes_per_trigger=1 << 20)
    assert sorted(r.trans_num for r in out.collect()) == [f"k{k}" for k in range(6)]
    assert [d for d in os.listdir(f"{scratch}/bronze") if d.startswith("micro_batch=")] == ["micro_batch=0"]


def test_a_backlog_is_merged_at_once_unless_limited(spark, scratch, monkeypatch):
    from pyspark.sql.streaming import DataStreamReader

    from cardflow.streaming import upsert

    bronze_df(spark, [txn()]).write.parquet(f"{scratch}/bronze")
    limits, set_option = [], DataStreamReader.option

    def option(reader, name, value):
        limits.append((name, value))
        return set_option(reader, name, value)

    monkeypatch.setattr(DataStreamReader, "option", option)
    upsert.raw_stream(spark, f"{scratch}/bronze")
    assert limits == []
    upsert.raw_stream(spark, f"{scratch}/bronze", 1000)
    assert limits == [("maxBytesPerTrigger", 1000)]
