"""Landed-file readers and the raw-layer ingest."""

import os

from pyspark.sql import functions as F

from cardflow.sources import inputs, landing


def test_unlisted_files_keep_rows_with_null_lineage(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    txns, manifest = inputs.read_card_txns(spark, data_dir), inputs.read_landing_files(spark, data_dir)
    bronze = landing.bronze_ingest(txns, manifest)
    assert bronze.count() == txns.count()
    listed = manifest.select("source_file")
    unlisted = txns.join(listed, "source_file", "left_anti").count()
    assert bronze.filter(F.col("batch_id").isNull() & F.col("ingestion_timestamp").isNull()).count() >= unlisted > 0


def test_landed_file_listing_reads_metadata_only(spark, scratch):
    from cardflow.sources.landing import list_landed_files

    df = spark.createDataFrame([("k1", 5.0), ("k2", 6.0)], "trans_num string, amt double")
    df.coalesce(1).write.option("header", True).csv(f"{scratch}/landing/2024/01/01")
    listed = list_landed_files(spark, f"{scratch}/landing")
    rows = listed.collect()
    assert len(rows) == 1 and rows[0].source_file.endswith(".csv") and rows[0].n_bytes > 0
    assert "content" not in listed._jdf.queryExecution().executedPlan().toString().split("ReadSchema")[1][:200]


def test_stored_layers_register_in_the_catalog(spark, data_root, scratch):
    from cardflow.plans.lakehouse import Lakehouse, catalog_inventory

    data_dir = os.path.join(data_root, "sf0.001")
    lake = Lakehouse(spark, scratch)
    bronze = lake.ingest_bronze(inputs.read_card_txns(spark, data_dir), inputs.read_landing_files(spark, data_dir))
    silver = lake.build_silver("2024-07-01")
    names = lake.register()
    assert names[:2] == ["bronze.transactions", "silver.transactions"]
    assert spark.table("bronze.transactions").count() == bronze.count()
    inv = {(r.layer, r.table_name): r.row_count for r in catalog_inventory(spark, ["bronze", "silver"]).collect()}
    assert inv == {("bronze", "transactions"): bronze.count(), ("silver", "transactions"): silver.count()}
