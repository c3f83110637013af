"""Loading in steps, replacing tables under their readers, and landed CSV files."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from cardflow.operators.cleanse import build_silver
from cardflow.operators.reconcile import check_schema
from cardflow.functions.money import int_div
from cardflow.functions.timeparse import parse_utc_timestamp
from cardflow.plans.lakehouse import Lakehouse
from cardflow.schemas import LANDING_FILES, TXN_COLUMNS
from cardflow.sources.storage import TableStore, gathered
from tests.rows import bronze_df, txn

LANDED = datetime(2024, 1, 1, tzinfo=timezone.utc)


def manifest(spark, batches):
    return spark.createDataFrame([(name, batch, LANDED, 1, "feed") for name, batch in batches.items()], LANDING_FILES)


def keys(df):
    return sorted((r.trans_num, r.batch_id) for r in df.collect())


def test_batches_loaded_one_by_one_lose_and_double_nothing(spark, scratch):
    rows = bronze_df(spark, [txn("a", file="f1"), txn("b", file="f2"), txn("c", file="f3"), txn("d", file="unlisted")])
    txns = rows.select(*TXN_COLUMNS)
    lake = Lakehouse(spark, scratch)
    early = manifest(spark, {"f1": "B1", "f2": "B2", "f3": None})
    lake.ingest_bronze(txns, early, ["B1"])
    lake.ingest_bronze(txns, early, ["B2"])
    assert sorted(r.trans_num for r in lake.bronze().collect()) == ["a", "b", "c", "d"]
    listed = txns.filter("source_file != 'unlisted'")
    late = manifest(spark, {"f1": "B1", "f2": "B2", "f3": "B3"})
    assert keys(lake.ingest_bronze(listed, late, ["B3"])) == [("a", "B1"), ("b", "B2"), ("c", "B3")]


def test_a_file_assigned_to_a_loaded_batch_is_not_lost(spark, scratch):
    txns = bronze_df(spark, [txn("a", file="f1"), txn("b", file="f2"), txn("c", file="f3")]).select(*TXN_COLUMNS)
    lake = Lakehouse(spark, scratch)
    lake.ingest_bronze(txns, manifest(spark, {"f1": "B1", "f2": "B2", "f3": None}), ["B1"])
    late = manifest(spark, {"f1": "B1", "f2": "B2", "f3": "B1"})
    assert keys(lake.ingest_bronze(txns, late, ["B2"])) == [("a", "B1"), ("b", "B2"), ("c", "B1")]


def test_results_stay_readable_when_a_table_is_replaced(spark, scratch):
    store = TableStore(spark, scratch)
    first = store.write(spark.range(3), "gold", "t")
    second = store.write(spark.range(5), "gold", "t")
    assert (first.count(), second.count(), store.read("gold", "t").count()) == (3, 5, 5)


def test_schema_check_sees_what_is_stored(spark, scratch):
    lake = Lakehouse(spark, scratch)
    rows = bronze_df(spark, [txn("a")])
    silver = lake.build_silver("2024-07-01", rows)
    assert check_schema(rows, silver).first().status == "PASS"
    lake.store.write(silver.drop("zip"), "silver", "transactions")
    assert tuple(check_schema(rows, lake.silver()).first())[1:] == ("FAIL", "zip")


def test_division_is_exact_and_time_text_ends_with_the_seconds(spark):
    row = spark.range(1).select(
        int_div(F.lit(2**60 + 7), F.lit(10)).alias("q"),
        parse_utc_timestamp(F.lit("2024-01-01 00:00:00\n")).alias("t")).first()
    assert (row.q, row.t) == ((2**60 + 7) // 10, None)


def test_rows_that_come_batch_by_batch_are_stored_without_a_shuffle(spark):
    in_order = spark.range(0, 4000, 1, 4).select(F.concat(F.lit("B"), int_div(F.col("id"), F.lit(100))).alias("batch_id"))
    scattered = spark.range(0, 4000, 1, 4).select(F.concat(F.lit("B"), F.col("id") % 40).alias("batch_id"))
    shuffled = ["Exchange" in gathered(df, "batch_id")._jdf.queryExecution().toString() for df in (in_order, scattered)]
    assert shuffled == [False, True]
