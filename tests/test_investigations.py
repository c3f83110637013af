"""Refunds, stolen cards, missing days, anonymous copies, repairs and erasures, on hand-made rows."""

import hashlib
import hmac
from datetime import date, datetime, timedelta, timezone

from cardflow.operators.anonymous import anonymous_copy
from cardflow.operators.arrivals import volume_gaps
from cardflow.operators.cleanse import build_silver, rejected_rows
from cardflow.operators.purchases import compromise_points
from cardflow.operators.refunds import match_refunds
from cardflow.operators.summaries import GOLD_TABLES
from cardflow.plans.erasure import TABLES, erase_card_holders
from cardflow.plans.lakehouse import BRONZE_TABLE, REJECTED_TABLE, Lakehouse
from cardflow.plans.repair import repair_layers
from cardflow.schemas import LANDING_FILES, TXN_COLUMNS
from tests.rows import T1, T2, bronze_df, txn

AS_OF = "2024-07-01"


def test_refunds_find_the_likeliest_purchase(spark):
    def at(day, time="10:00:00"):
        return f"2024-03-{day:02} {time}"

    raw = bronze_df(spark, [
        txn("p1", at(1), amt=20.0), txn("p2", at(2), amt=25.5, merchant=" ACME "), txn("p3", at(3), amt=8.0), txn("p4", at(9), amt=99.0),
        txn("p6", at(2), amt=25.5), txn("other card", at(4), cc=7, amt=20.0), txn("no shop", at(4), merchant=None, amt=20.0),
        txn("exact", at(5), amt=-20.0), txn("partly", at(5), amt=-19.99), txn("same second", at(3), amt=-8.0), txn("too much", at(5), amt=-25.51),
        txn("lost", "soon", amt=-1.0), txn("nowhere", at(5), merchant=None, amt=-1.0), txn("young", at(5), amt=-1.0, dob=date(2020, 1, 1)),
        txn("exact", at(5), amt=-1.0, ingested=None)])
    got = {r.trans_num: (r.refund_amount, r.purchase_trans_num, r.purchase_amount) for r in match_refunds(raw, build_silver(raw, AS_OF), AS_OF).collect()}
    assert got == {"exact": (20.0, "p1", 20.0), "partly": (19.99, "p2", 25.5), "same second": (8.0, "p3", 8.0), "too much": (25.51, None, None),
                   "lost": (1.0, None, None), "nowhere": (1.0, None, None), "young": (1.0, "p3", 8.0)}


def test_compromise_points_ignore_what_follows_the_first_fraud(spark):
    rows = [txn("a", "2024-01-01 00:00:00", merchant="leak "), txn("b", "2024-01-31 00:00:00", merchant="shop", fraud=1),
            txn("c", "2024-02-01 00:00:00", merchant="leak"), txn("d", "2023-12-31 23:59:59", merchant="shop"),
            txn("e", cc=2, merchant="shop"), txn("f", cc=2, merchant=" "), txn("g", "soon", merchant="leak")]
    got = {r.merchant: tuple(r)[1:] for r in compromise_points(build_silver(bronze_df(spark, rows), AS_OF)).collect()}
    assert got == {"LEAK": (1, 1, 1, 3.0), "SHOP": (2, 0, 0, 0.0)}
    safe = compromise_points(build_silver(bronze_df(spark, rows[4:]), AS_OF)).collect()
    assert [tuple(r) for r in safe] == [("SHOP", 1, 0, 0, None)]


def test_days_without_transactions_are_short(spark):
    first = datetime(2024, 1, 1, tzinfo=timezone.utc)
    rows = [txn(f"{day}-{k}", f"{first + timedelta(days=day):%Y-%m-%d} 23:59:59") for day in range(64) for k in range(0 if day == 57 else 2 + day % 7 % 2)]
    got = volume_gaps(build_silver(bronze_df(spark, [*rows, txn("x", "soon")]), AS_OF)).orderBy("transaction_date").collect()
    assert [r.transaction_date for r in got] == [(first + timedelta(days=k)).date() for k in range(64)]
    assert {r.is_short for r in got[:56]} == {None} and [tuple(r)[1:] for r in got[56:58]] == [(2, 2.0, False), (0, 3.0, True)]
    assert volume_gaps(build_silver(bronze_df(spark, []), AS_OF)).collect() == []


def test_anonymous_copy_shows_shared_traits_alone(spark):
    def cards(first, number, **traits):
        return [txn(f"{first + k}", cc=first + k, **traits) for k in range(number)]

    rows = [*cards(100, 5), *cards(200, 4, state="ny"), *cards(300, 1, state=None), *cards(400, 4, gender="m"),
            txn("moved", "2024-03-05 09:00:00", cc=100, state="ca", merchant="then"), txn("untimed", "soon", cc=100, state="wa")]
    copy = anonymous_copy(build_silver(bronze_df(spark, rows), AS_OF), b"made up for the test")
    got = {}
    for r in copy.collect():
        got.setdefault(r.card_token, set()).add((r.state, r.gender, r.birth_decade))
    expected = {k: {("IL", "F", 1980)} for k in range(100, 105)} | {k: {(None, "F", 1980)} for k in (200, 201, 202, 203, 300)}
    expected |= {k: {(None, None, None)} for k in range(400, 404)}
    assert got == {hmac.new(b"made up for the test", str(k).encode(), hashlib.sha256).hexdigest(): v for k, v in expected.items()}
    assert copy.count() == len(rows) and copy.where("transaction_date is null").count() == 1


def test_repair_reloads_damaged_batches_alone(spark, scratch):
    files = {"f1": "B1", "f2": "B2", "f3": "B3", "f4": None}
    txns = bronze_df(spark, [txn(f"{f}-{k}", file=f, fraud=k) for f in files for k in (0, 1)]).select(*TXN_COLUMNS)
    manifest = spark.createDataFrame([(f, b, T1 if b else T2, 1, "x") for f, b in files.items()], LANDING_FILES)
    lake = Lakehouse(spark, scratch)

    def layers():
        return [sorted(map(str, t.collect())) for t in (lake.bronze(), lake.silver(), *map(lake.gold, GOLD_TABLES))]

    raw = lake.ingest_bronze(txns, manifest)
    lake.refresh_gold(lake.build_silver(AS_OF))
    whole = layers()
    raw = spark.createDataFrame(raw.collect(), raw.schema)
    broken = raw.where("batch_id is null or trans_num != 'f1-1'").unionByName(raw.where("batch_id = 'B2'"))
    lake.store.write(broken, *BRONZE_TABLE, partition_by=("batch_id",))
    lake.refresh_gold(lake.build_silver(AS_OF))
    assert layers() != whole
    assert sorted(map(tuple, repair_layers(lake, txns, manifest, AS_OF).collect())) == [("B1", 2, 1, 0), ("B2", 2, 0, 2)]
    assert layers() == whole
    assert repair_layers(lake, txns, manifest, AS_OF).collect() == []


def test_erased_cards_leave_no_trace_and_stay_out(spark, scratch):
    rows = [txn("a", cc=1), txn("b", cc=2, merchant="only theirs"), txn("shared", cc=1, file="f1", amt=5.0), txn("shared", cc=2, file="f2"), txn("bad", cc=2, amt=-1.0)]
    txns = bronze_df(spark, rows).select(*TXN_COLUMNS)
    manifest = spark.createDataFrame([("f1", "B1", T1, 1, "x"), ("f1.csv", "B1", T1, 1, "x"), ("f2", None, T2, 1, "x")], LANDING_FILES)

    def loaded(root, txns):
        lake = Lakehouse(spark, f"{scratch}/{root}")
        lake.store.write(rejected_rows(lake.ingest_bronze(txns, manifest), AS_OF), *REJECTED_TABLE)
        lake.refresh_gold(lake.build_silver(AS_OF))
        return lake

    def held(lake):
        return [sorted(map(str, (lake.bronze() if table == BRONZE_TABLE else lake.store.read(*table)).collect())) for table in TABLES]

    lake, never = loaded("lake", txns), loaded("never", txns.where("cc_num != 2"))
    cards = spark.createDataFrame([(2,)], "cc_num long")
    report = {r.table_name: (r.rows_before, r.rows_after) for r in erase_card_holders(lake, cards, AS_OF).collect()}
    assert report["bronze.transactions"] == (5, 2) and report["bronze.rejected"] == (2, 0) and report["gold.merchant_summary"] == (2, 1)
    assert held(lake) == held(never)
    files = spark.read.option("recursiveFileLookup", True)
    for table in ("bronze/transactions", "silver/transactions"):
        assert files.parquet(f"{scratch}/lake/{table}").where("cc_num = 2").count() == 0
    lake.ingest_bronze(txns, manifest, ["B1"])
    lake.ingest_bronze(txns, manifest)
    assert lake.bronze().where("cc_num = 2").count() == 0
    assert {r.rows_before - r.rows_after for r in erase_card_holders(lake, cards, AS_OF).collect()} == {0}
    assert held(lake) == held(never)
