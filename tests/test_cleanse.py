"""Cleaning rules on hand-made rows."""

from datetime import date

from cardflow.operators import cleanse, reconcile as rc
from tests.rows import T1, T2, bronze_df, txn

AS_OF = "2024-07-01"


def silver(spark, rows):
    return cleanse.build_silver(bronze_df(spark, rows), AS_OF)


def test_amount_rule_keeps_only_positive(spark):
    rows = [txn(key=f"k{i}", amt=a) for i, a in enumerate([0.01, 0.0, -1.0, None])]
    out = silver(spark, rows).collect()
    assert [r.amt for r in out] == [0.01]
    raw = bronze_df(spark, rows)
    assert rc.check_business_rule(raw).first().violations == 2
    assert rc.negative_amount_count(raw).first().negative_amount_count == 1


def test_age_cut_is_above_eighteen_whole_years(spark):
    rows = [txn(key="a", dob=date(2005, 6, 1)), txn(key="b", dob=date(2005, 7, 7)), txn(key="c", dob=None)]
    ages = {r.trans_num: r.customer_age for r in
            cleanse.add_age(bronze_df(spark, rows), AS_OF).collect()}
    assert ages == {"a": 19, "b": 18, "c": None}
    assert [r.trans_num for r in silver(spark, rows).collect()] == ["a"]


def test_quality_flag_null_versus_empty_merchant(spark):
    rows = [txn(key="a", merchant=None), txn(key="b", merchant="")]
    flags = {r.trans_num: r.dq_status for r in silver(spark, rows).collect()}
    assert flags == {"a": "FAILED", "b": "PASSED"}


def test_latest_copy_survives_and_null_keys_go(spark):
    rows = [txn(key="k", amt=1.0, ingested=T1, file="a.csv"),
            txn(key="k", amt=2.0, ingested=T2, file="a.csv"),
            txn(key="k", amt=3.0, ingested=None, file="z.csv"),
            txn(key=None, amt=4.0)]
    out = silver(spark, rows).collect()
    assert [(r.trans_num, r.amt) for r in out] == [("k", 2.0)]
    dups = rc.duplicate_keys(bronze_df(spark, rows)).collect()
    assert {(r.trans_num, r.duplicate_count) for r in dups} == {("k", 3)}
    assert rc.check_duplicates(bronze_df(spark, rows)).first().duplicate_keys == 1


def test_greater_file_breaks_a_time_tie(spark):
    rows = [txn(key="k", amt=1.0, file="a.csv"), txn(key="k", amt=2.0, file="b.csv")]
    assert silver(spark, rows).first().amt == 2.0


def test_recasing_without_trimming(spark):
    rows = [txn(key="a", city="o'fallon", merchant=" café ", state="tx", gender="m"),
            txn(key="b", city="winston-salem  north")]
    out = {r.trans_num: r for r in silver(spark, rows).collect()}
    assert out["a"].city == "O'fallon" and out["a"].merchant == " CAFÉ "
    assert out["a"].state == "TX" and out["a"].gender == "M"
    assert out["b"].city == "Winston-salem  North"


def test_time_text_forms(spark):
    texts = ["2024-03-05 10:00:00", " 2024-03-05T10:00:00 ", "2024-02-30 10:00:00", "x", "", None]
    rows = [txn(key=f"k{i}", when=t) for i, t in enumerate(texts)]
    out = {r.trans_num: r for r in silver(spark, rows).collect()}
    assert len(out) == 6
    assert out["k0"].transaction_timestamp == out["k1"].transaction_timestamp
    assert (out["k1"].transaction_year, out["k1"].transaction_month, out["k1"].transaction_day) == (2024, 3, 5)
    for k in ("k2", "k3", "k4", "k5"):
        assert out[k].transaction_timestamp is None and out[k].transaction_year is None


def test_reject_reasons_and_accounting(spark):
    rows = [txn(key=None), txn(key="d", ingested=T1), txn(key="d", ingested=T2),
            txn(key="m", amt=None), txn(key="y", dob=date(2010, 1, 1)), txn(key="ok"),
            txn(key="ok", ingested=T1)]
    raw = bronze_df(spark, rows)
    reasons = sorted((r.trans_num or "", r.reject_reason) for r in cleanse.rejected_rows(raw, AS_OF).collect())
    assert reasons == [("", "null_key"), ("d", "duplicate"), ("m", "bad_amount"),
                       ("ok", "duplicate"), ("y", "bad_age")]
    acct = {r.outcome: r.row_count for r in cleanse.row_accounting(raw, AS_OF).collect()}
    assert acct == {"null_key": 1, "duplicate": 2, "bad_amount": 1, "bad_age": 1, "kept": 2}
    assert acct["kept"] == silver(spark, rows).count()


def test_flag_duplicates_marks_one_survivor_among_exact_copies(spark):
    rows = [txn(key="k"), txn(key="k"), txn(key="k", ingested=T2), txn(key=None), txn(key=None)]
    out = cleanse.flag_duplicates(bronze_df(spark, rows)).collect()
    keyed = [r for r in out if r.trans_num == "k"]
    assert [r.copy_count for r in keyed] == [3, 3, 3]
    assert sum(not r.is_surplus for r in keyed) == 1
    assert [r for r in keyed if not r.is_surplus][0].ingestion_timestamp.date() == T2.date()
    nulls = [r for r in out if r.trans_num is None]
    assert [(r.copy_count, r.is_surplus) for r in nulls] == [(2, False), (2, False)]


def test_hot_copy_groups_split_into_chunks(spark):
    rows = [txn(key="hot")] * 7 + [txn(key="hot", ingested=T2)] * 3 + [txn(key=None)] * 5 + [txn(key="c")]
    raw = bronze_df(spark, rows)
    for chunk in (1, 2, 3, 100):
        out = cleanse.flag_duplicates(raw, chunk_rows=chunk).collect()
        hot = [r for r in out if r.trans_num == "hot"]
        assert len(out) == len(rows) and len(hot) == 10
        assert all(r.copy_count == 10 for r in hot)
        kept = [r for r in hot if not r.is_surplus]
        assert len(kept) == 1 and kept[0].ingestion_timestamp.date() == T2.date()
        assert [(r.copy_count, r.is_surplus) for r in out if r.trans_num is None] == [(5, False)] * 5
        reasons = sorted((r.trans_num or "", r.reject_reason)
                         for r in cleanse.rejected_rows(raw, AS_OF, chunk_rows=chunk).collect())
        assert reasons == [("", "null_key")] * 5 + [("hot", "duplicate")] * 9
