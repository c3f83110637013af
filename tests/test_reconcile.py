"""Checks between layers: each passes and fails on cue."""

from pyspark.sql import functions as F

from cardflow.functions.encode import with_row_hash
from cardflow.operators import audit, diff, reconcile as rc
from tests.rows import bronze_df, txn


def test_swapped_amounts_pass_counts_fail_content(spark):
    src = bronze_df(spark, [txn(key="a", amt=1.0), txn(key="b", amt=2.0)])
    dst = bronze_df(spark, [txn(key="a", amt=2.0), txn(key="b", amt=1.0)])
    assert rc.check_row_count(src, dst).first().status == "PASS"
    assert rc.check_aggregate(src, dst).first().status == "PASS"
    assert rc.check_hash_count(src, dst).first().status == "PASS"
    assert diff.check_content_hash(src, dst).first().status == "FAIL"
    got = {(r.trans_num, r.diff, r.src_rows, r.dst_rows) for r in diff.row_diff(src, dst).collect()}
    assert got == {("a", "changed", 1, 1), ("b", "changed", 1, 1)}


def test_missing_and_unexpected_keys(spark):
    src = bronze_df(spark, [txn(key="a"), txn(key=None)])
    dst = bronze_df(spark, [txn(key="b")])
    got = {(r.trans_num, r.diff) for r in diff.row_diff(src, dst).collect()}
    assert got == {("a", "missing"), (None, "missing"), ("b", "unexpected")}


def test_moved_null_changes_hash(spark):
    df = bronze_df(spark, [txn(key="a", first=None, last="x"), txn(key="a", first="x", last=None)])
    hashes = [r.row_hash for r in with_row_hash(df).collect()]
    assert hashes[0] != hashes[1]


def test_fingerprint_ignores_order_and_counts_repeats(spark):
    rows = [txn(key=f"k{i}", amt=float(i + 1)) for i in range(20)]
    df = bronze_df(spark, rows)
    fp = diff.fingerprint(df, df.columns).first().fingerprint
    assert diff.fingerprint(df.repartition(7).orderBy(F.rand(3)), df.columns).first().fingerprint == fp
    doubled = df.unionByName(df.limit(1))
    assert diff.fingerprint(doubled, df.columns).first().fingerprint != fp
    changed = bronze_df(spark, rows[:-1] + [txn(key="k19", amt=20.01)])
    assert diff.fingerprint(changed, df.columns).first().fingerprint != fp


def test_schema_check(spark):
    src = bronze_df(spark, [txn()])
    assert rc.check_schema(src, src.drop("zip")).first().asDict() == {
        "validation_type": "Schema", "status": "FAIL", "missing_columns": "zip"}
    assert rc.check_schema(src, src.withColumn("extra", F.lit(1))).first().status == "PASS"
    assert rc.check_schema(src, src.withColumn("amt", F.col("amt").cast("string"))).first().status == "PASS"


def test_empty_layers_pass_all_checks(spark):
    empty = bronze_df(spark, [])
    verdicts = rc.reconcile(empty, empty).collect()
    assert len(verdicts) == 7 and all(v.status == "PASS" for v in verdicts)


def test_seven_verdicts_fail_on_dirty_target(spark):
    src = bronze_df(spark, [txn(key="a"), txn(key="b", amt=-1.0)])
    dst = bronze_df(spark, [txn(key="a"), txn(key="a"), txn(key="b", amt=-1.0)])
    status = {v.validation_type: v.status for v in rc.reconcile(src, dst).collect()}
    assert status["Row Count Validation"] == "FAIL"
    assert status["Duplicate Validation"] == "FAIL"
    assert status["Business Rule Validation"] == "FAIL"
    assert status["Schema Validation"] == "PASS"


def test_pass_rate_text(spark):
    rows = [("c%d" % i, "PASS" if i < 5 else "FAIL", None, "p", "B1", None, None) for i in range(6)]
    df = spark.createDataFrame(rows, "validation_type string, status string, validation_timestamp timestamp, "
                                     "pipeline_name string, batch_id string, details string, executed_by string")
    r = audit.validation_pass_rate(df).first()
    assert (r.validation_pass_rate, r.validation_summary) == ("83%", "5/6 Checks Passed")


def test_days_span_crosses_midnight(spark):
    rows = [txn(key="a", when="2024-03-05 23:59:00"), txn(key="b", when="2024-03-06 00:01:00")]
    from cardflow.operators import cleanse
    s = cleanse.build_silver(bronze_df(spark, rows), "2024-07-01")
    assert rc.time_coverage(s).first().days_span == 1


def test_recorded_history_replaces_only_its_batch(spark, scratch):
    from cardflow.sources.storage import TableStore

    store = TableStore(spark, scratch)
    src = bronze_df(spark, [txn()])
    verdicts = rc.reconcile(src, src)
    audit.record_results(store, verdicts, "p", "B1", "2024-01-01 00:00:00", "me")
    audit.record_results(store, verdicts, "p", "B2", "2024-01-02 00:00:00", "me")
    again = audit.record_results(store, verdicts, "p", "B1", "2024-01-03 00:00:00", "me")
    counts = {r.batch_id: r["count"] for r in again.groupBy("batch_id").count().collect()}
    assert counts == {"B1": 7, "B2": 7}
