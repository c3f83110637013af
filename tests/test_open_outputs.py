"""Queries without reference SQL, checked against exact or brute-force counterparts."""

import os
from collections import Counter

import pytest

from cardflow import jobs
from cardflow.operators.reconcile import VALIDATIONS
from cardflow.testing import normalized


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_sample_rows_are_rows_of_silver(spark, data_dir):
    sample = jobs.sample_rows(spark, data_dir)
    rows = sample.collect()
    silver = jobs.layers(spark, data_dir).silver
    assert len(rows) == min(10, silver.count())
    assert {r.source for r in rows} == {"Silver"}
    picked = Counter(normalized([tuple(r)[1:] for r in rows]))
    keys = [r.trans_num for r in rows]
    pool = Counter(normalized(silver.filter(silver.trans_num.isin(keys)).collect()))
    assert all(pool[row] >= n for row, n in picked.items())


def test_approximate_counts_within_five_percent(spark, data_dir):
    approx = jobs.approx_unique_counts(spark, data_dir).first()
    exact = jobs.unique_counts(spark, data_dir).first()
    for a, e in [(approx.approx_customers, exact.unique_customers),
                 (approx.approx_merchants, exact.unique_merchants),
                 (approx.approx_merchant_categories, exact.unique_merchant_categories)]:
        assert abs(a - e) <= 0.05 * e


def test_schema_views_match_the_layers(spark, data_dir):
    lay = jobs.layers(spark, data_dir)
    rows = jobs.schema_compare(spark, data_dir).collect()
    for layer, df in (("Bronze", lay.bronze), ("Silver", lay.silver)):
        got = [(r.column_name, r.data_type) for r in sorted((r for r in rows if r.layer == layer),
                                                            key=lambda r: r.position)]
        assert got == df.dtypes
    check = jobs.check_schema(spark, data_dir).first()
    assert (check.status, check.missing_columns) == ("PASS", "")


def test_stored_verdicts_agree_with_single_checks(spark, data_dir):
    stored = {r.validation_type: r.status for r in jobs.reconcile_layers(spark, data_dir).collect()}
    assert list(stored) == list(VALIDATIONS) or sorted(stored) == sorted(VALIDATIONS)
    single = {
        "Row Count Validation": jobs.check_row_count,
        "Schema Validation": jobs.check_schema,
        "Aggregate Validation": jobs.check_aggregate,
        "Hash Validation": jobs.check_hash_count,
        "Duplicate Validation": jobs.check_duplicates,
        "Business Rule Validation": jobs.check_business_rule,
        "Content Hash Validation": jobs.check_content_hash,
    }
    for name, job in single.items():
        assert stored[name] == job(spark, data_dir).first().status, name


def test_per_batch_verdicts_equal_reconciling_each_batch(spark, data_root):
    from pyspark.sql import functions as F

    from cardflow.operators import reconcile as rc

    data_dir = os.path.join(data_root, "odd")
    lay = jobs.layers(spark, data_dir)
    grouped = {(r.batch_id, r.validation_type): r.status for r in jobs.reconcile_by_batch(spark, data_dir).collect()}
    batches = {b for b, _ in grouped}
    assert len(grouped) == 7 * len(batches)
    for b in sorted(batches, key=lambda x: (x is not None, x))[:4]:
        pick = F.col("batch_id").isNull() if b is None else F.col("batch_id") == b
        single = rc.reconcile(lay.bronze.filter(pick), lay.silver.filter(pick)).collect()
        assert {v.validation_type: v.status for v in single} == {t: grouped[(b, t)] for t in VALIDATIONS}, b
