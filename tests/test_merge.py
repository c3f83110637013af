"""Batch merges, incremental gold and raw-layer reloads keep the laws."""

import os
from cardflow.testing import normalized

AS_OF = "2024-07-01"


def same_rows(a, b):
    return sorted(normalized(a.collect()), key=repr) == sorted(normalized(b.collect()), key=repr)


def test_gold_totals_tie_out_to_silver(spark, data_root):
    from cardflow import jobs

    data_dir = os.path.join(data_root, "odd")
    r = jobs.gold_tie_out(spark, data_dir).first()
    assert r.gold_total_transactions == r.silver_total_transactions
    assert r.gold_total_amount == r.silver_total_amount
    acct = jobs.row_accounting(spark, data_dir).collect()
    assert sum(x.row_count for x in acct) == jobs.layers(spark, data_dir).bronze.count()
    assert [x.row_count for x in acct if x.outcome == "kept"] == [jobs.layers(spark, data_dir).silver.count()]
