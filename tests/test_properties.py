"""Laws of the cleaning step on generated dirty rows."""

from datetime import date

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cardflow.operators import cleanse
from tests.rows import T1, T2, bronze_df, txn

AS_OF = "2024-07-01"

row = st.builds(
    lambda key, amt, dob, when, ingested, file, batch, merchant: txn(
        key=key, amt=amt, dob=dob, when=when, ingested=ingested, file=file, batch=batch, merchant=merchant),
    key=st.sampled_from(["a", "b", "c", "d", None]),
    amt=st.sampled_from([None, 0.0, -2.5, 0.01, 12.34, 99.99]),
    dob=st.sampled_from([None, date(1990, 1, 1), date(2010, 1, 1), date(1900, 1, 1)]),
    when=st.sampled_from(["2024-01-02 03:04:05", "2024-02-30 00:00:00", None, " 2023-12-31T23:59:59 "]),
    ingested=st.sampled_from([T1, T2, None]),
    file=st.sampled_from(["f1.csv", "f2.csv"]),
    batch=st.sampled_from(["B1", "B2"]),
    merchant=st.sampled_from(["shop", None, ""]),
)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(row, min_size=0, max_size=12))
def test_outcomes_account_for_every_raw_row(spark, rows):
    bronze = bronze_df(spark, rows)
    silver = cleanse.build_silver(bronze, AS_OF)
    acct = {r.outcome: r.row_count for r in cleanse.row_accounting(bronze, AS_OF).collect()}
    assert sum(acct.values()) == len(rows)
    assert acct["kept"] == silver.count()
    assert cleanse.rejected_rows(bronze, AS_OF).count() + silver.count() == len(rows)
    assert silver.groupBy("trans_num").count().filter("count > 1").count() == 0
    flags = cleanse.flag_duplicates(bronze).collect()
    keys = {r.trans_num for r in flags if r.trans_num is not None}
    assert sum(not r.is_surplus for r in flags if r.trans_num is not None) == len(keys)
