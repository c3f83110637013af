"""Dashboard tiles and summaries on hand-made rows."""

from cardflow.operators import cleanse, reports, summaries
from tests.rows import bronze_df, txn

AS_OF = "2024-07-01"


def silver(spark, rows):
    return cleanse.build_silver(bronze_df(spark, rows), AS_OF)


def test_amount_bands_edges(spark):
    rows = [txn(key=f"k{i}", amt=a) for i, a in enumerate([49.99, 50.0, 999.99, 1000.0])]
    out = reports.fraud_by_amount_band(silver(spark, rows)).collect()
    assert [r.transaction_range for r in out] == ["$0-$50", "$50-$100", "$500-$1K", "Over $1K"]


def test_band_of_negative_and_null(spark):
    df = bronze_df(spark, [txn(key="a", amt=-5.0), txn(key="b", amt=None)])
    got = {r.trans_num: r.b for r in df.select("trans_num", reports.amount_band().alias("b")).collect()}
    assert got == {"a": "$0-$50", "b": "Over $1K"}


def test_minimum_group_sizes(spark):
    rows = [txn(key=f"a{i}", category="big", merchant="m50") for i in range(100)]
    rows += [txn(key=f"b{i}", category="small", merchant="m49") for i in range(99)]
    s = silver(spark, rows)
    assert [r.category for r in reports.category_fraud_rate(s).collect()] == ["BIG"]
    assert [r.merchant for r in reports.high_risk_merchants(s).collect()] == ["M49", "M50"]
    rows2 = [txn(key=f"c{i}", merchant="m49") for i in range(49)]
    assert reports.high_risk_merchants(silver(spark, rows2)).count() == 0


def test_category_leading_in_two_states(spark):
    rows = [txn(key=f"a{i}", category="c", state="aa", fraud=1) for i in range(3)]
    rows += [txn(key=f"b{i}", category="c", state="bb", fraud=1) for i in range(2)]
    top = reports.top_fraud_segments(summaries.fraud_summary(silver(spark, rows))).collect()
    assert [(r.category, r.state, r.fraud_count) for r in top] == [("C", "AA", 3), ("C", "BB", 2)]


def test_money_rounding_and_text(spark):
    rows = [txn(key="a", amt=0.01), txn(key="b", amt=0.02), txn(key="c", amt=1234.5, fraud=1)]
    s = silver(spark, rows)
    m = summaries.monthly_summary(s).first()
    assert (m.total_amount, m.avg_transaction_amount) == (1234.53, 411.51)
    assert reports.kpi_value(s).first()[0] == "$1,234.53"
    assert reports.kpi_fraud_loss(s).first()[0] == "$1,234.50"
    assert reports.kpi_transactions(s).first()[0] == "3"
    assert reports.kpi_fraud_rate(s).first()[0] == "33.33%"


def test_half_up_average(spark):
    rows = [txn(key="a", amt=0.01), txn(key="b", amt=0.02)]
    assert summaries.monthly_summary(silver(spark, rows)).first().avg_transaction_amount == 0.02


def test_percent_text_keeps_zeros(spark):
    rows = [txn(key="a", fraud=1), txn(key="b", fraud=0)]
    assert reports.kpi_fraud_rate(silver(spark, rows)).first()[0] == "50.00%"


def test_empty_layer_tiles(spark):
    s = silver(spark, [txn(key=None)])
    assert reports.kpi_value(s).first()[0] is None
    assert reports.kpi_fraud_loss(s).first()[0] is None
    assert reports.kpi_transactions(s).first()[0] == "0"
    assert reports.fraud_percentage(s).first()[0] is None


def test_null_labels_count_in_neither_split(spark):
    rows = [txn(key="a", fraud=None), txn(key="b", fraud=1), txn(key="c", fraud=0)]
    r = reports.monthly_fraud_split(silver(spark, rows)).first()
    assert (r.month_year, r.fraud_transactions, r.legitimate_transactions) == ("2024-03", 1, 1)
