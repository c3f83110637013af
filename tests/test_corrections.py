"""Withdrawn batches, versions of transactions and what a card did before, on hand-made rows."""

from datetime import datetime, timedelta, timezone

from cardflow.operators.cleanse import build_silver
from cardflow.operators.fraud_model import score, train
from cardflow.operators.purchases import card_activity, double_counted_purchases
from cardflow.operators.summaries import GOLD_TABLES
from tests.rows import  bronze_df, txn

AS_OF = "2024-07-01"
T3 = datetime(2024, 1, 3, tzinfo=timezone.utc)


def rows(df):
    return sorted(map(str, df.collect()))


def silver_of(spark, *purchases):
    return build_silver(bronze_df(spark, [txn(key, when=when, **more) for key, when, more in purchases]), AS_OF)


def test_activity_counts_strictly_earlier_purchases_of_a_day(spark):
    silver = silver_of(
        spark, ("a", "2024-03-05 10:00:00", {"amt": 1.1}), ("b", "2024-03-06 10:00:00", {"amt": 2.2, "lat": None}),
        ("c", "2024-03-06 10:00:00", {"lat": 2.0}), ("d", "2024-03-06 10:00:01", {"lat": 2.0}), ("e", "2024-05-01 00:00:00", {}),
        ("f", "soon", {}), ("g", "2024-03-06 10:00:00", {"cc": 5}))
    for days in (1, 7, 1_000):
        got = {r.trans_num: (r.txns_24h, r.amount_24h, r.seconds_since_last, r.km_since_last and round(r.km_since_last, 1))
               for r in card_activity(silver, stretch_days=days).collect()}
        assert got == {"a": (0, 0.0, None, None), "b": (1, 1.1, 86_400, None), "c": (1, 1.1, 86_400, 111.2), "d": (2, 12.2, 1, 0.0),
                       "e": (0, 0.0, 4_802_399, 111.2), "f": (None, None, None, None), "g": (0, 0.0, None, None)}


def test_purchases_counted_twice_agree_in_content(spark):
    when = "2024-03-05 10:00:00"
    silver = silver_of(
        spark, ("b", when, {"merchant": " acme "}), ("A", when, {"merchant": "acme"}), ("c", when, {"merchant": "acme", "amt": 10.01}),
        ("d", when, {"merchant": None}), ("e", when, {"merchant": None}), ("f", when, {"merchant": ""}), ("g", "soon", {}), ("h", "soon", {}))
    got = double_counted_purchases(silver).orderBy("merchant").collect()
    assert [(r.merchant, r.copies, r.excess_amount, r.trans_nums) for r in got] == [(None, 2, 10.0, ["d", "e"]), ("ACME", 2, 10.0, ["A", "b"])]


def test_fraud_scores_rank_frauds_higher_and_ignore_later_labels(spark):
    since = datetime(2024, 1, 1, tzinfo=timezone.utc)
    def purchases(flip):
        for k in range(400):
            at, fraud = since + timedelta(days=k - 200), int(k % 10 == 0)
            yield f"k{k}", f"{at:%Y-%m-%d} 0{2 if fraud else 8}:00:00", {"amt": 900.0 if fraud else 20.0 + k % 7, "fraud": fraud ^ (flip and at >= since)}
    odd = ("odd", "2024-05-01 10:00:00", {"category": None, "lat": None, "merchant": None, "fraud": None})
    scores = []
    for flip in (False, True):
        silver = silver_of(spark, *purchases(flip), odd)
        scores.append({r.trans_num: r.fraud_score for r in score(silver, train(silver, since), since).collect()})
    assert scores[0] == scores[1] and len(scores[0]) == 201
    assert min(s for k, s in scores[0].items() if k != "odd" and int(k[1:]) % 10 == 0) > max(s for k, s in scores[0].items() if k == "odd" or int(k[1:]) % 10)
