"""Small hand-made transaction rows for unit tests (made up for the tests)."""

from datetime import date, datetime, timezone

from cardflow.schemas import BRONZE

UTC = timezone.utc
T1 = datetime(2024, 1, 1, tzinfo=UTC)
T2 = datetime(2024, 1, 2, tzinfo=UTC)


def txn(key="k1", when="2024-03-05 10:00:00", cc=4000000000000001, merchant="acme", category="food",
        amt=10.0, first="Ann", last="Lee", gender="f", city="springfield", state="il", zip_="01234",
        job="clerk", dob=date(1980, 1, 1), lat=1.0, lon=2.0, fraud=0, file="f1.csv",
        ingested=T1, batch="B1"):
    load = ingested.date() if ingested is not None else None
    return (key, when, cc, merchant, category, amt, first, last, gender, city, state, zip_, job, dob,
            lat, lon, fraud, file, ingested, load, batch)


def bronze_df(spark, rows):
    return spark.createDataFrame(rows, BRONZE)
