"""Landed CSV files: own headers, quoted text, records that don't fit, and loading again."""

from datetime import date, datetime, timezone

from cardflow.plans.lakehouse import Lakehouse
from cardflow.schemas import LANDING_FILES
from cardflow.sources.csv_files import BAD_RECORD, read_csv

LANDED = datetime(2024, 1, 1, tzinfo=timezone.utc)
SCHEMA = "trans_num string, merchant string, amt double, dob date, zip string"


def test_values_follow_the_header_of_their_file(spark, tmp_path):
    (tmp_path / "2024").mkdir()
    (tmp_path / "2024" / "a 1+é%.csv").write_text('trans_num,merchant,amt,dob,zip\nk1," O""Neil,\r\n ",0.1,1980-02-03,01234\nk2,"",,,\n')
    (tmp_path / "b[1].csv").write_bytes("\ufeffzip,note,amt,merchant,trans_num\r\n007,x,1e3, é ,k3\r\n".encode())
    (tmp_path / "none.csv").write_text("")
    got = {r.trans_num: r for r in read_csv(spark, str(tmp_path), SCHEMA).collect()}
    assert tuple(got["k1"]) == ("k1", ' O"Neil,\r\n ', 0.1, date(1980, 2, 3), "01234", "2024/a 1+é%.csv", None)
    assert tuple(got["k2"]) == ("k2", "", None, None, None, "2024/a 1+é%.csv", None)
    assert tuple(got["k3"]) == ("k3", " é ", 1000.0, None, "007", "b[1].csv", None)


def test_records_that_do_not_fit_are_kept_whole(spark, tmp_path):
    bad = ["k1,acme", "k2,acme,1.5,1980-01-01,1,2", "k3,acme,much,1980-01-01,1", "k4,acme,1.5,1980-02-31,1"]
    (tmp_path / "f.csv").write_text("trans_num,merchant,amt,dob,zip\n" + "\n".join([*bad, "k5,acme,1.5,1980-01-01,1"]) + "\n")
    rows = read_csv(spark, str(tmp_path / "f.csv"), SCHEMA).collect()
    assert sorted(r[BAD_RECORD] for r in rows if r[BAD_RECORD]) == bad
    assert [r.trans_num for r in rows if not r[BAD_RECORD]] == ["k5"]


def test_loading_a_file_again_replaces_its_rows(spark, tmp_path):
    manifest = spark.createDataFrame([("f1.csv", "B1", LANDED, 1, "feed"), ("f2.csv", "B1", LANDED, 1, "feed")], LANDING_FILES)
    moved = spark.createDataFrame([("f1.csv", "B2", LANDED, 1, "feed"), ("f2.csv", "B1", LANDED, 1, "feed")], LANDING_FILES)
    lake = Lakehouse(spark, str(tmp_path / "lake"))

    def load(folder, listed, **files):
        (tmp_path / folder).mkdir()
        for name, text in files.items():
            (tmp_path / folder / f"{name}.csv").write_text("trans_num,amt\n" + text)
        raw = lake.load_csv(str(tmp_path / folder), listed)
        return (sorted((r.trans_num, r.amt, r.batch_id) for r in raw.collect()),
                sorted((r.source_file, r[BAD_RECORD]) for r in lake.quarantine().collect()))

    assert load("one", manifest, f1="a,1\na,1\nbad\n", f2="b,2\nworse,x\n", f3="c,3\n") == (
        [("a", 1.0, "B1"), ("a", 1.0, "B1"), ("b", 2.0, "B1"), ("c", 3.0, None)], [("f1.csv", "bad"), ("f2.csv", "worse,x")])
    assert load("two", moved, f1="a,5\n") == (
        [("a", 5.0, "B2"), ("b", 2.0, "B1"), ("c", 3.0, None)], [("f2.csv", "worse,x")])
