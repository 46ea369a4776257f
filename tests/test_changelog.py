"""Serving figures over a small hand-built changelog with known answers."""

from cardflow.operators import changelog
from cardflow.plans.serving import dashboard_tables
from cardflow.sinks.snapshot import fold_increment


def docs(spark):
    # Made-up changelog documents for the test.
    # Three micro-batches of a running yearly count (update mode, cumulative values):
    # batch 0: 2014, 2014, 2015; batch 1: 2014; batch 2: 2014, 2015.  Ids order by time.
    rows = [("000000010000000001000001", 2014, 2), ("000000010000000001000002", 2015, 1),
            ("000000020000000001000003", 2014, 3),
            ("000000030000000001000004", 2014, 4), ("000000030000000001000005", 2015, 2)]
    return spark.createDataFrame(rows, "_id string, tran_year int, tran_year_count bigint")


def as_dict(df):
    return {r[0]: r[1] for r in df.collect()}


def test_latest_and_sum_recent(spark):
    d = docs(spark)
    assert as_dict(changelog.latest_per_key(d, ["tran_year"], "tran_year_count")) == {2014: 4, 2015: 2}
    assert as_dict(changelog.sum_recent(d, "tran_year", "tran_year_count", 100)) == {2014: 9, 2015: 3}
    assert as_dict(changelog.sum_recent(d, "tran_year", "tran_year_count", 3)) == {2014: 7, 2015: 2}
    assert as_dict(changelog.sum_recent(d, "tran_year", "tran_year_count", 1)) == {2015: 2}


def test_writer_restart_and_replay(spark):
    # Made-up documents of two writers for the test.
    rows = [("000000010000000001000001", 2014, 5), ("000000020000000001000002", 2014, 7),
            ("000000030000000002000001", 2014, 1), ("000000040000000002000002", 2014, 3),
            ("000000050000000002000003", 2014, 3), ("000000050000000002000004", None, 0)]
    d = spark.createDataFrame(rows, "_id string, tran_year int, tran_year_count bigint")
    totals = {r[0]: (r[1], r[2]) for r in changelog.true_totals(d).collect()}
    assert totals == {2014: (10, 2), None: (0, 1)}
    dups = changelog.replay_duplicates(d).collect()
    assert [(r["writer"], r["tran_year"], r["copies"]) for r in dups] == [("0000000002", 2014, 2)]
    runs = {r["writer"]: (r["docs"], r["years"], r["max_count"])
            for r in changelog.writer_runs(d).collect()}
    assert runs == {"0000000001": (2, 1, 7), "0000000002": (4, 2, 3)}


def test_dashboard_and_empty_panel(spark):
    years = docs(spark)
    countries = spark.createDataFrame([], "_id string, nationality string, tran_country_count bigint")
    rows = dashboard_tables(years, countries).collect()
    assert {(r["panel"], r["tran_year"], r["value"]) for r in rows} == {("year", 2014, 4), ("year", 2015, 2)}
    assert {r["as_of_id"] for r in rows} == {"000000030000000001000005"}


def test_compaction_any_split_equals_one_pass(spark, tmp_path):
    rows = [(f"{i:024x}", ["IE", "ie", None, " IE"][i % 4], i) for i in range(1, 40)]
    d = spark.createDataFrame(rows, "_id string, nationality string, tran_country_count bigint")
    one = fold_increment(spark, str(tmp_path / "one"), d, "nationality", "tran_country_count")
    store = str(tmp_path / "split")
    for lo, hi in [(0, 10), (10, 11), (11, 40)]:
        part = d.where(f"tran_country_count > {lo} AND tran_country_count <= {hi}")
        last = fold_increment(spark, store, part, "nationality", "tran_country_count")
    # Folding an increment again changes nothing: only newer ids are taken.
    again = fold_increment(spark, store, d, "nationality", "tran_country_count")
    assert sorted_rows(one) == sorted_rows(last) == sorted_rows(again)


def sorted_rows(df):
    rows = df.select("nationality", "_id", "tran_country_count").collect()
    return sorted(map(tuple, rows), key=lambda t: (t[0] is None, t[0] or ""))


def test_compaction_law_for_random_splits(spark, tmp_path):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    # Made-up changelog documents for the test: ids in creation order, four country texts.
    rows = [(f"{i:024x}", ["IE", "ie", None, "FR"][i % 4], i * 3) for i in range(1, 30)]
    d = spark.createDataFrame(rows, "_id string, nationality string, tran_country_count bigint")
    whole = sorted_rows(fold_increment(spark, str(tmp_path / "whole"), d, "nationality",
                                       "tran_country_count"))
    counter = {"n": 0}

    @settings(max_examples=3, deadline=None)
    @given(st.lists(st.integers(1, 28), max_size=3, unique=True))
    def check(cuts):
        counter["n"] += 1
        store = str(tmp_path / f"split{counter['n']}")
        bounds = [0, *sorted(cuts), 29]
        for lo, hi in zip(bounds, bounds[1:]):
            part = d.where(f"tran_country_count > {lo * 3} AND tran_country_count <= {hi * 3}")
            last = fold_increment(spark, store, part, "nationality", "tran_country_count")
        assert sorted_rows(last) == whole

    check()
