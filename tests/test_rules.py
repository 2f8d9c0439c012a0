"""Reporting rules that differ from Spark defaults, on small frames built here.

All names, ids and dates below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from eventstats.functions.columns import count_distinct_with_null, display_name, not_in, sorted_text
from eventstats.operators import clean, ranking, stats, trend
from eventstats.operators.accounts import group_account_exclusions

TS = dt.datetime


def test_null_counts_as_a_value(spark):
    df = spark.createDataFrame([("a",), (None,), ("a",), ("b",)], "k string")
    assert df.agg(count_distinct_with_null("k")).first()[0] == 3


def test_not_in_keeps_null(spark):
    df = spark.createDataFrame([("X",), (None,), ("N",)], "e string")
    assert df.where(not_in("e", ["X"])).count() == 2


def test_display_name_writes_na(spark):
    df = spark.createDataFrame([(None, "Kesdor"), (" Ana", None)], "first_name string, last_name string")
    assert [r[0] for r in df.select(display_name()).collect()] == ["NA Kesdor", " Ana NA"]


def test_sorted_text_is_null_when_a_member_is(spark):
    df = spark.createDataFrame([(1, "b"), (1, "a"), (2, "c"), (2, None)], "g int, n string")
    out = dict(df.groupBy("g").agg(sorted_text(F.collect_list("n"), F.max(F.col("n").isNull()))).collect())
    assert out == {1: "a, b", 2: None}


def test_latest_version_respects_revisions_outside_the_window(spark):
    # r1's newer version moved out of the window: its old in-window version must go
    rows = [("r1", TS(2025, 1, 1), dt.date(2025, 2, 14), "1"),
            ("r1", TS(2025, 3, 1), dt.date(2025, 3, 1), "2"),
            ("r2", TS(2025, 1, 1), dt.date(2025, 2, 15), "1"),
            ("r2", TS(2025, 1, 1), dt.date(2025, 2, 15), "1"),
            ("r3", TS(2025, 1, 1), dt.date(2025, 2, 15), "1"),
            ("r3", TS(2025, 2, 1), dt.date(2025, 2, 15), "5")]
    obs = spark.createDataFrame(rows, "global_unique_identifier string, last_edited_date timestamp, "
                                      "observation_date date, observation_count string")
    pred = F.col("observation_date").between(dt.date(2025, 2, 14), dt.date(2025, 2, 17))
    got = sorted(tuple(r) for r in clean.latest_versions_where(obs, pred).collect())
    want = sorted(tuple(r) for r in clean.latest_versions(obs).where(pred).collect())
    assert got == want
    assert [(r[0], r[3]) for r in got] == [("r2", "1"), ("r3", "5")]


def _measure_rows(spark):
    cols = ("sampling_event_identifier string, group_identifier string, observer_id string, locality_id string, "
            "all_species_reported int, duration_minutes int, number_observers int, category string, "
            "common_name string, state_code string")
    data = [
        ("S1", "G1", "o1", "L1", 1, 60, 2, "species", "Myna", "IN-KL"),
        ("S1", "G1", "o1", "L1", 1, 60, 2, "spuh", "bird sp.", "IN-KL"),
        ("S2", "G1", "o2", "L1", 1, 30, None, "species", "Myna", "IN-KL"),
        ("S3", None, "o2", "L2", 0, None, 1, "issf", "Kite", None),
    ]
    return spark.createDataFrame(data, cols).withColumn("group_id", F.coalesce("group_identifier",
                                                                               "sampling_event_identifier"))


def test_headline_measures(spark):
    r = stats.headline_measures(_measure_rows(spark)).first().asDict()
    assert r == {"species": 2, "lists_all": 3, "lists_unique": 2, "lists_complete": 1, "participants": 2,
                 "locations": 2, "person_hours": 2.0}


def test_headline_measures_keep_null_key_and_zero_row(spark):
    rows = _measure_rows(spark)
    by_state = {r.state_code: r.lists_all for r in stats.headline_measures(rows, ["state_code"]).collect()}
    assert by_state == {"IN-KL": 2, None: 1}
    empty = stats.headline_measures(rows.where("false")).first()
    assert empty.lists_all == 0 and empty.person_hours == 0.0


def test_top_birder_ties_go_to_lower_id(spark):
    cols = "state_code string, observer_id string, sampling_event_identifier string, all_species_reported int, " \
           "duration_minutes int"
    df = spark.createDataFrame([("IN-KL", "o2", "S1", 1, 20), ("IN-KL", "o1", "S2", 1, 20),
                                ("IN-KL", "o3", "S3", 1, 5)], cols)
    observers = spark.createDataFrame([("o1", "A", "B")], "observer_id string, first_name string, last_name string")
    r = ranking.top_birder_per(df, observers, ["state_code"]).first()
    assert (r.observer_id, r.full_name, r.lists) == ("o1", "A B", 1)


def test_spared_group_accounts(spark):
    ga = spark.createDataFrame([("a", "Salem School Students 2", 1, 0), ("b", "salem school students", 1, 0),
                                ("c", "Salem Ornithological Foundation", 0, 1), ("d", "Club", 0, 0)],
                               "observer_id string, full_name string, ga_1 int, ga_2 int")
    got = {r.observer_id: (r.category, r.spared) for r in group_account_exclusions(ga).collect()}
    assert got == {"a": ("GA.1", True), "b": ("GA.1", False), "c": ("GA.2", True)}


def test_axis_breaks_follow_the_range(spark):
    long = spark.createDataFrame([("m", 11.0), ("m", 46.0), ("w", 150.0), ("w", 900.0)], "metric string, value double")
    got = {r.metric: r.breaks for r in trend.axis_breaks(long).collect()}
    assert got["m"] == [-40.0, -20.0, 0.0, 20.0, 40.0, 60.0, 80.0, 100.0]
    # range 750 -> step 200, padded ends round(150/1.333, -2) = 100, round(900*1.111, -2) = 1000
    assert got["w"] == [100.0, 300.0, 500.0, 700.0, 900.0]


def test_year_on_year_zero_previous_gives_null(spark):
    by_edition = spark.createDataFrame([(2025, 4)], "edition int, lists_all bigint")
    r = trend.year_on_year(by_edition, 2025, metrics=["lists_all"]).first()
    assert (r.prev, r.cur, r.yoy) == (0.0, 4.0, None)


def test_axis_without_ticks_when_a_wide_range_starts_at_zero(spark):
    from eventstats.operators.trend import axis_breaks
    rows = spark.createDataFrame([("person_hours", 0.0), ("person_hours", 20000.0)], "metric string, value double")
    found = axis_breaks(rows).first()
    assert (found.min_value, found.max_value, found.step, found.breaks) == (0.0, 20000.0, None, None)
