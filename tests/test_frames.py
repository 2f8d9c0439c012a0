"""Reports of several events from one pass over the observations, and figures of several levels from one read."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from eventstats.operators import stats
from eventstats.operators.schedule import Event
from eventstats.plans import queries, reports
from eventstats.plans.frames import Frames
from eventstats.sources.ingest import current_version, read_published
from eventstats.sources.tables import Tables


def _rows(df):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()), key=str)


def test_frames_are_made_once_and_may_be_empty(spark, scratch):
    frames = Frames(spark, Tables(spark, data_dir("sf0.001")), scratch)
    nobody = Event("NONE", 1999)
    assert frames.store([Event("GBBC", 2025), nobody], ["GBBC"]) == 3
    assert frames.store([Event("GBBC", 2025), nobody], ["GBBC"]) == 0
    assert frames.event(nobody).count() == 0 and frames.event(Event("GBBC", 2025)).count() > 0
    assert sorted(os.listdir(scratch)) == ["GBBC_2025", "GBBC_editions", "NONE_1999"]


def test_levels_of_no_rows_and_of_null_keys(spark):
    columns = ("sampling_event_identifier string, observer_id string, locality_id string, all_species_reported int, "
               "duration_minutes int, number_observers int, category string, common_name string, group_id string, state string")
    # made-up checklists, one of them in no state
    rows = spark.createDataFrame([("S1", "o1", "L1", 1, 60, 1, "species", "Myna", "S1", "A"),
                                  ("S2", "o1", "L1", 1, 60, 1, "species", "Myna", "S2", None)], columns)
    levels = {"all": [], "state": ["state"]}
    for part in (rows, rows.limit(0)):
        figures = stats.measures_by_level(part, levels)
        assert _rows(stats.measures_of_level(figures, "all")) == _rows(stats.headline_measures(part))
        assert _rows(stats.measures_of_level(figures, "state", ["state"])) == _rows(stats.headline_measures(part, ["state"]))


def test_a_failing_table_fails_the_report_and_leaves_no_half_of_it(spark, scratch):
    good = spark.range(5)
    bad = spark.range(5).select(F.raise_error(F.lit("made-up failure")).alias("x"))
    with pytest.raises(Exception, match="made-up failure"):
        reports.write_tables(spark, {"first": good, "bad": bad, "last": good}, scratch)
    assert current_version(spark, f"{scratch}/bad") is None
    assert [tuple(r) for r in reports.write_tables(spark, {"b": good, "a": good.limit(2)}, scratch).collect()] == [("b", 5), ("a", 2)]
