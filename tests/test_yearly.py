"""Yearly figures that follow merges equal those counted from scratch, and only touched editions are counted again."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from eventstats.operators import prepare, stats
from eventstats.plans.yearly import YearlyFigures
from eventstats.sources import ingest
from eventstats.sources.tables import Tables, read_table


def _rows(df):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()), key=str)


def test_figures_follow_merges(spark, scratch, monkeypatch):
    folder, table = data_dir("odd"), f"{scratch}/clean"
    t = Tables(spark, folder, table)
    figures = YearlyFigures(spark, t, "GBBC", f"{scratch}/figures")

    def from_scratch():
        return _rows(stats.headline_measures(prepare.edition_rows(Tables(spark, folder, table), "GBBC"), ["edition"]))

    obs, cut = read_table(spark, folder, "observations"), F.lit(dt.datetime(2022, 1, 1))
    ingest.merge_export(spark, table, obs.where(F.col("last_edited_date") < cut))
    first = figures.update()
    assert len(first) > 3 and _rows(figures.table()) == from_scratch()
    assert figures.update() == []

    # a stop before the rename leaves the old figures, and the next update makes up for it
    ingest.merge_export(spark, table, obs.where(F.col("last_edited_date") >= cut))
    before = _rows(figures.table())
    with monkeypatch.context() as stopped:
        stopped.setattr(stats, "measures_of_tokens", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            figures.update()
    assert _rows(figures.table()) == before
    figures.update()
    assert _rows(figures.table()) == from_scratch()

    # made-up late edits: one record of 2020 leaves the event, all records of the smallest edition leave it too
    rows = prepare.edition_rows(Tables(spark, folder, table), "GBBC", columns=["observation_date"]).select(
        "global_unique_identifier", "edition")
    smallest = rows.groupBy("edition").count().where("edition <> 2020").orderBy("count").first().edition
    moved = rows.where(F.col("edition") == smallest).unionByName(rows.where("edition = 2020").limit(1))
    edits = obs.join(moved.select("global_unique_identifier"), "global_unique_identifier", "left_semi").withColumn(
        "last_edited_date", F.lit(dt.datetime(2099, 1, 1))).withColumn("observation_date", F.lit(dt.date(1999, 7, 1)))
    ingest.merge_export(spark, table, edits.dropDuplicates(["global_unique_identifier"]))
    assert figures.update() == sorted([2020, smallest])
    found = _rows(figures.table())
    assert found == from_scratch() and smallest not in {r[0] for r in found}
