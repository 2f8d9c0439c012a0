"""Whole event reports: every table of one report, written under the event's code.

A report's tables all come from two stored frames (see ``frames``): the event's
rows, and for trends the rows of every edition. Each table is written to its
own folder as a new version (see ``sources.ingest.publish``), so a rerun
replaces a table whole and readers never see half of one.

``run_due_reports`` makes the frames of all events due in a release month in one
pass over the observations, then writes each event's tables and records it with a
marker file, so a run stopped midway resumes with the events not yet done.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import SEI
from ..operators import (accounts, campus, frequency, geo, prepare, presence, priority, ranking, regions,
                         schedule, stats, trend)
from ..operators.schedule import Event
from ..session import filesystem
from ..sources.ingest import publish, read_published
from ..sources.tables import Tables
from . import params
from .frames import FRAME_VERSION, Frames, tables_state

DONE_MARKER = "_REPORT_DONE"
TABLES_AT_ONCE = 8


def _birders_only(rows: DataFrame, t: Tables) -> DataFrame:
    """Rows without any group account, spared ones included (tables about birders)."""
    return accounts.drop_group_accounts(rows, t.group_accounts, spare=False)


LEVELS = {"all": [], "state": ["state_code"], "district": ["county_code"], "region": ["region"]}


def national_tables(spark: SparkSession, t: Tables, event: Event = params.NATIONAL_EVENT,
                    frames: Frames | None = None) -> dict[str, DataFrame]:
    """All tables of the national report, lazily defined over its stored frames."""
    frames = frames or Frames(spark, t)
    frames.store([event], [event.short_code])
    rows = frames.event(event)
    birders = _birders_only(rows, t)
    regioned = regions.attach_region(rows, params.region_table(t.national_regions))
    figures = t.hold(stats.measures_by_level(regioned, LEVELS))
    history = frames.editions(event.short_code)
    by_year = stats.headline_measures(history, ["edition"])
    yearly = trend.yearly_metrics_long(by_year)
    states = regions.child_codes(t.admin_units, params.COUNTRY_CODE, 1)
    days = schedule.window_days(prepare.windows_of(t, event))
    tagged = campus.campus_rows(rows, t.campus_registrations, event.edition)
    campus_totals = tagged.select("campus", SEI).distinct().groupBy("campus").agg(
        F.count("*").cast("bigint").alias("lists"))
    return {
        "overall_stats": stats.measures_of_level(figures, "all"),
        "species_list": priority.species_list(rows, t.taxonomy),
        "top30_uploaders": ranking.top_uploaders(birders, t.observers),
        "top_birder_per_state": ranking.top_birder_per(
            birders, t.observers, ["state_code"], states.select(F.col("code").alias("state_code"))),
        "birder_names_by_state": ranking.birder_names_by(rows, t.observers, "state_code"),
        "lists_birders_by_state": regions.lists_birders_by(rows, "state_code", states),
        "lists_birders_by_district": regions.lists_birders_by(
            rows, "county_code", regions.child_codes(t.admin_units, params.COUNTRY_CODE, 2)),
        "lists_birders_by_day": regions.lists_birders_by_day(
            rows, spark.createDataFrame([(d,) for d in days], "day date")),
        "lists_by_state_day": regions.lists_by_state_day(rows, states, days),
        "avg_frequency_overall": frequency.averaged_frequency(rows, "state_code"),
        "stats_by_region": regions.in_display_order(
            stats.measures_of_level(figures, "region", ["region"]), t.national_regions),
        "top_species_by_region": regions.in_display_order(
            frequency.top_species_by_region(regioned), t.national_regions, ["rank"]),
        "stats_by_state": stats.measures_of_level(figures, "state", ["state_code"]),
        "stats_by_district": stats.measures_of_level(figures, "district", ["county_code"]),
        "district_map_classes": geo.map_classes(geo.located_lists(rows, t.district_shapes), geo.DISTRICT_BREAKS),
        "state_map_classes": geo.map_classes(
            geo.located_lists(rows, t.district_shapes, ["country", "state_name"]), geo.DISTRICT_BREAKS),
        "map_layers": geo.map_layers(rows, t.district_shapes),
        "unique_localities": geo.unique_localities(rows),
        "stats_by_year": by_year,
        "yearly_metrics_long": yearly,
        "axis_breaks": trend.axis_breaks(yearly),
        "districts_per_year": trend.districts_per_year(history),
        "species_frequency_series": frequency.frequency_series(
            history.where(F.col("edition") >= params.SERIES_FIRST_EDITION), "county_code", params.TRACKED_SPECIES),
        "stats_by_campus": stats.headline_measures(tagged, ["campus"]),
        "campus_report": campus.campus_report(tagged),
        "campus_participants": campus.campus_participants(tagged, t.observers),
        "campus_most_common": campus.campus_most_common(tagged),
        "campus_map_classes": geo.map_classes(campus_totals, geo.CAMPUS_BREAKS),
    }


def multiregional_tables(spark: SparkSession, t: Tables, event: Event = params.MULTIREGIONAL_EVENT,
                         states: Sequence[str] | None = None,
                         districts: Sequence[str] | None = None, frames: Frames | None = None) -> dict[str, DataFrame]:
    """All tables of the multi-country mountain report, over the rows inside its scope, earlier editions too."""
    inside = params.in_mountain_scope(t.mountain_districts, states, districts)
    frames = frames or Frames(spark, t)
    frames.store([event], [event.short_code])
    rows = frames.event(event).where(inside)
    birders = _birders_only(rows, t)
    regioned = regions.attach_region(rows, params.region_table(t.mountain_districts))
    figures = t.hold(stats.measures_by_level(regioned, {"all": [], "country": ["country"], "region": ["region"]}))
    history = frames.editions(event.short_code).where(inside)
    by_country_year = stats.headline_measures(history, ["country", "edition"])
    by_year = stats.headline_measures(history, ["edition"])
    yearly = trend.yearly_metrics_long(by_year)
    return {
        "overall_stats": stats.measures_of_level(figures, "all"),
        "stats_by_country": stats.measures_of_level(figures, "country", ["country"]),
        "year_on_year_overall": trend.year_on_year(by_year, event.edition),
        "year_on_year_by_country": trend.year_on_year(by_country_year, event.edition, ["country"]),
        "species_list": priority.species_list(rows, t.taxonomy),
        "top30_uploaders": ranking.top_uploaders(birders, t.observers),
        "top_birder_per_country_state": ranking.top_birder_per(birders, t.observers, ["country", "state_code"]),
        "state_coverage": geo.located_coverage(rows, t.district_shapes),
        "avg_frequency_overall": frequency.averaged_frequency(rows, "state_code"),
        "stats_by_region": regions.in_display_order(
            stats.measures_of_level(figures, "region", ["region"]), t.mountain_districts),
        "top_species_by_region": regions.in_display_order(
            frequency.top_species_by_region(regioned), t.mountain_districts, ["rank"]),
        "top_species_by_country": frequency.top_species_by_country(rows),
        "district_map_classes": geo.map_classes(geo.located_lists(rows, t.district_shapes), geo.DISTRICT_BREAKS),
        "state_map_classes": geo.map_classes(
            geo.located_lists(rows, t.district_shapes, ["country", "state_name"]), geo.STATE_BREAKS),
        "map_layers": geo.map_layers(rows, t.district_shapes),
        "unique_localities": geo.unique_localities(rows),
        "stats_by_country_year": by_country_year,
        "yearly_metrics_long": yearly,
        "axis_breaks": trend.axis_breaks(yearly),
        "districts_per_year": trend.districts_per_year(history),
        "species_frequency_series": frequency.frequency_series(
            history.where(F.col("edition") >= params.SERIES_FIRST_EDITION), "county_code", params.TRACKED_SPECIES),
    }


def simple_tables(spark: SparkSession, t: Tables, event: Event = params.SIMPLE_EVENT,
                  unit: str | None = None, frames: Frames | None = None) -> dict[str, DataFrame]:
    """Species and participation tables and statement lines for one admin unit."""
    unit = unit or params.EVENT_UNIT.get(event.short_code, params.COUNTRY_CODE)
    level = unit.count("-")
    rows = (frames or Frames(spark, t)).event(event)
    mine = rows.where(F.col(regions.LEVEL_COLUMN[level]) == unit)
    tagged = presence.with_regions(rows, unit, level + 1)
    multi = len(schedule.window_days(prepare.windows_of(t, event))) > 1
    listed = priority.priority_species_list(mine, t.priority_species, t.name_changes)
    notable = priority.notable_species(listed)
    names = t.admin_units.where(F.col("code") == unit).select("name").collect()
    subregions = regions.active_subregions(mine, t.admin_units, unit, level + 1)
    return {
        "species_presence_by_day": presence.species_presence_by_day(tagged, t.taxonomy),
        "participation_by_day": presence.participation_by_day(tagged),
        "region_names": regions.region_names(t.admin_units, unit),
        "priority_species_list": listed,
        "notable_top10": notable,
        "best_worst_day": presence.best_worst_day(mine),
        "active_subregions": subregions,
        "species_list": priority.species_list(mine, t.taxonomy),
        "region_ranking": regions.region_ranking(rows, t.admin_units, unit),
        "event_statements": priority.event_statements(
            stats.headline_measures(mine), presence.best_worst_day(mine), subregions, notable,
            names[0]["name"] if names else unit, multi),
    }


def write_tables(spark: SparkSession, tables: dict[str, DataFrame], folder: str,
                 fmt: str = "parquet") -> DataFrame:
    """Write every table under ``folder``/<name> and return (table, rows) of what was written.

    Most tables of a report are small, so several are written at once: one
    table's last tasks don't leave the cluster idle. ``fmt`` "csv" writes
    header-first CSV part files (tables with array columns, such as axis breaks,
    are written as their text form).
    """
    def write(name: str) -> tuple[str, int]:
        df, path = tables[name], os.path.join(folder, name)
        if fmt == "csv":
            df = df.select([F.col(c).cast("string").alias(c) if t.startswith(("array", "struct", "map"))
                            else F.col(c) for c, t in df.dtypes])
        publish(spark, df, path, fmt=fmt)
        return name, read_published(spark, path, fmt).count()

    with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
        written = [job.result() for job in [pool.submit(inheritable_thread_target(spark)(write), name) for name in tables]]
    return spark.createDataFrame(written, "table string, rows bigint")


def report_tables(spark: SparkSession, t: Tables, event: Event, kind: str,
                  frames: Frames | None = None) -> dict[str, DataFrame]:
    build = {"national": national_tables, "multiregional": multiregional_tables}.get(kind, simple_tables)
    return build(spark, t, event, frames=frames)


def run_due_reports(spark: SparkSession, base: str, out: str, release_year: int,
                    release_months: Sequence[int], clean_observations: str | None = None) -> DataFrame:
    """Run the report of every event due in the release months; skip events already done.

    The observations are read once for all of them: what is left to do shares one
    pass that makes its frames, which are stored below ``out``.

    With ``clean_observations`` (a table written by the ingest job) the event
    rows come from that table instead of the raw export in ``base``.
    Returns (full_code, report_kind, table, rows) for the tables of this run and
    of earlier runs found complete.
    """
    t = Tables(spark, base, clean_observations)
    due = sorted(schedule.active_events(t.event_schedule, release_year, release_months).collect(), key=lambda r: r.full_code)
    folders = [os.path.join(out, ev.short_code, str(ev.edition), ev.full_code) for ev in due]
    markers = [filesystem(spark, os.path.join(folder, DONE_MARKER)) for folder in folders]
    events = [Event(ev.short_code, ev.edition, ev.type_code) for ev in due]
    left = [(ev, event) for ev, event, (fs, marker) in zip(due, events, markers) if not fs.exists(marker)]
    frames = Frames(spark, t, os.path.join(out, f"_frames-{tables_state(spark, t)}-{FRAME_VERSION}"))
    frames.store([event for _, event in left], {ev.short_code for ev, _ in left if ev.report_kind != "simple"})
    manifest = []
    for ev, event, folder, (fs, marker) in zip(due, events, folders, markers):
        if not fs.exists(marker):
            try:
                written = write_tables(spark, report_tables(spark, t, event, ev.report_kind, frames), folder).collect()
            finally:
                t.release()
            fs.create(marker, True).close()
        else:
            written = [(name, read_published(spark, os.path.join(folder, name)).count())
                       for name in sorted(_children(spark, folder))]
        manifest.extend((ev.full_code, ev.report_kind, r[0], r[1]) for r in written)
    return spark.createDataFrame(manifest, "full_code string, report_kind string, table string, rows bigint")


def _children(spark: SparkSession, folder: str) -> list[str]:
    fs, path = filesystem(spark, folder)
    return [s.getPath().getName() for s in fs.listStatus(path)
            if s.isDirectory() and not s.getPath().getName().startswith(("_", "."))]
