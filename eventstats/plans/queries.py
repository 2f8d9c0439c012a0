"""Named queries: each takes a session and the folder of input tables.

Every function reads the tables it needs from ``base`` and returns a lazy
DataFrame; its event and other parameters default to those of ``params`` and
can be passed in. Only query parameters (an event's dates, a handful of codes)
are ever read to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import GUID, SEI, migratory_month, migratory_year
from ..operators import (accounts, cells, geo, outlines, prepare, presence, priority, ranking, regions,
                         restatement, schedule, stats, tiles, trend)
from ..operators.schedule import Event
from ..session import lasting_root, work_path
from ..sources import ingest
from ..streaming import jobs
from ..sources.tables import Tables, table_path
from . import params
from .frames import Frames, event_name, tables_state
from .reports import LEVELS

MC = prepare.MEASURE_COLUMNS


# Session setting naming a clean observation table (written by the ingest job)
# that the event queries read instead of the raw export in ``base``.
CLEAN_TABLE_SETTING = "spark.eventstats.cleanObservations"


def _tables(spark: SparkSession, base: str) -> Tables:
    return Tables(spark, base, spark.conf.get(CLEAN_TABLE_SETTING, None) or None)


def _rows(t: Tables, event: Event, extra: Sequence[str] = (), spare: bool = True) -> DataFrame:
    cols = list(MC)
    for c in extra:
        if c not in cols:
            cols.append(c)
    return prepare.event_rows(t, event, cols, spare=spare)


def _edition_rows(t: Tables, short_code: str, type_code: str | None, extra: Sequence[str] = (),
                  min_edition: int | None = None) -> DataFrame:
    cols = list(MC)
    for c in extra:
        if c not in cols:
            cols.append(c)
    return prepare.edition_rows(t, short_code, type_code, cols, min_edition=min_edition)


# ---------------------------------------------------------------- schedule, accounts, admin units

def active_events(spark: SparkSession, base: str, release_year: int = params.CURRENT_EDITION,
                  release_months: Sequence[int] = (2,)) -> DataFrame:
    """Editions due for a report in the release months (default: February of the current year)."""
    return schedule.active_events(_tables(spark, base).event_schedule, release_year, release_months)


def event_day_calendar(spark: SparkSession, base: str, event: Event = params.NATIONAL_EVENT) -> DataFrame:
    return schedule.event_day_calendar(_tables(spark, base).event_schedule, event)


def observer_names(spark: SparkSession, base: str) -> DataFrame:
    return accounts.observer_names(_tables(spark, base).observers)


def group_account_exclusions(spark: SparkSession, base: str) -> DataFrame:
    return accounts.group_account_exclusions(_tables(spark, base).group_accounts)


def admin_children(spark: SparkSession, base: str, unit: str = params.COUNTRY_CODE) -> DataFrame:
    return regions.admin_children(_tables(spark, base).admin_units, unit)


def region_names(spark: SparkSession, base: str, unit: str = params.COUNTRY_CODE) -> DataFrame:
    return regions.region_names(_tables(spark, base).admin_units, unit)


# ---------------------------------------------------------------- row frames

def event_prepare(spark: SparkSession, base: str, event: Event = params.NATIONAL_EVENT) -> DataFrame:
    """The event's rows with names and calendar fields, from the stored frame that its report reads too."""
    t = _tables(spark, base)
    return prepare.named_rows(Frames(spark, t).event(event), t.observers)


def edition_history(spark: SparkSession, base: str, short_code: str = params.NATIONAL_EVENT.short_code,
                    type_code: str | None = None) -> DataFrame:
    """Rows of every edition of the event, each inside its own dates and year."""
    t = _tables(spark, base)
    days = schedule.edition_days(t.event_schedule, short_code, type_code)
    bounds = schedule.collect_window_bounds(days)
    rows = prepare.window_rows(t, bounds, [GUID, "last_edited_date", "observation_date"])
    tagged = rows.join(F.broadcast(days), rows["observation_date"] == days["day"])
    return tagged.select(GUID, F.col("edition").cast("int"), "observation_date")


def migratory_calendar(spark: SparkSession, base: str) -> DataFrame:
    rows = prepare.clean_rows(_tables(spark, base), ["observation_date"])
    d = F.col("observation_date")
    return rows.select(
        GUID,
        F.year(d).cast("int").alias("year"), F.month(d).cast("int").alias("month"),
        F.dayofmonth(d).cast("int").alias("day_m"),
        migratory_year().alias("m_year"), migratory_month().alias("m_month"),
    )


def checklist_summary(spark: SparkSession, base: str) -> DataFrame:
    """One row per checklist of the whole snapshot with its effort and species count.

    A checklist's rows share its attributes; the smallest value is taken so the
    result is deterministic even where an export disagrees with itself. The names
    of a checklist, never more than there are species, are gathered as a set, so
    its rows are shuffled once; a distinct count would shuffle them twice.
    """
    cols = [SEI, "observer_id", "group_identifier", "observation_date", "locality_id", "protocol_type", "duration_minutes", "number_observers",
            "all_species_reported", "category", "common_name"]
    rows = prepare.clean_rows(_tables(spark, base), cols).withColumn(
        "group_id", F.coalesce("group_identifier", SEI))
    return rows.groupBy(SEI).agg(
        F.min("observer_id").alias("observer_id"),
        F.min("observation_date").alias("observation_date"),
        F.min("locality_id").alias("locality_id"),
        F.min("protocol_type").alias("protocol_type"),
        F.min("duration_minutes").alias("duration_minutes"),
        F.min("number_observers").alias("number_observers"),
        F.min("all_species_reported").alias("all_species_reported"),
        F.min("group_id").alias("group_id"),
        F.size(F.collect_set(F.when(F.col("category").isin("species", "issf"), F.col("common_name"))))
        .cast("bigint").alias("species"),
    )


# ---------------------------------------------------------------- headline measures

def overall_stats(spark: SparkSession, base: str, event: Event = params.NATIONAL_EVENT) -> DataFrame:
    return stats.headline_measures(_rows(_tables(spark, base), event))


def stats_by_level(spark: SparkSession, base: str, event: Event = params.NATIONAL_EVENT) -> DataFrame:
    """The event's headline measures overall and per state, district and report region, from one read of its rows."""
    t = _tables(spark, base)
    return stats.measures_by_level(_region_rows(t, event, ["state_code", "county_code"]), LEVELS)


def stats_by_state(spark: SparkSession, base: str, event: Event = params.NATIONAL_EVENT) -> DataFrame:
    return stats.headline_measures(_rows(_tables(spark, base), event, ["state_code"]), ["state_code"])


def stats_by_district(spark: SparkSession, base: str, event: Event = params.NATIONAL_EVENT) -> DataFrame:
    return stats.headline_measures(_rows(_tables(spark, base), event, ["county_code"]), ["county_code"])


def stats_by_country(spark: SparkSession, base: str, event: Event = params.MULTIREGIONAL_EVENT) -> DataFrame:
    return stats.headline_measures(_rows(_tables(spark, base), event, ["country"]), ["country"])


def stats_by_year(spark: SparkSession, base: str, short_code: str = params.NATIONAL_EVENT.short_code,
                  type_code: str | None = None) -> DataFrame:
    rows = _edition_rows(_tables(spark, base), short_code, type_code)
    return stats.headline_measures(rows, ["edition"])


def stats_by_country_year(spark: SparkSession, base: str,
                          short_code: str = params.MULTIREGIONAL_EVENT.short_code,
                          type_code: str | None = None) -> DataFrame:
    rows = _edition_rows(_tables(spark, base), short_code, type_code, ["country"])
    return stats.headline_measures(rows, ["country", "edition"])


def stats_by_state_year(spark: SparkSession, base: str, short_code: str = params.NATIONAL_EVENT.short_code,
                        type_code: str | None = None) -> DataFrame:
    rows = _edition_rows(_tables(spark, base), short_code, type_code, ["state_code"])
    return stats.headline_measures(rows, ["state_code", "edition"])


def all_events_scorecard(spark: SparkSession, base: str) -> DataFrame:
    """Headline measures of every event edition of the schedule, in one job."""
    rows = prepare.scheduled_rows(_tables(spark, base), MC)
    return stats.headline_measures(rows, schedule.SCHEDULE_KEY)


def report_restatement(spark: SparkSession, base: str, last_release: str = params.LAST_RELEASE) -> DataFrame:
    """Events whose figures changed since the last release (UTC), from the export with all its versions."""
    released = F.lit(f"{last_release}+00:00").cast("timestamp")
    return restatement.event_restatements(Tables(spark, base), released)


# ---------------------------------------------------------------- lists and birders

def lists_birders_by_state(spark: SparkSession, base: str, event: Event = params.NATIONAL_EVENT,
                           country: str = params.COUNTRY_CODE) -> DataFrame:
    t = _tables(spark, base)
    keys = regions.child_codes(t.admin_units, country, 1)
    return regions.lists_birders_by(_rows(t, event, ["state_code"]), "state_code", keys)


def lists_birders_by_district(spark: SparkSession, base: str, event: Event = params.NATIONAL_EVENT,
                              country: str = params.COUNTRY_CODE) -> DataFrame:
    t = _tables(spark, base)
    keys = regions.child_codes(t.admin_units, country, 2)
    return regions.lists_birders_by(_rows(t, event, ["county_code"]), "county_code", keys)


def _event_days(t: Tables, event: Event):
    return schedule.window_days(prepare.windows_of(t, event))


def lists_birders_by_day(spark: SparkSession, base: str, event: Event = params.NATIONAL_EVENT) -> DataFrame:
    t = _tables(spark, base)
    days = spark.createDataFrame([(d,) for d in _event_days(t, event)], "day date")
    return regions.lists_birders_by_day(_rows(t, event), days)


def lists_by_state_day(spark: SparkSession, base: str, event: Event = params.NATIONAL_EVENT,
                       country: str = params.COUNTRY_CODE) -> DataFrame:
    t = _tables(spark, base)
    states = regions.child_codes(t.admin_units, country, 1)
    return regions.lists_by_state_day(_rows(t, event, ["state_code"]), states, _event_days(t, event))


def districts_per_year(spark: SparkSession, base: str, short_code: str = params.NATIONAL_EVENT.short_code,
                       type_code: str | None = None) -> DataFrame:
    rows = _edition_rows(_tables(spark, base), short_code, type_code, ["county_code"])
    return trend.districts_per_year(rows)


def active_subregions(spark: SparkSession, base: str, event: Event = params.SIMPLE_EVENT,
                      unit: str | None = None, level: int | None = None) -> DataFrame:
    t = _tables(spark, base)
    unit = unit or params.EVENT_UNIT.get(event.short_code, params.COUNTRY_CODE)
    level = level if level is not None else unit.count("-") + 1
    return regions.active_subregions(_rows(t, event, ["state_code", "county_code"]), t.admin_units, unit, level)


# ---------------------------------------------------------------- frequency


def _places(t: Tables, event: Event) -> DataFrame:
    return prepare.window_places(t, prepare.windows_of(t, event))


def _region_rows(t: Tables, event: Event, extra: Sequence[str] = ()) -> DataFrame:
    rows = _rows(t, event, ["locality_id", "latitude", "longitude", *extra])
    located = geo.with_district(rows, t.district_shapes, places=_places(t, event))
    return regions.attach_region(located, params.region_table(t.national_regions))


# ---------------------------------------------------------------- rankings and names

def top30_uploaders(spark: SparkSession, base: str, event: Event = params.NATIONAL_EVENT) -> DataFrame:
    t = _tables(spark, base)
    return ranking.top_uploaders(_rows(t, event, spare=False), t.observers)


def top_birder_per_state(spark: SparkSession, base: str, event: Event = params.NATIONAL_EVENT,
                         country: str = params.COUNTRY_CODE) -> DataFrame:
    t = _tables(spark, base)
    states = regions.child_codes(t.admin_units, country, 1).select(F.col("code").alias("state_code"))
    return ranking.top_birder_per(_rows(t, event, ["state_code"], spare=False), t.observers, ["state_code"],
                                  states)


def top_birder_per_country_state(spark: SparkSession, base: str,
                                 event: Event = params.MULTIREGIONAL_EVENT) -> DataFrame:
    t = _tables(spark, base)
    rows = _rows(t, event, ["country", "state_code"], spare=False)
    return ranking.top_birder_per(rows, t.observers, ["country", "state_code"])


def birder_names_by_state(spark: SparkSession, base: str, event: Event = params.NATIONAL_EVENT) -> DataFrame:
    t = _tables(spark, base)
    return ranking.birder_names_by(_rows(t, event, ["state_code"]), t.observers, "state_code")


# ---------------------------------------------------------------- campus


# ---------------------------------------------------------------- trends

def yearly_metrics_long(spark: SparkSession, base: str,
                        short_code: str = params.NATIONAL_EVENT.short_code) -> DataFrame:
    return trend.yearly_metrics_long(stats_by_year(spark, base, short_code))


def year_on_year_overall(spark: SparkSession, base: str, short_code: str = params.MULTIREGIONAL_EVENT.short_code,
                         current: int = params.CURRENT_EDITION) -> DataFrame:
    t = _tables(spark, base)
    rows = _edition_rows(t, short_code, None, min_edition=current - 1)
    return trend.year_on_year(stats.headline_measures(rows, ["edition"]), current)


def year_on_year_by_country(spark: SparkSession, base: str,
                            short_code: str = params.MULTIREGIONAL_EVENT.short_code,
                            current: int = params.CURRENT_EDITION) -> DataFrame:
    t = _tables(spark, base)
    rows = _edition_rows(t, short_code, None, ["country"], min_edition=current - 1)
    return trend.year_on_year(stats.headline_measures(rows, ["country", "edition"]), current, ["country"])


def axis_breaks(spark: SparkSession, base: str, short_code: str = params.NATIONAL_EVENT.short_code) -> DataFrame:
    """Chart ticks for each yearly metric of the event."""
    return trend.axis_breaks(yearly_metrics_long(spark, base, short_code))


# ---------------------------------------------------------------- day tables and species lists

def _unit_rows(t: Tables, event: Event, unit: str, child_level: int) -> DataFrame:
    rows = _rows(t, event, ["country_code", "state_code", "county_code", "exotic_code"])
    return presence.with_regions(rows, unit, child_level)


def species_presence_by_day(spark: SparkSession, base: str, event: Event = params.SIMPLE_EVENT,
                            unit: str | None = None, child_level: int | None = None) -> DataFrame:
    t = _tables(spark, base)
    unit = unit or params.EVENT_UNIT.get(event.short_code, params.COUNTRY_CODE)
    level = child_level if child_level is not None else unit.count("-") + 1
    return presence.species_presence_by_day(_unit_rows(t, event, unit, level), t.taxonomy)


def participation_by_day(spark: SparkSession, base: str, event: Event = params.SIMPLE_EVENT,
                         unit: str | None = None, child_level: int | None = None) -> DataFrame:
    t = _tables(spark, base)
    unit = unit or params.EVENT_UNIT.get(event.short_code, params.COUNTRY_CODE)
    level = child_level if child_level is not None else unit.count("-") + 1
    return presence.participation_by_day(_unit_rows(t, event, unit, level))


def best_worst_day(spark: SparkSession, base: str, event: Event = params.SIMPLE_EVENT) -> DataFrame:
    return presence.best_worst_day(_rows(_tables(spark, base), event))


def _event_folder(spark: SparkSession, out: str | None, kind: str, event: Event) -> str:
    """Where an event's files go: below ``out``, or below a new folder of this call."""
    return f"{out.rstrip('/') if out else work_path(spark, kind)}/{event.short_code}/{event.edition}"


def species_list(spark: SparkSession, base: str, event: Event = params.NATIONAL_EVENT, out: str | None = None) -> DataFrame:
    """The event's countable species in taxonomic order, written as one file and read from there."""
    t = _tables(spark, base)
    listed = priority.species_list(_rows(t, event, ["exotic_code"]), t.taxonomy)
    target = f"{_event_folder(spark, out, 'species', event)}/species_list"
    ingest.publish(spark, listed.coalesce(1), target)
    return ingest.read_published(spark, target)


def priority_species_list(spark: SparkSession, base: str, event: Event = params.SIMPLE_EVENT) -> DataFrame:
    t = _tables(spark, base)
    return priority.priority_species_list(_rows(t, event, ["exotic_code"]), t.priority_species, t.name_changes)


def notable_top10(spark: SparkSession, base: str, event: Event = params.SIMPLE_EVENT) -> DataFrame:
    return priority.notable_species(priority_species_list(spark, base, event))


def event_statements(spark: SparkSession, base: str, event: Event = params.SIMPLE_EVENT,
                     unit: str | None = None) -> DataFrame:
    """Summary sentences of a simple report for the event's admin unit."""
    t = _tables(spark, base)
    unit = unit or params.EVENT_UNIT.get(event.short_code, params.COUNTRY_CODE)
    level = unit.count("-")
    rows = _rows(t, event, ["country_code", "state_code", "county_code", "exotic_code"])
    mine = rows.where(F.col(regions.LEVEL_COLUMN[level]) == unit)
    windows = prepare.windows_of(t, event)
    multi = len(schedule.window_days(windows)) > 1
    names = t.admin_units.where(F.col("code") == unit).select("name").collect()
    unit_name = names[0]["name"] if names else unit
    listed = priority.priority_species_list(mine, t.priority_species, t.name_changes)
    return priority.event_statements(
        stats.headline_measures(mine), presence.best_worst_day(mine),
        regions.active_subregions(mine, t.admin_units, unit, level + 1),
        priority.notable_species(listed), unit_name, multi)


# ---------------------------------------------------------------- places and maps

def point_in_district(spark: SparkSession, base: str) -> DataFrame:
    """The district of every place in the whole history."""
    t = _tables(spark, base)
    rows = prepare.clean_rows(t, ["locality_id", "latitude", "longitude"])
    return cells.places_in_districts(rows, t.district_shapes)


def unique_localities(spark: SparkSession, base: str, event: Event = params.NATIONAL_EVENT) -> DataFrame:
    return geo.unique_localities(_rows(_tables(spark, base), event, ["latitude", "longitude"]))


def place_map_tiles(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Checklists, places and species of every map tile, written with a folder for each zoom level."""
    rows = prepare.clean_rows(_tables(spark, base), [SEI, "locality_id", "category", "common_name", "latitude", "longitude"])
    target = f"{out.rstrip('/') if out else work_path(spark, 'tiles')}/tiles"
    found = tiles.place_tiles(rows)
    ingest.publish(spark, found, target, partitions=["zoom"])
    return ingest.read_published(spark, target).select(*found.columns)


def region_attach(spark: SparkSession, base: str, event: Event = params.NATIONAL_EVENT) -> DataFrame:
    t = _tables(spark, base)
    return _region_rows(t, event).select(GUID, "state_name", "district_name", "region")


def stats_by_region(spark: SparkSession, base: str, event: Event = params.NATIONAL_EVENT) -> DataFrame:
    t = _tables(spark, base)
    return stats.headline_measures(_region_rows(t, event), ["region"])


def region_geometry(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return geo.region_geometry(t.district_shapes, params.region_table(t.national_regions))


def region_outlines(spark: SparkSession, base: str) -> DataFrame:
    """The outline of every report region, without the borders between its districts."""
    t = _tables(spark, base)
    return outlines.region_outlines(t.district_shapes, t.national_regions)


def district_map_classes(spark: SparkSession, base: str, event: Event = params.NATIONAL_EVENT) -> DataFrame:
    t = _tables(spark, base)
    rows = _rows(t, event, ["locality_id", "latitude", "longitude"])
    totals = geo.district_lists(rows, t.district_shapes, places=_places(t, event))
    return geo.map_classes(totals, geo.DISTRICT_BREAKS)


def state_map_classes(spark: SparkSession, base: str, event: Event = params.MULTIREGIONAL_EVENT) -> DataFrame:
    """Checklists per (country, state) of the polygons with the multi-country state map class."""
    t = _tables(spark, base)
    rows = _rows(t, event, ["locality_id", "latitude", "longitude"])
    totals = geo.district_lists(rows, t.district_shapes, ["country", "state_name"], places=_places(t, event))
    return geo.map_classes(totals, geo.STATE_BREAKS)


def map_layers(spark: SparkSession, base: str, event: Event = params.NATIONAL_EVENT, out: str | None = None) -> DataFrame:
    """District and state map layers of the event, each also written as GeoJSON, one feature per line."""
    t = _tables(spark, base)
    rows = _rows(t, event, ["latitude", "longitude"])
    layers = geo.map_layers(geo.with_district(rows, t.district_shapes, places=_places(t, event)), t.district_shapes)
    folder = _event_folder(spark, out, "maps", event)
    ingest.publish(spark, layers, f"{folder}/layers")
    written = ingest.read_published(spark, f"{folder}/layers")
    for level in ("district", "state"):
        features = geo.geojson_features(written.where(F.col("level") == level))
        ingest.publish(spark, features, f"{folder}/{level}", fmt="text")
    return written


def state_coverage(spark: SparkSession, base: str, event: Event = params.MULTIREGIONAL_EVENT) -> DataFrame:
    t = _tables(spark, base)
    return geo.state_coverage(_rows(t, event, ["locality_id", "latitude", "longitude"]), t.district_shapes)


def multiregional_scope(spark: SparkSession, base: str, event: Event = params.MULTIREGIONAL_EVENT,
                        states: Sequence[str] | None = None,
                        districts: Sequence[str] | None = None) -> DataFrame:
    """Event rows inside the mountain count; by default the states and districts of its table of districts."""
    t = _tables(spark, base)
    rows = geo.with_district(_rows(t, event, ["locality_id", "latitude", "longitude"]), t.district_shapes,
                             places=_places(t, event))
    inside = params.in_mountain_scope(t.mountain_districts, states, districts)
    return rows.where(inside).select(GUID, F.col("map_country").alias("country"), "state_name", "district_name")


def region_ranking(spark: SparkSession, base: str, event: Event = params.SIMPLE_EVENT,
                   unit: str | None = None, out: str | None = None) -> DataFrame:
    """A unit's states or districts ranked by checklists and by species; each list is also written as CSV."""
    t = _tables(spark, base)
    unit = unit or params.EVENT_UNIT.get(event.short_code, params.COUNTRY_CODE)
    rows = _rows(t, event, [regions.LEVEL_COLUMN[min(regions.unit_level(unit) + 1, 2)], "observation_date"])
    folder = _event_folder(spark, out, "ranking", event)
    ingest.publish(spark, regions.region_ranking(rows, t.admin_units, unit), f"{folder}/both")
    ranked = ingest.read_published(spark, f"{folder}/both")
    for metric in ("checklists", "species"):
        listed = ranked.where(F.col("metric") == metric).withColumn("by_day", F.col("by_day").cast("string"))
        ingest.publish(spark, listed.orderBy("rank").coalesce(1), f"{folder}/{metric}", fmt="csv")
    return ranked


def birder_retention(spark: SparkSession, base: str, short_code: str = params.NATIONAL_EVENT.short_code) -> DataFrame:
    """Per edition: birders who are new, stayed from the last edition with rows, or came back after a gap."""
    seen = _edition_rows_of_birders(_tables(spark, base), short_code)
    return trend.birder_retention(seen)


def _edition_rows_of_birders(t: Tables, short_code: str) -> DataFrame:
    return prepare.edition_rows(t, short_code, None, ["observer_id"], spare=False)


def event_recruits(spark: SparkSession, base: str) -> DataFrame:
    """Per event: birders whose first checklist ever fell in it, and how many of them went on within 30, 90 and 365 days."""
    t = _tables(spark, base)
    rows = prepare.clean_rows(t, ["observer_id", "observation_date"])
    last = F.lit(rows.agg(F.max("observation_date")).first()[0]).cast("date")
    birders = accounts.drop_group_accounts(rows, t.group_accounts, spare=False)
    ends = t.event_schedule.groupBy(*schedule.SCHEDULE_KEY).agg(F.max("end_date").alias("end_date"))
    return trend.event_recruits(birders, schedule.schedule_days(t.event_schedule), ends, schedule.SCHEDULE_KEY, last)


def shared_account_suspects(spark: SparkSession, base: str) -> DataFrame:
    """Accounts that were at two distant places at once, over the whole history."""
    t = _tables(spark, base)
    columns = [SEI, "observer_id", "observation_date", "time_observations_started", "duration_minutes", "latitude", "longitude"]
    return accounts.shared_account_suspects(prepare.clean_rows(t, columns), t.group_accounts)


# ---------------------------------------------------------------- snapshot handling

def snapshot_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Load the export into a new clean table, rows without a required field into quarantine; returns the table."""
    work = work_path(spark, "ingest")
    ingest.ingest_snapshot(spark, base, f"{work}/observations", f"{work}/quarantine")
    return ingest.read_records(spark, f"{work}/observations").select(*ingest.INGEST_COLUMNS)


def snapshot_quality_report(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return ingest.quality_report(t.observations, t.observers, fail_on_missing=True)


def approx_participants_by_state(spark: SparkSession, base: str, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimates of birders and checklists per state over the whole snapshot.

    Copies and revisions of a record keep its checklist and observer, so they
    cannot change a distinct count; the estimate reads the export directly and
    skips the whole-export shuffle that picking latest versions would cost.
    """
    rows = _tables(spark, base).observations
    return rows.groupBy("state_code").agg(
        F.approx_count_distinct("observer_id", rsd).cast("bigint").alias("participants"),
        F.approx_count_distinct(SEI, rsd).cast("bigint").alias("lists"))


# ---------------------------------------------------------------- whole reports and streams

def _report(spark: SparkSession, t: Tables, build, name: str) -> DataFrame:
    """Write the tables ``build(t)`` defines under the work folder; free the frames they held."""
    from .reports import write_tables
    try:
        return write_tables(spark, build(t), work_path(spark, "reports", name))
    finally:
        t.release()


def national_report(spark: SparkSession, base: str, event: Event = params.NATIONAL_EVENT) -> DataFrame:
    """Write every national report table under the work folder; returns (table, rows)."""
    from .reports import national_tables
    return _report(spark, _tables(spark, base), lambda t: national_tables(spark, t, event), "national")


def multiregional_report(spark: SparkSession, base: str, event: Event = params.MULTIREGIONAL_EVENT) -> DataFrame:
    from .reports import multiregional_tables
    return _report(spark, _tables(spark, base), lambda t: multiregional_tables(spark, t, event), "multiregional")


def simple_report(spark: SparkSession, base: str, event: Event = params.SIMPLE_EVENT) -> DataFrame:
    from .reports import simple_tables
    return _report(spark, _tables(spark, base), lambda t: simple_tables(spark, t, event), "simple")


# Part of the folders that later applications go on from: raise it when reports or streams change.
OUTPUT_VERSION = 3


def _lasting_folder(spark: SparkSession, t: Tables, job: str) -> str:
    """The same folder for the same input files, so that a later application goes on where the last one stopped."""
    return f"{lasting_root(spark)}/eventstats/{job}/{tables_state(spark, t)}-{OUTPUT_VERSION}"


def event_report_run(spark: SparkSession, base: str, out: str | None = None,
                     release_year: int = params.CURRENT_EDITION, release_months: Sequence[int] = (2,)) -> DataFrame:
    """Reports of every event due in the release months, resumable (see ``reports.run_due_reports``)."""
    from .reports import run_due_reports
    if out is None:
        out = _lasting_folder(spark, _tables(spark, base), "runs")
    return run_due_reports(spark, base, out, release_year, release_months)


def live_event_tally(spark: SparkSession, base: str, event: Event = params.NATIONAL_EVENT,
                     work: str | None = None) -> DataFrame:
    """Checklists and birders per state from the observation table read as a stream.

    The stream's progress and its output lie in ``work``. Called with the same
    folder, or by default on the same files, the job goes on where it stopped.
    """
    t = _tables(spark, base)
    windows = schedule.event_windows(t.event_schedule, event)
    work = work or f"{_lasting_folder(spark, t, 'tally')}/{event_name(event)}"
    stream = jobs.observation_stream(spark, table_path(base, "observations"))
    jobs.live_tally(stream, windows, f"{work}/sink", f"{work}/checkpoint").awaitTermination()
    return jobs.tally_from_sink(spark, f"{work}/sink")


def snapshot_stream_merge(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """The record table kept by streaming the observation table through the upsert job; ``work`` as in ``live_event_tally``."""
    work = work or _lasting_folder(spark, _tables(spark, base), "stream-merge")
    stream = jobs.observation_stream(spark, table_path(base, "observations"))
    jobs.stream_merge(stream, f"{work}/table", f"{work}/checkpoint").awaitTermination()
    return ingest.read_records(spark, f"{work}/table").select(GUID, "last_edited_date", "observation_count", SEI)
