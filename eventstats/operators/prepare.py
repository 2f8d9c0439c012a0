"""The event's observation frame.

Window rows are the clean rows (latest version of each record) dated inside the
event's windows, minus group accounts, with the outing id (``group_id``). All
report tables of one event are computed from this frame, so a report persists it
once and reuses it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import EDITED, GUID, SEI, group_id
from ..sources.tables import Tables
from .accounts import drop_group_accounts, observer_names
from .clean import latest_versions, latest_versions_where
from .schedule import (Event, collect_window_bounds, date_in_windows, edition_days,
                       event_windows, schedule_days, window_days)

# Columns the headline measures read.
MEASURE_COLUMNS = [
    SEI, "group_identifier", "observer_id", "locality_id", "all_species_reported",
    "duration_minutes", "number_observers", "category", "common_name",
]


def _with_ids(columns: Sequence[str]) -> list[str]:
    cols = [GUID, EDITED]
    for c in columns:
        if c not in cols:
            cols.append(c)
    for c in ("observer_id", SEI, "group_identifier", "observation_date"):
        if c not in cols:
            cols.append(c)
    return cols


def windows_of(tables: Tables, event: Event):
    """The event's (start, end) windows, read from the schedule once per ``Tables``."""
    return tables.remember(("windows", event), lambda: event_windows(tables.event_schedule, event))


def window_rows(tables: Tables, windows, columns: Sequence[str]) -> DataFrame:
    """Clean rows dated inside the (start, end) windows, with ``columns``.

    From the export, the latest version of each record is settled first. From
    a clean table the rows are read as they are, and the (year, month)
    partitions outside the windows are never listed or scanned.
    """
    windows = list(windows)
    cols = _with_ids(columns)
    if not tables.is_clean:
        return latest_versions_where(tables.observations, date_in_windows(windows), cols)
    months = sorted({d.year * 100 + d.month for d in window_days(windows)})
    in_months = (F.col("year") * 100 + F.col("month")).isin(months)
    return tables.observations.where(in_months & date_in_windows(windows)).select(*cols)


def window_places(tables: Tables, windows) -> DataFrame:
    """(locality_id, latitude, longitude) of every export row dated inside the windows.

    A plain filtered scan of three columns: it may include places of rows that
    later steps drop (older versions, group accounts), so it serves lookups that
    are joined back from the event rows, never counts.
    """
    windows = list(windows)
    obs = tables.observations
    cond = date_in_windows(windows)
    if tables.is_clean:
        months = sorted({d.year * 100 + d.month for d in window_days(windows)})
        cond = (F.col("year") * 100 + F.col("month")).isin(months) & cond
    return obs.where(cond).select("locality_id", "latitude", "longitude")


def finished(rows: DataFrame, tables: Tables, spare: bool) -> DataFrame:
    rows = drop_group_accounts(rows, tables.group_accounts, spare=spare)
    return rows.withColumn("group_id", group_id())


def event_rows(tables: Tables, event: Event, columns: Sequence[str] = MEASURE_COLUMNS,
               spare: bool = True) -> DataFrame:
    """Window rows of one event edition with the requested columns and ``group_id``.

    ``spare=False`` drops every listed group account (tables about birders).
    """
    windows = windows_of(tables, event)
    return finished(window_rows(tables, windows, columns), tables, spare)


def edition_rows(tables: Tables, short_code: str, type_code: str | None = None,
                 columns: Sequence[str] = MEASURE_COLUMNS, spare: bool = True,
                 min_edition: int | None = None) -> DataFrame:
    """Rows of every edition of an event, tagged with ``edition``.

    A row belongs to edition E when its date lies in E's window and in year E.
    The (edition, day) table is bounded by the schedule and broadcast, so the
    tagging is a broadcast equi-join on the date, and the union of the windows is
    also pushed to the scan as a literal date filter.
    """
    days = edition_days(tables.event_schedule, short_code, type_code)
    if min_edition is not None:
        days = days.where(F.col("edition") >= min_edition)
    bounds = collect_window_bounds(days)
    rows = finished(window_rows(tables, bounds, columns), tables, spare)
    tagged = rows.join(F.broadcast(days), rows["observation_date"] == days["day"]).drop("day")
    return tagged


def scheduled_rows(tables: Tables, columns: Sequence[str] = MEASURE_COLUMNS, spare: bool = True) -> DataFrame:
    """Rows of every schedule row's window, tagged with (short_code, type_code, edition).

    A row inside two events' windows counts for both.
    """
    days = schedule_days(tables.event_schedule)
    bounds = collect_window_bounds(days)
    rows = finished(window_rows(tables, bounds, columns), tables, spare)
    return rows.join(F.broadcast(days), rows["observation_date"] == days["day"]).drop("day")


def clean_rows(tables: Tables, columns: Sequence[str] | None = None) -> DataFrame:
    """Latest version of every record of the export (no date window), with its id, edit time and ``columns`` only."""
    cols = list(dict.fromkeys([GUID, EDITED, *columns])) if columns is not None else None
    if tables.is_clean:
        return tables.observations.select(*cols) if cols else tables.observations
    return latest_versions(tables.observations, cols)


def named_rows(rows: DataFrame, observers: DataFrame) -> DataFrame:
    """Event rows with observer names and calendar fields; accounts that aren't in ``observers`` have no name."""
    framed = rows.join(observer_names(observers), "observer_id", "left")
    return framed.select(
        GUID, SEI, "observer_id", "full_name", "group_id", "observation_date",
        F.year("observation_date").cast("int").alias("year"),
        F.month("observation_date").cast("int").alias("month"),
        F.dayofmonth("observation_date").cast("int").alias("day_m"),
    )
