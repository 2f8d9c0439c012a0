"""The event schedule: which editions are due, their codes, windows and days.

The schedule is a hand-typed sheet of at most a few hundred rows (one per event
edition), so it is safe to broadcast, and an event's own dates may be read to
the driver as query parameters. Observation rows are never brought there.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Report kind by event code: the national count and the multi-country mountain count
# have their own reports; every other event gets the simple report.
NATIONAL_EVENT_CODE = "GBBC"
MULTIREGIONAL_EVENT_CODE = "HBC"

SCHEDULE_KEY = ["short_code", "type_code", "edition"]


@dataclass(frozen=True)
class Event:
    """One event edition; ``type_code`` None means every schedule row of (code, edition)."""

    short_code: str
    edition: int
    type_code: str | None = None


def distinct_schedule(schedule: DataFrame) -> DataFrame:
    """Schedule rows typed more than once count once."""
    return schedule.select("full_name", "short_code", "type_code", "edition",
                           "start_date", "end_date").distinct()


def full_code() -> Column:
    """SHORT_TYPE_EDITION, the type part skipped when there is no type (HBC_S_2025, GBBC_2025)."""
    return F.concat_ws("_", F.col("short_code"), F.col("type_code"), F.col("edition").cast("string"))


def report_kind() -> Column:
    return (F.when(F.col("short_code") == NATIONAL_EVENT_CODE, "national")
            .when(F.col("short_code") == MULTIREGIONAL_EVENT_CODE, "multiregional")
            .otherwise("simple"))


def active_events(schedule: DataFrame, release_year: int, release_months: Iterable[int]) -> DataFrame:
    """Editions due for a report in the release months of ``release_year``."""
    months = [int(m) for m in release_months]
    rows = distinct_schedule(schedule).where(
        (F.col("edition") == release_year)
        & (F.month("start_date").isin(months) | F.month("end_date").isin(months)))
    return rows.select(
        full_code().alias("full_code"), "full_name", "short_code", "type_code", "edition",
        "start_date", "end_date",
        (F.col("end_date") != F.col("start_date")).alias("multi_day"),
        report_kind().alias("report_kind"),
    )


def _match(schedule: DataFrame, short_code: str, edition: int | None = None,
           type_code: str | None = None) -> DataFrame:
    cond = F.col("short_code") == short_code
    if edition is not None:
        cond = cond & (F.col("edition") == edition)
    if type_code is not None:
        cond = cond & (F.col("type_code") == type_code)
    return schedule.where(cond)


def event_windows(schedule: DataFrame, event: Event) -> list[tuple[dt.date, dt.date]]:
    """The (start, end) date pairs of one event edition, read as query parameters."""
    rows = (_match(schedule, event.short_code, event.edition, event.type_code)
            .select("start_date", "end_date").distinct().orderBy("start_date", "end_date").collect())
    return [(r.start_date, r.end_date) for r in rows]


def window_days(windows: Iterable[tuple[dt.date, dt.date]]) -> list[dt.date]:
    """Every date inside the windows, ascending, each once."""
    days = set()
    for start, end in windows:
        d = start
        while d <= end:
            days.add(d)
            d += dt.timedelta(days=1)
    return sorted(days)


def date_in_windows(windows: Iterable[tuple[dt.date, dt.date]], date_col: str = "observation_date") -> Column:
    """Literal date predicate; Catalyst pushes its range part into the Parquet scan.

    The overall first..last range prunes Parquet row groups, and a set lookup of
    the window days decides, however many windows there are.
    """
    windows = list(windows)
    c = F.col(date_col)
    if not windows:
        return F.lit(False)
    first = min(start for start, _ in windows)
    last = max(end for _, end in windows)
    return c.between(F.lit(first), F.lit(last)) & c.isin(window_days(windows))


def edition_days(schedule: DataFrame, short_code: str, type_code: str | None = None,
                 same_year: bool = True) -> DataFrame:
    """(edition, day) for every day of every edition of an event.

    With ``same_year`` a day belongs to edition E only if it falls in year E, so an
    edition crossing New Year keeps its first year's days. Expanding the windows
    into days turns the date-range join into an equi-join on the date.
    """
    rows = _match(schedule, short_code, None, type_code).select("edition", "start_date", "end_date").distinct()
    days = rows.select("edition", F.explode(F.sequence("start_date", "end_date")).alias("day"))
    if same_year:
        days = days.where(F.year("day") == F.col("edition"))
    return days.distinct()


def schedule_days(schedule: DataFrame) -> DataFrame:
    """(short_code, type_code, edition, day) for every day of every schedule row."""
    rows = distinct_schedule(schedule).select(*SCHEDULE_KEY, "start_date", "end_date")
    return rows.select(*SCHEDULE_KEY, F.explode(F.sequence("start_date", "end_date")).alias("day")).distinct()


def collect_window_bounds(days: DataFrame) -> list[tuple[dt.date, dt.date]]:
    """Contiguous (start, end) runs of a small day table, for scan push-down."""
    dates = sorted({r.day for r in days.select("day").distinct().collect()})
    runs: list[tuple[dt.date, dt.date]] = []
    for d in dates:
        if runs and d - runs[-1][1] == dt.timedelta(days=1):
            runs[-1] = (runs[-1][0], d)
        else:
            runs.append((d, d))
    return runs


def event_day_calendar(schedule: DataFrame, event: Event) -> DataFrame:
    """Each day of the edition with its number and the same calendar day a year earlier."""
    rows = _match(schedule, event.short_code, event.edition, event.type_code).select(
        "start_date", "end_date").distinct()
    days = rows.select(F.explode(F.sequence("start_date", "end_date")).alias("day_date")).distinct()
    # a bounded table (the days of one edition), so a global ordering is cheap
    numbered = days.withColumn("day_no", F.row_number().over(Window.orderBy("day_date")).cast("int"))
    prev = F.add_months("day_date", -12)
    # add_months clamps 29 February to 28 February; that day has no match a year earlier
    same_day = (F.dayofmonth(prev) == F.dayofmonth("day_date"))
    return numbered.select("day_date", "day_no",
                           F.when(same_day, prev).otherwise(F.lit(None).cast("date")).alias("prev_year_date"))
