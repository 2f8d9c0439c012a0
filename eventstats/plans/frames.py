"""The rows that event reports are made from, cut out of the observations once and stored by event.

A report needs the rows of its event and, for trends, those of every edition.
For any number of events these are found in one pass: each day of the calendar
lists the frames that it belongs to, a row joins them by its date, and the rows
are written partitioned by frame. Group accounts are left out, outings have their
id, and every row has the district polygon of its place. A frame that is already
stored is not made again.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import GUID
from ..operators import geo, prepare, schedule
from ..operators.schedule import Event
from ..session import filesystem, lasting_root
from ..sources.ingest import VERSION_PREFIX, current_version
from ..sources.records import snapshot
from ..sources.tables import Tables, files_state

# Part of every frame's folder: raise it when rows or columns of frames change.
FRAME_VERSION = 1
FRAME_COLUMNS = [*prepare.MEASURE_COLUMNS, "observation_date", "country", "country_code", "state_code",
                 "county_code", "exotic_code", "latitude", "longitude"]
DISTRICT_COLUMNS = ["district_name", "state_name", "map_country"]


def tables_state(spark: SparkSession, t: Tables) -> str:
    """A name that changes with the files of the input tables and of the clean table, if one is read."""
    clean = (t.clean_observations, snapshot(spark, t.clean_observations)) if t.is_clean else None
    return hashlib.sha256(f"{t.base} {files_state(spark, t.base)} {clean}".encode()).hexdigest()[:16]


def event_name(event: Event) -> str:
    return "_".join(str(x) for x in (event.short_code, event.type_code, event.edition) if x is not None)


class Frames:
    """Stored frames of one state of the input tables, by default under the session's lasting folder."""

    def __init__(self, spark: SparkSession, t: Tables, root: str | None = None):
        self.spark, self.t = spark, t
        self.root = root or f"{lasting_root(spark)}/eventstats/frames/{tables_state(spark, t)}-{FRAME_VERSION}"

    def event(self, event: Event) -> DataFrame:
        """The event's rows."""
        self.store([event])
        return self._read(event_name(event)).drop("edition")

    def editions(self, short_code: str) -> DataFrame:
        """The rows of every edition of the event, with ``edition``; each inside its own dates and year."""
        self.store(histories=[short_code])
        return self._read(f"{short_code}_editions")

    def store(self, events: Iterable[Event] = (), histories: Iterable[str] = ()) -> int:
        """Make the frames that aren't stored yet, all in one pass; returns their number."""
        days = {event_name(e): [(e.edition, d) for d in schedule.window_days(prepare.windows_of(self.t, e))] for e in events}
        for code in histories:
            days[f"{code}_editions"] = [tuple(r) for r in schedule.edition_days(self.t.event_schedule, code).collect()]
        missing = [name for name in sorted(days) if current_version(self.spark, f"{self.root}/{name}") is None]
        if missing:
            self._write(missing, [(i, edition, day) for i, name in enumerate(missing) for edition, day in days[name]])
        return len(missing)

    def _rows(self, days: DataFrame) -> DataFrame:
        """The rows of all ``days`` (frame, edition, day); a row in several frames comes once for each."""
        bounds = schedule.collect_window_bounds(days)
        rows = prepare.finished(prepare.window_rows(self.t, bounds, FRAME_COLUMNS), self.t, spare=True)
        tagged = rows.join(F.broadcast(days), rows["observation_date"] == days["day"])
        located = geo.with_district(tagged, self.t.district_shapes, places=prepare.window_places(self.t, bounds))
        return located.select("frame", GUID, *FRAME_COLUMNS, "group_id", F.col("edition").cast("int").alias("edition"),
                              *DISTRICT_COLUMNS)

    def _write(self, names: list[str], days: list[tuple]) -> None:
        """Write the frames side by side and rename each into place once all are complete."""
        rows = self._rows(self.spark.createDataFrame(days, "frame int, edition int, day date"))
        stamp = f"{VERSION_PREFIX}{time.time_ns():020d}_{uuid.uuid4().hex}"
        staging = f"{self.root}/_staging_{stamp}"
        rows.hint("rebalance", "frame").write.partitionBy("frame").parquet(staging)
        for i, name in enumerate(names):
            fs, made = filesystem(self.spark, f"{staging}/frame={i}")
            _, parent = filesystem(self.spark, f"{self.root}/{name}")
            _, final = filesystem(self.spark, f"{self.root}/{name}/{stamp}")
            fs.mkdirs(parent)
            if not (fs.rename(made, final) if fs.exists(made) else fs.mkdirs(final)):  # an event may have no rows
                raise OSError(f"could not store {final}")
        fs, left = filesystem(self.spark, staging)
        fs.delete(left, True)

    def _read(self, name: str) -> DataFrame:
        schema = self._rows(self.spark.createDataFrame([], "frame int, edition int, day date")).drop("frame").schema
        return self.spark.read.schema(schema).parquet(current_version(self.spark, f"{self.root}/{name}"))
