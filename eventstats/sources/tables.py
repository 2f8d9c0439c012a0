"""Typed readers for the input tables.

Every table is read with an explicit schema, so a changed export fails loudly
instead of drifting, and Parquet column pruning and filter push-down apply.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import filesystem

S, I, D, TS, DT = T.StringType(), T.IntegerType(), T.DoubleType(), T.TimestampType(), T.DateType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


OBSERVATIONS = _schema(
    ("global_unique_identifier", S), ("last_edited_date", TS), ("category", S),
    ("common_name", S), ("scientific_name", S), ("exotic_code", S),
    ("observation_count", S), ("breeding_code", S), ("country", S),
    ("country_code", S), ("state", S), ("state_code", S), ("county", S),
    ("county_code", S), ("locality", S), ("locality_id", S), ("locality_type", S),
    ("latitude", D), ("longitude", D), ("observation_date", DT),
    ("time_observations_started", S), ("observer_id", S),
    ("sampling_event_identifier", S), ("protocol_type", S), ("duration_minutes", I),
    ("effort_distance_km", D), ("number_observers", I), ("all_species_reported", I),
    ("group_identifier", S), ("trip_comments", S), ("species_comments", S),
    ("has_media", I), ("approved", I), ("reviewed", I),
)

OBSERVERS = _schema(("observer_id", S), ("first_name", S), ("last_name", S))
GROUP_ACCOUNTS = _schema(("observer_id", S), ("full_name", S), ("ga_1", I), ("ga_2", I))
CAMPUS_REGISTRATIONS = _schema(("campus", S), ("locality_ids", S), ("edition", I))
EVENT_SCHEDULE = _schema(
    ("full_name", S), ("short_code", S), ("type_code", S), ("edition", I),
    ("start_date", DT), ("end_date", DT),
)
TAXONOMY = _schema(("english_name", S), ("scientific_name", S), ("category", S), ("sort_order", I))
NAME_CHANGES = _schema(("old_name", S), ("new_name", S))
PRIORITY_SPECIES = _schema(("old_name", S), ("priority_status", S), ("endemic", S))
ADMIN_UNITS = _schema(("code", S), ("name", S))
POINT = T.StructType([T.StructField("x", D, True), T.StructField("y", D, True)])
RINGS = T.ArrayType(T.ArrayType(POINT, True), True)
DISTRICT_SHAPES = _schema(
    ("district_name", S), ("state_name", S), ("country", S), ("area_km2", D), ("rings", RINGS),
)
NATIONAL_REGIONS = _schema(
    ("state_code", S), ("state_name", S), ("country", S), ("region", S), ("region_order", I),
)
MOUNTAIN_DISTRICTS = _schema(
    ("district_code", S), ("district_name", S), ("state_code", S), ("state_name", S), ("country", S),
    ("whole_state", I), ("region", S), ("region_order", I),
)

SCHEMAS = {
    "observations": OBSERVATIONS,
    "observers": OBSERVERS,
    "group_accounts": GROUP_ACCOUNTS,
    "campus_registrations": CAMPUS_REGISTRATIONS,
    "event_schedule": EVENT_SCHEDULE,
    "taxonomy": TAXONOMY,
    "name_changes": NAME_CHANGES,
    "priority_species": PRIORITY_SPECIES,
    "admin_units": ADMIN_UNITS,
    "district_shapes": DISTRICT_SHAPES,
    "national_regions": NATIONAL_REGIONS,
    "mountain_districts": MOUNTAIN_DISTRICTS,
}


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table of the folder ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def files_state(spark: SparkSession, base: str) -> str:
    """A text that changes with the name, size or time of any file of the input tables in ``base``."""
    paths = [table_path(base, name) for name in SCHEMAS]
    there = [p for p in paths for fs, place in [filesystem(spark, p)] if fs.exists(place)]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(there)
    each = F.xxhash64("path", "length", "modificationTime")
    return " ".join(map(str, files.agg(F.count("*"), F.bit_xor(each)).first()))


class Tables:
    """Lazy access to the input tables of one folder: ``Tables(spark, base).observations``.

    ``clean_observations`` names a clean observation table written by
    ``sources.ingest.ingest_snapshot`` (one row per record, latest edit only,
    partitioned by year and month). With it, event rows are read from that
    table: no latest-version pass over the export, and only the partitions of
    the event's months are scanned. This is how reports run on a large
    snapshot: ingest once per export, report many times.
    """

    def __init__(self, spark: SparkSession, base: str, clean_observations: str | None = None):
        self.spark = spark
        self.base = base
        self.clean_observations = clean_observations
        self._cache: dict[str, DataFrame] = {}
        self._params: dict = {}
        self._held: list[DataFrame] = []

    def remember(self, key, compute):
        """A query parameter read once per ``Tables`` (an event's dates, say), then reused."""
        if key not in self._params:
            self._params[key] = compute()
        return self._params[key]

    def hold(self, df: DataFrame) -> DataFrame:
        """Persist a frame many tables are built from; ``release`` frees it."""
        held = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._held.append(held)
        return held

    def release(self) -> None:
        """Unpersist every frame held through this ``Tables``, and only those."""
        for df in self._held:
            df.unpersist()
        self._held.clear()

    @property
    def is_clean(self) -> bool:
        return self.clean_observations is not None

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            if name == "observations" and self.clean_observations is not None:
                from .records import read_records
                self._cache[name] = read_records(self.spark, self.clean_observations)
            else:
                self._cache[name] = read_table(self.spark, self.base, name)
        return self._cache[name]
