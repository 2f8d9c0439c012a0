"""Admin units, zero-filled per-unit counts, and report regions.

Admin codes are "IN" (country), "IN-KL" (state), "IN-KL-03" (district); the
number of "-" is the level. The admin table is a fixed list of a few thousand
codes, so key lists built from it are small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.columns import SEI, dash_count

LEVEL_COLUMN = {0: "country_code", 1: "state_code", 2: "county_code"}
LEVEL_NAME = {1: "state", 2: "district"}


def unit_level(code: str) -> int:
    return code.count("-")


def admin_children(admin_units: DataFrame, unit: str) -> DataFrame:
    """Valid child codes of ``unit`` (codes containing it, itself excluded).

    For a country only the state codes (one "-") are children. Empty when
    ``unit`` is not an admin code.
    """
    known = admin_units.where(F.col("code") == unit).select(F.col("code").alias("_unit"))
    kids = admin_units.where(F.col("code").contains(unit) & (F.col("code") != unit))
    if "-" not in unit:
        kids = kids.where(dash_count("code") == 1)
    kids = kids.withColumn("_unit", F.lit(unit)).join(known, "_unit", "left_semi")
    return kids.select("code", "name", dash_count("code").alias("level"))


def region_names(admin_units: DataFrame, unit: str) -> DataFrame:
    """The unit and its children with their names; empty when the unit is unknown."""
    me = admin_units.where(F.col("code") == unit).select("code", "name")
    return me.unionByName(admin_children(admin_units, unit).select("code", "name"))


def child_codes(admin_units: DataFrame, unit: str, level: int) -> DataFrame:
    """Codes of the given level under ``unit`` (prefix ``unit-``)."""
    return admin_units.where(F.col("code").startswith(unit + "-") & (dash_count("code") == level)) \
        .select("code").distinct()


def _lists_birders(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """lists_all and participants per key: one distinct over (key, kind, value) tokens, then one count."""
    keys = list(keys)
    tokens = F.array(F.struct(F.lit(0).alias("k"), F.col(SEI).alias("v")),
                     F.struct(F.lit(1).alias("k"), F.col("observer_id").alias("v")))
    distinct = rows.select(*keys, F.inline(tokens)).where(F.col("v").isNotNull()).distinct()
    return distinct.groupBy(*keys).agg(F.count(F.when(F.col("k") == 0, 1)).alias("lists_all"),
                                       F.count(F.when(F.col("k") == 1, 1)).alias("participants"))


def zero_filled(counts: DataFrame, key_list: DataFrame, keys: Sequence[str],
                measures: Sequence[str]) -> DataFrame:
    """Counts over a key list: every listed key, plus observed keys outside it; 0 where none."""
    keys = list(keys)
    full = key_list.join(counts, keys, "full")
    return full.select(*keys, *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in measures])


def lists_birders_by(rows: DataFrame, key: str, key_list: DataFrame) -> DataFrame:
    """lists_all and participants per non-null ``key``, zero-filled over ``key_list`` (column ``code``)."""
    counts = _lists_birders(rows.where(F.col(key).isNotNull()), [key])
    keys = key_list.select(F.col("code").alias(key))
    return zero_filled(counts, keys, [key], ["lists_all", "participants"])


def lists_birders_by_day(rows: DataFrame, days: DataFrame) -> DataFrame:
    """Per event day (``days`` has column ``day``), every day listed."""
    counts = _lists_birders(rows, ["observation_date"])
    keys = days.select(F.col("day").alias("observation_date"))
    full = keys.join(counts, "observation_date", "left")
    return full.select("observation_date", *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m)
                                             for m in ["lists_all", "participants"]])


def lists_by_state_day(rows: DataFrame, states: DataFrame, days: Sequence) -> DataFrame:
    """Per (state, day): the grid of listed states times event days, plus observed pairs.

    ``days`` are the dates of one edition (query parameters), so each listed
    state is expanded into its days; no fact rows are paired.
    """
    counts = _lists_birders(rows.where(F.col("state_code").isNotNull()), ["state_code", "observation_date"])
    grid = states.select(F.col("code").alias("state_code"),
                         F.explode(F.array(*[F.lit(d) for d in days])).alias("observation_date"))
    return zero_filled(counts, grid, ["state_code", "observation_date"], ["lists_all", "participants"])


def active_subregions(rows: DataFrame, admin_units: DataFrame, unit: str, level: int) -> DataFrame:
    """How many children of ``unit`` at ``level`` have any rows, out of all children."""
    column = LEVEL_COLUMN[level]
    kids = child_codes(admin_units, unit, level)
    seen = (rows.select(F.col(column).alias("code")).where(F.col("code").isNotNull()).distinct()
            .withColumn("_seen", F.lit(1)))
    counted = kids.join(seen, "code", "left").agg(
        F.count("_seen").alias("active"), F.count("*").alias("total"))
    return counted.select(
        F.lit(LEVEL_NAME[level]).alias("level"), F.col("active").cast("bigint"), F.col("total").cast("bigint"))


def region_ranking(rows: DataFrame, admin_units: DataFrame, unit: str) -> DataFrame:
    """The unit's children with rows, ranked by complete outings and by species, with the counts of every day.

    Each row gives tokens (child, metric, day, value); their distinct counts
    spread over many tasks, and what is ranked is one row per child and metric.
    """
    kids = admin_children(admin_units, unit).select(F.col("code").alias("region"), F.col("name").alias("region_name"))
    mine = rows.withColumn("region", F.col(LEVEL_COLUMN[min(unit_level(unit) + 1, 2)])).join(F.broadcast(kids), "region")
    outing = F.when(F.col("all_species_reported") == 1, F.coalesce("group_identifier", SEI))
    species = F.when(F.col("category").isin("species", "issf"), F.col("common_name"))
    tokens = mine.select("region", "region_name", "observation_date", F.inline(F.array(
        F.struct(F.lit("checklists").alias("metric"), outing.alias("item")),
        F.struct(F.lit("species").alias("metric"), species.alias("item"))))).distinct()
    keys = ["metric", "region", "region_name"]
    daily = tokens.groupBy(*keys, "observation_date").agg(F.count("item").alias("n"))
    totals = tokens.select(*keys, "item").distinct().groupBy(*keys).agg(F.count("item").alias("value"))
    # an event has a few days, and a unit a few hundred children
    days = daily.groupBy("metric").agg(F.sort_array(F.collect_set("observation_date")).alias("days"))
    counts = daily.groupBy("metric", "region").agg(F.map_from_entries(F.collect_list(F.struct("observation_date", "n"))).alias("on"))
    order = Window.partitionBy("metric").orderBy(F.desc("value"), "region")
    by_day = F.transform("days", lambda day: F.coalesce(F.col("on")[day], F.lit(0).cast("long")))
    return totals.join(counts, ["metric", "region"]).join(days, "metric").select(
        "metric", F.row_number().over(order).alias("rank"), "region", "region_name", "value", by_day.alias("by_day"))


def attach_region(rows: DataFrame, regions: DataFrame, state_col: str = "state_name") -> DataFrame:
    """Add ``region`` from a (state_name, region) table; a null state matches a null entry.

    The region table has one row per state name, so it is broadcast.
    """
    reg = regions.select(F.col("state_name").alias("_rs"), "region")
    return rows.join(F.broadcast(reg), rows[state_col].eqNullSafe(reg["_rs"]), "left").drop("_rs")


def in_display_order(table: DataFrame, members: DataFrame, then: Sequence[str] = ()) -> DataFrame:
    """A table of report regions with ``region_order``, sorted by it; the region of places in none comes last.

    ``members`` lists what makes up each region, with the region's display order.
    """
    order = members.groupBy("region").agg(F.min("region_order").alias("region_order"))
    # a handful of regions
    ranked = table.join(F.broadcast(order), "region", "left")
    return ranked.select("region", "region_order", *[c for c in table.columns if c != "region"]).orderBy(
        F.col("region_order").asc_nulls_last(), "region", *then)
