"""Day-by-day tables of an event: species presence, participation, best and worst day.

Regions are an admin unit and its children. Each row is tagged with every
region it belongs to (the unit itself and its child code) by an ``explode``,
which doubles the rows at most; per-region figures are then plain grouped
aggregates, and the input is read once.

Day numbers are the dense rank of the dates that have rows. Every row counts
for the unit itself, so those dates are the dates of the unit's aggregated
rows: they are numbered on the aggregated table (regions times event days,
bounded by the admin list and the event's length), never by a window over the
fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import SEI, is_countable_species
from .regions import LEVEL_COLUMN
from .stats import headline_measures

DAY_METRICS = ["species", "lists_all", "lists_unique", "lists_complete", "participants"]


def with_regions(rows: DataFrame, unit: str, child_level: int) -> DataFrame:
    """Rows tagged with ``region``: the unit for all of its rows, and the child code."""
    level = unit.count("-")
    if level == 0:
        mine = rows.where(F.col("country_code") == unit)
    else:
        mine = rows.where(F.col(LEVEL_COLUMN[level]) == unit)
    child_col = LEVEL_COLUMN[child_level]
    tagged = mine.withColumn("region", F.explode(F.array(F.lit(unit), F.col(child_col))))
    return tagged.where(F.col("region").isNotNull())



def _number_days(table: DataFrame) -> DataFrame:
    """Add ``day_no`` to an aggregated table with ``observation_date`` (null date = all days, 0).

    The table holds a few rows per region and day, so one ordered window over
    it is cheap; a null date sorts first and takes rank 1.
    """
    rank = F.dense_rank().over(Window.orderBy(F.col("observation_date").asc_nulls_first()))
    has_all = F.max(F.col("observation_date").isNull().cast("int")).over(Window.partitionBy(F.lit(0)))
    day_no = F.when(F.col("observation_date").isNull(), F.lit(0)).otherwise(rank - has_all)
    return table.withColumn("day_no", day_no.cast("int"))


def species_presence_by_day(tagged: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """(region, common_name, day_no, sort_order, rep_freq) where the species was reported.

    One pass: every tagged row emits a day token (its date, for the day
    numbers), a presence token (region, name, date) for countable species and,
    for complete checklists, a list token (region, name, outing) for those and a
    region token (region, outing), whatever was seen. The distinct tokens are counted per (region, name),
    and the region's outing count is attached by a window over its names.
    """
    species = is_countable_species()
    complete = F.col("all_species_reported") == 1
    none_s, none_d = F.lit(None).cast("string"), F.lit(None).cast("date")

    def token(kind: int, cond, name, date, gid):
        return F.when(cond, F.struct(F.lit(kind).alias("k"), name.alias("name"), date.alias("d"),
                                     gid.alias("g")))

    tokens = F.array(
        token(0, F.lit(True), none_s, F.col("observation_date"), none_s),
        token(1, species, F.col("common_name"), F.col("observation_date"), none_s),
        token(2, species & complete, F.col("common_name"), none_d, F.col("group_id")),
        token(3, complete, none_s, none_d, F.col("group_id")),
    )
    distinct = (tagged.select("region", F.explode(tokens).alias("t")).where(F.col("t").isNotNull())
                .select("region", "t.k", "t.name", "t.d", "t.g").distinct())
    # day numbers over the dates with rows (day tokens), a small table
    dates = distinct.where(F.col("k") == 0).select(F.col("d").alias("observation_date")).distinct()
    days = dates.withColumn("day_no", F.dense_rank().over(Window.orderBy("observation_date")).cast("int"))
    per_name = distinct.where(F.col("k") > 0).groupBy("region", "name").agg(
        F.collect_set(F.when(F.col("k") == 1, F.col("d"))).alias("_dates"),
        F.count(F.when(F.col("k") >= 2, 1)).alias("_n"))
    region_lists = F.max(F.when(F.col("name").isNull(), F.col("_n_region"))).over(Window.partitionBy("region"))
    with_d = (per_name.withColumn("_n_region", F.col("_n"))
              .withColumn("_d", region_lists))
    present = (with_d.where(F.col("name").isNotNull())
               .select("region", F.col("name").alias("common_name"), "_n", "_d",
                       F.explode("_dates").alias("observation_date"))
               .join(F.broadcast(days), "observation_date"))
    order = taxonomy.select(F.col("english_name").alias("common_name"), "sort_order")
    freq = F.when(F.col("_n") > 0, F.lit(100.0) * F.col("_n") / F.col("_d"))
    return (present.join(order, "common_name", "left")
            .select("region", "common_name", "day_no", F.col("sort_order").cast("int"), freq.alias("rep_freq")))


def participation_by_day(tagged: DataFrame) -> DataFrame:
    """(region, metric, day_no, value): measures per day, day 0 for all days, 0 where none.

    Each row counts for its own date and for "all days" (a null date), so the
    per-day and all-day measures come from one aggregation over one read of
    the rows. Everything after it works on the aggregated table.
    """
    both_days = tagged.withColumn("observation_date", F.explode(
        F.array(F.col("observation_date"), F.lit(None).cast("date"))))
    measures = _number_days(headline_measures(both_days, ["region", "observation_date"]))
    # per region: the measures by day number, then the full run 0..last day
    last = F.max("day_no").over(Window.partitionBy(F.lit(0)))
    entries = F.map_from_entries(F.collect_list(F.struct("day_no", F.struct(*DAY_METRICS))))
    per_region = (measures.withColumn("_last", last).groupBy("region")
                  .agg(entries.alias("_m"), F.max("_last").alias("_last")))
    grid = per_region.select("region", "_m", F.explode(F.sequence(F.lit(0), "_last")).alias("day_no"))
    stack = ", ".join(f"'{m}', _m[day_no].{m}" for m in DAY_METRICS)
    long = grid.select("region", "day_no", F.expr(f"stack({len(DAY_METRICS)}, {stack}) as (metric, value)"))
    return long.select("region", "metric", F.col("day_no").cast("int"),
                       F.coalesce("value", F.lit(0)).cast("bigint").alias("value"))


def best_worst_day(rows: DataFrame) -> DataFrame:
    """Per metric (lists_all, participants): min and max over days with rows, the day(s) at the max."""
    per_day = (rows.select("observation_date", SEI, "observer_id").distinct()
               .groupBy("observation_date").agg(
                   F.count_distinct(SEI).alias("lists_all"),
                   F.count_distinct("observer_id").alias("participants")))
    long = per_day.select("observation_date",
                          F.expr("stack(2, 'lists_all', lists_all, 'participants', participants) as (metric, value)"))
    span = long.groupBy("metric").agg(F.max("value").alias("max_value"), F.min("value").alias("min_value"),
                                      F.count("*").alias("days"))
    best = long.join(span, "metric").where(F.col("value") == F.col("max_value"))
    return best.select("metric", F.col("observation_date").alias("best_day"),
                       F.col("max_value").cast("bigint"), F.col("min_value").cast("bigint"),
                       F.col("days").cast("bigint"))
