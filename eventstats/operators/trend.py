"""Editions over time: long-form yearly figures, year-on-year change, chart axes.

All of these start from the headline measures keyed by edition (a small table:
one row per edition and key), so the reshaping below works on aggregates only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.columns import count_distinct_with_null
from .stats import MEASURES

# Yearly metrics drawn as charts, in chart order.
YEARLY_METRICS = ["person_hours", "lists_all", "lists_unique", "participants", "species"]


def to_long(measures: DataFrame, keys: Sequence[str], metrics: Sequence[str]) -> DataFrame:
    """(keys..., metric, value double): one row per key and metric."""
    stack = ", ".join(f"'{m}', cast({m} as double)" for m in metrics)
    return measures.select(*keys, F.expr(f"stack({len(metrics)}, {stack}) as (metric, value)"))


def yearly_metrics_long(by_edition: DataFrame) -> DataFrame:
    return to_long(by_edition, ["edition"], YEARLY_METRICS).select(
        F.col("edition").cast("int"), "metric", F.col("value").cast("double"))


def year_on_year(by_edition: DataFrame, current: int, keys: Sequence[str] = (),
                 metrics: Sequence[str] = MEASURES) -> DataFrame:
    """(keys..., metric, prev, cur, yoy) between editions ``current - 1`` and ``current``.

    A key or edition without rows counts 0; yoy is null when prev is 0.
    """
    keys = list(keys)
    long = to_long(by_edition.where(F.col("edition").isin(current - 1, current)), [*keys, "edition"], metrics)
    wide = long.groupBy(*keys, "metric").agg(
        F.max(F.when(F.col("edition") == current - 1, F.col("value"))).alias("prev"),
        F.max(F.when(F.col("edition") == current, F.col("value"))).alias("cur"))
    if not keys:
        # an overall comparison lists every metric even when neither edition has rows
        names = by_edition.sparkSession.createDataFrame([(m,) for m in metrics], "metric string")
        wide = names.join(wide, "metric", "left")
    prev = F.coalesce("prev", F.lit(0.0))
    cur = F.coalesce("cur", F.lit(0.0))
    return wide.select(*keys, "metric", prev.alias("prev"), cur.alias("cur"),
                       F.when(prev == 0, F.lit(None).cast("double"))
                       .otherwise(F.lit(100.0) * (cur - prev) / prev).alias("yoy"))


def districts_per_year(rows: DataFrame) -> DataFrame:
    """Distinct county_code per edition, a null district counting as one."""
    return rows.select("edition", "county_code").distinct().groupBy("edition").agg(
        count_distinct_with_null("county_code").cast("bigint").alias("districts")).select(
        F.col("edition").cast("int"), "districts")


def _axis_rule(span: Column, low: Column) -> tuple[Column, Column]:
    """(step, digits) for a value range: the larger the range, the coarser the ticks."""
    step = (F.when(span <= 100, 20.0).when(span <= 500, 100.0).when(span <= 1000, 200.0)
            .when(span <= 2000, 500.0).when(span <= 10000, 1000.0)
            .otherwise(low * F.floor(F.floor(F.try_divide(F.col("_max"), low)) / 5)))
    digits = (F.when(span <= 100, -1).when(span <= 2000, -2).otherwise(-3))
    return step, digits


def axis_breaks(long: DataFrame, key: str = "metric", value: str = "value") -> DataFrame:
    """Chart ticks per metric from its minimum and maximum.

    Ticks run from a rounded low to a rounded high end by a step chosen from the
    range; rounding is half-to-even at tens, hundreds or thousands. When the
    step is not positive or unknown (a wide range from 0) or the ends cross, there
    are no ticks (null).
    """
    span = long.groupBy(key).agg(F.min(value).cast("double").alias("_min"),
                                 F.max(value).cast("double").alias("_max"))
    rng = F.ceil(F.col("_max") - F.col("_min"))
    step, digits = _axis_rule(rng, F.col("_min"))
    with_rule = span.withColumn("_step", step.cast("double")).withColumn("_digits", digits)
    padded_low = F.col("_min") / (F.col("_digits") * F.lit(-2.0 / 3.0))
    padded_high = F.col("_max") * (F.col("_digits") * F.lit(-5.0 / 9.0))
    wide_pad = (F.col("_digits") * F.lit(-2.0 / 3.0) >= 1) & (F.col("_digits") * F.lit(-5.0 / 9.0) >= 1)

    def rounded(x: Column) -> Column:
        d = F.col("_digits")
        return (F.when(d == -1, F.bround(x, -1)).when(d == -2, F.bround(x, -2))
                .otherwise(F.bround(x, -3)))

    low = F.when(wide_pad, rounded(padded_low)).otherwise(rounded(F.col("_min") - 50))
    high = F.when(wide_pad, rounded(padded_high)).otherwise(rounded(F.col("_max") + 50))
    ends = with_rule.withColumn("_low", low.cast("double")).withColumn("_high", high.cast("double"))
    ok = (F.col("_step") > 0) & (F.col("_high") >= F.col("_low"))
    n = F.floor((F.col("_high") - F.col("_low")) / F.col("_step") + F.lit(1e-9))
    ticks = F.when(ok, F.transform(F.sequence(F.lit(0).cast("long"), n.cast("long")),
                                   lambda k: F.col("_low") + k * F.col("_step")))
    return ends.select(key, F.col("_min").alias("min_value"), F.col("_max").alias("max_value"),
                       F.col("_step").alias("step"), ticks.alias("breaks"))


def birder_retention(rows: DataFrame) -> DataFrame:
    """(edition, participants, newcomers, stayed, came_back) from rows with edition and observer_id.

    A birder who took part before either stayed, from the latest earlier edition
    with rows, or came back after missing it.
    """
    seen = rows.select("edition", "observer_id").distinct()
    turn = F.dense_rank().over(Window.orderBy("edition"))
    # one row per edition of the schedule
    turns = seen.select("edition").distinct().withColumn("turn", turn)
    own = Window.partitionBy("observer_id").orderBy("turn")
    last = seen.join(F.broadcast(turns), "edition").withColumn("last", F.lag("turn").over(own))
    count = lambda when: F.count(F.when(when, 1)).cast("bigint")
    return last.groupBy("edition").agg(
        F.count("*").cast("bigint").alias("participants"), count(F.col("last").isNull()).alias("newcomers"),
        count(F.col("last") == F.col("turn") - 1).alias("stayed"),
        count(F.col("last") < F.col("turn") - 1).alias("came_back"))


ACTIVE_DAYS = [30, 90, 365]


def event_recruits(rows: DataFrame, days: DataFrame, ends: DataFrame, keys: Sequence[str], last_date: Column) -> DataFrame:
    """Per event: birders, those whose first checklist ever fell in it, and how many of these went on within some days.

    ``rows`` hold observer_id and observation_date of the whole history, ``days``
    each event's days and ``ends`` its last day, both small. A period that ends
    after ``last_date``, up to which there are observations, gives null.
    """
    dates = rows.select("observer_id", "observation_date").distinct()
    first = dates.groupBy("observer_id").agg(F.min("observation_date").alias("observation_date"))
    during = F.broadcast(days.withColumnRenamed("day", "observation_date"))
    taking_part = dates.join(during, "observation_date").select(*keys, "observer_id").distinct()
    recruits = first.join(during, "observation_date").join(F.broadcast(ends), [days[k].eqNullSafe(ends[k]) for k in keys]).select(
        *[days[k] for k in keys], "observer_id", "end_date")
    later = recruits.join(dates, "observer_id").where("observation_date > end_date").groupBy(*keys, "observer_id").agg(
        F.min(F.date_diff("observation_date", "end_date")).alias("gap"))
    people = (taking_part.withColumn("_role", F.lit(0)).unionByName(recruits.select(*keys, "observer_id").withColumn("_role", F.lit(1)))
              .withColumn("gap", F.lit(None).cast("int")).unionByName(later.withColumn("_role", F.lit(2))))
    counts = people.groupBy(*keys).agg(
        F.count_if(F.col("_role") == 0).alias("participants"), F.count_if(F.col("_role") == 1).alias("recruits"),
        *[F.count_if(F.col("gap") <= n).alias(f"active_{n}") for n in ACTIVE_DAYS])
    dated = counts.join(F.broadcast(ends), [counts[k].eqNullSafe(ends[k]) for k in keys])
    return dated.select(*[counts[k] for k in keys], "participants", "recruits", *[
        F.when(F.date_add("end_date", n) <= last_date, F.col(f"active_{n}")).alias(f"active_{n}") for n in ACTIVE_DAYS])
