"""Events whose published figures no longer hold, because checklists were entered or edited since.

Late checklists arrive years after an event. The rows of every event are read
once, each flagged as current now and as current at the last release; the
distinct values of each figure keep both flags, so one count gives the figures
of both moments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import SEI, is_species_category
from ..sources.tables import Tables
from .accounts import drop_group_accounts
from .clean import versions_then_and_now
from .schedule import SCHEDULE_KEY, collect_window_bounds, date_in_windows, schedule_days

FIGURES = ["species", "lists", "participants"]


def event_restatements(tables: Tables, released: Column) -> DataFrame:
    """Per event with rows: species, checklists and birders at ``released`` and now, and whether any differs.

    ``tables`` must hold the export itself: the clean table no longer has the
    versions that were current at the release.
    """
    days = schedule_days(tables.event_schedule)
    columns = ["observation_date", "observer_id", SEI, "category", "common_name"]
    rows = versions_then_and_now(tables.observations, date_in_windows(collect_window_bounds(days)), columns, released)
    rows = drop_group_accounts(rows, tables.group_accounts)
    values = [F.when(is_species_category(), F.col("common_name")), F.col(SEI), F.col("observer_id")]
    figures = F.array(*[F.struct(F.lit(name).alias("figure"), value.alias("value"))
                        for name, value in zip(FIGURES, values)])
    # the schedule has a few hundred rows, so its days are broadcast
    tagged = rows.join(F.broadcast(days), rows["observation_date"] == days["day"])
    seen = (tagged.select(*SCHEDULE_KEY, "is_now", "was_then", F.inline(figures)).where("value is not null")
            .groupBy(*SCHEDULE_KEY, "figure", "value")
            .agg(F.max("is_now").alias("is_now"), F.max("was_then").alias("was_then")))
    counts = [F.count(F.when((F.col("figure") == name) & F.col(flag), 1)).alias(f"{name}_{moment}")
              for name in FIGURES for flag, moment in (("was_then", "then"), ("is_now", "now"))]
    differs = " or ".join(f"{name}_then <> {name}_now" for name in FIGURES)
    return (seen.groupBy(*SCHEDULE_KEY).agg(*counts).where("lists_now > 0")
            .withColumn("changed", F.expr(differs)))
