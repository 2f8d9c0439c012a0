"""Default parameters of the named queries, and the parameter tables built from the data.

A named query reports on one event edition. The defaults are the latest edition
of the national count, of the multi-country mountain count and of a multi-day
simple count; every query function takes its event as an argument.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.schedule import Event

NATIONAL_EVENT = Event("GBBC", 2025)
MULTIREGIONAL_EVENT = Event("HBC", 2025)
SIMPLE_EVENT = Event("SABC", 2025)
CURRENT_EDITION = 2025
COUNTRY_CODE = "IN"

# Admin unit a simple event reports on, by event code.
EVENT_UNIT = {
    "TEBC": "IN-NL",
    "SABC": "IN",
    "EBD": "IN",
    "PBC": "IN-TN",
    "BiBC": "IN-AS",
    "PBBC": "IN-WB",
}

# Species whose averaged frequency is tracked across editions, from this edition on.
TRACKED_SPECIES = ["Common Myna", "Rock Pigeon", "Red-vented Bulbul"]
SERIES_FIRST_EDITION = 2016

# Reports count rows edited up to here as already published (UTC): the release after the national count.
LAST_RELEASE = "2025-03-01 00:00:00"


def region_table(members: DataFrame) -> DataFrame:
    """(state_name, region) of a table that lists the states or districts of each report region, one row per state."""
    return members.groupBy("state_name").agg(F.min("region").alias("region"))


def in_mountain_scope(mountain_districts: DataFrame, states: Sequence[str] | None = None,
                      districts: Sequence[str] | None = None) -> Column:
    """Whether a located row lies in a state or district of the mountain count.

    The defaults come from the count's own table, a few hundred rows: the states
    that take part as a whole, and the single districts of other states. Those
    count in their own state only; districts passed in count by name alone.
    """
    listed = mountain_districts.select("state_name", "district_name", "whole_state").distinct().collect() \
        if states is None or districts is None else []
    states = {r.state_name for r in listed if r.whole_state} if states is None else states
    inside = F.col("state_name").isin(sorted(states))
    if districts is not None:
        inside = inside | F.col("district_name").isin(sorted(districts))
    else:
        single = [r for r in listed if not r.whole_state]
        for state in sorted({r.state_name for r in single}):
            names = sorted(r.district_name for r in single if r.state_name == state)
            inside = inside | ((F.col("state_name") == state) & F.col("district_name").isin(names))
    return F.coalesce(inside, F.lit(False))
