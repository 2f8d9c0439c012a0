"""Column expressions shared by the operators.

Several of them keep the reporting rules that differ from Spark's defaults:
a null is a value of its own in distinct counts of nullable keys, "not in a
list" keeps nulls, and a missing name part is written as ``NA``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

GUID = "global_unique_identifier"
EDITED = "last_edited_date"
SEI = "sampling_event_identifier"

# Categories counted as species in the headline figures.
COUNTABLE_CATEGORIES = ["species", "issf"]
# Exotic code left out of species lists (escapees).
EXCLUDED_EXOTIC = ["X"]


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def group_id() -> Column:
    """The shared outing of a checklist: its group identifier, else the checklist itself."""
    return F.coalesce(F.col("group_identifier"), F.col(SEI))


def display_name(first: str | Column = "first_name", last: str | Column = "last_name") -> Column:
    """``first last`` with a missing part written as ``NA``, parts kept as they are."""
    return F.concat(F.coalesce(col(first), F.lit("NA")), F.lit(" "), F.coalesce(col(last), F.lit("NA")))


def dash_count(code: str | Column) -> Column:
    """Admin level of a code: 0 country (IN), 1 state (IN-KL), 2 district (IN-KL-03)."""
    c = col(code)
    return (F.length(c) - F.length(F.regexp_replace(c, "-", ""))).cast("int")


def not_in(c: str | Column, values: Iterable) -> Column:
    """True when the value is outside ``values``; a null is outside every list."""
    c = col(c)
    return c.isNull() | ~c.isin(list(values))



def is_species_category(category: str | Column = "category") -> Column:
    return col(category).isin(COUNTABLE_CATEGORIES)


def is_countable_species(category: str | Column = "category",
                         exotic: str | Column = "exotic_code") -> Column:
    """Species or issf, and not an escapee (a null exotic code is kept)."""
    return is_species_category(category) & not_in(exotic, EXCLUDED_EXOTIC)


def count_distinct_with_null(c: str | Column) -> Column:
    """Distinct values, a null counting as one more value when present."""
    c = col(c)
    return F.count_distinct(c) + F.max(F.when(c.isNull(), 1).otherwise(0))


def sorted_text(values: Column, any_null: Column) -> Column:
    """Sorted values joined by ", " - null when any member is null."""
    return F.when(any_null, F.lit(None).cast("string")).otherwise(
        F.array_join(F.array_sort(values), ", "))


def migratory_year(date: str | Column = "observation_date") -> Column:
    """Year of a June-to-May season: June 2024 .. May 2025 is season 2024."""
    d = col(date)
    return F.when(F.month(d) > 5, F.year(d)).otherwise(F.year(d) - 1).cast("int")


def migratory_month(date: str | Column = "observation_date") -> Column:
    """Month within the June-to-May season: June is 1, May is 12."""
    d = col(date)
    return F.when(F.month(d) > 5, F.month(d) - 5).otherwise(F.month(d) + 7).cast("int")
