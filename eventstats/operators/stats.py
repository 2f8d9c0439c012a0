"""The seven headline measures of an event, overall or per key.

species         distinct common_name of category species / issf
lists_all       distinct checklists (sampling_event_identifier)
lists_unique    distinct outings (group_id)
lists_complete  distinct outings among complete checklists
participants    distinct observers
locations       distinct localities
person_hours    sum over distinct checklists of duration * observers / 60

Plan: one pass over the rows. Each row emits one small token per measure
(measure id, value, and for effort the checklist's duration and observers);
the tokens are made distinct - combined on the map side, so the many rows of
one checklist collapse before the shuffle - and one grouped aggregation counts
them. The input is read once, however costly its plan, and the shuffles are
keyed by (key, measure, value), so a key holding a third of all rows is spread
over many tasks until the last, already reduced, aggregation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import SEI, is_species_category

MEASURES = ["species", "lists_all", "lists_unique", "lists_complete", "participants",
            "locations", "person_hours"]
COUNT_MEASURES = MEASURES[:-1]
TOKEN = ["m", "v", "d", "n"]


def _tokens() -> Column:
    """The (m, v, d, n) tokens of one row; m indexes MEASURES, d and n carry effort."""
    none_i = F.lit(None).cast("int")

    def token(m: int, v: Column, d: Column = none_i, n: Column = none_i) -> Column:
        return F.struct(F.lit(m).alias("m"), v.cast("string").alias("v"), d.alias("d"), n.alias("n"))

    return F.array(
        token(0, F.when(is_species_category(), F.col("common_name"))),
        token(1, F.col(SEI)),
        token(2, F.col("group_id")),
        token(3, F.when(F.col("all_species_reported") == 1, F.col("group_id"))),
        token(4, F.col("observer_id")),
        token(5, F.col("locality_id")),
        token(6, F.col(SEI), F.col("duration_minutes").cast("int"), F.col("number_observers").cast("int")),
    )


def headline_measures(rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One row per key value (one row overall when ``keys`` is empty, zeros if no rows).

    ``rows`` needs the columns of ``MEASURE_COLUMNS`` plus ``group_id``; a null key
    value is a group of its own.
    """
    keys = list(keys)
    tokens = _distinct_tokens(rows, keys)
    return measures_of_tokens(tokens, keys)


def _distinct_tokens(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.select(*keys, F.inline(_tokens())).where(F.col("v").isNotNull()).distinct()


def _counts() -> list[Column]:
    """The measures over distinct tokens."""
    counts = [F.count(F.when(F.col("m") == i, 1)).cast("bigint").alias(name)
              for i, name in enumerate(COUNT_MEASURES)]
    hours = F.coalesce(F.sum(F.when(F.col("m") == 6, F.col("d").cast("double") * F.col("n") / F.lit(60.0))),
                       F.lit(0.0)).cast("double").alias("person_hours")
    return [*counts, hours]


def measures_by_level(rows: DataFrame, levels: Mapping[str, Sequence[str]]) -> DataFrame:
    """The headline measures for several lists of keys from one read of the rows.

    ``levels`` maps a name to its keys ([] for all rows together). One row per
    level and key value: level, every key column (null where the level doesn't
    use it), and the measures. Distinct counts don't add up, so the distinct
    tokens of the finest keys are sent to every level, made distinct there again
    and counted; the rows themselves are read and reduced once.
    """
    keys = list(dict.fromkeys(k for level in levels.values() for k in level))
    tokens = _distinct_tokens(rows, keys)
    kinds = {f.name: f.dataType for f in tokens.schema.fields}
    sent = F.array(*[F.struct(F.lit(name).alias("level"), *[
        (F.col(k) if k in level else F.lit(None).cast(kinds[k])).alias(k) for k in keys]) for name, level in levels.items()])
    each = tokens.select(F.explode(sent).alias("at"), "m", "v", "d", "n").select("at.*", "m", "v", "d", "n").distinct()
    return each.groupBy("level", *keys).agg(*_counts())


def token_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """What each key's measures count: (keys, m, v, d, n, rows), ``rows`` being how many rows give the token."""
    return (rows.select(*keys, F.inline(_tokens())).where(F.col("v").isNotNull())
            .groupBy(*keys, *TOKEN).agg(F.count("*").alias("rows")))


def measures_of_tokens(tokens: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The headline measures per key from tokens of which each comes once."""
    return tokens.groupBy(*keys).agg(*_counts())


def measures_of_level(figures: DataFrame, level: str, keys: Sequence[str] = ()) -> DataFrame:
    """One level of ``measures_by_level``, as ``headline_measures`` gives it for the same keys."""
    mine = figures.where(F.col("level") == level)
    if keys:
        return mine.select(*keys, *MEASURES)
    return mine.agg(*[F.coalesce(F.max(m), F.lit(0)).cast(mine.schema[m].dataType).alias(m) for m in MEASURES])
