"""Top birders and name lists.

Eligible checklists are complete and at least 14 minutes long. The "top birder
per key" tables are an aggregation of the smallest (-lists, observer_id) struct
per key, so ties go to the lower observer id and no window sorts a whole key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import SEI, display_name, sorted_text

# Shortest checklist, in minutes, that counts for the birder rankings.
MIN_ELIGIBLE_MINUTES = 14
TOP_UPLOADERS = 30


def eligible(rows: DataFrame) -> DataFrame:
    return rows.where((F.col("all_species_reported") == 1) & (F.col("duration_minutes") >= MIN_ELIGIBLE_MINUTES))


def _names(observers: DataFrame) -> DataFrame:
    return observers.select("observer_id", display_name().alias("full_name"))


def lists_per_observer(rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    keys = list(keys)
    return (eligible(rows).select(*keys, "observer_id", SEI).distinct()
            .groupBy(*keys, "observer_id").agg(F.count("*").alias("lists")))


def top_uploaders(rows: DataFrame, observers: DataFrame, n: int = TOP_UPLOADERS) -> DataFrame:
    """The ``n`` birders with most eligible checklists, ties by observer id; rank 1..n.

    ``orderBy(...).limit(n)`` plans as a per-partition top-n and a merge of
    ``n`` rows per partition, so only those rows meet in one task.
    """
    per = lists_per_observer(rows)
    top = per.orderBy(F.col("lists").desc(), F.col("observer_id").asc()).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("lists").desc(), F.col("observer_id").asc())).cast("int"))
    return ranked.join(_names(observers), "observer_id", "left").select(
        "rank", "observer_id", "full_name", F.col("lists").cast("bigint"))


def top_birder_per(rows: DataFrame, observers: DataFrame, keys: Sequence[str],
                   key_list: DataFrame | None = None) -> DataFrame:
    """Per key: the birder with most eligible checklists (ties by observer id).

    With ``key_list`` every listed key appears; keys without lists get a null
    observer and 0.
    """
    keys = list(keys)
    per = lists_per_observer(rows.where(F.col(keys[-1]).isNotNull()), keys)
    best = per.groupBy(*keys).agg(F.min(F.struct((-F.col("lists")).alias("_neg"), "observer_id")).alias("_b"))
    best = best.select(*keys, F.col("_b.observer_id").alias("observer_id"), (-F.col("_b._neg")).alias("lists"))
    if key_list is not None:
        best = key_list.join(best, keys, "full")
    out = best.join(_names(observers), "observer_id", "left")
    return out.select(*keys, "observer_id",
                      F.when(F.col("observer_id").isNotNull(), F.col("full_name")).alias("full_name"),
                      F.coalesce("lists", F.lit(0)).cast("bigint").alias("lists"))


def birder_names_by(rows: DataFrame, observers: DataFrame, key: str) -> DataFrame:
    """Per key (null kept as a group): sorted names of its distinct birders and their number."""
    people = rows.select(key, "observer_id").distinct().join(_names(observers), "observer_id", "left")
    return people.groupBy(key).agg(
        sorted_text(F.collect_list("full_name"), F.max(F.col("full_name").isNull())).alias("names"),
        F.count("*").cast("bigint").alias("participants"))
