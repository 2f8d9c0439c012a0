"""Species lists of an event: taxonomic order, conservation priority, report sentences.

The priority list predates recent renames, so an event name is first mapped
back to its old name (name_changes), then looked up. Taxonomy, name changes and
the priority list are fixed reference tables of a few thousand rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import is_countable_species

# Order of priority classes in a report; species without a class come last.
PRIORITY_ORDER = ["High", "Moderate", "Low"]
NOTABLE_STATUS = "High"
NOTABLE_COUNT = 10


def countable_species(rows: DataFrame) -> DataFrame:
    """Distinct common_name of species or issf, escapees left out."""
    return rows.where(is_countable_species()).select("common_name").distinct()


def species_list(rows: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """(common_name, sort_order) in taxonomic order, names missing from the taxonomy last."""
    order = taxonomy.groupBy(F.col("english_name").alias("common_name")).agg(
        F.min("sort_order").alias("sort_order"))
    out = countable_species(rows).join(order, "common_name", "left")
    return out.select("common_name", F.col("sort_order").cast("int")).orderBy(
        F.col("sort_order").asc_nulls_last(), "common_name")


def priority_rank() -> Column:
    rank = F.lit(len(PRIORITY_ORDER) + 1)
    for i, status in reversed(list(enumerate(PRIORITY_ORDER))):
        rank = F.when(F.col("priority_status") == status, i + 1).otherwise(rank)
    return rank


def priority_species_list(rows: DataFrame, priority: DataFrame, name_changes: DataFrame) -> DataFrame:
    """(common_name, priority_status, endemic) for the event's species, in priority order."""
    old = name_changes.groupBy(F.col("new_name").alias("common_name")).agg(F.min("old_name").alias("_old"))
    status = priority.groupBy("old_name").agg(F.min(F.struct("priority_status", "endemic")).alias("_p"))
    named = countable_species(rows).join(old, "common_name", "left").select(
        "common_name", F.coalesce("_old", "common_name").alias("old_name"))
    out = named.join(status, "old_name", "left").select(
        "common_name", F.col("_p.priority_status").alias("priority_status"), F.col("_p.endemic").alias("endemic"))
    return out.orderBy(priority_rank(), F.col("endemic").desc_nulls_last(), "common_name")


def notable_species(listed: DataFrame, n: int = NOTABLE_COUNT) -> DataFrame:
    """Up to ``n`` High-priority species, endemics first, then by name; rank 1..n."""
    high = listed.where(F.col("priority_status") == NOTABLE_STATUS).select("common_name", "endemic")
    top = high.orderBy(F.col("endemic").desc_nulls_last(), F.col("common_name").asc()).limit(n)
    w = F.row_number().over(Window.orderBy(F.col("endemic").desc_nulls_last(), F.col("common_name").asc()))
    return top.withColumn("rank", w.cast("int")).select("rank", "common_name", "endemic")


def _fmt(c: str) -> Column:
    return F.format_number(F.col(c).cast("double"), 0)


def event_statements(overall: DataFrame, best: DataFrame, subregions: DataFrame, notable: DataFrame,
                     unit_name: str, multi_day: bool) -> DataFrame:
    """(kind, text) lines of a short event report, each built from one small table.

    ``overall`` is the one-row headline table, ``best`` the best/worst-day table,
    ``subregions`` the one-row active-children count and ``notable`` the notable
    species. An empty notable list still gives its sentence.
    """
    observers = overall.select(F.lit("observers").alias("kind"), F.format_string(
        "%s birders took part in %s, uploading %s checklists.", _fmt("participants"), F.lit(unit_name),
        _fmt("lists_all")).alias("text"))
    species = overall.select(F.lit("species").alias("kind"), F.format_string(
        "%s species were reported in all.", _fmt("species")).alias("text"))
    lists = overall.select(F.lit("checklists").alias("kind"), F.format_string(
        "%s of the checklists were complete, from %s unique outings at %s places.",
        _fmt("lists_complete"), _fmt("lists_unique"), _fmt("locations")).alias("text"))
    parts = [observers, species, lists]
    if multi_day:
        days = best.where(F.col("metric") == "participants").groupBy("max_value", "min_value", "days").agg(
            F.array_join(F.array_sort(F.collect_list(F.date_format("best_day", "d MMMM"))), ", ").alias("_d"))
        parts.append(days.select(F.lit("best_day").alias("kind"), F.format_string(
            "Over %s days, the busiest day (%s) had %s birders and the quietest %s.",
            F.col("days").cast("string"), F.col("_d"), _fmt("max_value"), _fmt("min_value")).alias("text")))
    parts.append(subregions.select(F.lit("subregions").alias("kind"), F.format_string(
        "Birders reported from %s of %s %ss.", F.col("active").cast("string"), F.col("total").cast("string"),
        F.col("level")).alias("text")))
    names = notable.agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("rank", "common_name"))),
                                                 lambda s: s["common_name"]), ", ").alias("_n"))
    parts.append(names.select(F.lit("notable").alias("kind"), F.format_string(
        "Notable species included %s.", F.coalesce(F.col("_n"), F.lit(""))).alias("text")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
