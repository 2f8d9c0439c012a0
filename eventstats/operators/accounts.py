"""Observer accounts: display names and the group accounts left out of statistics.

Group accounts (schools, clubs) upload on behalf of many people, so their rows
would inflate birder counts. Tables about birders drop every listed group
account; the other tables spare a few named school and foundation accounts
whose lists are genuine event participation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import SEI, display_name

# Group accounts whose rows still count in event statistics, matched in full_name
# (case-sensitive): both words of the first pair, or the whole second phrase.
SPARED_NAME_PARTS = ("Salem", "School Students")
SPARED_NAME_PHRASE = "Salem Ornithological Foundation"


def observer_names(observers: DataFrame) -> DataFrame:
    """observer_id -> full_name ("first last", a missing part written as NA)."""
    return observers.select("observer_id", display_name().alias("full_name"))


def is_spared(full_name: str | Column = "full_name") -> Column:
    name = F.col(full_name) if isinstance(full_name, str) else full_name
    first, second = SPARED_NAME_PARTS
    return F.coalesce((name.contains(first) & name.contains(second)) | name.contains(SPARED_NAME_PHRASE),
                      F.lit(False))


def group_account_exclusions(group_accounts: DataFrame) -> DataFrame:
    """Listed group accounts with their category (GA.1 / GA.2) and whether they are spared."""
    listed = group_accounts.where((F.col("ga_1") == 1) | (F.col("ga_2") == 1))
    return listed.select(
        "observer_id",
        F.when(F.col("ga_1") == 1, "GA.1").otherwise("GA.2").alias("category"),
        is_spared().alias("spared"),
    ).dropDuplicates(["observer_id"])


def drop_group_accounts(rows: DataFrame, group_accounts: DataFrame, spare: bool = True) -> DataFrame:
    """Remove rows of group accounts; with ``spare`` the spared accounts stay.

    The account list grows slowly with the data; the anti join is left to the
    planner, which broadcasts it while its measured size stays under the
    broadcast threshold and shuffles both sides beyond it.
    """
    listed = group_accounts.where((F.col("ga_1") == 1) | (F.col("ga_2") == 1))
    if spare:
        listed = listed.where(~is_spared())
    # an anti join ignores repeated ids, so the list needs no de-duplicating shuffle
    return rows.join(listed.select("observer_id"), "observer_id", "left_anti")


EARTH_RADIUS_KM = 6371.0
SUSPECT_KM = 50.0
SLOT_SECONDS = 3600


def distance_km(a: str, b: str) -> Column:
    """Great-circle distance of the points in two struct columns with latitude and longitude."""
    lat1, lat2 = F.radians(f"{a}.latitude"), F.radians(f"{b}.latitude")
    half = lambda x: F.pow(F.sin(x / 2), 2)
    h = half(lat2 - lat1) + F.cos(lat1) * F.cos(lat2) * half(F.radians(f"{b}.longitude") - F.radians(f"{a}.longitude"))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def timed_checklists(rows: DataFrame) -> DataFrame:
    """(observer_id, list) of every checklist with a time and a duration; ``list`` has id, begin, finish (seconds) and place."""
    started = F.max(F.when(F.col("time_observations_started") != "", F.col("time_observations_started")))
    lists = rows.groupBy(SEI).agg(
        F.min("observer_id").alias("observer_id"), F.min("observation_date").alias("day"), started.alias("time"),
        F.max("duration_minutes").alias("minutes"), F.min(F.struct("latitude", "longitude")).alias("place"))
    begin = F.try_to_timestamp(F.concat_ws(" ", F.col("day").cast("string"), "time"), F.lit("yyyy-MM-dd HH:mm:ss")).cast("long")
    timed = lists.withColumn("begin", begin).where("begin IS NOT NULL AND minutes IS NOT NULL")
    return timed.select("observer_id", F.struct(F.col(SEI).alias("id"), "begin", (F.col("begin") + 60 * F.col("minutes")).alias("finish"),
                                                "place.*").alias("list"))


def shared_account_suspects(rows: DataFrame, group_accounts: DataFrame, far_km: float = SUSPECT_KM) -> DataFrame:
    """Accounts with checklists that overlap in time at places more than ``far_km`` apart.

    Checklists meet in the hour in which the later of the two begins, so each pair
    is looked at once and an account's whole history never comes together.
    Returns (observer_id, clashes, lists, farthest_km, listed).
    """
    lists = timed_checklists(rows)
    slot = lambda seconds: F.floor(seconds / SLOT_SECONDS)
    during = F.sequence(slot(F.col("list.begin")), slot(F.greatest("list.begin", "list.finish")))
    there = lists.select("observer_id", F.col("list").alias("a"), F.explode(during).alias("slot"))
    begun = lists.select("observer_id", F.col("list").alias("b"), slot(F.col("list.begin")).alias("slot"))
    later = F.struct("b.begin", "b.id") > F.struct("a.begin", "a.id")
    pairs = there.join(begun, ["observer_id", "slot"]).where(
        later & (F.col("a.begin") < F.col("b.finish")) & (F.col("b.begin") < F.col("a.finish")))
    clashes = pairs.withColumn("km", distance_km("a", "b")).where(F.col("km") > far_km)
    sides = clashes.select("observer_id", "km", F.inline(F.array(
        F.struct(F.lit(1).alias("pair"), F.col("a.id").alias("id")), F.struct(F.lit(0).alias("pair"), F.col("b.id").alias("id")))))
    per_list = sides.groupBy("observer_id", "id").agg(F.sum("pair").alias("pairs"), F.max("km").alias("km"))
    found = per_list.groupBy("observer_id").agg(F.sum("pairs").alias("clashes"), F.count("*").alias("lists"), F.max("km").alias("farthest_km"))
    listed = group_accounts.where("ga_1 = 1 OR ga_2 = 1").select("observer_id", F.lit(True).alias("listed")).distinct()
    return found.join(listed, "observer_id", "left").withColumn("listed", F.coalesce("listed", F.lit(False)))
