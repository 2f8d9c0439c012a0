"""Shared accounts and birders won by events, on small made-up histories."""

from __future__ import annotations

import datetime as dt

from eventstats.operators import accounts, trend
from eventstats.sources.tables import GROUP_ACCOUNTS


def test_accounts_at_two_places_at_once(spark):
    here, near, far = (10.0, 76.0), (10.2, 76.0), (12.0, 76.0)
    day = dt.date(2024, 12, 31)
    lists = [("busy", "S1", day, "10:00:00", 60, here), ("busy", "S2", day, "10:59:59", 10, far),
             ("busy", "S3", day, "10:30:00", 0, far), ("busy", "S4", day, "11:00:00", 10, far), ("busy", "S5", day, "10:10:00", 5, near),
             ("night", "S6", day, "23:30:00", 90, here), ("night", "S7", day + dt.timedelta(1), "00:20:00", 30, far),
             ("long", "S8", day, "00:00:00", 3000, here), ("long", "S9", day + dt.timedelta(2), "01:00:00", 5, far),
             ("untimed", "S10", day, "", 60, here), ("untimed", "S11", day, None, 60, far), ("untimed", "S12", day, "10:00:00", None, far)]
    rows = spark.createDataFrame([(o, i, d, t, m, *p) for o, i, d, t, m, p in lists for t in (t, None)],
                                 "observer_id string, sampling_event_identifier string, observation_date date, "
                                 "time_observations_started string, duration_minutes int, latitude double, longitude double")
    listed = spark.createDataFrame([("night", "A club", 0, 1), ("busy", "Someone", 0, 0)], GROUP_ACCOUNTS)
    found = {r.observer_id: (r.clashes, r.lists, round(r.farthest_km), r.listed)
             for r in accounts.shared_account_suspects(rows, listed).collect()}
    assert found == {"busy": (2, 3, 222, False), "night": (1, 2, 222, True), "long": (1, 2, 222, False)}


def test_recruits_are_counted_while_the_history_lasts(spark):
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(n)
    seen = {"old": [0, 11], "new": [10, 42], "once": [11], "later": [12, 200], "next": [13]}
    rows = spark.createDataFrame([(o, day(n)) for o, days in seen.items() for n in days] * 2, "observer_id string, observation_date date")
    days = spark.createDataFrame([("A", None, day(n)) for n in (10, 11, 12)], "code string, kind string, day date")
    ends = spark.createDataFrame([("A", None, day(12))], "code string, kind string, end_date date")
    found = trend.event_recruits(rows, days, ends, ["code", "kind"], trend.F.lit(day(200))).collect()
    assert list(map(tuple, found)) == [("A", None, 4, 3, 1, 1, None)]
