"""The sketch-based estimates stay close to the exact distinct counts they replace."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import data_dir
from eventstats.plans import queries
from eventstats.sources.tables import read_table

SEI = "sampling_event_identifier"


def _close(a: float, b: float, rel: float) -> bool:
    return abs(a - b) <= rel * max(abs(b), 1.0)


def test_participants_and_lists_by_state_are_within_two_percent(spark):
    folder = data_dir("sf0.1")
    est = {r.state_code: (r.participants, r.lists) for r in queries.approx_participants_by_state(spark, folder).collect()}
    obs = read_table(spark, folder, "observations")
    exact = {r[0]: (r[1], r[2]) for r in obs.groupBy("state_code").agg(
        F.count_distinct("observer_id"), F.count_distinct(SEI)).collect()}
    assert est.keys() == exact.keys()
    for state, (p, n) in exact.items():
        assert _close(est[state][0], p, 0.02) and _close(est[state][1], n, 0.02), (state, est[state], (p, n))
