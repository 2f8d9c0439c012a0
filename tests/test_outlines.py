"""Region outlines against the shapes that they merge, point by point; all shapes but the tables' are made up."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from conftest import data_dir
from eventstats.operators import outlines
from eventstats.plans import queries
from eventstats.sources.tables import DISTRICT_SHAPES, NATIONAL_REGIONS, read_table


def inside(x: float, y: float, ring) -> bool:
    return sum((a[1] > y) != (b[1] > y) and x < (b[0] - a[0]) * (y - a[1]) / (b[1] - a[1]) + a[0]
               for a, b in zip(ring, ring[1:])) % 2 == 1


def plain(rings) -> list[list[tuple]]:
    return [[(p["x"], p["y"]) for p in ring] for ring in rings]


def assert_outline(row, members, seed: int, points: int = 3000) -> None:
    """Random points lie in an odd number of the outline's rings exactly if a member covers them."""
    rings = plain(row.rings)
    assert rings and all(r[0] == r[-1] and len(r) > 3 for r in rings)
    edges = Counter(frozenset(e) for r in rings for e in zip(r, r[1:]))
    assert max(edges.values()) == 1
    xs, ys = ([p[i] for r in members for p in r] for i in (0, 1))
    chance, hits = random.Random(seed), 0
    for _ in range(points):
        x, y = chance.uniform(min(xs) - 0.1, max(xs) + 0.1), chance.uniform(min(ys) - 0.1, max(ys) + 0.1)
        covered = any(inside(x, y, r) for r in members)
        assert (sum(inside(x, y, r) for r in rings) % 2 == 1) == covered, (row.region, x, y)
        hits += covered
    box = (max(xs) - min(xs) + 0.2) * (max(ys) - min(ys) + 0.2)
    assert row.area == pytest.approx(box * hits / points, abs=4 * box / math.sqrt(points))
    assert row.border_length == pytest.approx(sum(math.dist(a, b) for r in rings for a, b in zip(r, r[1:])))


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_outlines_cover_their_districts(spark, name):
    folder = data_dir(name)
    states = {(r.country, r.state_name): r.region for r in read_table(spark, folder, "national_regions").collect()}
    members = {}
    for r in read_table(spark, folder, "district_shapes").collect():
        if (r.country, r.state_name) in states:
            members.setdefault(states[r.country, r.state_name], []).extend(plain(r.rings))
    found = queries.region_outlines(spark, folder).collect()
    assert {r.region for r in found} == set(members) and len(found) == len(members)
    for row in found:
        assert_outline(row, members[row.region], 1)


def test_overlaps_holes_and_borders_without_common_points(spark):
    def box(x0, y0, x1, y1):
        return [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]

    chance = random.Random(4)
    star = [(5 + math.cos(i * 0.7) * (1 + i % 2), 5 + math.sin(i * 0.7) * (1 + i % 2)) for i in range(9)]
    regions = {
        "frame with a hole": [box(0, 0, 3, 1), box(0, 2, 3, 3), box(0, 1, 1, 2), box(2, 1, 3, 2)],
        "long beside short": [box(0, 0, 4, 1), box(0, 1, 1.3, 2), box(1.3, 1, 4, 2), box(4, 0, 5, 2)],
        "overlaps and copies": [box(0, 0, 2, 2), box(1, 1, 3, 3), box(1, 1, 3, 3), box(0.5, 0.5, 1, 1), box(3, 3, 4, 4)],
        "slanted": [[*star, star[0]], [(4.1, 3.3), (7.7, 5.2), (3.9, 6.1), (4.1, 3.3)], box(5.5, 4.2, 6.1, 8.3)],
        "triangles": [[*t, t[0]] for t in ([(chance.uniform(0, 3), chance.uniform(0, 3)) for _ in range(3)] for _ in range(12))]}
    as_rings = lambda rings: [[{"x": float(x), "y": float(y)} for x, y in r] for r in rings]
    shapes = spark.createDataFrame([(f"d{i}", name, "C", 1.0, as_rings([r])) for name, rings in regions.items()
                                    for i, r in enumerate(rings)], DISTRICT_SHAPES)
    members = spark.createDataFrame([(f"C-{i}", name, "C", name, i) for i, name in enumerate([*regions, "none"])], NATIONAL_REGIONS)
    found = {r.region: r for r in outlines.region_outlines(shapes, members).collect()}
    assert set(found) == set(regions)
    for name, rings in regions.items():
        assert_outline(found[name], rings, 2)
    assert [found["frame with a hole"].area, found["long beside short"].area] == pytest.approx([8.0, 10.0])
    assert len(found["frame with a hole"].rings) == 2
    assert [len(r) for r in found["long beside short"].rings] == [5]
