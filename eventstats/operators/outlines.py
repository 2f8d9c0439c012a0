"""One outline for many polygons: borders between neighbours and everything below an overlap go.

Neighbours may share a border without sharing its points, and shapes may
overlap, so every edge is first cut where another one meets it. A piece then
belongs to the outline exactly if one of its sides is covered and the other is
not. Pairs of edges, and pieces and shapes, meet in the grid cells that they
touch; all of this runs as joins. Only the pieces left of a region, its outline,
come together to be chained into rings.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .geo import covers_point

CELL = 1.0
DIGITS = 9  # of a degree: points nearer than this are one point
SIDE = 1e-7  # how far beside a piece of border coverage is tested, in degrees
OUTLINE = "area double, border_length double, rings array<array<struct<x: double, y: double>>>"


def _point(x: Column, y: Column) -> Column:
    return F.struct(F.round(x, DIGITS).alias("x"), F.round(y, DIGITS).alias("y"))


def _cells(low_x: Column, high_x: Column, low_y: Column, high_y: Column) -> Column:
    """All grid cells that a box touches."""
    def span(low: Column, high: Column) -> Column:
        return F.sequence(F.floor((low - SIDE) / CELL), F.floor((high + SIDE) / CELL))

    return F.flatten(F.transform(span(low_x, high_x), lambda cx: F.transform(
        span(low_y, high_y), lambda cy: F.struct(cx.alias("cx"), cy.alias("cy")))))


def _edges(rings: DataFrame) -> DataFrame:
    """(region, a, b): every edge of the rings once, from its smaller to its larger point."""
    ends = F.transform(F.sequence(F.lit(0), F.size("ring") - 2), lambda i: F.array_sort(F.array(
        _point(F.col("ring")[i]["x"], F.col("ring")[i]["y"]), _point(F.col("ring")[i + 1]["x"], F.col("ring")[i + 1]["y"]))))
    found = rings.where(F.size("ring") > 2).select("region", F.explode(ends).alias("e"))
    return found.select("region", F.col("e")[0].alias("a"), F.col("e")[1].alias("b")).where("a <> b").distinct()


def _cross(o: Column, p: Column, q: Column) -> Column:
    return (p["x"] - o["x"]) * (q["y"] - o["y"]) - (p["y"] - o["y"]) * (q["x"] - o["x"])


def _cuts(a: Column, b: Column, c: Column, d: Column) -> Column:
    """Where the edge cd meets the edge ab: its ends that lie on ab, and the point where the two cross."""
    length = F.sqrt(F.pow(b["x"] - a["x"], 2) + F.pow(b["y"] - a["y"], 2))
    slack = F.lit(10.0 ** -DIGITS)

    def on_ab(p: Column) -> Column:
        return (F.abs(_cross(a, b, p)) <= slack * length) & p["x"].between(a["x"] - slack, b["x"] + slack) & p["y"].between(
            F.least(a["y"], b["y"]) - slack, F.greatest(a["y"], b["y"]) + slack)

    c_side, d_side = _cross(a, b, c), _cross(a, b, d)
    crossing = (c_side * d_side < 0) & (_cross(c, d, a) * _cross(c, d, b) < 0)
    share = c_side / (c_side - d_side)
    meet = _point(c["x"] + share * (d["x"] - c["x"]), c["y"] + share * (d["y"] - c["y"]))
    return F.filter(F.array(F.when(on_ab(c), c), F.when(on_ab(d), d), F.when(crossing, meet)), lambda p: p.isNotNull())


def _pieces(edges: DataFrame) -> DataFrame:
    """The edges cut at every point where they meet another edge of the region."""
    boxes = edges.select("*", F.explode(_cells(
        F.col("a.x"), F.col("b.x"), F.least("a.y", "b.y"), F.greatest("a.y", "b.y"))).alias("cell"))
    others = boxes.select("region", "cell", F.col("a").alias("c"), F.col("b").alias("d"))
    near = ((F.col("c.x") <= F.col("b.x") + SIDE) & (F.col("d.x") >= F.col("a.x") - SIDE)
            & (F.least("c.y", "d.y") <= F.greatest("a.y", "b.y") + SIDE) & (F.greatest("c.y", "d.y") >= F.least("a.y", "b.y") - SIDE))
    # of two edges that cross, the cut is worked out from the same one for both, so that it is the same point
    swap = F.struct("a", "b") > F.struct("c", "d")
    first, second = (F.when(swap, F.col(x)).otherwise(F.col(y)) for x, y in (("c", "a"), ("d", "b")))
    third, fourth = (F.when(swap, F.col(x)).otherwise(F.col(y)) for x, y in (("a", "c"), ("b", "d")))
    pairs = boxes.join(others, ["region", "cell"]).where(near).select(
        "region", "a", "b", F.array_union(_cuts(F.col("a"), F.col("b"), F.col("c"), F.col("d")), F.filter(
            _cuts(first, second, third, fourth), lambda p: (p != F.col("c")) & (p != F.col("d")))).alias("cuts"))
    # every edge also meets itself, so its own ends are among its cuts; points along an edge are in order
    cut = pairs.groupBy("region", "a", "b").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("cuts")))).alias("p"))
    steps = F.transform(F.sequence(F.lit(0), F.size("p") - 2), lambda i: F.struct(F.col("p")[i].alias("a"), F.col("p")[i + 1].alias("b")))
    return cut.select("region", F.explode(steps).alias("s")).select("region", "s.a", "s.b").distinct()


def _borders(pieces: DataFrame, rings: DataFrame) -> DataFrame:
    """The pieces with the region on one side only, directed so that it lies to the left."""
    dx, dy = F.col("b.x") - F.col("a.x"), F.col("b.y") - F.col("a.y")
    length = F.sqrt(dx * dx + dy * dy)
    middle = [(F.col(f"a.{c}") + F.col(f"b.{c}")) / 2 for c in "xy"]
    sides = F.array(*[F.struct(F.lit(s).alias("side"), (middle[0] - s * SIDE * dy / length).alias("px"),
                               (middle[1] + s * SIDE * dx / length).alias("py")) for s in (1, -1)])
    probes = pieces.select("region", "a", "b", F.inline(sides)).select(
        "*", F.struct(F.floor(F.col("px") / CELL).alias("cx"), F.floor(F.col("py") / CELL).alias("cy")).alias("cell"))
    xs, ys = F.col("ring.x"), F.col("ring.y")
    shapes = rings.select("region", F.array("ring").alias("rings"), F.explode(_cells(
        F.array_min(xs), F.array_max(xs), F.array_min(ys), F.array_max(ys))).alias("cell"))
    covered = probes.join(shapes, ["region", "cell"]).where(covers_point()).select("region", "a", "b", "side").distinct()
    one = covered.groupBy("region", "a", "b").agg(F.count("*").alias("n"), F.max("side").alias("side")).where("n = 1")
    return one.select("region", *[F.when(F.col("side") == 1, F.col(x)).otherwise(F.col(y)).alias(z)
                                  for x, y, z in (("a", "b", "a"), ("b", "a", "b"))])


def chained(pieces: list[tuple[tuple, tuple]]) -> Iterator[list[tuple]]:
    """Closed rings from directed pieces; where rings touch in a point, they are split there."""
    after = defaultdict(list)
    for a, b in sorted(pieces, reverse=True):
        after[a].append(b)
    while after:
        path = [min(after)]
        placed = {path[0]: 0}
        while path:
            follow = after.get(path[-1])
            if not follow:
                break
            point = follow.pop()
            if not follow:
                del after[path[-1]]
            if point in placed:
                at = placed[point]
                yield [*path[at:], point]
                for gone in path[at + 1:]:
                    del placed[gone]
                path = path[:at + 1]
            else:
                placed[point] = len(path)
                path.append(point)


def straightened(ring: list[tuple]) -> list[tuple]:
    """The ring without points on straight edges."""
    points = ring[:-1]
    kept = [p for i, p in enumerate(points) for a, b in [(points[i - 1], points[(i + 1) % len(points)])]
            if abs((p[0] - a[0]) * (b[1] - p[1]) - (p[1] - a[1]) * (b[0] - p[0])) > 1e-14]
    return [*kept, kept[0]] if kept else ring


def region_outlines(shapes: DataFrame, members: DataFrame) -> DataFrame:
    """(region, region_order, area, border_length, rings) of every region with shapes.

    ``members`` lists the states of each region (country, state_name, region,
    region_order). A region covers what any ring of its states' shapes covers;
    copies and overlaps count once. Holes are rings too: a point off the border
    lies inside exactly if an odd number of rings contain it. Area and length are
    in degrees.
    """
    states = members.select("country", "state_name", "region", "region_order").distinct()
    rings = (shapes.join(F.broadcast(states), ["country", "state_name"])
             .select("region", F.explode("rings").alias("ring")).where("size(ring) > 2").distinct())
    borders = _borders(_pieces(_edges(rings)), rings)

    def outline(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        points = [tuple((p["x"], p["y"]) for p in pair) for pair in zip(pieces["a"], pieces["b"])]
        found = [straightened(r) for r in chained(points)]
        area = sum((a[0] * b[1] - a[1] * b[0]) / 2 for a, b in points)
        length = sum(((a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2) ** 0.5 for a, b in points)
        return pd.DataFrame({"region": [key[0]], "area": [area], "border_length": [length],
                             "rings": [[[{"x": x, "y": y} for x, y in ring] for ring in found]]})

    order = states.groupBy("region").agg(F.min("region_order").cast("int").alias("region_order"))
    drawn = borders.groupBy("region").applyInPandas(outline, f"region string, {OUTLINE}")
    return drawn.join(F.broadcast(order), "region").select("region", "region_order", "area", "border_length", "rings")
