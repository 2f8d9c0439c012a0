"""Point-in-polygon join against a brute-force check, and map classes.

Shapes and points in the small cases are made up for the tests.
"""

from __future__ import annotations

import json

import duckdb
from pyspark.sql import functions as F

from conftest import data_dir
from eventstats.operators import cells, geo
from eventstats.plans import queries
from eventstats.sources.tables import read_table


def _on_edge(px, py, a, b):
    cross = (px - a["x"]) * (b["y"] - a["y"]) - (py - a["y"]) * (b["x"] - a["x"])
    return (cross == 0 and min(a["x"], b["x"]) <= px <= max(a["x"], b["x"])
            and min(a["y"], b["y"]) <= py <= max(a["y"], b["y"]))


def _inside(px, py, rings):
    for ring in rings:
        hits = 0
        for a, b in zip(ring, ring[1:]):
            if _on_edge(px, py, a, b):
                return True
            if (a["y"] > py) != (b["y"] > py) and px < (b["x"] - a["x"]) * (py - a["y"]) / (b["y"] - a["y"]) + a["x"]:
                hits += 1
        if hits % 2 == 1:
            return True
    return False


def _brute_force(folder):
    con = duckdb.connect()
    shapes = con.execute(f"SELECT country, state_name, district_name, rings FROM "
                         f"read_parquet('{folder}/district_shapes.parquet')").fetchall()
    points = con.execute(f"SELECT locality_id, arg_min(latitude, (latitude, longitude)), "
                         f"arg_min(longitude, (latitude, longitude)) FROM "
                         f"read_parquet('{folder}/observations.parquet') GROUP BY 1").fetchall()
    out = {}
    for loc, lat, lon in points:
        hits = sorted((c, s, d) for c, s, d, rings in shapes if _inside(lon, lat, rings))
        out[loc] = (hits[0][2], hits[0][1], hits[0][0]) if hits else (None, None, None)
    return out


def test_point_in_district_matches_brute_force(spark):
    for name in ["sf0.01", "odd"]:
        folder = data_dir(name)
        got = {r.locality_id: (r.district_name, r.state_name, r.country)
               for r in queries.point_in_district(spark, folder).collect()}
        assert got == _brute_force(folder)


def test_dense_cells_split_and_give_the_same_districts(spark):
    """With few places a cell, many cells split; each stays within its number and finds what brute force finds."""
    folder, most = data_dir("odd"), 5
    shapes = read_table(spark, folder, "district_shapes")
    points = geo.locality_points(read_table(spark, folder, "observations"))
    # made-up places at one point, more than a cell may hold
    crowd = points.limit(1).select(F.explode(F.sequence(F.lit(0), F.lit(99))).alias("i"), "latitude", "longitude").select(
        F.concat(F.lit("crowd"), "i").alias("locality_id"), "latitude", "longitude")
    placed = cells.place_cells(points.unionByName(crowd), most=most)
    sizes = placed.groupBy(*cells.CELL, "part").count().join(placed.select(*cells.CELL, "parts").distinct(), cells.CELL).collect()
    assert max(r["count"] for r in sizes if r.parts == 1) <= most and max(r["count"] for r in sizes) <= 4 * most
    assert len({r.level for r in sizes}) > 3
    marks = cells.cell_districts(placed.select(*cells.CELL).distinct(), shapes)
    assert marks.where("inside").count() > 0 and marks.where("NOT inside").count() > 0
    found = {r.locality_id: (r.district_name, r.state_name, r.country) for r in cells.locate_places(points, shapes, most=most).collect()}
    assert found == _brute_force(folder)


def test_border_point_takes_first_polygon_and_holes_are_rings(spark):
    def square(x0, y0, x1, y1):
        x0, y0, x1, y1 = float(x0), float(y0), float(x1), float(y1)
        return [{"x": x0, "y": y0}, {"x": x1, "y": y0}, {"x": x1, "y": y1}, {"x": x0, "y": y1}, {"x": x0, "y": y0}]

    shapes = spark.createDataFrame(
        [("C", "S", "East", [square(1, 0, 2, 1)]), ("C", "S", "West", [square(0, 0, 1, 1)]),
         ("C", "T", "Twin", [square(5, 5, 6, 6), square(8, 8, 9, 9)])],
        "country string, state_name string, district_name string, rings array<array<struct<x:double,y:double>>>")
    pts = spark.createDataFrame([("border", 0.5, 1.0), ("west", 0.5, 0.5), ("second", 8.5, 8.5), ("none", 3.0, 3.0)],
                                "locality_id string, latitude double, longitude double")
    got = {r.locality_id: r.district_name for r in geo.locate_points(pts, shapes, cell=0.7).collect()}
    assert got == {"border": "East", "west": "West", "second": "Twin", "none": None}


def test_map_class_breaks(spark):
    totals = spark.createDataFrame([("a", 0), ("b", 5), ("c", 150), ("d", 300)], "k string, lists bigint")
    got = {r.k: r.class_low for r in geo.map_classes(totals, geo.DISTRICT_BREAKS).collect()}
    # m = 300 -> breaks 0, 1, 20, 50, 150 and 300 itself
    assert got == {"a": 0, "b": 1, "c": 150, "d": 300}
    small = totals.where(F.col("lists") < 200)
    assert {r.class_low for r in geo.map_classes(small, geo.CAMPUS_BREAKS).collect()} == {None}


def test_map_layers_as_geojson(spark):
    shapes = read_table(spark, data_dir("sf0.01"), "district_shapes")
    # one made-up outing in the first district
    home = shapes.orderBy("country", "state_name", "district_name").first()
    row = (home.country, home.state_name, home.district_name, "species", "Common Myna", "S1", "obsr1", "L1")
    located = spark.createDataFrame([row], "map_country string, state_name string, district_name string, category string, "
                                    "common_name string, sampling_event_identifier string, observer_id string, locality_id string")
    layers = geo.map_layers(located, shapes)
    features = [json.loads(r.value) for r in geo.geojson_features(layers).collect()]
    units = shapes.select("country", "state_name", "district_name").distinct()
    assert len(features) == units.count() + units.select("country", "state_name").distinct().count()
    assert all(f["type"] == "Feature" and f["geometry"]["type"] == "MultiPolygon" for f in features)
    assert all(ring[0] == ring[-1] for f in features for (ring,) in f["geometry"]["coordinates"])
    seen = [f["properties"] for f in features if f["properties"]["lists"]]
    assert [(p["level"], p["district_name"]) for p in sorted(seen, key=lambda p: p["level"])] == [
        ("district", home.district_name), ("state", None)]
    assert all(p["class_low"] == 1 for p in seen)
