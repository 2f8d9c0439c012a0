"""Places and district polygons: point-in-polygon join, map classes, region shapes.

The point-in-polygon join is an equi-join on grid cells followed by an exact
test. Each polygon is expanded into the cells its bounding box touches, each
locality computes its own cell, and only (locality, polygon) pairs sharing a
cell are tested. The test is the even-odd ray cast written with Spark's
higher-order array functions (``exists``, ``filter``, ``aggregate``) over the
ring arrays, so it stays inside generated JVM code: no Python per point.

Localities, not observation rows, are matched: the map has one row per
locality, and fact rows pick it up with an equi-join on ``locality_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import SEI, is_species_category

# Grid cell edge in degrees; districts span a fraction of a degree to a few degrees.
DEFAULT_CELL = 1.0

DISTRICT_KEY = ["country", "state_name", "district_name"]

# Map class break tables, tested in order on the largest total m (both ends
# inclusive, first fitting row wins); m itself is appended as the last bound.
# Districts (and states of the national map):
DISTRICT_BREAKS = [
    (0, 200, [0, 1, 10, 40, 100]),
    (200, 500, [0, 1, 20, 50, 150]),
    (500, 1000, [0, 1, 30, 100, 200, 400]),
    (1000, 2000, [0, 1, 10, 50, 100, 250, 1000]),
    (2000, 4000, [0, 1, 30, 80, 200, 500, 1000, 2000]),
    (4000, 8000, [0, 1, 30, 100, 200, 500, 1000, 2000, 4000]),
    (8000, None, [0, 1, 50, 200, 500, 1000, 3000, 6000]),
]
# States of the multi-country map:
STATE_BREAKS = [
    (0, 200, [0, 1, 10, 40, 100]),
    (200, 500, [0, 1, 20, 50, 150]),
    (500, 1000, [0, 30, 100, 200, 400]),
    (1000, 2000, [0, 10, 50, 100, 250, 1000]),
    (2000, 4000, [0, 30, 80, 200, 500, 1000, 2000]),
    (4000, 8000, [0, 30, 100, 200, 500, 1000, 2000, 4000]),
    (8000, None, [0, 50, 200, 500, 1000, 3000, 6000]),
]
# Campuses (no classes below 200 checklists):
CAMPUS_BREAKS = [
    (200, 300, [0, 20, 50, 90, 150]),
    (300, 500, [0, 30, 80, 150, 250]),
    (500, 1000, [0, 30, 100, 200, 400]),
    (1000, 2000, [0, 10, 50, 100, 250, 1000]),
    (2000, 4000, [0, 30, 80, 200, 500, 1000, 2000]),
    (4000, 8000, [0, 30, 100, 200, 500, 1000, 2000, 4000]),
    (8000, None, [0, 50, 200, 500, 1000, 3000, 6000]),
]

_RING_HIT = """
exists(rings, r ->
  exists(sequence(0, size(r) - 2), i ->
    (px - r[i].x) * (r[i + 1].y - r[i].y) = (py - r[i].y) * (r[i + 1].x - r[i].x)
    AND px BETWEEN least(r[i].x, r[i + 1].x) AND greatest(r[i].x, r[i + 1].x)
    AND py BETWEEN least(r[i].y, r[i + 1].y) AND greatest(r[i].y, r[i + 1].y))
  OR size(filter(sequence(0, size(r) - 2), i ->
    ((r[i].y > py) != (r[i + 1].y > py))
    AND px < (r[i + 1].x - r[i].x) * (py - r[i].y) / (r[i + 1].y - r[i].y) + r[i].x)) % 2 = 1)
"""


def covers_point() -> Column:
    """True when (px, py) lies inside any ring (even-odd rule) or on a ring's edge."""
    return F.expr(_RING_HIT)


def polygon_cells(shapes: DataFrame, cell: float = DEFAULT_CELL) -> DataFrame:
    """(cx, cy, polygon key, rings) for every grid cell a polygon's bounding box touches."""
    pts = F.flatten("rings")
    boxed = shapes.select(
        *DISTRICT_KEY, "rings",
        F.floor(F.array_min(F.transform(pts, lambda p: p["x"])) / cell).cast("long").alias("_x0"),
        F.floor(F.array_max(F.transform(pts, lambda p: p["x"])) / cell).cast("long").alias("_x1"),
        F.floor(F.array_min(F.transform(pts, lambda p: p["y"])) / cell).cast("long").alias("_y0"),
        F.floor(F.array_max(F.transform(pts, lambda p: p["y"])) / cell).cast("long").alias("_y1"))
    return (boxed
            .withColumn("cx", F.explode(F.sequence("_x0", "_x1")))
            .withColumn("cy", F.explode(F.sequence("_y0", "_y1")))
            .drop("_x0", "_x1", "_y0", "_y1"))


def locate_points(points: DataFrame, shapes: DataFrame, key: str = "locality_id",
                  cell: float = DEFAULT_CELL) -> DataFrame:
    """Match each point (``key``, latitude, longitude) to the first covering district.

    A point covered by several polygons (on a shared border) takes the first by
    (country, state_name, district_name); a point in none gets nulls.
    """
    pts = points.select(key, F.col("longitude").alias("px"), F.col("latitude").alias("py"),
                        F.floor(F.col("longitude") / cell).cast("long").alias("cx"),
                        F.floor(F.col("latitude") / cell).cast("long").alias("cy"))
    cells = polygon_cells(shapes, cell)
    pairs = pts.join(cells, ["cx", "cy"]).where(covers_point())
    first = pairs.groupBy(key).agg(F.min(F.struct(*DISTRICT_KEY)).alias("_d"))
    out = points.select(key).join(first, key, "left")
    return out.select(key, F.col("_d.district_name").alias("district_name"),
                      F.col("_d.state_name").alias("state_name"), F.col("_d.country").alias("country"))


def locality_points(rows: DataFrame) -> DataFrame:
    """One point per locality: its (latitude, longitude), the smallest pair if rows disagree."""
    return rows.groupBy("locality_id").agg(F.min(F.struct("latitude", "longitude")).alias("_p")).select(
        "locality_id", F.col("_p.latitude").alias("latitude"), F.col("_p.longitude").alias("longitude"))


def point_in_district(rows: DataFrame, shapes: DataFrame, cell: float = DEFAULT_CELL) -> DataFrame:
    """(locality_id, district_name, state_name, country) for every distinct locality of ``rows``."""
    return locate_points(locality_points(rows.select("locality_id", "latitude", "longitude")), shapes,
                         "locality_id", cell)


def with_district(rows: DataFrame, shapes: DataFrame, cell: float = DEFAULT_CELL,
                  places: DataFrame | None = None) -> DataFrame:
    """Rows with district_name, state_name and country of their locality's polygon.

    The locality map has one row per place; the planner broadcasts it while it is
    small and otherwise shuffles, with adaptive skew splitting for busy places.
    ``places`` (locality_id, latitude, longitude) may be any superset of the
    rows' places, such as a plain scan of the event's dates; the rows are then
    read once instead of once more for their places.
    """
    source = rows if places is None else places
    located = point_in_district(source, shapes, cell).withColumnRenamed("country", "map_country")
    return rows.join(located, "locality_id", "left")


def unique_localities(rows: DataFrame) -> DataFrame:
    """Distinct (locality_id, latitude, longitude) with the checklists made there."""
    return (rows.select("locality_id", "latitude", "longitude", SEI).distinct()
            .groupBy("locality_id", "latitude", "longitude").agg(F.count("*").cast("bigint").alias("lists")))


def class_breaks(m: Column, table, with_top: bool = True) -> Column:
    """The break array for the largest total ``m``, ``m`` appended unless told not to; null when no row fits."""
    expr = None
    for low, high, breaks in table:
        fits = (m >= low) if high is None else m.between(low, high)
        value = F.array(*[F.lit(b).cast("bigint") for b in breaks])
        value = F.array_append(value, m.cast("bigint")) if with_top else value
        expr = F.when(fits, value) if expr is None else expr.when(fits, value)
    return expr


def class_low(value: Column, breaks: Column) -> Column:
    """Largest break not above the value (null when breaks are null)."""
    return F.array_max(F.filter(breaks, lambda b: b <= value))


def map_classes(totals: DataFrame, table, measure: str = "lists") -> DataFrame:
    """Add ``class_low`` to a table of totals, the breaks chosen by the largest total.

    The largest total is a one-row aggregate joined back on a constant key.
    """
    top = totals.agg(F.max(measure).alias("_m")).withColumn("_k", F.lit(0))
    with_m = totals.withColumn("_k", F.lit(0)).join(F.broadcast(top), "_k").drop("_k")
    return with_m.withColumn("class_low", class_low(F.col(measure), class_breaks(F.col("_m"), table))).drop("_m")


def district_lists(rows: DataFrame, shapes: DataFrame, keys: Sequence[str] = DISTRICT_KEY,
                   cell: float = DEFAULT_CELL, places: DataFrame | None = None) -> DataFrame:
    """Checklists per polygon key, zero for polygons without rows.

    Rows are first reduced to (locality, checklist), then matched to polygons,
    so the fact side shrinks before any join. ``places`` is as for
    ``with_district``: only the rows' own checklists are counted either way.
    """
    lists = rows.select("locality_id", SEI).distinct()
    located = point_in_district(rows if places is None else places, shapes, cell)
    return located_lists(lists.join(located.withColumnRenamed("country", "map_country"), "locality_id"), shapes, keys)


def located_lists(located: DataFrame, shapes: DataFrame, keys: Sequence[str] = DISTRICT_KEY) -> DataFrame:
    """``district_lists`` for rows that have their district already (``with_district``)."""
    keys = list(keys)
    inside = located.where(F.col("district_name").isNotNull())
    per_key = (inside.select(*[F.col("map_country" if k == "country" else k).alias(k) for k in keys], SEI).distinct()
               .groupBy(*keys).agg(F.count("*").alias("lists")))
    all_keys = shapes.select(*keys).distinct()
    return all_keys.join(per_key, keys, "left").select(
        *keys, F.coalesce("lists", F.lit(0)).cast("bigint").alias("lists"))


LAYER_FIGURES = ["species", "lists", "participants", "locations"]


def map_layers(located: DataFrame, shapes: DataFrame) -> DataFrame:
    """Every district and every state of the polygons with the event's figures, map class and rings.

    ``located`` holds event rows with their place's district (``with_district``).
    Units without rows have zeros; state rows have no district name.
    """
    keys = ["level", "country", "state_name", "district_name"]
    levels = F.inline(F.array(
        F.struct(F.lit("district").alias("level"), F.col("_d").alias("district_name")),
        F.struct(F.lit("state").alias("level"), F.lit(None).cast("string").alias("district_name"))))
    values = [F.when(is_species_category(), F.col("common_name")), F.col(SEI), F.col("observer_id"), F.col("locality_id")]
    figures = F.array(*[F.struct(F.lit(name).alias("figure"), value.alias("value"))
                        for name, value in zip(LAYER_FIGURES, values)])
    # distinct per district first, so that few values are repeated for the state
    seen = (located.where(F.col("district_name").isNotNull())
            .select(F.col("map_country").alias("country"), "state_name", F.col("district_name").alias("_d"), F.inline(figures))
            .where("value is not null").distinct()
            .select("country", "state_name", "figure", "value", levels).distinct())
    counts = seen.groupBy(*keys).agg(*[F.count(F.when(F.col("figure") == name, 1)).alias(name) for name in LAYER_FIGURES])
    units = (shapes.select("country", "state_name", F.col("district_name").alias("_d"), F.explode_outer("rings").alias("ring"))
             .select("country", "state_name", "ring", levels)
             .groupBy(*keys).agg(F.array_sort(F.collect_set("ring")).alias("rings")))
    joined = units.join(counts, [units[k].eqNullSafe(counts[k]) for k in keys], "left").select(
        *[units[k] for k in keys], *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in LAYER_FIGURES], "rings")
    # one row per polygon unit, so a window per level stays small
    top = F.max("lists").over(Window.partitionBy("level"))
    low = class_low(F.col("lists"), class_breaks(F.col("_top"), DISTRICT_BREAKS, with_top=False))
    return joined.withColumn("_top", top).select(*keys, *LAYER_FIGURES, low.alias("class_low"), "rings")


def geojson_features(layer: DataFrame) -> DataFrame:
    """One GeoJSON feature as text per row: ``rings`` as a multi-polygon, all other columns as properties."""
    polygons = F.transform("rings", lambda ring: F.array(F.transform(ring, lambda p: F.array(p["x"], p["y"]))))
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(*[c for c in layer.columns if c != "rings"]).alias("properties"),
        F.struct(F.lit("MultiPolygon").alias("type"), polygons.alias("coordinates")).alias("geometry"))
    return layer.select(F.to_json(feature, {"ignoreNullFields": "false"}).alias("value"))


def geojson_places(table: DataFrame) -> DataFrame:
    """One GeoJSON feature as text per row: ``points`` as a multi-point, all other columns as properties."""
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(*[c for c in table.columns if c != "points"]).alias("properties"),
        F.struct(F.lit("MultiPoint").alias("type"),
                 F.transform("points", lambda p: F.array(p["x"], p["y"])).alias("coordinates")).alias("geometry"))
    return table.select(F.to_json(feature, {"ignoreNullFields": "false"}).alias("value"))


def region_geometry(shapes: DataFrame, regions: DataFrame) -> DataFrame:
    """All rings of each region's districts in (country, state, district) order, ring order kept.

    Copies of a polygon row count once; a district listed twice with different
    rings keeps both sets (ordered by the rings themselves) and counts once.
    """
    reg = regions.select(F.col("state_name").alias("_rs"), "region")
    rows = shapes.select(*DISTRICT_KEY, "rings").distinct()
    tagged = rows.join(F.broadcast(reg), rows["state_name"].eqNullSafe(reg["_rs"]), "left")
    grouped = tagged.groupBy("region").agg(
        F.count_distinct(*DISTRICT_KEY).cast("bigint").alias("districts"),
        F.array_sort(F.collect_list(F.struct(*DISTRICT_KEY, "rings"))).alias("_m"))
    return grouped.select("region", "districts",
                          F.flatten(F.transform("_m", lambda s: s["rings"])).alias("rings"))


def state_coverage(rows: DataFrame, shapes: DataFrame, cell: float = DEFAULT_CELL) -> DataFrame:
    """Per country of the polygons: states that reported checklists out of all its states."""
    return located_coverage(point_in_district(rows, shapes, cell).withColumnRenamed("country", "map_country"), shapes)


def located_coverage(located: DataFrame, shapes: DataFrame) -> DataFrame:
    """``state_coverage`` for rows that have their district already (``with_district``)."""
    total = shapes.groupBy("country").agg(F.count_distinct("state_name").alias("total"))
    reported = (located.where(F.col("state_name").isNotNull()).select(F.col("map_country").alias("country"), "state_name").distinct()
                .groupBy("country").agg(F.count("*").alias("reported")))
    out = total.join(reported, "country", "left")
    return out.select("country", F.coalesce("reported", F.lit(0)).cast("bigint").alias("reported"),
                      F.col("total").cast("bigint"),
                      (F.lit(100.0) * F.coalesce("reported", F.lit(0)) / F.col("total")).alias("share"))
