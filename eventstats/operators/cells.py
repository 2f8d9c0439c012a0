"""Which district a place lies in, for very many places: cells that split where places are dense.

A cell of one degree is quartered until it holds at most ``most`` places. Each
district is compared with the cells that it may touch, not with their places: a
cell without any border of the district is wholly inside or outside, and only
places in a cell that a border runs through are tested one by one. So no task
gets more than a bounded number of places, and most places need no test.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .geo import DISTRICT_KEY, covers_point, locality_points, polygon_cells

PLACES_PER_CELL = 10_000
DEEPEST = 12  # quarterings; cells are then about 27 m wide
CELL = ["level", "x", "y"]


def _ancestor(x: Column, levels_up: Column) -> Column:
    return F.floor(x / F.pow(F.lit(2.0), levels_up)).cast("long")


def place_cells(points: DataFrame, key: str = "locality_id", most: int = PLACES_PER_CELL) -> DataFrame:
    """``key``, px, py and the cell (level, x, y) of each point (``key``, latitude, longitude).

    Only places closer together than the smallest cell can exceed ``most``; they
    are dealt out by ``part``.
    """
    fine = points.select(key, F.col("longitude").alias("px"), F.col("latitude").alias("py"),
                         F.floor(F.col("longitude") * 2 ** DEEPEST).alias("ix"), F.floor(F.col("latitude") * 2 ** DEEPEST).alias("iy"))
    counts = fine.groupBy("ix", "iy").agg(F.count("*").alias("n"))
    above = counts.select("ix", "iy", "n", F.explode(F.sequence(F.lit(0), F.lit(DEEPEST))).alias("level")).select(
        "*", *[_ancestor(F.col(f"i{c}"), DEEPEST - F.col("level")).alias(c) for c in "xy"])
    totals = above.groupBy(*CELL).agg(F.sum("n").alias("total"))
    fits = above.join(totals, CELL).where((F.col("total") <= most) | (F.col("level") == DEEPEST))
    cells = fits.groupBy("ix", "iy").agg(F.min(F.struct(*CELL, "total")).alias("cell")).select("ix", "iy", "cell.*")
    part = F.pmod(F.xxhash64(key), F.ceil(F.col("total") / most))
    return fine.join(cells, ["ix", "iy"]).select(key, "px", "py", *CELL, part.alias("part"), F.ceil(F.col("total") / most).alias("parts"))


def cell_districts(cells: DataFrame, shapes: DataFrame) -> DataFrame:
    """The districts that may hold places of each cell: CELL, DISTRICT_KEY, inside, rings.

    ``inside`` means that the district covers the whole cell; ``rings`` are given
    where a border runs through it.
    """
    size = F.pow(F.lit(0.5), F.col("level"))
    boxes = cells.select(*CELL, *[_ancestor(F.col(c), F.col("level")).alias(f"c{c}") for c in "xy"],
                         (F.col("x") * size).alias("left"), ((F.col("x") + 1) * size).alias("right"),
                         (F.col("y") * size).alias("low"), ((F.col("y") + 1) * size).alias("high"),
                         ((F.col("x") + 0.5) * size).alias("px"), ((F.col("y") + 0.5) * size).alias("py"))
    border = F.expr("""exists(rings, r -> exists(sequence(0, size(r) - 2), i ->
        least(r[i].x, r[i + 1].x) <= right AND greatest(r[i].x, r[i + 1].x) >= left
        AND least(r[i].y, r[i + 1].y) <= high AND greatest(r[i].y, r[i + 1].y) >= low))""")
    pairs = boxes.join(polygon_cells(shapes, 1.0), ["cx", "cy"]).withColumn("border", border)
    met = pairs.where(F.col("border") | covers_point())
    return met.select(*CELL, *DISTRICT_KEY, (~F.col("border")).alias("inside"), F.when(F.col("border"), F.col("rings")).alias("rings"))


def locate_places(points: DataFrame, shapes: DataFrame, key: str = "locality_id", most: int = PLACES_PER_CELL) -> DataFrame:
    """Each point with its district, state and country, as ``geo.locate_points`` gives them."""
    placed = place_cells(points, key, most)
    cells = placed.select(*CELL, "parts").distinct()
    near = cell_districts(cells.select(*CELL), shapes).join(cells, CELL).withColumn(
        "part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).drop("parts")
    found = placed.drop("parts").join(near, [*CELL, "part"]).where(F.col("inside") | covers_point())
    first = found.groupBy(key).agg(F.min(F.struct(*DISTRICT_KEY)).alias("_d"))
    return points.select(key).join(first, key, "left").select(
        key, "_d.district_name", "_d.state_name", "_d.country")


def places_in_districts(rows: DataFrame, shapes: DataFrame, most: int = PLACES_PER_CELL) -> DataFrame:
    """(locality_id, district_name, state_name, country) for every distinct locality of ``rows``."""
    return locate_places(locality_points(rows.select("locality_id", "latitude", "longitude")), shapes, most=most)
