"""Where checklists were made, summed up as web map tiles for every zoom level.

A point's tile is worked out once for the finest level; the tile above it has
half its numbers. A checklist or place lies in one tile, so what is shuffled is
one row for each of them, whatever the number of levels, and every level counts
from those.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import SEI, is_species_category

FINEST_ZOOM = 12


def _tile(share: Column) -> Column:
    """Tile number at the finest level of a place that lies so far (0 to 1) from the map's west or north edge."""
    return F.least(F.greatest(F.floor(share), F.lit(0)), F.lit(2 ** FINEST_ZOOM - 1)).cast("int")


def _above(tile: Column, zoom: Column) -> Column:
    """The tile's ancestor at a zoom level."""
    half = lambda c: F.floor(tile[c] / F.pow(F.lit(2.0), FINEST_ZOOM - zoom)).cast("int")
    return F.struct(zoom.alias("zoom"), half("x").alias("x"), half("y").alias("y"))


def place_tiles(rows: DataFrame) -> DataFrame:
    """(zoom, x, y, lists, places, species) of every tile with rows, from zoom 0 to FINEST_ZOOM."""
    p, size = F.radians("latitude"), 2.0 ** FINEST_ZOOM
    x = _tile(F.lit(size) * (F.col("longitude") + 180) / 360)
    y = _tile(F.lit(size) * (1 - F.log(F.tan(p) + 1 / F.cos(p)) / math.pi) / 2)
    placed = rows.select(SEI, "locality_id", F.when(is_species_category(), F.col("common_name")).alias("name"),
                         F.struct(x.alias("x"), y.alias("y")).alias("tile"))
    levels = F.sequence(F.lit(0), F.lit(FINEST_ZOOM))

    once = F.inline(F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(c).alias("value"))
                              for kind, c in (("list", SEI), ("place", "locality_id"))]))
    # should a checklist have points in several tiles, it counts once in each tile of a level
    single = placed.select("tile", once).groupBy("kind", "value").agg(F.collect_set("tile").alias("tiles"))
    counted = single.select("kind", F.explode(F.flatten(F.transform(levels, lambda z: F.array_distinct(
        F.transform("tiles", lambda t: _above(t, z)))))).alias("at"))
    # a species lies in many tiles, and in fewer on each level above
    seen = placed.where("name IS NOT NULL").select("name", "tile").distinct()
    species = seen.select("name", F.explode(F.transform(levels, lambda z: _above(F.col("tile"), z))).alias("at")).distinct()
    both = counted.unionByName(species.select(F.lit("species").alias("kind"), "at"))
    return both.groupBy("at").agg(*[F.count_if(F.col("kind") == kind).alias(name) for kind, name in (
        ("list", "lists"), ("place", "places"), ("species", "species"))]).select("at.*", "lists", "places", "species")
