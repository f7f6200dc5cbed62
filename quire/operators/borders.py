"""Points and boundaries in one map projection: which area contains a point."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# GRS 1980: half the longer axis in metres, and the flattening.
SEMI_MAJOR, FLATTENING = 6378137.0, 1 / 298.257222101
ECCENTRICITY = math.sqrt(FLATTENING * (2 - FLATTENING))
# The state plane of the town boundaries: degrees and metres.
PARALLELS, ORIGIN, FALSE_ORIGIN = (41 + 43 / 60, 42 + 41 / 60), (-71.5, 41.0), (200_000.0, 750_000.0)
# Edges are kept in bands of this height in metres. No projected point lies outside the bands.
BAND_METRES, LAST_BAND = 1000, 20_000


def _scale(latitude: float) -> float:
    """How long a parallel is, as a share of the equator's radius."""
    return math.cos(latitude) / math.sqrt(1 - (ECCENTRICITY * math.sin(latitude)) ** 2)


def _narrowing(sine, power=pow):
    """Conformal distance from the pole, before scaling, for the sine of a latitude: a number or a column."""
    turned = ECCENTRICITY * sine
    return power((1 - sine) / (1 + sine), 0.5) / power((1 - turned) / (1 + turned), ECCENTRICITY / 2)


def lambert_metres(lon: Column, lat: Column) -> tuple[Column, Column]:
    """Lambert conformal conic x and y of a point given in degrees; null outside lon -180 to 0 and lat 0 to 89."""
    south, north = map(math.radians, PARALLELS)
    near, far = (_narrowing(math.sin(parallel)) for parallel in (south, north))
    cone = math.log(_scale(south) / _scale(north)) / math.log(near / far)
    size = SEMI_MAJOR * _scale(south) / (cone * near ** cone)
    origin = size * _narrowing(math.sin(math.radians(ORIGIN[1]))) ** cone
    radius = size * F.pow(_narrowing(F.sin(F.radians(lat)), F.pow), F.lit(cone))
    angle = cone * F.radians(lon - ORIGIN[0])
    inside = lon.between(-180, 0) & lat.between(0, 89)
    return (F.when(inside, FALSE_ORIGIN[0] + radius * F.sin(angle)),
            F.when(inside, FALSE_ORIGIN[1] + origin - radius * F.cos(angle)))


def border_bands(areas: DataFrame, name: str) -> DataFrame:
    """The edges of ``areas`` (name, geometry) by bands of equal height.

    A row per band: _band and _areas, for each part of an area there its name, its smallest
    and largest x, and the edges of each ring. A point can be looked up in its band alone,
    because a line from it to the east stays inside.
    """
    edges = (areas.select(name, F.posexplode("geometry").alias("part", "rings"))
             .select(name, "part", F.posexplode("rings").alias("ring", "_ring"))
             .select(name, "part", "ring", F.explode(F.expr(
                 "zip_with(slice(_ring, 1, size(_ring) - 1), slice(_ring, 2, size(_ring) - 1),"
                 " (a, b) -> struct(a.x AS ax, a.y AS ay, b.x AS bx, b.y AS by))")).alias("edge"))
             .where("edge.ay != edge.by"))

    def band(y: Column) -> Column:
        return F.greatest(F.lit(-LAST_BAND), F.least(F.lit(LAST_BAND), F.floor(y / BAND_METRES))).cast("int")

    low, high = F.least("edge.ay", "edge.by"), F.greatest("edge.ay", "edge.by")
    rings = (edges.withColumn("_band", F.explode(F.sequence(band(low), band(high))))
             .groupBy("_band", name, "part", "ring").agg(
                 F.collect_list("edge").alias("edges"), F.min(F.least("edge.ax", "edge.bx")).alias("west"),
                 F.max(F.greatest("edge.ax", "edge.bx")).alias("east")))
    parts = rings.groupBy("_band", name, "part").agg(
        F.min("west").alias("west"), F.max("east").alias("east"), F.collect_list(F.struct("ring", "edges")).alias("rings"))
    return parts.groupBy("_band").agg(F.collect_list(F.struct(F.col(name).alias("name"), "west", "east", "rings")).alias("_areas"))


def with_containing_area(points: DataFrame, areas: DataFrame, name: str, out: str) -> DataFrame:
    """``points`` (x, y) with ``out``: the smallest name of the ``areas`` that contain each, null without one.

    An area contains what is inside the first ring of a part and outside the part's other rings.
    """
    crossed = ("(size(filter(r.edges, e -> (e.ay > y) != (e.by > y)"
               " AND x < e.ax + (y - e.ay) * (e.bx - e.ax) / (e.by - e.ay))) % 2 = 1)")
    inside = (f"x >= a.west AND x <= a.east AND exists(a.rings, r -> r.ring = 0 AND {crossed})"
              f" AND NOT exists(a.rings, r -> r.ring > 0 AND {crossed})")
    placed = points.withColumn("_band", F.floor(F.col("y") / BAND_METRES).cast("int"))
    return (placed.join(border_bands(areas, name), "_band", "left")
            .withColumn(out, F.expr(f"array_min(transform(filter(_areas, a -> {inside}), a -> a.name))"))
            .drop("_band", "_areas"))
