"""Topology-preserving simplification of a polygon layer (Visvalingam effective area).

Neighbouring polygons share border vertices exactly. Simplifying each
polygon alone would open gaps, so the layer is cut into arcs first:

1. Every ring (consecutive repeats dropped) becomes a cycle of vertices.
2. A vertex is a junction when it is seen with more than one distinct
   unordered pair of neighbours across the whole layer: where three rings
   meet, or where a shared border starts or ends. Rings are also cut at
   their first vertex, and a ring without a junction at its smallest
   vertex; cuts hold for every ring through that coordinate.
3. Rings are cut into arcs at junctions; each arc is oriented canonically
   and de-duplicated, so a shared border is one arc.
4. Each distinct arc gets Visvalingam effective areas (removal by smallest
   triangle, recomputed after each removal); arc ends always stay.
5. One layer-wide area threshold keeps about ``keep`` of the interior
   vertices; arcs are mapped back and rings re-assembled. Rings under four
   vertices are dropped; a polygon left without an outer ring keeps its
   original geometry.

Topology, de-duplication, the threshold and re-assembly are Spark
aggregates and joins; the per-arc and per-ring sequence work runs in
vectorised pandas functions on executors.
"""

from __future__ import annotations

import heapq
import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.schemas import GEOMETRY, POINT
from quire.session import ship_with_tasks

ship_with_tasks(__name__)

_KEY = ["TOWN", "part_i", "ring_i"]
_ARC_SCHEMA = T.StructType([
    T.StructField("TOWN", T.StringType()), T.StructField("part_i", T.IntegerType()),
    T.StructField("ring_i", T.IntegerType()), T.StructField("arc_seq", T.IntegerType()),
    T.StructField("reversed", T.BooleanType()), T.StructField("coords", T.ArrayType(POINT)),
    T.StructField("positions", T.ArrayType(T.IntegerType())),
])
_AREA_SCHEMA = T.StructType([
    T.StructField("coords", T.ArrayType(POINT)), T.StructField("areas", T.ArrayType(T.DoubleType())),
])


def effective_areas(xs: list[float], ys: list[float]) -> list[float]:
    """Visvalingam effective area of each vertex of an open polyline; ends are infinite."""
    n = len(xs)
    area = [math.inf] * n
    if n <= 2:
        return area
    prev = list(range(-1, n - 1))
    nxt = list(range(1, n + 1))
    version = [0] * n

    def triangle(i: int) -> float:
        a, b = prev[i], nxt[i]
        return abs((xs[a] - xs[i]) * (ys[b] - ys[i]) - (xs[b] - xs[i]) * (ys[a] - ys[i])) / 2.0

    heap = [(triangle(i), i, 0) for i in range(1, n - 1)]
    heapq.heapify(heap)
    last = 0.0
    while heap:
        a, i, v = heapq.heappop(heap)
        if v != version[i] or area[i] != math.inf:
            continue
        last = max(a, last)
        area[i] = last
        p, q = prev[i], nxt[i]
        nxt[p], prev[q] = q, p
        for j in (p, q):
            if 0 < j < n - 1 and area[j] == math.inf:
                version[j] += 1
                heapq.heappush(heap, (triangle(j), j, version[j]))
    return area


def _ring_arcs(batches):
    """Cut each ring into arcs at its cut vertices and orient each arc canonically."""
    for pdf in batches:
        rows = []
        for town, part_i, ring_i, verts in zip(pdf["TOWN"], pdf["part_i"], pdf["ring_i"], pdf["verts"]):
            pts = [(v["x"], v["y"]) for v in verts]
            cuts = [i for i, v in enumerate(verts) if v["is_junction"]]
            if not cuts:
                cuts = [min(range(len(pts)), key=lambda i: pts[i])]
            n = len(pts)
            for seq, start in enumerate(cuts):
                end = cuts[(seq + 1) % len(cuts)]
                length = (end - start) % n or n
                arc = [pts[(start + k) % n] for k in range(length + 1)]
                # Ring positions of the arc's vertices, its last (the next cut) excluded.
                positions = [(start + k) % n for k in range(length)]
                backwards = arc[::-1]
                flip = backwards < arc
                chosen = backwards if flip else arc
                rows.append((town, int(part_i), int(ring_i), seq, flip,
                             [{"x": x, "y": y} for x, y in chosen], positions))
        yield pd.DataFrame(rows, columns=[f.name for f in _ARC_SCHEMA.fields])


def _arc_areas(batches):
    for pdf in batches:
        areas = []
        for coords in pdf["coords"]:
            areas.append(effective_areas([c["x"] for c in coords], [c["y"] for c in coords]))
        yield pd.DataFrame({"coords": pdf["coords"], "areas": areas})


def simplify_layer(layer: DataFrame, keep: float, key: str = "TOWN") -> DataFrame:
    """Simplify every polygon of ``layer`` to about ``keep`` of its interior arc vertices.

    Output: the key, ``geometry``, ``crs``, ``n_vertices_in`` and ``n_vertices_out``.
    """
    towns = layer.withColumnRenamed(key, "TOWN")
    parts = towns.select("TOWN", F.posexplode("geometry").alias("part_i", "part"))
    rings = parts.select("TOWN", "part_i", F.posexplode("part").alias("ring_i", "ring"))
    dedup = F.filter("ring", lambda v, i: (i == 0) | (v != F.element_at(F.col("ring"), i)))
    rings = rings.select(*_KEY, dedup.alias("ring"))
    rings = rings.select(*_KEY, F.slice("ring", 1, F.size("ring") - 1).alias("open"))
    rings = rings.where(F.size("open") >= 1)

    # Each vertex with the one before and the one behind it: the ring itself, turned by one place either way.
    n = F.size("open")
    before = F.concat(F.slice("open", n, 1), F.slice("open", 1, n - 1))
    behind = F.concat(F.slice("open", 2, n), F.slice("open", 1, 1))
    turned = F.arrays_zip(F.col("open").alias("v"), before.alias("before"), behind.alias("behind"))
    verts = rings.select(*_KEY, F.posexplode(turned).alias("pos", "at"))
    verts = verts.select(*_KEY, "pos", "at.v", F.array_sort(F.array("at.before", "at.behind")).alias("pair"))
    junctions = (verts.groupBy("v").agg(F.size(F.collect_set("pair")).alias("n_pairs"))
                      .where(F.col("n_pairs") > 1).select("v"))
    # Cut points apply to every ring through that coordinate, so neighbours
    # cut their shared border at the same places: junctions, each ring's
    # first vertex (so rings keep their start), and the smallest vertex of
    # rings that have no junction.
    starts = verts.where(F.col("pos") == 0).select("v")
    ring_state = (verts.join(junctions.withColumn("_j", F.lit(True)), "v", "left")
                       .groupBy(*_KEY).agg(F.max(F.coalesce("_j", F.lit(False))).alias("has_junction"),
                                           F.min("v").alias("smallest")))
    pins = ring_state.where(~F.col("has_junction")).select(F.col("smallest").alias("v"))
    junctions = junctions.union(starts).union(pins).distinct().withColumn("is_junction", F.lit(True))
    flagged = verts.join(junctions, "v", "left")
    per_ring = flagged.groupBy(*_KEY).agg(F.sort_array(F.collect_list(F.struct(
        "pos", F.col("v.x").alias("x"), F.col("v.y").alias("y"),
        F.coalesce("is_junction", F.lit(False)).alias("is_junction")))).alias("verts"))

    # The Python steps are CPU-bound on little data: spread them over all
    # task slots instead of the one partition adaptive execution would pick.
    slots = layer.sparkSession.sparkContext.defaultParallelism
    arcs = per_ring.repartition(slots).mapInPandas(_ring_arcs, _ARC_SCHEMA).checkpoint(eager=True)
    distinct_arcs = arcs.select("coords").distinct().repartition(slots)
    areas = distinct_arcs.mapInPandas(_arc_areas, _AREA_SCHEMA).checkpoint(eager=True)

    interior = areas.select(F.explode(F.slice("areas", 2, F.greatest(F.size("areas") - 2, F.lit(0))))
                            .alias("area"))
    threshold = interior.agg(F.percentile_approx("area", 1.0 - keep, 100_000)).first()[0]
    threshold = float(threshold) if threshold is not None else math.inf

    keep_mask = areas.select("coords", F.transform("areas", lambda a: a >= F.lit(threshold)).alias("mask"))
    placed = arcs.join(keep_mask, "coords")
    in_ring_order = F.when(F.col("reversed"), F.reverse("coords")).otherwise(F.col("coords"))
    mask = F.when(F.col("reversed"), F.reverse("mask")).otherwise(F.col("mask"))
    placed = placed.select(*_KEY, F.arrays_zip(F.col("positions").alias("pos"),
                                              F.slice(in_ring_order, 1, F.size("positions")).alias("pt"),
                                              F.slice(mask, 1, F.size("positions")).alias("keep")).alias("vs"))
    kept = placed.select(*_KEY, F.explode("vs").alias("v")).where(F.col("v.keep"))
    assembled = kept.groupBy(*_KEY).agg(F.sort_array(F.collect_list(F.struct(
        F.col("v.pos").alias("pos"), F.col("v.pt").alias("pt")))).alias("vs"))
    body = F.transform("vs", lambda s: s["pt"])
    closed = assembled.select(*_KEY, F.concat(body, F.slice(body, 1, 1)).alias("ring"))
    closed = closed.where(F.size("ring") >= 4)

    part_rings = closed.groupBy("TOWN", "part_i").agg(
        F.sort_array(F.collect_list(F.struct("ring_i", "ring"))).alias("rings"))
    part_rings = part_rings.where(F.col("rings")[0]["ring_i"] == 0)
    new_parts = part_rings.groupBy("TOWN").agg(F.sort_array(F.collect_list(F.struct(
        "part_i", F.transform("rings", lambda r: r["ring"]).alias("part")))).alias("parts"))
    new_geometry = new_parts.select(F.col("TOWN").alias("_town"),
                                    F.transform("parts", lambda p: p["part"]).cast(GEOMETRY).alias("_new"))

    def vertex_count(g: F.Column) -> F.Column:
        return F.aggregate(g, F.lit(0).cast("long"), lambda acc, part: acc + F.aggregate(
            part, F.lit(0).cast("long"), lambda a, ring: a + F.size(ring)))

    joined = towns.join(new_geometry, towns["TOWN"] == new_geometry["_town"], "left")
    geometry = F.coalesce(F.col("_new"), F.col("geometry"))
    out = joined.select(F.col("TOWN").alias(key), geometry.alias("geometry"), "crs",
                        vertex_count(F.col("geometry")).alias("n_vertices_in"))
    return out.select(key, "geometry", "crs", "n_vertices_in", vertex_count(F.col("geometry")).alias("n_vertices_out"))
