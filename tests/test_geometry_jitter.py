import math

import pytest
from pyspark.sql import functions as F

from quire.functions.noise import unit_uniform
from quire.operators.jitter import gap_amounts, jitter_columns
from quire.operators.simplify import effective_areas, simplify_layer
from quire.schemas import TOWNS


def square_grid_layer(spark):
    """Invented towns: two squares sharing a wavy border, and a town filling a hole of the first."""
    def ring(points):
        return [{"x": float(x), "y": float(y)} for x, y in points + [points[0]]]

    wavy = [(10, y) for y in range(0, 11)]
    wavy = [(10 + (0.3 if 0 < y < 10 and y % 2 else 0), y) for _, y in wavy]
    left_outer = [(0, 0)] + [(x, 0) for x in range(1, 10)] + wavy + [(x, 10) for x in range(9, 0, -1)] + [(0, 10)] + \
                 [(0, y) for y in range(9, 0, -1)]
    right_outer = list(reversed(wavy)) + [(x, 0) for x in range(11, 20)] + [(20, 0), (20, 10)] + \
                  [(x, 10) for x in range(19, 10, -1)]
    hole = [(3, 3), (3, 4), (3.5, 5), (3, 6), (4, 7), (6, 7), (7, 5), (6, 3)]
    rows = [("LEFT", [[ring(left_outer), ring(hole)]], "metres"),
            ("RIGHT", [[ring(right_outer)]], "metres"),
            ("INNER", [[ring(list(reversed(hole)))]], "metres")]
    return spark.createDataFrame(rows, TOWNS)


def test_effective_areas_remove_collinear_first():
    xs, ys = [0, 1, 2, 3, 4], [0, 0, 1, 0, 0]
    areas = effective_areas(xs, ys)
    assert areas[0] == areas[-1] == float("inf")
    assert areas[1] <= areas[2] and areas[3] <= areas[2]


def test_simplify_keeps_shared_borders(spark):
    out = {r.TOWN: r for r in simplify_layer(square_grid_layer(spark), keep=0.2).collect()}
    original = {r.TOWN: r for r in square_grid_layer(spark).collect()}

    def vertices(row):
        return {(v.x, v.y) for part in row.geometry for ring in part for v in ring}

    shared = vertices(original["LEFT"]) & vertices(original["RIGHT"])
    assert vertices(out["LEFT"]) & shared == vertices(out["RIGHT"]) & shared
    inner = vertices(original["INNER"])
    assert vertices(out["LEFT"]) & inner == vertices(out["INNER"])
    for name, row in out.items():
        assert row.n_vertices_out <= row.n_vertices_in
        for part, old_part in zip(row.geometry, original[name].geometry):
            for ring in part:
                assert ring[0] == ring[-1] and len(ring) >= 4
                old = iter([(v.x, v.y) for v in old_part[0]] + [(v.x, v.y) for r in old_part[1:] for v in r])
                assert all(any(p == q for q in old) for p in [(v.x, v.y) for v in ring])


def test_noise_independent_of_partitioning(spark):
    df = spark.range(2000).select(F.col("id").cast("string").alias("k"))
    a = {r.k: r.u for r in df.select("k", unit_uniform(["k"], "lon", 1).alias("u")).collect()}
    b = {r.k: r.u for r in df.repartition(7).select("k", unit_uniform(["k"], "lon", 1).alias("u")).collect()}
    c = {r.k: r.u for r in df.select("k", unit_uniform(["k"], "lon", 2).alias("u")).collect()}
    assert a == b
    assert a != c
    assert all(0 < u < 1 for u in a.values())


def test_jitter_amount_and_bounds(spark):
    rows = [(str(i), -71.0 + (i % 5) * 0.001, 42.0) for i in range(50)] + [("null", None, None)]
    df = spark.createDataFrame(rows, "k string, lon double, lat double")
    amounts = gap_amounts(df, ["lon", "lat"])
    assert amounts["lon"] == pytest.approx(0.001 * 0.001)
    assert amounts["lat"] == pytest.approx(0.001 * 4.2)
    moved = jitter_columns(df, ["lon", "lat"], ["k"]).collect()
    original = {r.k: r for r in df.collect()}
    for r in moved:
        if r.lon is None:
            assert original[r.k].lon is None
            continue
        assert abs(r.lon - original[r.k].lon) < amounts["lon"]
        assert abs(r.lat - original[r.k].lat) < amounts["lat"]


def test_a_long_ring_is_simplified(spark):
    size = 30_000
    angles = [2 * math.pi * i / size for i in range(size)]
    # Made up for the test: a coast with small bays all around.
    ring = [(round(1e5 * math.cos(a) + 40 * math.sin(900 * a), 3), round(1e5 * math.sin(a), 3)) for a in angles]
    ring.append(ring[0])
    layer = spark.createDataFrame([("ROUNDTOWN", [[ring]], "metres")], TOWNS)
    row = simplify_layer(layer, keep=0.02).first()
    kept = [tuple(v) for v in row["geometry"][0][0]]
    assert row["n_vertices_in"] == size + 1 and 500 < len(kept) < 800
    assert kept[0] == kept[-1] == ring[0]
    places = [ring.index(v) for v in kept[:-1]]
    assert places == sorted(places)
