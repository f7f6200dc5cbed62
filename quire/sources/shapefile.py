"""Polygon shapefile ingest: geometry, attribute and projection files decoded together.

A shapefile set is files sharing a stem: ``.shp`` (polygon records),
``.dbf`` (attribute table), ``.prj`` (projection text) and an optional
``.cpg`` (text encoding). Files are read as binary rows, grouped by stem,
and each set is decoded by a pandas function on an executor, so many sets
decode in parallel. Rings keep file order and direction; a clockwise ring
starts a new part and a counter-clockwise ring (a hole) joins the part
before it.
"""

from __future__ import annotations

import struct

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.schemas import GEOMETRY
from quire.session import ship_with_tasks

ship_with_tasks(__name__)

# Polygons, with heights and with measures: x and y are stored alike in all three.
POLYGONS = (5, 15, 25)
NO_SHAPE = 0
_OUT = T.StructType([T.StructField("source", T.StringType()), T.StructField("record", T.IntegerType()),
                     T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
                     T.StructField("geometry", GEOMETRY), T.StructField("crs", T.StringType())])


def signed_area(ring: list[tuple[float, float]]) -> float:
    """Shoelace area: negative for clockwise rings (y axis up)."""
    return sum(x0 * y1 - x1 * y0 for (x0, y0), (x1, y1) in zip(ring, ring[1:])) / 2.0


def decode_polygons(shp: bytes) -> list[list[list[tuple[float, float]]]]:
    """Polygon records of a ``.shp`` file as parts of rings of (x, y)."""
    out, pos = [], 100
    while pos + 8 <= len(shp):
        _, words = struct.unpack(">ii", shp[pos:pos + 8])
        content = shp[pos + 8:pos + 8 + 2 * words]
        pos += 8 + 2 * words
        shape_type = struct.unpack("<i", content[:4])[0]
        if shape_type == NO_SHAPE:
            out.append([])
            continue
        if shape_type not in POLYGONS:
            raise ValueError(f"record {len(out)} is of shape type {shape_type}, not a polygon")
        n_parts, n_points = struct.unpack("<ii", content[36:44])
        starts = list(struct.unpack(f"<{n_parts}i", content[44:44 + 4 * n_parts]))
        coords = struct.unpack(f"<{2 * n_points}d", content[44 + 4 * n_parts:44 + 4 * n_parts + 16 * n_points])
        points = list(zip(coords[0::2], coords[1::2]))
        parts: list[list[list[tuple[float, float]]]] = []
        for k, start in enumerate(starts):
            ring = points[start:starts[k + 1] if k + 1 < n_parts else n_points]
            if signed_area(ring) <= 0 or not parts:
                parts.append([ring])
            else:
                parts[-1].append(ring)
        out.append(parts)
    return out


def decode_attributes(dbf: bytes, encoding: str = "utf-8") -> list[dict[str, str]]:
    """Records of a dBASE table as dicts of trimmed text."""
    n_records, header_len, record_len = struct.unpack("<IHH", dbf[4:12])
    fields, pos = [], 32
    while dbf[pos] != 0x0D:
        name = dbf[pos:pos + 11].split(b"\x00")[0].decode("ascii")
        fields.append((name, dbf[pos + 16]))
        pos += 32
    rows = []
    for i in range(n_records):
        start = header_len + i * record_len
        record, offset = {}, start + 1
        for name, width in fields:
            record[name] = dbf[offset:offset + width].decode(encoding).strip()
            offset += width
        rows.append(record)
    return rows


def _decode_sets(batches):
    for pdf in batches:
        rows = []
        for stem, shp, dbf, prj, cpg in zip(pdf["stem"], pdf["shp"], pdf["dbf"], pdf["prj"], pdf["cpg"]):
            encoding = bytes(cpg).decode("ascii").strip() if cpg is not None else "utf-8"
            crs = bytes(prj).decode(encoding).strip() if prj is not None else None
            shapes = decode_polygons(bytes(shp))
            attributes = decode_attributes(bytes(dbf), encoding) if dbf is not None else [{}] * len(shapes)
            for k, (parts, attrs) in enumerate(zip(shapes, attributes, strict=True)):
                geometry = [[[{"x": x, "y": y} for x, y in ring] for ring in part] for part in parts]
                rows.append((stem, k, attrs, geometry, crs))
        yield pd.DataFrame(rows, columns=[f.name for f in _OUT.fields])


def read_polygon_shapefiles(spark: SparkSession, path: str) -> DataFrame:
    """One row per polygon record of every shapefile set under ``path``.

    Columns: source (the set's stem), record, attributes (map of text),
    geometry, crs.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    named = files.select(F.regexp_extract("path", r"^(.*)\.([A-Za-z]+)$", 1).alias("stem"),
                         F.lower(F.regexp_extract("path", r"\.([A-Za-z]+)$", 1)).alias("ext"), "content")
    sets = named.groupBy("stem").agg(*[
        F.max(F.when(F.col("ext") == ext, F.col("content"))).alias(ext) for ext in ("shp", "dbf", "prj", "cpg")])
    return sets.where(F.col("shp").isNotNull()).mapInPandas(_decode_sets, _OUT)


def read_town_shapefiles(spark: SparkSession, path: str, name_field: str = "TOWN") -> DataFrame:
    """Town rows (TOWN, geometry, crs) from polygon shapefiles with a town-name attribute."""
    shapes = read_polygon_shapefiles(spark, path)
    return shapes.select(F.col("attributes")[name_field].alias("TOWN"), "geometry", "crs")
