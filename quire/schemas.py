"""Declared schemas of the input tables; no job infers types from data."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
GEOMETRY = T.ArrayType(T.ArrayType(T.ArrayType(POINT)))


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ADS = _schema(
    ("record_id", T.LongType()), ("name", S), ("job_title", S), ("address", S),
    ("city", S), ("state", S), ("location_type", S), ("additional_details", S),
    ("source_type", S), ("ad_type", S), ("source_name", S), ("year", T.IntegerType()),
    ("source_location", S), ("ad_id", S), ("name_id", S), ("transcribed_at", T.TimestampType()),
)

PEOPLE = _schema(
    ("person_id", T.LongType()), ("name", S), ("birth_date", S), ("birth_city", S),
    ("birth_state", S), ("father", S), ("mother", S), ("address", S), ("city", S),
    ("state", S), ("spouse", S), ("marriage_date", S), ("ad_date", S), ("death_date", S),
    ("death_place", S), ("relatives", S), ("notes", S), ("confidence", S), ("ad_link", S),
    ("ad_id", S), ("name_id", S),
)

DIRECTORY_LISTINGS = _schema(
    ("listing_id", T.LongType()), ("name", S), ("street_address", S), ("city", S),
    ("state", S), ("job_title", S), ("year", T.IntegerType()), ("source_name", S),
)

LISTING_PEOPLE = _schema(("listing_id", T.LongType()), ("name_id", S))

AD_LINKS = _schema(("ad_id", S), ("ad_link", S))

IDENTITY_PATCHES = _schema(
    ("patch_id", T.LongType()), ("name", S), ("name_id", S), ("issued_at", T.TimestampType()),
)

GAZETTEER = _schema(("location", S), ("lon", T.DoubleType()), ("lat", T.DoubleType()))

TOWNS = _schema(("TOWN", S), ("geometry", GEOMETRY), ("crs", S))

TOWN_ALIASES = _schema(("alias", S), ("city", S))

TABLES = {
    "ads": ADS,
    "people": PEOPLE,
    "directory_listings": DIRECTORY_LISTINGS,
    "listing_people": LISTING_PEOPLE,
    "ad_links": AD_LINKS,
    "identity_patches": IDENTITY_PATCHES,
    "gazetteer": GAZETTEER,
    "towns": TOWNS,
    "town_aliases": TOWN_ALIASES,
}

# Content columns of an advertisement: everything but the record key and
# the transcription time.
AD_CONTENT = [f.name for f in ADS.fields if f.name not in ("record_id", "transcribed_at")]


def text_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
