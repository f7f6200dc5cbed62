"""Point layers: the merged city address list, geocoding, jitter, popups and markers.

Geocoding is a join against the gazetteer on a normalised key (trimmed,
white space collapsed, lower case); misses stay null. Coordinates are then
jittered by repeatable keyed noise and each row gets an HTML popup whose
values are escaped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.categories import EXTRA_MARKER_COLOURS, MARKER_COLOURS, lookup, marker_colour
from quire.functions.text import clean_columns, join_with_spaces, match_key, paste_na
from quire.operators.jitter import DEFAULT_SEED, jitter_columns, jitter_extent
from quire.operators.joins import geocode
from quire.operators.places import resolve_alias
from quire.operators.records import in_list
from quire.operators.stats import finite
from quire.plans.ads import current_ads
from quire.plans.people import address_line, clean_people, images_of
from quire.session import run_folder
from quire.sources.store import publish_and_read
from quire.sources.tables import read_table

# The city of the merged address list and the title its directory rows carry.
DIRECTORY_CITY = "Harborton"
DIRECTORY_TITLE = "Harborton City Directory"
STATE = "MA"
POINT_CRS = "EPSG:4326"

# Marker styles of the three point maps.
MARKER_RADIUS = 6
STROKE_COLOUR = "black"
STROKE_WEIGHT = 2
PERSON_FILL = "#9cc1d1"


def merged_directory_of(ads: DataFrame, directory: DataFrame, city: str = DIRECTORY_CITY,
                        title: str = DIRECTORY_TITLE) -> DataFrame:
    """One city's ads with an address, stacked with its directory listings."""
    ad_rows = ads.where((F.col("city") == city) & F.col("address").isNotNull()).select(
        F.lit("ad").alias("origin"), F.col("record_id").alias("row_key"), "name", "job_title",
        paste_na(", ", "address", "city", "state").alias("street_address"), "year", "source_name")
    listing_rows = directory.where(F.col("city") == city).select(
        F.lit("directory").alias("origin"), F.col("listing_id").alias("row_key"), "name", "job_title",
        paste_na(", ", "street_address", "city", "state").alias("street_address"), "year",
        F.lit(title).alias("source_name"))
    return ad_rows.unionByName(listing_rows)


def merged_directory(spark: SparkSession, root: str, city: str = DIRECTORY_CITY,
                     title: str = DIRECTORY_TITLE) -> DataFrame:
    ads = current_ads(spark, root, ["name", "job_title", "address", "city", "state", "year", "source_name"])
    # A cleaned city equal to ``city`` means the raw cell contains it; that
    # test reaches the Parquet scan. (Ads are filtered after choosing each
    # record's current version, which decides its city.)
    listings = read_table(spark, root, "directory_listings").where(F.col("city").contains(city))
    return merged_directory_of(ads, clean_columns(listings), city, title)


def directory_ad_matches(spark: SparkSession, root: str) -> DataFrame:
    """For each ad of the merged list: directory listings with the same name, and their years."""
    merged = merged_directory(spark, root).withColumn("_name_key", match_key("name"))
    listings = (merged.where((F.col("origin") == "directory") & F.col("_name_key").isNotNull())
                      .groupBy("_name_key").agg(F.count(F.lit(1)).alias("n_listings"),
                                                F.min("year").alias("first_listing_year"),
                                                F.max("year").alias("last_listing_year")))
    ads = merged.where(F.col("origin") == "ad")
    joined = ads.join(listings, "_name_key", "left")
    return joined.select(F.col("row_key").alias("record_id"), "name",
                         F.coalesce("n_listings", F.lit(0)).cast("long").alias("n_listings"),
                         "first_listing_year", "last_listing_year")


AD_POINT_COLUMNS = ["name", "city", "state", "location_type", "job_title", "source_name", "year", "ad_id"]


def ads_to_place_of(ads: DataFrame, aliases: DataFrame, exclude_cities: Sequence[str] = ()) -> DataFrame:
    """In-state ads with their modern town as city and city_state."""
    ads = ads.where((F.col("state") == STATE) & F.col("city").isNotNull() & ~in_list("city", exclude_cities))
    ads = resolve_alias(ads, aliases, "city", "city")
    return ads.withColumn("city_state", F.concat_ws(", ", "city", "state"))


def geocoded_ads_of(ads: DataFrame, aliases: DataFrame, gazetteer: DataFrame,
                    exclude_cities: Sequence[str] = ()) -> DataFrame:
    """In-state ads with their town coordinates, before jitter."""
    return geocode(ads_to_place_of(ads.select("record_id", *AD_POINT_COLUMNS), aliases, exclude_cities), gazetteer, "city_state")


def geocoded_ads(spark: SparkSession, root: str, exclude_cities: Sequence[str] = ()) -> DataFrame:
    """In-state current ads with their town coordinates, before jitter."""
    return geocoded_ads_of(current_ads(spark, root, AD_POINT_COLUMNS), read_table(spark, root, "town_aliases"),
                           read_table(spark, root, "gazetteer"), exclude_cities)


def ad_points_of(geocoded: DataFrame, seed: int = DEFAULT_SEED, escape: bool = True) -> DataFrame:
    jittered = jitter_columns(geocoded, ["lon", "lat"], ["record_id"], seed)
    popup = join_with_spaces(["<b>", F.col("name"), "</b>", "<br>", F.col("year"), "<br>", F.col("job_title"),
                    "<br>", F.col("city_state"), "<br>", F.col("source_name")], escape)
    return jittered.select("record_id", "name", "city", "state", "location_type", "job_title",
                           "source_name", "year", "ad_id", "city_state", "lon", "lat", popup.alias("ma_popup"))


def ad_points(spark: SparkSession, root: str, exclude_cities: Sequence[str] = (), seed: int = DEFAULT_SEED,
              output: str | None = None) -> DataFrame:
    """Write the ad point table: in-state ads geocoded by town, jittered, with popups."""
    points = ad_points_of(geocoded_ads(spark, root, exclude_cities), seed)
    return publish_and_read(points, output or run_folder(spark, "ad_points"))


def directory_points_of(merged: DataFrame, gazetteer: DataFrame, exclude_names: Sequence[str] = (),
                        seed: int = DEFAULT_SEED, escape: bool = True) -> DataFrame:
    """The merged address list geocoded by street, jittered, with popups."""
    merged = merged.where(~in_list("name", exclude_names))
    geocoded = geocode(merged, gazetteer, "street_address")
    jittered = jitter_columns(geocoded, ["lon", "lat"], ["origin", "row_key"], seed)
    popup = join_with_spaces(["<b>", F.col("name"), "</b>", "<br>", F.col("year"), "<br>", F.col("job_title"),
                    "<br>", F.col("street_address"), "<br>", F.col("source_name")], escape)
    return jittered.select("origin", "row_key", "name", "job_title", "street_address", "year",
                           "source_name", "lon", "lat", popup.alias("popup"))


def directory_points(spark: SparkSession, root: str, exclude_names: Sequence[str] = (),
                     seed: int = DEFAULT_SEED, output: str | None = None) -> DataFrame:
    """Write the city point table: the merged list geocoded by street, jittered, with popups."""
    points = directory_points_of(merged_directory(spark, root), read_table(spark, root, "gazetteer"),
                                 exclude_names, seed)
    return publish_and_read(points, output or run_folder(spark, "directory_points"))


def people_to_place_of(people: DataFrame, links: DataFrame) -> DataFrame:
    """People with an ad image and a state, with their best address line."""
    images = images_of(people, links).where(F.col("ad_image").isNotNull())
    joined = images.select("person_id", "ad_image").join(people, "person_id")
    joined = joined.where(F.col("state").isNotNull())
    return joined.withColumn("street_address", address_line("address", "city", "state"))


def people_to_place(spark: SparkSession, root: str) -> DataFrame:
    return people_to_place_of(clean_people(spark, root), read_table(spark, root, "ad_links"))


def person_points_of(people: DataFrame, gazetteer: DataFrame, seed: int = DEFAULT_SEED,
                     escape: bool = True) -> DataFrame:
    """People to place, geocoded by best address, jittered, with biographical popups."""
    geocoded = geocode(people, gazetteer, "street_address")
    jittered = jitter_columns(geocoded, ["lon", "lat"], ["person_id", "ad_image"], seed)
    popup = join_with_spaces(["<b>", F.col("name"), "</b>", "<br> Birth Date: ", F.col("birth_date"),
                    "<br> Parents: ", F.col("father"), " and ", F.col("mother"), "<br> Spouse: ",
                    F.col("spouse"), "<br> Marriage Date: ", F.col("marriage_date"), "<br> Address: ",
                    F.col("street_address"), "<br> Death Date: ", F.col("death_date"), "<br><img src=",
                    F.col("ad_image"), " width = '200'>"], escape)
    return jittered.select("person_id", "name", "birth_date", "father", "mother", "street_address",
                           "spouse", "marriage_date", "ad_date", "death_date", "ad_image", "ad_id",
                           popup.alias("genealogy_popup"), "lon", "lat")


def person_points(spark: SparkSession, root: str, seed: int = DEFAULT_SEED,
                  output: str | None = None) -> DataFrame:
    """Write the genealogy point table: people geocoded by best address, with biographical popups."""
    points = person_points_of(people_to_place(spark, root), read_table(spark, root, "gazetteer"), seed)
    return publish_and_read(points, output or run_folder(spark, "person_points"))


def drawable(df: DataFrame) -> DataFrame:
    """Rows a map can draw: both coordinates present and finite."""
    return df.where(finite("lon") & finite("lat"))


def ad_point_rows(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The rows of the ad point table, without writing it."""
    return ad_points_of(geocoded_ads(spark, root), seed)


def valid_points(spark: SparkSession, root: str) -> DataFrame:
    return drawable(ad_point_rows(spark, root)).select("record_id", "lon", "lat")


def make_points(spark: SparkSession, root: str) -> DataFrame:
    """Ad coordinates as a point geometry column tagged with its coordinate system."""
    points = ad_point_rows(spark, root)
    geometry = F.when(F.col("lon").isNotNull() & F.col("lat").isNotNull(),
                      F.struct(F.col("lon").alias("x"), F.col("lat").alias("y")))
    return points.select("record_id", geometry.alias("geometry"), F.lit(POINT_CRS).alias("crs"))


def jitter_points(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Geocoded ad points moved by noise scaled to their bounding-box diagonal."""
    points = geocoded_ads(spark, root).where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    moved = jitter_extent(points.select("record_id", "lon", "lat"), ["record_id"], seed)
    return moved.select("record_id", "lon", "lat", "amount")


# Padding of a zero-width axis of the map extent, in degrees.
EXTENT_PAD = 0.006


def point_extent(spark: SparkSession, root: str) -> DataFrame:
    """Bounding box of the drawable ad points; a zero-width axis is padded."""
    return extent_of(valid_points(spark, root))


def extent_of(points: DataFrame) -> DataFrame:
    """Bounding box of (lon, lat) points, padding a zero-width axis; nulls without points."""
    box = points.agg(F.min("lon").alias("x0"), F.max("lon").alias("x1"),
                     F.min("lat").alias("y0"), F.max("lat").alias("y1"))

    def padded(lo: str, hi: str, low_side: bool) -> F.Column:
        pad = F.lit(-EXTENT_PAD if low_side else EXTENT_PAD)
        edge = F.col(lo if low_side else hi)
        return F.when(F.col(lo) == F.col(hi), edge + pad).otherwise(edge)

    return box.select(padded("x0", "x1", True).alias("lon_min"), padded("x0", "x1", False).alias("lon_max"),
                      padded("y0", "y1", True).alias("lat_min"), padded("y0", "y1", False).alias("lat_max"))


def _marker_style(fill: F.Column, opacity: float) -> list[F.Column]:
    return [F.lit(MARKER_RADIUS).alias("radius"), fill.alias("fill_color"),
            F.lit(STROKE_COLOUR).alias("stroke_color"), F.lit(STROKE_WEIGHT).alias("stroke_weight"),
            F.lit(opacity).alias("fill_opacity")]


def ad_markers_of(points: DataFrame) -> DataFrame:
    return drawable(points).select("record_id", "lon", "lat", *_marker_style(marker_colour("job_title"), 0.5),
                                   F.col("ma_popup").alias("popup"))


def directory_markers_of(points: DataFrame) -> DataFrame:
    return drawable(points).select("origin", "row_key", "lon", "lat",
                                   *_marker_style(marker_colour("job_title"), 0.5), "popup")


def person_markers_of(points: DataFrame) -> DataFrame:
    return drawable(points).select("person_id", "ad_image", "lon", "lat", *_marker_style(F.lit(PERSON_FILL), 0.75),
                                   F.col("genealogy_popup").alias("popup"))


def ad_markers(spark: SparkSession, root: str) -> DataFrame:
    return ad_markers_of(ad_point_rows(spark, root))


def directory_markers(spark: SparkSession, root: str) -> DataFrame:
    return directory_markers_of(directory_points_of(merged_directory(spark, root), read_table(spark, root, "gazetteer")))


def person_markers(spark: SparkSession, root: str) -> DataFrame:
    return person_markers_of(person_points_of(people_to_place(spark, root), read_table(spark, root, "gazetteer")))


def jitter_coordinates(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Gazetteer coordinates moved by noise scaled to the smallest gap of each column."""
    places = read_table(spark, root, "gazetteer")
    moved = jitter_columns(places, ["lon", "lat"], ["location"], seed, amount_suffix="_amount")
    return moved.select("location", "lon", "lat", "lon_amount", "lat_amount")


# Zoom levels of the tiles, and the latitude at which the web map ends.
TILE_ZOOMS = (8, 14)
TILE_MOST_LAT = 85.05


def tiles_of(places: DataFrame) -> DataFrame:
    """Markers (layer, fill_color, lon, lat, n of them there) counted per web map tile, zoom level and colour."""
    inside = (F.col("lon") >= -180) & (F.col("lon") < 180) & (F.abs("lat") <= TILE_MOST_LAT)
    p = F.radians("lat")
    across, down = (F.col("lon") + 180) / 360, (1 - F.ln(F.tan(p) + 1 / F.cos(p)) / F.pi()) / 2
    tiled = (drawable(places).where(inside)
             .select("*", across.alias("_across"), down.alias("_down"), F.explode(F.sequence(*map(F.lit, TILE_ZOOMS))).alias("zoom")))
    side = F.pow(F.lit(2.0), F.col("zoom"))
    return (tiled.groupBy("layer", "zoom", F.floor(side * F.col("_across")).cast("int").alias("tile_x"),
                          F.floor(side * F.col("_down")).cast("int").alias("tile_y"), "fill_color")
            .agg(F.sum("n").alias("n"), (F.sum(F.col("lon") * F.col("n")) / F.sum("n")).alias("lon"),
                 (F.sum(F.col("lat") * F.col("n")) / F.sum("n")).alias("lat")))


def marker_tiles(spark: SparkSession, root: str) -> DataFrame:
    """Marker counts of the three point maps per tile, so that a browser can show millions of them.

    Points are counted per address and colour before addresses are looked up.
    """
    ads = current_ads(spark, root, ["name", "job_title", "address", "city", "state", "year", "source_name"])
    listings = read_table(spark, root, "directory_listings").where(F.col("city").contains(DIRECTORY_CITY))
    colour = lookup("job_title", MARKER_COLOURS | EXTRA_MARKER_COLOURS)

    def counted(rows: DataFrame, layer: str, address: str, fill: F.Column) -> DataFrame:
        return rows.groupBy(F.lit(layer).alias("layer"), F.col(address).alias("address"), fill.alias("fill_color")).agg(
            F.count(F.lit(1)).alias("n"))

    counts = (counted(ads_to_place_of(ads, read_table(spark, root, "town_aliases")), "ad_points", "city_state", colour)
              .unionByName(counted(merged_directory_of(ads, clean_columns(listings)), "directory_points", "street_address", colour))
              .unionByName(counted(people_to_place(spark, root), "person_points", "street_address", F.lit(PERSON_FILL))))
    return tiles_of(geocode(counts, read_table(spark, root, "gazetteer"), "address"))
