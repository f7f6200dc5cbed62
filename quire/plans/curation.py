"""Review lists for curators: corrections, impossible dates, missing person keys, doubtful places."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire import schemas
from quire.functions.dates import parse_date
from quire.functions.text import clean_columns, match_key, split_items
from quire.operators.borders import lambert_metres, with_containing_area
from quire.operators.houses import between_known_houses
from quire.operators.joins import geocode
from quire.operators.places import resolve_alias, with_place_key
from quire.operators.records import explode_distinct_items, split_repeated
from quire.plans.ads import current_ads, patched_keys
from quire.plans.people import clean_directory, clean_people
from quire.plans.points import drawable
from quire.plans.towns import STATE, validated_towns
from quire.session import run_folder
from quire.sources.store import publish_and_read
from quire.sources.tables import read_table

EARTH_RADIUS_KM = 6371
# A street hit farther from its town's centre than this is doubtful.
FAR_KM = 5


def corrections_of(raw: DataFrame) -> DataFrame:
    """Every field that a later transcription of a record changed, from all transcriptions.

    Exact re-sends stand next to each other and differ in nothing, so they need no removal.
    Records that were transcribed once have no changes and are left out first.
    """
    clean = clean_columns(split_repeated(raw, "record_id")[1])
    before = F.lag(F.struct(*schemas.AD_CONTENT)).over(Window.partitionBy("record_id").orderBy("transcribed_at"))
    changes = F.array(*(F.struct(F.lit(name).alias("field"), F.col("_before")[name].cast("string").alias("old_value"),
                                 F.col(name).cast("string").alias("new_value")) for name in schemas.AD_CONTENT))
    compared = clean.withColumn("_before", before).where(F.col("_before").isNotNull())
    return (compared.select("record_id", "transcribed_at", F.explode(
        F.filter(changes, lambda change: ~change["old_value"].eqNullSafe(change["new_value"]))).alias("_change"))
        .select("record_id", "transcribed_at", "_change.*"))


def correction_log(spark: SparkSession, root: str) -> DataFrame:
    """The audit trail of the advertisements: old and new value of every corrected field."""
    return corrections_of(read_table(spark, root, "ads"))


def dated_sources(ads: DataFrame, directory: DataFrame, listed: DataFrame) -> DataFrame:
    """Ads and directory listings with a year, for each person key that they name: source, row_key, name_id, year."""
    items = explode_distinct_items(ads.select("record_id", "year", "name_id"), "name_id")
    listings = directory.select("listing_id", "year").join(listed.distinct(), "listing_id")
    return (items.select(F.lit("ad").alias("source"), F.col("record_id").alias("row_key"), "name_id", "year")
            .unionByName(listings.select(F.lit("directory").alias("source"), F.col("listing_id").alias("row_key"),
                                         "name_id", "year"))
            .where(F.col("year").isNotNull()))


def impossible_links_of(ads: DataFrame, people: DataFrame, directory: DataFrame, listed: DataFrame) -> DataFrame:
    """Ads and directory listings dated before the birth or after the death of their person.

    listed: cleaned (listing_id, name_id). Only years are compared; unknown years are no problem.
    """
    lives = people.select("person_id", "name_id", F.year(parse_date("birth_date")).alias("birth_year"),
                          F.year(parse_date("death_date")).alias("death_year"))
    lives = lives.where(F.col("name_id").isNotNull() & F.coalesce("birth_year", "death_year").isNotNull())
    dated = dated_sources(ads, directory, listed)
    problem = (F.when(F.col("year") < F.col("birth_year"), "before birth")
               .when(F.col("year") > F.col("death_year"), "after death"))
    return (dated.join(lives, "name_id").withColumn("problem", problem).where(F.col("problem").isNotNull())
            .select("person_id", "source", "row_key", "name_id", "year", "birth_year", "death_year", "problem"))


def impossible_links(spark: SparkSession, root: str) -> DataFrame:
    """Links between persons and dated sources that no lifetime allows, which reveal wrong identities."""
    return impossible_links_of(current_ads(spark, root, ["name_id", "year"]), clean_people(spark, root),
                               clean_directory(spark, root), clean_columns(read_table(spark, root, "listing_people")))


def one_letter_variants(text: Column) -> Column:
    """Hashes of a text and of all texts made by leaving out one of its characters.

    Texts that differ by one inserted, deleted or replaced character have a variant in common.
    """
    shorter = F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.xxhash64(
        F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1))))
    return F.array_distinct(F.concat(F.array(F.xxhash64(text)), F.when(F.length(text) > 0, shorter).otherwise(F.array())))


def names_one_letter_apart(names: DataFrame, others: DataFrame) -> DataFrame:
    """Each name with every one of ``others`` that equals it or differs by one character: name, other, distance.

    Both have a column name. Names meet by their shared variants, so none is compared with all others.
    """
    def variants(rows: DataFrame, column: str) -> DataFrame:
        return rows.select(F.col("name").alias(column)).distinct().withColumn("_variant", F.explode(one_letter_variants(F.col(column))))

    return (variants(names, "name").join(variants(others, "other"), "_variant")
            .select("name", "other", F.levenshtein("name", "other", 1).alias("distance")).where("distance >= 0").distinct())


def patch_suggestions_of(ads: DataFrame, people: DataFrame, patches: DataFrame, aliases: DataFrame) -> DataFrame:
    """Person keys for ads without one, from names at most one letter apart in the same town.

    Rows are counted per name and town first, and the counts saved. Many rows in many towns share
    a name, so names are compared once for all of them, before towns and person keys are looked at.
    """
    ads = patched_keys(ads.select("record_id", "name", "name_id", "city"), patches)
    single = F.col("name_id").isNull() | (F.size(split_items("name_id")) == 1)
    rows = ads.where(single).select("name", "city", "name_id").unionByName(
        people.where(F.col("name_id").isNotNull()).select("name", "city", "name_id"))
    rows = with_place_key(rows.where(F.col("name").isNotNull() & F.col("city").isNotNull()), aliases)
    counted = publish_and_read(rows.groupBy(match_key("name").alias("name"), "place_key", "name_id").agg(F.count(F.lit(1)).alias("n")),
                               run_folder(ads.sparkSession, "patch_suggestions"))
    unkeyed = counted.where(F.col("name_id").isNull()).select("name", "place_key", F.col("n").alias("n_open"))
    known = counted.where(F.col("name_id").isNotNull())
    fitting = (unkeyed.join(names_one_letter_apart(unkeyed, known), "name")
               .join(known.withColumnRenamed("name", "other"), ["place_key", "other"]))
    return fitting.groupBy("name", "place_key", "name_id").agg(
        F.min("distance").alias("distance"), F.max("n_open").alias("n_open"), F.sum("n").alias("n_known"))


def patch_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Identity patches that curators may want to add."""
    return patch_suggestions_of(current_ads(spark, root, ["name", "name_id", "city"]), clean_people(spark, root),
                                read_table(spark, root, "identity_patches"), read_table(spark, root, "town_aliases"))


def distance_km(lon: str, lat: str, other_lon: str, other_lat: str) -> Column:
    """Great-circle distance between two points given in degrees."""
    a, b = F.radians(lat), F.radians(other_lat)
    half = (F.sin((b - a) / 2) ** 2
            + F.cos(a) * F.cos(b) * F.sin((F.radians(other_lon) - F.radians(lon)) / 2) ** 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(half > 1, 1.0).otherwise(half)))


def geocode_review_of(ads: DataFrame, people: DataFrame, directory: DataFrame, aliases: DataFrame,
                      gazetteer: DataFrame) -> DataFrame:
    """Every distinct address with its street's or else its town's coordinates, and how far these lie apart."""
    rows = (ads.select(F.col("address").alias("street"), "city", "state")
            .unionByName(people.select(F.col("address").alias("street"), "city", "state"))
            .unionByName(directory.select(F.col("street_address").alias("street"), "city", "state")))
    rows = resolve_alias(rows.where(F.col("city").isNotNull() & F.col("state").isNotNull()), aliases)
    town = F.concat_ws(", ", "modern_city", "state")
    counted = (rows.groupBy(match_key("street").alias("street"), match_key(town).alias("town"))
               .agg(F.count(F.lit(1)).alias("n_rows")))
    usable = drawable(gazetteer)
    placed = geocode(counted.withColumn("_full", F.concat("street", F.lit(", "), "town")), usable, "_full", "_x", "_y")
    placed = geocode(placed, usable, "town", "_town_x", "_town_y")
    apart = distance_km("_x", "_y", "_town_x", "_town_y")
    precision = F.when(F.col("_x").isNotNull(), "street").when(F.col("_town_x").isNotNull(), "town").otherwise("none")
    return (placed.select("street", "town", "n_rows", precision.alias("precision"), F.coalesce("_x", "_town_x").alias("lon"),
                          F.coalesce("_y", "_town_y").alias("lat"), apart.alias("town_km"))
            .withColumn("is_far", F.col("town_km") > FAR_KM))


def geocode_review(spark: SparkSession, root: str) -> DataFrame:
    """Addresses of all sources with the precision of their place, and street hits far from their town."""
    return geocode_review_of(current_ads(spark, root, ["address", "city", "state"]), clean_people(spark, root),
                             clean_directory(spark, root), read_table(spark, root, "town_aliases"),
                             read_table(spark, root, "gazetteer"))


def address_interpolation_of(review: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """House numbers that the gazetteer lacks, placed by their neighbours; review: rows of :func:`geocode_review_of`."""
    unknown = review.where(F.col("precision") != "street").select(
        "street", "town", "n_rows", F.concat_ws(", ", "street", "town").alias("address_key")).where(F.col("street").isNotNull())
    return between_known_houses(unknown, gazetteer).drop("address_key")


def address_interpolation(spark: SparkSession, root: str) -> DataFrame:
    """Street addresses without a place of their own, between the nearest known house numbers of their street."""
    return address_interpolation_of(geocode_review(spark, root), read_table(spark, root, "gazetteer"))


def gazetteer_towns_of(gazetteer: DataFrame, towns: DataFrame) -> DataFrame:
    """Every gazetteer row in the towns' projection, the town that contains it, and whether its location names that town."""
    x, y = lambert_metres(F.col("lon"), F.col("lat"))
    points = gazetteer.select("location", x.alias("x"), y.alias("y"))
    valid = validated_towns(towns).where(F.col("reason").isNull()).select("TOWN", "geometry")
    placed = with_containing_area(points, valid, "TOWN", "town")
    named, ending = F.upper("location"), F.concat("town", F.lit(f", {STATE}"))
    return placed.select("location", "x", "y", "town", ((named == ending) | F.endswith(named, F.concat(F.lit(", "), ending))).alias("is_named"))


def gazetteer_towns(spark: SparkSession, root: str) -> DataFrame:
    """The town around each gazetteer point, which reveals addresses that were placed in the wrong town."""
    return gazetteer_towns_of(read_table(spark, root, "gazetteer"), read_table(spark, root, "towns"))
