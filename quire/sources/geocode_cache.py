"""A persisted geocode cache: every address key the point maps use, resolved once.

Keys are normalised (trimmed, white space collapsed, lower case). A build
resolves against the gazetteer only the keys missing from the current
cache version, then publishes a new version; counts of source rows are
recomputed from the inputs each time. Keys the gazetteer cannot resolve can
be sent, once each, to a caller's resolver running on executors.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.text import match_key
from quire.plans.ads import current_ads
from quire.plans.points import STATE, merged_directory, people_to_place
from quire.operators.houses import between_known_houses
from quire.operators.places import resolve_alias
from quire.session import job_folder, ship_with_tasks
from quire.sources.store import current_version, publish, read_published
from quire.sources.tables import read_table, table_path

ship_with_tasks(__name__)

Resolver = Callable[[pd.Series], pd.DataFrame]
_CACHE_COLUMNS = ["address_key", "n_rows", "lon", "lat", "resolved"]


def address_keys(spark: SparkSession, root: str) -> DataFrame:
    """Distinct normalised keys of the three point layers with their source row counts."""
    directory = merged_directory(spark, root).select(F.col("street_address").alias("key"))
    ads = current_ads(spark, root, ["city", "state"])
    ads = ads.where((F.col("state") == STATE) & F.col("city").isNotNull())
    ads = resolve_alias(ads, read_table(spark, root, "town_aliases"), "city", "city")
    towns = ads.select(F.concat_ws(", ", "city", "state").alias("key"))
    people = people_to_place(spark, root).select(F.col("street_address").alias("key"))
    keys = directory.unionByName(towns).unionByName(people).select(match_key("key").alias("address_key"))
    keys = keys.where(F.col("address_key").isNotNull() & (F.col("address_key") != ""))
    return keys.groupBy("address_key").agg(F.count(F.lit(1)).alias("n_rows"))


def gazetteer_by_key(gazetteer: DataFrame) -> DataFrame:
    keyed = gazetteer.select(match_key("location").alias("address_key"), "location",
                             F.struct("lon", "lat").alias("xy"))
    one = keyed.groupBy("address_key").agg(F.min_by("xy", "location").alias("xy"))
    return one.select("address_key", F.col("xy.lon").alias("lon"), F.col("xy.lat").alias("lat"))


def publish_cache(table: DataFrame, cache_dir: str) -> DataFrame:
    """Publish a cache version and, beside it, the keys that it leaves open."""
    cache = table.sparkSession.read.parquet(publish(table, cache_dir))
    publish(cache.where(~F.col("resolved")).select("address_key", "n_rows"), f"{cache_dir}/_misses")
    return cache


def build_cache(spark: SparkSession, keys: DataFrame, gazetteer: DataFrame, cache_dir: str) -> DataFrame:
    """Publish a cache version for ``keys``, resolving only keys absent from the last version."""
    if current_version(spark, cache_dir) is not None:
        known = read_published(spark, cache_dir).select("address_key", "lon", "lat", "resolved", "resolved_by")
        new = keys.select("address_key").join(known, "address_key", "left_anti")
    else:
        known = None
        new = keys.select("address_key")
    looked_up = new.join(gazetteer_by_key(gazetteer), "address_key", "left")
    looked_up = looked_up.withColumn("resolved", F.col("lon").isNotNull() & F.col("lat").isNotNull())
    looked_up = looked_up.withColumn("resolved_by", F.when(F.col("resolved"), F.lit("gazetteer")))
    answers = looked_up if known is None else known.unionByName(looked_up)
    return publish_cache(keys.join(answers, "address_key", "left").select(*_CACHE_COLUMNS, "resolved_by"), cache_dir)


def geocode_cache_build(spark: SparkSession, root: str, cache_dir: str | None = None) -> DataFrame:
    """Every address key of the point maps, resolved once; the cache is kept from call to call."""
    cache_dir = cache_dir or job_folder(spark, "geocode_cache", table_path(root, "gazetteer"))
    return build_cache(spark, address_keys(spark, root), read_table(spark, root, "gazetteer"), cache_dir).select(*_CACHE_COLUMNS)


def town_centres(misses: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Unknown street addresses at their town's gazetteer point: (address_key, lon, lat)."""
    parts = F.transform(F.split("address_key", ","), lambda part: F.trim(part))
    town = F.when(F.size(parts) >= 2, F.array_join(F.slice(parts, -2, 2), ", "))
    centres = gazetteer_by_key(gazetteer).withColumnRenamed("address_key", "_town")
    return misses.select("address_key", town.alias("_town")).join(centres, "_town").select("address_key", "lon", "lat")


def nearest_places(misses: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Unknown addresses between the known houses of their street, else at their town's point: (address_key, lon, lat)."""
    houses = between_known_houses(misses.select("address_key"), gazetteer).where(F.col("lon").isNotNull())
    houses = houses.select("address_key", F.struct("lon", "lat").alias("_house"))
    centres = town_centres(misses, gazetteer).select("address_key", F.struct("lon", "lat").alias("_centre"))
    return (houses.join(centres, "address_key", "full").withColumn("_place", F.coalesce("_house", "_centre"))
            .select("address_key", "_place.lon", "_place.lat"))


def resolve_with(misses: DataFrame, resolver: Resolver) -> DataFrame:
    """Run ``resolver`` on executors over distinct keys; returns (address_key, lon, lat)."""
    def run(batches):
        for pdf in batches:
            answers = resolver(pdf["address_key"])
            yield pd.DataFrame({"address_key": pdf["address_key"].values,
                                "lon": answers["lon"].astype("float64").values,
                                "lat": answers["lat"].astype("float64").values})

    return misses.select("address_key").distinct().mapInPandas(run, "address_key string, lon double, lat double")


def resolve_misses(spark: SparkSession, root: str, resolver: Resolver | None = None,
                   cache_dir: str | None = None) -> DataFrame:
    """Resolve the cache's misses with ``resolver`` and publish the cache with its answers.

    Without a resolver, a house is placed between the known ones of its street, and what has none at its town's gazetteer point.

    Output: the cache columns plus ``resolved_by`` ('gazetteer', 'resolver' or null).
    """
    gazetteer = read_table(spark, root, "gazetteer")
    cache_dir = cache_dir or job_folder(spark, "resolved_misses", table_path(root, "gazetteer"))
    cache = build_cache(spark, address_keys(spark, root), gazetteer, cache_dir)
    misses = cache.where(~F.col("resolved"))
    answers = resolve_with(misses, resolver) if resolver else nearest_places(misses, gazetteer)
    answers = answers.where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    answers = answers.select("address_key", F.col("lon").alias("_lon"), F.col("lat").alias("_lat"))
    answered = F.col("_lon").isNotNull()
    out = cache.join(answers, "address_key", "left").select(
        "address_key", "n_rows", F.coalesce("lon", "_lon").alias("lon"), F.coalesce("lat", "_lat").alias("lat"),
        (F.col("resolved") | answered).alias("resolved"),
        F.when(answered, F.lit("resolver")).otherwise(F.col("resolved_by")).alias("resolved_by"))
    return publish_cache(out, cache_dir)
