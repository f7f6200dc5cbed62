"""Identity clusters: person keys linked through shared exact names.

An ad naming exactly one key links that key to its advertiser name, and a
genealogy person links its key to its name. Keys in one connected component
are likely one person filed under several keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.text import clean_columns, split_items
from quire.operators.graph import connected_components
from quire.operators.records import explode_distinct_items
from quire.plans.ads import current_ads
from quire.plans.people import clean_directory, clean_people
from quire.session import checkpoint_root
from quire.sources.tables import read_table


def identity_pairs(ads: DataFrame, people: DataFrame) -> DataFrame:
    """Distinct pairs of a person key and a name that it goes by."""
    single = ads.where(F.size(split_items("name_id")) == 1).select("name_id", "name")
    pairs = single.unionByName(people.select("name_id", "name"))
    return pairs.where(F.col("name_id").isNotNull() & F.col("name").isNotNull()).distinct()


def identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Per linked key: its cluster (smallest key by code point) and the cluster's key count."""
    return clusters_of(current_ads(spark, root, ["name", "name_id"]), clean_people(spark, root))


def clusters_of(ads: DataFrame, people: DataFrame) -> DataFrame:
    """The clusters from clean tables.

    Most keys have one name and belong where that does. Only names that share a key are
    linked, so the rounds that follow links see few rows.
    """
    checkpoint_root(ads.sparkSession)
    pairs = identity_pairs(ads, people).checkpoint()
    keys = pairs.groupBy("name_id").agg(F.min("name").alias("first"), F.max("name").alias("_last"))
    several = keys.where(F.col("first") != F.col("_last")).select("name_id", "first")
    links = (pairs.join(several, "name_id").where(F.col("name") != F.col("first"))
             .select(F.col("first").alias("src"), F.col("name").alias("dst")).distinct().checkpoint())
    own = links.select(F.explode(F.array("src", "dst")).alias("node")).distinct().select("node", F.col("node").alias("label"))
    groups = connected_components(links, own, label_node=lambda label: label)
    placed = keys.join(groups, F.col("first") == F.col("node"), "left").select("name_id", F.coalesce("label", "first").alias("_group"))
    clusters = placed.groupBy("_group").agg(F.min("name_id").alias("cluster_id"), F.count(F.lit(1)).alias("cluster_size"))
    return placed.join(clusters, "_group").select("name_id", "cluster_id", "cluster_size")


def person_sources(spark: SparkSession, root: str) -> DataFrame:
    """Every advertisement, directory listing and genealogy row that mentions a person key.

    Curators read it to judge whether the keys in a cluster are one person.
    cluster_id is null for a key that no name links.
    """
    checkpoint_root(spark)
    ads = current_ads(spark, root, ["name", "name_id", "city", "year"]).checkpoint(eager=True)
    people = clean_people(spark, root).select("person_id", "name", "name_id", "city").checkpoint(eager=True)
    return person_sources_of(ads, people, clean_directory(spark, root), clean_columns(read_table(spark, root, "listing_people")))


def person_sources_of(ads: DataFrame, people: DataFrame, directory: DataFrame, listed: DataFrame) -> DataFrame:
    """The mentions from clean tables; listed: (listing_id, name_id)."""
    def mentions(rows: DataFrame, source: str, key: str, year) -> DataFrame:
        return rows.where(F.col("name_id").isNotNull()).select(
            "name_id", F.lit(source).alias("source"), F.col(key).alias("row_key"), "name", "city",
            year.cast("int").alias("year"))

    items = explode_distinct_items(ads.select("record_id", "name", "name_id", "city", "year"), "name_id")
    found = (mentions(items, "ad", "record_id", F.col("year"))
             .unionByName(mentions(directory.join(listed.distinct(), "listing_id"), "directory", "listing_id", F.col("year")))
             .unionByName(mentions(people, "genealogy", "person_id", F.lit(None))))
    clusters = clusters_of(ads, people).select("name_id", "cluster_id")
    return found.join(clusters, "name_id", "left").select(
        "name_id", "source", "row_key", "name", "city", "year", "cluster_id")
