"""Town layers: place keys, counts and top trades per town, boundary checks and export.

The town boundary table has one row per town of the state and does not
grow with the records, so it is broadcast where it is the small side.
Records are always aggregated to (city spelling, ...) counts before any
alias lookup or town join, so those joins see one row per spelling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.functions.categories import town_fill
from quire.operators.places import with_place_key
from quire.operators.simplify import simplify_layer
from quire.plans.ads import current_ads, titles_long
from quire.session import run_folder
from quire.sources.store import publish, publish_and_read
from quire.sources.tables import read_table
from quire.sources.wkt import geometry_to_wkt

# The state whose towns the maps show, and the share of vertices kept.
STATE = "MA"
KEEP_SHARE = 0.02


def _in_state(df: DataFrame) -> DataFrame:
    return df.where((F.col("state") == STATE) & F.col("city").isNotNull())


def counts_per_spelling(spark: SparkSession, root: str) -> DataFrame:
    """In-state current ads per city spelling (before any alias)."""
    ads = _in_state(current_ads(spark, root, ["city", "state"]))
    return ads.groupBy("city").agg(F.count(F.lit(1)).alias("n"))


def place_keys(spark: SparkSession, root: str) -> DataFrame:
    """Every in-state city spelling, its town key, and whether a boundary has that key."""
    keyed = with_place_key(counts_per_spelling(spark, root), read_table(spark, root, "town_aliases"))
    towns = F.broadcast(read_table(spark, root, "towns").select(F.col("TOWN").alias("_town")))
    joined = keyed.join(towns, keyed["place_key"] == towns["_town"], "left")
    return joined.select("city", "place_key", F.col("_town").isNotNull().alias("matched"), "n")


def counts_per_key_of(ads: DataFrame, aliases: DataFrame) -> DataFrame:
    """In-state ads per town key, counted per spelling first so the alias lookup sees few rows."""
    per_spelling = _in_state(ads).groupBy("city").agg(F.count(F.lit(1)).alias("n"))
    keyed = with_place_key(per_spelling, aliases)
    return keyed.groupBy("place_key").agg(F.sum("n").alias("number"))


def counts_per_key(spark: SparkSession, root: str) -> DataFrame:
    return counts_per_key_of(current_ads(spark, root, ["city", "state"]), read_table(spark, root, "town_aliases"))


def town_counts_of(spark: SparkSession, root: str) -> DataFrame:
    """Every town with its ad count (null when none), without geometry."""
    towns = read_table(spark, root, "towns").select("TOWN")
    counts = counts_per_key(spark, root)
    joined = towns.join(counts, towns["TOWN"] == counts["place_key"], "left")
    return joined.select(F.col("TOWN").alias("city"), F.col("number").cast("long").alias("number"))


def ads_per_town_of(ads: DataFrame, aliases: DataFrame, towns: DataFrame) -> DataFrame:
    """Every town, its in-state ad count or null, and its boundary."""
    counts = counts_per_key_of(ads, aliases)
    towns = towns.select("TOWN", "geometry")
    joined = towns.join(counts, towns["TOWN"] == counts["place_key"], "left")
    return joined.select(F.col("TOWN").alias("city"), F.col("number").cast("long").alias("number"), "geometry")


def ads_per_town(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write the town count layer: every town, its ad count or null, its boundary."""
    layer = ads_per_town_of(current_ads(spark, root, ["city", "state"]), read_table(spark, root, "town_aliases"),
                            read_table(spark, root, "towns"))
    return publish_and_read(layer, output or run_folder(spark, "ads_per_town"))


def town_count_scale(spark: SparkSession, root: str) -> DataFrame:
    """Position of each town's count between the smallest and largest, for a gradient."""
    return count_scale_of(town_counts_of(spark, root))


def count_scale_of(counts: DataFrame) -> DataFrame:
    """Add ``position`` in [0, 1] to (city, number) rows; null numbers stay null."""
    # One row per town of the state: a fixed, small table.
    whole = Window.partitionBy()
    lo, hi = F.min("number").over(whole), F.max("number").over(whole)
    position = F.when(hi == lo, F.lit(0.5)).otherwise((F.col("number") - lo) / (hi - lo))
    return counts.select("city", "number",
                         F.when(F.col("number").isNotNull(), position).alias("position"))


def title_counts_of(titles: DataFrame, aliases: DataFrame) -> DataFrame:
    """Canonical trade rows per in-state town key and trade, from title rows."""
    titles = _in_state(titles).where(F.col("job_title").isNotNull())
    per_spelling = titles.groupBy("city", "job_title").agg(F.count(F.lit(1)).alias("n"))
    keyed = with_place_key(per_spelling, aliases)
    return (keyed.groupBy(F.col("place_key").alias("city"), "job_title")
                 .agg(F.sum("n").cast("long").alias("n")))


def title_counts_by_town(spark: SparkSession, root: str) -> DataFrame:
    """Canonical trade rows per in-state town key and trade."""
    return title_counts_of(titles_long(spark, root), read_table(spark, root, "town_aliases"))


def ranked_titles(counts: DataFrame) -> DataFrame:
    """Rank within each town key: count descending, then title by code point."""
    order = Window.partitionBy("city").orderBy(F.desc("n"), F.asc("job_title"))
    return counts.withColumn("rank", F.row_number().over(order).cast("int"))


def title_rank_by_town(spark: SparkSession, root: str) -> DataFrame:
    """Rank of each trade within its town key: count descending, then title by code point."""
    return ranked_titles(title_counts_by_town(spark, root))


def towns_with_top_title(counts: DataFrame, towns: DataFrame) -> DataFrame:
    """Each town row with its single most frequent trade and count (null when none)."""
    top = ranked_titles(counts).where(F.col("rank") == 1).select(F.col("city").alias("_key"), "job_title", "n")
    joined = towns.join(top, towns["TOWN"] == top["_key"], "left")
    return joined.drop("_key").withColumnRenamed("TOWN", "city")


def _towns_with_top_title(spark: SparkSession, root: str, towns: DataFrame) -> DataFrame:
    return towns_with_top_title(title_counts_by_town(spark, root), towns)


def simplified_towns(spark: SparkSession, root: str, keep: float = KEEP_SHARE,
                     output: str | None = None) -> DataFrame:
    """Write the town layer simplified to about ``keep`` of its vertices, borders kept shared."""
    towns = read_table(spark, root, "towns")
    return publish_and_read(simplify_layer(towns, keep), output or run_folder(spark, "simplified_towns"))


def top_title_per_town(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write the town title layer: each town's top trade and count, with simplified boundary."""
    simplified = simplified_towns(spark, root).select("TOWN", "geometry")
    layer = _towns_with_top_title(spark, root, simplified).select("city", "job_title", "n", "geometry")
    return publish_and_read(layer, output or run_folder(spark, "top_title_per_town"))


def town_fill_classes(spark: SparkSession, root: str) -> DataFrame:
    """Fill colour of each town on the top-trade map; white when it has no listed trade."""
    towns = read_table(spark, root, "towns").select("TOWN")
    layer = _towns_with_top_title(spark, root, towns)
    return layer.select("city", "job_title", town_fill("job_title").alias("fill"))


_FINITE_VERTEX = "v -> coalesce(abs(v.x) < double('inf') AND abs(v.y) < double('inf'), false)"


def validated_towns(towns: DataFrame) -> DataFrame:
    """Towns with size counts and the first reason they are invalid (null when valid)."""
    g = F.col("geometry")

    def fails(test: F.Column) -> F.Column:
        """A test that a null part, ring or coordinate leaves open has failed."""
        return ~F.coalesce(test, F.lit(False))

    reason = (F.when(fails(F.size(g) >= 1), F.lit("no parts"))
               .when(fails(F.forall(g, lambda part: F.coalesce(F.size(part) >= 1, F.lit(False)))),
                     F.lit("part without rings"))
               .when(fails(F.forall(g, lambda part: F.forall(part, lambda ring: F.coalesce(F.size(ring) >= 4, F.lit(False))))),
                     F.lit("ring with fewer than 4 vertices"))
               .when(fails(F.expr(f"forall(geometry, p -> forall(p, r -> forall(r, {_FINITE_VERTEX})))")),
                     F.lit("non-finite coordinate"))
               .when(fails(F.forall(g, lambda part: F.forall(part, lambda ring: ring[0] == F.element_at(ring, -1)))),
                     F.lit("ring not closed")))
    n_rings = F.aggregate(g, F.lit(0), lambda acc, part: acc + F.size(part))
    n_vertices = F.aggregate(g, F.lit(0).cast("long"), lambda acc, part: acc + F.aggregate(
        part, F.lit(0).cast("long"), lambda a, ring: a + F.size(ring)))
    return towns.select("TOWN", "geometry", "crs", F.size(g).cast("int").alias("n_parts"),
                        n_rings.cast("int").alias("n_rings"), n_vertices.alias("n_vertices"),
                        reason.alias("reason"))


def towns_load(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write valid towns with their size counts; invalid towns go to a quarantine table."""
    checked = validated_towns(read_table(spark, root, "towns"))
    out = output or run_folder(spark, "towns_load")
    publish(checked.where(F.col("reason").isNotNull()).select("TOWN", "crs", "reason"), f"{out}/quarantine")
    valid = checked.where(F.col("reason").isNull()).drop("reason")
    return publish_and_read(valid, f"{out}/towns")


def towns_wkt_export(spark: SparkSession, root: str) -> DataFrame:
    """Town boundaries as MULTIPOLYGON well-known text, round-trip safe."""
    towns = read_table(spark, root, "towns")
    return towns.select("TOWN", "crs", geometry_to_wkt("geometry").alias("wkt"))



def town_decade_counts(spark: SparkSession, root: str) -> DataFrame:
    """In-state current ads per town key and decade, for small-multiple maps over time."""
    ads = _in_state(current_ads(spark, root, ["city", "state", "year"])).where(F.col("year").isNotNull())
    decade = (F.col("year") - F.col("year") % 10).cast("int")
    per_spelling = ads.groupBy("city", decade.alias("decade")).agg(F.count(F.lit(1)).alias("n"))
    keyed = with_place_key(per_spelling, read_table(spark, root, "town_aliases"))
    return keyed.groupBy(F.col("place_key").alias("city"), "decade").agg(F.sum("n").cast("long").alias("n"))
