"""Saved map layers brought up to date after a batch of transcriptions, without making them anew.

Only records with new transcriptions are cleaned, geocoded and compared with their saved
rows. The towns of those records are then counted again from the saved ad points, which
have a row for every in-state ad. Layers are kept in buckets by key: one without changed
rows isn't written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.plans import ads, people, points, towns
from quire.plans.exports import LAYER_AD_COLUMNS, LAYERS, map_layers
from quire.session import checkpoint_root, run_folder
from quire.sources.buckets import BUCKET_ROWS, change_rows, read_buckets, rows_with_keys, save_buckets, saved_table
from quire.sources.tables import read_table

SINCE = dt.datetime(2022, 12, 1, tzinfo=dt.timezone.utc)


def refresh_layer(fresh: DataFrame, touched: DataFrame, table_dir: str) -> dict[str, int]:
    """Brings the saved rows with the keys ``touched`` to the state of ``fresh``; counts rows by what happened to them.

    Rows that differ in lon and lat only stay: these follow from the address and carry noise.
    """
    spark = fresh.sparkSession
    key = saved_table(spark, table_dir)["key"]
    compared = [name for name in fresh.columns if name not in ("lon", "lat")]
    old = rows_with_keys(touched.select(key).distinct(), table_dir).select(*key, F.struct(*compared).alias("_old"))
    pairs = old.join(fresh.select(*key, F.struct(*fresh.columns).alias("_new"), F.struct(*compared).alias("_compared")), key, "full")
    what = (F.when(F.col("_old").isNull(), "n_added").when(F.col("_new").isNull(), "n_removed")
            .when(~F.col("_old").eqNullSafe(F.col("_compared")), "n_changed"))
    different = pairs.withColumn("_what", what).where(F.col("_what").isNotNull()).select(*key, "_new", "_what").checkpoint()
    gone = F.col("_what") == "n_removed"
    change_rows(different.where(~gone).select("_new.*"), different.where(gone).select(key), table_dir)
    return {row["_what"]: row["count"] for row in different.groupBy("_what").count().collect()}


def layers_refresh(spark: SparkSession, root: str, since: dt.datetime = SINCE, output: str | None = None,
                   bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Take the transcriptions from ``since`` on into the layers saved in ``output``.

    Layers that aren't there yet are first made from the earlier transcriptions. Returns per layer how
    many rows it had, how many were added, changed and removed, and how many it has.
    """
    out = output or run_folder(spark, "layers_refresh")
    raw, recent = read_table(spark, root, "ads"), F.col("transcribed_at") >= F.lit(since)
    checkpoint_root(spark)
    if saved_table(spark, f"{out}/person_points") is None:
        for name, rows in map_layers(spark, root, raw.where(~recent), escape=True).items():
            save_buckets(rows, f"{out}/{name}", LAYERS[name][0], bucket_rows)
    before = {name: read_buckets(spark, f"{out}/{name}").count() for name in LAYERS}

    records = raw.where(recent).select("record_id").distinct().checkpoint()
    current = ads.current_ads_of(raw.join(records, "record_id", "left_semi"), LAYER_AD_COLUMNS).checkpoint()
    gazetteer = read_table(spark, root, "gazetteer")
    placed = points.ad_points_of(points.geocoded_ads_of(current, read_table(spark, root, "town_aliases"), gazetteer)).checkpoint()
    town = F.upper("city").alias("city")
    places = rows_with_keys(records, f"{out}/ad_points").select(town).union(placed.select(town)).distinct().checkpoint()
    changes = {"ad_points": refresh_layer(placed, records, f"{out}/ad_points")}

    listed = points.merged_directory_of(current, people.clean_directory(spark, root).where("false"))
    changes["directory_points"] = refresh_layer(
        points.directory_points_of(listed, gazetteer).checkpoint(),
        records.select(F.lit("ad").alias("origin"), F.col("record_id").alias("row_key")), f"{out}/directory_points")

    there = read_buckets(spark, f"{out}/ad_points").withColumn("city", town).join(places, "city", "left_semi")
    numbers = there.groupBy("city").agg(F.count(F.lit(1)).alias("number"))
    titles = ads.titles_of(there).where(F.col("job_title").isNotNull()).groupBy("city", "job_title").agg(F.count(F.lit(1)).alias("n"))
    top = towns.ranked_titles(titles).where(F.col("rank") == 1).drop("rank")
    for name, counted in (("ads_per_town", numbers), ("top_title_per_town", top)):
        shapes = rows_with_keys(places, f"{out}/{name}").select("city", "geometry")
        fresh = shapes.join(counted, "city", "left").select(read_buckets(spark, f"{out}/{name}").columns).checkpoint()
        changes[name] = refresh_layer(fresh, places, f"{out}/{name}")

    # People don't depend on the transcriptions.
    rows = [(name, before[name], *(changes.get(name, {}).get(what, 0) for what in ("n_added", "n_changed", "n_removed")),
             read_buckets(spark, f"{out}/{name}").count()) for name in LAYERS]
    return spark.createDataFrame(rows, "layer string, n_before long, n_added long, n_changed long, n_removed long, n_after long")
