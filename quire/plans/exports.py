"""The map-ready layers as CSV folders, for tools outside the cluster.

Geometry is written as well-known text and popups as plain text, without HTML
escaping: who puts them into a page must escape them there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.plans import ads, people, points, towns
from quire.session import checkpoint_root, job_folder
from quire.sources.csv import read_csv_text, write_csv
from quire.sources.store import POINTER, replace_text
from quire.sources.tables import read_table
from quire.sources.wkt import geometry_to_wkt

# Key columns, label and popup column of each layer.
LAYERS = {
    "ads_per_town": (["city"], "number", None),
    "top_title_per_town": (["city"], "job_title", None),
    "directory_points": (["origin", "row_key"], "job_title", "popup"),
    "ad_points": (["record_id"], "job_title", "ma_popup"),
    "person_points": (["person_id", "ad_image"], "name", "genealogy_popup"),
}

# What the layers need to know of an ad.
LAYER_AD_COLUMNS = sorted({*points.AD_POINT_COLUMNS, "address"})


def map_layers(spark: SparkSession, root: str, transcribed: DataFrame | None = None, escape: bool = False) -> dict[str, DataFrame]:
    """The five layers, derived from ads that are cleaned once; transcribed: raw ads, all of the table unless given."""
    raw = read_table(spark, root, "ads") if transcribed is None else transcribed
    checkpoint_root(spark)
    current = ads.current_ads_of(raw, LAYER_AD_COLUMNS, split=True).checkpoint(eager=True)
    aliases, gazetteer = read_table(spark, root, "town_aliases"), read_table(spark, root, "gazetteer")
    shapes = towns.simplified_towns(spark, root).select("TOWN", "geometry")
    titled = towns.towns_with_top_title(towns.title_counts_of(ads.titles_of(current), aliases), shapes)
    merged = points.merged_directory_of(current, people.clean_directory(spark, root))
    placed = points.people_to_place(spark, root)
    return {
        "ads_per_town": towns.ads_per_town_of(current, aliases, read_table(spark, root, "towns")),
        "top_title_per_town": titled.select("city", "job_title", "n", "geometry"),
        "directory_points": points.directory_points_of(merged, gazetteer, escape=escape),
        "ad_points": points.ad_points_of(points.geocoded_ads_of(current, aliases, gazetteer), escape=escape),
        "person_points": points.person_points_of(placed, gazetteer, escape=escape),
    }


def layers_csv_export(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write each layer as a CSV folder and return what the folders hold.

    Each export is a new folder; a pointer file beside it names the current one and
    is replaced last. Returns layer, row_key (key values joined by ``|``), label,
    popup, lon, lat and wkt.
    """
    output = output or job_folder(spark, "layers_csv_export", root)
    parts = []
    for name, layer in map_layers(spark, root).items():
        if "geometry" in layer.columns:
            layer = layer.withColumn("geometry", geometry_to_wkt("geometry"))
        folder = f"{output}/{name}/v-{uuid.uuid4().hex}"
        write_csv(layer, folder)
        replace_text(spark, f"{output}/{name}/{POINTER}", folder)
        schema = T.StructType([T.StructField(c, T.StringType()) for c in layer.columns])
        back = read_csv_text(spark, folder, schema)
        keys, label, popup = LAYERS[name]
        place = [F.col(c).cast("double") if c in layer.columns else F.lit(None).cast("double") for c in ("lon", "lat")]
        parts.append(back.select(
            F.lit(name).alias("layer"), F.concat_ws("|", *keys).alias("row_key"), F.col(label).alias("label"),
            (F.col(popup) if popup else F.lit(None).cast("string")).alias("popup"), place[0].alias("lon"),
            place[1].alias("lat"), (F.col("geometry") if "geometry" in layer.columns else F.lit(None).cast("string")).alias("wkt")))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
