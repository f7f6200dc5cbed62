"""Advertisement jobs: current records, splits, identity patches, frequencies, audits.

"Current ads" are, per ``record_id``, the transcription with the latest
``transcribed_at``, with every text column trimmed and the null tokens
(``''``, ``'NA'``) turned into nulls. Every job here starts from them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire import schemas
from quire.functions.categories import canonical_title, marker_colour
from quire.functions.text import clean_columns, trim_space
from quire.operators.places import with_place_key
from quire.operators.records import dedupe_content, explode_items, latest_per_key, split_repeated
from quire.session import run_folder
from quire.sources.store import publish_and_read
from quire.sources.tables import read_table


def current_ads_of(raw: DataFrame, columns: Sequence[str] | None = None, split: bool = False) -> DataFrame:
    """Current, cleaned ads from raw transcriptions, limited to ``columns``.

    Only the wanted columns (plus the key and time) enter the aggregate, so
    the Parquet scan reads just those. With ``split``, records that were transcribed
    once don't enter it; that takes a pass over the keys, which pays for many columns.
    """
    wanted = list(columns) if columns is not None else raw.columns
    keep = list(dict.fromkeys(["record_id", *wanted, "transcribed_at"]))
    single, repeated = split_repeated(raw.select(*keep), "record_id") if split else (None, raw.select(*keep))
    latest = latest_per_key(repeated, "record_id", "transcribed_at")
    latest = latest if single is None else single.select(*keep).unionByName(latest)
    text = [c for c in latest.columns if c in schemas.text_columns(schemas.ADS)]
    return clean_columns(latest, text).select(*dict.fromkeys(["record_id", *wanted]))


def current_ads(spark: SparkSession, root: str, columns: Sequence[str] | None = None) -> DataFrame:
    return current_ads_of(read_table(spark, root, "ads"), columns)


def ads_load(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write the clean table of current ads, one row per ``record_id``.

    Running it on its own output gives the same rows.
    """
    clean = current_ads_of(read_table(spark, root, "ads"), [f.name for f in schemas.ADS.fields], split=True)
    return publish_and_read(clean, output or run_folder(spark, "ads_load"))


def titles_of(ads: DataFrame) -> DataFrame:
    """One row per ad and listed trade, variants collapsed to canonical names."""
    items = explode_items(ads.select("record_id", "job_title", "city", "state", "year"), "job_title")
    return items.select("record_id", "item_index", canonical_title("job_title").alias("job_title"),
                        "city", "state", "year")


def titles_long(spark: SparkSession, root: str) -> DataFrame:
    return titles_of(current_ads(spark, root, ["job_title", "city", "state", "year"]))


def name_id_items(spark: SparkSession, root: str) -> DataFrame:
    """The link table between ads and people: one row per listed person key."""
    ads = current_ads(spark, root, ["name_id"])
    return explode_items(ads, "name_id").select("record_id", "item_index", "name_id")


def title_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Rows per canonical trade (null is its own category), behind the trade bar chart."""
    return titles_long(spark, root).groupBy("job_title").agg(F.count(F.lit(1)).alias("n"))


def city_frequency(spark: SparkSession, root: str) -> DataFrame:
    """In-state ads per city exactly as written, behind the city bar chart."""
    ads = current_ads(spark, root, ["city", "state"])
    return (ads.where((F.col("state") == "MA") & F.col("city").isNotNull())
               .groupBy("city").agg(F.count(F.lit(1)).alias("n")))


def ads_by_decade_title(spark: SparkSession, root: str) -> DataFrame:
    """Canonical trade rows per decade, to show how trades rose and fell."""
    titles = titles_long(spark, root).where(F.col("year").isNotNull())
    decade = (F.col("year") - F.col("year") % 10).cast("int")
    return titles.groupBy(decade.alias("decade"), "job_title").agg(F.count(F.lit(1)).alias("n"))


def marker_classes(spark: SparkSession, root: str) -> DataFrame:
    """Marker colour class of each raw job title string, with its ad count."""
    ads = current_ads(spark, root, ["job_title"])
    counts = ads.groupBy("job_title").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("job_title", "n", marker_colour("job_title").alias("fill_color"))


def dedupe_ads(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Collapse ads transcribed under several record ids into one row per content."""
    ads = current_ads(spark, root, [f.name for f in schemas.ADS.fields])
    deduped = dedupe_content(ads, schemas.AD_CONTENT, "record_id")
    result = deduped.select("first_record_id", "n_records", *schemas.AD_CONTENT)
    return publish_and_read(result, output or run_folder(spark, "dedupe_ads"))


def winning_patches(patches: DataFrame) -> DataFrame:
    """The latest patch per trimmed name; equal times go to the greater ``patch_id``."""
    trimmed = patches.withColumn("name", trim_space("name"))
    best = trimmed.groupBy("name").agg(
        F.max_by(F.struct("patch_id", "name_id", "issued_at"),
                 F.struct("issued_at", "patch_id")).alias("w"))
    return best.select(F.col("w.patch_id").alias("patch_id"), "name",
                       F.col("w.name_id").alias("name_id"), F.col("w.issued_at").alias("issued_at"))


def patched_keys(ads: DataFrame, patches: DataFrame) -> DataFrame:
    """``ads`` with the person key of a winning patch where the cleaned name equals its name exactly; adds ``patched``."""
    winners = winning_patches(patches).select(F.col("name").alias("_patch_name"),
                                              F.col("name_id").alias("_patch_name_id"))
    joined = ads.join(winners, ads["name"] == winners["_patch_name"], "left")
    patched = F.col("_patch_name").isNotNull()
    return joined.withColumns({
        "name_id": F.when(patched, F.col("_patch_name_id")).otherwise(F.col("name_id")),
        "patched": patched}).drop("_patch_name", "_patch_name_id")


def apply_patches(ads: DataFrame, patches: DataFrame) -> DataFrame:
    """Person keys of ads after the manual patches."""
    return patched_keys(ads, patches).select("record_id", "name", "name_id", "patched")


def identity_patch_merge(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write current ads with person keys from the manual identity patches."""
    ads = current_ads(spark, root, ["name", "name_id"])
    result = apply_patches(ads, read_table(spark, root, "identity_patches"))
    return publish_and_read(result, output or run_folder(spark, "identity_patch_merge"))


def unmatched_patches(spark: SparkSession, root: str) -> DataFrame:
    """Winning patches whose name matches no current ad, for curators to fix."""
    return unmatched_patches_of(current_ads(spark, root, ["name"]), read_table(spark, root, "identity_patches"))


def unmatched_patches_of(ads: DataFrame, patches: DataFrame) -> DataFrame:
    names = ads.where(F.col("name").isNotNull()).select("name").distinct()
    return winning_patches(patches).join(names, "name", "left_anti").select("patch_id", "name", "name_id", "issued_at")


def ad_link_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per image-link ad_id: its rows, its distinct links and the current ads that carry it."""
    return ad_link_audit_of(current_ads(spark, root, ["ad_id"]), read_table(spark, root, "ad_links"))


def ad_link_audit_of(ads: DataFrame, links: DataFrame) -> DataFrame:
    per_link = links.groupBy("ad_id").agg(F.count(F.lit(1)).alias("n_rows"),
                                          F.countDistinct("ad_link").alias("n_links"))
    per_ad = ads.where(F.col("ad_id").isNotNull()).groupBy("ad_id").agg(F.count(F.lit(1)).alias("n_ads"))
    joined = per_link.join(per_ad, "ad_id", "left")
    return joined.select("ad_id", "n_rows", "n_links", F.coalesce("n_ads", F.lit(0)).alias("n_ads"))


def career_spans(spark: SparkSession, root: str) -> DataFrame:
    """Per person key: ads, first and last year, and towns advertised in."""
    ads = current_ads(spark, root, ["name_id", "year", "city"])
    items = explode_items(ads, "name_id").where(F.col("name_id").isNotNull())
    keyed = with_place_key(items, read_table(spark, root, "town_aliases"))
    return keyed.groupBy("name_id").agg(
        F.countDistinct("record_id").alias("n_ads"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.countDistinct("place_key").alias("n_towns"))


def csv_export(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write the clean current ads as a CSV folder (header, NA for nulls); return the rows unchanged."""
    from quire.sources.csv import write_csv

    clean = current_ads(spark, root, [f.name for f in schemas.ADS.fields])
    return write_csv(clean, output or run_folder(spark, "csv_export"))


def title_variants(spark: SparkSession, root: str) -> DataFrame:
    """Every raw trade spelling of the current ads with its canonical trade and row count.

    Curators use it to see which spellings the variant table does not yet collapse.
    """
    ads = current_ads(spark, root, ["job_title"])
    items = explode_items(ads, "job_title").where(F.col("job_title").isNotNull())
    counts = items.groupBy(F.col("job_title").alias("raw_title")).agg(F.count(F.lit(1)).alias("n"))
    return counts.select("raw_title", canonical_title("raw_title").alias("job_title"), "n")
