"""End-to-end runs: the cleaning job, the map layers and the report statistics.

Each written output is published as a new version behind a pointer (see
:mod:`quire.sources.store`), so a rerun, including one after a stop
part-way, replaces every output completely and never mixes two runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.categories import MAIN_TRADES, town_fill
from quire.functions.text import clean_columns
from quire.plans import ads, curation, identity, people, points, reports, towns
from quire.operators.simplify import simplify_layer
from quire.operators.stats import kernel_density
from quire.session import checkpoint_root
from quire.sources.store import publish, publish_and_read, read_published
from quire.sources.tables import read_table


def _output_root(spark: SparkSession, job: str, output_root: str | None) -> str:
    return output_root or f"{checkpoint_root(spark)}/quire/{job}/current"


def _counts(spark: SparkSession, root: str, names: list[str]) -> DataFrame:
    rows = [(name, read_published(spark, f"{root}/{name}").count()) for name in names]
    return spark.createDataFrame(rows, "output string, row_count bigint")


def cleaning_run(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Load and clean all inputs, apply identity patches, and write the five map-ready outputs.

    Every input is loaded and cleaned once; the outputs are derived from the
    published clean tables, not from the raw rows again. Returns one row per
    written output with its row count. Reruns publish fresh versions of
    every table under ``output_root``.
    """
    out = _output_root(spark, "cleaning_run", output_root)
    clean_ads = ads.ads_load(spark, root, f"{out}/clean_ads")
    clean_people = people.people_load(spark, root, f"{out}/clean_people")
    clean_directory = people.directory_load(spark, root, f"{out}/clean_directory")
    valid_towns = towns.towns_load(spark, root, f"{out}/towns")
    patches = read_table(spark, root, "identity_patches")
    publish(ads.apply_patches(clean_ads.select("record_id", "name", "name_id"), patches), f"{out}/patched_ads")
    aliases = read_table(spark, root, "town_aliases")
    gazetteer = read_table(spark, root, "gazetteer")

    publish(towns.ads_per_town_of(clean_ads, aliases, valid_towns), f"{out}/ads_per_town")
    simplified = publish_and_read(simplify_layer(valid_towns.select("TOWN", "geometry", "crs"), towns.KEEP_SHARE),
                                  f"{out}/simplified_towns")
    counts = towns.title_counts_of(ads.titles_of(clean_ads), aliases)
    title_layer = towns.towns_with_top_title(counts, simplified.select("TOWN", "geometry"))
    publish(title_layer.select("city", "job_title", "n", "geometry"), f"{out}/top_title_per_town")
    merged = points.merged_directory_of(clean_ads, clean_directory)
    publish(points.directory_points_of(merged, gazetteer), f"{out}/directory_points")
    publish(points.ad_points_of(points.geocoded_ads_of(clean_ads, aliases, gazetteer)), f"{out}/ad_points")
    placed = points.people_to_place_of(clean_people, read_table(spark, root, "ad_links"))
    publish(points.person_points_of(placed, gazetteer), f"{out}/person_points")
    # The age tables are derived for the report but not written.
    reports.age_summary_of(clean_people).collect()
    return _counts(spark, out, ["ads_per_town", "top_title_per_town", "directory_points",
                                "ad_points", "person_points"])


def curation_run(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Write the seven review lists about identities, places and corrections.

    Every input is loaded and cleaned once; the lists are derived from the published
    clean tables. Returns one row per list with its row count.
    """
    out = _output_root(spark, "curation_run", output_root)
    clean_ads = ads.ads_load(spark, root, f"{out}/clean_ads")
    clean_people = people.people_load(spark, root, f"{out}/clean_people")
    clean_directory = people.directory_load(spark, root, f"{out}/clean_directory")
    listed = clean_columns(read_table(spark, root, "listing_people"))
    patches, aliases = read_table(spark, root, "identity_patches"), read_table(spark, root, "town_aliases")
    lists = {
        "person_sources": identity.person_sources_of(clean_ads, clean_people, clean_directory, listed),
        "patch_suggestions": curation.patch_suggestions_of(clean_ads, clean_people, patches, aliases),
        "impossible_links": curation.impossible_links_of(clean_ads, clean_people, clean_directory, listed),
        "unmatched_patches": ads.unmatched_patches_of(clean_ads, patches),
        "ad_link_audit": ads.ad_link_audit_of(clean_ads, read_table(spark, root, "ad_links")),
        "geocode_review": curation.geocode_review_of(clean_ads, clean_people, clean_directory, aliases,
                                                     read_table(spark, root, "gazetteer")),
        "correction_log": curation.corrections_of(read_table(spark, root, "ads")),
    }
    for name, rows in lists.items():
        publish(rows, f"{out}/{name}")
    return _counts(spark, out, list(lists))


def map_layers_run(spark: SparkSession, root: str, output_root: str | None = None) -> DataFrame:
    """Write every map layer: simplified town layers with fills and scales, and three marker tables.

    Current ads, clean people and the clean directory are derived once and
    checkpointed; every layer reads them. Returns one row per layer with its
    row count.
    """
    out = _output_root(spark, "map_layers_run", output_root)
    checkpoint_root(spark)
    current = ads.current_ads(spark, root, sorted({*points.AD_POINT_COLUMNS, "address"})).checkpoint(eager=True)
    clean_people = people.clean_people(spark, root).checkpoint(eager=True)
    listings = read_table(spark, root, "directory_listings")
    clean_directory = clean_columns(listings.where(F.col("city").contains(points.DIRECTORY_CITY)))
    aliases = read_table(spark, root, "town_aliases")
    gazetteer = read_table(spark, root, "gazetteer")
    town_rows = read_table(spark, root, "towns")

    simplified = towns.simplified_towns(spark, root, output=f"{out}/simplified_towns")
    geometry = simplified.select("TOWN", "geometry")
    per_town = towns.ads_per_town_of(current, aliases, town_rows).select("city", "number")
    count_layer = towns.count_scale_of(per_town).join(geometry, F.col("city") == F.col("TOWN")).drop("TOWN")
    publish(count_layer, f"{out}/town_count_layer")
    counts = towns.title_counts_of(ads.titles_of(current), aliases)
    title_layer = towns.towns_with_top_title(counts, geometry)
    publish(title_layer.select("city", "job_title", "n", town_fill("job_title").alias("fill"), "geometry"),
            f"{out}/town_title_layer")
    ad_rows = points.ad_points_of(points.geocoded_ads_of(current, aliases, gazetteer))
    publish(points.ad_markers_of(ad_rows), f"{out}/ad_markers")
    publish(points.extent_of(points.drawable(ad_rows)), f"{out}/ad_extent")
    merged = points.merged_directory_of(current, clean_directory)
    publish(points.directory_markers_of(points.directory_points_of(merged, gazetteer)), f"{out}/directory_markers")
    placed = points.people_to_place_of(clean_people, read_table(spark, root, "ad_links"))
    publish(points.person_markers_of(points.person_points_of(placed, gazetteer)), f"{out}/person_markers")
    return _counts(spark, out, ["simplified_towns", "town_count_layer", "town_title_layer",
                                "ad_markers", "directory_markers", "person_markers", "ad_extent"])


def _frequency(df: DataFrame, name: str, category: str, count: str) -> DataFrame:
    return df.select(F.lit(name).alias("statistic"), F.col(category).cast("string").alias("category"),
                     F.lit(None).cast("int").alias("grid_index"), F.lit(None).cast("double").alias("x"),
                     F.col(count).cast("double").alias("value"))


def _density(df: DataFrame, name: str, category: str | None) -> DataFrame:
    cat = F.col(category) if category else F.lit(None).cast("string")
    return df.select(F.lit(name).alias("statistic"), cat.alias("category"), "grid_index", "x",
                     F.col("density").alias("value"))


def report_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Every statistic the exploratory report and slides draw, as one long table.

    Columns: statistic, category, grid_index, x, value. Frequencies carry a
    category and a count; densities a grid point and a density; the age
    summary one row per summary column; the age comparison the count of
    married people on each side. The shared inputs (current ads' titles,
    clean people, ages, first marriages) are derived once and checkpointed
    to the shared folder, and every statistic reads them.
    """
    checkpoint_root(spark)
    current = ads.current_ads(spark, root, ["job_title", "city", "state", "year"]).checkpoint(eager=True)
    titles = ads.titles_of(current).checkpoint(eager=True)
    clean = people.clean_people(spark, root).checkpoint(eager=True)
    ages = people.ages_of(clean.select("name", "birth_date", "ad_date")).checkpoint(eager=True)
    marriages = people.first_marriages_of(clean).checkpoint(eager=True)

    title_counts = titles.groupBy("job_title").agg(F.count(F.lit(1)).alias("n"))
    in_state = current.where((F.col("state") == "MA") & F.col("city").isNotNull())
    city_counts = in_state.groupBy("city").agg(F.count(F.lit(1)).alias("n"))
    main = titles.where(F.col("job_title").isin(*MAIN_TRADES) & F.col("year").isNotNull())
    compared = marriages.select(F.explode(F.array(
        F.struct(F.lit("age_ad").alias("measure"), F.col("age_ad").alias("value")),
        F.struct(F.lit("age_marriage").alias("measure"), F.col("age_marriage").alias("value")))).alias("m"))
    both = marriages.where(F.col("age_ad").isNotNull() & F.col("age_marriage").isNotNull())
    sides = both.groupBy(F.signum(F.col("age_marriage") - F.col("age_ad")).cast("int").alias("side")) \
        .agg(F.count(F.lit(1)).alias("n"))
    age, years = reports.AGE_RANGE, reports.YEAR_RANGE
    parts = [
        _frequency(title_counts, "title_frequency", "job_title", "n"),
        _frequency(city_counts, "city_frequency", "city", "n"),
        _density(kernel_density(current.select("year"), "year"), "ad_year_density", None),
        _density(kernel_density(ages, "age_ad", lower=age[0], upper=age[1]), "age_ad_density", None),
        _density(kernel_density(marriages, "age_marriage", lower=age[0], upper=age[1]),
                 "marriage_age_density", None),
        _density(kernel_density(main.select("job_title", "year"), "year", by=["job_title"],
                                lower=years[0], upper=years[1]), "title_year_density", "job_title"),
        _density(kernel_density(compared.select("m.measure", "m.value"), "value", by=["measure"],
                                lower=age[0], upper=age[1]), "ages_compared_density", "measure"),
        _frequency(sides, "which_came_first", "side", "n"),
    ]
    summary = reports.summarize_measures(reports.stacked_measures(ages, marriages))
    parts.append(summary.select(F.explode(F.array(*[
        F.struct(F.lit("age_summary").alias("statistic"), F.lit(c).alias("category"),
                 F.lit(None).cast("int").alias("grid_index"), F.lit(None).cast("double").alias("x"),
                 F.col(c).alias("value")) for c in summary.columns])).alias("s")).select("s.*"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
