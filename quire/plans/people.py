"""Genealogy and directory jobs: clean loads, partial dates, ages, marriages, links.

"Clean people" are the people rows with every text column trimmed and the
null tokens turned into nulls, plus one imputation: city-directory entries
(ad_id equal to the directory key) without an advertisement date get the
directory year.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.dates import calendar_age, calendar_period, parse_date, parse_partial_date
from quire.functions.text import clean_columns, drop_null_tokens, split_items
from quire.operators.joins import left_join_skew_safe
from quire.operators.records import explode_items, in_list
from quire.plans.ads import current_ads
from quire.session import checkpoint_root, run_folder
from quire.sources.store import publish_and_read
from quire.sources.tables import read_table

# The city-directory entry's advertisement key and the year it stands for.
DIRECTORY_AD_ID = "Harborton1844"
DIRECTORY_AD_YEAR = "1844"


def people_of(raw: DataFrame, directory_ad_id: str = DIRECTORY_AD_ID,
              directory_year: str = DIRECTORY_AD_YEAR) -> DataFrame:
    """Clean people rows; directory entries without an ad date get the directory year."""
    clean = clean_columns(raw)
    fill = F.when(F.col("ad_date").isNull() & (F.col("ad_id") == directory_ad_id), F.lit(directory_year))
    return clean.withColumn("ad_date", F.coalesce(F.col("ad_date"), fill))


def clean_people(spark: SparkSession, root: str) -> DataFrame:
    return people_of(read_table(spark, root, "people"))


def people_load(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write the clean people table, one row per ``person_id``."""
    return publish_and_read(clean_people(spark, root), output or run_folder(spark, "people_load"))


def clean_directory(spark: SparkSession, root: str) -> DataFrame:
    return clean_columns(read_table(spark, root, "directory_listings"))


def directory_load(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write the clean directory table; no listing is dropped or merged."""
    return publish_and_read(clean_directory(spark, root), output or run_folder(spark, "directory_load"))


def ages_of(people: DataFrame) -> DataFrame:
    """Distinct (name, birth_date, ad_date) with parsed dates and age at advertisement."""
    distinct = people.select("name", "birth_date", "ad_date").distinct()
    parsed = distinct.withColumns({"birth_date_format": parse_date("birth_date"),
                                   "ad_date_format": parse_date("ad_date")})
    return parsed.withColumn("age_ad", calendar_age("birth_date_format", "ad_date_format"))


def person_ages(spark: SparkSession, root: str) -> DataFrame:
    return ages_of(clean_people(spark, root).select("name", "birth_date", "ad_date"))


def calendar_periods(spark: SparkSession, root: str) -> DataFrame:
    """Years, months and days from birth to advertisement for every person-age row."""
    ages = person_ages(spark, root)
    return ages.select("name", "birth_date", "ad_date",
                       calendar_period("birth_date_format", "ad_date_format").alias("period"))


def age_at_death(spark: SparkSession, root: str) -> DataFrame:
    people = clean_people(spark, root).select("person_id", "birth_date", "death_date")
    parsed = people.select("person_id", parse_date("birth_date").alias("birth_date_format"),
                           parse_date("death_date").alias("death_date_format"))
    return parsed.withColumn("age_at_death", calendar_age("birth_date_format", "death_date_format"))


def parse_partial_dates(spark: SparkSession, root: str) -> DataFrame:
    """Every partial date of every person with its parsed date and precision."""
    people = clean_people(spark, root)
    fields = ("birth_date", "ad_date", "death_date")
    stacked = people.select("person_id", F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).alias("raw")) for f in fields])).alias("d"))
    parsed = stacked.select("person_id", "d.field", "d.raw", parse_partial_date("d.raw").alias("p"))
    return parsed.select("person_id", "field", "raw", F.col("p.parsed").alias("parsed"),
                         F.col("p.precision").alias("precision"))


def _date_item(items, position) -> F.Column:
    """The date item at a zero-based position; missing, empty or ``NA`` is null."""
    return drop_null_tokens(F.try_element_at(items, position + 1))


def first_marriages_of(people: DataFrame, exclude_names: Sequence[str] = ()) -> DataFrame:
    """First listed spouse and marriage date per married person, with ages.

    Spouse and date lists pair by position; a missing first date drops the row.
    """
    married = people.where(F.col("spouse").isNotNull() & ~in_list("name", exclude_names))
    first = married.select(
        "name", "birth_date", "ad_date",
        F.element_at(split_items("spouse"), 1).alias("spouse"),
        _date_item(split_items("marriage_date"), F.lit(0)).alias("marriage_date"))
    first = first.where(F.col("marriage_date").isNotNull())
    with_ages = first.withColumns({"birth_date_format": parse_date("birth_date"),
                                   "ad_date_format": parse_date("ad_date")})
    with_ages = with_ages.withColumn("age_ad", calendar_age("birth_date_format", "ad_date_format"))
    distinct = with_ages.select("name", "spouse", "marriage_date", "birth_date", "ad_date",
                                "birth_date_format", "ad_date_format", "age_ad").distinct()
    marriage = distinct.withColumn("marriage_date_format", parse_date("marriage_date"))
    return marriage.withColumns({
        "age_marriage": calendar_age("birth_date_format", "marriage_date_format"),
        "diff_ad_marriage": calendar_age("ad_date_format", "marriage_date_format"),
    })


def first_marriages(spark: SparkSession, root: str, exclude_names: Sequence[str] = ()) -> DataFrame:
    return first_marriages_of(clean_people(spark, root), exclude_names)


def marriages_of(people: DataFrame) -> DataFrame:
    """Every listed marriage: spouse paired with the date at the same position."""
    spouses = people.where(F.col("spouse").isNotNull()).select("person_id", "birth_date", "marriage_date",
                            F.posexplode(split_items("spouse")).alias("position", "spouse"))
    paired = spouses.withColumn("marriage_date", _date_item(split_items("marriage_date"), F.col("position")))
    parsed = paired.withColumn("marriage_date_format", parse_date("marriage_date"))
    return parsed.select(
        "person_id", "position", "spouse", "marriage_date", "marriage_date_format",
        calendar_age(parse_date("birth_date"), "marriage_date_format").alias("age_marriage"))


def marriages_all(spark: SparkSession, root: str) -> DataFrame:
    return marriages_of(clean_people(spark, root))


def marriage_pairs_literal(spark: SparkSession, root: str, exclude_names: Sequence[str] = (),
                           exclude_dates: Sequence[str] = ()) -> DataFrame:
    """Every spouse item crossed with every date item of the same person, then pruned.

    Drops spouse items containing ``2nd``, excluded or null names, and
    excluded or null date items. Lists hold a handful of items per cell.
    """
    people = clean_people(spark, root).where(F.col("spouse").isNotNull())
    spouses = people.select("person_id", "name", "marriage_date",
                            F.explode(split_items("spouse")).alias("spouse"))
    dates = F.coalesce(split_items("marriage_date"), F.array(F.lit(None).cast("string")))
    pairs = spouses.select("person_id", "name", "spouse", F.explode(dates).alias("marriage_date"))
    kept = pairs.where(~F.col("spouse").contains("2nd")
                       & F.col("name").isNotNull() & ~in_list("name", exclude_names)
                       & F.col("marriage_date").isNotNull() & ~in_list("marriage_date", exclude_dates))
    return kept.select("person_id", "name", "spouse", "marriage_date")


def address_line(*parts: str) -> F.Column:
    """Non-null parts joined by ``', '``; empty when all are null."""
    return F.concat_ws(", ", *[F.col(p) for p in parts])


def address_lines(spark: SparkSession, root: str) -> DataFrame:
    people = clean_people(spark, root)
    return people.select("person_id", address_line("address", "city", "state").alias("street_address"))


def person_ad_links(spark: SparkSession, root: str) -> DataFrame:
    """Each person with every ad listing their key; people without an ad keep one row."""
    people = clean_people(spark, root).select("person_id", "name_id")
    ads = current_ads(spark, root, ["ad_id", "year", "name_id"])
    items = explode_items(ads, "name_id").where(F.col("name_id").isNotNull())
    # Matches and people without any both need the items: saved once, the ads are read and sorted out once.
    checkpoint_root(spark)
    items = items.select(F.col("name_id").alias("_item"), "record_id", "ad_id", "year").checkpoint()
    return left_join_skew_safe(people, items, people["name_id"] == items["_item"], "name_id", "_item",
                               ["record_id", "ad_id", "year"]).select(
        "person_id", "name_id", "record_id", "ad_id", "year")


def images_of(people: DataFrame, links: DataFrame) -> DataFrame:
    """One row per person and distinct image link through the ad key."""
    # The hot key here sits on the people side (many directory entries share
    # one ad key), which adaptive execution can split in a left join.
    distinct_links = links.select(F.col("ad_id").alias("_link_ad_id"),
                                  F.col("ad_link").alias("ad_image")).distinct()
    joined = people.select("person_id", "ad_id").join(
        distinct_links, F.col("ad_id") == F.col("_link_ad_id"), "left")
    return joined.select("person_id", "ad_id", "ad_image")


def people_with_images(spark: SparkSession, root: str) -> DataFrame:
    return images_of(clean_people(spark, root), read_table(spark, root, "ad_links"))
