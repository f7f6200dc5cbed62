"""How the trades worked: length of careers, shared and inherited premises, unseen workers, words of each trade."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire import schemas
from quire.functions.categories import canonical_title
from quire.functions.text import clean_columns, match_key, split_items
from quire.operators.places import resolve_alias
from quire.operators.records import dedupe_content, explode_items
from quire.plans.ads import current_ads
from quire.plans.curation import dated_sources
from quire.plans.people import clean_directory
from quire.session import checkpoint_root
from quire.sources.tables import read_table


def career_survival_of(ads: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of how long people stay in a trade, from ads (job_title, name_id, year).

    A career that reaches the last year of all was cut off by the end of the records, not ended.
    Careers are counted by length and last year first; what follows works on these few counts.
    """
    checkpoint_root(ads.sparkSession)
    pairs = (ads.where(F.col("year").isNotNull())
             .select("year", "name_id", F.explode(split_items("job_title")).alias("job_title"))
             .select("year", canonical_title("job_title").alias("job_title"), F.explode(split_items("name_id")).alias("name_id")))
    careers = pairs.groupBy("job_title", "name_id").agg(F.min("year").alias("first"), F.max("year").alias("last"))
    counts = (careers.groupBy("job_title", (F.col("last") - F.col("first")).alias("years"), "last")
              .agg(F.count(F.lit(1)).alias("n")).checkpoint())
    end = counts.agg(F.max("last")).first()[0]
    lengths = counts.groupBy("job_title", "years").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("last") < F.lit(end), F.col("n")).otherwise(0)).alias("n_ended"))
    by_length = Window.partitionBy("job_title").orderBy("years")
    at_least = by_length.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (lengths.withColumn("n_at_risk", F.sum("n").over(at_least)).where(F.col("n_ended") > 0)
            .select("job_title", "years", "n_at_risk", "n_ended",
                    F.product(1 - F.col("n_ended") / F.col("n_at_risk")).over(by_length).alias("survival")))


def career_survival(spark: SparkSession, root: str) -> DataFrame:
    """The share of each trade's advertisers who are still active after so many years."""
    return career_survival_of(current_ads(spark, root, ["job_title", "name_id", "year"]))


def worker_estimates_of(sources: DataFrame) -> DataFrame:
    """Workers per decade, seen or not, by Chapman's estimator; sources: rows of :func:`dated_sources`."""
    decade = (F.col("year") - F.col("year") % 10).cast("int")
    seen = (sources.where(F.col("name_id").isNotNull()).groupBy(decade.alias("decade"), "name_id")
            .agg(*(F.max(F.when(F.col("source") == source, 1).otherwise(0)).alias(f"_{source}") for source in ("ad", "directory"))))
    counts = seen.groupBy("decade").agg(
        F.sum("_ad").alias("n_ads"), F.sum("_directory").alias("n_directories"), F.sum(F.col("_ad") * F.col("_directory")).alias("n_both"))
    ads, directories, both = (F.col(name).cast("double") for name in ("n_ads", "n_directories", "n_both"))
    product = (ads + 1) * (directories + 1)
    return counts.select("decade", "n_ads", "n_directories", "n_both", (product / (both + 1) - 1).alias("estimate"),
                         F.sqrt(product * (ads - both) * (directories - both) / ((both + 1) ** 2 * (both + 2))).alias("std_error"))


def worker_estimates(spark: SparkSession, root: str) -> DataFrame:
    """How many needle workers each decade had, from the overlap of advertisements and directories."""
    return worker_estimates_of(dated_sources(current_ads(spark, root, ["name_id", "year"]), clean_directory(spark, root),
                                             clean_columns(read_table(spark, root, "listing_people"))))


def trade_vocabulary_of(ads: DataFrame) -> DataFrame:
    """How strongly each word marks each trade, from distinct ads (job_title, additional_details).

    The score is the log odds ratio over its standard error, with half an ad added to each count.
    Ads are counted by trade and word at once; a null trade stands for all ads and a null word for all
    ads of the trade, so the texts are read once.
    """
    checkpoint_root(ads.sparkSession)
    every = F.array(F.lit(None).cast("string"))
    words = F.transform(F.regexp_extract_all("additional_details", F.lit(r"[\p{L}\p{M}]+"), F.lit(0)), F.lower)
    titles = F.transform(split_items("job_title"), canonical_title)
    counts = (ads.where(F.col("job_title").isNotNull() & F.col("additional_details").isNotNull())
              .select(F.array_distinct(titles).alias("titles"), F.explode(F.concat(F.array_distinct(words), every)).alias("word"))
              .select(F.explode(F.concat("titles", every)).alias("job_title"), "word")
              .groupBy("job_title", "word").agg(F.count(F.lit(1)).alias("n")).checkpoint())
    in_all = counts.where("job_title IS NULL AND word IS NULL").agg(F.max("n")).first()[0] or 0
    of_word = counts.where("job_title IS NULL AND word IS NOT NULL").select("word", F.col("n").alias("_word"))
    of_title = counts.where("job_title IS NOT NULL AND word IS NULL").select("job_title", F.col("n").alias("_title"))
    n_other = F.col("_word") - F.col("n")
    a, b, c, d = (count + 0.5 for count in (
        F.col("n"), F.col("_title") - F.col("n"), n_other, in_all - F.col("_title") - n_other))
    return (counts.where("job_title IS NOT NULL AND word IS NOT NULL").join(of_word, "word").join(of_title, "job_title")
            .select("job_title", "word", F.col("n").alias("n_title"), n_other.alias("n_other"),
                    (F.log(a * d / (b * c)) / F.sqrt(1 / a + 1 / b + 1 / c + 1 / d)).alias("score")))


def trade_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Words that set each trade's advertisements apart; ads transcribed twice count once."""
    return trade_vocabulary_of(dedupe_content(current_ads(spark, root, schemas.AD_CONTENT), schemas.AD_CONTENT, "record_id"))


def occupants_of(ads: DataFrame, directory: DataFrame, listed: DataFrame, aliases: DataFrame) -> DataFrame:
    """Who stood at which address, and from when to when: street, town, name_id, n_sources, first_year, last_year.

    listed: cleaned (listing_id, name_id). An ad that names a person twice counts once.
    """
    place = ["street", "city", "state", "year", "name_id"]
    named = (explode_items(ads.select("record_id", F.col("address").alias("street"), *place[1:]), "name_id")
             .drop("item_index").distinct().select(place))
    entered = (directory.select("listing_id", F.col("street_address").alias("street"), "city", "state", "year")
               .join(listed.distinct(), "listing_id").select(place))
    known = resolve_alias(named.unionByName(entered).dropna(subset=place), aliases)
    return (known.groupBy(match_key("street").alias("street"), match_key(F.concat_ws(", ", "modern_city", "state")).alias("town"), "name_id")
            .agg(F.count(F.lit(1)).alias("n_sources"), F.min("year").alias("first_year"), F.max("year").alias("last_year")))


def premises_history_of(occupants: DataFrame) -> DataFrame:
    """For each occupant of an address how many others shared it, and who had left it last before.

    An address has at most one row per year in the ordered step, however many people worked
    there. Those who shared a stay are all who came by its end, less those who had left before it began.
    """
    checkpoint_root(occupants.sparkSession)
    occupants = occupants.checkpoint()
    at = ["street", "town"]
    changes = F.array(F.struct(F.col("first_year").alias("year"), F.lit(1).alias("came"), F.lit(None).cast("string").alias("leaver")),
                      F.struct(F.col("last_year").alias("year"), F.lit(0).alias("came"), F.col("name_id").alias("leaver")))
    years = (occupants.select(*at, F.explode(changes).alias("_change")).select(*at, "_change.*").groupBy(*at, "year")
             .agg(F.sum("came").alias("came"), F.count("leaver").alias("left"), F.min("leaver").alias("leaver")))
    upto = Window.partitionBy(*at).orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*at).orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    leaver = F.when(F.col("leaver").isNotNull(), F.struct("year", "leaver"))
    years = years.select(*at, "year", F.sum("came").over(upto).alias("_came"), F.coalesce(F.sum("left").over(before), F.lit(0)).alias("_left"),
                         F.last(leaver, ignorenulls=True).over(before).alias("_before"))
    starts = years.select(*at, F.col("year").alias("first_year"), "_left", "_before")
    ends = years.select(*at, F.col("year").alias("last_year"), "_came")
    return (occupants.join(starts, [*at, "first_year"]).join(ends, [*at, "last_year"])
            .select(*at, "name_id", "n_sources", "first_year", "last_year", (F.col("_came") - F.col("_left") - 1).alias("n_sharing"),
                    F.col("_before.leaver").alias("predecessor"), (F.col("first_year") - F.col("_before.year")).alias("gap_years")))


def premises_history(spark: SparkSession, root: str) -> DataFrame:
    """Who worked at each street address one after another, to see which shops were shared or handed on."""
    return premises_history_of(occupants_of(
        current_ads(spark, root, ["address", "city", "state", "year", "name_id"]), clean_directory(spark, root),
        clean_columns(read_table(spark, root, "listing_people")), read_table(spark, root, "town_aliases")))
