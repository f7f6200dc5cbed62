"""Statistics drawn by the exploratory report and slides: summaries and densities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.categories import MAIN_TRADES
from quire.operators.stats import binned_kernel_density, kernel_density, quantiles
from quire.plans.ads import current_ads, titles_long
from quire.plans.people import clean_people, first_marriages_of, ages_of

# Grid bounds that the age and year charts always show.
AGE_RANGE = (0.0, 60.0)
YEAR_RANGE = (1810.0, 1850.0)

# Accuracy of the approximate medians: rank error at most n / accuracy.
APPROX_ACCURACY = 10_000

def _measures(spark: SparkSession, root: str) -> DataFrame:
    return measures_of(clean_people(spark, root))


def measures_of(people: DataFrame) -> DataFrame:
    """Long table (measure, value) of the three age measures, each row counting once."""
    return stacked_measures(ages_of(people.select("name", "birth_date", "ad_date")), first_marriages_of(people))


def stacked_measures(ages: DataFrame, marriages: DataFrame) -> DataFrame:
    parts = [ages.select(F.lit("age_ad").alias("measure"), F.col("age_ad").alias("value"))]
    for column in ("age_marriage", "diff_ad_marriage"):
        parts.append(marriages.select(F.lit(column).alias("measure"), F.col(column).alias("value")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _summary_row(spark: SparkSession, per_measure: DataFrame) -> DataFrame:
    """Spread per-measure (median, mean) rows into the six-column summary row."""
    names = {"age_ad": "ad_age", "age_marriage": "marriage_age", "diff_ad_marriage": "diff"}
    cols = []
    for measure, short in names.items():
        med = "med_" + short
        mean = "mean_" + ("ad_age" if short == "ad_age" else short)
        cols.append(F.max(F.when(F.col("measure") == measure, F.col("median"))).alias(med))
        cols.append(F.max(F.when(F.col("measure") == measure, F.col("mean"))).alias(mean))
    # A global aggregate always gives one row, nulls for measures without values.
    return per_measure.agg(*cols)


def age_summary(spark: SparkSession, root: str) -> DataFrame:
    """Exact median and mean of age at ad, age at marriage and ad-to-marriage years."""
    return age_summary_of(clean_people(spark, root))


def age_summary_of(people: DataFrame) -> DataFrame:
    return summarize_measures(measures_of(people))


def summarize_measures(values: DataFrame) -> DataFrame:
    """Exact median and mean of each measure, in one row."""
    medians = quantiles(values, "value", [0.5], ["median"], ["measure"])
    means = values.groupBy("measure").agg(F.avg("value").alias("mean"))
    return _summary_row(values.sparkSession, medians.join(means, "measure"))


def approx_age_summary(spark: SparkSession, root: str) -> DataFrame:
    """Approximate medians (rank error under 1% of n) with exact means, in one pass."""
    values = _measures(spark, root)
    per_measure = values.groupBy("measure").agg(
        F.percentile_approx("value", 0.5, APPROX_ACCURACY).alias("median"),
        F.avg("value").alias("mean"))
    return _summary_row(spark, per_measure)


def which_came_first(spark: SparkSession, root: str) -> DataFrame:
    """Married people with both ages, and on which side of age_ad the marriage fell."""
    marriages = first_marriages_of(clean_people(spark, root))
    # A calendar age is finite, and present exactly when both its dates are;
    # filtering on the dates keeps the pushed-down condition small.
    both = marriages.where(F.col("birth_date_format").isNotNull() & F.col("ad_date_format").isNotNull()
                           & F.col("marriage_date_format").isNotNull())
    return both.select("name", "age_ad", "age_marriage",
                       F.signum(F.col("age_marriage") - F.col("age_ad")).cast("int").alias("side"))


def ad_year_density(spark: SparkSession, root: str) -> DataFrame:
    years = current_ads(spark, root, ["year"])
    return kernel_density(years, "year")


def age_ad_density(spark: SparkSession, root: str) -> DataFrame:
    ages = ages_of(clean_people(spark, root).select("name", "birth_date", "ad_date"))
    return kernel_density(ages, "age_ad", lower=AGE_RANGE[0], upper=AGE_RANGE[1])


def binned_density(spark: SparkSession, root: str) -> DataFrame:
    ages = ages_of(clean_people(spark, root).select("name", "birth_date", "ad_date"))
    return binned_kernel_density(ages, "age_ad", lower=AGE_RANGE[0], upper=AGE_RANGE[1])


def marriage_age_density(spark: SparkSession, root: str) -> DataFrame:
    marriages = first_marriages_of(clean_people(spark, root))
    return kernel_density(marriages, "age_marriage", lower=AGE_RANGE[0], upper=AGE_RANGE[1])


def title_year_density(spark: SparkSession, root: str) -> DataFrame:
    """Per-trade year densities for the four main trades on one shared grid."""
    titles = titles_long(spark, root).where(F.col("job_title").isin(*MAIN_TRADES) & F.col("year").isNotNull())
    out = kernel_density(titles.select("job_title", "year"), "year", by=["job_title"],
                         lower=YEAR_RANGE[0], upper=YEAR_RANGE[1])
    return out.select("job_title", "grid_index", "x", "density")


def ages_compared_density(spark: SparkSession, root: str) -> DataFrame:
    """Densities of age at ad and age at marriage among married people, on one grid."""
    marriages = first_marriages_of(clean_people(spark, root))
    long = marriages.select(F.explode(F.array(
        F.struct(F.lit("age_ad").alias("measure"), F.col("age_ad").alias("value")),
        F.struct(F.lit("age_marriage").alias("measure"), F.col("age_marriage").alias("value")))).alias("m"))
    long = long.select("m.measure", "m.value")
    out = kernel_density(long, "value", by=["measure"], lower=AGE_RANGE[0], upper=AGE_RANGE[1])
    return out.select("measure", "grid_index", "x", "density")
