"""How trades, people and wording spread: moves between towns, borrowed passages, trade regions; and the codebook."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire import schemas
from quire.functions.categories import TOWN_FILL_COLOURS, canonical_title
from quire.functions.dates import calendar_age, parse_date
from quire.functions.text import ITEM_SEPARATOR, clean_columns, match_key
from quire.operators.graph import connected_components
from quire.operators.ordering import numbered_in_order
from quire.operators.places import with_place_key
from quire.operators.records import dedupe_content, explode_items
from quire.plans.ads import current_ads
from quire.plans.curation import dated_sources
from quire.plans.people import clean_directory, clean_people, marriages_of
from quire.plans.towns import title_counts_by_town, towns_with_top_title
from quire.session import checkpoint_root, run_folder
from quire.sources.store import publish_and_read
from quire.sources.tables import read_table


def town_moves(spark: SparkSession, root: str) -> DataFrame:
    """How many advertisers moved from one town to another, and when.

    A person stands in a town in each year in which all their ads name that one town.
    """
    ads = current_ads(spark, root, ["name_id", "year", "city"])
    items = explode_items(ads.where(F.col("year").isNotNull() & F.col("city").isNotNull()), "name_id")
    placed = with_place_key(items.where(F.col("name_id").isNotNull()), read_table(spark, root, "town_aliases"))
    years = (placed.select("name_id", "year", "place_key").distinct().groupBy("name_id", "year")
             .agg(F.count(F.lit(1)).alias("_towns"), F.min("place_key").alias("to_place")).where(F.col("_towns") == 1))
    before = F.lag("to_place").over(Window.partitionBy("name_id").orderBy("year"))
    moves = years.withColumn("from_place", before).where(F.col("from_place") != F.col("to_place"))
    per_person = moves.groupBy("from_place", "to_place", "name_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("year").alias("first"), F.max("year").alias("last"))
    return per_person.groupBy("from_place", "to_place").agg(
        F.sum("n").alias("n_moves"), F.count(F.lit(1)).alias("n_people"),
        F.min("first").alias("first_year"), F.max("last").alias("last_year"))


def reprinted_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of ad text that recur in several newspapers, with where and when each appeared first.

    Ads transcribed twice count once. Passages are counted per newspaper before
    newspapers are, so a passage that is everywhere stays small.
    """
    ads = current_ads(spark, root, schemas.AD_CONTENT).where(F.col("additional_details").isNotNull())
    distinct = dedupe_content(ads, schemas.AD_CONTENT, "record_id")
    passages = F.transform(F.split("additional_details", ";"), lambda part: match_key(F.translate(part, '"«»', "")))
    found = distinct.select("source_name", "year", F.explode(F.array_distinct(passages)).alias("passage"))
    per_source = (found.where(F.col("passage") != "").groupBy("passage", "source_name")
                  .agg(F.count(F.lit(1)).alias("n"), F.min("year").alias("first"), F.max("year").alias("last")))
    first = F.when(F.col("source_name").isNotNull() & F.col("first").isNotNull(), F.struct("first", "source_name"))
    return (per_source.groupBy("passage")
            .agg(F.sum("n").alias("n_ads"), F.count("source_name").alias("n_sources"), F.min("first").alias("first_year"),
                 F.max("last").alias("last_year"), F.min(first)["source_name"].alias("first_source"))
            .where(F.col("n_sources") >= 2))


def border_links(towns: DataFrame) -> DataFrame:
    """Links (src, dst) between towns (TOWN, geometry, job_title) of one trade that share a border segment.

    A segment joins two different vertices that follow each other in a ring, in either direction.
    """
    rings = towns.select("TOWN", "job_title", F.explode(F.flatten("geometry")).alias("ring"))
    steps = F.expr("transform(sequence(1, greatest(size(ring) - 1, 1)), i -> array_sort(array(get(ring, i - 1), get(ring, i))))")
    segments = (rings.select("TOWN", "job_title", F.explode(steps).alias("segment"))
                .where(F.col("segment")[0] != F.col("segment")[1]).distinct())
    least = F.min("TOWN").over(Window.partitionBy("job_title", "segment"))
    return (segments.select(least.alias("src"), F.col("TOWN").alias("dst"))
            .where(F.col("src") != F.col("dst")).distinct())


def trade_regions_of(towns: DataFrame) -> DataFrame:
    """Contiguous regions of towns (TOWN, geometry, job_title, n) with one most frequent trade."""
    towns = towns.where(F.col("job_title").isNotNull())
    own = towns.select(F.col("TOWN").alias("node"), F.col("TOWN").alias("label"))
    linked = connected_components(border_links(towns), own, label_node=lambda label: label)
    # One row per town of the state: a fixed, small table.
    region = Window.partitionBy("region")
    return (towns.join(linked, F.col("TOWN") == F.col("node"), "left")
            .select(F.col("TOWN").alias("city"), "job_title", F.coalesce("label", "TOWN").alias("region"), "n")
            .select("city", "job_title", "region", F.count(F.lit(1)).over(region).alias("n_towns"),
                    F.sum("n").over(region).alias("n_titles")))


def trade_regions(spark: SparkSession, root: str) -> DataFrame:
    """Regions of neighbouring towns that share their top trade, to show whether job titles were regional."""
    checkpoint_root(spark)
    towns = read_table(spark, root, "towns").select("TOWN", "geometry")
    titled = towns_with_top_title(title_counts_by_town(spark, root), towns)
    return trade_regions_of(titled.withColumnRenamed("city", "TOWN").checkpoint())


def exact_text(name: str, kind: T.DataType) -> Column:
    """A value as text, different for different values in any time zone."""
    value = F.unix_micros(name) if isinstance(kind, T.TimestampType) else F.col(name)
    return value.cast("string")


def describe_columns(table: DataFrame, name: str) -> DataFrame:
    """A row per column of ``table``: how complete, varied and multi-valued it is."""
    fields = table.schema.fields
    cells = table.select(F.posexplode(F.array(*(exact_text(f.name, f.dataType) for f in fields))).alias("_at", "value"))
    values = cells.groupBy("_at", "value").agg(F.count(F.lit(1)).alias("n"))
    given = F.col("value").isNotNull()
    facts = values.groupBy("_at").agg(
        F.sum("n").alias("n_rows"), F.sum(F.when(given, 0).otherwise(F.col("n"))).alias("n_missing"),
        F.count("value").alias("n_distinct"),
        F.sum(F.when(F.contains("value", F.lit(ITEM_SEPARATOR)), F.col("n")).otherwise(0)).alias("n_multi"),
        F.max(F.length("value")).alias("max_length"),
        F.min(F.when(given, F.struct((-F.col("n")).alias("less"), "value"))).alias("top"))
    listed = table.sparkSession.createDataFrame(
        [(name, f.name, i + 1, isinstance(f.dataType, T.StringType)) for i, f in enumerate(fields)],
        "table_name string, column_name string, position int, is_text boolean")

    def count(column: str) -> Column:
        return F.coalesce(column, F.lit(0)).cast("long")

    def text_only(value: Column) -> Column:
        return F.when(F.col("is_text"), value)

    return listed.join(facts, F.col("position") == F.col("_at") + 1, "left").select(
        "table_name", "column_name", "position", count("n_rows").alias("n_rows"), count("n_missing").alias("n_missing"),
        count("n_distinct").alias("n_distinct"), text_only(count("n_multi")).alias("n_multi"),
        text_only(F.col("max_length")).alias("max_length"), text_only(F.col("top.value")).alias("top_value"),
        text_only(-F.col("top.less")).alias("top_n"))


def codebook(spark: SparkSession, root: str) -> DataFrame:
    """The codebook of the transcribed tables, from their cleaned rows."""
    tables = {"ads": current_ads(spark, root, [f.name for f in schemas.ADS.fields])}
    tables |= {name: clean_columns(read_table(spark, root, name)) for name in ("people", "directory_listings", "ad_links")}
    return reduce(DataFrame.unionByName, (describe_columns(table, name) for name, table in tables.items()))


def trade_register_of(ads: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every trade of every in-state ad, numbered by town, trade, name and year; the trades of the map legend come first."""
    items = explode_items(ads.where(F.col("state") == "MA"), "job_title").withColumn("job_title", canonical_title("job_title"))
    legend = F.array_position(F.array(*map(F.lit, TOWN_FILL_COLOURS)), F.col("job_title"))
    rows = (with_place_key(items, aliases).withColumn("_legend", F.when(legend > 0, legend).otherwise(len(TOWN_FILL_COLOURS) + 1))
            .select(F.col("place_key").alias("city"), "job_title", "name", "year", "record_id", "item_index", "_legend"))
    order = [F.asc_nulls_last(c) for c in ("city", "_legend", "job_title", "name", "year", "record_id", "item_index")]
    return numbered_in_order(rows, order).drop("_legend")


def trade_register(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write the register of advertisers for print: its files, read one after another, are in order."""
    ads = current_ads(spark, root, ["name", "job_title", "city", "state", "year"])
    return publish_and_read(trade_register_of(ads, read_table(spark, root, "town_aliases")), output or run_folder(spark, "trade_register"))


# Events of one day are listed in this order.
LIFE_EVENTS = ("birth", "marriage", "first ad", "ad", "directory", "death")


def life_courses_of(people: DataFrame, sources: DataFrame) -> DataFrame:
    """Dated events of every person in order, with the age at each; sources: rows of :func:`dated_sources`.

    A person can have very many ads, so nobody's events are put in order by one task: all
    are numbered together, and each person's numbers then begin at 1.
    """
    own = F.array(*(F.struct(F.lit(event).alias("event"), parse_date(column).alias("event_date")) for event, column in (
        ("birth", "birth_date"), ("first ad", "ad_date"), ("death", "death_date"))))
    none = F.lit(None).cast("long")
    events = (people.select("person_id", F.explode(own).alias("_own")).select("person_id", "_own.event", none.alias("source_key"), "_own.event_date")
              .unionByName(marriages_of(people).select("person_id", F.lit("marriage").alias("event"), F.col("position").cast("long").alias("source_key"),
                                                       F.col("marriage_date_format").alias("event_date")))
              .unionByName(people.select("person_id", "name_id").join(sources, "name_id").select(
                  "person_id", F.col("source").alias("event"), F.col("row_key").alias("source_key"), F.make_date("year", F.lit(1), F.lit(1)).alias("event_date"))))
    order = [F.asc("person_id"), F.asc("event_date"), F.array_position(F.array(*map(F.lit, LIFE_EVENTS)), F.col("event")), F.asc("source_key")]
    numbered = numbered_in_order(events.where(F.col("event_date").isNotNull()), order, "_place")
    firsts = numbered.groupBy("person_id").agg(F.min("_place").alias("_first"))
    births = people.select("person_id", parse_date("birth_date").alias("_born"))
    return (numbered.join(firsts.join(births, "person_id"), "person_id")
            .select("person_id", (F.col("_place") - F.col("_first") + 1).cast("int").alias("position"), "event", "source_key", "event_date",
                    calendar_age("_born", "event_date").alias("age")))


def life_courses(spark: SparkSession, root: str) -> DataFrame:
    """Birth, marriages, ads, listings and death of every researched person, to see which came first."""
    listed = clean_columns(read_table(spark, root, "listing_people"))
    return life_courses_of(clean_people(spark, root), dated_sources(current_ads(spark, root, ["name_id", "year"]), clean_directory(spark, root), listed))
