"""Continuous ingest of ad transcriptions with Structured Streaming.

A record may arrive again, corrected or late. Each micro-batch writes its latest
version per record into a folder named by the batch id, overwritten on replay, so
a restart neither loses nor doubles rows. The batches are then merged into a table
with one row per record, that with the greatest ``transcribed_at``.

:func:`ads_stream_ingest` keeps the clean ads this way. :func:`town_counts_stream`
and :func:`title_counts_stream` keep what each record adds to the counts, so a
correction takes the place of what it corrects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire import schemas
from quire.functions.categories import canonical_title
from quire.functions.text import clean_columns, clean_text, split_items
from quire.operators.places import with_place_key
from quire.operators.records import latest_per_key
from quire.session import checkpoint_root, job_folder
from quire.sources.buckets import change_rows, read_buckets, rows_with_keys, save_buckets, saved_table
from quire.sources.store import exists, read_text, replace_text
from quire.sources.tables import read_table, table_path

STATE = "MA"
# Beside a table: the last batch that it holds.
MERGED = "_MERGED"
_CONTRIBUTIONS = T.StructType([
    T.StructField("record_id", T.LongType()), T.StructField("transcribed_at", T.TimestampType()),
    T.StructField("values", T.ArrayType(T.StringType()))])


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single file as a glob."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_ads_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.ADS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, source))


def _run(query_writer, checkpoint: str) -> None:
    query = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def keep_current(stream: DataFrame, state_dir: str, schema: T.StructType) -> DataFrame:
    """Run what is new in ``stream`` into a table with the latest version of each record; returns the table.

    Each micro-batch saves its own latest versions, so it costs as much as its
    rows. When the stream has been read, the batches since the last call are merged into
    the table, which is kept in buckets by record: those without newer versions
    stay as they are. Merging a batch twice changes nothing.
    """
    spark, batches, table = stream.sparkSession, f"{state_dir}/batches", f"{state_dir}/table"
    checkpoint_root(spark)

    def save(batch: DataFrame, batch_id: int) -> None:
        latest_per_key(batch, "record_id", "transcribed_at").write.mode("overwrite").parquet(f"{batches}/batch_id={batch_id}")

    _run(stream.writeStream.foreachBatch(save), f"{state_dir}/checkpoint")
    if exists(spark, batches):
        merged = int(read_text(spark, f"{table}/{MERGED}") or -1)
        fresh = spark.read.schema(T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])).parquet(batches)
        fresh = fresh.where(F.col("batch_id") > merged)
        last = fresh.agg(F.max("batch_id")).first()[0]
        if last is not None:
            _merge(latest_per_key(fresh.drop("batch_id"), "record_id", "transcribed_at").select(schema.names), table)
            replace_text(spark, f"{table}/{MERGED}", str(last))
    return read_buckets(spark, table) if saved_table(spark, table) else spark.createDataFrame([], schema)


def _merge(latest: DataFrame, table: str) -> None:
    """Puts versions that are newer than the saved ones into the table."""
    if saved_table(latest.sparkSession, table) is None:
        save_buckets(latest, table, ["record_id"])
        return
    latest = latest.checkpoint()
    known = rows_with_keys(latest.select("record_id"), table).select("record_id", F.col("transcribed_at").alias("_known"))
    newer = (latest.join(known, "record_id", "left").where(F.col("_known").isNull() | (F.col("transcribed_at") > F.col("_known")))
             .select(latest.columns).checkpoint())
    change_rows(newer, newer.select("record_id").where("false"), table)


def ingest_ads(spark: SparkSession, source: str, state_dir: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest ad transcriptions from ``source`` into ``state_dir``; returns the current table."""
    stream = clean_columns(read_ads_stream(spark, source, max_files_per_trigger), schemas.text_columns(schemas.ADS))
    return keep_current(stream, state_dir, schemas.ADS)


def ads_stream_ingest(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """The current ads, kept up to date from the ad stream. Progress is kept from call to call."""
    source = table_path(root, "ads")
    return ingest_ads(spark, source, state_dir or job_folder(spark, "ads_stream_ingest", source))


def maintain_counts(spark: SparkSession, contributions: DataFrame, state_dir: str) -> DataFrame:
    """Run a stream of (record_id, transcribed_at, values array) into counts per value.

    A record counts by its latest version; the values of earlier ones are withdrawn with their rows.
    """
    current = keep_current(contributions, state_dir, _CONTRIBUTIONS)
    return current.select(F.explode("values").alias("value")).groupBy("value").agg(F.count(F.lit(1)).alias("n"))


def _cleaned(stream: DataFrame, columns: list[str]) -> DataFrame:
    return stream.select("record_id", "transcribed_at", *[clean_text(c).alias(c) for c in columns])


def town_contributions(stream: DataFrame, aliases: DataFrame) -> DataFrame:
    rows = with_place_key(_cleaned(stream, ["city", "state"]), aliases)
    counted = (F.col("state") == STATE) & F.col("city").isNotNull()
    values: Column = F.when(counted, F.array("place_key")).otherwise(F.array().cast("array<string>"))
    return rows.select("record_id", "transcribed_at", values.alias("values"))


def title_contributions(stream: DataFrame) -> DataFrame:
    rows = _cleaned(stream, ["job_title"])
    items = F.coalesce(split_items("job_title"), F.array(F.lit(None).cast("string")))
    return rows.select("record_id", "transcribed_at", F.transform(items, canonical_title).alias("values"))


def town_counts_stream(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Per-town counts of in-state current ads, kept up to date from the ad stream."""
    state_dir = state_dir or job_folder(spark, "town_counts_stream", table_path(root, "ads"))
    stream = read_ads_stream(spark, table_path(root, "ads"))
    contributions = town_contributions(stream, read_table(spark, root, "town_aliases"))
    counts = maintain_counts(spark, contributions, state_dir)
    return counts.select(F.col("value").alias("city"), F.col("n").alias("number"))


def title_counts_stream(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Counts of canonical trade titles of current ads, kept up to date from the ad stream."""
    state_dir = state_dir or job_folder(spark, "title_counts_stream", table_path(root, "ads"))
    stream = read_ads_stream(spark, table_path(root, "ads"))
    counts = maintain_counts(spark, title_contributions(stream), state_dir)
    return counts.select(F.col("value").alias("job_title"), "n")
