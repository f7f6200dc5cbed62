"""Tables kept in buckets by key, so that a change rewrites only the buckets it touches.

A bucket is a folder of Parquet files. A small pointer file beside them lists the current
folder of each bucket and is replaced last, so readers see either the old or the new
table, never a mix. Folders that are no longer current stay until the owner removes them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.operators.records import sent_if_few
from quire.sources.store import POINTER, publish, read_text, replace_text, subfolders

#: Rows that a bucket is meant for when a table is first saved.
BUCKET_ROWS = 50_000
#: How many times as many rows buckets may hold before there are more of them.
MOST_GROWTH = 4
_BUCKET = "in_bucket"


def _bucket(table: dict) -> Column:
    return F.pmod(F.xxhash64(*table["key"]), F.lit(table["buckets"])).cast("int")


def _write(rows: DataFrame, table_dir: str, table: dict) -> dict[str, str]:
    """Writes rows into new folders and returns the folder of each bucket that has any."""
    version = f"{table_dir}/v-{uuid.uuid4().hex}"
    rows.withColumn(_BUCKET, _bucket(table)).repartition(_BUCKET).write.partitionBy(_BUCKET).parquet(version)
    return {name.split("=")[1]: f"{version}/{name}" for name in subfolders(rows.sparkSession, version)}


def _read(spark: SparkSession, table: dict, numbers: Iterable[str]) -> DataFrame:
    schema = T.StructType.fromJson(table["schema"])
    folders = [table["folders"][number] for number in numbers if number in table["folders"]]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def saved_table(spark: SparkSession, table_dir: str) -> dict | None:
    """The table's key, number of buckets, schema and current folders; None if it was never saved."""
    text = read_text(spark, f"{table_dir}/{POINTER}")
    return json.loads(text) if text else None


def save_buckets(rows: DataFrame, table_dir: str, key: list[str], bucket_rows: int = BUCKET_ROWS) -> None:
    """Saves a whole table in buckets of about ``bucket_rows`` rows; ``key`` has no nulls and no value twice."""
    rows = rows.sparkSession.read.parquet(publish(rows, f"{table_dir}/whole"))
    table = {"key": key, "bucket_rows": bucket_rows, "buckets": 1 + rows.count() // bucket_rows, "schema": rows.schema.jsonValue()}
    table["folders"] = _write(rows, table_dir, table)
    replace_text(rows.sparkSession, f"{table_dir}/{POINTER}", json.dumps(table))


def read_buckets(spark: SparkSession, table_dir: str) -> DataFrame:
    table = saved_table(spark, table_dir)
    return _read(spark, table, table["folders"])


def rows_with_keys(keys: DataFrame, table_dir: str) -> DataFrame:
    """The saved rows with one of ``keys``, from their buckets alone."""
    spark = keys.sparkSession
    table = saved_table(spark, table_dir)
    numbers = keys.select(_bucket(table).cast("string")).distinct().collect()
    return _read(spark, table, [row[0] for row in numbers]).join(sent_if_few(keys), table["key"], "left_semi")


def change_rows(changed: DataFrame, gone: DataFrame, table_dir: str) -> int:
    """Puts in the rows of ``changed``, for their keys, and takes out those with the keys ``gone``.

    Returns how many buckets were rewritten. Both are read more than once, so they should be saved rows.
    A table that has outgrown its buckets is dealt to more of them.
    """
    spark = changed.sparkSession
    table = saved_table(spark, table_dir)
    keys = changed.select(table["key"]).unionByName(gone.select(table["key"]))
    numbers = [row[0] for row in keys.select(_bucket(table).cast("string")).distinct().collect()]
    if numbers:
        columns = T.StructType.fromJson(table["schema"]).names
        rows = _read(spark, table, numbers).join(sent_if_few(keys), table["key"], "left_anti").select(columns)
        written = _write(rows.unionByName(changed.select(columns)), table_dir, table)
        kept = {number: folder for number, folder in table["folders"].items() if number not in numbers}
        replace_text(spark, f"{table_dir}/{POINTER}", json.dumps(table | {"folders": kept | written}))
        whole = read_buckets(spark, table_dir)
        if whole.count() > MOST_GROWTH * table["buckets"] * table["bucket_rows"]:
            save_buckets(whole, table_dir, table["key"], table["bucket_rows"])
    return len(numbers)
