"""CSV exchange of advertisement tables as transcribers export them.

Files have a header, comma separators, fields quoted when they hold a
comma, quote or line break (inner quotes doubled), ``NA`` for nulls and
ISO timestamps with microseconds and offset. Reading declares the schema;
lines whose typed fields do not parse go to a quarantine table with their
raw text, through the corrupt-record column.

A line break may stand inside quotes, so where a record ends depends on every quote
before it. A large file is still read by many tasks: each counts the quotes of its
byte range, the sums before a range tell whether it begins inside a cell, and
then every task puts the lines of its range together. Records that run over
from one range into the next are joined last.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire import schemas
from quire.functions.text import clean_columns
from quire.session import checkpoint_root, ship_with_tasks
from quire.sources.store import publish

ship_with_tasks(__name__)

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_CORRUPT = "_raw_line"

_PART_NAMES = ["record", "file", "range", "place", "begins", "ends"]

_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "NA",
    "timestampFormat": TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a CSV folder (replacing an earlier export) and return ``df`` unchanged.

    Cells are written as they are, with their own line breaks and spaces.
    """
    df.write.mode("overwrite").options(**_OPTIONS).option("lineSep", "\n").option("emptyValue", '""').csv(path)
    return df


def _put_together(begin_inside: set[tuple[int, int]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Makes records of the lines of byte ranges, of which those in ``begin_inside`` begin inside a cell."""

    def put_together(batches):
        at, held, place, inside, begins = None, [], 0, False, True

        def out(records, begins, ends):
            columns = [[at[0]] * len(records), [at[1]] * len(records), range(place, place + len(records)), begins, ends]
            return pa.RecordBatch.from_arrays([pa.array(records, pa.string()), *map(pa.array, columns)], _PART_NAMES)

        for batch in batches:
            file, start = batch["file"].to_numpy(), batch["range"].to_numpy()
            odd, lines = batch["odd"].to_numpy(), batch["value"].to_pylist()
            changes = np.flatnonzero((file[1:] != file[:-1]) | (start[1:] != start[:-1])) + 1
            for a, b in itertools.pairwise([0, *changes.tolist(), len(batch)]):
                if a < b and at != (file[a], start[a]):
                    if held:
                        yield out(["\n".join(held)], [begins], [False])
                    at, held, place = (file[a].item(), start[a].item()), [], 0
                    inside = at in begin_inside
                    begins = not inside
                goes_on = (np.cumsum(odd[a:b]) + inside) % 2 == 1
                records, first = [], begins
                for line, more in zip(lines[a:b], goes_on.tolist(), strict=True):
                    held.append(line)
                    if not more:
                        records.append("\n".join(held))
                        held = []
                if records:
                    yield out(records, [first] + [True] * (len(records) - 1), [True] * len(records))
                    place, begins = place + len(records), True
                inside = bool(goes_on[-1]) if a < b else inside
        if held:
            yield out(["\n".join(held)], [begins], [False])

    return put_together


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of a CSV folder or file as text (record), without headers and empty lines.

    Lines end with a line feed, with or without a carriage return. Only quotes that can open or close a cell
    count: one between other characters doesn't. What is collected is a pair of numbers for each byte
    range that begins inside a cell.
    """
    quotes = F.regexp_count("value", F.lit(r'(?<![^,"])"|"(?![^,"\r])'))
    lines = (spark.read.option("lineSep", "\n").text(path)
             .select("value", F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("range"),
                     F.when(F.contains("value", F.lit('"')), quotes % 2).otherwise(0).alias("odd")))
    earlier = Window.partitionBy("file").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = lines.groupBy("file", "range").agg(F.sum("odd").alias("odd")).withColumn("before", F.sum("odd").over(earlier))
    begin_inside = {(row["file"], row["range"]) for row in ranges.where(F.col("before") % 2 == 1).collect()}
    parts = lines.mapInArrow(_put_together(begin_inside),
                             "record string, file long, range long, place long, begins boolean, ends boolean")
    whole = F.col("begins") & F.col("ends")
    # Parts of records that run over: each belongs to the last one before it that begins a record.
    number = F.sum(F.col("begins").cast("int")).over(Window.partitionBy("file").orderBy("range", "place"))
    joined = (parts.where(~whole).withColumn("number", number).groupBy("file", "number")
              .agg(F.sort_array(F.collect_list(F.struct("range", "place", "record"))).alias("parts"))
              .select(F.array_join("parts.record", "\n").alias("record"), F.col("parts")[0]["range"].alias("range"),
                      F.col("parts")[0]["place"].alias("place")))
    records = parts.where(whole).select("record", "range", "place").unionByName(joined)
    header = (F.col("range") == 0) & (F.col("place") == 0)
    return records.where(~header).select(F.regexp_replace("record", r"\r\z", "").alias("record")).where("record != ''")


def read_csv_records(spark: SparkSession, path: str, schema: T.StructType = schemas.ADS) -> tuple[DataFrame, DataFrame]:
    """Typed, cleaned rows and the quarantined raw records of a CSV folder or file.

    Fields may span lines inside quotes. Text is trimmed and the null
    tokens become null whether the field was quoted or not.
    """
    with_raw = T.StructType(schema.fields + [T.StructField(_CORRUPT, T.StringType())])
    # Parsing is the costly step and both outputs need it; the parsed rows are
    # staged once in the shared checkpoint folder.
    checkpoint_root(spark)
    parsed = parse_records(csv_records(spark, path), with_raw, columnNameOfCorruptRecord=_CORRUPT).checkpoint(eager=True)
    good = parsed.where(F.col(_CORRUPT).isNull()).drop(_CORRUPT)
    quarantine = parsed.where(F.col(_CORRUPT).isNotNull()).select(F.col(_CORRUPT).alias("raw_line"))
    return clean_columns(good, schemas.text_columns(schema)), quarantine


def parse_records(records: DataFrame, schema: T.StructType, **options: str) -> DataFrame:
    """The fields of CSV records (record) by a declared schema."""
    fields = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schema)
    return records.select(F.from_csv("record", fields, _OPTIONS | options).alias("row")).select("row.*")


def scan_csv(spark: SparkSession, path: str, quarantine: str, schema: T.StructType = schemas.ADS) -> DataFrame:
    """Typed, cleaned rows of a CSV folder or file; raw lines that don't parse are published as ``quarantine``."""
    rows, bad = read_csv_records(spark, path, schema)
    publish(bad, quarantine)
    return rows


def read_csv_text(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The fields of a CSV folder as they were written; only ``NA`` becomes null."""
    return parse_records(csv_records(spark, path), schema, mode="FAILFAST")
