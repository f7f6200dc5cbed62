"""Reading the input tables of a catalog folder with their declared schemas.

A catalog folder holds one Parquet table per name (``<root>/<name>.parquet``,
a file or a folder of files). Reads declare the schema, so column pruning
and filter pushdown reach the Parquet scan and no job infers types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table of the catalog at ``root``, typed by its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))
