"""Place names: historical spellings and the upper-case town key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def resolve_alias(df: DataFrame, aliases: DataFrame, city: str = "city",
                  out: str = "modern_city") -> DataFrame:
    """Add ``out``: the modern spelling when ``city`` is a listed alias, else ``city``.

    The alias list is a fixed gazetteer of historical spellings (tens of
    rows that do not grow with the records), so it is broadcast and the
    records are never shuffled for this lookup.
    """
    lookup = F.broadcast(aliases.select(F.col("alias").alias("_alias"),
                                        F.col("city").alias("_alias_city")))
    joined = df.join(lookup, df[city] == F.col("_alias"), "left")
    return joined.withColumn(out, F.coalesce(F.col("_alias_city"), df[city])).drop("_alias", "_alias_city")


def with_place_key(df: DataFrame, aliases: DataFrame, city: str = "city",
                   out: str = "place_key") -> DataFrame:
    """Add ``out``: the alias-resolved city in upper case (Unicode rules)."""
    resolved = resolve_alias(df, aliases, city, "_modern_city")
    return resolved.withColumn(out, F.upper("_modern_city")).drop("_modern_city")
