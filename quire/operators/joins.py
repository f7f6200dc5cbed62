"""Join operators that stay balanced when one key holds a large share of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.text import match_key


def left_join_skew_safe(left: DataFrame, right: DataFrame, condition: Column, left_key: str,
                        right_key: str, right_cols: Sequence[str]) -> DataFrame:
    """``left`` left-joined to ``right``, written so a hot key on either side can be split.

    Adaptive execution splits skewed partitions only on the preserved side
    of an outer join. Here the matches come from an inner join, where either
    side may be split, and the unmatched left rows from an anti join against
    the distinct right keys, which carry no skew. Null keys match nothing.
    """
    matched = left.join(right, condition, "inner").select(*[left[c] for c in left.columns],
                                                          *[right[c] for c in right_cols])
    keys = right.select(F.col(right_key).alias("_right_key")).where(F.col("_right_key").isNotNull()).distinct()
    unmatched = left.join(keys, left[left_key] == keys["_right_key"], "left_anti")
    nulls = [F.lit(None).cast(right.schema[c].dataType).alias(c) for c in right_cols]
    return matched.unionByName(unmatched.select(*left.columns, *nulls))


def geocode(df: DataFrame, gazetteer: DataFrame, address: str,
            lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Append gazetteer coordinates for ``address``; a miss gives nulls.

    Both sides compare by :func:`match_key`. The gazetteer has one row per key,
    so a key that many records share is split on the records' side.
    """
    keyed = df.withColumn("_geo_key", match_key(address))
    places = gazetteer.select(match_key("location").alias("_geo_key"), "location",
                              F.struct(F.col("lon").alias(lon), F.col("lat").alias(lat)).alias("_xy"))
    # One row per key; should two locations normalise alike, the first by text wins.
    places = places.groupBy("_geo_key").agg(F.min_by("_xy", "location").alias("_xy"))
    places = places.select("_geo_key", F.col("_xy")[lon].alias(lon), F.col("_xy")[lat].alias(lat))
    return keyed.join(places, "_geo_key", "left").drop("_geo_key")
