"""Places for house numbers between the known ones of their street."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.text import match_key
from quire.operators.stats import finite

# A house number, one space, and the street with its town.
HOUSE = r"^([1-9][0-9]{0,8}) (.+)$"


def _with_house(df: DataFrame, address: str | Column) -> DataFrame:
    """``df`` with the house number and what follows it, without rows that have none."""
    parts = df.withColumns({"_number": F.regexp_extract(address, HOUSE, 1), "_street": F.regexp_extract(address, HOUSE, 2)})
    return parts.where(F.col("_number") != "").withColumn("_number", F.col("_number").cast("int"))


def between_known_houses(addresses: DataFrame, gazetteer: DataFrame, address: str = "address_key") -> DataFrame:
    """Addresses that begin with a house number, with number_below, number_above, lon and lat.

    addresses: normalised as by :func:`match_key`, such as ``12 cedar st, harborton, ma``. A house lies on the
    straight line between the nearest lower and the nearest higher known number of its street, in proportion to
    its own; with one neighbour only, it gets that one's place, with none nulls. Known and unknown
    numbers are put in order together, so a street's houses are read once.
    """
    known = _with_house(gazetteer.where(finite("lon") & finite("lat")).withColumn("_key", match_key("location")), "_key")
    known = (known.groupBy("_street", "_number").agg(F.min_by(F.struct("lon", "lat"), "location").alias("_place"))
             .withColumn("_known", F.struct(F.col("_number").alias("number"), "_place.lon", "_place.lat")).drop("_place"))
    wanted = _with_house(addresses, address).withColumn("_row", F.struct(*addresses.columns))
    street = Window.partitionBy("_street").orderBy("_number")
    below = F.last("_known", ignorenulls=True).over(street.rangeBetween(Window.unboundedPreceding, -1))
    above = F.first("_known", ignorenulls=True).over(street.rangeBetween(1, Window.unboundedFollowing))
    placed = (wanted.select("_street", "_number", "_row").unionByName(known, allowMissingColumns=True)
              .withColumns({"_below": below, "_above": above}).where(F.col("_row").isNotNull()))
    share = (F.col("_number") - F.col("_below.number")) / (F.col("_above.number") - F.col("_below.number"))

    def place(axis: str) -> Column:
        a, b = F.col(f"_below.{axis}"), F.col(f"_above.{axis}")
        return F.coalesce(a + (b - a) * share, a, b).alias(axis)

    return placed.select("_row.*", F.col("_below.number").alias("number_below"), F.col("_above.number").alias("number_above"),
                         place("lon"), place("lat"))
