"""Whole tables put in order: files that follow each other, and numbers without gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.session import checkpoint_root


def numbered_in_order(df: DataFrame, order: Sequence[Column], position: str = "position") -> DataFrame:
    """``df`` with each row's place in ``order``, from 1. Written as it is, its files are in order by name.

    ``order`` should tell all rows apart: rows are dealt to ranges by it, and those that are equal share a task.
    The ordered parts are saved with their rows counted. Then a part's first number is the sum of
    the parts before it: one small row for each, which is broadcast.
    """
    checkpoint_root(df.sparkSession)
    # The upper bits of this number are the part's, the lower 33 count its rows from 0.
    parts = (df.repartitionByRange(*order).sortWithinPartitions(*order)
             .withColumn("_at", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_at", 33)).checkpoint())
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = parts.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    firsts = sizes.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = F.col("_at") - F.shiftleft("_part", 33)
    return (parts.join(F.broadcast(firsts), "_part").withColumn(position, F.col("_before") + within + 1)
            .select(position, *df.columns))
