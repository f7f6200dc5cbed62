"""Jitter: tiny repeatable noise so stacked map markers separate.

Two scales are offered. :func:`jitter_columns` scales each column's noise
to the smallest gap between its rounded distinct values; :func:`jitter_extent`
scales both axes to the diagonal of the points' bounding box. The noise
is keyed by row content (see :mod:`quire.functions.noise`).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.noise import symmetric_noise
from quire.operators.stats import finite
from quire.session import checkpoint_root

DEFAULT_SEED = 20240101


def gap_amounts(df: DataFrame, columns: Sequence[str], factor: float = 0.005) -> dict[str, float | None]:
    """Noise amount per column: ``factor / 5`` times the smallest gap between rounded values.

    With z the range (or abs(min) when zero, or 1), values are rounded to
    ``3 - floor(log10(z))`` digits. That leaves at most about 10^4 distinct
    rounded values per column, so the ordered gap search over them is a
    small window whatever the input size. Infinite values and NaN don't count.
    Returns None for a column without finite values.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns]))
        .alias("cv")).select("cv.column", "cv.value").where(finite("value"))
    spread = long.groupBy("column").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    z = F.col("hi") - F.col("lo")
    z = F.when(z == 0, F.abs("lo")).otherwise(z)
    z = F.when(z == 0, F.lit(1.0)).otherwise(z)
    spread = spread.select("column", "lo", z.alias("z"),
                           F.pow(F.lit(10.0), 3 - F.floor(F.log10(z))).alias("scale"))
    rounded = long.join(F.broadcast(spread), "column").select(
        "column", "z", (F.round(F.col("value") * F.col("scale")) / F.col("scale")).alias("r")).distinct()
    ordered = Window.partitionBy("column").orderBy("r")
    gaps = rounded.withColumn("gap", F.col("r") - F.lag("r").over(ordered))
    summary = gaps.groupBy("column").agg(F.min("gap").alias("d"), F.count(F.lit(1)).alias("k"),
                                         F.first("r").alias("v"), F.first("z").alias("z"))
    d = F.when(F.col("k") > 1, F.col("d")).when(F.col("v") != 0, F.col("v") / 10).otherwise(F.col("z") / 10)
    rows = summary.select("column", (F.lit(factor / 5) * F.abs(d)).alias("amount")).collect()
    found = {r["column"]: r["amount"] for r in rows}
    return {c: found.get(c) for c in columns}


def jitter_columns(df: DataFrame, columns: Sequence[str], keys: Sequence[str], seed: int = DEFAULT_SEED,
                   factor: float = 0.005, amount_suffix: str | None = None) -> DataFrame:
    """Move each non-null value of ``columns`` by noise within plus or minus its column amount.

    The amounts depend on the distinct values only. These are found first, in a
    pass that reads no other columns, and saved to the shared folder.
    """
    checkpoint_root(df.sparkSession)
    amounts = gap_amounts(df.select(*columns).distinct().checkpoint(eager=True), columns, factor)
    out = {}
    for c in columns:
        amount = F.lit(amounts[c] if amounts[c] is not None else 0.0)
        out[c] = F.col(c) + symmetric_noise(list(keys), c, seed, amount)
        if amount_suffix:
            out[c + amount_suffix] = F.lit(amounts[c]).cast("double")
    return df.withColumns(out)


def extent(df: DataFrame, x: str = "lon", y: str = "lat") -> dict[str, float | None]:
    """Bounds of the points with finite coordinates."""
    row = df.where(finite(x) & finite(y)).agg(
        F.min(x).alias("x0"), F.max(x).alias("x1"), F.min(y).alias("y0"), F.max(y).alias("y1")).first()
    return row.asDict()


def jitter_extent(df: DataFrame, keys: Sequence[str], seed: int = DEFAULT_SEED, factor: float = 0.002,
                  x: str = "lon", y: str = "lat") -> DataFrame:
    """Move points by noise within plus or minus ``factor`` times their bounding-box diagonal."""
    box = extent(df, x, y)
    if box["x0"] is None:
        return df.withColumn("amount", F.lit(None).cast("double"))
    amount = factor * math.hypot(box["x1"] - box["x0"], box["y1"] - box["y0"])
    a: Column = F.lit(amount)
    return df.withColumns({
        x: F.col(x) + symmetric_noise(list(keys), x, seed, a),
        y: F.col(y) + symmetric_noise(list(keys), y, seed, a),
        "amount": a,
    })
