"""Distributed statistics: exact quantiles, medians and Gaussian kernel densities.

Exact quantiles never gather a group into one task. Values are reduced to
distinct (value, count) rows, range-partitioned in value order, and every
row learns how many values precede it from small per-partition totals.
The rows holding the wanted ranks are then picked by a filter.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.session import checkpoint_root

GRID_SIZE = 512
_ALL = "_all_rows"


def finite(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) != F.lit(float("inf")))


def finite_or_null(c: Column | str) -> Column:
    """The value when finite, else null.

    Statistics below ignore nulls in their aggregates instead of filtering
    rows: a filter on a derived column is pushed down through the columns
    it derives from and would copy their whole expressions into the scan.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.when(finite(col), col.cast("double"))


def _groups(df: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    if by:
        return df, list(by)
    return df.withColumn(_ALL, F.lit(0)), [_ALL]


def ranked_values(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Distinct (by, value) rows with ``_cnt``, ``_before`` (values below) and ``_n``.

    ``by`` must be non-empty; the range-partitioned counts are checkpointed
    to the shared checkpoint folder so partition ids stay fixed.
    """
    # count(value) is 0 for the null group, so nulls take no rank.
    counts = df.groupBy(*by, value).agg(F.count(value).alias("_cnt"))
    checkpoint_root(df.sparkSession)
    ranged = (counts.repartitionByRange(*[F.col(b) for b in by], F.col(value))
                    .withColumn("_pid", F.spark_partition_id())
                    .checkpoint(eager=True))
    local = Window.partitionBy("_pid", *by).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    ranked = ranged.withColumn("_local_before", F.coalesce(F.sum("_cnt").over(local), F.lit(0)))
    totals = ranged.groupBy("_pid", *by).agg(F.sum("_cnt").alias("_part_total"))
    # One row per (partition, group): bounded by partitions times groups.
    before = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    offsets = totals.select("_pid", *by,
                            F.coalesce(F.sum("_part_total").over(before), F.lit(0)).alias("_offset"),
                            F.sum("_part_total").over(whole).alias("_n"))
    joined = ranked.join(offsets, ["_pid", *by])
    return joined.select(*by, value, "_cnt", (F.col("_offset") + F.col("_local_before")).alias("_before"), "_n")


def quantiles(df: DataFrame, value: str, probs: Sequence[float], names: Sequence[str],
              by: Sequence[str] = ()) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics.

    One row per group (or one row overall) with a column per probability.
    Nulls are ignored; a group with no values has no row.
    """
    data, keys = _groups(df, by)
    wide = quantiles_of(ranked_values(data.select(*keys, value), value, keys), value, keys, probs, names)
    return wide if by else wide.drop(_ALL)


def quantiles_of(ranked: DataFrame, value: str, keys: Sequence[str], probs: Sequence[float], names: Sequence[str]) -> DataFrame:
    """Exact quantiles per group from the rows of :func:`ranked_values`."""
    targets = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(float(p)).alias("p")) for i, p in enumerate(probs)])
    per_target = ranked.select("*", F.explode(targets).alias("t"))
    h = (F.col("_n") - 1) * F.col("t.p") + 1
    lo, hi = F.floor(h), F.ceil(h)

    def holds(rank: Column) -> Column:
        return (F.col("_before") < rank) & (rank <= F.col("_before") + F.col("_cnt"))

    picked = per_target.where(holds(lo) | holds(hi))
    at = picked.groupBy(*keys, F.col("t.i").alias("i")).agg(
        F.max(F.when(holds(lo), F.col(value))).alias("_v_lo"),
        F.max(F.when(holds(hi), F.col(value))).alias("_v_hi"),
        F.first(h - lo).alias("_frac"))
    q = F.col("_v_lo") + F.col("_frac") * (F.col("_v_hi") - F.col("_v_lo"))
    return at.groupBy(*keys).agg(*[F.max(F.when(F.col("i") == i, q)).alias(name) for i, name in enumerate(names)])


def silverman_bandwidth(n: Column, sd: Column, iqr: Column, first_value: Column) -> Column:
    """Silverman's rule: 0.9 * min(sd, IQR / 1.34) * n^(-1/5), with fallbacks for zero spread."""
    s = F.least(sd, iqr / 1.34)
    s = F.when(s == 0, sd).otherwise(s)
    s = F.when(s == 0, F.abs(first_value)).otherwise(s)
    s = F.when(s == 0, F.lit(1.0)).otherwise(s)
    return 0.9 * s * F.pow(n.cast("double"), -0.2)


def density_parameters(ranked: DataFrame, value: str, keys: Sequence[str],
                       lower: float | None, upper: float | None) -> DataFrame:
    """Per group: n, bandwidth, and the shared grid start and step; groups of n < 2 dropped.

    ranked: distinct values with their counts, from :func:`ranked_values`. Everything comes from
    these, so the input itself is read once.
    """
    stats = ranked.groupBy(*keys).agg(F.sum("_cnt").alias("n"), F.min(value).alias("vmin"), F.max(value).alias("vmax"),
                                      (F.sum(F.col("_cnt") * F.col(value)) / F.sum("_cnt")).alias("_mean"))
    stats = stats.where(F.col("n") >= 2)
    squares = ranked.join(stats.select(*keys, "_mean"), list(keys)).groupBy(*keys).agg(
        F.sum(F.col("_cnt") * F.pow(F.col(value) - F.col("_mean"), 2)).alias("_squares"))
    params = (stats.join(squares, list(keys)).withColumn("sd", F.sqrt(F.col("_squares") / (F.col("n") - 1)))
              .join(quantiles_of(ranked, value, keys, [0.25, 0.75], ["q1", "q3"]), list(keys)))
    params = params.withColumn("h", silverman_bandwidth(F.col("n"), F.col("sd"),
                                                        F.col("q3") - F.col("q1"), F.col("vmin")))
    # The grid spans all groups; this window sees one row per group.
    whole = Window.partitionBy()
    lo = F.min("vmin").over(whole)
    hi = F.max("vmax").over(whole)
    if lower is not None:
        lo = F.least(lo, F.lit(float(lower)))
    if upper is not None:
        hi = F.greatest(hi, F.lit(float(upper)))
    params = params.withColumn("grid_lo", lo).withColumn("grid_hi", hi)
    return params.withColumn("grid_step", (F.col("grid_hi") - F.col("grid_lo")) / (GRID_SIZE - 1))


def _evaluate(weighted: DataFrame, params: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Sum Gaussian kernels of weighted points onto each group's grid.

    Each point contributes to all grid points through a generator, and the
    per-grid-point sums are partially aggregated in the same task, so only
    grid-sized partial vectors cross the shuffle.
    """
    joined = weighted.join(params.select(*keys, "h", "grid_lo", "grid_step", "n"), keys)
    contrib = F.transform(
        F.sequence(F.lit(0), F.lit(GRID_SIZE - 1)),
        lambda i: F.col("_w") * F.exp(-0.5 * F.pow((F.col("grid_lo") + i * F.col("grid_step") - F.col(value))
                                                   / F.col("h"), 2)))
    exploded = joined.select(*keys, F.posexplode(contrib).alias("grid_index", "_k"))
    sums = exploded.groupBy(*keys, "grid_index").agg(F.sum("_k").alias("_sum"))
    out = sums.join(params.select(*keys, "h", "grid_lo", "grid_step", "n"), keys)
    norm = F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi))
    return out.select(*keys, F.col("grid_index").cast("int").alias("grid_index"),
                      (F.col("grid_lo") + F.col("grid_index") * F.col("grid_step")).alias("x"),
                      (F.col("_sum") / norm).alias("density"))


def kernel_density(df: DataFrame, value: str, by: Sequence[str] = (), lower: float | None = None,
                   upper: float | None = None) -> DataFrame:
    """Gaussian kernel density per group on one shared 512-point grid.

    Non-finite values are dropped, then groups with fewer than two values.
    The grid spans all kept groups, widened (never narrowed) to the bounds.
    Each distinct value is evaluated once, weighted by its count.
    """
    values = df.select(*by, finite_or_null(value).alias(value))
    data, keys = _groups(values, by)
    ranked = ranked_values(data, value, keys)
    params = density_parameters(ranked, value, keys, lower, upper)
    out = _evaluate(ranked.select(*keys, value, F.col("_cnt").cast("double").alias("_w")), params, keys, value)
    return out if by else out.drop(_ALL)


def binned_kernel_density(df: DataFrame, value: str, by: Sequence[str] = (), lower: float | None = None,
                          upper: float | None = None, bins_per_grid_step: int = 4) -> DataFrame:
    """Kernel density from linearly binned values, for inputs with very many distinct values.

    Each value splits its weight between the two nearest bin centres of a
    grid ``bins_per_grid_step`` times finer than the output grid, and no wider
    than a quarter of the bandwidth; the bins, not the values, are then
    evaluated. Bandwidth and grid are exact.
    """
    values = df.select(*by, finite_or_null(value).alias(value))
    data, keys = _groups(values, by)
    ranked = ranked_values(data, value, keys)
    params = density_parameters(ranked, value, keys, lower, upper)
    step = F.least(F.col("grid_step") / bins_per_grid_step, F.col("h") / 4).alias("bin")
    sizes = params.select(*keys, "grid_lo", step)
    # Without groups there is one row of parameters, and every value meets it.
    placed = ranked.where(F.col(value).isNotNull()).join(sizes if by else F.broadcast(sizes), keys)
    t = F.when(F.col("bin") > 0, (F.col(value) - F.col("grid_lo")) / F.col("bin")).otherwise(F.lit(0.0))
    j = F.floor(t).cast("long")
    frac = t - j
    sides = F.array(F.struct(j.alias("b"), ((1 - frac) * F.col("_cnt")).alias("w")),
                    F.struct((j + 1).alias("b"), (frac * F.col("_cnt")).alias("w")))
    spread = placed.select(*keys, "grid_lo", "bin", F.explode(sides).alias("s"))
    bins = spread.groupBy(*keys, "grid_lo", "bin", F.col("s.b").alias("b")).agg(F.sum("s.w").alias("_w"))
    centres = bins.select(*keys, (F.col("grid_lo") + F.col("b") * F.col("bin")).alias(value), "_w")
    out = _evaluate(centres, params, keys, value)
    return out if by else out.drop(_ALL)
