import math

import numpy as np
import pytest

from quire.operators.stats import binned_kernel_density, kernel_density, quantiles


def test_quantiles_match_linear_interpolation(spark):
    rnd = np.random.default_rng(3)
    values = [float(v) for v in rnd.integers(0, 40, 301)] + [None, None]
    groups = ["a" if i % 3 else "b" for i in range(len(values))]
    df = spark.createDataFrame(list(zip(groups, values)), "g string, v double")
    got = {r.g: (r.q1, r.med, r.q3) for r in quantiles(df, "v", [0.25, 0.5, 0.75], ["q1", "med", "q3"], ["g"]).collect()}
    for g in ("a", "b"):
        xs = [v for gg, v in zip(groups, values) if gg == g and v is not None]
        assert got[g] == pytest.approx(tuple(np.quantile(xs, [0.25, 0.5, 0.75])))


def test_median_even_count_and_all_null(spark):
    df = spark.createDataFrame([(1.0,), (4.0,), (2.0,), (10.0,)], "v double")
    assert quantiles(df, "v", [0.5], ["m"]).first().m == 3.0
    empty = spark.createDataFrame([(None,)], "v double")
    assert quantiles(empty, "v", [0.5], ["m"]).collect() == []


def brute_density(xs, lo=None, hi=None):
    xs = np.asarray(xs, dtype=float)
    n = len(xs)
    sd = xs.std(ddof=1)
    iqr = np.subtract(*np.quantile(xs, [0.75, 0.25]))
    s = min(sd, iqr / 1.34)
    s = s or sd or abs(xs[0]) or 1.0
    h = 0.9 * s * n ** -0.2
    a, b = xs.min(), xs.max()
    if lo is not None:
        a = min(a, lo)
    if hi is not None:
        b = max(b, hi)
    grid = a + np.arange(512) * (b - a) / 511
    dens = np.exp(-0.5 * ((grid[:, None] - xs[None, :]) / h) ** 2).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
    return grid, dens


def test_density_matches_brute_force(spark):
    rnd = np.random.default_rng(5)
    xs = list(rnd.normal(30, 8, 400).round(2)) + [float("nan"), None, float("inf")]
    df = spark.createDataFrame([(float(x) if x is not None else None,) for x in xs], "v double")
    got = sorted(kernel_density(df, "v", lower=0, upper=60).collect(), key=lambda r: r.grid_index)
    finite = [x for x in xs if x is not None and math.isfinite(x)]
    grid, dens = brute_density(finite, 0, 60)
    assert [r.x for r in got] == pytest.approx(list(grid))
    assert [r.density for r in got] == pytest.approx(list(dens), rel=1e-9, abs=1e-15)
    assert sum(r.density for r in got) * (grid[1] - grid[0]) == pytest.approx(1.0, abs=0.02)


def test_density_degenerate_groups(spark):
    rows = [("const", 5.0), ("const", 5.0), ("const", 5.0), ("one", 2.0), ("zero", 0.0), ("zero", 0.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = kernel_density(df, "v", by=["g"]).collect()
    assert {r.g for r in got} == {"const", "zero"}
    grid, dens = brute_density([5.0, 5.0, 5.0], 0.0, 5.0)
    const = sorted((r for r in got if r.g == "const"), key=lambda r: r.grid_index)
    assert [r.density for r in const] == pytest.approx(list(dens))


def test_binned_density_within_one_percent(spark):
    rnd = np.random.default_rng(9)
    xs = rnd.gamma(9, 3, 3000)
    df = spark.createDataFrame([(float(x),) for x in xs], "v double")
    exact = sorted(kernel_density(df, "v", lower=0, upper=60).collect(), key=lambda r: r.grid_index)
    binned = sorted(binned_kernel_density(df, "v", lower=0, upper=60).collect(), key=lambda r: r.grid_index)
    top = max(r.density for r in exact)
    assert max(abs(a.density - b.density) for a, b in zip(exact, binned)) <= 0.01 * top
