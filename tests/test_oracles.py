"""Every job with a DuckDB statement gives the same rows as that statement."""

import pytest

from quire.plans import ads, curation, history, oracles, people, points, reports, towns, trades
from quire.sources import geocode_cache
from tests.compare import differences, duckdb_rows, spark_rows
from tests.conftest import data_dir

MODULES = (ads, people, points, reports, towns, curation, history, trades, geocode_cache)
STATEMENTS = oracles.oracle_sql()


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
@pytest.mark.parametrize("scale", ["sf0.001"])
def test_matches_duckdb(spark, name, scale):
    folder = data_dir(scale)
    result = job(name)(spark, folder)
    columns, expected = duckdb_rows(STATEMENTS[name], folder)
    assert result.columns == columns
    got = spark_rows(result)
    assert got == expected, differences(got, expected)
