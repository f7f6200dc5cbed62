"""Identity clusters equal a union-find over the same key-name links."""

import duckdb

from quire.plans.identity import identity_clusters
from tests.conftest import data_dir

LINKS = """
WITH current_ads AS (
  SELECT nullif(nullif(trim(name), ''), 'NA') AS name, nullif(nullif(trim(name_id), ''), 'NA') AS name_id
  FROM read_parquet('{folder}/ads.parquet')
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY transcribed_at DESC) = 1
), people AS (
  SELECT nullif(nullif(trim(name), ''), 'NA') AS name, nullif(nullif(trim(name_id), ''), 'NA') AS name_id
  FROM read_parquet('{folder}/people.parquet')
)
SELECT DISTINCT name_id, name FROM (
  SELECT name_id, name FROM current_ads WHERE len(string_split(name_id, '; ')) = 1
  UNION ALL SELECT name_id, name FROM people
) WHERE name_id IS NOT NULL AND name IS NOT NULL
"""


def test_identity_clusters_match_union_find(spark):
    folder = data_dir("sf0.001")
    links = duckdb.sql(LINKS.format(folder=folder)).fetchall()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for key, name in links:
        parent[find(("k", key))] = find(("n", name))
    members = {}
    for node in list(parent):
        if node[0] == "k":
            members.setdefault(find(node), []).append(node[1])
    expected = {}
    for keys in members.values():
        for key in keys:
            expected[key] = (min(keys), len(keys))
    got = {r.name_id: (r.cluster_id, r.cluster_size) for r in identity_clusters(spark, folder).collect()}
    assert got == expected
