import random

from pyspark.sql import functions as F

from quire.operators.graph import connected_components


def union_find_min(edges, labels):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        parent[find(a)] = find(b)
    best = {}
    for node in parent:
        if labels.get(node) is not None:
            root = find(node)
            best[root] = min(best.get(root, labels[node]), labels[node])
    return {node: best.get(find(node)) for node in parent}


def test_components_match_union_find(spark):
    rnd = random.Random(11)
    keys = [f"k:{i:03d}" for i in range(120)]
    names = [f"n:{i:03d}" for i in range(60)]
    # A long chain (k0-n0-k1-n1-...) plus random links and isolated pairs.
    edges = [(keys[i], names[i]) for i in range(40)] + [(keys[i + 1], names[i]) for i in range(39)]
    edges += [(rnd.choice(keys[40:]), rnd.choice(names[40:])) for _ in range(50)]
    labels = {k: k[2:] for k in keys}
    df = spark.createDataFrame(edges, "src string, dst string")
    initial = spark.createDataFrame(list(labels.items()), "node string, label string")
    for jump in (None, lambda c: F.concat(F.lit("k:"), c)):
        got = {r.node: r.label for r in connected_components(df, initial, label_node=jump).collect()}
        assert got == union_find_min(edges, labels)
