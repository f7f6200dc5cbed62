import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quire.llm import repeats
from quire.llm.suffixes import common_prefixes, suffix_array


def brute(texts, length):
    texts = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    result = []
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        runs = sum(g and not b for g, b in zip(gone, [False, *gone]))
        result.append((bytes(x for x, g in zip(t, gone) if not g), len(t), sum(gone), runs))
    return result


def test_suffix_array_and_common_prefixes():
    rng = np.random.default_rng(4)
    for letters in (1, 2, 20):
        strings = [bytes(rng.integers(97, 97 + letters, n, np.uint8)) for n in (0, 1, 90, 40, 90)]
        data = np.frombuffer(b"\xff".join(strings) + b"\xff", np.uint8)
        text, depth = data.tobytes(), 24
        order = suffix_array(data, depth)
        cut = [text[i:i + depth] for i in order]
        assert sorted(order) == list(range(len(text))) and cut == sorted(cut)
        starts = np.cumsum([0, *(len(s) + 1 for s in strings[:-1])])
        shared = common_prefixes(data, order, starts, depth)
        want = [0, *(next((i for i in range(min(len(a), len(b))) if a[i] != b[i]), min(len(a), len(b)))
                     for a, b in zip(cut, cut[1:]))]
        assert (np.minimum(shared, depth) >= depth).tolist() == [w >= depth for w in want]


@pytest.mark.parametrize("most", [4096, 1])
def test_removal_matches_brute_force(spark, make_docs, monkeypatch, most):
    monkeypatch.setattr(repeats, "MOST_SURROUNDINGS", most)
    rng = random.Random(most)
    make = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    passage, other = make(70), make(45)
    texts = [make(80) + passage + make(50), passage, make(30) + passage[:52] + make(60), other + make(9) + other,
             "ab" * 90, "ab" * 30, make(39), None, "", make(40), *[make(100)] * 3,
             *(make(20) + passage + make(20) for _ in range(5))]
    got = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans)
           for r in repeats.remove_repeats(make_docs(texts), 40).collect()}
    assert [got[i] for i in range(len(texts))] == brute(texts, 40)


def test_shards_are_merged_where_an_anchor_runs_over():
    rng = random.Random(9)
    same = bytes(rng.choices(range(97, 123), k=40))
    strings = [bytes(rng.choices(range(97, 123), k=6)) + same for _ in range(6)]
    batch = pa.RecordBatch.from_pydict({
        "anchor": pa.array([7] * 6, pa.int64()), "doc_id": pa.array(range(6), pa.int64()),
        "version": pa.array([0] * 6, pa.int64()), "first": pa.array([0] * 6, pa.int32()), "string": pa.array(strings)})
    for shard in (1, 2, 6):
        found = repeats.find_repeats(40, shard)(batch.slice(i, 1) for i in range(6))
        assert sorted((r["doc_id"], r["first"], r["last"]) for part in found for r in part.to_pylist()) == [
            (i, 6, 6) for i in range(6)]


def test_odd_rows(odd_docs, no_docs):
    rows = odd_docs.select("doc_id", "text").collect()
    want = brute([r.text for r in rows if len(r.text or "") < 1000], 200)
    got = repeats.remove_repeats(odd_docs).collect()
    assert len(got) == len(rows)
    assert sorted((bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in got if r.n_bytes < 1000) == sorted(want)
    assert all(r.n_removed == r.n_bytes for r in got if r.n_bytes >= 1000)
    assert repeats.remove_repeats(no_docs).count() == 0


def test_texts_without_an_id_stay_apart(spark):
    """Half of a hash is the same for some two of so many texts; only one of the two has a copy."""
    texts = spark.range(200_000).select(F.sha2(F.col("id").cast("string"), 256).alias("text"))
    alike = texts.groupBy(F.shiftrightunsigned(F.xxhash64("text"), 32)).agg(F.collect_list("text").alias("texts")).where(F.size("texts") > 1)
    copied, alone = alike.first()["texts"][:2]
    docs = spark.createDataFrame([(None, copied), (None, alone), (7, copied)], "doc_id long, text string")
    kept = sorted(bytes(row.kept).decode() for row in repeats.remove_repeats(docs, 40).collect())
    assert kept == ["", "", alone]
