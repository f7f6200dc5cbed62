import itertools
import random

import numpy as np
import pytest
from quire.llm import quality, toxicity
from quire.llm.training import sigmoid
from pyspark.sql import functions as F


def test_marginals_match_all_labellings():
    rng = np.random.default_rng(2)
    counts = np.array([3, 1, 4])
    scores, tie = rng.normal(size=8), 0.7
    forward, backward = quality.messages(scores, tie, quality.chain(counts))
    got, start = sigmoid(forward + backward), 0
    for n in counts:
        own = scores[start:start + n]
        weight = {y: np.exp(np.dot(y, own) + tie * sum(a == b for a, b in zip(y, y[1:])))
                  for y in itertools.product((0, 1), repeat=int(n))}
        for i in range(n):
            good = sum(w for y, w in weight.items() if y[i]) / sum(weight.values())
            assert got[start + i] == pytest.approx(good)
        start += n


def corpus(spark, n, odd):
    """Made-up documents; each third one has an odd word or line."""
    rng = random.Random(n)
    word = lambda: "".join(rng.choices("abcdefghij", k=5))
    rows = [(i, "\n".join(odd(" ".join(word() for _ in range(12)), rng) if i % 3 == 0 else " ".join(word() for _ in range(12))
                          for _ in range(4)), int(i % 3 == 0)) for i in range(n)]
    return spark.createDataFrame(rows, "doc_id long, text string, odd int")


def test_quality_on_held_out_documents(spark, odd_docs, no_docs):
    docs = corpus(spark, 400, lambda line, rng: line.upper().replace(" ", " $$ "))
    labels = docs.select("doc_id", (1 - F.col("odd")).alias("quality"))
    model = quality.train_quality(docs, labels.where("doc_id % 2 = 0"))
    scored = docs.where("doc_id % 2 = 1").select("odd", quality.quality_score(F.col("text"), model).alias("score")).collect()
    assert all((r.score < quality.ACCEPTED) == (r.odd == 1) for r in scored)
    scores = [r.score for r in odd_docs.select(quality.quality_score(F.col("text"), model).alias("score")).collect()]
    assert all(0 <= score <= 1 for score in scores)
    blank = quality.train_quality(no_docs, labels)
    assert blank.score(["any", ""]).tolist() == [0.5, 0.5]


def test_toxicity_on_held_out_documents(spark, odd_docs, no_docs):
    # "zorku" stands for an insult; its endings differ between the halves.
    docs = corpus(spark, 400, lambda line, rng: line + " zorku" + rng.choice("abcdefgh"))
    labels = docs.select("doc_id", F.col("odd").alias("toxic"))
    model = toxicity.train_toxicity(docs, labels.where("doc_id % 2 = 0"))
    scored = docs.where("doc_id % 2 = 1").select("odd", toxicity.toxicity_score(F.col("text"), model).alias("score")).collect()
    assert all((r.score >= toxicity.TOXIC) == (r.odd == 1) for r in scored)
    scores = [r.score for r in odd_docs.select(toxicity.toxicity_score(F.col("text"), model).alias("score")).collect()]
    assert all(0 <= score <= 1 for score in scores)
    assert toxicity.train_toxicity(no_docs, labels).bias == 0


def test_distinct_buckets_match_plain_search():
    def plain(text):
        found, padded = set(), [ord(c) for c in text.lower()] + [0] * 4
        for start in range(len(text.lower())):
            code = padded[start] * 0x9E3779B1 % 2**32
            for n in range(2, 6):
                code = (code * 0x85EBCA6B + padded[start + n - 1]) % 2**32
                if n in toxicity.LENGTHS:
                    found.add((code ^ code >> 15) * 0xC2B2AE35 % 2**32 >> 32 - toxicity.BUCKET_BITS)
        return found

    texts = ["abcabcabc ABC", "", "x", "é 日本 \U0001f600 end", "abcabcabc ABC", "a" * 500]
    got = [x.tolist() for x in toxicity.distinct_buckets(texts)]
    assert [set(x) for x in got] == [plain(text) for text in texts] and all(len(set(x)) == len(x) for x in got)


def test_no_bucket_is_left_out():
    toxic_with, other_with = np.array([0, 1, 50, 0, 3]), np.array([0, 0, 0, 200, 27])
    ratios = toxicity.log_ratios(toxic_with, other_with, 100, 900)
    assert ratios[0] == 0 and 0 < ratios[1] < ratios[2] and ratios[3] < 0 and abs(ratios[4]) < 1e-9
