"""Ranked search against scores of every document for every item."""

import math
import random
import re
from collections import Counter

from quire.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def words(text):
    return Counter(TERM.findall((text or "").translate(LOWER)))


def all_ranks(docs, items, places):
    counted = [(doc_id, words(text)) for doc_id, text in docs]
    having, total = sum(map(bool, (own for _, own in counted))), sum(own.total() for _, own in counted)
    holding = Counter(word for _, own in counted for word in own)
    ranks = []
    for item_id, text in items:
        scores = []
        for doc_id, own in counted:
            length = 75 + 25 * own.total() * having // max(1, total)
            score = sum(times * math.floor(1000 * math.log((2 * having + 2) / (2 * holding[word] + 1)))
                        * (10**9 * own[word] // (1000 * own[word] + 12 * length)) for word, times in words(text).items() if own[word])
            scores.append((-score, doc_id is None, doc_id))
        ranks += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(x for x in scores if x[0] < 0)[:places], 1)]
    return ranks


def search(spark, docs, items, places=5):
    docs = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    found = ranking.rank_documents(docs, spark.createDataFrame(items, "item_id string, text string"), places)
    return [tuple(row) for row in found.collect()]


def test_ranks_equal_those_of_scoring_every_document(spark, monkeypatch):
    # Small enough that items and postings fall into several blocks.
    monkeypatch.setattr(ranking, "ITEM_CHARS", 150)
    monkeypatch.setattr(ranking, "SHARD_POSTINGS", 60)
    pick = random.Random(4)
    vocabulary = ["the", "The", "of", "Élan", "élan", "漢字", "a1", "x", "milliner", "dress", "maker"] + [f"w{i}" for i in range(40)]
    docs = [(i, pick.choice([" ", "-", "\x7f", ", "]).join(pick.choices(vocabulary, k=pick.choice([1, 4, 30])))) for i in range(150)]
    docs += [(i + 1000, docs[3][1]) for i in range(12)] + [(5, docs[5][1]), (500, None), (501, ""), (502, "-- !"), (503, "milliner " * 3000)]
    items = [(str(i), " ".join(pick.choices(vocabulary, k=pick.choice([1, 3, 12])))) for i in range(12)]
    items += [("none", None), ("empty", ""), ("unknown", "zzz"), ("copy", docs[3][1])]
    assert sorted(search(spark, docs, items)) == sorted(all_ranks(docs, items, 5))


def test_documents_without_an_id_come_last_among_equals(spark):
    docs, items = [(None, "silk hats"), (7, "silk hats"), (3, "wool")], [("a", "SILK")]
    found = search(spark, docs, items)
    assert found == all_ranks(docs, items, 5) and [row[2] for row in found] == [7, None]


def test_empty_tables(spark):
    assert search(spark, [], [("a", "silk")]) == search(spark, [(1, "silk")], []) == []
