"""Runs of repeated words against a search that tries every period at every word."""

import random

import pytest
from pyspark.sql import functions as F

from quire.llm.periods import find_runs, summarize_runs


def all_runs(words, periods=4, least=6):
    found = []
    for q in range(1, len(words) // periods + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            smaller = any(all(words[x] == words[x + d] for x in range(i, i + length - d)) for d in range(1, q))
            if length >= max(least, periods * q) and not smaller:
                found.append((i, length, q))
            i = max(j, i + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_those_of_a_plain_search(spark):
    pick = random.Random(5)
    texts = [None, "", " \t\n", "one two three", "no no no no no", "no\x0bno no\nno  no no", "x " * 50 + "a b c " * 40 + "a", "é\xa0é é\xa0é " * 6]
    for _ in range(400):
        words = [pick.choice("abcde"[:pick.choice([1, 2, 3, 5])]) for _ in range(pick.randrange(60))]
        if words and pick.random() < 0.6:
            a = pick.randrange(len(words))
            p = 1 + pick.randrange(max(1, (len(words) - a) // 3))
            words = [word if i < a else words[a + (i - a) % p] for i, word in enumerate(words)]
        texts.append(" ".join(words))
    rows = find_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("runs", F.lit(1))).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = (texts[row["doc_id"]] or "").encode().split()
        runs = all_runs(words)
        assert [tuple(run) for run in row["runs"]] == runs
        kept = [word for i, word in enumerate(words) if not any(start + q <= i < start + length for start, length, q in runs)]
        assert row["collapsed"] == b" ".join(kept).decode()


def test_strongest_run_of_equal_ones_is_the_first(spark):
    text = "a a a a a a x b b b b b b y " + "c d " * 7
    found = find_runs(spark.createDataFrame([(1, text), (1, text), (None, "quiet")], "doc_id long, text string"))
    rows = sorted(summarize_runs(found).collect(), key=lambda row: row["n_runs"])
    assert rows[0][:6] == (None, 0, None, None, None, None)
    assert rows[1] == rows[2] and rows[1][:6] == (1, 3, 14, 14, 2, 7000)


def test_empty_table_and_too_few_periods(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert find_runs(docs).count() == 0
    with pytest.raises(ValueError):
        find_runs(docs, periods=3)
