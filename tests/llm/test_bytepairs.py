"""Byte-pair ids against the tokenizers library, over whole and odd texts."""

import os
import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quire.llm import bytepairs

# Made up for the test: forged control strings, broken contractions, characters of many scripts.
TEXTS = [None, "", "a", " ", "  a  b\n\n c ", "<|endoftext|>", "x<|endoftext|><|endoftext|> y <|endoftext", "don't I'LL we'll 'twas",
         "Ünïcödé 漢字 ١٢٣ 🙂🙂", "\x1c\x1d \x85\xa0 z", "a\x00b", "՘֋\U000323b0 young letters", "Cedar St. 12; Cedar St. 12"]


def long_texts():
    pick = random.Random(2)
    words = ["the", "of", "milliner", "ab", "zq", "dress", "漢", "é", "🙂", "12", "--"]
    yield from ("".join(pick.choice(words) for _ in range(n)) for n in (60, 300, 5000))
    yield from ("".join(pick.choice(letters) for _ in range(20_000)) for letters in ("etaoin", "0123456789abcdef"))
    yield from ("a" * 129, "ab" * 3000, " " * 50_000, "\n" * 3000 + "x", "aaab" * 900, "-=" * 4000)
    yield from ("".join(chr(pick.choice([pick.randrange(0x20, 0x3000), pick.randrange(0x3000, 0xD800), pick.randrange(0x1F300, 0x33480)]))
                        for _ in range(300)) for _ in range(100))


def test_ids_and_decoded_texts_equal_the_library(spark):
    path = bytepairs.default_vocabulary()
    library = Tokenizer.from_file(path)
    texts = [*TEXTS, *long_texts()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("ids", F.lit("other"))
    encoded = bytepairs.encode_documents(docs, path).withColumn("again", bytepairs.decode(F.col("ids"), path))
    rows = encoded.withColumn("packed", bytepairs.id_bytes(F.col("ids"))).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert row["ids"] == ids
        assert row["decoded"] == row["again"] == library.decode(ids, skip_special_tokens=False)
        assert bytes(row["packed"]) == np.array(ids, "<u4").tobytes()


def test_single_bytes_decode_to_replacement_characters(spark):
    path = bytepairs.default_vocabulary()
    library = Tokenizer.from_file(path)
    lists = [list(range(a, a + 256)) for a in range(0, 50_257, 6_000)] + [None, []]
    rows = (spark.createDataFrame([(i, x) for i, x in enumerate(lists)], "n int, ids array<int>")
            .withColumn("text", bytepairs.decode(F.col("ids"), path)).collect())
    assert [row["text"] for row in sorted(rows)] == [library.decode(x or [], skip_special_tokens=False) for x in lists]


def test_forgetting_known_words_changes_nothing(monkeypatch):
    monkeypatch.setattr(bytepairs, "TABLE_BYTES", 0)
    words = bytepairs.Vocabulary(bytepairs.read_vocabulary(os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json"))
    first, again = (words.encode(["milliner and dress-maker", "milliner"]) for _ in range(2))
    assert all((a == b).all() for a, b in zip(first, again, strict=True))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bytepairs.encoded_documents(docs, bytepairs.default_vocabulary()).count() == 0
