"""Benchmark decontamination by spaced-seed hashing.

A seed is a fixed mask over consecutive words: the words under a 1 are hashed
together, those under a 0 are ignored, so a hash survives substitutions there.
The hashes of the benchmark's items are joined with those at every word of every
document. Each hit lines an item up with a place in a document; there all words
of the item are compared with their counterparts.

Items too short for that get more masks, laid on their first words only; items
shorter than a mask are found by the hash of all their words.

Everything is DataFrame operations. A document's words become an array of
hashes once; its positions are expanded only inside the stage that looks them up.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.session import checkpoint_root

#: Words that count are under a 1. Both masks span nine words and weigh six. Wherever two of
#: thirteen consecutive words are replaced, one of the masks has a place that ignores both.
MASKS = ("110100111", "110011101")
#: Seeds that are looked up at once: about 100 MB in an executor.
SEEDS_AT_ONCE = 100_000


def word_hashes(text: Column) -> Column:
    """64-bit hashes of a text's words: letters and digits, in lower case."""
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    return F.transform(words, lambda word: F.xxhash64(word))


def seed_hashes(words: str, at: str, masks: tuple[str, ...]) -> Column:
    """The hash of each mask laid on the words from position ``at`` (from 0)."""
    return F.array(*(F.xxhash64(F.lit(k), *(F.expr(f"{words}[{at} + {i}]") for i, bit in enumerate(mask) if bit == "1"))
                     for k, mask in enumerate(masks)))


def covering_masks(span: int, replaced: int) -> tuple[str, ...]:
    """Masks over ``span`` words, one of which ignores any ``replaced`` words: each leaves out so many of some blocks."""
    blocks = min(span, max(1, 3 * replaced))
    return tuple("".join("0" if i * blocks // span in out else "1" for i in range(span))
                 for out in itertools.combinations(range(blocks), min(replaced, blocks)))


def find_leaks(docs: DataFrame, benchmark: DataFrame, masks: tuple[str, ...] = MASKS, stretch: int = 13,
               substitutions: int = 2) -> DataFrame:
    """Benchmark items (item_id, text) that occur in documents (doc_id, text).

    An item occurs where ``stretch`` consecutive words of it (all, if it has
    fewer) stand in the document with at most ``substitutions`` of them
    replaced; words beyond the document's ends count as replaced. Items shorter
    than a mask, down to one word, occur where all their words stand unchanged.
    Case and punctuation don't matter; null and empty texts have no words.

    Returns doc_id, item_id, matched (most equal words of the item at one place)
    and item_words, a row for each pair. Repeated rows give one pair.

    The seeds are counted before they are broadcast. Of a benchmark with more
    than ``SEEDS_AT_ONCE``, parts of that size are looked up one after another.
    """
    checkpoint_root(docs.sparkSession)
    span = max(map(len, masks))
    places = "CASE WHEN size(_words) >= {0} THEN sequence(0, size(_words) - {0}) END".format(span)
    covering = covering_masks(span, substitutions)
    texts = benchmark.select("item_id", word_hashes(F.col("text")).alias("_item")).withColumn("_size", F.size("_item"))
    long = (texts.where(F.col("_size") >= max(span, stretch))
            .select("item_id", "_item", F.explode(F.expr(places.replace("_words", "_item"))).alias("_item_at"))
            .select("item_id", "_item", "_item_at", F.explode(seed_hashes("_item", "_item_at", masks)).alias("_seed"),
                    F.lit("long").alias("_kind")))
    middle = (texts.where((F.col("_size") >= span) & (F.col("_size") < stretch))
              .select("item_id", "_item", F.lit(0).alias("_item_at"), F.explode(seed_hashes("_item", "0", covering)).alias("_seed"),
                      F.lit("middle").alias("_kind")))
    short = (texts.where((F.col("_size") > 0) & (F.col("_size") < span))
             .select("item_id", "_item", F.lit(0).alias("_item_at"), F.xxhash64("_item").alias("_seed"), F.lit("short").alias("_kind")))
    items = long.unionByName(middle).unionByName(short).distinct().checkpoint()
    kinds = {row["_kind"]: row for row in items.groupBy("_kind").agg(
        F.count("*").alias("seeds"), F.collect_set(F.when(F.size("_item") < span, F.size("_item"))).alias("sizes")).collect()}

    words = docs.select("doc_id", word_hashes(F.col("text")).alias("_words"))
    beyond = F.array_repeat(F.lit(0).cast("long"), substitutions)

    def seeds(words: DataFrame, masks: tuple[str, ...]) -> DataFrame:
        return (words.select("doc_id", "_words", F.explode(F.expr(places)).alias("_at"))
                .select("doc_id", "_words", "_at", F.explode(seed_hashes("_words", "_at", masks)).alias("_seed")))

    def runs(sizes: list[int]) -> DataFrame:
        """The hash of every run of so many words."""
        starts = "CASE WHEN size(_words) > 0 THEN sequence(0, size(_words) - 1) END"
        return (words.select("doc_id", "_words", F.explode(F.expr(starts)).alias("_at"))
                .select("doc_id", F.explode(F.array(*(F.expr(
                    f"CASE WHEN _at + {size} <= size(_words) THEN xxhash64(slice(_words, _at + 1, {size})) END")
                    for size in sorted(sizes)))).alias("_seed")))

    equal = F.expr("transform(_item, (word, i) -> CASE WHEN _from + i >= 0 AND _from + i < size(_words)"
                   " AND word = _words[_from + i] THEN 1 ELSE 0 END)")
    found = None
    for kind in sorted(kinds) or ["long"]:
        parts = max(1, -(-kinds[kind]["seeds"] // SEEDS_AT_ONCE)) if kinds else 1
        for part in range(parts):
            some = F.broadcast(items.where((F.col("_kind") == kind) & F.expr(f"pmod(_seed, {parts}) = {part}")))
            if kind == "short":
                hits = runs(kinds[kind]["sizes"]).join(some, "_seed").select(
                    "doc_id", "item_id", F.size("_item").alias("item_words"), F.array_repeat(F.lit(1), F.size("_item")).alias("_equal"))
            else:
                looked_up = seeds(words, masks) if kind == "long" else seeds(
                    words.withColumn("_words", F.concat(beyond, "_words", beyond)), covering)
                hits = (looked_up.join(some, "_seed")
                        .select("doc_id", "item_id", "_item", "_words", (F.col("_at") - F.col("_item_at")).alias("_from"))
                        .select("doc_id", "item_id", F.size("_item").alias("item_words"), equal.alias("_equal")))
            found = hits if found is None else found.unionByName(hits)
    # The comparison stays out of the join's condition, which would copy a document's words for every seed.
    best = F.expr(f"array_max(transform(sequence(1, item_words - least({stretch}, item_words) + 1),"
                  f" i -> aggregate(slice(_equal, i, least({stretch}, item_words)), 0, (sum, x) -> sum + x)))")
    return (found.groupBy("doc_id", "item_id")
            .agg(F.max(F.expr("aggregate(_equal, 0, (sum, x) -> sum + x)")).alias("matched"),
                 F.max("item_words").alias("item_words"), F.max(best).alias("_best"))
            .where(F.col("_best") >= F.least(F.lit(stretch), F.col("item_words")) - substitutions).drop("_best"))


def benchmark_leaks(spark, tables: str) -> DataFrame:
    """Every pair of a document and a benchmark item that occurs in it."""
    return find_leaks(spark.read.parquet(f"{tables}/documents.parquet"),
                      spark.read.parquet(f"{tables}/benchmark.parquet"))
