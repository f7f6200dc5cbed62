"""Document fingerprints by MinHash, and near duplicates by their bands.

A fingerprint has a slot for each of many universal hash functions: the least
value that the function takes over the text's shingles. The share of equal slots
estimates the Jaccard similarity of two texts' shingles. The functions are applied
to all shingles of a run of texts at once, in numpy.

For near duplicates, the slots are cut into bands, and texts with an equal band are
compared by their shingles. In each bucket, texts are compared with the first one
to begin with, which brings most near duplicates together. Then all pairs in a bucket
are compared whose texts are still in different groups; their number grows with the
square of such texts. Equal texts count as one throughout.

Words stand between white space, A-Z in lower case. Texts with fewer words than a
shingle are one shingle; texts without words, and null texts, are alike.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.rolling import Spans, mixed
from quire.llm.rows import text_slices
from quire.operators.graph import connected_components
from quire.session import checkpoint_root

SHINGLE_WORDS = 5
SLOTS = 128
BAND_SLOTS = 4
SIMILAR = 0.8
#: Bits of a slot that a fingerprint keeps; different values agree in them once in 65,536 times.
SLOT_BITS = 16


def shingles(texts: list[str], words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all shingles of all texts, and how many each text has (1 at least)."""
    data = np.frombuffer("\n".join(texts).encode("utf-8", "replace").lower() + b"\n", np.uint8)
    ends = np.cumsum(np.fromiter((len(text.encode("utf-8", "replace")) + 1 for text in texts), np.int64, len(texts)))
    space = (data == 32) | ((data >= 9) & (data <= 13))
    word_starts = np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))
    word_ends = np.flatnonzero(space & np.concatenate([[False], ~space[:-1]]))
    hashes = Spans(data).of(word_starts, word_ends)
    n_words = np.diff(np.searchsorted(word_starts, ends), prepend=0)
    counts = np.maximum(n_words - words + 1, 1)
    first = np.repeat(np.cumsum(n_words) - n_words - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    size = np.repeat(np.minimum(n_words, words), counts)
    found = np.zeros(len(first), np.uint64)
    padded = np.append(hashes, np.zeros(words, np.uint64))
    for i in range(words):
        found = np.where(size > i, mixed(found + padded[first + i]), found)
    return found, counts


def functions(slots: int) -> tuple[np.ndarray, np.ndarray]:
    """Odd factors and summands of the hash functions x -> factor * x + summand, modulo 2**32."""
    numbers = (mixed(np.arange(1, 2 * slots + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)
    return numbers[:slots] | np.uint32(1), numbers[slots:]


def signatures(texts: list[str], words: int = SHINGLE_WORDS, slots: int = SLOTS) -> np.ndarray:
    """A row of slots for each text."""
    found, counts = shingles(texts, words)
    values, starts = (found >> np.uint64(32)).astype(np.uint32), np.cumsum(counts) - counts
    result = np.empty((slots, len(texts)), np.uint32)
    for slot, (factor, summand) in enumerate(zip(*functions(slots), strict=True)):
        result[slot] = np.minimum.reduceat(values * factor + summand, starts)
    return result.T.astype(np.uint16)


def fingerprint(text: Column, words: int = SHINGLE_WORDS, slots: int = SLOTS) -> Column:
    """A whole text's fingerprint: the low ``SLOT_BITS`` bits of each slot, as binary."""
    @F.pandas_udf("binary")
    def hashed(texts):
        import pandas as pd

        return pd.Series([row.tobytes() for _, run in text_slices(texts.tolist(), 1 << 18)
                          for row in signatures(run, words, slots)], dtype=object)

    return hashed(text)


def likeness(left: Column, right: Column) -> Column:
    """Share of equal slots of two fingerprints, 0 to 1: an estimate of the texts' Jaccard similarity."""
    @F.pandas_udf("double")
    def alike(a, b):
        import pandas as pd

        if not len(a):
            return pd.Series([], dtype="f8")
        a, b = (np.frombuffer(b"".join(x), np.uint16).reshape(len(x), -1) for x in (a, b))
        return pd.Series((a == b).mean(axis=1))

    return alike(left, right)


def near_duplicate_groups(docs: DataFrame, similar: float = SIMILAR, words: int = SHINGLE_WORDS) -> DataFrame:
    """Groups of documents (doc_id, text) with a Jaccard similarity of ``similar`` or more.

    Returns doc_id and component_id, the smallest doc_id that can be reached over
    verified pairs; null if no document in the group has one. There is a row for each row.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("same", F.xxhash64("text"))
    prints = docs.select("doc_id", "same", fingerprint(F.col("text"), words).alias("print")).checkpoint()
    texts = prints.groupBy("same").agg(F.min("print").alias("print"))
    width = BAND_SLOTS * SLOT_BITS // 8
    bands = texts.select("same", F.posexplode(F.array(*(
        F.xxhash64(F.substring("print", 1 + i * width, width)) for i in range(SLOTS // BAND_SLOTS)))).alias("band", "value"))

    @F.pandas_udf("double")
    def jaccard(a, b):
        import pandas as pd

        sets = ([set(shingles([text], words)[0].tolist()) for text in x] for x in (a, b))
        return pd.Series([len(x & y) / len(x | y) for x, y in zip(*sets, strict=True)], dtype="f8")

    text = docs.select("same", "text").dropDuplicates(["same"])

    def verified(pairs: DataFrame) -> DataFrame:
        return (pairs.join(text.select(F.col("same").alias("src"), F.col("text").alias("a")), "src")
                .join(text.select(F.col("same").alias("dst"), F.col("text").alias("b")), "dst")
                .where(jaccard("a", "b") >= similar).select("src", "dst").checkpoint())

    def grouped(links: DataFrame) -> DataFrame:
        own = texts.select(F.col("same").alias("node"), F.col("same").alias("label"))
        groups = connected_components(links, own, label_node=lambda label: label)
        return (texts.select("same").join(groups, F.col("same") == F.col("node"), "left")
                .select("same", F.coalesce("label", "same").alias("group")).checkpoint())

    firsts = bands.groupBy("band", "value").agg(F.min("same").alias("src"))
    pairs = (bands.join(firsts, ["band", "value"]).where(F.col("src") != F.col("same"))
             .select("src", F.col("same").alias("dst")).distinct().checkpoint())
    links = verified(pairs)
    placed = bands.join(grouped(links), "same").checkpoint()
    others = placed.select("band", "value", F.col("same").alias("src"), F.col("group").alias("_group"))
    apart = (others.join(placed, ["band", "value"]).where((F.col("src") < F.col("same")) & (F.col("_group") != F.col("group")))
             .select("src", F.col("same").alias("dst")).distinct().join(pairs, ["src", "dst"], "left_anti"))
    members = prints.select("doc_id", "same").join(grouped(links.unionByName(verified(apart))), "same")
    least = members.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return members.join(least, "group").select("doc_id", "component_id")
