"""SimHash near-duplicates, found by a self-join of a binary trie.

A fingerprint has a bit for each of the 64 bits of its shingles' hashes: 1 if
more than half of them have it. Fingerprints within a few bits of each other
link their documents, and linked documents form groups.

The fingerprints are the leaves of a binary trie. The join walks down pairs of
nodes together, adds up the bits in which their paths differ, and drops a pair
as soon as these exceed the limit. The trie is dealt over many tasks: of
``limit + 1`` blocks of bits, two near fingerprints have at least one in common, so
each fingerprint goes to one task per block, and there the walk starts below
the node that the block leads to. Equal fingerprints are one leaf, however many
documents share them.

A null text counts as empty. Texts without words have the fingerprint 0. Repeated
rows are near duplicates of each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.rows import ROW_KEY, keyed_rows, text_slices, without_ids
from quire.operators.graph import connected_components
from quire.session import checkpoint_root

SHINGLE_WORDS = 3
MOST_BITS = 2
#: Pairs of nodes that a task follows at once.
PAIRS_AT_ONCE = 2_000_000


def fingerprint(text: str, shingle_words: int) -> int:
    """SimHash of a text's shingles: words between ASCII white space, A-Z in lower case."""
    from xxhash import xxh64_intdigest

    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False)) \
        if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        some = hashes[start:start + (1 << 16)]
        ones += np.unpackbits(some.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of a whole text as a long (its bits are those of the unsigned number)."""
    @F.pandas_udf("long")
    def hashed(texts):
        import pandas as pd

        found = [fingerprint(x, shingle_words) for _, run in text_slices(texts.tolist()) for x in run]
        return pd.Series(np.array(found, np.uint64).view(np.int64))

    return hashed(text)


def near_pairs(keys: np.ndarray, block: int, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of ``keys`` with equal leading ``block`` bits and at most ``most_bits`` other differing ones.

    keys: distinct unsigned numbers in ascending order, the leaves of the trie. A
    node is a range of them. Pairs of nodes are walked down bit by bit.
    """
    def together(start, end):
        return np.stack([start, end, start, end, np.zeros_like(start)])

    tops = keys >> np.uint64(64 - block) if block else np.zeros_like(keys)
    starts = np.flatnonzero(np.concatenate([[True], tops[1:] != tops[:-1]])) if len(keys) else np.zeros(0, np.int64)
    ends = np.append(starts[1:], len(keys))
    left, right = [], []
    waiting = [(63 - block, together(starts, ends))]
    while waiting:
        bit, pairs = waiting.pop()
        first, last, other, end, differing = pairs
        lone = (last - first == 1) & (end - other == 1)  # two leaves: compare them at once
        a, b = first[lone], other[lone]
        near = (a != b) & (np.bitwise_count(keys[a] ^ keys[b]) <= most_bits)
        left.append(a[near])
        right.append(b[near])
        pairs = pairs[:, ~lone]
        if not pairs.size or bit < 0:
            continue
        if pairs.shape[1] > PAIRS_AT_ONCE:
            half = pairs.shape[1] // 2
            waiting += [(bit, pairs[:, :half]), (bit, pairs[:, half:])]
            continue
        first, last, other, end, differing = pairs
        ones = np.concatenate([[0], np.cumsum(keys >> np.uint64(bit) & np.uint64(1), dtype=np.int64)])
        middle, centre = last - ones[last] + ones[first], end - ones[end] + ones[other]
        below = [np.stack([first, middle, other, centre, differing]), np.stack([middle, last, centre, end, differing]),
                 np.stack([first, middle, centre, end, differing + 1]),
                 np.stack([middle, last, other, centre, differing + 1])[:, first != other]]
        pairs = np.concatenate(below, axis=1)
        waiting.append((bit - 1, pairs[:, (pairs[0] < pairs[1]) & (pairs[2] < pairs[3]) & (pairs[4] <= most_bits)]))
    return np.concatenate(left), np.concatenate(right)


def forest(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``size`` nodes the smallest node that the pairs connect it with."""
    root = np.arange(size)
    while len(left):
        least = np.minimum(root[left], root[right])
        np.minimum.at(root, root[left], least)
        np.minimum.at(root, root[right], least)
        root = root[root]
        open_ = root[left] != root[right]
        left, right = left[open_], right[open_]
    while (root[root] != root).any():
        root = root[root]
    return root


def fingerprint_links(fingerprints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links (src, dst) that connect all distinct fingerprints (column fingerprint) within ``most_bits`` of each other.

    Of the near pairs in one task, those that connect each fingerprint with the
    first of its group are returned: the groups are whole, and no group gives
    more links than it has members.
    """
    blocks = most_bits + 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    bits = F.col("fingerprint")
    turned = F.array(*(F.struct(F.lit(start).alias("turn"), F.lit(end - start).alias("width"),
                                (F.shiftleft(bits, start).bitwiseOR(F.shiftrightunsigned(bits, 64 - start))
                                 if start else bits).alias("key"))
                       for start, end in zip(edges, edges[1:], strict=False)))

    def join(batches):
        rows = [batch for batch in batches if batch.num_rows]
        if not rows:
            return
        table = pa.Table.from_batches(rows)
        turns, widths, keys = (table[name].to_numpy() for name in ("turn", "width", "key"))
        for turn in np.unique(turns):
            here = turns == turn
            own = np.unique(keys[here].view(np.uint64))
            root = forest(len(own), *near_pairs(own, int(widths[here][0]), most_bits))
            back = (own >> np.uint64(turn) | own << np.uint64(64 - turn) if turn else own).view(np.int64)
            moved = np.flatnonzero(root != np.arange(len(own)))
            yield pa.RecordBatch.from_arrays([pa.array(back[moved]), pa.array(back[root[moved]])], ["src", "dst"])

    dealt = fingerprints.select("fingerprint").distinct().select(F.explode(turned).alias("_part")).select("_part.*")
    return (dealt.repartition("turn", F.expr("shiftrightunsigned(key, 64 - width)"))
            .mapInArrow(join, "src long, dst long"))


def with_first_of_group(prints: DataFrame, order: Column, most_bits: int) -> DataFrame:
    """``prints`` (saved, with a column fingerprint) and the least ``order`` in each row's group, as ``_first``."""
    leaves = prints.groupBy("fingerprint").agg(F.min(order).alias("_least"))
    links = fingerprint_links(prints, most_bits)
    starting = prints.select(F.col("fingerprint").alias("node"), F.col("fingerprint").alias("label")).distinct()
    groups = connected_components(links, starting, label_node=lambda label: label)
    leaves = leaves.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "_least", F.coalesce("label", "fingerprint").alias("_group"))
    least = leaves.groupBy("_group").agg(F.min("_least").alias("_first"))
    return prints.join(leaves.join(least, "_group").select("fingerprint", "_first"), "fingerprint")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          most_bits: int = MOST_BITS) -> DataFrame:
    """Groups of documents (doc_id, text) with near fingerprints.

    Returns a row per document: doc_id, fingerprint (16 hexadecimal digits),
    component_id (the smallest doc_id that can be reached over links; null if
    all documents in the group lack an id).
    """
    checkpoint_root(docs.sparkSession)
    prints = docs.select("doc_id", simhash(F.col("text"), shingle_words).alias("fingerprint")).checkpoint()
    return with_first_of_group(prints, F.col("doc_id"), most_bits).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("_first").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """``docs`` with exactly one row of each group, that with the smallest doc_id; one without an id only if none has any."""
    rows = keyed_rows(docs)
    checkpoint_root(docs.sparkSession)
    prints = rows.select("doc_id", ROW_KEY, simhash(F.col("text"), shingle_words).alias("fingerprint")).checkpoint()
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW_KEY)
    others = with_first_of_group(prints, order, most_bits).where(F.col(ROW_KEY) != F.col("_first")[ROW_KEY])
    return without_ids(rows, others.select(ROW_KEY).checkpoint(), ROW_KEY).select(docs.columns)


def near_duplicates(spark, tables: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(spark.read.parquet(f"{tables}/documents.parquet"))
