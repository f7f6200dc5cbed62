"""Runs of repeated words: stretches of a text that say the same few words again and again.

A run is a stretch of words with a smallest period q (words q apart are equal) that is
several periods long and can't be extended on either side. All runs of a text are found
by asking where parts of it occur again nearby:

1. Sorting all suffixes of the text by doubling gives, for each power of two, which
   stretches of that many words are equal; equal ones stand side by side in the suffix array.
2. Blocks of each power-of-two length start at every half of it. A run whose period is
   over half a block's length and not above it holds a block that occurs again one period
   later. A wavelet tree over the suffix array gives the next occurrence in the window behind
   a block: occurrences so near to each other are in arithmetic progression, and their
   distance is a candidate period.
3. A candidate is extended to both sides as far as words that are one period apart are equal.

The texts of a slice are searched together. A mark that occurs once ends each of them, so
nothing is found across texts.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.llm.pieces import Numbers
from quire.llm.rows import text_slices

#: Periods that a run has at least, and its words at least.
PERIODS, WORDS = 4, 6
RUNS = T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")]))
ROWS_AT_ONCE = 256
#: Characters searched together; the arrays of so many stay in a processor's cache.
SLICE_CHARS = 1 << 18


def sorted_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffix array of ``symbols``, and for each power of two where the suffixes' first so many symbols begin in it.

    The last symbol must occur once. Suffixes that stand alone aren't touched again.
    The lists end with the first in which all stand alone.
    """
    size = len(symbols)
    order = np.argsort(symbols, kind="stable")
    starts = np.append(True, symbols[order[1:]] != symbols[order[:-1]])
    levels, width = [], 1
    while True:
        group = np.maximum.accumulate(np.where(starts, np.arange(size), 0))
        rank = np.empty(size, np.int32)
        rank[order] = group
        levels.append(rank)
        unsorted = np.flatnonzero(~(starts & np.append(starts[1:], True)))
        if not len(unsorted):
            return order, levels
        suffixes = order[unsorted]
        key = group[unsorted] * size + rank[suffixes + width]
        by_key = np.argsort(key, kind="stable")
        key = key[by_key]
        order[unsorted] = suffixes[by_key]
        starts[unsorted] = np.append(True, key[1:] != key[:-1])
        width *= 2


class WaveletTree:
    """Answers which is the smallest number from a limit on between two places of a list of numbers."""

    def __init__(self, numbers: np.ndarray):
        self.size, self.levels = len(numbers), []
        for bit in reversed(range(self.size.bit_length())):
            upper = (numbers >> bit & 1).astype(bool)
            lower_before = np.zeros(self.size + 1, np.int32)
            np.cumsum(~upper, out=lower_before[1:])
            self.levels.append((bit, lower_before))
            numbers = np.concatenate([numbers[~upper], numbers[upper]])

    @staticmethod
    def step(lower_before: np.ndarray, low: np.ndarray, high: np.ndarray, lower: np.ndarray, upper: np.ndarray):
        """Where the numbers between two places go in the next level, if their bit is set (``upper``) or not."""
        shift = lower_before[-1]
        return np.where(upper, shift + low - lower[0], lower[0]), np.where(upper, shift + high - lower[1], lower[1])

    def successors(self, low: np.ndarray, high: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """For each range of places, the smallest number of at least ``limit`` in it, or the list's size if there is none."""
        found = np.full(len(low), self.size, np.int32)
        # How many numbers of the range are below the limit, ...
        below, at, end = np.zeros(len(low), np.int32), low, high
        for bit, lower_before in self.levels:
            lower = lower_before[at], lower_before[end]
            upper = (limit >> bit & 1).astype(bool)
            below += np.where(upper, lower[1] - lower[0], 0)
            at, end = self.step(lower_before, at, end, lower, upper)
        # ... and the number that comes after them by size.
        some = np.flatnonzero(below < high - low)
        skip, at, end, number = below[some], low[some], high[some], np.zeros(len(some), np.int32)
        for bit, lower_before in self.levels:
            lower = lower_before[at], lower_before[end]
            count = lower[1] - lower[0]
            upper = skip >= count
            skip = np.where(upper, skip - count, skip)
            number |= upper.astype(np.int32) << bit
            at, end = self.step(lower_before, at, end, lower, upper)
        found[some] = number
        return found


def equal_after(levels: list[np.ndarray], first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """How many symbols from ``first`` on equal those from ``second`` on."""
    count = np.zeros(len(first), np.int64)
    for k, rank in reversed(list(enumerate(levels))):
        count += (rank[first + count] == rank[second + count]).astype(np.int64) << k
    return count


def equal_before(levels: list[np.ndarray], first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """How many symbols before ``first`` equal those before ``second``, which lies behind it."""
    count = np.zeros(len(first), np.int64)
    for k, rank in reversed(list(enumerate(levels))):
        at = first - count - (1 << k)
        inside = np.maximum(at, 0)
        count += ((at >= 0) & (rank[inside] == rank[inside + second - first])).astype(np.int64) << k
    return count


def runs_in(symbols: np.ndarray, periods: int = PERIODS, words: int = WORDS) -> np.ndarray:
    """All runs in ``symbols``, the last of which occurs once: rows of start, length and period, in order.

    ``periods`` is 4 or more: shorter runs may have no block that occurs again inside them.
    """
    order, levels = sorted_suffixes(symbols)
    tree, size, found = WaveletTree(order), len(symbols), [np.zeros((0, 3), np.int64)]
    # The last level has no equal blocks.
    for k, rank in enumerate(levels[:-1]):
        length, step = 1 << k, max(1, 1 << k >> 1)
        equal = np.bincount(rank, minlength=size)
        blocks = np.arange(0, size, step, dtype=np.int32)
        blocks = blocks[equal[rank[blocks]] > 1]
        # A single word's window is the word behind it.
        if k == 0:
            blocks = blocks[rank[blocks] == rank[blocks + 1]]
        low = rank[blocks]
        period = tree.successors(low, low + equal[low].astype(np.int32), blocks + 1) - blocks
        near = (period <= length) & (period > length // 2)
        blocks, period = blocks[near].astype(np.int64), period[near].astype(np.int64)
        start = blocks - equal_before(levels, blocks, blocks + period)
        end = blocks + equal_after(levels, blocks, blocks + period) + period
        long = end - start >= np.maximum(words, periods * period)
        found.append(np.stack([start, end - start, period], axis=1)[long])
    return ordered(np.concatenate(found))


def ordered(runs: np.ndarray) -> np.ndarray:
    """Distinct runs by start, then period."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    return runs[np.append(True, (runs[1:] != runs[:-1]).any(axis=1))[:len(runs)]]


def searched(texts: list[str], periods: int, words: int) -> tuple[list[np.ndarray], list[bytes]]:
    """The runs of each text, and each text without the words that repeat a run's first period."""
    split = [text.encode().split() for text in texts]
    number = Numbers()
    ends = np.cumsum([len(own) + 1 for own in split])
    symbols = np.empty(ends[-1], np.int64)
    inside = np.ones(len(symbols), bool)
    inside[ends - 1] = False
    symbols[inside] = np.fromiter(map(number.__getitem__, itertools.chain.from_iterable(split)), np.int64, inside.sum())
    symbols[~inside] = len(number) + np.arange(len(split))
    runs = runs_in(symbols, periods, words)
    covered = np.zeros(len(symbols) + 1, np.int64)
    np.add.at(covered, runs[:, 0] + runs[:, 2], 1)
    np.add.at(covered, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(covered[:-1]) == 0
    own_runs, collapsed = [], []
    bounds = np.searchsorted(runs[:, 0], np.append(0, ends)).tolist()
    for own, start, (a, b) in zip(split, np.append(0, ends[:-1]).tolist(), itertools.pairwise(bounds), strict=True):
        own_runs.append(runs[a:b] - [start, 0, 0])
        collapsed.append(b" ".join(itertools.compress(own, kept[start:start + len(own)]) if b > a else own))
    return own_runs, collapsed


def find_runs(docs: DataFrame, periods: int = PERIODS, words: int = WORDS) -> DataFrame:
    """``docs`` with the runs of their whole texts and the texts without the repetition, a row for each row.

    Words are what white space (ASCII) separates. ``runs`` lists start and length in words and the smallest period,
    by start, then period. ``collapsed`` has the words that no run contains after its first period, with one space between.
    Null texts have no words. Columns of these names are replaced.
    """
    if periods < 4:
        raise ValueError("runs of fewer than four periods can't all be found")
    docs = docs.drop("runs", "collapsed")
    schema = T.StructType([*docs.schema.fields, T.StructField("runs", RUNS), T.StructField("collapsed", T.StringType())])
    fields = [pa.field(name, pa.int64()) for name in RUNS.elementType.names]

    def search(batches):
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                rows = batch.slice(start, ROWS_AT_ONCE)
                for first, texts in text_slices(rows["text"].to_pylist(), SLICE_CHARS):
                    runs, collapsed = searched(texts, periods, words)
                    flat = pa.StructArray.from_arrays([pa.array(column) for column in np.concatenate(runs).T.copy()], fields=fields)
                    lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, runs)]).astype(np.int32)), flat)
                    yield pa.RecordBatch.from_arrays([*rows.slice(first, len(texts)).columns, lists,
                                                      pa.array(collapsed, pa.binary()).cast(pa.string())], schema.names)

    return docs.mapInArrow(search, schema)


def strongest(runs: Column) -> Column:
    """The run with the most periods (the first of equal ones), or null."""
    return F.aggregate(runs, F.lit(None).cast(RUNS.elementType), lambda best, run: F.when(
        best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best))


def summarize_runs(found: DataFrame) -> DataFrame:
    """Per row of ``find_runs``: doc_id, n_runs, the strongest run (start, length, period, and how often it says its
    words, in thousandths) and checksums of all runs and of the collapsed text."""
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return (found.withColumn("run", strongest(F.col("runs")))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "run.start", "run.length", "run.period",
                    F.expr("1000 * run.length div run.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
