"""Ranked lexical search: the documents that match a text's terms best.

Texts fall into terms: letters and digits in a row, A-Z in lower case. A document scores by
each term of an item that it holds, the more the rarer the term, the more often it stands in the
document and the shorter the document is. Scores are integers, so they are the same everywhere.

Each task turns its documents into posting lists, shard by shard, and searches them for
every item:

1. A sparse table over the postings tells where the greatest impact between two places of a
   list is. For any interval of documents, the greatest impacts of the item's terms add up to a
   bound that no document in it exceeds.
2. The intervals with the highest bounds are taken first. One is split at the document where
   its strongest term has its greatest impact. That document is scored, and both sides
   get bounds of their own.
3. Intervals that can't beat an item's last place so far are left out. Places carry over
   from shard to shard.

The best of all tasks are then ranked per item. How often terms occur in the corpus is
counted before, over all documents.
"""

from __future__ import annotations

import itertools
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.llm.rows import text_slices
from quire.session import run_folder

PLACES = 20
#: Characters of items that are searched for in one pass over the documents; a task keeps their terms and places.
ITEM_CHARS = 4 << 20
#: Postings of a shard, for which a task keeps a table of about 100 bytes each.
SHARD_POSTINGS = 1 << 20
#: Items searched at a time, and intervals that each of them splits in a round.
ITEMS_AT_ONCE, INTERVALS_AT_ONCE = 32, 32
ROWS_AT_ONCE = 256
SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
TERM_BYTES = bytes.maketrans(SEPARATORS + bytes(range(65, 91)), b" " * len(SEPARATORS) + bytes(range(97, 123)))
LAST = np.iinfo(np.int64).max


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TERM_BYTES).split()


class Terms(dict):
    """Numbers of the terms that are searched for; -1 for all others."""

    def __missing__(self, term):
        return -1


def count_terms(texts: list[str], number: Terms) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """How many terms each text has, and of those in ``number``: text, term and how often it stands there."""
    split = [terms(text) for text in texts]
    sizes = np.fromiter(map(len, split), np.int64, len(split))
    found = np.fromiter(map(number.__getitem__, itertools.chain.from_iterable(split)), np.int64, sizes.sum())
    known = found >= 0
    keys, often = np.unique((np.repeat(np.arange(len(split)), sizes) * max(1, len(number)) + found)[known], return_counts=True)
    return sizes, *np.divmod(keys, max(1, len(number))), often


def id_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Ids and texts of a task's documents, some megabytes at a time."""
    for batch in batches:
        for start in range(0, len(batch), ROWS_AT_ONCE):
            rows = batch.slice(start, ROWS_AT_ONCE)
            ids = rows["doc_id"].cast(pa.int64()).fill_null(LAST).to_numpy(zero_copy_only=False)
            for first, texts in text_slices(rows["text"].to_pylist()):
                yield ids[first:first + len(texts)], texts


def term_weights(docs: DataFrame, number: Terms) -> tuple[np.ndarray, int, int]:
    """Weights of the terms in ``number``, the documents that have any terms, and how many these have in all."""

    def count(batches):
        holding, having, total = np.zeros(len(number), np.int64), 0, 0
        for _, texts in id_slices(batches):
            sizes, _, term, _ = count_terms(texts, number)
            holding += np.bincount(term, minlength=len(number))
            having, total = having + np.count_nonzero(sizes), total + int(sizes.sum())
        some = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(some, [-1, -2])), pa.array(np.append(holding[some], [having, total]))],
                                         ["term", "n"])

    counts = dict(docs.select("doc_id", "text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect())
    having, total = counts.get(-1, 0), counts.get(-2, 0)
    weights = [math.floor(1000 * math.log((2 * having + 2) / (2 * counts.get(i, 0) + 1))) for i in range(len(number))]
    return np.array(weights, np.int64), having, total


class Shard:
    """Posting lists of some documents, which are numbered by ascending id, and their sparse table."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, doc: np.ndarray, term: np.ndarray, often: np.ndarray,
                 weights: np.ndarray, having: int, total: int):
        by_id = np.argsort(ids, kind="stable")
        self.ids, place = ids[by_id], np.argsort(by_id)
        key = term * len(ids) + place[doc]
        order = np.argsort(key)
        self.keys, self.docs = key[order], place[doc][order]
        doc, term, often = doc[order], term[order], often[order]
        length = 75 + 25 * sizes[doc] * having // max(total, 1)
        self.impacts = weights[term] * (1_000_000_000 * often // (1000 * often + 12 * length))
        self.bounds = np.searchsorted(term, np.arange(len(weights) + 1))
        # Row k of the table: where the greatest of the 2**k impacts from each place on is.
        self.table = [np.arange(len(term), dtype=np.int32)]
        for k in range(int(np.diff(self.bounds).max(initial=1)).bit_length() - 1):
            above = self.table[-1]
            other = above[np.minimum(np.arange(1 << k, len(above) + (1 << k)), len(above) - 1)]
            self.table.append(np.where(self.impacts[other] > self.impacts[above], other, above))
        self.table = np.concatenate(self.table)

    def greatest(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The places of the greatest impacts in ranges of at least one posting."""
        k = np.frexp(high - low)[1].astype(np.int64) - 1
        row = k * len(self.docs)
        first, second = self.table[row + low], self.table[row + high - (1 << k)]
        return np.where(self.impacts[second] > self.impacts[first], second, first)

    def search(self, item: np.ndarray, term: np.ndarray, times: np.ndarray, best: Places) -> None:
        """Enters the documents that ``best`` should have for items, given as their terms and how often each stands in them."""
        pool = Intervals(self, item, self.bounds[term], self.bounds[term + 1], times)
        while len(pool.item):
            pool.keep(best.open(pool.item, pool.bound, self.ids[pool.first]))
            owner, item, low, high, times, split = pool.take(INTERVALS_AT_ONCE)
            if not len(item):
                continue
            term = self.keys[low] // len(self.ids)
            middle = np.searchsorted(self.keys, term * len(self.ids) + split[owner])
            present = (middle < high) & (self.docs[np.minimum(middle, len(self.docs) - 1)] == split[owner])
            begin = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            score = np.add.reduceat(np.where(present, times * self.impacts[np.minimum(middle, len(self.docs) - 1)], 0), begin)
            best.enter(item, score, self.ids[split])
            for side in ((low, middle), (middle + present, high)):
                pool.add(owner, item, *side, times)


class Intervals:
    """Intervals of documents, for items: each has the ranges of its item's postings in it."""

    def __init__(self, shard: Shard, item: np.ndarray, low: np.ndarray, high: np.ndarray, times: np.ndarray):
        self.shard = shard
        self.item = self.bound = self.split = self.first = self.begin = self.size = np.zeros(0, np.int64)
        self.ranges = np.zeros((0, 3), np.int64)
        self.add(item, np.arange(item.max(initial=-1) + 1), low, high, times)

    def add(self, owner: np.ndarray, item: np.ndarray, low: np.ndarray, high: np.ndarray, times: np.ndarray) -> None:
        """Intervals numbered by ``owner`` (in order), each with the ranges of postings that name it, for the items of these numbers."""
        some = high > low
        owner, low, high, times = owner[some], low[some], high[some], times[some]
        if not len(owner):
            return
        top = self.shard.greatest(low, high)
        worth = times * self.shard.impacts[top]
        begin = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        size = np.diff(np.append(begin, len(owner)))
        strongest = np.maximum.reduceat(worth, begin)
        where = np.flatnonzero(worth == np.repeat(strongest, size))
        where = where[np.append(True, owner[where[1:]] != owner[where[:-1]])]
        for name, values in {"item": item[owner[begin]], "bound": np.add.reduceat(worth, begin), "split": self.shard.docs[top[where]],
                             "first": np.minimum.reduceat(self.shard.docs[low], begin), "begin": begin + len(self.ranges), "size": size}.items():
            setattr(self, name, np.append(getattr(self, name), values))
        self.ranges = np.concatenate([self.ranges, np.stack([low, high, times], axis=1)])

    def keep(self, which: np.ndarray) -> None:
        for name in ("item", "bound", "split", "first", "begin", "size"):
            setattr(self, name, getattr(self, name)[which])

    def take(self, most: int) -> tuple[np.ndarray, ...]:
        """Takes out each item's ``most`` intervals of highest bound."""
        order = np.lexsort((-self.bound, self.item))
        begins = np.flatnonzero(np.append(True, np.diff(self.item[order]) != 0)[:len(order)])
        place = np.arange(len(order)) - np.repeat(begins, np.diff(np.append(begins, len(order))))
        taken = order[place < most]
        item, split, begin, size = self.item[taken], self.split[taken], self.begin[taken], self.size[taken]
        self.keep(order[place >= most])
        owner = np.repeat(np.arange(len(taken)), size)
        ranges = self.ranges[np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())]
        if len(self.ranges) > 1 << 20 and 4 * self.size.sum() < len(self.ranges):
            self.ranges = self.ranges[np.repeat(self.begin - np.cumsum(self.size) + self.size, self.size) + np.arange(self.size.sum())]
            self.begin = np.cumsum(self.size) - self.size
        return owner, item, *ranges.T, split


class Places:
    """The best documents so far for each of some items: score and id, best first; 0 where a place is free."""

    def __init__(self, items: int, places: int):
        self.scores, self.ids = np.zeros((items, places), np.int64), np.full((items, places), LAST)

    def open(self, item: np.ndarray, bound: np.ndarray, lowest: np.ndarray) -> np.ndarray:
        """Whether documents of these scores at most, with these ids at least, could get a place."""
        last, id_ = self.scores[item, -1], self.ids[item, -1]
        return (bound > last) | ((bound == last) & (bound > 0) & (lowest < id_))

    def enter(self, item: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        good = self.open(item, score, ids)
        item, score, ids = item[good], score[good], ids[good]
        touched, places = np.unique(item), self.scores.shape[1]
        item = np.append(np.repeat(touched, places), item)
        score, ids = np.append(self.scores[touched], score), np.append(self.ids[touched], ids)
        order = np.lexsort((ids, -score, item))
        begins = np.searchsorted(item[order], touched)
        chosen = order[begins[:, None] + np.arange(places)]
        self.scores[touched], self.ids[touched] = score[chosen], ids[chosen]


def best_documents(docs: DataFrame, items: list[tuple[object, str | None]], places: int) -> DataFrame:
    """The best documents of each task for each item (by its number in ``items``): item, doc_id, score."""
    counted = [Counter(terms(text)) for _, text in items]
    number = Terms((term, i) for i, term in enumerate(dict.fromkeys(itertools.chain.from_iterable(counted))))
    weights, having, total = term_weights(docs, number)
    wanted = np.array([(i, number[term], times) for i, own in enumerate(counted) for term, times in own.items()], np.int64).reshape(-1, 3)

    def search(batches):
        best, parts, held, first = Places(len(items), places), [], 0, 0

        def finish():
            ids, sizes, doc, term, often = map(np.concatenate, zip(*parts, strict=True))
            shard = Shard(ids, sizes, doc, term, often, weights, having, total)
            for start in range(0, len(items), ITEMS_AT_ONCE):
                a, b = np.searchsorted(wanted[:, 0], [start, start + ITEMS_AT_ONCE])
                shard.search(*wanted[a:b].T, best)

        for ids, texts in id_slices(batches):
            sizes, doc, term, often = count_terms(texts, number)
            parts.append((ids, sizes, doc + first, term, often))
            held, first = held + len(doc), first + len(texts)
            if held >= SHARD_POSTINGS:
                finish()
                parts, held, first = [], 0, 0
        if held:
            finish()
        item, place = np.nonzero(best.scores)
        ids = best.ids[item, place]
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(ids, mask=ids == LAST), pa.array(best.scores[item, place])],
                                         ["item", "doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(search, "item long, doc_id long, score long")


def item_blocks(items: DataFrame) -> Iterator[list[tuple[object, str | None]]]:
    """Ids and texts of ``items``, in lists of about ``ITEM_CHARS`` characters."""
    block, size = [], 0
    for row in items.select("item_id", "text").toLocalIterator():
        block.append(tuple(row))
        size += 1 + len(row["text"] or "")
        if size >= ITEM_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def rank_documents(docs: DataFrame, items: DataFrame, places: int = PLACES) -> DataFrame:
    """The best documents (doc_id long, text) for each row of ``items`` (item_id, text): item_id, rank from 1, doc_id, score.

    Equal scores go by ascending doc_id, missing ids last. Only documents with a score above 0 are ranked, so null
    and empty texts find nothing and aren't found. Repeated rows count as rows of their own. Items go
    through the documents in blocks of bounded size; each block's result is saved.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "ranking")
    result = f"item_id {items.schema['item_id'].dataType.simpleString()}, rank int, doc_id long, score long"
    spark.createDataFrame([], result).write.parquet(folder)
    for block in item_blocks(items):
        names = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(block)],
                                      f"item long, item_id {items.schema['item_id'].dataType.simpleString()}")
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        (best_documents(docs, block, places).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= places)
         .join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score").write.mode("append").parquet(folder))
    return spark.read.parquet(folder)


def benchmark_sources(spark, tables: str) -> DataFrame:
    """The documents nearest to each benchmark item by their words."""
    return rank_documents(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
