"""Exact removal of repeated passages with suffix arrays.

Every byte goes that lies in a string of ``length`` bytes which starts anywhere
else in the corpus as well, in the same document or another.

Suffix arrays of parts of a corpus find repeats across parts only if these are
compared with each other. To keep that small, windows of ``length`` bytes are
brought together by content first:

1. Each window has an anchor: of all short strings inside it, the one with the
   least hash. Equal windows have equal anchors at the same place. Successive
   windows mostly share one, so a document has an anchor for every hundred bytes or so.
2. Anchors that occur once need no further look. If what surrounds an anchor occurs
   in full elsewhere, all its windows are repeated. Of equal surroundings only one
   goes on, so thousands of copies of a text count as one.
3. The surroundings of each anchor that has different ones meet in a shard. Its
   suffix array and common prefixes show which windows are repeated. Where an
   anchor runs over from one shard into the next, the shards are merged by binary
   search. Anchors with very many surroundings are split into single windows, which
   meet by their hashes.
4. The documents are joined with their repeated windows and cut.

Texts are compared as UTF-8; null texts count as empty. Repeated rows are documents
of their own. Equality of surroundings rests on two 64-bit hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.llm.rolling import BASES, Spans
from quire.llm.suffixes import common_prefixes, suffix_array
from quire.session import checkpoint_root

LENGTH = 200
#: Bytes of an anchor's own string, as a share of the window.
ANCHOR_SHARE = 0.32
#: Surroundings of one anchor that meet in a shard; those of anchors with more meet window by window.
MOST_SURROUNDINGS = 4096
#: Surroundings in a shard: about 3 MB of text.
SHARD = 8192
#: Ends each string in a shard; no UTF-8 text has this byte.
END = 255


def least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` successive values."""
    size = len(values)
    blocks = np.full(-(-size // width) * width, np.iinfo(values.dtype).max, values.dtype)
    blocks[:size] = values
    blocks = blocks.reshape(-1, width)
    upto = np.minimum.accumulate(blocks, axis=1).ravel()
    onward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(onward[:size - width + 1], upto[width - 1:size])


def anchors(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchors of all windows in texts that stand one after another and end at ``ends``.

    Returns for each run of windows with one anchor: the text's number, starts of
    the first and last window, the anchor's hash, the surroundings' hash.
    """
    own = max(1, int(length * ANCHOR_SHARE))
    spans = Spans(data)
    hashes = spans.every(own)
    keys = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(len(hashes), dtype=np.uint64)
    at = (least_in_windows(keys, length - own + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))[:len(at)]
    inside = np.arange(len(at)) + length <= ends[text]
    turn = np.concatenate([[True], (at[1:] != at[:-1]) | (text[1:] != text[:-1])])
    first = np.flatnonzero(inside & turn)
    last = np.flatnonzero(inside & np.append(turn[1:] | ~inside[1:], True))
    around = Spans(data, BASES[1]).of(first, last + length) + (at[first] - first).astype(np.uint64)
    return text[first], first, last, hashes[at[first]], around


def byte_slices(batch: pa.RecordBatch, column: str, most: int = 1 << 20):
    """Runs of rows with about ``most`` bytes of text: first row, bytes, ends of the texts."""
    texts = batch[column].cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        upto = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        yield row, data[offsets[row]:offsets[upto]], offsets[row + 1:upto + 1] - offsets[row]
        row = upto


def find_anchors(length: int):
    def find(batches):
        for batch in batches:
            for row, data, ends in byte_slices(batch, "text"):
                if len(data) < length:
                    continue
                text, first, last, anchor, around = anchors(data, ends, length)
                # Surroundings that a text repeats are one row, so a text of one word over and over stays small.
                order = np.lexsort((first, around, anchor, text))
                text, first, last, anchor, around = (x[order] for x in (text, first, last, anchor, around))
                new = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (anchor[1:] != anchor[:-1])
                                                     | (around[1:] != around[:-1])])[:len(text)])
                starts = pa.array((first - np.concatenate([[0], ends[:-1]])[text]).astype(np.int32))
                rows = pa.array(row + text[new])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(rows), batch["version"].take(rows),
                     pa.ListArray.from_arrays(pa.array(np.append(new, len(text)).astype(np.int32)), starts),
                     pa.array((last - first)[new].astype(np.int32)), pa.array(anchor[new].view(np.int64)),
                     pa.array(around[new].view(np.int64))],
                    ["doc_id", "version", "starts", "more", "anchor", "around"])
    return find


def cut_surroundings(length: int):
    """Texts with their anchors to strings for the shards: anchor, place of the first window, string.

    Anchors that are to be split give a row for each window, with its hash for the anchor and no string.
    """
    def cut(batches):
        names = ["anchor", "doc_id", "version", "first", "string"]
        for batch in batches:
            texts = batch["text"].cast(pa.large_binary())
            for i, places in enumerate(batch["open"].to_pylist()):
                text = texts[i].as_py()
                found = [(p["anchor"], p["first"], text[p["first"]:p["last"] + length]) for p in places if not p["split"]]
                split = [p for p in places if p["split"]]
                if split:
                    spans = Spans(np.frombuffer(text, np.uint8))
                    starts = np.concatenate([np.arange(p["first"], p["last"] + 1) for p in split])
                    found += [(key, start, None) for key, start in
                              zip(spans.of(starts, starts + length).view(np.int64).tolist(), starts.tolist(), strict=True)]
                anchor, first, strings = zip(*found, strict=True)
                same = pa.array(np.full(len(found), i))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor, pa.int64()), batch["doc_id"].take(same), batch["version"].take(same),
                     pa.array(first, pa.int32()), pa.array(strings, pa.binary())], names)
    return cut


def repeated_in_shard(strings: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All windows of the strings: string, place in it, whether it is repeated among them, and its hash."""
    data = np.frombuffer(bytes([END]).join(strings) + bytes([END]), np.uint8)
    sizes = np.array([len(x) + 1 for x in strings])
    starts = np.cumsum(sizes) - sizes
    order = suffix_array(data, length)
    shared = common_prefixes(data, order, starts, length) >= length
    repeated = np.zeros(len(data), bool)
    repeated[order[shared]] = True
    repeated[order[:-1][shared[1:]]] = True
    windows = sizes - length
    string = np.repeat(np.arange(len(strings)), windows)
    place = np.arange(len(string)) - np.repeat(np.cumsum(windows) - windows, windows)
    at = starts[string] + place
    return string, place, repeated[at], Spans(data).of(at, at + length)


def find_repeats(length: int, shard: int = SHARD):
    """Strings in the order of their anchors to runs of repeated windows: doc_id, version, first, last."""
    def runs(table: pa.Table, row: np.ndarray, start: np.ndarray) -> pa.RecordBatch:
        order = np.lexsort((start, row))
        row, start = row[order], start[order]
        new = np.concatenate([[True], (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1)])[:len(row)]
        last = np.append(new[1:], True)[:len(row)]
        rows = pa.array(row[new])
        columns = [table[name].combine_chunks().take(rows) for name in ("doc_id", "version")]
        return pa.RecordBatch.from_arrays([*columns, pa.array(start[new].astype(np.int32)),
                                           pa.array(start[last].astype(np.int32))], ["doc_id", "version", "first", "last"])

    def shards(batches):
        waiting, rows = [], 0
        for batch in batches:
            waiting.append(batch)
            rows += len(batch)
            if rows >= shard:
                yield pa.Table.from_batches(waiting)
                waiting, rows = [], 0
        if waiting:
            yield pa.Table.from_batches(waiting)

    def find(batches):
        before = None  # the last shard's table, and windows of its last anchor: hash, row, start, repeated
        for table in shards(batches):
            if not len(table):
                continue
            anchor, first = table["anchor"].to_numpy(), table["first"].to_numpy().astype(np.int64)
            whole = np.flatnonzero(table["string"].is_valid().to_numpy())
            single = np.flatnonzero(table["string"].is_null().to_numpy())
            row, start, hashes = single, first[single], anchor[single].view(np.uint64)
            repeated = np.zeros(len(single), bool)
            if len(single):
                same = hashes[1:] == hashes[:-1]  # single windows have no string, and equal ones follow each other
                repeated[1:] |= same
                repeated[:-1] |= same
            if len(whole):
                string, place, found, own = repeated_in_shard(table["string"].take(pa.array(whole)).to_pylist(), length)
                row, start = np.append(row, whole[string]), np.append(start, first[whole[string]] + place)
                repeated, hashes = np.append(repeated, found), np.append(hashes, own)
            if before is not None and before[0] == anchor[0]:
                _, old_table, old_hashes, old_row, old_start, old_repeated = before
                head = np.flatnonzero(anchor[row] == anchor[0])
                at = np.minimum(np.searchsorted(old_hashes, hashes[head]), len(old_hashes) - 1)
                repeated[head[old_hashes[at] == hashes[head]]] = True
                new = np.sort(hashes[head])
                at = np.minimum(np.searchsorted(new, old_hashes), len(new) - 1)
                late = (new[at] == old_hashes) & ~old_repeated
                if late.any():
                    yield runs(old_table, old_row[late], old_start[late])
            if repeated.any():
                yield runs(table, row[repeated], start[repeated])
            tail = np.flatnonzero(anchor[row] == anchor[-1])
            tail = tail[np.argsort(hashes[tail], kind="stable")]
            before = anchor[-1], table.select(["doc_id", "version"]), hashes[tail], row[tail], start[tail], repeated[tail]
    return find


def cut_text(text: bytes, spans: np.ndarray) -> tuple[bytes, int, int]:
    """What is left of a text without its spans (rows of start and end), bytes removed, and maximal removed runs."""
    if not len(spans):
        return text, 0, 0
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    upto = np.maximum.accumulate(spans[:, 1])
    new = np.concatenate([[True], spans[1:, 0] > upto[:-1]])
    starts, ends = spans[new, 0], upto[np.append(new[1:], True)]
    kept = b"".join(text[a:b] for a, b in zip([0, *ends.tolist()], [*starts.tolist(), len(text)], strict=True))
    return kept, int((ends - starts).sum()), len(starts)


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Documents (doc_id, text) without repeated passages.

    Returns a row per row: doc_id, kept (remaining bytes), n_bytes (before),
    n_removed, n_spans (maximal removed runs).
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    # Rows that share a doc_id, or lack one, are told apart by a 64-bit hash of their text.
    keyed = docs.select("doc_id", F.xxhash64(text).alias("version"), text.alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    place = f"doc_id {kind}, version long, first int, last int"
    found = keyed.where(F.octet_length("text") >= length).mapInArrow(
        find_anchors(length), f"doc_id {kind}, version long, starts array<int>, more int, anchor long, around long")

    anchor = Window.partitionBy("anchor")
    equal = Window.partitionBy("anchor", "around")
    found = (found.repartition("anchor")
             .withColumn("number", F.row_number().over(equal.orderBy("doc_id", "version")))
             .withColumn("copies", F.sum(F.size("starts")).over(equal))
             .withColumn("surroundings", F.count_if(F.col("number") == 1).over(anchor)))
    copied = F.when(F.col("copies") > 1, F.struct("starts", "more"))
    unclear = F.when((F.col("surroundings") > 1) & (F.col("number") == 1), F.struct(
        "anchor", F.col("starts")[0].alias("first"), (F.col("starts")[0] + F.col("more")).alias("last"),
        (F.col("surroundings") > MOST_SURROUNDINGS).alias("split")))
    places = (found.where((F.col("copies") > 1) | (F.col("surroundings") > 1)).groupBy("doc_id", "version")
              .agg(F.collect_list(copied).alias("copied"), F.collect_list(unclear).alias("open")).checkpoint())

    def with_key(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        right = right.withColumnsRenamed({"doc_id": "_id", "version": "_version"})
        return left.join(right, left["doc_id"].eqNullSafe(right["_id"]) & (left["version"] == right["_version"]), how)

    strings = (with_key(keyed, places.where(F.size("open") > 0).select("doc_id", "version", "open"), "inner")
               .select("doc_id", "version", "text", "open")
               .mapInArrow(cut_surroundings(length), f"anchor long, doc_id {kind}, version long, first int, string binary"))
    repeated = (strings.repartition("anchor").sortWithinPartitions("anchor", F.col("string").isNull())
                .mapInArrow(find_repeats(length), place))
    copied = (places.select("doc_id", "version", F.explode("copied").alias("_span"))
              .select("doc_id", "version", F.explode("_span.starts").alias("first"), F.col("_span.more").alias("_more"))
              .select("doc_id", "version", "first", (F.col("first") + F.col("_more")).alias("last")))
    spans = (copied.unionByName(repeated).groupBy("doc_id", "version")
             .agg(F.collect_list(F.struct("first", (F.col("last") + length).alias("end"))).alias("spans")))

    def cut(batches):
        for batch in batches:
            texts, lists = batch["text"].cast(pa.large_binary()), batch["spans"]
            rows = []
            for i in range(len(batch)):
                spans = lists[i].values
                pairs = np.column_stack([spans.field(k).to_numpy() for k in (0, 1)]) if spans is not None else ()
                whole = texts[i].as_py()
                rows.append((len(whole), *cut_text(whole, pairs)))
            sizes, kept, removed, runs = zip(*rows, strict=True) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in (sizes, removed, runs))],
                ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return (with_key(keyed, spans, "left").select("doc_id", "text", "spans")
            .mapInArrow(cut, f"doc_id {kind}, kept binary, n_bytes long, n_removed long, n_spans long"))


def documents_without_repeats(spark, tables: str) -> DataFrame:
    """How much of every document is repeated passages, with a checksum of the rest."""
    return (remove_repeats(spark.read.parquet(f"{tables}/documents.parquet"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))
