"""Byte-pair encoding and decoding of whole texts, many words at a time in numpy.

A text is split into words by the vocabulary's pattern, and each distinct word is
encoded once per task. The symbols of all new words lie in one flat array. Every
round finds each word's pair of lowest rank, by binary search over the sorted keys of
all pairs, and merges it wherever it stands in that word. Words without a pair that
merges leave the array.

A word of many thousand bytes (a text without spaces) would need as many rounds as it
has different merges. It is encoded in blocks that overlap. An encoding is right
wherever each token is right beside its neighbour; so where two blocks share a token
at the same place, the tokens before it from one block and those after it from the
other are the word's own. Blocks that share none are joined and encoded again.

Ids and decoded texts equal those of the tokenizers library for byte-level
vocabularies without normalisation, strings of added tokens in a text included.
"""

from __future__ import annotations

import itertools
import json
import os
import unicodedata
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.llm.pieces import Numbers
from quire.llm.rows import text_slices

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Bytes of a task's table of known words, and what an entry takes besides the word's own characters and ids.
TABLE_BYTES, ENTRY_BYTES = 48 << 20, 220
#: Words of more bytes are encoded in blocks of this size, each of which starts in the middle of the one before.
BLOCK = 64
ROWS_AT_ONCE = 256
NEVER = np.iinfo(np.int64).max
#: A task's vocabulary for each definition.
LOADED: dict = {}


def byte_characters() -> dict[str, int]:
    """The characters that stand for bytes in a vocabulary file: printable ones for themselves, others from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(rest)}


class Vocabulary:
    """Tokens and merges of a byte-level vocabulary file, with a table of the words met so far."""

    def __init__(self, definition: str):
        import regex
        from tokenizers import Tokenizer

        given = json.loads(definition)
        model, added, before = given["model"], given["added_tokens"], given["pre_tokenizer"] or {}
        if (model["type"] != "BPE" or model.get("dropout") or model.get("ignore_merges") or given["normalizer"]
                or (before.get("type"), before.get("add_prefix_space"), before.get("use_regex", True)) != ("ByteLevel", False, True)
                or any(token["single_word"] or token["lstrip"] or token["rstrip"] for token in added)):
            raise ValueError("only byte-level vocabularies that leave texts as they are can be used")
        byte_of = byte_characters()
        tokens = {id_: bytes(map(byte_of.get, token)) for token, id_ in model["vocab"].items()}
        tokens |= {token["id"]: token["content"].encode() for token in added}
        self.size = max(tokens) + 1
        self.lengths = np.array([len(tokens.get(i, b"")) for i in range(self.size)])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens.get(i, b"") for i in range(self.size)), np.uint8)
        self.of_byte = np.zeros(256, np.int64)
        for char, byte in byte_of.items():
            self.of_byte[byte] = model["vocab"][char]
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        ids = np.array([[model["vocab"][x] for x in (left, right, left + right)] for left, right in pairs], np.int64).reshape(-1, 3)
        keys = ids[:, 0] * self.size + ids[:, 1]
        self.ranks = np.argsort(keys, kind="stable")
        self.keys, self.merged = np.append(keys[self.ranks], NEVER), ids[:, 2]
        self.ranks = np.append(self.ranks, NEVER)

        self.added = {token["content"]: token["id"] for token in added}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.specials = regex.compile(f"({'|'.join(map(regex.escape, longest_first))})") if added else None
        self.pattern = regex.compile(SPLIT)
        # Characters younger than Python's own tables may be letters to one library and not yet to the other.
        assigned = regex.sub(r"[\p{Cn}\p{Cs}\p{Co}]+", "", "".join(map(chr, itertools.chain(range(0xD800), range(0xE000, 0x110000)))))
        self.young = frozenset(x for x in assigned if unicodedata.category(x) == "Cn")
        self.splitter = Tokenizer.from_str(definition).pre_tokenizer
        self.forget()

    def forget(self):
        self.number, self.table, self.held = Numbers(), np.zeros(0, np.int32), 0
        self.begins = self.counts = np.zeros(0, np.int64)

    def words(self, text: str) -> list[str]:
        if not (text.isascii() or self.young.isdisjoint(text)):
            return [text[a:b] for _, (a, b) in self.splitter.pre_tokenize_str(text)]
        return self.pattern.findall(text)

    def pieces(self, text: str) -> list[str]:
        """Words and added tokens of a text, in order."""
        parts = self.specials.split(text) if self.specials else [text]
        if len(parts) == 1:
            return self.words(text)
        return [x for i, part in enumerate(parts) for x in ([part] if i % 2 else self.words(part))]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each has."""
        if self.held > TABLE_BYTES:
            self.forget()
        split = [self.pieces(text) for text in texts]
        sizes = np.fromiter(map(len, split), np.int64, len(split))
        places = np.fromiter(map(self.number.__getitem__, itertools.chain.from_iterable(split)), np.int64, sizes.sum())
        new = list(itertools.islice(self.number, len(self.counts), None))
        encoded = [x.encode() for x in new]
        ids, counts = self.encode_words(encoded)
        for word in self.added.keys() & set(new):
            i = new.index(word)
            first = counts[:i].sum()
            ids = np.concatenate([ids[:first], [self.added[word]], ids[first + counts[i]:]])
            counts[i] = 1
        self.begins = np.append(self.begins, len(self.table) + np.cumsum(counts) - counts)
        self.table, self.counts = np.append(self.table, ids.astype(np.int32)), np.append(self.counts, counts)
        self.held += ENTRY_BYTES * len(new) + 4 * sum(map(len, encoded)) + 4 * len(ids)
        size = self.counts[places]
        ends = np.cumsum(size)
        found = self.table[np.repeat(self.begins[places] - ends + size, size) + np.arange(size.sum())]
        bounds = np.append(0, ends)[np.append(0, np.cumsum(sizes))]
        return found, np.diff(bounds)

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and how many each has."""
        long = {i: self.encode_long(word) for i, word in enumerate(words) if len(word) > 2 * BLOCK}
        ids, counts = self.merge([b"" if i in long else word for i, word in enumerate(words)])
        if long:
            parts = np.split(ids, np.cumsum(counts)[:-1])
            for i, own in long.items():
                parts[i], counts[i] = own, len(own)
            ids = np.concatenate(parts)
        return ids, counts

    def encode_long(self, word: bytes) -> np.ndarray:
        blocks = [(a, min(a + BLOCK, len(word))) for a in range(0, len(word) - BLOCK // 2, BLOCK // 2)]
        known: dict = {}
        while True:
            todo = [block for block in blocks if block not in known]
            ids, counts = self.merge([word[a:b] for a, b in todo])
            known |= zip(todo, np.split(ids, np.cumsum(counts)[:-1]))
            cuts, apart = [(0, 0)], []
            for i, (left, right) in enumerate(itertools.pairwise(blocks)):
                ends = [a + np.cumsum(self.lengths[known[a, b]]) for a, b in (left, right)]
                spans = [end * (len(word) + 1) + end - self.lengths[known[block]] for end, block in zip(ends, (left, right))]
                _, mine, other = np.intersect1d(*spans, assume_unique=True, return_indices=True)
                # The first shared token that starts after what the left block has already given.
                later = np.flatnonzero(mine >= cuts[-1][1])
                if len(later):
                    cuts[-1] = (*cuts[-1], mine[later[0]] + 1)
                    cuts.append((i + 1, other[later[0]] + 1))
                else:
                    apart.append(i)
                    cuts[-1] = (*cuts[-1], 0)
                    cuts.append((i + 1, 0))
            if not apart:
                cuts[-1] = (*cuts[-1], None)
                return np.concatenate([known[blocks[i]][a:b] for i, a, b in cuts])
            blocks = joined(blocks, apart)

    def rank(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Ranks of the pairs that start at ``at``; NEVER where the next symbol is another word's or the pair doesn't merge."""
        key = symbols[at] * self.size + symbols[at + 1]
        place = np.searchsorted(self.keys, key)
        return np.where((self.keys[place] == key) & (word[at] == word[at + 1]), self.ranks[place], NEVER)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and how many each has, by rounds of merges in all words at once."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        # A last symbol of no word stands behind all others, so that each has a next one.
        symbols = np.append(self.of_byte[np.frombuffer(b"".join(words), np.uint8)], 0)
        word = np.append(np.repeat(np.arange(len(words)), lengths), -1)
        rank = np.append(self.rank(symbols, word, np.arange(len(symbols) - 1)), NEVER)
        done = []
        while len(symbols) > 1:
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            size = np.diff(np.append(starts, len(word)))
            least = np.repeat(np.minimum.reduceat(rank, starts), size)
            ready = least == NEVER
            ready[-1] = False
            if ready.any():
                done.append((word[ready], symbols[ready]))
                symbols, word, rank, least = (x[~ready] for x in (symbols, word, rank, least))
            at = np.flatnonzero((rank == least) & (rank != NEVER))
            # Of pairs that overlap (a symbol repeated), every other one merges, from the left.
            run = np.flatnonzero(np.append(True, np.diff(at) != 1)[:len(at)])
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % 2 == 0]
            symbols[at] = self.merged[rank[at]]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            symbols, word, rank = symbols[keep], word[keep], rank[keep]
            at -= np.arange(len(at))
            for changed in (at, at[at > 0] - 1):
                rank[changed] = self.rank(symbols, word, changed)
        order = np.argsort(np.concatenate([x for x, _ in done]), kind="stable") if done else np.zeros(0, np.int64)
        ids = np.concatenate([x for _, x in done])[order] if done else order
        return ids, np.bincount(np.concatenate([x for x, _ in done]), minlength=len(words)) if done else np.zeros(len(words), np.int64)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """Texts of ids in a row, of which each text has as many as ``counts`` says. Broken characters become U+FFFD."""
        size = self.lengths[ids]
        ends = np.append(0, np.cumsum(size))
        data = self.bytes[np.repeat(self.starts[ids] - ends[:-1], size) + np.arange(ends[-1])].tobytes()
        return [data[a:b].decode("utf-8", "replace") for a, b in itertools.pairwise(ends[np.append(0, np.cumsum(counts))].tolist())]


def joined(blocks: list[tuple[int, int]], apart: Iterable[int]) -> list[tuple[int, int]]:
    """``blocks`` with each one in ``apart`` (places in the list) joined to the next."""
    out, apart = [blocks[0]], set(apart)
    for i, (start, end) in enumerate(blocks[1:]):
        if i in apart:
            out[-1] = out[-1][0], end
        else:
            out.append((start, end))
    return out


def loaded(definition: str) -> Vocabulary:
    if definition not in LOADED:
        LOADED[definition] = Vocabulary(definition)
    return LOADED[definition]


def read_vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``docs`` with the token ids of their whole texts (ids) and what these decode to (decoded), a row for each row.

    A null text counts as empty; an empty text has no ids. Columns of these names are replaced.
    """
    definition = read_vocabulary(vocabulary_path)
    docs = docs.drop("ids", "decoded")
    schema = T.StructType([*docs.schema.fields, T.StructField("ids", T.ArrayType(T.IntegerType())),
                           T.StructField("decoded", T.StringType())])

    def encode(batches):
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                rows = batch.slice(start, ROWS_AT_ONCE)
                for first, texts in text_slices(rows["text"].to_pylist()):
                    ids, counts = loaded(definition).encode(texts)
                    lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)).astype(np.int32)), pa.array(ids))
                    decoded = pa.array(loaded(definition).decode(ids, counts), pa.string())
                    yield pa.RecordBatch.from_arrays([*rows.slice(first, len(texts)).columns, lists, decoded], schema.names)

    return docs.mapInArrow(encode, schema)


def decode(ids: Column, vocabulary_path: str) -> Column:
    """Text of token ids, added tokens included. Null ids count as none."""
    definition = read_vocabulary(vocabulary_path)

    @F.arrow_udf("string")
    def decoded(lists: pa.Array) -> pa.Array:
        rows = [np.zeros(0, np.int64) if x is None else np.array(x, np.int64) for x in lists.to_pylist()]
        counts = np.fromiter(map(len, rows), np.int64, len(rows))
        return pa.array(loaded(definition).decode(np.concatenate([np.zeros(0, np.int64), *rows]), counts), pa.string())

    return decoded(ids)


def id_bytes(ids: Column) -> Column:
    """Token ids as a file keeps them: unsigned 32-bit integers, lowest byte first."""

    @F.arrow_udf("binary")
    def packed(lists: pa.Array) -> pa.Array:
        flat, ends = lists.flatten().to_numpy(zero_copy_only=False).astype("<u4").tobytes(), np.asarray(lists.offsets)
        return pa.array([flat[4 * a:4 * b] for a, b in itertools.pairwise((ends - ends[0]).tolist())], pa.binary())

    return packed(F.coalesce(ids, F.array().cast("array<int>")))


def default_vocabulary() -> str:
    """The vocabulary file used unless another is given, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encoded_documents(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Checksums of what encoding and decoding give for documents (doc_id, text), a row for each row.

    Returns doc_id, n_tokens, ids_sha256 (of ``id_bytes``), decoded_sha256.
    """
    return (encode_documents(docs.select("doc_id", "text"), vocabulary_path)
            .select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(id_bytes(F.col("ids")), 256).alias("ids_sha256"),
                    F.sha2("decoded", 256).alias("decoded_sha256")))


def document_tokens(spark, tables: str) -> DataFrame:
    """Checksums of every document's byte-pair ids and of their decoded text."""
    return encoded_documents(spark.read.parquet(f"{tables}/documents.parquet"), default_vocabulary())
