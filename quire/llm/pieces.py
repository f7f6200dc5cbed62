"""SentencePiece encoding and decoding with a table of distinct chunks.

SentencePiece marks each space and merges characters into pieces. Where the
model has no piece with a mark after another character, no merge crosses from a
word to the mark behind it, so a text falls into chunks, marks with the word that
follows them, which can be segmented apart. Texts repeat their words: each
distinct chunk is segmented once, and the ids are put together by the chunks'
positions. The result equals that of encoding whole texts.

Each task has a table of its own, which starts anew when it is full: to join every
word of a corpus with one table for all would move many times the texts
themselves. Models whose pieces do cross marks, or that alter spaces, get whole texts.
"""

from __future__ import annotations

import itertools
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.llm.rows import text_slices

MARK = "▁"
CHUNK = re.compile(f"[ {MARK}][ {MARK}]*[^ {MARK}]*")
#: Bytes of a task's table of chunks, and what a chunk takes besides its own characters and ids.
TABLE_BYTES, ENTRY_BYTES = 48 << 20, 220
ROWS_AT_ONCE = 256
#: A task's processor and table for each model.
LOADED: dict = {}


class Numbers(dict):
    """Numbers keys in the order in which they are first asked for."""

    def __missing__(self, key):
        self[key] = number = len(self)
        return number


class ChunkTable:
    """Ids of all chunks seen so far. A chunk's key is what follows its first mark."""

    def __init__(self, processor):
        self.processor, self.lone = processor, [processor.piece_to_id(MARK)]
        self.clear()

    def clear(self):
        self.number, self.ids, self.sizes, self.held = Numbers(), np.zeros(0, np.int32), np.zeros(0, np.int64), 0

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each has."""
        if self.held > TABLE_BYTES:
            self.clear()
        keys = [self.keys(text) for text in texts]
        places = np.fromiter((self.number[key] for own in keys for key in own), np.int64, sum(map(len, keys)))
        new = list(self.number)[len(self.sizes):]
        found = self.processor.encode(new, num_threads=1)
        # To the library a mark alone is an empty text, which has no ids.
        found = [ids if key else self.lone for key, ids in zip(new, found, strict=True)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        self.ids = np.append(self.ids, np.fromiter((x for ids in found for x in ids), np.int32, int(sizes.sum())))
        self.sizes = np.append(self.sizes, sizes)
        self.held += ENTRY_BYTES * len(new) + 4 * sum(map(len, new)) + 4 * int(sizes.sum())
        starts, size = np.cumsum(self.sizes) - self.sizes, self.sizes[places]
        ends = np.cumsum(size)
        ids = self.ids[np.repeat(starts[places] - ends + size, size) + np.arange(size.sum())]
        bounds = np.concatenate([[0], ends])[np.cumsum([0, *map(len, keys)])]
        return ids, np.diff(bounds)

    @staticmethod
    def keys(text: str) -> list[str]:
        if not text:
            return []
        if "  " in text or MARK in text or text[0] == " " or text[-1] == " ":
            return [chunk[1:].replace(MARK, " ") for chunk in CHUNK.findall(" " + text)]
        return text.split(" ")


def loaded(model: bytes):
    """A model's processor and, if its texts fall into chunks, their table; each task loads them once."""
    from sentencepiece import SentencePieceProcessor

    if model not in LOADED:
        processor = SentencePieceProcessor(model_proto=model)
        pieces = map(processor.id_to_piece, range(processor.get_piece_size()))
        apart = not any(MARK in piece.lstrip(MARK) for piece in pieces)
        # Each space must become one mark, one more must come first, and other characters must stay.
        plain = all(processor.decode(processor.encode(text)) == text for text in ("  a  b ", " ａﬁ\t"))
        first = processor.encode("a", out_type=str)[0].startswith(MARK)
        LOADED[model] = processor, ChunkTable(processor) if apart and plain and first else None
    return LOADED[model]


def encode_texts(texts: list[str], model: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row, and how many each has."""
    processor, table = loaded(model)
    if table:
        return table.encode(texts)
    found = processor.encode(texts, num_threads=1)
    return np.array([x for ids in found for x in ids], np.int32), np.array([len(ids) for ids in found], np.int64)


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """``docs`` with the token ids of their whole texts (ids) and what these decode to (decoded).

    The ids are those that the model's library gives, without begin or end ids. A
    null text counts as empty. Columns of these names are replaced. Results leave
    a task in small parts, whatever the size of its input.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    docs = docs.drop("ids", "decoded")
    schema = T.StructType([*docs.schema.fields, T.StructField("ids", T.ArrayType(T.IntegerType())),
                           T.StructField("decoded", T.StringType())])

    def encode(batches):
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                rows = batch.slice(start, ROWS_AT_ONCE)
                for first, texts in text_slices(rows["text"].to_pylist()):
                    ids, counts = encode_texts(texts, model)
                    ends = np.cumsum([0, *counts])
                    processor = loaded(model)[0]
                    decoded = [processor.decode(ids[a:b].tolist()) if b > a else "" for a, b in itertools.pairwise(ends)]
                    lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids))
                    yield pa.RecordBatch.from_arrays(
                        [*rows.slice(first, len(texts)).columns, lists, pa.array(decoded, pa.string())], schema.names)

    return docs.mapInArrow(encode, schema)


def decode(ids: Column, model_path: str) -> Column:
    """Text of ids. Null ids count as none."""
    with open(model_path, "rb") as file:
        model = file.read()

    @F.arrow_udf("string")
    def decoded(lists: pa.Array) -> pa.Array:
        processor = loaded(model)[0]
        rows = (x.values for x in lists)
        return pa.array([processor.decode(ids.to_numpy().tolist()) if ids is not None and len(ids) else "" for ids in rows],
                        pa.string())

    return decoded(ids)


def default_model() -> str:
    """The vocabulary file used unless another is given, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """Checksums of what encoding and decoding give for documents (doc_id, text), a row for each row.

    Returns doc_id, n_tokens, ids_sha256 (ids as decimals, joined by commas), decoded_sha256.
    """
    return (encode_documents(docs.select("doc_id", "text"), model_path)
            .select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                    F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                    F.sha2("decoded", 256).alias("decoded_sha256")))


def document_pieces(spark, tables: str) -> DataFrame:
    """Checksums of every document's ids and of their decoded text."""
    return encoded_documents(spark.read.parquet(f"{tables}/documents.parquet"), default_model())
