"""Chat formatting at token level.

Each turn's role and text are encoded apart and joined by reserved ids that no
text can produce:

    <|im_start|> role <|im_sep|> text <|im_end|>

Control strings occurring inside a role or text are escaped, so that the
rendered conversation can be parsed as well: in every ``<``, any backslashes,
``|`` one backslash more is put in. Reading takes it out again, so any text
survives the round trip.

The loss mask of a turn is a prefix sum over +1 where an assistant's text
begins and -1 where it ends. The place of a turn's tokens in its conversation is
a prefix sum over the lengths of the turns before.

Rows are ordered by turn, rows without a turn first, equal turns by role and
text. A null role or text is empty. Repeated rows are turns of their own.
"""

from __future__ import annotations

import base64
import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


CONTROLS = ("<|im_start|>", "<|im_sep|>", "<|im_end|>")
#: How the rank file's vocabulary splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space by Unicode, many times in a row.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")
TURN = "struct<tokens:array<int>,loss:array<tinyint>>"
CODERS: dict = {}


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def encoding(rank_file: bytes):
    """The tokenizer of a rank file's content and its first reserved id; each task builds it once."""
    import tiktoken

    if rank_file not in CODERS:
        ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, rank_file.splitlines())}
        first = max(ranks.values()) + 2  # the id after the last rank is kept for the end of a document
        CODERS[rank_file] = tiktoken.Encoding("chat", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), first
    return CODERS[rank_file]


def encode(coder, text: str) -> list[int]:
    """Token ids of a text. Long white space is encoded apart, as the library's splitter can't hold it.

    The splitter takes white space as one word, but leaves its last character to the word that follows.
    """
    ids, at = [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += coder.encode_ordinary(text[at:run.start()])
        ids += coder._encode_single_piece(text[run.start():end])
        at = end
    return ids + coder.encode_ordinary(text[at:])


def assemble(coder, first: int, role: str, text: str) -> tuple[list[int], np.ndarray]:
    """Token ids and loss mask of one turn."""
    start, separator, end = range(first, first + 3)
    head = [start, *encode(coder, escape(role)), separator]
    body = encode(coder, escape(text))
    edges = np.zeros(len(head) + len(body) + 2, np.int8)
    if role == "assistant":
        edges[len(head)] += 1
        edges[len(head) + len(body)] -= 1
    return [*head, *body, end], np.cumsum(edges, dtype=np.int8)[:-1]


def format_chats(turns: DataFrame, rank_path: str) -> DataFrame:
    """Conversations (conv_id, turn, role, text) as token ids with a loss mask.

    Returns a row per turn: conv_id, part (from 0), token_start (place of its
    first token in the conversation), tokens, loss. A conversation is its parts
    in order; no conversation has to fit a row or a task's memory.
    """
    with open(rank_path, "rb") as file:
        rank_file = file.read()

    @F.pandas_udf(TURN)
    def encoded(role, text):
        import pandas as pd

        coder, first = encoding(rank_file)
        pairs = [assemble(coder, first, r or "", t or "") for r, t in zip(role, text, strict=True)]
        return pd.DataFrame({"tokens": [p[0] for p in pairs], "loss": [p[1] for p in pairs]})

    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    return (turns.select("conv_id", "turn", "role", "text", encoded("role", "text").alias("_turn"))
            .select("conv_id", (F.row_number().over(order) - 1).alias("part"),
                    F.coalesce(F.sum(F.size("_turn.tokens")).over(before), F.lit(0)).alias("token_start"),
                    "_turn.tokens", "_turn.loss"))


def read_turn(coder, first: int, tokens: np.ndarray, loss: np.ndarray) -> tuple[str, str, str, int]:
    """Role, text, text under the loss mask, and characters when rendered, of one turn's tokens."""
    start, separator, end = np.flatnonzero(tokens >= first)
    role, text = (coder.decode(tokens[a + 1:b].tolist()) for a, b in ((start, separator), (separator, end)))
    learned = coder.decode(tokens[loss == 1].tolist())
    return unescape(role), unescape(text), unescape(learned), len(role) + len(text) + sum(map(len, CONTROLS))


def summarize_chats(formatted: DataFrame, rank_path: str) -> DataFrame:
    """Read formatted conversations back and return checksums of what they hold.

    Returns a row per conversation: conv_id, n_turns, turns_sha256 (role, newline,
    text, newline of each turn), loss_chars and loss_sha256 (all text under the
    loss mask), formatted_chars, n_tokens, n_loss_tokens.

    A digest needs its conversation's turns in order, so they pass one task,
    one at a time; only the running digests are held.
    """
    with open(rank_path, "rb") as file:
        rank_file = file.read()
    schema = T.StructType([T.StructField("conv_id", formatted.schema["conv_id"].dataType)]
                          + [T.StructField(name, T.StringType() if "sha" in name else T.LongType()) for name in (
                              "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars",
                              "n_tokens", "n_loss_tokens")])

    def read(batches):
        coder, first = encoding(rank_file)
        of, counts, digests = None, None, None

        def closed():
            turns, loss, chars, tokens, learned = counts
            return (of, turns, digests[0].hexdigest(), loss, digests[1].hexdigest(), chars, tokens, learned)

        def table(rows, kinds):
            return pa.RecordBatch.from_arrays(
                [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)], schema.names)

        kinds = None
        for batch in batches:
            kinds = [batch.schema.field("conv_id").type,
                     *(pa.string() if "sha" in name else pa.int64() for name in schema.names[1:])]
            done = []
            for conv, tokens, loss in zip(batch["conv_id"].to_pylist(), batch["tokens"], batch["loss"], strict=True):
                if counts is None or conv != of:
                    if counts is not None:
                        done.append(closed())
                    of, counts, digests = conv, np.zeros(5, np.int64).tolist(), (hashlib.sha256(), hashlib.sha256())
                ids, mask = (x.values.to_numpy(zero_copy_only=False) for x in (tokens, loss))
                role, text, learned, chars = read_turn(coder, first, ids, mask)
                digests[0].update(f"{role}\n{text}\n".encode())
                digests[1].update(learned.encode())
                for i, more in enumerate((1, len(learned), chars, len(ids), int(mask.sum()))):
                    counts[i] += more
            yield table(done, kinds)
        if counts is not None:
            yield table([closed()], kinds)

    ordered = (formatted.select("conv_id", "part", "tokens", "loss")
               .repartition("conv_id").sortWithinPartitions("conv_id", "part"))
    return ordered.mapInArrow(read, schema)
