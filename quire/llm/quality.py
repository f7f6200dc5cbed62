"""Document quality from a linear-chain conditional random field over lines.

Each line is good or bad. What speaks for either is the line's own make-up
(shares of capitals, digits, symbols, repeated words, ...) and that of the lines
before and after it; a weight for equal neighbours ties the chain together.
Forward-backward sums give the probability that a line is good, and a document's
score is their mean weighted by the lines' lengths.

Labels are known for documents only, so in training all lines of a document carry
its label. Training takes a bounded sample of labelled documents, whose line
features are computed on the executors. Scoring covers every whole text.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.rows import text_slices
from quire.llm.training import descend, labelled_texts, remainder, sigmoid

OWN_FEATURES = 8
FEATURES = 3 * OWN_FEATURES + 3
#: Labelled documents that the model is fitted on, at most.
TRAINING_DOCUMENTS = 4000
#: Labelled documents with more lines aren't trained on: their features must fit the driver.
TRAINING_LINES = 500
#: Documents that score less are of low quality.
ACCEPTED = 0.3
CLASSES: list[np.ndarray] = []


def character_classes() -> np.ndarray:
    """Class of each code point: 0 letter, 1 capital, 2 digit, 3 space, 4 mark, 5 symbol."""
    def kind(char: str) -> int:
        if char.isalpha():
            return int(char.isupper())
        return 2 if char.isdigit() else 3 if char.isspace() else 4 if char in ".,;:'\"()-?¿¡" else 5

    if not CLASSES:  # each task builds it once
        CLASSES.append(np.fromiter(map(kind, map(chr, range(0x110000))), np.uint8, 0x110000))
    return CLASSES[0]


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line, the lines' lengths, and how many lines each text has (1 at least)."""
    lines = [text.split("\n") for text in texts]
    counts = np.array([len(x) for x in lines], np.int64)
    flat = [line for x in lines for line in x]
    lengths = np.fromiter(map(len, flat), np.int64, len(flat))
    codes = np.frombuffer("".join(flat).encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = character_classes()[codes]
    of_line = np.repeat(np.arange(len(flat)) * 6, lengths)
    shares = np.bincount(of_line + kinds, minlength=6 * len(flat)).reshape(-1, 6) / np.maximum(lengths, 1)[:, None]
    words = [line.split() for line in flat]
    n_words = np.maximum(np.fromiter(map(len, words), np.int64, len(words)), 1)
    distinct = np.fromiter((len(set(x)) for x in words), np.int64, len(words))
    repeats = np.fromiter((sum(map(eq, x, x[1:])) for x in words), np.int64, len(words))
    # Roots set small shares apart: a line with some odd characters differs from one with none.
    own = np.column_stack([np.sqrt(shares[:, [1, 2, 4, 5]]), distinct / n_words, np.sqrt(repeats / n_words),
                           np.minimum(lengths / n_words, 40) / 10, np.log1p(lengths) / 10])
    ends = np.cumsum(counts)
    first, last = np.zeros((2, len(flat)))
    first[ends - counts] = last[ends - 1] = 1
    before, after = np.zeros((2, *own.shape))
    before[1:], after[:-1] = own[:-1], own[1:]
    before[first == 1], after[last == 1] = 0, 0
    return np.column_stack([own, before, after, first, last, np.ones(len(flat))]), lengths, counts


def chain(counts: np.ndarray) -> list[np.ndarray]:
    """For each place in a text, the lines that stand there: step k holds the k-th line of every text that has one."""
    order = np.argsort(-counts, kind="stable")
    starts, sizes = (np.cumsum(counts) - counts)[order], counts[order]
    having = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), "left")
    return [starts[:n] + k for k, n in enumerate(having)]


def messages(scores: np.ndarray, tie: float, steps: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward log odds of good against bad for every line.

    scores: log odds from each line's features; tie: weight of equal neighbours.
    The forward ones include the line's own score.
    """
    def passed_on(odds):
        return np.logaddexp(tie + odds, 0) - np.logaddexp(odds, tie)

    forward, backward = scores.copy(), np.zeros_like(scores)
    for here in steps[1:]:
        forward[here] += passed_on(forward[here - 1])
    for here in reversed(steps[1:]):
        backward[here - 1] = passed_on(scores[here] + backward[here])
    return forward, backward


@dataclass
class LineModel:
    """Feature weights and, last, the weight of equal neighbours."""

    weights: np.ndarray

    def score(self, texts: list[str]) -> np.ndarray:
        """Length-weighted share of good lines of each text; an empty text counts as one line."""
        features, lengths, counts = line_features(texts)
        forward, backward = messages(features @ self.weights[:-1], self.weights[-1], chain(counts))
        weight, starts = np.maximum(lengths, 1e-3), np.cumsum(counts) - counts
        return np.add.reduceat(sigmoid(forward + backward) * weight, starts) / np.add.reduceat(weight, starts)


def fit_lines(features: np.ndarray, counts: np.ndarray, labels: np.ndarray, steps: int = 400) -> LineModel:
    """Maximise the conditional likelihood of the labels, carried by every line of their texts; each text weighs the same."""
    if not len(counts):
        return LineModel(np.zeros(FEATURES + 1))
    places, target = chain(counts), np.repeat(labels, counts)
    later = np.concatenate([np.zeros(0, np.int64), *places[1:]])
    weight = np.repeat(1 / counts, counts) / len(counts)

    def slope(weights):
        scores, tie = features @ weights[:-1], weights[-1]
        forward, backward = messages(scores, tie, places)
        missed = (sigmoid(forward + backward) - target) * weight
        left, right = forward[later - 1], scores[later] + backward[later]
        same = np.logaddexp(tie + left + right, tie)
        differ = np.logaddexp(left, right)
        return np.append(features.T @ missed, -sigmoid(differ - same) @ weight[later]) + 1e-5 * weights

    return LineModel(descend(slope, FEATURES + 1, steps, 0.3))


def train_quality(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS, most_lines: int = TRAINING_LINES) -> LineModel:
    """A model of ``labels`` (doc_id, quality 0 or 1) fitted on at most ``most`` documents of at most ``most_lines`` lines."""
    import pandas as pd

    def featurize(batches):
        for batch in batches:
            for first, texts in text_slices(batch["text"].tolist()):
                features, _, counts = line_features(texts)
                yield pd.DataFrame({"features": [features.astype("f4").tobytes()], "counts": [counts.tobytes()],
                                    "labels": [batch["label"].to_numpy("i8")[first:first + len(texts)].tobytes()]})

    sample = labelled_texts(docs, labels, "quality", most).where(F.size(F.split("text", "\n")) <= most_lines)
    parts = sample.mapInPandas(featurize, "features binary, counts binary, labels binary").toPandas()
    parts = parts.sort_values(["labels", "counts", "features"])  # the same order on every run
    joined = [np.frombuffer(b"".join(parts[name]), kind) for name, kind in (("features", "f4"), ("counts", "i8"), ("labels", "i8"))]
    return fit_lines(joined[0].reshape(-1, FEATURES).astype("f8"), *joined[1:])


def quality_score(text: Column, model: LineModel) -> Column:
    """Probability-like quality of a whole text, 0 to 1. A null text counts as empty."""
    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd

        return pd.Series(np.concatenate([np.zeros(0), *(model.score(run) for _, run in text_slices(texts.tolist()))]))

    return score(text)


def document_quality(spark, tables: str) -> DataFrame:
    """Quality of every document; labels of a fifth of the documents are held out of training."""
    docs, labels = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "labels"))
    held_out = remainder(F.col("doc_id"), 5) == 0
    model = train_quality(docs, labels.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int")))
