"""Toxicity from character n-grams scaled by naive Bayes log-count ratios.

A text's features are the distinct n-grams of its lower-cased characters, hashed
into buckets. From labelled texts come, for each bucket, the numbers of toxic and
other documents that have it. The log ratio of the two smoothed shares scales the
feature, and a logistic regression on the scaled features gives the score. Word
ends take part in n-grams, and unseen forms of a word share most of its n-grams.

Every bucket is a feature, however rare. Training takes a bounded sample of
labelled documents. Scoring covers every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.rows import text_slices
from quire.llm.training import descend, labelled_texts, remainder, sigmoid

LENGTHS = (3, 4, 5)
BUCKET_BITS = 20
#: Labelled documents that the model is fitted on, at most.
TRAINING_DOCUMENTS = 4000
#: Labelled documents with more characters aren't trained on: their features must fit the driver.
TRAINING_CHARACTERS = 20_000
#: Smoothing of the log ratios: see log_ratios.
PRIOR_TEXTS, SURE = 10, 10
#: Documents that score at least this are toxic.
TOXIC = 0.3


def distinct_buckets(texts: list[str]) -> Iterator[np.ndarray]:
    """The distinct n-gram buckets of each text."""
    gap = "\0" * (max(LENGTHS) - 1)  # so that no n-gram reaches into another text
    lowered = [text.lower() + gap for text in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    hashes, buckets = codes * np.uint32(0x9E3779B1), []
    for n in range(2, max(LENGTHS) + 1):
        hashes = hashes[:-1] * np.uint32(0x85EBCA6B) + codes[n - 1:]
        if n in LENGTHS:
            mixed = (hashes ^ (hashes >> np.uint32(15))) * np.uint32(0xC2B2AE35)
            buckets.append((mixed >> np.uint32(32 - BUCKET_BITS)).astype(np.int32))
    latest, start = np.zeros(1 << BUCKET_BITS, np.int32), 0
    for text in lowered:
        own = np.concatenate([column[start:start + len(text) - len(gap)] for column in buckets])
        places = np.arange(len(own), dtype=np.int32)
        latest[own] = places
        yield own[latest[own] == places]  # each bucket where it occurs last
        start += len(text)


@dataclass
class GramModel:
    """The weight of each bucket, its scale included, and the log odds of a text without any."""

    weights: np.ndarray
    bias: float

    def score(self, texts: list[str]) -> np.ndarray:
        return sigmoid(self.bias + np.array([self.weights[buckets].sum() for buckets in distinct_buckets(texts)]))


def log_ratios(toxic_with: np.ndarray, other_with: np.ndarray, toxic: int, other: int) -> np.ndarray:
    """How much likelier toxic texts have a bucket than others, as a log ratio; 0 for buckets that no text has.

    Both classes get made-up texts with the bucket, ``PRIOR_TEXTS`` together. A ratio counts in full where
    the shares differ by ``SURE`` standard errors; below that it shrinks with the cube of the difference,
    so the many buckets that differ by chance add little to a text's sum, while none is left out.
    """
    share = toxic / (toxic + other)
    ratios = (np.log((toxic_with + PRIOR_TEXTS * share) / (toxic + PRIOR_TEXTS * share))
              - np.log((other_with + PRIOR_TEXTS * (1 - share)) / (other + PRIOR_TEXTS * (1 - share))))
    pooled = (toxic_with + other_with) / (toxic + other)
    errors = np.sqrt(pooled * (1 - pooled) * (1 / toxic + 1 / other) + 1e-9)
    return np.where(pooled > 0, ratios, 0) * np.minimum(1, np.abs(toxic_with / toxic - other_with / other) / errors / SURE) ** 3


def fit_grams(texts: list[np.ndarray], labels: np.ndarray, steps: int = 50) -> GramModel:
    """A model of the labels of texts, each given by its distinct buckets."""
    size = 1 << BUCKET_BITS
    toxic, other = int(labels.sum()), int((1 - labels).sum())
    if not toxic or not other:
        return GramModel(np.zeros(size), 0.0)

    def summed(values: np.ndarray) -> np.ndarray:
        """For each bucket the sum of the values of the texts that have it."""
        sums = np.zeros(size)
        for buckets, value in zip(texts, values, strict=True):
            sums[buckets] += value
        return sums

    ratios = log_ratios(summed(labels), summed(1 - labels), toxic, other)
    prior = np.log(toxic / other)

    def slope(weights):
        scaled = weights[:-1] * ratios
        missed = sigmoid(prior + weights[-1] + np.array([scaled[buckets].sum() for buckets in texts])) - labels
        return np.append(summed(missed) * ratios, missed.sum()) / len(labels) + 1e-5 * weights

    weights = descend(slope, size + 1, steps)
    return GramModel(weights[:-1] * ratios, float(prior + weights[-1]))


def train_toxicity(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS,
                   most_characters: int = TRAINING_CHARACTERS) -> GramModel:
    """A model of ``labels`` (doc_id, toxic 0 or 1) fitted on at most ``most`` documents of at most ``most_characters``."""
    import pandas as pd

    def featurize(batches):
        for batch in batches:
            for first, texts in text_slices(batch["text"].tolist()):
                found = list(distinct_buckets(texts))
                yield pd.DataFrame({"buckets": [x.tobytes() for x in found], "label": batch["label"].to_numpy("i8")[first:first + len(texts)]})

    sample = labelled_texts(docs, labels, "toxic", most).where(F.coalesce(F.length("text"), F.lit(0)) <= most_characters)
    rows = sample.mapInPandas(featurize, "buckets binary, label long").toPandas()
    rows = rows.sort_values(["label", "buckets"])  # the same order on every run
    return fit_grams([np.frombuffer(x, np.int32) for x in rows["buckets"]], rows["label"].to_numpy("i8"))


def toxicity_score(text: Column, model: GramModel) -> Column:
    """Probability that a whole text is toxic. A null text counts as empty."""
    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd

        return pd.Series(np.concatenate([np.zeros(0), *(model.score(run) for _, run in text_slices(texts.tolist()))]))

    return score(text)


def document_toxicity(spark, tables: str) -> DataFrame:
    """Toxicity of every document; labels of a quarter of the documents are held out of training."""
    docs, labels = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "labels"))
    held_out = remainder(F.col("doc_id"), 4) == 2
    model = train_toxicity(docs, labels.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC).cast("int")))
