"""What the trained text classifiers share: labelled rows and gradient descent."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(doc_id: Column, parts: int) -> Column:
    """Deals documents to ``parts`` folds by the checksum of their id; rows without an id go to fold 0."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(parts)), F.lit(0))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """Texts and labels (text, label 0 or 1) of at most ``most`` labelled documents.

    The documents are chosen by a hash of their id, so the choice is the same on
    every run. Null labels and ids are skipped; of several labels of a document
    the smallest counts. The chosen ids are few and are broadcast.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
              .groupBy("doc_id").agg(F.min(F.col(label).cast("int")).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def descend(gradient: Callable[[np.ndarray], np.ndarray], size: int, steps: int, rate: float = 0.1) -> np.ndarray:
    """Weights after ``steps`` of Adam from zero, with a rate that falls to nothing."""
    weights, mean, square = np.zeros((3, size))
    for step in range(1, steps + 1):
        slope = gradient(weights)
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope * slope - square)
        size_of_step = rate * (1 - (step - 1) / steps)
        weights = weights - size_of_step * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-9)
    return weights


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))
