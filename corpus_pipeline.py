"""Prepare a corpus for training a language model, from documents to token ids.

STAGES lists the steps in order. Each takes the session, the documents that the
step before kept, and the folder of tables, and returns the documents for the next.
Between steps the documents are saved, so a stopped run has lost one step at most.
The first step gives each row a key, by which the others decide: doc_id may be missing or repeated.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm import leaks, pieces, quality, secrets, simhash
from quire.llm.rows import ROW_KEY, keyed_rows, with_row_keys, without_ids
from quire.llm.training import remainder
from quire.session import run_folder


def keep_good_text(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the line model doesn't reject; labels of a fifth of them are left for evaluation."""
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(remainder(F.col("doc_id"), 5) != 0)
    model = quality.train_quality(docs, labels)
    return with_row_keys(docs.where(quality.quality_score(F.col("text"), model) >= quality.ACCEPTED))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group with near fingerprints."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that contain no item of the benchmark."""
    rows = keyed_rows(docs)
    found = leaks.find_leaks(rows.select(F.col(ROW_KEY).alias("doc_id"), "text"),
                             spark.read.parquet(f"{tables}/benchmark.parquet"))
    return without_ids(rows, found.select(F.col("doc_id").alias(ROW_KEY)).checkpoint(), ROW_KEY).select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with live-looking secrets masked in their texts."""
    return secrets.mask_secrets(docs)


def encode_text(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of each document, and whether decoding them gives its text back."""
    encoded = pieces.encode_documents(docs.select("doc_id", "lang", "source", "text"), pieces.default_model())
    return encoded.select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"),
                          (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("lossless"))


STAGES = [
    ("quality", keep_good_text),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("token_ids", encode_text),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents table; each one's result is saved below the checkpoint folder."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    for name, stage in STAGES:
        stage(spark, docs, tables).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
