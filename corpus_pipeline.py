"""Cleans a document table for training and turns it into tokens.

``run`` applies the stages in order.  Each works on all that the one before
kept, and its result is written as Parquet and read again, so a lost executor
never repeats an earlier stage.  All stages but the last keep the columns of
the document table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm import benchmarks, exact_copies, near_copies, table, tokens, toxicity
from stratum.session import new_run_folder


def toxicity_filter(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without documents that score as toxic."""
    return toxicity.drop_toxic(docs, table.read(spark, sf_dir, "labels"))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts, the one with the largest id."""
    return exact_copies.drop_exact_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id."""
    return near_copies.drop_near_copies(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without documents that hold passages of benchmark items."""
    return benchmarks.drop_contaminated(docs, table.read(spark, sf_dir, "benchmark"))


def tokenization(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, ids, decoded_sha256): the token ids of every document left, and a digest of the text they decode to."""
    ranks_file = os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY_FILE)
    return tokens.round_trip(docs, ranks_file).select("doc_id", "ids", F.sha2("bytes", 256).alias("decoded_sha256"))


STAGES = [
    ("toxicity", toxicity_filter),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("decontamination", decontamination),
    ("tokenization", tokenization),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder."""
    folder = new_run_folder(spark, "corpus")
    docs = table.read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
