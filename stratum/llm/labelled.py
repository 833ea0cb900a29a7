"""Bounded, repeatable samples of labelled documents to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.llm import table


def fold_of(doc_id: Column, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id, written as text, modulo the number of folds."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds))


def sample(documents: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int,
           rows: tuple[int, int]) -> DataFrame:
    """(doc_id, text, label) of documents outside the held-out fold, at most ``rows[label]`` of each label.

    Ids are picked in the order of their hashes, so the sample does not depend
    on how the tables are partitioned.  Null labels and ids are left out.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(
        F.col("doc_id").isNotNull() & (fold_of(F.col("doc_id"), folds) != held_out))
    picked = [known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows[value])
              for value in (0, 1)]
    return table.texts(documents).join(F.broadcast(picked[0].union(picked[1])), "doc_id")
