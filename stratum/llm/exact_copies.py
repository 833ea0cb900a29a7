"""Exact duplicates by progressive refinement, in DataFrame expressions only.

Texts that could be equal are narrowed down in three steps, each cheaper per
row than the next: texts of equal length, then of equal length and opening,
then of equal SHA-256 over the whole text.  Only texts that still have a
possible partner are hashed whole.

A step tells the next which rows survive through a table of bits whose size
does not depend on the corpus, so it is broadcast and texts never move.  Two
keys that share a bit only make a text be hashed for nothing; groups are
formed on the full hash alone.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm import table
from stratum.llm.bits import with_membership

OPENING_CHARS = 128
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def fold_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else.  ``lower`` does just that to pure ASCII, and faster."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, _UPPER, _LOWER))


def _with_survival(rows: DataFrame, key: str, name: str) -> DataFrame:
    """``rows`` with a boolean ``name``: whether the value of ``key`` may occur more than once."""
    repeated = rows.groupBy(key).count().where(F.col("count") > 1).select(key)
    return with_membership(rows, key, repeated, name)


def exact_copies(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 carry: Iterable[Column] = ()) -> DataFrame:
    """Group documents whose texts are equal once A-Z is lower-cased.

    Returns one row per document: doc_id, keep_id (the largest doc_id of its
    group, which stays), group_size, kept, and any ``carry`` columns, computed
    from ``doc_id`` and ``text`` where the table is read.  A null text counts
    as empty, so null and empty texts form one group.  A row without an id is
    a copy like any other and never the one that stays while another has an
    id; if none has, keep_id is null and all stay.  Rows that repeat an id
    stay or go together.  An empty table gives an empty result.
    """
    rows = table.texts(documents, id_column, text_column)
    rows = rows.withColumn("size", F.octet_length("text"))
    rows = _with_survival(rows, "size", "same_size")
    opening = F.xxhash64("size", fold_ascii(F.substring("text", 1, OPENING_CHARS)))
    rows = rows.withColumn("opening", F.when(F.col("same_size"), opening))
    rows = _with_survival(rows, "opening", "same_opening")
    whole = F.when(F.col("same_opening"), F.sha2(fold_ascii(F.col("text")), 256))
    carry = list(carry)
    thin = rows.select("doc_id", whole.alias("content"), *carry)
    # A text without possible partner joins under its own id, so that no null key gathers them.
    thin = thin.withColumn("content", F.coalesce("content", F.concat(F.lit("id "), F.col("doc_id").cast("string"))))
    groups = (rows.where("same_opening").groupBy(whole.alias("of"))
              .agg(F.max("doc_id").alias("keep"), F.count(F.lit(1)).alias("copies")).where("copies > 1"))
    carried = thin.columns[2:]
    keep_id = F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.col("keep"))
    return (thin.join(groups, thin["content"] == groups["of"], "left")
            .select("doc_id", keep_id.alias("keep_id"), F.coalesce("copies", F.lit(1)).alias("group_size"),
                    F.col("doc_id").eqNullSafe(keep_id).alias("kept"), *carried))


def drop_exact_copies(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``documents`` without the copies that ``exact_copies`` decides against, columns unchanged."""
    gone = exact_copies(documents, id_column, text_column).where("NOT kept").select("doc_id")
    return table.without(documents, gone, id_column)


def exact_copies_from(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays for it and the SHA-256 of its folded text."""
    digest = F.sha2(fold_ascii(F.col("text")), 256).alias("text_sha256")
    return exact_copies(table.read(spark, folder, "documents"), carry=[digest])


# The groups that exact_copies_from forms.
EXACT_COPIES_SQL = """
WITH folded AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS t
    FROM documents)
SELECT doc_id, max(doc_id) OVER (PARTITION BY t) AS keep_id, count(*) OVER (PARTITION BY t) AS group_size,
       doc_id = max(doc_id) OVER (PARTITION BY t) AS kept, sha256(t) AS text_sha256
FROM folded"""
