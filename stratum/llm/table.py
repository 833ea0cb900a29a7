"""Reading the corpus tables and joining results back to whole rows."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.bits import with_membership
from stratum.llm.steps import settle


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the corpus folder, whole."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def texts(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          carry: Iterable[Column] = ()) -> DataFrame:
    """(doc_id, text) of every document, a missing text read as empty.

    Operators work on this projection, so other columns of a table, whatever
    their names, never reach them.
    """
    return documents.select(F.col(id_column).alias("doc_id"),
                            F.coalesce(F.col(text_column), F.lit("")).alias("text"), *carry)


def with_findings(texts: DataFrame, found: DataFrame) -> DataFrame:
    """``texts`` left-joined with ``found`` on doc_id; texts without findings are not shuffled.

    ``found`` has one row per doc_id and is written first, since it is read twice.
    """
    found = settle(found)
    flagged = with_membership(texts, "doc_id", found.select("doc_id"), "__found")
    some = flagged.where("__found").drop("__found").join(found, "doc_id", "left")
    return some.unionByName(flagged.where("NOT __found").drop("__found"), allowMissingColumns=True)


def without(documents: DataFrame, ids: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The rows of ``documents`` whose id is not in ``ids`` (one column), columns unchanged.

    Rows with a null id are kept, since no decision can name them.  Only rows
    that may have to go are shuffled.
    """
    gone = settle(ids.toDF("__gone"))
    flagged = with_membership(documents, id_column, gone, "__named")
    named = flagged.where("__named").join(gone, F.col(id_column) == gone["__gone"], "left_anti")
    return flagged.where("NOT __named").union(named).drop("__named")


def byte_lengths(column: pa.Array) -> np.ndarray:
    """Bytes of every text of an Arrow column; null has none."""
    return pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
