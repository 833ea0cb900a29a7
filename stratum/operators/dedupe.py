"""Deduplication operators: latest whole row per key, latest value per column.

Both are one shuffle on the key.  ``latest_row`` filters on ``row_number``,
which Spark plans as a window group limit before and after the shuffle, so a
hot key (such as the id that every unparseable value collapses into) is cut
down to one row per map task before it moves.  ``latest_values`` is a plain
aggregate with partial aggregation on the map side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_row(df: DataFrame, keys: Sequence[Column | str], order: Sequence[Column]) -> DataFrame:
    """Keep, per key, the first row by ``order`` (sort expressions)."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(window)).where(F.col("_rank") == 1).drop("_rank")


def latest_values(df: DataFrame, keys: Sequence[str], version: Sequence[str],
                  winner: Sequence[str], non_null: Sequence[str]) -> DataFrame:
    """Merge the versions of each key column by column.

    Versions are ordered by the ``version`` columns (greatest wins).  Columns
    in ``winner`` come from the winning version; each column in ``non_null``
    comes from the latest version in which it is not NULL (NULL if none).
    The result has ``keys``, the ``version`` columns of the winner, then the
    other columns.
    """
    order = [F.col(c) for c in version]
    winner_cols = [c for c in winner if c not in version]
    aggs = [F.max(F.struct(*order, *[F.col(c) for c in winner_cols])).alias("_win")]
    for c in non_null:
        aggs.append(F.max(F.when(F.col(c).isNotNull(), F.struct(*order, F.col(c).alias("_v")))).alias(f"_nn_{c}"))
    merged = df.groupBy(*keys).agg(*aggs)
    out = [F.col(k) for k in keys]
    out += [F.col(f"_win.{c}").alias(c) for c in version]
    out += [F.col(f"_win.{c}").alias(c) for c in winner_cols]
    out += [F.col(f"_nn_{c}._v").alias(c) for c in non_null]
    return merged.select(*out)
