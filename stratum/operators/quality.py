"""Data-quality checks that scan a table once and return one small report.

Checks never collect rows: each returns a DataFrame of
``(table_name, column_name, check_name, failures)`` built from one aggregate
per table, so a report over many columns costs one pass over the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = ("table_name", "column_name", "check_name", "failures")


def not_null(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """NULL rows per column, all columns in one aggregate."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in columns])
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.select(
        F.lit(table).alias("table_name"),
        F.expr(f"stack({len(columns)}, {stack}) AS (column_name, failures)")
    ).select("table_name", "column_name", F.lit("not_null").alias("check_name"), "failures")


def unique(df: DataFrame, table: str, column: str) -> DataFrame:
    """Distinct non-NULL values that occur more than once."""
    repeated = (df.where(F.col(column).isNotNull()).groupBy(column).count()
                .agg(F.count_if(F.col("count") > 1).cast("bigint").alias("failures")))
    return repeated.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                           F.lit("unique").alias("check_name"), "failures")


def profile(df: DataFrame, table: str) -> DataFrame:
    """Rows, NULL values and empty strings of every column, in one pass.

    Returns ``(table_name, column_name, rows, null_rows, empty_rows)``; only
    string columns can be empty.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        aggs.append(F.count_if(c.isNull()).cast("bigint").alias(f"n_{field.name}"))
        empty = F.count_if(c == "") if field.dataType.typeName() == "string" else F.lit(0)
        aggs.append(empty.cast("bigint").alias(f"e_{field.name}"))
    stack = ", ".join(f"'{f.name}', `n_{f.name}`, `e_{f.name}`" for f in df.schema.fields)
    return df.agg(*aggs).select(
        F.lit(table).alias("table_name"),
        F.expr(f"stack({len(df.schema.fields)}, {stack}) AS (column_name, null_rows, empty_rows)"),
        F.col("_rows").alias("rows"),
    ).select("table_name", "column_name", "rows", "null_rows", "empty_rows")
