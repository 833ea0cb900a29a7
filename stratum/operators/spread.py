"""Tasks of bounded size, however many rows there are and however large their files."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 250_000


def spread(rows: DataFrame, *keys: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Rows dealt over tasks of about ``rows_per_task`` rows, those equal in ``keys`` into the same one."""
    least = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(least, 1 + rows.count() // rows_per_task), *keys)
