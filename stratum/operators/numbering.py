"""Small consecutive numbers for long keys, as learners and matrices need them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.session import shared_root

_ROW_BITS = 33  # of monotonically_increasing_id; the bits above hold the partition


def numbered(rows: DataFrame, key: str, number: str) -> DataFrame:
    """(key, number): the distinct values of a column, numbered from 0 without gaps, in no set order.

    Rows are counted per partition and only these counts meet on the driver,
    so no task sees all keys.  The numbers are written once: a task that is
    repeated later cannot give a key another number.
    """
    shared_root(rows.sparkSession)
    placed = rows.select(key).distinct().withColumn("_place", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_place", _ROW_BITS)
    starts, total = [], 0
    for partition, size in sorted(placed.groupBy(part).count().collect()):
        starts.append((partition, total))
        total += size
    offsets = F.broadcast(rows.sparkSession.createDataFrame(starts, "_part bigint, _start bigint"))
    within = F.col("_place").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (placed.withColumn("_part", part).join(offsets, "_part")
            .select(key, (F.col("_start") + within).cast("int").alias(number)))
