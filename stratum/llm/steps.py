"""Actions within an operator that leave no shuffle files behind.

Spark keeps the shuffle files of an action for as long as the driver may use
its plan again.  An operator of several actions would pile them up, although
each action's result is all that the next one needs.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stratum.session import shared_root

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of every plan made and run within the block once it has ended."""
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)


def settle(frame: DataFrame) -> DataFrame:
    """Write the rows to the shared checkpoint folder and go on from there."""
    spark = frame.sparkSession
    shared_root(spark)
    with freeing_shuffles(spark):
        return frame.select("*").checkpoint()


def gather(frame: DataFrame) -> pa.Table:
    """The rows on the driver; only for results of bounded size."""
    with freeing_shuffles(frame.sparkSession):
        return frame.select("*").toArrow()
