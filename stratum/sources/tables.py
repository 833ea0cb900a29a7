"""Bronze tables as landed, read by name from a folder of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stratum.schemas import BRONZE_SCHEMAS
from stratum.session import configure


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema (never inferred)."""
    configure(spark)
    schema = BRONZE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Bronze:
    """The three bronze tables the silver models read."""

    events: DataFrame
    customers: DataFrame
    orders: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Bronze":
        return cls(read_table(spark, folder, "event_log"),
                   read_table(spark, folder, "customer_loads"),
                   read_table(spark, folder, "order_loads"))


def event_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "event_log")


def customer_loads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "customer_loads")


def order_loads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_loads")


def event_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "event_lines")


def feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_lines")
