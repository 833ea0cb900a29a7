"""What readers find in each release of a warehouse."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.plans.incremental import DEFAULT_CUTOFF
from stratum.plans.jobs import refresh
from stratum.session import new_run_folder
from stratum.sources.tables import Bronze
from stratum.sources.warehouse import Release, Warehouse

RELEASED = ("silver/fct_events", "silver/dim_customer", "silver/fct_orders",
            "gold/mart_funnel_daily", "gold/mart_product_popularity", "gold/mart_sales_daily")


def release_contents(warehouse: Warehouse, releases: Iterable[Release]) -> DataFrame:
    """(release, table_name, row_count, failed_checks, is_current) of the silver and gold tables of each release."""
    current = warehouse.release().number
    parts = []
    for release in releases:
        counts = [warehouse.read(*table.split("/"), release=release).agg(F.count(F.lit(1)).alias("row_count"))
                  .select(F.lit(table.split("/")[1]).alias("table_name"), "row_count") for table in RELEASED]
        failed = (warehouse.read("checks", "assertions", release=release).where("status = 'fail'")
                  .groupBy("table_name").agg(F.count(F.lit(1)).alias("failed_checks")))
        parts.append(reduce(DataFrame.union, counts).join(F.broadcast(failed), "table_name", "left").select(
            F.lit(release.number).alias("release"), "table_name", "row_count",
            F.coalesce("failed_checks", F.lit(0)).cast("bigint").alias("failed_checks"),
            F.lit(release.number == current).alias("is_current")))
    return reduce(DataFrame.union, parts)


def publish_release_from(spark: SparkSession, folder: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Publish a refresh of what had arrived by ``cutoff``, then one of everything, and read both."""
    warehouse, bronze = Warehouse(spark, new_run_folder(spark, "releases")), Bronze.load(spark, folder)
    before = F.lit(cutoff).cast("timestamp_ntz")
    early = Bronze(bronze.events.where(F.col("ingest_ts") < before), bronze.customers.where(F.col("loaded_at") < before),
                   bronze.orders.where(F.col("loaded_at") < before))
    releases = []
    for rows in (early, bronze):
        refresh(spark, rows, warehouse)
        releases.append(warehouse.release())
    return release_contents(warehouse, releases)
