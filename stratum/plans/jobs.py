"""End-to-end jobs: the scheduled refresh and the batch CSV-to-gold run.

Both write through the warehouse and publish their tables as one release, so
readers never see new silver beside old gold, and both return small reports
(one row per assertion or per file).  A failed assertion marks the run failed; callers decide whether to
raise (``RunResult.raise_for_failures``).
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum import schemas
from stratum.functions.parse import month_key
from stratum.plans import gold, silver
from stratum.plans.checks import ASSERTIONS, SILVER_ASSERTIONS, run_assertions
from stratum.plans.event_state import STATE_TABLES, day_key
from stratum.plans.landing import CUSTOMER_FEED_FOLDER, ORDER_FEED_FOLDER, customer_feed, order_feed
from stratum.session import configure, new_run_folder
from stratum.sources import csv_feed
from stratum.sources.tables import Bronze
from stratum.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)
Assertion = tuple[str, str, str]  # table, column, check

# Which silver table each mart reads.
MART_INPUTS = {
    "mart_funnel_daily": "fct_events",
    "mart_product_popularity": "fct_events",
    "mart_sales_daily": "fct_orders",
}


class RunFailed(RuntimeError):
    pass


@dataclass
class RunResult:
    report: DataFrame
    failed: bool

    def raise_for_failures(self) -> None:
        if self.failed:
            raise RunFailed("a data-quality assertion failed")


def _status_report(rows: list[tuple], spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(rows, "table_name string, column_name string, check_name string, "
                                       "failures bigint, status string")


def _write(warehouse: Warehouse, layer: str, name: str, rows: DataFrame) -> tuple[Table, dict[Assertion, int]]:
    """Write a new version of a table, which readers see with the next release, and check it for NULLs."""
    table = warehouse.table(layer, name)
    table = table.at(table.replace(rows, day_key("event_ts") if name == "fct_events" else None))
    columns = [column for tested, column, check in ASSERTIONS if (tested, check) == (name, "not_null")]
    return table, {(name, column, "not_null"): n for column, n in table.null_counts(columns).items()}


def refresh(spark: SparkSession, bronze: Bronze, warehouse: Warehouse) -> RunResult:
    """Rebuild silver and gold from all bronze rows, check them, and publish them as one release.

    A mart whose input table fails an assertion is not built: the release keeps
    its earlier version, and its assertion is reported as 'skipped'.  A failed
    assertion marks the release as failed but does not withhold it.  The report
    is also a table of the release, ``checks.assertions``.
    """
    configure(spark)
    tables, failures = {}, {}

    def write(layer: str, name: str, rows: DataFrame) -> None:
        tables[layer, name], nulls = _write(warehouse, layer, name, rows)
        failures.update(nulls)

    write("silver", "fct_events", silver.fct_events(bronze.events))
    write("silver", "dim_customer", silver.dim_customer(bronze.customers))
    write("silver", "fct_orders", silver.fct_orders(bronze.orders))
    written = {name: table.read() for (_, name), table in tables.items()}
    unique = [assertion for assertion in SILVER_ASSERTIONS if assertion[2] == "unique"]
    failures.update({(r.table_name, r.column_name, r.check_name): r.failures
                     for r in run_assertions(written, unique).collect()})
    failed_tables = {table for (table, _, _), n in failures.items() if n}

    marts = {"mart_funnel_daily": gold.mart_funnel_daily, "mart_product_popularity": gold.mart_product_popularity,
             "mart_sales_daily": gold.mart_sales_daily}
    for name, build in marts.items():
        if MART_INPUTS[name] not in failed_tables:
            write("gold", name, build(written[MART_INPUTS[name]]))

    rows = [(*key, failures.get(key), "skipped" if key not in failures else "fail" if failures[key] else "pass")
            for key in ASSERTIONS]
    report, failed = _status_report(rows, spark), any(row[4] == "fail" for row in rows)
    checks = warehouse.table("checks", "assertions")
    tables["checks", "assertions"] = checks.at(checks.replace(report.coalesce(1)))
    # The event states do not belong to the rebuilt tables; the next merge builds them again from bronze.
    warehouse.publish({f"{layer}/{name}": table.version() for (layer, name), table in tables.items()},
                      {"failed": failed}, retired=STATE_TABLES)
    if failed:
        log.warning("assertions failed: %s", ", ".join(".".join(row[:3]) for row in rows if row[4] == "fail"))
    return RunResult(report, failed)


def scheduled_refresh_from(spark: SparkSession, folder: str) -> DataFrame:
    """One refresh of a fresh warehouse from the bronze tables in ``folder``."""
    warehouse = Warehouse(spark, new_run_folder(spark, "refresh"))
    return refresh(spark, Bronze.load(spark, folder), warehouse).report


@dataclass
class BatchResult:
    files: DataFrame
    refresh: RunResult

    @property
    def failed(self) -> bool:
        return self.refresh.failed


def run_batch(spark: SparkSession, feed_lines_folder: str, bronze: Bronze, warehouse: Warehouse,
              loaded_at: dt.datetime | None = None) -> BatchResult:
    """Land the customer and order feeds, replace both snapshots, then refresh.

    All files are validated before any snapshot is replaced.  A feed with no
    accepted file keeps its previous snapshot.  The per-file report is
    materialized once (one row per file) so the decision and the report agree.
    """
    configure(spark)
    landings = {"customers": customer_feed(spark, feed_lines_folder, loaded_at=loaded_at),
                "orders": order_feed(spark, feed_lines_folder, loaded_at=loaded_at)}
    files = reduce(DataFrame.unionByName, [lnd.files for lnd in landings.values()])
    file_rows = files.collect()
    report = spark.createDataFrame(file_rows, files.schema)
    loaded = {r.feed for r in file_rows if r.status == "loaded"}

    snapshots = {"customers": (bronze.customers, "customers_raw", schemas.CUSTOMER_LOADS, "customer_id"),
                 "orders": (bronze.orders, "orders_raw", schemas.ORDER_LOADS, "order_id")}
    current = {}
    for feed, (previous, name, schema, key) in snapshots.items():
        table = warehouse.table("bronze", name)
        if feed in loaded:
            table.replace(landings[feed].rows, partition_by=month_key("loaded_at"), sort_within=("load_id", key))
            current[feed] = table.read(schema)
        else:
            current[feed] = table.read(schema) if table.exists() else previous
    new_bronze = Bronze(bronze.events, current["customers"], current["orders"])
    return BatchResult(report, refresh(spark, new_bronze, warehouse))


def create_bronze(spark: SparkSession, warehouse: Warehouse) -> Bronze:
    """The bronze tables of a warehouse; missing ones are created empty, others stay as they are."""
    tables = {"events": schemas.EVENT_LOG, "customers_raw": schemas.CUSTOMER_LOADS, "orders_raw": schemas.ORDER_LOADS}
    for name, schema in tables.items():
        if not warehouse.table("bronze", name).exists():
            warehouse.table("bronze", name).replace(spark.createDataFrame([], schema))
    return Bronze(*(warehouse.read("bronze", name) for name in tables))


def load_csv_files(spark: SparkSession, customers: str, orders: str, warehouse: Warehouse,
                   loaded_at: dt.datetime) -> BatchResult:
    """Load folders of customer and order CSV files, then build and check silver and gold."""
    configure(spark)
    staged = new_run_folder(spark, "csv-files")
    (csv_feed.read_files(spark, customers, CUSTOMER_FEED_FOLDER)
     .unionByName(csv_feed.read_files(spark, orders, ORDER_FEED_FOLDER)).write.parquet(f"{staged}/feed_lines.parquet"))
    return run_batch(spark, staged, create_bronze(spark, warehouse), warehouse, loaded_at)


def batch_csv_to_gold_from(spark: SparkSession, folder: str) -> DataFrame:
    warehouse = Warehouse(spark, new_run_folder(spark, "batch"))
    return run_batch(spark, folder, Bronze.load(spark, folder), warehouse).files


def land_customer_feed_from(spark: SparkSession, folder: str) -> DataFrame:
    """The bronze customers snapshot after landing the customer feed files."""
    return _land_one(spark, folder, "customers")


def land_order_feed_from(spark: SparkSession, folder: str) -> DataFrame:
    return _land_one(spark, folder, "orders")


def _land_one(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    warehouse = Warehouse(spark, new_run_folder(spark, f"land-{feed}"))
    bronze = Bronze.load(spark, folder)
    landing = customer_feed(spark, folder) if feed == "customers" else order_feed(spark, folder)
    name, previous = ("customers_raw", bronze.customers) if feed == "customers" else ("orders_raw", bronze.orders)
    if landing.files.where(F.col("status") == "loaded").limit(1).count() == 0:
        return previous
    table = warehouse.table("bronze", name)
    table.replace(landing.rows)
    return table.read()
