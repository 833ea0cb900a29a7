"""Landing queries: raw event lines into bronze rows or quarantine, CSV feeds into snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stratum.plans.incremental import append_events
from stratum.plans.sql_fragments import DECODED_LINES_CTE, accepted_lines_select, with_ctes
from stratum.schemas import CUSTOMER_FIELDS, ORDER_FIELDS
from stratum.session import new_run_folder
from stratum.sources import csv_feed, event_lines
from stratum.sources.tables import event_lines as read_event_lines
from stratum.sources.tables import feed_lines as read_feed_lines
from stratum.sources.warehouse import Warehouse

CUSTOMER_FEED_FOLDER = "feeds/customers"
ORDER_FEED_FOLDER = "feeds/orders"


def event_rejects_from(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw line the bronze table refuses, with the first reason."""
    return event_lines.rejected_lines(event_lines.with_decoded(read_event_lines(spark, folder)))


def append_event_lines_from(spark: SparkSession, folder: str,
                            ingest_time: dt.datetime = dt.datetime(2026, 6, 1), source: str = "seed") -> DataFrame:
    """All accepted lines decoded at once, missing ingest fields from the caller, and appended to bronze events."""
    bronze = Warehouse(spark, new_run_folder(spark, "append-events")).table("bronze", "events")
    return append_events(bronze, event_lines.decode_backfill_lines(read_event_lines(spark, folder), ingest_time, source),
                         "backfill")


def customer_feed(spark: SparkSession, folder: str, **kwargs) -> csv_feed.Landing:
    return csv_feed.land_feed(read_feed_lines(spark, folder), CUSTOMER_FEED_FOLDER, CUSTOMER_FIELDS,
                              "customers", **kwargs)


def order_feed(spark: SparkSession, folder: str, **kwargs) -> csv_feed.Landing:
    return csv_feed.land_feed(read_feed_lines(spark, folder), ORDER_FEED_FOLDER, ORDER_FIELDS, "orders", **kwargs)


EVENT_REJECTS_SQL = with_ctes(DECODED_LINES_CTE, select="""
SELECT line_id, file_name, line_no, body, reason FROM decoded_lines WHERE reason IS NOT NULL""")

APPEND_EVENT_LINES_SQL = with_ctes(DECODED_LINES_CTE, select=accepted_lines_select(
    "TIMESTAMP '2026-06-01 00:00:00'", "seed"))
