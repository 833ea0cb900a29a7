"""Silver models: one typed row per business key, the latest version winning.

* ``fct_events``  merges every delivery of an event column by column.
* ``dim_customer`` and ``fct_orders`` keep the latest whole snapshot row per
  parsed id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.functions import json as J
from stratum.functions.parse import parse_date, parse_double, parse_id, parse_timestamp, trim_ascii
from stratum.operators.dedupe import latest_row, latest_values

EVENT_VERSION = ("ingest_ts", "event_ts", "event_name", "properties")


def merge_event_versions(events: DataFrame) -> DataFrame:
    """One row per lower-cased event_id with the winning version's
    (ingest_ts, event_ts, event_name, properties) and the latest non-NULL
    user_id and session_id, in the same version order."""
    keyed = events.select(F.lower("event_id").alias("event_id"), "event_ts", "event_name",
                          "user_id", "session_id", "properties", "ingest_ts")
    return latest_values(keyed, keys=["event_id"], version=list(EVENT_VERSION), winner=[],
                         non_null=["user_id", "session_id"])


def extract_properties(merged: DataFrame) -> DataFrame:
    """Read product_id, page_path and revenue from the winning properties."""
    obj = J.json_object(F.col("properties"))
    return merged.select(
        "event_id", "event_ts", "event_name", "user_id", "session_id",
        J.string_field(obj, "product_id").alias("product_id"),
        J.string_field(obj, "page").alias("page_path"),
        J.number_field(obj, "revenue").alias("revenue"),
        "properties", "ingest_ts")


def fct_events(events: DataFrame) -> DataFrame:
    """Deduplicated events: versions merge first, then the JSON is parsed once per event."""
    return extract_properties(merge_event_versions(events))


def _raw_order(columns) -> list:
    return [F.col("loaded_at").desc()] + [F.col(c).desc() for c in columns]


def dim_customer(customers: DataFrame) -> DataFrame:
    """Latest snapshot row per parsed customer_id, typed."""
    keyed = customers.withColumn("_key", parse_id("customer_id"))
    latest = latest_row(keyed, ["_key"],
                        _raw_order(["customer_id", "email", "country_code", "created_at", "signup_date"]))
    return latest.select(
        F.col("_key").alias("customer_id"),
        trim_ascii("email").alias("email"),
        F.upper(trim_ascii("country_code")).alias("country_code"),
        parse_timestamp("created_at").alias("created_at"),
        parse_date("signup_date").alias("signup_date"))


def type_orders(orders: DataFrame) -> DataFrame:
    """Typed order columns of every raw row (no deduplication)."""
    return orders.select(
        parse_id("order_id").alias("order_id"),
        parse_id("customer_id").alias("customer_id"),
        parse_double("order_total").alias("order_total"),
        parse_timestamp("order_ts").alias("order_ts"),
        trim_ascii("currency").alias("currency"))


def fct_orders(orders: DataFrame) -> DataFrame:
    """Latest snapshot row per parsed order_id, typed."""
    keyed = orders.withColumn("_key", parse_id("order_id"))
    latest = latest_row(keyed, ["_key"],
                        _raw_order(["order_id", "customer_id", "order_total", "order_ts", "currency"]))
    return type_orders(latest)
