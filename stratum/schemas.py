"""Declared schemas of the bronze inputs and of every silver and gold table."""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {"string": T.StringType(), "bigint": T.LongType(), "int": T.IntegerType(),
          "double": T.DoubleType(), "date": T.DateType(), "boolean": T.BooleanType(),
          "timestamp_ntz": T.TimestampNTZType()}


def schema(columns: str) -> T.StructType:
    """A struct from 'name type, name type, ...' over the few types used here."""
    fields = []
    for part in columns.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


EVENT_LOG = schema(
    "event_id string, event_ts timestamp_ntz, event_name string, user_id string, session_id string, "
    "properties string, ingest_ts timestamp_ntz, ingest_source string, _raw string")
EVENT_LINES = schema(
    "line_id bigint, file_name string, line_no bigint, received_at timestamp_ntz, body string")
CUSTOMER_LOADS = schema(
    "load_id string, file_name string, loaded_at timestamp_ntz, customer_id string, email string, "
    "country_code string, created_at string, signup_date string")
ORDER_LOADS = schema(
    "load_id string, file_name string, loaded_at timestamp_ntz, order_id string, customer_id string, "
    "order_total string, order_ts string, currency string")
FEED_LINES = schema(
    "file_name string, line_no bigint, arrived_at timestamp_ntz, line string")

BRONZE_SCHEMAS = {
    "event_log": EVENT_LOG,
    "event_lines": EVENT_LINES,
    "customer_loads": CUSTOMER_LOADS,
    "order_loads": ORDER_LOADS,
    "feed_lines": FEED_LINES,
}

FCT_EVENTS = schema(
    "event_id string, event_ts timestamp_ntz, event_name string, user_id string, session_id string, "
    "product_id string, page_path string, revenue double, properties string, ingest_ts timestamp_ntz")
DIM_CUSTOMER = schema(
    "customer_id bigint, email string, country_code string, created_at timestamp_ntz, signup_date date")
FCT_ORDERS = schema(
    "order_id bigint, customer_id bigint, order_total double, order_ts timestamp_ntz, currency string")
MART_FUNNEL_DAILY = schema(
    "event_date date, event_name string, sessions bigint, users bigint, event_count bigint")
MART_SALES_DAILY = schema(
    "order_date date, currency string, order_count bigint, revenue double")
MART_PRODUCT_POPULARITY = schema(
    "product_id string, product_views bigint, purchases bigint")

# Bronze customer and order snapshots: CSV fields kept as text, after lineage.
CUSTOMER_FIELDS = ("customer_id", "email", "country_code", "created_at", "signup_date")
ORDER_FIELDS = ("order_id", "customer_id", "order_total", "order_ts", "currency")
LINEAGE = ("load_id", "file_name", "loaded_at")
