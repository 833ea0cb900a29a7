"""Gold marts: aggregates over the silver tables, rebuilt in full or by day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def mart_funnel_daily(fct_events: DataFrame) -> DataFrame:
    """Per calendar day and event name: exact distinct sessions and users, and events."""
    return (fct_events
            .groupBy(F.to_date("event_ts").alias("event_date"), "event_name")
            .agg(F.countDistinct("session_id").alias("sessions"),
                 F.countDistinct("user_id").alias("users"),
                 F.count(F.lit(1)).alias("event_count")))


def mart_sales_daily(fct_orders: DataFrame) -> DataFrame:
    """Per order day (NULL its own day) and currency as trimmed: orders and revenue."""
    return (fct_orders
            .groupBy(F.to_date("order_ts").alias("order_date"), "currency")
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.sum("order_total").alias("revenue")))


def product_label(product_id) -> F.Column:
    return F.coalesce(F.nullif(F.col(product_id), F.lit("")), F.lit("unknown"))


def mart_product_popularity(fct_events: DataFrame) -> DataFrame:
    """All-time views and purchases per product; events without one count as 'unknown'."""
    return (fct_events
            .groupBy(product_label("product_id").alias("product_id"))
            .agg(F.count_if(F.col("event_name") == "product_view").cast("bigint").alias("product_views"),
                 F.count_if(F.col("event_name") == "purchase").cast("bigint").alias("purchases")))
