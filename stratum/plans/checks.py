"""The ten silver and gold assertions, layer counts and the inspection queries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.operators.quality import not_null, unique
from stratum.plans import gold, silver
from stratum.plans.sql_fragments import (DIM_CUSTOMER_CTE, FCT_EVENTS_CTE, FCT_ORDERS_CTE,
                                         MART_FUNNEL_CTE, MART_PRODUCT_CTE, MART_SALES_CTE, with_ctes)
from stratum.sources.tables import Bronze

# The ten assertions, in report order: (table, column, check).
SILVER_ASSERTIONS = (
    ("fct_events", "event_id", "not_null"),
    ("fct_events", "event_id", "unique"),
    ("fct_events", "event_name", "not_null"),
    ("dim_customer", "customer_id", "not_null"),
    ("dim_customer", "customer_id", "unique"),
    ("fct_orders", "order_id", "not_null"),
    ("fct_orders", "order_id", "unique"),
)
GOLD_ASSERTIONS = (
    ("mart_funnel_daily", "event_date", "not_null"),
    ("mart_sales_daily", "order_date", "not_null"),
    ("mart_product_popularity", "product_id", "not_null"),
)
ASSERTIONS = SILVER_ASSERTIONS + GOLD_ASSERTIONS


def run_assertions(tables: dict[str, DataFrame], assertions=ASSERTIONS) -> DataFrame:
    """Failures per assertion for the tables given by name.

    not_null counts NULL rows; unique counts distinct non-NULL values that
    repeat.  Not-null checks of one table share one aggregate.
    """
    parts = []
    by_table: dict[str, list[str]] = {}
    for table, column, check in assertions:
        if check == "not_null":
            by_table.setdefault(table, []).append(column)
    for table, columns in by_table.items():
        parts.append(not_null(tables[table], table, columns))
    for table, column, check in assertions:
        if check == "unique":
            parts.append(unique(tables[table], table, column))
    return reduce(DataFrame.unionByName, parts)


def with_passed(report: DataFrame) -> DataFrame:
    return report.withColumn("passed", F.col("failures") == 0)


def quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    return with_passed(run_assertions(tables))


def build_models(bronze: Bronze) -> dict[str, DataFrame]:
    """The six models as lazy plans over the bronze tables."""
    events = silver.fct_events(bronze.events)
    orders = silver.fct_orders(bronze.orders)
    return {
        "fct_events": events,
        "dim_customer": silver.dim_customer(bronze.customers),
        "fct_orders": orders,
        "mart_funnel_daily": gold.mart_funnel_daily(events),
        "mart_sales_daily": gold.mart_sales_daily(orders),
        "mart_product_popularity": gold.mart_product_popularity(events),
    }


def quality_report_from(spark: SparkSession, folder: str) -> DataFrame:
    return quality_report(build_models(Bronze.load(spark, folder)))


def layer_counts(bronze: Bronze, models: dict[str, DataFrame]) -> DataFrame:
    """Row counts of the bronze tables and the silver tables built from them."""
    pairs = [("bronze", "events", bronze.events), ("bronze", "customers_raw", bronze.customers),
             ("bronze", "orders_raw", bronze.orders), ("silver", "fct_events", models["fct_events"]),
             ("silver", "dim_customer", models["dim_customer"]), ("silver", "fct_orders", models["fct_orders"])]
    counts = [df.agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count")
              for layer, name, df in pairs]
    return reduce(DataFrame.unionByName, counts)


def layer_counts_from(spark: SparkSession, folder: str) -> DataFrame:
    bronze = Bronze.load(spark, folder)
    return layer_counts(bronze, build_models(bronze))


def latest_bronze_events(events: DataFrame, n: int = 10) -> DataFrame:
    """The n most recently ingested raw rows, repeats included."""
    order = [F.col("ingest_ts").desc()] + [F.col(c).asc_nulls_last() for c in
                                            ("event_id", "event_ts", "event_name", "user_id", "properties")]
    return events.orderBy(*order).limit(n).select("event_ts", "event_name", "user_id", "properties")


def latest_silver_events(fct_events: DataFrame, n: int = 10) -> DataFrame:
    return (fct_events.orderBy(F.col("ingest_ts").desc(), F.col("event_id").asc()).limit(n)
            .select("event_ts", "event_name", "product_id", "revenue"))


def recent_funnel_rows(mart: DataFrame, n: int = 20) -> DataFrame:
    return mart.orderBy(F.col("event_date").desc(), F.col("event_name").asc()).limit(n)


def recent_sales_rows(mart: DataFrame, n: int = 20) -> DataFrame:
    return mart.orderBy(F.col("order_date").desc_nulls_last(), F.col("currency").asc()).limit(n)


def top_products(mart: DataFrame, n: int = 20) -> DataFrame:
    return mart.orderBy(F.col("product_views").desc(), F.col("product_id").asc()).limit(n)


def latest_bronze_events_from(spark: SparkSession, folder: str) -> DataFrame:
    return latest_bronze_events(Bronze.load(spark, folder).events)


def latest_silver_events_from(spark: SparkSession, folder: str) -> DataFrame:
    return latest_silver_events(silver.fct_events(Bronze.load(spark, folder).events))


def recent_funnel_rows_from(spark: SparkSession, folder: str) -> DataFrame:
    return recent_funnel_rows(gold.mart_funnel_daily(silver.fct_events(Bronze.load(spark, folder).events)))


def recent_sales_rows_from(spark: SparkSession, folder: str) -> DataFrame:
    return recent_sales_rows(gold.mart_sales_daily(silver.fct_orders(Bronze.load(spark, folder).orders)))


def top_products_from(spark: SparkSession, folder: str) -> DataFrame:
    return top_products(gold.mart_product_popularity(silver.fct_events(Bronze.load(spark, folder).events)))


_ALL_CTES = (FCT_EVENTS_CTE, DIM_CUSTOMER_CTE, FCT_ORDERS_CTE, MART_FUNNEL_CTE, MART_SALES_CTE, MART_PRODUCT_CTE)

QUALITY_REPORT_SQL = with_ctes(*_ALL_CTES, select="""
SELECT table_name, column_name, check_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM (
  SELECT 'fct_events' AS table_name, 'event_id' AS column_name, 'not_null' AS check_name,
         count_if(event_id IS NULL) AS failures FROM fct_events
  UNION ALL SELECT 'fct_events', 'event_id', 'unique',
         (SELECT count(*) FROM (SELECT event_id FROM fct_events WHERE event_id IS NOT NULL
                                GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'fct_events', 'event_name', 'not_null', count_if(event_name IS NULL) FROM fct_events
  UNION ALL SELECT 'dim_customer', 'customer_id', 'not_null', count_if(customer_id IS NULL) FROM dim_customer
  UNION ALL SELECT 'dim_customer', 'customer_id', 'unique',
         (SELECT count(*) FROM (SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL
                                GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'fct_orders', 'order_id', 'not_null', count_if(order_id IS NULL) FROM fct_orders
  UNION ALL SELECT 'fct_orders', 'order_id', 'unique',
         (SELECT count(*) FROM (SELECT order_id FROM fct_orders WHERE order_id IS NOT NULL
                                GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'mart_funnel_daily', 'event_date', 'not_null', count_if(event_date IS NULL) FROM mart_funnel_daily
  UNION ALL SELECT 'mart_sales_daily', 'order_date', 'not_null', count_if(order_date IS NULL) FROM mart_sales_daily
  UNION ALL SELECT 'mart_product_popularity', 'product_id', 'not_null', count_if(product_id IS NULL)
         FROM mart_product_popularity)""")

LAYER_COUNTS_SQL = with_ctes(FCT_EVENTS_CTE, DIM_CUSTOMER_CTE, FCT_ORDERS_CTE, select="""
SELECT 'bronze' AS layer, 'events' AS table_name, count(*) AS row_count FROM event_log
UNION ALL SELECT 'bronze', 'customers_raw', count(*) FROM customer_loads
UNION ALL SELECT 'bronze', 'orders_raw', count(*) FROM order_loads
UNION ALL SELECT 'silver', 'fct_events', count(*) FROM fct_events
UNION ALL SELECT 'silver', 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'silver', 'fct_orders', count(*) FROM fct_orders""")

LATEST_BRONZE_EVENTS_SQL = """
SELECT event_ts, event_name, user_id, properties FROM event_log
ORDER BY ingest_ts DESC, event_id ASC NULLS LAST, event_ts ASC NULLS LAST, event_name ASC NULLS LAST,
         user_id ASC NULLS LAST, properties ASC NULLS LAST LIMIT 10"""

LATEST_SILVER_EVENTS_SQL = with_ctes(FCT_EVENTS_CTE, select="""
SELECT event_ts, event_name, product_id, revenue FROM fct_events ORDER BY ingest_ts DESC, event_id ASC LIMIT 10""")

RECENT_FUNNEL_ROWS_SQL = with_ctes(FCT_EVENTS_CTE, MART_FUNNEL_CTE, select="""
SELECT * FROM mart_funnel_daily ORDER BY event_date DESC, event_name ASC LIMIT 20""")

RECENT_SALES_ROWS_SQL = with_ctes(FCT_ORDERS_CTE, MART_SALES_CTE, select="""
SELECT * FROM mart_sales_daily ORDER BY order_date DESC NULLS LAST, currency ASC LIMIT 20""")

TOP_PRODUCTS_SQL = with_ctes(FCT_EVENTS_CTE, MART_PRODUCT_CTE, select="""
SELECT * FROM mart_product_popularity ORDER BY product_views DESC, product_id ASC LIMIT 20""")
