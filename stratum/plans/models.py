"""The six silver and gold models as queries over a folder of bronze tables.

Each ``*_from(spark, folder)`` reads the bronze Parquet tables of ``folder``
and returns the model as a lazy DataFrame.  The ``*_SQL`` constants restate
each model in DuckDB SQL over the same tables, as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratum.plans import gold, silver
from stratum.plans.sql_fragments import (DIM_CUSTOMER_CTE, FCT_EVENTS_CTE, FCT_ORDERS_CTE,
                                         MART_FUNNEL_CTE, MART_PRODUCT_CTE, MART_SALES_CTE, with_ctes)
from stratum.sources.tables import customer_loads, event_log, order_loads


def fct_events_from(spark: SparkSession, folder: str) -> DataFrame:
    return silver.fct_events(event_log(spark, folder))


def dim_customer_from(spark: SparkSession, folder: str) -> DataFrame:
    return silver.dim_customer(customer_loads(spark, folder))


def fct_orders_from(spark: SparkSession, folder: str) -> DataFrame:
    return silver.fct_orders(order_loads(spark, folder))


def mart_funnel_daily_from(spark: SparkSession, folder: str) -> DataFrame:
    return gold.mart_funnel_daily(fct_events_from(spark, folder))


def mart_sales_daily_from(spark: SparkSession, folder: str) -> DataFrame:
    return gold.mart_sales_daily(fct_orders_from(spark, folder))


def mart_product_popularity_from(spark: SparkSession, folder: str) -> DataFrame:
    return gold.mart_product_popularity(fct_events_from(spark, folder))


FCT_EVENTS_SQL = with_ctes(FCT_EVENTS_CTE, select="SELECT * FROM fct_events")
DIM_CUSTOMER_SQL = with_ctes(DIM_CUSTOMER_CTE, select="SELECT * FROM dim_customer")
FCT_ORDERS_SQL = with_ctes(FCT_ORDERS_CTE, select="SELECT * FROM fct_orders")
MART_FUNNEL_DAILY_SQL = with_ctes(FCT_EVENTS_CTE, MART_FUNNEL_CTE, select="SELECT * FROM mart_funnel_daily")
MART_SALES_DAILY_SQL = with_ctes(FCT_ORDERS_CTE, MART_SALES_CTE, select="SELECT * FROM mart_sales_daily")
MART_PRODUCT_POPULARITY_SQL = with_ctes(FCT_EVENTS_CTE, MART_PRODUCT_CTE,
                                        select="SELECT * FROM mart_product_popularity")
