"""What customers are worth over time, and what was known of them when they ordered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.functions.parse import parse_id
from stratum.operators.dedupe import latest_row
from stratum.plans import silver
from stratum.plans.sql_fragments import DIM_CUSTOMER_CTE, FCT_ORDERS_CTE, parse_id as sql_id, with_ctes
from stratum.session import new_run_folder
from stratum.sources.tables import customer_loads, order_loads
from stratum.sources.warehouse import Warehouse


def _month_number(day: str) -> F.Column:
    return F.year(day) * 12 + F.month(day)


def customer_lifetime_value(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders and revenue per customer, currency and month since signup.

    Orders shrink to one row per customer, currency and month before they meet
    the customers, so a customer with very many orders stays small.
    """
    monthly = (orders.groupBy("customer_id", "currency", _month_number("order_ts").alias("order_month"))
               .agg(F.count(F.lit(1)).alias("orders"), F.sum("order_total").alias("revenue")))
    signups = customers.select("customer_id", "country_code", _month_number("signup_date").alias("signup_month"),
                               F.to_date(F.trunc("signup_date", "month")).alias("cohort_month"))
    value = (monthly.join(signups, "customer_id", "left")
             .groupBy("customer_id", "currency",
                      (F.col("order_month") - F.col("signup_month")).cast("int").alias("months_since"),
                      "cohort_month", "country_code")
             .agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue")))
    undated = F.col("months_since").isNull()
    so_far = (Window.partitionBy("customer_id", "currency", undated).orderBy("months_since")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return value.withColumn("revenue_to_date", F.when(~undated, F.sum("revenue").over(so_far)))


def cohort_ranking(value: DataFrame) -> DataFrame:
    """Signup cohorts by total revenue; amounts compare only within a currency, so each has its own ranks."""
    cohorts = (value.groupBy("cohort_month", "country_code", "currency")
               .agg(F.countDistinct("customer_id").alias("customers"), F.sum("orders").alias("orders"),
                    F.sum("revenue").alias("revenue")))
    best_first = Window.partitionBy("currency").orderBy(F.desc("revenue"))
    return cohorts.withColumn("revenue_rank", F.rank().over(best_first))


def orders_as_of_customer(orders: DataFrame, loads: DataFrame) -> DataFrame:
    """Every order with its customer's country when it was placed and now.

    Each load of a customer holds until the next, so an order meets at most one
    of them.  Both joins use the customer id, and orders are shuffled once.
    """
    keyed = loads.withColumn("_key", parse_id("customer_id"))
    raw = [F.col(c).desc() for c in ("customer_id", "email", "country_code", "created_at", "signup_date")]
    per_load = latest_row(keyed, ["_key", "loaded_at"], raw)
    following = F.lead("loaded_at").over(Window.partitionBy("_key").orderBy("loaded_at"))
    history = per_load.select(F.col("_key").alias("customer_id"), F.col("loaded_at").alias("known_from"),
                              following.alias("known_to"),
                              F.upper(F.trim("country_code")).alias("country_then")).alias("h")
    now = silver.dim_customer(loads).select("customer_id", F.col("country_code").alias("country_now"))
    held = ((F.col("o.customer_id") == F.col("h.customer_id")) & (F.col("order_ts") >= F.col("known_from"))
            & (F.col("known_to").isNull() | (F.col("order_ts") < F.col("known_to"))))
    return (orders.alias("o").join(history, held, "left").select("o.*", "country_then")
            .join(now, "customer_id", "left")
            .select("order_id", "customer_id", "order_ts", "order_total", "currency", "country_then", "country_now"))


# --- queries over a folder -------------------------------------------------

def customer_lifetime_value_from(spark: SparkSession, folder: str) -> DataFrame:
    """Value per customer and month, written as a gold table with the ranked cohorts beside it."""
    warehouse = Warehouse(spark, new_run_folder(spark, "lifetime-value"))
    table = warehouse.table("gold", "customer_lifetime_value")
    table.replace(customer_lifetime_value(silver.fct_orders(order_loads(spark, folder)),
                                          silver.dim_customer(customer_loads(spark, folder))))
    warehouse.table("gold", "cohort_ranking").replace(cohort_ranking(table.read()))
    return table.read()


def orders_as_of_customer_from(spark: SparkSession, folder: str) -> DataFrame:
    return orders_as_of_customer(silver.fct_orders(order_loads(spark, folder)), customer_loads(spark, folder))


# --- reference SQL (DuckDB) -------------------------------------------------

CUSTOMER_LIFETIME_VALUE_SQL = with_ctes(FCT_ORDERS_CTE, DIM_CUSTOMER_CTE, """
value AS (
  SELECT o.customer_id, o.currency,
         CAST(date_diff('month', date_trunc('month', c.signup_date), date_trunc('month', o.order_ts)) AS INTEGER)
           AS months_since,
         CAST(date_trunc('month', c.signup_date) AS DATE) AS cohort_month, c.country_code, count(*) AS orders,
         sum(o.order_total) AS revenue
  FROM fct_orders o LEFT JOIN dim_customer c USING (customer_id) GROUP BY ALL)""", select="""
SELECT v.*, CASE WHEN months_since IS NOT NULL THEN (
  SELECT sum(e.revenue) FROM value e WHERE e.customer_id = v.customer_id AND e.currency = v.currency
    AND e.months_since <= v.months_since) END
FROM value v""")

ORDERS_AS_OF_CUSTOMER_SQL = with_ctes(FCT_ORDERS_CTE, DIM_CUSTOMER_CTE, f"""
known AS (
  SELECT o.order_id, upper(trim(l.country_code, ' ')) AS country_then,
         row_number() OVER (PARTITION BY o.order_id ORDER BY l.loaded_at DESC, l.customer_id DESC, l.email DESC,
                            l.country_code DESC, l.created_at DESC, l.signup_date DESC) AS place
  FROM fct_orders o JOIN customer_loads l
    ON {sql_id('l.customer_id')} = o.customer_id AND l.loaded_at <= o.order_ts)""", select="""
SELECT o.order_id, o.customer_id, o.order_ts, o.order_total, o.currency, k.country_then, c.country_code
FROM fct_orders o LEFT JOIN known k ON k.order_id = o.order_id AND k.place = 1
LEFT JOIN dim_customer c ON c.customer_id = o.customer_id""")
