"""Watching the shop: unusual event volumes, feeds that disagree, and carts left behind."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.plans import silver
from stratum.plans.sql_fragments import FCT_EVENTS_CTE, FCT_ORDERS_CTE, with_ctes
from stratum.sources.tables import event_log, order_loads

BASE_DAYS = 7  # an event count is compared with its mean over so many days before


def event_volume_alerts(events: DataFrame) -> DataFrame:
    """Per event name and day since its first: the count, what the week before suggests, and an alert if far off.

    Days without such events count as 0, so a name that stops arriving raises
    alerts.  The first seven days of a name have nothing to compare with.
    """
    counts = (events.groupBy("event_name", F.to_date("event_ts").alias("event_date"))
              .agg(F.count(F.lit(1)).alias("event_count")))
    latest = events.agg(F.to_date(F.max("event_ts"))).scalar()
    calendar = (counts.groupBy("event_name").agg(F.min("event_date").alias("_first"))
                .select("event_name", F.explode(F.sequence("_first", latest)).alias("event_date")))
    by_name = Window.partitionBy("event_name").orderBy("event_date")
    before = by_name.rowsBetween(-BASE_DAYS, -1)
    daily = calendar.join(counts, ["event_name", "event_date"], "left").select(
        "event_date", "event_name", F.coalesce("event_count", F.lit(0)).cast("bigint").alias("event_count"))
    expected = F.when(F.row_number().over(by_name) > BASE_DAYS, F.avg("event_count").over(before))
    alert = (F.when(F.col("event_count") < F.col("expected") / 2, "low")
             .when(F.col("event_count") > F.col("expected") * 2, "high").otherwise(""))
    return daily.withColumn("expected", expected).withColumn("alert", alert)


def purchases_vs_orders_daily(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Purchases in the event stream against orders in the order feed, per day; orders without a day share one row."""
    zero, one = F.lit(0).cast("bigint"), F.lit(1).cast("bigint")
    purchases = events.where("event_name = 'purchase'").select(
        F.to_date("event_ts").alias("sales_date"), one.alias("purchases"), zero.alias("orders"))
    placed = orders.select(F.to_date("order_ts").alias("sales_date"), zero.alias("purchases"), one.alias("orders"))
    days = purchases.unionByName(placed).groupBy("sales_date").agg(
        F.sum("purchases").alias("purchases"), F.sum("orders").alias("orders"))
    return days.select("*", (F.col("orders") - F.col("purchases")).alias("missing"),
                       F.when(F.col("orders") > 0, F.col("purchases") / F.col("orders")).alias("tracked_share"))


def abandoned_carts(events: DataFrame) -> DataFrame:
    """Products that users put in the cart and did not buy afterwards, in any session.

    A purchase clears the user's adds of that product up to its own time, so
    only the last purchase of each matters.
    """
    keys = ["user_id", "product_id"]
    known = events.where("user_id IS NOT NULL AND product_id <> ''")
    bought = known.where("event_name = 'purchase'").groupBy(*keys).agg(F.max("event_ts").alias("_bought"))
    adds = known.where("event_name = 'add_to_cart'").select(*keys, "event_ts").join(bought, keys, "left")
    return (adds.where("_bought IS NULL OR event_ts > _bought").groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("cart_adds"), F.min("event_ts").alias("first_added_ts"),
                 F.max("event_ts").alias("last_added_ts")))


def event_volume_alerts_from(spark: SparkSession, folder: str) -> DataFrame:
    return event_volume_alerts(silver.fct_events(event_log(spark, folder)))


def purchases_vs_orders_daily_from(spark: SparkSession, folder: str) -> DataFrame:
    return purchases_vs_orders_daily(silver.fct_events(event_log(spark, folder)), silver.fct_orders(order_loads(spark, folder)))


def abandoned_carts_from(spark: SparkSession, folder: str) -> DataFrame:
    return abandoned_carts(silver.fct_events(event_log(spark, folder)))


# --- reference SQL (DuckDB) -------------------------------------------------

EVENT_VOLUME_ALERTS_SQL = with_ctes(FCT_EVENTS_CTE, """
days AS (SELECT event_name, unnest(generate_series(min(CAST(event_ts AS DATE)),
                (SELECT max(CAST(event_ts AS DATE)) FROM fct_events), INTERVAL 1 DAY))::DATE AS d
         FROM fct_events GROUP BY 1)""", """
daily AS (SELECT d, days.event_name, count(e.event_id) AS n FROM days LEFT JOIN fct_events e
          ON e.event_name = days.event_name AND CAST(e.event_ts AS DATE) = d GROUP BY 1, 2)""", """
compared AS (SELECT *, CASE WHEN count(*) OVER before = 7 THEN avg(n) OVER before END AS expected FROM daily
             WINDOW before AS (PARTITION BY event_name ORDER BY d ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))""", select="""
SELECT d, event_name, n, expected, CASE WHEN 2 * n < expected THEN 'low' WHEN n > 2 * expected THEN 'high' ELSE '' END
FROM compared""")

PURCHASES_VS_ORDERS_DAILY_SQL = with_ctes(FCT_EVENTS_CTE, FCT_ORDERS_CTE, """
p AS (SELECT CAST(event_ts AS DATE) AS d, count(*) AS n FROM fct_events WHERE event_name = 'purchase' GROUP BY 1)""", """
o AS (SELECT CAST(order_ts AS DATE) AS d, count(*) AS n FROM fct_orders GROUP BY 1)""", select="""
SELECT coalesce(p.d, o.d), coalesce(p.n, 0), coalesce(o.n, 0), coalesce(o.n, 0) - coalesce(p.n, 0),
       CASE WHEN o.n > 0 THEN coalesce(p.n, 0) / o.n END
FROM p FULL OUTER JOIN o ON p.d = o.d""")

ABANDONED_CARTS_SQL = with_ctes(FCT_EVENTS_CTE, select="""
SELECT user_id, product_id, count(*), min(event_ts), max(event_ts) FROM fct_events a
WHERE event_name = 'add_to_cart' AND user_id IS NOT NULL AND product_id <> '' AND NOT EXISTS (
  SELECT 1 FROM fct_events p WHERE p.event_name = 'purchase' AND p.user_id = a.user_id
                               AND p.product_id = a.product_id AND p.event_ts >= a.event_ts)
GROUP BY 1, 2""")
