"""How sessions convert and how users come back, day by day and week by week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.plans import silver
from stratum.plans.sql_fragments import FCT_EVENTS_CTE, with_ctes
from stratum.sources.tables import event_log

STEPS = {"product_view": "product_view", "cart": "add_to_cart", "purchase": "purchase"}


def session_conversion_daily(events: DataFrame) -> DataFrame:
    """Per day, the sessions with a product view, a cart add and a purchase, in any order.

    A session counts once, on the day of its first event.  The ordered funnel
    asks for the steps in turn; this one shows what it leaves out.
    """
    seen = {step: F.max(F.col("event_name") == name).alias(step) for step, name in STEPS.items()}
    sessions = (events.where(F.col("session_id").isNotNull()).groupBy("session_id")
                .agg(F.to_date(F.min("event_ts")).alias("event_date"), *seen.values()))
    every = F.col("product_view") & F.col("cart") & F.col("purchase")
    counts = sessions.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("sessions"), *(F.count_if(step).alias(f"{step}_sessions") for step in STEPS),
        F.count_if(every).alias("converted_sessions"))
    rate = lambda name: F.col(name) / F.col("sessions")
    return counts.select("*", *(rate(f"{step}_sessions").alias(f"{step}_rate") for step in STEPS),
                         rate("converted_sessions").alias("conversion_rate"))


def user_retention_weekly(events: DataFrame) -> DataFrame:
    """Of the users first seen in a week, how many are active in each later week.

    Events shrink to one row per user and week before anything is compared.
    """
    weeks = (events.where(F.col("user_id").isNotNull())
             .select("user_id", F.to_date(F.date_trunc("week", "event_ts")).alias("week")).distinct())
    first = weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    size = first.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_users"))
    since = (F.datediff("week", "cohort_week") / 7).cast("int")
    active = (weeks.join(first, "user_id").groupBy("cohort_week", since.alias("weeks_since"))
              .agg(F.count(F.lit(1)).alias("active_users")))
    return active.join(size, "cohort_week").select(
        "cohort_week", "weeks_since", "cohort_users", "active_users",
        (F.col("active_users") / F.col("cohort_users")).alias("retention"))


def session_conversion_daily_from(spark: SparkSession, folder: str) -> DataFrame:
    return session_conversion_daily(silver.fct_events(event_log(spark, folder)))


def user_retention_weekly_from(spark: SparkSession, folder: str) -> DataFrame:
    return user_retention_weekly(silver.fct_events(event_log(spark, folder)))


# --- reference SQL (DuckDB) -------------------------------------------------

SESSION_CONVERSION_DAILY_SQL = with_ctes(FCT_EVENTS_CTE, """
per_session AS (
  SELECT CAST(min(event_ts) AS DATE) AS event_date, bool_or(event_name = 'product_view') AS v,
         bool_or(event_name = 'add_to_cart') AS c, bool_or(event_name = 'purchase') AS p
  FROM fct_events WHERE session_id IS NOT NULL GROUP BY session_id)""", select="""
SELECT event_date, count(*), count(*) FILTER (v), count(*) FILTER (c), count(*) FILTER (p),
       count(*) FILTER (v AND c AND p), count(*) FILTER (v) / count(*), count(*) FILTER (c) / count(*),
       count(*) FILTER (p) / count(*), count(*) FILTER (v AND c AND p) / count(*)
FROM per_session GROUP BY event_date""")

USER_RETENTION_WEEKLY_SQL = with_ctes(FCT_EVENTS_CTE, """
firsts AS (
  SELECT user_id, CAST(date_trunc('week', min(event_ts)) AS DATE) AS cohort_week
  FROM fct_events WHERE user_id IS NOT NULL GROUP BY user_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_users FROM firsts GROUP BY cohort_week)""", select="""
SELECT cohort_week, CAST(date_diff('day', cohort_week, CAST(date_trunc('week', event_ts) AS DATE)) // 7 AS INTEGER),
       any_value(cohort_users), count(DISTINCT user_id), count(DISTINCT user_id) / any_value(cohort_users)
FROM fct_events JOIN firsts USING (user_id) JOIN sizes USING (cohort_week) GROUP BY 1, 2""")
