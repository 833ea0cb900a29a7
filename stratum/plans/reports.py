"""Analytic reports over the silver tables: users, sessions, products, orders.

Every report is one declarative plan.  Aggregations run partial on the map
side before their shuffle, so a hot key (the automated account holds about a
tenth of all events, the marketplace customer about 5% of orders) only moves
one partial row per map task.  Joins of orders to customers let Spark choose
the strategy from size estimates; adaptive execution splits a skewed key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.functions.parse import millis_between, parse_id, strip_unicode
from stratum.operators.spread import spread
from stratum.plans import silver
from stratum.plans.sql_fragments import DIM_CUSTOMER_CTE, FCT_EVENTS_CTE, FCT_ORDERS_CTE, with_ctes
from stratum.sources.tables import customer_loads, event_log, order_loads

FUNNEL_STEPS = ("page_view", "product_view", "add_to_cart", "purchase")


def _is_purchase() -> F.Column:
    return F.col("event_name") == "purchase"


def _count_if(cond) -> F.Column:
    return F.count_if(cond).cast("bigint")


def _purchase_revenue() -> F.Column:
    return F.sum(F.when(_is_purchase(), F.col("revenue")).otherwise(F.lit(0.0)))


# --- orders and customers -------------------------------------------------

def sales_by_country_daily(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders are summed per customer before the join, so a customer with very many brings one row per day."""
    per_customer = (orders.groupBy("customer_id", F.to_date("order_ts").alias("order_date"), "currency")
                    .agg(F.count(F.lit(1)).alias("orders"), F.sum("order_total").alias("spend")))
    return (per_customer.join(customers.select("customer_id", "country_code"), "customer_id", "left")
            .groupBy("order_date", "country_code", "currency")
            .agg(F.sum("orders").alias("order_count"), F.sum("spend").alias("revenue")))


def orphan_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    return orders.join(customers.select("customer_id"), "customer_id", "left_anti") \
        .select("order_id", "customer_id", "order_total", "order_ts", "currency")


def customer_order_summary(orders: DataFrame, customers: DataFrame) -> DataFrame:
    per_customer = (orders.groupBy("customer_id", "currency")
                    .agg(F.count(F.lit(1)).alias("orders"), F.sum("order_total").alias("spend"),
                         F.min("order_ts").alias("first_order_ts"), F.max("order_ts").alias("last_order_ts")))
    return (per_customer.join(customers.select("customer_id", "country_code"), "customer_id", "left")
            .select("customer_id", "currency", "country_code", "orders", "spend",
                    "first_order_ts", "last_order_ts"))


def currency_variants(orders: DataFrame) -> DataFrame:
    return (orders.groupBy("currency")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("order_total").alias("revenue"))
            .select(F.upper(strip_unicode("currency")).alias("currency_code"), "currency", "orders", "revenue"))


def customer_country_counts(customers: DataFrame) -> DataFrame:
    return (customers.groupBy("country_code")
            .agg(F.count(F.lit(1)).alias("customers"),
                 _count_if(F.col("email") != "").alias("with_email"),
                 _count_if(F.col("created_at").isNotNull()).alias("with_created_at"),
                 _count_if(F.col("signup_date").isNotNull()).alias("with_signup_date")))


def signup_cohort_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders are summed per customer and month before the join."""
    per_customer = (orders.where(F.col("order_ts").isNotNull())
                    .groupBy("customer_id", (F.year("order_ts") * 12 + F.month("order_ts")).alias("order_month"))
                    .agg(F.count(F.lit(1)).alias("orders"), F.sum("order_total").alias("spend")))
    joined = per_customer.join(customers.select("customer_id", "signup_date"), "customer_id", "inner")
    months = F.col("order_month") - (F.year("signup_date") * 12 + F.month("signup_date"))
    return (joined.groupBy(F.trunc("signup_date", "month").alias("cohort_month"),
                           months.cast("int").alias("months_since"))
            .agg(F.countDistinct("customer_id").alias("customers"), F.sum("orders").alias("orders"),
                 F.sum("spend").alias("spend")))


# --- events ---------------------------------------------------------------

def user_daily_activity(events: DataFrame) -> DataFrame:
    return (events.where(F.col("user_id").isNotNull())
            .groupBy("user_id", F.to_date("event_ts").alias("event_date"))
            .agg(F.count(F.lit(1)).alias("events"), F.countDistinct("session_id").alias("sessions"),
                 _count_if(_is_purchase()).alias("purchases"), _purchase_revenue().alias("revenue")))


def user_summary(events: DataFrame) -> DataFrame:
    return (events.where(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(F.min("event_ts").alias("first_event_ts"), F.max("event_ts").alias("last_event_ts"),
                 F.countDistinct(F.to_date("event_ts")).alias("active_days"),
                 F.countDistinct("session_id").alias("sessions"), F.count(F.lit(1)).alias("events"),
                 _count_if(_is_purchase()).alias("purchases"), _purchase_revenue().alias("revenue")))


def session_summary(events: DataFrame) -> DataFrame:
    name = F.col("event_name")
    per_session = (events.where(F.col("session_id").isNotNull()).groupBy("session_id")
                   .agg(F.min("user_id").alias("user_id"), F.countDistinct("user_id").alias("users"),
                        F.min("event_ts").alias("first_event_ts"), F.max("event_ts").alias("last_event_ts"),
                        F.count(F.lit(1)).alias("events"),
                        _count_if(name == "page_view").alias("page_views"),
                        _count_if(name == "product_view").alias("product_views"),
                        _count_if(name == "add_to_cart").alias("cart_adds"),
                        _count_if(_is_purchase()).alias("purchases"), _purchase_revenue().alias("revenue")))
    return per_session.select("session_id", "user_id", "users", "first_event_ts", "last_event_ts",
                              millis_between("last_event_ts", "first_event_ts").alias("duration_ms"),
                              "events", "page_views", "product_views", "cart_adds", "purchases", "revenue")


def product_funnel(events: DataFrame) -> DataFrame:
    name = F.col("event_name")
    return (events.where(F.col("product_id") != "").groupBy("product_id")
            .agg(_count_if(name == "product_view").alias("views"),
                 _count_if(name == "add_to_cart").alias("cart_adds"),
                 _count_if(_is_purchase()).alias("purchases"), _purchase_revenue().alias("revenue"),
                 F.countDistinct(F.when(_is_purchase(), F.col("user_id"))).alias("buyers")))


def event_revenue_daily(events: DataFrame) -> DataFrame:
    return (events.where(_is_purchase())
            .groupBy(F.to_date("event_ts").alias("event_date"), "product_id")
            .agg(F.count(F.lit(1)).alias("purchases"), F.sum("revenue").alias("revenue"),
                 F.countDistinct("user_id").alias("buyers")))


def hourly_event_counts(events: DataFrame) -> DataFrame:
    hour = F.date_trunc("hour", "event_ts").cast("timestamp_ntz")
    return (events.groupBy(hour.alias("event_hour"), "event_name")
            .agg(F.count(F.lit(1)).alias("events"), F.countDistinct("user_id").alias("users")))


def new_vs_returning_daily(events: DataFrame) -> DataFrame:
    """Active, first-time and returning users per day.

    (user, day) pairs are deduplicated first; a user has at most one row per
    day, so the per-user window is bounded by the number of days.
    """
    days = (events.where(F.col("user_id").isNotNull())
            .select("user_id", F.to_date("event_ts").alias("event_date")).distinct())
    first = days.withColumn("first_date", F.min("event_date").over(Window.partitionBy("user_id")))
    return (first.groupBy("event_date")
            .agg(F.count(F.lit(1)).alias("active_users"),
                 _count_if(F.col("event_date") == F.col("first_date")).alias("new_users"))
            .withColumn("returning_users", F.col("active_users") - F.col("new_users")))


def rolling_active_users(events: DataFrame) -> DataFrame:
    """Distinct users on rolling 1-, 7- and 30-day windows ending each active day.

    Exact and without collecting any user set: each (user, day) pair covers
    the window end dates from that day until the user's next active day or
    the window length, whichever is first.  Those intervals do not overlap per
    user, so adding +1 at the start and -1 after the end, then a running sum
    over dates, counts each user once.  Only the per-date deltas (one row per
    calendar date) meet in the final running sum.
    """
    days = (events.where(F.col("user_id").isNotNull())
            .select("user_id", F.to_date("event_ts").alias("d")).distinct())
    nxt = days.withColumn("next_d", F.lead("d").over(Window.partitionBy("user_id").orderBy("d")))

    def ends(width: int):
        stop = F.date_add("d", width)
        return F.when(F.col("next_d").isNull() | (F.col("next_d") > stop), stop).otherwise(F.col("next_d"))

    deltas = nxt.select(
        F.explode(F.array(
            F.struct(F.col("d").alias("at"), F.lit(1).alias("w7"), F.lit(1).alias("w30")),
            F.struct(ends(7).alias("at"), F.lit(-1).alias("w7"), F.lit(0).alias("w30")),
            F.struct(ends(30).alias("at"), F.lit(0).alias("w7"), F.lit(-1).alias("w30")))).alias("x"))
    per_date = deltas.groupBy(F.col("x.at").alias("event_date")).agg(
        F.sum("x.w7").alias("dw7"), F.sum("x.w30").alias("dw30"))
    running = Window.orderBy("event_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = per_date.select("event_date", F.sum("dw7").over(running).cast("bigint").alias("wau"),
                             F.sum("dw30").over(running).cast("bigint").alias("mau"))
    dau = days.groupBy(F.col("d").alias("event_date")).agg(F.count(F.lit(1)).alias("dau"))
    return dau.join(totals, "event_date").select("event_date", "dau", "wau", "mau")


def daily_top_products(events: DataFrame, k: int = 3) -> DataFrame:
    views = (events.where((F.col("event_name") == "product_view") & (F.col("product_id") != ""))
             .groupBy(F.to_date("event_ts").alias("event_date"), "product_id").agg(F.count(F.lit(1)).alias("views")))
    rank = F.row_number().over(Window.partitionBy("event_date").orderBy(F.col("views").desc(), F.col("product_id")))
    return (views.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("event_date", F.col("rank").cast("int").alias("rank"), "product_id", "views"))


def ordered_funnel_daily(events: DataFrame) -> DataFrame:
    """Sessions reaching page view -> product view -> cart -> purchase in time order.

    Each step is the earliest event of its name at or after the previous
    step.  All steps look at the rows of one session, so the events are read
    and shuffled once.
    """
    session = Window.partitionBy("session_id")
    reached = (events.where(F.col("session_id").isNotNull() & F.col("event_name").isin(*FUNNEL_STEPS))
               .select("session_id", "event_name", "event_ts"))
    in_turn = F.lit(True)
    for name in FUNNEL_STEPS:
        step = F.when((F.col("event_name") == name) & in_turn, F.col("event_ts"))
        reached = reached.withColumn(f"{name}_at", F.min(step).over(session))
        in_turn = F.col("event_ts") >= F.col(f"{name}_at")
    times = [f"{name}_at" for name in FUNNEL_STEPS]
    sessions = (reached.where(F.col(times[0]).isNotNull()).groupBy("session_id")
                .agg(*(F.first(at).alias(at) for at in times)))
    return (sessions.groupBy(F.to_date(times[0]).alias("event_date"))
            .agg(F.count(F.lit(1)).alias("sessions"),
                 *(F.count(f"{name}_at").alias(f"reached_{name}") for name in FUNNEL_STEPS[1:])))


# --- bronze monitoring ----------------------------------------------------

def _lag_ms() -> F.Column:
    return millis_between("ingest_ts", "event_ts")


def event_versions(raw_events: DataFrame) -> DataFrame:
    """Rows meet by event once, in tasks of bounded size; equal rows are counted before their event is."""
    keyed = spread(raw_events.withColumn("event_id", F.lower("event_id")), "event_id")
    versions = keyed.groupBy(*raw_events.columns).agg(F.count(F.lit(1)).alias("deliveries"))
    days = (versions.groupBy("event_id", F.to_date("event_ts").alias("day"))
            .agg(F.sum("deliveries").alias("deliveries"), F.count(F.lit(1)).alias("distinct_rows"),
                 F.min("ingest_ts").alias("first_ingest_ts"), F.max("ingest_ts").alias("last_ingest_ts")))
    return (days.groupBy("event_id")
            .agg(F.sum("deliveries").alias("deliveries"), F.sum("distinct_rows").alias("distinct_rows"),
                 F.min("first_ingest_ts").alias("first_ingest_ts"), F.max("last_ingest_ts").alias("last_ingest_ts"),
                 F.count("day").alias("days"))
            .where(F.col("deliveries") > 1))


def ingest_lag_daily(raw_events: DataFrame) -> DataFrame:
    return (raw_events.groupBy(F.to_date("event_ts").alias("event_date"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 _count_if(_lag_ms() > 3600 * 1000).alias("late_rows"),
                 _count_if(F.col("ingest_ts") < F.col("event_ts")).alias("early_rows"),
                 F.max(_lag_ms()).alias("max_lag_ms")))


def late_arrivals(raw_events: DataFrame) -> DataFrame:
    return (raw_events.where(F.to_date("event_ts") < F.to_date("ingest_ts"))
            .groupBy(F.to_date("ingest_ts").alias("ingest_date"), F.to_date("event_ts").alias("event_date"))
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct(F.lower("event_id")).alias("events")))


def daily_ingest_volume(raw_events: DataFrame) -> DataFrame:
    return (raw_events.groupBy(F.to_date("ingest_ts").alias("ingest_date"), "ingest_source")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct(F.lower("event_id")).alias("events"),
                 _count_if(F.to_date("event_ts") < F.to_date("ingest_ts")).alias("backdated_rows")))


def duplicate_keys(raw_events: DataFrame, customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Keys seen more than once: event ids overall, customer and order ids per load."""
    def repeated(df: DataFrame, table: str, key, load) -> DataFrame:
        whole_row = F.struct(*[F.col(c) for c in df.columns])
        return (df.groupBy(load.alias("load_id"), key.alias("key_value"))
                .agg(F.count(F.lit(1)).alias("occurrences"), F.countDistinct(whole_row).alias("distinct_rows"))
                .where(F.col("occurrences") > 1)
                .select(F.lit(table).alias("table_name"), "load_id", "key_value", "occurrences", "distinct_rows"))

    return (repeated(raw_events, "event_log", F.lower("event_id"), F.lit(None).cast("string"))
            .unionByName(repeated(customers, "customer_loads", parse_id("customer_id").cast("string"),
                                  F.col("load_id")))
            .unionByName(repeated(orders, "order_loads", parse_id("order_id").cast("string"), F.col("load_id"))))


# --- queries over a folder -------------------------------------------------

def _events(spark, folder):
    return silver.fct_events(event_log(spark, folder))


def _orders(spark, folder):
    return silver.fct_orders(order_loads(spark, folder))


def _customers(spark, folder):
    return silver.dim_customer(customer_loads(spark, folder))


def sales_by_country_daily_from(spark: SparkSession, folder: str) -> DataFrame:
    return sales_by_country_daily(_orders(spark, folder), _customers(spark, folder))


def orphan_orders_from(spark: SparkSession, folder: str) -> DataFrame:
    return orphan_orders(_orders(spark, folder), _customers(spark, folder))


def customer_order_summary_from(spark: SparkSession, folder: str) -> DataFrame:
    return customer_order_summary(_orders(spark, folder), _customers(spark, folder))


def currency_variants_from(spark: SparkSession, folder: str) -> DataFrame:
    return currency_variants(_orders(spark, folder))


def customer_country_counts_from(spark: SparkSession, folder: str) -> DataFrame:
    return customer_country_counts(_customers(spark, folder))


def signup_cohort_orders_from(spark: SparkSession, folder: str) -> DataFrame:
    return signup_cohort_orders(_orders(spark, folder), _customers(spark, folder))


def user_daily_activity_from(spark: SparkSession, folder: str) -> DataFrame:
    return user_daily_activity(_events(spark, folder))


def user_summary_from(spark: SparkSession, folder: str) -> DataFrame:
    return user_summary(_events(spark, folder))


def session_summary_from(spark: SparkSession, folder: str) -> DataFrame:
    return session_summary(_events(spark, folder))


def product_funnel_from(spark: SparkSession, folder: str) -> DataFrame:
    return product_funnel(_events(spark, folder))


def event_revenue_daily_from(spark: SparkSession, folder: str) -> DataFrame:
    return event_revenue_daily(_events(spark, folder))


def hourly_event_counts_from(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_event_counts(_events(spark, folder))


def new_vs_returning_daily_from(spark: SparkSession, folder: str) -> DataFrame:
    return new_vs_returning_daily(_events(spark, folder))


def rolling_active_users_from(spark: SparkSession, folder: str) -> DataFrame:
    return rolling_active_users(_events(spark, folder))


def daily_top_products_from(spark: SparkSession, folder: str) -> DataFrame:
    return daily_top_products(_events(spark, folder))


def ordered_funnel_daily_from(spark: SparkSession, folder: str) -> DataFrame:
    return ordered_funnel_daily(_events(spark, folder))


def event_versions_from(spark: SparkSession, folder: str) -> DataFrame:
    return event_versions(event_log(spark, folder))


def ingest_lag_daily_from(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_lag_daily(event_log(spark, folder))


def late_arrivals_from(spark: SparkSession, folder: str) -> DataFrame:
    return late_arrivals(event_log(spark, folder))


def daily_ingest_volume_from(spark: SparkSession, folder: str) -> DataFrame:
    return daily_ingest_volume(event_log(spark, folder))


def duplicate_keys_from(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_keys(event_log(spark, folder), customer_loads(spark, folder), order_loads(spark, folder))


# --- reference SQL (DuckDB) -------------------------------------------------

_LAG_MS = "(epoch_ms(ingest_ts) - epoch_ms(event_ts))"

SALES_BY_COUNTRY_DAILY_SQL = with_ctes(FCT_ORDERS_CTE, DIM_CUSTOMER_CTE, select="""
SELECT CAST(o.order_ts AS DATE) AS order_date, c.country_code, o.currency, count(*) AS order_count,
       sum(o.order_total) AS revenue
FROM fct_orders o LEFT JOIN dim_customer c USING (customer_id) GROUP BY 1, 2, 3""")

ORPHAN_ORDERS_SQL = with_ctes(FCT_ORDERS_CTE, DIM_CUSTOMER_CTE, select="""
SELECT * FROM fct_orders o WHERE NOT EXISTS (SELECT 1 FROM dim_customer c WHERE c.customer_id = o.customer_id)""")

CUSTOMER_ORDER_SUMMARY_SQL = with_ctes(FCT_ORDERS_CTE, DIM_CUSTOMER_CTE, select="""
SELECT o.customer_id, o.currency, c.country_code, count(*) AS orders, sum(o.order_total) AS spend,
       min(o.order_ts) AS first_order_ts, max(o.order_ts) AS last_order_ts
FROM fct_orders o LEFT JOIN dim_customer c USING (customer_id) GROUP BY 1, 2, 3""")

CURRENCY_VARIANTS_SQL = with_ctes(FCT_ORDERS_CTE, select="""
SELECT upper(regexp_replace(currency, '^\\s+|\\s+$', '', 'g')) AS currency_code, currency, count(*) AS orders,
       sum(order_total) AS revenue FROM fct_orders GROUP BY currency""")

CUSTOMER_COUNTRY_COUNTS_SQL = with_ctes(DIM_CUSTOMER_CTE, select="""
SELECT country_code, count(*) AS customers, CAST(count_if(email <> '') AS BIGINT) AS with_email,
       CAST(count_if(created_at IS NOT NULL) AS BIGINT) AS with_created_at,
       CAST(count_if(signup_date IS NOT NULL) AS BIGINT) AS with_signup_date
FROM dim_customer GROUP BY 1""")

SIGNUP_COHORT_ORDERS_SQL = with_ctes(FCT_ORDERS_CTE, DIM_CUSTOMER_CTE, select="""
SELECT CAST(date_trunc('month', c.signup_date) AS DATE) AS cohort_month,
       CAST((year(o.order_ts) * 12 + month(o.order_ts)) - (year(c.signup_date) * 12 + month(c.signup_date))
            AS INTEGER) AS months_since,
       count(DISTINCT o.customer_id) AS customers, count(*) AS orders, sum(o.order_total) AS spend
FROM fct_orders o JOIN dim_customer c USING (customer_id) WHERE o.order_ts IS NOT NULL GROUP BY 1, 2""")

USER_DAILY_ACTIVITY_SQL = with_ctes(FCT_EVENTS_CTE, select="""
SELECT user_id, CAST(event_ts AS DATE) AS event_date, count(*) AS events, count(DISTINCT session_id) AS sessions,
       CAST(count_if(event_name = 'purchase') AS BIGINT) AS purchases,
       sum(CASE WHEN event_name = 'purchase' THEN revenue ELSE 0.0 END) AS revenue
FROM fct_events WHERE user_id IS NOT NULL GROUP BY 1, 2""")

USER_SUMMARY_SQL = with_ctes(FCT_EVENTS_CTE, select="""
SELECT user_id, min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts,
       count(DISTINCT CAST(event_ts AS DATE)) AS active_days, count(DISTINCT session_id) AS sessions,
       count(*) AS events, CAST(count_if(event_name = 'purchase') AS BIGINT) AS purchases,
       sum(CASE WHEN event_name = 'purchase' THEN revenue ELSE 0.0 END) AS revenue
FROM fct_events WHERE user_id IS NOT NULL GROUP BY 1""")

SESSION_SUMMARY_SQL = with_ctes(FCT_EVENTS_CTE, select="""
SELECT session_id, min(user_id) AS user_id, count(DISTINCT user_id) AS users, min(event_ts) AS first_event_ts,
       max(event_ts) AS last_event_ts, epoch_ms(max(event_ts)) - epoch_ms(min(event_ts)) AS duration_ms,
       count(*) AS events, CAST(count_if(event_name = 'page_view') AS BIGINT) AS page_views,
       CAST(count_if(event_name = 'product_view') AS BIGINT) AS product_views,
       CAST(count_if(event_name = 'add_to_cart') AS BIGINT) AS cart_adds,
       CAST(count_if(event_name = 'purchase') AS BIGINT) AS purchases,
       sum(CASE WHEN event_name = 'purchase' THEN revenue ELSE 0.0 END) AS revenue
FROM fct_events WHERE session_id IS NOT NULL GROUP BY 1""")

PRODUCT_FUNNEL_SQL = with_ctes(FCT_EVENTS_CTE, select="""
SELECT product_id, CAST(count_if(event_name = 'product_view') AS BIGINT) AS views,
       CAST(count_if(event_name = 'add_to_cart') AS BIGINT) AS cart_adds,
       CAST(count_if(event_name = 'purchase') AS BIGINT) AS purchases,
       sum(CASE WHEN event_name = 'purchase' THEN revenue ELSE 0.0 END) AS revenue,
       count(DISTINCT CASE WHEN event_name = 'purchase' THEN user_id END) AS buyers
FROM fct_events WHERE product_id <> '' GROUP BY 1""")

EVENT_REVENUE_DAILY_SQL = with_ctes(FCT_EVENTS_CTE, select="""
SELECT CAST(event_ts AS DATE) AS event_date, product_id, count(*) AS purchases, sum(revenue) AS revenue,
       count(DISTINCT user_id) AS buyers
FROM fct_events WHERE event_name = 'purchase' GROUP BY 1, 2""")

HOURLY_EVENT_COUNTS_SQL = with_ctes(FCT_EVENTS_CTE, select="""
SELECT date_trunc('hour', event_ts) AS event_hour, event_name, count(*) AS events, count(DISTINCT user_id) AS users
FROM fct_events GROUP BY 1, 2""")

NEW_VS_RETURNING_DAILY_SQL = with_ctes(FCT_EVENTS_CTE, select="""
SELECT d.event_date, count(*) AS active_users, CAST(count_if(d.event_date = f.first_date) AS BIGINT) AS new_users,
       count(*) - count_if(d.event_date = f.first_date) AS returning_users
FROM (SELECT DISTINCT user_id, CAST(event_ts AS DATE) AS event_date FROM fct_events WHERE user_id IS NOT NULL) d
JOIN (SELECT user_id, min(CAST(event_ts AS DATE)) AS first_date FROM fct_events WHERE user_id IS NOT NULL
      GROUP BY 1) f USING (user_id)
GROUP BY 1""")

ROLLING_ACTIVE_USERS_SQL = with_ctes(FCT_EVENTS_CTE, select="""
SELECT e.event_date,
       count(DISTINCT CASE WHEN d.event_date = e.event_date THEN d.user_id END) AS dau,
       count(DISTINCT CASE WHEN d.event_date > e.event_date - 7 THEN d.user_id END) AS wau,
       count(DISTINCT d.user_id) AS mau
FROM (SELECT DISTINCT CAST(event_ts AS DATE) AS event_date FROM fct_events WHERE user_id IS NOT NULL) e
JOIN (SELECT DISTINCT user_id, CAST(event_ts AS DATE) AS event_date FROM fct_events WHERE user_id IS NOT NULL) d
  ON d.event_date <= e.event_date AND d.event_date > e.event_date - 30
GROUP BY 1""")

DAILY_TOP_PRODUCTS_SQL = with_ctes(FCT_EVENTS_CTE, select="""
SELECT event_date, CAST(rank AS INTEGER) AS rank, product_id, views FROM (
  SELECT event_date, product_id, views,
         row_number() OVER (PARTITION BY event_date ORDER BY views DESC, product_id ASC) AS rank
  FROM (SELECT CAST(event_ts AS DATE) AS event_date, product_id, count(*) AS views FROM fct_events
        WHERE event_name = 'product_view' AND product_id <> '' GROUP BY 1, 2))
WHERE rank <= 3""")

ORDERED_FUNNEL_DAILY_SQL = with_ctes(FCT_EVENTS_CTE, select="""
SELECT CAST(t1 AS DATE) AS event_date, count(*) AS sessions, count(t2) AS reached_product_view,
       count(t3) AS reached_add_to_cart, count(t4) AS reached_purchase FROM (
  SELECT s1.session_id, s1.t1, s2.t2, s3.t3, s4.t4 FROM
    (SELECT session_id, min(event_ts) AS t1 FROM fct_events WHERE session_id IS NOT NULL
       AND event_name = 'page_view' GROUP BY 1) s1
    LEFT JOIN LATERAL (SELECT min(e.event_ts) AS t2 FROM fct_events e WHERE e.session_id = s1.session_id
       AND e.event_name = 'product_view' AND e.event_ts >= s1.t1) s2 ON true
    LEFT JOIN LATERAL (SELECT min(e.event_ts) AS t3 FROM fct_events e WHERE e.session_id = s1.session_id
       AND e.event_name = 'add_to_cart' AND e.event_ts >= s2.t2) s3 ON true
    LEFT JOIN LATERAL (SELECT min(e.event_ts) AS t4 FROM fct_events e WHERE e.session_id = s1.session_id
       AND e.event_name = 'purchase' AND e.event_ts >= s3.t3) s4 ON true)
GROUP BY 1""")

EVENT_VERSIONS_SQL = """
SELECT lower(event_id) AS event_id, count(*) AS deliveries,
       count(DISTINCT (lower(event_id), event_ts, event_name, user_id, session_id, properties, ingest_ts,
                       ingest_source, _raw)) AS distinct_rows,
       min(ingest_ts) AS first_ingest_ts, max(ingest_ts) AS last_ingest_ts,
       count(DISTINCT CAST(event_ts AS DATE)) AS days
FROM event_log GROUP BY 1 HAVING count(*) > 1"""

INGEST_LAG_DAILY_SQL = f"""
SELECT CAST(event_ts AS DATE) AS event_date, count(*) AS rows,
       CAST(count_if({_LAG_MS} > 3600000) AS BIGINT) AS late_rows,
       CAST(count_if(ingest_ts < event_ts) AS BIGINT) AS early_rows, max({_LAG_MS}) AS max_lag_ms
FROM event_log GROUP BY 1"""

LATE_ARRIVALS_SQL = """
SELECT CAST(ingest_ts AS DATE) AS ingest_date, CAST(event_ts AS DATE) AS event_date, count(*) AS rows,
       count(DISTINCT lower(event_id)) AS events
FROM event_log WHERE CAST(event_ts AS DATE) < CAST(ingest_ts AS DATE) GROUP BY 1, 2"""

DAILY_INGEST_VOLUME_SQL = """
SELECT CAST(ingest_ts AS DATE) AS ingest_date, ingest_source, count(*) AS rows,
       count(DISTINCT lower(event_id)) AS events,
       CAST(count_if(CAST(event_ts AS DATE) < CAST(ingest_ts AS DATE)) AS BIGINT) AS backdated_rows
FROM event_log GROUP BY 1, 2"""


def _id_text(col: str) -> str:
    return (f"CAST((CASE WHEN regexp_full_match({col}, '\\+?[0-9]+') "
            f"THEN coalesce(try_cast({col} AS BIGINT), 0) ELSE 0 END) AS VARCHAR)")


DUPLICATE_KEYS_SQL = f"""
SELECT 'event_log' AS table_name, CAST(NULL AS VARCHAR) AS load_id, lower(event_id) AS key_value,
       count(*) AS occurrences,
       count(DISTINCT (event_id, event_ts, event_name, user_id, session_id, properties, ingest_ts, ingest_source,
                       _raw)) AS distinct_rows
FROM event_log GROUP BY 3 HAVING count(*) > 1
UNION ALL
SELECT 'customer_loads', load_id, {_id_text('customer_id')}, count(*),
       count(DISTINCT (load_id, file_name, loaded_at, customer_id, email, country_code, created_at, signup_date))
FROM customer_loads GROUP BY 2, 3 HAVING count(*) > 1
UNION ALL
SELECT 'order_loads', load_id, {_id_text('order_id')}, count(*),
       count(DISTINCT (load_id, file_name, loaded_at, order_id, customer_id, order_total, order_ts, currency))
FROM order_loads GROUP BY 2, 3 HAVING count(*) > 1"""
