"""What visitors do in the shop: pages, products seen together, and the campaigns that brought them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.functions import json as J
from stratum.plans import silver
from stratum.plans.sql_fragments import FCT_EVENTS_CTE, json_string, with_ctes
from stratum.session import new_run_folder
from stratum.sources.tables import event_log
from stratum.sources.warehouse import Warehouse

LARGE_BASKET = 1_000  # products of a session whose pairs one task makes


def event_properties_extra(events: DataFrame) -> DataFrame:
    """The optional properties of each event as text, '' where absent or not a JSON string."""
    properties = J.json_object("properties")
    product = J.field(properties, "product")
    return events.select(
        "event_id", J.string_field(properties, "referrer").alias("referrer"),
        J.string_field(properties, "utm_source").alias("utm_source"),
        J.string_field(product, "id").alias("product_object_id"),
        J.string_field(product, "variant").alias("product_variant"))


def campaign_revenue_daily(events: DataFrame) -> DataFrame:
    """Purchases per day and the campaign source that last brought their user.

    The last source is looked for within the day first, then among one row per
    user and earlier day, so a user with very many events is spread over days.
    A purchase without a user can only have its own source.
    """
    source = J.string_field(J.json_object("properties"), "utm_source")
    rows = events.select("user_id", "event_id", "event_ts", "event_name", "revenue",
                         F.to_date("event_ts").alias("event_date"), F.nullif(source, F.lit("")).alias("source"))
    touch = F.when(F.col("source").isNotNull(), F.struct("event_ts", "event_id", "source"))
    alone = F.when(F.col("user_id").isNull(), F.col("event_id"))
    same_day = (Window.partitionBy("user_id", "event_date", alone).orderBy("event_ts")
                .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    purchases = rows.withColumn("today", F.max(touch).over(same_day)).where(F.col("event_name") == "purchase")

    earlier_days = (Window.partitionBy("user_id").orderBy("event_date")
                    .rowsBetween(Window.unboundedPreceding, -1))
    earlier = (rows.where(F.col("user_id").isNotNull()).groupBy("user_id", "event_date")
               .agg(F.max(touch).alias("last_touch"))
               .select("user_id", "event_date", F.max("last_touch").over(earlier_days).alias("before")))
    return (purchases.join(earlier, ["user_id", "event_date"], "left")
            .groupBy("event_date", F.coalesce("today.source", "before.source", F.lit("")).alias("utm_source"))
            .agg(F.count(F.lit(1)).alias("purchases"), F.sum("revenue").alias("revenue"),
                 F.countDistinct("user_id").alias("buyers")))


def _pairs_of_large_baskets(baskets: DataFrame, part: int) -> DataFrame:
    """(product_a, product_b) of every basket, made part against part in tasks of their own."""
    products = F.col("products")
    parts = F.transform(F.sequence(F.lit(0), F.floor((F.size(products) - 1) / part).cast("int")),
                        lambda k: F.slice(products, k * part + 1, F.lit(part)))
    lefts = (baskets.select("session_id", parts.alias("parts"))
             .select("session_id", "parts", F.posexplode("parts").alias("place", "left")))
    later = F.slice("parts", F.col("place") + 1, F.size("parts"))
    return (lefts.select("session_id", "place", "left", F.posexplode(later).alias("distance", "right"))
            .repartition("session_id", "place", "distance")
            .select("right", F.explode("left").alias("product_a"))
            .select("product_a", F.explode("right").alias("product_b")).where("product_a <= product_b"))


def products_viewed_together(events: DataFrame, large_basket: int = LARGE_BASKET) -> DataFrame:
    """Pairs of products viewed in the same sessions, with their Jaccard similarity.

    A session shrinks to its set of products, which the catalogue bounds.
    Each product is also paired with itself, which counts its own sessions in
    the same pass.  Sessions of more than ``large_basket`` products, such as
    those of crawlers, have their pairs spread over tasks.
    """
    views = events.where((F.col("event_name") == "product_view") & F.col("session_id").isNotNull()
                         & (F.col("product_id") != ""))
    baskets = views.groupBy("session_id").agg(F.sort_array(F.collect_set("product_id")).alias("products"))
    large = F.size("products") > large_basket
    firsts = baskets.where(~large).select("products", F.posexplode("products").alias("place", "product_a"))
    pairs = firsts.select("product_a", F.explode(F.slice("products", F.col("place") + 1, F.size("products")))
                          .alias("product_b")).union(_pairs_of_large_baskets(baskets.where(large), large_basket))
    counts = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("sessions"))
    own = F.when(F.col("product_a") == F.col("product_b"), F.col("sessions"))
    return (counts.withColumn("sessions_a", F.max(own).over(Window.partitionBy("product_a")))
            .withColumn("sessions_b", F.max(own).over(Window.partitionBy("product_b")))
            .where(F.col("product_a") != F.col("product_b"))
            .withColumn("similarity",
                        F.col("sessions") / (F.col("sessions_a") + F.col("sessions_b") - F.col("sessions"))))


def page_transitions(events: DataFrame) -> DataFrame:
    """Steps from page to page within sessions; NULL stands for the way in and the way out.

    Steps are counted per session before they are shuffled to their pages.
    """
    views = (events.where((F.col("event_name") == "page_view") & F.col("session_id").isNotNull()
                          & (F.col("page_path") != ""))
             .select("session_id", "event_ts", "event_id", F.substring_index("page_path", "?", 1).alias("page")))
    in_turn = Window.partitionBy("session_id").orderBy("event_ts", "event_id")
    linked = views.select("session_id", "page", F.lag("page").over(in_turn).alias("previous"),
                          F.lead("page").over(in_turn).alias("following"))
    step = F.struct(F.col("previous").alias("from_page"), F.col("page").alias("to_page"))
    way_out = F.struct(F.col("page").alias("from_page"), F.lit(None).cast("string").alias("to_page"))
    steps = linked.select("session_id", F.inline(
        F.when(F.col("following").isNull(), F.array(step, way_out)).otherwise(F.array(step))))
    per_session = steps.groupBy("session_id", "from_page", "to_page").agg(F.count(F.lit(1)).alias("n"))
    return (per_session.groupBy("from_page", "to_page")
            .agg(F.sum("n").alias("transitions"), F.count(F.lit(1)).alias("sessions")))


# --- queries over a folder -------------------------------------------------

def event_properties_extra_from(spark: SparkSession, folder: str) -> DataFrame:
    """The optional event properties, written as a silver table."""
    table = Warehouse(spark, new_run_folder(spark, "properties")).table("silver", "event_properties_extra")
    table.replace(event_properties_extra(silver.fct_events(event_log(spark, folder))))
    return table.read()


def campaign_revenue_daily_from(spark: SparkSession, folder: str) -> DataFrame:
    return campaign_revenue_daily(silver.fct_events(event_log(spark, folder)))


def products_viewed_together_from(spark: SparkSession, folder: str) -> DataFrame:
    return products_viewed_together(silver.fct_events(event_log(spark, folder)))


def page_transitions_from(spark: SparkSession, folder: str) -> DataFrame:
    return page_transitions(silver.fct_events(event_log(spark, folder)))


# --- reference SQL (DuckDB) -------------------------------------------------

EVENT_PROPERTIES_EXTRA_SQL = with_ctes(FCT_EVENTS_CTE, select=f"""
SELECT event_id, {json_string('properties', 'referrer')}, {json_string('properties', 'utm_source')},
       {json_string('properties', 'product.id')}, {json_string('properties', 'product.variant')}
FROM fct_events""")

CAMPAIGN_REVENUE_DAILY_SQL = with_ctes(FCT_EVENTS_CTE, f"""
sourced AS (SELECT *, {json_string('properties', 'utm_source')} AS own_source FROM fct_events),
attributed AS (
  SELECT *, CASE WHEN user_id IS NULL THEN own_source ELSE coalesce((
    max({{'t': event_ts, 'i': event_id, 's': own_source}}) FILTER (own_source <> '')
    OVER (PARTITION BY user_id ORDER BY event_ts RANGE UNBOUNDED PRECEDING)).s, '') END AS utm_source
  FROM sourced)""", select="""
SELECT CAST(event_ts AS DATE), utm_source, count(*), sum(revenue), count(DISTINCT user_id)
FROM attributed WHERE event_name = 'purchase' GROUP BY 1, 2""")

PRODUCTS_VIEWED_TOGETHER_SQL = with_ctes(FCT_EVENTS_CTE, """
seen AS (SELECT DISTINCT session_id, product_id FROM fct_events
         WHERE event_name = 'product_view' AND session_id IS NOT NULL AND product_id <> ''),
totals AS (SELECT product_id, count(*) AS n FROM seen GROUP BY 1),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n
          FROM seen a JOIN seen b ON a.session_id = b.session_id AND a.product_id < b.product_id GROUP BY 1, 2)""",
                                         select="""
SELECT product_a, product_b, p.n, a.n, b.n, p.n / (a.n + b.n - p.n)
FROM pairs p JOIN totals a ON a.product_id = product_a JOIN totals b ON b.product_id = product_b""")

PAGE_TRANSITIONS_SQL = with_ctes(FCT_EVENTS_CTE, """
views AS (SELECT session_id, event_ts, event_id, split_part(page_path, '?', 1) AS page FROM fct_events
          WHERE event_name = 'page_view' AND session_id IS NOT NULL AND page_path <> ''),
steps AS (
  SELECT session_id, lag(page) OVER (PARTITION BY session_id ORDER BY event_ts, event_id) AS from_page,
         page AS to_page FROM views
  UNION ALL
  SELECT session_id, arg_max(page, (event_ts, event_id)), NULL FROM views GROUP BY session_id)""", select="""
SELECT from_page, to_page, count(*), count(DISTINCT session_id) FROM steps GROUP BY 1, 2""")
