"""Incremental maintenance: merge new bronze rows instead of rebuilding.

Events merge through their stored states (see ``event_state``).  Orders merge
through the latest raw row of each parsed order id, kept in layers, so a load
writes its own rows and seldom older ones.  Each step equals a full rebuild, and
repeating it changes nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stratum import schemas
from stratum.operators.dedupe import latest_row
from stratum.functions.parse import month_key, parse_id
from stratum.plans import silver
from stratum.plans.event_state import EVENT_SORT, merge_events
from stratum.plans.sql_fragments import FCT_EVENTS_CTE, MART_FUNNEL_CTE, with_ctes
from stratum.session import new_run_folder
from stratum.sources.tables import event_log, order_loads
from stratum.sources.warehouse import Table, Warehouse

DEFAULT_CUTOFF = dt.datetime(2026, 5, 1)
LAYERS = 8  # of one level of the order state that are merged into one


def _split(spark: SparkSession, folder: str, cutoff: dt.datetime):
    bronze = event_log(spark, folder)
    cut = F.lit(cutoff).cast("timestamp_ntz")
    return bronze.where(F.col("ingest_ts") < cut), bronze.where(F.col("ingest_ts") >= cut)


def merge_event_batch_from(spark: SparkSession, folder: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Silver events built from rows before ``cutoff``, then merged with the rest."""
    early, batch = _split(spark, folder, cutoff)
    warehouse = Warehouse(spark, new_run_folder(spark, "merge-events"))
    merge_events(warehouse, early)
    merge_events(warehouse, batch)
    return warehouse.read("silver", "fct_events", schemas.FCT_EVENTS)


def restatement(before: DataFrame, after: DataFrame) -> DataFrame:
    """Funnel groups whose counts differ, with old values (0 when new) and new ones (0 when gone)."""
    keys = ["event_date", "event_name"]
    old = before.select(*keys, *[F.col(c).alias(f"old_{c}") for c in ("sessions", "users", "event_count")])
    joined = old.join(after, keys, "full_outer")
    cols = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in
            ("old_sessions", "old_users", "old_event_count", "sessions", "users", "event_count")]
    out = joined.select(*keys, *cols)
    return out.where((F.col("old_sessions") != F.col("sessions")) | (F.col("old_users") != F.col("users"))
                     | (F.col("old_event_count") != F.col("event_count")))


def late_event_restatement_from(spark: SparkSession, folder: str,
                                cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Funnel groups restated by versions that arrived at or after ``cutoff``."""
    early, batch = _split(spark, folder, cutoff)
    warehouse = Warehouse(spark, new_run_folder(spark, "restatement"))
    funnels = [warehouse.read("gold", "mart_funnel_daily", schemas.MART_FUNNEL_DAILY, merge_events(warehouse, rows))
               for rows in (early, batch)]
    return restatement(*funnels)


# --- orders upsert ---------------------------------------------------------

def _latest_orders(rows: DataFrame) -> DataFrame:
    """The raw row of each parsed order_id that came with the newest load; ties rank as in fct_orders."""
    order = [F.col(c).desc() for c in ("loaded_at", *schemas.ORDER_FIELDS)]
    return latest_row(rows.withColumn("_key", parse_id("order_id")), ["_key"], order).drop("_key")


def upsert_loads(loads: DataFrame, table: Table) -> int:
    """Merge the rows of one or more loads into the order state (raw rows by parsed order_id).

    A new row replaces the stored row of its key unless the stored row came
    from a newer load, so loads may come in any order and more than once.  The
    rows of a load become a layer of the table, and LAYERS layers of one level
    are merged into one of the next: a row is written once a level, however
    many loads follow.  ``merged_orders`` reads the table.
    """
    version = table.append(_latest_orders(loads), f"0-{uuid.uuid4().hex}")
    level = 0
    while len(full := [tag for tag in table.at(version).tags() if tag.startswith(f"{level}-")]) >= LAYERS:
        level += 1
        version = table.at(version).fold(full, f"{level}-{uuid.uuid4().hex}", merge=_latest_orders)
    return version


def merged_orders(table: Table, schema: StructType) -> DataFrame:
    """The order table after all loads merged so far: the latest raw row of each parsed order_id."""
    return _latest_orders(table.read(schema))


def upsert_orders(orders: DataFrame, table: Table) -> DataFrame:
    """Apply every load of ``orders`` in loaded_at order, writing the table after each."""
    for load in orders.select("load_id", "loaded_at").distinct().orderBy("loaded_at", "load_id").collect():
        upsert_loads(orders.where(F.col("load_id") == load.load_id), table)
    return silver.type_orders(merged_orders(table, orders.schema))


def upsert_orders_from(spark: SparkSession, folder: str) -> DataFrame:
    warehouse = Warehouse(spark, new_run_folder(spark, "upsert-orders"))
    return upsert_orders(order_loads(spark, folder), warehouse.table("silver", "order_state"))


# --- bronze maintenance ----------------------------------------------------

def write_bronze_events(events: DataFrame, table: Table) -> None:
    """Bronze events partitioned by month of event time, sorted within each month."""
    table.replace(events, partition_by=month_key("event_ts"), sort_within=EVENT_SORT)


def append_events(table: Table, rows: DataFrame, load: str) -> DataFrame:
    """Append rows to bronze events and return them as stored; other rows stay untouched.

    Appending a load of the same name again replaces what it had appended.
    """
    table.append(rows, load, partition_by=month_key("event_ts"), sort_within=EVENT_SORT, in_place=True)
    return table.read(schemas.EVENT_LOG, tags=[load])


def month_report(events: DataFrame) -> DataFrame:
    return (events.groupBy(month_key("event_ts").alias("month_key"))
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct(F.lower("event_id")).alias("distinct_events"),
                 F.min("event_ts").alias("min_event_ts"), F.max("event_ts").alias("max_event_ts")))


def bronze_month_partitions_from(spark: SparkSession, folder: str) -> DataFrame:
    warehouse = Warehouse(spark, new_run_folder(spark, "bronze-months"))
    table = warehouse.table("bronze", "events")
    write_bronze_events(event_log(spark, folder), table)
    return month_report(table.read(schemas.EVENT_LOG))


def compact_events(events: DataFrame) -> DataFrame:
    """Exact repeated deliveries removed; every distinct version kept."""
    return events.dropDuplicates()


def compact_bronze_events_from(spark: SparkSession, folder: str) -> DataFrame:
    warehouse = Warehouse(spark, new_run_folder(spark, "compact"))
    table = warehouse.table("bronze", "events")
    write_bronze_events(compact_events(event_log(spark, folder)), table)
    return table.read(schemas.EVENT_LOG)


# --- reference SQL (DuckDB) -------------------------------------------------

COMPACT_BRONZE_EVENTS_SQL = "SELECT DISTINCT * FROM event_log"

BRONZE_MONTH_PARTITIONS_SQL = """
SELECT CAST(year(event_ts) * 100 + month(event_ts) AS INTEGER) AS month_key, count(*) AS rows,
       count(DISTINCT lower(event_id)) AS distinct_events, min(event_ts) AS min_event_ts,
       max(event_ts) AS max_event_ts
FROM event_log GROUP BY 1"""


def _funnel_over(source: str, name: str) -> str:
    events = FCT_EVENTS_CTE.replace("FROM event_log", f"FROM {source}")
    for cte in ("fe_rows", "fe_win", "fe_user", "fe_session", "fct_events"):
        events = events.replace(cte, f"{cte}_{name}")
    return events + "," + MART_FUNNEL_CTE.replace("mart_funnel_daily", f"funnel_{name}").replace(
        "FROM fct_events", f"FROM fct_events_{name}")


LATE_EVENT_RESTATEMENT_SQL = with_ctes(
    "early_log AS (SELECT * FROM event_log WHERE ingest_ts < TIMESTAMP '2026-05-01 00:00:00')",
    _funnel_over("early_log", "early"), _funnel_over("event_log", "final"), select="""
SELECT coalesce(o.event_date, n.event_date) AS event_date, coalesce(o.event_name, n.event_name) AS event_name,
       coalesce(o.sessions, 0) AS old_sessions, coalesce(o.users, 0) AS old_users,
       coalesce(o.event_count, 0) AS old_event_count, coalesce(n.sessions, 0) AS sessions,
       coalesce(n.users, 0) AS users, coalesce(n.event_count, 0) AS event_count
FROM funnel_early o FULL OUTER JOIN funnel_final n ON o.event_date = n.event_date AND o.event_name = n.event_name
WHERE coalesce(o.sessions, 0) <> coalesce(n.sessions, 0) OR coalesce(o.users, 0) <> coalesce(n.users, 0)
   OR coalesce(o.event_count, 0) <> coalesce(n.event_count, 0)""")
