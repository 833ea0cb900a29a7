"""Backfill job: historical event lines go into bronze, and silver and the event marts follow."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum import schemas
from stratum.plans.event_state import merge_events
from stratum.plans.incremental import append_events
from stratum.plans.sql_fragments import DECODED_LINES_CTE, FCT_EVENTS_CTE, accepted_lines_select, with_ctes
from stratum.session import new_run_folder
from stratum.sources.event_lines import decode_backfill_lines
from stratum.sources.tables import event_lines, event_log
from stratum.sources.warehouse import Warehouse

INGEST_TIME = dt.datetime(2026, 6, 1)
COUNTS = ("appended_rows", "events_before", "events_after")


def _rows_per_day(events: DataFrame, name: str) -> DataFrame:
    counts = events.groupBy(F.to_date("event_ts").alias("event_date")).agg(F.count(F.lit(1)).alias("n"))
    return counts.select("event_date", *(F.col("n").alias(c) if c == name else F.lit(0).cast("bigint").alias(c)
                                         for c in COUNTS))


def backfill_to_gold(lines: DataFrame, warehouse: Warehouse, load: str = "backfill",
                     ingest_time: dt.datetime = INGEST_TIME, source: str = "seed") -> DataFrame:
    """Append event lines to bronze, bring silver and the event marts up to date, and report each day.

    Only the days of the events in the backfill are rewritten.  Silver and the
    marts switch to their new versions together.  Repeating a load changes nothing.
    """
    bronze = warehouse.table("bronze", "events")
    before = warehouse.read("silver", "fct_events", schemas.FCT_EVENTS)
    appended = append_events(bronze, decode_backfill_lines(lines, ingest_time, source), load)
    merge_events(warehouse, appended, history=bronze.read(schemas.EVENT_LOG))
    after = warehouse.read("silver", "fct_events", schemas.FCT_EVENTS)
    days = (_rows_per_day(appended, "appended_rows").unionByName(_rows_per_day(before, "events_before"))
            .unionByName(_rows_per_day(after, "events_after")))
    return days.groupBy("event_date").agg(*(F.sum(c).alias(c) for c in COUNTS))


def backfill_to_gold_from(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill ``event_lines`` into a warehouse that holds ``event_log``."""
    warehouse = Warehouse(spark, new_run_folder(spark, "backfill"))
    bronze = warehouse.table("bronze", "events")
    merge_events(warehouse, append_events(bronze, event_log(spark, folder), "history"))
    return backfill_to_gold(event_lines(spark, folder), warehouse)


# --- reference SQL (DuckDB) -------------------------------------------------

_AFTER_CTE = FCT_EVENTS_CTE.replace("FROM event_log", "FROM both_logs")
for _name in ("fe_rows", "fe_win", "fe_user", "fe_session", "fct_events"):
    _AFTER_CTE = _AFTER_CTE.replace(_name, f"{_name}_after")

BACKFILL_TO_GOLD_SQL = with_ctes(
    DECODED_LINES_CTE, f"appended AS ({accepted_lines_select("TIMESTAMP '2026-06-01 00:00:00'", 'seed')})",
    "both_logs AS (SELECT * FROM event_log UNION ALL BY NAME SELECT * FROM appended)", FCT_EVENTS_CTE, _AFTER_CTE, """
days AS (SELECT CAST(event_ts AS DATE) AS event_date, 1 AS a, 0 AS b, 0 AS c FROM appended
         UNION ALL SELECT CAST(event_ts AS DATE), 0, 1, 0 FROM fct_events
         UNION ALL SELECT CAST(event_ts AS DATE), 0, 0, 1 FROM fct_events_after)""", select="""
SELECT event_date, CAST(sum(a) AS BIGINT), CAST(sum(b) AS BIGINT), CAST(sum(c) AS BIGINT) FROM days GROUP BY 1""")
