"""Events as JSON-lines files in the form that producers send, to replay them into another warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.parse import time_text
from stratum.plans import silver
from stratum.plans.sql_fragments import FCT_EVENTS_CTE, with_ctes
from stratum.schemas import schema
from stratum.session import new_run_folder
from stratum.sources.tables import event_log

SENT_FIELDS = schema("event_id string, event_ts string, event_name string, user_id string, session_id string, "
                     "properties string")


def write_event_files(events: DataFrame, folder: str) -> None:
    """One JSON object a line; NULLs are written, and line breaks within values are escaped."""
    sent = events.withColumn("event_ts", time_text("event_ts")).select(*SENT_FIELDS.names)
    sent.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"})).write.text(folder)


def read_event_files(spark: SparkSession, folder: str) -> DataFrame:
    """The fields of written events, all as text."""
    lines = spark.read.option("lineSep", "\n").text(folder)
    return lines.select(F.from_json("value", SENT_FIELDS).alias("_sent")).select("_sent.*")


def export_event_files_from(spark: SparkSession, folder: str) -> DataFrame:
    """Write every deduplicated event, and read the files back."""
    target = new_run_folder(spark, "event-files")
    write_event_files(silver.fct_events(event_log(spark, folder)), target)
    return read_event_files(spark, target)


EXPORT_EVENT_FILES_SQL = with_ctes(FCT_EVENTS_CTE, select="""
SELECT event_id, strftime(date_trunc('second', event_ts), '%Y-%m-%d %H:%M:%S'), event_name, user_id, session_id, properties
FROM fct_events""")
