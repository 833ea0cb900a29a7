"""Structured Streaming jobs over landed files.

Sources are folders of Parquet files that an upstream collector lands: raw
event lines (line_id, file_name, line_no, received_at, body) or bronze event
rows.  ``maxFilesPerTrigger`` bounds each micro-batch, and the checkpoint
folder records which files were committed, so a restart re-reads no
committed file and loses none.

Writes happen in ``foreachBatch`` through the warehouse: each micro-batch is
appended under a tag derived from its batch id, so a replayed batch replaces
its own earlier output instead of adding it twice (exactly-once output on top
of the at-least-once sink).  Running counts use Spark's stateful streaming
aggregation, whose state is checkpointed with the query.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stratum import schemas
from stratum.functions.parse import month_key
from stratum.operators.spread import spread
from stratum.plans.event_state import EVENT_SORT, day_key, merge_events
from stratum.session import configure
from stratum.sources import event_lines as lines_codec
from stratum.sources.warehouse import Table, Warehouse

DEFAULT_INTERVAL = "5 minutes"
FOLDED = 32  # loads of micro-batches that are put together as one
LINES_PER_TASK = 50_000  # decoded lines are wide: some 40 MB
_BATCH_LOAD = re.compile(r"b(\d{12})(\+\d+)?")  # of one batch, or of so many from there on


@dataclass(frozen=True)
class StreamSettings:
    """Where a stream keeps its progress and how fast it reads.

    ``available_now`` processes what is there and stops (tests, backfills);
    otherwise the query triggers every ``interval``, and a trigger that is
    missed while a batch runs is not caught up.  ``max_files_per_trigger``
    bounds one micro-batch, not the rate of the feed: keep it well above the
    number of files that land within an interval.
    """

    checkpoint: str
    max_files_per_trigger: int = 1000
    available_now: bool = False
    interval: str = DEFAULT_INTERVAL


def read_files(spark: SparkSession, landing: str, schema, settings: StreamSettings) -> DataFrame:
    configure(spark)
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", settings.max_files_per_trigger)
            .parquet(landing))


def read_json_lines(spark: SparkSession, landing: str, received_at: dt.datetime, settings: StreamSettings) -> DataFrame:
    """Raw event lines of text files with one JSON object a line; such lines have no numbers."""
    configure(spark)
    text = (spark.readStream.option("maxFilesPerTrigger", settings.max_files_per_trigger).option("lineSep", "\n")
            .text(landing))
    number = F.lit(None).cast("bigint")
    return text.select(number.alias("line_id"), F.col("_metadata.file_path").alias("file_name"),
                       number.alias("line_no"), F.lit(received_at).cast("timestamp_ntz").alias("received_at"),
                       F.col("value").alias("body"))


def _start(writer, settings: StreamSettings, name: str) -> StreamingQuery:
    writer = writer.option("checkpointLocation", f"{settings.checkpoint}/{name}")
    writer = writer.trigger(availableNow=True) if settings.available_now \
        else writer.trigger(processingTime=settings.interval)
    return writer.start()


def _tag(batch_id: int) -> str:
    return f"b{batch_id:012d}"


def _bronze_events(warehouse: Warehouse) -> Table:
    return warehouse.table("bronze", "events")


def _append(table: Table, rows: DataFrame, batch_id: int, **layout) -> None:
    """Append one micro-batch, and fold earlier ones so that a table of many batches keeps few loads.

    Every FOLDED batches become one load, every FOLDED such loads a larger one,
    and so on: a row is written again once a level, and the loads of a year of
    batches stay below a hundred.  Only batches before this one are folded.
    They are committed, so none of them can come again.
    """
    table.append(rows, _tag(batch_id), in_place=True, **layout)
    size = 1
    while batch_id and batch_id % (size * FOLDED) == 0:
        size *= FOLDED
    earlier = range(batch_id - size, batch_id)
    loads = [tag for tag in table.tags() if (name := _BATCH_LOAD.fullmatch(tag)) and int(name[1]) in earlier]
    if size > 1 and len(loads) > 1:
        table.fold(loads, f"{_tag(earlier.start)}+{size}", **layout)


def _append_bronze(table: Table, rows: DataFrame, batch_id: int) -> None:
    _append(table, rows, batch_id, partition_by=month_key("event_ts"), sort_within=EVENT_SORT)


def land_batch(batch: DataFrame, batch_id: int, warehouse: Warehouse) -> DataFrame:
    """Decode one micro-batch of raw lines, append accepted rows to bronze
    events and rejected lines to the quarantine; returns the accepted rows."""
    # A large file may reach one task whole; its lines are decoded and kept by many.
    decoded = lines_codec.with_decoded(spread(batch, rows_per_task=LINES_PER_TASK)).persist()
    try:
        accepted = lines_codec.accepted_events(decoded, F.col("received_at"), "nifi_http")
        _append_bronze(_bronze_events(warehouse), accepted, batch_id)
        rejected = decoded.where(F.col("reason").isNotNull()).select(*lines_codec.QUARANTINE_COLUMNS)
        _append(warehouse.table("bronze", "event_rejects"), rejected, batch_id)
    finally:
        decoded.unpersist()
    return accepted


def ingest_event_stream(spark: SparkSession, landing: str, warehouse: Warehouse,
                        settings: StreamSettings) -> StreamingQuery:
    """Land raw event lines into bronze events (partitioned by month) and the quarantine."""
    source = read_files(spark, landing, schemas.EVENT_LINES, settings)

    def handle(batch: DataFrame, batch_id: int) -> None:
        land_batch(batch, batch_id, warehouse)

    return _start(source.writeStream.foreachBatch(handle), settings, "ingest")


def stream_silver_events(spark: SparkSession, landing: str, warehouse: Warehouse,
                         settings: StreamSettings) -> StreamingQuery:
    """Land raw lines and keep silver fct_events current after every micro-batch."""
    source = read_files(spark, landing, schemas.EVENT_LINES, settings)

    def handle(batch: DataFrame, batch_id: int) -> None:
        land_batch(batch, batch_id, warehouse)
        _refresh_from_bronze(warehouse, batch_id)

    return _start(source.writeStream.foreachBatch(handle), settings, "silver")


def _refresh_from_bronze(warehouse: Warehouse, batch_id: int) -> None:
    """Update fct_events, mart_funnel_daily and mart_product_popularity with the bronze rows of one micro-batch."""
    bronze = _bronze_events(warehouse)
    merge_events(warehouse, bronze.read(schemas.EVENT_LOG, tags=[_tag(batch_id)]), history=bronze.read(schemas.EVENT_LOG))


def refresh_stream(spark: SparkSession, landing: str, warehouse: Warehouse,
                   settings: StreamSettings) -> StreamingQuery:
    """Bronze event rows arrive as files; every trigger appends them and
    brings silver and the event marts up to date.  No lateness limit: a late
    version moves its event to its new day."""
    source = read_files(spark, landing, schemas.EVENT_LOG, settings)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _append_bronze(_bronze_events(warehouse), batch, batch_id)
        _refresh_from_bronze(warehouse, batch_id)

    return _start(source.writeStream.foreachBatch(handle), settings, "refresh")


def event_files_stream(spark: SparkSession, landing: str, warehouse: Warehouse, settings: StreamSettings,
                       ingest_time: dt.datetime) -> StreamingQuery:
    """JSON-lines event files arrive in a folder; every trigger lands them in
    bronze or the quarantine and brings silver and the event marts up to date.
    Events without an ingest time of their own take ``ingest_time``, so that
    a replay gives the same rows."""
    source = read_json_lines(spark, landing, ingest_time, settings)

    def handle(batch: DataFrame, batch_id: int) -> None:
        land_batch(batch, batch_id, warehouse)
        _refresh_from_bronze(warehouse, batch_id)

    return _start(source.writeStream.foreachBatch(handle), settings, "event-files")


def _replace_each_batch(table: Table) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, batch_id: int) -> None:
        table.replace(batch)
    return handle


def bronze_count_stream(spark: SparkSession, landing: str, warehouse: Warehouse,
                        settings: StreamSettings) -> StreamingQuery:
    """Running count of landed rows per event day and name (stateful aggregation)."""
    lines = read_files(spark, landing, schemas.EVENT_LINES, settings)
    accepted = lines_codec.accepted_events(lines_codec.with_decoded(lines), F.col("received_at"), "nifi_http")
    counts = (accepted.groupBy(F.to_date("event_ts").alias("event_date"), "event_name")
              .agg(F.count(F.lit(1)).alias("rows")))
    writer = counts.writeStream.outputMode("complete").foreachBatch(
        _replace_each_batch(warehouse.table("gold", "stream_bronze_counts")))
    return _start(writer, settings, "bronze-counts")


def reject_count_stream(spark: SparkSession, landing: str, warehouse: Warehouse,
                        settings: StreamSettings) -> list[StreamingQuery]:
    """Running count of quarantined lines per arrival day and reason; the
    rejected lines themselves are appended to the quarantine table."""
    lines = read_files(spark, landing, schemas.EVENT_LINES, settings)
    rejected = lines_codec.with_decoded(lines).where(F.col("reason").isNotNull())
    counts = (rejected.groupBy(F.to_date("received_at").alias("received_date"), "reason")
              .agg(F.count(F.lit(1)).alias("rejected")))
    quarantine = warehouse.table("bronze", "event_rejects")

    def keep_lines(batch: DataFrame, batch_id: int) -> None:
        _append(quarantine, batch.select(*lines_codec.QUARANTINE_COLUMNS), batch_id)

    lines_query = _start(rejected.writeStream.foreachBatch(keep_lines), settings, "quarantine")
    writer = counts.writeStream.outputMode("complete").foreachBatch(
        _replace_each_batch(warehouse.table("gold", "stream_reject_counts")))
    return [lines_query, _start(writer, settings, "reject-counts")]


def event_time_window_stream(spark: SparkSession, landing: str, warehouse: Warehouse,
                             settings: StreamSettings, lateness: str = "2 hours",
                             window: str = "1 hour") -> StreamingQuery:
    """Hourly event-time counts per event name with a lateness limit.

    The watermark trails the greatest event time seen by ``lateness``; a line
    whose window already closed (window end before the watermark) is dropped
    by Spark, and its window's count is final.  Updated windows of each batch
    are merged into the result table, which is laid out by day.
    """
    lines = read_files(spark, landing, schemas.EVENT_LINES, settings)
    accepted = lines_codec.accepted_events(lines_codec.with_decoded(lines), F.col("received_at"), "nifi_http")
    timed = accepted.withColumn("_t", F.col("event_ts").cast("timestamp"))
    counts = (timed.withWatermark("_t", lateness)
              .groupBy(F.window("_t", window).alias("w"), "event_name")
              .agg(F.count(F.lit(1)).alias("events"))
              .select(F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                      F.col("w.end").cast("timestamp_ntz").alias("window_end"), "event_name", "events"))
    table = warehouse.table("gold", "event_time_windows")
    keys = ["window_start", "event_name"]

    def merge(batch: DataFrame, batch_id: int) -> None:
        days = [row[0] for row in batch.select(day_key("window_start")).distinct().collect()]
        current = table.read(batch.schema, partitions=days)
        merged = current.join(batch.select(*keys), keys, "left_anti").unionByName(batch)
        table.replace_partitions(merged, days, day_key("window_start"))

    writer = counts.writeStream.outputMode("update").foreachBatch(merge)
    return _start(writer, settings, "windows")


def run_to_end(queries: StreamingQuery | list[StreamingQuery]) -> None:
    """Wait for available-now queries to finish (re-raising any failure)."""
    for query in queries if isinstance(queries, list) else [queries]:
        query.awaitTermination()
