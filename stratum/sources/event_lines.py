"""Decode raw JSON event bodies into bronze event rows, or reject them with a reason.

A line is accepted when it is exactly one JSON object whose ``event_id`` is a
UUID and whose ``event_ts`` is an ISO time.  Everything is column
expressions, so the decoder is the same for a batch backfill and for every
micro-batch of the landing stream.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.functions import json as J
from stratum.functions.parse import is_uuid, iso_event_time
from stratum.schemas import schema

BRONZE_EVENT_COLUMNS = ("event_id", "event_ts", "event_name", "user_id", "session_id", "properties",
                        "ingest_ts", "ingest_source", "_raw")
REJECT_COLUMNS = ("line_id", "file_name", "line_no", "body", "reason")
QUARANTINE_COLUMNS = (*REJECT_COLUMNS, "received_at")  # what a later replay needs


# Every body field read as text: strings as they are, other JSON values as
# JSON text, JSON null as NULL.
_BODY_FIELDS = schema("event_id string, event_ts string, event_name string, user_id string, "
                      "session_id string, properties string, ingest_ts string, ingest_source string, "
                      "_raw string")


def _missing(text: Column) -> Column:
    return text.isNull() | (text == "")


def with_decoded(lines: DataFrame, body: str = "body") -> DataFrame:
    """Add ``_v`` (the body as a VARIANT), ``_f`` (its fields as text) and ``reason``.

    The body is parsed once for strictness (exactly one JSON object) and once
    for its field texts.  ``reason`` is NULL for an accepted line, else the
    first failure among bad_json, missing_event_id, bad_event_id,
    missing_event_ts and bad_event_ts.

    The decoded values pass through a one-element array, which a later filter
    on ``reason`` cannot be pushed across; it would repeat the parsing for
    every condition it tests.
    """
    text = F.col(body)
    decoded = lines.select("*", F.inline(F.array(F.struct(
        F.when(J.is_json_object(text), F.try_parse_json(text)).alias("_v"),
        F.from_json(text, _BODY_FIELDS).alias("_f")))))
    event_id, event_ts = F.col("_f.event_id"), F.col("_f.event_ts")
    reason = (F.when(F.col("_v").isNull(), F.lit("bad_json"))
              .when(_missing(event_id), F.lit("missing_event_id"))
              .when(~is_uuid(event_id), F.lit("bad_event_id"))
              .when(_missing(event_ts), F.lit("missing_event_ts"))
              .when(iso_event_time(event_ts).isNull(), F.lit("bad_event_ts")))
    return decoded.withColumn("reason", reason)


def accepted_events(decoded: DataFrame, fallback_ingest_ts: Column, default_source: str,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """Bronze event rows of the accepted lines (see :func:`with_decoded`).

    Text fields take the JSON string, or compact JSON text for any other
    value; event_name and properties default to '', the nullable ones to
    NULL.  ingest_ts is the body's when a valid time, else the fallback;
    ingest_source the body's when a non-empty JSON string, else the default.
    Columns of the lines named in ``keep`` come first.
    """
    def f(name: str) -> Column:
        return F.col(f"_f.{name}")

    source_is_text = J.kind(J.field(F.col("_v"), "ingest_source")) == "STRING"
    return decoded.where(F.col("reason").isNull()).select(
        *keep, F.lower(f("event_id")).alias("event_id"),
        iso_event_time(f("event_ts")).alias("event_ts"),
        F.coalesce(f("event_name"), F.lit("")).alias("event_name"),
        f("user_id").alias("user_id"),
        f("session_id").alias("session_id"),
        F.coalesce(f("properties"), F.lit("")).alias("properties"),
        F.coalesce(iso_event_time(f("ingest_ts")), fallback_ingest_ts).alias("ingest_ts"),
        F.when(source_is_text & (f("ingest_source") != ""), f("ingest_source"))
        .otherwise(F.lit(default_source)).alias("ingest_source"),
        f("_raw").alias("_raw"))


def content_id(text: Column) -> Column:
    """A UUID text that depends on the content alone: the same after a retry, in any order."""
    digits = F.substring(F.sha2(text, 256), 1, 32)
    return F.regexp_replace(digits, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")


def recovered_events(quarantined: DataFrame, default_source: str) -> DataFrame:
    """(line_id, bronze columns) of quarantined lines that are complete but for their id; equal bodies share an id."""
    decoded = with_decoded(quarantined.drop("reason"))
    complete = decoded.where((F.col("reason") == "missing_event_id") & iso_event_time(F.col("_f.event_ts")).isNotNull())
    named = (complete.withColumn("_f", F.col("_f").withField("event_id", content_id(F.col("body"))))
             .withColumn("reason", F.lit(None).cast("string")))
    return accepted_events(named, F.col("received_at"), default_source, keep=("line_id",))


def rejected_lines(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def decode_stream_lines(lines: DataFrame, default_source: str = "nifi_http") -> DataFrame:
    """Accepted rows as the landing stream writes them: missing ingest times
    take the file's ``received_at``."""
    return accepted_events(with_decoded(lines), F.col("received_at"), default_source)


def decode_backfill_lines(lines: DataFrame, ingest_time: dt.datetime = dt.datetime(2026, 6, 1),
                          source: str = "seed") -> DataFrame:
    """Accepted rows of a backfill: missing ingest fields take the caller's values."""
    return accepted_events(with_decoded(lines), F.lit(ingest_time).cast("timestamp_ntz"), source)
