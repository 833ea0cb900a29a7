"""Sessionization by inactivity gap, without one task per user.

A plain window over each user's whole history puts an automated account
(a tenth of all events) into one task.  Here events are cut into
(user, time bucket) groups instead: each bucket finds its session starts
locally, and only a per-bucket summary (first time, last time, number of
starts) travels along the user's bucket sequence to stitch buckets together.
The summary has one row per active user-hour, so its per-user window is
bounded by the calendar span, not by the number of events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def gap_sessions(events: DataFrame, user: str = "user_id", ts: str = "event_ts",
                 gap_minutes: int = 30, bucket_minutes: int = 60) -> DataFrame:
    """Derived sessions: (user, session_index, session_start, session_end, events).

    A session ends when the next event is more than ``gap_minutes`` later;
    exactly the gap continues it and equal times never split.  session_index
    counts from 1 in time order per user.
    """
    gap_us = gap_minutes * 60 * 1_000_000
    micros = F.unix_micros(F.col(ts).cast("timestamp"))
    # Sessions depend only on the distinct event times of a user, so equal
    # times collapse first (with their row count); no ties remain to order.
    rows = (events.select(F.col(user).alias("u"), F.col(ts).alias("t"), micros.alias("us"))
            .groupBy("u", "us").agg(F.min("t").alias("t"), F.count(F.lit(1)).alias("n"))
            .withColumn("b", F.floor(F.col("us") / (bucket_minutes * 60 * 1_000_000))))

    in_bucket = Window.partitionBy("u", "b").orderBy("us")
    along_user = Window.partitionBy("u").orderBy("b")
    summary = (rows.groupBy("u", "b").agg(F.max("us").alias("last_us"))
               .withColumn("prev_last_us", F.lag("last_us").over(along_user)))
    rows = (rows.withColumn("prev_us", F.lag("us").over(in_bucket))
            .join(summary.select("u", "b", "prev_last_us"), ["u", "b"]))
    prev = F.coalesce(F.col("prev_us"), F.col("prev_last_us"))
    rows = rows.withColumn("start", (prev.isNull() | (F.col("us") - prev > gap_us)).cast("int"))
    rows = rows.withColumn("local_index", F.sum("start").over(
        in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    offsets = (rows.groupBy("u", "b").agg(F.sum("start").alias("starts"))
               .withColumn("offset", F.coalesce(F.sum("starts").over(
                   along_user.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    indexed = rows.join(offsets.select("u", "b", "offset"), ["u", "b"]) \
        .withColumn("session_index", (F.col("offset") + F.col("local_index")).cast("int"))
    return (indexed.groupBy(F.col("u").alias(user), "session_index")
            .agg(F.min("t").alias("session_start"), F.max("t").alias("session_end"),
                 F.sum("n").alias("events")))
