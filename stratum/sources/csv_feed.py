"""Land CSV feed files, given as lines, into all-text bronze snapshot rows.

A feed file is the set of its lines; the header (its first non-blank line)
names the fields, so binding is by name and column order or extra columns do
not matter.  Fields are split with one regular expression per line (quoted
fields may hold commas and doubled quotes); no Python runs per row.  A file is
accepted or rejected whole: a per-file status (one row per file) is computed
with an aggregate and joined back to the data lines.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.functions.parse import strip_unicode

# One field: a double-quoted text ("" is a quote) or anything up to a comma,
# starting at the line start or right after a comma.  The start is a
# lookbehind so that an empty first field does not swallow the next comma.
# Possessive repeats keep the matcher's stack flat however long a field is.
FIELD = r'(?<=^|,)("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'


def read_files(spark: SparkSession, path: str, folder: str) -> DataFrame:
    """The lines of all CSV files below ``path``, as feed lines of ``folder``.

    A large file is read in blocks.  ``line_no`` puts the header first, which
    is all that landing needs, but does not count lines.  It depends on how
    the read is split, so write the lines to a table before using them twice.
    """
    lines = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(path)
    later_block = F.when(F.col("_metadata.file_block_start") > 0, F.lit(1 << 60)).otherwise(F.lit(0))
    return lines.select(F.concat(F.lit(folder + "/"), F.col("_metadata.file_path")).alias("file_name"),
                        (F.monotonically_increasing_id() + later_block).alias("line_no"),
                        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("arrived_at"),
                        F.col("value").alias("line"))


def split_fields(line: Column) -> Column:
    """The raw fields of one CSV line (without its newline), quotes removed."""
    raw = F.regexp_extract_all(line, F.lit(FIELD), 1)

    def unquote(f: Column) -> Column:
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        inner = F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"')
        return F.when(quoted, inner).otherwise(f)

    return F.transform(raw, unquote)


def _last_position(header: Column, name: str) -> Column:
    """1-based position of the last header field equal to ``name``; 0 if none."""
    from_end = F.array_position(F.reverse(header), F.lit(name))
    return F.when(from_end > 0, F.size(header) - from_end + 1).otherwise(F.lit(0)).cast("int")


def load_uuid(run_id: str, file_name: Column) -> Column:
    """A name-based UUID (version 3, from MD5) per run and file: stable when
    the plan is recomputed or a task retried, distinct between files."""
    h = F.md5(F.concat(F.lit(run_id + "/"), file_name))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4),
                       F.concat(F.lit("3"), F.substring(h, 14, 3)),
                       F.concat(F.lit("8"), F.substring(h, 18, 3)), F.substring(h, 21, 12))


@dataclass(frozen=True)
class Landing:
    """Result of landing one feed: the snapshot rows and one status row per file."""

    rows: DataFrame
    files: DataFrame


def land_feed(lines: DataFrame, folder: str, required: Sequence[str], feed: str,
              loaded_at: dt.datetime | None = None, run_id: str | None = None) -> Landing:
    """Parse the files under ``folder`` of a feed-lines table.

    ``rows`` has load_id, file_name (base name), loaded_at and the required
    fields, each stripped of outer Unicode whitespace.  Each file is one load:
    its load_id is a UUID per run and file, and loaded_at is ``loaded_at`` if
    given, else the file's arrival time.  ``files`` has file_name, feed,
    status ('loaded' or 'rejected'), reason ('', 'missing_column' or
    'short_row') and rows_landed.
    """
    run_id = run_id or uuid.uuid4().hex
    prefix = folder.rstrip("/") + "/"
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    feed_lines = (lines.where(F.col("file_name").startswith(prefix))
                  .select("file_name", "line_no", "arrived_at", text.alias("text"))
                  .where(F.col("text") != ""))

    firsts = feed_lines.groupBy("file_name").agg(
        F.min(F.struct("line_no", "text")).alias("first"), F.max("arrived_at").alias("arrived_at"))
    header = split_fields(F.col("first.text"))
    positions = [_last_position(header, name).alias(f"_pos_{name}") for name in required]
    headers = firsts.select("file_name", F.col("first.line_no").alias("header_line"),
                            F.col("arrived_at").alias("file_arrived_at"), *positions)
    needed = F.greatest(*[F.col(f"_pos_{n}") for n in required]) if len(required) > 1 \
        else F.col(f"_pos_{required[0]}")
    missing = F.least(*[F.col(f"_pos_{n}") for n in required]) == 0 if len(required) > 1 \
        else F.col(f"_pos_{required[0]}") == 0
    headers = headers.withColumn("_needed", needed).withColumn("_missing", missing)

    data = (feed_lines.join(headers, "file_name")
            .where(F.col("line_no") > F.col("header_line"))
            .withColumn("_fields", split_fields(F.col("text"))))
    per_file = data.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max((F.size("_fields") < F.col("_needed")).cast("int")).alias("_short"))
    status = (headers.join(per_file, "file_name", "left")
              .select("file_name", "_missing", F.coalesce("_short", F.lit(0)).alias("_short"),
                      F.coalesce("_rows", F.lit(0)).alias("_rows")))
    reason = (F.when(F.col("_missing"), F.lit("missing_column"))
              .when(F.col("_short") == 1, F.lit("short_row")).otherwise(F.lit("")))
    files = status.select(
        "file_name", F.lit(feed).alias("feed"),
        F.when(reason == "", F.lit("loaded")).otherwise(F.lit("rejected")).alias("status"),
        reason.alias("reason"),
        F.when(reason == "", F.col("_rows")).otherwise(F.lit(0)).cast("bigint").alias("rows_landed"))

    accepted = files.where(F.col("status") == "loaded").select("file_name")
    stamp = F.lit(loaded_at).cast("timestamp_ntz") if loaded_at is not None \
        else F.date_trunc("millisecond", F.col("file_arrived_at")).cast("timestamp_ntz")
    values = [strip_unicode(F.element_at("_fields", F.col(f"_pos_{n}"))).alias(n) for n in required]
    rows = (data.join(accepted, "file_name", "left_semi")
            .select(load_uuid(run_id, F.col("file_name")).alias("load_id"),
                    F.regexp_extract("file_name", r"([^/]*)\z", 1).alias("file_name"),
                    stamp.alias("loaded_at"), *values))
    return Landing(rows, files)
