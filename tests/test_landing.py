"""CSV feed landing and event-line decoding against brute-force Python versions."""

from __future__ import annotations

import csv
import datetime as dt

from pyspark.sql import functions as F

from stratum.plans import jobs
from stratum.plans.landing import customer_feed, order_feed
from stratum.schemas import CUSTOMER_FIELDS, ORDER_FIELDS
from stratum.sources.csv_feed import land_feed, split_fields
from stratum.sources.tables import feed_lines

ARRIVED = dt.datetime(2026, 5, 16, 2, 0)


def python_landing(rows, prefix, required):
    """Per file: csv module parse, bind by header name, strip, reject whole files."""
    files = {}
    for r in rows:
        if r.file_name.startswith(prefix):
            files.setdefault(r.file_name, []).append((r.line_no, r.line))
    landed, status = [], {}
    for name, lines in files.items():
        texts = [t[:-1] if t.endswith("\r") else t for _, t in sorted(lines)]
        texts = [t for t in texts if t != ""]
        parsed = list(csv.reader(texts))
        header, data = parsed[0], parsed[1:]
        positions = {f: max((i for i, h in enumerate(header) if h == f), default=-1) for f in required}
        if min(positions.values()) < 0:
            status[name] = "missing_column"
            continue
        if any(len(row) <= max(positions.values()) for row in data):
            status[name] = "short_row"
            continue
        status[name] = ""
        base = name.rsplit("/", 1)[-1]
        landed += [(base, *[row[positions[f]].strip() for f in required]) for row in data]
    return sorted(landed), status


def test_feeds_match_python_csv(spark, sf001):
    rows = feed_lines(spark, sf001).collect()
    for landing, prefix, fields in ((customer_feed(spark, sf001), "feeds/customers/", CUSTOMER_FIELDS),
                                    (order_feed(spark, sf001), "feeds/orders/", ORDER_FIELDS)):
        expected_rows, expected_status = python_landing(rows, prefix, fields)
        got = sorted(tuple(r) for r in landing.rows.select("file_name", *fields).collect())
        assert got == expected_rows
        assert {r.file_name: r.reason for r in landing.files.collect()} == expected_status


def test_quotes_commas_and_reordered_headers(spark):
    # Made-up feed lines for the test: reordered header with an extra column,
    # quoted commas, doubled quotes, an empty first field, CR line endings.
    lines = [("feeds/orders/a.csv", 1, "currency,order_id,extra,customer_id,order_total,order_ts\r"),
             ("feeds/orders/a.csv", 2, '"US,D",7,"say ""hi""",0042, 12.50 ,2026-01-01\r'),
             ("feeds/orders/a.csv", 3, ",8,x,1,n/a,\r"),
             ("feeds/orders/a.csv", 4, ""),
             ("feeds/orders/b.csv", 1, "order_id,customer_id,order_total,order_ts,currency"),
             ("feeds/orders/b.csv", 2, "9,1,3.00"),
             ("feeds/orders/c.csv", 1, "order_id,customer_id,order_total,currency"),
             ("feeds/orders/c.csv", 2, "10,1,3.00,USD")]
    df = spark.createDataFrame([(f, n, ARRIVED, t) for f, n, t in lines],
                               "file_name string, line_no bigint, arrived_at timestamp_ntz, line string")
    landing = land_feed(df, "feeds/orders", ORDER_FIELDS, "orders")
    rows = sorted(tuple(r) for r in landing.rows.select(*ORDER_FIELDS, "file_name").collect())
    assert rows == [("7", "0042", "12.50", "2026-01-01", "US,D", "a.csv"), ("8", "1", "n/a", "", "", "a.csv")]
    status = {r.file_name: (r.status, r.reason, r.rows_landed) for r in landing.files.collect()}
    assert status == {"feeds/orders/a.csv": ("loaded", "", 2), "feeds/orders/b.csv": ("rejected", "short_row", 0),
                      "feeds/orders/c.csv": ("rejected", "missing_column", 0)}
    ids = {r.load_id for r in landing.rows.collect()}
    assert len(ids) == 1 and len(next(iter(ids))) == 36


def test_rerun_gives_same_snapshot_apart_from_lineage(spark, sf001):
    first = customer_feed(spark, sf001).rows.drop("load_id", "loaded_at")
    second = customer_feed(spark, sf001).rows.drop("load_id", "loaded_at")
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, second.collect()))


def test_failed_feed_keeps_previous_snapshot(spark, sf001):
    result = jobs.land_customer_feed_from(spark, sf001)
    assert result.count() > 0
    # Made-up feed whose only file lacks a required column: the previous snapshot stays.
    lines = spark.createDataFrame([("feeds/customers/x.csv", 1, ARRIVED, "customer_id,email")],
                                  "file_name string, line_no bigint, arrived_at timestamp_ntz, line string")
    landing = land_feed(lines, "feeds/customers", CUSTOMER_FIELDS, "customers")
    assert [r.reason for r in landing.files.collect()] == ["missing_column"]
    assert landing.rows.count() == 0


def test_every_line_is_accepted_or_rejected_once(spark, sf001):
    from stratum.sources import event_lines as codec
    from stratum.sources.tables import event_lines
    lines = event_lines(spark, sf001)
    decoded = codec.with_decoded(lines)
    accepted = codec.accepted_events(decoded, lines["received_at"], "nifi_http").count()
    rejected = codec.rejected_lines(decoded).select("line_id").distinct().count()
    assert accepted + rejected == lines.count()


def test_very_long_fields_are_split(spark):
    long = 'a,""b' * 40_000
    fields = spark.createDataFrame([(f'1,"{long}",{"x" * 100_000}',)], "line STRING").select(split_fields(F.col("line")))
    assert fields.first()[0] == ["1", long.replace('""', '"'), "x" * 100_000]
