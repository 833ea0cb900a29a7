"""Edge cases of the strict parse rules, on small rows the test builds."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from stratum.functions import json as J
from stratum.functions.parse import (iso_event_time, parse_date, parse_double, parse_id, parse_timestamp,
                                     strip_unicode, trim_ascii)


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_ids(spark):
    values = ["7", "007", "+7", "-1", "1.5", "1e3", "abc", "", " 7", "7\n", "9223372036854775807",
              "9223372036854775808", "0"]
    assert one_column(spark, values, parse_id) == [7, 7, 7, 0, 0, 0, 0, 0, 0, 0, 9223372036854775807, 0, 0]


def test_doubles(spark):
    values = ["1e3", ".5", "12.", "-12.00", "1e+02", "1d", "1,5", "n/a", "", "$12.00", "0x1p3", "1,234.50"]
    assert one_column(spark, values, parse_double) == [1000.0, 0.5, 12.0, -12.0, 100.0] + [0.0] * 7
    special = one_column(spark, ["NaN", "-nan", "inf", "-Infinity", "+INF"], parse_double)
    assert math.isnan(special[0]) and math.isnan(special[1])
    assert special[2:] == [math.inf, -math.inf, math.inf]


def test_timestamps(spark):
    expected = dt.datetime(2025, 1, 10, 9, 0, 0)
    same = ["2025-01-10T11:00:00+02:00", "10/01/2025 09:00:00", "20250110090000", "1736499600",
            "2025-01-10 09:00:00.999", "2025-01-10T09:00:00Z", "Fri, 10 Jan 2025 09:00:00 GMT"]
    assert one_column(spark, same, parse_timestamp) == [expected] * len(same)
    days = one_column(spark, ["2025-01-10", "2025/01/10", "20250110"], parse_timestamp)
    assert days == [dt.datetime(2025, 1, 10)] * 3
    bad = ["junk", "2025-02-30", "09:00:00", "", "2025-01-10 24:00:00", " 2025-01-10", "yesterday",
           "2025-01-10T09:00:00+2:00"]
    assert one_column(spark, bad, parse_timestamp) == [None] * len(bad)


def test_event_times_keep_milliseconds(spark):
    got = one_column(spark, ["2026-03-08T20:20:30.123456", "2026-03-08 20:20:30+01:00", "2026-03-08", "bad"],
                     iso_event_time)
    assert got == [dt.datetime(2026, 3, 8, 20, 20, 30, 123000), dt.datetime(2026, 3, 8, 19, 20, 30), None, None]


def test_dates(spark):
    got = one_column(spark, ["2025-01-10", "2025-01-10 09:00", "2025-01-10Tjunk", "2025-02-30", "2025",
                             "10/01/2025", ""], parse_date)
    assert got == [dt.date(2025, 1, 10)] * 3 + [None] * 4


def test_trimming(spark):
    values = ["\t a \t", " b　", "  c  "]
    assert one_column(spark, values, trim_ascii) == ["\t a \t", " b　", "c"]
    assert one_column(spark, values, strip_unicode) == ["a", "b", "c"]


@pytest.mark.parametrize("text, product, revenue", [
    ('{"product_id": "SKU-1", "revenue": 12.5}', "SKU-1", 12.5),
    ('{"product_id": 7, "revenue": "12.5"}', "", 12.5),
    ('{"product_id": null, "revenue": "12,50"}', "", 0.0),
    ('{bad', "", 0.0),
    ('', "", 0.0),
    ('null', "", 0.0),
    ('["SKU-1"]', "", 0.0),
    ('{"product_id": "SKU-2"} trailing', "", 0.0),
    ('{"a": 1}{"product_id": "SKU-3"}', "", 0.0),
    ('{"product_id": {"id": "SKU-4"}}', "", 0.0),
])
def test_property_extraction(spark, text, product, revenue):
    df = spark.createDataFrame([(text,)], "p string")
    obj = J.json_object(F.col("p"))
    row = df.select(J.string_field(obj, "product_id"), J.number_field(obj, "revenue")).first()
    assert (row[0], row[1]) == (product, revenue)
