"""Jobs, the warehouse and the stream jobs: atomic versions, skipped marts,
and stream results that do not depend on micro-batch splits or restarts."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from stratum import schemas
from stratum.plans import jobs, models, silver
from stratum.sources.event_lines import decode_stream_lines
from stratum.sources.tables import Bronze, event_lines, event_log
from stratum.sources.warehouse import Warehouse
from stratum.streaming import ingest


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_warehouse_versions_and_partitions(spark, scratch):
    table = Warehouse(spark, scratch).table("gold", "t")
    assert not table.exists()
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "b")], "n bigint, k string")
    table.replace(df, partition_by="k")
    old = table.read()
    table.replace_partitions(spark.createDataFrame([(9, "b")], "n bigint, k string"), ["b", "c"], "k")
    assert rows(table.read()) == [(1, "a"), (9, "b")]
    assert rows(old) == [(1, "a"), (2, "b"), (3, "b")]
    assert rows(table.read(partitions=["a"])) == [(1, "a")]
    table.append(spark.createDataFrame([(5, "z")], "n bigint, k string"), "t1")
    table.append(spark.createDataFrame([(6, "z")], "n bigint, k string"), "t1")
    assert rows(table.read()) == [(1, "a"), (6, "z"), (9, "b")]
    assert table.version() == 4


def test_refresh_on_empty_bronze_passes(spark, scratch):
    empty = Bronze(spark.createDataFrame([], schemas.EVENT_LOG), spark.createDataFrame([], schemas.CUSTOMER_LOADS),
                   spark.createDataFrame([], schemas.ORDER_LOADS))
    warehouse = Warehouse(spark, scratch)
    result = jobs.refresh(spark, empty, warehouse)
    assert [r.status for r in result.report.collect()] == ["pass"] * 10
    assert not result.failed
    for layer, name in (("silver", "fct_events"), ("gold", "mart_funnel_daily"), ("gold", "mart_sales_daily")):
        assert warehouse.read(layer, name).count() == 0


def test_refresh_reports_failures_and_matches_models(spark, sf001, scratch):
    warehouse = Warehouse(spark, scratch)
    result = jobs.refresh(spark, Bronze.load(spark, sf001), warehouse)
    report = {(r.table_name, r.column_name, r.check_name): r for r in result.report.collect()}
    assert len(report) == 10
    nulls = models.fct_orders_from(spark, sf001).where("order_ts IS NULL").count()
    sales = report[("mart_sales_daily", "order_date", "not_null")]
    assert (sales.status == "fail") == (nulls > 0)
    assert rows(warehouse.read("gold", "mart_funnel_daily")) == rows(models.mart_funnel_daily_from(spark, sf001))
    assert rows(warehouse.read("checks", "assertions")) == rows(result.report)
    for (table, column, check), row in report.items():
        if check == "not_null":
            layer = "gold" if table.startswith("mart") else "silver"
            assert row.failures == warehouse.read(layer, table).where(F.col(column).isNull()).count()


def test_batch_reports_every_feed_file(spark, sf001, scratch):
    result = jobs.run_batch(spark, sf001, Bronze.load(spark, sf001), Warehouse(spark, scratch))
    files = result.files.collect()
    names = {r.file_name for r in spark.read.parquet(f"{sf001}/feed_lines.parquet").select("file_name").collect()}
    assert {r.file_name for r in files} == names
    assert all((r.status == "loaded") == (r.reason == "") for r in files)


def land(spark, df, folder, pieces):
    """Write df as ``pieces`` files of contiguous line ranges into a landing folder."""
    df.repartitionByRange(pieces, "line_id").write.mode("append").parquet(folder)


def test_stream_ingest_and_silver_survive_restart(spark, sf001, scratch):
    lines = event_lines(spark, sf001)
    cut = lines.approxQuantile("line_id", [0.5], 0.0)[0]
    landing, warehouse = f"{scratch}/landing", Warehouse(spark, f"{scratch}/wh")
    settings = ingest.StreamSettings(checkpoint=f"{scratch}/ck", max_files_per_trigger=2, available_now=True)
    land(spark, lines.where(F.col("line_id") <= cut), landing, 3)
    ingest.run_to_end(ingest.stream_silver_events(spark, landing, warehouse, settings))
    land(spark, lines.where(F.col("line_id") > cut), landing, 2)
    ingest.run_to_end(ingest.stream_silver_events(spark, landing, warehouse, settings))
    landed = warehouse.read("bronze", "events", schemas.EVENT_LOG)
    assert rows(landed) == rows(decode_stream_lines(lines))
    assert rows(warehouse.read("silver", "fct_events", schemas.FCT_EVENTS)) == \
        rows(silver.fct_events(decode_stream_lines(lines)))
    rejects = warehouse.read("bronze", "event_rejects")
    assert rejects.count() + landed.count() == lines.count()


def test_stream_refresh_equals_full_rebuild_for_any_split(spark, sf001, scratch):
    events = event_log(spark, sf001)
    expected = rows(models.mart_funnel_daily_from(spark, sf001))
    for pieces, per_trigger in ((1, 1), (5, 2)):
        run = f"{scratch}/{pieces}"
        events.repartitionByRange(pieces, "ingest_ts").write.parquet(f"{run}/landing")
        warehouse = Warehouse(spark, f"{run}/wh")
        settings = ingest.StreamSettings(checkpoint=f"{run}/ck", max_files_per_trigger=per_trigger,
                                         available_now=True)
        ingest.run_to_end(ingest.refresh_stream(spark, f"{run}/landing", warehouse, settings))
        assert rows(warehouse.read("gold", "mart_funnel_daily")) == expected


def test_running_counts_equal_batch_counts(spark, sf001, scratch):
    lines = event_lines(spark, sf001)
    land(spark, lines, f"{scratch}/landing", 3)
    warehouse = Warehouse(spark, f"{scratch}/wh")
    settings = ingest.StreamSettings(checkpoint=f"{scratch}/ck", available_now=True)
    ingest.run_to_end(ingest.bronze_count_stream(spark, f"{scratch}/landing", warehouse, settings))
    expected = decode_stream_lines(lines).groupBy(F.to_date("event_ts").alias("event_date"), "event_name") \
        .agg(F.count(F.lit(1)).alias("rows"))
    assert rows(warehouse.read("gold", "stream_bronze_counts")) == rows(expected)


def test_plans_stay_in_the_jvm_and_limit_windows_early(spark, sf001):
    for df in (models.fct_events_from(spark, sf001), models.fct_orders_from(spark, sf001),
               models.mart_funnel_daily_from(spark, sf001)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    orders_plan = models.fct_orders_from(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in orders_plan
    scan = models.mart_sales_daily_from(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "load_id" not in scan.split("ReadSchema:")[1].split("\n")[0] if "ReadSchema:" in scan else True


def line(number: int, event_ts: str) -> tuple:
    body = ('{"event_id": "00000000-0000-4000-8000-%012d", "event_ts": "%s", "event_name": "page_view"}'
            % (number, event_ts))  # made up for the test
    return number, "landing/a.jsonl", number, dt.datetime(2026, 3, 2), body


def test_event_time_windows_drop_late_lines_only(spark, scratch):
    schema = "line_id LONG, file_name STRING, line_no LONG, received_at TIMESTAMP_NTZ, body STRING"
    files = [[line(1, "2026-03-01T10:10:00Z"), line(2, "2026-03-01T15:00:00Z")],
             [line(3, "2026-03-01T10:20:00Z"), line(4, "2026-03-01T14:30:00Z")],
             [line(5, "2026-03-01T10:40:00Z"), line(6, "2026-03-01T15:30:00Z")]]
    for rows_of_file in files:  # one after another: a file stream reads by modification time
        spark.createDataFrame(rows_of_file, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
    warehouse = Warehouse(spark, f"{scratch}/wh")
    settings = ingest.StreamSettings(checkpoint=f"{scratch}/ck", max_files_per_trigger=1, available_now=True)
    ingest.run_to_end(ingest.event_time_window_stream(spark, f"{scratch}/landing", warehouse, settings))
    found = {r.window_start.hour: r.events for r in warehouse.read("gold", "event_time_windows").collect()}
    # The limit of 13:00, set by line 2, applies to the third file at the latest: line 5 goes, all others but 3 count.
    assert found[14] == 1 and found[15] == 2 and found[10] in (1, 2)
