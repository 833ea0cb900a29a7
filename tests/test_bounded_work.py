"""Work that grows with the input alone: what is written, computed again, or held by one task.

All rows are made up for these tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stratum import schemas
from stratum.functions.parse import parse_id
from stratum.plans import incremental, reports, silver
from stratum.sources.warehouse import Warehouse
from stratum.streaming import ingest


def rows(frame) -> list[tuple]:
    return sorted(map(tuple, frame.collect()), key=str)


def order(load: int, key: int) -> tuple:
    return (f"l{load}", "orders.csv", dt.datetime(2026, 3, 1 + load), str(key), "1", f"{load}.5", "2026-03-01 00:00:00", "EUR")


def test_loads_do_not_write_earlier_orders_again(spark, scratch, monkeypatch):
    monkeypatch.setattr(incremental, "LAYERS", 3)
    orders = spark.createDataFrame([order(load, key) for load in range(12) for key in range(10 * load, 10 * load + 12)],
                                   schemas.ORDER_LOADS)
    table = Warehouse(spark, scratch).table("silver", "order_state")
    merged = rows(incremental.upsert_orders(orders, table))
    assert merged == rows(silver.fct_orders(orders)) and len(merged) == 122
    # Each of the 144 rows once a level, of which there are three; the whole table after each load would be 800.
    assert spark.read.option("recursiveFileLookup", "true").parquet(f"{scratch}/silver/order_state/data").count() <= 3 * 144
    incremental.upsert_loads(orders.where("load_id = 'l2'"), table)  # merged before
    again = incremental.merged_orders(table, orders.schema)
    assert rows(silver.type_orders(again)) == merged
    assert again.select(parse_id("order_id")).distinct().count() == 122


def sessions(spark):
    start = dt.datetime(2026, 3, 1)
    return spark.createDataFrame(
        [(f"s{s}", f"u{s % 9}", name, start + dt.timedelta(hours=s, minutes=m), "p", 1.0)
         for s in range(40) for m, name in enumerate(["page_view", "add_to_cart", "purchase"][:1 + s % 3])],
        "session_id string, user_id string, event_name string, event_ts timestamp_ntz, product_id string, revenue double")


def times_computed(spark, learn) -> float:
    """How often a learner computes each of its events."""
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    events = sessions(spark)
    learn(events.mapInArrow(count, events.schema)).collect()
    return seen.value / events.count()


def test_event_versions_keep_rows_single(spark):
    at = [dt.datetime(2026, 3, day) for day in (1, 2, 3)]
    events = spark.createDataFrame(
        [("A", at[0], "x", None, None, "", at[1], "seed", None)] * 2 + [("a", at[1], "x", "u", None, "", at[2], "seed", None),
         ("b", at[0], "x", None, None, "", at[1], "seed", None)], schemas.EVENT_LOG)
    report = reports.event_versions(events)
    assert rows(report) == [("a", 3, 2, at[1], at[2], 2)]
    assert "Expand" not in report._jdf.queryExecution().optimizedPlan().toString()


def test_lines_of_one_file_are_decoded_by_many_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(ingest, "LINES_PER_TASK", 10)
    body = '{"event_id": "00000000-0000-4000-8000-%012d", "event_ts": "2026-03-01T10:00:00Z"}'
    lines = spark.createDataFrame([(k, "a.jsonl", k, dt.datetime(2026, 3, 2), body % k) for k in range(400)],
                                  schemas.EVENT_LINES).coalesce(1)
    accepted = ingest.land_batch(lines, 0, Warehouse(spark, scratch))
    largest = accepted.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert accepted.count() == 400 and largest <= 20
