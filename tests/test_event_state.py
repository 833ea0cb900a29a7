"""Incremental events: each batch equals a rebuild, opens few partitions, and switches all tables at once.

All events are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from stratum import schemas
from stratum.plans import event_state, gold, silver
from stratum.sources import warehouse as warehouse_tables
from stratum.sources.warehouse import Table, Warehouse

MODELS = (("silver", "fct_events", lambda events: events), ("gold", "mart_funnel_daily", gold.mart_funnel_daily),
          ("gold", "mart_product_popularity", gold.mart_product_popularity))


def event(key: str, day: int, landed: int, name="page_view", user="u1", session="s1", properties="{}") -> tuple:
    return (key, dt.datetime(2026, 3, day), name, user, session, properties, dt.datetime(2026, 4, landed), "seed", None)


def rows(frame) -> list[tuple]:
    return sorted(map(tuple, frame.collect()), key=str)


def assert_equals_rebuild(warehouse: Warehouse, bronze) -> None:
    events = silver.fct_events(bronze)
    for layer, name, build in MODELS:
        assert rows(warehouse.read(layer, name)) == rows(build(events)), name


@pytest.fixture
def bronze_of(spark):
    return lambda *events: spark.createDataFrame(list(events), schemas.EVENT_LOG)


def test_batches_in_any_order_equal_a_rebuild(spark, scratch, bronze_of, monkeypatch):
    monkeypatch.setattr(event_state, "PARTITIONS", 3)
    monkeypatch.setattr(event_state, "MAX_LOADS", 2)  # partitions are folded within the test
    rng = random.Random(4)
    pick = lambda *values: rng.choice(values)
    events = [event(pick("a", "b", "c", "D", "d", "e", "f"), pick(1, 2, 3), pick(1, 2, 2, 3), pick("product_view", "purchase", ""),
                    pick("u1", "u2", None), pick("s1", "s2", None), pick("", "{}", '{"product_id": "p"}', '{"product_id": ""}'))
              for _ in range(60)]
    warehouse = Warehouse(spark, scratch)
    for end in (15, 30, 45, 60):
        event_state.merge_events(warehouse, bronze_of(*events[end - 15:end]))
        assert_equals_rebuild(warehouse, bronze_of(*events[:end]))
    number = warehouse.release().number
    event_state.merge_events(warehouse, bronze_of(*events[20:50]))  # all known
    assert warehouse.release().number == number
    loads = warehouse.table("silver", "event_states").loads_of([f"{k}-of-3" for k in range(3)])
    assert max(loads.values()) <= 2


def test_a_small_batch_opens_only_the_partitions_of_its_events(spark, scratch, bronze_of, monkeypatch):
    warehouse = Warehouse(spark, scratch)
    known = [event(f"e{k}", 1 + k % 9, 1, session=f"s{k}") for k in range(300)]
    event_state.merge_events(warehouse, bronze_of(*known))
    opened, read = {}, Table.read

    def watched(self, schema=None, partitions=None, tags=None):
        opened[self.path.rsplit("/", 1)[1]] = partitions
        return read(self, schema, partitions, tags)

    monkeypatch.setattr(Table, "read", watched)
    late = event("E7", 20, 2, session=None)  # moves from the 8th to the 20th, and keeps its session
    event_state.merge_events(warehouse, bronze_of(late))
    monkeypatch.undo()
    assert len(opened["event_states"]) == 1
    assert opened["fct_events"] == opened["funnel_members"] == ["2026-03-08", "2026-03-20"]
    assert_equals_rebuild(warehouse, bronze_of(*known, late))


def test_a_stop_before_the_release_is_never_seen(spark, scratch, bronze_of, monkeypatch):
    warehouse, early, late = Warehouse(spark, scratch), [event("a", 1, 1), event("b", 1, 1)], event("a", 2, 2)
    event_state.merge_events(warehouse, bronze_of(*early))
    with monkeypatch.context() as stopped:
        stopped.setattr(Warehouse, "publish", lambda *_, **__: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            event_state.merge_events(warehouse, bronze_of(late))
    assert_equals_rebuild(warehouse, bronze_of(*early))
    event_state.merge_events(warehouse, bronze_of(late))
    assert_equals_rebuild(warehouse, bronze_of(*early, late))


def test_silver_without_states_needs_the_history(spark, scratch, bronze_of):
    warehouse, early, late = Warehouse(spark, scratch), event("a", 1, 1), event("b", 1, 2)
    first = event_state.merge_events(warehouse, bronze_of(early))
    warehouse.publish({}, retired=event_state.STATE_TABLES)
    with pytest.raises(ValueError, match="history"):
        event_state.merge_events(warehouse, bronze_of(late))
    event_state.merge_events(warehouse, bronze_of(late), history=bronze_of(early, late))
    assert_equals_rebuild(warehouse, bronze_of(early, late))
    warehouse.restore(first.number)
    assert_equals_rebuild(warehouse, bronze_of(early))


def test_large_batches_are_not_broadcast(spark, scratch, bronze_of, monkeypatch):
    monkeypatch.setattr(event_state, "BROADCAST_ROWS", 0)
    warehouse, events = Warehouse(spark, scratch), [event(f"e{k}", 1, 1) for k in range(9)]
    event_state.merge_events(warehouse, bronze_of(*events))
    event_state.merge_events(warehouse, bronze_of(event("e3", 2, 2)))
    assert_equals_rebuild(warehouse, bronze_of(*events, event("e3", 2, 2)))


def test_nulls_are_counted_from_file_footers(spark, scratch):
    table = Warehouse(spark, scratch).table("silver", "t")
    frame = spark.createDataFrame([(1, None, "x"), (None, None, "y"), (3, "a", "y")], "n INT, s STRING, k STRING")
    table.replace(frame, partition_by="k")
    assert table.null_counts(["n", "s", "k"]) == {"n": 1, "s": 2, "k": 0}
    table.replace(frame.limit(0))
    assert table.null_counts(["n"]) == {"n": 0}


def test_each_row_is_shuffled_once_to_find_changed_states(spark, scratch, bronze_of):
    warehouse = Warehouse(spark, scratch)
    event_state.merge_events(warehouse, bronze_of(event("a", 1, 1), event("b", 1, 1)))
    changes = event_state.state_changes(bronze_of(event("A", 2, 2), event("b", 1, 1), event("c", 1, 1)),
                                        warehouse.read(*event_state.STATES.split("/")))
    assert [(row.event_id, row.old is None) for row in changes.orderBy("event_id").collect()] == [("a", False), ("c", True)]
    plan = changes._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2


def test_a_large_batch_shuffles_no_stored_event_that_it_leaves_alone(spark, scratch, bronze_of, monkeypatch):
    monkeypatch.setattr(event_state, "BROADCAST_ROWS", 2)  # the batch is large, what it changes is little
    warehouse, known = Warehouse(spark, scratch), [event(f"e{k}", 1 + k % 3, 1) for k in range(60)]
    event_state.merge_events(warehouse, bronze_of(*known))
    moved, written = [], Table._write_folder

    def watched(self, rows, partition_by, sort_within, in_place=False):
        moved.append((self.path.rsplit("/", 1)[1], in_place))
        return written(self, rows, partition_by, sort_within, in_place)

    found, changes = [], event_state.state_changes
    monkeypatch.setattr(Table, "_write_folder", watched)
    monkeypatch.setattr(event_state, "state_changes", lambda batch, stored, tasks: found.append(stored.count()) or changes(batch, stored, tasks))
    batch = [event("E7", 3, 2), *(event(f"n{k}", 2, 2) for k in range(9))]
    event_state.merge_events(warehouse, bronze_of(*batch))
    monkeypatch.undo()
    assert found == [1]
    assert {("event_states", True), ("fct_events", True), ("funnel_members", True)} <= set(moved)
    assert_equals_rebuild(warehouse, bronze_of(*known, *batch))


def test_days_updated_often_are_laid_out_anew(spark, scratch, monkeypatch):
    monkeypatch.setattr(warehouse_tables, "MAX_UPDATES", 2)
    table, key = Warehouse(spark, scratch).table("silver", "t"), F.col("k")
    row = lambda n, k: spark.createDataFrame([(n, k)], "n bigint, k string")
    tags = []
    for n in range(4):
        kept = table.read(row(0, "a").schema, partitions=["a"])
        table.update_partitions(kept, row(n, "a"), ["a"], key, ["n"])
        tags.append(table.partitions())
    assert tags == [["1/a"], ["2/a"], ["a"], ["1/a"]]
    assert rows(table.read()) == [(n, "a") for n in range(4)]


def test_states_in_partitions_of_another_hash_need_the_history(spark, scratch, bronze_of):
    warehouse, early, late = Warehouse(spark, scratch), event("a", 1, 1), event("b", 1, 2)
    event_state.merge_events(warehouse, bronze_of(early))
    states = warehouse.table("silver", "event_states")
    earlier = states.read().withColumnRenamed("version", "latest")
    warehouse.publish({event_state.STATES: states.replace(earlier)})
    with pytest.raises(ValueError, match="history"):
        event_state.merge_events(warehouse, bronze_of(late))
    event_state.merge_events(warehouse, bronze_of(late), history=bronze_of(early, late))
    assert_equals_rebuild(warehouse, bronze_of(early, late))
