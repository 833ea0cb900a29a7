"""Many micro-batches leave few loads behind, and no row is lost or doubled."""

from __future__ import annotations

import datetime as dt

from stratum import schemas
from stratum.sources import warehouse as storage
from stratum.sources.warehouse import Warehouse
from stratum.streaming import ingest


def batch_of(spark, number: int):
    """One event in each of two months."""
    return spark.createDataFrame([(f"{number}-{month}", dt.datetime(2026, month, 1), "page_view", None, None, "{}",
                                   dt.datetime(2026, 5, 1), "test", None) for month in (3, 4)], schemas.EVENT_LOG)


def test_loads_of_committed_batches_are_folded(spark, scratch, monkeypatch):
    monkeypatch.setattr(ingest, "FOLDED", 2)
    monkeypatch.setattr(storage, "FILES_PER_FOLDER", 3)
    table = Warehouse(spark, scratch).table("bronze", "events")
    table.append(batch_of(spark, 100), "backfill")
    for number in (0, 1, 2, 3, 4, 4, 5, 6):  # the fifth batch is repeated, as after a stop
        ingest._append_bronze(table, batch_of(spark, number), number)
        newest = table.read(tags=[ingest._tag(number)])
        assert {r.event_id for r in newest.collect()} == {f"{number}-3", f"{number}-4"}
    assert table.tags() == ["b000000000000+4", "b000000000004+2", "b000000000006", "backfill"]
    assert sorted(r.event_id for r in table.read().collect()) == sorted(
        f"{number}-{month}" for number in (*range(7), 100) for month in (3, 4))
    assert {r.event_id for r in table.read(partitions=["202603"]).collect()} == {f"{number}-3" for number in range(7)}


def test_refused_lines_are_folded_too(spark, scratch, monkeypatch):
    monkeypatch.setattr(ingest, "FOLDED", 2)
    warehouse = Warehouse(spark, scratch)
    for number in range(3):
        line = (number, "f", number, dt.datetime(2026, 5, 1), "no json")
        ingest.land_batch(spark.createDataFrame([line], schemas.EVENT_LINES), number, warehouse)
    rejects = warehouse.table("bronze", "event_rejects")
    assert len(rejects.tags()) == 2
    assert sorted(r.line_id for r in rejects.read().collect()) == [0, 1, 2]
