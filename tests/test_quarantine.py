"""Replaying quarantined lines: stable ids, nothing lost or doubled."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stratum.plans import silver
from stratum.plans.landing import event_rejects_from
from stratum.sources.event_lines import BRONZE_EVENT_COLUMNS, with_decoded
from stratum.sources.tables import event_lines
from stratum.sources.warehouse import Warehouse
from stratum.streaming import quarantine
from stratum.streaming.ingest import land_batch


def test_replay_lands_each_line_once_under_a_stable_id(spark, sf001, scratch, monkeypatch):
    warehouse = Warehouse(spark, scratch)
    land_batch(event_lines(spark, sf001), 0, warehouse)
    landed = warehouse.read("bronze", "events").count()
    rejected = {r.line_id: r for r in event_rejects_from(spark, sf001).collect()}
    with monkeypatch.context() as stopped:
        stopped.setattr(quarantine, "merge_events", lambda *_, **__: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            quarantine.replay_quarantine(warehouse)
    found = quarantine.replay_quarantine(warehouse).collect()
    bodies = {r.line_id: rejected[r.line_id].body for r in found}
    assert found and len(bodies) == len(found)
    assert len({r.event_id for r in found}) == len(set(bodies.values())) == len({(r.event_id, bodies[r.line_id]) for r in found})
    left = warehouse.read("bronze", "event_rejects").collect()
    assert {r.line_id for r in left} | bodies.keys() == rejected.keys() and len(left) + len(found) == len(rejected)
    # With its id written into the body, every recovered line is an accepted one.
    ids = spark.createDataFrame([(r.line_id, r.event_id) for r in found], "line_id LONG, _id STRING")
    named = event_lines(spark, sf001).join(ids, "line_id").withColumn(
        "body", F.concat(F.lit('{"event_id": "'), "_id", F.lit('", '), F.expr("substr(ltrim(body), 2)")))
    named = named.withColumn("body", F.regexp_replace("body", r'(?<=, )"event_id": *(null|""),?', ""))
    assert with_decoded(named).where("reason IS NOT NULL").count() == 0
    bronze = warehouse.read("bronze", "events")
    assert bronze.count() == landed + len(found) and bronze.columns == list(BRONZE_EVENT_COLUMNS)
    assert warehouse.read("silver", "fct_events").exceptAll(silver.fct_events(bronze)).count() == 0
    assert quarantine.replay_quarantine(warehouse).count() == 0
    assert warehouse.read("bronze", "events").count() == landed + len(found)
