"""Releases: all tables of a refresh switch together, and failed checks stay on record."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stratum import schemas
from stratum.plans import checks, jobs, releases
from stratum.plans.incremental import DEFAULT_CUTOFF
from stratum.sources.tables import Bronze
from stratum.sources.warehouse import Warehouse


def test_two_releases_equal_the_models_of_their_rows(spark, sf001):
    cutoff = F.lit(DEFAULT_CUTOFF).cast("timestamp_ntz")
    bronze = Bronze.load(spark, sf001)
    early = Bronze(bronze.events.where(F.col("ingest_ts") < cutoff), bronze.customers.where(F.col("loaded_at") < cutoff),
                   bronze.orders.where(F.col("loaded_at") < cutoff))
    expected = set()
    for number, rows in enumerate((early, bronze), 1):
        models = checks.build_models(rows)
        failed = checks.quality_report(models).where("NOT passed").groupBy("table_name").count()
        failed = {r["table_name"]: r["count"] for r in failed.collect()}
        expected |= {(number, name, model.count(), failed.get(name, 0), number == 2) for name, model in models.items()}
    assert {tuple(row) for row in releases.publish_release_from(spark, sf001).collect()} == expected


def test_an_order_without_a_date_fails_the_run_but_not_the_release(spark, scratch):
    orders = spark.createDataFrame([("l", "f", dt.datetime(2026, 4, 1), "1", "1", "5.00", "no date", "EUR")], schemas.ORDER_LOADS)
    bronze = Bronze(spark.createDataFrame([], schemas.EVENT_LOG), spark.createDataFrame([], schemas.CUSTOMER_LOADS), orders)
    warehouse = Warehouse(spark, scratch)
    assert jobs.refresh(spark, bronze, warehouse).failed and warehouse.release().notes["failed"]
    failed = warehouse.read("checks", "assertions").where("status = 'fail'").collect()
    assert [tuple(row)[:4] for row in failed] == [("mart_sales_daily", "order_date", "not_null", 1)]


def test_marts_of_a_failed_table_keep_their_version(spark, sf001, scratch, monkeypatch):
    warehouse, bronze = Warehouse(spark, scratch), Bronze.load(spark, sf001)
    jobs.refresh(spark, bronze, warehouse)
    before = warehouse.release()
    repeated = jobs.silver.fct_events
    monkeypatch.setattr(jobs.silver, "fct_events", lambda events: repeated(events).unionByName(repeated(events)))
    report = {tuple(r)[:3]: r.status for r in jobs.refresh(spark, bronze, warehouse).report.collect()}
    assert report["fct_events", "event_id", "unique"] == "fail"
    assert report["mart_funnel_daily", "event_date", "not_null"] == report[
        "mart_product_popularity", "product_id", "not_null"] == "skipped"
    after = warehouse.release()
    for name in ("gold/mart_funnel_daily", "gold/mart_product_popularity"):
        assert after.tables[name] == before.tables[name]
    assert after.tables["silver/fct_events"] > before.tables["silver/fct_events"]
