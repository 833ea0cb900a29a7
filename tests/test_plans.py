"""Plans read and parse their input once, and a repeated backfill changes nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from stratum.plans import backfill, gold, landing, reports, silver, visits
from stratum.plans.incremental import write_bronze_events
from stratum.sources.tables import event_lines, event_log
from stratum.sources.warehouse import Warehouse


def plan_of(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_rejected_lines_are_parsed_once(spark, tiny):
    assert plan_of(landing.event_rejects_from(spark, tiny)).count("from_json") == 1


def test_ordered_funnel_scans_events_once(spark, tiny):
    assert plan_of(reports.ordered_funnel_daily_from(spark, tiny)).count("Relation [") == 1


def test_a_repeated_backfill_changes_nothing(spark, tiny, scratch):
    warehouse = Warehouse(spark, scratch)
    write_bronze_events(event_log(spark, tiny), warehouse.table("bronze", "events"))
    events = silver.fct_events(event_log(spark, tiny))
    warehouse.table("silver", "fct_events").replace(events, partition_by=F.to_date("event_ts"))
    warehouse.table("gold", "mart_funnel_daily").replace(gold.mart_funnel_daily(events), partition_by="event_date")
    runs = [{r.event_date: r for r in backfill.backfill_to_gold(event_lines(spark, tiny), warehouse).collect()}
            for _ in range(2)]
    assert {d: r.events_after for d, r in runs[0].items()} == {d: r.events_after for d, r in runs[1].items()}
    assert all(r.events_before == r.events_after for r in runs[1].values())
    rebuilt = silver.fct_events(warehouse.read("bronze", "events"))
    assert warehouse.read("silver", "fct_events").exceptAll(rebuilt).count() == 0
    funnel = warehouse.read("gold", "mart_funnel_daily")
    assert sorted(map(tuple, funnel.collect())) == sorted(map(tuple, gold.mart_funnel_daily(rebuilt).collect()))


def test_pairs_of_large_sessions_are_spread_and_equal(spark, tiny):
    events = silver.fct_events(event_log(spark, tiny)).cache()
    whole = sorted(map(tuple, visits.products_viewed_together(events).collect()))
    assert whole and all(whole == sorted(map(tuple, visits.products_viewed_together(events, part).collect()))
                         for part in (1, 2))


def test_orders_are_summed_before_they_meet_customers(spark, tiny):
    for report in (reports.sales_by_country_daily_from, reports.signup_cohort_orders_from):
        plan = plan_of(report(spark, tiny))
        assert "Aggregate" in plan[plan.index("Join"):]
