"""Operators checked against brute-force Python versions on rows the test builds."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from stratum.operators.components import components
from stratum.operators.sessions import gap_sessions
from stratum.plans import reports
from stratum.plans.models import fct_events_from
from stratum.plans.reports import rolling_active_users


def union_find_labels(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: min((m for m in nodes if find(m) == find(n))) for n in nodes}


def test_components_match_union_find(spark):
    rng = random.Random(5)
    nodes = [f"n{i:03d}" for i in range(200)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(150)]
    edges += [(nodes[i], nodes[i + 1]) for i in range(100, 140)]  # a long chain
    edges += [("n000", n) for n in nodes[150:190]]  # a hub, like an automated account
    edge_df = spark.createDataFrame(edges, "a string, b string")
    node_df = spark.createDataFrame([(n,) for n in nodes], "node string")
    got = {r.node: r.component for r in components(node_df, edge_df).collect()}
    assert got == union_find_labels(edges, nodes)


def python_gap_sessions(rows, gap=dt.timedelta(minutes=30)):
    out = {}
    for user in {u for u, _ in rows}:
        times = sorted(t for u, t in rows if u == user)
        index, start, prev, count = 0, None, None, 0
        for t in times:
            if prev is None or t - prev > gap:
                if prev is not None:
                    out[(user, index)] = (start, prev, count)
                index, start, count = index + 1, t, 0
            count += 1
            prev = t
        out[(user, index)] = (start, prev, count)
    return out


def test_gap_sessions_match_python(spark):
    rng = random.Random(11)
    base = dt.datetime(2026, 3, 1)
    rows = []
    for user in ["u1", "u2", "u7"]:
        t = base
        for _ in range(300 if user == "u7" else 40):
            t += dt.timedelta(minutes=rng.choice([0, 1, 5, 29, 30, 31, 90, 600]))
            rows.append((user, t))
    df = spark.createDataFrame(rows, "user_id string, event_ts timestamp_ntz")
    got = {(r.user_id, r.session_index): (r.session_start, r.session_end, r.events)
           for r in gap_sessions(df, bucket_minutes=60).collect()}
    assert got == python_gap_sessions(rows)


def test_rolling_active_users_brute_force(spark):
    rng = random.Random(3)
    days = [dt.date(2026, 3, 1) + dt.timedelta(days=rng.randrange(60)) for _ in range(300)]
    users = [f"u{rng.randrange(40)}" for _ in days]
    rows = [(u, dt.datetime.combine(d, dt.time(12))) for u, d in zip(users, days)]
    df = spark.createDataFrame(rows, "user_id string, event_ts timestamp_ntz")
    got = {r.event_date: (r.dau, r.wau, r.mau) for r in rolling_active_users(df).collect()}
    pairs = set(zip(users, days))
    for d in set(days):
        def active(width):
            return len({u for u, e in pairs if d - dt.timedelta(days=width - 1) <= e <= d})
        assert got[d] == (active(1), active(7), active(30))


def test_funnel_sums_equal_event_count(spark, sf001):
    events = fct_events_from(spark, sf001)
    total = reports.hourly_event_counts(events).agg(F.sum("events")).first()[0]
    assert total == events.count()
