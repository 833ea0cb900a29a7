"""Queries that SQL states badly, against plain Python over the same rows."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from stratum.functions.parse import parse_date, parse_double, parse_id, parse_timestamp, trim_ascii
from stratum.plans import profiling, silver
from stratum.sources.tables import customer_loads, event_log, order_loads


def _unknown_constant(name: str):
    raise ValueError(name)  # NaN and Infinity are no JSON


def test_property_keys_equal_a_json_reader(spark, tiny):
    kinds: dict[str, Counter] = defaultdict(Counter)
    for (text,) in event_log(spark, tiny).select("properties").collect():
        try:
            value = json.loads(text or "", parse_constant=_unknown_constant)
        except ValueError:
            continue
        for key, field in value.items() if isinstance(value, dict) else ():
            number = isinstance(field, (int, float)) and not isinstance(field, bool)
            kinds[key]["null" if field is None else "string" if isinstance(field, str)
                       else "number" if number else "other"] += 1
    expected = {key: (sum(n.values()), n["null"], n["string"], n["number"], n["other"]) for key, n in kinds.items()}
    found = {key: tuple(rest) for key, *rest in profiling.property_keys_from(spark, tiny).collect()}
    assert expected and found == expected


@pytest.mark.parametrize("name", ["customers", "orders"])
def test_load_changes_equal_a_replay_of_the_loads(spark, tiny, name):
    if name == "customers":
        loads, key, raw = customer_loads(spark, tiny), "customer_id", [
            "customer_id", "email", "country_code", "created_at", "signup_date"]
        typed = [trim_ascii("email"), F.upper(trim_ascii("country_code")), parse_timestamp("created_at"),
                 parse_date("signup_date")]
    else:
        loads, key, raw = order_loads(spark, tiny), "order_id", [
            "order_id", "customer_id", "order_total", "order_ts", "currency"]
        typed = [parse_id("customer_id"), parse_double("order_total"), parse_timestamp("order_ts"),
                 trim_ascii("currency")]
    rows = loads.select("loaded_at", "load_id", parse_id(key).alias("key"), F.struct(*raw).alias("raw"),
                        F.struct(*typed).alias("typed")).collect()
    of_load = defaultdict(list)
    for row in rows:
        of_load[row.loaded_at, row.load_id].append(row)
    latest, expected = {}, {}
    for (loaded_at, load_id), members in sorted(of_load.items()):
        chosen = {}  # of one load, the row with the greatest raw values; NULL is the least
        for row in sorted(members, key=lambda r: [(v is not None, (v or "").encode()) for v in r.raw]):
            chosen[row.key] = repr(row.typed)
        new = sum(k not in latest for k in chosen)
        changed = sum(k in latest and latest[k] != value for k, value in chosen.items())
        expected[load_id] = (loaded_at, len(members), len(chosen), new, changed, len(chosen) - new - changed)
        latest |= chosen
    found = {load_id: tuple(rest) for _, load_id, *rest in
             profiling.load_changes_from(spark, tiny).where(F.col("table_name") == name).collect()}
    assert expected and found == expected
