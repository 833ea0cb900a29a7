"""Recommendations on made-up shoppers whose tastes are known."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from stratum.operators.numbering import numbered
from stratum.plans import recommendations
from stratum.plans.recommendations import FEW_KNOWN, product_recommendations, product_recommendations_from

EVENT = "user_id string, event_name string, product_id string"


def by_user(rows) -> dict[str, list]:
    users = {}
    for row in sorted(rows.collect(), key=lambda r: (r.user_id, r.rank)):
        users.setdefault(row.user_id, []).append(row)
    return users


def test_numbers_have_no_gaps(spark):
    rows = spark.range(1000).select(F.concat(F.lit("k"), F.col("id") % 700).alias("key")).repartition(13)
    found = numbered(rows, "key", "n").collect()
    assert sorted(r.n for r in found) == list(range(700))
    assert len({r.key for r in found}) == 700


@pytest.mark.parametrize("groups, products, views", [(10, 200, 10), (2, 50, 20)])
def test_users_get_products_of_their_own_taste(spark, groups, products, views):
    pick = random.Random(5)
    rows = [(f"{g}/u{u}", "product_view", f"{g}/p{p}") for g in range(groups) for u in range(100)
            for p in pick.sample(range(products), views)]
    found = by_user(product_recommendations(spark.createDataFrame(rows, EVENT)))
    known = {(user, product) for user, _, product in rows}
    assert len(found) == groups * 100
    assert all([r.rank for r in recs] == list(range(1, 11)) for recs in found.values())
    everything = [r for recs in found.values() for r in recs]
    assert not any((r.user_id, r.product_id) in known for r in everything)
    own = sum(r.user_id.split("/")[0] == r.product_id.split("/")[0] for r in everything)
    assert own >= 0.9 * len(everything)


def test_known_products_are_left_out_whatever_the_event(spark):
    many = FEW_KNOWN * 2 + 5
    rows = ([("collector", "product_view", f"p{n}") for n in range(many)]
            + [("seller", "product_view", f"p{n}") for n in range(many + 3)]
            + [("buyer", "product_view", "p0"), ("buyer", "purchase", "p1"), ("buyer", "purchase", "never viewed"),
               ("complete", "product_view", "p0"), ("complete", "add_to_cart", "P0")]
            + [("idle", "page_view", None), ("idle", "purchase", "p3"), (None, "product_view", "p4"),
               ("idle", "product_view", "")])
    found = by_user(product_recommendations(spark.createDataFrame(rows, EVENT)))
    assert set(found) == {"collector", "buyer", "complete"}  # the seller knows all, the idle user viewed none
    assert {r.product_id for r in found["collector"]} == {f"p{n}" for n in range(many, many + 3)}
    assert len(found["buyer"]) == 10 and not {r.product_id for r in found["buyer"]} & {"p0", "p1", "never viewed"}
    for recs in found.values():
        assert [r.score for r in recs] == sorted((r.score for r in recs), reverse=True)


def test_no_views_no_recommendations(spark):
    assert product_recommendations(spark.createDataFrame([("u", "purchase", "p")], EVENT)).count() == 0


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_every_viewer_of_the_event_log_is_served_once(spark, folder, request):
    rows = product_recommendations_from(spark, request.getfixturevalue(folder)).collect()
    assert len(rows) == len({(r.user_id, r.rank) for r in rows}) == len({(r.user_id, r.product_id) for r in rows}) > 0


def test_more_users_do_not_split_the_products(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "PAIRS_PER_BLOCK", 100)
    models, fit = [], recommendations.ALS.fit
    monkeypatch.setattr(recommendations.ALS, "fit", lambda self, rows: models.append(fit(self, rows)) or models[-1])
    rows = [(f"u{u}", "product_view", f"p{(u * 7 + k) % 40}") for u in range(80) for k in range(6)]
    assert product_recommendations(spark.createDataFrame(rows, EVENT)).count() == 800
    assert models[0].userFactors.rdd.getNumPartitions() == 5
    assert models[0].itemFactors.rdd.getNumPartitions() == 1
