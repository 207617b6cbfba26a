"""Late-delivery risk and product offers."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from basketlens.plans import late_risk, offers
from basketlens.plans.orders import delivered_current_orders


@pytest.fixture(scope="module")
def risk(tables):
    return late_risk.late_delivery_risk(tables).toPandas().set_index("order_id").late_probability


def test_late_orders_score_higher(tables, risk):
    assert risk.notna().all() and risk.between(0, 1).all()
    known = delivered_current_orders(tables).select("order_id", late_risk.is_late().alias("late")).dropna().toPandas()
    known = known[known.order_id.isin(risk.index)]
    scores = risk[known.order_id].to_numpy()
    late, punctual = scores[known.late == 1], scores[known.late == 0]
    right = (late[:, None] > punctual).mean() + (late[:, None] == punctual).mean() / 2
    assert right > 0.75         # small table; 0.8 and more on larger ones


def test_later_events_change_no_score(tables, risk):
    """All that happens after the cutoff is overwritten with made-up values."""
    after = F.col("exported_at") >= F.lit(late_risk.CUTOFF)
    changed = tables.purchases.withColumn("order_status", F.when(after, "canceled").otherwise(F.col("order_status")))
    for column in ("order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date"):
        changed = changed.withColumn(column, F.when(~after, F.col(column)))
    again = late_risk.late_delivery_risk(tables.replace(purchases=changed)).toPandas().set_index("order_id").late_probability
    assert set(again.index) == set(risk.index) and np.allclose(again[risk.index], risk, atol=1e-9)


def test_without_a_past_all_orders_are_alike(tables):
    new = tables.replace(purchases=tables.purchases.where(F.col("exported_at") >= F.lit(late_risk.CUTOFF)))
    assert {r.late_probability for r in late_risk.late_delivery_risk(new).collect()} == {0.5}


def test_offers_follow_taste(spark):
    """Made-up persons of ten tastes, each buying among products of their own."""
    rng = random.Random(1)
    rows = {(u, 20 * (u % 10) + rng.randrange(20)) for u in range(1200) for _ in range(6)}
    bought = spark.createDataFrame(sorted(rows), "user int, item int")
    rates = offers.hit_rates(bought, bought.select("item").distinct())
    assert rates.persons > 50 and rates.learned > 3 * rates.most_bought


def test_best_unbought_equals_a_full_search(spark, monkeypatch):
    monkeypatch.setattr(offers, "BLOCK", 7)
    random_ = np.random.default_rng(5)
    u, v = random_.standard_normal((20, 4)).astype("float32"), random_.standard_normal((30, 4)).astype("float32")
    bought = {(i, int(j)) for i in range(20) for j in random_.choice(30, i + 9, replace=False)}

    def frame(rows):
        return spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "id int, features array<float>")

    found = offers.best_unbought(frame(u), frame(v), spark.createDataFrame(sorted(bought), "user int, item int"))
    scores = u @ v.T
    want = [(i, rank, j) for i in range(20) for rank, j in enumerate(
        [j for j in np.argsort(-scores[i]).tolist() if (i, j) not in bought][:5], 1)]
    assert sorted((r.user, r["rank"], r.item) for r in found.collect()) == want


def test_only_the_best_items_leave_the_search(spark, monkeypatch):
    """However many blocks of items there are, each user keeps as many as may be offered."""
    monkeypatch.setattr(offers, "BLOCK", 16)
    random_ = np.random.default_rng(6)
    u, v = random_.standard_normal((50, 4)).astype("float32"), random_.standard_normal((400, 4)).astype("float32")
    best = offers.Best(np.arange(50, dtype="int32"), u, np.repeat([5, 8], 25).astype("int32"))
    for start in range(0, 400, 16):
        best.offer(np.arange(start, start + 16, dtype="int32"), v[start:start + 16])
    found = [(user, item) for rows in best.rows() for user, item in zip(rows["user"].to_pylist(), rows["item"].to_pylist())]
    want = [(i, j) for i, row in enumerate(u @ v.T) for j in np.argsort(-row)[:5 if i < 25 else 8].tolist()]
    assert sorted(found) == sorted(want)
