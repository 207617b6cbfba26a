"""A ten-order fixture with hand-computed results for the thresholds, nulls and
differing populations.  All rows are made up for the test."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from basketlens.plans import behaviour, churn, quality, rfm
from basketlens.sources.schemas import SCHEMAS
from basketlens.sources.tables import Tables

AS_OF = date(2020, 7, 1)


def ts(text):
    return datetime.fromisoformat(text) if text else None


def money(text):
    return Decimal(text) if text else None


CUSTOMERS = [
    ("c1", "A", "00001", "x", "SP"), ("c2", "A", "00001", "x", "SP"), ("c3", "B", "00002", "y", "RJ"),
    ("c4", "C", "00003", "y", "RJ"), ("c5", "D", "00004", "z", "MG"), ("c6", "E", "00005", "z", "MG"),
    ("c7", "F", "00006", "x", "SP"), ("c8", "G", "00007", "w", None),
]
ORDERS = [
    ("o1", "c1", "delivered", "2020-06-01 09:00:00", "2020-06-10 00:00:00", "2020-06-10 18:00:00"),
    ("o2", "c2", "delivered", "2020-06-01 23:59:00", "2020-06-10 00:00:00", "2020-06-22 10:00:00"),
    ("o3", "c1", "delivered", "2020-06-02 00:01:00", "2020-06-12 00:00:00", "2020-06-08 10:00:00"),
    ("o4", "c3", "delivered", "2020-04-02 12:00:00", "2020-04-10 00:00:00", "2020-04-17 10:00:00"),
    ("o5", "c4", "delivered", "2020-01-03 12:00:00", "2020-01-10 00:00:00", "2020-01-24 10:00:00"),
    ("o6", "c5", "delivered", "2020-01-02 12:00:00", "2020-01-10 00:00:00", "2020-01-25 10:00:00"),
    ("o7", "c6", "delivered", "2020-04-03 12:00:00", "2020-04-10 00:00:00", ""),
    ("o8", "c7", "delivered", "2020-04-01 12:00:00", "2020-04-10 00:00:00", "2020-04-10 10:00:00"),
    ("o9", "c8", "canceled", "2020-05-01 12:00:00", "2020-05-10 00:00:00", ""),
    ("o10", "c9", "delivered", "2020-05-02 12:00:00", "2020-05-10 00:00:00", "2020-05-09 10:00:00"),
]
ITEMS = [
    ("o1", 1, "p1", "10.00", "1.00"), ("o1", 2, "p1", "10.00", "1.00"), ("o1", 3, "p1", "10.00", "1.00"),
    ("o2", 1, "p2", "20.00", "2.00"), ("o3", 1, "p1", "30.00", "3.00"), ("o4", 1, "p1", "40.00", "4.00"),
    ("o5", 1, "p3", "50.00", "5.00"), ("o5", 2, "p1", "99.00", ""), ("o6", 1, "p2", "60.00", "6.00"),
    ("o7", 1, "p9", "70.00", "7.00"), ("o9", 1, "p1", "80.00", "8.00"), ("o10", 1, "p1", "90.00", "9.00"),
]
REVIEWS = [
    ("r1", "o1", 5, "2020-06-11 00:00:00"), ("r2", "o1", 2, "2020-06-12 00:00:00"),
    ("r3", "o3", 4, "2020-06-09 00:00:00"), ("r4", "o4", None, "2020-04-18 00:00:00"),
    ("r5", "o6", 1, ""),
]
PRODUCTS = [("p1", "toys"), ("p2", "books"), ("p3", None)]


@pytest.fixture(scope="module")
def edge(spark):
    purchases = [(o, c, s, ts(p), None, None, ts(d), ts(e), ts(p)) for o, c, s, p, e, d in ORDERS]
    items = [(o, i, p, "seller", ts("2020-01-01 00:00:00"), money(pr), money(f)) for o, i, p, pr, f in ITEMS]
    reviews = [(r, o, s, None, None, ts(c) or ts("2020-07-01 00:00:00"), None) for r, o, s, c in REVIEWS]
    products = [(p, c, None, None, None, None) for p, c in PRODUCTS]
    frames = {
        "customers": spark.createDataFrame(CUSTOMERS, SCHEMAS["customers"]),
        "purchases": spark.createDataFrame(purchases, SCHEMAS["purchases"]),
        "purchase_items": spark.createDataFrame(items, SCHEMAS["purchase_items"]),
        "reviews": spark.createDataFrame(reviews, SCHEMAS["reviews"]),
        "products": spark.createDataFrame(products, SCHEMAS["products"]),
    }
    return Tables(**frames)


def by_person(df, *cols):
    return {r["customer_unique_id"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_recency_and_churn_status(edge):
    got = by_person(churn.churn_flags(edge, AS_OF), "recency_days", "churn_status")
    assert got == {
        "A": (29, "🟢 Active"), "B": (90, "🟡 At Risk"), "C": (180, "🟡 At Risk"),
        "D": (181, "🔴 Churned"), "E": (89, "🟢 Active"), "F": (91, "🟡 At Risk"),
    }


def test_rfm_values_scores_and_segments(edge):
    values = by_person(rfm.rfm_values(edge, AS_OF), "frequency", "monetary")
    assert values == {"A": (2, Decimal("88.00")), "B": (1, Decimal("44.00")), "C": (1, Decimal("55.00")),
                      "D": (1, Decimal("66.00")), "E": (1, Decimal("77.00"))}
    codes = by_person(rfm.rfm_scores(edge, AS_OF), "rfm_combined")
    assert {k: v[0] for k, v in codes.items()} == {"A": "555", "B": "311", "C": "222", "D": "133", "E": "444"}
    segments = by_person(rfm.rfm_segments(edge, AS_OF), "segment")
    assert {k: v[0] for k, v in segments.items()} == {
        "A": "🏆 Champion", "B": "👋 Lost", "C": "👋 Lost", "D": "⚠️ At Risk", "E": "🏆 Champion"}


def test_delay_buckets(edge):
    got = {r["delivery_bucket"]: r["customer_count"] for r in churn.delivery_delay_vs_churn(edge, AS_OF).collect()}
    assert got == {"✅ On Time or Early": 1, "🟡 Slightly Late (1-7 days)": 2,
                   "🟠 Late (8-14 days)": 1, "🔴 Very Late (15+ days)": 1}


def test_quality_checks(edge):
    integrity = dict(quality.join_integrity(edge).collect())
    assert integrity == {"orders → customers": 1, "orders → items": 1, "orders → reviews": 6,
                         "items → products": 1}
    span = quality.order_date_range(edge).first()
    assert (span["date_span_days"], span["total_orders"], span["unique_customers"]) == (152, 10, 9)
    dist = {r["order_status"]: (r["order_count"], float(r["pct_of_total"]))
            for r in quality.order_status_distribution(edge).collect()}
    assert dist == {"delivered": (9, 90.0), "canceled": (1, 10.0)}
    coverage = {r["signal"]: (r["covered_customers"], r["total_customers"], float(r["pct_of_customers"]))
                for r in quality.signal_coverage(edge).collect()}
    assert coverage == {"review_score": (2, 7, 28.57), "delivery": (5, 7, 71.43)}


def test_behaviour(edge):
    life = by_person(behaviour.customer_lifetime_metrics(edge), "total_orders", "total_spend",
                     "avg_order_value", "customer_lifespan_days")
    assert life["A"] == (3, Decimal("88.00"), Decimal("29.33"), 1)
    stats = behaviour.purchase_interval_stats(edge).collect()
    assert [(r["customer_unique_id"], r["repeat_purchase_count"], int(r["avg_days_between_orders"]),
             r["min_days_between_orders"], r["max_days_between_orders"]) for r in stats] == [("A", 2, 1, 0, 1)]
    dist = sorted((float(r["avg_review_score"]), r["customer_count"], float(r["pct_of_customers"]))
                  for r in behaviour.review_score_distribution(edge).collect())
    assert dist == [(1.0, 1, 50.0), (3.67, 1, 50.0)]


def test_category_churn(edge):
    got = {r["product_category_name"]: (r["total_customers"], r["churned_customers"])
           for r in churn.churn_by_category(edge, AS_OF, min_customers=1).collect()}
    assert got == {"books": (2, 1), "toys": (3, 0)}
