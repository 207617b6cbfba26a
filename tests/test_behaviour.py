"""Lifetime, repeat-purchase and review analyses against DuckDB."""

from __future__ import annotations

import pytest

from basketlens.plans import behaviour
from conftest import assert_same_rows


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_lifetime(which, tables, odd_tables, duck, duck_odd):
    t, con = (tables, duck) if which == "sf" else (odd_tables, duck_odd)
    assert_same_rows(behaviour.customer_lifetime_metrics(t), con, behaviour.CUSTOMER_LIFETIME_METRICS_SQL)
    assert_same_rows(behaviour.top_customers_by_spend(t), con, behaviour.TOP_CUSTOMERS_BY_SPEND_SQL, ordered=True)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_intervals(which, tables, odd_tables, duck, duck_odd):
    t, con = (tables, duck) if which == "sf" else (odd_tables, duck_odd)
    assert_same_rows(behaviour.purchase_intervals(t), con, behaviour.PURCHASE_INTERVALS_SQL)
    assert_same_rows(behaviour.purchase_interval_stats(t), con, behaviour.PURCHASE_INTERVAL_STATS_SQL)
    assert_same_rows(behaviour.top_repeat_buyers(t), con, behaviour.TOP_REPEAT_BUYERS_SQL, ordered=True)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_reviews(which, tables, odd_tables, duck, duck_odd):
    t, con = (tables, duck) if which == "sf" else (odd_tables, duck_odd)
    assert_same_rows(behaviour.customer_review_profile(t), con, behaviour.CUSTOMER_REVIEW_PROFILE_SQL)
    assert_same_rows(behaviour.review_score_distribution(t), con, behaviour.REVIEW_SCORE_DISTRIBUTION_SQL)
    assert_same_rows(behaviour.repeat_purchase_rate(t), con, behaviour.REPEAT_PURCHASE_RATE_SQL)
