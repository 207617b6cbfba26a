"""Trend, revenue and delivery reports against DuckDB."""

from __future__ import annotations

import pytest

from basketlens.config import REPORT_DATE
from basketlens.plans import trends
from conftest import assert_same_rows

AS_OF = REPORT_DATE


def sql(text: str) -> str:
    return text.replace("{as_of}", AS_OF.isoformat())


PLAIN = [
    ("monthly_revenue_trend", trends.MONTHLY_REVENUE_TREND_SQL),
    ("state_revenue_trend", trends.STATE_REVENUE_TREND_SQL),
    ("weekly_active_buyers", trends.WEEKLY_ACTIVE_BUYERS_SQL),
    ("cohort_retention", trends.COHORT_RETENTION_SQL),
    ("delivery_time_by_month", trends.DELIVERY_TIME_BY_MONTH_SQL),
    ("delivery_performance_by_state", trends.DELIVERY_PERFORMANCE_BY_STATE_SQL),
    ("order_value_distribution", trends.ORDER_VALUE_DISTRIBUTION_SQL),
    ("order_value_quintiles", trends.ORDER_VALUE_QUINTILES_SQL),
    ("category_revenue_ranking", trends.CATEGORY_REVENUE_RANKING_SQL),
    ("revenue_share_by_category", trends.REVENUE_SHARE_BY_CATEGORY_SQL),
    ("review_vs_delivery", trends.REVIEW_VS_DELIVERY_SQL),
]


@pytest.mark.parametrize("which", ["sf", "odd"])
@pytest.mark.parametrize("name,text", PLAIN, ids=[c[0] for c in PLAIN])
def test_plain(name, text, which, tables, odd_tables, duck, duck_odd):
    t, con = (tables, duck) if which == "sf" else (odd_tables, duck_odd)
    assert_same_rows(getattr(trends, name)(t), con, text)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_dated(which, tables, odd_tables, duck, duck_odd):
    t, con = (tables, duck) if which == "sf" else (odd_tables, duck_odd)
    assert_same_rows(trends.revenue_concentration(t, AS_OF), con, sql(trends.REVENUE_CONCENTRATION_SQL))
    assert_same_rows(trends.segment_by_state(t, AS_OF), con, sql(trends.SEGMENT_BY_STATE_SQL))


def test_segment_migration(tables, duck):
    a, b = trends.MIGRATION_DATES
    rows = assert_same_rows(trends.segment_migration(tables, a, b), duck, trends.SEGMENT_MIGRATION_SQL)
    assert all(r[0] != "New" or r[1] != "Gone" for r in rows)


def test_cohort_month_zero_is_whole_cohort(tables):
    for r in trends.cohort_retention(tables).where("months_since = 0").collect():
        assert r["active_customers"] == r["cohort_size"]
        assert float(r["retention_pct"]) == 100.0
