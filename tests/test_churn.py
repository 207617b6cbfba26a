"""Churn analyses against independent DuckDB SQL over the same tables."""

from __future__ import annotations

import pytest

from basketlens.config import REPORT_DATE
from basketlens.plans import churn
from conftest import assert_same_rows

AS_OF = REPORT_DATE


def sql(text: str) -> str:
    return text.replace("{as_of}", AS_OF.isoformat())


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_churn_summary(which, tables, odd_tables, duck, duck_odd):
    t, con = (tables, duck) if which == "sf" else (odd_tables, duck_odd)
    rows = assert_same_rows(churn.churn_summary(t, AS_OF), con, sql(churn.CHURN_SUMMARY_SQL))
    assert sum(r[1] for r in rows) == churn.customer_recency(t, AS_OF).count()


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_churn_flags(which, tables, odd_tables, duck, duck_odd):
    t, con = (tables, duck) if which == "sf" else (odd_tables, duck_odd)
    assert_same_rows(churn.churn_flags(t, AS_OF), con, sql(churn.CHURN_FLAGS_SQL))


def test_longest_idle(tables, duck):
    assert_same_rows(churn.longest_idle_customers(tables, AS_OF), duck,
                     sql(churn.LONGEST_IDLE_CUSTOMERS_SQL), ordered=True)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_churn_by_state(which, tables, odd_tables, duck, duck_odd):
    t, con = (tables, duck) if which == "sf" else (odd_tables, duck_odd)
    assert_same_rows(churn.churn_by_state(t, AS_OF), con, sql(churn.CHURN_BY_STATE_SQL))


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_category_recency_and_churn(which, tables, odd_tables, duck, duck_odd):
    t, con = (tables, duck) if which == "sf" else (odd_tables, duck_odd)
    assert_same_rows(churn.customer_category_recency(t, AS_OF), con,
                     sql(churn.CUSTOMER_CATEGORY_RECENCY_SQL))
    assert_same_rows(churn.churn_by_category(t, AS_OF), con, sql(churn.CHURN_BY_CATEGORY_SQL))
    assert_same_rows(churn.top_churn_categories(t, AS_OF), con,
                     sql(churn.TOP_CHURN_CATEGORIES_SQL), ordered=True)


def test_churn_by_category_threshold(tables, duck):
    df = churn.churn_by_category(tables, AS_OF, min_customers=1)
    everything = duck.execute(sql(churn.CHURN_BY_CATEGORY_SQL).replace(">= 100", ">= 1")).fetchall()
    assert df.count() == len(everything)
    assert churn.churn_by_category(tables, AS_OF, min_customers=10**9).count() == 0


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_delivery_profile_and_buckets(which, tables, odd_tables, duck, duck_odd):
    t, con = (tables, duck) if which == "sf" else (odd_tables, duck_odd)
    assert_same_rows(churn.customer_delivery_profile(t, AS_OF), con,
                     sql(churn.CUSTOMER_DELIVERY_PROFILE_SQL))
    assert_same_rows(churn.delivery_delay_vs_churn(t, AS_OF), con,
                     sql(churn.DELIVERY_DELAY_VS_CHURN_SQL))
    assert_same_rows(churn.late_delivery_impacted_customers(t, AS_OF), con,
                     sql(churn.LATE_DELIVERY_IMPACTED_CUSTOMERS_SQL))
    assert_same_rows(churn.category_delivery_churn(t, AS_OF), con,
                     sql(churn.CATEGORY_DELIVERY_CHURN_SQL))
