"""RFM values, exact quintile scores and segments against DuckDB's ntile."""

from __future__ import annotations

import pytest

from basketlens.config import REPORT_DATE
from basketlens.plans import rfm
from conftest import assert_same_rows

AS_OF = REPORT_DATE


def sql(text: str) -> str:
    return text.replace("{as_of}", AS_OF.isoformat())


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_rfm_values(which, tables, odd_tables, duck, duck_odd):
    t, con = (tables, duck) if which == "sf" else (odd_tables, duck_odd)
    assert_same_rows(rfm.rfm_values(t, AS_OF), con, sql(rfm.RFM_VALUES_SQL))


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_rfm_scores(which, tables, odd_tables, duck, duck_odd):
    t, con = (tables, duck) if which == "sf" else (odd_tables, duck_odd)
    assert_same_rows(rfm.rfm_scores(t, AS_OF), con, sql(rfm.RFM_SCORES_SQL))


def test_top_rfm(tables, duck):
    assert_same_rows(rfm.top_rfm_customers(tables, AS_OF), duck, sql(rfm.TOP_RFM_CUSTOMERS_SQL), ordered=True)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_segment_summary(which, tables, odd_tables, duck, duck_odd):
    t, con = (tables, duck) if which == "sf" else (odd_tables, duck_odd)
    rows = assert_same_rows(rfm.rfm_segment_summary(t, AS_OF), con, sql(rfm.RFM_SEGMENT_SUMMARY_SQL))
    persons = rfm.rfm_values(t, AS_OF).count()
    assert sum(r[1] for r in rows) == persons


def test_segments_and_grid(tables, duck):
    assert_same_rows(rfm.rfm_segments(tables, AS_OF), duck, sql(rfm.RFM_SEGMENTS_SQL))
    assert_same_rows(rfm.rfm_score_grid(tables, AS_OF), duck, sql(rfm.RFM_SCORE_GRID_SQL))
