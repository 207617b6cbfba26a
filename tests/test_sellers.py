"""Seller scorecard against DuckDB."""

from __future__ import annotations

import pytest

from basketlens.plans import sellers
from conftest import assert_same_rows


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_seller_scorecard(which, tables, odd_tables, duck, duck_odd):
    t, con = (tables, duck) if which == "sf" else (odd_tables, duck_odd)
    assert_same_rows(sellers.seller_scorecard(t), con, sellers.SELLER_SCORECARD_SQL)
