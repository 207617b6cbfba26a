"""Base stages: current orders, delivered orders, lines and daily spend."""

from __future__ import annotations

import pytest

from basketlens.plans import orders
from conftest import assert_same_rows

STAGES = [
    ("delivered_orders", orders.DELIVERED_ORDERS_SQL),
    ("delivered_order_lines", orders.DELIVERED_ORDER_LINES_SQL),
    ("daily_customer_spend", orders.DAILY_CUSTOMER_SPEND_SQL),
]


@pytest.mark.parametrize("which", ["sf", "odd"])
@pytest.mark.parametrize("name,sql", STAGES, ids=[s[0] for s in STAGES])
def test_stage(name, sql, which, tables, odd_tables, duck, duck_odd):
    t, con = (tables, duck) if which == "sf" else (odd_tables, duck_odd)
    assert_same_rows(getattr(orders, name)(t), con, sql)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_current_orders(which, tables, odd_tables, duck, duck_odd):
    t, con = (tables, duck) if which == "sf" else (odd_tables, duck_odd)
    assert_same_rows(orders.current_orders(t.purchases), con, orders.CURRENT_ORDERS_SQL)


def test_line_keys_unique(tables):
    lines = orders.delivered_order_lines(tables)
    assert lines.count() == lines.select("order_id", "order_item_id").distinct().count()
