"""Approximate reports checked against exact brute-force answers within their tolerances."""

from __future__ import annotations

from basketlens.config import REPORT_DATE
from basketlens.plans import estimates
from basketlens.plans.orders import DELIVERED_ORDERS_CTE, CURRENT_ORDERS_CTE, LINES_CTE
from basketlens.plans.rfm import RFM_VALUES_SQL


def test_buyers_by_month_within_two_percent(tables, duck):
    got = {r["month"]: (r["orders"], r["approx_customers"]) for r in estimates.approx_buyers_by_month(tables).collect()}
    exact = duck.execute("WITH " + DELIVERED_ORDERS_CTE + """
        SELECT date_trunc('month', order_purchase_timestamp)::DATE, count(*), count(DISTINCT customer_unique_id)
        FROM dlv WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1""").fetchall()
    assert set(got) == {m for m, _, _ in exact}
    for month, orders, persons in exact:
        assert got[month][0] == orders
        assert abs(got[month][1] - persons) <= 0.02 * persons


def test_monetary_cutoffs_rank_within_one_percent(tables, duck):
    values = sorted(v for (v,) in duck.execute(
        "SELECT monetary FROM (" + RFM_VALUES_SQL.replace("{as_of}", REPORT_DATE.isoformat())
        + ") WHERE monetary IS NOT NULL").fetchall())
    n = len(values)
    rows = estimates.approx_monetary_cutoffs(tables, REPORT_DATE).collect()
    assert sorted(r["q"] for r in rows) == [20, 40, 60, 80]
    for r in rows:
        lo = sum(1 for v in values if v < r["cutoff"])
        hi = sum(1 for v in values if v <= r["cutoff"])
        target = r["q"] / 100 * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_top_products_heavy_hitters(tables, duck):
    counts = dict(duck.execute("WITH " + CURRENT_ORDERS_CTE + ",\n" + LINES_CTE + """
        SELECT l.product_id, count(*) FROM cur o JOIN lines l ON l.order_id = o.order_id
        WHERE o.order_status = 'delivered' GROUP BY 1""").fetchall())
    total = sum(counts.values())
    got = {r["product_id"]: r["approx_lines"] for r in estimates.approx_top_products(tables).collect()}
    assert len(got) <= 20
    for product, n in counts.items():
        if n >= 0.01 * total:
            assert product in got
    for product, n in got.items():
        assert abs(n - counts[product]) <= 0.001 * total
        assert counts[product] >= 0.005 * total


def test_delay_percentiles_rank_tolerance(tables, duck):
    rows = duck.execute("WITH " + CURRENT_ORDERS_CTE + """
        SELECT upper(trim(c.customer_state)),
               date_diff('day', CAST(order_estimated_delivery_date AS DATE), CAST(order_delivered_customer_date AS DATE))
        FROM cur o JOIN customers c ON c.customer_id = o.customer_id
        WHERE o.order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
          AND order_estimated_delivery_date IS NOT NULL""").fetchall()
    by_state = {}
    for state, delta in rows:
        by_state.setdefault(state, []).append(delta)
    got = {r["customer_state"]: r for r in estimates.approx_delivery_delay_percentiles(tables).collect()}
    assert set(got) == set(by_state)
    for state, deltas in by_state.items():
        deltas.sort()
        n = len(deltas)
        r = got[state]
        assert r["orders"] == n
        for p, value in ((0.5, r["p50_delta"]), (0.9, r["p90_delta"])):
            lo = sum(1 for d in deltas if d < value)
            hi = sum(1 for d in deltas if d <= value)
            slack = max(1, 0.01 * n)
            assert lo - slack <= p * n <= hi + slack
