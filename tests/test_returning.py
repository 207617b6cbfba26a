"""Returning buyers and late deliveries against SQL, and small orders made up for the tests."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from basketlens.config import REPORT_DATE
from basketlens.plans import deliveries, returning
from basketlens.sources.schemas import SCHEMAS
from basketlens.sources.tables import Tables


def sql(text):
    return text.replace("{as_of}", REPORT_DATE.isoformat())


def shop(spark, orders):
    """Tables of made-up orders: person, state, purchase day, delivered day and promised day, all in 2022."""
    frames = {name: [] for name in SCHEMAS}
    for i, (person, state, bought, delivered, promised) in enumerate(orders):
        days = [datetime(2022, *day) if day else None for day in (bought, delivered, promised)]
        frames["customers"].append((f"c{i}", person, "01000", "town", state))
        frames["purchases"].append((f"o{i}", f"c{i}", "delivered", days[0], None, None, days[1], days[2], datetime(2023, 1, 1)))
    return Tables(**{name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in frames.items()})


def test_recent_buyers_count_while_they_are_observed(spark):
    t = shop(spark, [("a", "SP", (1, 1), None, None), ("a", "SP", (1, 11), None, None), ("b", "SP", (1, 1), None, None),
                     ("b", "SP", (1, 21), None, None), ("c", "SP", (1, 16), None, None), ("d", "SP", (1, 1), None, None)])
    curve = returning.repurchase_curve(t, date(2022, 1, 31)).orderBy("days_since_first").collect()
    assert [tuple(r) for r in curve] == [(10, 4, 1, 0.75), (20, 2, 1, 0.375)]      # c is seen for 15 days only


def test_peers_share_month_and_state(spark):
    late, punctual = ((3, 20), (3, 10)), ((3, 9), (3, 10))
    t = shop(spark, [
        ("late", "SP", (3, 1), *late), ("late", "SP", (4, 1), None, None), ("alone", "RJ", (3, 1), *late),
        ("x", " sp", (3, 2), *punctual), ("x", "SP", (5, 1), None, None), ("y", "SP", (3, 3), *punctual),
        ("z", None, (3, 3), *punctual)])
    found = {r[0]: tuple(r)[1:] for r in returning.late_first_delivery_effect(t, REPORT_DATE).collect()}
    assert found == {"Late (8-14 days)": (2, 1, 100.0, 50.0), "On Time or Early": (3, 3, pytest.approx(100 / 3), pytest.approx(100 / 3))}
    only_late = shop(spark, [("alone", "RJ", (3, 1), *late)])
    assert [tuple(r) for r in returning.late_first_delivery_effect(only_late, REPORT_DATE).collect()] == [
        ("Late (8-14 days)", 1, 0, None, None)]
