"""Normalisation of the noisy text keys in the exports.

Statuses and categories differ in case and surrounding spaces; states in
case and spaces too.  Comparisons go through these helpers so that noise never
splits a group.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def norm_status(col: Column | str = "order_status") -> Column:
    """Order status trimmed and lower-cased."""
    return F.lower(F.trim(_c(col)))


def norm_category(col: Column | str = "product_category_name") -> Column:
    """Product category trimmed and lower-cased."""
    return F.lower(F.trim(_c(col)))


def norm_state(col: Column | str = "customer_state") -> Column:
    """Customer state trimmed and upper-cased."""
    return F.upper(F.trim(_c(col)))


def is_delivered(col: Column | str = "order_status", status: str = "delivered") -> Column:
    """True where the normalised status equals ``status``."""
    return norm_status(col) == F.lit(status)
