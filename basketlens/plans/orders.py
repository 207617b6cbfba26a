"""Order-level base stages shared by every behavioural analysis.

* current orders: each order's latest exported row, status normalised;
* delivered orders resolved to the person (``customer_unique_id``) behind the
  order's customer record;
* order lines with exact copies once, valued at price plus freight;
* spend per person and purchase day.

Persons are the customer_unique_id of the order's customers row; orders whose
record is missing or has no person are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from basketlens.functions.text import norm_status
from basketlens.operators.current import LINE_KEY, distinct_by_digest, latest_version, once_per_key
from basketlens.sources.tables import Tables

DELIVERED = "delivered"
LINE_VALUE = DecimalType(14, 2)

ORDER_TIMES = (
    "order_purchase_timestamp",
    "order_estimated_delivery_date",
    "order_delivered_customer_date",
)


def current_orders(purchases: DataFrame) -> DataFrame:
    """Each order's row with the latest ``exported_at``, status trimmed and lower-cased."""
    latest = latest_version(purchases, "order_id", "exported_at")
    return latest.withColumn("order_status", norm_status("order_status"))


def current_of(t: Tables) -> DataFrame:
    """The bundle's current orders: the materialised ones when present, else resolved now."""
    return t.current if t.current is not None else current_orders(t.purchases)


def persons(customers: DataFrame) -> DataFrame:
    """Customer records that carry a person: ``customer_id -> customer_unique_id``."""
    return (
        customers.where(F.col("customer_unique_id").isNotNull() & F.col("customer_id").isNotNull())
        .select("customer_id", "customer_unique_id")
    )


def delivered_current_orders(t: Tables, status: str = DELIVERED) -> DataFrame:
    """Current orders whose normalised status is ``status`` (no person needed)."""
    return current_of(t).where(F.col("order_status") == F.lit(status))


def attach_person(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Resolve order-keyed rows to their person; rows whose record has no person
    are left out.  Adds the purchase day."""
    return (
        orders.join(persons(customers), "customer_id", "inner")
        .withColumn("order_day", F.to_date("order_purchase_timestamp"))
    )


def _of_status(current: DataFrame, status: str, purchased_before) -> DataFrame:
    orders = current.where(F.col("order_status") == F.lit(status)).select(
        "order_id", "customer_id", *ORDER_TIMES
    )
    if purchased_before is not None:
        orders = orders.where(F.col("order_purchase_timestamp") < F.lit(purchased_before))
    return orders


def with_person(current: DataFrame, customers: DataFrame, status: str = DELIVERED,
                purchased_before=None) -> DataFrame:
    """Current orders of ``status`` resolved to their person, with the purchase day."""
    return attach_person(_of_status(current, status, purchased_before), customers)


def delivered_with_totals(t: Tables) -> DataFrame:
    """Delivered current orders with their person, purchase day, total value and line
    count, which is null for an order without lines: what most analyses start from."""
    orders = _of_status(current_of(t), DELIVERED, None)
    return attach_person(orders.join(order_totals(t.purchase_items), "order_id", "left"), t.customers)


def _stored(t: Tables, status: str, purchased_before) -> DataFrame | None:
    """The bundle's delivered orders, if they are written out and wanted."""
    if t.delivered is None or status != DELIVERED:
        return None
    if purchased_before is None:
        return t.delivered
    return t.delivered.where(F.col("order_purchase_timestamp") < F.lit(purchased_before))


def delivered_orders_wide(t: Tables, status: str = DELIVERED,
                          purchased_before=None) -> DataFrame:
    """Delivered current orders with a person, keeping the customer record id.

    ``purchased_before`` (a date) keeps only orders placed before that day; the
    current state of each order is still decided over all its exports.
    """
    stored = _stored(t, status, purchased_before)
    if stored is not None:
        return stored.drop("order_total", "line_count")
    return with_person(current_of(t), t.customers, status, purchased_before)


def delivered_orders(t: Tables, status: str = DELIVERED) -> DataFrame:
    """Delivered orders resolved to the person who placed them.

    One row per delivered current order with a person: the person, the order,
    its purchase day (null when the timestamp is) and its three timestamps.
    """
    return delivered_orders_wide(t, status).select(
        "customer_unique_id", "order_id", "order_day", *ORDER_TIMES
    )


def order_lines(purchase_items: DataFrame) -> DataFrame:
    """Order lines with exact copies once, valued at ``price + freight_value``.

    A null price or freight voids the line's value.  Lines are clustered by
    order, so the copy removal and the join with current orders (which are
    clustered by order too) need no further shuffle.
    """
    lines = once_per_key(purchase_items.repartition("order_id"), *LINE_KEY)
    return lines.withColumn(
        "order_value", (F.col("price") + F.col("freight_value")).cast(LINE_VALUE)
    )


def order_totals(purchase_items: DataFrame) -> DataFrame:
    """Per order with lines: the sum of line values (null when all are null) and
    the number of lines.  Computed on the order clustering, before any join."""
    return order_lines(purchase_items).groupBy("order_id").agg(
        F.sum("order_value").alias("order_total"),
        F.count(F.lit(1)).alias("line_count"),
    )


def lines_of(orders: DataFrame, purchase_items: DataFrame) -> DataFrame:
    """The valued lines of ``orders`` (an order without lines gives no row)."""
    lines = order_lines(purchase_items).select("order_id", "order_item_id", "product_id", "order_value")
    return orders.join(lines, "order_id", "inner")


def totals_of(orders: DataFrame, purchase_items: DataFrame) -> DataFrame:
    """``orders`` that have lines, with their total and line count."""
    return orders.join(order_totals(purchase_items), "order_id", "inner")


def delivered_order_lines_wide(t: Tables, status: str = DELIVERED,
                               purchased_before=None) -> DataFrame:
    """Lines of delivered current orders with a person, with the order's columns.

    Lines meet the orders on the shared order clustering first; only then are
    the joined rows resolved to persons.
    """
    stored = _stored(t, status, purchased_before)
    if stored is not None:
        return lines_of(stored.drop("order_total", "line_count"), t.purchase_items)
    orders = _of_status(current_of(t), status, purchased_before)
    return attach_person(lines_of(orders, t.purchase_items), t.customers)


def delivered_order_lines(t: Tables, status: str = DELIVERED) -> DataFrame:
    """One row per line of each delivered order with its person and line value."""
    return delivered_order_lines_wide(t, status).select(
        "customer_unique_id", "order_id", "order_item_id", "product_id",
        "order_purchase_timestamp", "order_day", "order_value",
    )


def delivered_order_totals_wide(t: Tables, status: str = DELIVERED,
                                purchased_before=None) -> DataFrame:
    """Delivered current orders with a person and at least one line, with the
    order's total value and line count (lines collapse before any join)."""
    stored = _stored(t, status, purchased_before)
    if stored is not None:
        return stored.where(F.col("line_count").isNotNull())
    orders = _of_status(current_of(t), status, purchased_before)
    return attach_person(totals_of(orders, t.purchase_items), t.customers)


REVIEW_TEXTS = ("review_comment_title", "review_comment_message")


def review_rows(reviews: DataFrame) -> DataFrame:
    """Reviews with exact copies once, without the comment texts."""
    return distinct_by_digest(reviews, REVIEW_TEXTS)


def daily_customer_spend(t: Tables, status: str = DELIVERED) -> DataFrame:
    """Spend per person and purchase day; several orders on one day are one occasion.

    A null day forms its own row; spend sums non-null line values and is null
    when all are null.
    """
    return (
        delivered_order_totals_wide(t, status)
        .groupBy("customer_unique_id", "order_day")
        .agg(F.sum("order_total").cast(DecimalType(38, 2)).alias("daily_spend"))
    )


# Reference SQL (DuckDB, over views named like the tables) for the base stages.
# Analyses compose these common table expressions with their own final query.
CURRENT_ORDERS_CTE = """cur AS (
    SELECT * REPLACE (lower(trim(order_status)) AS order_status)
    FROM purchases
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC) = 1
)"""

DELIVERED_ORDERS_CTE = CURRENT_ORDERS_CTE + """,
dlv AS (
    SELECT c.customer_unique_id, o.order_id, o.customer_id,
           CAST(o.order_purchase_timestamp AS DATE) AS order_day,
           o.order_purchase_timestamp, o.order_estimated_delivery_date,
           o.order_delivered_customer_date
    FROM cur o JOIN customers c ON c.customer_id = o.customer_id
    WHERE o.order_status = 'delivered' AND c.customer_unique_id IS NOT NULL
)"""

LINES_CTE = """lines AS (
    SELECT DISTINCT * FROM purchase_items
)"""

DELIVERED_LINES_CTE = DELIVERED_ORDERS_CTE + ",\n" + LINES_CTE + """,
dl AS (
    SELECT d.*, l.order_item_id, l.product_id,
           CAST(l.price + l.freight_value AS DECIMAL(14,2)) AS order_value
    FROM dlv d JOIN lines l ON l.order_id = d.order_id
)"""

DELIVERED_ORDERS_SQL = "WITH " + DELIVERED_ORDERS_CTE + """
SELECT customer_unique_id, order_id, order_day, order_purchase_timestamp,
       order_estimated_delivery_date, order_delivered_customer_date
FROM dlv"""

DELIVERED_ORDER_LINES_SQL = "WITH " + DELIVERED_LINES_CTE + """
SELECT customer_unique_id, order_id, order_item_id, product_id,
       order_purchase_timestamp, order_day, order_value
FROM dl"""

DAILY_CUSTOMER_SPEND_SQL = "WITH " + DELIVERED_LINES_CTE + """
SELECT customer_unique_id, order_day, CAST(sum(order_value) AS DECIMAL(38,2)) AS daily_spend
FROM dl GROUP BY customer_unique_id, order_day"""

CURRENT_ORDERS_SQL = "WITH " + CURRENT_ORDERS_CTE + "\nSELECT * FROM cur"
