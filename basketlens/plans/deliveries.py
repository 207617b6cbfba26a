"""Late and overdue deliveries: who caused them, and whom to help first."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from basketlens.functions.rounding import half_up_percent, half_up_ratio, sql_half_up_ratio
from basketlens.functions.text import norm_state
from basketlens.plans.churn import delivery_delta
from basketlens.plans.orders import CURRENT_ORDERS_CTE, current_of, delivered_current_orders, order_totals
from basketlens.plans.rfm import PERSON
from basketlens.plans.summary import RFM_DELIVERY_VALUES_CTE
from basketlens.sources.tables import Tables

OPEN = ("created", "approved", "invoiced", "processing", "shipped")


def late_delivery_causes(t: Tables) -> DataFrame:
    """Late orders of each customer state by who caused the delay.

    ``seller``: handed to the carrier after the day by which some line had to be
    shipped; ``carrier``: handed over in time; ``unknown``: without a hand-over
    date or without lines.
    """
    late = delivered_current_orders(t).withColumn("_delta", delivery_delta()).where("_delta > 0")
    # the earliest limit decides; lines are reduced to it before the join
    limits = t.purchase_items.groupBy("order_id").agg(F.min("shipping_limit_date").alias("_limit"))
    handed = F.to_date("order_delivered_carrier_date")
    cause = (F.when(handed.isNull() | F.col("_limit").isNull(), "unknown")
             .when(handed > F.to_date("_limit"), "seller").otherwise("carrier"))
    grouped = (
        late.join(limits, "order_id", "left")
        .join(t.customers.select("customer_id", norm_state().alias("customer_state")), "customer_id")
        .groupBy("customer_state", cause.alias("cause"))
        .agg(F.count("*").alias("late_orders"), F.sum("_delta").alias("_days"))
    )
    of_state = F.sum("late_orders").over(Window.partitionBy("customer_state"))
    return grouped.select(
        "customer_state", "cause", "late_orders", half_up_percent(F.col("late_orders"), of_state, 2).alias("pct_of_state"),
        half_up_ratio(F.col("_days"), F.col("late_orders"), 1).alias("avg_days_late"))


def overdue_open_orders(t: Tables, summary: DataFrame, as_of: date) -> DataFrame:
    """Undelivered orders past their promised date, with their value and the buyer's segment in ``summary``."""
    overdue = F.datediff(F.lit(as_of), F.to_date("order_estimated_delivery_date"))
    orders = current_of(t).where(
        F.col("order_status").isin(*OPEN) & F.col("order_delivered_customer_date").isNull() & (overdue > 0)
    ).select("order_id", "customer_id", "order_status", overdue.alias("days_overdue"))
    return (
        orders.join(order_totals(t.purchase_items), "order_id", "left")
        .join(t.customers.select("customer_id", PERSON), "customer_id", "left")
        .join(summary.select(PERSON, "rfm_segment"), PERSON, "left")
        .select("order_id", PERSON, "order_status", "days_overdue",
                F.col("order_total").cast(DecimalType(38, 2)).alias("order_value"), "rfm_segment")
    )


# Reference SQL (DuckDB).

LATE_DELIVERY_CAUSES_SQL = "WITH " + CURRENT_ORDERS_CTE + """,
late AS (
    SELECT upper(trim(c.customer_state)) AS customer_state,
           date_diff('day', CAST(o.order_estimated_delivery_date AS DATE), CAST(o.order_delivered_customer_date AS DATE)) AS days,
           CASE WHEN o.order_delivered_carrier_date IS NULL
                     OR NOT EXISTS (SELECT 1 FROM purchase_items i WHERE i.order_id = o.order_id) THEN 'unknown'
                WHEN EXISTS (SELECT 1 FROM purchase_items i WHERE i.order_id = o.order_id
                             AND CAST(o.order_delivered_carrier_date AS DATE) > CAST(i.shipping_limit_date AS DATE)) THEN 'seller'
                ELSE 'carrier' END AS cause
    FROM cur o JOIN customers c ON c.customer_id = o.customer_id WHERE o.order_status = 'delivered'
),
grouped AS (
    SELECT customer_state, cause, count(*) AS late_orders, sum(days) AS days
    FROM late WHERE days > 0 GROUP BY customer_state, cause
)
SELECT customer_state, cause, late_orders,
       """ + sql_half_up_ratio("100 * late_orders", "sum(late_orders) OVER (PARTITION BY customer_state)", 2) + """,
       """ + sql_half_up_ratio("days", "late_orders", 1) + """
FROM grouped"""

OVERDUE_OPEN_ORDERS_SQL = "WITH " + RFM_DELIVERY_VALUES_CTE + """
SELECT o.order_id, c.customer_unique_id, o.order_status,
       CAST(date_diff('day', CAST(o.order_estimated_delivery_date AS DATE), DATE '{as_of}') AS INTEGER) AS days_overdue,
       (SELECT CAST(sum(l.price + l.freight_value) AS DECIMAL(38,2)) FROM lines l WHERE l.order_id = o.order_id) AS order_value,
       s.rfm_segment
FROM cur o LEFT JOIN customers c ON c.customer_id = o.customer_id
LEFT JOIN summ s ON s.customer_unique_id = c.customer_unique_id
WHERE o.order_status IN ('created', 'approved', 'invoiced', 'processing', 'shipped')
  AND o.order_delivered_customer_date IS NULL
  AND CAST(o.order_estimated_delivery_date AS DATE) < DATE '{as_of}'"""
