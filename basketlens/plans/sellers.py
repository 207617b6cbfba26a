"""Seller scorecard: how each seller's delivered orders fare.

Per seller over lines of delivered current orders with a person: lines,
revenue, distinct buyers, orders, the share of fully dated orders delivered
after the promise, and the mean review score of reviews on those orders (an
order with several sellers counts for each).  Distinct buyers are counted in
two steps, (seller, person) first, so a seller holding a large share of all
lines is spread over tasks before the per-seller aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from basketlens.functions.rounding import half_up_percent, half_up_ratio
from basketlens.functions.rounding import sql_half_up_ratio as _r
from basketlens.plans.churn import delivery_delta
from basketlens.plans.orders import (
    DELIVERED_ORDERS_CTE,
    current_of,
    order_lines,
    review_rows,
    with_person,
)
from basketlens.sources.tables import Tables

MONEY = DecimalType(38, 2)


def seller_scorecard(t: Tables) -> DataFrame:
    """Lines, revenue, buyers, orders, late share and mean review score per seller."""
    orders = with_person(current_of(t), t.customers).withColumn(
        "_late", F.when(F.col("order_delivered_customer_date").isNotNull()
                        & F.col("order_estimated_delivery_date").isNotNull(),
                        (delivery_delta() > 0).cast("int")))
    lines = order_lines(t.purchase_items).select("order_id", "seller_id", "order_value")
    per_seller_order = (
        lines.join(orders.select("order_id", "customer_unique_id", "_late"), "order_id")
        .groupBy("seller_id", "order_id", "customer_unique_id", "_late")
        .agg(F.count(F.lit(1)).alias("_lines"), F.sum("order_value").alias("_value"))
    )
    scores = (review_rows(t.reviews).where(F.col("review_score").isNotNull())
              .groupBy("order_id").agg(F.count(F.lit(1)).alias("_n"), F.sum("review_score").alias("_s")))
    per_buyer = (
        per_seller_order.join(scores, "order_id", "left")
        .groupBy("seller_id", "customer_unique_id")
        .agg(F.sum("_lines").alias("_lines"), F.sum("_value").alias("_value"),
             F.count(F.lit(1)).alias("_orders"), F.count("_late").alias("_dated"),
             F.sum("_late").alias("_late"), F.sum("_n").alias("_n"), F.sum("_s").alias("_s"))
    )
    return (
        per_buyer.groupBy("seller_id")
        .agg(F.sum("_lines").alias("lines"), F.sum("_value").cast(MONEY).alias("revenue"),
             F.count(F.lit(1)).alias("customers"), F.sum("_orders").alias("orders"),
             F.sum("_dated").alias("_dated"), F.sum("_late").alias("_late"),
             F.sum("_n").alias("_n"), F.sum("_s").alias("_s"))
        .select("seller_id", "lines", "revenue", "customers", "orders",
                half_up_percent(F.col("_late"), F.col("_dated")).alias("late_pct"),
                F.coalesce(F.col("_n"), F.lit(0)).alias("scored_reviews"),
                half_up_ratio(F.col("_s"), F.col("_n"), 2).alias("avg_review_score"))
    )


SELLER_SCORECARD_SQL = "WITH " + DELIVERED_ORDERS_CTE + """,
lines AS (SELECT DISTINCT * FROM purchase_items),
so AS (
    SELECT l.seller_id, d.order_id, d.customer_unique_id, count(*) AS n_lines,
           sum(l.price + l.freight_value) AS value,
           CASE WHEN d.order_delivered_customer_date IS NOT NULL AND d.order_estimated_delivery_date IS NOT NULL
                THEN CASE WHEN date_diff('day', CAST(d.order_estimated_delivery_date AS DATE),
                                         CAST(d.order_delivered_customer_date AS DATE)) > 0 THEN 1 ELSE 0 END
           END AS late
    FROM lines l JOIN dlv d ON d.order_id = l.order_id
    GROUP BY 1, 2, 3, 6
),
rv AS (
    SELECT order_id, count(*) AS n, sum(review_score) AS s
    FROM (SELECT DISTINCT * FROM reviews) WHERE review_score IS NOT NULL GROUP BY 1
),
g AS (
    SELECT so.seller_id, sum(n_lines) AS lines, CAST(sum(value) AS DECIMAL(38,2)) AS revenue,
           count(DISTINCT customer_unique_id) AS customers, count(*) AS orders,
           count(late) AS dated, sum(late) AS late, sum(rv.n) AS n, sum(rv.s) AS s
    FROM so LEFT JOIN rv USING (order_id) GROUP BY so.seller_id
)
SELECT seller_id, lines, revenue, customers, orders,
       """ + _r("late * 100", "dated", 2) + """ AS late_pct,
       coalesce(n, 0) AS scored_reviews,
       """ + _r("s", "n", 2) + """ AS avg_review_score
FROM g"""
