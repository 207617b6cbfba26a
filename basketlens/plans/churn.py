"""Churn analyses: recency, churn status, category churn and delivery delay.

A person is churned when their last delivered purchase lies more than 180
days before the as-of date.  The as-of date only enters day differences; later
purchases give negative recency and count as active.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.rounding import half_up_mean, half_up_percent, half_up_ratio, sql_half_up_ratio
from basketlens.functions.rules import churn_status, delivery_bucket, is_churned
from basketlens.functions.text import norm_category
from basketlens.operators.shares import with_share
from basketlens.operators.topk import top_k
from basketlens.functions.text import norm_state
from basketlens.plans.orders import (
    DELIVERED_LINES_CTE,
    DELIVERED_ORDERS_CTE,
    delivered_order_lines_wide,
    delivered_orders,
    delivered_orders_wide,
)
from basketlens.sources.tables import Tables


def _days_to(as_of: date, col: str) -> F.Column:
    return F.datediff(F.lit(as_of), F.col(col))


def customer_recency(t: Tables, as_of: date) -> DataFrame:
    """Per person: last delivered purchase date, dated delivered orders, recency.

    Orders need no lines.  ``recency_days`` counts days from the last purchase
    date to ``as_of`` (negative if later, null when no order is dated).
    """
    return (
        delivered_orders(t)
        .groupBy("customer_unique_id")
        .agg(
            F.max("order_day").alias("last_order_date"),
            F.count("order_purchase_timestamp").alias("total_orders"),
        )
        .withColumn("recency_days", _days_to(as_of, "last_order_date"))
    )


def churn_flags(t: Tables, as_of: date) -> DataFrame:
    """Customer recency plus a three-way churn status and a 0/1 churn flag.

    Over 180 days Churned, 90 to 180 At Risk, otherwise (null included) Active.
    """
    return (
        customer_recency(t, as_of)
        .withColumn("churn_status", churn_status("recency_days", decorated=True, at_risk_from=90))
        .withColumn("is_churned", is_churned("recency_days"))
    )


def longest_idle_customers(t: Tables, as_of: date, limit: int | None = 20) -> DataFrame:
    """The persons idle longest since their last delivered purchase.

    Greatest recency first, null recency last, ties by ascending person.
    """
    return top_k(
        churn_flags(t, as_of), limit,
        [F.col("recency_days").desc_nulls_last(), F.col("customer_unique_id").asc()],
    )


def churn_summary(t: Tables, as_of: date) -> DataFrame:
    """Number and share of persons per churn status; counts add up to all persons."""
    grouped = churn_flags(t, as_of).groupBy("churn_status").agg(
        F.count(F.lit(1)).alias("customer_count")
    )
    return with_share(grouped, "customer_count", "pct_of_customers")


def _state_of_latest_order() -> F.Column:
    """Aggregate: state of the record behind the person's latest delivered order.

    Latest by purchase timestamp, null timestamps last, ties by greatest order id.
    """
    latest = F.max(F.struct(
        F.col("order_purchase_timestamp").isNotNull().alias("dated"),
        F.col("order_purchase_timestamp").alias("ts"),
        F.col("order_id").alias("oid"),
        norm_state("customer_state").alias("state"),
    ))
    return latest.getField("state")


def _delivered_orders_with_state(t: Tables) -> DataFrame:
    records = t.customers.select("customer_id", "customer_state")
    return delivered_orders_wide(t).join(records, "customer_id", "left")


def person_state(t: Tables) -> DataFrame:
    """Per person with a delivered order: the state of their latest order's record."""
    return (
        _delivered_orders_with_state(t)
        .groupBy("customer_unique_id")
        .agg(_state_of_latest_order().alias("customer_state"))
    )


def churn_by_state(t: Tables, as_of: date) -> DataFrame:
    """Persons, churned persons and churn rate per state (null state its own row).

    Recency and state come out of one per-person aggregate, so no person-level
    join is needed.
    """
    per_person = (
        _delivered_orders_with_state(t)
        .groupBy("customer_unique_id")
        .agg(F.max("order_day").alias("last_order_date"),
             _state_of_latest_order().alias("customer_state"))
        .withColumn("is_churned", is_churned(_days_to(as_of, "last_order_date")))
    )
    return (
        per_person.groupBy("customer_state")
        .agg(F.count(F.lit(1)).alias("total_customers"),
             F.sum("is_churned").alias("churned_customers"))
        .withColumn("churn_rate_pct",
                    half_up_percent(F.col("churned_customers"), F.col("total_customers")))
    )


def customer_category_recency(t: Tables, as_of: date) -> DataFrame:
    """Per person and category: last delivered purchase date there and days since.

    Lines whose product is unknown or has no category are left out.
    """
    products = (
        t.products.select("product_id", norm_category("product_category_name").alias("product_category_name"))
        .where(F.col("product_category_name").isNotNull())
    )
    return (
        delivered_order_lines_wide(t)
        .join(products, "product_id", "inner")
        .groupBy("customer_unique_id", "product_category_name")
        .agg(F.max("order_day").alias("last_order_date"))
        .withColumn("recency_days", _days_to(as_of, "last_order_date"))
    )


def churn_by_category(t: Tables, as_of: date, min_customers: int = 100) -> DataFrame:
    """Per category with at least ``min_customers`` buyers: buyers, those idle there
    over 180 days, and the rate.  A person counts once in each category bought."""
    return (
        customer_category_recency(t, as_of)
        .groupBy("product_category_name")
        .agg(F.count(F.lit(1)).alias("total_customers"),
             F.count_if(F.col("recency_days") > 180).alias("churned_customers"))
        .where(F.col("total_customers") >= min_customers)
        .withColumn("churn_rate_pct",
                    half_up_percent(F.col("churned_customers"), F.col("total_customers")))
    )


def top_churn_categories(t: Tables, as_of: date, min_customers: int = 100,
                         limit: int | None = 15) -> DataFrame:
    """The categories with the highest churn rate, ties by category name."""
    return top_k(churn_by_category(t, as_of, min_customers), limit, [
        F.col("churn_rate_pct").desc_nulls_last(), F.col("product_category_name").asc(),
    ])


def _fully_dated(df: DataFrame) -> DataFrame:
    return df.where(F.col("order_delivered_customer_date").isNotNull()
                    & F.col("order_estimated_delivery_date").isNotNull())


def delivery_delta() -> F.Column:
    """Calendar days from the promised to the actual delivery date (negative if early)."""
    return F.datediff(F.to_date("order_delivered_customer_date"),
                      F.to_date("order_estimated_delivery_date"))


def customer_delivery_profile(t: Tables, as_of: date) -> DataFrame:
    """Per person over delivered orders with both delivery dates: recency, mean
    delay (over orders), late deliveries, orders and churn flag."""
    return (
        _fully_dated(delivered_orders(t))
        .withColumn("_delta", delivery_delta())
        .groupBy("customer_unique_id")
        .agg(
            F.max("order_day").alias("last_order_date"),
            F.sum("_delta").alias("_delta_sum"),
            F.count_if(F.col("_delta") > 0).alias("late_deliveries"),
            F.count(F.lit(1)).alias("total_orders"),
        )
        .select(
            "customer_unique_id", "last_order_date",
            _days_to(as_of, "last_order_date").alias("recency_days"),
            half_up_ratio(F.col("_delta_sum"), F.col("total_orders"), 1).alias("avg_delivery_delta"),
            "late_deliveries", "total_orders",
            is_churned(_days_to(as_of, "last_order_date")).alias("is_churned"),
        )
    )


def delivery_delay_vs_churn(t: Tables, as_of: date) -> DataFrame:
    """Churn rate, mean lateness and mean recency per average-lateness bucket."""
    profile = customer_delivery_profile(t, as_of).withColumn(
        "delivery_bucket", delivery_bucket("avg_delivery_delta", decorated=True)
    )
    return profile.groupBy("delivery_bucket").agg(
        F.count(F.lit(1)).alias("customer_count"),
        half_up_percent(F.sum("is_churned"), F.count(F.lit(1))).alias("churn_rate_pct"),
        half_up_mean(F.sum("avg_delivery_delta"), F.count("avg_delivery_delta"), 1, 1).alias("avg_days_late"),
        half_up_ratio(F.sum("recency_days"), F.count("recency_days"), 0).alias("avg_recency_days"),
    )


def late_delivery_impacted_customers(t: Tables, as_of: date, min_days_late: int = 8) -> DataFrame:
    """Persons with at least one delivery ``min_days_late`` or more days after the promise.

    Recency comes from the person's latest delivered purchase of any kind.
    """
    orders = delivered_orders(t).withColumn(
        "_delta",
        F.when(F.col("order_delivered_customer_date").isNotNull()
               & F.col("order_estimated_delivery_date").isNotNull(), delivery_delta()),
    )
    return (
        orders.groupBy("customer_unique_id")
        .agg(
            F.count_if(F.col("_delta") >= min_days_late).alias("late_orders"),
            F.max("_delta").alias("max_days_late"),
            F.max("order_day").alias("last_order_date"),
        )
        .where(F.col("late_orders") > 0)
        .select(
            "customer_unique_id", "late_orders", "max_days_late", "last_order_date",
            _days_to(as_of, "last_order_date").alias("recency_days"),
            is_churned(_days_to(as_of, "last_order_date")).alias("is_churned"),
        )
    )


def category_delivery_churn(t: Tables, as_of: date) -> DataFrame:
    """Category churn split by the buyer's average-lateness bucket.

    Persons without a delivery profile are left out.
    """
    buckets = customer_delivery_profile(t, as_of).select(
        "customer_unique_id", delivery_bucket("avg_delivery_delta", decorated=True).alias("delivery_bucket")
    )
    return (
        customer_category_recency(t, as_of)
        .join(buckets, "customer_unique_id", "inner")
        .groupBy("product_category_name", "delivery_bucket")
        .agg(F.count(F.lit(1)).alias("customer_count"),
             F.count_if(F.col("recency_days") > 180).alias("churned_customers"))
        .withColumn("churn_rate_pct",
                    half_up_percent(F.col("churned_customers"), F.col("customer_count")))
    )


CUSTOMER_RECENCY_CTE = DELIVERED_ORDERS_CTE + """,
rec AS (
    SELECT customer_unique_id, max(order_day) AS last_order_date,
           count(order_purchase_timestamp) AS total_orders,
           CAST(date_diff('day', max(order_day), DATE '{as_of}') AS INTEGER) AS recency_days
    FROM dlv GROUP BY customer_unique_id
),
flags AS (
    SELECT *,
           CASE WHEN recency_days > 180 THEN '🔴 Churned'
                WHEN recency_days BETWEEN 90 AND 180 THEN '🟡 At Risk'
                ELSE '🟢 Active' END AS churn_status,
           CASE WHEN recency_days > 180 THEN 1 ELSE 0 END AS is_churned
    FROM rec
)"""

CUSTOMER_RECENCY_SQL = "WITH " + CUSTOMER_RECENCY_CTE + "\nSELECT customer_unique_id, last_order_date, total_orders, recency_days FROM rec"

CHURN_FLAGS_SQL = "WITH " + CUSTOMER_RECENCY_CTE + "\nSELECT * FROM flags"

LONGEST_IDLE_CUSTOMERS_SQL = "WITH " + CUSTOMER_RECENCY_CTE + """
SELECT * FROM flags ORDER BY recency_days DESC NULLS LAST, customer_unique_id LIMIT 20"""

CHURN_SUMMARY_SQL = "WITH " + CUSTOMER_RECENCY_CTE + """,
g AS (SELECT churn_status, count(*) AS customer_count FROM flags GROUP BY churn_status)
SELECT churn_status, customer_count,
       """ + sql_half_up_ratio("customer_count * 100", "sum(customer_count) OVER ()", 2) + """ AS pct_of_customers
FROM g"""


PERSON_STATE_CTE = """st AS (
    SELECT d.customer_unique_id,
           arg_max_null(upper(trim(c2.customer_state)),
                   (d.order_purchase_timestamp IS NOT NULL, d.order_purchase_timestamp, d.order_id)) AS customer_state
    FROM dlv d LEFT JOIN customers c2 ON c2.customer_id = d.customer_id
    GROUP BY d.customer_unique_id
)"""

CHURN_BY_STATE_SQL = "WITH " + CUSTOMER_RECENCY_CTE + ",\n" + PERSON_STATE_CTE + """,
g AS (
    SELECT st.customer_state, count(*) AS total_customers, sum(f.is_churned) AS churned_customers
    FROM flags f JOIN st USING (customer_unique_id) GROUP BY st.customer_state
)
SELECT customer_state, total_customers, churned_customers,
       """ + sql_half_up_ratio("churned_customers * 100", "total_customers", 2) + """ AS churn_rate_pct
FROM g"""

CATEGORY_RECENCY_CTE = DELIVERED_LINES_CTE + """,
ccr AS (
    SELECT dl.customer_unique_id, lower(trim(p.product_category_name)) AS product_category_name,
           max(dl.order_day) AS last_order_date,
           CAST(date_diff('day', max(dl.order_day), DATE '{as_of}') AS INTEGER) AS recency_days
    FROM dl JOIN products p ON p.product_id = dl.product_id
    WHERE p.product_category_name IS NOT NULL
    GROUP BY 1, 2
),
cbc AS (
    SELECT product_category_name, count(*) AS total_customers,
           count(*) FILTER (WHERE recency_days > 180) AS churned_customers
    FROM ccr GROUP BY product_category_name
)"""

CUSTOMER_CATEGORY_RECENCY_SQL = "WITH " + CATEGORY_RECENCY_CTE + "\nSELECT * FROM ccr"

CHURN_BY_CATEGORY_SQL = "WITH " + CATEGORY_RECENCY_CTE + """
SELECT product_category_name, total_customers, churned_customers,
       """ + sql_half_up_ratio("churned_customers * 100", "total_customers", 2) + """ AS churn_rate_pct
FROM cbc WHERE total_customers >= 100"""

TOP_CHURN_CATEGORIES_SQL = CHURN_BY_CATEGORY_SQL + """
ORDER BY churn_rate_pct DESC NULLS LAST, product_category_name LIMIT 15"""

DELIVERY_PROFILE_CTE = DELIVERED_ORDERS_CTE + """,
dd AS (
    SELECT *, date_diff('day', CAST(order_estimated_delivery_date AS DATE),
                        CAST(order_delivered_customer_date AS DATE)) AS delta
    FROM dlv
    WHERE order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
),
prof AS (
    SELECT customer_unique_id, max(order_day) AS last_order_date,
           CAST(date_diff('day', max(order_day), DATE '{as_of}') AS INTEGER) AS recency_days,
           """ + sql_half_up_ratio("sum(delta)", "count(*)", 1) + """ AS avg_delivery_delta,
           count(*) FILTER (WHERE delta > 0) AS late_deliveries,
           count(*) AS total_orders,
           CASE WHEN date_diff('day', max(order_day), DATE '{as_of}') > 180 THEN 1 ELSE 0 END AS is_churned
    FROM dd GROUP BY customer_unique_id
),
bk AS (
    SELECT *, CASE WHEN avg_delivery_delta <= 0 THEN '✅ On Time or Early'
                   WHEN avg_delivery_delta <= 7 THEN '🟡 Slightly Late (1-7 days)'
                   WHEN avg_delivery_delta <= 14 THEN '🟠 Late (8-14 days)'
                   ELSE '🔴 Very Late (15+ days)' END AS delivery_bucket
    FROM prof
)"""

CUSTOMER_DELIVERY_PROFILE_SQL = "WITH " + DELIVERY_PROFILE_CTE + "\nSELECT * FROM prof"

DELIVERY_DELAY_VS_CHURN_SQL = "WITH " + DELIVERY_PROFILE_CTE + """
SELECT delivery_bucket, count(*) AS customer_count,
       """ + sql_half_up_ratio("sum(is_churned) * 100", "count(*)", 2) + """ AS churn_rate_pct,
       """ + sql_half_up_ratio("sum(CAST(avg_delivery_delta * 10 AS HUGEINT))", "count(avg_delivery_delta)", 1, 1) + """ AS avg_days_late,
       """ + sql_half_up_ratio("sum(recency_days)", "count(recency_days)", 0) + """ AS avg_recency_days
FROM bk GROUP BY delivery_bucket"""

LATE_DELIVERY_IMPACTED_CUSTOMERS_SQL = "WITH " + DELIVERED_ORDERS_CTE + """,
dd AS (
    SELECT *, CASE WHEN order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
                   THEN date_diff('day', CAST(order_estimated_delivery_date AS DATE),
                                  CAST(order_delivered_customer_date AS DATE)) END AS delta
    FROM dlv
),
g AS (
    SELECT customer_unique_id, count(*) FILTER (WHERE delta >= 8) AS late_orders,
           CAST(max(delta) AS INTEGER) AS max_days_late, max(order_day) AS last_order_date
    FROM dd GROUP BY customer_unique_id
)
SELECT customer_unique_id, late_orders, max_days_late, last_order_date,
       CAST(date_diff('day', last_order_date, DATE '{as_of}') AS INTEGER) AS recency_days,
       CASE WHEN date_diff('day', last_order_date, DATE '{as_of}') > 180 THEN 1 ELSE 0 END AS is_churned
FROM g WHERE late_orders > 0"""

CATEGORY_DELIVERY_CHURN_SQL = "WITH " + CATEGORY_RECENCY_CTE + """,
""" + DELIVERY_PROFILE_CTE.split("cur AS (", 1)[0] + DELIVERY_PROFILE_CTE[DELIVERY_PROFILE_CTE.index("dd AS ("):] + """,
g AS (
    SELECT ccr.product_category_name, bk.delivery_bucket, count(*) AS customer_count,
           count(*) FILTER (WHERE ccr.recency_days > 180) AS churned_customers
    FROM ccr JOIN bk USING (customer_unique_id)
    GROUP BY 1, 2
)
SELECT product_category_name, delivery_bucket, customer_count, churned_customers,
       """ + sql_half_up_ratio("churned_customers * 100", "customer_count", 2) + """ AS churn_rate_pct
FROM g"""
