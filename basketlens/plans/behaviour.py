"""Customer behaviour: lifetime value, repeat purchases and review profile.

Per-person measures that need distinct orders are computed in two steps: a
collapse to one row per (person, order), which reuses the order-keyed
partitioning of the line join, and then a per-person aggregate that combines
map-side.  No per-person distinct count has to hold a hot person's orders in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from basketlens.functions.rounding import half_up_mean, half_up_percent, half_up_ratio
from basketlens.functions.rounding import sql_half_up_ratio as _r
from basketlens.functions.rounding import sql_units as _u
from basketlens.operators.sequence import sequence_within_groups
from basketlens.operators.shares import with_share
from basketlens.operators.topk import top_k
from basketlens.plans.orders import (
    DELIVERED_LINES_CTE,
    DELIVERED_ORDERS_CTE,
    delivered_order_totals_wide,
    delivered_orders,
    review_rows,
)
from basketlens.sources.tables import Tables

PERSON = "customer_unique_id"
MONEY = DecimalType(38, 2)


def customer_lifetime_metrics(t: Tables) -> DataFrame:
    """Per person: delivered orders with lines, spend (price plus freight), spend
    per order, first and last purchase and the days between them."""
    return (
        delivered_order_totals_wide(t)
        .groupBy(PERSON)
        .agg(F.count(F.lit(1)).alias("total_orders"),
             F.sum("order_total").alias("_spend"),
             F.min("order_purchase_timestamp").alias("first_order_date"),
             F.max("order_purchase_timestamp").alias("last_order_date"))
        .select(
            PERSON, "total_orders",
            F.col("_spend").cast(MONEY).alias("total_spend"),
            half_up_mean(F.col("_spend"), F.col("total_orders"), 2, 2).alias("avg_order_value"),
            "first_order_date", "last_order_date",
            F.datediff(F.to_date("last_order_date"), F.to_date("first_order_date"))
            .alias("customer_lifespan_days"),
        )
    )


def top_customers_by_spend(t: Tables, limit: int | None = 20) -> DataFrame:
    """The persons with the highest lifetime spend, null spend last, ties by id."""
    return top_k(customer_lifetime_metrics(t), limit,
                 [F.col("total_spend").desc_nulls_last(), F.col(PERSON).asc()])


def purchase_intervals(t: Tables) -> DataFrame:
    """Each repeat order of a person: its number, the previous order's time and
    the calendar days since it (0 for same-day orders).

    Orders are numbered per person by purchase time, then order id; first
    orders give no row.  Numbering is skew-safe (see ``sequence_within_groups``).
    """
    dated = (
        delivered_orders(t)
        .where(F.col("order_purchase_timestamp").isNotNull())
        .select(PERSON, "order_id", "order_purchase_timestamp")
    )
    seq = sequence_within_groups(
        dated, PERSON, ["order_purchase_timestamp", "order_id"],
        carry=["order_purchase_timestamp"], seq_col="order_rank",
    )
    return seq.where(F.col("order_rank") >= 2).select(
        PERSON, "order_id", "order_rank",
        F.col("order_purchase_timestamp").alias("order_date"),
        F.col("prev_order_purchase_timestamp").alias("prev_order_date"),
        F.datediff(F.to_date("order_purchase_timestamp"),
                   F.to_date("prev_order_purchase_timestamp")).alias("days_since_prev_order"),
    )


def interval_stats(intervals: DataFrame) -> DataFrame:
    """Per repeat buyer: gaps, their mean (whole days), least and greatest."""
    return (
        intervals.groupBy(PERSON)
        .agg(F.count(F.lit(1)).alias("repeat_purchase_count"),
             F.sum("days_since_prev_order").alias("_gap_sum"),
             F.min("days_since_prev_order").alias("min_days_between_orders"),
             F.max("days_since_prev_order").alias("max_days_between_orders"))
        .select(
            PERSON, "repeat_purchase_count",
            half_up_ratio(F.col("_gap_sum"), F.col("repeat_purchase_count"), 0)
            .alias("avg_days_between_orders"),
            "min_days_between_orders", "max_days_between_orders",
        )
    )


def purchase_interval_stats(t: Tables) -> DataFrame:
    """Per repeat buyer: number of gaps between orders and their mean, least and greatest."""
    return interval_stats(purchase_intervals(t))


def top_repeat_buyers(t: Tables, limit: int | None = 20) -> DataFrame:
    """The persons with the most repeat purchases, ties by id."""
    return top_k(purchase_interval_stats(t), limit,
                 [F.col("repeat_purchase_count").desc(), F.col(PERSON).asc()])


def customer_review_profile(t: Tables) -> DataFrame:
    """Per person with a delivered order: orders, scored reviews, mean score and
    counts of low (1 or 2) and five-star scores.  Review copies count once."""
    reviews = review_rows(t.reviews).select("order_id", "review_score")
    per_order = (
        delivered_orders(t).select(PERSON, "order_id")
        .join(reviews, "order_id", "left")
        .groupBy(PERSON, "order_id")
        .agg(F.count("review_score").alias("_n"),
             F.sum("review_score").alias("_sum"),
             F.count_if(F.col("review_score").isin(1, 2)).alias("_low"),
             F.count_if(F.col("review_score") == 5).alias("_five"))
    )
    return (
        per_order.groupBy(PERSON)
        .agg(F.count(F.lit(1)).alias("total_orders"),
             F.sum("_n").alias("reviews_given"),
             F.sum("_sum").alias("_score_sum"),
             F.sum("_low").alias("low_score_count"),
             F.sum("_five").alias("five_star_count"))
        .select(
            PERSON, "total_orders", "reviews_given",
            half_up_ratio(F.col("_score_sum"), F.col("reviews_given"), 2).alias("avg_review_score"),
            "low_score_count", "five_star_count",
        )
    )


def review_score_distribution(t: Tables) -> DataFrame:
    """Reviewing persons per mean score, with each score's share of reviewers."""
    grouped = (
        customer_review_profile(t)
        .where(F.col("reviews_given") > 0)
        .groupBy("avg_review_score")
        .agg(F.count(F.lit(1)).alias("customer_count"))
    )
    return with_share(grouped, "customer_count", "pct_of_customers")


def repeat_purchase_rate(t: Tables) -> DataFrame:
    """Persons with a delivered order, those with two or more, and the rate."""
    per_person = delivered_orders(t).groupBy(PERSON).agg(F.count(F.lit(1)).alias("_orders"))
    return (
        per_person.agg(F.count(F.lit(1)).alias("customers"),
                       F.count_if(F.col("_orders") >= 2).alias("repeat_customers"))
        .withColumn("repeat_rate_pct",
                    half_up_percent(F.col("repeat_customers"), F.col("customers")))
    )


CUSTOMER_LIFETIME_METRICS_SQL = "WITH " + DELIVERED_LINES_CTE + """,
po AS (
    SELECT customer_unique_id, order_id, sum(order_value) AS value,
           min(order_purchase_timestamp) AS ts
    FROM dl GROUP BY customer_unique_id, order_id
),
clm AS (
    SELECT customer_unique_id, count(*) AS total_orders,
           CAST(sum(value) AS DECIMAL(38,2)) AS total_spend,
           """ + _r(_u("sum(value)", 2), "count(*)", 2, 2) + """ AS avg_order_value,
           min(ts) AS first_order_date, max(ts) AS last_order_date,
           CAST(date_diff('day', CAST(min(ts) AS DATE), CAST(max(ts) AS DATE)) AS INTEGER) AS customer_lifespan_days
    FROM po GROUP BY customer_unique_id
)"""

TOP_CUSTOMERS_BY_SPEND_SQL = "WITH " + CUSTOMER_LIFETIME_METRICS_SQL[5:] + """
SELECT * FROM clm ORDER BY total_spend DESC NULLS LAST, customer_unique_id LIMIT 20"""

CUSTOMER_LIFETIME_METRICS_SQL = CUSTOMER_LIFETIME_METRICS_SQL + "\nSELECT * FROM clm"

INTERVALS_CTE = DELIVERED_ORDERS_CTE + """,
seqd AS (
    SELECT customer_unique_id, order_id, order_purchase_timestamp AS order_date,
           CAST(row_number() OVER w AS INTEGER) AS order_rank,
           lag(order_purchase_timestamp) OVER w AS prev_order_date
    FROM dlv WHERE order_purchase_timestamp IS NOT NULL
    WINDOW w AS (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id)
),
iv AS (
    SELECT customer_unique_id, order_id, order_rank, order_date, prev_order_date,
           CAST(date_diff('day', CAST(prev_order_date AS DATE), CAST(order_date AS DATE)) AS INTEGER) AS days_since_prev_order
    FROM seqd WHERE order_rank >= 2
),
ist AS (
    SELECT customer_unique_id, count(*) AS repeat_purchase_count,
           """ + _r("sum(days_since_prev_order)", "count(*)", 0) + """ AS avg_days_between_orders,
           min(days_since_prev_order) AS min_days_between_orders,
           max(days_since_prev_order) AS max_days_between_orders
    FROM iv GROUP BY customer_unique_id
)"""

PURCHASE_INTERVALS_SQL = "WITH " + INTERVALS_CTE + "\nSELECT * FROM iv"

PURCHASE_INTERVAL_STATS_SQL = "WITH " + INTERVALS_CTE + "\nSELECT * FROM ist"

TOP_REPEAT_BUYERS_SQL = PURCHASE_INTERVAL_STATS_SQL + """
ORDER BY repeat_purchase_count DESC, customer_unique_id LIMIT 20"""

REVIEW_PROFILE_CTE = DELIVERED_ORDERS_CTE + """,
rv AS (SELECT DISTINCT * FROM reviews),
crp AS (
    SELECT d.customer_unique_id, count(DISTINCT d.order_id) AS total_orders,
           count(r.review_score) AS reviews_given,
           """ + _r("sum(r.review_score)", "count(r.review_score)", 2) + """ AS avg_review_score,
           count(*) FILTER (WHERE r.review_score IN (1, 2)) AS low_score_count,
           count(*) FILTER (WHERE r.review_score = 5) AS five_star_count
    FROM dlv d LEFT JOIN rv r ON r.order_id = d.order_id
    GROUP BY d.customer_unique_id
)"""

CUSTOMER_REVIEW_PROFILE_SQL = "WITH " + REVIEW_PROFILE_CTE + "\nSELECT * FROM crp"

REVIEW_SCORE_DISTRIBUTION_SQL = "WITH " + REVIEW_PROFILE_CTE + """,
g AS (SELECT avg_review_score, count(*) AS customer_count FROM crp WHERE reviews_given > 0 GROUP BY 1)
SELECT avg_review_score, customer_count,
       """ + _r("customer_count * 100", "sum(customer_count) OVER ()", 2) + """ AS pct_of_customers
FROM g"""

REPEAT_PURCHASE_RATE_SQL = "WITH " + DELIVERED_ORDERS_CTE + """,
pp AS (SELECT customer_unique_id, count(DISTINCT order_id) AS n FROM dlv GROUP BY 1),
g AS (SELECT count(*) AS customers, count(*) FILTER (WHERE n >= 2) AS repeat_customers FROM pp)
SELECT customers, repeat_customers,
       """ + _r("repeat_customers * 100", "customers", 2) + """ AS repeat_rate_pct
FROM g"""
