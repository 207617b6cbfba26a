"""Trend, revenue and delivery reports over delivered orders.

Monthly revenue, weekly active buyers, first-purchase cohorts, delivery
timing by month and by state, order value bands and exact quintiles, category
revenue, revenue concentration, reviews by lateness, segments by state and
segment migration between two dates.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from basketlens.functions.rounding import half_up_percent, half_up_ratio
from basketlens.functions.rounding import sql_half_up_ratio as _r
from basketlens.functions.rounding import sql_units as _u
from basketlens.functions.rules import delivery_bucket
from basketlens.functions.text import norm_category, norm_state
from basketlens.operators.shares import with_share
from basketlens.operators.tiles import exact_tiles, keys_at_ranks, row_after
from basketlens.plans.churn import PERSON_STATE_CTE, delivery_delta, person_state
from basketlens.plans.orders import (
    CURRENT_ORDERS_CTE,
    DELIVERED_LINES_CTE,
    DELIVERED_ORDERS_CTE,
    LINES_CTE,
    delivered_current_orders,
    delivered_order_lines_wide,
    delivered_order_totals_wide,
    delivered_orders,
    order_lines,
    review_rows,
    totals_of,
)
from basketlens.plans.rfm import RFM_SEGMENTS_SQL, RFM_SCORES_CTE, RFM_VALUES_CTE, _DECORATED, _labels
from basketlens.plans.rfm import rfm_segments, rfm_values
from basketlens.session import materialize
from basketlens.sources.tables import Tables

PERSON = "customer_unique_id"
MONEY = DecimalType(38, 2)

# Order value bands: label and exclusive upper bound (None for the last band).
VALUE_BANDS = (
    ("0-49.99", 50),
    ("50-99.99", 100),
    ("100-199.99", 200),
    ("200-499.99", 500),
    ("500+", None),
)

# Shares of persons, by spend, whose revenue share is reported.
TOP_PERCENTS = (1, 5, 10, 20, 50)


def _month(col: str = "order_purchase_timestamp") -> F.Column:
    return F.trunc(col, "month")


def monthly_revenue_trend(t: Tables) -> DataFrame:
    """Per purchase month: delivered orders with lines, distinct buyers and revenue."""
    per_order = (
        delivered_order_totals_wide(t)
        .where(F.col("order_purchase_timestamp").isNotNull())
        .select(_month().alias("month"), PERSON, "order_total")
    )
    return per_order.groupBy("month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct(PERSON).alias("customers"),
        F.sum("order_total").cast(MONEY).alias("revenue"),
    )


def state_revenue_trend(t: Tables) -> DataFrame:
    """Per customer state and purchase month: delivered orders with lines,
    distinct buyers and revenue, to show where growth and churn concentrate.

    The state is the one on the order's own customer record (trimmed and
    upper-cased; a missing state is its own group).  Lines collapse to order
    totals on the order clustering, and each order meets the customer table in
    a single join that brings both the person and the state.
    """
    orders = delivered_current_orders(t).where(F.col("order_purchase_timestamp").isNotNull())
    records = t.customers.where(F.col(PERSON).isNotNull()).select(
        "customer_id", PERSON, norm_state("customer_state").alias("customer_state")
    )
    per_order = totals_of(orders, t.purchase_items).join(records, "customer_id", "inner").select(
        "customer_state", _month().alias("month"), PERSON, "order_total"
    )
    return per_order.groupBy("customer_state", "month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct(PERSON).alias("customers"),
        F.sum("order_total").cast(MONEY).alias("revenue"),
    )


def weekly_active_buyers(t: Tables) -> DataFrame:
    """Distinct persons placing a delivered order per week (weeks start on Monday)."""
    return (
        delivered_orders(t)
        .where(F.col("order_purchase_timestamp").isNotNull())
        .groupBy(F.to_date(F.date_trunc("week", "order_purchase_timestamp")).alias("week_start"))
        .agg(F.count_distinct(PERSON).alias("active_customers"), F.count(F.lit(1)).alias("orders"))
    )


def cohort_retention(t: Tables) -> DataFrame:
    """Per first-purchase month cohort and months since: persons ordering again.

    Persons are first collapsed to (person, month), which bounds a person's
    rows by the number of months, so the per-person window cannot be skewed.
    """
    months = (
        delivered_orders(t)
        .where(F.col("order_purchase_timestamp").isNotNull())
        .select(PERSON, _month().alias("month"))
        .distinct()
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy(PERSON)))
    )
    grouped = months.groupBy(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
    ).agg(F.count(F.lit(1)).alias("active_customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month")
    )
    return grouped.withColumn("cohort_size", size).withColumn(
        "retention_pct", half_up_percent(F.col("active_customers"), F.col("cohort_size"))
    )


def _fully_dated_delivered(t: Tables) -> DataFrame:
    return delivered_current_orders(t).where(
        F.col("order_delivered_customer_date").isNotNull()
        & F.col("order_estimated_delivery_date").isNotNull()
    ).withColumn("_delta", delivery_delta())


def _days_to_deliver() -> F.Column:
    return F.datediff(F.to_date("order_delivered_customer_date"), F.to_date("order_purchase_timestamp"))


def delivery_time_by_month(t: Tables) -> DataFrame:
    """Per purchase month: delivered orders, mean days to deliver, share delivered late."""
    dated = _fully_dated_delivered(t).where(F.col("order_purchase_timestamp").isNotNull())
    return (
        dated.groupBy(_month().alias("month"))
        .agg(F.count(F.lit(1)).alias("orders"),
             F.sum(_days_to_deliver()).alias("_days"),
             F.count_if(F.col("_delta") > 0).alias("_late"))
        .select("month", "orders",
                half_up_ratio(F.col("_days"), F.col("orders"), 1).alias("avg_days_to_deliver"),
                half_up_percent(F.col("_late"), F.col("orders")).alias("late_pct"))
    )


def delivery_performance_by_state(t: Tables) -> DataFrame:
    """Per customer state: delivered orders, mean delay, share late, mean days to deliver."""
    records = t.customers.select("customer_id", norm_state("customer_state").alias("customer_state"))
    dated = _fully_dated_delivered(t).join(records, "customer_id", "inner")
    return (
        dated.groupBy("customer_state")
        .agg(F.count(F.lit(1)).alias("orders"),
             F.sum("_delta").alias("_delta_sum"),
             F.count_if(F.col("_delta") > 0).alias("_late"),
             F.sum(_days_to_deliver()).alias("_days"),
             F.count(_days_to_deliver()).alias("_timed"))
        .select("customer_state", "orders",
                half_up_ratio(F.col("_delta_sum"), F.col("orders"), 1).alias("avg_delta"),
                half_up_percent(F.col("_late"), F.col("orders")).alias("late_pct"),
                half_up_ratio(F.col("_days"), F.col("_timed"), 1).alias("avg_days_to_deliver"))
    )


def delivered_order_values(t: Tables) -> DataFrame:
    """Delivered current orders with at least one line and their value (a person
    is not needed); the value is null when every line value is."""
    lines = order_lines(t.purchase_items).select("order_id", "order_value")
    return (
        delivered_current_orders(t).select("order_id")
        .join(lines, "order_id", "inner")
        .groupBy("order_id")
        .agg(F.sum("order_value").cast(MONEY).alias("order_value"))
    )


def value_band(value: F.Column) -> F.Column:
    """The band label of an order value."""
    expr = None
    for label, upper in VALUE_BANDS:
        if upper is None:
            expr = expr.otherwise(F.lit(label))
        elif expr is None:
            expr = F.when(value < upper, F.lit(label))
        else:
            expr = expr.when(value < upper, F.lit(label))
    return expr


def order_value_distribution(t: Tables) -> DataFrame:
    """Delivered orders per value band with revenue and share of orders."""
    grouped = (
        delivered_order_values(t)
        .where(F.col("order_value").isNotNull())
        .groupBy(value_band(F.col("order_value")).alias("value_band"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("order_value").cast(MONEY).alias("revenue"))
    )
    return with_share(grouped, "orders", "pct_of_orders")


def order_value_quintiles(t: Tables) -> DataFrame:
    """Delivered orders in five exact equal-count tiles by value (null lowest,
    ties by order id)."""
    return exact_tiles(delivered_order_values(t), {"value_quintile": ("order_value", False)},
                       tie_break="order_id", tiles=5)


def _categorised_lines(t: Tables, person: bool) -> DataFrame:
    products = t.products.select("product_id", norm_category("product_category_name").alias("product_category_name"))
    if person:
        lines = delivered_order_lines_wide(t)
    else:
        lines = delivered_current_orders(t).select("order_id").join(
            order_lines(t.purchase_items).select("order_id", "product_id", "order_value"), "order_id"
        )
    return lines.join(products, "product_id", "left")


def category_revenue_ranking(t: Tables) -> DataFrame:
    """Categories ranked by delivered revenue, with lines and distinct buyers."""
    grouped = (
        _categorised_lines(t, person=True)
        .where(F.col("product_category_name").isNotNull())
        .groupBy("product_category_name")
        .agg(F.count(F.lit(1)).alias("lines"),
             F.count_distinct(PERSON).alias("customers"),
             F.sum("order_value").cast(MONEY).alias("revenue"))
    )
    return grouped.withColumn(
        "revenue_rank", F.rank().over(Window.orderBy(F.col("revenue").desc_nulls_last())).cast("int")
    )


def revenue_share_by_category(t: Tables) -> DataFrame:
    """Delivered line revenue per category (unknown or uncategorised as one null
    row) and its share of all such revenue."""
    grouped = (
        _categorised_lines(t, person=False)
        .groupBy("product_category_name")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("order_value").cast(MONEY).alias("revenue"))
    )
    return with_share(grouped, "revenue", "pct_of_revenue", 2, 2).select(
        "product_category_name", "lines", "revenue", "pct_of_revenue"
    )


def revenue_concentration(t: Tables, as_of: date, percents=TOP_PERCENTS) -> DataFrame:
    """Share of revenue from the top ``p`` percent of persons by spend.

    The boundary person of every top group is found by distributed selection
    (no global sort into one task); all sums then come from one aggregate.
    """
    valued = materialize(rfm_values(t, as_of).where(F.col("monetary").isNotNull()))
    n = valued.count()
    sizes = [(n * p + 99) // 100 for p in percents]
    keys, cuts = keys_at_ranks(valued, "monetary", True, PERSON, [s for s in sizes if s > 0])
    cut_of = dict(zip([s for s in sizes if s > 0], cuts))
    aggs = [F.sum("monetary").alias("_all")]
    for i, s in enumerate(sizes):
        if s in cut_of:
            inside = ~row_after(keys, cut_of[s])
            aggs.append(F.sum(F.when(inside, F.col("monetary"))).alias(f"_top{i}"))
        else:
            aggs.append(F.lit(None).cast(MONEY).alias(f"_top{i}"))
    totals = valued.agg(*aggs)
    rows = totals.select(F.explode(F.array(*[
        F.struct(F.lit(p).alias("top_pct"), F.lit(s).cast("bigint").alias("top_customers"),
                 F.col(f"_top{i}").cast(MONEY).alias("top_revenue"))
        for i, (p, s) in enumerate(zip(percents, sizes))
    ])).alias("_r"), "_all")
    return rows.select(
        "_r.top_pct", "_r.top_customers", "_r.top_revenue",
        half_up_percent(F.col("_r.top_revenue"), F.col("_all"), 2, 2).alias("pct_of_revenue"),
    )


def review_vs_delivery(t: Tables) -> DataFrame:
    """Mean review score and share of low scores by how late each order arrived."""
    reviews = review_rows(t.reviews).where(F.col("review_score").isNotNull()).select("order_id", "review_score")
    per_order = (
        _fully_dated_delivered(t).select("order_id", "_delta")
        .join(reviews, "order_id", "inner")
        .groupBy("order_id", "_delta")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("review_score").alias("_sum"),
             F.count_if(F.col("review_score") <= 2).alias("_low"))
    )
    return (
        per_order.groupBy(delivery_bucket(F.col("_delta"), decorated=True).alias("delivery_bucket"))
        .agg(F.count(F.lit(1)).alias("reviewed_orders"), F.sum("_n").alias("scored_reviews"),
             F.sum("_sum").alias("_sum"), F.sum("_low").alias("_low"))
        .select("delivery_bucket", "reviewed_orders", "scored_reviews",
                half_up_ratio(F.col("_sum"), F.col("scored_reviews"), 2).alias("avg_review_score"),
                half_up_percent(F.col("_low"), F.col("scored_reviews")).alias("low_score_pct"))
    )


def segment_by_state(t: Tables, as_of: date) -> DataFrame:
    """Persons and revenue per RFM segment and state of the latest order's record."""
    return (
        rfm_segments(t, as_of)
        .join(person_state(t), PERSON, "left")
        .groupBy("segment", "customer_state")
        .agg(F.count(F.lit(1)).alias("customer_count"),
             F.sum("monetary").cast(MONEY).alias("total_revenue"))
    )


def segment_migration(t: Tables, date_a: date, date_b: date) -> DataFrame:
    """How persons moved between segments from ``date_a`` to ``date_b``.

    At each date the segments use only orders purchased before it; persons
    absent at the first date are 'New', absent at the second 'Gone'.
    """
    a = rfm_segments(t, date_a, purchased_before=date_a).select(PERSON, F.col("segment").alias("segment_a"))
    b = rfm_segments(t, date_b, purchased_before=date_b).select(PERSON, F.col("segment").alias("segment_b"))
    return (
        a.join(b, PERSON, "full_outer")
        .select(F.coalesce("segment_a", F.lit("New")).alias("segment_a"),
                F.coalesce("segment_b", F.lit("Gone")).alias("segment_b"))
        .groupBy("segment_a", "segment_b")
        .agg(F.count(F.lit(1)).alias("customer_count"))
    )


# Reference SQL (DuckDB).
_DELIVERED_CUR = "order_status = 'delivered'"
_DELTA = ("date_diff('day', CAST(order_estimated_delivery_date AS DATE), "
          "CAST(order_delivered_customer_date AS DATE))")
_TO_DELIVER = ("date_diff('day', CAST(order_purchase_timestamp AS DATE), "
               "CAST(order_delivered_customer_date AS DATE))")

MONTHLY_REVENUE_TREND_SQL = "WITH " + DELIVERED_LINES_CTE + """,
po AS (
    SELECT date_trunc('month', order_purchase_timestamp)::DATE AS month, order_id, customer_unique_id,
           sum(order_value) AS v
    FROM dl WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1, 2, 3
)
SELECT month, count(*) AS orders, count(DISTINCT customer_unique_id) AS customers,
       CAST(sum(v) AS DECIMAL(38,2)) AS revenue
FROM po GROUP BY month"""

STATE_REVENUE_TREND_SQL = "WITH " + DELIVERED_LINES_CTE + """,
po AS (
    SELECT upper(trim(c.customer_state)) AS customer_state,
           date_trunc('month', dl.order_purchase_timestamp)::DATE AS month,
           dl.order_id, dl.customer_unique_id, sum(dl.order_value) AS v
    FROM dl JOIN customers c ON c.customer_id = dl.customer_id
    WHERE dl.order_purchase_timestamp IS NOT NULL GROUP BY 1, 2, 3, 4
)
SELECT customer_state, month, count(*) AS orders, count(DISTINCT customer_unique_id) AS customers,
       CAST(sum(v) AS DECIMAL(38,2)) AS revenue
FROM po GROUP BY customer_state, month"""

WEEKLY_ACTIVE_BUYERS_SQL = "WITH " + DELIVERED_ORDERS_CTE + """
SELECT date_trunc('week', order_purchase_timestamp)::DATE AS week_start,
       count(DISTINCT customer_unique_id) AS active_customers, count(*) AS orders
FROM dlv WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1"""

COHORT_RETENTION_SQL = "WITH " + DELIVERED_ORDERS_CTE + """,
pm AS (
    SELECT DISTINCT customer_unique_id, date_trunc('month', order_purchase_timestamp)::DATE AS month
    FROM dlv WHERE order_purchase_timestamp IS NOT NULL
),
co AS (SELECT *, min(month) OVER (PARTITION BY customer_unique_id) AS cohort_month FROM pm),
g AS (
    SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
           count(*) AS active_customers
    FROM co GROUP BY 1, 2
),
s AS (
    SELECT *, max(CASE WHEN months_since = 0 THEN active_customers END)
              OVER (PARTITION BY cohort_month) AS cohort_size
    FROM g
)
SELECT cohort_month, months_since, active_customers, cohort_size,
       """ + _r("active_customers * 100", "cohort_size", 2) + """ AS retention_pct
FROM s"""

DELIVERY_TIME_BY_MONTH_SQL = "WITH " + CURRENT_ORDERS_CTE + """,
d AS (
    SELECT date_trunc('month', order_purchase_timestamp)::DATE AS month,
           """ + _TO_DELIVER + """ AS days, """ + _DELTA + """ AS delta
    FROM cur
    WHERE """ + _DELIVERED_CUR + """ AND order_purchase_timestamp IS NOT NULL
      AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
)
SELECT month, count(*) AS orders,
       """ + _r("sum(days)", "count(*)", 1) + """ AS avg_days_to_deliver,
       """ + _r("count(*) FILTER (WHERE delta > 0) * 100", "count(*)", 2) + """ AS late_pct
FROM d GROUP BY month"""

DELIVERY_PERFORMANCE_BY_STATE_SQL = "WITH " + CURRENT_ORDERS_CTE + """,
d AS (
    SELECT upper(trim(c.customer_state)) AS customer_state,
           """ + _DELTA + """ AS delta, """ + _TO_DELIVER + """ AS days
    FROM cur o JOIN customers c ON c.customer_id = o.customer_id
    WHERE o.order_status = 'delivered'
      AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
)
SELECT customer_state, count(*) AS orders,
       """ + _r("sum(delta)", "count(*)", 1) + """ AS avg_delta,
       """ + _r("count(*) FILTER (WHERE delta > 0) * 100", "count(*)", 2) + """ AS late_pct,
       """ + _r("sum(days)", "count(days)", 1) + """ AS avg_days_to_deliver
FROM d GROUP BY customer_state"""

ORDER_VALUES_CTE = CURRENT_ORDERS_CTE + ",\n" + LINES_CTE + """,
ov AS (
    SELECT o.order_id, CAST(sum(l.price + l.freight_value) AS DECIMAL(38,2)) AS order_value
    FROM cur o JOIN lines l ON l.order_id = o.order_id
    WHERE o.order_status = 'delivered' GROUP BY o.order_id
)"""

ORDER_VALUE_DISTRIBUTION_SQL = "WITH " + ORDER_VALUES_CTE + """,
b AS (
    SELECT CASE WHEN order_value < 50 THEN '0-49.99' WHEN order_value < 100 THEN '50-99.99'
                WHEN order_value < 200 THEN '100-199.99' WHEN order_value < 500 THEN '200-499.99'
                ELSE '500+' END AS value_band,
           count(*) AS orders, CAST(sum(order_value) AS DECIMAL(38,2)) AS revenue
    FROM ov WHERE order_value IS NOT NULL GROUP BY 1
)
SELECT value_band, orders, revenue,
       """ + _r("orders * 100", "sum(orders) OVER ()", 2) + """ AS pct_of_orders
FROM b"""

ORDER_VALUE_QUINTILES_SQL = "WITH " + ORDER_VALUES_CTE + """
SELECT order_id, order_value,
       CAST(ntile(5) OVER (ORDER BY order_value ASC NULLS FIRST, order_id) AS INTEGER) AS value_quintile
FROM ov"""

CATEGORY_REVENUE_RANKING_SQL = "WITH " + DELIVERED_LINES_CTE + """,
g AS (
    SELECT lower(trim(p.product_category_name)) AS product_category_name, count(*) AS lines,
           count(DISTINCT dl.customer_unique_id) AS customers,
           CAST(sum(dl.order_value) AS DECIMAL(38,2)) AS revenue
    FROM dl JOIN products p ON p.product_id = dl.product_id
    WHERE p.product_category_name IS NOT NULL GROUP BY 1
)
SELECT *, CAST(rank() OVER (ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank FROM g"""

REVENUE_SHARE_BY_CATEGORY_SQL = "WITH " + CURRENT_ORDERS_CTE + ",\n" + LINES_CTE + """,
g AS (
    SELECT lower(trim(p.product_category_name)) AS product_category_name, count(*) AS lines,
           CAST(sum(l.price + l.freight_value) AS DECIMAL(38,2)) AS revenue
    FROM cur o JOIN lines l ON l.order_id = o.order_id
    LEFT JOIN products p ON p.product_id = l.product_id
    WHERE o.order_status = 'delivered' GROUP BY 1
)
SELECT product_category_name, lines, revenue,
       """ + _r(_u("revenue", 2) + " * 100", _u("sum(revenue) OVER ()", 2), 2) + """ AS pct_of_revenue
FROM g"""

REVENUE_CONCENTRATION_SQL = "WITH " + RFM_VALUES_CTE + """,
v AS (SELECT * FROM rfm WHERE monetary IS NOT NULL),
r AS (SELECT monetary, row_number() OVER (ORDER BY monetary DESC, customer_unique_id) AS rn FROM v),
nn AS (SELECT count(*) AS n, sum(monetary) AS total FROM v),
p(top_pct) AS (VALUES (1), (5), (10), (20), (50)),
t AS (
    SELECT p.top_pct, CAST((nn.n * p.top_pct + 99) // 100 AS BIGINT) AS top_customers, nn.total
    FROM p, nn
),
s AS (
    SELECT t.top_pct, t.top_customers, t.total,
           (SELECT CAST(sum(monetary) AS DECIMAL(38,2)) FROM r WHERE rn <= t.top_customers) AS top_revenue
    FROM t
)
SELECT top_pct, top_customers, top_revenue,
       """ + _r(_u("top_revenue", 2) + " * 100", _u("total", 2), 2) + """ AS pct_of_revenue
FROM s"""

REVIEW_VS_DELIVERY_SQL = "WITH " + CURRENT_ORDERS_CTE + """,
dd AS (
    SELECT order_id, """ + _DELTA + """ AS delta FROM cur
    WHERE """ + _DELIVERED_CUR + """
      AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
),
rv AS (SELECT DISTINCT * FROM reviews),
j AS (
    SELECT d.order_id, d.delta, r.review_score,
           CASE WHEN delta <= 0 THEN '✅ On Time or Early' WHEN delta <= 7 THEN '🟡 Slightly Late (1-7 days)'
                WHEN delta <= 14 THEN '🟠 Late (8-14 days)' ELSE '🔴 Very Late (15+ days)' END AS delivery_bucket
    FROM dd d JOIN rv r ON r.order_id = d.order_id WHERE r.review_score IS NOT NULL
)
SELECT delivery_bucket, count(DISTINCT order_id) AS reviewed_orders, count(*) AS scored_reviews,
       """ + _r("sum(review_score)", "count(*)", 2) + """ AS avg_review_score,
       """ + _r("count(*) FILTER (WHERE review_score <= 2) * 100", "count(*)", 2) + """ AS low_score_pct
FROM j GROUP BY delivery_bucket"""

SEGMENT_BY_STATE_SQL = _labels("WITH " + RFM_SCORES_CTE + ",\n" + PERSON_STATE_CTE + """
SELECT seg.segment, st.customer_state, count(*) AS customer_count,
       CAST(sum(seg.monetary) AS DECIMAL(38,2)) AS total_revenue
FROM seg LEFT JOIN st USING (customer_unique_id)
GROUP BY seg.segment, st.customer_state""", _DECORATED)


def segments_before_sql(day: date) -> str:
    """DuckDB text of the segments at ``day`` over orders purchased before it."""
    sql = RFM_SEGMENTS_SQL.replace(
        "WHERE o.order_status = 'delivered' AND c.customer_unique_id IS NOT NULL",
        "WHERE o.order_status = 'delivered' AND c.customer_unique_id IS NOT NULL"
        f" AND o.order_purchase_timestamp < DATE '{day.isoformat()}'",
    )
    return sql.replace("{as_of}", day.isoformat())


def segment_migration_sql(date_a: date, date_b: date) -> str:
    """DuckDB text of :func:`segment_migration`."""
    return f"""WITH a AS ({segments_before_sql(date_a)}),
b AS ({segments_before_sql(date_b)})
SELECT coalesce(a.segment, 'New') AS segment_a, coalesce(b.segment, 'Gone') AS segment_b,
       count(*) AS customer_count
FROM a FULL OUTER JOIN b USING (customer_unique_id)
GROUP BY 1, 2"""


# The default comparison: six months before the reporting date, and that date.
MIGRATION_DATES = (date(2022, 11, 1), date(2023, 5, 1))
SEGMENT_MIGRATION_SQL = segment_migration_sql(*MIGRATION_DATES)
