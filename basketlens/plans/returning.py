"""Whether and when buyers come back.

* repurchase curve: the share of buyers who have not returned after each number
  of days, where recent buyers count only for as long as they have been observed;
* late first delivery: how many buyers return after a late first delivery,
  against punctual buyers of the same month and state.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.rules import delivery_bucket
from basketlens.functions.text import norm_state
from basketlens.plans.churn import delivery_delta
from basketlens.plans.orders import DELIVERED_ORDERS_CTE, delivered_orders, delivered_orders_wide
from basketlens.plans.rfm import PERSON
from basketlens.sources.tables import Tables

RETURN_WITHIN = 180     # days
ON_TIME = "On Time or Early"


def repurchase_curve(t: Tables, as_of: date) -> DataFrame:
    """Share of buyers still not back after each number of days (Kaplan and Meier's estimate).

    A buyer waits from their first purchase day to their second, or, without one,
    to ``as_of``.  At each number of days on which someone returned, the share
    falls by the part of those still waiting who returned then.
    """
    days = delivered_orders(t).where(F.col("order_day") <= F.lit(as_of)).select(PERSON, "order_day").distinct()
    # a person has at most one entry for each day of the calendar
    first_two = days.groupBy(PERSON).agg(F.slice(F.sort_array(F.collect_list("order_day")), 1, 2).alias("days"))
    waits = first_two.select(
        F.datediff(F.coalesce(F.get("days", F.lit(1)), F.lit(as_of)), F.get("days", F.lit(0))).alias("days_since_first"),
        (F.size("days") > 1).alias("returned"))
    per_day = waits.groupBy("days_since_first").agg(
        F.count("*").alias("persons"), F.count_if("returned").alias("persons_returned"))
    # from here on there is one row for each number of days
    longest_first = Window.orderBy(F.desc("days_since_first"))
    waiting = per_day.withColumn("persons_waiting", F.sum("persons").over(longest_first)).where("persons_returned > 0")
    stay = 1 - F.col("persons_returned") / F.col("persons_waiting")
    return waiting.select("days_since_first", "persons_waiting", "persons_returned",
                          F.product(stay).over(Window.orderBy("days_since_first")).alias("share_not_returned"))


def first_deliveries(t: Tables, as_of: date, within: int = RETURN_WITHIN) -> DataFrame:
    """Persons whose first order was delivered over ``within`` days before ``as_of``.

    ``delivery_bucket``, month and state of that order, and whether another order
    followed its delivery within as many days.
    """
    orders = delivered_orders_wide(t).where(F.col("order_purchase_timestamp").isNotNull())
    order = F.struct("order_purchase_timestamp", "order_id", "customer_id", "order_day",
                     "order_delivered_customer_date", "order_estimated_delivery_date")
    # a person's orders of one day are combined first, so that a reseller is spread over many tasks
    daily = orders.groupBy(PERSON, "order_day").agg(F.min(order).alias("earliest"), F.count("*").alias("orders"))
    persons = daily.groupBy(PERSON).agg(
        F.min("earliest").alias("first"), F.collect_list(F.struct("order_day", "orders")).alias("days"))

    def follows(day: Column) -> Column:
        another = (day["orders"] > 1) | (day["order_day"] != F.col("first.order_day"))
        return another & F.datediff(day["order_day"], F.to_date("first.order_delivered_customer_date")).between(1, within)

    complete = persons.where(
        F.col("first.order_estimated_delivery_date").isNotNull()
        & (F.datediff(F.lit(as_of), F.to_date("first.order_delivered_customer_date")) > within))
    states = t.customers.select("customer_id", norm_state().alias("state"))
    return (
        complete.select("first.*", F.exists("days", follows).alias("returned")).join(states, "customer_id")
        .select(delivery_bucket(delivery_delta(), decorated=False).alias("delivery_bucket"),
                F.trunc("order_day", "month").alias("month"), "state", "returned")
    )


def late_first_delivery_effect(t: Tables, as_of: date, within: int = RETURN_WITHIN) -> DataFrame:
    """Buyers who returned after their first delivery, by its lateness, beside what punctual peers suggest.

    Peers had a punctual first delivery in the same month and state.  Persons
    without any are counted but not compared.
    """
    alike = first_deliveries(t, as_of, within).groupBy("delivery_bucket", "month", "state").agg(
        F.count("*").alias("persons"), F.count_if("returned").alias("returned"))
    # from here on there is one row for each bucket, month and state
    peers = Window.partitionBy("month", "state")
    on_time = F.col("delivery_bucket") == ON_TIME
    compared = alike.withColumn("peers", F.sum(F.when(on_time, F.col("persons"))).over(peers)).withColumn(
        "peers_returned", F.sum(F.when(on_time, F.col("returned"))).over(peers))
    matched = F.sum(F.when(F.col("peers").isNotNull(), F.col("persons")))
    returned = F.sum(F.when(F.col("peers").isNotNull(), F.col("returned")))
    expected = F.sum(F.col("persons") * F.col("peers_returned") / F.col("peers"))
    return compared.groupBy("delivery_bucket").agg(
        F.sum("persons").alias("persons"), F.coalesce(matched, F.lit(0)).alias("matched_persons"),
        (100 * returned / matched).alias("return_pct"), (100 * expected / matched).alias("expected_pct"),
    ).withColumn("expected_pct", F.when(on_time, F.col("return_pct")).otherwise(F.col("expected_pct")))


# Reference SQL (DuckDB).

REPURCHASE_CURVE_SQL = "WITH " + DELIVERED_ORDERS_CTE + """,
days AS (SELECT DISTINCT customer_unique_id, order_day FROM dlv WHERE order_day <= DATE '{as_of}'),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY customer_unique_id ORDER BY order_day) AS nth,
           lead(order_day) OVER (PARTITION BY customer_unique_id ORDER BY order_day) AS next_day
    FROM days
),
waits AS (
    SELECT date_diff('day', order_day, coalesce(next_day, DATE '{as_of}')) AS wait, next_day IS NOT NULL AS returned
    FROM placed WHERE nth = 1
),
steps AS (
    SELECT CAST(w.wait AS INTEGER) AS days_since_first,
           (SELECT count(*) FROM waits o WHERE o.wait >= w.wait) AS persons_waiting, count(*) AS persons_returned
    FROM waits w WHERE returned GROUP BY w.wait
)
SELECT s.*, (SELECT product(1 - o.persons_returned / o.persons_waiting) FROM steps o
             WHERE o.days_since_first <= s.days_since_first) AS share_not_returned
FROM steps s"""

LATE_FIRST_DELIVERY_EFFECT_SQL = "WITH " + DELIVERED_ORDERS_CTE + """,
firsts AS (
    SELECT d.*, upper(trim(c.customer_state)) AS state, date_trunc('month', d.order_purchase_timestamp) AS month,
           CAST(d.order_delivered_customer_date AS DATE) AS delivered,
           date_diff('day', CAST(d.order_estimated_delivery_date AS DATE), CAST(d.order_delivered_customer_date AS DATE)) AS delta
    FROM dlv d JOIN customers c USING (customer_id) WHERE d.order_purchase_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY d.customer_unique_id ORDER BY d.order_purchase_timestamp, d.order_id) = 1
),
used AS (
    SELECT f.*, CASE WHEN delta <= 0 THEN 'On Time or Early' WHEN delta <= 7 THEN 'Slightly Late (1-7 days)'
                     WHEN delta <= 14 THEN 'Late (8-14 days)' ELSE 'Very Late (15+ days)' END AS delivery_bucket,
           CAST(EXISTS (SELECT 1 FROM dlv o WHERE o.customer_unique_id = f.customer_unique_id AND o.order_id <> f.order_id
                        AND date_diff('day', f.delivered, o.order_day) BETWEEN 1 AND 180) AS INTEGER) AS returned
    FROM firsts f WHERE delta IS NOT NULL AND date_diff('day', delivered, DATE '{as_of}') > 180
),
compared AS (
    SELECT u.*, (SELECT avg(p.returned) FROM used p WHERE p.delivery_bucket = 'On Time or Early'
                 AND p.month = u.month AND p.state IS NOT DISTINCT FROM u.state) AS peers
    FROM used u
)
SELECT delivery_bucket, count(*) AS persons, count(peers) AS matched_persons,
       100 * avg(returned) FILTER (WHERE peers IS NOT NULL) AS return_pct, 100 * fsum(peers) / count(peers) AS expected_pct
FROM compared GROUP BY delivery_bucket"""
