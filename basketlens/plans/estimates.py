"""Approximate reports for very large histories.

Distinct buyers per month with HyperLogLog++, monetary quintile cut points
and delivery-delay percentiles with quantile sketches, and the most-sold
products by line count.  Each stated tolerance holds by construction.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from basketlens.functions.text import norm_state
from basketlens.operators.approx import approx_distinct, approx_quantiles, heavy_hitters
from basketlens.plans.churn import delivery_delta
from basketlens.plans.orders import delivered_current_orders, delivered_orders, order_lines
from basketlens.plans.rfm import rfm_values
from basketlens.sources.tables import Tables

PERSON = "customer_unique_id"

# Quintile cut points reported, in percent.
CUT_PERCENTS = (20, 40, 60, 80)


def approx_buyers_by_month(t: Tables, relative_error: float = 0.005) -> DataFrame:
    """Delivered orders (exact) and estimated distinct buyers per purchase month.

    The sketch's relative standard deviation is kept well inside the 2%
    tolerance (four standard deviations at the default).
    """
    return (
        delivered_orders(t)
        .where(F.col("order_purchase_timestamp").isNotNull())
        .groupBy(F.trunc("order_purchase_timestamp", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("orders"), approx_distinct(PERSON, relative_error).alias("approx_customers"))
    )


def approx_monetary_cutoffs(t: Tables, as_of: date, accuracy: int = 10_000) -> DataFrame:
    """Approximate monetary values splitting persons into five equal parts."""
    values = rfm_values(t, as_of).where(F.col("monetary").isNotNull())
    cuts = values.agg(approx_quantiles("monetary", [p / 100 for p in CUT_PERCENTS], accuracy).alias("_c"))
    return cuts.select(F.posexplode("_c").alias("_i", "_v")).select(
        (F.col("_i") * 20 + 20).cast("int").alias("q"),
        F.col("_v").cast(DecimalType(38, 2)).alias("cutoff"),
    )


def approx_top_products(t: Tables, k: int = 20, least_share: float = 0.005) -> DataFrame:
    """The most-sold products by delivered line count: up to ``k``, each with at least
    ``least_share`` of all such lines."""
    lines = delivered_current_orders(t).select("order_id").join(
        order_lines(t.purchase_items).select("order_id", "product_id"), "order_id"
    )
    return heavy_hitters(lines, "product_id", k, "approx_lines", least_share)


def approx_delivery_delay_percentiles(t: Tables, accuracy: int = 10_000) -> DataFrame:
    """Per customer state: orders (exact), approximate median and 90th percentile
    of the delivery delay against the promise."""
    records = t.customers.select("customer_id", norm_state("customer_state").alias("customer_state"))
    dated = (
        delivered_current_orders(t)
        .where(F.col("order_delivered_customer_date").isNotNull()
               & F.col("order_estimated_delivery_date").isNotNull())
        .join(records, "customer_id", "inner")
        .withColumn("_delta", delivery_delta())
    )
    return (
        dated.groupBy("customer_state")
        .agg(F.count(F.lit(1)).alias("orders"),
             approx_quantiles("_delta", [0.5, 0.9], accuracy).alias("_p"))
        .select("customer_state", "orders",
                F.col("_p")[0].cast("int").alias("p50_delta"),
                F.col("_p")[1].cast("int").alias("p90_delta"))
    )
