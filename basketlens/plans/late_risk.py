"""The chance that a new order arrives after its promised date.

The model sees only what is known when an order is placed, and learns only from
orders whose delivery had been exported before a cutoff date.
"""

from __future__ import annotations

import logging
from datetime import date, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.operators.current import LINE_KEY, once_per_key
from basketlens.plans.churn import delivery_delta
from basketlens.plans.orders import current_orders, delivered_current_orders
from basketlens.session import materialize
from basketlens.sources.tables import Tables, known_before

logger = logging.getLogger(__name__)

CUTOFF = date(2023, 1, 1)
SETTLED_AFTER = 60      # days after its purchase by which nearly every order is delivered and exported
FEATURES = ("promised_days", "promised_days_squared", "hour", "weekday", "lines", "value", "freight", "shipping_days")


def features_when_placed(orders: DataFrame, purchase_items: DataFrame) -> DataFrame:
    """``order_id`` and what is known of each order when it is placed.

    The promise in days, the hour and weekday of the purchase, and from its lines
    their number, value, freight and the days until the last has to be shipped.
    """
    lines = once_per_key(purchase_items.repartition("order_id"), *LINE_KEY).groupBy("order_id").agg(
        F.count("*").alias("lines"), F.log1p(F.sum("price").cast("double")).alias("value"),
        F.log1p(F.sum("freight_value").cast("double")).alias("freight"), F.max("shipping_limit_date").alias("_limit"))
    placed = F.col("order_purchase_timestamp")

    def days_until(column: str) -> Column:
        return F.datediff(F.to_date(column), F.to_date(placed))

    known = orders.join(lines, "order_id", "left").select(
        "order_id", days_until("order_estimated_delivery_date").alias("promised_days"),
        F.pow(days_until("order_estimated_delivery_date"), F.lit(2)).alias("promised_days_squared"),
        F.hour(placed).alias("hour"), F.dayofweek(placed).alias("weekday"),
        F.coalesce("lines", F.lit(0)).alias("lines"), "value", "freight", days_until("_limit").alias("shipping_days"))
    return known.select("order_id", *[F.col(c).cast("double").alias(c) for c in FEATURES])


def is_late() -> Column:
    """1 for an order delivered on a later day than promised, 0 for others; null without both dates."""
    return (delivery_delta() > 0).cast("double")


def late_delivery_risk(t: Tables, cutoff: date = CUTOFF) -> DataFrame:
    """``order_id`` and ``late_probability`` of every order placed on or after ``cutoff``.

    The share of pairs of a late and a punctual order that the scores put in the
    right order, over the orders delivered since, is logged.
    """
    past = delivered_current_orders(known_before(t, cutoff)).withColumn("label", is_late()).where(
        F.col("label").isNotNull() & (F.col("order_purchase_timestamp") < F.lit(cutoff - timedelta(days=SETTLED_AFTER))))
    learnt = materialize(features_when_placed(past, t.purchase_items).join(past.select("order_id", "label"), "order_id"))
    new = current_orders(t.purchases).where(F.col("order_purchase_timestamp") >= F.lit(cutoff))
    described = features_when_placed(new, t.purchase_items)

    late, n = learnt.agg(F.coalesce(F.sum("label"), F.lit(0.0)), F.count("*")).first()
    if not 0 < late < n:        # nothing to tell apart: every order has the past share, which starts at one half
        return described.select("order_id", F.lit((late + 1) / (n + 2)).alias("late_probability"))
    # a column without any value has no median to fill in
    used = [c for c, known in learnt.agg(*[F.count(c).alias(c) for c in FEATURES]).first().asDict().items() if known]
    model = Pipeline(stages=[
        Imputer(inputCols=used, outputCols=[f"{c}_filled" for c in used], strategy="median"),
        VectorAssembler(inputCols=[f"{c}_filled" for c in used], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True),
        LogisticRegression(labelCol="label", maxIter=50, regParam=0.001),
    ]).fit(learnt)
    scored = model.transform(described)

    delivered = delivered_current_orders(t).select("order_id", is_late().alias("label")).where("label is not null")
    right = BinaryClassificationEvaluator(labelCol="label").evaluate(scored.join(delivered, "order_id"))
    logger.warning("late delivery risk: %.1f%% of late and punctual pairs in the right order", 100 * right)
    return scored.select("order_id", vector_to_array("probability")[1].alias("late_probability"))
