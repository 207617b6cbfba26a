"""Data-quality checks run before any analysis.

Null profile, date range, status distribution, join integrity and the records
behind it, signal coverage, the two-level customer identity, category
spelling noise and the export history of orders.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from basketlens.functions.rounding import half_up_percent
from basketlens.functions.rounding import sql_half_up_ratio as _r
from basketlens.functions.text import norm_category, norm_status
from basketlens.operators.current import EXPORT_KEY, LINE_KEY, once_per_key
from basketlens.operators.shares import with_share
from basketlens.plans.orders import (
    CURRENT_ORDERS_CTE,
    DELIVERED_ORDERS_CTE,
    current_of,
    delivered_orders,
)
from basketlens.sources.schemas import SCHEMAS
from basketlens.sources.tables import Tables
from basketlens.sources.versioned import VersionedTable

PERSON = "customer_unique_id"

# Labels of the four join checks, in report order.
JOIN_CHECKS = ("orders → customers", "orders → items", "orders → reviews", "items → products")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def null_profile(t: Tables) -> DataFrame:
    """Rows and nulls per column of each table as stored, copies included.

    One scan per table; the per-column counts come out of one aggregate and
    are unpivoted to one row per column.  An empty string is not null.
    """
    frames = []
    for name, df in t.as_dict().items():
        columns = df.columns
        counts = df.agg(
            F.count(F.lit(1)).alias("_total"),
            *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)],
        )
        stacked = counts.select(
            F.lit(name).alias("table_name"),
            F.explode(F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_rows"))
                for i, c in enumerate(columns)
            ])).alias("_c"),
            F.col("_total").alias("total_rows"),
        )
        frames.append(stacked.select("table_name", "_c.column_name", "total_rows", "_c.null_rows"))
    return _union(frames)


def order_date_range(t: Tables) -> DataFrame:
    """First and last purchase, day span, current orders and distinct customer
    records (records, not persons) over current orders of every status."""
    return current_of(t).agg(
        F.min("order_purchase_timestamp").alias("earliest_order"),
        F.max("order_purchase_timestamp").alias("latest_order"),
        F.count(F.lit(1)).alias("total_orders"),
        F.count_distinct("customer_id").alias("unique_customers"),
    ).select(
        "earliest_order", "latest_order",
        F.datediff(F.to_date("latest_order"), F.to_date("earliest_order")).alias("date_span_days"),
        "total_orders", "unique_customers",
    )


def order_status_distribution(t: Tables) -> DataFrame:
    """Current orders per normalised status and each status's share."""
    grouped = current_of(t).groupBy("order_status").agg(
        F.count(F.lit(1)).alias("order_count")
    )
    return with_share(grouped, "order_count", "pct_of_total")


def _orphans(t: Tables) -> dict[str, DataFrame]:
    cur = current_of(t).select("order_id", "customer_id")
    lines = once_per_key(t.purchase_items, *LINE_KEY)
    return {
        JOIN_CHECKS[0]: cur.join(t.customers.select("customer_id"), "customer_id", "left_anti")
        .select(F.col("order_id").alias("record_id"), F.lit(None).cast("int").alias("line_number"),
                F.col("customer_id").alias("missing_key")),
        JOIN_CHECKS[1]: cur.join(t.purchase_items.select("order_id"), "order_id", "left_anti")
        .select(F.col("order_id").alias("record_id"), F.lit(None).cast("int").alias("line_number"),
                F.col("order_id").alias("missing_key")),
        JOIN_CHECKS[2]: cur.join(t.reviews.select("order_id"), "order_id", "left_anti")
        .select(F.col("order_id").alias("record_id"), F.lit(None).cast("int").alias("line_number"),
                F.col("order_id").alias("missing_key")),
        JOIN_CHECKS[3]: lines.join(t.products.select("product_id"), "product_id", "left_anti")
        .select(F.col("order_id").alias("record_id"), F.col("order_item_id").alias("line_number"),
                F.col("product_id").alias("missing_key")),
    }


def orphan_records(t: Tables) -> DataFrame:
    """The individual records that fail the four join checks."""
    return _union([df.select(F.lit(label).alias("join_check"), "*")
                   for label, df in _orphans(t).items()])


def join_integrity(t: Tables) -> DataFrame:
    """Records failing each of the four joins (a null key counts as unmatched)."""
    return _union([
        df.agg(F.count(F.lit(1)).alias("orphaned_records"))
        .select(F.lit(label).alias("join_check"), "orphaned_records")
        for label, df in _orphans(t).items()
    ])


def signal_coverage(t: Tables) -> DataFrame:
    """Share of all persons with a scored review, and with both delivery dates,
    on at least one delivered order.

    Persons of the customer table enter with no signal and are merged with the
    per-order flags by one per-person aggregate, so no cross join is needed.
    """
    scored = t.reviews.where(F.col("review_score").isNotNull()).select("order_id").distinct()
    flags = (
        delivered_orders(t)
        .join(scored.withColumn("_scored", F.lit(1)), "order_id", "left")
        .select(
            PERSON,
            F.coalesce(F.col("_scored"), F.lit(0)).alias("_review"),
            F.when(F.col("order_delivered_customer_date").isNotNull()
                   & F.col("order_estimated_delivery_date").isNotNull(), 1).otherwise(0).alias("_delivery"),
        )
    )
    everyone = t.customers.where(F.col(PERSON).isNotNull()).select(
        PERSON, F.lit(0).alias("_review"), F.lit(0).alias("_delivery")
    )
    per_person = flags.unionByName(everyone).groupBy(PERSON).agg(
        F.max("_review").alias("_review"), F.max("_delivery").alias("_delivery")
    )
    totals = per_person.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(F.col("_review") == 1).alias("_review"),
        F.count_if(F.col("_delivery") == 1).alias("_delivery"),
    )
    rows = totals.select(
        F.explode(F.array(
            F.struct(F.lit("review_score").alias("signal"), F.col("_review").alias("covered_customers")),
            F.struct(F.lit("delivery").alias("signal"), F.col("_delivery").alias("covered_customers")),
        )).alias("_s"),
        "total_customers",
    )
    return rows.select(
        "_s.signal", "_s.covered_customers", "total_customers",
        half_up_percent(F.col("_s.covered_customers"), F.col("total_customers")).alias("pct_of_customers"),
    )


def records_per_person(t: Tables) -> DataFrame:
    """Persons by number of customer records, plus one row for records without a person."""
    per_person = t.customers.groupBy(PERSON).agg(F.count(F.lit(1)).alias("_n"))
    records = F.when(F.col(PERSON).isNotNull(), F.col("_n"))
    return (
        per_person.groupBy(records.alias("records"))
        .agg(F.count(F.lit(1)).alias("_persons"), F.sum("_n").alias("total_records"))
        .select(
            "records",
            F.when(F.col("records").isNotNull(), F.col("_persons")).alias("persons"),
            "total_records",
        )
    )


def category_spelling_variants(t: Tables) -> DataFrame:
    """Each raw category spelling, the category it folds into, its products and
    how many spellings fold into the same category."""
    grouped = (
        t.products.where(F.col("product_category_name").isNotNull())
        .groupBy(F.col("product_category_name").alias("raw_category"))
        .agg(F.count(F.lit(1)).alias("product_count"))
        .withColumn("normalized_category", norm_category("raw_category"))
    )
    variants = grouped.groupBy("normalized_category").agg(F.count(F.lit(1)).alias("variant_count"))
    return grouped.join(variants, "normalized_category").select(
        "raw_category", "normalized_category", "product_count", "variant_count"
    )


def order_version_audit(t: Tables) -> DataFrame:
    """Orders exported more than once in different rows: versions, first and
    current export time and status (exact copies count once)."""
    rows = once_per_key(t.purchases, *EXPORT_KEY).withColumn("_status", norm_status("order_status"))
    return (
        rows.groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("versions"),
             F.min("exported_at").alias("first_exported_at"),
             F.max("exported_at").alias("last_exported_at"),
             F.min_by("_status", "exported_at").alias("first_status"),
             F.max_by("_status", "exported_at").alias("current_status"))
        .where(F.col("versions") >= 2)
    )


def order_export_lag_report(t: Tables, late_after_days: int = 7) -> DataFrame:
    """Per purchase month: orders, orders exported more than ``late_after_days``
    after their last recorded event, and the greatest lag in whole days."""
    cur = current_of(t).where(F.col("order_purchase_timestamp").isNotNull())
    last_event = F.greatest("order_purchase_timestamp", "order_approved_at",
                            "order_delivered_carrier_date", "order_delivered_customer_date")
    lag_us = F.timestamp_diff("MICROSECOND", last_event, F.col("exported_at"))
    return (
        cur.select(F.trunc("order_purchase_timestamp", "month").alias("month"), lag_us.alias("_lag"))
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("orders"),
             F.count_if(F.col("_lag") > late_after_days * 86_400_000_000).alias("late_orders"),
             F.max("_lag").alias("_max"))
        .select("month", "orders", "late_orders",
                F.floor(F.col("_max") / F.lit(86_400_000_000)).cast("int").alias("max_lag_days"))
    )


def _report_rows(df: DataFrame, section: str, subject: F.Column, measures: list[str]) -> list[DataFrame]:
    return [
        df.select(F.lit(section).alias("section"), subject.cast("string").alias("subject"),
                  F.lit(m).alias("measure"), F.col(m).cast("string").alias("value"))
        for m in measures
    ]


def data_quality_report(t: Tables) -> DataFrame:
    """The exploration phase as one long report: section, subject, measure, value.

    Null profile, date range, status distribution and join integrity in one
    schema, so that they are computed and written together before analysis.
    """
    profile = null_profile(t)
    rows = _report_rows(profile, "null_profile",
                        F.concat_ws(".", "table_name", "column_name"), ["null_rows"])
    rows += _report_rows(profile.select("table_name", "total_rows").distinct(), "null_profile",
                         F.col("table_name"), ["total_rows"])
    span = order_date_range(t)
    rows += _report_rows(span, "order_date_range", F.lit("current orders"), span.columns)
    rows += _report_rows(order_status_distribution(t), "order_status_distribution",
                         F.col("order_status"), ["order_count", "pct_of_total"])
    rows += _report_rows(join_integrity(t), "join_integrity", F.col("join_check"), ["orphaned_records"])
    return _union(rows)


REPORT_SCHEMA = StructType([StructField(c, StringType()) for c in ("section", "subject", "measure", "value")])


def write_quality_report(report: DataFrame, target: str) -> str:
    """Commit the report below ``target`` as a new version, one folder per section."""
    table = VersionedTable(report.sparkSession, target, REPORT_SCHEMA)
    table.commit(f"run-{uuid.uuid4().hex}", report, partition_by=("section",))
    return table.current_path()


def _null_profile_sql() -> str:
    parts = []
    for name, schema in SCHEMAS.items():
        for f in schema.fields:
            parts.append(
                f"SELECT '{name}' AS table_name, '{f.name}' AS column_name, count(*) AS total_rows, "
                f"count(*) FILTER (WHERE \"{f.name}\" IS NULL) AS null_rows FROM {name}"
            )
    return "\nUNION ALL\n".join(parts)


NULL_PROFILE_SQL = _null_profile_sql()

ORDER_DATE_RANGE_SQL = "WITH " + CURRENT_ORDERS_CTE + """
SELECT min(order_purchase_timestamp) AS earliest_order, max(order_purchase_timestamp) AS latest_order,
       CAST(date_diff('day', CAST(min(order_purchase_timestamp) AS DATE),
                      CAST(max(order_purchase_timestamp) AS DATE)) AS INTEGER) AS date_span_days,
       count(*) AS total_orders, count(DISTINCT customer_id) AS unique_customers
FROM cur"""

ORDER_STATUS_DISTRIBUTION_SQL = "WITH " + CURRENT_ORDERS_CTE + """,
g AS (SELECT order_status, count(*) AS order_count FROM cur GROUP BY 1)
SELECT order_status, order_count,
       """ + _r("order_count * 100", "sum(order_count) OVER ()", 2) + """ AS pct_of_total
FROM g"""

ORPHANS_CTE = CURRENT_ORDERS_CTE + """,
orph AS (
    SELECT 'orders → customers' AS join_check, order_id AS record_id, CAST(NULL AS INTEGER) AS line_number,
           customer_id AS missing_key
    FROM cur o WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id)
    UNION ALL
    SELECT 'orders → items', order_id, NULL, order_id
    FROM cur o WHERE NOT EXISTS (SELECT 1 FROM purchase_items i WHERE i.order_id = o.order_id)
    UNION ALL
    SELECT 'orders → reviews', order_id, NULL, order_id
    FROM cur o WHERE NOT EXISTS (SELECT 1 FROM reviews r WHERE r.order_id = o.order_id)
    UNION ALL
    SELECT 'items → products', order_id, order_item_id, product_id
    FROM (SELECT DISTINCT * FROM purchase_items) i
    WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id)
)"""

ORPHAN_RECORDS_SQL = "WITH " + ORPHANS_CTE + "\nSELECT * FROM orph"

JOIN_INTEGRITY_SQL = "WITH " + ORPHANS_CTE + """,
labels(join_check) AS (VALUES ('orders → customers'), ('orders → items'), ('orders → reviews'), ('items → products'))
SELECT l.join_check, count(o.join_check) AS orphaned_records
FROM labels l LEFT JOIN orph o ON o.join_check = l.join_check GROUP BY l.join_check"""

SIGNAL_COVERAGE_SQL = "WITH " + DELIVERED_ORDERS_CTE + """,
everyone AS (SELECT count(DISTINCT customer_unique_id) AS total_customers FROM customers),
rev AS (
    SELECT count(DISTINCT d.customer_unique_id) AS n FROM dlv d
    WHERE EXISTS (SELECT 1 FROM reviews r WHERE r.order_id = d.order_id AND r.review_score IS NOT NULL)
),
del AS (
    SELECT count(DISTINCT customer_unique_id) AS n FROM dlv
    WHERE order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
),
s AS (
    SELECT 'review_score' AS signal, rev.n AS covered_customers, total_customers FROM rev, everyone
    UNION ALL
    SELECT 'delivery', del.n, total_customers FROM del, everyone
)
SELECT signal, covered_customers, total_customers,
       """ + _r("covered_customers * 100", "total_customers", 2) + """ AS pct_of_customers
FROM s"""

RECORDS_PER_PERSON_SQL = """WITH pp AS (
    SELECT customer_unique_id, count(*) AS n FROM customers GROUP BY 1
)
SELECT n AS records, count(*) AS persons, sum(n) AS total_records
FROM pp WHERE customer_unique_id IS NOT NULL GROUP BY n
UNION ALL
SELECT NULL, NULL, n FROM pp WHERE customer_unique_id IS NULL"""

CATEGORY_SPELLING_VARIANTS_SQL = """WITH g AS (
    SELECT product_category_name AS raw_category, count(*) AS product_count,
           lower(trim(product_category_name)) AS normalized_category
    FROM products WHERE product_category_name IS NOT NULL GROUP BY 1
)
SELECT raw_category, normalized_category, product_count,
       count(*) OVER (PARTITION BY normalized_category) AS variant_count
FROM g"""

ORDER_VERSION_AUDIT_SQL = """WITH d AS (SELECT DISTINCT * FROM purchases)
SELECT order_id, count(*) AS versions, min(exported_at) AS first_exported_at,
       max(exported_at) AS last_exported_at,
       arg_min(lower(trim(order_status)), exported_at) AS first_status,
       arg_max(lower(trim(order_status)), exported_at) AS current_status
FROM d GROUP BY order_id HAVING count(*) >= 2"""

ORDER_EXPORT_LAG_REPORT_SQL = "WITH " + CURRENT_ORDERS_CTE + """,
lg AS (
    SELECT date_trunc('month', order_purchase_timestamp)::DATE AS month,
           date_diff('microsecond',
                     greatest(order_purchase_timestamp, coalesce(order_approved_at, order_purchase_timestamp),
                              coalesce(order_delivered_carrier_date, order_purchase_timestamp),
                              coalesce(order_delivered_customer_date, order_purchase_timestamp)),
                     exported_at) AS lag_us
    FROM cur WHERE order_purchase_timestamp IS NOT NULL
)
SELECT month, count(*) AS orders, count(*) FILTER (WHERE lag_us > 7 * 86400000000) AS late_orders,
       CAST(floor(max(lag_us) / 86400000000.0) AS INTEGER) AS max_lag_days
FROM lg GROUP BY month"""
