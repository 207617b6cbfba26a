"""Loading the raw exports: declared schemas, rejected rows, copies, quarantine.

``load_order_tables`` reads each table with its fixed schema, sets aside rows
whose id columns are null (with the reason), drops exact copies, normalises
the noisy text keys and writes the kept tables.  Every table is a versioned
table: a load commits a new version and readers take the last one, so loading
twice leaves the same tables, not twice the rows, and nothing is deleted.

``quarantine_bad_rows`` applies the wider row checks (null keys, scores out
of range, negative amounts, delivery before purchase) and writes failing rows
in full to a quarantine table, keeping the passing rows loadable.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.text import norm_category, norm_state, norm_status
from pyspark.sql.types import StringType, StructField, StructType

from basketlens.sources.schemas import KEY_COLUMNS, SCHEMAS, TABLE_NAMES
from basketlens.sources.tables import Tables, load_tables
from basketlens.sources.versioned import VersionedTable

# Text columns normalised on load, per table.
NORMALISED = {
    "customers": {"customer_state": norm_state},
    "purchases": {"order_status": norm_status},
    "products": {"product_category_name": norm_category},
}

# Row checks in the order they are applied; a row reports the first it fails.
REASONS = ("null_key", "bad_score", "negative_amount", "delivery_before_purchase")

# Tables whose rows carry an order id.
ORDER_TABLES = ("purchases", "purchase_items", "reviews")


def _any_null(cols: tuple[str, ...]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def normalise(name: str, df: DataFrame) -> DataFrame:
    """Trim and case-fold the noisy text keys of one table; other text is untouched."""
    for col, fn in NORMALISED.get(name, {}).items():
        df = df.withColumn(col, fn(col))
    return df


def kept_rows(name: str, df: DataFrame) -> DataFrame:
    """Rows with all id columns present, exact copies once, text keys normalised."""
    return normalise(name, df.where(~_any_null(KEY_COLUMNS[name])).dropDuplicates())


def rejected_rows(name: str, df: DataFrame) -> DataFrame:
    """Rows missing an id column, in full, with the reason."""
    return df.where(_any_null(KEY_COLUMNS[name])).withColumn("reason", F.lit("null_key"))


def load_counts(name: str, df: DataFrame, kept: DataFrame) -> DataFrame:
    """Read, rejected, duplicate and kept row counts of one table with these ``kept`` rows."""
    read = df.agg(F.count(F.lit(1)).alias("rows_read"),
                  F.count_if(_any_null(KEY_COLUMNS[name])).alias("rows_rejected"))
    return read.crossJoin(kept.agg(F.count(F.lit(1)).alias("rows_kept"))).select(
        F.lit(name).alias("table_name"), "rows_read", "rows_rejected",
        (F.col("rows_read") - F.col("rows_rejected") - F.col("rows_kept")).alias("rows_duplicate"), "rows_kept",
    )


def load_report(t: Tables, kept: Tables | None = None) -> DataFrame:
    """Per table: rows read, rejected (null id), duplicate (extra exact copies), kept.

    With the ``kept`` tables that a load has written, rows need not be compared again.
    """
    return reduce(lambda a, b: a.unionByName(b), [
        load_counts(n, df, getattr(kept, n) if kept else kept_rows(n, df)) for n, df in t.as_dict().items()])


def _with_reason_schema(name: str) -> StructType:
    return StructType(SCHEMAS[name].fields + [StructField("reason", StringType())])


def _run_id() -> str:
    return f"run-{uuid.uuid4().hex}"


def kept_table(spark: SparkSession, target: str, name: str) -> VersionedTable:
    return VersionedTable(spark, f"{target}/kept/{name}", SCHEMAS[name])


def rejected_table(spark: SparkSession, target: str, name: str) -> VersionedTable:
    return VersionedTable(spark, f"{target}/rejected/{name}", _with_reason_schema(name))


def write_loaded(t: Tables, target: str) -> None:
    """Commit kept tables below ``<target>/kept/<table>`` and rejected rows with
    their reason below ``<target>/rejected/<table>`` as new versions."""
    run = _run_id()
    for name, df in t.as_dict().items():
        spark = df.sparkSession
        kept_table(spark, target, name).commit(run, kept_rows(name, df))
        rejected_table(spark, target, name).commit(run, rejected_rows(name, df))


def load_order_tables(spark: SparkSession, source: str, target: str, fmt: str = "parquet") -> DataFrame:
    """Read the raw tables, write kept and rejected rows below ``target``, and
    return the per-table counts."""
    raw = load_tables(spark, source, fmt)
    write_loaded(raw, target)
    return load_report(raw, read_kept(spark, target))


def read_kept(spark: SparkSession, target: str) -> Tables:
    """The kept tables written by :func:`load_order_tables`."""
    return Tables(**{name: kept_table(spark, target, name).current() for name in TABLE_NAMES})


def read_rejected(spark: SparkSession, target: str, name: str) -> DataFrame:
    """The rejected rows of one table from the last load below ``target``."""
    return rejected_table(spark, target, name).current()


def _checks(name: str) -> list[tuple[str, Column]]:
    checks = [("null_key", _any_null(KEY_COLUMNS[name]))]
    if name == "reviews":
        checks.append(("bad_score", F.col("review_score").isNotNull()
                       & ~F.col("review_score").between(1, 5)))
    if name == "purchase_items":
        checks.append(("negative_amount", (F.col("price") < 0) | (F.col("freight_value") < 0)))
    if name == "purchases":
        checks.append(("delivery_before_purchase",
                       F.col("order_delivered_customer_date") < F.col("order_purchase_timestamp")))
    return checks


def first_failure(name: str) -> Column:
    """The first failed check of a row of table ``name`` (null when it passes)."""
    expr = None
    for reason, failed in _checks(name):
        cond = F.coalesce(failed, F.lit(False))
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def with_reason(name: str, df: DataFrame) -> DataFrame:
    """Every row of the table with its first failing reason (null if it passes)."""
    return df.withColumn("reason", first_failure(name))


def quarantine_bad_rows(t: Tables) -> DataFrame:
    """One row per failing raw row (copies included): table, reason, first
    column as text, and the order id as text where the table has one."""
    frames = []
    for name, df in t.as_dict().items():
        order_col = (F.col("order_id").cast("string") if name in ORDER_TABLES
                     else F.lit(None).cast("string"))
        frames.append(
            with_reason(name, df).where(F.col("reason").isNotNull()).select(
                F.lit(name).alias("table_name"), "reason",
                F.col(df.columns[0]).cast("string").alias("record_id"),
                order_col.alias("order_id"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), frames)


def quarantine_table(spark: SparkSession, target: str, name: str) -> VersionedTable:
    return VersionedTable(spark, f"{target}/quarantine/{name}", _with_reason_schema(name))


def passing_table(spark: SparkSession, target: str, name: str) -> VersionedTable:
    return VersionedTable(spark, f"{target}/passing/{name}", SCHEMAS[name])


def write_quarantine(t: Tables, target: str) -> None:
    """Commit failing rows in full with their reason below ``<target>/quarantine/<table>``
    and passing rows below ``<target>/passing/<table>`` as new versions."""
    run = _run_id()
    for name, df in t.as_dict().items():
        spark = df.sparkSession
        marked = with_reason(name, df)
        quarantine_table(spark, target, name).commit(run, marked.where(F.col("reason").isNotNull()))
        passing_table(spark, target, name).commit(run, marked.where(F.col("reason").isNull()).drop("reason"))


def _key_null_sql(name: str) -> str:
    return " OR ".join(f"{c} IS NULL" for c in KEY_COLUMNS[name])


def _load_report_sql() -> str:
    parts = []
    for name in TABLE_NAMES:
        bad = _key_null_sql(name)
        parts.append(
            f"SELECT '{name}' AS table_name, count(*) AS rows_read, "
            f"count(*) FILTER (WHERE {bad}) AS rows_rejected, "
            f"count(*) - count(*) FILTER (WHERE {bad}) - "
            f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {name} WHERE NOT ({bad}))) AS rows_duplicate, "
            f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {name} WHERE NOT ({bad}))) AS rows_kept "
            f"FROM {name}"
        )
    return "\nUNION ALL\n".join(parts)


def _quarantine_sql() -> str:
    extra = {
        "reviews": "WHEN review_score IS NOT NULL AND review_score NOT BETWEEN 1 AND 5 THEN 'bad_score' ",
        "purchase_items": "WHEN price < 0 OR freight_value < 0 THEN 'negative_amount' ",
        "purchases": ("WHEN order_delivered_customer_date < order_purchase_timestamp "
                      "THEN 'delivery_before_purchase' "),
    }
    first = {"customers": "customer_id", "purchases": "order_id", "purchase_items": "order_id",
             "reviews": "review_id", "products": "product_id"}
    parts = []
    for name in TABLE_NAMES:
        order = "CAST(order_id AS VARCHAR)" if name in ORDER_TABLES else "CAST(NULL AS VARCHAR)"
        reason = f"CASE WHEN {_key_null_sql(name)} THEN 'null_key' {extra.get(name, '')}END"
        parts.append(
            f"SELECT * FROM (SELECT '{name}' AS table_name, {reason} AS reason, "
            f"CAST({first[name]} AS VARCHAR) AS record_id, {order} AS order_id FROM {name}) "
            f"WHERE reason IS NOT NULL"
        )
    return "\nUNION ALL\n".join(parts)


LOAD_ORDER_TABLES_SQL = _load_report_sql()

QUARANTINE_BAD_ROWS_SQL = _quarantine_sql()
