"""The five-table bundle and the readers that build it."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.sources.schemas import SCHEMAS, TABLE_NAMES


@dataclass(frozen=True)
class Tables:
    """The exported tables an analysis works on, as DataFrames.

    ``current`` optionally holds the current orders of ``purchases`` (the latest
    export per order, status normalised) already written out, so that a run of
    several analyses resolves order versions once instead of in every plan.
    ``delivered`` likewise holds the delivered ones with their person, total and
    number of lines (see ``plans.orders.delivered_with_totals``).
    """

    customers: DataFrame
    purchases: DataFrame
    purchase_items: DataFrame
    reviews: DataFrame
    products: DataFrame
    current: DataFrame | None = None
    delivered: DataFrame | None = None

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in TABLE_NAMES}

    def replace(self, **frames: DataFrame) -> "Tables":
        """A bundle with some frames swapped; new tables drop what was derived from the old ones."""
        merged = self.as_dict()
        merged["current"] = None if "purchases" in frames else self.current
        stale = {"purchases", "current", "customers", "purchase_items"} & set(frames)
        merged["delivered"] = None if stale else self.delivered
        merged.update(frames)
        return Tables(**merged)


def known_before(t: Tables, day: date) -> Tables:
    """The tables as known at the start of ``day``: orders exported and reviews answered before it.

    Customer records, order lines and products carry no time and stay as they are.
    """
    return t.replace(
        purchases=t.purchases.where(F.col("exported_at") < F.lit(day)),
        reviews=t.reviews.where(F.col("review_answer_timestamp") < F.lit(day)),
    )


def table_path(source: str, name: str, fmt: str = "parquet") -> str:
    """Location of one table below ``source``: ``<source>/<name>.<fmt>``."""
    return f"{source.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, source: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table with its declared schema.

    ``fmt`` is ``parquet`` or ``csv`` (a folder or file per table below
    ``source``), or ``table`` to read ``<source>.<name>`` from the catalog.
    Only the declared columns are kept, in declared order.
    """
    schema = SCHEMAS[name]
    if fmt == "table":
        df = spark.table(f"{source}.{name}")
    elif fmt == "parquet":
        df = spark.read.schema(schema).parquet(table_path(source, name, "parquet"))
    elif fmt == "csv":
        df = (
            spark.read.schema(schema)
            .option("header", "true")
            .option("mode", "PERMISSIVE")
            .option("multiLine", "true")
            .option("escape", '"')
            .csv(table_path(source, name, "csv"))
        )
    else:
        raise ValueError(f"unknown table format {fmt!r}")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def load_tables(spark: SparkSession, source: str, fmt: str = "parquet") -> Tables:
    """Read all five tables stored under ``source``."""
    return Tables(**{name: read_table(spark, source, name, fmt) for name in TABLE_NAMES})
