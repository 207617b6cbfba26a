"""Shares of a grand total over small grouped results."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.rounding import half_up_percent


def with_share(grouped: DataFrame, measure: str, out: str, places: int = 2,
               measure_scale: int = 0) -> DataFrame:
    """Add ``out = 100 * measure / sum(measure)``, rounded half away from zero.

    Meant for grouped results with a bounded number of rows (statuses,
    segments, buckets): the grand total is a window over the whole result,
    which Spark evaluates in one task.  ``measure_scale`` is the number of
    decimal places of an exact decimal measure.
    """
    total = F.sum(measure).over(Window.partitionBy())
    return grouped.withColumn(out, half_up_percent(F.col(measure), total, places, measure_scale))
