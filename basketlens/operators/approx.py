"""Approximate summaries that stay cheap at any size.

* distinct counts with HyperLogLog++ (``approx_count_distinct``), merged
  map-side, so a month's buyers never meet in one task as a set;
* value cut points with Spark's quantile sketch (``percentile_approx``);
* heavy hitters by a two-pass count: a map-side-combined count per key, then
  a bounded top-k.  Counts are exact, only the listing is bounded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(col: str, relative_error: float = 0.01) -> Column:
    """HyperLogLog++ distinct count with the given relative standard deviation."""
    return F.approx_count_distinct(col, rsd=relative_error)


def approx_quantiles(col: str, probabilities: Sequence[float], accuracy: int = 10_000) -> Column:
    """Quantile sketch: an array of values whose ranks lie within ``1/accuracy``
    of each probability."""
    return F.percentile_approx(col, list(probabilities), accuracy)


def heavy_hitters(df: DataFrame, key: str, k: int, count_col: str = "count",
                  least_share: float = 0.0) -> DataFrame:
    """The ``k`` keys with the most rows, with their counts, ties by key.

    Keys with less than ``least_share`` of all rows are left out.

    The per-key count combines map-side (a hot key is a partial count per
    task); the top-k keeps at most ``k`` rows per partition.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_col))
    if least_share:
        total = counts.agg(F.sum(count_col).alias("_total"))      # one row
        counts = counts.join(F.broadcast(total), F.col(count_col) >= least_share * F.col("_total")).drop("_total")
    return counts.orderBy(F.col(count_col).desc(), F.col(key).asc()).limit(k)
