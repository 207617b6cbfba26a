"""Top-k with an explicit, total tie order.

``orderBy().limit()`` plans as ``TakeOrderedAndProject``: every partition
keeps its own best k rows and only those reach the final merge, so no task
sees more than k rows per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame


def top_k(df: DataFrame, k: int | None, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows in ``order`` (all rows, sorted, when ``k`` is None)."""
    ordered = df.orderBy(*order)
    return ordered if k is None else ordered.limit(k)
