"""Latest version per key: the upsert semantics of exported rows.

An order can be exported several times; its current state is the row with the
greatest export time.  Rows equal in key and export time are exact copies, so
the pick is deterministic.  One hash shuffle on the key; no key is hot (an
order has a handful of versions), and the result stays hash-partitioned on the
key, which later joins on that key reuse.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_version(df: DataFrame, key: Sequence[str] | str, version_col: str,
                   tie_break: Sequence[str] = ()) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version_col``.

    ``tie_break`` columns (descending) decide between rows with equal version;
    without them equal-version rows must be exact copies.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order = [F.col(version_col).desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in tie_break]
    w = Window.partitionBy(*keys).orderBy(*order)
    return (
        df.withColumn("_version_rank", F.row_number().over(w))
        .where(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


def once_per_key(df: DataFrame, *keys: str) -> DataFrame:
    """One row per key of a table whose rows with equal keys are copies.

    Only the key and the columns that are used later are read and moved.
    """
    return df.dropDuplicates(list(keys))


LINE_KEY = ("order_id", "order_item_id")
EXPORT_KEY = ("order_id", "exported_at")


def exact_distinct(df: DataFrame) -> DataFrame:
    """Rows with exact copies kept once (all columns compared)."""
    return df.dropDuplicates()


def distinct_by_digest(df: DataFrame, long_columns: Sequence[str]) -> DataFrame:
    """Rows with exact copies once, comparing long text columns by a SHA-256 digest.

    The short columns are compared as they are; the long ones (free-text
    review comments) only through one digest of all of them, so the shuffle
    carries 32 bytes instead of the texts.  The digested columns are
    dropped from the result.
    """
    short = [c for c in df.columns if c not in long_columns]
    digest = F.unhex(F.sha2(F.to_json(F.struct(*[F.col(c) for c in long_columns])), 256))
    return df.withColumn("_digest", digest).dropDuplicates(short + ["_digest"]).select(*short)
