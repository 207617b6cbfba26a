"""Skew-safe numbering of rows within groups, with the previous row's values.

``row_number()`` and ``lag()`` over ``Window.partitionBy(group)`` put each group
in one task, so one very large group (a reseller with a third of all orders)
becomes a straggler.  Here the rows are range-partitioned on the whole sort
key ``(group, order...)``, which splits a large group over several ranges:

1. range-partition and checkpoint, recording each row's range;
2. per range (one row each): row count, first and last group, the last row's
   carried values, and how many rows the last group has there;
3. on that small table, work out for every range how many rows of its first
   group lie in earlier ranges and which row precedes it;
4. number rows within (range, group) and add the carried offset; the first
   row of a continued group takes its predecessor from the previous range.

The window in step 4 is partitioned by (range, group), so no task holds more
than one range.  The per-range table has at most one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from basketlens.session import materialize, shuffle_partitions


def _walk(bounds: list, edges: dict[int, int], carry: Sequence[str]) -> list[tuple]:
    """Offsets and predecessors per range from the per-range summaries."""
    out = []
    run_group, run_count, prev_last, prev_group = None, 0, None, None
    for b in sorted(bounds, key=lambda r: r["_range"]):
        rng = b["_range"]
        last_n = edges[rng]
        continued = prev_group is not None and b["first_group"] == prev_group
        offset = run_count if continued and b["first_group"] == run_group else 0
        prev_vals = tuple(prev_last) if continued else tuple(None for _ in carry)
        out.append((rng, b["first_group"], offset, *prev_vals))
        if b["first_group"] == b["last_group"]:
            run_group, run_count = b["first_group"], offset + b["n"]
        else:
            run_group, run_count = b["last_group"], last_n
        prev_group = b["last_group"]
        prev_last = [b[f"last_{c}"] for c in carry]
    return out


def sequence_within_groups(df: DataFrame, group: str, order: Sequence[str],
                           carry: Sequence[str] = (), seq_col: str = "seq",
                           partitions: int | None = None) -> DataFrame:
    """Add ``seq_col`` (1-based position within ``group`` by ``order``) and
    ``prev_<c>`` (the previous row's ``c`` in the group, null for the first) for
    every ``c`` in ``carry``.

    ``group`` plus ``order`` must identify a row.
    """
    order = list(order)
    spark = df.sparkSession
    keys = [group, *order]
    parts = partitions or shuffle_partitions(spark)
    ranged = materialize(
        df.repartitionByRange(parts, *keys).withColumn("_range", F.spark_partition_id())
    )
    last_fields = keys + [c for c in carry if c not in keys]
    bounds = (
        ranged.groupBy("_range")
        .agg(F.count(F.lit(1)).alias("n"),
             F.min(F.struct(*keys)).alias("_first"),
             F.max(F.struct(*last_fields)).alias("_last"))
        .select("_range", "n",
                F.col("_first").getField(group).alias("first_group"),
                F.col("_last").getField(group).alias("last_group"),
                *[F.col("_last").getField(c).alias(f"last_{c}") for c in carry])
        .collect()
    )
    if not bounds:
        out = ranged.drop("_range").withColumn(seq_col, F.lit(None).cast("int"))
        for c in carry:
            out = out.withColumn(f"prev_{c}", F.lit(None).cast(df.schema[c].dataType))
        return out
    group_type = df.schema[group].dataType
    ends = spark.createDataFrame(
        [(b["_range"], b["last_group"]) for b in bounds],
        StructType([StructField("_range", LongType()), StructField("_lg", group_type)]),
    )
    edge_rows = (
        ranged.join(F.broadcast(ends), "_range")
        .groupBy("_range")
        .agg(F.count_if(F.col(group) == F.col("_lg")).alias("last_n"))
        .collect()
    )
    edges = {r["_range"]: r["last_n"] for r in edge_rows}
    fix_schema = StructType(
        [StructField("_range", LongType()), StructField("_fix_group", group_type),
         StructField("_offset", LongType())]
        + [StructField(f"_prev_{c}", df.schema[c].dataType) for c in carry]
    )
    fixes = spark.createDataFrame(_walk(bounds, edges, carry), fix_schema)
    w = Window.partitionBy("_range", group).orderBy(*order)
    local = F.row_number().over(w)
    continues = F.col(group) == F.col("_fix_group")
    out = ranged.join(F.broadcast(fixes), "_range", "left").withColumn("_local", local)
    out = out.withColumn(
        seq_col, (F.col("_local") + F.when(continues, F.col("_offset")).otherwise(0)).cast("int")
    )
    for c in carry:
        out = out.withColumn(
            f"prev_{c}",
            F.when(F.col("_local") == 1, F.when(continues, F.col(f"_prev_{c}")))
            .otherwise(F.lag(c).over(w)),
        )
    drop = ["_range", "_fix_group", "_offset", "_local"] + [f"_prev_{c}" for c in carry]
    return out.drop(*drop)
