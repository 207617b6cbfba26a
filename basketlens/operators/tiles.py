"""Exact equal-count tiles over a whole table, without a single-task window.

``ntile(k) OVER (ORDER BY x)`` with no partition moves every row into one
task.  Value cut points (``percentile_approx``) cannot split ties the way
``ntile`` does.  Here each ordering is made total with a tie-break column,
and the exact rows at the tile boundaries are found with a distributed
selection:

1. the orderings are laid end to end, so that one search finds the boundaries of all;
2. a small sample of the keys shows between which two keys each boundary lies; one
   pass counts the rows up to these keys, which narrows the range around the
   boundary for certain, whatever the sample.  This repeats until few rows are left;
3. only the rows in those ranges are sorted, and the boundary keys read from them
   (k - 1 rows per ordering);
4. score every row in one projection: 1 + the number of boundary keys
   strictly before it.

So the rows themselves are never shuffled.

With ``N`` rows, ``q = N div k`` and ``m = N mod k``, tile ``j`` ends at rank
``j*q + min(j, m)``: the first ``m`` tiles hold one extra row, as ``ntile``
does.  Nulls sort below every value: first in ascending orders, last in
descending ones.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, DoubleType, FractionalType

from basketlens.session import shuffle_partitions, store

FLAG, VALUE = "_tile_flag", "_tile_value"
SORTED = 1 << 18        # most rows around a boundary that are sorted
SAMPLE = 4000           # keys that show where a boundary lies


def tile_ends(n: int, tiles: int) -> list[int]:
    """1-based rank of the last row of tiles 1 .. tiles-1, for ``n`` rows."""
    q, m = divmod(n, tiles)
    return [j * q + min(j, m) for j in range(1, tiles) if j * q + min(j, m) > 0]


def _sort_keys(measure: str, descending: bool, tie_break: str) -> list[Column]:
    """Three non-null key columns whose ascending order is the tile order."""
    value = F.col(measure)
    if descending:
        flag = F.when(value.isNull(), 1).otherwise(0)
        signed = -value
    else:
        flag = F.when(value.isNull(), 0).otherwise(1)
        signed = value
    return [
        flag.cast("int").alias(FLAG),
        F.coalesce(signed, F.lit(0)).alias(VALUE),
        F.col(tie_break).alias("_tile_tie"),
    ]


def _after(keys: list[Column], cut: tuple) -> Column:
    """Row key strictly after ``cut`` in lexicographic order (keys are non-null)."""
    (k1, k2, k3), (c1, c2, c3) = keys, cut
    l1, l2, l3 = F.lit(c1), F.lit(c2), F.lit(c3)
    return (k1 > l1) | ((k1 == l1) & ((k2 > l2) | ((k2 == l2) & (k3 > l3))))


class Span(NamedTuple):
    """Rows after the key ``low`` and up to ``high`` (None: no limit): ``size`` rows, with ``before`` ones ahead."""

    low: tuple | None
    high: tuple | None
    before: int
    size: int


def _boundary_keys(keyed: DataFrame, ranks: list[int], n: int, partitions: int) -> list[tuple]:
    """The sort keys found at the given 1-based ranks among ``n`` rows of nothing but non-null, unique keys."""
    key = F.struct(*keyed.columns)

    def literal(cut: tuple) -> Column:
        return F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(cut, keyed.schema.fields)])

    def inside(span: Span) -> Column:
        low = F.lit(True) if span.low is None else key > literal(span.low)
        return low if span.high is None else low & (key <= literal(span.high))

    span_of = {rank: Span(None, None, 0, n) for rank in ranks if 0 < rank <= n}
    for seed in itertools.count():
        spans = list(dict.fromkeys(span for span in span_of.values() if span.size > SORTED))
        if not spans:
            break
        share = min(1.0, SAMPLE * len(spans) / sum(span.size for span in spans))
        within = F.array(*map(inside, spans))
        sample = keyed.where(F.exists(within, lambda x: x)).sample(share, seed=seed).withColumn("_within", within)
        rows = [(tuple(row)[:-1], row["_within"]) for row in sample.sort(*keyed.columns).collect()]
        near = {}
        for rank, span in span_of.items():
            if span in spans:
                own = [cut for cut, member in rows if member[spans.index(span)]]
                at, margin = (rank - span.before) / span.size * len(own), 2 * len(own) ** 0.5
                near[rank] = [own[i] for i in (math.floor(at - margin), math.ceil(at + margin)) if 0 <= i < len(own)]
        cuts = list(dict.fromkeys(cut for found in near.values() for cut in found))
        if not cuts:
            continue
        upto = dict(zip(cuts, keyed.agg(*[F.count_if(key <= literal(cut)) for cut in cuts]).first()))
        for rank, found in near.items():
            low, high, before, size = span_of[rank]
            end = before + size
            for cut in found:
                if before < upto[cut] < rank:
                    low, before = cut, upto[cut]
                elif rank <= upto[cut] < end:
                    high, end = cut, upto[cut]
            span_of[rank] = Span(low, high, before, end - before)
    if not span_of:
        return []
    spans = list(dict.fromkeys(span_of.values()))
    member = F.array_compact(F.array(*[F.when(inside(span), i) for i, span in enumerate(spans)]))
    place = {rank: (spans.index(span), rank - span.before) for rank, span in span_of.items()}
    wanted = F.lit(False)
    for part, local in place.values():
        wanted = wanted | ((F.col("_span") == part) & (F.col("_pos") == local))
    found = (
        keyed.withColumn("_span", F.explode(member)).repartition(partitions, "_span")
        .withColumn("_pos", F.row_number().over(Window.partitionBy("_span").orderBy(*keyed.columns)))
        .where(wanted).collect()
    )
    by_place = {(r["_span"], r["_pos"]): tuple(r)[:-2] for r in found}
    return [by_place[place[rank]] for rank in ranks if rank in place]


def keys_at_ranks(df: DataFrame, measure: str, descending: bool, tie_break: str,
                  ranks: list[int], partitions: int | None = None) -> tuple[list[Column], list[tuple]]:
    """Sort keys of the rows at 1-based ``ranks`` in one total ordering.

    Returns the key columns (for comparisons with :func:`row_after`) and one
    key tuple per rank that exists.
    """
    keys = _sort_keys(measure, descending, tie_break)
    parts = partitions or max(1, shuffle_partitions(df.sparkSession))
    return keys, _boundary_keys(df.select(*keys), ranks, df.count(), parts)


def row_after(keys: list[Column], cut: tuple) -> Column:
    """True for rows strictly after the key ``cut`` (from :func:`keys_at_ranks`)."""
    return _after(keys, cut)


def exact_tiles(df: DataFrame, orderings: Mapping[str, tuple[str, bool]], tie_break: str,
                tiles: int = 5,
                partitions: int | None = None) -> DataFrame:
    """Add one tile column (1 .. ``tiles``) per ordering.

    ``orderings`` maps an output column to ``(measure, descending)``; ties are
    broken by ascending ``tie_break``, which must be unique and non-null.

    The input is written once beside the session's checkpoints;
    small jobs run while the plan is built.
    """
    spark = df.sparkSession
    base = store(df)
    n = base.count()
    ranks = tile_ends(n, tiles)
    parts = partitions or max(1, shuffle_partitions(spark))
    keys = {name: _sort_keys(measure, descending, tie_break) for name, (measure, descending) in orderings.items()}
    # the orderings are laid end to end, so that one search finds the boundaries of all
    number = _number_type([base.schema[measure].dataType for measure, _ in orderings.values()])
    laid = base.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("_tile_ordering"), flag, value.cast(number).alias(VALUE), tie)
        for i, (flag, value, tie) in enumerate(keys.values())])))
    places = [i * n + rank for i in range(len(keys)) for rank in ranks]
    cuts = _boundary_keys(laid, places, n * len(keys), parts)
    out = base
    for i, (name, own) in enumerate(keys.items()):
        score = F.lit(1)
        for _, *cut in cuts[i * len(ranks):(i + 1) * len(ranks)]:
            score = score + F.when(_after(own, cut), 1).otherwise(0)
        out = out.withColumn(name, score.cast("int"))
    return out


def _number_type(types: list[DataType]) -> DataType:
    """A type that holds the values of all measures exactly."""
    if any(isinstance(t, FractionalType) and not isinstance(t, DecimalType) for t in types):
        return DoubleType()
    return DecimalType(38, max([t.scale for t in types if isinstance(t, DecimalType)], default=0))
