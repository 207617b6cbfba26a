"""Exact tiles and skew-safe sequence numbering against Spark's built-in windows."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from basketlens.functions.rounding import half_up_ratio
from basketlens.operators import tiles
from basketlens.operators.sequence import sequence_within_groups
from basketlens.operators.tiles import exact_tiles, tile_ends


def _frame(spark, rows):
    return spark.createDataFrame(rows, "id string, a int, b decimal(10,2)")


@pytest.mark.parametrize("n", [0, 1, 2, 4, 5, 6, 11, 37])
@pytest.mark.parametrize("parts", [1, 3])
def test_tiles_equal_ntile(spark, n, parts):
    rng = random.Random(n * 7 + parts)
    rows = [(f"p{i:03d}", rng.choice([None, 1, 2, 2, 3]),
             rng.choice([None, Decimal("1.50"), Decimal("2.25"), Decimal("9.00")])) for i in range(n)]
    df = _frame(spark, rows)
    orderings = {"ta": ("a", True), "tb": ("b", False)}
    got = sorted(exact_tiles(df, orderings, "id", 5, partitions=parts)
                 .select("id", "ta", "tb").collect())
    want = df
    for name, order in (("ta", F.col("a").desc_nulls_last()), ("tb", F.col("b").asc_nulls_first())):
        want = want.withColumn(name, F.ntile(5).over(Window.orderBy(order, "id")))
    want = sorted(want.select("id", "ta", "tb").collect())
    assert got == want


def test_tile_ends_give_ntile_sizes():
    for n in range(0, 61):
        for k in (3, 5, 10):
            ends = [0] + tile_ends(n, k)
            sizes = [b - a for a, b in zip(ends, ends[1:])]
            assert all(s >= 0 for s in sizes)
            if n >= k:
                assert max(sizes) - min(sizes) <= 1
                assert sizes == sorted(sizes, reverse=True)


def test_sequence_splits_a_hot_group(spark):
    rng = random.Random(5)
    # one group holds most rows, as a reseller account would
    rows = [("hot" if rng.random() < 0.7 else f"g{rng.randint(0, 9)}", rng.randint(0, 40), f"o{i:04d}")
            for i in range(600)]
    df = spark.createDataFrame(rows, "g string, t int, o string")
    cols = ["g", "o", "seq", "prev_t", "prev_o"]
    w = Window.partitionBy("g").orderBy("t", "o")
    want = sorted(df.select("g", "o", F.row_number().over(w), F.lag("t").over(w), F.lag("o").over(w)).collect())
    for parts in (2, 5, 9):
        got = sorted(sequence_within_groups(df, "g", ["t", "o"], ["t", "o"],
                                            partitions=parts).select(*cols).collect())
        assert got == want


def test_half_up_ratio_matches_exact_decimal(spark):
    from decimal import ROUND_HALF_UP, localcontext

    rng = random.Random(11)
    cases = []
    for _ in range(400):
        den = rng.randint(1, 10**6)
        num = rng.randint(-10**12, 10**12)
        cases.append((num, den))
        # exact halves at every scale
        half = den * rng.randint(-10**5, 10**5) * 10 + 5 * den
        cases.append((half, den * 10))
    for places in range(5):
        with localcontext() as ctx:
            ctx.prec = 60
            want = [(Decimal(n) / Decimal(d)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)
                    for n, d in cases]
        df = spark.createDataFrame(cases, "n long, d long")
        got = [r[0] for r in df.select(half_up_ratio(F.col("n"), F.col("d"), places)).collect()]
        assert got == want


def test_tiles_of_a_table_too_large_to_sort(spark, monkeypatch):
    """Boundaries are narrowed down first when more rows lie around them than are sorted."""
    monkeypatch.setattr(tiles, "SORTED", 30)
    monkeypatch.setattr(tiles, "SAMPLE", 50)
    rng = random.Random(3)
    df = _frame(spark, [(f"p{i:04d}", rng.choice([None, 1, 1, 1, 2]), Decimal(rng.randrange(10**5)) / 100) for i in range(3001)])
    df = df.repartition(5)
    got = exact_tiles(df, {"ta": ("a", True), "tb": ("b", False)}, "id").select("id", "ta", "tb")
    want = df.select("id", F.ntile(5).over(Window.orderBy(F.desc_nulls_last("a"), "id")), F.ntile(5).over(Window.orderBy("b", "id")))
    assert sorted(got.collect()) == sorted(want.collect())
