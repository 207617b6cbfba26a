"""Jobs that keep tables between runs, as exports keep arriving."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from basketlens import jobs
from basketlens.operators.approx import heavy_hitters
from basketlens.plans.orders import current_orders
from basketlens.sources.schemas import PURCHASES, TABLE_NAMES


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _exports(spark, odd_dir, folder, rows):
    """A folder with the given export rows and all other tables."""
    for name in TABLE_NAMES:
        frame = rows if name == "purchases" else spark.read.parquet(f"{odd_dir}/{name}.parquet")
        frame.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_alert_comes_from_the_first_late_row(spark, tmp_path):
    """Two invented exports of one order, the later one received first."""
    day = datetime(2023, 1, 1)

    def export(delivered, exported):
        return ("o1", "c1", "delivered", day, day, day, datetime(2023, 1, delivered), datetime(2023, 1, 5), exported)

    rows = [export(15, datetime(2023, 3, 2)), export(20, datetime(2023, 3, 1))]
    for name, groups in (("one", [rows]), ("two", [rows[:1], rows[1:]])):
        target = tmp_path / name / "purchases.parquet"
        for group in groups:
            spark.createDataFrame(group, PURCHASES).coalesce(1).write.mode("append").parquet(str(target))
        got = jobs.streaming_late_delivery_alerts(spark, str(tmp_path / name), str(tmp_path / f"{name}-out"), 1)
        assert [r["days_late"] for r in got.collect()] == [10]


def test_heavy_hitters_need_their_share(spark):
    df = spark.range(1000).select(F.when(F.col("id") < 990, "a").when(F.col("id") < 996, "b").otherwise("c").alias("k"))
    assert [tuple(r) for r in heavy_hitters(df, "k", 20, "n", 0.005).collect()] == [("a", 990), ("b", 6)]
