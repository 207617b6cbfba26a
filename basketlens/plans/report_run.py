"""The whole retention report as one run, phase by phase.

1. load: raw tables read with declared schemas, kept and rejected rows written;
2. quality: null profile, date range, status distribution, join integrity;
3. metrics: lifetime metrics, purchase-interval statistics, review profile;
4. segments and churn: segment summary, churn summary, category churn,
   delivery delay against churn;
5. output: the customer summary published and the priority table read from it.

Phases 2 to 5 read the kept tables of phase 1.  Phase 1 also writes the
current orders (the latest export per order) once, so the later phases read
them instead of each resolving order versions with its own shuffle of all
exports.  The delivered ones are also joined with their persons and totals only
once, and held by person during the run, so that measures of persons need no
further shuffle.  Every output is committed as a
new version of a versioned table below ``target`` (earlier runs stay in place),
and the run returns one row per output with its row count and location.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from basketlens.plans import behaviour, churn, quality, rfm, summary
from basketlens.plans.orders import current_orders, delivered_with_totals
from basketlens.plans.rfm import PERSON
from basketlens.session import shuffle_partitions
from basketlens.sources import loading
from basketlens.sources.versioned import VersionedTable


def run_retention_report(spark: SparkSession, source: str, target: str, as_of: date) -> DataFrame:
    """Run all phases in order and list what was written."""
    target = target.rstrip("/")
    written: list[tuple[int, str, str]] = []

    run = f"run-{uuid.uuid4().hex}"

    def save(phase: int, name: str, df: DataFrame) -> None:
        table = VersionedTable(spark, f"{target}/phase{phase}/{name}", df.schema)
        table.commit(run, df)
        written.append((phase, name, table.current_path()))

    save(1, "load_report", loading.load_order_tables(spark, source, f"{target}/phase1/tables"))
    t = loading.read_kept(spark, f"{target}/phase1/tables")
    save(1, "current_orders", current_orders(t.purchases))
    t = t.replace(current=spark.read.parquet(written[-1][2]))
    delivered = delivered_with_totals(t).repartition(shuffle_partitions(spark), PERSON).persist(StorageLevel.MEMORY_AND_DISK)
    t = t.replace(delivered=delivered)
    save(2, "data_quality_report", quality.data_quality_report(t))
    save(3, "customer_lifetime_metrics", behaviour.customer_lifetime_metrics(t))
    save(3, "purchase_interval_stats", behaviour.purchase_interval_stats(t))
    save(3, "customer_review_profile", behaviour.customer_review_profile(t))
    save(4, "rfm_segment_summary", rfm.rfm_segment_summary(t, as_of))
    save(4, "churn_summary", churn.churn_summary(t, as_of))
    save(4, "churn_by_category", churn.churn_by_category(t, as_of))
    save(4, "delivery_delay_vs_churn", churn.delivery_delay_vs_churn(t, as_of))
    published = summary.publish_summary(summary.customer_summary(t, as_of))
    save(5, "customer_summary", published)
    save(5, "priority_actions", summary.priority_actions(summary.read_summary(spark)))
    delivered.unpersist()
    rows = [(phase, name, spark.read.parquet(path).count(), path) for phase, name, path in written]
    return spark.createDataFrame(rows, "phase int, output string, rows bigint, path string")
