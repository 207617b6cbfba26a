"""The five-phase report run writes every output and publishes the summary."""

from __future__ import annotations

from basketlens.config import REPORT_DATE
from basketlens.plans import report_run


def test_report_run_outputs_equal_standalone_analyses(spark, odd_dir, tmp_path):
    """Reading the materialised current orders gives the same outputs as
    resolving order versions inside each analysis."""
    from basketlens.plans import behaviour, churn, quality, rfm
    from basketlens.sources import loading
    from conftest import rows_of_spark

    target = str(tmp_path / "run")
    listing = report_run.run_retention_report(spark, odd_dir, target, REPORT_DATE)
    paths = {r["output"]: r["path"] for r in listing.collect()}
    kept = loading.read_kept(spark, f"{target}/phase1/tables")
    assert kept.current is None
    standalone = {
        "data_quality_report": quality.data_quality_report(kept),
        "customer_lifetime_metrics": behaviour.customer_lifetime_metrics(kept),
        "purchase_interval_stats": behaviour.purchase_interval_stats(kept),
        "customer_review_profile": behaviour.customer_review_profile(kept),
        "rfm_segment_summary": rfm.rfm_segment_summary(kept, REPORT_DATE),
        "churn_summary": churn.churn_summary(kept, REPORT_DATE),
        "churn_by_category": churn.churn_by_category(kept, REPORT_DATE),
        "delivery_delay_vs_churn": churn.delivery_delay_vs_churn(kept, REPORT_DATE),
    }
    for name, df in standalone.items():
        written = spark.read.parquet(paths[name])
        assert rows_of_spark(written) == rows_of_spark(df), name


def test_replacing_purchases_drops_current(spark, odd_tables):
    from basketlens.plans.orders import current_orders

    with_current = odd_tables.replace(current=current_orders(odd_tables.purchases))
    assert with_current.current is not None
    assert with_current.replace(reviews=odd_tables.reviews).current is not None
    assert with_current.replace(purchases=odd_tables.purchases).current is None


def test_stored_delivered_orders_are_not_joined_again(spark, odd_tables, monkeypatch):
    """Analyses start from the delivered orders that a run holds, with the same results."""
    from basketlens.plans import behaviour, churn, orders, rfm
    from conftest import rows_of_spark

    held = odd_tables.replace(delivered=orders.delivered_with_totals(odd_tables).persist())
    analyses = {
        "lifetime": behaviour.customer_lifetime_metrics,
        "churn": lambda t: churn.churn_summary(t, REPORT_DATE),
        "category": lambda t: churn.churn_by_category(t, REPORT_DATE, min_customers=1),
        "earlier": lambda t: rfm.rfm_values(t, REPORT_DATE, purchased_before=REPORT_DATE.replace(year=2022)),
    }
    want = {name: rows_of_spark(analysis(odd_tables)) for name, analysis in analyses.items()}
    monkeypatch.delattr(orders, "attach_person")
    for name, analysis in analyses.items():
        assert rows_of_spark(analysis(held)) == want[name], name
    held.delivered.unpersist()
    assert held.replace(customers=odd_tables.customers).delivered is None
