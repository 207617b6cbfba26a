"""Job entry points: ``job(spark, source, ...) -> DataFrame``.

Each job reads the five exported tables stored under ``source`` (one Parquet
dataset per table, named like the table) with their declared schemas and
returns the analysis as a lazy DataFrame.  ``as_of`` defaults to the
snapshot's reporting date.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from basketlens.config import REPORT_DATE
from basketlens.plans import (
    behaviour,
    churn,
    deliveries,
    estimates,
    history,
    late_risk,
    models,
    offers,
    orders,
    quality,
    report_run,
    returning,
    rfm,
    sellers,
    summary,
    trends,
)
from basketlens.sources import loading, upsert
from basketlens.sources.tables import Tables, load_tables
from basketlens.streaming import counters, refresh


def tables(spark: SparkSession, source: str) -> Tables:
    """The five tables stored under ``source``."""
    return load_tables(spark, source)


# Base stages ---------------------------------------------------------------

def delivered_orders(spark: SparkSession, source: str) -> DataFrame:
    """Delivered current orders resolved to the person who placed them."""
    return orders.delivered_orders(tables(spark, source))


def delivered_order_lines(spark: SparkSession, source: str) -> DataFrame:
    """Lines of delivered current orders with person and line value."""
    return orders.delivered_order_lines(tables(spark, source))


def daily_customer_spend(spark: SparkSession, source: str) -> DataFrame:
    """Spend per person and purchase day."""
    return orders.daily_customer_spend(tables(spark, source))


# Churn ---------------------------------------------------------------------

def customer_recency(spark: SparkSession, source: str, as_of: date = REPORT_DATE) -> DataFrame:
    """Per person last delivered purchase, dated orders and recency."""
    return churn.customer_recency(tables(spark, source), as_of)


def churn_flags(spark: SparkSession, source: str, as_of: date = REPORT_DATE) -> DataFrame:
    """Per person churn status and 0/1 flag."""
    return churn.churn_flags(tables(spark, source), as_of)


def longest_idle_customers(spark: SparkSession, source: str, as_of: date = REPORT_DATE) -> DataFrame:
    """The twenty persons idle longest."""
    return churn.longest_idle_customers(tables(spark, source), as_of)


def churn_summary(spark: SparkSession, source: str, as_of: date = REPORT_DATE) -> DataFrame:
    """Persons and share per churn status."""
    return churn.churn_summary(tables(spark, source), as_of)


# RFM -----------------------------------------------------------------------

def rfm_values(spark: SparkSession, source: str, as_of: date = REPORT_DATE) -> DataFrame:
    """Per person recency, frequency in purchase days and monetary value."""
    return rfm.rfm_values(tables(spark, source), as_of)


def rfm_scores(spark: SparkSession, source: str, as_of: date = REPORT_DATE) -> DataFrame:
    """Exact quintile scores and the three-digit code per person."""
    return rfm.rfm_scores(tables(spark, source), as_of)


def top_rfm_customers(spark: SparkSession, source: str, as_of: date = REPORT_DATE) -> DataFrame:
    """The twenty highest-spending persons with their scores."""
    return rfm.top_rfm_customers(tables(spark, source), as_of)


def rfm_segments(spark: SparkSession, source: str, as_of: date = REPORT_DATE) -> DataFrame:
    """Each person's RFM segment."""
    return rfm.rfm_segments(tables(spark, source), as_of)


def rfm_segment_summary(spark: SparkSession, source: str, as_of: date = REPORT_DATE) -> DataFrame:
    """Persons, revenue and shares per segment."""
    return rfm.rfm_segment_summary(tables(spark, source), as_of)


def rfm_score_grid(spark: SparkSession, source: str, as_of: date = REPORT_DATE) -> DataFrame:
    """Persons and revenue per score triple."""
    return rfm.rfm_score_grid(tables(spark, source), as_of)


# Published summary ---------------------------------------------------------

def _stored_table(spark: SparkSession, name: str, source: str) -> str:
    """Where a table computed from ``source`` outlives the session: a folder in the warehouse."""
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{name}-{digest}"


def rfm_delivery_values(spark: SparkSession, source: str, as_of: date = REPORT_DATE) -> DataFrame:
    """Per person RFM values and mean delivery delay over fully dated lines."""
    return summary.rfm_delivery_values(tables(spark, source), as_of)


def customer_summary(spark: SparkSession, source: str, as_of: date = REPORT_DATE,
                     target: str | None = None) -> DataFrame:
    """The published customer summary, read from the table stored below ``target``.

    It is computed if that table has none for the date or the exports have changed.
    """
    return history.published_summary(
        tables(spark, source), as_of, target or _stored_table(spark, "customer_summary", source))


def priority_actions(spark: SparkSession, source: str, as_of: date = REPORT_DATE,
                     target: str | None = None) -> DataFrame:
    """The published summary's groups ranked by revenue."""
    return summary.priority_actions(customer_summary(spark, source, as_of, target))


def retention_campaign_lists(spark: SparkSession, source: str, as_of: date = REPORT_DATE,
                             target: str | None = None) -> DataFrame:
    """Campaign target lists from the published summary, written below ``target`` in one folder each."""
    lists = summary.retention_campaign_lists(customer_summary(spark, source, as_of))
    summary.write_campaign_lists(lists, target or _job_folder(spark, "campaigns", source))
    return lists


def customer_summary_history(spark: SparkSession, source: str, dates: Sequence[date] = history.SNAPSHOT_DATES,
                             target: str | None = None) -> DataFrame:
    """The customer summary as known on each date, from the table stored below ``target``."""
    return history.customer_summary_history(
        tables(spark, source), dates, target or _stored_table(spark, "customer_summary_history", source))


def lost_champions(spark: SparkSession, source: str, dates: Sequence[date] = history.SNAPSHOT_DATES,
                   target: str | None = None) -> DataFrame:
    """Former Champions in the stored summaries who no longer are on the last of ``dates``."""
    return history.lost_champions(customer_summary_history(spark, source, dates, target), max(dates))


def at_risk_product_offers(spark: SparkSession, source: str, as_of: date = REPORT_DATE) -> DataFrame:
    """Five products to offer each At Risk person."""
    return offers.at_risk_product_offers(tables(spark, source), customer_summary(spark, source, as_of))


def promising_followup_list(spark: SparkSession, source: str, as_of: date = REPORT_DATE) -> DataFrame:
    """Promising persons 30 to 60 days after their first purchase."""
    wide = summary.customer_summary_wide(tables(spark, source), as_of)
    return summary.promising_followup_list(wide, as_of)


# Churn drivers -------------------------------------------------------------

def churn_by_state(spark: SparkSession, source: str, as_of: date = REPORT_DATE) -> DataFrame:
    """Persons, churned persons and rate per state."""
    return churn.churn_by_state(tables(spark, source), as_of)


def customer_category_recency(spark: SparkSession, source: str, as_of: date = REPORT_DATE) -> DataFrame:
    """Per person and category: last purchase date and days since."""
    return churn.customer_category_recency(tables(spark, source), as_of)


def churn_by_category(spark: SparkSession, source: str, as_of: date = REPORT_DATE,
                      min_customers: int = 100) -> DataFrame:
    """Buyers, churned buyers and rate per category with enough buyers."""
    return churn.churn_by_category(tables(spark, source), as_of, min_customers)


def top_churn_categories(spark: SparkSession, source: str, as_of: date = REPORT_DATE) -> DataFrame:
    """The fifteen categories with the highest churn rate."""
    return churn.top_churn_categories(tables(spark, source), as_of)


def customer_delivery_profile(spark: SparkSession, source: str, as_of: date = REPORT_DATE) -> DataFrame:
    """Per person mean delay, late deliveries, recency and churn flag."""
    return churn.customer_delivery_profile(tables(spark, source), as_of)


def delivery_delay_vs_churn(spark: SparkSession, source: str, as_of: date = REPORT_DATE) -> DataFrame:
    """Churn rate, lateness and recency per lateness bucket."""
    return churn.delivery_delay_vs_churn(tables(spark, source), as_of)


def late_delivery_impacted_customers(spark: SparkSession, source: str,
                                     as_of: date = REPORT_DATE) -> DataFrame:
    """Persons with a delivery eight or more days late."""
    return churn.late_delivery_impacted_customers(tables(spark, source), as_of)


def category_delivery_churn(spark: SparkSession, source: str, as_of: date = REPORT_DATE) -> DataFrame:
    """Category churn split by the buyer's lateness bucket."""
    return churn.category_delivery_churn(tables(spark, source), as_of)


# Behaviour -----------------------------------------------------------------

def customer_lifetime_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Per person lifetime orders, spend and lifespan."""
    return behaviour.customer_lifetime_metrics(tables(spark, source))


def top_customers_by_spend(spark: SparkSession, source: str) -> DataFrame:
    """The twenty persons with the highest lifetime spend."""
    return behaviour.top_customers_by_spend(tables(spark, source))


def purchase_intervals(spark: SparkSession, source: str) -> DataFrame:
    """Each repeat order with its number and the gap since the previous one."""
    return behaviour.purchase_intervals(tables(spark, source))


def purchase_interval_stats(spark: SparkSession, source: str) -> DataFrame:
    """Per repeat buyer: gaps and their mean, least and greatest."""
    return behaviour.purchase_interval_stats(tables(spark, source))


def top_repeat_buyers(spark: SparkSession, source: str) -> DataFrame:
    """The twenty persons with the most repeat purchases."""
    return behaviour.top_repeat_buyers(tables(spark, source))


def customer_review_profile(spark: SparkSession, source: str) -> DataFrame:
    """Per person orders, scored reviews and score counts."""
    return behaviour.customer_review_profile(tables(spark, source))


def review_score_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Reviewing persons per mean score."""
    return behaviour.review_score_distribution(tables(spark, source))


def repeat_purchase_rate(spark: SparkSession, source: str) -> DataFrame:
    """Share of persons with more than one delivered order."""
    return behaviour.repeat_purchase_rate(tables(spark, source))


# Data quality --------------------------------------------------------------

def null_profile(spark: SparkSession, source: str) -> DataFrame:
    """Rows and nulls per column of each table."""
    return quality.null_profile(tables(spark, source))


def order_date_range(spark: SparkSession, source: str) -> DataFrame:
    """First and last purchase, span, orders and customer records."""
    return quality.order_date_range(tables(spark, source))


def order_status_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Current orders and share per status."""
    return quality.order_status_distribution(tables(spark, source))


def join_integrity(spark: SparkSession, source: str) -> DataFrame:
    """Records failing each of the four joins."""
    return quality.join_integrity(tables(spark, source))


def orphan_records(spark: SparkSession, source: str) -> DataFrame:
    """The records behind the join checks."""
    return quality.orphan_records(tables(spark, source))


def signal_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Share of persons with a review score and with delivery dates."""
    return quality.signal_coverage(tables(spark, source))


def records_per_person(spark: SparkSession, source: str) -> DataFrame:
    """Persons by number of customer records."""
    return quality.records_per_person(tables(spark, source))


def category_spelling_variants(spark: SparkSession, source: str) -> DataFrame:
    """Raw category spellings and the category each folds into."""
    return quality.category_spelling_variants(tables(spark, source))


def order_version_audit(spark: SparkSession, source: str) -> DataFrame:
    """Orders exported in more than one state."""
    return quality.order_version_audit(tables(spark, source))


def order_export_lag_report(spark: SparkSession, source: str) -> DataFrame:
    """Orders reaching the export late, per purchase month."""
    return quality.order_export_lag_report(tables(spark, source))


def data_quality_report(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """The whole exploration phase as one report, written below ``target``."""
    report = quality.data_quality_report(tables(spark, source))
    quality.write_quality_report(report, target or _job_folder(spark, "quality", source))
    return report


# Trends and revenue --------------------------------------------------------

def state_revenue_trend(spark: SparkSession, source: str) -> DataFrame:
    """Delivered orders, buyers and revenue per customer state and purchase month."""
    return trends.state_revenue_trend(tables(spark, source))


def monthly_revenue_trend(spark: SparkSession, source: str) -> DataFrame:
    """Delivered orders, buyers and revenue per month."""
    return trends.monthly_revenue_trend(tables(spark, source))


def weekly_active_buyers(spark: SparkSession, source: str) -> DataFrame:
    """Distinct buyers per week."""
    return trends.weekly_active_buyers(tables(spark, source))


def cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Repeat buyers per first-purchase cohort and month."""
    return trends.cohort_retention(tables(spark, source))


def delivery_time_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Days to deliver and share late per month."""
    return trends.delivery_time_by_month(tables(spark, source))


def delivery_performance_by_state(spark: SparkSession, source: str) -> DataFrame:
    """Delay, share late and days to deliver per state."""
    return trends.delivery_performance_by_state(tables(spark, source))


def order_value_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Delivered orders per value band."""
    return trends.order_value_distribution(tables(spark, source))


def order_value_quintiles(spark: SparkSession, source: str) -> DataFrame:
    """Delivered orders in exact value quintiles."""
    return trends.order_value_quintiles(tables(spark, source))


def category_revenue_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Categories ranked by delivered revenue."""
    return trends.category_revenue_ranking(tables(spark, source))


def revenue_share_by_category(spark: SparkSession, source: str) -> DataFrame:
    """Delivered revenue share per category."""
    return trends.revenue_share_by_category(tables(spark, source))


def revenue_concentration(spark: SparkSession, source: str, as_of: date = REPORT_DATE) -> DataFrame:
    """Revenue share of the top spenders."""
    return trends.revenue_concentration(tables(spark, source), as_of)


def review_vs_delivery(spark: SparkSession, source: str) -> DataFrame:
    """Review scores by delivery lateness."""
    return trends.review_vs_delivery(tables(spark, source))


def segment_by_state(spark: SparkSession, source: str, as_of: date = REPORT_DATE) -> DataFrame:
    """Persons and revenue per segment and state."""
    return trends.segment_by_state(tables(spark, source), as_of)


def segment_migration(spark: SparkSession, source: str,
                      date_a: date = trends.MIGRATION_DATES[0],
                      date_b: date = trends.MIGRATION_DATES[1]) -> DataFrame:
    """Movement of persons between segments from ``date_a`` to ``date_b``."""
    return trends.segment_migration(tables(spark, source), date_a, date_b)


# Loading -------------------------------------------------------------------

def _job_folder(spark: SparkSession, job: str, source: str) -> str:
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return upsert.scratch_folder(spark, f"{job}-{digest}")


def load_order_tables(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Read the raw tables, write kept and rejected rows, report the counts.

    ``target`` defaults to a job folder below the session's checkpoint folder.
    """
    return loading.load_order_tables(spark, source, target or _job_folder(spark, "load", source))


def quarantine_bad_rows(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Write failing rows in full to the quarantine table and list them."""
    raw = tables(spark, source)
    loading.write_quarantine(raw, target or _job_folder(spark, "quarantine", source))
    return loading.quarantine_bad_rows(raw)


def current_orders_upsert(spark: SparkSession, source: str, target: str | None = None,
                          days: int = upsert.PERIOD_DAYS) -> DataFrame:
    """Merge the exported order rows batch by batch into the current-orders table."""
    raw = tables(spark, source)
    return upsert.upsert_current_orders(
        spark, raw.purchases, target or _job_folder(spark, "current_orders", source), days
    )


# Approximate summaries -----------------------------------------------------

def approx_buyers_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Delivered orders and estimated distinct buyers per month."""
    return estimates.approx_buyers_by_month(tables(spark, source))


def approx_monetary_cutoffs(spark: SparkSession, source: str, as_of: date = REPORT_DATE) -> DataFrame:
    """Approximate monetary quintile cut points."""
    return estimates.approx_monetary_cutoffs(tables(spark, source), as_of)


def approx_top_products(spark: SparkSession, source: str) -> DataFrame:
    """Most-sold products by delivered lines."""
    return estimates.approx_top_products(tables(spark, source))


def approx_delivery_delay_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Approximate median and 90th percentile delivery delay per state."""
    return estimates.approx_delivery_delay_percentiles(tables(spark, source))


# Streaming -----------------------------------------------------------------

streaming_order_status_counts = counters.streaming_order_status_counts
streaming_daily_revenue = counters.streaming_daily_revenue
streaming_customer_last_purchase = counters.streaming_customer_last_purchase
streaming_late_delivery_alerts = counters.streaming_late_delivery_alerts
streaming_review_score_by_day = counters.streaming_review_score_by_day


# Incremental summary and the full report run -------------------------------

def incremental_customer_summary_refresh(spark: SparkSession, source: str, as_of: date = REPORT_DATE,
                                         target: str | None = None, days: int = upsert.PERIOD_DAYS) -> DataFrame:
    """Refresh the published customer summary over the exports in batches."""
    return refresh.refresh_in_batches(
        spark, tables(spark, source), target or _job_folder(spark, "summary_refresh", source), as_of, days
    )


def retention_report_run(spark: SparkSession, source: str, as_of: date = REPORT_DATE,
                         target: str | None = None) -> DataFrame:
    """Run all five phases from raw tables to the priority table; lists the outputs."""
    return report_run.run_retention_report(
        spark, source, target or _job_folder(spark, "report", source), as_of
    )


# Models --------------------------------------------------------------------

def churn_propensity_model(spark: SparkSession, source: str, as_of: date = REPORT_DATE) -> DataFrame:
    """Each person's estimated chance of churning within 180 days."""
    return models.churn_propensity_model(tables(spark, source), as_of)


def review_score_model(spark: SparkSession, source: str) -> DataFrame:
    """Each delivered order's chance of a low review score."""
    return models.review_score_model(tables(spark, source))


def rfm_cluster_segments(spark: SparkSession, source: str, as_of: date = REPORT_DATE) -> DataFrame:
    """Persons clustered by k-means on their RFM values."""
    return models.rfm_cluster_segments(tables(spark, source), as_of)


def customer_value_forecast(spark: SparkSession, source: str, as_of: date = REPORT_DATE) -> DataFrame:
    """Each person's expected spend over the next 180 days."""
    return models.customer_value_forecast(tables(spark, source), as_of)


def late_delivery_risk(spark: SparkSession, source: str, cutoff: date = late_risk.CUTOFF) -> DataFrame:
    """Each order's chance, when placed, of arriving after its promised date."""
    return late_risk.late_delivery_risk(tables(spark, source), cutoff)


# Returning buyers and deliveries -------------------------------------------

def repurchase_curve(spark: SparkSession, source: str, as_of: date = REPORT_DATE) -> DataFrame:
    """Share of buyers not back after each number of days."""
    return returning.repurchase_curve(tables(spark, source), as_of)


def late_first_delivery_effect(spark: SparkSession, source: str, as_of: date = REPORT_DATE) -> DataFrame:
    """Buyers who return after a late first delivery, against punctual peers."""
    return returning.late_first_delivery_effect(tables(spark, source), as_of)


def late_delivery_causes(spark: SparkSession, source: str) -> DataFrame:
    """Late orders per state by who caused the delay."""
    return deliveries.late_delivery_causes(tables(spark, source))


def overdue_open_orders(spark: SparkSession, source: str, as_of: date = REPORT_DATE) -> DataFrame:
    """Open orders past their promised date with the buyer's segment."""
    return deliveries.overdue_open_orders(tables(spark, source), customer_summary(spark, source, as_of), as_of)


# Sellers -------------------------------------------------------------------

def seller_scorecard(spark: SparkSession, source: str) -> DataFrame:
    """Lines, revenue, buyers, late share and review score per seller."""
    return sellers.seller_scorecard(tables(spark, source))
