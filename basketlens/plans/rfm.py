"""Recency, frequency and monetary values, quintile scores and segments.

Frequency counts distinct purchase days, so several orders on one day are one
purchase occasion.  Scores are exact equal-count quintiles over the whole
population with ties broken by ascending person id, so equal values can get
different scores; only the tie rule decides.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from basketlens.functions.rounding import half_up_mean, half_up_percent, sql_half_up_ratio, sql_units
from basketlens.functions.rules import rfm_segment
from basketlens.operators.tiles import exact_tiles
from basketlens.operators.topk import top_k
from basketlens.plans.orders import DELIVERED_LINES_CTE, delivered_order_totals_wide
from basketlens.sources.tables import Tables

PERSON = "customer_unique_id"
MONEY = DecimalType(38, 2)

# Score column -> (measure, descending): recent buyers, frequent buyers and big
# spenders all score 5.
RFM_ORDERINGS = {
    "r_score": ("recency_days", True),
    "f_score": ("frequency", False),
    "m_score": ("monetary", False),
}


def rfm_from_days(daily: DataFrame, as_of: date) -> DataFrame:
    """Person-level RFM values from rows of (person, order_day, daily_spend).

    The person-day collapse runs first, so a hot person is spread over its
    days before the per-person aggregate, which combines map-side.
    """
    return (
        daily.groupBy(PERSON)
        .agg(
            F.max("order_day").alias("_last_day"),
            F.count("order_day").alias("frequency"),
            F.sum("daily_spend").alias("_spend"),
        )
        .select(
            PERSON,
            F.datediff(F.lit(as_of), F.col("_last_day")).alias("recency_days"),
            F.col("frequency"),
            F.col("_spend").cast(MONEY).alias("monetary"),
        )
    )


def rfm_values(t: Tables, as_of: date, purchased_before: date | None = None) -> DataFrame:
    """Per person: days since the last purchase date, distinct purchase days and spend.

    Over lines of delivered orders (placed before ``purchased_before`` if
    given).  Spend skips null line values and is null when all are null; a null
    purchase day adds spend but no frequency.
    """
    daily = (
        delivered_order_totals_wide(t, purchased_before=purchased_before)
        .groupBy(PERSON, "order_day")
        .agg(F.sum("order_total").alias("daily_spend"))
    )
    return rfm_from_days(daily, as_of)


def score(values: DataFrame) -> DataFrame:
    """Add r, f and m quintile scores and the three-digit code to RFM values."""
    scored = exact_tiles(values, RFM_ORDERINGS, tie_break=PERSON, tiles=5)
    return scored.withColumn(
        "rfm_combined",
        F.concat(*[F.col(c).cast("string") for c in ("r_score", "f_score", "m_score")]),
    )


def rfm_scores(t: Tables, as_of: date,
               purchased_before: date | None = None) -> DataFrame:
    """Every person scored 1 to 5 on recency, frequency and monetary value."""
    return score(rfm_values(t, as_of, purchased_before)).select(
        PERSON, "recency_days", "frequency", "monetary",
        "r_score", "f_score", "m_score", "rfm_combined",
    )


def top_rfm_customers(t: Tables, as_of: date, limit: int | None = 20) -> DataFrame:
    """The highest-spending persons with their scores (scored before the limit)."""
    return top_k(
        rfm_scores(t, as_of), limit,
        [F.col("monetary").desc_nulls_last(), F.col(PERSON).asc()],
    )


def rfm_segments(t: Tables, as_of: date, purchased_before: date | None = None) -> DataFrame:
    """Each person's segment (decorated label) with their monetary value."""
    return rfm_scores(t, as_of, purchased_before=purchased_before).select(
        PERSON, "monetary", rfm_segment(decorated=True).alias("segment")
    )


def segment_totals(segmented: DataFrame, segment_col: str = "segment") -> DataFrame:
    """Per segment: persons, revenue, mean value, shares of persons and revenue."""
    grouped = segmented.groupBy(segment_col).agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("monetary").alias("_revenue"),
        F.count("monetary").alias("_valued"),
    )
    everyone = Window.partitionBy()
    return grouped.select(
        F.col(segment_col).alias("segment"),
        F.col("customer_count"),
        half_up_percent(F.col("customer_count"), F.sum("customer_count").over(everyone), 2)
        .alias("pct_of_customers"),
        F.col("_revenue").cast(MONEY).alias("total_revenue"),
        half_up_mean(F.col("_revenue"), F.col("_valued"), 2, 2).alias("avg_customer_value"),
        half_up_percent(F.col("_revenue"), F.sum("_revenue").over(everyone), 2, 2)
        .alias("pct_of_revenue"),
    )


def rfm_segment_summary(t: Tables, as_of: date) -> DataFrame:
    """Per segment: persons, revenue, mean value and shares; counts add up to all persons."""
    return segment_totals(rfm_segments(t, as_of))


def rfm_score_grid(t: Tables, as_of: date) -> DataFrame:
    """Persons and revenue in each score triple that occurs, with the triple's segment."""
    return (
        rfm_scores(t, as_of)
        .groupBy("r_score", "f_score", "m_score")
        .agg(
            F.count(F.lit(1)).alias("customer_count"),
            F.sum("monetary").cast(MONEY).alias("total_revenue"),
        )
        .select(
            "r_score", "f_score", "m_score",
            rfm_segment(decorated=False).alias("segment"),
            "customer_count", "total_revenue",
        )
    )


RFM_VALUES_CTE = DELIVERED_LINES_CTE + """,
daily AS (
    SELECT customer_unique_id, order_day, sum(order_value) AS daily_spend
    FROM dl GROUP BY customer_unique_id, order_day
),
rfm AS (
    SELECT customer_unique_id,
           CAST(date_diff('day', max(order_day), DATE '{as_of}') AS INTEGER) AS recency_days,
           count(order_day) AS frequency,
           CAST(sum(daily_spend) AS DECIMAL(38,2)) AS monetary
    FROM daily GROUP BY customer_unique_id
)"""

RFM_SCORES_CTE = RFM_VALUES_CTE + """,
scored AS (
    SELECT *,
           CAST(ntile(5) OVER (ORDER BY recency_days DESC NULLS LAST, customer_unique_id) AS INTEGER) AS r_score,
           CAST(ntile(5) OVER (ORDER BY frequency ASC NULLS FIRST, customer_unique_id) AS INTEGER) AS f_score,
           CAST(ntile(5) OVER (ORDER BY monetary ASC NULLS FIRST, customer_unique_id) AS INTEGER) AS m_score
    FROM rfm
),
coded AS (
    SELECT *, concat(r_score, f_score, m_score) AS rfm_combined FROM scored
),
seg AS (
    SELECT customer_unique_id, monetary, r_score, f_score, m_score,
           CASE WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN '{champion}'
                WHEN r_score >= 3 AND f_score >= 3 THEN '{loyal}'
                WHEN r_score >= 4 AND f_score <= 2 THEN '{promising}'
                WHEN r_score <= 2 AND f_score >= 3 THEN '{at_risk}'
                WHEN r_score <= 2 AND f_score <= 2 AND m_score >= 3 THEN '{needs_attention}'
                ELSE '{lost}' END AS segment
    FROM coded
)"""

_DECORATED = dict(champion="🏆 Champion", loyal="🔄 Loyal", promising="🌱 Promising",
                  at_risk="⚠️ At Risk", needs_attention="💤 Needs Attention", lost="👋 Lost")
_PLAIN = dict(champion="Champion", loyal="Loyal", promising="Promising",
              at_risk="At Risk", needs_attention="Needs Attention", lost="Lost")


def _labels(sql: str, labels: dict) -> str:
    for key, value in labels.items():
        sql = sql.replace("{" + key + "}", value)
    return sql


RFM_VALUES_SQL = "WITH " + RFM_VALUES_CTE + "\nSELECT * FROM rfm"

RFM_SCORES_SQL = _labels("WITH " + RFM_SCORES_CTE + """
SELECT customer_unique_id, recency_days, frequency, monetary, r_score, f_score, m_score, rfm_combined
FROM coded""", _DECORATED)

TOP_RFM_CUSTOMERS_SQL = RFM_SCORES_SQL + "\nORDER BY monetary DESC NULLS LAST, customer_unique_id LIMIT 20"

RFM_SEGMENTS_SQL = _labels("WITH " + RFM_SCORES_CTE + """
SELECT customer_unique_id, monetary, segment FROM seg""", _DECORATED)

RFM_SEGMENT_SUMMARY_SQL = _labels("WITH " + RFM_SCORES_CTE + """,
g AS (
    SELECT segment, count(*) AS customer_count, sum(monetary) AS revenue,
           count(monetary) AS valued
    FROM seg GROUP BY segment
)
SELECT segment, customer_count,
       """ + sql_half_up_ratio("customer_count * 100", "sum(customer_count) OVER ()", 2) + """ AS pct_of_customers,
       CAST(revenue AS DECIMAL(38,2)) AS total_revenue,
       """ + sql_half_up_ratio(sql_units("revenue", 2), "valued", 2, 2) + """ AS avg_customer_value,
       """ + sql_half_up_ratio(sql_units("revenue", 2) + " * 100", sql_units("sum(revenue) OVER ()", 2), 2) + """ AS pct_of_revenue
FROM g""", _DECORATED)

RFM_SCORE_GRID_SQL = _labels("WITH " + RFM_SCORES_CTE + """
SELECT r_score, f_score, m_score, segment, count(*) AS customer_count,
       CAST(sum(monetary) AS DECIMAL(38,2)) AS total_revenue
FROM seg GROUP BY r_score, f_score, m_score, segment""", _PLAIN)
