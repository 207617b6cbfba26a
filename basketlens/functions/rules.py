"""Classification rules: RFM segments, churn status and delivery buckets.

Each rule is an ordered ``when`` chain, first match wins.  Labels come in two
spellings: decorated (with an emoji prefix and one space) for the analysis
reports, plain for the published customer summary.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Segment labels, plain and decorated; the warning sign is U+26A0 U+FE0F.
SEGMENT_LABELS = {
    "champion": ("Champion", "🏆 Champion"),
    "loyal": ("Loyal", "🔄 Loyal"),
    "promising": ("Promising", "🌱 Promising"),
    "at_risk": ("At Risk", "⚠️ At Risk"),
    "needs_attention": ("Needs Attention", "💤 Needs Attention"),
    "lost": ("Lost", "👋 Lost"),
}

# Churn status labels, plain and decorated.
CHURN_LABELS = {
    "churned": ("Churned", "🔴 Churned"),
    "at_risk": ("At Risk", "🟡 At Risk"),
    "active": ("Active", "🟢 Active"),
}

# Delivery lateness bucket labels, plain and decorated.
DELIVERY_LABELS = {
    "on_time": ("On Time or Early", "✅ On Time or Early"),
    "slightly_late": ("Slightly Late (1-7 days)", "🟡 Slightly Late (1-7 days)"),
    "late": ("Late (8-14 days)", "🟠 Late (8-14 days)"),
    "very_late": ("Very Late (15+ days)", "🔴 Very Late (15+ days)"),
}

# Thresholds, in days.
CHURN_AFTER_DAYS = 180
AT_RISK_FROM_DAYS = 90
SLIGHTLY_LATE_MAX_DAYS = 7
LATE_MAX_DAYS = 14


def _label(table: dict, key: str, decorated: bool) -> Column:
    return F.lit(table[key][1 if decorated else 0])


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def rfm_segment(r: Column | str = "r_score", f: Column | str = "f_score",
                m: Column | str = "m_score", decorated: bool = True) -> Column:
    """One of six segments from three 1-5 scores, first match wins.

    r, f, m >= 4 Champion; r, f >= 3 Loyal; r >= 4 and f <= 2 Promising;
    r <= 2 and f >= 3 At Risk; r, f <= 2 and m >= 3 Needs Attention; else Lost
    (which includes r = 3 with f <= 2).
    """
    r, f, m = _c(r), _c(f), _c(m)
    return (
        F.when((r >= 4) & (f >= 4) & (m >= 4), _label(SEGMENT_LABELS, "champion", decorated))
        .when((r >= 3) & (f >= 3), _label(SEGMENT_LABELS, "loyal", decorated))
        .when((r >= 4) & (f <= 2), _label(SEGMENT_LABELS, "promising", decorated))
        .when((r <= 2) & (f >= 3), _label(SEGMENT_LABELS, "at_risk", decorated))
        .when((r <= 2) & (f <= 2) & (m >= 3), _label(SEGMENT_LABELS, "needs_attention", decorated))
        .otherwise(_label(SEGMENT_LABELS, "lost", decorated))
    )


def churn_status(recency: Column | str = "recency_days", decorated: bool = True,
                 at_risk_from: int = AT_RISK_FROM_DAYS,
                 churn_after: int = CHURN_AFTER_DAYS) -> Column:
    """Churned over ``churn_after`` days; At Risk from ``at_risk_from`` up to it;
    otherwise, including null recency, Active.

    The churn report counts day 90 as At Risk (``at_risk_from=90``); the
    published summary counts it Active (``at_risk_from=91``).
    """
    rec = _c(recency)
    return (
        F.when(rec > churn_after, _label(CHURN_LABELS, "churned", decorated))
        .when((rec >= at_risk_from) & (rec <= churn_after), _label(CHURN_LABELS, "at_risk", decorated))
        .otherwise(_label(CHURN_LABELS, "active", decorated))
    )


def is_churned(recency: Column | str = "recency_days", churn_after: int = CHURN_AFTER_DAYS) -> Column:
    """1 when recency exceeds ``churn_after`` days, else 0 (null recency is 0)."""
    return F.when(_c(recency) > churn_after, F.lit(1)).otherwise(F.lit(0)).cast("int")


def delivery_bucket(delta: Column | str = "avg_delivery_delta", decorated: bool = True,
                    slightly_late_max: int = SLIGHTLY_LATE_MAX_DAYS,
                    late_max: int = LATE_MAX_DAYS) -> Column:
    """Lateness bucket of a delay in days (negative is early): at most 0 on time,
    at most 7 slightly late, at most 14 late, else (null included) very late."""
    d = _c(delta)
    return (
        F.when(d <= 0, _label(DELIVERY_LABELS, "on_time", decorated))
        .when(d <= slightly_late_max, _label(DELIVERY_LABELS, "slightly_late", decorated))
        .when(d <= late_max, _label(DELIVERY_LABELS, "late", decorated))
        .otherwise(_label(DELIVERY_LABELS, "very_late", decorated))
    )
