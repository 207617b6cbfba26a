"""Data-quality checks against DuckDB."""

from __future__ import annotations

import pytest

from basketlens.plans import quality
from conftest import assert_same_rows

CASES = [
    ("null_profile", quality.NULL_PROFILE_SQL),
    ("order_date_range", quality.ORDER_DATE_RANGE_SQL),
    ("order_status_distribution", quality.ORDER_STATUS_DISTRIBUTION_SQL),
    ("join_integrity", quality.JOIN_INTEGRITY_SQL),
    ("orphan_records", quality.ORPHAN_RECORDS_SQL),
    ("signal_coverage", quality.SIGNAL_COVERAGE_SQL),
    ("records_per_person", quality.RECORDS_PER_PERSON_SQL),
    ("category_spelling_variants", quality.CATEGORY_SPELLING_VARIANTS_SQL),
    ("order_version_audit", quality.ORDER_VERSION_AUDIT_SQL),
    ("order_export_lag_report", quality.ORDER_EXPORT_LAG_REPORT_SQL),
]


@pytest.mark.parametrize("which", ["sf", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_quality(name, sql, which, tables, odd_tables, duck, duck_odd):
    t, con = (tables, duck) if which == "sf" else (odd_tables, duck_odd)
    assert_same_rows(getattr(quality, name)(t), con, sql)


def test_orphans_match_counts(tables):
    counts = dict(quality.join_integrity(tables).collect())
    listed = dict(quality.orphan_records(tables).groupBy("join_check").count().collect())
    for label in quality.JOIN_CHECKS:
        assert counts[label] == listed.get(label, 0)


def test_status_shares_total_100(tables):
    total = sum(float(r["pct_of_total"]) for r in quality.order_status_distribution(tables).collect())
    assert abs(total - 100) < 0.1


def test_spellings_never_split(tables):
    rows = quality.category_spelling_variants(tables).collect()
    for r in rows:
        assert r["normalized_category"] == r["raw_category"].strip().lower()


def test_report_has_all_sections(tables, tmp_path):
    report = quality.data_quality_report(tables)
    sections = {r[0] for r in report.select("section").distinct().collect()}
    assert sections == {"null_profile", "order_date_range", "order_status_distribution", "join_integrity"}
    import os
    version = quality.write_quality_report(report, str(tmp_path / "report"))
    assert os.path.isdir(os.path.join(version, "section=join_integrity"))
