"""Loading, quarantine, formats and the restartable current-orders upsert."""

from __future__ import annotations

import pytest

from basketlens.plans.orders import current_orders
from basketlens.sources import loading
from basketlens.sources.schemas import SCHEMAS
from basketlens.sources.tables import load_tables
from conftest import assert_same_rows


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_load_report(which, tables, odd_tables, duck, duck_odd):
    t, con = (tables, duck) if which == "sf" else (odd_tables, duck_odd)
    rows = assert_same_rows(loading.load_report(t), con, loading.LOAD_ORDER_TABLES_SQL)
    for _, read, rejected, duplicate, kept in rows:
        assert kept == read - rejected - duplicate


def test_load_twice_is_idempotent(spark, odd_dir, tmp_path):
    target = str(tmp_path / "loaded")
    first = sorted(loading.load_order_tables(spark, odd_dir, target).collect())
    again = sorted(loading.load_order_tables(spark, odd_dir, target).collect())
    assert first == again
    kept = loading.read_kept(spark, target)
    for row in first:
        assert getattr(kept, row["table_name"]).count() == row["rows_kept"]
    statuses = {r[0] for r in kept.purchases.select("order_status").distinct().collect()}
    assert all(s == s.strip().lower() for s in statuses if s is not None)
    rejected = loading.read_rejected(spark, target, "customers")
    assert set(r[0] for r in rejected.select("reason").distinct().collect()) <= {"null_key"}
    assert len(loading.kept_table(spark, target, "customers").committed()) == 2


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_quarantine(which, tables, odd_tables, duck, duck_odd):
    t, con = (tables, duck) if which == "sf" else (odd_tables, duck_odd)
    assert_same_rows(loading.quarantine_bad_rows(t), con, loading.QUARANTINE_BAD_ROWS_SQL)


def test_quarantine_writes_full_rows(spark, odd_tables, tmp_path):
    target = str(tmp_path / "q")
    loading.write_quarantine(odd_tables, target)
    for name, df in odd_tables.as_dict().items():
        bad = loading.quarantine_table(spark, target, name).current()
        good = loading.passing_table(spark, target, name).current()
        assert bad.columns == df.columns + ["reason"]
        assert bad.count() + good.count() == df.count()


def test_csv_and_catalog_read_the_same(spark, odd_tables, tmp_path):
    folder = str(tmp_path / "csv")
    for name, df in odd_tables.as_dict().items():
        (df.write.option("header", "true").option("escape", '"')
         .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
         .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
         .csv(f"{folder}/{name}.csv"))
        df.createOrReplaceGlobalTempView(name)
    from_csv = load_tables(spark, folder, fmt="csv")
    from_catalog = load_tables(spark, "global_temp", fmt="table")
    for name, df in odd_tables.as_dict().items():
        want = sorted(map(tuple, df.collect()), key=str)
        for other in (from_csv, from_catalog):
            got = getattr(other, name)
            assert got.schema == SCHEMAS[name]
            assert sorted(map(tuple, got.collect()), key=str) == want, name
