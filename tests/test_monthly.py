"""The monthly run: what it changes, a restart after a stop, a rerun and the month after."""

from __future__ import annotations

from pathlib import Path

import pytest

from shelfmart.operators.deltas import change_summary
from shelfmart.plans import history, monthly
from shelfmart.plans.deltas import applied_silver, dim_product_upsert_job
from shelfmart.sources.feed import read_table


def _files(folder: Path) -> dict[str, int]:
    """Data files of the tables with their times; the report is written anew by every run."""
    return {
        str(file): file.stat().st_mtime_ns
        for file in folder.rglob("*.parquet")
        if file.is_file() and file.stat().st_size and "quality_report" not in file.parts
    }


def _rows(table):
    return sorted(map(repr, table.collect()))


def test_month_update_survives_a_stop_and_a_rerun(spark, tables, tmp_path, monkeypatch):
    before = monthly.first_month(spark, tables, str(tmp_path / "export"))
    deliveries = read_table(spark, tables, "feed_deltas")

    def update(start, folder):
        return monthly.update_month(spark, start, deliveries, str(tmp_path / folder), "export", 10)

    def stop(*_):
        raise RuntimeError("stopped midway")

    with monkeypatch.context() as patch:
        patch.setattr(history, "append_facts", stop)
        with pytest.raises(RuntimeError, match="midway"):
            update(before, "month")
    finished = _files(tmp_path / "month")
    after = update(before, "month")
    complete = _files(tmp_path / "month")
    assert finished and finished.items() <= complete.items()

    changes = {r.table_name: r for r in monthly.month_changes(before, after).collect()}
    assert set(changes) == set(monthly.TABLE_KEYS)
    for name, row in changes.items():
        assert row.rows_before + row.rows_added - row.rows_removed == row.rows_after == after[name].count()
        if name.startswith(("dim_", "product_history")) and name != "dim_product":
            assert row.rows_removed == 0
        if name.startswith("dim_") and name != "dim_product":
            assert row.rows_changed == 0
    summary = {r.change: r.products for r in change_summary(*applied_silver(spark, tables, "test_month")).collect()}
    assert changes["silver"].rows_added == summary["inserted"]
    assert changes["silver"].rows_removed == summary["deleted"]
    assert 0 < changes["silver"].rows_changed <= summary["updated"]
    assert _rows(after["dim_product"]) == _rows(dim_product_upsert_job(spark, tables))
    assert changes["fact_nutrition_snapshot"].rows_before == 0 < changes["fact_nutrition_snapshot"].rows_added

    again = update(before, "month")
    assert {k: v for k, v in _files(tmp_path / "month").items() if k in complete} == complete
    for name in monthly.TABLE_KEYS:
        assert _rows(again[name]) == _rows(after[name])

    # A month without deliveries leaves every table as it was.
    quiet = monthly.update_month(spark, after, deliveries.limit(0), str(tmp_path / "quiet"), "none", 10)
    for row in monthly.month_changes(after, quiet).collect():
        assert (row.rows_added, row.rows_changed, row.rows_removed) == (0, 0, 0), row


def test_changes_of_a_table_with_nulls_and_nans(spark):
    columns = "code string, a double, b string"
    before = spark.createDataFrame(
        [("same", float("nan"), None), ("null", None, "x"), ("moved", None, "y"), ("gone", 1.0, "z")], columns
    )
    after = spark.createDataFrame(
        [("same", float("nan"), None, 1), ("null", 0.0, "x", 1), ("moved", None, None, 1), ("new", None, None, 1)],
        columns + ", extra int",
    )
    row = monthly.table_changes("t", ["code"], before, after).first()
    assert tuple(row) == ("t", 4, 1, 2, 1, 4)
