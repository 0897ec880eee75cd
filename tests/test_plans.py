"""Physical-plan checks: pushdown, pruning, no cartesian products, no Python in reports."""

from __future__ import annotations

import pytest

from mealgrid import jobs
from mealgrid.operators import quality
from mealgrid.operators.views import VIEW_NAMES
from mealgrid.plans import  views_refresh
from mealgrid.sources import sinks
from mealgrid.sources.tables import read_table

REPORTS = ["daily_summary", "food_popularity", "user_progress", "daily_health_score",
           "overall_health_score", "food_distribution", "calorie_progress", "health_score_trend",
           "meal_distribution", "meal_share", "weekly_trends", "day_totals",
           "popular_foods_by_user", "popular_foods_global", "healthiest_foods",
           "consumption_history", "check_violations", "foreign_key_violations",
           "entry_snapshot_drift", "approx_food_reach", "late_logging_report"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_look_back_reaches_the_scan(spark, sf001):
    plan = _plan(jobs.run_calorie_progress(spark, sf001))
    assert "GreaterThanOrEqual(date,2024-05-31)" in plan.replace(" ", "")


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(jobs.run_daily_health_score(spark, sf001))
    read = [line for line in plan.splitlines() if "consumption" in line and "ReadSchema" in line]
    assert read and all("meal_type" not in line and "portion_size" not in line for line in read)


@pytest.mark.parametrize("name", REPORTS)
def test_reports_have_no_cartesian_product_or_python(spark, sf001, name):
    plan = _plan(getattr(jobs, f"run_{name}")(spark, sf001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "EvalPython" not in plan


def test_per_user_top_k_limits_before_the_shuffle(spark, sf001):
    plan = _plan(jobs.run_popular_foods_by_user(spark, sf001))
    assert "WindowGroupLimit" in plan


def _log_scans(df) -> int:
    return sum("consumption.parquet" in line and "ReadSchema" in line for line in _plan(df).splitlines())


def test_edits_search_the_log_once(spark, sf001):
    assert _log_scans(jobs.run_patch_consumption(spark, sf001)) == 0  # found entries are kept


def test_quarantine_passes_the_log_once(spark, sf001):
    tables = [read_table(spark, sf001, name) for name in ["consumption", "users", "food_items"]]
    assert _log_scans(quality.quarantine_bad_entries(*tables)) == 1


def test_refreshed_views_read_the_shared_totals(spark, sf001, tmp_path):
    tables = [read_table(spark, sf001, name) for name in ["users", "food_items", "consumption"]]
    built = views_refresh.build_views(spark, *tables, str(tmp_path))
    assert {name: _log_scans(df) for name, df in built.items()} == dict.fromkeys(VIEW_NAMES, 0)


def test_exported_json_is_compressed(spark, tmp_path):
    rows = spark.createDataFrame([(1, None), (2, "b")], "a int, b string")
    lines = sinks.export_json_records(rows, str(tmp_path / "json"))
    assert sorted(row[0] for row in lines.collect()) == ['{"a":1,"b":null}', '{"a":2,"b":"b"}']
    assert {path.suffix for path in (tmp_path / "json").glob("part-*")} == {".gz"}
