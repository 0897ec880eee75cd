"""One user's dashboard page against the reports over all users."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mealgrid import jobs


def full_reports(spark, folder, user_id):
    def mine(run):
        return run(spark, folder).where(F.col("user_id") == user_id).collect()

    rows = [("day", str(r.date), r.meals_count, r.total_calories, r.avg_health_score, r.calorie_difference)
            for r in mine(jobs.run_calorie_progress)]
    rows += [("overall", "all", r.entries_count, None, r.overall_health_score, None)
             for r in mine(jobs.run_overall_health_score)]
    rows += [("meal", r.meal_type, r["count"], r.total_calories, r.avg_health_score, None)
             for r in mine(jobs.run_meal_distribution)]
    rows += [("food", str(r.food_id), r.times_consumed, r.total_calories_consumed, r.avg_health_score, None)
             for r in mine(jobs.run_popular_foods_by_user) if r["rank"] <= 10]
    return sorted(rows, key=lambda r: r[:2])


@pytest.mark.parametrize("folder_fixture", ["odd", "sf01"])
def test_page_equals_the_full_reports(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    unknown = (jobs.read_table(spark, folder, "consumption").select("user_id")
               .join(jobs.read_table(spark, folder, "users"), "user_id", "left_anti").first())
    for user_id in [7, -1, *(unknown or [])]:
        page = jobs.run_dashboard_for_user(spark, folder, user_id).collect()
        assert sorted(map(tuple, page), key=lambda r: r[:2]) == full_reports(spark, folder, user_id)


def test_only_the_user_is_read_and_only_once(spark, sf01):
    plan = jobs.run_dashboard_for_user(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "Scan parquet" in line]
    assert len(scans) == 3
    assert sum("EqualTo(user_id,7)" in scan for scan in scans) == 2  # the third reads the catalog's ids
