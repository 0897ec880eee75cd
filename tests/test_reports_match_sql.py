"""Reports against their reference SQL run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import pytest

from mealgrid import jobs
from mealgrid.sqlref import available, reference_sql
from table_rows import duck_connection, duck_rows, rows_of

TABLES = ["users", "food_items", "consumption", "user_profile_changes", "entry_requests",
          "food_requests", "profile_requests", "food_file_rows", "food_file_rows_alt"]



@pytest.mark.parametrize("folder_fixture", ["odd", "sf01"])
@pytest.mark.parametrize("name", available())
def test_report_matches_sql(spark, request, folder_fixture, name):
    folder = request.getfixturevalue(folder_fixture)
    result = getattr(jobs, f"run_{name}")(spark, folder)
    con = duck_connection(folder, TABLES)
    expected = duck_rows(con, reference_sql(name))
    actual = rows_of(result)
    assert len(actual) == len(expected)
    assert actual == expected
