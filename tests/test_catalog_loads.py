"""Loads of food files into a standing catalog, and clauses of single jobs."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from mealgrid import jobs, schemas
from mealgrid.functions.text import parse_decimal
from mealgrid.operators.imputation import meal_type_imputation
from mealgrid.operators.lookup import food_search
from mealgrid.plans import catalog_load
from mealgrid.sources.food_files import food_file_scan


def _rows(spark, *names):
    values = {n: F.lit(1).cast("decimal(10,2)") for n in [*schemas.NUTRIENTS, "nutrition_density"]}
    return (spark.createDataFrame([("drop/f.csv", k + 2, n) for k, n in enumerate(names)],
                                  "source_file string, line_no long, food_name string")
            .withColumns(values).withColumn("created_at", F.lit(dt.datetime(2024, 7, 1)).cast("timestamp_ntz")))


def test_loads_add_up_and_ids_are_not_given_twice(spark, tmp_path):
    folder = f"{tmp_path}/catalog"
    empty = spark.createDataFrame([], schemas.struct_of("food_items"))
    first, _ = catalog_load.append_load(_rows(spark, "apple", "bread", "corn"), empty, folder, "a")
    assert sorted(r.food_id for r in first.collect()) == [1, 2, 3]
    second, _ = catalog_load.append_load(_rows(spark, "dates", "eggs"), empty, folder, "b")
    assert sorted(r.food_id for r in second.collect()) == [4, 5]
    kept = catalog_load.read_catalog_folder(spark, f"{folder}/food_items")
    assert sorted(r.food_name for r in kept.collect()) == ["apple", "bread", "corn", "dates", "eggs"]

    again, check = catalog_load.append_load(_rows(spark, "apple"), empty, folder, "c")
    assert check.refused and again.count() == 0
    with pytest.raises(AnalysisException):
        catalog_load.append_load(_rows(spark, "figs"), empty, folder, "b")

    # The rows of the last load are deleted, its mark stays.
    for name in os.listdir(f"{folder}/food_items/load-b"):
        os.remove(f"{folder}/food_items/load-b/{name}")
    third, _ = catalog_load.append_load(_rows(spark, "grapes"), empty, folder, "d")
    assert [r.food_id for r in third.collect()] == [6]


def test_numbers_are_rounded_once(spark):
    cells = spark.createDataFrame([("1.00499999999999",), ("1.005",), ("1e3",), ("123456789012",)], "c string")
    assert [str(r[0]) for r in cells.select(parse_decimal(F.col("c"))).collect()] == [
        "1.00", "1.01", "1000.00", "None"]


def test_only_labelled_entries_are_held_out(spark):
    log = spark.createDataFrame(
        [(10, 1, "Lunch"), (20, 1, None), (11, 1, "Lunch"), (13, 1, "Brunch")],
        "entry_id long, food_id long, meal_type string").withColumn("created_at", F.lit("2024-01-01 12:00").cast("timestamp_ntz"))
    found = meal_type_imputation(log, spark.createDataFrame([(1,)], "food_id long"))
    assert {r.entry_id: r.held_out for r in found.collect()} == {10: True, 20: False, 13: False}


def test_search_term_with_backslashes(spark):
    foods = spark.createDataFrame([], schemas.struct_of("food_items"))
    named = [("a\\b",), ("a%",), ("ab",)]
    rows = spark.createDataFrame(named, "food_name string").withColumn("food_id", F.monotonically_increasing_id())
    foods = foods.unionByName(rows, allowMissingColumns=True)

    def names(term):
        return sorted(r.food_name for r in food_search(foods, term).collect())

    assert names("a\\\\b") == ["a\\b"]
    assert names("a\\\\") == ["a\\b"]
    assert names("a\\%") == ["a%"]


def test_only_group_files_are_ranked(spark):
    names = ["d/FOOD-DATA-GROUP1.csv", "d/FOOD-DATA-GROUP7.csv", "d/OLD-FOOD-DATA-GROUP2.csv", "d/FOOD-DATA-GROUP3.csv"]
    scan = food_file_scan(("first", spark.createDataFrame([(n,) for n in names], "source_file string")))
    assert {r.group_no: r.file_rank for r in scan.where("present").collect()} == {1: 1, 3: 2}


def test_absent_columns_take_their_defaults(spark, sf001, tmp_path):
    log = spark.read.parquet(f"{sf001}/consumption.parquet").drop("portion_size", "created_at")
    log.write.parquet(f"{tmp_path}/consumption.parquet")
    loaded = jobs.run_typed_table_load(spark, str(tmp_path))
    assert loaded.where("portion_size is null or created_at is null").count() == 0


def test_filter_on_user_reaches_the_scan(spark, sf01):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = jobs.run_meal_distribution(spark, sf01).where("user_id = 5")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(user_id,5)" in plan and "SortAggregate" not in plan
