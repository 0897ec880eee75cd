"""Merging of catalog foods that are the same but for case and white space in their names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealgrid.functions.text import strip_unicode
from mealgrid.operators.entries import distinct_entries
from mealgrid.operators.quality import casefold


def duplicate_foods(food_items: DataFrame) -> DataFrame:
    """``food_id, kept_food_id`` of foods whose folded name a food with a lower id has, too."""
    folded = food_items.select("food_id", casefold(strip_unicode(F.col("food_name"))).alias("name")).where("name != ''")
    kept = folded.groupBy("name").agg(F.min("food_id").alias("kept_food_id"))
    return folded.join(kept, "name").where("food_id != kept_food_id").select("food_id", "kept_food_id").distinct()


def merge_duplicate_foods(duplicates: DataFrame, consumption: DataFrame) -> DataFrame:
    """The duplicates with ``entries_moved``, the number of log entries that change their food."""
    moved = (distinct_entries(consumption.join(duplicates.select("food_id"), "food_id", "left_semi"), columns=["food_id"])
             .groupBy("food_id").agg(F.count("*").alias("entries_moved")))
    return duplicates.join(moved, "food_id", "left").select(
        "food_id", "kept_food_id", F.coalesce("entries_moved", F.lit(0)).alias("entries_moved"))


def without_duplicates(food_items: DataFrame, consumption: DataFrame,
                       duplicates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The catalog without the duplicates, and the log naming the foods that were kept."""
    moved = consumption.join(duplicates.select("food_id", "kept_food_id"), "food_id", "left").withColumn(
        "food_id", F.coalesce("kept_food_id", "food_id"))
    return food_items.join(duplicates, "food_id", "left_anti"), moved.select(*consumption.columns)
