"""The six reporting views over users, foods and the consumption log.

Each view aggregates before it joins a dimension table (keys of ``users`` and
``food_items`` are unique), so the join sees one row per group rather than one
per entry. Sorting is left to the caller: a whole-table report has no order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealgrid.functions.decimals import exact_mean
from mealgrid.operators.entries import distinct_entries, rollup_of
from mealgrid.schemas import NUTRIENTS

VIEW_NAMES = [
    "daily_summary", "food_popularity", "user_progress", "daily_health_score",
    "overall_health_score", "food_distribution",
]


def summarize_days(rollup: DataFrame, users: DataFrame) -> DataFrame:
    """Daily summary rows from a daily rollup, joined to the users' current values."""
    profile = users.select("user_id", "username", "target_calories", "dietary_goal")
    totals = [F.col(f"sum_{n}").cast("decimal(20,2)").alias(f"total_{n}") for n in NUTRIENTS]
    days = rollup.select(
        "user_id", "date", F.col("n_entries").alias("meals_count"), *totals,
        exact_mean(F.col("score_sum"), F.col("score_n"), 0).alias("avg_health_score"),
    )
    return days.join(profile, "user_id", "inner").select(
        "user_id", "username", "date", "meals_count", *[f"total_{n}" for n in NUTRIENTS],
        "avg_health_score", "target_calories", "dietary_goal",
    )


def daily_summary(consumption: DataFrame, users: DataFrame) -> DataFrame:
    """Per user and day: entries, six nutrient totals, mean score, current target and goal.

    Entries of users missing from ``users`` are left out.
    """
    return summarize_days(rollup_of(consumption), users)


def food_popularity(food_items: DataFrame, consumption: DataFrame) -> DataFrame:
    """Per catalog food, eaten or not: times eaten, mean score, catalog calories and protein."""
    per_food = (
        distinct_entries(consumption, columns=["food_id", "health_score"])
        .groupBy("food_id")
        .agg(F.count(F.lit(1)).alias("times"), F.sum("health_score").alias("score_sum"),
             F.count("health_score").alias("score_n"))
    )
    return popularity_from_totals(food_items, per_food)


def popularity_from_totals(food_items: DataFrame, per_food: DataFrame) -> DataFrame:
    return (
        food_items.select("food_id", "food_name", "calories", "protein")
        .join(per_food, "food_id", "left")
        .select(
            "food_id", "food_name",
            F.coalesce(F.col("times"), F.lit(0)).cast("long").alias("times_consumed"),
            exact_mean(F.col("score_sum"), F.col("score_n"), 0).alias("avg_health_score"),
            "calories", "protein",
        )
    )


def per_user_totals(rollup: DataFrame) -> DataFrame:
    """Lifetime per-user totals from the daily rollup (days are rollup rows)."""
    return rollup.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("n_entries").alias("entries"),
        F.sum("sum_calories").alias("calories_sum"),
        F.sum("sum_protein").alias("protein_sum"),
        F.sum("score_sum").alias("score_sum"),
        F.sum("score_n").alias("score_n"),
        F.max("date").alias("last_date"),
    )


def progress_from_totals(users: DataFrame, totals: DataFrame) -> DataFrame:
    return (
        users.select("user_id", "username", "dietary_goal", "target_calories")
        .join(totals, "user_id", "left")
        .select(
            "user_id", "username", "dietary_goal", "target_calories",
            F.coalesce(F.col("days"), F.lit(0)).cast("long").alias("days_tracked"),
            F.coalesce(F.col("entries"), F.lit(0)).cast("long").alias("total_entries"),
            exact_mean(F.col("calories_sum"), F.col("entries"), 2).alias("avg_daily_calories"),
            exact_mean(F.col("protein_sum"), F.col("entries"), 2).alias("avg_daily_protein"),
            exact_mean(F.col("score_sum"), F.col("score_n"), 0).alias("avg_health_score"),
            F.col("last_date").alias("last_entry_date"),
        )
    )


def user_progress(users: DataFrame, consumption: DataFrame) -> DataFrame:
    """Per user, active or not: days tracked, entries, per-entry means, last date.

    The "daily" averages are means over entries, not over days.
    """
    totals = per_user_totals(rollup_of(consumption))
    return progress_from_totals(users, totals)


def health_by_day(rollup: DataFrame) -> DataFrame:
    return rollup.select(
        "user_id", "date",
        exact_mean(F.col("score_sum"), F.col("score_n"), 2).alias("daily_health_score"),
        F.col("n_entries").alias("entries_count"),
    )


def daily_health_score(consumption: DataFrame) -> DataFrame:
    """Per user and day (no user join): mean score to 2 places and entry count."""
    return health_by_day(rollup_of(consumption))


def overall_from_rollup(rollup: DataFrame) -> DataFrame:
    totals = rollup.groupBy("user_id").agg(
        F.sum("score_sum").alias("score_sum"), F.sum("score_n").alias("score_n"),
        F.sum("n_entries").alias("entries_count"), F.count(F.lit(1)).alias("days_tracked"),
    )
    return totals.select(
        "user_id",
        exact_mean(F.col("score_sum"), F.col("score_n"), 2).alias("overall_health_score"),
        F.col("entries_count").cast("long").alias("entries_count"),
        F.col("days_tracked").cast("long").alias("days_tracked"),
    )


def overall_health_score(consumption: DataFrame) -> DataFrame:
    """Per logging user: lifetime mean score weighted by entry, entries, days tracked."""
    return overall_from_rollup(rollup_of(consumption))


def eaten_foods(consumption: DataFrame) -> DataFrame:
    """Per user and food: times eaten, exact calorie sum and score sum/count."""
    return (
        distinct_entries(consumption, columns=["user_id", "food_id", "calories", "health_score"])
        .groupBy("user_id", "food_id")
        .agg(F.count(F.lit(1)).alias("times"), F.sum("calories").alias("cal_sum"),
             F.sum("health_score").alias("score_sum"), F.count("health_score").alias("score_n"))
    )


def food_distribution(consumption: DataFrame, users: DataFrame, food_items: DataFrame) -> DataFrame:
    """Per user and food (both known): times eaten, total calories, mean score."""
    return distribution_of(eaten_foods(consumption), users, food_items)


def distribution_of(eaten: DataFrame, users: DataFrame, food_items: DataFrame) -> DataFrame:
    return (
        eaten.join(users.select("user_id", "username"), "user_id", "inner")
        .join(food_items.select("food_id", "food_name"), "food_id", "inner")
        .select(
            "user_id", "username", "food_id", "food_name", F.col("times").cast("long").alias("count"),
            F.round(F.col("cal_sum"), 2).cast("decimal(20,2)").alias("total_calories"),
            exact_mean(F.col("score_sum"), F.col("score_n"), 0).alias("avg_score"),
        )
    )
