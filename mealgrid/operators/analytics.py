"""Dashboard analytics for all users at once: look-back windows, meal mix,
weekly trends and popular foods."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mealgrid.functions.decimals import exact_mean, ratio_percent
from mealgrid.operators import views
from mealgrid.operators.entries import as_date, distinct_entries, lookback_start, rollup_of
from mealgrid.operators.ranking import global_top, top_per_group
from mealgrid.schemas import NUTRIENTS

DEFAULT_AS_OF = dt.date(2024, 6, 30)
DEFAULT_DAYS = 30


def _window_rollup(consumption: DataFrame, as_of, days: int) -> DataFrame:
    # The bound is a literal date, so the predicate reaches the Parquet scan.
    return rollup_of(consumption, F.col("date") >= F.lit(lookback_start(as_of, days)))


def calorie_progress(consumption: DataFrame, users: DataFrame, as_of=DEFAULT_AS_OF,
                     days: int = DEFAULT_DAYS) -> DataFrame:
    """Per user and day in the look-back: daily totals against the current target.

    ``calorie_difference = total_calories - target_calories``; days without
    entries have no row; there is no upper date bound.
    """
    summary = views.summarize_days(_window_rollup(consumption, as_of, days), users)
    return summary.select(
        "user_id", "date", "meals_count", *[f"total_{n}" for n in NUTRIENTS],
        "avg_health_score", "target_calories",
        (F.col("total_calories") - F.col("target_calories")).alias("calorie_difference"),
    )


def health_score_trend(consumption: DataFrame, as_of=DEFAULT_AS_OF,
                       days: int = DEFAULT_DAYS) -> DataFrame:
    """Daily health score rows in the look-back window."""
    return views.health_by_day(_window_rollup(consumption, as_of, days))


def meal_distribution(consumption: DataFrame, as_of=DEFAULT_AS_OF,
                      days: int = DEFAULT_DAYS) -> DataFrame:
    """Per user and stored meal type in the look-back: entries, calories, mean score."""
    entries = distinct_entries(
        consumption,
        (F.col("date") >= F.lit(lookback_start(as_of, days))) & F.col("meal_type").isNotNull(),
        ["user_id", "meal_type", "calories", "health_score"])
    return (
        entries.groupBy("user_id", "meal_type")
        .agg(F.count(F.lit(1)).alias("count"), F.sum("calories").alias("cal_sum"),
             F.sum("health_score").alias("score_sum"), F.count("health_score").alias("score_n"))
        .select(
            "user_id", "meal_type", F.col("count").cast("long").alias("count"),
            F.round(F.col("cal_sum"), 2).cast("decimal(20,2)").alias("total_calories"),
            exact_mean(F.col("score_sum"), F.col("score_n"), 0).alias("avg_health_score"),
        )
    )


def meal_share(consumption: DataFrame, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    """Each meal type's whole-percent share of a user's look-back entries (half up)."""
    dist = meal_distribution(consumption, as_of, days)
    per_user = Window.partitionBy("user_id")
    return dist.select(
        "user_id", "meal_type", "count",
        ratio_percent(F.col("count"), F.sum("count").over(per_user)).alias("share_pct"),
    )


def weekly_trends(consumption: DataFrame, users: DataFrame) -> DataFrame:
    """Daily summary rolled up to Monday-based weeks.

    ``avg_score`` averages the already rounded daily scores.
    """
    daily = views.daily_summary(consumption, users)
    return (
        daily.groupBy("user_id", F.trunc("date", "week").alias("week"))
        .agg(F.count(F.lit(1)).alias("days_logged"),
             F.sum("total_calories").alias("cal_sum"),
             F.sum("total_protein").alias("protein_sum"),
             F.sum("avg_health_score").alias("score_sum"),
             F.count("avg_health_score").alias("score_n"))
        .select(
            "user_id", "week", F.col("days_logged").cast("long").alias("days_logged"),
            exact_mean(F.col("cal_sum"), F.col("days_logged"), 2).alias("avg_calories"),
            exact_mean(F.col("protein_sum"), F.col("days_logged"), 2).alias("avg_protein"),
            exact_mean(F.col("score_sum"), F.col("score_n"), 0).alias("avg_score"),
        )
    )


def day_totals(consumption: DataFrame, day=DEFAULT_AS_OF) -> DataFrame:
    """One day's totals of five nutrients per user, and a mean score counting
    missing scores as zero (unrounded)."""
    five = [n for n in NUTRIENTS if n != "sugars"]
    entries = distinct_entries(consumption, F.col("date") == F.lit(as_date(day)),
                               ["user_id", *five, "health_score"])
    return (
        entries.groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("entries"),
             *[F.sum(n).cast("decimal(20,2)").alias(f"total_{n}") for n in five],
             F.sum(F.coalesce(F.col("health_score"), F.lit(0))).alias("score_sum"))
        .select(
            "user_id", F.col("entries").cast("long").alias("entries"),
            *[f"total_{n}" for n in five],
            (F.col("score_sum").cast("double") / F.col("entries").cast("double"))
            .alias("avg_health_score"),
        )
    )


def popular_foods_by_user(consumption: DataFrame, food_items: DataFrame, limit: int = 20) -> DataFrame:
    """Each logging user's most eaten known foods of all time, top ``limit`` per user."""
    pairs = (
        views.eaten_foods(consumption)
        .join(food_items.select("food_id", "food_name"), "food_id", "inner")
    )
    ranked = top_per_group(pairs, ["user_id"], [F.col("times").desc(), F.col("food_id").asc()], limit)
    return ranked.select(
        "user_id", F.col("rank").cast("int").alias("rank"), "food_id", "food_name",
        F.col("times").cast("long").alias("times_consumed"),
        exact_mean(F.col("score_sum"), F.col("score_n"), 0).alias("avg_health_score"),
        F.round(F.col("cal_sum"), 2).cast("decimal(20,2)").alias("total_calories_consumed"),
    )


def popular_foods_global(food_items: DataFrame, consumption: DataFrame, limit: int = 20) -> DataFrame:
    """Most eaten foods across all users, with the food popularity columns."""
    eaten = views.food_popularity(food_items, consumption).where(F.col("times_consumed") > 0)
    top = global_top(eaten, [F.col("times_consumed").desc(), F.col("food_id").asc()], limit)
    return top.select(
        F.col("rank").cast("int").alias("rank"), "food_id", "food_name", "times_consumed",
        "avg_health_score", "calories", "protein",
    )


def healthiest_foods(food_items: DataFrame, consumption: DataFrame, limit: int = 10) -> DataFrame:
    """Eaten foods with the highest mean health score (null scores first)."""
    eaten = views.food_popularity(food_items, consumption).where(F.col("times_consumed") > 0)
    top = global_top(eaten, [F.col("avg_health_score").desc_nulls_first(), F.col("food_id").asc()],
                     limit)
    return top.select(
        F.col("rank").cast("int").alias("rank"), "food_id", "food_name", "avg_health_score",
        "times_consumed",
    )


def late_logging_report(consumption: DataFrame) -> DataFrame:
    """Per user: entries with a log time, how many were logged more than a day
    late, and the largest delay in days (negative for future-dated entries)."""
    entries = distinct_entries(consumption, F.col("created_at").isNotNull())
    lateness = F.datediff(F.to_date("created_at"), F.col("date"))
    return (
        entries.select("user_id", lateness.alias("lateness"))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).cast("long").alias("entries"),
             F.count(F.when(F.col("lateness") > 1, True)).cast("long").alias("late_entries"),
             F.max("lateness").cast("int").alias("max_lateness_days"))
    )
