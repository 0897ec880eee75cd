"""The dashboard's panels for every user at once, one row per user.

Panels: daily calorie progress and daily health score over the look-back,
meal-type distribution with whole-percent shares, and the most eaten foods.
Each panel is bounded per user (days in the look-back, meal types, top foods),
so nesting it into arrays keeps rows small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mealgrid.functions.decimals import exact_mean
from mealgrid.operators import analytics
from mealgrid.operators.entries import distinct_entries, lookback_start

DASHBOARD_TOP_FOODS = 10


def user_dashboard_bundle(consumption: DataFrame, users: DataFrame, food_items: DataFrame,
                          as_of=analytics.DEFAULT_AS_OF, days: int = analytics.DEFAULT_DAYS,
                          top_foods: int = DASHBOARD_TOP_FOODS) -> DataFrame:
    progress = analytics.calorie_progress(consumption, users, as_of, days).groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("date", "total_calories", "target_calories",
                                             "calorie_difference"))).alias("calorie_progress"))
    trend = analytics.health_score_trend(consumption, as_of, days).groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("date", "daily_health_score", "entries_count")))
        .alias("health_score_trend"))
    meals = analytics.meal_share(consumption, as_of, days).join(
        analytics.meal_distribution(consumption, as_of, days), ["user_id", "meal_type", "count"])
    meals = meals.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct(
            (-F.col("count")).alias("order"), "meal_type", "count", "total_calories",
            "avg_health_score", "share_pct"))).alias("meal_distribution"))
    foods = analytics.popular_foods_by_user(consumption, food_items, top_foods).groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "food_id", "food_name", "times_consumed",
                                             "avg_health_score", "total_calories_consumed")))
        .alias("popular_foods"))
    return (users.select("user_id", "username")
            .join(progress, "user_id", "left").join(trend, "user_id", "left")
            .join(meals, "user_id", "left").join(foods, "user_id", "left"))


def dashboard_for_user(consumption: DataFrame, users: DataFrame, food_items: DataFrame, user_id: int,
                       as_of=analytics.DEFAULT_AS_OF, days: int = analytics.DEFAULT_DAYS,
                       top_foods: int = DASHBOARD_TOP_FOODS) -> DataFrame:
    """One user's dashboard page: a row for each item of its four panels.

    Panels are ``day`` (calories against the target within the look-back), ``overall`` (all
    entries), ``meal`` (meal types within the look-back) and ``food`` (the most eaten foods of
    all time). The log is read once, with the user in the scan's filter, and all panels add
    up the same entries. Users missing from ``users`` have no days; without entries there are
    no rows.
    """
    entries = distinct_entries(consumption, F.col("user_id") == user_id,
                               ["date", "meal_type", "food_id", "calories", "health_score"])
    recent = F.col("date") >= F.lit(lookback_start(as_of, days))

    def place(panel: str, item: Column, shown: Column) -> Column:
        return F.when(shown, F.struct(F.lit(panel).alias("panel"), item.cast("string").alias("item")))

    places = F.array(place("day", F.col("date"), recent), place("overall", F.lit("all"), F.lit(True)),
                     place("meal", F.col("meal_type"), recent & F.col("meal_type").isNotNull()),
                     place("food", F.col("food_id"), F.lit(True)))
    totals = (entries.select(F.explode(F.filter(places, lambda p: p.isNotNull())).alias("place"), "calories", "health_score")
              .groupBy("place.panel", "place.item")
              .agg(F.count("*").alias("entries"), F.sum("calories").alias("calories"),
                   F.sum("health_score").alias("score_sum"), F.count("health_score").alias("score_n")))

    # Days need the user's profile and foods their catalog row.
    profile = users.where(F.col("user_id") == user_id).select(
        F.lit("day").alias("panel"), "target_calories", F.lit(True).alias("is_user"))
    foods = food_items.select(F.lit("food").alias("panel"), F.col("food_id").cast("string").alias("item"),
                              F.lit(True).alias("is_food"))
    known = (totals.join(profile, "panel", "left").join(foods, ["panel", "item"], "left")
             .where((F.col("panel") != "day") | F.col("is_user")).where((F.col("panel") != "food") | F.col("is_food")))
    order = Window.partitionBy("panel").orderBy(F.col("entries").desc(), F.expr("try_cast(item AS bigint)"))
    shown = known.withColumn("rank", F.row_number().over(order)).where(
        (F.col("panel") != "food") | (F.col("rank") <= top_foods))
    score = F.when(F.col("panel") == "overall", exact_mean(F.col("score_sum"), F.col("score_n"), 2)).otherwise(
        exact_mean(F.col("score_sum"), F.col("score_n"), 0))
    calories = F.col("calories").cast("decimal(20,2)")
    return shown.select(
        "panel", "item", "entries", F.when(F.col("panel") != "overall", calories).alias("total_calories"),
        score.cast("decimal(20,2)").alias("avg_health_score"),
        F.when(F.col("panel") == "day", calories - F.col("target_calories")).cast("decimal(21,2)").alias("calorie_difference"))
