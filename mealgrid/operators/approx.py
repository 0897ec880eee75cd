"""Approximate distinct counts and quantiles with stated error bounds.

``approx_count_distinct`` is HyperLogLog++ (a fixed-size sketch per group,
merged map-side), so distinct users per food or per day never need all of a
hot group's users in one task. Daily-calorie quantiles are
picked in rank order from each user's daily totals, of which there is at most
one per calendar date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealgrid.operators.entries import distinct_entries

# Relative standard deviation of the distinct-count sketch: a 5% error is
# five standard deviations away.
DISTINCT_RSD = 0.01
# Sketches of that error which grow with what they hold: there is one for each of many foods,
# and most have few eaters.
SKETCH_BITS = 14


def approx_food_reach(consumption: DataFrame) -> DataFrame:
    """Per food in the log: exact distinct entries and estimated distinct eaters."""
    return distinct_entries(consumption, columns=["food_id", "user_id"]).groupBy("food_id").agg(
        F.count(F.lit(1)).cast("long").alias("entries"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", SKETCH_BITS)).cast("double").alias("reach_estimate"),
    )


def approx_daily_active_users(consumption: DataFrame) -> DataFrame:
    """Per date: exact distinct entries and estimated distinct logging users."""
    return distinct_entries(consumption, columns=["date", "user_id"]).groupBy("date").agg(
        F.count(F.lit(1)).cast("long").alias("entries"),
        F.approx_count_distinct("user_id", DISTINCT_RSD).cast("double")
        .alias("active_users_estimate"),
    )


def _rank_quantile(totals: F.Column, q: float) -> F.Column:
    """A value of the sorted array ``totals`` whose count of values <= it is
    within ``q * n +- (0.01 * n + 1)``: the ceil(q * n)-th value, or the next
    smaller distinct value when a block of ties pushes its count past the bound."""
    n = F.size(totals)
    k = F.greatest(F.ceil(F.lit(q) * n) - 1, F.lit(0))
    v = F.element_at(totals, (k + 1).cast("int"))
    at_or_below = F.size(F.filter(totals, lambda y: y <= v))
    below = F.array_max(F.filter(totals, lambda y: y < v))
    upper = F.lit(q) * n + F.lit(0.01) * n + 1
    return F.when((at_or_below <= upper) | below.isNull(), v).otherwise(below)


def approx_daily_calorie_quantiles(consumption: DataFrame) -> DataFrame:
    """Per user: days logged and the median and 90th percentile of daily calories.

    Each returned quantile is one of the user's own daily totals. A user has at
    most one total per calendar date, so the per-user list is bounded by the
    date range, not by the size of the log; the quantile is picked from it in
    rank order, which also keeps ties within the stated rank error.
    """
    daily = distinct_entries(consumption, columns=["user_id", "date", "calories"]).groupBy("user_id", "date").agg(
        F.sum("calories").alias("day_calories"))
    per_user = daily.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("long").alias("days"),
        F.array_sort(F.collect_list("day_calories")).alias("totals"))
    return per_user.select(
        "user_id", "days",
        _rank_quantile(F.col("totals"), 0.5).cast("decimal(20,2)").alias("p50_daily_calories"),
        _rank_quantile(F.col("totals"), 0.9).cast("decimal(20,2)").alias("p90_daily_calories"),
    )
