"""Meal-type imputation: a naive Bayes model over the hour an entry was logged
and the food, trained and applied with Spark aggregates and joins.

Training counts are three small tables (meal, hour x meal, food x meal);
scoring joins each entry to its hour's and food's counts. Labelled entries whose
id ends in 0 are held out for measuring accuracy and never used for training.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealgrid.operators.entries import distinct_entries
from mealgrid.operators.quality import MEAL_TYPES

HOURS = 24
SMOOTHING = 1.0


def _log_likelihood(counts: DataFrame, key: str, totals: DataFrame, n_values: str) -> DataFrame:
    """log P(key value | meal) with add-one smoothing, one column per meal."""
    probs = counts.join(totals, "meal_type").select(
        key, "meal_type",
        F.log((F.col("n") + SMOOTHING) / (F.col("meal_n") + F.col(n_values) * SMOOTHING)).alias("ll"))
    return probs.groupBy(key).pivot("meal_type", MEAL_TYPES).agg(F.first("ll"))


def meal_type_imputation(consumption: DataFrame, food_items: DataFrame) -> DataFrame:
    """Predicted meal type for held-out entries and entries with a null or invalid meal type."""
    labelled = F.coalesce(F.col("meal_type").isin(MEAL_TYPES), F.lit(False))
    entries = distinct_entries(consumption, columns=["food_id", "meal_type", "created_at"]).select(
        "entry_id", "food_id", "meal_type",
        F.coalesce(F.hour("created_at"), F.lit(-1)).alias("hour"),
        (labelled & F.coalesce(F.col("entry_id") % 10 == 0, F.lit(False))).alias("held_out"))
    train = entries.where(labelled & ~F.col("held_out"))

    meal_counts = train.groupBy("meal_type").agg(F.count(F.lit(1)).alias("meal_n"))
    n_foods = food_items.select("food_id").distinct().count() + 1
    totals = meal_counts.withColumn("n_hours", F.lit(HOURS + 1)).withColumn("n_foods", F.lit(n_foods))
    hour_ll = _log_likelihood(train.groupBy("hour", "meal_type").agg(F.count(F.lit(1)).alias("n")),
                              "hour", totals, "n_hours")
    food_ll = _log_likelihood(train.groupBy("food_id", "meal_type").agg(F.count(F.lit(1)).alias("n")),
                              "food_id", totals, "n_foods")
    # At most four rows: one count per meal type.
    meal_n = {r["meal_type"]: int(r["meal_n"]) for r in meal_counts.collect()}
    total = sum(meal_n.values()) or 1

    targets = entries.where(F.col("held_out") | ~labelled)
    scored = (targets
              .join(hour_ll.select("hour", *[F.col(m).alias(f"h_{m}") for m in MEAL_TYPES]), "hour", "left")
              .join(food_ll.select("food_id", *[F.col(m).alias(f"f_{m}") for m in MEAL_TYPES]),
                    "food_id", "left"))
    # An hour or food never seen with a meal gets the smoothed probability of an unseen value.
    score_cols = []
    for m in MEAL_TYPES:
        n = meal_n.get(m, 0)
        prior = math.log(n / total) if n else -1e9
        h = F.coalesce(F.col(f"h_{m}"), F.lit(-math.log(n + (HOURS + 1) * SMOOTHING)))
        f = F.coalesce(F.col(f"f_{m}"), F.lit(-math.log(n + n_foods * SMOOTHING)))
        score_cols.append(F.struct((F.lit(prior) + h + f).alias("s"), F.lit(m).alias("m")))
    best = F.greatest(*score_cols)
    return scored.select("entry_id", "held_out", best["m"].alias("predicted_meal_type"))
