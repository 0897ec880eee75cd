"""Streaks, retention, target periods, clean-up and suggestions on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mealgrid import jobs
from mealgrid.operators import recommend
from mealgrid.operators.approx import approx_food_reach
from mealgrid.operators.recommend import food_recommendations
from mealgrid.plans import catalog_cleanup
from mealgrid.sources.tables import read_table


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


@pytest.fixture
def log(spark):
    def make(*rows):
        """Entries from (user_id, food_id, date, calories)."""
        rows = [(k, u, f, day(d), Decimal(c)) for k, (u, f, d, c) in enumerate(rows)]
        return spark.createDataFrame(
            rows, "entry_id long, user_id long, food_id long, date date, calories decimal(10,2)")
    return make


def test_merging_foods_loses_no_entry(spark, odd):
    foods, entries = read_table(spark, odd, "food_items"), read_table(spark, odd, "consumption")
    extra = foods.limit(3).select(*[
        F.concat(F.lit("\t"), F.upper("food_name")).alias(c) if c == "food_name" else
        (F.col(c) + 10_000_000).alias(c) if c == "food_id" else F.col(c) for c in foods.columns])
    foods = foods.unionByName(extra)
    some = F.when(F.col("food_id") % 2 == 0, F.col("food_id") + 10_000_000).otherwise(F.col("food_id"))
    entries = entries.withColumn("food_id", some)
    merged = catalog_cleanup.merge_duplicate_foods(catalog_cleanup.duplicate_foods(foods), entries)
    catalog, log = catalog_cleanup.without_duplicates(foods, entries, merged)
    assert merged.count() >= 3
    assert log.select("entry_id").distinct().count() == entries.select("entry_id").distinct().count()
    assert log.join(merged, "food_id", "left_semi").count() == 0
    assert catalog_cleanup.duplicate_foods(catalog).count() == 0


def test_opening_catalog_counts_from_one(spark, sf01):
    rows = jobs.run_catalog_reload_on_empty_log(spark, sf01)
    n, last, names = rows.agg(F.count("*"), F.max("food_id"), F.countDistinct("food_name")).first()
    assert n == last == names > 0


def hits(suggested, later) -> int:
    return suggested.select("user_id", "food_id").distinct().join(later, ["user_id", "food_id"], "left_semi").count()


def test_suggestions_beat_the_popular_list(spark, sf01):
    foods, entries = read_table(spark, sf01, "food_items"), read_table(spark, sf01, "consumption")
    suggested = food_recommendations(entries, foods).cache()
    cutoff = F.lit(day("2024-05-31"))
    before, later = entries.where(F.col("date") < cutoff), entries.where(F.col("date") >= cutoff)
    assert suggested.join(before, ["user_id", "food_id"], "left_semi").count() == 0
    users = before.select("user_id").distinct().count()
    assert suggested.count() == 10 * users == 10 * suggested.select("user_id").distinct().count()

    eaten = {}
    for r in before.join(foods.select("food_id"), "food_id").select("user_id", "food_id").distinct().collect():
        eaten.setdefault(r.user_id, set()).add(r.food_id)
    eaters = {r.food_id: 0 for r in foods.select("food_id").collect()}
    for foods_of_one in eaten.values():
        for food in foods_of_one:
            eaters[food] += 1
    popular = sorted(eaters, key=lambda f: (-eaters[f], f))
    plain = [(u, f) for u, known in eaten.items() for f in [f for f in popular if f not in known][:10]]
    plain = spark.createDataFrame(plain, "user_id long, food_id long")
    assert hits(suggested, later) >= 0.8 * hits(plain, later) > 0


def test_reach_of_many_rare_foods_and_a_staple(spark):
    """Each food's sketch grows with its eaters; one of full size for each would fill the memory."""
    eaten = spark.range(30_000).select(F.col("id").alias("entry_id"), F.col("id").alias("user_id"),
                                       F.when(F.col("id") < 20_000, 0).otherwise(F.col("id")).alias("food_id"))
    reach = approx_food_reach(eaten)
    rows = {r.food_id: (r.entries, r.reach_estimate) for r in reach.collect()}
    assert rows.pop(0) == (20_000, pytest.approx(20_000, rel=0.05))
    assert len(rows) == 10_000 and set(rows.values()) == {(1, 1.0)}
    assert "hll_sketch_agg" in reach._jdf.queryExecution().optimizedPlan().toString()


def test_suggestions_are_brought_together_before_they_are_scored(log, monkeypatch):
    """Nearly every user and food meet once, so scoring them where they meet would only fill the memory."""
    plans = []
    top = recommend.top_per_group

    def watched(rows, *args):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return top(rows, *args)

    monkeypatch.setattr(recommend, "top_per_group", watched)
    entries = log((1, 1, "2024-01-01", 10), (2, 1, "2024-01-01", 10), (2, 2, "2024-01-02", 10))
    food_recommendations(entries, entries.select("food_id", F.lit("made up").alias("food_name")).distinct())
    assert "RepartitionByExpression [favourite" in plans[1] and "RepartitionByExpression [user_id" in plans[2]
