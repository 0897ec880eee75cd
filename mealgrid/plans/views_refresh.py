"""Nightly rebuild of the six reporting views as stored tables.

Four views share one daily rollup and two share the totals per user and food; both
are written once and read by all of them. All six tables are written under a fresh version folder; the
version is published only after every table is complete, by appending one row
to the folder's version log. Readers take the newest published version, so
they see either all old or all new tables, and a rerun after a stop writes a
new version from scratch rather than adding rows to a half-written one.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealgrid.operators import views
from mealgrid.operators.entries import rollup_of

VERSION_LOG = "_versions"


def build_views(spark: SparkSession, users: DataFrame, food_items: DataFrame,
                consumption: DataFrame, folder: str) -> dict[str, DataFrame]:
    """The six views, with the rollups that they share materialized under ``folder``."""
    rollup_path = f"{folder}/_daily_rollup"
    rollup_of(consumption).write.mode("overwrite").option("compression", "zstd").parquet(rollup_path)
    rollup = spark.read.parquet(rollup_path)
    eaten_path = f"{folder}/_eaten_foods"
    views.eaten_foods(consumption).write.mode("overwrite").option("compression", "zstd").parquet(eaten_path)
    eaten = spark.read.parquet(eaten_path)
    per_food = eaten.groupBy("food_id").agg(*[F.sum(c).alias(c) for c in ["times", "score_sum", "score_n"]])
    return {
        "daily_summary": views.summarize_days(rollup, users),
        "food_popularity": views.popularity_from_totals(food_items, per_food),
        "user_progress": views.progress_from_totals(users, views.per_user_totals(rollup)),
        "daily_health_score": views.health_by_day(rollup),
        "overall_health_score": views.overall_from_rollup(rollup),
        "food_distribution": views.distribution_of(eaten, users, food_items),
    }


def views_refresh(spark: SparkSession, users: DataFrame, food_items: DataFrame,
                  consumption: DataFrame, folder: str) -> DataFrame:
    """Rebuild and publish the six views under ``folder``; returns their row counts."""
    version = f"v-{dt.datetime.now(dt.timezone.utc).strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"
    target = f"{folder}/{version}"
    counts = []
    for name, df in build_views(spark, users, food_items, consumption, target).items():
        df.write.mode("overwrite").option("compression", "zstd").parquet(f"{target}/{name}")
        counts.append((name, spark.read.parquet(f"{target}/{name}").count()))
    spark.createDataFrame([(version, dt.datetime.now())], "version string, published_at timestamp_ntz") \
        .coalesce(1).write.mode("append").parquet(f"{folder}/{VERSION_LOG}")
    return spark.createDataFrame(counts, "view_name string, row_count bigint")


def read_view(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A view from the newest published version under ``folder``."""
    latest = (spark.read.parquet(f"{folder}/{VERSION_LOG}")
              .orderBy(F.col("published_at").desc(), F.col("version").desc()).first())
    return spark.read.parquet(f"{folder}/{latest['version']}/{name}")
