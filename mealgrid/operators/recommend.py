"""Foods that people are likely to log next, learned from what others log.

Each user is described by a few favourite foods. How often those who share a favourite also
eat another food, compared with everybody, tells what to suggest beyond plain popularity.
Users meet foods only through their favourites' lists and as far down the list of popular
foods as they have already eaten, never all users with all foods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealgrid.operators.analytics import DEFAULT_AS_OF, DEFAULT_DAYS
from mealgrid.operators.entries import distinct_entries, lookback_start
from mealgrid.operators.keys import global_positions
from mealgrid.operators.ranking import top_per_group
from mealgrid.session import ensure_checkpoint_dir

#: Favourite foods that describe a user, and foods listed for each favourite.
FAVOURITES, LISTED = 5, 40
#: Users whose habits count as much as everybody's: favourites of few people say little.
PRIOR_USERS = 50


def food_recommendations(consumption: DataFrame, food_items: DataFrame, as_of=DEFAULT_AS_OF,
                         days: int = DEFAULT_DAYS, limit: int = 10) -> DataFrame:
    """Up to ``limit`` catalog foods for each user who logged before the look-back.

    Only entries from before it are learned from, so later ones can measure the result.
    Suggested foods are new to the user; there are fewer only where the catalog has no more.
    """
    ensure_checkpoint_dir(consumption.sparkSession)
    catalog = food_items.select("food_id", "food_name")
    logged = distinct_entries(consumption, F.col("date") < F.lit(lookback_start(as_of, days)), ["user_id", "food_id"])
    users = logged.select("user_id").distinct()
    eaten = (logged.groupBy("user_id", "food_id").agg(F.count("*").alias("times"))
             .join(catalog.select("food_id"), "food_id", "left_semi").checkpoint())
    n_users = F.lit(max(1, eaten.select("user_id").distinct().count()))

    eaters = catalog.join(eaten.groupBy("food_id").agg(F.count("*").alias("eaters")), "food_id", "left")
    popular = global_positions(
        eaters.select("food_id", (F.coalesce("eaters", F.lit(0)) / n_users).alias("share")),
        [F.col("share").desc(), F.col("food_id").asc()], "place").checkpoint()

    favourites = top_per_group(eaten, ["user_id"], [F.col("times").desc(), F.col("food_id").asc()], FAVOURITES).select(
        "user_id", F.col("food_id").alias("favourite"))
    sharing = favourites.groupBy("favourite").agg(F.count("*").alias("sharing"))
    # Equal pairs are brought together before they are counted: most are rare, and counting
    # them where users are joined would keep nearly all pairs in the memory of each task.
    together = (favourites.join(eaten.select("user_id", "food_id"), "user_id").where("favourite != food_id")
                .select("favourite", "food_id").repartition("favourite", "food_id").groupBy("favourite", "food_id").agg(F.count("*").alias("both")))
    expected = (F.col("both") + PRIOR_USERS * F.col("share")) / (F.col("sharing") + PRIOR_USERS)
    lifted = (together.join(sharing, "favourite").join(popular.select("food_id", "share"), "food_id")
              .withColumn("more", expected - F.col("share")).where("more > 0"))
    listed = top_per_group(lifted, ["favourite"], [F.col("more").desc(), F.col("food_id").asc()], LISTED).select(
        "favourite", "food_id", "share", "more")

    liked = favourites.join(listed, "favourite").select("user_id", "food_id", "share", "more")
    # Among so many popular foods there are enough that the user hasn't eaten.
    known = users.join(eaten.groupBy("user_id").agg(F.count("*").alias("known")), "user_id", "left")
    reach = known.select("user_id", F.explode(F.sequence(
        F.lit(1).cast("long"), F.coalesce("known", F.lit(0)) + limit)).alias("place"))
    plain = reach.join(popular, "place").select("user_id", "food_id", "share", F.lit(0.0).alias("more"))
    scored = (liked.unionByName(plain).repartition("user_id", "food_id").groupBy("user_id", "food_id")
              .agg((F.max("share") + F.sum("more") / FAVOURITES).alias("score"))
              .join(eaten.select("user_id", "food_id"), ["user_id", "food_id"], "left_anti"))
    best = top_per_group(scored, ["user_id"], [F.round("score", 12).desc(), F.col("food_id").asc()], limit)
    return best.join(catalog, "food_id").select("user_id", F.col("rank").cast("int").alias("rank"), "food_id", "food_name")
