"""Catalog search, paging, lookups by key, and row-level access decisions."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealgrid.operators import views
from mealgrid.operators.entries import as_date, distinct_entries
from mealgrid.operators.keys import global_positions
from mealgrid.operators.ranking import global_top, top_per_group
from mealgrid.schemas import columns_of

_INTEGER_TERM = re.compile(r"^[+-]?\d+$")


def _like_pattern(term: str) -> str:
    """``%term%`` where ``%`` and ``_`` in the term stay wildcards.

    A backslash escapes the next character; one before an ordinary character
    (or at the end) just disappears, as in SQL's default LIKE escape.
    """
    cleaned = re.sub(r"(?s)\\(.?)", lambda m: m[0] if m[1] in ("%", "_", "\\") else m[1], term)
    return f"%{cleaned}%"


def food_search(food_items: DataFrame, term: str | None = None, limit: int = 100,
                offset: int = 0) -> DataFrame:
    """Foods whose name matches ``%term%`` ignoring case, or whose id equals an
    integer term; sorted by name then id; one page with a 1-based rank."""
    if term is None or term == "":
        matched = food_items
    else:
        cond = F.col("food_name").ilike(_like_pattern(term))
        if _INTEGER_TERM.match(term):
            cond = cond | (F.col("food_id") == F.lit(int(term)))
        matched = food_items.where(cond)
    page = global_top(matched, [F.col("food_name").asc(), F.col("food_id").asc()], limit, offset)
    return page.select(F.col("rank").cast("long").alias("rank"), *columns_of("food_items"))


def food_search_substring(food_items: DataFrame, term: str | None = "", limit: int = 20) -> DataFrame:
    """Quick-pick search: literal substring of the lower-cased name or of the id's digits."""
    term = term or ""
    cond = (F.instr(F.lower(F.col("food_name")), term.lower()) > 0) | (
        F.instr(F.col("food_id").cast("string"), term) > 0)
    matched = food_items.where(cond) if term else food_items
    page = global_top(matched, [F.col("food_name").asc(), F.col("food_id").asc()], limit)
    return page.select(F.col("rank").cast("long").alias("rank"), "food_id", "food_name")


def food_lookup(food_items: DataFrame, requested_ids: DataFrame) -> DataFrame:
    """Catalog rows whose id appears in ``requested_ids.food_id``; unknown ids give nothing."""
    keys = requested_ids.where(F.col("food_id").isNotNull()).select("food_id")
    return food_items.join(keys, "food_id", "left_semi").select(*columns_of("food_items"))


def food_nutrition(food_items: DataFrame, limit: int = 20) -> DataFrame:
    """First foods by name, with catalog values under average-style names."""
    page = global_top(food_items, [F.col("food_name").asc(), F.col("food_id").asc()], limit)
    return page.select(
        F.col("rank").cast("long").alias("rank"), "food_id", "food_name",
        F.col("calories").alias("avg_calories"), F.col("protein").alias("avg_protein"),
        F.col("carbs").alias("avg_carbs"), F.col("fat").alias("avg_fat"),
    )


def top_foods_by_density(food_items: DataFrame, limit: int = 20) -> DataFrame:
    """Top foods by nutrition density (nulls first), ties by name then id."""
    order = [F.col("nutrition_density").desc_nulls_first(), F.col("food_name").asc(),
             F.col("food_id").asc()]
    page = global_top(food_items, order, limit)
    return page.select(
        F.col("rank").cast("long").alias("rank"), "food_id", "food_name", "nutrition_density",
        "calories", "protein", "fiber", "sugars",
    )


def user_lookup(users: DataFrame, keys: DataFrame) -> DataFrame:
    """Profiles named by id or exact username in ``keys`` (columns user_id, username)."""
    profile = users.select(*[c for c in columns_of("users")])
    by_id = profile.join(keys.where(F.col("user_id").isNotNull()).select("user_id"),
                         "user_id", "left_semi")
    by_name = profile.join(keys.where(F.col("username").isNotNull()).select("username"),
                           "username", "left_semi")
    return by_id.unionByName(by_name).dropDuplicates(["user_id"])


def list_users(users: DataFrame) -> DataFrame:
    """All profiles with their rank by username (binary), then user_id."""
    ranked = global_positions(users.select(*columns_of("users")),
                              [F.col("username").asc(), F.col("user_id").asc()], "rank")
    return ranked.select("rank", *columns_of("users"))


def user_detail(users: DataFrame, consumption: DataFrame) -> DataFrame:
    """Each profile with its lifetime progress nested as one struct."""
    progress = views.user_progress(users, consumption)
    fields = ["days_tracked", "total_entries", "avg_daily_calories", "avg_daily_protein",
              "avg_health_score", "last_entry_date"]
    return users.select("user_id", "username", "role", "dietary_goal", "target_calories").join(
        progress.select("user_id", F.struct(*fields).alias("progress")), "user_id", "inner")


def consumption_history(consumption: DataFrame, food_items: DataFrame, day=None,
                        meal_type: str | None = None, limit: int = 100,
                        offset: int = 0) -> DataFrame:
    """Each user's latest entries with current food names, one page per user.

    Order: date descending, created_at descending (nulls first), entry_id descending.
    """
    cond = None
    if day is not None:
        cond = F.col("date") == F.lit(as_date(day))
    if meal_type is not None:
        meal = F.col("meal_type") == F.lit(meal_type)
        cond = meal if cond is None else cond & meal
    entries = distinct_entries(consumption, cond).join(
        food_items.select("food_id", "food_name"), "food_id", "inner")
    order = [F.col("date").desc(), F.col("created_at").desc_nulls_first(), F.col("entry_id").desc()]
    page = top_per_group(entries, ["user_id"], order, limit, offset)
    return page.select(
        "user_id", F.col("rank").cast("long").alias("rank"), "entry_id", "food_id", "food_name",
        "date", "meal_type", "portion_size", "calories", "protein", "health_score", "created_at",
    )


def _is_admin(role_col: str = "actor_role") -> F.Column:
    return F.coalesce(F.col(role_col) == "admin", F.lit(False))


def scope_entries(entry_requests: DataFrame) -> DataFrame:
    """Whose log each create request writes to: an admin's named user (required),
    otherwise always the actor."""
    creates = entry_requests.where(F.col("op") == "create").dropDuplicates(["request_seq"])
    admin = _is_admin()
    return creates.select(
        "request_seq",
        F.when(admin, F.col("user_id")).otherwise(F.col("actor_id")).alias("target_user_id"),
        F.when(admin, F.col("user_id").isNotNull()).otherwise(F.lit(True)).alias("scope_ok"),
    )


def entry_lookup(entry_requests: DataFrame, consumption: DataFrame, food_items: DataFrame) -> DataFrame:
    """Resolve each update or delete request's entry: not_found, forbidden or ok."""
    reqs = (entry_requests.where(F.col("op").isin("update", "delete"))
            .dropDuplicates(["request_seq"])
            .select("request_seq", "entry_id", "actor_id", "actor_role"))
    ids = reqs.where(F.col("entry_id").isNotNull()).select("entry_id").distinct()
    known = (distinct_entries(consumption.join(ids, "entry_id", "left_semi"))
             .select("entry_id", "user_id", "date", "food_id")
             .join(food_items.select("food_id", "food_name"), "food_id", "inner")
             .select("entry_id", F.col("user_id").alias("owner"), F.col("date").alias("e_date"),
                     "food_name", F.lit(True).alias("found")))
    joined = reqs.join(known, "entry_id", "left")
    status = (F.when(F.col("found").isNull(), F.lit("not_found"))
              .when(_is_admin() | F.coalesce(F.col("actor_id") == F.col("owner"), F.lit(False)),
                    F.lit("ok"))
              .otherwise(F.lit("forbidden")))
    ok = status == "ok"
    return joined.select(
        "request_seq", "entry_id", status.alias("status"),
        F.when(ok, F.col("owner")).alias("owner_id"), F.when(ok, F.col("e_date")).alias("date"),
        F.when(ok, F.col("food_name")).alias("food_name"),
    )


def as_of_datetime(value) -> dt.datetime:
    return value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(value)
