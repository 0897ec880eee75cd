"""Data-quality jobs: the tables' not-null, check, length, uniqueness and
foreign-key rules, evaluated over whole tables.

Parquet enforces none of these, so each rule is a column predicate and every
table is scanned once, producing ``(table_name, row_key, rule)`` rows. A rule
whose test meets a null passes, as a SQL CHECK does; not-null rules are the
exception.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from mealgrid.functions.body import HEIGHT_UNITS, ROLES, VALID_GOALS, WEIGHT_UNITS
from mealgrid.functions.scoring import scale_nutrient, scaled_score
from mealgrid.functions.text import strip_unicode
from mealgrid.operators.entries import as_date, distinct_entries
from mealgrid.schemas import NUTRIENTS
from mealgrid.session import new_run_folder, write_and_read

MEAL_TYPES = ["Breakfast", "Lunch", "Dinner", "Snack"]
USERNAME_MAX = 100
FOOD_NAME_MAX = 200
TARGET_RANGE = (1200, 4000)
SCORE_RANGE = (0, 100)


def _fails(check: Column) -> Column:
    """True only when a CHECK evaluates to false (null passes)."""
    return F.coalesce(~check, F.lit(False))


def consumption_rules(as_of) -> list[tuple[str, Column]]:
    as_of = as_date(as_of)
    rules = [(f"not_null_{c}", F.col(c).isNull())
             for c in ["user_id", "food_id", "date", *NUTRIENTS]]
    rules.append(("date_future", _fails(F.col("date") <= F.lit(as_of))))
    rules.append(("portion_not_positive", _fails(F.col("portion_size") > 0)))
    rules += [(f"{n}_negative", _fails(F.col(n) >= 0)) for n in NUTRIENTS]
    energy = (F.col("calories") > 0) | (F.col("protein") > 0) | (F.col("carbs") > 0) | (F.col("fat") > 0)
    rules.append(("no_energy", _fails(energy)))
    rules.append(("health_score_range",
                  _fails(F.col("health_score").between(*SCORE_RANGE))))
    rules.append(("meal_type_invalid", _fails(F.col("meal_type").isin(MEAL_TYPES))))
    return rules


def users_rules() -> list[tuple[str, Column]]:
    return [
        ("username_blank", _fails(F.length(F.trim(F.col("username"))) > 0)),
        ("username_too_long", _fails(F.length("username") <= USERNAME_MAX)),
        ("role_invalid", _fails(F.col("role").isin(ROLES))),
        ("height_unit_invalid", _fails(F.col("height_unit").isin(HEIGHT_UNITS))),
        ("weight_unit_invalid", _fails(F.col("weight_unit").isin(WEIGHT_UNITS))),
        ("dietary_goal_invalid", _fails(F.col("dietary_goal").isin(VALID_GOALS))),
        ("target_calories_range", _fails(F.col("target_calories").between(*TARGET_RANGE))),
    ]


def food_rules() -> list[tuple[str, Column]]:
    rules = [
        ("food_name_blank", _fails(F.length(F.trim(F.col("food_name"))) > 0)),
        ("food_name_too_long", _fails(F.length("food_name") <= FOOD_NAME_MAX)),
    ]
    rules += [(f"{n}_negative", _fails(F.col(n) >= 0)) for n in NUTRIENTS]
    rules.append(("macros_negative",
                  _fails(F.col("protein") + F.col("carbs") + F.col("fat") >= 0)))
    return rules


def change_rules() -> list[tuple[str, Column]]:
    return [("not_null_changed_fields", F.col("changed_fields").isNull())]


def broken_rules(rules: list[tuple[str, Column]]) -> Column:
    """Sorted array of the names of the rules a row breaks (empty when clean)."""
    return F.array_sort(F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in rules])))


def _violations(df: DataFrame, table: str, key: str, rules) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"), F.col(key).alias("row_key"),
        F.explode(broken_rules(rules)).alias("rule"),
    )


def check_violations(consumption: DataFrame, users: DataFrame, food_items: DataFrame,
                     changes: DataFrame, as_of=dt.date(2024, 6, 30)) -> DataFrame:
    """Every stored row breaking a not-null, check or length rule: one row per rule."""
    parts = [
        _violations(consumption, "consumption", "entry_id", consumption_rules(as_of)),
        _violations(users, "users", "user_id", users_rules()),
        _violations(food_items, "food_items", "food_id", food_rules()),
        _violations(changes, "user_profile_changes", "change_id", change_rules()),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # Copies of a row break the same rules; violations are few, so this is cheap.
    return out.distinct()


UNIQUE_COLUMNS = [
    ("users", "user_id"), ("users", "username"), ("food_items", "food_id"),
    ("food_items", "food_name"), ("consumption", "entry_id"), ("user_profile_changes", "change_id"),
]


def unique_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Values of key and unique columns occurring in more than one stored row."""
    out = None
    for table, column in UNIQUE_COLUMNS:
        repeated = (
            tables[table].where(F.col(column).isNotNull())
            .groupBy(F.col(column).cast("string").alias("value")).count()
            .where(F.col("count") > 1)
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value",
                    F.col("count").alias("occurrences"))
        )
        out = repeated if out is None else out.unionByName(repeated)
    return out


FOREIGN_KEYS = [
    ("consumption", "user_id", "entry_id", "users", "user_id"),
    ("consumption", "food_id", "entry_id", "food_items", "food_id"),
    ("food_items", "created_by_user_id", "food_id", "users", "user_id"),
    ("user_profile_changes", "user_id", "change_id", "users", "user_id"),
    ("user_profile_changes", "changed_by_user_id", "change_id", "users", "user_id"),
]


def missing_parents(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Distinct non-null ``fk`` values with no parent row.

    The child's keys are reduced to distinct values (map-side) before the
    anti-join, so a large child table is never shuffled whole for it.
    """
    keys = child.where(F.col(fk).isNotNull()).select(F.col(fk).alias("missing_value")).distinct()
    return keys.join(parent.select(F.col(pk).alias("missing_value")), "missing_value", "left_anti")


def foreign_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows whose non-null reference has no parent, with the dangling id."""
    out = None
    for table, fk, row_key, parent, pk in FOREIGN_KEYS:
        child = tables[table]
        missing = missing_parents(child, fk, tables[parent], pk)
        rows = (
            child.select(F.col(row_key).alias("row_key"), F.col(fk).alias("missing_value"))
            .join(missing, "missing_value", "left_semi")
            .select(F.lit(table).alias("table_name"), F.lit(fk).alias("column_name"), "row_key",
                    "missing_value")
            .distinct()
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def data_quality_report(tables: dict[str, DataFrame], as_of=dt.date(2024, 6, 30)) -> DataFrame:
    """Violation counts per table, kind of check and rule (only non-zero rows)."""
    rules = (check_violations(tables["consumption"], tables["users"], tables["food_items"],
                              tables["user_profile_changes"], as_of)
             .groupBy("table_name", "rule").agg(F.countDistinct("row_key").alias("violations"))
             .withColumn("check_kind", F.lit("rule")))
    unique = (unique_violations(tables)
              .groupBy("table_name", F.col("column_name").alias("rule"))
              .agg(F.countDistinct("value").alias("violations"))
              .withColumn("check_kind", F.lit("unique")))
    fks = (foreign_key_violations(tables)
           .groupBy("table_name", F.col("column_name").alias("rule"))
           .agg(F.countDistinct("row_key").alias("violations"))
           .withColumn("check_kind", F.lit("foreign_key")))
    cols = ["table_name", "check_kind", "rule", "violations"]
    return rules.select(*cols).unionByName(unique.select(*cols)).unionByName(fks.select(*cols))


def quarantine_bad_entries(consumption: DataFrame, users: DataFrame, food_items: DataFrame,
                           as_of=dt.date(2024, 6, 30)) -> DataFrame:
    """Per distinct entry, the sorted names of the rules it breaks (check rules
    plus ``user_missing`` and ``food_missing``) and whether it is clean."""
    entries = distinct_entries(consumption)
    # Written first, so that their size is known when the join is planned: the few missing
    # ids are sent to the log's tasks and the log isn't shuffled once more for each key.
    folder = new_run_folder(consumption.sparkSession, "missing_parents")
    no_user = write_and_read(missing_parents(consumption, "user_id", users, "user_id"), folder + "/users")
    no_food = write_and_read(missing_parents(consumption, "food_id", food_items, "food_id"), folder + "/food_items")
    no_user, no_food = no_user.withColumn("_nu", F.lit(True)), no_food.withColumn("_nf", F.lit(True))
    flagged = (
        entries.join(no_user.withColumnRenamed("missing_value", "user_id"), "user_id", "left")
        .join(no_food.withColumnRenamed("missing_value", "food_id"), "food_id", "left")
    )
    rules = consumption_rules(as_of) + [
        ("user_missing", F.coalesce(F.col("_nu"), F.lit(False))),
        ("food_missing", F.coalesce(F.col("_nf"), F.lit(False))),
    ]
    out = flagged.withColumn("rules", broken_rules(rules)).drop("_nu", "_nf")
    return out.withColumn("valid", F.size("rules") == 0)


@F.pandas_udf(StringType())
def casefold(names: pd.Series) -> pd.Series:
    """Unicode case folding (ß folds to ss), vectorized per Arrow batch."""
    return names.str.casefold()


def near_duplicate_food_names(food_items: DataFrame) -> DataFrame:
    """Foods whose names differ only in case or surrounding white space."""
    folded = food_items.select(
        casefold(strip_unicode(F.col("food_name"))).alias("folded_name"), "food_id", "food_name")
    groups = folded.groupBy("folded_name").agg(
        F.array_sort(F.collect_list(F.struct("food_id", "food_name"))).alias("members"),
        F.countDistinct("food_id").alias("n"))
    return groups.where(F.col("n") >= 2).select(
        "folded_name",
        F.transform("members", lambda m: m["food_id"]).alias("food_ids"),
        F.transform("members", lambda m: m["food_name"]).alias("names"),
    )


def entry_snapshot_drift(consumption: DataFrame, food_items: DataFrame) -> DataFrame:
    """Entries whose stored nutrients or score differ from a recomputation on
    today's catalog; ``drift_fields`` lists the differing columns, sorted."""
    food = food_items.select("food_id", *[F.col(n).alias(f"f_{n}") for n in NUTRIENTS])
    joined = distinct_entries(consumption).join(food, "food_id", "inner")
    portion = F.coalesce(F.col("portion_size"), F.lit(1).cast("decimal(10,2)"))
    checks = [(n, scale_nutrient(F.col(f"f_{n}"), portion), F.col(n)) for n in NUTRIENTS]
    checks.append(("health_score", scaled_score("f_", portion), F.col("health_score")))
    fields = F.array_sort(F.array_compact(F.array(*[
        F.when(~stored.eqNullSafe(fresh), F.lit(name)) for name, fresh, stored in checks])))
    return (joined.select("entry_id", "food_id", fields.alias("drift_fields"))
            .where(F.size("drift_fields") > 0))


def table_row_counts(users: DataFrame, food_items: DataFrame, consumption: DataFrame) -> DataFrame:
    """Stored row counts of the three main tables (repeated rows included)."""
    def count_of(df: DataFrame, label: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("count")).select(
            F.lit(label).alias("table_name"), "count")

    return (count_of(users, "Users").unionByName(count_of(food_items, "Food Items"))
            .unionByName(count_of(consumption, "Consumption")))
