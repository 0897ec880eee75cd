"""Fixed schemas of the stored tables and of the request tables.

Decimals are ``decimal(10,2)``; ids are ``bigint``; timestamps carry no zone.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

NUTRIENTS = ["calories", "protein", "carbs", "fat", "fiber", "sugars"]

USERS = (
    "user_id bigint, username string, role string, height_value decimal(10,2), "
    "height_unit string, weight_value decimal(10,2), weight_unit string, "
    "dietary_goal string, target_calories int, created_at timestamp_ntz"
)

FOOD_ITEMS = (
    "food_id bigint, food_name string, calories decimal(10,2), protein decimal(10,2), "
    "carbs decimal(10,2), fat decimal(10,2), fiber decimal(10,2), sugars decimal(10,2), "
    "nutrition_density decimal(10,2), created_at timestamp_ntz, created_by_user_id bigint"
)

CONSUMPTION = (
    "entry_id bigint, user_id bigint, food_id bigint, date date, portion_size decimal(10,2), "
    "calories decimal(10,2), protein decimal(10,2), carbs decimal(10,2), fat decimal(10,2), "
    "fiber decimal(10,2), sugars decimal(10,2), health_score int, meal_type string, "
    "created_at timestamp_ntz"
)

USER_PROFILE_CHANGES = (
    "change_id bigint, user_id bigint, changed_by_user_id bigint, changed_by_role string, "
    "changed_at timestamp_ntz, changed_fields map<string,struct<from:string,to:string>>"
)

FOOD_FILE_ROWS = (
    "source_file string, line_no bigint, food string, caloric_value string, fat string, "
    "saturated_fats string, carbohydrates string, sugars string, protein string, "
    "dietary_fiber string, sodium string, vitamin_c string, nutrition_density string"
)

FOOD_FILE_ROWS_ALT = (
    "source_file string, line_no bigint, name string, calories string, protein string, "
    "carbs string, fat string, fiber string, sugar string, serving_note string"
)

ENTRY_REQUESTS = (
    "request_seq bigint, actor_id bigint, actor_role string, op string, "
    "set_fields array<string>, entry_id bigint, user_id bigint, food_id bigint, date date, "
    "portion_size decimal(10,2), meal_type string, calories decimal(10,2), "
    "protein decimal(10,2), carbs decimal(10,2), fat decimal(10,2), fiber decimal(10,2), "
    "sugars decimal(10,2), submitted_at timestamp_ntz"
)

FOOD_REQUESTS = (
    "request_seq bigint, actor_id bigint, actor_role string, op string, "
    "set_fields array<string>, food_id bigint, food_name string, calories decimal(10,2), "
    "protein decimal(10,2), carbs decimal(10,2), fat decimal(10,2), fiber decimal(10,2), "
    "sugars decimal(10,2), nutrition_density decimal(10,2), submitted_at timestamp_ntz"
)

PROFILE_REQUESTS = (
    "request_seq bigint, actor_id bigint, actor_role string, op string, "
    "set_fields array<string>, user_id bigint, username string, role string, "
    "height_value decimal(10,2), height_unit string, weight_value decimal(10,2), "
    "weight_unit string, dietary_goal string, confirm_unrealistic boolean, "
    "submitted_at timestamp_ntz"
)

TABLES = {
    "users": USERS,
    "food_items": FOOD_ITEMS,
    "consumption": CONSUMPTION,
    "user_profile_changes": USER_PROFILE_CHANGES,
    "food_file_rows": FOOD_FILE_ROWS,
    "food_file_rows_alt": FOOD_FILE_ROWS_ALT,
    "entry_requests": ENTRY_REQUESTS,
    "food_requests": FOOD_REQUESTS,
    "profile_requests": PROFILE_REQUESTS,
}


def struct_of(table: str) -> StructType:
    """The ``StructType`` of a stored table, parsed from its DDL string."""
    return StructType.fromDDL(TABLES[table])


def columns_of(table: str) -> list[str]:
    """Column names of a stored table, read from its DDL (works without a session)."""
    names, depth, start = [], 0, 0
    ddl = TABLES[table]
    for i, ch in enumerate(ddl + ","):
        if ch in "(<":
            depth += 1
        elif ch in ")>":
            depth -= 1
        elif ch == "," and depth == 0:
            names.append(ddl[start:i].strip().split(" ")[0])
            start = i + 1
    return names
