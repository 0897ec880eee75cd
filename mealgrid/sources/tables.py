"""Reading the stored tables under their fixed schemas.

Tables are Parquet folders or files named ``<table>.parquet`` under a root
path. Reads go through an explicit schema so a file written before a column
existed reads that column as null (schema evolution by addition), and so
Catalyst can prune columns and push filters into the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mealgrid import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with the table's fixed schema."""
    return spark.read.schema(schemas.struct_of(name)).parquet(table_path(root, name))


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read catalog files under the schema that has ``created_by_user_id``.

    Files written before the ownership column existed lack it; Parquet's
    schema-on-read fills it with null for those files, and other columns are
    unchanged. ``path`` may name one file or a folder of files with mixed
    schemas.
    """
    return spark.read.schema(schemas.struct_of("food_items")).parquet(path)


def conform(df: DataFrame, table: str, now: dt.datetime | None = None) -> DataFrame:
    """Project ``df`` onto a table's schema.

    Columns are cast to their stored types. A column absent from ``df`` takes the
    table's default: ``portion_size`` 1.00 and ``created_at`` = ``now`` for the
    log, ``role`` 'user', units 'cm'/'kg', goal 'maintain' and target 2000 for
    users, ``nutrition_density`` 0.00 for foods; others are null. An explicit
    null in ``df`` stays null.
    """
    target: StructType = schemas.struct_of(table)
    defaults = _DEFAULTS.get(table, {})
    present = set(df.columns)
    cols = []
    for field in target.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name == "created_at" and now is not None:
            cols.append(F.lit(now).cast(field.dataType).alias(field.name))
        elif field.name in defaults:
            cols.append(F.lit(defaults[field.name]).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


# Column defaults of the stored tables (used when a column is absent).
_DEFAULTS = {
    "consumption": {"portion_size": "1.00"},
    "users": {"role": "user", "height_unit": "cm", "weight_unit": "kg",
              "dietary_goal": "maintain", "target_calories": 2000},
    "food_items": {"nutrition_density": "0.00"},
}
