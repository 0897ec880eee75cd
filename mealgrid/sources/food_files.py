"""Raw food files: reading, header aliases, stacking and the file inventory.

Food files come in two header layouts. Each layout is read with its own
all-text schema (one read per layout, since a single CSV read of mixed
headers aligns columns by position), then mapped to the eight canonical
catalog columns before the layouts are stacked.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mealgrid.sources.csv_records import read_csv_records

log = logging.getLogger(__name__)

# Accepted headers of each canonical column, matched ignoring case, first match wins.
HEADER_ALIASES = {
    "food_name": ["food", "food_name", "name"],
    "calories": ["caloric value", "caloric_value", "calories"],
    "protein": ["protein"],
    "carbs": ["carbohydrates", "carbs"],
    "fat": ["fat"],
    "fiber": ["dietary fiber", "dietary_fiber", "fiber"],
    "sugars": ["sugars", "sugar"],
    "nutrition_density": ["nutrition density", "nutrition_density"],
}
CANONICAL = list(HEADER_ALIASES)
NUMERIC = CANONICAL[1:]
POSITION = ["source_file", "line_no"]

# Group files of one drop: FOOD-DATA-GROUP1.csv .. FOOD-DATA-GROUP5.csv.
GROUP_NUMBERS = [1, 2, 3, 4, 5]
GROUP_FILES = "FOOD-DATA-GROUP[1-5].csv"
_GROUP_FILE = r"(?:^|/)FOOD-DATA-GROUP([1-5])\.csv$"


def resolve_header_aliases(raw: DataFrame) -> DataFrame:
    """Map one layout's columns to the canonical columns as raw text.

    Keeps ``source_file`` and ``line_no``; a canonical column without an alias
    in this layout is null; all other columns are dropped.
    """
    by_lower = {}
    for name in raw.columns:
        by_lower.setdefault(name.lower(), name)
    cols = [F.col(c) for c in POSITION]
    for canonical, aliases in HEADER_ALIASES.items():
        source = next((by_lower[a] for a in aliases if a in by_lower), None)
        cols.append((F.col(source) if source else F.lit(None)).cast("string").alias(canonical))
    return raw.select(*cols)


def union_food_files(*layouts: DataFrame) -> DataFrame:
    """Stack layouts by column name, keeping every row; absent columns are null."""
    out = layouts[0]
    for other in layouts[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    return out


def aliased_rows(*layouts: DataFrame) -> DataFrame:
    """Every row of every layout under the canonical column names."""
    return union_food_files(*[resolve_header_aliases(layout) for layout in layouts])


def read_food_csvs(spark: SparkSession, folders: list[str]) -> DataFrame:
    """Read the group files of all folders under the canonical column names, as raw text.

    Each file's own header says which column is which, whatever their order and case.
    ``source_file`` is the path within the folder, ``line_no`` the record's number (the header
    is 1). Files with other names are left alone.
    """
    records = None
    for folder in folders:
        found = read_csv_records(spark, folder, GROUP_FILES)
        records = found if records is None else records.unionByName(found)
    headers = records.where("record_no = 1").select(
        "folder", "source_file", F.transform("cells", lambda c: F.lower(F.trim(c))).alias("header"))

    def cell(aliases: list[str]) -> Column:
        places = [F.nullif(F.array_position("header", F.lit(a)), F.lit(0)) for a in aliases]
        return F.get("cells", F.coalesce(*places).cast("int") - 1)

    return (records.where("record_no > 1").join(headers, ["folder", "source_file"])
            .select("source_file", F.col("record_no").alias("line_no"),
                    *[cell(aliases).alias(name) for name, aliases in HEADER_ALIASES.items()]))


def food_file_scan(*layouts: tuple[str, DataFrame]) -> DataFrame:
    """Inventory of group files per drop: presence, layout, row count and rank.

    ``layouts`` are ``(layout_name, rows)`` pairs. A drop is the folder part of
    ``source_file``; each drop lists group numbers 1..5.
    """
    files = None
    for name, rows in layouts:
        counted = rows.groupBy("source_file").agg(F.count(F.lit(1)).alias("row_count")) \
            .withColumn("layout", F.lit(name))
        files = counted if files is None else files.unionByName(counted)
    files = files.select(
        F.regexp_extract("source_file", r"^(.*)/[^/]*$", 1).alias("drop"),
        F.regexp_extract("source_file", _GROUP_FILE, 1).alias("k"),
        "source_file", "layout", "row_count",
    )
    grouped = files.where(F.col("k") != "").withColumn("group_no", F.col("k").cast("int"))
    drops = files.select("drop").distinct()
    slots = drops.select("drop", F.explode(F.array(*[F.lit(k) for k in GROUP_NUMBERS])).alias("group_no"))
    present = grouped.groupBy("drop", "group_no").agg(
        F.sum("row_count").alias("row_count"), F.min("layout").alias("layout"))
    ranked = present.withColumn(
        "file_rank", F.row_number().over(Window.orderBy("drop", "group_no")).cast("long"))
    return slots.join(ranked, ["drop", "group_no"], "left").select(
        "drop", F.col("group_no").cast("int").alias("group_no"),
        F.col("row_count").isNotNull().alias("present"), "layout",
        F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"), "file_rank",
    )


def warn_missing_files(scan: DataFrame) -> int:
    """Log how many group files are missing; raise when no file is present at all.

    Returns the number of present files. The inventory has one row per drop and
    group number, so it is file metadata, not table data.
    """
    present = scan.where("present").count()
    if present == 0:
        raise FileNotFoundError("no food file is present")
    if missing := scan.where("NOT present").count():
        log.warning("%d food files are missing; the inventory lists them as not present", missing)
    return present
