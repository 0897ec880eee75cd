"""Food-file loading: clean raw rows into catalog rows and append them, all or nothing.

Pipeline: alias headers per layout, stack, strip names and drop missing ones,
parse numbers, keep the first row per name in file order, then validate the
whole batch before any id is assigned. File order is ``source_file`` as text,
then ``line_no``.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealgrid.functions.text import is_missing_token, parse_decimal, strip_unicode
from mealgrid.operators.keys import global_positions, high_water_mark
from mealgrid.schemas import NUTRIENTS, columns_of, struct_of
from mealgrid.session import folder_exists
from mealgrid.sources.food_files import NUMERIC, POSITION, aliased_rows

log = logging.getLogger(__name__)

DEFAULT_NOW = dt.datetime(2024, 7, 1)
CATALOG_VALUES = ["food_name", *NUTRIENTS, "nutrition_density"]


def clean_food_names(aliased: DataFrame) -> DataFrame:
    """Strip names of surrounding Unicode white space; drop missing or empty ones.

    A cell that is null or exactly a missing token is missing; inner white space,
    case and accents are kept.
    """
    name = F.col("food_name")
    cleaned = aliased.where(~is_missing_token(name)).withColumn("food_name", strip_unicode(name))
    return cleaned.where(F.length("food_name") > 0)


def coerce_nutrients(aliased: DataFrame) -> DataFrame:
    """Parse the seven number cells into ``decimal(10,2)`` (unreadable -> 0.00,
    too large or infinite -> null, negatives kept)."""
    return aliased.select(*POSITION, *[parse_decimal(F.col(c)).alias(c) for c in NUMERIC])


def dedup_keep_first(cleaned: DataFrame) -> DataFrame:
    """One row per exact cleaned name: the first in file order.

    ``min`` over a struct led by the file position is a partial aggregate, so a
    name repeated across the whole input is reduced map-side; the result does
    not depend on how the input is split.
    """
    others = [c for c in cleaned.columns if c not in (*POSITION, "food_name")]
    first = F.min(F.struct(*POSITION, *others)).alias("first")
    return cleaned.groupBy("food_name").agg(first).select("food_name", "first.*")


def catalog_etl_rows(first_layout: DataFrame, second_layout: DataFrame,
                     now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Clean catalog rows without ids, keeping their source position."""
    return clean_catalog_rows(aliased_rows(first_layout, second_layout), now)


def clean_catalog_rows(aliased: DataFrame, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Catalog rows of raw text cells under the canonical column names."""
    parsed = clean_food_names(aliased).select(
        *POSITION, "food_name", *[parse_decimal(F.col(c)).alias(c) for c in NUMERIC])
    return dedup_keep_first(parsed).withColumn("created_at", F.lit(now).cast("timestamp_ntz"))


def catalog_etl(first_layout: DataFrame, second_layout: DataFrame,
                now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    return catalog_etl_rows(first_layout, second_layout, now).select(*CATALOG_VALUES, "created_at")


@dataclass
class LoadCheck:
    rows: int
    bad_values: int
    taken_names: int
    entries_exist: bool = False

    @property
    def refused(self) -> bool:
        return self.bad_values > 0 or self.taken_names > 0 or self.entries_exist

    @property
    def reason(self) -> str | None:
        if self.entries_exist:
            return "entries_exist"
        if self.bad_values:
            return "bad_value"
        if self.taken_names:
            return "name_taken"
        return None


def check_batch(rows: DataFrame, food_items: DataFrame | None) -> LoadCheck:
    """Count the rows that would refuse the batch: a negative nutrient (density
    may be negative), a null value, or a name already in the catalog.

    One aggregate row reaches the driver.
    """
    bad = F.lit(False)
    for c in NUTRIENTS:
        bad = bad | F.coalesce(F.col(c) < 0, F.lit(False))
    for c in [*NUTRIENTS, "nutrition_density", "food_name"]:
        bad = bad | F.col(c).isNull()
    flagged = rows.withColumn("_bad", bad)
    if food_items is not None:
        names = food_items.select(F.col("food_name").alias("_taken_name")).distinct()
        flagged = flagged.join(names, flagged["food_name"] == names["_taken_name"], "left")
        taken = F.col("_taken_name").isNotNull()
    else:
        taken = F.lit(False)
    agg = flagged.agg(F.count(F.lit(1)).alias("n"),
                      F.count(F.when(F.col("_bad"), True)).alias("bad"),
                      F.count(F.when(taken, True)).alias("taken")).first()
    return LoadCheck(int(agg["n"]), int(agg["bad"]), int(agg["taken"]))


def number_rows(rows: DataFrame, start: int) -> DataFrame:
    """Catalog rows with ids ``start + 1 ..`` in file order, unowned."""
    keyed = global_positions(rows, [F.col(c).asc() for c in POSITION], "food_id", start)
    return keyed.select(
        "food_id", *CATALOG_VALUES, "created_at",
        F.lit(None).cast("long").alias("created_by_user_id"),
    ).select(*columns_of("food_items"))


def catalog_bulk_append(etl_rows: DataFrame, food_items: DataFrame) -> tuple[DataFrame, LoadCheck]:
    """New catalog rows with ids above every existing id, or none when the batch
    is refused. Returns the rows and the check that decided."""
    check = check_batch(etl_rows, food_items)
    if check.refused:
        log.warning("catalog load refused: %s", check.reason)
        return _empty_like(food_items), check
    start = high_water_mark(food_items, "food_id")
    return number_rows(etl_rows, start), check


def catalog_reload(etl_rows: DataFrame, consumption: DataFrame,
                   food_items: DataFrame) -> tuple[DataFrame, LoadCheck]:
    """Replacement catalog with ids from 1, only while the log is empty."""
    entries_exist = consumption.limit(1).count() > 0
    check = check_batch(etl_rows, None)
    check.entries_exist = entries_exist
    if check.refused:
        log.warning("catalog reload refused: %s", check.reason)
        return _empty_like(food_items), check
    return number_rows(etl_rows, 0), check


def _empty_like(food_items: DataFrame) -> DataFrame:
    return food_items.select(*columns_of("food_items")).limit(0)


def read_catalog_folder(spark: SparkSession, catalog_folder: str) -> DataFrame:
    """All loads appended under a catalog folder; none if it isn't there yet."""
    schema = struct_of("food_items")
    if not folder_exists(spark, catalog_folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(catalog_folder)


def append_load(etl_rows: DataFrame, food_items: DataFrame, standing_folder: str,
                load_id: str) -> tuple[DataFrame, LoadCheck]:
    """Append one load to the catalog that a standing folder keeps beside ``food_items``.

    Names and ids are checked against ``food_items`` and all loads appended before. Each load
    has a sub-folder of its own, which is never overwritten: a ``load_id`` that was used raises
    an error. Ids start above the high-water mark, which is stored before the rows, so the id
    of a deleted food isn't given again. Returns the new rows and the check that decided.
    """
    spark = etl_rows.sparkSession
    loads, marks = f"{standing_folder}/food_items", f"{standing_folder}/last_ids"
    known = food_items.select(*columns_of("food_items")).unionByName(read_catalog_folder(spark, loads))
    check = check_batch(etl_rows, known)
    if check.refused:
        log.warning("catalog load refused: %s", check.reason)
        return _empty_like(food_items), check
    start = high_water_mark(known, "food_id")
    if folder_exists(spark, marks):
        stored = spark.read.option("recursiveFileLookup", "true").schema("last_id long").parquet(marks)
        start = max(start, high_water_mark(stored, "last_id"))
    mark = spark.createDataFrame([(start + check.rows,)], "last_id long").coalesce(1)
    mark.write.mode("errorifexists").parquet(f"{marks}/load-{load_id}")
    path = f"{loads}/load-{load_id}"
    number_rows(etl_rows, start).write.mode("errorifexists").parquet(path)
    return spark.read.schema(struct_of("food_items")).parquet(path), check
