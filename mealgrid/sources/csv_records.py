"""Records of large CSV files, read in parallel although their cells hold line breaks.

Spark reads a CSV file with line breaks in quoted cells in one task, as only the quotes
before a line tell whether it begins a record. Here the files are read as plain lines, in
as many splits as they have. Each split counts its quotes, so the running total over a
file's splits tells how each of them begins, and all lines find their record at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mealgrid.session import path_within_files

_SPLIT = ["source_file", "split"]


def _lines(spark: SparkSession, folder: str, files: str) -> DataFrame:
    """``source_file, split, line, text`` and whether quotes are closed before the line,
    if they are at the beginning of its split."""
    root = path_within_files(spark, folder).rstrip("/")
    path = F.regexp_replace("_metadata.file_path", "^[A-Za-z0-9.+-]+:(//[^/]*)?", "")
    decoded = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    lines = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", files)
             .option("lineSep", "\n").text(folder)
             .select(F.substring(decoded, len(root) + 2, 1 << 30).alias("source_file"),
                     F.col("_metadata.file_block_start").alias("split"),
                     F.monotonically_increasing_id().alias("line"), F.col("value").alias("text"))
             .withColumn("quotes", F.length("text") - F.length(F.replace("text", F.lit('"')))))
    # A split is as large as Spark reads in one task.
    before = Window.partitionBy(*_SPLIT).orderBy("line").rowsBetween(Window.unboundedPreceding, -1)
    return lines.withColumn("closed", F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 0)


def read_csv_records(spark: SparkSession, folder: str, files: str) -> DataFrame:
    """Records of the files under ``folder`` whose names match the pattern ``files``.

    Returns ``folder, source_file, record_no, cells``: the path within the folder, the record's
    number from 1 (the header) and its cells as text. Cells with commas, quotes or line breaks
    must be quoted and inner quotes doubled. Empty cells are null, empty lines no records.
    """
    lines = _lines(spark, folder, files)
    splits = lines.groupBy(*_SPLIT).agg(
        F.sum("quotes").alias("quotes"), F.count_if("closed").alias("closed_lines"),
        F.count_if(~F.col("closed")).alias("other_lines"))
    # One small row for each split of a file.
    earlier = Window.partitionBy("source_file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    begins_closed = F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2 == 0
    splits = splits.withColumn("begins_closed", begins_closed).withColumn(
        "begun", F.when(F.col("begins_closed"), F.col("closed_lines")).otherwise(F.col("other_lines")))
    splits = splits.select(*_SPLIT, "begins_closed", F.coalesce(F.sum("begun").over(earlier), F.lit(0)).alias("records"))

    here = Window.partitionBy(*_SPLIT).orderBy("line")
    begins = F.col("closed") == F.col("begins_closed")
    placed = (lines.join(splits, _SPLIT).withColumn("begins", begins)
              .withColumn("record", F.col("records") + F.sum(F.col("begins").cast("long")).over(here)))
    whole = F.col("begins") & (F.col("quotes") % 2 == 0)
    parts = (placed.where(~whole).groupBy("source_file", "record")
             .agg(F.array_sort(F.collect_list(F.struct("split", "line", "text"))).alias("parts"))
             .select("source_file", "record", F.array_join(F.col("parts.text"), "\n").alias("text")))
    records = (placed.where(whole).select("source_file", "record", "text").unionByName(parts)
               .withColumn("text", F.regexp_replace("text", r"\r\z", "")).where("text != ''"))

    # Empty lines above the header don't count, so it is the file's first record.
    headers = records.groupBy("source_file").agg(F.min(F.struct("record", "text")).alias("header"))
    commas = F.length("header.text") - F.length(F.replace("header.text", F.lit(",")))
    width = 1 + (headers.agg(F.max(commas)).first()[0] or 0)
    schema = ", ".join(f"c{k} string" for k in range(width))
    cells = F.from_csv("text", F.lit(schema), {"escape": '"', "multiLine": "true", "maxCharsPerColumn": "-1",
                                               "maxColumns": str(max(20480, width))})
    firsts = headers.select("source_file", F.col("header.record").alias("first"))
    return (records.join(firsts, "source_file").withColumn("row", cells)
            .select(F.lit(folder).alias("folder"), "source_file", (F.col("record") - F.col("first") + 1).alias("record_no"),
                    F.array(*[F.col(f"row.c{k}") for k in range(width)]).alias("cells")))
