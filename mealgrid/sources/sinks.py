"""Writers: Parquet tables, JSON-lines exports and small job reports.

Jobs never write over a path they read. Each run writes under its own folder;
a table counts as published once its folder holds Spark's ``_SUCCESS`` marker.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from mealgrid.sources.tables import conform


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` (replacing an unfinished earlier attempt) and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_report(spark: SparkSession, path: str, **figures) -> DataFrame:
    """Write a one-row report (counts, reasons) as JSON next to a job's tables."""
    row = {k: (v.isoformat() if isinstance(v, (dt.date, dt.datetime)) else v)
           for k, v in figures.items()}
    report = spark.createDataFrame([(json.dumps(row, sort_keys=True),)], "report string")
    report.coalesce(1).write.mode("overwrite").text(path)
    return report


def export_json_records(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as JSON lines keeping null fields; return the lines read back.

    Dates are written as ``YYYY-MM-DD`` and decimals as JSON numbers with their
    own number of places. The files are gzipped, as JSON repeats its field names in
    every line; Spark and most other readers of JSON lines open them as they are.
    """
    (df.write.mode("overwrite").option("ignoreNullFields", "false").option("compression", "gzip")
     .option("dateFormat", "yyyy-MM-dd").json(path))
    return df.sparkSession.read.text(path)


def typed_table_load(df: DataFrame, table: str, path: str, now: dt.datetime) -> DataFrame:
    """Load rows into a table's fixed schema (absent columns take defaults) and
    write them; returns the written table read back."""
    return write_parquet(conform(df, table, now), path)
