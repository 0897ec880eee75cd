"""Streaming intake of the log and of new-entry requests.

Tables are read as file streams (new files are new rows), in file order and as many
files at a time as a batch has room for. Each micro-batch is handled in
``foreachBatch``: repeats of an entry or request already seen in an earlier batch
are dropped with an anti-join against the ids those batches stored, new rows are
stored once for all that is made of them, and the batch's contribution is written to its own ``batch=<id>``
folder in overwrite mode. Spark commits a batch only after the function
returns, so a restart re-runs an unfinished batch into the same folders and
never skips or repeats rows. Results are read by merging the per-batch
folders, so late entries (months after their date) simply update the
merged totals; no watermark is used, so nothing is dropped for lateness.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealgrid import schemas
from mealgrid.operators.entries import daily_rollup
from mealgrid.operators.views import summarize_days
from mealgrid.plans.entry_changes import log_consumption
from mealgrid.session import folder_exists

BATCH = "batch"
#: Every batch looks through the ids of all earlier ones, so a long log is read in few batches.
BATCH_BYTES = 1 << 30


def stream_table(spark: SparkSession, root: str, name: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A stored table read as a file stream with its fixed schema.

    A table stored as a folder is streamed from that folder; a table stored as
    one file is streamed from its parent folder, filtered to that file name. A batch
    takes files up to ``batch_bytes``, but at least one.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    reader = (spark.readStream.schema(schemas.struct_of(name))
              .option("maxBytesPerTrigger", batch_bytes))
    if folder_exists(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def _read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Every batch folder under ``folder`` (none yet: no rows), with its batch id."""
    if folder_exists(spark, folder):
        return spark.read.schema(f"{schema}, {BATCH} bigint").parquet(folder)
    return spark.createDataFrame([], f"{schema}, {BATCH} bigint")


def _earlier(spark: SparkSession, folder: str, batch_id: int, schema: str) -> DataFrame:
    """Rows that batches before ``batch_id`` stored under ``folder``."""
    return _read_batches(spark, folder, schema).where(F.col(BATCH) < batch_id).drop(BATCH)


def _write_batch(df: DataFrame, folder: str, batch_id: int) -> DataFrame:
    path = f"{folder}/{BATCH}={batch_id}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _merged(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    return _read_batches(spark, folder, schema).drop(BATCH)


def run_stream(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now, batch by batch, then stop."""
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _new_entries(batch: DataFrame, batch_id: int, folder: str, columns: list[str]) -> DataFrame:
    """``entry_id`` and ``columns`` of this batch's entries that no earlier one had, as stored.

    Few entries are repeated, so rows are dealt out before repeats are dropped: looking for
    them in each file first would cost memory and save nothing.
    """
    fresh = batch.select("entry_id", *columns).repartition("entry_id").dropDuplicates(["entry_id"])
    if batch_id > 0:
        seen = _earlier(batch.sparkSession, f"{folder}/entries", batch_id, "entry_id bigint")
        fresh = fresh.join(seen, "entry_id", "left_anti")
    return _write_batch(fresh, f"{folder}/entries", batch_id)


DAILY_DELTA = ("user_id bigint, date date, n_entries bigint, sum_calories decimal(20,2), "
               "sum_protein decimal(20,2), sum_carbs decimal(20,2), sum_fat decimal(20,2), "
               "sum_fiber decimal(20,2), sum_sugars decimal(20,2), score_sum bigint, score_n bigint")


def live_daily_summary(spark: SparkSession, log_stream: DataFrame, users: DataFrame,
                       folder: str) -> DataFrame:
    """Keep the per-user daily summary current while the log streams in.

    Each batch stores the daily rollup of its new entries; the summary merges
    the stored rollups (sums of sums) and joins the users' current values.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        entries = _new_entries(batch, batch_id, folder, ["user_id", "date", *schemas.NUTRIENTS, "health_score"])
        _write_batch(daily_rollup(entries), f"{folder}/daily_deltas", batch_id)

    run_stream(log_stream, handle, f"{folder}/_checkpoint")
    return daily_summary_from_deltas(_merged(spark, f"{folder}/daily_deltas", DAILY_DELTA), users)


def daily_summary_from_deltas(deltas: DataFrame, users: DataFrame) -> DataFrame:
    sums = [c for c in deltas.columns if c not in ("user_id", "date")]
    rollup = deltas.groupBy("user_id", "date").agg(*[F.sum(c).alias(c) for c in sums])
    return summarize_days(rollup, users)


FOOD_DELTA = "food_id bigint, user_id bigint, entries bigint, total_calories decimal(20,2)"


def live_food_counts(spark: SparkSession, log_stream: DataFrame, folder: str) -> DataFrame:
    """Running per-food distinct entries, exact distinct eaters and calories.

    Each batch stores what every user ate of every food in its new entries. A user who eats
    a food again in later batches is one eater when the stored figures are merged, so no
    batch has to look through the pairs of earlier ones.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        entries = _new_entries(batch, batch_id, folder, ["food_id", "user_id", "calories"])
        _write_batch(entries.groupBy("food_id", "user_id").agg(
            F.count(F.lit(1)).alias("entries"), F.sum("calories").alias("total_calories")), f"{folder}/food_deltas", batch_id)

    run_stream(log_stream, handle, f"{folder}/_checkpoint")
    sums = [F.sum("entries").alias("entries"), F.sum("total_calories").cast("decimal(20,2)").alias("total_calories")]
    per_eater = _merged(spark, f"{folder}/food_deltas", FOOD_DELTA).groupBy("food_id", "user_id").agg(*sums)
    return per_eater.groupBy("food_id").agg(sums[0], F.count("user_id").alias("eaters"), sums[1]).select(
        "food_id", "entries", "eaters", "total_calories")


APPENDED = "request_seq bigint, " + schemas.CONSUMPTION


def entry_request_stream(spark: SparkSession, request_stream: DataFrame, food_items: DataFrame,
                         users: DataFrame, consumption: DataFrame, folder: str) -> DataFrame:
    """Validate, scale, score and append new-entry requests as they arrive.

    Each request_seq acts once: requests seen in an earlier batch are skipped.
    New entry ids continue above the largest id stored in the log or appended
    by an earlier batch.
    """
    stored_max = consumption.agg(F.max("entry_id")).first()[0] or 0

    def handle(batch: DataFrame, batch_id: int) -> None:
        creates = batch.where(F.col("op") == "create").dropDuplicates(["request_seq"])
        seen = _earlier(batch.sparkSession, f"{folder}/results", batch_id, "request_seq bigint")
        fresh = creates.join(seen, "request_seq", "left_anti")
        appended = _earlier(batch.sparkSession, f"{folder}/appended", batch_id, APPENDED)
        start = max(stored_max, appended.agg(F.max("entry_id")).first()[0] or 0)
        result = _write_batch(log_consumption(fresh, food_items, users, consumption, start=start),
                              f"{folder}/results", batch_id)
        _write_batch(result.where("status = 'accepted'").drop("status", "reason"),
                     f"{folder}/appended", batch_id)
        _write_batch(result.where("status = 'rejected'").select("request_seq", "reason"),
                     f"{folder}/rejected", batch_id)

    run_stream(request_stream, handle, f"{folder}/_checkpoint")
    cols = ["request_seq", *schemas.columns_of("consumption")]
    return _merged(spark, f"{folder}/appended", APPENDED).select(*cols)
