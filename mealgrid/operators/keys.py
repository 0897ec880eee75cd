"""Positions in a global order and surrogate keys, without a single-partition window.

A window ordered over the whole table would move every row into one task. The
position of each row is computed instead as: sort (range partitioning), number
rows within each sorted partition, count rows per partition (one small row per
partition), and add each partition's running offset. The sorted, numbered table
is checkpointed to the shared folder first, so the counts and the final numbers
come from the same partition layout even if executors are lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mealgrid.session import ensure_checkpoint_dir

_PART = "_part"
_LOCAL = "_local"
# monotonically_increasing_id keeps the row's place in its partition in these bits.
_LOCAL_BITS = (1 << 33) - 1


def global_positions(df: DataFrame, order: list[Column], col: str = "rank",
                     start: int = 0) -> DataFrame:
    """``df`` with ``col`` = ``start`` + 1-based position in ``order``.

    ``order`` must be a total order (end it with a unique key) for positions to
    be reproducible.
    """
    ensure_checkpoint_dir(df.sparkSession)
    local = F.monotonically_increasing_id().bitwiseAND(F.lit(_LOCAL_BITS))
    numbered = (df.orderBy(*order).withColumn(_PART, F.spark_partition_id())
                .withColumn(_LOCAL, local + 1).checkpoint(eager=True))
    # One row per partition: small enough for one task and for every task.
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (numbered.groupBy(_PART).agg(F.max(_LOCAL).alias("_rows"))
               .select(_PART, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before")))
    position = F.col("_before") + F.col(_LOCAL) + start
    return (numbered.join(F.broadcast(offsets), _PART)
            .withColumn(col, position.cast("long")).drop(_PART, _LOCAL, "_before"))


def assign_surrogate_keys(entry_requests: DataFrame, consumption: DataFrame,
                          start: int | None = None) -> DataFrame:
    """New entry ids for create requests: ``start`` + rank by request_seq.

    ``start`` defaults to the log's high-water mark (largest stored entry_id).
    """
    if start is None:
        start = high_water_mark(consumption, "entry_id")
    creates = entry_requests.where(F.col("op") == "create").select("request_seq").distinct()
    keyed = global_positions(creates, [F.col("request_seq").asc()], "new_entry_id", start)
    return keyed.select("request_seq", "new_entry_id")


def high_water_mark(df: DataFrame, key: str) -> int:
    """Largest value of ``key`` (0 for an empty table); one aggregate row to the driver."""
    value = df.agg(F.max(key)).first()[0]
    return int(value) if value is not None else 0
