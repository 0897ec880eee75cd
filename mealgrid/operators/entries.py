"""The consumption log as distinct entries, and its per-day rollup.

The log may hold re-exported copies of an entry (identical rows sharing an
``entry_id``). Every report counts an entry once, so reads go through
:func:`distinct_entries`. Filters are applied before the deduplication so they
reach the Parquet scan. As copies are identical, distinct rows of the columns that
a report needs are its entries: a hash aggregate that collapses copies map-side and
lets later filters on any of these columns through to the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealgrid.schemas import NUTRIENTS


def as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def lookback_start(as_of: dt.date | str, days: int) -> dt.date:
    """First date of the look-back window ``date >= as_of - days`` (inclusive)."""
    return as_date(as_of) - dt.timedelta(days=days)


def distinct_entries(consumption: DataFrame, where: Column | None = None,
                     columns: list[str] | None = None) -> DataFrame:
    """One row per ``entry_id``, optionally filtered first (filters are pushed to the scan).

    Reports name the ``columns`` that they need; without them all columns stay.
    """
    rows = consumption if where is None else consumption.where(where)
    if columns is None:
        # Copies are few: looking for them where the log is read would only sort it all twice.
        return rows.repartition("entry_id").dropDuplicates(["entry_id"])
    return rows.select("entry_id", *columns).distinct()


def rollup_of(consumption: DataFrame, where: Column | None = None) -> DataFrame:
    """The per-day rollup of the log's distinct entries."""
    columns = ["user_id", "date", *NUTRIENTS, "health_score"]
    return daily_rollup(distinct_entries(consumption, where, columns))


def daily_rollup(entries: DataFrame) -> DataFrame:
    """Per (user_id, date): entry count, exact nutrient sums and score sum/count.

    The rollup is the common input of the daily, per-user and weekly reports:
    per-user figures are sums of daily figures, so no report has to send all of
    one heavy user's entries to a single task.
    """
    aggs = [F.count(F.lit(1)).alias("n_entries")]
    aggs += [F.sum(n).alias(f"sum_{n}") for n in NUTRIENTS]
    aggs += [F.sum("health_score").alias("score_sum"), F.count("health_score").alias("score_n")]
    return entries.groupBy("user_id", "date").agg(*aggs)
