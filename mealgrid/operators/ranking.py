"""Top-k and paging helpers.

A global top-k is ``orderBy(...).limit(k)``, which Spark plans as a per-task
top-k followed by a merge of at most ``k`` rows per task; the rank is numbered
only after the limit, over at most ``k`` rows. A top-k per group uses
``row_number() <= k``, which Spark plans with a partial group limit before the
shuffle, so a heavy group never ships more than ``k`` rows per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_top(df: DataFrame, order: list[Column], limit: int, offset: int = 0,
               rank_col: str = "rank") -> DataFrame:
    """Rows ``offset+1 .. offset+limit`` of ``df`` in ``order`` with a 1-based rank."""
    top = df.orderBy(*order).limit(offset + limit)
    ranked = top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return ranked.where(F.col(rank_col) > offset)


def top_per_group(df: DataFrame, keys: list[str], order: list[Column], limit: int,
                  offset: int = 0, rank_col: str = "rank") -> DataFrame:
    """Per group of ``keys``, rows ranked ``offset+1 .. offset+limit`` in ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked.where((F.col(rank_col) <= offset + limit) & (F.col(rank_col) > offset))
