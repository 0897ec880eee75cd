"""Shared pieces of the request-batch jobs.

A request table carries ``request_seq``, ``actor_id``, ``actor_role``, ``op``,
``set_fields`` (the payload fields that were sent; an absent field differs
from one sent as null) and the payload. Every job returns one row per distinct
request with ``status`` ('accepted' or 'rejected') and the first failing
``reason``, checked against the tables as they stood before the batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACCEPTED = "accepted"
REJECTED = "rejected"


def sent(field: str) -> Column:
    """Whether the request named ``field`` in its payload."""
    return F.coalesce(F.array_contains(F.col("set_fields"), field), F.lit(False))


def sent_value(field: str, old: Column) -> Column:
    """The sent value (null included) when sent, else ``old``."""
    return F.when(sent(field), F.col(field)).otherwise(old)


def is_admin() -> Column:
    return F.coalesce(F.col("actor_role") == "admin", F.lit(False))


def requests_of(requests: DataFrame, *ops: str) -> DataFrame:
    """Distinct requests (redelivered copies act once) with one of ``ops``."""
    return requests.where(F.col("op").isin(*ops)).dropDuplicates(["request_seq"])


def first_reason(checks: list[tuple[str, Column]]) -> Column:
    """Name of the first check that fails (checks are failure predicates)."""
    expr = None
    for name, failed in checks:
        cond = F.coalesce(failed, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(None).cast("string"))


def resolve_conflicts(candidates: DataFrame, key: str, reason: str = "reason") -> DataFrame:
    """Among requests on one ``key`` that passed every other check, only the
    lowest ``request_seq`` is accepted; the others get reason ``conflict``.

    The winner per key is found with a grouped ``min`` (a partial aggregate),
    so many requests on one key never meet in a single task before the shuffle.
    """
    passing = candidates.where(F.col(reason).isNull() & F.col(key).isNotNull())
    winners = passing.groupBy(key).agg(F.min("request_seq").alias("_winner"))
    joined = candidates.join(winners, key, "left")
    conflict = F.col(reason).isNull() & (F.col("request_seq") != F.col("_winner"))
    return joined.withColumn(
        reason, F.when(conflict, F.lit("conflict")).otherwise(F.col(reason))).drop("_winner")


def with_status(df: DataFrame, reason: str = "reason") -> DataFrame:
    return df.withColumn("status", F.when(F.col(reason).isNull(), F.lit(ACCEPTED))
                         .otherwise(F.lit(REJECTED)))


def keep_if_accepted(columns: list[str]) -> list[Column]:
    """Payload columns nulled on rejected rows."""
    ok = F.col("reason").isNull()
    return [F.when(ok, F.col(c)).alias(c) for c in columns]
