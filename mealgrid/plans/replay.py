"""Replay entry requests one at a time in request order, as the application does.

Creates only consult the catalog and users, which entry requests never change,
so their outcome does not depend on order and they are decided in one Spark
pass (ids continue above the log in request order). Updates and deletes depend
on what earlier requests did to the same entry, so for each entry that some
update or delete names, its starting state and its requests are brought together
and sorted by Spark, and folded in request order as they stream by
(``mapInArrow``). No entry's requests are held as a whole, and values keep their
exact types. Entries no request touches never leave Spark.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterator
from decimal import ROUND_HALF_UP, Decimal
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealgrid.functions.scoring import ROUND_DOWN_AT, ROUND_UP_AT
from mealgrid.operators.entries import distinct_entries
from mealgrid.operators.quality import MEAL_TYPES
from mealgrid.plans.entry_changes import log_consumption, requested_entries
from mealgrid.plans.requests import requests_of
from mealgrid.schemas import NUTRIENTS, columns_of
from mealgrid.sources.sinks import write_parquet

PAYLOAD = ["date", "portion_size", "meal_type", *NUTRIENTS]
ENTRY = columns_of("consumption")
EVENT_SCHEMA = (
    "seq bigint, kind string, request_seq bigint, actor_id bigint, actor_role string, "
    "set_fields array<string>, submitted_at timestamp_ntz, "
    + ", ".join(f"r_{c} {t}" for c, t in [("date", "date"), ("portion_size", "decimal(10,2)"),
                                          ("meal_type", "string")]
                + [(n, "decimal(10,2)") for n in NUTRIENTS])
    + ", " + ", ".join(f"f_{n} decimal(10,2)" for n in NUTRIENTS)
    + ", entry_id bigint, user_id bigint, food_id bigint, date date, portion_size decimal(10,2), "
    + ", ".join(f"{n} decimal(10,2)" for n in NUTRIENTS)
    + ", health_score int, meal_type string, created_at timestamp_ntz"
)
OUT_SCHEMA = ("kind string, request_seq bigint, op string, status string, reason string, "
              "entry_id bigint, user_id bigint, food_id bigint, date date, portion_size decimal(10,2), "
              + ", ".join(f"{n} decimal(10,2)" for n in NUTRIENTS)
              + ", health_score int, meal_type string, created_at timestamp_ntz")
_ARROW = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "date": pa.date32(),
          "decimal(10,2)": pa.decimal128(10, 2), "timestamp_ntz": pa.timestamp("us")}
ROWS_PER_BATCH = 10_000
CENT = Decimal("0.01")


def _scale(per_serving, portion):
    if per_serving is None or portion is None:
        return None
    value = (per_serving * portion).quantize(CENT, rounding=ROUND_HALF_UP)
    return value if abs(value) < Decimal("100000000") else None


def _score(f, portion):
    """Same arithmetic as the Spark score: double products, clamp, two-place tie rule."""
    vals = [f.get(f"f_{n}") for n in ("calories", "protein", "fiber", "sugars")]
    if portion is None or None in vals:
        return None
    c, p, fi, s = (float(v) * float(portion) for v in vals)
    if c <= 0:
        return 0
    x = min(max(70.0 + (p / c) * 50.0 + fi * 5.0 - s * 2.5, 0.0), 100.0)
    n = math.floor(x)
    r = x - n
    if r <= ROUND_DOWN_AT:
        return int(n)
    if r >= ROUND_UP_AT:
        return int(n) + 1
    return int(n) + int(n) % 2


def _invalid(state: dict, submitted: dt.datetime) -> bool:
    if state["date"] is None or any(state[n] is None for n in NUTRIENTS):
        return True
    if state["date"] > submitted.date():
        return True
    if state["portion_size"] is not None and state["portion_size"] <= 0:
        return True
    if any(state[n] < 0 for n in NUTRIENTS):
        return True
    if all(state[n] == 0 for n in ("calories", "protein", "carbs", "fat")):
        return True
    meal = state["meal_type"]
    return meal is not None and meal not in MEAL_TYPES


def _patched(state: dict, ev: dict, sent: set[str], food: dict) -> dict:
    """The entry as an update would leave it."""
    new = state | {c: ev[f"r_{c}"] for c in PAYLOAD if c in sent}
    if new["meal_type"] == "":
        new["meal_type"] = None
    if "portion_size" in sent:
        portion = Decimal("1.00") if new["portion_size"] is None else new["portion_size"]
        new |= {n: _scale(food[f"f_{n}"], portion) for n in NUTRIENTS}
        new |= {"portion_size": portion, "health_score": _score(food, portion)}
    return new


def _fold(events: Iterator[dict]) -> Iterator[dict]:
    """Apply requests, sorted by entry and order, each to what the earlier ones left of its entry."""
    entry_id = state = food = None
    for ev in events:
        if ev["entry_id"] != entry_id:
            if state is not None:
                yield {"kind": "entry", **state}
            entry_id, state = ev["entry_id"], None
        kind = ev["kind"]
        if kind in ("stored", "create"):
            state, food = {c: ev[c] for c in ENTRY}, ev
            continue
        reason = None
        if state is None:
            reason = "not_found"
        elif ev["actor_role"] != "admin" and ev["actor_id"] != state["user_id"]:
            reason = "forbidden"
        elif kind == "delete":
            state = None
        elif not ev["set_fields"]:
            reason = "empty_patch"
        else:
            new = _patched(state, ev, set(ev["set_fields"]), food)
            if _invalid(new, ev["submitted_at"]):
                reason = "invalid"
            else:
                state = new
        yield {"kind": "result", "request_seq": ev["request_seq"], "op": kind,
               "status": "accepted" if reason is None else "rejected", "reason": reason, "entry_id": entry_id}
    if state is not None:
        yield {"kind": "entry", **state}


def _fold_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """:func:`_fold` over a sorted partition, in and out in Arrow batches."""
    schema = pa.schema([(name, _ARROW[kind]) for name, kind in (f.split(" ") for f in OUT_SCHEMA.split(", "))])
    rows = _fold(row for batch in batches for row in batch.to_pylist())
    while some := list(islice(rows, ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(some, schema=schema)


def sequential_request_replay(entry_requests: DataFrame, consumption: DataFrame, food_items: DataFrame,
                              users: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Returns ``(results, final_log)``: one result row per request, and the log
    after every request has been applied in request_seq order.

    Outcomes are written under ``folder`` once, and both tables are made from them."""
    creates = write_parquet(log_consumption(entry_requests, food_items, users, consumption), folder + "/creates")
    created = creates.where(F.col("status") == "accepted")
    edits = requests_of(entry_requests, "update", "delete")
    named = edits.where(F.col("entry_id").isNotNull())
    touched = named.select("entry_id").distinct()

    # Stored entries have no seq, so they come before all requests.
    states = (requested_entries(consumption, named).select(*ENTRY, F.lit(None).cast("long").alias("seq"), F.lit("stored").alias("kind"))
              .unionByName(created.join(touched, "entry_id", "left_semi")
                           .select(*ENTRY, F.col("request_seq").alias("seq"), F.lit("create").alias("kind"))))
    food = food_items.select("food_id", *[F.col(n).alias(f"f_{n}") for n in NUTRIENTS])
    requests = named.select(
        F.col("request_seq").alias("seq"), F.col("op").alias("kind"), "request_seq", "actor_id",
        "actor_role", "set_fields", "submitted_at", "entry_id",
        *[F.col(c).alias(f"r_{c}") for c in PAYLOAD])
    events = states.join(food, "food_id", "left").unionByName(requests, allowMissingColumns=True)
    events = events.select(*[F.col(f.split(" ")[0]) for f in EVENT_SCHEMA.split(", ")])
    folded = write_parquet(events.repartition("entry_id").sortWithinPartitions("entry_id", "seq")
                           .mapInArrow(_fold_batches, OUT_SCHEMA), folder + "/edits")

    outcome = ["request_seq", "op", "entry_id", "status", "reason"]
    unnamed = (edits.where(F.col("entry_id").isNull())
               .withColumns({"status": F.lit("rejected"), "reason": F.lit("not_found")}))
    results = (creates.withColumn("op", F.lit("create")).select(*outcome)
               .unionByName(folded.where(F.col("kind") == "result").select(*outcome))
               .unionByName(unnamed.select(*outcome)))
    untouched = distinct_entries(consumption).select(*ENTRY).unionByName(created.select(*ENTRY)).join(
        touched, "entry_id", "left_anti")
    final_log = untouched.select(*ENTRY).unionByName(folded.where(F.col("kind") == "entry").select(*ENTRY))
    return results, final_log
