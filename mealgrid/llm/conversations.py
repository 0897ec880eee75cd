"""Repair of conversations whose turns were lost, repeated, emptied or cut off.

A sound conversation has an optional system turn and then pairs of a user's and an
assistant's turn. The cheapest edits that make a conversation sound are found by dynamic
programming over four states (nothing yet, after a system, a user's or an assistant's turn).
Turns that are alike for this purpose are collapsed into runs. What one turn does to the
costs is a small matrix, and its powers by two carry the costs over a whole run at once;
they are kept and used for all conversations. The choices are then unrolled turn by turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealgrid.llm.cluster import send_small_batches, ship_package, stored

RETITLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
#: Turn numbers that are gathered together before a conversation's parts are joined.
TURNS_TOGETHER = 1024
WHITE_SPACE = " \t\n\x0b\x0c\r"

_NEVER = 1 << 60
#: States: nothing yet, after a system, after a user's, after an assistant's turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_SOUND = (_START, _ASSISTANT)
#: The state after the one turn that may be put in or given another role.
_FOLLOWING = (_USER, _USER, _ASSISTANT, _USER)
_ORDER = ("conv_id", "place", "role", "digest")

Matrix = tuple[tuple[int, ...], ...]
#: First letter of a turn's role (x: another) and of its fault (-: none).
Symbol = tuple[str, str]


def _edits(symbol: Symbol, state: int) -> list[tuple[str, int, int]]:
    """What can be done with a turn in a state: letter, cost and the state after it."""
    role, fault = symbol
    found = [("D", DELETE_COST, state)]
    if fault in "bd":
        return found
    cost, following = TRUNCATED_COST * (fault == "t"), _FOLLOWING[state]
    if role == "s" and state == _START:
        found.append(("K", cost, _SYSTEM))
    elif role == ("a" if following == _ASSISTANT else "u"):
        found.append(("K", cost, following))
    return [*found, ("R", cost + RETITLE_COST, following)]


def _product(a: Matrix, b: Matrix) -> Matrix:
    """Least cost of going from one state to another by way of both matrices."""
    return tuple(tuple(min(x + y for x, y in zip(row, column, strict=True))
                       for column in zip(*b, strict=True)) for row in a)


def _insertions() -> Matrix:
    costs = [[0 if s == t else _NEVER for t in range(4)] for s in range(4)]
    for s in range(4):
        once = _FOLLOWING[s]
        for cost, t in ((INSERT_COST, once), (2 * INSERT_COST, _FOLLOWING[once])):
            costs[s][t] = min(costs[s][t], cost)
    return tuple(map(tuple, costs))


_INSERTIONS = _insertions()
_END = tuple(min(row[s] for s in _SOUND) for row in _INSERTIONS)


@lru_cache(maxsize=None)  # a matrix for each kind of turn and power
def _power(symbol: Symbol, k: int) -> Matrix:
    """Costs of 2 to the power ``k`` such turns, with insertions before each."""
    if k:
        return _product(_power(symbol, k - 1), _power(symbol, k - 1))
    costs = [[_NEVER] * 4 for _ in range(4)]
    for s in range(4):
        for _, cost, t in _edits(symbol, s):
            costs[s][t] = min(costs[s][t], cost)
    return _product(_INSERTIONS, tuple(map(tuple, costs)))


def _before(symbol: Symbol, length: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Cost of the rest from each state before a run, from those after it."""
    for k in range(length.bit_length()):
        if length >> k & 1:
            after = tuple(min(x + y for x, y in zip(row, after, strict=True)) for row in _power(symbol, k))
    return after


@lru_cache(maxsize=1 << 14)
def _choices(symbol: Symbol, length: int, state: int, after: tuple[int, ...]) -> tuple[str, int]:
    """The least of the cheapest edits through a run, and the state after it.

    Only differences between the costs ``after`` matter, so they come less their minimum.
    """
    if length > 1:
        half = length // 2
        middle = _before(symbol, half, after)
        first, state = _choices(symbol, length - half, state, _differences(middle))
        second, state = _choices(symbol, half, state, after)
        return first + second, state
    before, letters = _before(symbol, 1, after), ""
    while True:
        options = [(letter, cost + after[t], t) for letter, cost, t in _edits(symbol, state)]
        options.append(("I", INSERT_COST + before[_FOLLOWING[state]], _FOLLOWING[state]))
        letter, state = min((letter, t) for letter, cost, t in options if cost == before[state])
        letters += letter
        if letter != "I":
            return letters, state


def _differences(costs: tuple[int, ...]) -> tuple[int, ...]:
    return tuple(c - min(costs) for c in costs)


def cheapest_edits(roles: str, faults: str) -> tuple[str, int]:
    """Edits that make a conversation sound, as letters, and their cost.

    D deletes a turn, I puts in an empty one, K keeps one and R gives it the other role. Of
    equally cheap edits the alphabetically first are taken.
    """
    runs = [(symbol, len(list(same))) for symbol, same in groupby(zip(roles, faults, strict=True))]
    costs = [_END]
    for symbol, length in reversed(runs):
        costs.append(_before(symbol, length, costs[-1]))
    total, letters, state = costs.pop()[_START], [], _START
    for symbol, length in runs:
        found, state = _choices(symbol, length, state, _differences(costs.pop()))
        letters.append(found)
    while state not in _SOUND:
        letters.append("I")
        state = _FOLLOWING[state]
    return "".join(letters), total


def illegal_neighbours(roles: str) -> int:
    """Pairs of turns that can't follow each other in a sound conversation."""
    return sum(pair not in (("s", "u"), ("u", "a"), ("a", "u")) for pair in zip(roles, roles[1:]))


def _prepared(turns: DataFrame) -> DataFrame:
    """Turns with what orders them: ``place`` is the turn number, least where it is missing."""
    text = F.coalesce("text", F.lit(""))
    return turns.select("conv_id", "turn", F.coalesce("turn", F.lit(-1 << 63)).alias("place"),
                        F.coalesce("role", F.lit("")).alias("role"), text.alias("text"), F.md5(text).alias("digest"))


def _with_faults(turns: DataFrame) -> DataFrame:
    """Distinct turns with the letters of their roles and faults, one for each copy."""
    trimmed = F.rtrim("text", F.lit(WHITE_SPACE))
    own = F.when(trimmed == "", "b").when(F.right(trimmed, F.lit(1)).isin(".", "!", "?"), "-").otherwise("t")
    keys = ["conv_id", "role", "digest"]
    rows = (turns.select(*keys, "turn", "place", own.alias("own"))
            .groupBy(*keys, "turn", "place", "own").agg(F.count("*").cast("int").alias("copies")))
    # A text's first place is added up before the shuffle and found again by its place, so a
    # text that fills a conversation doesn't fill a task.
    first = (rows.groupBy(*(F.col(c).alias(f"first_{c}") for c in keys))
             .agg(F.min("place").alias("first_place")).withColumn("is_first", F.lit(True)))
    joined = rows.join(first, [F.col(c).eqNullSafe(F.col(f"first_{c}")) for c in (*keys, "place")], "left")
    again = F.when(F.col("own") == "b", "b").otherwise("d")
    letter = F.left("role", F.lit(1))
    role = F.when(letter.isin("s", "u", "a"), letter).otherwise("x")
    return joined.select(
        "conv_id", "turn", "place", "role", "digest", F.repeat(role, F.col("copies")).alias("roles"),
        F.concat(F.when(F.col("is_first"), F.col("own")).otherwise(again),
                 F.repeat(again, F.col("copies") - 1)).alias("faults"))


def _joined(parts: Column, field: str) -> Column:
    return F.array_join(F.transform(parts, lambda p: p[field]), "").alias(field)


def audit_conversations(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and the cheapest edits that repair it.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored. Turns go by their
    number, those without one first, then by role and text. Returns per conversation ``gaps``
    (missing turn numbers), ``blank``, ``duplicate`` and ``truncated`` turns (each counted for
    its first fault), ``illegal`` neighbours, the ``cost`` of repair and its ``audit``, a letter
    for each edit (see ``cheapest_edits``). Null texts are blank, turns with a null role need
    another one, and those with a null conv_id form one conversation. Repeated rows are
    duplicates. An empty table gives no rows.
    """
    ship_package(turns.sparkSession)
    # A long conversation is gathered in parts, with two letters for each turn.
    part = F.floor(F.col("place") / TURNS_TOGETHER).alias("part")
    parts = (_with_faults(_prepared(turns)).groupBy("conv_id", part)
             .agg(F.array_sort(F.collect_list(F.struct("place", "role", "digest", "roles", "faults"))).alias("rows"),
                  F.min("turn").alias("first"), F.max("turn").alias("last"), F.size(F.collect_set("turn")).alias("turns"))
             .select("conv_id", "part", _joined(F.col("rows"), "roles"), _joined(F.col("rows"), "faults"),
                     "first", "last", "turns"))
    whole = (parts.groupBy("conv_id")
             .agg(F.array_sort(F.collect_list(F.struct("part", "roles", "faults"))).alias("parts"),
                  (F.max("last") - F.min("first") + 1 - F.sum("turns")).alias("gaps"))
             .select("conv_id", _joined(F.col("parts"), "roles"), _joined(F.col("parts"), "faults"), "gaps"))

    @F.pandas_udf("audit string, cost long, illegal long")
    def judge(roles: pd.Series, faults: pd.Series) -> pd.DataFrame:
        found = [(*cheapest_edits(r, f), illegal_neighbours(r)) for r, f in zip(roles, faults, strict=True)]
        return pd.DataFrame(found, columns=["audit", "cost", "illegal"])

    def count(letter: str) -> Column:
        return (F.length("faults") - F.length(F.replace("faults", F.lit(letter)))).cast("long")

    return (whole.withColumn("judged", judge("roles", "faults"))
            .select("conv_id", F.coalesce("gaps", F.lit(0)).alias("gaps"), count("b").alias("blank"),
                    count("d").alias("duplicate"), count("t").alias("truncated"), "judged.illegal", "judged.cost",
                    "judged.audit"))


def repair_conversations(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired turns: ``conv_id, place, edit, role, text``, with ``place`` from 0.

    ``audits`` are those of the same turns. A conversation's turns lie in order in one
    partition, and a task holds only one batch of them and their audit.
    """
    ship_package(turns.sparkSession)
    send_small_batches(turns.sparkSession)
    heads = audits.select("conv_id", F.lit(None).cast("long").alias("place"), F.lit(None).cast("string").alias("role"),
                          F.lit(None).cast("string").alias("digest"), F.lit(None).cast("string").alias("text"), "audit")
    rows = _prepared(turns).drop("turn").withColumn("audit", F.lit(None).cast("string"))
    # Each audit has no place, so it comes before the turns of its conversation.
    ordered = heads.unionByName(rows).repartition("conv_id").sortWithinPartitions(*_ORDER)
    names = ["conv_id", "place", "edit", "role", "text"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, edits, at, place, state = None, "", 0, 0, _START
        out: list[tuple] = []

        def add(edit: str, role: str | None, text: str) -> None:
            nonlocal place, state
            following = _FOLLOWING[state]
            if edit != "K":
                role = "assistant" if following == _ASSISTANT else "user"
            out.append((conversation, place, edit, role, text))
            place, state = place + 1, _SYSTEM if role.startswith("s") else following

        def put_in() -> None:
            nonlocal at
            while edits[at:at + 1] == "I":
                add("I", None, "")
                at += 1

        for batch in batches:
            for conv_id, audit, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if audit is not None:
                    put_in()
                    conversation, edits, at, place, state = conv_id, audit, 0, 0, _START
                    continue
                put_in()
                if edits[at] != "D":
                    add(edits[at], role, text)
                at += 1
            if out:
                yield _batch(out, names, kinds)
                out.clear()
        put_in()
        if out:
            yield _batch(out, names, kinds)

    return (ordered.select(F.col("conv_id").cast("long"), "audit", "role", "text")
            .mapInArrow(repair, "conv_id long, place long, edit string, role string, text string"))


def _batch(rows: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation: its turns as ``role:text``, one after another.

    ``repaired`` must come from ``repair_conversations``. A digest is taken in order, so a
    conversation's texts pass through one task, which doesn't keep them.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, running = None, None
        for batch in batches:
            done = []
            for conv_id, place, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if place == 0:
                    if running:
                        done.append((conversation, running.hexdigest()))
                    conversation, running = conv_id, hashlib.sha256()
                running.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            if done:
                yield _batch(done, ["conv_id", "sha256"], [pa.int64(), pa.string()])
        if running:
            yield _batch([(conversation, running.hexdigest())], ["conv_id", "sha256"], [pa.int64(), pa.string()])

    return repaired.select("conv_id", "place", "role", "text").mapInArrow(digest, "conv_id long, sha256 string")


def summarise_repairs(turns: DataFrame) -> DataFrame:
    """Audits of all conversations with ``repaired_sha256``, the digest of the repaired turns."""
    audits = stored(audit_conversations(turns), "audits")
    digests = conversation_digests(repair_conversations(turns, audits)).withColumnRenamed("conv_id", "repaired_id")
    return (audits.join(digests, F.col("conv_id").eqNullSafe(F.col("repaired_id")), "left")
            .select(*audits.columns, F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))
