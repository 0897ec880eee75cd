"""Packing of tokenised documents into training sequences of a fixed length.

Sequences are planned on counts: documents of one length can stand in for each other,
so the plan needs only how many pieces there are of each length (at most ``capacity``
numbers, whatever the size of the corpus). It says which ranks of each length go to
which sequences, and every piece then looks up its own place by its rank.

Pieces above a third of the capacity are large: a sequence holds at most two of them,
and each is matched, from the longest on, with the longest partner that still fits.
Smaller pieces then go, from the longest on, to the sequence with the smallest gap that
takes them.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mealgrid.llm.cluster import ship_package, stored
from mealgrid.llm.tokenizing import text_encoder

CAPACITY = 2048
#: Pieces of one length that are numbered together in one task, at about this size.
RANKED_TOGETHER = 200_000

_PIECES = ("doc_id long, piece int, start long, length long, ids_crc32 long")


def cut_documents(documents: DataFrame, tokenizer: str, end_id: int = 0,
                  capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """One row per piece: whole documents, or parts of ``capacity`` ids of longer ones.

    ``tokenizer`` is the path of a tokenizer file on every machine. A document's ids are
    those of its text (null: none) and ``end_id``. ``keep_ids`` adds the column ``ids``,
    little-endian unsigned 32-bit.
    """
    ship_package(documents.sparkSession)
    end, width = np.array([end_id], "<u4").tobytes(), 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in batches:
            rows, found = [], []
            for row, encoded in enumerate(encoder.encode_all(text.as_py() for text in batch.column("text"))):
                ids = encoded + end
                for piece, at in enumerate(range(0, len(ids), width)):
                    part = ids[at:at + width]
                    rows.append(row)
                    found.append((piece, at // 4, len(part) // 4, zlib.crc32(part),
                                  part if keep_ids else None))
            piece, start, length, crc, ids = zip(*found, strict=True) if found else [()] * 5
            columns = {
                "doc_id": batch.column("doc_id").take(pa.array(rows, pa.int64())),
                "piece": pa.array(piece, pa.int32()), "start": pa.array(start, pa.int64()),
                "length": pa.array(length, pa.int64()), "ids_crc32": pa.array(crc, pa.int64()),
            }
            if keep_ids:
                columns["ids"] = pa.array(ids, pa.binary())
            yield pa.RecordBatch.from_pydict(columns)

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(cut, _PIECES + ", ids binary" * keep_ids)


@dataclass
class Run:
    """Ranks ``first_rank`` on of one length: ``each`` a sequence from ``sequence`` on."""

    length: int
    first_rank: int
    sequence: int
    each: int
    offset: int


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> tuple[list[Run], int]:
    """Places for ``counts[length]`` pieces of each length, and the number of sequences."""
    runs: list[Run] = []
    left = {length: n for length, n in counts.items() if n}
    ranks = dict.fromkeys(left, 0)
    gaps: list[tuple[int, int, int]] = []  # (gap, first sequence, how many), sorted
    total = 0

    def place(length: int, n: int, sequence: int, each: int, offset: int) -> None:
        runs.append(Run(length, ranks[length], sequence, each, offset))
        ranks[length] += n
        left[length] -= n

    def leave(gap: int, sequence: int, n: int) -> None:
        if gap and n:
            insort(gaps, (gap, sequence, n))

    large = sorted(length for length in left if 3 * length > capacity)
    while large:
        length = large[-1]
        if not left[length]:
            large.pop()
            continue
        at = bisect_left(large, capacity - length + 1) - 1
        while at >= 0 and left[large[at]] < 1 + (large[at] == length):
            at -= 1
        if at < 0:  # nothing fits beside this length
            n, used = left[length], length
            place(length, n, total, 1, 0)
        elif (partner := large[at]) == length:
            n, used = left[length] // 2, 2 * length
            place(length, 2 * n, total, 2, 0)
        else:
            n, used = min(left[length], left[partner]), length + partner
            place(length, n, total, 1, 0)
            place(partner, n, total, 1, length)
        leave(capacity - used, total, n)
        total += n

    for length in sorted((x for x in left if 3 * x <= capacity), reverse=True):
        while n := left[length]:
            at = bisect_left(gaps, (length, -1, -1))
            if at < len(gaps):
                gap, sequence, there = gaps.pop(at)
            else:
                gap, sequence, there = capacity, total, -(-n // (capacity // length))
                total += there
            each = gap // length
            full = min(there, n // each)
            if full:
                place(length, full * each, sequence, each, capacity - gap)
                leave(gap - each * length, sequence, full)
                sequence, there = sequence + full, there - full
            if there and 0 < left[length] < each:
                rest = left[length]
                place(length, rest, sequence, each, capacity - gap)
                leave(gap - rest * length, sequence, 1)
                sequence, there = sequence + 1, there - 1
            leave(gap, sequence, there)
    return runs, total


def rank_by_length(pieces: DataFrame, counts: dict[int, int]) -> DataFrame:
    """``pieces`` with ``rank``, from 0 without gaps within each length.

    Lengths with many pieces are numbered in several groups, so no length has to fit
    into one task.
    """
    groups = F.lit([1 + counts.get(n, 0) // RANKED_TOGETHER for n in range(max(counts) + 1)])
    dealt = pieces.withColumn("group", F.pmod(
        F.xxhash64("doc_id", "piece"), F.get(groups, F.col("length").cast("int"))).cast("int"))
    sizes = dealt.groupBy("length", "group").agg(F.count("*").alias("size"))
    before = Window.partitionBy("length").orderBy("group")
    bases = sizes.select("length", "group", (F.sum("size").over(before) - F.col("size")).alias("base"))
    within = Window.partitionBy("length", "group").orderBy("doc_id", "piece", "ids_crc32")
    return (dealt.withColumn("rank", F.row_number().over(within) - 1)
            .join(bases, ["length", "group"])
            .withColumn("rank", F.col("rank") + F.col("base")).drop("group", "base"))


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int = 0,
                   capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """A place for each piece of each document: ``sequence_id`` and ``offset``.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset`` (and ``ids``
    on request). Pieces of a sequence follow each other without gaps from offset 0; only
    documents longer than ``capacity`` are cut. Every row of ``documents`` is packed, so
    a repeated row is packed twice. Empty and null texts are the end id alone. An empty
    table gives no rows. Other columns are ignored.
    """
    pieces = stored(cut_documents(documents, tokenizer, end_id, capacity, keep_ids), "pieces")
    # At most ``capacity`` rows reach the driver.
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    if not counts:
        return (pieces.withColumn("sequence_id", F.lit(0).cast("long"))
                .withColumn("offset", F.lit(0).cast("long")))
    runs, _ = plan_sequences(counts, capacity)
    runs.sort(key=lambda r: (r.length, r.first_rank))
    table = np.array([(r.length, r.first_rank, r.sequence, r.each, r.offset) for r in runs], np.int64)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        size, number = length.to_numpy(np.int64), rank.to_numpy(np.int64)
        # A length's runs lie together: the lengths take the high bits of the search key.
        key = (table[:, 0] << 48) + table[:, 1]
        _, first, sequence, each, offset = table[np.searchsorted(key, (size << 48) + number, "right") - 1].T
        nth = number - first
        return pd.DataFrame({"sequence_id": sequence + nth // each, "offset": offset + nth % each * size})

    placed = rank_by_length(pieces, counts).withColumn("place", place("length", "rank"))
    return placed.select(*pieces.columns, "place.sequence_id", "place.offset")
