"""Documents laid end to end and cut into training sequences of a fixed length.

All documents form one long run of tokens. A first pass encodes them and counts the
tokens of each partition; the running total of these counts says where each partition,
and so each document, begins in the run. A second pass then cuts every document where a
sequence ends. Nothing is padded: what is left after the last whole sequence goes to
sequences whose lengths are powers of two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mealgrid.llm.cluster import send_small_batches, sent_if_small, ship_package, stored
from mealgrid.llm.tokenizing import text_encoder

CAPACITY = 2048


def encode_documents(documents: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """``doc_id, part, before, size, ids``: token ids, and how many the partition has before them.

    ``ids`` are unsigned 32-bit numbers, lowest byte first.
    """
    ship_package(documents.sparkSession)
    send_small_batches(documents.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = text_encoder(tokenizer), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            ids = [found + end for found in encoder.encode_all(text.as_py() for text in batch.column("text"))]
            sizes = np.array([len(x) for x in ids], np.int64) // 4
            ends = before + np.cumsum(sizes)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "part": pa.array(np.full(len(ids), part, np.int32)),
                "before": pa.array(ends - sizes), "size": pa.array(sizes), "ids": pa.array(ids, pa.binary())})
            before = int(ends[-1]) if len(ends) else before

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(encode, "doc_id long, part int, before long, size long, ids binary")


def sequence_starts_of_rest(total: int, capacity: int = CAPACITY) -> list[int]:
    """Where the sequences after the last whole one begin, and ``total``, where they end."""
    starts, rest = [total - total % capacity], total % capacity
    while rest:
        length = 1 << rest.bit_length() - 1
        starts.append(starts[-1] + length)
        rest -= length
    return starts


def cuts(first: Column, size: Column, rest: list[int], capacity: int = CAPACITY) -> Column:
    """Places of the run where the pieces of a document begin, and where its last one ends."""
    after, end = F.floor(first / capacity) + 1, F.least(first + size - 1, F.lit(rest[0]))
    last = F.floor(end / capacity)
    whole = F.when(after <= last, F.sequence(after * capacity, last * capacity, F.lit(capacity)))
    short = F.filter(F.array(*map(F.lit, rest[1:])).cast("array<long>"), lambda at: (at > first) & (at < first + size))
    return F.concat(F.array(first), F.coalesce(whole, F.array().cast("array<long>")), short, F.array(first + size))


def cut_into_sequences(documents: DataFrame, tokenizer: str, end_id: int = 1,
                       capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """The place of each piece of each document in sequences of ``capacity`` tokens.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset`` (and
    ``ids``, unsigned 32-bit, on request). ``tokenizer`` is the path of a tokenizer file on
    every machine; ``end_id`` follows each document's ids. Every row counts, repeated ones
    too. Null and empty texts are the end id alone; an empty table gives no rows. Long texts
    run through as many sequences as they need. Other columns are ignored.
    """
    encoded = stored(encode_documents(documents, tokenizer, end_id), "ids")
    # One small row for each partition.
    running = F.sum("tokens").over(Window.orderBy("part"))
    parts = stored(encoded.groupBy("part").agg(F.sum("size").alias("tokens"))
                   .select("part", (running - F.col("tokens")).alias("part_first"), "tokens"), "parts")
    total = parts.agg(F.sum("tokens")).first()[0] or 0
    rest = sequence_starts_of_rest(total, capacity)

    first, bounds = F.col("part_first") + F.col("before"), F.lit(rest).cast("array<long>")

    def piece(at: Column, nth: Column) -> Column:
        start, length = at - F.col("first"), F.get("cuts", nth + 1) - at
        ids = F.substring("ids", (4 * start + 1).cast("int"), (4 * length).cast("int"))
        # Sequences after the last whole one are looked up in their short list.
        short = F.size(F.filter(bounds, lambda b: b <= at)) - 1
        begin = F.when(short < 0, at - at % capacity).otherwise(F.get(bounds, short))
        sequence = F.floor(F.least(at, F.lit(rest[0])) / capacity) + F.greatest(short, F.lit(0))
        columns = [start.alias("start"), length.alias("length"), F.crc32(ids).alias("ids_crc32"),
                   F.col("size").alias("doc_tokens"), sequence.alias("sequence_id"), (at - begin).alias("offset")]
        return F.struct(*columns, *[ids.alias("ids")] * keep_ids)

    return (encoded.join(sent_if_small(parts.drop("tokens")), "part").withColumn("first", first)
            .withColumn("cuts", cuts(F.col("first"), F.col("size"), rest, capacity))
            .select("doc_id", F.explode(F.transform(F.slice("cuts", 1, F.size("cuts") - 1), piece)).alias("piece"))
            .select("doc_id", "piece.*"))
