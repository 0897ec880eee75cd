"""Token ids in compressed files that are decoded in parallel.

Each file holds a run of whole documents in ascending doc_id order. Its ids are coded by
a range asymmetric numeral system whose frequency table all blocks of the file share.
Blocks are independent: each starts from its own coder states, kept with its place, size
and checksum in the file's list of checkpoints, so any of them can be decoded alone.
Within a block, ids are dealt over interleaved lanes that numpy codes side by side.

A file is a JSON header (its length first, in 4 bytes), then columns of numbers in the
header's order, then the blocks' words.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mealgrid.llm.cluster import reading_tasks, shared_file, ship_package, stored
from mealgrid.llm.tokenizing import text_encoder
from mealgrid.session import new_run_folder

#: Ids of a block and lanes that share them.
BLOCK_IDS, LANES = 1 << 20, 1 << 12
#: A file is closed once it has this many ids.
FILE_IDS = 4 << 20
#: Frequencies of a file add up to 2 to this power; more distinct ids need a larger one.
SCALE_BITS = 20
_LOW = np.uint64(1 << 31)
_HALF = np.uint64(32)

_FILES = "path string, part int, number int, ids long, documents long"


def scaled_frequencies(counts: np.ndarray, total: int = 1 << SCALE_BITS) -> np.ndarray:
    """Counts scaled to add up to ``total``, at least 1 for each id that occurs."""
    found = np.flatnonzero(counts)
    if len(found) > total // 2:
        raise ValueError(f"{len(found)} distinct ids need more than {SCALE_BITS} bits")
    spare = total - len(found)
    scaled = np.zeros(len(counts), np.int64)
    scaled[found] = 1 + counts[found] * spare // counts.sum()
    scaled[np.argmax(counts)] += total - scaled.sum()
    return scaled


def encode_block(ids: np.ndarray, frequency: np.ndarray, start: np.ndarray,
                 lanes: int = LANES) -> tuple[np.ndarray, np.ndarray]:
    """The lanes' last states and the 32-bit words that decoding takes, in its order."""
    lanes = min(lanes, len(ids))
    states, words = np.full(lanes, _LOW), []
    top = np.uint64(63 - SCALE_BITS)
    for at in reversed(range(0, len(ids), lanes)):
        row = ids[at:at + lanes]
        x, f = states[:len(row)], frequency[row]
        full = x >= f << top
        words.append(x[full].astype("<u4"))
        x = np.where(full, x >> _HALF, x)
        whole = x // f
        states[:len(row)] = (whole << np.uint64(SCALE_BITS)) + (x - whole * f) + start[row]
    return states, np.concatenate(words[::-1])


def decode_block(n: int, states: np.ndarray, words: np.ndarray, frequency: np.ndarray,
                 start: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """The block's ``n`` ids; ``symbols`` has the id of each place in the frequency table."""
    ids, states, at, lanes = np.empty(n, "<u4"), states.copy(), 0, len(states)
    mask = np.uint64((1 << SCALE_BITS) - 1)
    for first in range(0, n, lanes):
        x = states[:n - first]
        place = x & mask
        row = symbols[place]
        ids[first:first + lanes] = row
        x = frequency[row] * (x >> np.uint64(SCALE_BITS)) + place - start[row]
        short = np.flatnonzero(x < _LOW)
        x[short] = (x[short] << _HALF) | words[at:at + len(short)]
        at += len(short)
        states[:n - first] = x
    if (states != _LOW).any():
        raise ValueError("the coder's states don't end where they began")
    return ids


def _tables(frequencies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return frequencies.astype(np.uint64), (np.cumsum(frequencies) - frequencies).astype(np.uint64)


def encode_file(ids: np.ndarray, doc_ids: list[int | None], sizes: list[int]) -> bytes:
    """A file of documents with these ids; ``sizes`` has the number of ids of each."""
    scaled = scaled_frequencies(np.bincount(ids))
    frequency, start = _tables(scaled)
    found = np.flatnonzero(scaled)
    checkpoints, states, words, word = [], [], [], 0
    for at in range(0, len(ids), BLOCK_IDS):
        block = ids[at:at + BLOCK_IDS]
        last, coded = encode_block(block, frequency, start)
        checkpoints.append((at, len(block), len(last), word, len(coded), zlib.crc32(block.tobytes())))
        states.append(last)
        words.append(coded)
        word += len(coded)
    columns = {
        "doc_ids": np.array([x or 0 for x in doc_ids], "<i8"),
        "has_id": np.array([x is not None for x in doc_ids], "u1"),
        "sizes": np.array(sizes, "<i8"),
        "symbols": found.astype("<u4"), "frequencies": scaled[found].astype("<u4"),
        "checkpoints": np.array(checkpoints, "<i8").ravel(),
        "states": np.concatenate(states).astype("<u8"), "words": np.concatenate(words),
    }
    header = json.dumps({k: [v.dtype.str, len(v)] for k, v in columns.items()}).encode()
    return b"".join([len(header).to_bytes(4, "little"), header, *(v.tobytes() for v in columns.values())])


class TokenFile:
    """A file's documents, and its blocks of ids on demand."""

    def __init__(self, data: bytes):
        size = int.from_bytes(data[:4], "little")
        at, columns = 4 + size, {}
        for name, (kind, n) in json.loads(data[4:at]).items():
            columns[name] = np.frombuffer(data, kind, n, at)
            at += columns[name].nbytes
        self.doc_ids = [int(x) if there else None for x, there in
                        zip(columns["doc_ids"], columns["has_id"], strict=True)]
        self.sizes = columns["sizes"]
        self.checkpoints = columns["checkpoints"].reshape(-1, 6)
        self._states, self._words = columns["states"], columns["words"]
        symbols, counts = columns["symbols"], columns["frequencies"].astype(np.int64)
        scaled = np.zeros(int(symbols.max()) + 1, np.int64)
        scaled[symbols] = counts
        self._frequency, self._start = _tables(scaled)
        self._symbols = np.repeat(symbols, counts)

    def block(self, number: int) -> np.ndarray:
        """The ids of one block; an error if they don't have the checksum they had."""
        _, n, lanes, word, words, crc = self.checkpoints[number].tolist()
        before = int(self.checkpoints[:number, 2].sum())
        ids = decode_block(n, self._states[before:before + lanes], self._words[word:word + words],
                           self._frequency, self._start, self._symbols)
        if zlib.crc32(ids.tobytes()) != crc:
            raise ValueError(f"block {number} is damaged")
        return ids

    def ids(self) -> np.ndarray:
        return np.concatenate([self.block(k) for k in range(len(self.checkpoints))])


def write_token_files(documents: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Encode all texts into files in the shared folder; returns the list of files.

    ``tokenizer`` is the path of a tokenizer file on every machine. ``end_id`` follows
    each document's ids; a null text has no others. Documents are in ascending doc_id
    order over all files (null first, repeated rows side by side); ``start`` is the number
    of ids in the files before. A file that a lost or repeated task left behind isn't in
    the list. An empty table gives an empty list. Other columns are ignored.
    """
    spark = documents.sparkSession
    ship_package(spark)
    folder = new_run_folder(spark, "token_files")
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number = text_encoder(tokenizer), TaskContext.get().partitionId(), 0
        held: list[bytes] = []
        doc_ids: list[int | None] = []

        def close() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), "<u4")
            system, path = shared_file(uri := f"{folder}/{part:06d}-{number:05d}-{uuid.uuid4().hex}.ids")
            system.create_dir(path.rpartition("/")[0], recursive=True)
            with system.open_output_stream(path) as out:
                out.write(encode_file(ids, doc_ids, [len(x) // 4 for x in held]))
            row = [uri, part, number, len(ids), len(held)]
            held.clear()
            doc_ids.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array([x], kind) for x, kind in zip(row, kinds, strict=True)], names)

        names = ["path", "part", "number", "ids", "documents"]
        kinds = [pa.string(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]
        size = 0
        for batch in batches:
            texts = encoder.encode_all(text.as_py() for text in batch.column("text"))
            for doc_id, ids in zip(batch.column("doc_id"), texts, strict=True):
                held.append(ids + end)
                doc_ids.append(doc_id.as_py())
                size += len(held[-1]) // 4
                if size >= FILE_IDS:
                    yield close()
                    number, size = number + 1, 0
        if held:
            yield close()

    ordered = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    files = stored(ordered.mapInArrow(write, _FILES), "token_files")
    # One small row for each file of millions of ids.
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))


def read_documents(files: DataFrame, keep_ids: bool = False) -> DataFrame:
    """Decode the listed files: per document ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is over its own ids
    as little-endian unsigned 32-bit numbers; ``keep_ids`` adds them as ``ids``.
    """
    ship_package(files.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, start in zip(*(batch.column(c).to_pylist() for c in ("path", "start")), strict=True):
                system, path = shared_file(uri)
                with system.open_input_stream(path) as source:
                    file = TokenFile(source.read())
                data, ends = memoryview(file.ids()).cast("B"), np.cumsum(file.sizes)
                parts = [data[4 * (end - n):4 * end] for end, n in
                         zip(ends.tolist(), file.sizes.tolist(), strict=True)]
                columns = {
                    "doc_id": pa.array(file.doc_ids, pa.int64()),
                    "start": pa.array(start + ends - file.sizes, pa.int64()),
                    "n_tokens": pa.array(file.sizes, pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(x) for x in parts], pa.int64()),
                }
                if keep_ids:
                    columns["ids"] = pa.array([bytes(x) for x in parts], pa.binary())
                yield pa.RecordBatch.from_pydict(columns)

    # Adaptive execution would merge so few names into one task; it leaves a stated number alone.
    spread = files.select("path", "start").repartition(reading_tasks(files), "path")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"
                             + ", ids binary" * keep_ids)
