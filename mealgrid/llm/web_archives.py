"""Web archives (WARC) whose records can be read one at a time.

Exports often come as one gzip stream for a whole file, which can only be read from its
start. The normaliser inflates such a stream once, writes every record as a gzip member of
its own and lists where each member lies. Records whose payload another record has too
become revisits of that one, which keep their headers and leave the payload out.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealgrid.llm.cluster import reading_tasks, shared_file, ship_package, stored
from mealgrid.session import new_run_folder

#: An archive is closed at this many bytes of payload or records.
ARCHIVE_BYTES, ARCHIVE_RECORDS = 64 << 20, 20_000
#: Compression of the single streams, which are read once, and of the records.
STREAM_LEVEL, RECORD_LEVEL = 1, 6

_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_ID = re.compile(r"<urn:page:(-?\d*):[0-9a-f]+>")
_UNSAFE = re.compile(r"[\x00-\x20\x7f]")


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(headers: dict[str, str], block: bytes) -> bytes:
    """A WARC record with these headers, in their order, and the length of its block."""
    lines = [f"{k}: {v}\r\n" for k, v in (headers | {"Content-Length": str(len(block))}).items()]
    return "".join(["WARC/1.1\r\n", *lines, "\r\n"]).encode() + block + b"\r\n\r\n"


def read_records(source: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an uncompressed stream."""
    while line := source.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record begins with {line[:40]!r}")
        headers = {}
        while (line := source.readline()).strip():
            name, _, value = line.decode().partition(":")
            headers[name] = value.strip()
        block = source.read(size := int(headers["Content-Length"]))
        if len(block) < size:
            raise ValueError("the last record is cut off")
        yield headers, block


def _page_id(record_id: str) -> int | None:
    found = _ID.fullmatch(record_id)
    return int(found[1]) if found and found[1] else None


def write_page_streams(pages: DataFrame) -> DataFrame:
    """Write ``page_id, url, html`` as responses into archives of one gzip stream each.

    Returns a row for each record: ``archive, record_id, page_id, digest``. A null html is an
    empty payload, a null url is left out. Other columns are ignored.
    """
    ship_package(pages.sparkSession)
    folder = new_run_folder(pages.sparkSession, "page_streams")
    schema = pa.schema([("archive", pa.string()), ("record_id", pa.string()),
                        ("page_id", pa.int64()), ("digest", pa.string())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[dict] = []
        size, out, raw = 0, None, None
        for batch in batches:
            for page in batch.to_pylist():
                if out is None:
                    system, path = shared_file(uri := f"{folder}/{uuid.uuid4().hex}.warc.gz")
                    system.create_dir(path.rpartition("/")[0], recursive=True)
                    raw = system.open_output_stream(path, compression=None)
                    out = gzip.GzipFile(fileobj=raw, mode="wb", compresslevel=STREAM_LEVEL, mtime=0)
                payload = (page["html"] or "").encode()
                number = "" if page["page_id"] is None else page["page_id"]
                record_id, digest = f"<urn:page:{number}:{uuid.uuid4().hex}>", digest_of(payload)
                headers = {"WARC-Type": "response", "WARC-Record-ID": record_id}
                if page["url"]:
                    headers["WARC-Target-URI"] = _UNSAFE.sub(lambda c: f"%{ord(c[0]):02X}", page["url"])
                headers |= {"WARC-Payload-Digest": f"sha1:{digest}",
                            "Content-Type": "application/http; msgtype=response"}
                out.write(record_bytes(headers, _HTTP.format(len(payload)).encode() + payload))
                rows.append({"archive": uri, "record_id": record_id, "page_id": page["page_id"], "digest": digest})
                size += len(payload)
                if size >= ARCHIVE_BYTES or len(rows) >= ARCHIVE_RECORDS:
                    out.close()
                    raw.close()
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size, out = [], 0, None
        if out is not None:
            out.close()
            raw.close()
            yield pa.RecordBatch.from_pylist(rows, schema)

    columns = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    written = columns.mapInArrow(write, "archive string, record_id string, page_id long, digest string")
    return stored(written, "page_streams")


def find_revisits(records: DataFrame) -> DataFrame:
    """``archive, revisits``: for each archive a map from record to the one with its payload.

    Of records with an equal digest that with the least page_id stays a response (null is
    larger than all others). An archive's map has no more entries than the archive.
    """
    order = F.struct(F.col("page_id").isNull(), "page_id", "record_id")
    first = (records.groupBy("digest").agg(F.min(order).alias("first"), F.count("*").alias("n"))
             .where("n > 1").select("digest", F.col("first.record_id").alias("first")))
    later = records.join(first, "digest", "left").select("archive", F.when(
        F.col("first") != F.col("record_id"), F.struct("record_id", "first")).alias("revisit"))
    return later.groupBy("archive").agg(F.map_from_entries(F.collect_list("revisit")).alias("revisits"))


def normalise_archives(archives: DataFrame) -> DataFrame:
    """Rewrite archives with a gzip member for each record; returns the index of members.

    ``archives`` has an ``archive`` to read, in one stream or in many, and ``revisits``, a map
    from the ids of records that become revisits to the ids of those they refer to. The
    index has ``archive, offset, length, record_id``. Memory holds one record at a time.
    """
    ship_package(archives.sparkSession)
    folder = new_run_folder(archives.sparkSession, "archives")
    schema = pa.schema([("archive", pa.string()), ("offset", pa.int64()),
                        ("length", pa.int64()), ("record_id", pa.string())])

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, pairs in zip(batch.column("archive").to_pylist(), batch.column("revisits").to_pylist(), strict=True):
                revisits, rows, offset = dict(pairs or ()), [], 0
                system, path = shared_file(uri)
                target = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                _, new = shared_file(target)
                system.create_dir(new.rpartition("/")[0], recursive=True)
                with (system.open_input_stream(path, compression=None) as raw, gzip.open(raw) as source,
                      system.open_output_stream(new, compression=None) as out):
                    for headers, block in read_records(source):
                        if first := revisits.get(headers["WARC-Record-ID"]):
                            headers |= {"WARC-Type": "revisit", "WARC-Refers-To": first, "WARC-Profile":
                                        "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
                            block = block[:block.index(b"\r\n\r\n") + 4]
                        packer = zlib.compressobj(RECORD_LEVEL, wbits=31)
                        member = packer.compress(record_bytes(headers, block)) + packer.flush()
                        out.write(member)
                        rows.append({"archive": target, "offset": offset, "length": len(member),
                                     "record_id": headers["WARC-Record-ID"]})
                        offset += len(member)
                yield pa.RecordBatch.from_pylist(rows, schema)

    archives = stored(archives, "archives")
    spread = archives.repartition(reading_tasks(archives), "archive")
    return stored(spread.mapInArrow(rewrite, "archive string, offset long, length long, record_id string"), "index")


def read_archives(index: DataFrame, keep_payload: bool = False) -> DataFrame:
    """Read the listed members: ``page_id, payload_bytes, payload_digest, record_type, refers_to``.

    A response's size and digest are taken from its payload, a revisit's from its headers;
    ``refers_to`` is the page whose payload it has. ``keep_payload`` adds ``payload``, null for
    revisits.
    """
    ship_package(index.sparkSession)
    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, members in zip(batch.column("archive").to_pylist(), batch.column("members").to_pylist(), strict=True):
                system, path = shared_file(uri)
                rows = []
                with system.open_input_file(path) as source:
                    for member in members:
                        data = source.read_at(member["length"], member["offset"])
                        (headers, block), = read_records(io.BytesIO(gzip.decompress(data)))
                        rows.append(_row(headers, block, keep_payload))
                yield pa.RecordBatch.from_pylist(rows, schema).select(schema.names[:5 + keep_payload])

    dealt = index.repartition(reading_tasks(index.select("archive").distinct()), "archive")
    members = dealt.groupBy("archive").agg(F.array_sort(F.collect_list(F.struct("offset", "length"))).alias("members"))
    return members.mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, "
                              "refers_to long" + ", payload binary" * keep_payload)


def _row(headers: dict[str, str], block: bytes, keep_payload: bool) -> dict:
    http, _, payload = block.partition(b"\r\n\r\n")
    kind = headers["WARC-Type"]
    row = {"page_id": _page_id(headers["WARC-Record-ID"]), "record_type": kind}
    if kind == "revisit":
        size = int(re.search(rb"(?i)\r\nContent-Length: *(\d+)", http)[1])
        return row | {"payload_bytes": size, "payload_digest": headers["WARC-Payload-Digest"].partition(":")[2],
                      "refers_to": _page_id(headers["WARC-Refers-To"])}
    return row | {"payload_bytes": len(payload), "payload_digest": digest_of(payload),
                  "payload": payload if keep_payload else None}


def archive_pages(pages: DataFrame) -> DataFrame:
    """Archive ``page_id, url, html`` and return the index of the normalised archives.

    Every row becomes a record, repeated rows too. An empty table gives an empty index.
    """
    records = write_page_streams(pages)
    return normalise_archives(find_revisits(records))
