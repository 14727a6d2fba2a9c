"""WARC archives of web pages with an index of every record.

Each task writes its own archive files, one gzip member per record, and
returns where each record lies. Readers start from that index: they sort the
records they want by file and offset, and fetch neighbours in one read.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.llm.tables import stored
from tripstar.operators.joins import broadcast_if_bounded

INDEX = "page_id bigint, url string, digest string, file string, offset bigint, length bigint"
RECORD = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"
RECORD_ID = "urn:page:"
MAX_FILE_BYTES = 1 << 30


# Schemes of Spark's file layer, and those of the same storage here.
SCHEMES = {"s3a": "s3", "s3n": "s3", "wasb": "abfs", "wasbs": "abfss"}


def store_uri(folder: str) -> str:
    """The folder's address for tasks that write and read byte ranges."""
    scheme, mark, rest = folder.partition("://")
    return SCHEMES.get(scheme, scheme) + mark + rest


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record. A revisit keeps the HTTP headers, with the length and
    digest of its payload, but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{RECORD_ID}{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if url is not None:
        lines.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{RECORD_ID}{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The fields of ``RECORD`` from one uncompressed WARC record. A payload must
    have the length and digest that its headers give."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    http_fields = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])

    def page(name: str) -> int | None:
        value = fields.get(name, "").strip("<>").removeprefix(RECORD_ID)
        return int(value) if value else None

    response, length = fields["WARC-Type"] == "response", int(http_fields["Content-Length"])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    if response:
        found = len(payload), hashlib.sha1(payload).hexdigest()
        if found != (length, digest):
            raise ValueError(f"payload of {fields['WARC-Record-ID']} has {found[0]} bytes and SHA-1 {found[1]}, not {length} and {digest}")
    return {
        "page_id": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To"),
        "payload_bytes": length, "payload": payload if response else None, "payload_digest": digest,
    }


def write_archives(
    pages: DataFrame, folder: str, min_revisit_bytes: int = 1000, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Write a record per row of ``pages`` under ``folder``; returns the index.

    Of rows with equal payloads of at least ``min_revisit_bytes`` bytes, that
    with the largest id is written in full and the others as revisits of it. A
    null page is empty. A task that runs again writes new files, and the index
    names only files of tasks that finished. Repeated rows are each written.
    """
    payload = F.encode(F.coalesce(html_col, F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_col).cast("bigint").alias("page_id"), F.col(url_col).alias("url"), payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    repeated = rows.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("copies"))
    repeated = stored(repeated.where("copies > 1").select("digest", "first"), "repeated")
    rows = rows.join(broadcast_if_bounded(repeated), "digest", "left")
    rows = rows.select("page_id", "url", "payload", "digest", F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to"))
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(store_uri(folder))
        store.create_dir(base, recursive=True)
        out, name, offset = None, None, 0
        try:
            for batch in batches:
                index = []
                for row in batch.to_pylist():
                    if out is None or offset >= MAX_FILE_BYTES:
                        if out is not None:
                            out.close()
                        name, offset = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                        out = store.open_output_stream(f"{base}/{name}", compression=None)
                    packer = zlib.compressobj(6, zlib.DEFLATED, 31)  # 31: with a gzip header, so each record is a member
                    record = packer.compress(record_bytes(date=date, **row)) + packer.flush()
                    out.write(record)
                    index.append({"page_id": row["page_id"], "url": row["url"], "digest": row["digest"], "file": name, "offset": offset, "length": len(record)})
                    offset += len(record)
                yield pa.RecordBatch.from_pylist(index, INDEX_SCHEMA)
        finally:
            if out is not None:
                out.close()

    return stored(rows.mapInArrow(write, INDEX), "index")


INDEX_SCHEMA = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("digest", pa.string()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])
RECORD_SCHEMA = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()), ("payload", pa.binary()),
])


def _joined_ranges(entries: list[tuple[str, int, int]], max_gap: int, max_read: int) -> Iterator[list[tuple[str, int, int]]]:
    """Runs of (file, offset, length) entries, sorted, that one read covers."""
    run: list[tuple[str, int, int]] = []
    for entry in entries:
        file, offset, length = entry
        if run and (file != run[0][0] or offset - sum(run[-1][1:]) > max_gap or offset + length - run[0][1] > max_read):
            yield run
            run = []
        run.append(entry)
    if run:
        yield run


def read_records(index: DataFrame, folder: str, max_gap: int = 1 << 16, max_read: int = 1 << 23, task_bytes: int = 1 << 24) -> DataFrame:
    """The records that ``index`` (any rows of one that ``write_archives``
    returned) points to, with the columns of ``RECORD``.

    Entries are sorted by place; those at most ``max_gap`` bytes apart are
    fetched together, up to ``max_read`` bytes at a time. The number of tasks
    follows from the bytes to read, about ``task_bytes`` each.
    """
    total = index.agg(F.sum("length")).first()[0] or 0

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(store_uri(folder))
        for batch in batches:
            entries = list(zip(*[column.to_pylist() for column in batch.columns]))
            for run in _joined_ranges(entries, max_gap, max_read):
                start = run[0][1]
                with store.open_input_file(f"{base}/{run[0][0]}") as file:
                    data = memoryview(file.read_at(sum(run[-1][1:]) - start, start))
                records = [parse_record(zlib.decompress(data[offset - start : offset - start + length], 31)) for _, offset, length in run]
                yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)

    placed = index.select("file", "offset", "length").repartitionByRange(1 + total // task_bytes, "file", "offset").sortWithinPartitions("file", "offset")
    return placed.mapInArrow(read, RECORD)
