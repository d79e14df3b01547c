"""WARC archives without repeated payloads.

Headers are grouped by payload digest. In each group one record keeps the
payload (``response``), and the others become ``revisit`` records that name it.
Archives are written with new headers, each record compressed on its own, so
that any WARC reader can start at any record.
"""

from __future__ import annotations

import gzip
import re
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsframe.llm import shared_files
from opsframe.plans.common import materialize
from opsframe.session import run_dir

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_BYTES = 1 << 20


def resolve_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``(page_id, digest, refers_to)`` for the rows of ``pages`` that repeat a payload.

    Of equal payloads of ``least_bytes`` or more, the one with the largest page
    id is the original. Only ids and digests are shuffled, and a payload with
    very many copies is summed up before the shuffle.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    heads = pages.filter(F.octet_length(payload) >= least_bytes).select("page_id", F.sha1(payload).alias("digest"))
    originals = heads.groupBy("digest").agg(
        F.max("page_id").alias("refers_to"), F.min("page_id").alias("least")).filter("least < refers_to")
    return heads.join(originals.drop("least"), "digest").filter("page_id < refers_to").distinct()


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One uncompressed WARC record; a revisit has the HTTP header without its body."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    target = re.sub(r"[\x00-\x20\x7f]", "", url or "") or f"urn:page:{page_id}"
    headers = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}", f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{b32encode(sha1(payload).digest()).decode()}"]
    if refers_to is not None:
        headers += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    headers += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str | None = None, least_bytes: int = 0) -> DataFrame:
    """Write one record for each row of ``pages(page_id, url, html)``; one row per file.

    Returns ``(path, n_records)``. A NULL page has an empty payload, and a NULL id
    reads back as NULL. Rows that
    repeat both id and payload are repeated records of the same type.
    """
    folder = folder or run_dir(pages.sparkSession, "warc")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit(""))
    repeats = resolve_revisits(pages, least_bytes).select(
        F.col("page_id").alias("of_page"), F.col("digest").alias("of_digest"), "refers_to")
    decided = pages.select("page_id", "url", payload.alias("html")).join(
        repeats, F.col("page_id").eqNullSafe(F.col("of_page")) & (F.sha1(F.encode("html", "UTF-8")) == F.col("of_digest")), "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, count = shared_files.new_part(folder, ".warc.gz"), 0
        with shared_files.create(path) as out:
            for batch in batches:
                for row in batch.to_pylist():
                    data = record(row["page_id"], row["url"], row["html"].encode(), row["refers_to"], date)
                    out.write(gzip.compress(data, 1, mtime=0))
                    count += 1
        yield pa.RecordBatch.from_pydict({"path": [path], "n_records": [count]})

    return materialize(decided.select("page_id", "url", "html", "refers_to").mapInArrow(
        write, "path string, n_records long"), "archives")


def _members(path: str) -> Iterator[bytes]:
    """Each compressed record of an archive, unpacked."""
    with shared_files.read_from(path) as file:
        data, unpack, out = file.read(READ_BYTES), zlib.decompressobj(31), []
        while data:
            out.append(unpack.decompress(data))
            if unpack.eof:
                yield b"".join(out)
                data, unpack, out = unpack.unused_data, zlib.decompressobj(31), []
                data = data or file.read(READ_BYTES)
            else:
                data = file.read(READ_BYTES)


def parse_record(data: bytes) -> dict:
    """Fields of a WARC record; the body of a response must match its digest."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, body = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and b32encode(sha1(body).digest()).decode() != digest:
        raise ValueError(f"{fields['WARC-Record-ID']} does not match its payload digest")

    def number(name: str) -> int | None:
        value = fields.get(name, "").strip("<>").rpartition(":")[2]
        return int(value) if value.lstrip("-").isdigit() else None

    return {"page_id": number("WARC-Record-ID"), "url": fields["WARC-Target-URI"],
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]), "payload_digest": digest,
            "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To"),
            "payload": body if fields["WARC-Type"] == "response" else None}


def read_archives(files: DataFrame) -> DataFrame:
    """One row for each record of the archives named in ``files.path``.

    ``payload`` is NULL for revisits; the record in ``refers_to`` has it.
    """
    schema = ("page_id long, url string, payload_bytes long, payload_digest string, "
              "record_type string, refers_to long, payload binary")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in schema.split(", ")]
        types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
        layout = pa.schema(list(zip(names, types)))
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, size = [], 0
                for data in _members(path):
                    rows.append(parse_record(data))
                    size += len(data)
                    if size >= 4 * READ_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, layout)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, layout)

    return files.select("path").repartition(max(1, files.count()), "path").mapInArrow(read, schema)
