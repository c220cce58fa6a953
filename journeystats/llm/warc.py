"""Web archives (WARC): write pages as records and read archives back as a table of chunks.

A payload of any size is read in chunks. Each chunk is a row with the record's id, the
chunk's number, and the length and digest of the payload up to there, so no task ever
holds a whole record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import materialize

CHUNK_BYTES = 1 << 20
ARCHIVE_BYTES = 1 << 30
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_URN = "urn:x-record:"

_CHUNKS = pa.schema([
    ("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()), ("target_uri", pa.string()),
    ("chunk", pa.int64()), ("last", pa.bool_()), ("data", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
])


def record_head(record_type: str, record_id: object, url: str | None, refers_to: object, size: int, digest: str, date: str) -> bytes:
    """Everything of a record before its payload: WARC fields and HTTP header. ``size`` and ``digest`` are of the full payload."""
    def urn(name: object) -> str:
        return f"<{RECORD_URN}{'' if name is None else quote(str(name), safe='')}>"

    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
    fields = {
        "WARC-Type": record_type, "WARC-Record-ID": urn(record_id), "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http) + (size if record_type == "response" else 0),
    }
    if url is not None:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda c: quote(c[0]), url)
    if record_type == "revisit":
        fields |= {"WARC-Refers-To": urn(refers_to), "WARC-Profile": SAME_PAYLOAD}
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n" + http).encode("utf-8", "replace")


def write_archives(
    pages: DataFrame, folder: str, date: str, min_revisit_bytes: int = 0,
    id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
) -> DataFrame:
    """Write a record for every row into compressed archives in ``folder``; returns their ``path`` and ``records``.

    Of equal payloads of at least ``min_revisit_bytes`` the one with the largest id is
    written in full, and the others as revisits that refer to it. Null html is an empty payload. Rows that
    repeat the largest id are all written in full. Only files of tasks that succeeded are listed. ``folder``
    must be one that all executors reach.
    """
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.unhex(F.sha1("payload")))
    groups = rows.groupBy("digest", F.octet_length("payload").alias("size")).agg(F.max("id").alias("full"), F.count("*").alias("n"))
    groups = materialize(groups.where((F.col("n") > 1) & (F.col("size") >= min_revisit_bytes)).select("digest", "full"), "equal-payloads")
    rows = rows.join(groups, "digest", "left").select("id", "url", "payload", "digest", "full")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        out, path, records = None, "", 0

        def listed() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pydict({"path": [path], "records": [records]})

        for batch in batches:
            for item, url, content, sha1, full in zip(*(batch[c] for c in ("id", "url", "payload", "digest", "full")), strict=True):
                if out is None:
                    path, records = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(path, compression=None)
                name, target, data = item.as_py(), full.as_py(), content.as_buffer()
                kind = "response" if target is None or name == target else "revisit"
                digest = base64.b32encode(sha1.as_py()).decode()
                member = zlib.compressobj(1, wbits=31)  # each record is a gzip member of its own
                out.write(member.compress(record_head(kind, name, url.as_py(), target, data.size, digest, date)))
                for at in range(0, data.size if kind == "response" else 0, CHUNK_BYTES):
                    out.write(member.compress(memoryview(data)[at:at + CHUNK_BYTES]))
                out.write(member.compress(b"\r\n\r\n") + member.flush())
                records += 1
                if out.tell() >= ARCHIVE_BYTES:
                    yield listed()
                    out = None
        if out is not None:
            yield listed()

    return materialize(rows.mapInArrow(write, "path string, records long"), "archives")


def _fields(stream: gzip.GzipFile) -> dict[str, str]:
    found = {}
    while line := stream.readline().strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def read_chunks(stream: gzip.GzipFile) -> Iterator[tuple]:
    """The records of an archive as rows of the chunk table; a record without payload has one empty chunk."""
    def name(fields: dict[str, str], field: str) -> str | None:
        return unquote(fields.get(field, "").strip("<>").removeprefix(RECORD_URN)) or None

    while version := stream.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        fields = _fields(stream)
        left, start = int(fields["content-length"]), stream.tell()
        http = {}
        if fields.get("content-type", "").startswith("application/http"):
            stream.readline()
            http = _fields(stream)
            left -= stream.tell() - start
        record = (name(fields, "warc-record-id"), fields["warc-type"], name(fields, "warc-refers-to"), fields.get("warc-target-uri"))
        if fields["warc-type"] == "revisit":
            yield *record, 0, True, b"", int(http.get("content-length", 0)), fields.get("warc-payload-digest", "").removeprefix("sha1:")
        else:
            digest, size, number = hashlib.sha1(usedforsecurity=False), 0, 0
            while True:
                data = stream.read(min(left, CHUNK_BYTES))
                if left and not data:
                    raise EOFError("the archive ends within a record")
                left, size = left - len(data), size + len(data)
                digest.update(data)
                yield *record, number, not left, data, size, base64.b32encode(digest.digest()).decode()
                number += 1
                if not left:
                    break
            left = 0
        stream.read(left)


def read_archives(archives: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The chunk table of ``archives`` (see :func:`write_archives`), one archive per task.

    Returns ``record_id``, ``record_type``, ``refers_to``, ``target_uri``, ``chunk``, ``last``, ``data`` (null
    unless ``payloads``), and ``payload_bytes`` and ``payload_digest`` (base-32 SHA-1) up to and
    including the chunk. A revisit has the length and digest of the payload it refers to.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        rows, held = [], 0

        def batch_of(rows: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _CHUNKS, strict=True)], schema=_CHUNKS)

        for batch in batches:
            for path in batch["path"].to_pylist():
                with store.open_input_stream(path, compression=None, buffer_size=CHUNK_BYTES) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for row in read_chunks(stream):
                        rows.append(row if payloads else (*row[:6], None, *row[7:]))
                        held += 200 + len(rows[-1][6] or b"")
                        if held > 8 * CHUNK_BYTES:
                            yield batch_of(rows)
                            rows, held = [], 0
        if rows:
            yield batch_of(rows)

    spread = archives.select("path").repartition(max(1, archives.count()))
    return spread.mapInArrow(
        read, "record_id string, record_type string, refers_to string, target_uri string, chunk long, last boolean, "
        "data binary, payload_bytes long, payload_digest string"
    )
