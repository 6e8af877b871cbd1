"""Web archives (WARC) with a two-level capture index.

Each task writes one archive file, every record compressed on its own so that it
can be read by its offset.  Equal payloads are stored once: the others become
revisit records that name the stored one.  The index has a line for each record,
sorted by its URL with the host reversed (``com,example)/path``), in compressed
blocks; a small directory holds the first key of each block.  A lookup searches
the directory, then one block, and reads just the records it needs.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aircast.llm.files import create, read
from aircast.llm.storage import written
from aircast.session import run_dir

#: Index lines in a compressed block.
BLOCK_LINES = 3000
#: Payloads of at least so many bytes are stored once.
LEAST_SHARED = 0
COMPRESSION = 3
#: A task reads back records of about so many compressed bytes.
BYTES_PER_TASK = 16 << 20

Batches = Iterator[pa.RecordBatch]
RECORD = ("page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
          "url string, payload binary")


def url_key(url: Column) -> Column:
    """Sort key of a URL: host reversed, scheme, port and fragment dropped, in lower case; empty for null."""
    parts = F.lower(F.coalesce(url, F.lit("")))
    host = F.regexp_extract(parts, r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]*)", 1)
    path = F.regexp_extract(parts, r"^(?:[a-z][a-z0-9+.-]*://[^/?#]*)?([^#]*)", 1)
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), path)


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _one_line(text: str) -> str:
    return "".join(c if c >= " " else "%{:02X}".format(ord(c)) for c in text)


def _record(page: int, url: str, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC 1.1 record around an HTTP response; a revisit keeps its head and drops the payload."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = head if refers_to is not None else head + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page}>",
        "WARC-Date": date,
        "WARC-Target-URI": _one_line(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(body),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>",
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + body + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """What a record says about its page; the payload of a revisit is null."""
    head, _, body = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = body[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    told = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])
    refers_to = fields.get("WARC-Refers-To")
    return {
        "page_id": int(fields["WARC-Record-ID"].rpartition(":")[2][:-1]),
        "payload_bytes": int(told["Content-Length"]),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "record_type": fields["WARC-Type"],
        "refers_to": int(refers_to.rpartition(":")[2][:-1]) if refers_to else None,
        "url": fields["WARC-Target-URI"],
        "payload": None if refers_to else payload,
    }


def _write_records(folder: str, date: str) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        path, at, file = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            rows = {"key": [], "page_id": [], "file": [], "offset": [], "length": []}
            for key, page, url, payload, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                packer = zlib.compressobj(COMPRESSION, zlib.DEFLATED, 31)
                data = packer.compress(_record(page, url, payload, digest, refers_to, date)) + packer.flush()
                file = file or create(path)
                file.write(data)
                for name, value in zip(rows, (key, page, path, at, len(data))):
                    rows[name].append(value)
                at += len(data)
            yield pa.record_batch([pa.array(rows["key"], pa.string()), pa.array(rows["page_id"], pa.int64()),
                                   pa.array(rows["file"], pa.string()), pa.array(rows["offset"], pa.int64()),
                                   pa.array(rows["length"], pa.int64())], names=list(rows))
        if file:
            file.close()
    return run


def _write_blocks(folder: str) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        path, at, file, lines, out = f"{folder}/{uuid.uuid4().hex}.idx", 0, None, [], []

        def end_block() -> None:
            nonlocal at, file
            data = zlib.compress("\n".join(json.dumps(x) for x in lines).encode())
            file = file or create(path)
            file.write(data)
            out.append({"first_key": lines[0][0], "last_key": lines[-1][0], "file": path, "offset": at,
                        "length": len(data), "records": len(lines), "bytes": sum(x[-1] for x in lines)})
            at += len(data)
            lines.clear()

        for batch in batches:
            for line in zip(*(c.to_pylist() for c in batch.columns)):
                lines.append(line)
                if len(lines) == BLOCK_LINES:
                    end_block()
        if lines:
            end_block()
        if file:
            file.close()
        yield pa.RecordBatch.from_pylist(out, schema=pa.schema(
            [(n, pa.string()) for n in ("first_key", "last_key", "file")]
            + [(n, pa.int64()) for n in ("offset", "length", "records", "bytes")]))
    return run


def write_archive(pages: DataFrame, date: str, id_column: str = "page_id", url_column: str = "url",
                  html_column: str = "html", least_shared: int = LEAST_SHARED, folder: str | None = None) -> DataFrame:
    """Write a record for every page and return the directory of the index.

    The payload is the page's HTML in UTF-8, empty for null.  Of equal payloads
    with ``least_shared`` bytes or more, the one of the largest id is stored
    and the others revisit it.  ``date`` (ISO 8601, UTC) is when the pages were
    captured.  A null URL reads as empty.  Ids are distinct whole numbers; rows
    without one are left out.  Archive and index files go to ``folder``, by
    default a new one in the session's shared folder, and other columns are ignored.
    """
    folder = folder or run_dir(pages.sparkSession, "warc")
    payload = F.coalesce(F.col(html_column), F.lit("")).cast("binary")
    rows = (pages.where(F.col(id_column).isNotNull())
            .select(F.col(id_column).cast("long").alias("page_id"),
                    F.coalesce(F.col(url_column), F.lit("")).alias("url"), payload.alias("payload")))
    digests = written(rows.select("page_id", F.sha1("payload").alias("sha1"), F.length("payload").alias("size")),
                      "payload-digests")
    stored = digests.where(F.col("size") >= least_shared).groupBy("sha1").agg(F.max("page_id").alias("stored"))
    roles = (digests.join(stored.withColumnRenamed("sha1", "_sha1"),
                          (F.col("sha1") == F.col("_sha1")) & (F.col("size") >= least_shared), "left")
             .select("page_id", F.when(F.col("stored") != F.col("page_id"), F.col("stored")).alias("refers_to"),
                     F.unhex("sha1").alias("sha1")))

    def named(batches: Batches) -> Batches:
        for batch in batches:
            digest = pa.array([base64.b32encode(x).decode() for x in batch.column("sha1").to_pylist()], pa.string())
            yield pa.record_batch([*(batch.column(c) for c in ("key", "page_id", "url", "payload")), digest,
                                   batch.column("refers_to")],
                                  names=["key", "page_id", "url", "payload", "digest", "refers_to"])

    write = _write_records(f"{folder}/archive", date)
    captures = written(rows.join(roles, "page_id").withColumn("key", url_key(F.col("url")))
                       .mapInArrow(lambda batches: write(named(batches)),
                                   "key string, page_id long, file string, offset long, length long"), "captures")
    return written(captures.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
                   .mapInArrow(_write_blocks(f"{folder}/index"), "first_key string, last_key string, file string, "
                               "offset long, length long, records long, bytes long"), "capture-directory")


def _read_range(path: str, offset: int, length: int, files: dict) -> bytes:
    if path not in files:
        files[path] = read(path)
    files[path].seek(offset)
    return files[path].read(length)


def read_archive(directory: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Records found through the index: all of them, or those of the given ``url_key`` values.

    A lookup keeps the directory entries that can hold a key and searches just their blocks.
    """
    wanted = sorted(set(keys)) if keys is not None else None
    if wanted is not None:
        asked = directory.sparkSession.createDataFrame([(k,) for k in wanted], "key string")
        directory = directory.join(F.broadcast(asked), F.col("key").between(F.col("first_key"), F.col("last_key")),
                                   "left_semi")

    def run(batches: Batches) -> Batches:
        for batch in batches:
            for block in batch.to_pylist():
                files: dict = {}
                lines = [json.loads(x) for x in zlib.decompress(
                    _read_range(block["file"], block["offset"], block["length"], files)).decode().split("\n")]
                if wanted is not None:
                    starts = [(k, bisect_left(lines, [k])) for k in wanted]
                    lines = [x for k, at in starts for x in _equal(lines, at, k)]
                lines.sort(key=lambda x: (x[2], x[3]))
                for at in range(0, len(lines), 256):
                    found = [parse_record(zlib.decompress(_read_range(path, offset, length, files), 31))
                             for _, _, path, offset, length in lines[at:at + 256]]
                    for row in found:
                        if row["payload"] is not None and _digest(row["payload"]) != row["payload_digest"]:
                            raise ValueError(f"the payload of page {row['page_id']} does not match its digest")
                    yield pa.RecordBatch.from_pylist(found, schema=_FOUND)
                for file in files.values():
                    file.close()

    # The directory is small; what counts for the number of tasks is the records it leads to.
    tasks = -(-(directory.agg(F.sum("bytes")).first()[0] or 1) // BYTES_PER_TASK)
    return directory.repartition(max(tasks, directory.sparkSession.sparkContext.defaultParallelism), "file", "offset").mapInArrow(run, RECORD)


_FOUND = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                    ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()), ("payload", pa.binary())])


def _equal(lines: list, at: int, key: str) -> Iterator[list]:
    while at < len(lines) and lines[at][0] == key:
        yield lines[at]
        at += 1
