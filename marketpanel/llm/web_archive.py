"""Web archives (WARC) in the shared folder, with a two-level index of their captures.

Each task writes its pages to an archive of its own, one compressed record per page, so that any
record can be read by itself.  The index sorts the captures by URL key, with the host reversed so
that a domain's pages stand together, and packs them into compressed blocks.  A sparse directory
keeps the first key of each block.  A lookup finds its blocks in the directory by binary search,
then reads just those blocks and records.

Files carry the name of the task attempt that wrote them, and only the attempts that Spark accepts
are listed in the index, so a repeated task does no harm.
"""

from __future__ import annotations

import json
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import UTC, datetime
from hashlib import sha1

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel.session import new_run_dir

#: Payloads below this size are always stored in full.
LEAST_REVISIT = 1000
#: Captures in a block, unless that gives more than MOST_BLOCKS; the directory is held in memory.
BLOCK_CAPTURES = 3000
MOST_BLOCKS = 100_000
#: Stored bytes that one task reads back.
PART_BYTES = 32_000_000
#: Originals of repeated payloads are broadcast up to this many, and joined beyond it.
BROADCAST_ROWS = 500_000
CAPTURES = "url_key string, file string, start long, size long"
RECORDS = "url string, record_id string, record_type string, refers_to string, payload_digest string, payload_bytes long, payload binary"


def url_key(url: str | None) -> str:
    """The host reversed by label, then the rest: ``com,example,www)/a?b``; empty for a null URL."""
    rest = (url or "").partition("://")[2] or (url or "")
    cut = min([i for i in map(rest.find, "/?#") if i >= 0], default=len(rest))
    host = ",".join(reversed(rest[:cut].lower().split(".")))
    return f"{host}){rest[cut:]}" if url else ""


def _header(value: str) -> str:
    """A header value on one line; line breaks are not allowed in a URL and become escapes."""
    return value.replace("\r", "%0D").replace("\n", "%0A")


def record(url: str | None, page: str, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One WARC record; a revisit holds the HTTP header alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if refers_to else 'response'}",
        f"WARC-Record-ID: <urn:page:{page}>",
        f"WARC-Date: {date}",
        "Content-Type: application/http;msgtype=response",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"Content-Length: {len(body)}",
    ]
    if url is not None:
        head.append(f"WARC-Target-URI: {_header(url)}")
    if refers_to:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The fields of ``RECORDS``; raises ValueError if a stored payload does not match its digest."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    full = fields["WARC-Type"] == "response"
    if full and (len(payload) != size or sha1(payload).hexdigest() != digest):
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    name = lambda field: fields[field][len("<urn:page:") : -1] if field in fields else None
    return {
        "url": fields.get("WARC-Target-URI"), "record_id": name("WARC-Record-ID"), "record_type": fields["WARC-Type"], "refers_to": name("WARC-Refers-To"),
        "payload_digest": digest, "payload_bytes": size, "payload": payload if full else None,
    }


def _write_records(folder: str, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = fs.FileSystem.from_uri(folder)
        name = f"{uuid.uuid4().hex}.warc.gz"
        out, at = None, 0
        for batch in batches:
            out = out or system.open_output_stream(f"{path}/{name}", compression=None)
            found = []
            for page, url, html, digest, refers_to in zip(*(batch.column(i).to_pylist() for i in range(5)), strict=True):
                packer = zlib.compressobj(4, wbits=31)
                data = packer.compress(record(url, page, (html or "").encode(), digest, refers_to, date)) + packer.flush()
                out.write(data)
                found.append({"url_key": url_key(url), "file": name, "start": at, "size": len(data)})
                at += len(data)
            yield pa.RecordBatch.from_pylist(found, pa.schema([("url_key", pa.string()), ("file", pa.string()), ("start", pa.int64()), ("size", pa.int64())]))
        if out:
            out.close()

    return write


def _write_blocks(folder: str, captures: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = fs.FileSystem.from_uri(folder)
        name, rows, at, out = f"{uuid.uuid4().hex}.index", [], 0, None

        def block() -> pa.RecordBatch:
            nonlocal at, out
            out = out or system.open_output_stream(f"{path}/{name}", compression=None)
            data = zlib.compress(json.dumps(rows).encode())
            out.write(data)
            at += len(data)
            return pa.RecordBatch.from_pylist([{"first_key": rows[0][0], "file": name, "start": at - len(data), "size": len(data)}])

        for batch in batches:
            for row in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
                rows.append(row)
                if len(rows) == captures:
                    yield block()
                    rows = []
        if rows:
            yield block()
        if out:
            out.close()

    return write


class Archive:
    """Archives and their index in one folder; the directory of the index is held in memory."""

    def __init__(self, spark: SparkSession, folder: str):
        system, path = fs.FileSystem.from_uri(folder)
        system.create_dir(path)
        self.spark, self.folder, self.blocks, self.parts = spark, folder, [], 1

    @classmethod
    def write(cls, pages: DataFrame, folder: str | None = None) -> Archive:
        """Stores the rows of ``pages`` (page_id, url, html).

        A null html is an empty payload.  Of equal payloads of at least ``LEAST_REVISIT`` bytes,
        the one with the largest page_id is stored, and the others refer to it; repeated rows of
        that page are all stored.
        """
        spark = pages.sparkSession
        archive = cls(spark, folder or new_run_dir(spark, "archive"))
        payload = F.coalesce(F.col("html"), F.lit(""))
        hashed = pages.select("page_id", "url", "html", F.sha1(payload.cast("binary")).alias("digest"), F.octet_length(payload).alias("bytes"))
        same = hashed.where(F.col("bytes") >= LEAST_REVISIT).groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
        same.write.parquet(f"{archive.folder}/originals")
        same = spark.read.parquet(f"{archive.folder}/originals")
        if same.count() <= BROADCAST_ROWS:
            same = F.broadcast(same)
        refers_to = F.when(F.col("original") != F.col("page_id"), F.col("original")).cast("string")
        rows = hashed.join(same, "digest", "left").select(F.col("page_id").cast("string"), "url", "html", "digest", refers_to.alias("refers_to"))
        date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        rows.mapInArrow(_write_records(archive.folder, date), CAPTURES).write.parquet(f"{archive.folder}/captures")
        archive._build_index()
        return archive

    def _build_index(self) -> None:
        captures = self.spark.read.parquet(f"{self.folder}/captures")
        number, stored = captures.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
        size = max(BLOCK_CAPTURES, -(-number // MOST_BLOCKS))
        self.parts = max(self.spark.sparkContext.defaultParallelism, -(-stored // PART_BYTES))
        order = ["url_key", "file", "start"]  # a key with very many captures spreads over partitions
        ordered = captures.repartitionByRange(*order).sortWithinPartitions(*order)
        ordered.mapInArrow(_write_blocks(self.folder, size), "first_key string, file string, start long, size long").write.parquet(f"{self.folder}/directory")
        self.blocks = sorted(map(tuple, self.spark.read.parquet(f"{self.folder}/directory").collect()))

    def find(self, urls: DataFrame) -> DataFrame:
        """All captures of the URLs in the column url, with the columns of ``RECORDS``.

        Repeated URLs count once; a null asks for the pages without a URL.  ``payload`` is null for
        revisits, whose other fields describe the payload they refer to.
        """
        folder, blocks = self.folder, self.blocks
        first = [b[0] for b in blocks]

        def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = []
                for key in map(url_key, batch.column(0).to_pylist()):
                    # The block before the first that starts with the key may end with it.
                    for k in range(max(0, bisect_left(first, key) - 1), bisect_right(first, key)):
                        found.append({"block": k, "url_key": key})
                yield pa.RecordBatch.from_pylist(found, pa.schema([("block", pa.int32()), ("url_key", pa.string())]))

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            system, path = fs.FileSystem.from_uri(folder)
            schema = pa.schema([(n, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[t]) for n, t in (x.split() for x in RECORDS.split(", "))])
            opened: dict = {}

            def part(file: str, start: int, size: int) -> bytes:
                if file not in opened:
                    if len(opened) > 50:
                        opened.popitem()[1].close()
                    opened[file] = system.open_input_file(f"{path}/{file}")
                opened[file].seek(start)
                return opened[file].read(size)

            current, captures = None, {}
            for batch in batches:
                found, held = [], 0
                for k, key in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                    if k != current:
                        current, captures = k, {}
                        for name, *where in json.loads(zlib.decompress(part(*blocks[k][1:]))):
                            captures.setdefault(name, []).append(where)
                    for where in captures.get(key, []):
                        found.append(parse_record(zlib.decompress(part(*where), wbits=31)))
                        held += len(found[-1]["payload"] or b"")
                        if held > 4_000_000:
                            yield pa.RecordBatch.from_pylist(found, schema)
                            found, held = [], 0
                yield pa.RecordBatch.from_pylist(found, schema)

        placed = urls.select("url").distinct().mapInArrow(locate, "block int, url_key string").distinct()
        # The rows are tiny but what they make tasks read is not, so the number of tasks is given.
        return placed.repartition(self.parts, "block").sortWithinPartitions("block").mapInArrow(read, RECORDS)
