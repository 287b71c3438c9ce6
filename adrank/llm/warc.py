"""Web captures in WARC archives with a two-level index.

Archives hold one compressed member per capture. The index lists captures by a
key that puts the host's parts in reverse, so a site's pages lie together; it is
sorted and cut into compressed blocks, and a sparse directory keeps the first key
of each block. A lookup searches the directory, reads one block, searches that,
and reads the capture's own bytes from its archive.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, functions as F

from adrank.llm.blocks import written
from adrank.session import new_work_dir

BLOCK_LINES = 1000
# Kinds of storage that archives can be written to and read from.
SCHEMES = ("file", "s3", "gs", "hdfs", "viewfs", "abfs", "abfss")
ENTRY = "key string, page_id long, archive string, at long, size long"
DATE = "2020-01-01T00:00:00Z"


class Index(NamedTuple):
    """The folder of index files, and their first keys in order with each file's name."""

    folder: str
    firsts: list[tuple[str, int]]
    files: list[str]


def url_key(url: str | None) -> str:
    """Reversed host, then path and query in lower case; the bare text where it is no URL."""
    try:
        parts = urlsplit(url or "")
        host = parts.hostname or ""
    except ValueError:
        return (url or "").lower()
    if not host:
        return (url or "").lower()
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{query}".lower()


def record(page_id: int, url: str, payload: bytes, refers_to: int | None) -> bytes:
    """One capture: a response with its payload, or a revisit with the payload's headers alone."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    target = re.sub(r"[\r\n]", "", url or "")
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:capture:{page_id}>",
        f"WARC-Date: {DATE}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        headers[5:5] = [
            f"WARC-Refers-To: <urn:capture:{refers_to}>",
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ]
    return gzip.compress("\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def parsed(member: bytes) -> dict:
    """A capture's fields, with the payload's size and digest as its record states or holds them."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(headers["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = headers["WARC-Type"] == "revisit"
    stated = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"damaged record {headers['WARC-Record-ID']}")

    def number(name):
        return int(headers[name].split(":")[-1].rstrip(">")) if name in headers else None

    return {
        "page_id": number("WARC-Record-ID"),
        "url": headers["WARC-Target-URI"],
        "payload_bytes": stated if revisit else len(payload),
        "payload_digest": digest,
        "record_type": headers["WARC-Type"],
        "refers_to": number("WARC-Refers-To"),
        "payload": None if revisit else payload,
    }


def storage_uri(path: str) -> str:
    """The address under which Arrow opens a path that Spark writes to.

    Hadoop's names for S3 become its own. Other kinds of storage than ``SCHEMES`` raise an error.
    """
    scheme, colon, rest = path.partition(":")
    if not colon or "/" in scheme:
        return path
    scheme = {"s3a": "s3", "s3n": "s3"}.get(scheme, scheme)
    if scheme not in SCHEMES:
        raise ValueError(f"archives cannot be kept under {path}: the folder's address must begin with one of {', '.join(SCHEMES)}")
    return f"{scheme}:{rest}" if scheme != "file" else "file:///" + rest.lstrip("/")


@lru_cache(maxsize=64)
def _open(path: str):
    system, inner = fs.FileSystem.from_uri(path)
    return system.open_input_file(inner)


def _range(path: str, at: int, size: int) -> bytes:
    file = _open(path)
    file.seek(at)
    return file.read(size)


class _Writer:
    """A new file of its own in a folder, so a repeated task never meets an earlier one's file."""

    def __init__(self, folder: str, ending: str):
        self.path = f"{folder}/{uuid.uuid4().hex}{ending}"
        system, inner = fs.FileSystem.from_uri(folder)
        system.create_dir(inner, recursive=True)
        self.stream = system.open_output_stream(f"{inner}/{self.path.rpartition('/')[2]}", compression=None)
        self.size = 0

    def add(self, data: bytes) -> tuple[int, int]:
        self.stream.write(data)
        self.size += len(data)
        return self.size - len(data), len(data)


def _folder(df: DataFrame, name: str) -> str:
    return storage_uri(new_work_dir(df.sparkSession, name))


def write_archives(pages: DataFrame, id: str = "page_id", url: str = "url", payload: str = "html", min_bytes: int = 0) -> DataFrame:
    """Write one record per page and return the captures' index entries.

    Of pages with equal payloads of ``min_bytes`` or more, the one with the smallest
    id is written in full and the others as revisits to it; smaller payloads are
    always written in full. Null payloads and URLs count as empty, and rows with a
    null id are left out. Ids are integers; other columns are ignored.
    """
    rows = pages.where(F.col(id).isNotNull()).select(
        F.col(id).cast("long").alias("page_id"),
        F.coalesce(F.col(url), F.lit("")).alias("url"),
        F.encode(F.coalesce(F.col(payload), F.lit("")), "UTF-8").alias("payload"),
    )
    # Digests decide first, so payloads are moved once, by a key that no group of copies shares.
    digests = written(rows.select("page_id", F.sha1("payload").alias("digest"), F.length("payload").alias("size")), "digests")
    originals = (
        digests.where(F.col("size") >= min_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
        .where("n > 1")
    )
    revisits = written(
        digests.where(F.col("size") >= min_bytes)
        .join(originals, "digest")
        .where("page_id != refers_to")
        .select(F.col("page_id").alias("revisit_id"), "refers_to"),
        "revisits",
    )
    folder = _folder(pages, "archives")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive = None
        for batch in batches:
            entries = []
            for row in batch.to_pylist():
                archive = archive or _Writer(folder, ".warc.gz")
                member = record(row["page_id"], row["url"], row["payload"], row["refers_to"])
                entries.append({"key": url_key(row["url"]), "page_id": row["page_id"], "archive": archive.path} | dict(zip(("at", "size"), archive.add(member))))
            if entries:
                yield pa.RecordBatch.from_pylist(entries)
        if archive:
            archive.stream.close()

    joined = rows.join(revisits, F.col("page_id") == F.col("revisit_id"), "left").drop("revisit_id")
    return written(joined.mapInArrow(write, ENTRY), "captures")


def build_index(captures: DataFrame, block_lines: int = BLOCK_LINES) -> Index:
    """Sort the captures into index files of compressed blocks, each file with its block directory.

    What reaches the driver is the first key of each file.
    """
    folder = _folder(captures, "index")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, held, directory = None, [], []

        def block():
            at, size = out.add(gzip.compress("\n".join(map(json.dumps, held)).encode(), mtime=0))
            directory.append([held[0][:2], at, size])
            held.clear()

        for batch in batches:
            for row in batch.to_pylist():
                out = out or _Writer(folder, ".index")
                held.append([row[c] for c in ("key", "page_id", "archive", "at", "size")])
                if len(held) == block_lines:
                    block()
        if out:
            if held:
                block()
            at, size = out.add(gzip.compress(json.dumps(directory).encode(), mtime=0))
            out.add(at.to_bytes(8) + size.to_bytes(8))
            out.stream.close()
            key, page = directory[0][0]
            yield pa.RecordBatch.from_pylist([{"key": key, "page_id": page, "file": out.path}])

    files = captures.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id").mapInArrow(
        write, "key string, page_id long, file string"
    )
    # Keys compare by code point here and by UTF-8 bytes in Spark, which is the same order.
    rows = sorted((r["key"], r["page_id"], r["file"]) for r in files.collect())
    return Index(folder, [r[:2] for r in rows], [r[2] for r in rows])


@lru_cache(maxsize=8)
def _directory(file: str) -> tuple[list, list]:
    size = _open(file).size()
    tail = _range(file, size - 16, 16)
    rows = json.loads(gzip.decompress(_range(file, int.from_bytes(tail[:8]), int.from_bytes(tail[8:]))))
    return [tuple(r[0]) for r in rows], rows


@lru_cache(maxsize=8)
def _block(file: str, at: int, size: int) -> tuple[list, list]:
    rows = [json.loads(line) for line in gzip.decompress(_range(file, at, size)).split(b"\n")]
    return [tuple(r[:2]) for r in rows], rows


def find(index: Index, url: str | None, page_id: int) -> dict | None:
    """The capture of a page, by binary search in files, blocks and lines; null if there is none."""
    wanted = (url_key(url), page_id)
    file = bisect_right(index.firsts, wanted) - 1
    if file < 0:
        return None
    firsts, blocks = _directory(index.files[file])
    _, at, size = blocks[bisect_right(firsts, wanted) - 1]
    keys, lines = _block(index.files[file], at, size)
    line = bisect_right(keys, wanted) - 1
    return parsed(_range(*lines[line][2:])) if keys[line] == wanted else None


def read_captures(requests: DataFrame, index: Index, id: str = "page_id", url: str = "url") -> DataFrame:
    """The stored record of each requested page: its fields and payload.

    Requests are sorted by key first, so neighbouring ones share blocks. Pages that
    the index doesn't hold have no row.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            for start in range(0, len(rows), 200):
                found = [find(index, r["url"], r["page_id"]) for r in rows[start : start + 200]]
                if found := [f for f in found if f]:
                    yield pa.RecordBatch.from_pylist(found, schema)

    schema = pa.schema(
        [
            ("page_id", pa.int64()),
            ("url", pa.string()),
            ("payload_bytes", pa.int64()),
            ("payload_digest", pa.string()),
            ("record_type", pa.string()),
            ("refers_to", pa.int64()),
            ("payload", pa.binary()),
        ]
    )

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("key", pa.array([url_key(u) for u in batch.column("url").to_pylist()], pa.string()))

    asked = requests.where(F.col(id).isNotNull()).select(F.col(id).cast("long").alias("page_id"), F.col(url).alias("url"))
    return (
        asked.mapInArrow(keys, "page_id long, url string, key string")
        .repartitionByRange("key", "page_id")
        .sortWithinPartitions("key", "page_id")
        .mapInArrow(
            read,
            "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary",
        )
    )
