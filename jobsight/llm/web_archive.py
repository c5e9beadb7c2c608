"""Web pages in WARC archives with a two-level capture index.

Captures are sorted by their URL with the host reversed and written to archives
in that order.  Beside each archive lies an index: its captures' keys and
places in small compressed blocks, and a sparse directory with the first key of
each block.  A reader searches the directory, fetches one block, and then only
the bytes of the records it wants.

Pages with a payload that another one stores already are written as revisits.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import UTC, datetime

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsight.llm import urls
from jobsight.llm.batches import Rows, map_rows
from jobsight.llm.storage import new_file, open_fs
from jobsight.session import save_table, shared_dir, task_slots

# Shorter payloads are always stored: a revisit record would save nothing.
SHORTEST_SHARED = 1000
BLOCK_CAPTURES = 256
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FOOT = struct.Struct("<QQ")


def _zip(data: bytes) -> bytes:
    packer = zlib.compressobj(4, wbits=31)
    return packer.compress(data) + packer.flush()


def record(page_id: int | None, url: str | None, payload: bytes, original: int | None,
           date: str) -> bytes:
    """One compressed WARC record: a response, or a revisit of the page ``original``."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    head = {"WARC-Type": "response" if original is None else "revisit",
            "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
            "WARC-Date": date,
            "WARC-Target-URI": " ".join((url or "").split()),
            "WARC-Payload-Digest": f"sha1:{digest}",
            "Content-Type": "application/http; msgtype=response"}
    body = http + payload
    if original is not None:
        head |= {"WARC-Profile": _REVISIT, "WARC-Refers-To": f"<urn:page:{original}>"}
        body = http
    head["Content-Length"] = str(len(body))
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return _zip(b"".join([b"WARC/1.1\r\n", lines.encode("utf-8", "replace"), b"\r\n", body, b"\r\n\r\n"]))


def parse_record(data: bytes) -> dict:
    """Page id, URL, payload, its size and digest, and what a revisit refers to."""
    head, _, rest = zlib.decompress(data, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rpartition(b": ")[2])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != size or hashlib.sha1(payload).digest() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return {"page_id": _page(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"],
            "payload": None if revisit else payload, "payload_bytes": size,
            "payload_digest": digest.hex(), "record_type": fields["WARC-Type"],
            "refers_to": _page(fields.get("WARC-Refers-To", ""))}


def _page(name: str) -> int | None:
    digits = name.removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


class CaptureIndex:
    """Reads the index of one archive: blocks of [key, offset, length] lines and their directory."""

    def __init__(self, file, size: int):
        self._file = file
        file.seek(size - _FOOT.size)
        start, length = _FOOT.unpack(file.read(_FOOT.size))
        file.seek(start)
        self._directory = json.loads(zlib.decompress(file.read(length), wbits=31))
        self._first = [key for key, _, _ in self._directory]

    def blocks(self) -> Iterator[list]:
        return map(self._block, range(len(self._directory)))

    def _block(self, number: int) -> list:
        _, start, length = self._directory[number]
        self._file.seek(start)
        return json.loads(zlib.decompress(self._file.read(length), wbits=31))

    def find(self, key: str) -> Iterator[tuple[int, int]]:
        """Offset and length of every capture of ``key``."""
        first = max(0, bisect_left(self._first, key) - 1)
        for number in range(first, bisect_right(self._first, key)):
            block = self._block(number)
            for found, offset, length in block[bisect_left(block, [key]):]:
                if found != key:
                    break
                yield offset, length


def _write_index(stream, captures: Iterator[list]) -> None:
    directory, block, at = [], [], 0

    def flush() -> None:
        nonlocal at, block
        data = _zip(json.dumps(block).encode())
        directory.append([block[0][0], at, len(data)])
        stream.write(data)
        at, block = at + len(data), []

    for capture in captures:
        block.append(capture)
        if len(block) == BLOCK_CAPTURES:
            flush()
    if block:
        flush()
    data = _zip(json.dumps(directory).encode())
    stream.write(data + _FOOT.pack(at, len(data)))


def write_archives(pages: DataFrame, folder: str | None = None, key: str = "page_id",
                   url: str = "url", html: str = "html") -> DataFrame:
    """Write a record per row of ``pages``; returns (part, archive, first_key, last_key).

    Of pages with equal payloads of ``SHORTEST_SHARED`` bytes or more, that
    with the largest key is stored and the others revisit it.  A NULL payload
    is empty, a NULL URL sorts first, and rows without a key are stored in
    full.  The index of an archive has its name with ``.index`` added.
    ``folder`` must be storage that all machines share.
    """
    folder = folder or shared_dir(pages.sparkSession, "archives")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(html), F.lit(""))
    rows = pages.select(urls.sort_key(F.col(url)).alias("sort_key"), F.col(key).alias("page"),
                        F.col(url).alias("url"), payload.alias("payload"))
    shared = save_table(rows.where((F.octet_length("payload") >= SHORTEST_SHARED) & F.col("page").isNotNull())
                        .select("sort_key", "page", F.sha1("payload").alias("digest")))
    stored = shared.groupBy("digest").agg(F.max("page").alias("original"), F.min("page").alias("least"))
    revisits = (shared.join(stored.where("least < original").drop("least"), "digest")
                .where("page < original").select("sort_key", "page", "original", "digest").distinct())
    # A revisit's notice sorts right before its page, so the payloads move only once.
    noted = (rows.withColumns({"original": F.lit(None).cast("long"), "digest": F.lit(None).cast("string")})
             .unionByName(revisits, allowMissingColumns=True)
             .repartitionByRange(task_slots(pages.sparkSession), "sort_key", "page")
             .sortWithinPartitions("sort_key", "page", F.col("original").isNull()))

    def write(found: Rows) -> Rows:
        part = TaskContext.get().partitionId()
        files, path = new_file(folder, f"part-{part:06}.warc.gz")
        captures, at, noticed, notices = [], 0, None, {}
        with files.open_output_stream(path, compression=None) as stream:
            for sort_key, page, address, content, original, digest in found:
                if noticed != (sort_key, page):
                    noticed, notices = (sort_key, page), {}
                if original is not None:
                    notices[digest] = original
                    continue
                content = content.encode("utf-8", "replace")
                # Rows may share a key but not their payload, so the digest must agree.
                known = notices.get(hashlib.sha1(content).hexdigest()) if notices else None
                data = record(page, address, content, known, date)
                stream.write(data)
                captures.append([sort_key, at, len(data)])
                at += len(data)
        # Spark orders text by bytes, Python by code points: the same order for UTF-8.
        with files.open_output_stream(f"{path}.index", compression=None) as stream:
            _write_index(stream, iter(captures))
        if captures:
            yield part, path, captures[0][0], captures[-1][0]

    schema = "part int, archive string, first_key string, last_key string"
    written = noted.select("sort_key", "page", "url", "payload", "original", "digest")
    return save_table(map_rows(written, schema, write))


CAPTURE = ("page_id long, url string, payload binary, payload_bytes long, payload_digest string, "
           "record_type string, refers_to long")
_NAMES = [field.split()[0] for field in CAPTURE.split(", ")]


def read_captures(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Every capture in ``archives``, found through their indexes, one block's records per read."""
    def read(found: Rows) -> Rows:
        for (path,) in found:
            files, path = open_fs(path)
            with files.open_input_file(f"{path}.index") as index, files.open_input_file(path) as archive:
                for block in CaptureIndex(index, index.size()).blocks():
                    start = block[0][1]
                    archive.seek(start)
                    data = archive.read(block[-1][1] + block[-1][2] - start)
                    for _, at, length in block:
                        page = parse_record(data[at - start:at - start + length])
                        yield tuple(page[n] if payloads or n != "payload" else None for n in _NAMES)

    paths = archives.select("archive").repartition(task_slots(archives.sparkSession))
    return map_rows(paths, CAPTURE, read, rows_per_batch=500)


def find_captures(archives: DataFrame, wanted: DataFrame, url: str = "url") -> DataFrame:
    """The captures of every URL in ``wanted``, read by index without scanning the archives."""
    listed = [tuple(row) for row in archives.orderBy("part")  # one row an archive
              .select("first_key", "last_key", "archive").collect()]
    last = [row[1] for row in listed]

    def find(found: Rows) -> Rows:
        for (key,) in found:
            for first, _, path in listed[bisect_left(last, key):]:
                if first > key:
                    break
                files, path = open_fs(path)
                with files.open_input_file(f"{path}.index") as index, files.open_input_file(path) as archive:
                    for at, length in CaptureIndex(index, index.size()).find(key):
                        archive.seek(at)
                        page = parse_record(archive.read(length))
                        yield tuple(page[name] for name in _NAMES)

    keys = wanted.select(urls.sort_key(F.col(url)).alias("key")).distinct()
    return map_rows(keys, CAPTURE, find, rows_per_batch=500)
