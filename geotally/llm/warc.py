"""WARC archives of web pages: a writer that stores equal payloads once, and a reader that salvages.

Archives are plain WARC 1.1 files.  The reader also takes gzip members, checks
every record, and on damage looks for the next member or version line that
holds a valid record; the bytes in between are reported as gaps.  A damaged
member still gives the valid records that lie before the damage.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = re.compile(rb"WARC/1\.[01]\r\n")
MEMBER = re.compile(rb"\x1f\x8b\x08")
START = re.compile(VERSION.pattern + b"|" + MEMBER.pattern)
BREAK = b"\r\n"
INFLATE_STEP = 1 << 16
PAGE_ID = "urn:page:"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit that names the page with the same payload and leaves it out.

    It lacks the blank lines that end a record.
    """
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    fields = {"WARC-Type": "response" if refers_to is None else "revisit",
              "WARC-Record-ID": f"<{PAGE_ID}{page_id}>", "WARC-Date": date,
              "WARC-Target-URI": re.sub(r"\s+", lambda x: "%20" * len(x[0]), url or "") or "about:blank",
              "WARC-Payload-Digest": sha1(payload), "WARC-Block-Digest": sha1(block)}
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<{PAGE_ID}{refers_to}>", "WARC-Profile": REVISIT}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + BREAK + block


def write_warc(pages: DataFrame, folder: str, min_payload: int = 0, date: datetime | None = None,
               file_bytes: int = 256 << 20) -> None:
    """Write ``pages(page_id, url, html)`` as WARC files to a new folder.

    Of pages with the same payload of at least ``min_payload`` bytes, the one
    with the smallest id is stored and the others refer to it.  A null html is
    an empty payload, a null url ``about:blank``; rows with the same id and
    payload are all stored.  Other columns are not read.  Files hold about
    ``file_bytes`` at most, or a single record if that is longer.
    """
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html"), F.sha1(html).alias("digest"))
    # stored, so that the planner knows their size: where few payloads repeat, the pages aren't shuffled
    repeated = f"{folder}/_repeated"
    (pages.where(F.octet_length("html") >= min_payload).groupBy("digest")
     .agg(F.min("page_id").alias("first"), F.count("*").alias("pages")).where("pages > 1").write.parquet(repeated))
    known = pages.sparkSession.read.parquet(repeated).select("digest", "first")
    joined = pages.join(known, "digest", "left").select("page_id", "url", "html", F.expr(
        "CASE WHEN first != page_id THEN first END").alias("refers_to"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                ids, urls, payloads, refers = (x.to_pylist() for x in batch.slice(at, 256))
                yield pa.RecordBatch.from_arrays([pa.array(
                    [record(i, u, p.encode(), r, stamp) for i, u, p, r in zip(ids, urls, payloads, refers, strict=True)],
                    pa.binary())], ["value"])

    # even if all were as long as the longest, with headers
    longest = pages.agg(F.max(F.octet_length("html") + 4 * F.octet_length(F.coalesce("url", F.lit(""))))).first()[0] or 0
    records_per_file = max(1, file_bytes // (longest + 1024))
    # the line end of the text writer is what ends a WARC record
    (joined.mapInArrow(work, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", BREAK.decode() * 2).option("maxRecordsPerFile", records_per_file).text(f"{folder}/records"))


@dataclass
class Record:
    """A valid record, or with ``problem`` a gap of bytes that hold none."""

    offset: int
    length: int
    headers: dict[str, str] = field(default_factory=dict)
    block: bytes = b""
    problem: str | None = None


class Damaged(ValueError):
    """The bytes at some offset are no valid record."""


def parse(data: bytes, offset: int) -> Record:
    """The plain record at ``offset``, with its length up to the next one."""
    version = VERSION.match(data, offset)
    if not version:
        raise Damaged("no version line")
    split = data.find(BREAK * 2, version.end() - 2)
    if split < 0:
        raise Damaged("headers without end")
    headers = {}
    for line in data[version.end(): split].split(BREAK):
        name, colon, value = line.decode("utf-8", "replace").partition(":")
        if not colon:
            raise Damaged("bad header line")
        headers[name.strip().lower()] = value.strip()
    size = headers.get("content-length", "")
    if not size.isdecimal():
        raise Damaged("no content length")
    start, end = split + 4, split + 4 + int(size)
    block = data[start:end]
    if len(block) < int(size) or data[end: end + 4] != BREAK * 2:
        raise Damaged("wrong length")
    expected = headers.get("warc-block-digest", "")
    if expected.startswith("sha1:") and expected != sha1(block):
        raise Damaged("wrong digest")
    return Record(offset, end + 4 - offset, headers, block)


def opens(data: bytes, offset: int) -> bool:
    """Whether a gzip member at ``offset`` begins with a record."""
    try:
        return VERSION.match(zlib.decompressobj(31).decompress(data[offset: offset + 4096], 10)) is not None
    except zlib.error:
        return False


def inflated(data: bytes, offset: int, end: int) -> tuple[bytes, int, str]:
    """What the gzip member at ``offset`` holds before ``end``, its length, and what ends it early, if anything."""
    inflate, parts, at, step = zlib.decompressobj(31), [], offset, INFLATE_STEP
    while at < end and not inflate.eof:
        before = inflate.copy()
        try:
            parts.append(inflate.decompress(data[at: min(at + step, end)]))
        except zlib.error:
            # smaller steps reach the last byte before the damage
            if step == 1:
                return b"".join(parts), at - offset, "bad gzip member"
            inflate, step = before, step // 2
            continue
        at = min(at + step, end) - len(inflate.unused_data)
    return b"".join(parts), at - offset, "" if inflate.eof else "gzip member without end"


def member(data: bytes, offset: int) -> tuple[list[Record], int, str]:
    """Records and gaps of the gzip member at ``offset``, the bytes they take, and what is wrong after them.

    The first one's length is the member's, that of the others 0.  Of a damaged
    member only what leads up to its last valid record is taken, as another
    member may begin anywhere after that.
    """
    plain, length, problem = inflated(data, offset, len(data))
    if problem:
        # a member that was cut off can take the next one for its own text
        after = (x.start() for x in MEMBER.finditer(data, offset + 1, offset + length))
        if end := next((x for x in after if opens(data, x)), 0):
            plain, length, problem = inflated(data, offset, end)
    found = list(salvage(plain, VERSION))
    if (plain or problem) and all(x.problem for x in found):
        raise Damaged(problem or found[0].problem)
    if problem:
        while found[-1].problem:
            found.pop()
        inflate = zlib.decompressobj(31)
        # one byte less, so that the damage isn't touched
        inflate.decompress(memoryview(data)[offset:], found[-1].offset + found[-1].length - 1)
        length = len(data) - offset - len(inflate.unconsumed_tail)
    found = found or [Record(0, 0, problem="empty gzip member")]
    return [Record(offset, 0 if i else length, x.headers, x.block, x.problem) for i, x in enumerate(found)], length, problem


def salvage(data: bytes, start: re.Pattern = START) -> Iterator[Record]:
    """All valid records of an archive in order, and the gaps between them; ``start`` is how records or members begin."""
    at, gap, problem = 0, 0, ""
    while at < len(data):
        try:
            if start is START and MEMBER.match(data, at):
                found, length, damage = member(data, at)
            else:
                found, damage = [parse(data, at)], ""
                length = found[0].length
        except Damaged as e:
            problem = problem or str(e)
            after = start.search(data, at + 1)
            at = after.start() if after else len(data)
            continue
        if problem:
            yield Record(gap, at - gap, problem=problem)
        yield from found
        at += length
        gap, problem = at, damage
    if problem:
        yield Record(gap, at - gap, problem=problem)


def log_gaps(found: DataFrame, folder: str) -> DataFrame:
    """Store the gaps among what ``read_warc`` found under ``folder``, and return the valid records."""
    found.where("problem IS NOT NULL").select("file", "offset", "length", "problem").write.mode("append").parquet(folder)
    return found.where("problem IS NULL")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records and gaps of WARC files: ``(file, offset, length, problem, type, record_id, uri, refers_to,
    payload_digest, payload_bytes, payload)``.

    A gap has a ``problem`` and nulls after it.  Records and gaps of a gzip member
    have its offset; the first has its length, the others 0.  ``payload`` is what follows the
    HTTP headers, null for revisits; ``payload_bytes`` is the full payload's
    length, which a revisit's HTTP headers still tell.  An empty file gives no
    row.  One task reads a file as a whole, so archives should stay below 1 GB.
    """
    names = ["file", "offset", "length", "problem", "type", "record_id", "uri", "refers_to", "payload_digest",
             "payload_bytes", "payload"]
    kinds = [pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 6, pa.int64(), pa.binary()]

    def row(file: str, x: Record) -> tuple:
        if x.problem:
            return file, x.offset, x.length, x.problem, *[None] * 7
        kind, http = x.headers.get("warc-type"), x.headers.get("content-type", "").startswith("application/http")
        head, _, payload = x.block.partition(BREAK * 2) if http else (b"", b"", x.block)
        told = re.search(rb"(?i)\ncontent-length:\s*(\d+)", head)
        size = int(told[1]) if kind == "revisit" and told else len(payload)
        bare = lambda name: x.headers[name].strip("<>") if name in x.headers else None
        return (file, x.offset, x.length, None, kind, bare("warc-record-id"), bare("warc-target-uri"), bare("warc-refers-to"),
                x.headers.get("warc-payload-digest"), size, None if kind == "revisit" else payload)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, data in zip(batch["path"].to_pylist(), batch["content"], strict=True):
                rows: list[tuple] = []
                for found in salvage(data.as_py()):
                    rows.append(row(file, found))
                    if len(rows) == 256:
                        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), kinds)], names)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), kinds)], names)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(work, "file string, offset long, length long, problem string, type string, record_id string, "
                                  "uri string, refers_to string, payload_digest string, payload_bytes long, payload binary")
