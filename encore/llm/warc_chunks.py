"""WARC archives of web pages, written and read as a table of record chunks.

A payload longer than a chunk is stored as a segmented record: a first segment and ``continuation`` segments, each with the
record's id and its own number.  Reading gives a row per segment and carries digests from segment to segment, so no record
is put together in memory.  Writing takes each page whole, a few megabytes of pages or one larger page at a time.  Repeated
payloads are stored once and revisited.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.batches import map_columns, stored, text_bytes

VERSION = b"WARC/1.1"
_BETWEEN = "\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _base32(digest) -> str:
    return base64.b32encode(digest.digest()).decode()


def payload_digest(payload: bytes, chunk: int) -> str:
    """Base32 SHA-1 of a payload, taken a chunk at a time."""
    digest, view = hashlib.sha1(), memoryview(payload)
    for at in range(0, len(payload), chunk):
        digest.update(view[at : at + chunk])
    return _base32(digest)


def cut_payload(payload: bytes, chunk: int) -> list[memoryview]:
    """Chunks of at most ``chunk`` bytes, at least one.

    Every place where the payload itself says ``WARC/1.1`` is cut through, so that no chunk can look like a record's start.
    """
    cuts = {*range(chunk, len(payload), chunk), *(m.start() + 4 for m in re.finditer(re.escape(VERSION), payload))}
    edges = [0, *sorted(cuts), len(payload)]
    view = memoryview(payload)
    return [view[a:b] for a, b in zip(edges, edges[1:])]


def _name(page: int | None, digest: str) -> str:
    return f"<urn:page:{'' if page is None else page}:{digest}>"


def _named(name: str) -> tuple[int | None, str]:
    """Page and payload digest of a record's id."""
    page, digest = name.strip("<>").split(":")[2:4]
    return int(page) if page else None, digest


def _record(fields: dict[str, object], block: bytes) -> bytes:
    lines = [VERSION.decode(), *(f"{k}: {v}" for k, v in fields.items() if v is not None), f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block


def _segments(page, url, payload: bytes, digest: str, refers_to: int | None, date: str, chunk: int) -> Iterator[bytes]:
    """The WARC records of one page."""
    name = _name(page, digest)
    url = None if url is None else re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url)
    common = {"WARC-Record-ID": name, "WARC-Date": date, "WARC-Target-URI": url, "WARC-Payload-Digest": f"sha1:{digest}"}
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    kind = {"Content-Type": "application/http; msgtype=response"}
    if refers_to is not None:
        yield _record({"WARC-Type": "revisit"} | common | {"WARC-Refers-To": _name(refers_to, digest), "WARC-Profile": _PROFILE} | kind, http)
        return
    parts = cut_payload(payload, chunk)
    number = {"WARC-Segment-Number": 1} if len(parts) > 1 else {}
    yield _record({"WARC-Type": "response"} | common | number | kind, http + parts[0])
    for i, part in enumerate(parts[1:], 2):
        total = len(http) + len(payload) if i == len(parts) else None
        yield _record({
            "WARC-Type": "continuation", "WARC-Record-ID": f"{name[:-1]}:{i}>", "WARC-Date": date, "WARC-Target-URI": url,
            "WARC-Segment-Origin-ID": name, "WARC-Segment-Number": i, "WARC-Segment-Total-Length": total,
        }, bytes(part))


def write_warc(
    pages: DataFrame,
    path: str,
    *,
    min_revisit_bytes: int = 0,
    chunk: int = 1 << 20,
    date: datetime | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> None:
    """Write pages as gzip-compressed WARC files below ``path``, one record per page.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the one with the largest id holds the payload
    and the others revisit it.  Null pages have empty payloads.  A page without an id keeps its payload, and rows that
    repeat a page's id and payload describe one record.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"), text_bytes(html_col).alias("html"))

    def digests(ids, payloads):
        return {"id": ids, "bytes": [len(p) for p in payloads], "digest": [payload_digest(p, chunk) for p in payloads]}

    described = stored(map_columns(rows.select("id", "html"), digests, "id long, bytes long, digest string"), "payload-digests")
    largest = described.where(F.col("bytes") >= min_revisit_bytes).groupBy("digest").agg(F.max("id").alias("first"), F.count("*").alias("n"))
    revisits = described.join(largest.where("n > 1").drop("n"), "digest").where("id < first").select("id", "digest", "first").distinct()
    revisits = revisits.groupBy("id").agg(F.collect_list(F.struct("digest", "first")).alias("firsts"))
    when = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                page, url, payload, firsts = (c[0].as_py() for c in batch.slice(at, 1).columns)
                digest = payload_digest(payload, chunk)
                refers_to = next((f["first"] for f in firsts or [] if f["digest"] == digest), None)
                for record in _segments(page, url, payload, digest, refers_to, when, chunk):
                    yield pa.RecordBatch.from_arrays([pa.array([record], pa.binary())], names=["record"])

    written = rows.join(revisits, "id", "left").select("id", "url", "html", "firsts").mapInArrow(records, "record binary")
    written.select(F.col("record").cast("string")).write.option("lineSep", _BETWEEN).option("compression", "gzip").text(path)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The chunk table of the archives below ``path``: a row per segment of each response or revisit record.

    Columns: id, segment (from 1), record_type (null on continuations), refers_to, digest and bytes (as the record states
    them), data (the segment's part of the payload).
    """

    def parse(records):
        out = {k: [] for k in ("id", "segment", "record_type", "refers_to", "digest", "bytes", "data")}
        for record in records:
            head, _, block = record.removeprefix(VERSION + b"\r\n").partition(b"\r\n\r\n")
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n"))
            block = block[: int(fields["Content-Length"])]
            first = fields["WARC-Type"] != "continuation"
            size = None
            if first:
                http, _, block = block.partition(b"\r\n\r\n")
                size = int(re.search(rb"Content-Length: (\d+)", http)[1])
            page, digest = _named(fields["WARC-Record-ID" if first else "WARC-Segment-Origin-ID"])
            refers_to = fields.get("WARC-Refers-To")
            out["id"].append(page)
            out["segment"].append(int(fields.get("WARC-Segment-Number", 1)))
            out["record_type"].append(fields["WARC-Type"] if first else None)
            out["refers_to"].append(_named(refers_to)[0] if refers_to else None)
            out["digest"].append(digest)
            out["bytes"].append(size)
            out["data"].append(block)
        return out

    lines = spark.read.option("lineSep", _BETWEEN + VERSION.decode() + "\r\n").text(path)
    return map_columns(
        lines.select(F.col("value").cast("binary")), parse,
        "id long, segment int, record_type string, refers_to long, digest string, bytes long, data binary",
    )


def record_summaries(chunks: DataFrame) -> DataFrame:
    """(id, bytes, digest, record_type, refers_to) per record, with lengths and digests taken anew from the chunks.

    Chunks are sorted, not gathered: a digest is carried from one row to the next.  Revisits, which have no payload of
    their own, keep the length and digest they state.
    """
    fields = [("id", pa.int64()), ("bytes", pa.int64()), ("digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, last, state, size, digest = None, 0, None, 0, hashlib.sha1()

        def close() -> tuple:
            record_type, refers_to, stated, stated_size = state
            if record_type == "revisit":
                return key[0], stated_size, stated, record_type, refers_to
            return key[0], size, _base32(digest), record_type, refers_to

        for batch in batches:
            done = []
            for at in range(batch.num_rows):
                page, segment, record_type, refers_to, stated, stated_size, data = (c[at].as_py() for c in batch.columns)
                if key != (page, stated):
                    if state:
                        done.append(close())
                    key, last, state, size, digest = (page, stated), 0, (record_type, refers_to, stated, stated_size), 0, hashlib.sha1()
                if segment > last:  # not a repeated row
                    digest.update(data)
                    size, last = size + len(data), segment
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(zip(*done) if done else [[]] * 5, fields)], names=[n for n, _ in fields])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, (_, t) in zip(close(), fields)], names=[n for n, _ in fields])

    ordered = chunks.repartition("id", "digest").sortWithinPartitions("id", "digest", "segment")
    return ordered.mapInArrow(summarise, "id long, bytes long, digest string, record_type string, refers_to long")
