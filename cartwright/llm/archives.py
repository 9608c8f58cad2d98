"""Web archives: reading legacy ARC files, converting them to WARC and reading WARC files.

An ARC file opens with a block that names its version and the fields of the line before each
record; the last field is the record's length. The converter turns each record into a WARC
record with a stable identifier, an ISO timestamp, a type and digests. Of records with equal
payloads one keeps the payload, the others become revisits that refer to it.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwright.llm.files import create, one_task_each, open_file
from cartwright.sources.store import materialize

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@dataclass
class ArcRecord:
    """Fields of the line before a record, by lower-case name, and the record's bytes."""

    fields: dict[str, str]
    block: bytes

    @property
    def head_size(self) -> int:
        """Bytes of the HTTP status line and headers with the empty line after them; 0 for other records."""
        return self.block.find(b"\r\n\r\n") + 4 if self.block.startswith(b"HTTP/") and b"\r\n\r\n" in self.block else 0


def read_arc(stream: BinaryIO) -> Iterator[ArcRecord]:
    """Records of an uncompressed ARC stream, version 1 or 2; the version block comes first.

    Fields are split from the right, so addresses with spaces stay whole. A record that is
    shorter than its line declares ends the file in the middle and raises ``ValueError``.
    """
    names = ["url", "ip-address", "archive-date", "content-type", "archive-length"]
    while line := stream.readline():
        line = line.rstrip(b"\r\n")
        if not line:
            continue
        first = line.startswith(b"filedesc://")
        if first:  # version 2 lists all of its fields on this line too
            values = line.decode("utf-8", "replace").split(" ")
            fields = {"url": values[0], "ip-address": values[1], "archive-date": values[2], "content-type": values[3], "archive-length": values[-1]}
        else:
            fields = dict(zip(names, line.decode("utf-8", "replace").rsplit(" ", len(names) - 1), strict=True))
        size = int(fields["archive-length"])
        block = stream.read(size)
        if len(block) != size:
            raise ValueError(f"record of {fields['url']} ends after {len(block)} of {size} bytes")
        if first:
            names = block.decode("utf-8", "replace").splitlines()[1].lower().split(" ")
        yield ArcRecord(fields, block)


def warc_date(stamp: str) -> str:
    """ISO timestamp of a 14-digit one; missing digits are those of the earliest moment."""
    s = stamp + "00000101000000"[len(stamp) :]
    return f"{s[:4]}-{s[4:6]}-{s[6:8]}T{s[8:10]}:{s[10:12]}:{s[12:14]}Z"


def warc_record(headers: dict[str, str | None], block: bytes) -> bytes:
    """One WARC record as a gzip member of its own."""
    lines = [f"{k}: {v}" for k, v in headers.items() if v is not None]
    head = "\r\n".join(["WARC/1.1", *lines, f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}", f"Content-Length: {len(block)}"])
    return gzip.compress(head.encode() + b"\r\n\r\n" + block + b"\r\n\r\n", compresslevel=1, mtime=0)


def read_warc(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers, by lower-case name, and block of each record of an uncompressed WARC stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("not a WARC record")
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        yield headers, stream.read(int(headers["content-length"]))


def _open(path: str) -> BinaryIO:
    stream = open_file(path)
    return gzip.GzipFile(fileobj=stream) if path.endswith(".gz") else stream


def _record_id(path: str, number: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path.rpartition("/")[2]}#{number}')}>"


def index_arc(files: DataFrame) -> DataFrame:
    """What each record of the ARC files in column ``path`` holds, version blocks left out.

    Returns path, number (place in the file), record_id, url, stamp, http_head, payload_bytes
    and payload_digest (SHA-256 in hexadecimal digits).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for b in batches for p in b["path"].to_pylist()):
            rows = []
            for number, record in enumerate(read_arc(_open(path))):
                if record.fields["url"].startswith("filedesc://"):
                    continue
                payload = memoryview(record.block)[record.head_size :]
                rows.append(
                    {
                        "path": path, "number": number, "record_id": _record_id(path, number), "url": record.fields["url"], "stamp": record.fields["archive-date"],
                        "http_head": record.block[: record.head_size].decode("utf-8", "replace"), "payload_bytes": len(payload), "payload_digest": hashlib.sha256(payload).hexdigest(),
                    }
                )
                if len(rows) == 10_000:
                    yield pa.RecordBatch.from_pylist(rows)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    schema = "path string, number long, record_id string, url string, stamp string, http_head string, payload_bytes long, payload_digest string"
    return one_task_each(files.select("path")).mapInArrow(run, schema)


def arc_to_warc(files: DataFrame, target: str, first: Column | None = None, least_bytes: int = 100) -> DataFrame:
    """Convert the ARC files in column ``path`` to WARC files under ``target``.

    Of records with equal payloads of at least ``least_bytes`` bytes, the one with the smallest
    ``first`` (a column over ``index_arc``'s; by default the earliest) becomes the response and
    the others revisits of it. Returns the stored manifest: path and records of each file.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plans = (row for batch in batches for row in batch.to_pylist())
        for path, rows in groupby(plans, key=lambda row: row["path"]):
            name = path.rpartition("/")[2].removesuffix(".gz").removesuffix(".arc")
            out_path, written = f"{target}/data/{name}.warc.gz", 0
            with create(out_path) as out:
                source = enumerate(read_arc(_open(path)))
                for row in rows:
                    for number, record in source:
                        if record.fields["url"].startswith("filedesc://"):
                            about = {"WARC-Type": "warcinfo", "WARC-Record-ID": _record_id(path, number), "WARC-Date": warc_date(record.fields["archive-date"]), "WARC-Filename": f"{name}.warc.gz"}
                            out.write(warc_record(about | {"Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n"))
                        if number == row["number"]:
                            break
                    http, revisit = record.head_size > 0, row["original"] is not None
                    headers = {
                        "WARC-Type": "revisit" if revisit else "response" if http else "resource",
                        "WARC-Record-ID": row["record_id"],
                        "WARC-Date": warc_date(record.fields["archive-date"]),
                        "WARC-Target-URI": record.fields["url"],
                        "WARC-IP-Address": record.fields["ip-address"],
                        "WARC-Payload-Digest": f"sha256:{row['payload_digest']}",
                        "Payload-Length": str(row["payload_bytes"]),
                        "Content-Type": "application/http;msgtype=response" if http else record.fields["content-type"],
                        "WARC-Profile": REVISIT_PROFILE if revisit else None,
                        "WARC-Refers-To": row["original"],
                        "WARC-Refers-To-Target-URI": row["original_url"],
                    }
                    out.write(warc_record(headers, record.block[: record.head_size] if revisit else record.block))
                    written += 1
            yield pa.RecordBatch.from_pylist([{"path": out_path, "records": written}])

    spark = files.sparkSession
    index = materialize(index_arc(files).withColumn("first", F.struct("stamp", "path", "number") if first is None else first), spark, "arc_index")
    chosen = F.min(F.struct("first", "path", "number", "record_id", "url")).alias("kept")
    kept = index.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest").agg(chosen, F.count("*").alias("copies")).where("copies > 1")
    plans = index.join(kept, "payload_digest", "left").withColumn("again", F.col("kept.record_id") != F.col("record_id"))
    plans = plans.select("path", "number", "record_id", "payload_bytes", "payload_digest", *[F.when(F.col("again"), F.col(f"kept.{a}")).alias(b) for a, b in (("record_id", "original"), ("url", "original_url"))])
    dealt = plans.repartition("path").sortWithinPartitions("path", "number")
    dealt.mapInArrow(run, "path string, records long").write.parquet(f"{target}/manifest")
    return spark.read.parquet(f"{target}/manifest")


def warc_records(files: DataFrame) -> DataFrame:
    """Records of the WARC files in column ``path``, warcinfo left out.

    Returns record_id, record_type, url, http_head, payload_bytes, payload_digest and refers_to
    (the record_id of a revisit's original). Length and digest of stored payloads are computed
    from their bytes, those of revisits are as declared.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for b in batches for p in b["path"].to_pylist()):
            rows = []
            for headers, block in read_warc(_open(path)):
                kind = headers["warc-type"]
                if kind == "warcinfo":
                    continue
                size = block.find(b"\r\n\r\n") + 4 if headers["content-type"].startswith("application/http") else 0
                payload = memoryview(block)[size:]
                stored = kind != "revisit"
                rows.append(
                    {
                        "record_id": headers["warc-record-id"], "record_type": kind, "url": headers["warc-target-uri"], "http_head": block[:size].decode("utf-8", "replace"),
                        "payload_bytes": len(payload) if stored else int(headers["payload-length"]),
                        "payload_digest": hashlib.sha256(payload).hexdigest() if stored else headers["warc-payload-digest"].partition(":")[2],
                        "refers_to": headers.get("warc-refers-to"),
                    }
                )
                if len(rows) == 10_000:
                    yield pa.RecordBatch.from_pylist(rows, schema=_WARC_ROWS)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=_WARC_ROWS)

    schema = "record_id string, record_type string, url string, http_head string, payload_bytes long, payload_digest string, refers_to string"
    return one_task_each(files.select("path")).mapInArrow(run, schema)


_TEXTS = ("record_id", "record_type", "url", "http_head", "payload_digest", "refers_to")
_WARC_ROWS = pa.schema([(c, pa.string() if c in _TEXTS else pa.int64()) for c in ("record_id", "record_type", "url", "http_head", "payload_bytes", "payload_digest", "refers_to")])
