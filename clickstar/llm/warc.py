"""Writing web archives with revisit records, and reading them back even when damaged.

Archives are plain WARC 1.1 files. The reader checks every record; where a
check fails it searches for the next version line or gzip member, goes on from
there and reports the bytes it left out as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import logging
import re
import zlib
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.session import materialize, materialize_at, read_table, scratch_path

log = logging.getLogger(__name__)

END = "\r\n\r\n"
# Keep one archive small enough to be read by one task.
RECORDS_PER_FILE = 4096
FILE_BYTES = 1 << 28
UNPACK_BYTES = 1 << 16
GZIP = b"\x1f\x8b\x08"
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_START = re.compile(_VERSION.pattern + b"|" + re.escape(GZIP))

RECORD_SCHEMA = (
    "file string, start long, end long, problem string, record_type string, record_id string, refers_to string, "
    "target_uri string, payload_digest string, payload_bytes long, payload binary"
)
_ARROW_TYPES = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
_ARROW_SCHEMA = pa.schema([(n, _ARROW_TYPES[t]) for n, t in (field.split() for field in RECORD_SCHEMA.split(", "))])


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base 32, the usual digest notation of web archives."""
    digest = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(digest, 1 + i, 5), 16, 32), 4, "0") for i in range(0, 40, 5)]
    return F.translate(F.upper(F.concat(*groups)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def archive_records(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """One WARC record per page, as text in ``record``.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes the one
    with the largest ``page_id`` is stored whole; the others become revisit
    records that refer to it. A null ``html`` is an empty payload, a null ``url``
    an empty target.
    """
    rows = pages.select(
        "page_id",
        F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "").alias("url"),
        F.coalesce("html", F.lit("")).alias("html"),
    ).withColumns({"digest": base32_sha1(F.col("html").cast("binary")), "bytes": F.octet_length("html")})
    latest = (
        rows.where(F.col("bytes") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .drop("n")
    )
    # Stored, so that Spark knows how small the table is and need not shuffle the texts.
    rows = rows.join(materialize(latest, "repeated-payloads"), "digest", "left")
    revisit = F.col("original") != F.col("page_id")
    revisit = F.coalesce(revisit, F.lit(False)) & (F.col("bytes") >= min_revisit_bytes)
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("bytes").cast("string"),
        F.lit(END),
    )
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "),
        _record_id(F.col("page_id")),
        F.lit("\r\nWARC-Date: 1970-01-01T00:00:00Z\r\nWARC-Target-URI: "),
        F.col("url"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"),
        F.col("digest"),
        F.when(
            revisit,
            F.concat(
                F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                F.lit("\r\nWARC-Refers-To: "),
                _record_id(F.col("original")),
            ),
        ).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"),
        F.lit(END),
    )
    return rows.select(F.concat(head, block).alias("record"))


def write_archives(
    records: DataFrame, path: str, records_per_file: int = RECORDS_PER_FILE, file_bytes: int = FILE_BYTES
) -> None:
    """Write the records as uncompressed WARC files under ``path``.

    A file has at most ``records_per_file`` records and, unless a single record is
    longer, ``file_bytes`` bytes. Records too long for that many in a file go to
    files of their own, with fewer records in each.
    """
    size = F.octet_length("record")
    longest = records.agg(F.max(size)).first()[0] or 0

    def write(part: DataFrame, records_in_file: int) -> None:
        part.write.mode("append").option("lineSep", END).option("maxRecordsPerFile", records_in_file).text(path)

    limit = file_bytes // records_per_file
    write(records.where(size <= limit), records_per_file)
    while longest > limit:
        shorter, limit = limit, 16 * max(limit, 1)
        write(records.where((size > shorter) & (size <= limit)), max(1, file_bytes // limit))


def _member(data: memoryview, start: int) -> tuple[bytes, int, str | None]:
    """What can be unpacked of the gzip member at ``start``, where it ends, and the damage if there is any."""
    unpack, parts, at = zlib.decompressobj(wbits=31), [], start
    while not unpack.eof and at < len(data):
        before = unpack.copy()
        try:
            parts.append(unpack.decompress(data[at : at + UNPACK_BYTES]))
        except zlib.error as error:
            try:
                for i in range(at, len(data)):
                    parts.append(before.decompress(data[i : i + 1]))
            except zlib.error:
                pass
            return b"".join(parts), at, str(error)
        at = min(at + UNPACK_BYTES, len(data))
    return b"".join(parts), at - len(unpack.unused_data), None if unpack.eof else "gzip member is cut short"


def _in_member(content: bytes, place: dict) -> Iterator[dict]:
    """Records and gaps in an unpacked member; ``place`` has its file and offsets."""
    at, problem = 0, None
    while at < len(content):
        try:
            record, end = _record(content, at, place["file"])
        except ValueError as error:
            problem = problem or str(error)
            later = _VERSION.search(content, at + 1)
            end = later.start() if later else len(content)
        else:
            if problem:
                yield place | {"problem": problem}
                problem = None
            yield record | place
        at = end
    if problem:
        yield place | {"problem": problem}


def _record(data: bytes, start: int, file: str) -> tuple[dict, int]:
    """The record at ``start`` and where it ends; raises ``ValueError`` when a check fails."""
    head_end = data.find(b"\r\n\r\n", start)
    if not data.startswith((b"WARC/1.0\r\n", b"WARC/1.1\r\n"), start) or head_end < 0:
        raise ValueError("no record header")
    if _VERSION.search(data, start + 1, head_end):
        raise ValueError("record header is cut short")
    lines = data[start:head_end].decode("utf-8", "replace").split("\r\n")[1:]
    head = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    length = head.get("content-length", "")
    if not (length.isascii() and length.isdigit()):
        raise ValueError("no content length")
    body, end = head_end + 4, head_end + 4 + int(length)
    if data[end : end + 4] != b"\r\n\r\n":
        raise ValueError("record does not end where its length says")
    block = data[body:end]
    payload, size = block, len(block)
    if head.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        told = re.search(rb"(?im)^content-length:\s*([0-9]+)", http)
        size = int(told[1]) if told else len(payload)
    digest = head.get("warc-payload-digest", "").removeprefix("sha1:")
    kind = head.get("warc-type", "")
    if kind != "revisit":
        size = len(payload)
        found = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if digest and digest != found:
            raise ValueError("payload does not match its digest")
        digest = found
    return {
        "file": file, "start": start, "end": end + 4, "record_type": kind, "record_id": head.get("warc-record-id"),
        "refers_to": head.get("warc-refers-to"), "target_uri": head.get("warc-target-uri"), "payload_digest": digest,
        "payload_bytes": size, "payload": None if kind == "revisit" else payload,
    }, end + 4


def salvage(data: bytes, file: str = "") -> Iterator[dict]:
    """Every readable record of an archive in order, and a row with ``problem`` for each gap between them.

    ``start`` and ``end`` are byte offsets in the file; for records in gzip
    members they are those of the member.
    """
    at = 0
    gap: tuple[int, str] | None = None
    view = memoryview(data)
    while at < len(data):
        found: list[dict] = []
        try:
            if data.startswith(GZIP, at):
                content, end, damage = _member(view, at)
                if damage:
                    later = _START.search(data, at + 1)
                    end = later.start() if later else len(data)
                found = list(_in_member(content, {"file": file, "start": at, "end": end}))
                if damage:
                    while found and found[-1].get("problem"):
                        found.pop()
                    found.append({"file": file, "start": at, "end": end, "problem": damage})
                if found and all(r.get("problem") for r in found):
                    gap = gap or (at, found[0]["problem"])
                    at = end
                    continue
            else:
                record, end = _record(data, at, file)
                found.append(record)
        except ValueError as error:
            gap = gap or (at, str(error))
            later = _START.search(data, at + 1)
            end = later.start() if later else len(data)
        else:
            if gap:
                yield {"file": file, "start": gap[0], "end": at, "problem": gap[1]}
                gap = None
        yield from found
        at = end
    if gap:
        yield {"file": file, "start": gap[0], "end": len(data), "problem": gap[1]}


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records and gaps of all WARC files under ``path``; gaps are the rows whose ``problem`` is not null.

    One task reads one file whole, so files should stay well below an
    executor's memory, as those of :func:`write_archives` do. ``payloads=False``
    leaves out the payload bytes after checking them.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["path"], batch["content"], strict=True):
                rows = salvage(content.as_py(), file.as_py())
                while part := list(islice(rows, 256)):
                    yield pa.RecordBatch.from_pylist(
                        part if payloads else [row | {"payload": None} for row in part], schema=_ARROW_SCHEMA
                    )

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(read, RECORD_SCHEMA)


def archive_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page, read the archives back and list what each record holds; gaps are stored and logged."""
    path = scratch_path(spark, "warc")
    write_archives(archive_records(read_table(spark, sf_dir, "pages")), path)
    found, stored = materialize_at(read_archives(spark, path, payloads=False).drop("payload"), "warc-records")
    gaps = found.where("problem is not null").agg(F.count(F.lit(1)), F.sum(F.col("end") - F.col("start"))).first()
    if gaps[0]:
        log.warning("%d gaps of %d bytes in the archives under %s are listed in %s", *gaps, path, stored)

    def page(column: str) -> Column:
        return F.regexp_extract(column, "<urn:page:(-?[0-9]+)>", 1).cast("long")

    return found.where("problem is null").select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to"),
    )
