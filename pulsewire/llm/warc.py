"""WARC archives: writing pages as gzip members, and reading archives in parallel by byte range.

Every record is a gzip member of its own.  A reading task gets a byte range of a file, looks
for the gzip magic, accepts a member only if it unpacks to a WARC header, and owns the records
that start inside its range, so a large archive is read by many tasks without an index.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewire.catalog import work_dir
from pulsewire.llm.tables import read, sized, written

#: Payloads below this size are stored again rather than referred to.
REVISIT_BYTES = 1000
RANGE_BYTES = 32 << 20
_MAGIC = b"\x1f\x8b\x08"
_READ_BYTES = 1 << 20
_EMPTY_MEMBER = gzip.compress(b"", mtime=0)
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def with_revisits(pages: DataFrame, id_col: str, payload_col: str, smallest: int = REVISIT_BYTES) -> DataFrame:
    """Adds ``refers_to``: the largest id with the same payload, for rows that can refer to it.

    Null where a row is that record itself, or its payload is null or has fewer than
    ``smallest`` bytes.  Only digests are shuffled, and copies are counted before the shuffle.
    """
    digests = written(
        pages.select(F.col(id_col).alias("__id"), F.col(payload_col).alias("__p")).where(F.octet_length("__p") >= smallest)
        .select("__id", F.unhex(F.sha1("__p")).alias("digest"), F.octet_length("__p").alias("size")), "payload-digests")
    latest = digests.groupBy("digest", "size").agg(F.max("__id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    links = digests.join(latest, ["digest", "size"]).where("__id < refers_to").select("__id", "refers_to").distinct().checkpoint()
    return pages.join(sized(links), F.col(id_col) == F.col("__id"), "left").drop("__id")


def _line(name: str, value: str | None) -> str:
    return "" if value is None else f"{name}: {''.join(c if c >= ' ' else '%%%02X' % ord(c) for c in value)}\r\n"


def build_member(record_id: str, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One record as a gzip member that ends in a zero byte."""
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = "WARC/1.1\r\n" + _line("WARC-Type", "response" if refers_to is None else "revisit") + _line("WARC-Record-ID", f"<{record_id}>")
    head += _line("WARC-Date", date) + _line("WARC-Target-URI", uri) + _line("WARC-Payload-Digest", digest)
    if refers_to is not None:
        head += _line("WARC-Refers-To", f"<{refers_to}>") + _line("WARC-Profile", _PROFILE)
    head += _line("Content-Type", "application/http; msgtype=response") + _line("Content-Length", str(len(block)))
    member = gzip.compress(head.encode() + b"\r\n" + block + b"\r\n\r\n", 6, mtime=0)
    # The last byte is the top byte of the record's size: zero below 16 MB.
    return member if member[-1] == 0 else member + _EMPTY_MEMBER


def write_archives(records: DataFrame, path: str, date: str) -> None:
    """Write ``record_id``, ``uri``, ``payload`` (binary) and ``refers_to`` as archives under ``path``.

    Spark's text writer commits the files, so a repeated task leaves no partial archive.
    Members end in a zero byte; that byte is written as the line separator.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                rows = batch.slice(start, 64).to_pylist()
                members = [build_member(r["record_id"], r["uri"], r["payload"] or b"", r["refers_to"], date)[:-1] for r in rows]
                yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["member"])

    members = records.select("record_id", "uri", F.col("payload").cast("binary").alias("payload"), "refers_to").mapInArrow(run, "member binary")
    members.select(F.col("member").cast("string")).write.option("lineSep", "\x00").option("compression", "none").text(path)


class _Range:
    """A file read forward in blocks, keeping what has not been passed yet."""

    def __init__(self, source, position: int):
        self.source, self.position, self.held = source, position, b""
        source.seek(position)

    def more(self) -> bool:
        block = self.source.read(_READ_BYTES)
        self.held += block
        return bool(block)

    def skip(self, count: int) -> None:
        self.held = self.held[count:]
        self.position += count


def _member(at: _Range) -> tuple[bytes, int] | None:
    """The WARC record in the gzip member that starts here and its packed size, or None."""
    unpack, parts, used, known = zlib.decompressobj(31), [], 0, False
    while not unpack.eof:
        if used == len(at.held) and not at.more():
            return None
        try:
            parts.append(unpack.decompress(at.held[used:]))
        except zlib.error:
            return None
        used = len(at.held) - len(unpack.unused_data)
        if not known and sum(map(len, parts)) >= 5:
            if not b"".join(parts).startswith(b"WARC/"):
                return None
            known = True
    return (b"".join(parts), used) if known else None


def _headers(block: bytes) -> tuple[dict[str, str], bytes]:
    head, _, rest = block.partition(b"\r\n\r\n")
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}, rest


def _hex_digest(value: str | None) -> str | None:
    digest = (value or "").partition(":")[2]
    if len(digest) == 32:
        return base64.b32decode(digest.upper()).hex()
    return digest.lower() or None


def parse_record(record: bytes) -> dict:
    """The fields of one unpacked record; a revisit has no payload but its size and digest."""
    head, rest = _headers(record)
    block = rest[: int(head.get("content-length") or 0)]
    payload, size, kind = block, len(block), head.get("warc-type")
    if head.get("content-type", "").startswith("application/http"):
        http, payload = _headers(block)
        size = len(payload)
        if kind == "revisit":
            size = int(http["content-length"]) if http.get("content-length", "").isdigit() else None
    stored = kind != "revisit"
    return {
        "record_id": head.get("warc-record-id", "").strip("<>") or None, "record_type": kind, "uri": head.get("warc-target-uri"),
        "date": head.get("warc-date"), "refers_to": head.get("warc-refers-to", "").strip("<>") or None,
        "payload": payload if stored else None, "payload_bytes": size,
        "payload_digest": hashlib.sha1(payload).hexdigest() if stored else _hex_digest(head.get("warc-payload-digest")),
    }


def records_in_range(source, start: int, end: int) -> Iterator[dict]:
    """Records whose gzip member starts at a byte from ``start`` up to ``end``."""
    at = _Range(source, start)
    while at.position < end:
        found = at.held.find(_MAGIC)
        if found < 0:
            at.skip(max(0, len(at.held) - len(_MAGIC) + 1))
            if not at.more():
                return
            continue
        at.skip(found)
        if at.position >= end:
            return
        member = _member(at)
        if member is None:
            at.skip(1)
            continue
        yield {"offset": at.position, **parse_record(member[0])}
        at.skip(member[1])


_RECORD = pa.schema([
    ("path", pa.string()), ("offset", pa.int64()), ("record_id", pa.string()), ("record_type", pa.string()), ("uri", pa.string()), ("date", pa.string()),
    ("refers_to", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])


def read_archives(spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records of the gzip archives under ``path``, one row each, in tasks of ``range_bytes``.

    Bytes that belong to no WARC record are passed over; an empty folder gives no rows.
    Executors open the files with pyarrow, which reaches local and shared folders, HDFS and
    the common object stores.  A record whose payload is itself a WARC archive can also yield
    the records inside it if a range starts within that payload.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "length").where("length > 0")
    ranges = files.select("path", "length", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(range_bytes).cast("long"))).alias("start"))
    ranges = ranges.select("path", "start", F.least(F.col("start") + range_bytes, "length").alias("end")).checkpoint()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                system, name = pafs.FileSystem.from_uri(part["path"].replace("s3a://", "s3://"))
                with system.open_input_file(name) as source:
                    rows, held = [], 0
                    for record in records_in_range(source, part["start"], part["end"]):
                        rows.append({"path": part["path"], **record})
                        held += len(record["payload"] or b"")
                        if held > _READ_BYTES or len(rows) >= 1000:
                            yield pa.RecordBatch.from_pylist(rows, _RECORD)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, _RECORD)

    schema = ("path string, offset long, record_id string, record_type string, uri string, date string, refers_to string, "
              "payload binary, payload_bytes long, payload_digest string")
    return ranges.repartition(max(1, ranges.count()), "path", "start").mapInArrow(run, schema)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, later copies stored once, and report what the archives hold."""
    prefix = "urn:page:"
    pages = with_revisits(read(spark, folder, "pages").select("page_id", "url", F.col("html").cast("binary").alias("html")), "page_id", "html")
    path = work_dir(spark, "warc")
    write_archives(
        pages.select(
            F.concat(F.lit(prefix), F.col("page_id").cast("string")).alias("record_id"), F.col("url").alias("uri"),
            F.col("html").alias("payload"), F.concat(F.lit(prefix), F.col("refers_to").cast("string")).alias("refers_to")),
        path, "2026-01-01T00:00:00Z")
    number = {c: F.substring_index(c, ":", -1).cast(pages.schema["page_id"].dataType) for c in ("record_id", "refers_to")}
    return read_archives(spark, path).select(
        number["record_id"].alias("page_id"), "payload_bytes", "payload_digest", "record_type", number["refers_to"].alias("refers_to"))
