"""WARC archives: a writer with revisit records, and a reader that salvages damaged files.

The writer makes one record for each page.  Pages with equal payloads are stored
once; the others become revisit records that refer to it.  Every record is a gzip
member of its own, and Spark's text writer joins the members into files, so the
archives go to any file system that Spark reaches.

The reader checks each record's compression, lengths and digest.  Where a check
fails it searches for the next gzip member or ``WARC/`` version line that holds a
valid record, goes on from there, and reports the bytes in between as a gap.
Compressed and plain records may be mixed; zero bytes between them are padding.

Defined cases: a null html is an empty payload.  Payloads under ``least_bytes`` are
always stored in full.  A null page id never becomes the record that others
refer to while another has one.  Rows that repeat the id of the stored page
are stored too.  A missing url becomes the record's own id.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.session import checkpoint_dir

GZIP, VERSION = b"\x1f\x8b\x08", b"WARC/1."
STEP = 1 << 16
RECORDS = (
    "archive string, offset long, length long, error string, record_type string, record_id string, "
    "target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"
)


def page_urn(page_id: int | None) -> str:
    return f"urn:page:{'' if page_id is None else page_id}"


def make_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record: the page's HTTP response, or only its head for a page stored elsewhere."""
    revisit = refers_to is not None
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block += b"" if revisit else payload
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{page_urn(page_id)}>",
        "WARC-Date": date,
        "WARC-Target-URI": "".join((url or "").split()) or page_urn(page_id),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if revisit:
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        head["WARC-Refers-To"] = f"<{page_urn(refers_to)}>"
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def gzip_member(record: bytes) -> bytes:
    """The record as gzip member, ready to be followed by one zero byte.

    A member ends with its size, whose last byte is zero below 16 MB; that byte is
    left to the file's separator.  After a larger member the separator is padding.
    """
    coder = zlib.compressobj(6, zlib.DEFLATED, 31)
    member = coder.compress(record) + coder.flush()
    return member[:-1] if member.endswith(b"\0") else member


def with_first_copies(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Pages with ``digest``, and in ``refers_to`` the smallest page id with the same payload, if another's."""
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.sha2("html", 256))
    # Only payloads that repeat matter, and each is one row here however often it occurs.
    shared = pages.where(F.octet_length("html") >= least_bytes).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")
    ).where("n > 1").select("digest", "first")
    return pages.join(shared, "digest", "left").withColumn(
        "refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    )


def write_archives(
    pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", least_bytes: int = 100,
    archive_bytes: int = 1 << 28,
) -> None:
    """Write (page_id, url, html) as gzipped WARC files into the new folder ``path``.

    An archive is closed once it has ``archive_bytes``, so a single larger record makes a larger one.
    """

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive = size = 0
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                columns = batch.slice(start, 256).to_pydict()
                members = [
                    gzip_member(make_record(page, url, html.encode(), digest, refers_to, date))
                    for page, url, html, digest, refers_to in zip(*columns.values())
                ]
                numbers = []
                for member in members:
                    if size and size + len(member) > archive_bytes:
                        archive, size = archive + 1, 0
                    size += len(member) + 1
                    numbers.append(archive)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(numbers, pa.int32()), pa.array(members, pa.binary())], names=["archive", "value"]
                )

    rows = with_first_copies(pages, least_bytes).select("page_id", "url", "html", "digest", "refers_to")
    members = rows.mapInArrow(records, "archive int, value binary").select("archive", F.col("value").cast("string"))
    members.write.partitionBy("archive").option("lineSep", "\0").text(path)


def take_member(content: memoryview, at: int) -> tuple[bytes, int]:
    """(decompressed bytes, end) of the gzip member at ``at``."""
    reader, out = zlib.decompressobj(31), []
    while not reader.eof:
        if at >= len(content):
            raise ValueError("cut off")
        out.append(reader.decompress(content[at : at + STEP]))
        at += min(STEP, len(content) - at)
    return b"".join(out), at - len(reader.unused_data)


def parse_record(content: bytes | memoryview, at: int, whole: bool) -> tuple[dict[str, str], bytes, int]:
    """(head, block, end) of the plain record at ``at``; raises ValueError if any check fails."""
    if bytes(content[at : at + len(VERSION)]) != VERSION:
        raise ValueError("no record head")
    size = 1 << 12
    while (end_of_head := bytes(content[at : at + size]).find(b"\r\n\r\n")) < 0:
        if at + size >= len(content):
            raise ValueError("no record head")
        size *= 2
    lines = bytes(content[at : at + end_of_head]).decode("utf-8", "replace").split("\r\n")[1:]
    head = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    if not head.get("content-length", "").isdigit():
        raise ValueError("no content length")
    start = at + end_of_head + 4
    end = start + int(head["content-length"])
    if bytes(content[end : end + 4]) != b"\r\n\r\n" or whole and end + 4 != len(content):
        raise ValueError("wrong length")
    block = bytes(content[start:end])
    digest = head.get("warc-block-digest", "")
    if digest.startswith("sha256:") and digest[7:] != hashlib.sha256(block).hexdigest():
        raise ValueError("wrong digest")
    return head, block, end + 4


def salvage(content: memoryview) -> Iterator[tuple[int, int, str | None, dict[str, str], bytes]]:
    """(offset, length, error, head, block) of every valid record and of every gap between them."""
    data, at, gap, error = content.obj if isinstance(content.obj, bytes) else bytes(content), 0, None, ""
    following = {GZIP: -1, VERSION: -1}
    while at < len(data):
        if data[at] == 0 and gap is None:
            at += 1
            continue
        try:
            if data.startswith(GZIP, at):
                record, end = take_member(content, at)
                head, block, _ = parse_record(record, 0, True)
            else:
                head, block, end = parse_record(content, at, False)
        except (ValueError, zlib.error) as problem:
            if gap is None:
                gap, error = at, str(problem)
            for mark, found in following.items():
                if found <= at:
                    found = data.find(mark, at + 1)
                    following[mark] = len(data) if found < 0 else found
            at = min(following.values())
            continue
        if gap is not None:
            yield gap, at - gap, error, {}, b""
            gap = None
        yield at, end - at, None, head, block
        at = end
    if gap is not None:
        yield gap, len(data) - gap, error, {}, b""


def describe(archive: str, found: tuple, with_payload: bool) -> tuple:
    offset, length, error, head, block = found
    if error is not None:
        return archive, offset, length, error, *[None] * 7
    http, _, payload = block.partition(b"\r\n\r\n")
    kind, digest = head.get("warc-type"), head.get("warc-payload-digest", "").removeprefix("sha256:") or None
    size = len(payload)
    if kind == "revisit":
        sizes = [x.split(b":")[1] for x in http.lower().split(b"\r\n") if x.startswith(b"content-length:")]
        size, payload = int(sizes[0]) if sizes else None, None
    else:
        digest = hashlib.sha256(payload).hexdigest()
    strip = lambda name: head[name].strip("<>") if name in head else None
    return (
        archive, offset, length, None, kind, strip("warc-record-id"), head.get("warc-target-uri"),
        strip("warc-refers-to"), digest, size, payload if with_payload else None,
    )


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row for each record of the WARC files in ``path``, and one with an ``error`` for each gap."""
    names = [part.split()[0] for part in RECORDS.split(", ")]

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            (name, {"long": pa.int64(), "binary": pa.binary(), "string": pa.string()}[part.split()[1]])
            for name, part in zip(names, RECORDS.split(", "))
        ])
        for batch in batches:
            for archive, content in zip(batch.column(0), batch.column(1)):
                rows: list[tuple] = []
                for found in salvage(memoryview(content.as_py())):
                    rows.append(describe(archive.as_py(), found, with_payload))
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema
                        )
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema
                    )

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").option("recursiveFileLookup", True).load(path)
    return files.select("path", "content").mapInArrow(records, RECORDS)


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages into WARC archives, read them back, and describe each page's record.

    The archives are new, so a gap in them is an error.
    """
    path = f"{checkpoint_dir(spark)}/archives-{uuid.uuid4().hex}"
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    number = lambda name: F.nullif(F.regexp_replace(name, "^urn:page:", ""), F.lit("")).cast("long")
    damaged = F.raise_error(F.concat(F.lit("damaged archive "), "archive", F.lit(": "), "error")).cast("long")
    return read_archives(spark, path, with_payload=False).select(
        F.when(F.col("error").isNull(), number("record_id")).otherwise(damaged).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"),
    )
