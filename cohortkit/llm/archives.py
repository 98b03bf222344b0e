"""Conversion of legacy ARC web archives to WARC, and reading WARC archives.

An ARC file opens with a version block whose second line gives the version and
whose third names the fields of every record's header line. Each record is
such a line and then as many bytes as its last field declares. Records become
rows; equal payloads are found by their digests, and Spark's own text writer
stores the WARC records, so archives can lie in any file system that Spark
writes to.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.tables import saved

#: Header fields by ARC version, as they stand in a record's line.
FIELDS = {
    1: ("url", "ip", "date", "type", "length"),
    2: ("url", "ip", "date", "type", "result", "checksum", "location", "offset", "file", "length"),
}
ARC_RECORDS = (
    "archive string, position long, record_id string, url string, ip string, date string, "
    "http_header binary, payload binary, payload_bytes long, payload_digest string"
)
WARC_RECORDS = (
    "archive string, position long, record_id string, record_type string, url string, date string, refers_to string, "
    "http_header binary, payload binary, payload_bytes long, payload_digest string"
)
#: Records in one WARC file, at most.
FILE_RECORDS = 1000


def digest(payload: bytes) -> str:
    """The SHA-1 of a payload in base 32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def arc_records(data: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Position, header fields and content of each record of an ARC file, plain or compressed.

    Reading ends at a header line that doesn't fit the version or declares
    more bytes than follow, such as in a file that was cut off.
    """
    if data[:2] == b"\x1f\x8b":
        data = gzip.decompress(data)
    line, _, _ = data.partition(b"\n")
    length = line.rpartition(b" ")[2]
    if not line.startswith(b"filedesc:") or not length.isdigit():
        return
    at = len(line) + 1 + int(length)
    version = data[len(line) + 1 : at].split(b" ", 1)[0]
    names = FIELDS.get(int(version)) if version.isdigit() else None
    while names and at < len(data):
        if data[at : at + 1] in (b"\n", b"\r"):
            at += 1
            continue
        end = data.find(b"\n", at)
        # A URL may hold spaces, so fields are counted from the end.
        fields = data[at:end].decode("utf-8", "replace").rstrip("\r").rsplit(" ", len(names) - 1)
        if end < 0 or len(fields) != len(names) or not fields[-1].isdigit():
            return
        content = data[end + 1 : end + 1 + int(fields[-1])]
        if len(content) < int(fields[-1]):
            return
        yield at, dict(zip(names, fields, strict=True)), content
        at = end + 1 + len(content)


def warc_date(arc_date: str) -> str:
    """An ARC date of 14 digits (12 in old archives) as WARC writes it; the epoch if it is none."""
    try:
        when = datetime.strptime(arc_date[:14].ljust(14, "0"), "%Y%m%d%H%M%S")
    except ValueError:
        when = datetime(1970, 1, 1)
    return when.strftime("%Y-%m-%dT%H:%M:%SZ")


def split_http(content: bytes) -> tuple[bytes, bytes]:
    """The HTTP header with the empty line behind it, and the payload; content without a header is all payload."""
    end = content.find(b"\r\n\r\n")
    return (content[: end + 4], content[end + 4 :]) if content.startswith(b"HTTP/") and end >= 0 else (b"", content)


def read_arc(files: DataFrame) -> DataFrame:
    """The records of ARC files (path, content), with WARC identifiers, timestamps and digests.

    An identifier follows from the file's path and the record's position, so
    converting a file again gives the same identifiers. A null, empty or
    foreign file has no records.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [("archive", pa.string()), ("position", pa.int64())]
            + [(name, pa.string()) for name in ("record_id", "url", "ip", "date")]
            + [("http_header", pa.binary()), ("payload", pa.binary())]
            + [("payload_bytes", pa.int64()), ("payload_digest", pa.string())]
        )
        for batch in batches:
            for path, data in zip(batch.column("path"), batch.column("content"), strict=True):
                path, rows = path.as_py() or "", []
                for position, fields, content in arc_records(data.as_py() or b""):
                    header, payload = split_http(content)
                    name = uuid.uuid5(uuid.NAMESPACE_URL, f"{path}#{position}")
                    rows.append(
                        (path, position, f"<urn:uuid:{name}>", fields["url"], fields["ip"], warc_date(fields["date"]))
                        + (header, payload, len(payload), digest(payload))
                    )
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema
                    )

    return files.select("path", "content").mapInArrow(parse, ARC_RECORDS)


def with_revisits(records: DataFrame, order: Column, min_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: null for the first record by ``order`` of those with equal payloads, else that record's id.

    Payloads shorter than ``min_bytes`` all stand for themselves. ``records``
    is computed twice, first without its payloads, and must give the same
    identifiers each time. A digest that most records share is summed up
    before the shuffle.
    """
    keys = records.where(F.col("payload_bytes") >= min_bytes)
    keys = saved(keys.select("record_id", "payload_digest", order.alias("order")), "payload-keys")
    first = keys.groupBy("payload_digest").agg(
        F.min(F.struct("order", "record_id")).alias("first"), F.count("*").alias("records")
    )
    repeated = saved(first.where("records > 1").select("payload_digest", "first.record_id"), "repeated-payloads")
    revisits = keys.join(repeated.withColumnRenamed("record_id", "refers_to"), "payload_digest").where(
        "record_id <> refers_to"
    )
    return records.join(revisits.select("record_id", "refers_to"), "record_id", "left")


def warc_record() -> Column:
    """One record of a table from ``with_revisits`` in WARC 1.1 form, without the two empty lines behind it.

    A revisit holds the HTTP header of its own and the full payload's digest,
    but not the payload.
    """
    revisit = F.col("refers_to").isNotNull()
    block = F.concat(F.col("http_header"), F.when(revisit, F.lit(b"")).otherwise(F.col("payload")))
    kind = F.when(F.length("http_header") > 0, "application/http; msgtype=response").otherwise("text/html")
    lines = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), F.col("record_id")),
        F.concat(F.lit("WARC-Date: "), F.col("date")),
        F.concat(F.lit("WARC-Target-URI: "), F.col("url")),
        F.concat(F.lit("WARC-IP-Address: "), F.nullif(F.col("ip"), F.lit("0.0.0.0"))),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("payload_digest")),
        F.concat(F.lit("X-Payload-Length: "), F.col("payload_bytes")),
        F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.concat(F.lit("WARC-Refers-To: "), F.col("refers_to")),
        F.concat(F.lit("Content-Type: "), kind),
        F.concat(F.lit("Content-Length: "), F.length(block)),
        F.lit("\r\n"),
    )
    return F.concat(lines.cast("binary"), block)


def write_warc(records: DataFrame, folder: str, file_records: int = FILE_RECORDS) -> None:
    """Write records (from ``with_revisits``) as compressed WARC files into a new folder."""
    # The writer puts bytes out as they are, whatever their encoding.
    rows = records.select(warc_record().cast("string").alias("value"))
    rows.write.option("maxRecordsPerFile", file_records).text(folder, compression="gzip", lineSep="\r\n\r\n")


def warc_records(data: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Position, header fields (names in lower case) and block of each record of a WARC file, plain or compressed."""
    if data[:2] == b"\x1f\x8b":
        data = gzip.decompress(data)
    at = 0
    while (at := data.find(b"WARC/", at)) >= 0:
        end = data.find(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {name.lower(): value for name, _, value in (re.sub(r"\s*:\s*", ":", x, count=1).partition(":") for x in lines)}
        length = fields.get("content-length", "")
        if end < 0 or not length.isdigit():
            return
        yield at, fields, data[end + 4 : end + 4 + int(length)]
        at = end + 4 + int(length)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """The response and revisit records of all WARC files in a folder.

    ``payload_bytes`` and ``payload_digest`` are those of the full payload. They
    are computed from it, so they show if it was damaged; only a revisit, whose
    own ``payload`` is empty, takes them from its header.
    """
    files = spark.read.format("binaryFile").load(folder).select("path", "content")

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("record_id", "record_type", "url", "date", "refers_to")
        schema = pa.schema(
            [("archive", pa.string()), ("position", pa.int64())]
            + [(name, pa.string()) for name in names]
            + [("http_header", pa.binary()), ("payload", pa.binary())]
            + [("payload_bytes", pa.int64()), ("payload_digest", pa.string())]
        )
        for batch in batches:
            for path, data in zip(batch.column("path"), batch.column("content"), strict=True):
                rows = []
                for position, fields, block in warc_records(data.as_py()):
                    header, payload = split_http(block)
                    known = digest(payload), len(payload)
                    if fields.get("warc-type") == "revisit":  # the payload is in another record
                        known = fields.get("warc-payload-digest", "").removeprefix("sha1:"), int(fields.get("x-payload-length", 0))
                    rows.append(
                        (path.as_py(), position)
                        + tuple(fields.get(f"warc-{n}") for n in ("record-id", "type", "target-uri", "date", "refers-to"))
                        + (header, payload, known[1], known[0])
                    )
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema
                    )

    return files.mapInArrow(parse, WARC_RECORDS)


def convert(files: DataFrame, folder: str, order: Column | None = None, min_bytes: int = 0) -> DataFrame:
    """Convert ARC files (path, content) to WARC files in a new folder, and return the records read back from it.

    ``order`` is an expression over the records of ``read_arc`` that says which
    of several equal payloads is kept; by default the first by date, then by
    identifier. Files without a record leave no trace; no files give no rows.
    """
    records = read_arc(files)
    write_warc(with_revisits(records, order if order is not None else F.col("date"), min_bytes), folder)
    return read_warc(files.sparkSession, folder)
