"""Conversion of legacy ARC archives to WARC.

An ARC file starts with a record that names its version, and with it the fields of every
header line; each record then declares its length. The converter reads records by these
rules and synthesises what WARC asks for: record ids, ISO timestamps, record types and
digests. Of records with equal payloads the first keeps the payload as a response, the
others become revisits that refer to it.

WARC files are written through Spark's text writer with the blank lines that end a record
as its line separator, so they can go to any store that Spark knows.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Fields of a header line by version of the ARC format.
ARC_FIELDS = {
    "1": ["url", "ip", "date", "type", "length"],
    "2": ["url", "ip", "date", "type", "status", "checksum", "location", "offset", "file", "length"],
}
END = b"\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
#: Records a file holds at most, so that each can be read back by one task.
FILE_RECORDS = 2000

RECORD = "record_id string, uri string, ip string, date string, head binary, payload binary, digest string, cut boolean"
#: Bytes of payload that readers pass on at once, about.
PASSED_BYTES = 16 << 20


def read_arc(name: str, content: bytes) -> Iterator[dict]:
    """The records of one ARC file, compressed or not, without its version record.

    A record cut off by the end of the file is given as far as it goes, with ``cut`` set. Blank lines between records are skipped.
    """
    if content[:2] == b"\x1f\x8b":
        content = gzip.decompress(content)
    at, fields = 0, ARC_FIELDS["1"]
    while at < len(content):
        end = content.find(b"\n", at)
        if end < 0:
            return
        line = content[at:end].decode("utf-8", "replace").strip()
        if not line:
            at = end + 1
            continue
        # The length is the last field in every version; a version record has the short form in both.
        values = line.split(" ")
        first = values[0].startswith("filedesc://")
        names = ARC_FIELDS["1"] if first else fields
        # Spaces inside a URL are a known fault of old crawlers: all fields after it count from the right.
        values = [" ".join(values[: len(values) - len(names) + 1]), *values[len(values) - len(names) + 1 :]]
        record = dict(zip(names, values, strict=True)) if len(values) == len(names) else {}
        if not record.get("length", "").isdigit():
            raise ValueError(f"{name}: no ARC header line at byte {at}: {line[:80]!r}")
        block = content[end + 1 : end + 1 + int(record["length"])]
        if first:
            fields = ARC_FIELDS.get(block.split(b" ", 1)[0].decode("ascii", "replace"), ARC_FIELDS["1"])
        else:
            yield record | {"block": block, "at": at, "cut": len(block) < int(record["length"])}
        at = end + 1 + int(record["length"])


def _warc_fields(name: str, record: dict) -> tuple:
    """What WARC needs of one ARC record."""
    block = record["block"]
    head, split, payload = block.partition(END) if block.startswith(b"HTTP/") else (b"", b"", block)
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    when = datetime.strptime(record["date"][:14].ljust(14, "0"), "%Y%m%d%H%M%S").strftime("%Y-%m-%dT%H:%M:%SZ") if record["date"][:8].isdigit() else "1970-01-01T00:00:00Z"
    identity = uuid.uuid5(uuid.NAMESPACE_URL, f"{name}#{record['at']}")
    return f"<urn:uuid:{identity}>", record["url"], record["ip"], when, head + split, payload, digest, record["cut"]


def arc_records(archives: DataFrame) -> DataFrame:
    """Every record of the ARC files in ``path``, ``content``, with WARC identifiers, timestamps and digests."""

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split(" ")[0] for field in RECORD.split(", ")]
        for batch in batches:
            for name, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                rows = [_warc_fields(name, record) for record in read_arc(name, content.as_py() or b"")]
                if rows:
                    types = [pa.string()] * 4 + [pa.binary()] * 2 + [pa.string(), pa.bool_()]
                    yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), types, strict=True)], names)

    return archives.select("path", "content").mapInArrow(parsed, RECORD)


def _warc_record(record_id, uri, ip, date, head, payload, digest, cut, first_id, first_uri, first_date) -> bytes:
    revisit = first_id is not None
    lines = [
        "WARC/1.0",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {record_id}",
        f"WARC-Target-URI: {uri}",
        f"WARC-Date: {date}",
        f"WARC-IP-Address: {ip}",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"X-Payload-Length: {len(payload)}",
    ]
    if cut:
        lines.append("WARC-Truncated: unspecified")
    if revisit:
        lines += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: {first_id}", f"WARC-Refers-To-Target-URI: {first_uri}", f"WARC-Refers-To-Date: {first_date}"]
    block = head if revisit else head + payload
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + END + block


def write_warc(records: DataFrame, folder: str, order: Column, smallest: int = 0) -> None:
    """Write the records as gzipped WARC files to a new folder.

    Of records with equal payloads of at least ``smallest`` bytes the first by ``order`` is a response and the
    others are revisits of it; ``order`` must differ between them.
    """
    keys = records.select("record_id", "digest", F.struct(order.alias("place"), "record_id", "uri", "date").alias("own")).where(F.octet_length("payload") >= smallest)
    first = keys.groupBy("digest").agg(F.min("own").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    again = keys.join(first, "digest").where("own.record_id <> first.record_id")
    again = again.select("record_id", F.col("first.record_id").alias("first_id"), F.col("first.uri").alias("first_uri"), F.col("first.date").alias("first_date"))

    def rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([pa.array([_warc_record(*row.values()) for row in batch.to_pylist()], pa.binary())], ["value"])

    columns = [field.split(" ")[0] for field in RECORD.split(", ")] + ["first_id", "first_uri", "first_date"]
    warc = records.join(again, "record_id", "left").select(columns).mapInArrow(rendered, "value binary").select(F.col("value").cast("string"))
    warc.write.option("lineSep", END.decode()).option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED").option("maxRecordsPerFile", FILE_RECORDS).text(folder)


def _parsed_warc(content: bytes) -> Iterator[dict]:
    """The records of a gzipped WARC file, each with its header fields by lower-case name, unpacked one at a time."""
    with gzip.open(io.BytesIO(content)) as file:
        while line := file.readline():
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(f"no WARC record begins with {line[:80]!r}")
            fields: dict = {}
            while (line := file.readline()).strip():
                text = line.decode("utf-8", "replace").rstrip("\r\n")
                if text[0] in " \t" and fields:  # a long value goes on
                    fields[name] += " " + text.strip()
                    continue
                name, _, value = text.partition(":")
                name = name.strip().lower()
                fields[name] = value.strip()
            block = file.read(int(fields["content-length"]))
            if len(block) < int(fields["content-length"]):
                raise ValueError(f"{fields.get('warc-record-id')}: the file ends inside this record")
            yield fields | {"payload": block.partition(END)[2] if block.startswith(b"HTTP/") else block}


def _checked(row: dict) -> dict:
    """A record as the reader returns it: a revisit without payload, any other with one that fits its digest if that is a SHA-1."""
    if row["warc-type"] == "revisit":
        return row | {"payload": None}
    stated = row.get("warc-payload-digest", "")
    if row["warc-type"] == "response" and stated.startswith("sha1:") and stated[5:] != base64.b32encode(hashlib.sha1(row["payload"]).digest()).decode():
        raise ValueError(f"{row['warc-record-id']}: the payload does not match its digest")
    return {"x-payload-length": str(len(row["payload"]))} | row


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all types in gzipped WARC files: their header fields, and the payload (null for revisits).

    A field that a record lacks is null. Each response is checked against its digest, and a file that does not hold what it declares fails.
    """
    names = {
        "record_id": "warc-record-id", "record_type": "warc-type", "uri": "warc-target-uri", "date": "warc-date", "digest": "warc-payload-digest",
        "payload_bytes": "x-payload-length", "refers_to_uri": "warc-refers-to-target-uri", "refers_to": "warc-refers-to", "truncated": "warc-truncated",
    }

    def packed(rows: list[dict]) -> pa.RecordBatch:
        columns = {k: pa.array([row.get(name) for row in rows], pa.string()) for k, name in names.items()}
        return pa.record_batch([*columns.values(), pa.array([row["payload"] for row in rows], pa.binary())], [*columns, "payload"])

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows, held = [], 0
                for row in map(_checked, _parsed_warc(content.as_py())):
                    rows.append(row)
                    held += len(row["payload"] or b"")
                    if held > PASSED_BYTES:
                        yield packed(rows)
                        rows, held = [], 0
                yield packed(rows)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("content")
    return files.mapInArrow(parsed, ", ".join(f"{k} string" for k in names) + ", payload binary").withColumn("payload_bytes", F.col("payload_bytes").cast("long"))
