"""WARC archives in seekable Zstandard bundles.

A bundle is one value of bounded size: WARC records grouped into independent
Zstandard frames, then a seek table in a skippable frame at the end, which
any seekable-format reader understands.  An index maps every record to its
bundle, its frame and its place within the frame, so one record costs one frame.

Bundles are kept as binary rows of a Parquet table, so that every file
system Spark writes to can hold them.  The index is a table of its own.  A payload that occurs more than once
is stored once; the other records are revisits that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
FRAME_BYTES = 256 << 10
BUNDLE_BYTES = 4 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Parquet looks at the size of what it has buffered after every row, as one row is a whole bundle.
BUNDLE_OPTIONS = {"parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 1,
                  "parquet.block.size.row.check.min": 1, "parquet.block.size.row.check.max": 1}
BUNDLE_SCHEMA = ("bundle_id string, data binary, "
                 "records array<struct<record_id:string,frame:int,start:long,length:long>>")
RECORD_SCHEMA = ("record_id string, record_type string, target_uri string, payload_digest string, "
                 "payload_bytes long, refers_to string, payload binary")


def payload_digest(payload: bytes) -> str:
    """SHA-1 of a payload in base32, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(record_id: str, uri: str, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the digest and length of its payload but not the payload."""
    body = payload if refers_to is None else b""
    headers = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
               f"WARC-Record-ID: <{record_id}>", f"WARC-Date: {date}", f"WARC-Target-URI: {' '.join(uri.split())}",
               f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", f"X-Payload-Length: {len(payload)}"]
    if refers_to is not None:
        headers += [f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    headers.append(f"Content-Length: {len(body)}")
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The fields of ``RECORD_SCHEMA`` from one WARC record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    payload = rest[:int(headers["Content-Length"])]
    kind, refers = headers["WARC-Type"], headers.get("WARC-Refers-To")
    return {"record_id": headers["WARC-Record-ID"][1:-1], "record_type": kind, "target_uri": headers["WARC-Target-URI"],
            "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:"),
            "payload_bytes": int(headers["X-Payload-Length"]), "refers_to": refers and refers[1:-1],
            "payload": payload if kind == "response" else None}


def seal_bundle(frames: list[tuple[bytes, int]]) -> bytes:
    """Join compressed frames, given with their plain sizes, and append the seek table."""
    entries = b"".join(struct.pack("<II", len(data), size) for data, size in frames)
    table = entries + struct.pack("<IBI", len(frames), 0, SEEKABLE_MAGIC)
    return b"".join(data for data, _ in frames) + struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table


def seek_table(bundle: bytes) -> list[tuple[int, int, int]]:
    """``(start, compressed size, plain size)`` of every frame, read from the end of a bundle."""
    count, _, magic = struct.unpack("<IBI", bundle[-9:])
    if magic != SEEKABLE_MAGIC:
        raise ValueError("the bundle does not end in a seek table")
    start, frames = 0, []
    for packed, plain in struct.iter_unpack("<II", bundle[-9 - 8 * count:-9]):
        frames.append((start, packed, plain))
        start += packed
    return frames


def read_frame(bundle: bytes, frame: int) -> bytes:
    """The plain bytes of one frame, without touching the others."""
    start, packed, plain = seek_table(bundle)[frame]
    return zstandard.ZstdDecompressor().decompress(bundle[start:start + packed], max_output_size=max(plain, 1))


def make_bundles(records: Iterable[tuple[str, bytes]]) -> Iterator[tuple[bytes, list[dict]]]:
    """Group ``(record id, record)`` into bundles with their index; a record is never split over frames."""
    packer = zstandard.ZstdCompressor(level=3)
    frames, index, waiting, size, total = [], [], [], 0, 0
    for record_id, record in records:
        index.append({"record_id": record_id, "frame": len(frames), "start": size, "length": len(record)})
        waiting.append(record)
        size += len(record)
        if size >= FRAME_BYTES:
            frames.append((packer.compress(b"".join(waiting)), size))
            total += len(frames[-1][0])
            waiting, size = [], 0
            if total >= BUNDLE_BYTES:
                yield seal_bundle(frames), index
                frames, index, total = [], [], 0
    if waiting:
        frames.append((packer.compress(b"".join(waiting)), size))
    if frames:
        yield seal_bundle(frames), index


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", uri_col: str = "url",
                   payload_col: str = "html", min_revisit_bytes: int = 0, captured_at: datetime | None = None) -> None:
    """Write one record per row of ``pages`` to new tables of bundles and of their index under ``path``.

    Record ids are ``urn:page:<id>``.  Of the rows with equal payloads of at
    least ``min_revisit_bytes`` bytes the one with the smallest id is the
    response and the others are revisits of it; with a repeated id one of
    its rows is.  A null payload is empty, a null uri is written empty, and
    a null id sorts last.  All records carry the time ``captured_at``, by
    default that of the call.
    """
    date = (captured_at or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(id_col).cast("string").alias("id"), F.coalesce(uri_col, F.lit("")).alias("uri"),
                        F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload"),
                        F.struct(F.col(id_col).isNull().alias("missing"), F.col(id_col).alias("id"),
                                 F.monotonically_increasing_id().alias("row")).alias("place"))
    rows = rows.withColumn("digest", F.unhex(F.sha1("payload")))
    repeated = (rows.where(F.length("payload") >= min_revisit_bytes).groupBy("digest")
                .agg(F.min("place").alias("first"), F.count("*").alias("copies")).where("copies > 1")
                .select("digest", "first"))
    joined = rows.join(repeated, "digest", "left").select(
        "id", "uri", "payload", F.when((F.col("place") != F.col("first")) & (F.length("payload") >= min_revisit_bytes),
                                       F.coalesce(F.col("first")["id"].cast("string"), F.lit(""))).alias("refers_to"))

    def run(batches):
        def records():
            for batch in batches:
                for record_id, uri, payload, refers in zip(*(c.to_pylist() for c in batch.columns)):
                    name = f"urn:page:{'' if record_id is None else record_id}"
                    yield name, format_record(name, uri, payload, None if refers is None else f"urn:page:{refers}", date)

        part = TaskContext.get().partitionId()
        for number, (data, index) in enumerate(make_bundles(records())):
            yield pa.RecordBatch.from_pylist(
                [{"bundle_id": f"{part:06d}-{number:06d}", "data": data, "records": index}],
                schema=pa.schema([("bundle_id", pa.string()), ("data", pa.binary()), ("records", pa.list_(pa.struct(
                    [("record_id", pa.string()), ("frame", pa.int32()), ("start", pa.int64()), ("length", pa.int64())])))]))

    joined.mapInArrow(run, BUNDLE_SCHEMA).write.options(**BUNDLE_OPTIONS).parquet(f"{path}/bundles")
    index = pages.sparkSession.read.schema(BUNDLE_SCHEMA).parquet(f"{path}/bundles").select("bundle_id", F.inline("records"))
    index.repartitionByRange("record_id").sortWithinPartitions("record_id").write.parquet(f"{path}/index")


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record of the bundles under ``path``, with the columns of ``RECORD_SCHEMA``."""
    return _read(spark.read.schema(BUNDLE_SCHEMA).parquet(f"{path}/bundles").select("data", "records"), payloads)


def read_records(spark: SparkSession, path: str, record_ids: list[str]) -> DataFrame:
    """The named records only: the index names their bundles, and only their frames are decompressed."""
    places = spark.read.parquet(f"{path}/index").where(F.col("record_id").isin(record_ids))
    named = [row["bundle_id"] for row in places.select("bundle_id").distinct().collect()]
    wanted = F.filter("records", lambda r: r["record_id"].isin(record_ids))
    bundles = spark.read.schema(BUNDLE_SCHEMA).parquet(f"{path}/bundles").where(F.col("bundle_id").isin(named))
    return _read(bundles.select("data", wanted.alias("records")), True)


def _read(bundles: DataFrame, payloads: bool) -> DataFrame:
    schema = pa.schema([(f, pa.binary() if f == "payload" else pa.int64() if f == "payload_bytes" else pa.string())
                        for f in (part.split()[0] for part in RECORD_SCHEMA.split(", "))])

    def run(batches):
        for batch in batches:
            for data, index in zip(*batch.columns):
                data, at, plain = data.as_py(), -1, b""
                found = []
                for place in index.as_py():
                    if place["frame"] != at:
                        if found:
                            yield pa.RecordBatch.from_pylist(found, schema=schema)
                        at, found = place["frame"], []
                        plain = read_frame(data, at)
                    record = parse_record(plain[place["start"]:place["start"] + place["length"]])
                    found.append(record if payloads else record | {"payload": None})
                if found:
                    yield pa.RecordBatch.from_pylist(found, schema=schema)

    return bundles.mapInArrow(run, RECORD_SCHEMA)
