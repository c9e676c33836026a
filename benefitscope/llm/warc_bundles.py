"""WARC archives as seekable Zstandard bundles.

Records are grouped into independent frames. A skippable frame at the end of each file, the
seek table, gives the frames' sizes; an index maps each record to its frame and to its offset
in it, so one record can be read without the rest of the file. The file layout is the public
seekable Zstandard format, which ordinary decoders read from front to back.

Tasks write through pyarrow's file systems to the shared folder that the caller names. Each
attempt has files of its own, and only those in the returned index count, so that a repeated
task does no harm.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
#: Uncompressed bytes that close a frame, and compressed ones that close a file.
FRAME_BYTES, FILE_BYTES = 1 << 18, 1 << 28
#: Payloads of at least this size are stored once.
LEAST_SHARED = 1000

INDEX = "record_id long, file string, frame_start long, frame_length long, record_start long, record_length long"
RECORD = "record_id long, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"


class BundleWriter:
    """Writes records to one file and remembers where each lies."""

    def __init__(self, folder: str, frame_bytes: int = FRAME_BYTES) -> None:
        system, path = fs.FileSystem.from_uri(folder)
        self.name = f"{uuid.uuid4().hex}.warc.zst"
        # By its default, pyarrow would compress a file of this name once more.
        self.out = system.open_output_stream(f"{path}/{self.name}", compression=None)
        self.frame_bytes, self.at = frame_bytes, 0
        self.frame, self.waiting, self.sizes, self.found = bytearray(), [], [], []

    def add(self, record_id: int | None, record: bytes) -> None:
        self.waiting.append((record_id, len(self.frame), len(record)))
        self.frame += record
        if len(self.frame) >= self.frame_bytes:
            self.end_frame()

    def end_frame(self) -> None:
        if self.waiting:
            packed = zstandard.ZstdCompressor(level=3).compress(bytes(self.frame))
            self.found += [(i, self.name, self.at, len(packed), start, length) for i, start, length in self.waiting]
            self.out.write(packed)
            self.sizes.append((len(packed), len(self.frame)))
            self.at += len(packed)
            self.frame, self.waiting = bytearray(), []

    def close(self) -> list[tuple]:
        self.end_frame()
        table = b"".join(struct.pack("<II", *s) for s in self.sizes) + struct.pack("<IBI", len(self.sizes), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.out.close()
        return self.found


def read_seek_table(source: pa.NativeFile) -> list[tuple[int, int, int]]:
    """The frames of a bundle: start, compressed length and uncompressed length."""
    size = source.size()
    source.seek(size - 9)
    frames, _, magic = struct.unpack("<IBI", source.read(9))
    if magic != SEEKABLE:
        raise ValueError("the file has no seek table")
    source.seek(size - 9 - 8 * frames)
    lengths = np.frombuffer(source.read(8 * frames), "<u4").reshape(-1, 2).astype(np.int64)
    starts = np.cumsum(lengths[:, 0]) - lengths[:, 0]
    return [(int(s), int(a), int(b)) for s, (a, b) in zip(starts, lengths, strict=True)]


def make_record(record_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """A response with its payload, or a revisit that names the record holding it."""
    revisit = refers_to is not None
    block = b"" if revisit else payload
    # A line break would end the header early.
    target = (url or "").replace("\r", "%0D").replace("\n", "%0A")
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:record:{'' if record_id is None else record_id}>", f"WARC-Date: {date}", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{digest}", f"X-Payload-Length: {len(payload)}"]
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:record:{refers_to}>"]
    head.append(f"Content-Length: {len(block)}")
    return "\r\n".join(head).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_records(data: bytes) -> Iterator[tuple]:
    """The records of a frame, as rows of RECORD; a revisit's payload is NULL."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        head = dict(line.split(": ", 1) for line in data[at:end].decode("utf-8", "surrogatepass").split("\r\n")[1:])
        length = int(head["Content-Length"])
        block = data[end + 4 : end + 4 + length]
        record_id, refers_to = (head[k][12:-1] if k in head else "" for k in ("WARC-Record-ID", "WARC-Refers-To"))
        kind, digest = head["WARC-Type"], head["WARC-Payload-Digest"][5:]
        if kind == "response" and hashlib.sha1(block).hexdigest() != digest:
            raise ValueError(f"record {record_id} doesn't match its digest")
        yield int(record_id) if record_id else None, block if kind == "response" else None, int(head["X-Payload-Length"]), digest, kind, int(refers_to) if refers_to else None
        at = end + length + 8


def shared_payloads(pages: DataFrame, key: str, payload: str) -> DataFrame:
    """For each key and digest whose payload another record holds, that record's key.

    Of equal payloads of at least LEAST_SHARED bytes, the largest key holds the payload.
    """
    raw = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    small = pages.select(F.col(key).alias("k"), F.octet_length(raw).alias("n"), F.sha1(raw).alias("digest")).where((F.col("n") >= LEAST_SHARED) & F.col("k").isNotNull())
    held = small.groupBy("digest", "n").agg(F.max("k").alias("holder"), F.min("k").alias("least")).where("holder > least").drop("least")
    return small.join(held, ["digest", "n"]).where("k < holder").select("k", "digest", "holder").distinct()


def write_bundles(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html") -> DataFrame:
    """Writes one record per row below `folder` and returns the index of all records.

    A NULL payload counts as empty. Repeated rows give repeated records; a row without a key
    always has its payload stored. All records carry the time of writing. Other columns are ignored. The index is written beside the
    bundles, as Parquet in `<folder>/index`.
    """
    spark, date = pages.sparkSession, dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(f"{path}/bundles", recursive=True)
    bundles = f"{folder}/bundles"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        kinds = [pa.int64(), pa.string(), *[pa.int64()] * 4]
        names = ["record_id", "file", "frame_start", "frame_length", "record_start", "record_length"]
        rows = lambda found: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), kinds, strict=True)], names=names)
        for batch in batches:
            for i, where, body, digest, holder in zip(*(batch.column(c) for c in ("id", "url", "payload", "digest", "holder")), strict=True):
                writer = writer or BundleWriter(bundles)
                writer.add(i.as_py(), make_record(i.as_py(), where.as_py(), body.as_py(), digest.as_py(), holder.as_py(), date))
                if writer.at >= FILE_BYTES:
                    yield rows(writer.close())
                    writer = None
        if writer:
            yield rows(writer.close())

    raw = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    records = pages.select(F.col(key).cast("long").alias("id"), F.col(url).cast("string").alias("url"), raw.alias("payload"), F.sha1(raw).alias("digest"))
    held = shared_payloads(pages, key, payload).withColumnRenamed("digest", "held_digest")
    joined = records.join(held, (F.col("id") == F.col("k")) & (F.col("digest") == F.col("held_digest")), "left")
    joined.select("id", "url", "payload", "digest", "holder").mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def _frames(rows: DataFrame, folder: str, pick) -> DataFrame:
    bundles = f"{folder}/bundles"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = fs.FileSystem.from_uri(bundles)
        names = ["record_id", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to"]
        kinds = [pa.int64(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        for batch in batches:
            for row in batch.to_pylist():
                with system.open_input_file(f"{path}/{row['file']}") as source:
                    for found in pick(source, row):
                        if found:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), kinds, strict=True)], names=names)

    return rows.mapInArrow(read, RECORD)


def read_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the bundles that the index names, frame by frame."""

    def every_frame(source: pa.NativeFile, _: dict) -> Iterator[list[tuple]]:
        for start, length, size in read_seek_table(source):
            source.seek(start)
            yield list(parse_records(zstandard.ZstdDecompressor().decompress(source.read(length), max_output_size=size)))

    files = spark.read.parquet(f"{folder}/index").select("file").distinct()
    return _frames(files, folder, every_frame)


def fetch_records(index: DataFrame, folder: str, record_ids: list[int]) -> DataFrame:
    """The records of a few ids; reads and unpacks only the frames that hold them."""

    def one_record(source: pa.NativeFile, row: dict) -> Iterator[list[tuple]]:
        source.seek(row["frame_start"])
        frame = zstandard.ZstdDecompressor().decompress(source.read(row["frame_length"]))
        yield list(parse_records(frame[row["record_start"] : row["record_start"] + row["record_length"]]))

    return _frames(index.where(F.col("record_id").isin(record_ids)), folder, one_record)
