"""Web archives (WARC 1.1) in seekable Zstandard bundles.

Each task writes one bundle: records are grouped into independent Zstandard
frames of about ``frame_bytes``, and a seek table in a skippable frame at the
end of the file lists the size of every frame.  The returned index maps each
record to its bundle, frame and offset inside the frame, so one record is read
by decompressing one frame.

A record whose payload equals that of another record is written as a
``revisit`` without the payload; the record with the largest id of such a group
keeps it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pandas as pd
import pyarrow.fs as pafs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.common import parallelism, read_columns, save
from demandcast.session import fresh_work_path

SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
FRAME_BYTES = 1 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX_SCHEMA = ("record_id long, bundle string, frame_offset long, frame_bytes long, "
                "record_offset long, record_bytes long")
RECORD_SCHEMA = ("record_id long, url string, record_type string, refers_to long, "
                 "payload_digest string, payload_bytes long, payload binary")

ID_COLUMNS = ("record_id", "refers_to")


def _ids(kind: str) -> dict:
    """Casts of the id columns.  They go through pandas as text, since pandas turns
    whole numbers with nulls into floats, which hold only 53 bits."""
    return {name: F.col(name).cast(kind) for name in ID_COLUMNS}


def mark_revisits(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: the largest ``record_id`` with an equal payload, for
    all other records of that payload; null for records that keep theirs.

    ``pages`` has record_id, url and payload (null: empty).  Payloads below
    ``min_revisit_bytes`` are always kept.
    """
    pages = pages.select(
        F.col("record_id").cast("long").alias("record_id"), F.col("url").cast("string").alias("url"),
        F.coalesce(F.col("payload").cast("binary"), F.lit(b"")).alias("payload"))
    keyed = pages.withColumn("digest", F.sha1("payload"))
    heads = (keyed.where(F.length("payload") >= min_revisit_bytes).groupBy("digest")
             .agg(F.max("record_id").alias("head"), F.count(F.lit(1)).alias("copies"))
             .where("copies > 1").select("digest", "head"))
    revisit = F.col("head").isNotNull() & ~F.col("record_id").eqNullSafe(F.col("head"))
    return (keyed.join(heads, "digest", "left")
            .select("record_id", "url", "payload", F.when(revisit, F.col("head")).alias("refers_to")))


def _id_text(record_id) -> str:
    return "<urn:record:>" if pd.isna(record_id) else f"<urn:record:{int(record_id)}>"


def format_record(record_id, url: str | None, payload: bytes, refers_to, date: str) -> bytes:
    """One WARC record.  The HTTP header states the payload's length, also in
    a revisit, which ends after that header."""
    revisit = not pd.isna(refers_to)
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if revisit else http + payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    uri = "" if url is None else "".join(c if c > " " else f"%{ord(c):02X}" for c in url)
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: {_id_text(record_id)}", f"WARC-Target-URI: {uri}", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{digest}"]
    if revisit:
        head += [f"WARC-Refers-To: {_id_text(refers_to)}", f"WARC-Profile: {REVISIT_PROFILE}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes, at: int = 0) -> tuple[dict, int]:
    """The record at offset ``at`` of a decompressed frame, and where it ends."""
    end = data.index(b"\r\n\r\n", at)
    fields = dict(line.split(": ", 1) if ": " in line else (line.rstrip(":"), "")
                  for line in data[at:end].decode().split("\r\n")[1:])
    start, size = end + 4, int(fields["Content-Length"])
    http = data.index(b"\r\n\r\n", start) + 4
    length = next(int(line.split(b":")[1]) for line in data[start:http].split(b"\r\n")
                  if line.startswith(b"Content-Length:"))
    number = lambda text: int(text[12:-1]) if text and text != "<urn:record:>" else None
    payload = data[http:start + size]
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    response = fields["WARC-Type"] == "response"
    if response and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"damaged payload of record {fields['WARC-Record-ID']}")
    return {"record_id": number(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"],
            "record_type": fields["WARC-Type"], "refers_to": number(fields.get("WARC-Refers-To")),
            "payload_digest": digest, "payload_bytes": length,
            "payload": payload if response else None}, start + size + 4


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The closing skippable frame: compressed and decompressed size of each frame."""
    body = b"".join(struct.pack("<II", *f) for f in frames)
    body += struct.pack("<IBI", len(frames), 0, SEEKABLE_MAGIC)
    return struct.pack("<II", SKIPPABLE_MAGIC, len(body)) + body


def read_seek_table(fs: pafs.FileSystem, path: str) -> list[tuple[int, int]]:
    """Offset and compressed size of every frame of a bundle."""
    with fs.open_input_file(path) as f:
        size = f.size()
        f.seek(size - 9)
        count, _, magic = struct.unpack("<IBI", f.read(9))
        if magic != SEEKABLE_MAGIC:
            raise ValueError(f"no seek table in {path}")
        f.seek(size - 9 - 8 * count)
        sizes = struct.unpack(f"<{2 * count}I", f.read(8 * count))[::2]
    offsets, at = [], 0
    for compressed in sizes:
        offsets.append((at, compressed))
        at += compressed
    return offsets


def write_archive(pages: DataFrame, folder: str, date: str, min_revisit_bytes: int = 0,
                  frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """Write every row of ``pages`` (record_id, url, payload) as a WARC record
    below ``folder`` and return the saved record index.

    ``folder`` is a URI or path that all executors reach.  A task that is run
    again writes a bundle of a new name; only bundles of finished tasks are in
    the index.  Empty input gives an empty index.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, root = pafs.FileSystem.from_uri(folder)
        fs.create_dir(root, recursive=True)
        path = f"{root}/{uuid.uuid4().hex}.warc.zst"
        packer = zstandard.ZstdCompressor(level=3)
        out, frames, at, rows, parts, filled = None, [], 0, [], [], 0

        def flush() -> pd.DataFrame:
            nonlocal at, rows, parts, filled
            frame = packer.compress(b"".join(parts))
            out.write(frame)
            done = pd.DataFrame([(i, path, at, len(frame), o, n) for i, o, n in rows],
                                columns=["record_id", "bundle", "frame_offset", "frame_bytes",
                                         "record_offset", "record_bytes"])
            frames.append((len(frame), filled))
            at, rows, parts, filled = at + len(frame), [], [], 0
            return done

        for batch in batches:
            for row in batch.itertuples(index=False):
                out = out or fs.open_output_stream(path, compression=None)
                record = format_record(row.record_id, row.url, row.payload, row.refers_to, date)
                if filled and filled + len(record) > frame_bytes:
                    yield flush()
                rows.append((row.record_id, filled, len(record)))
                parts.append(record)
                filled += len(record)
        if parts:
            yield flush()
        if out:
            out.write(seek_table(frames))
            out.close()

    marked = mark_revisits(pages, min_revisit_bytes).withColumns(_ids("string"))
    index = marked.mapInPandas(write, INDEX_SCHEMA.replace("record_id long", "record_id string"))
    return save(index.withColumn("record_id", F.col("record_id").cast("long")), f"{folder.rstrip('/')}/index")


def read_archive(index: DataFrame, folder: str) -> DataFrame:
    """Read every record of the indexed bundles, frame by frame, by the seek
    tables of the files.  Frames are spread over the cluster."""
    def frames(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, _ = pafs.FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch["bundle"]:
                yield pd.DataFrame([(path, *f) for f in read_seek_table(fs, path)],
                                   columns=["bundle", "at", "size"])

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, _ = pafs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.itertuples(index=False):
                with fs.open_input_file(row.bundle) as f:
                    f.seek(row.at)
                    data = zstandard.ZstdDecompressor().decompressobj().decompress(f.read(row.size))
                found, at = [], 0
                while at < len(data):
                    record, at = parse_record(data, at)
                    for name in ID_COLUMNS:
                        record[name] = None if record[name] is None else str(record[name])
                    found.append(record)
                yield pd.DataFrame(found)

    tasks = parallelism(index.sparkSession)
    return (index.select("bundle").distinct().mapInPandas(frames, "bundle string, at long, size long")
            .repartition(tasks).mapInPandas(records, re.sub(r"(record_id|refers_to) long", r"\1 string", RECORD_SCHEMA))
            .withColumns(_ids("long")))


def read_record(folder: str, bundle: str, frame_offset: int, frame_bytes: int, record_offset: int) -> dict:
    """Random access to one indexed record: decompresses its frame only."""
    fs, _ = pafs.FileSystem.from_uri(folder)
    with fs.open_input_file(bundle) as f:
        f.seek(frame_offset)
        data = zstandard.ZstdDecompressor().decompressobj().decompress(f.read(frame_bytes))
    return parse_record(data, record_offset)[0]


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the ``pages`` table and list its records as read back.

    One row per page: page_id, payload_bytes, payload_digest (base32 SHA-1),
    record_type (response or revisit), refers_to (page of the response that a
    revisit stands for).  Null html counts as empty; equal pages refer to the one
    with the largest id.
    """
    pages = read_columns(spark, folder, "pages", F.col("page_id").alias("record_id"), "url",
                         F.col("html").cast("binary").alias("payload"))
    target = fresh_work_path(spark, "warc")
    date = spark.sql("SELECT date_format(now(), \"yyyy-MM-dd'T'HH:mm:ss'Z'\")").first()[0]
    index = write_archive(pages, target, date)
    return read_archive(index, target).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
