"""WARC archives in seekable Zstandard bundles: written by Spark tasks, read back frame by frame."""

from __future__ import annotations

import base64
import hashlib
import math
import struct
import uuid
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxcost.llm.common import keep, read_table
from rxcost.sources.store import shared_dir

# Uncompressed bytes after which a frame is closed; a record is never cut.
FRAME_BYTES = 1 << 20
# Compressed bytes after which a task begins another bundle.
BUNDLE_BYTES = 1 << 30
# Uncompressed bytes that one task reads back.
READ_BYTES = 1 << 24
LEVEL = 3
# Payloads shorter than this are stored again instead of being referred to.
MIN_REVISIT_BYTES = 0
# Capture time of pages that come without one.
NO_DATE = "1970-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# The seekable format: a skippable frame with one entry per data frame, then a footer.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
ENTRY, FOOTER = struct.Struct("<II"), struct.Struct("<IBI")

INDEX = "record string, bundle string, frame int, offset long, length long"
READ = "record string, payload_bytes long, payload_digest string, record_type string, refers_to string"


def payload_digest(payload: bytes) -> str:
    """Bare base32 SHA-1, as archives quote it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_uri(page_id: int | None) -> str:
    return f"urn:page:{'' if page_id is None else page_id}"


def build_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One record; a revisit keeps the response's headers, which state the payload's length, and no payload."""
    uri = record_uri(page_id)
    target = "".join(c if c > " " else f"%{ord(c):02X}" for c in url or uri)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<{uri}>"),
        ("WARC-Date", NO_DATE),
        ("WARC-Target-URI", target),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if refers_to is not None:
        fields += [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", f"<{record_uri(refers_to)}>")]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """Archive fields, HTTP fields (both by lower-case name) and payload of one record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    if not head.startswith(b"WARC/"):
        raise ValueError("no archive record begins here")
    archive = _fields(head)
    block = rest[: int(archive["content-length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    return archive, _fields(http), payload


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return {name.lower(): value for name, value in pairs}


class BundleWriter:
    """Writes records into independent frames and ends the file with the table that finds them."""

    def __init__(self, folder: str):
        self.path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        store, path = fs.FileSystem.from_uri(self.path)
        self.out = store.open_output_stream(path, compression=None)
        self.compressor = zstandard.ZstdCompressor(level=LEVEL)
        self.frames: list[tuple[int, int]] = []
        self.records: list[bytes] = []
        self.filled = self.written = 0

    def add(self, record: bytes) -> tuple[int, int]:
        """Returns the record's frame and its offset there."""
        place = len(self.frames), self.filled
        self.records.append(record)
        self.filled += len(record)
        if self.filled >= FRAME_BYTES:
            self.end_frame()
        return place

    def end_frame(self) -> None:
        if self.records:
            packed = self.compressor.compress(b"".join(self.records))
            self.out.write(packed)
            self.frames.append((len(packed), self.filled))
            self.written += len(packed)
            self.records, self.filled = [], 0

    def close(self) -> None:
        self.end_frame()
        table = b"".join(ENTRY.pack(*frame) for frame in self.frames) + FOOTER.pack(len(self.frames), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.out.close()


@lru_cache(maxsize=64)
def frame_starts(bundle: str) -> list[tuple[int, int]]:
    """Start and compressed size of every frame, from the table at the file's end."""
    store, path = fs.FileSystem.from_uri(bundle)
    with store.open_input_file(path) as file:
        size = file.size()
        count, _, magic = FOOTER.unpack(file.read_at(FOOTER.size, size - FOOTER.size))
        if magic != SEEKABLE:
            raise ValueError(f"{bundle} has no seek table")
        table = file.read_at(count * ENTRY.size, size - FOOTER.size - count * ENTRY.size)
    starts, at = [], 0
    for packed, _ in ENTRY.iter_unpack(table):
        starts.append((at, packed))
        at += packed
    return starts


def read_frame(bundle: str, frame: int) -> bytes:
    """The records of one frame; nothing else of the bundle is read but its table."""
    start, size = frame_starts(bundle)[frame]
    store, path = fs.FileSystem.from_uri(bundle)
    with store.open_input_file(path) as file:
        return zstandard.ZstdDecompressor().decompress(file.read_at(size, start))


def write_archives(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Write every page as a record into bundles under ``folder`` and return the index of records.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with the smallest id is stored and
    the others refer to it; rows that repeat this smallest id are stored too. A null html is an empty
    payload; a null url is replaced by the record's own name; a null id names no page, is stored and is never
    referred to. ``folder`` is a URI that all executors can write to. A task that runs again writes new
    files; the index names only those of the attempt that counted.

    The index has ``record`` (the record's URI), ``bundle``, ``frame``, and ``offset`` and ``length`` within the
    frame. No rows in: no bundles and an empty index.
    """
    html = F.coalesce(F.col(html_col), F.lit(""))
    payloads = pages.select(
        F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), html.alias("html"), F.sha1(html).alias("sha1")
    )
    firsts = (
        payloads.where(F.octet_length("html") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("sha1", "first")
    )
    records = payloads.join(firsts, "sha1", "left").select(
        "id", "url", "html", F.when(F.col("id") > F.col("first"), F.col("first")).alias("refers_to")
    )

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        writer = None
        for batch in batches:
            rows = []
            numbers = [[None if pd.isna(v) else int(v) for v in batch[c]] for c in ("id", "refers_to")]
            for page_id, refers_to, url, text in zip(*numbers, batch["url"], batch["html"]):
                if writer is None or writer.written >= BUNDLE_BYTES:
                    if writer is not None:
                        writer.close()
                    writer = BundleWriter(folder)
                payload = text.encode()
                record = build_record(page_id, url, payload, payload_digest(payload), refers_to)
                rows.append((record_uri(page_id), writer.path, *writer.add(record), len(record)))
            yield pd.DataFrame(rows, columns=["record", "bundle", "frame", "offset", "length"])
        if writer is not None:
            writer.close()

    exact_ids = records.withColumns({c: F.col(c).cast("string") for c in ("id", "refers_to")})
    return keep(exact_ids.mapInPandas(write, INDEX))


def read_archives(index: DataFrame) -> DataFrame:
    """Read the indexed records back, each frame once, and check every stored payload against its digest.

    The number of reading tasks follows the size of the records, not that of the much smaller index.
    Returns ``record``, ``payload_bytes`` and ``payload_digest`` (of the full payload, for revisits as their headers
    state them), ``record_type`` and ``refers_to`` (a record's URI, or null).
    """
    size = index.agg(F.sum("length")).first()[0] or 0
    spread = index.repartition(max(1, math.ceil(size / READ_BYTES)), "bundle", "frame")
    frames = spread.groupBy("bundle", "frame").agg(F.collect_list(F.struct("offset", "length")).alias("places"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for bundle, frame, places in zip(batch["bundle"], batch["frame"], batch["places"]):
                data, rows = read_frame(bundle, frame), []
                for place in places:
                    archive, http, payload = parse_record(data[place["offset"] : place["offset"] + place["length"]])
                    digest = archive["warc-payload-digest"].removeprefix("sha1:")
                    kind, size = archive["warc-type"], int(http["content-length"])
                    if kind == "response" and (len(payload) != size or payload_digest(payload) != digest):
                        raise ValueError(f"damaged payload of {archive['warc-record-id']} in {bundle}")
                    refers_to = archive.get("warc-refers-to")
                    rows.append((archive["warc-record-id"][1:-1], size, digest, kind, refers_to and refers_to[1:-1]))
                yield pd.DataFrame(rows, columns=["record", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    return frames.mapInPandas(read, READ)


def archive_report(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages in the shared folder, read the archives back and list every record."""
    target = f"{shared_dir(spark)}/archives-{uuid.uuid4().hex}"
    if "://" not in target and not target.startswith("file:"):
        target = f"file://{target}"
    page = F.nullif(F.substring_index(F.col("record"), ":", -1), F.lit("")).cast("long")
    first = F.substring_index(F.col("refers_to"), ":", -1).cast("long")
    return read_archives(write_archives(read_table(spark, folder, "pages"), target)).select(
        page.alias("page_id"), "payload_bytes", "payload_digest", "record_type", first.alias("refers_to")
    )
