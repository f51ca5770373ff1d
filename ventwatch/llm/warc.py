"""Web pages in seekable Zstandard bundles of WARC records.

A bundle is a file of independent Zstandard frames, each holding some records, and
a footer that lists the frames' sizes (the seekable format).  An index maps record
ids to their frame and to the offset within it, so one record costs one frame.

Of pages with equal payloads of ``REVISIT_BYTES`` or more, the one with the
smallest id is stored as a response and the others as revisits that refer to it.

A null payload is empty; a null or multi-line URL is stored without its line
breaks or left out; repeated rows are repeated records.  Memory is bounded by the
size of a bundle, or of a single page if that is larger.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REVISIT_BYTES = 100
FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 32 << 20
LEVEL = 3
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

#: A skippable frame holds the seek table; its last four bytes are a fixed mark.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
SEEK_MARK = struct.pack("<I", SEEKABLE)

RECORD_SCHEMA = ("page_id long, payload_bytes long, payload_digest string, record_type string, "
                 "refers_to long, url string, payload binary, "
                 "path string, frame_start long, frame_bytes long, offset long, length long")


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str,
                refers_to: int | None, date: str) -> bytes:
    """One WARC/1.1 record; a revisit has no block of its own."""
    revisit = refers_to is not None
    http = b"" if revisit else (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
                                b"Content-Length: %d\r\n\r\n" % len(payload))
    block = b"" if revisit else http + payload
    fields = {"WARC-Type": "revisit" if revisit else "response",
              "WARC-Record-ID": _record_id(page_id),
              "WARC-Date": date,
              "WARC-Target-URI": "".join((url or "").splitlines()),
              "WARC-Payload-Digest": f"sha256:{digest}",
              "WARC-Refers-To": _record_id(refers_to) if revisit else "",
              "WARC-Profile": REVISIT_PROFILE if revisit else "",
              "Payload-Length": str(len(payload)),
              "Content-Type": "application/http; msgtype=response",
              "Content-Length": str(len(block))}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes, start: int = 0) -> tuple[dict, int]:
    """The record at ``start`` and where the next begins.

    A response's digest and length are taken from its payload, not its header.
    """
    split = data.index(b"\r\n\r\n", start)
    head = dict(line.split(": ", 1) for line in data[start:split].decode().split("\r\n")[1:])
    end = split + 4 + int(head["Content-Length"])
    row = {"page_id": _page_id(head["WARC-Record-ID"]), "record_type": head["WARC-Type"],
           "url": head.get("WARC-Target-URI"), "refers_to": None, "payload": None}
    if row["record_type"] == "revisit":
        row |= {"refers_to": _page_id(head["WARC-Refers-To"]),
                "payload_bytes": int(head["Payload-Length"]),
                "payload_digest": head["WARC-Payload-Digest"].removeprefix("sha256:")}
    else:
        payload = data[data.index(b"\r\n\r\n", split + 4) + 4:end]
        row |= {"payload": payload, "payload_bytes": len(payload),
                "payload_digest": hashlib.sha256(payload).hexdigest()}
    return row, end + 4


def seek_table(bundle: bytes) -> list[tuple[int, int]]:
    """Start and compressed size of each frame, read from a bundle's footer."""
    if bundle[-4:] != SEEK_MARK:
        raise ValueError("not a seekable bundle")
    frames = struct.unpack("<I", bundle[-9:-5])[0]
    sizes = [size for size, _ in struct.iter_unpack("<II", bundle[-9 - 8 * frames:-9])]
    starts = [0]
    for size in sizes:
        starts.append(starts[-1] + size)
    return list(zip(starts, sizes))


def read_frame(bundle: bytes, start: int, size: int) -> bytes:
    return zstandard.ZstdDecompressor().decompress(bundle[start:start + size])


def write_bundles(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z",
                  frame_bytes: int = FRAME_BYTES, bundle_bytes: int = BUNDLE_BYTES) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as bundles below ``path``.

    Spark's own writer commits the files, so a lost or repeated task leaves no
    trace and any store that Spark can write to will do.  It ends each row with a
    line separator; the seek table's closing mark is that separator.
    """

    def bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=LEVEL)
        frames, sizes, records, held = [], [], [], 0

        def close_frame() -> None:
            nonlocal records, held
            if records:
                data = b"".join(records)
                frames.append(packer.compress(data))
                sizes.append((len(frames[-1]), len(data)))
                records, held = [], 0

        def close_bundle() -> pa.RecordBatch:
            table = b"".join(struct.pack("<II", *size) for size in sizes)
            footer = struct.pack("<II", SKIPPABLE, len(table) + 9) + table + struct.pack(
                "<IB", len(sizes), 0)
            whole = b"".join([*frames, footer])
            frames.clear(), sizes.clear()
            return pa.RecordBatch.from_arrays([pa.array([whole], pa.binary())], ["bundle"])

        for batch in batches:
            for page_id, url, payload, digest, refers_to in zip(*batch.columns):
                records.append(warc_record(page_id.as_py(), url.as_py(), payload.as_py(),
                                           digest.as_py(), refers_to.as_py(), date))
                held += len(records[-1])
                if held >= frame_bytes:
                    close_frame()
                    if sum(size for size, _ in sizes) >= bundle_bytes:
                        yield close_bundle()
        close_frame()
        if frames:
            yield close_bundle()

    (with_revisits(pages).mapInArrow(bundles, "bundle binary")
     .select(F.col("bundle").cast("string"))
     .write.option("lineSep", SEEK_MARK.decode("latin-1")).option("encoding", "ISO-8859-1")
     .option("maxRecordsPerFile", 1).text(path))


def with_revisits(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``payload``, ``digest`` and, for revisits, ``refers_to``."""
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"),
                        F.sha2(payload, 256).alias("digest"))
    first = (rows.where(F.octet_length("payload") >= REVISIT_BYTES).groupBy("digest")
             .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1"))
    return rows.join(first, "digest", "left").select(
        "page_id", "url", "payload", "digest",
        F.when(F.col("first_id") != F.col("page_id"), F.col("first_id")).alias("refers_to"))


def _bundle_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record of the bundles below ``path``, and where it lies.

    ``payload`` is null for revisits.
    """

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, bundle in zip(*batch.columns):
                data = bundle.as_py()
                for start, size in seek_table(data):
                    frame, at, rows = read_frame(data, start, size), 0, []
                    while at < len(frame):
                        row, end = parse_record(frame, at)
                        row |= {"path": file.as_py(), "frame_start": start, "frame_bytes": size,
                                "offset": at, "length": end - at}
                        rows.append(row if payloads else row | {"payload": None})
                        at = end
                    yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("url", pa.string()), ("payload", pa.binary()),
                        ("path", pa.string()), ("frame_start", pa.int64()), ("frame_bytes", pa.int64()),
                        ("offset", pa.int64()), ("length", pa.int64())])
    return _bundle_files(spark, path).select("path", "content").mapInArrow(of, RECORD_SCHEMA)


def index_bundles(spark: SparkSession, path: str) -> DataFrame:
    """Where each record lies: its file, frame, and offset and length in the frame."""
    return read_records(spark, path, payloads=False).select(
        "path", "page_id", "frame_start", "frame_bytes", "offset", "length")


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(record_id: str) -> int | None:
    digits = record_id.removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None
