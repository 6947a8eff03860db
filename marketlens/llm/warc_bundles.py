"""Web archives in seekable Zstandard bundles.

WARC records are grouped into frames that decompress by themselves; a table at
the end of the bundle (a skippable frame, as in the seekable Zstandard format)
tells where each frame starts. An index maps record ids to a frame and an offset
in it, so one page can be read without the rest. Pages with the payload of
another page become revisit records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import files
from marketlens.llm.tables import stored
from marketlens.session import ship_package

#: Bytes of records after which a frame ends; a larger record has a frame of its own.
FRAME_BYTES = 1 << 20
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
INDEX = "page_id long, bundle string, frame int, offset long, length long"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_digest string, " \
          "payload_bytes long, payload binary"
_INDEX = pa.schema([("page_id", pa.int64()), ("bundle", pa.string()), ("frame", pa.int32()),
                    ("offset", pa.int64()), ("length", pa.int64())])
_RECORDS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                      ("refers_to", pa.int64()), ("payload_digest", pa.string()),
                      ("payload_bytes", pa.int64()), ("payload", pa.binary())])


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record without payload. Both keep the HTTP
    header with the payload's length; characters that a header cannot hold are escaped."""
    target = re.sub(r"[\x00-\x20\x7F]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{digest(payload)}",
            "Content-Type: application/http; msgtype=response"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    block = http.encode() + (payload if refers_to is None else b"")
    return "\r\n".join([*head, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The fields of one record; a revisit's payload is null. A response whose
    payload doesn't match its digest is an error."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    kind, said = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if kind == "response" and digest(payload) != said:
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged: its payload digest differs")

    def number(urn: str | None) -> int | None:
        return int(urn[10:-1]) if urn and urn != "<urn:page:>" else None
    return {"page_id": number(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"], "record_type": kind,
            "refers_to": number(fields.get("WARC-Refers-To")), "payload_digest": said,
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
            "payload": payload if kind == "response" else None}


class BundleWriter:
    """Writes records to one bundle and collects their index rows."""

    def __init__(self, stream, name: str, frame_bytes: int = FRAME_BYTES):
        self.stream, self.name, self.frame_bytes = stream, name, frame_bytes
        self.frames, self.records, self.held = [], [], 0
        self._zstd = zstandard.ZstdCompressor(level=3)

    def add(self, page_id: int | None, record: bytes) -> dict:
        if self.records and self.held + len(record) > self.frame_bytes:
            self._end_frame()
        row = {"page_id": page_id, "bundle": self.name, "frame": len(self.frames),
               "offset": self.held, "length": len(record)}
        self.records.append(record)
        self.held += len(record)
        return row

    def _end_frame(self) -> None:
        packed = self._zstd.compress(b"".join(self.records))
        self.stream.write(packed)
        self.frames.append((len(packed), self.held))
        self.records, self.held = [], 0

    def close(self) -> None:
        if self.records:
            self._end_frame()
        table = b"".join(struct.pack("<II", *f) for f in self.frames)
        self.stream.write(struct.pack("<II", SKIPPABLE, len(table) + 9) + table
                          + struct.pack("<IBI", len(self.frames), 0, SEEKABLE))
        self.stream.close()


def seek_table(stream) -> list[tuple[int, int]]:
    """(file offset, compressed length) of each frame of an open bundle."""
    end = stream.size()
    count, _, magic = struct.unpack("<IBI", stream.read_at(9, end - 9))
    if magic != SEEKABLE:
        raise ValueError("not a complete seekable bundle")
    sizes = [n for n, _ in struct.iter_unpack("<II", stream.read_at(8 * count, end - 9 - 8 * count))]
    return [(sum(sizes[:k]), n) for k, n in enumerate(sizes)]


def read_frame(stream, place: tuple[int, int]) -> bytes:
    return zstandard.ZstdDecompressor().decompress(stream.read_at(place[1], place[0]))


def read_page(folder: str, bundle: str, frame: int, offset: int, length: int) -> dict:
    """One record by its index row, without reading other frames."""
    with files.open_file(folder, bundle) as stream:
        return parse_record(read_frame(stream, seek_table(stream)[frame])[offset:offset + length])


def revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """(page_id, refers_to) of pages whose payload, of at least ``min_bytes``, is
    that of a page with a larger id. Only digests are shuffled."""
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    keys = pages.where(F.octet_length(payload) >= min_bytes).select("page_id", F.sha2(payload, 256).alias("_key"))
    last = keys.groupBy("_key").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("_n"))
    return (keys.join(last.where("_n > 1"), "_key").where("page_id < refers_to")
            .select("page_id", "refers_to").distinct())


def write_bundles(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z",
                  min_bytes: int = 0) -> DataFrame:
    """Write a record for every row of ``pages`` (page_id, url, html) and return
    the stored index: page_id, bundle, frame, offset, length.

    A null html is an empty payload. Repeated page ids each get a record. An
    empty table gives an empty index.
    """
    ship_package(pages.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        for batch in batches:
            rows = []
            for k in range(0, batch.num_rows, 256):
                if writer is None:
                    name = files.attempt_name("bundle") + ".warc.zst"
                    writer = BundleWriter(files.create(folder, name), name)
                for r in batch.slice(k, 256).to_pylist():
                    rows.append(writer.add(r["page_id"], warc_record(
                        r["page_id"], r["url"], (r["html"] or "").encode("utf-8", "replace"), r["refers_to"], date)))
            yield pa.RecordBatch.from_pylist(rows, _INDEX)
        if writer is not None:
            writer.close()

    repeats = revisits(pages, min_bytes).withColumnRenamed("page_id", "_page")
    marked = pages.join(repeats, F.col("page_id") == F.col("_page"), "left").selectExpr(
        "cast(page_id as long) page_id", "url", "html", "cast(refers_to as long) refers_to")
    return stored(marked.mapInArrow(run, INDEX), "warc-index")


def read_bundles(spark: SparkSession, index: DataFrame, folder: str) -> DataFrame:
    """All records of the indexed bundles, read frame by frame."""
    ship_package(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with files.open_file(folder, row["bundle"]) as stream:
                    data = read_frame(stream, seek_table(stream)[row["frame"]])
                yield pa.RecordBatch.from_pylist(
                    [parse_record(data[at:at + n]) for at, n in sorted(zip(row["offsets"], row["lengths"]))], _RECORDS)

    frames = index.groupBy("bundle", "frame").agg(
        F.collect_list("offset").alias("offsets"), F.collect_list("length").alias("lengths"))
    return frames.mapInArrow(run, RECORDS)
