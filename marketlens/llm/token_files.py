"""Compressed files of token ids (range asymmetric numeral system).

A file holds segments. A segment has one static frequency table, shared by its
blocks; a block is coded by itself in many interleaved lanes, which numpy
advances together, and carries a checksum of its ids. The directory at the end
of the file is the list of checkpoints: where each block starts in the file and
in the token stream. Readers decode any block without the others.

    magic | segments: table, blocks | directory | length of directory (8 bytes) | magic
"""

from __future__ import annotations

import json
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import files
from marketlens.llm.tables import stored
from marketlens.llm.tokens import ID, encoder, tokenizer_file
from marketlens.operators.ids import exclusive_prefix_sum
from marketlens.session import ship_package

MAGIC = b"TOKRANS1"
#: Tokens per block and per frequency table; a longer document makes a longer block.
BLOCK_TOKENS, SEGMENT_TOKENS = 1 << 19, 1 << 22
MAX_LANES = 2048
#: States stay in [LEAST, LEAST << 32); renormalising moves 32 bits.
LEAST, WORD = np.uint64(1 << 31), np.uint64(32)
MANIFEST = "file string, part int, block int, n_docs long, n_tokens long"
TOKENS = "doc_id long, start long, ids binary"


class FrequencyTable:
    """Symbols with frequencies that add up to a power of two, each at least 1."""

    def __init__(self, symbols: np.ndarray, freqs: np.ndarray):
        self.symbols, self.freqs = symbols.astype(ID), freqs.astype(np.uint64)
        self.bits = np.uint64(int(self.freqs.sum()).bit_length() - 1)
        self.starts = np.cumsum(self.freqs) - self.freqs

    @classmethod
    def count(cls, ids: np.ndarray) -> "FrequencyTable":
        counts = np.bincount(ids)  # as long as the vocabulary
        symbols = np.flatnonzero(counts)
        counts = counts[symbols]
        total = 1 << max(16, (len(symbols) - 1).bit_length() + 4)
        freqs = np.maximum(1, counts * (total / counts.sum())).astype(np.int64)
        excess = int(freqs.sum()) - total
        for k in np.argsort(-freqs, kind="stable"):  # the most frequent ones make up for rounding
            step = min(excess, int(freqs[k]) - 1) if excess > 0 else excess
            freqs[k] -= step
            excess -= step
            if not excess:
                break
        return cls(symbols, freqs)

    def to_bytes(self) -> bytes:
        return zlib.compress(np.stack((self.symbols, self.freqs.astype(ID))).tobytes())

    @classmethod
    def from_bytes(cls, data: bytes) -> "FrequencyTable":
        return cls(*np.frombuffer(zlib.decompress(data), ID).reshape(2, -1))


def encode_block(ids: np.ndarray, table: FrequencyTable) -> bytes:
    """Lane count, states and words of one block. Lane k codes ids k, k + lanes, ..."""
    lanes = int(min(MAX_LANES, max(1, len(ids) // 64)))
    freq_of, start_of = np.zeros((2, int(table.symbols.max(initial=0)) + 1), dtype=np.uint64)
    freq_of[table.symbols], start_of[table.symbols] = table.freqs, table.starts
    freq, start = freq_of[ids], start_of[ids]
    state = np.full(lanes, LEAST, dtype=np.uint64)
    words = []
    for at in range((len(ids) - 1) // lanes * lanes, -1, -lanes):
        f, c = freq[at:at + lanes], start[at:at + lanes]
        x = state[:len(f)]
        full = x >= f << (np.uint64(63) - table.bits)
        words.append(x[full].astype(ID))
        x = np.where(full, x >> WORD, x)
        q = x // f
        state[:len(f)] = (q << table.bits) + (x - q * f) + c
    return struct.pack("<I", lanes) + state.tobytes() + b"".join(w.tobytes() for w in reversed(words))


def decode_block(data: bytes, n: int, table: FrequencyTable) -> np.ndarray:
    lanes, = struct.unpack_from("<I", data)
    state = np.frombuffer(data, np.uint64, lanes, 4).copy()
    words = np.frombuffer(data, ID, offset=4 + 8 * lanes).astype(np.uint64)
    ranks = np.repeat(np.arange(len(table.symbols)), table.freqs.astype(np.int64))
    low = (np.uint64(1) << table.bits) - np.uint64(1)
    out, used = np.empty(n, dtype=np.int64), 0
    for at in range(0, n, lanes):
        x = state[:n - at]
        place = x & low
        rank = ranks[place]
        x = table.freqs[rank] * (x >> table.bits) + place - table.starts[rank]
        short = np.flatnonzero(x < LEAST)
        x[short] = x[short] << WORD | words[used:used + len(short)]
        used += len(short)
        state[:len(x)] = x
        out[at:at + lanes] = rank
    return table.symbols[out]


class TokenFileWriter:
    """Writes documents to one file, segment by segment; memory is bounded by a segment."""

    def __init__(self, stream):
        self.stream, self.at, self.directory = stream, 0, []
        self.docs, self.held, self.tokens = [], 0, 0
        self._write(MAGIC)

    def _write(self, data: bytes) -> list[int]:
        self.stream.write(data)
        self.at += len(data)
        return [self.at - len(data), len(data)]

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.docs.append((doc_id, ids))
        self.held += len(ids)
        if self.held >= SEGMENT_TOKENS:
            self.flush()

    def flush(self) -> None:
        if not self.docs:
            return
        table = FrequencyTable.count(np.concatenate([ids for _, ids in self.docs]))
        table_at = self._write(table.to_bytes())
        block, size = [], 0
        for k, doc in enumerate(self.docs):
            block.append(doc)
            size += len(doc[1])
            if size >= BLOCK_TOKENS or k == len(self.docs) - 1:
                ids = np.concatenate([x for _, x in block])
                names = zlib.compress(json.dumps([[d for d, _ in block], [len(x) for _, x in block]]).encode())
                self.directory.append({
                    "table": table_at, "docs": self._write(names), "data": self._write(encode_block(ids, table)),
                    "first_token": self.tokens, "n_docs": len(block), "n_tokens": size,
                    "crc32": zlib.crc32(ids.tobytes())})
                self.tokens += size
                block, size = [], 0
        self.docs, self.held = [], 0

    def close(self) -> None:
        self.flush()
        data = zlib.compress(json.dumps(self.directory).encode())
        self._write(data + struct.pack("<Q", len(data)) + MAGIC)
        self.stream.close()


def read_directory(stream) -> list[dict]:
    """The checkpoints of an open file."""
    end = stream.size()
    length, magic = struct.unpack("<Q8s", stream.read_at(16, end - 16))
    if magic != MAGIC:
        raise ValueError("not a complete token file")
    return json.loads(zlib.decompress(stream.read_at(length, end - 16 - length)))


def read_block(stream, entry: dict) -> Iterator[tuple[int | None, np.ndarray]]:
    """(doc_id, ids) of the documents in one block, after checking its checksum."""
    part = {k: stream.read_at(entry[k][1], entry[k][0]) for k in ("table", "docs", "data")}
    ids = decode_block(part["data"], entry["n_tokens"], FrequencyTable.from_bytes(part["table"]))
    if zlib.crc32(ids.tobytes()) != entry["crc32"]:
        raise ValueError("token block is damaged: its checksum differs")
    at = 0
    for doc_id, n in zip(*json.loads(zlib.decompress(part["docs"]))):
        yield doc_id, ids[at:at + n]
        at += n


def write_token_files(documents: DataFrame, folder: str, end_id: int = 0,
                      tokenizer: str | None = None) -> DataFrame:
    """Encode whole texts, append ``end_id`` to each and write them in doc_id order.

    Returns the manifest, one row per block in stream order: file, part, block,
    n_docs, n_tokens. A null or empty text is just its end id; rows with equal
    doc_id stay side by side; an empty table gives an empty manifest.
    """
    ship_package(documents.sparkSession)
    path = tokenizer or tokenizer_file()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end, writer = encoder(path).encode, np.array([end_id], dtype=ID), None
        for batch in batches:
            for k in range(0, batch.num_rows, 512):
                if writer is None:
                    name = files.attempt_name("tokens")
                    writer = TokenFileWriter(files.create(folder, name))
                part = batch.slice(k, 512)
                for doc_id, ids in zip(part["doc_id"].to_pylist(), encode(part["text"].to_pylist())):
                    writer.add(doc_id, np.concatenate((ids, end)))
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_pylist([
                {"file": name, "part": int(name.split("-")[1]), "block": k,
                 "n_docs": e["n_docs"], "n_tokens": e["n_tokens"]} for k, e in enumerate(writer.directory)],
                pa.schema([("file", pa.string()), ("part", pa.int32()), ("block", pa.int32()),
                           ("n_docs", pa.int64()), ("n_tokens", pa.int64())]))

    ordered = (documents.selectExpr("cast(doc_id as long) doc_id", "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    return stored(ordered.mapInArrow(run, MANIFEST), "token-manifest")


def read_token_files(spark: SparkSession, manifest: DataFrame, folder: str) -> DataFrame:
    """Decode the listed blocks in parallel: doc_id, start (ids of all documents
    before it) and ids (little-endian unsigned 32-bit)."""
    ship_package(spark)
    placed = exclusive_prefix_sum(manifest, [F.col("part"), F.col("block")], F.col("n_tokens"), "first")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with files.open_file(folder, row["file"]) as stream:
                    docs = list(read_block(stream, read_directory(stream)[row["block"]]))
                sizes = np.array([len(ids) for _, ids in docs])
                yield pa.record_batch({
                    "doc_id": pa.array([d for d, _ in docs], pa.int64()),
                    "start": pa.array(row["first"] + np.cumsum(sizes) - sizes, pa.int64()),
                    "ids": pa.array([ids.tobytes() for _, ids in docs], pa.binary())})

    n = spark.sparkContext.defaultParallelism
    blocks = placed.select("file", "block", "first")
    # A block is little to describe and much to decode, so rows are dealt out one by one.
    return blocks.repartition(max(n, int(spark.conf.get("spark.sql.shuffle.partitions")))).mapInArrow(run, TOKENS)
