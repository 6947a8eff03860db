"""Packing whole documents into as few training sequences as possible.

Only lengths matter for packing, and there are at most ``size`` of them. So the
corpus is reduced to a histogram of lengths, the histogram is planned in one
place, and Spark deals the places out to the documents. The plan covers the whole
corpus at once, yet nothing that grows with it reaches the driver.

Pieces longer than a third of a sequence decide how many sequences are needed: at
most two of them share one. They are matched greedily, the longest with the longest
partner that still fits. Shorter pieces then go, longest first, to the fullest
sequence that has room.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.tables import stored
from marketlens.llm.tokens import ID, tokenizer_file
from marketlens.llm.word_tokens import word_encoder
from marketlens.session import ship_package

PIECES = "doc_id long, piece int, start long, length long, ids binary, part int, nth long"
_ARROW = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                    ("ids", pa.binary()), ("part", pa.int32()), ("nth", pa.int64())])
#: Token bytes that a task holds before it hands rows on.
BATCH_BYTES = 8 << 20


def plan_sequences(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts[n]`` pieces of each length n in sequences of ``size`` tokens.

    Returns runs (length, pieces, sequence, offset, per_sequence): that many
    pieces of one length lie in consecutive sequences from ``sequence`` on,
    ``per_sequence`` side by side in each, the first at ``offset``. A run exhausts
    a length or fills alike sequences, so their number depends on ``size`` only.
    """
    left = {n: c for n, c in counts.items() if c}
    runs, following = [], 0
    rooms: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left: (first sequence, sequences)
    large = sorted(n for n in left if 3 * n > size)
    while large:
        longest = large[-1]
        partner = next((m for m in reversed(large) if m + longest <= size
                        and (m != longest or left[m] > 1)), None)
        if partner is None:
            n = left[longest] if 2 * longest > size else 1
        else:
            n = left[longest] // 2 if partner == longest else min(left[longest], left[partner])
        runs.append((longest, n, following, 0, 1))
        left[longest] -= n
        if partner is not None:
            runs.append((partner, n, following, longest, 1))
            left[partner] -= n
        rooms[size - longest - (partner or 0)].append((following, n))
        following += n
        large = [m for m in large if left[m]]
    open_rooms = sorted(rooms)  # a sorted list is a valid heap
    for length in sorted((n for n in left if left[n]), reverse=True):
        tight = []  # rooms that are too small for this length may suit a shorter one
        while left[length]:
            while open_rooms and open_rooms[0] < length:
                tight.append(heapq.heappop(open_rooms))
            if not open_rooms:
                per = size // length
                fresh = -(-left[length] // per)
                rooms[size].append((following, fresh))
                heapq.heappush(open_rooms, size)
                following += fresh
            room = open_rooms[0]
            first, n = rooms[room].pop()
            if not rooms[room]:
                heapq.heappop(open_rooms)
            per = min(room // length, left[length])
            filled = min(n, left[length] // per)
            runs.append((length, filled * per, first, size - room, per))
            left[length] -= filled * per
            for rest, begin, many in ((room - per * length, first, filled), (room, first + filled, n - filled)):
                if many:
                    if not rooms[rest] and rest:
                        heapq.heappush(open_rooms, rest)
                    rooms[rest].append((begin, many))
        for room in tight:
            heapq.heappush(open_rooms, room)
    return runs


def _places(runs: list[tuple[int, int, int, int, int]]):
    """A column function from (length, rank among pieces of that length) to the place of a piece."""
    table = np.array(sorted(runs, key=lambda r: r[0]), dtype=np.int64).reshape(-1, 5)
    length, many = table[:, 0], table[:, 1]
    before = np.cumsum(many) - many
    opens = np.searchsorted(length, length)  # the first run of each run's length
    total = before - before[opens] if len(table) else before

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        size, rank = lengths.to_numpy(), ranks.to_numpy()
        # Positions in the list of all pieces, ordered by length and rank, find the run.
        at = before[np.searchsorted(length, size)] + rank
        run = np.searchsorted(before, at, side="right") - 1
        inside, per = rank - total[run], table[run, 4]
        return pd.DataFrame({"sequence_id": table[run, 2] + inside // per,
                             "offset": table[run, 3] + inside % per * size})

    return place


def _cut_into_pieces(path: str, size: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = word_encoder(path).encode, np.array([end_id], dtype=ID)
        part, seen = TaskContext.get().partitionId(), np.zeros(size + 1, dtype=np.int64)
        rows, held = [], 0
        parts = (batch.slice(k, 512) for batch in batches for k in range(0, batch.num_rows, 512))
        for docs in parts:
            for doc_id, ids in zip(docs["doc_id"].to_pylist(), encode(docs["text"].to_pylist())):
                ids = np.concatenate((ids, end))
                for piece, start in enumerate(range(0, len(ids), size)):
                    tokens = ids[start:start + size]
                    rows.append((doc_id, piece, start, len(tokens), tokens.tobytes(), part, int(seen[len(tokens)])))
                    seen[len(tokens)] += 1
                held += ids.nbytes
                if held >= BATCH_BYTES:
                    yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), _ARROW)], schema=_ARROW)
                    rows, held = [], 0
        if rows:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), _ARROW)], schema=_ARROW)

    return run


def pack_whole_documents(documents: DataFrame, size: int = 4096, end_id: int = 1,
                         tokenizer: str | None = None) -> DataFrame:
    """Encode whole texts, append ``end_id`` to each and pack them without cutting any
    that fits a sequence; longer ones are cut every ``size`` tokens.

    One row per piece: doc_id, piece (from 0), start (tokens of the document before
    it), length, ids (little-endian unsigned 32-bit), sequence_id (from 0 without
    gaps) and offset in the sequence. A null or empty text is just its end id;
    repeated rows and null ids are packed like any other; other columns are
    ignored; an empty table has no pieces.
    """
    ship_package(documents.sparkSession)
    path = tokenizer or tokenizer_file("word_bpe_49k.json")
    pieces = stored(documents.selectExpr("cast(doc_id as long) doc_id", "text")
                    .mapInArrow(_cut_into_pieces(path, size, end_id), PIECES), "token-pieces")
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    place = _places(plan_sequences(histogram, size))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
    placed = pieces.join(starts, ["length", "part"]).withColumn("_place", place("length", F.col("_before") + F.col("nth")))
    return placed.select("doc_id", "piece", "start", "length", "ids", "_place.sequence_id", "_place.offset")
