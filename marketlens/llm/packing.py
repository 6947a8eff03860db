"""Packing tokenized documents into training sequences of balanced cost.

Attention makes one long document dearer than many short ones of the same
length. Pieces are therefore placed by estimated cost, linear plus quadratic:
longest first, each into the cheapest sequence that still has room. Documents
are packed in pools as tasks read them, so nothing is shuffled and a pool has
the same size however large the table is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from marketlens.llm.tokens import ID, encoder, tokenizer_file
from marketlens.session import ship_package

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
_ARROW = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])
#: Tokens packed together: about a thousand sequences of 2048.
POOL_TOKENS = 1 << 21


def sequence_sizes(tokens: int, size: int) -> list[int]:
    """Sizes that hold ``tokens`` exactly: full sequences, and powers of two for the
    rest. Sequences of those lengths need no padding."""
    full, rest = divmod(tokens, size)
    return [size] * full + [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]


def pack(lengths: list[int], size: int = 2048, quadratic: float = 1 / 2048) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) of documents of these lengths.

    A piece of n tokens costs n + ``quadratic`` * n * n. Longer documents first
    fill whole sequences. A rest that fits nowhere is cut at the emptiest
    sequence. All sequences end up full.
    """
    sizes = sequence_sizes(sum(lengths), size)
    n_full = sizes.count(size)
    out, rests, used = [], [], 0
    for doc, n in enumerate(lengths):
        start = 0
        while n - start >= size and used < n_full:
            out.append((doc, start, size, used, 0))
            used, start = used + 1, start + size
        if n > start:
            rests.append((n - start, doc, start))
    free = np.array(sizes[used:], dtype=np.int64)
    room, cost = free.copy(), np.zeros(len(free))
    for n, doc, start in sorted(rests, key=lambda r: (-r[0], r[1])):
        while n:
            fits = free >= n
            k = int(np.where(fits, cost, np.inf).argmin()) if fits.any() else int(free.argmax())
            part = min(n, int(free[k]))
            out.append((doc, start, part, used + k, int(room[k] - free[k])))
            free[k] -= part
            cost[k] += part + quadratic * part * part
            start, n = start + part, n - part
    return out


def pack_documents(documents: DataFrame, size: int = 2048, end_id: int = 1, tokenizer: str | None = None,
                   quadratic: float = 1 / 2048, pool_tokens: int = POOL_TOKENS) -> DataFrame:
    """Encode whole texts, append ``end_id`` to each and pack them.

    One row per piece: doc_id, start (tokens of the document before it), length,
    ids (little-endian unsigned 32-bit), doc_tokens, sequence_id, and offset in
    the sequence. Each token lies in one piece. A null or empty text is just
    its end id; repeated rows are packed each; an empty table has no pieces.
    """
    ship_package(documents.sparkSession)
    path = tokenizer or tokenizer_file()

    def rows(pool: list[tuple[int | None, np.ndarray]], first: int) -> tuple[pa.RecordBatch, int]:
        pieces = pack([len(ids) for _, ids in pool], size, quadratic)
        columns = ([pool[d][0] for d, *_ in pieces], [p[1] for p in pieces], [p[2] for p in pieces],
                   [pool[d][1][s:s + n].tobytes() for d, s, n, *_ in pieces],
                   [len(pool[d][1]) for d, *_ in pieces], [first + p[3] for p in pieces], [p[4] for p in pieces])
        return (pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, _ARROW)], schema=_ARROW),
                first + 1 + max(p[3] for p in pieces))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(path).encode, np.array([end_id], dtype=ID)
        following = TaskContext.get().partitionId() << 40
        pool, held = [], 0
        for batch in batches:
            for k in range(0, batch.num_rows, 512):
                part = batch.slice(k, 512)
                for doc_id, ids in zip(part["doc_id"].to_pylist(), encode(part["text"].to_pylist())):
                    pool.append((doc_id, np.concatenate((ids, end))))
                    held += len(ids) + 1
                    if held >= pool_tokens:
                        out, following = rows(pool, following)
                        yield out
                        pool, held = [], 0
        if pool:
            yield rows(pool, following)[0]

    return documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, PIECES)
