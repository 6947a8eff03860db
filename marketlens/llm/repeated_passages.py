"""Removing passages that repeat across documents, by level-wise doubling.

Windows of half the wanted length are looked up first. Those that occur once
can't be part of a repeated passage; only around the others are windows of twice
that length looked up. Half-length windows overlap so much that one per
neighbourhood is enough: the one with the least hash among those inside a full
window, which equal full windows share.

Both look-ups are aggregations by hash that keep the first place and a count, so
a passage in a third of all documents costs each task one row. Texts are
shuffled once, by document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.tables import stored
from marketlens.llm.text_hash import windows, word_hashes
from marketlens.session import ship_package

#: Rows whose words are hashed together.
BATCH_ROWS = 256
PLACES = "hash long, doc_id long, start int"
_PLACES = pa.schema([("hash", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int32())])


class Passages:
    """Full windows of a batch of texts and the half window that stands for each."""

    def __init__(self, texts: list[str | None], length: int):
        self.words, self.begins = word_hashes(texts)
        half = length // 2
        text_of = np.repeat(np.arange(len(texts)), np.diff(self.begins))
        n = max(0, len(self.words) - length + 1)
        # First words of the windows that lie within one text.
        self.starts = np.flatnonzero(text_of[:n] == text_of[length - 1:length - 1 + n])
        self.text_of, self.length = text_of, length
        self.halves = windows(self.words, half)
        self.full = windows(self.words, length)
        self.place = (np.arange(len(self.words)) - self.begins[text_of]).astype(np.uint64)
        self.anchors = self._least(np.uint64(0))

    def _least(self, turn: np.uint64) -> np.ndarray:
        """Position of the least hash among the half windows inside each full one.

        The low bits hold the position in the text, so the minimum also tells where
        it is, in any batch; equal hashes go by these bits, xor ``turn``."""
        spread = self.length - self.length // 2 + 1
        low = np.uint64((1 << (spread - 1).bit_length()) - 1)
        least, width = (self.halves & ~low) | ((self.place[:len(self.halves)] ^ turn) & low), 1
        while width < spread:
            step = min(width, spread - width)
            least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
            width += step
        ahead = (((least[self.starts] ^ turn) & low) - self.place[self.starts]) & low
        return self.starts + ahead.astype(np.int64)

    def chosen(self) -> np.ndarray:
        """All half windows to look up. A text that repeats itself at once can hold the
        least hash twice in one window; then both places count."""
        out = np.zeros(len(self.words), dtype=bool)
        out[self.anchors] = True
        out[self._least(~np.uint64(0))] = True
        return np.flatnonzero(out)


def _flags(size: int, begins: np.ndarray, marked: list[np.ndarray | None]) -> np.ndarray:
    """Which words are listed, given the listed positions of each text."""
    out = np.zeros(size, dtype=bool)
    for begin, places in zip(begins.tolist(), marked):
        if places is not None:
            out[begin + places] = True
    return out


def _lists(column: pa.Array) -> list[np.ndarray | None]:
    """Each row's list as a numpy array, null rows as None."""
    return [x.values.to_numpy(zero_copy_only=False) if x.is_valid else None for x in column]


def _mapped(df: DataFrame, schema, work: Callable[[pa.RecordBatch], pa.RecordBatch]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, BATCH_ROWS):
                yield work(batch.slice(k, BATCH_ROWS))
    return df.mapInArrow(run, schema)


def _places(hashes: np.ndarray, ids: pa.Array, found: Passages, at: np.ndarray) -> pa.RecordBatch:
    text = found.text_of[at]
    rows = pa.record_batch([pa.array(hashes.view(np.int64)), ids.take(pa.array(text)),
                            pa.array((at - found.begins[text]).astype(np.int32))], schema=_PLACES)
    return rows.filter(rows["doc_id"].is_valid())


def _firsts(places: DataFrame, once: bool) -> DataFrame:
    """Per document, the starts of windows that occur first there; with ``once``,
    only those that occur nowhere else."""
    seen = places.groupBy("hash").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count(F.lit(1)).alias("n"))
    if once:
        seen = seen.where("n = 1")
    return seen.groupBy(F.col("first.doc_id").alias("_doc")).agg(F.collect_list("first.start").alias("_starts"))


def remove_repeats(documents: DataFrame, length: int = 20) -> DataFrame:
    """``documents`` with every word removed that lies in a window of ``length``
    words which also starts earlier: in a document with a smaller doc_id, or
    further up in the same one.

    Adds n_words and n_removed. What is kept of a text keeps its white space;
    a line break stands where something was cut. Null texts stay null and count
    no words. Rows without doc_id are neither changed nor compared, and rows that
    share a doc_id count as one place. All windows are judged on the input.
    """
    ship_package(documents.sparkSession)
    texts = documents.drop("n_words", "n_removed")
    names, key = texts.columns, F.col("doc_id").cast("long")

    def anchors(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = Passages(batch["text"].to_pylist(), length)
        at = found.chosen()
        return _places(found.halves[at], batch["doc_id"], found, at)

    halves = _mapped(texts.select(key.alias("doc_id"), "text"), PLACES, anchors)
    single = stored(_firsts(halves, once=True), "single-windows")

    def candidates(found: Passages, singles: pa.Array) -> np.ndarray:
        """Starts of the full windows whose half window occurs elsewhere too."""
        return found.starts[~_flags(len(found.words), found.begins, _lists(singles))[found.anchors]]

    def doubled(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = Passages(batch["text"].to_pylist(), length)
        at = candidates(found, batch["_single"])
        return _places(found.full[at], batch["_id"], found, at)

    # Joined the same way for both uses, so that Spark shuffles the texts once.
    marked = texts.withColumn("_id", key).join(
        single.select(F.col("_doc").alias("_id"), F.col("_starts").alias("_single")), "_id", "left")
    first = _firsts(_mapped(marked.select("_id", "text", "_single"), PLACES, doubled), once=False)
    both = marked.join(first.select(F.col("_doc").alias("_id"), F.col("_starts").alias("_first")), "_id", "left")

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = batch["text"].to_pylist()
        found = Passages(values, length)
        at = candidates(found, batch["_single"])
        at = at[~_flags(len(found.words), found.begins, _lists(batch["_first"]))[at]]
        at = at[np.array(batch["_id"].is_valid().to_pylist(), dtype=bool)[found.text_of[at]]] if len(at) else at
        edge = np.zeros(len(found.words) + 1, dtype=np.int64)
        np.add.at(edge, at, 1)
        np.add.at(edge, at + length, -1)
        gone = np.cumsum(edge)[:-1] > 0
        removed = []
        for k, (a, b) in enumerate(zip(found.begins[:-1].tolist(), found.begins[1:].tolist())):
            removed.append(int(gone[a:b].sum()))
            if removed[-1]:
                values[k] = keep_words(values[k], ~gone[a:b])
        return pa.record_batch([pa.array(values, pa.string()) if n == "text" else batch[n] for n in names]
                               + [pa.array(np.diff(found.begins)), pa.array(removed, pa.int64())],
                               names=[*names, "n_words", "n_removed"])

    schema = texts.limit(0).withColumns({"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")}).schema
    return _mapped(both.select(*names, "_id", "_single", "_first"), schema, cut)


def keep_words(text: str, kept: np.ndarray) -> str:
    """The runs of kept words with the white space inside them, one to a line."""
    data = text.encode("utf-8", "replace")
    raw = np.frombuffer(b" " + data + b" ", np.uint8)
    visible = (raw != 32) & ((raw < 9) | (raw > 13))
    edges = np.flatnonzero(visible[1:] != visible[:-1])
    starts, ends = edges[::2], edges[1::2]
    turns = np.flatnonzero(np.diff(np.concatenate(([False], kept, [False])).astype(np.int8)))
    return b"\n".join(data[starts[a]:ends[b - 1]] for a, b in zip(turns[::2].tolist(), turns[1::2].tolist())).decode()
