"""Mining hard negatives: vectors of another label that are nearly as close to an
anchor as its positives.

Vectors are kept in buckets of alike length. A bucket also holds, for each
coordinate, its rows in the order of that coordinate's value. If an anchor needs a
certain score, then the longest vector of a bucket tells the least cosine, and that
cosine tells in which range each coordinate must lie. The ranges of the anchor's
largest coordinates, cut out of the sorted lists and intersected, leave the
candidates, whose scores are then computed exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.tables import stored
from marketlens.session import new_work_path, ship_package

#: Vectors of a bucket, anchors answered together, coordinates whose ranges are intersected.
BUCKET_ROWS, ANCHOR_BLOCK, FOCUS = 4096, 4096, 4
#: An anchor is compared with a whole bucket if its narrowest range leaves more than this share.
WIDE = 0.25
BUCKETS = "ids binary, labels binary, size long, vectors binary, ordered binary"
_BUCKETS = pa.schema([("ids", pa.binary()), ("labels", pa.binary()), ("size", pa.int64()), ("vectors", pa.binary()),
                      ("ordered", pa.binary())])


def whole_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id, label and the vector in whole steps of 1 / ``scale``, rounded down, with its squared length.

    Rows with a null id, label or vector, or with a component that is null or not finite, are left out."""
    x = F.transform("embedding", lambda v: v.cast("double"))
    finite = F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    steps = F.transform("embedding", lambda v: F.floor(v.cast("double") * scale))
    return (embeddings.where("vec_id is not null and label is not null and embedding is not null").where(finite)
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                    steps.alias("vector"))
            .withColumn("squared", F.aggregate("vector", F.lit(0.0), lambda s, v: s + v.cast("double") * v)))


def _matrix(vectors: list[list[int]], size: int) -> np.ndarray:
    out = np.zeros((len(vectors), size), dtype=np.int64)
    for row, v in zip(out, vectors):
        row[:len(v)] = v
    return out


def _units(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
    return vectors / np.maximum(lengths, 1e-300)[:, None], lengths


def _bucket_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[dict] = []

    def bucket() -> pa.RecordBatch:
        vectors = _matrix([r["vector"] for r in held], max(len(r["vector"]) for r in held))
        return pa.RecordBatch.from_pylist([{
            "ids": np.array([r["vec_id"] for r in held], np.int64).tobytes(),
            "labels": np.array([r["label"] for r in held], np.int64).tobytes(),
            "size": vectors.shape[1], "vectors": vectors.tobytes(),
            "ordered": np.argsort(_units(vectors)[0], axis=0).T.astype(np.uint16).tobytes()}], schema=_BUCKETS)

    for batch in batches:
        for row in batch.select(["vec_id", "label", "vector"]).to_pylist():
            held.append(row)
            if len(held) == BUCKET_ROWS:
                yield bucket()
                held.clear()
    if held:
        yield bucket()


def length_buckets(vectors: DataFrame) -> DataFrame:
    """Buckets of vectors of alike length, longest first, each with its sorted coordinate lists.

    The id is part of the range key, so any number of equal vectors spreads over many tasks."""
    order = [F.desc("squared"), F.col("vec_id")]
    return stored(vectors.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_bucket_rows, BUCKETS),
                  "vector-buckets")


class _Anchors:
    """A block of anchors, for use inside tasks."""

    def __init__(self, rows: list):
        self.ids = np.array([r["vec_id"] for r in rows], np.int64)
        self.labels = np.array([r["label"] for r in rows], np.int64)
        self.vectors = _matrix([r["vector"] for r in rows], max(len(r["vector"]) for r in rows))

    def near(self, vectors: np.ndarray, ordered: np.ndarray, least: np.ndarray) -> Iterator[tuple]:
        """(anchor, rows, scores) of a bucket: all rows whose score can reach the anchor's ``least`` are
        among them. Anchors that no row can satisfy are missing."""
        size = max(vectors.shape[1], self.vectors.shape[1])
        vectors = np.pad(vectors, ((0, 0), (0, size - vectors.shape[1])))
        anchors = np.pad(self.vectors, ((0, 0), (0, size - self.vectors.shape[1])))
        # Floating-point products are exact up to 2**53, and faster.
        exact = size * float(np.abs(vectors).max(initial=0)) * float(np.abs(anchors).max(initial=0)) < 2 ** 53
        numbers = np.float64 if exact else np.int64
        units, lengths = _units(vectors)
        anchor_units, anchor_lengths = _units(anchors)
        vectors, anchors = vectors.astype(numbers), anchors.astype(numbers)
        most = anchor_lengths * lengths.max()
        cosine = np.clip(least / np.maximum(most, 1e-300) - 1e-9, -1, 1)
        live = np.flatnonzero((least <= most * (1 + 1e-9)) | (least <= 0))
        # With an angle a between anchor and axis, and at most c between anchor and row,
        # the row's angle to that axis lies between a - c and a + c.
        focus = np.argsort(-np.abs(anchor_units), axis=1)[:, :min(FOCUS, ordered.shape[0])]
        angle = np.arccos(np.clip(np.take_along_axis(anchor_units, focus, 1), -1, 1))
        reach = np.where(least > 0, np.arccos(cosine), np.pi)[:, None]
        low, high = np.cos(np.minimum(angle + reach, np.pi)) - 1e-9, np.cos(np.maximum(angle - reach, 0)) + 1e-9
        wide = []
        for a in live.tolist():
            cuts = []
            for f, x, y in zip(focus[a].tolist(), low[a], high[a]):
                if f < ordered.shape[0]:
                    values = units[:, f]
                    cuts.append((np.searchsorted(values, x, sorter=ordered[f]),
                                 np.searchsorted(values, y, side="right", sorter=ordered[f]), f))
            begin, end, first = min(cuts, key=lambda c: c[1] - c[0], default=(0, len(units), 0))
            if end - begin > WIDE * len(units):
                wide.append(a)
                continue
            rows = ordered[first][begin:end]
            for f, x, y in zip(focus[a].tolist(), low[a], high[a]):
                values = units[rows, f]
                rows = rows[(values >= x) & (values <= y)]
            if len(rows):
                yield a, rows, (vectors[rows] @ anchors[a]).astype(np.int64)
        everything = np.arange(len(units))
        for k in range(0, len(wide), 256):
            for a, scores in zip(wide[k:k + 256], anchors[wide[k:k + 256]] @ vectors.T):
                yield a, everything, scores.astype(np.int64)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores, equal ones by ascending id."""
    if len(scores) > k:
        enough = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
        scores, ids = scores[enough], ids[enough]
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def _search(anchors: _Anchors, lists: int, k: int, least: np.ndarray, eligible: Callable) -> Callable:
    """Per task, the k best rows of each list of each anchor. ``eligible(a, ids, labels, scores)``
    gives a mask of rows for each list; ``least[a, i]`` is the lowest score that list i takes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.empty(0, np.int64)
        best = {}
        needed = least.astype(np.float64).copy()
        for batch in batches:
            for row in batch.to_pylist():
                ids, labels = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["labels"], np.int64)
                vectors = np.frombuffer(row["vectors"], np.int64).reshape(len(ids), row["size"])
                ordered = np.frombuffer(row["ordered"], np.uint16).reshape(row["size"], len(ids))
                for a, rows, scores in anchors.near(vectors, ordered, needed.min(axis=1)):
                    for i, mask in enumerate(eligible(a, ids[rows], labels[rows], scores)):
                        mask = mask & (scores >= needed[a, i])
                        if mask.any():
                            old = best.get((a, i), (none, none))
                            best[a, i] = _best(np.concatenate((old[0], scores[mask])),
                                               np.concatenate((old[1], ids[rows][mask])), k)
                            if len(best[a, i][0]) == k:
                                needed[a, i] = max(needed[a, i], best[a, i][0][-1])
        for (a, i), (scores, ids) in best.items():
            yield pa.record_batch({"anchor": np.full(len(ids), a), "list": np.full(len(ids), i), "vec_id": ids,
                                   "score": scores})

    return run


def _ranked(buckets: DataFrame, search: Callable, k: int) -> DataFrame:
    order = Window.partitionBy("anchor", "list").orderBy(F.desc("score"), "vec_id")
    return (buckets.mapInArrow(search, "anchor long, list long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))


def _anchor_blocks(anchors: DataFrame) -> Iterator[list]:
    block = []
    for row in anchors.select("vec_id", "label", "vector").toLocalIterator():
        block.append(row)
        if len(block) == ANCHOR_BLOCK:
            yield block
            block = []
    if block:
        yield block


def mine_hard_negatives(embeddings: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5,
                        percent: int = 80, scale: int = 256) -> DataFrame:
    """Hard negatives for each anchor and each of its positives.

    ``embeddings`` has vec_id, label and embedding; ``anchors`` is a condition on
    vec_id and label. A score is the inner product with the anchor, in whole steps
    (see ``whole_vectors``), so it is exact; equal scores go by ascending vec_id.
    An anchor's positives are the ``positives`` best other rows of its label. A
    positive's negatives are the ``negatives`` best rows of other labels that score
    at most as high, and at least ``percent`` percent as high, as the positive.

    Rows: anchor_id, positive_id, rank (from 1), negative_id, positive_score,
    negative_score. Anchors are answered in blocks, each against all vectors.
    Missing components of shorter vectors count as 0. Repeated rows are vectors of
    their own, but never positives of an anchor with their id. An empty table, or one without
    anchors, gives no rows.
    """
    spark = embeddings.sparkSession
    ship_package(spark)
    vectors = whole_vectors(embeddings, scale)
    buckets = length_buckets(vectors)
    schema = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, "
              "negative_score long")
    path = new_work_path(spark, "hard-negatives")
    spark.createDataFrame([], schema).write.parquet(path)
    for rows in _anchor_blocks(vectors.where(anchors)):
        block = _Anchors(rows)
        ids, labels = block.ids, block.labels

        def same_label(a, near, near_labels, scores):
            return [(near_labels == labels[a]) & (near != ids[a])]

        lowest = np.full((len(rows), 1), -np.inf)
        found = _ranked(buckets, _search(block, 1, positives, lowest, same_label), positives).collect()
        # Scores of missing positives are below any that a negative could have.
        score = np.full((len(rows), positives), -1, dtype=np.int64)
        for r in found:
            score[r["anchor"], r["rank"] - 1] = r["score"]
        least = np.where(score >= 0, -(-percent * score // 100), np.inf)

        def near_positive(a, near, near_labels, scores):
            other = near_labels != labels[a]
            return [other & (scores <= p) for p in score[a]]

        names = spark.createDataFrame(
            [(r["anchor"], r["rank"] - 1, int(ids[r["anchor"]]), r["vec_id"], r["score"]) for r in found],
            "anchor long, list long, anchor_id long, positive_id long, positive_score long")
        mined = _ranked(buckets, _search(block, positives, negatives, least, near_positive), negatives)
        (mined.join(names, ["anchor", "list"])
         .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                 F.col("score").alias("negative_score"))
         .write.mode("append").parquet(path))
    return spark.read.schema(schema).parquet(path)
