"""Ranked search over bit-sliced Bloom signatures.

Documents are indexed in blocks of similar ones. A block is a bit matrix with a
column per document and a row per bit of its Bloom filter, so whether a term
occurs in any document of a block takes a few rows combined with AND. A filter may
show a term too many but never misses one: summing the weights of the terms shown
gives each document an upper bound of its score. Terms are entered once per level
of frequency, which keeps those bounds close.

A search takes the documents with the highest bounds, scores them exactly, and then
rescores every document whose bound reaches the k-th best of those scores. All others
are provably out. Terms are told apart by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.tables import stored
from marketlens.llm.text_hash import mix, word_hashes
from marketlens.session import new_work_path, ship_package

#: Occurrences at which a term is entered once more.
LEVELS = np.array([1, 2, 3, 5, 9, 17], dtype=np.int64)
BITS_PER_ENTRY = 16
PROBES = 8
#: Documents indexed together and bytes of their text; documents of a block and bytes of its unpacked bit matrix.
CHUNK_DOCS, CHUNK_BYTES = 4096, 1 << 24
BLOCK_DOCS, BLOCK_BYTES = 512, 1 << 25
#: Queries answered together, their distinct terms, and terms looked up at once.
QUERY_BLOCK, QUERY_TERMS, TERM_SLICE = 256, 20_000, 2048
INDEX = ("doc_ids binary, lengths binary, width long, slices binary, "
         "terms binary, documents binary, n_docs long, n_terms long")
_INDEX = pa.schema([("doc_ids", pa.binary()), ("lengths", pa.binary()), ("width", pa.int64()), ("slices", pa.binary()),
                    ("terms", pa.binary()), ("documents", pa.binary()), ("n_docs", pa.int64()), ("n_terms", pa.int64())])

# ASCII characters other than letters and digits separate terms; only A-Z are lower-cased.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def term_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms in order, and where each text's terms begin (one more entry than texts)."""
    return word_hashes([(t or "").encode("utf-8", "replace").translate(_FOLD).decode() for t in texts])


def _rows_of(terms: np.ndarray, level: int, width: int) -> np.ndarray:
    """The filter bits of each term at a level of frequency, one row per term."""
    mixed = mix(terms + np.uint64(level + 1))
    step = (mixed & np.uint64(0xFFFFFFFF)) | np.uint64(1)
    return (((mixed >> np.uint64(32))[:, None] + step[:, None] * np.arange(PROBES, dtype=np.uint64))
            % np.uint64(width)).astype(np.int64)


def _index_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, docs, size = [], 0, 0
    for batch in batches:
        for k in range(0, batch.num_rows, 256):
            held.append(batch.slice(k, 256))
            docs, size = docs + held[-1].num_rows, size + held[-1].nbytes
            if docs >= CHUNK_DOCS or size >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(_index_chunk(pa.Table.from_batches(held)), schema=_INDEX)
                held, docs, size = [], 0, 0
    if held:
        yield pa.RecordBatch.from_pylist(_index_chunk(pa.Table.from_batches(held)), schema=_INDEX)


def _index_chunk(batch: pa.Table) -> list[dict]:
    hashes, begins = term_hashes(batch["text"].to_pylist())
    found = [np.unique(hashes[a:b], return_counts=True) for a, b in zip(begins[:-1], begins[1:])]
    lengths = np.diff(begins)
    terms, documents = np.unique(np.concatenate([t for t, _ in found]), return_counts=True)
    rows = [{"terms": terms.tobytes(), "documents": documents.astype(np.int64).tobytes(),
             "n_docs": int((lengths > 0).sum()), "n_terms": int(lengths.sum())}]
    entries = [sum(int((counts >= level).sum()) for level in LEVELS) for _, counts in found]
    ids = batch["doc_id"].to_pylist()
    order = sorted((k for k, n in enumerate(entries) if n and ids[k] is not None), key=entries.__getitem__)
    while order:
        # Documents of a block have alike filters: the largest has at most about twice the entries of the smallest.
        n = 1
        while (n < min(len(order), BLOCK_DOCS) and entries[order[n]] <= 2 * entries[order[0]] + 64
               and (n + 1) * BITS_PER_ENTRY * entries[order[n]] <= BLOCK_BYTES):
            n += 1
        block, order = order[:n], order[n:]
        width = BITS_PER_ENTRY * entries[block[-1]]
        bits = np.zeros((width, n), dtype=bool)
        for column, doc in enumerate(block):
            for level, least in enumerate(LEVELS):
                bits[_rows_of(found[doc][0][found[doc][1] >= least], level, width), column] = True
        rows.append({"doc_ids": np.array([ids[d] for d in block], dtype=np.int64).tobytes(),
                     "lengths": lengths[block].astype(np.int64).tobytes(), "width": width,
                     "slices": np.packbits(bits, axis=1).tobytes()})
    return rows


def index_documents(documents: DataFrame) -> DataFrame:
    """Bit-sliced signatures of all documents, and counts of documents by term.

    Rows hold either the block columns (doc_ids to slices) or the counts. Null
    and empty texts have no terms and are in no block; documents with a null id
    are counted but can't be found.
    """
    ship_package(documents.sparkSession)
    return stored(documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(_index_rows, INDEX),
                  "term-signatures")


def saturation(tf: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """How much ``tf`` occurrences count in documents of a length norm, in millionths."""
    return 1_000_000_000 * tf // (1000 * tf + 12 * norm)


def length_norm(lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    return 75 + 25 * lengths * n_docs // n_terms


class _Queries:
    """Weighted terms of a block of queries, for use inside tasks."""

    def __init__(self, terms: np.ndarray, entries: np.ndarray, n_queries: int, n_docs: int, n_terms: int):
        self.terms, self.entries, self.n = terms, entries, n_queries
        self.n_docs, self.n_terms = n_docs, n_terms

    def weights(self, columns: np.ndarray | slice, dtype=np.float64) -> np.ndarray:
        """Weight of each query's terms, repeats included: a row per query, a column per term."""
        table = np.zeros((self.n, len(self.terms)), dtype=dtype)
        table[self.entries[:, 0], self.entries[:, 1]] = self.entries[:, 2]
        return table[:, columns]

    def bounds(self, lengths: np.ndarray, width: int, slices: bytes) -> np.ndarray:
        """Upper bounds of the scores of a block's documents: a row per query."""
        n = len(lengths)
        matrix = np.frombuffer(slices, np.uint8).reshape(width, -1)
        norm = length_norm(lengths, self.n_docs, self.n_terms)
        # A term shown up to a level occurs less often than the next level asks for.
        most = [np.zeros(n, np.int64), *(np.full(n, t - 1) for t in LEVELS[1:]), np.maximum(lengths, 1)]
        worth = np.array([saturation(tf, norm) for tf in most], dtype=np.float64)
        out = np.zeros((self.n, n))
        for k in range(0, len(self.terms), TERM_SLICE):
            rows = np.arange(k, min(k + TERM_SLICE, len(self.terms)))
            shown, reached = None, None
            for level in range(len(LEVELS)):
                packed = np.bitwise_and.reduce(matrix[_rows_of(self.terms[rows], level, width)], axis=1)
                if level == 0:
                    some = packed.any(axis=1)
                    rows, packed = rows[some], packed[some]
                    shown = packed
                    reached = np.unpackbits(packed, axis=1, count=n)
                else:
                    shown = shown & packed
                    reached += np.unpackbits(shown, axis=1, count=n)
                if not len(rows) or not shown.any():
                    break
            out += self.weights(rows) @ worth[reached, np.arange(n)]
        return out


def _highest_bounds(queries: _Queries, k: int):
    """The k documents with the highest bounds that a task finds for each query."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros((queries.n, 0))
        docs = np.zeros((queries.n, 0), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["doc_ids"], np.int64)
                bounds = queries.bounds(np.frombuffer(row["lengths"], np.int64), row["width"], row["slices"])
                best = np.concatenate((best, bounds), axis=1)
                docs = np.concatenate((docs, np.broadcast_to(ids, bounds.shape)), axis=1)
                if best.shape[1] > k:
                    top = np.argpartition(-best, k - 1, axis=1)[:, :k]
                    best, docs = np.take_along_axis(best, top, 1), np.take_along_axis(docs, top, 1)
        query, place = np.nonzero(best > 0)
        yield pa.record_batch({"query": query, "doc_id": docs[query, place], "bound": best[query, place]})

    return run


def _reaching(queries: _Queries, least: np.ndarray):
    """Documents whose bound reaches the least score that counts for a query."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["doc_ids"], np.int64)
                bounds = queries.bounds(np.frombuffer(row["lengths"], np.int64), row["width"], row["slices"])
                query, place = np.nonzero(bounds >= least[:, None])
                yield pa.record_batch({"query": query, "doc_id": ids[place]})

    return run


def _exact_scores(queries: _Queries):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = queries.weights(slice(None), np.int64)
        for batch in batches:
            hashes, begins = term_hashes(batch["text"].to_pylist())
            out = [np.empty((0, 3), np.int64)]
            for doc, wanted, a, b in zip(batch["doc_id"].to_pylist(), batch["queries"].to_pylist(), begins, begins[1:]):
                terms, tf = np.unique(hashes[a:b], return_counts=True)
                place = np.searchsorted(queries.terms, terms)
                known = queries.terms[np.minimum(place, len(queries.terms) - 1)] == terms
                worth = saturation(tf[known], length_norm(b - a, queries.n_docs, queries.n_terms))
                score = weights[np.ix_(wanted, place[known])] @ worth
                out.append(np.column_stack((wanted, np.full(len(wanted), doc), score)))
            query, doc, score = np.concatenate(out).T
            yield pa.record_batch({"query": query, "doc_id": doc, "score": score})

    return run


def _scored(documents: DataFrame, pairs: DataFrame, queries: _Queries, k: int) -> DataFrame:
    """The k best exact scores above 0 of each query among (query, doc_id) pairs.

    Documents wanted by several queries are read once. The pairs are a written
    table, so Spark broadcasts them only if their real size allows."""
    wanted = pairs.groupBy("doc_id").agg(F.collect_set("query").alias("queries"))
    texts = documents.selectExpr("cast(doc_id as long) doc_id", "text").join(wanted, "doc_id")
    scores = texts.mapInArrow(_exact_scores(queries), "query long, doc_id long, score long").where("score > 0")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _query_blocks(queries: DataFrame, id_column: str) -> Iterator[list[tuple]]:
    """(id, distinct terms, occurrences) of the queries, a bounded number at a time."""
    block, size = [], 0
    for row in queries.select(id_column, "text").toLocalIterator():
        terms, counts = np.unique(term_hashes([row["text"]])[0], return_counts=True)
        if len(block) == QUERY_BLOCK or block and size + len(terms) > QUERY_TERMS:
            yield block
            block, size = [], 0
        if len(terms):
            block.append((row[id_column], terms, counts))
            size += len(terms)
    if block:
        yield block


def _documents_by_term(index: DataFrame, terms: np.ndarray) -> np.ndarray:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                known, many = np.frombuffer(row["terms"], np.uint64), np.frombuffer(row["documents"], np.int64)
                if len(known):
                    place = np.minimum(np.searchsorted(known, terms), len(known) - 1)
                    total += np.where(known[place] == terms, many[place], 0)
        hit = np.flatnonzero(total)
        yield pa.record_batch({"term": hit, "n": total[hit]})

    counts = index.where("terms is not null").select("terms", "documents").mapInArrow(run, "term long, n long")
    out = np.zeros(len(terms), np.int64)
    for row in counts.groupBy("term").agg(F.sum("n").alias("n")).collect():
        out[row["term"]] = row["n"]
    return out


def search(documents: DataFrame, queries: DataFrame, k: int = 20, id_column: str = "item_id",
           index: DataFrame | None = None) -> DataFrame:
    """The ``k`` documents with the highest scores for each query text.

    Rows: the query's id, rank (from 1), doc_id, score; equal scores by ascending
    doc_id, scores of 0 left out. A term weighs floor(1000 ln((2N+2)/(2df+1)));
    frequency and length count as ``saturation`` and ``length_norm`` say. Queries
    are answered in blocks, each against all documents; ``index`` is reused if given.

    Queries without terms have no rows, nor has any query if no document has a
    term. Repeated query rows are answered each; repeated documents are ranked each.
    """
    spark = documents.sparkSession
    index = index_documents(documents) if index is None else index
    blocks = index.where("doc_ids is not null").select("doc_ids", "lengths", "width", "slices")
    n_docs, n_terms = index.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    id_type = queries.schema[id_column].dataType
    answers = None
    path = new_work_path(spark, "search-answers")
    for block in _query_blocks(queries, id_column) if n_terms else ():
        terms = np.unique(np.concatenate([t for _, t, _ in block]))
        df = _documents_by_term(index, terms)
        weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in df.tolist()])
        entries = np.concatenate([np.column_stack((np.full(len(t), q), np.searchsorted(terms, t),
                                                   c * weight[np.searchsorted(terms, t)]))
                                  for q, (_, t, c) in enumerate(block)])
        asked = _Queries(terms, entries, len(block), n_docs, n_terms)
        order = Window.partitionBy("query").orderBy(F.desc("bound"), "doc_id")
        first = (blocks.mapInArrow(_highest_bounds(asked, k), "query long, doc_id long, bound double")
                 .withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= k).select("query", "doc_id"))
        least = np.ones(len(block))
        for row in (_scored(documents, stored(first, "search-seeds"), asked, k).where(F.col("rank") == k).collect()):
            least[row["query"]] = row["score"]
        pairs = stored(blocks.mapInArrow(_reaching(asked, least), "query long, doc_id long"), "search-candidates")
        names = spark.createDataFrame([(q, i) for q, (i, *_) in enumerate(block)],
                                      f"query long, {id_column} {id_type.simpleString()}")
        answers = _scored(documents, pairs, asked, k).join(names, "query").select(id_column, "rank", "doc_id", "score")
        answers.write.mode("append").parquet(path)
    if answers is None:
        return spark.createDataFrame([], f"{id_column} {id_type.simpleString()}, rank int, doc_id long, score long")
    return spark.read.schema(answers.schema).parquet(path)
