"""Whole-document packing, ranked search and hard negatives against brute force.

All texts, vectors and labels here are made up for the tests."""

import bisect
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlens.llm import hard_negatives, lexical_search, queries
from marketlens.llm.tokens import tokenizer_file
from marketlens.llm.whole_packing import pack_whole_documents, plan_sequences
from marketlens.llm.word_tokens import WordEncoder

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}
DOCS = "doc_id long, text string, length string, n string, score string"


def texts():
    rng = random.Random(3)
    words = [f"w{k}" for k in range(300)] + ["É", "ß", "The", "日本", "don't", "x.y,z"]
    out = [" ".join(rng.choices(words, k=rng.choice([1, 8, 40, 300]))) for _ in range(120)]
    return out + [out[5]] * 30 + [None, "", " \n\t", "...", "The the THE", "w1 " * 5000, "<|endoftext|> x", "a" * 4000]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(k, t, "clash", None, "x") for k, t in enumerate(texts())], DOCS).repartition(5)


# ---- packing -----------------------------------------------------------------

def best_fit_decreasing(lengths, size):
    rooms, n = [], 0
    for length in sorted(lengths, reverse=True):
        k = bisect.bisect_left(rooms, length)
        if k < len(rooms):
            room = rooms.pop(k)
        else:
            room, n = size, n + 1
        bisect.insort(rooms, room - length)
    return n


@settings(max_examples=300, deadline=None)
@given(st.integers(3, 60).flatmap(lambda size: st.tuples(st.just(size), st.lists(st.integers(1, size), max_size=60))))
def test_plan_places_every_piece_once_without_overlap(case):
    size, lengths = case
    places, placed = defaultdict(list), Counter()
    for length, pieces, first, offset, per in plan_sequences(Counter(lengths), size):
        placed[length] += pieces
        for k in range(pieces):
            places[first + k // per].append((offset + k % per * length, length))
    assert placed == Counter(lengths)
    assert sorted(places) == list(range(len(places)))
    for pieces in places.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= size
    assert len(places) <= best_fit_decreasing(lengths, size) + 1


def test_word_encoder_gives_the_ids_of_the_library():
    path = tokenizer_file("word_bpe_49k.json")
    odd = texts() + ["a\x0bb\x0cc", "3.14 it's.'s ...x.,y", "É é ́a ΑΣ. ΑΣ", "日本　語 \xa0x\x1cy\x85z", "İ ǅ ﬁ x\x00y"]
    want = Tokenizer.from_file(path).encode_batch([t or "" for t in odd], add_special_tokens=False)
    got = WordEncoder(path).encode(odd)
    assert [g.tolist() for g in got] == [w.ids for w in want]


def test_whole_documents_are_packed_once_and_cut_only_if_too_long(documents):
    size = 256
    pieces = pack_whole_documents(documents, size=size, end_id=1).collect()
    encoder = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length
        by_doc[p.doc_id].append((p.piece, p.start, ids))
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for doc, text in enumerate(texts()):
        want = encoder.encode(text or "", add_special_tokens=False).ids + [1]
        assert sorted(by_doc[doc]) == [(k, s, want[s:s + size]) for k, s in enumerate(range(0, len(want), size))]
    for placed in by_sequence.values():
        placed.sort()
        assert [o for o, _ in placed] == [sum(n for _, n in placed[:k]) for k in range(len(placed))]
        assert sum(n for _, n in placed) <= size
    assert len(by_sequence) <= best_fit_decreasing([p.length for p in pieces], size)


# ---- ranked search -------------------------------------------------------------

def ranked(documents, items, k):
    counts = {d: Counter(TERM.findall(t.translate(LOWER))) for d, t in documents if t}
    counts = {d: c for d, c in counts.items() if c}
    n_docs, n_terms = len(counts), sum(sum(c.values()) for c in counts.values())
    df = Counter(w for c in counts.values() for w in c)
    out = []
    for item, text in items:
        scores = []
        for d, c in counts.items():
            norm = 75 + 25 * sum(c.values()) * n_docs // n_terms
            scores.append((-sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1)))
                                * (10 ** 9 * c[w] // (1000 * c[w] + 12 * norm))
                                for w in TERM.findall((text or "").translate(LOWER)) if c[w]), d))
        out += [(item, r + 1, d, -s) for r, (s, d) in enumerate(sorted(s for s in scores if s[0] < 0)[:k])]
    return sorted(out)


def test_search_finds_the_best_documents(spark, documents, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERY_BLOCK", 4)  # several blocks of queries
    items = [(1, "w1 w2 w2 W3 the"), (2, None), (3, ""), (4, "unknown terms only"), (5, texts()[5]), (6, "DON'T, É é!"),
             (7, "w1"), (8, "日本 w7 w9 " * 3), (9, texts()[40])]
    asked = spark.createDataFrame(items, "item_id long, text string")
    got = lexical_search.search(documents, asked, 7)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == ranked(list(enumerate(texts())), items, 7)


def test_search_without_documents_or_queries(spark, documents):
    none = spark.createDataFrame([], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "w1")], "item_id long, text string")
    assert lexical_search.search(none, asked).count() == 0
    assert lexical_search.search(documents, asked.limit(0)).count() == 0
    assert lexical_search.search(documents.withColumn("text", F.lit(None).cast("string")), asked).count() == 0


# ---- hard negatives --------------------------------------------------------------

def vectors():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(3, 12))
    rows = []
    for k in range(600):
        label = int(rng.integers(3))
        vector = (centres[label] * rng.uniform(0.2, 2) + rng.normal(size=12)).tolist() if k % 4 else [0.5] * 12
        rows.append((k, vector, label))
    odd = [[None] * 12, [float("nan")] * 12, None, [], [0.0] * 12, [1.0] * 5, [float("inf")] + [0.0] * 11]
    return rows + [(600 + k, v, 1) for k, v in enumerate(odd)] + [(620, [1.0] * 12, None)]


def mined(rows, k, percent):
    known = [(i, np.floor(256 * np.array(v)).astype(int), label) for i, v, label in rows
             if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, a, label in known:
        if anchor % 20:
            continue
        scored = sorted((-int(a[:len(v)] @ v[:len(a)]), i, other) for i, v, other in known)
        for p, positive, _ in [s for s in scored if s[2] == label and s[1] != anchor][:k]:
            near = [s for s in scored if s[2] != label and percent * -p <= 100 * -s[0] <= 100 * -p][:k]
            out += [(anchor, positive, r + 1, i, -p, -s) for r, (s, i, _) in enumerate(near)]
    return sorted(out)


@pytest.mark.parametrize("wide", [0.0, 0.25, 1.0])
def test_hard_negatives_match_brute_force(spark, monkeypatch, wide):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 20)
    monkeypatch.setattr(hard_negatives, "WIDE", wide)
    rows = vectors()
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("size", F.lit("x"))
    got = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 20 == 0, 4, 4, 70)
    assert sorted(map(tuple, got.collect())) == mined(rows, 4, 70)


def test_coordinate_ranges_keep_every_row_that_can_reach_the_score():
    rng = np.random.default_rng(1)
    vectors_ = rng.integers(-200, 200, size=(500, 6))
    rows = [{"vec_id": k, "label": 0, "vector": v.tolist()} for k, v in enumerate(rng.integers(-200, 200, size=(30, 6)))]
    anchors = hard_negatives._Anchors(rows)
    scores = anchors.vectors @ vectors_.T
    least = np.sort(scores, axis=1)[:, -3].astype(float)
    ordered = np.argsort(hard_negatives._units(vectors_)[0], axis=0).T.astype(np.uint16)
    kept = {a: set(found[s >= least[a]].tolist()) for a, found, s in anchors.near(vectors_, ordered, least)}
    assert kept == {a: set(np.flatnonzero(scores[a] >= least[a]).tolist()) for a in range(30)}


def test_hard_negatives_of_tables_without_rows_or_anchors(spark):
    table = spark.createDataFrame(vectors()[:50], "vec_id long, embedding array<double>, label int")
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.col("vec_id") == 0).count() == 0
    assert hard_negatives.mine_hard_negatives(table, F.col("vec_id") < 0).count() == 0


# ---- jobs over a folder of tables ---------------------------------------------------

def test_jobs_return_whole_tables(spark, sf0001):
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    packed = queries.whole_document_sequences(spark, sf0001)
    assert packed.select("doc_id").distinct().count() == documents.count()
    items = spark.read.parquet(f"{sf0001}/benchmark.parquet").select("item_id", "text").collect()
    want = ranked([tuple(r) for r in documents.select("doc_id", "text").collect()], items, 20)
    assert sorted(map(tuple, queries.benchmark_neighbours(spark, sf0001).collect())) == want
