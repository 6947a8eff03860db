"""A quality classifier trained from weak labels.

Several labellers vote on each document: heuristics on its text, and human
annotations where there are any. Expectation-maximisation over the counts of
vote patterns estimates how each labeller votes on good and on bad documents,
without trusting any of them. What toxic language looks like is learned from
annotated documents: two word lists, each from a half of them, are two labellers. The resulting probabilities label a bounded sample
of documents, on which a linear scorer over hashed words is trained; it then
judges every whole text. Junk and toxic language are two separate questions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.lexical_search import term_hashes
from marketlens.llm.text_hash import word_hashes
from marketlens.session import ship_package

#: Words of a list at most, documents that must hold a word, and the share of them that must be toxic.
LIST_WORDS, LIST_DOCUMENTS, LIST_SHARE = 20, 6, 0.8
#: Documents that the scorer is trained on, at most.
TRAINING_ROWS = 12_000
#: Texts that a task hashes at once; the hashes take several times the room of the texts.
BATCH_ROWS = 256
ASPECTS = ("junk", "toxic")


def measures(text: Column) -> dict[str, Column]:
    """What the heuristics look at in a text, by the name of the column that holds it."""
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.trim(x)) > 0)
    return {
        "_letters": F.greatest(F.char_length(F.regexp_replace(text, r"\P{L}+", "")), F.lit(1)),
        "_words": F.greatest(F.regexp_count(text, F.lit(r"\S+")), F.lit(1)),
        "_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>{}=\\^~]")),
        "_shouting": F.regexp_count(text, F.lit(r"\p{Lu}{3,}")),
        "_repeated": 1 - F.size(F.array_distinct(lines)) / F.greatest(F.size(lines), F.lit(1)),
        "_stutter": text.rlike(r"(?<!\S)(\S++)(?:\s\1){4}(?!\S)"),
    }


def junk_votes() -> dict[str, Column]:
    """Votes of the heuristics on junk, from the columns of ``measures``: 1 bad, 0 good,
    2 looked and found nothing."""
    symbols, shouting = F.col("_symbols") / F.col("_letters"), F.col("_shouting") / F.col("_words")
    repeated, stutter = F.col("_repeated"), F.col("_stutter")

    def bad_if(test: Column) -> Column:
        return F.when(test, 1).otherwise(2)

    return {"symbols": bad_if(symbols > 0.05), "shouting": bad_if(shouting > 0.1),
            "repetition": bad_if(repeated > 0.3), "stutter": bad_if(stutter),
            "prose": F.when((symbols < 0.01) & (shouting < 0.02) & (repeated < 0.1) & ~stutter, 0).otherwise(2)}


def telling_words(documents: DataFrame, toxic: DataFrame, rows: int) -> list[list[str]]:
    """Two lists of words that stand almost only in toxic documents, each learned from
    one half of at most ``rows`` annotated ones (_id and _toxic, chosen by a hash of their id).
    Lists are empty if there are too few annotations to tell."""
    chosen = toxic.where(F.col("_toxic").isin(0.0, 1.0)).orderBy(F.xxhash64("_id"), "_id").limit(rows)
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))
    half = F.pmod(F.xxhash64("_id", F.lit("half")), F.lit(2))
    best = Window.partitionBy("half").orderBy(F.desc("toxic"), "word")
    # At most ``rows`` short rows are broadcast, so texts stay where they are.
    listed = (documents.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
              .select("_id", half.alias("half"), "_toxic", F.explode(words).alias("word")).distinct()
              .groupBy("half", "word").agg(F.count(F.lit(1)).alias("n"), F.sum("_toxic").alias("toxic"))
              .where((F.col("n") >= LIST_DOCUMENTS) & (F.col("toxic") >= LIST_SHARE * F.col("n")))
              .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= LIST_WORDS).collect())
    return [sorted(r["word"] for r in listed if r["half"] == k) for k in (0, 1)]


def lists_found(text: Column, lists: list[list[str]]) -> Column:
    """Which lists have a word in the text, as a number with a bit for each list."""
    known = [np.unique(term_hashes([" ".join(words)])[0]) for words in lists]

    @F.pandas_udf("int")
    def found(texts: pd.Series) -> pd.Series:
        out = np.zeros(len(texts), dtype=np.int32)
        for start in range(0, len(texts), BATCH_ROWS):
            part = out[start:start + BATCH_ROWS]
            hashes, begins = term_hashes(texts.iloc[start:start + BATCH_ROWS].tolist())
            for k, words in enumerate(known):
                before = np.concatenate(([0], np.cumsum(np.isin(hashes, words))))[begins]
                part |= (before[1:] > before[:-1]).astype(np.int32) << k
        return pd.Series(out)

    return found(text)


def toxic_votes(lists: list[list[str]]) -> dict[str, Column]:
    """Votes of the word lists on toxic language, from ``_telling`` (see ``lists_found``):
    1 bad, 0 good. An empty list has no opinion."""
    return {f"list{k}": F.when(F.lit(bool(words)), F.shiftright("_telling", k).bitwiseAND(1))
            for k, words in enumerate(lists)}


def estimate(patterns: list[tuple[tuple[int | None, ...], int]], rounds: int = 100) -> np.ndarray:
    """Probability that documents with each vote pattern are bad.

    Alternates between how often each labeller is right on good and on bad
    documents and the probability of each pattern, from the majority on."""
    votes = np.array([[3 if v is None else v for v in p] for p, _ in patterns])
    count = np.array([n for _, n in patterns], dtype=float)
    bad = ((votes == 1).sum(axis=1) + 0.1) / ((votes < 2).sum(axis=1) + 0.5)
    for _ in range(rounds):
        bad = np.clip(bad, 1e-6, 1 - 1e-6)
        score = np.log((bad * count).sum() + 1) - np.log(((1 - bad) * count).sum() + 1)
        for column in votes.T:
            said = [np.bincount(column, weights=count * p, minlength=4)[:3] + 0.1 for p in (1 - bad, bad)]
            # A labeller that can't tell gives no evidence.
            ratio = np.append(np.log(said[1] / said[1].sum()) - np.log(said[0] / said[0].sum()), 0.0)
            score = score + ratio[column]
        bad = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
    return bad


def features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct words of each text as hashes, and how many each text has."""
    words, begins = word_hashes(texts, lower=True)
    own = [np.unique(words[a:b]) for a, b in zip(begins[:-1].tolist(), begins[1:].tolist())]
    return np.concatenate([np.empty(0, np.uint64), *own]), np.array([len(x) for x in own], dtype=np.int64)


def train(hashes: np.ndarray, sizes: np.ndarray, bad: np.ndarray, min_documents: int = 8,
          penalty: float = 3e-5, rounds: int = 300) -> tuple[np.ndarray, np.ndarray, float]:
    """Logistic regression on word presence: (sorted word hashes, weights, bias).
    The bias is shifted so that a score of 0 parts the training documents best.

    The penalty on absolute weights leaves only words that tell the classes apart,
    so a long clean text doesn't add up to a bad one."""
    vocabulary, index, seen = np.unique(hashes, return_inverse=True, return_counts=True)
    common = seen >= min_documents
    keep = common[index]
    column = (np.cumsum(common) - 1)[index[keep]]
    row = np.repeat(np.arange(len(sizes)), sizes)[keep]
    del index, keep  # as large as all words together
    n, d = len(sizes), int(common.sum())
    share = float(np.clip(bad.mean(), 1e-3, 1 - 1e-3)) if n else 0.001
    bias, weight = float(np.log(share / (1 - share))), np.zeros(d)
    if not d or bad.max() < 0.5:  # no words, or no bad documents to tell from the others
        return vocabulary[:0], weight[:0], bias
    # Each word has its own step, as frequent ones have steeper slopes.
    step = 4 / np.maximum(np.bincount(column, minlength=d) / n, 1e-3) / 8
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(bias + np.bincount(row, weight[column], n), -30, 30)))
        slope = np.bincount(column, (p - bad)[row], d) / n
        moved = weight - step * slope
        weight = np.sign(moved) * np.maximum(np.abs(moved) - step * penalty, 0)
        bias -= float((p - bad).mean())
    used = weight != 0
    # The cut that parts the documents best goes halfway between two of them.
    score = bias + np.bincount(row, weight[column], n)
    order = np.argsort(-score, kind="stable")
    hits = np.cumsum(bad[order])
    quality = 2 * hits / (np.arange(1, n + 1) + bad.sum())  # F1 if all down to here are called bad
    quality[:-1][score[order][:-1] == score[order][1:]] = 0
    best = int(quality.argmax())
    cut = (score[order[best]] + score[order[min(best + 1, n - 1)]]) / 2
    return vocabulary[common][used], weight[used], bias - float(cut)


def tokens(documents: DataFrame) -> DataFrame:
    """doc_id and text, with runs of punctuation set apart so that they count as words, and
    a word of its own for each heuristic that finds junk in the text's shape."""
    known = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    shape = [F.when(vote == 1, F.lit(f" \x02{name}")).otherwise("")
             for name, vote in junk_votes().items() if name != "prose"]  # which never finds junk
    return known.withColumns(measures(F.col("text"))).select("doc_id", F.concat(
        F.regexp_replace("text", r"([^\p{L}\p{N}\s]+)", " $1 "), *shape).alias("text"))


def fit(documents: DataFrame, labels: DataFrame | None = None, training_rows: int = TRAINING_ROWS) -> dict:
    """A scorer for each aspect. ``labels``: doc_id, quality and toxic (0 or 1), for any documents.

    Vote patterns are counted over all documents; the scorer sees at most
    ``training_rows`` of them, annotated ones first, chosen by a hash of their id. Repeated labels of
    a document are averaged; conflicting ones are no opinion. Without labels nothing is known of toxic
    language, and no document is called toxic. Null texts are empty; an empty table gives a scorer without words.
    """
    ship_package(documents.sparkSession)
    known = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    lists: list[list[str]] = [[], []]
    if labels is not None:
        said = labels.groupBy(F.col("doc_id").alias("_id")).agg(
            F.avg(1 - F.col("quality")).alias("_junk"), F.avg("toxic").alias("_toxic"))
        lists = telling_words(known, said, training_rows)
    measured = known.withColumns({**measures(F.col("text")), "_telling": lists_found(F.col("text"), lists)})
    voted = measured.select("doc_id", *[vote.cast("int").alias(f"{aspect}_{name}") for aspect, votes in
                                        (("junk", junk_votes()), ("toxic", toxic_votes(lists))) for name, vote in votes.items()])
    if labels is not None:
        voted = voted.join(said, F.col("doc_id") == F.col("_id"), "left").withColumns({
            f"{a}_annotators": F.when(F.col(f"_{a}").isin(0.0, 1.0), F.col(f"_{a}").cast("int")) for a in ASPECTS})
    names = {a: [c for c in voted.columns if c.startswith(f"{a}_")] for a in ASPECTS}
    voted = voted.select("doc_id", *[c for a in ASPECTS for c in names[a]]).persist()
    chance = {}
    for a in ASPECTS:
        rows = voted.groupBy(*names[a]).count().collect()  # at most 4 ** labellers rows
        patterns = sorted(((tuple(r[c] for c in names[a]), r["count"]) for r in rows), key=str)
        chance[a] = dict(zip((p for p, _ in patterns), estimate(patterns).tolist())) if patterns else {}
    annotated = [c for c in voted.columns if c.endswith("_annotators")]
    chosen = voted.orderBy(F.coalesce(*annotated, F.lit(None)).isNull(), F.xxhash64("doc_id"), "doc_id").limit(
        training_rows)
    sample = {r["doc_id"]: r for r in chosen.collect()}
    voted.unpersist()
    wanted = documents.sparkSession.createDataFrame([(i,) for i in sample if i is not None], "_id long")
    chosen_texts = known.join(F.broadcast(wanted), F.col("doc_id") == F.col("_id"), "left_semi")
    hashed = tokens(chosen_texts).mapInArrow(_hash_rows, "doc_id long, words binary").collect()
    ids = [r["doc_id"] for r in hashed]
    sizes = np.array([len(r["words"]) // 8 for r in hashed], dtype=np.int64)
    words = np.frombuffer(b"".join(r["words"] for r in hashed), np.uint64)
    del hashed  # as large as the words
    model = {}
    for a in ASPECTS:
        votes = [tuple(sample[i][c] for c in names[a]) for i in ids]
        # Documents on which no labeller has an opinion teach nothing.
        told = np.array([any(v in (0, 1) for v in vote) for vote in votes], dtype=bool)
        bad = np.array([chance[a][vote] for vote in votes], dtype=float)
        model[a] = train(words[np.repeat(told, sizes)], sizes[told], bad[told])
    return model


def _hash_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(0, batch.num_rows, BATCH_ROWS):
            part = batch.slice(k, BATCH_ROWS)
            words, sizes = features(part["text"].to_pylist())
            sets = np.split(words, np.cumsum(sizes)[:-1])
            yield pa.record_batch([part["doc_id"], pa.array([s.tobytes() for s in sets], pa.binary())],
                                  names=["doc_id", "words"])


def classify(documents: DataFrame, model: dict, threshold: float = 0.5) -> DataFrame:
    """doc_id, junk and toxic (probabilities) and kept, for every row.

    A document is kept if both stay under ``threshold`` and it has any word.
    """
    ship_package(documents.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(k, BATCH_ROWS)
                words, sizes = features(part["text"].to_pylist())
                row, out = np.repeat(np.arange(len(sizes)), sizes), [part["doc_id"]]
                for a in ASPECTS:
                    known, weight, bias = model[a]
                    place = np.minimum(np.searchsorted(known, words), max(len(known) - 1, 0))
                    value = np.where(known[place] == words, weight[place], 0.0) if len(known) else np.zeros(len(words))
                    score = bias + np.bincount(row, value, len(sizes))
                    out.append(pa.array(1 / (1 + np.exp(-np.clip(score, -30, 30)))))
                good = (out[1].to_numpy() < threshold) & (out[2].to_numpy() < threshold) & (sizes > 0)
                yield pa.record_batch([*out, pa.array(good)], names=["doc_id", "junk", "toxic", "kept"])
    return tokens(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")).mapInArrow(
        run, "doc_id long, junk double, toxic double, kept boolean")
