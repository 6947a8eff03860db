"""Article summaries against a plain reading of their rules. Texts are made up for the tests."""

import math
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marketlens.operators.summaries import summarize
from marketlens.plans import news as Q
from tests import brute_html as B


def words(text):
    kept = "".join(c if unicodedata.category(c)[0] in "LMN" else " " for c in text.lower())
    return [w for w in kept.split(" ") if w]


def sentences(text):
    out, start = [], 0
    for k, c in enumerate(text):
        if c == " " and k and text[k - 1] in ".!?":
            out.append(text[start:k])
            start = k + 1
    return out + [text[start:]]


def summaries(texts):
    counts = {k: Counter(words(t)) for k, t in texts.items()}
    spread = Counter(w for c in counts.values() for w in c)
    out = {}
    for key, text in texts.items():
        parts, picked = sentences(text), []
        if len(parts) <= 3:
            out[key] = text
            continue
        scores = {}
        for k, part in enumerate(parts):
            found = words(part)
            scores[k] = sum(counts[key][w] * math.log(len(texts) / spread[w]) for w in found) / max(len(found), 1)
        while len(picked) < 3:
            top = max(s for k, s in scores.items() if k not in picked)
            picked.append(next(k for k in scores if k not in picked and scores[k] >= top - 1e-9))
        out[key] = " ".join(parts[k] for k in sorted(picked))
    return out


def test_summaries_of_awkward_texts(spark):
    texts = {"ties": "A b. A b. A b. A b. A b.", "none": "", "short": "One. Two! Three?", "marks": "... !!! ??? x. y. z!",
             "spaces": "First one.  Second two. Third\tthree! Fourth four? Fifth", "repeat": "gold gold gold. a. b. c. gold.",
             "unicode": "Über Öl. Été chaud. ₹5 crore. über. plain words here. ÜBER ALLES."}
    rows = [(k, n, t, "clash") for n, (k, t) in enumerate(texts.items())]
    articles = spark.createDataFrame(rows, "url string, fetch_id long, text string, pos string")
    got = {r.url: r.summary for r in summarize(articles).collect()}
    assert got == summaries(texts)
    assert summarize(articles.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_news_summaries_match_brute_force(spark, request, folder):
    tables = request.getfixturevalue(folder)
    latest = {}
    fetches = spark.read.parquet(f"{tables}/article_pages.parquet").where(F.col("status") == 200).collect()
    for r in sorted(fetches, key=lambda r: (r.fetched_at, r.fetch_id)):
        blocks = B.nonblank(B.blocks(bytes(r.body).decode("utf-8", "replace"))) if r.body is not None else []
        if blocks:
            latest[r.url] = (r.fetch_id, B.clean(blocks)[1])
    want = summaries({url: text for url, (_, text) in latest.items()})
    got = Q.news_summaries(spark, tables).collect()
    assert len(got) == len(want)
    assert {r.url: (r.fetch_id, r.summary) for r in got} == {u: (latest[u][0], s) for u, s in want.items()}
