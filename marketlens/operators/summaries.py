"""Summaries of articles by their most telling sentences.

A word tells much if an article repeats it and few other articles have it. Word
counts over the whole corpus come from one aggregation; a sentence is as telling
as its words on average.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.sources.tables import written

WORD = r"[\p{L}\p{M}\p{N}]+"
#: Scores closer than this are equal; sums of the same weights can differ in their last digits.
TOLERANCE = 1e-9


def sentences(text: Column) -> Column:
    """The text cut at every space that follows a full stop, exclamation or question mark."""
    return F.split(text, r"(?<=[.!?])\x20")


def sentence_scores(articles: DataFrame) -> DataFrame:
    """fetch_id, pos (0-based) and score of every sentence of ``text``.

    A word weighs its occurrences in the article times ln(articles / articles
    that have it); the score is the mean weight of the sentence's words, repeats
    included, and 0 without words. Only words and sentence numbers are shuffled,
    grouped per article first. The counts by word are written out, so Spark knows
    their size when it joins them: it broadcasts them only if they are small, and
    otherwise can split a word that most articles share.
    """
    placed = (articles.select("fetch_id", F.posexplode(sentences(F.lower("text"))).alias("pos", "sentence"))
              .select("fetch_id", "pos", F.explode_outer(F.regexp_extract_all("sentence", F.lit(WORD), F.lit(0)))
                      .alias("word")))
    words = written(placed.groupBy("fetch_id", "word").agg(F.collect_list("pos").alias("places")), "article-words")
    n_articles = articles.count()
    spread = written(words.where("word is not null").groupBy("word")
                     .agg(F.log(F.lit(float(n_articles)) / F.count(F.lit(1))).alias("rarity")), "word-rarity")
    # A sentence without words has a row with a null word, which weighs nothing.
    weighed = words.join(spread, "word", "left").select(
        "fetch_id", F.explode("places").alias("pos"),
        F.coalesce(F.size("places") * F.col("rarity"), F.lit(0.0)).alias("weight"))
    return weighed.groupBy("fetch_id", "pos").agg(F.avg("weight").alias("score"))


def summarize(articles: DataFrame, n: int = 3) -> DataFrame:
    """url, fetch_id and summary: the ``n`` best sentences of each ``text``, unchanged
    and in text order. Of equally good sentences the earlier wins; a text of at
    most ``n`` sentences is its own summary. ``articles`` (url, fetch_id, text) is
    read several times, so pass a written table."""
    scored = (sentence_scores(articles).groupBy("fetch_id")
              .agg(F.array_sort(F.collect_list(F.struct("pos", "score"))).alias("left")))
    for k in range(n):
        top = F.array_max(F.transform("left", lambda s: s["score"]))
        scored = (scored.withColumn("top", top - TOLERANCE)
                  .withColumn(f"pick{k}", F.get(F.filter("left", lambda s: s["score"] >= F.col("top")), 0)["pos"])
                  .withColumn("left", F.filter("left", lambda s: s["pos"] != F.col(f"pick{k}"))))
    picks = scored.select("fetch_id", F.array_sort(F.array(*[f"pick{k}" for k in range(n)])).alias("picks"))
    parts = sentences(F.col("text"))
    chosen = F.array_join(F.transform("picks", lambda p: F.get("parts", p)), " ")
    return (articles.join(picks, "fetch_id", "left").withColumn("parts", parts)
            .select("url", "fetch_id", F.when(F.size("parts") <= n, F.col("text")).otherwise(chosen).alias("summary")))
