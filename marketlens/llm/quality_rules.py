"""Quality rules with adaptive thresholds.

Each document gets text statistics; quantile summaries of them per language
and source, which Spark merges across partitions, set the fences a document
must stay within. A source with much markup or many names in capitals is judged
by its own habits, not by one fixed cutoff. Everything is built-in DataFrame
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.tables import WHITE_SPACE, stored

#: Fenced statistics, and whether low and high values are rejected. All of them vary in
#: ordinary text, so quartiles tell what is usual; those of rare events would all be 0.
FENCED = {"word_length": (True, True), "punctuation_share": (False, True),
          "capital_share": (False, True), "vocabulary": (True, False)}
#: Quartiles and accuracy of the summaries (relative rank error 1 / accuracy).
QUARTILES, ACCURACY = [0.25, 0.75], 5000


def text_statistics(documents: DataFrame) -> DataFrame:
    """Add the statistics of each text to ``documents``, without its text.

    n_words, word_chars (characters in words), n_symbols (characters of
    ``#*$%&|<>``), n_lines (lines with a word), n_dup_lines (those equal to an
    earlier line), n_repeat_words (words inside three-word windows that occur
    twice or more), n_distinct (different words), n_punctuation (characters that
    are no letters, digits or white space), n_capitals (upper-case letters).
    A null or empty text has 0 everywhere.
    """
    keep = [c for c in documents.columns if c not in ("text", "n_words", "word_chars", "n_symbols",
                                                      "n_lines", "n_dup_lines", "n_repeat_words", "n_distinct",
                                                      "n_punctuation", "n_capitals")]
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.array_remove(F.split(text, WHITE_SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    n = F.size("_words")
    counted = documents.select(
        *keep, words.alias("_words"), lines.alias("_lines"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"[^\p{L}\p{M}\p{N}\s]")).cast("long").alias("n_punctuation"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"))
    # The window hashes read _words three times, which keeps the optimizer from
    # pasting the split into the lambda and splitting again for every window.
    grams = F.when(n >= 3, F.transform(
        F.sequence(F.lit(0), n - 3),
        lambda i: F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2)))
    ).otherwise(F.array().cast("array<bigint>"))
    hashed = counted.select(
        *keep, "n_symbols", "n_punctuation", "n_capitals",
        n.cast("long").alias("n_words"),
        F.size(F.array_distinct("_words")).cast("long").alias("n_distinct"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        grams.alias("_grams"))
    # Position bits just wide enough for the document.
    low = F.call_function("shiftleft", F.lit(1).cast("long"),
                          F.length(F.bin(F.size("_grams").cast("long")))) - 1
    packed = hashed.withColumn("_low", low).withColumn("_sorted", F.sort_array(F.transform(
        "_grams", lambda h, i: h.bitwiseAND(F.bitwise_not(F.col("_low"))).bitwiseOR(i.cast("long")))))

    def place(k: Column) -> Column:
        return F.get("_sorted", k).bitwiseAND(F.col("_low")).cast("int")

    twins = F.when(F.size("_grams") >= 2, F.filter(
        F.sequence(F.lit(1), F.size("_sorted") - 1),
        lambda k: F.get("_grams", place(k)) == F.get("_grams", place(k - 1)))
    ).otherwise(F.array().cast("array<int>"))
    placed = packed.withColumn("_twins", twins).withColumn("_at", F.array_distinct(F.concat(
        F.transform("_twins", lambda k: place(k)), F.transform("_twins", lambda k: place(k - 1)))))
    covered = F.size(F.array_distinct(F.concat(
        "_at", F.transform("_at", lambda i: i + 1), F.transform("_at", lambda i: i + 2))))
    return placed.withColumn("n_repeat_words", covered.cast("long")).drop(
        "_grams", "_low", "_sorted", "_twins", "_at")


def with_fenced(stats: DataFrame) -> DataFrame:
    """Add the fenced statistics: mean word length, shares of the characters in words, and
    vocabulary, the logarithm of the different words by that of all words. That hardly
    depends on a text's length and falls when lines or phrases are repeated."""
    def share(part: str, whole: str) -> Column:
        return F.col(part) / F.greatest(F.col(whole), F.lit(1))
    return stats.withColumns({
        "word_length": share("word_chars", "n_words"), "punctuation_share": share("n_punctuation", "word_chars"),
        "capital_share": share("n_capitals", "word_chars"),
        "vocabulary": F.log1p("n_distinct") / F.log1p(F.greatest("n_words", F.lit(1)))})


def fences(stats: DataFrame, pooled_rows: int = 10, spread: float = 3.0) -> DataFrame:
    """One row per (lang, source) with the fences of each statistic: the quartiles, moved
    outwards by ``spread`` times the distance between them.

    The quartiles of a group are averaged with those of its language, which count
    as ``pooled_rows`` documents, and those of a language likewise with all
    documents'. So a large group goes by its own habits and a small one mostly by
    its language's, without a size at which the verdicts jump. A group of much the
    same texts has quartiles close together; its fences are at least as far apart
    as its language's. Documents with equal statistics count once, so copies don't
    set the fences. Null languages and sources are groups of their own.
    """
    different = stats.where(~F.col("base_failed")).select("lang", "source", "n_words", *FENCED).distinct()
    groups = different.groupingSets([["lang", "source"], ["lang"], []], "lang", "source").agg(
        F.grouping_id().alias("_level"), F.count(F.lit(1)).alias("_n"),
        *[F.percentile_approx(c, QUARTILES, ACCURACY).alias(c) for c in FENCED])

    def level(k: int, name: str) -> DataFrame:
        habits = F.struct("_n", *[F.struct(F.col(c)[0].alias("low"), F.col(c)[1].alias("high"),
                                           (F.col(c)[1] - F.col(c)[0]).alias("width")).alias(c) for c in FENCED])
        return groups.where(F.col("_level") == k).select("lang", "source", habits.alias(name))

    def pooled(own: str, wider: str) -> Column:
        part = F.col(own)["_n"] / (F.col(own)["_n"] + pooled_rows)

        def mean(c: str, end: str) -> Column:
            return part * F.col(own)[c][end] + (1 - part) * F.col(wider)[c][end]
        return F.struct(*[F.struct(
            mean(c, "low").alias("low"), mean(c, "high").alias("high"),
            F.greatest(mean(c, "width"), F.col(wider)[c]["width"]).alias("width")).alias(c) for c in FENCED])

    # One row of all documents: joining it is a constant, not a cross product.
    by_lang = level(1, "_lang").join(F.broadcast(level(3, "_all").select("_all")), how="left").select(
        F.col("lang").alias("_l"), pooled("_lang", "_all").alias("_lang"))
    limits = [F.struct((F.col("_own")[c]["low"] - spread * F.col("_own")[c]["width"]).alias("low"),
                       (F.col("_own")[c]["high"] + spread * F.col("_own")[c]["width"]).alias("high")).alias(c)
              for c in FENCED]
    return (level(0, "_own").join(by_lang, F.col("lang").eqNullSafe(F.col("_l")), "left")
            .select("lang", "source", pooled("_own", "_lang").alias("_own"))
            .select("lang", "source", F.struct(*limits).alias("fence")))


def chance(statistic: str, usual: Column) -> Column:
    """How far a text strays from a usual value by chance: the shorter, the farther."""
    n = F.greatest("n_words", F.lit(1))
    if statistic == "word_length":  # single lengths differ by about half their mean
        return usual / (2 * F.sqrt(n))
    if statistic == "vocabulary":  # the number of different words, by at most sqrt(n) / 2
        return 1 / (2 * F.sqrt(n) * F.log1p(n))
    return F.sqrt(F.greatest(usual, F.lit(0.0)) / F.greatest("word_chars", F.lit(1)))


def judge(documents: DataFrame, min_words: int = 50, max_repeat_percent: int = 50,
          pooled_rows: int = 10, spread: float = 3.0) -> DataFrame:
    """Statistics and verdict of every document; its text is not carried along.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` percent of them in repeated three-word windows.
    ``kept``: passed these and lies within every fence of its language and
    source, or no farther outside than chance takes a text of its length.
    Documents without text fail. Repeated rows are judged alike.
    """
    base = text_statistics(documents)
    for c in ("lang", "source"):
        if c not in base.columns:
            base = base.withColumn(c, F.lit(None).cast("string"))
    failed = ((F.col("n_words") < min_words)
              | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
    stats = stored(with_fenced(base.withColumn("base_failed", failed)), "quality-statistics")
    limits = fences(stats, pooled_rows, spread).select(
        F.col("lang").alias("_lang"), F.col("source").alias("_source"), "fence")
    within = F.lit(True)
    for c, (low, high) in FENCED.items():
        bottom, top = F.col("fence")[c]["low"], F.col("fence")[c]["high"]
        if low:
            within = within & (F.col(c) >= bottom - spread * chance(c, bottom))
        if high:
            within = within & (F.col(c) <= top + spread * chance(c, top))
    return (stats.join(limits, F.col("lang").eqNullSafe(F.col("_lang"))
                       & F.col("source").eqNullSafe(F.col("_source")), "left")
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(within, F.lit(True)))
            .drop("_lang", "_source", "fence"))
