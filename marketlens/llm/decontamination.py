"""Benchmark decontamination: find passages of test items inside documents.

Test texts are cut into windows of normalised words. Their hashes form a small
table that is broadcast to the scan of the training documents, so documents are
not shuffled; every hash hit is verified word by word. Everything is built-in
DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters of a word once A-Z are lower-cased: digits, letters, all beyond ASCII.
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Broadcast windows up to this many (about 300 bytes each); beyond it, shuffle.
MAX_BROADCAST_WINDOWS = 500_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only. ``lower`` does just that, and faster, when all is ASCII."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, LOWER))


def normalised_words(text: Column) -> Column:
    """The words of a text, none for null."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), NOT_WORD), "")


def _window_hashes(words: str, length: int) -> Column:
    """Hash of each window of ``length`` words of the array column ``words``."""
    n = F.size(words)
    return F.when(n >= length, F.transform(
        F.sequence(F.lit(0), n - length),
        lambda i: F.xxhash64(F.lit(length), *[F.get(words, i + k) for k in range(length)]))
    ).otherwise(F.array().cast("array<bigint>"))


def item_windows(benchmark: DataFrame, length: int = 10) -> DataFrame:
    """Distinct windows of the test items: hash, window (its words), n (how many)
    and items (the ids it occurs in). An item shorter than ``length`` is one
    window; an item without words has none."""
    words = benchmark.select("item_id", normalised_words(F.col("text")).alias("_w")).where(F.size("_w") > 0)
    cut = words.withColumn("n", F.least(F.size("_w"), F.lit(length))).select(
        "item_id", "n", F.explode(F.transform(
            F.sequence(F.lit(1), F.size("_w") - F.col("n") + 1),
            lambda i: F.slice("_w", i, F.col("n")))).alias("window"))
    rows = cut.groupBy("n", "window").agg(F.collect_set("item_id").alias("items"))
    hashed = F.lit(None).cast("long")
    for k in range(length, 0, -1):
        hashed = F.when(F.col("n") == k, F.xxhash64(
            F.lit(k), *[F.get("window", F.lit(i)) for i in range(k)])).otherwise(hashed)
    return rows.select(hashed.alias("hash"), "window", "n", "items")


def find_passages(documents: DataFrame, benchmark: DataFrame, length: int = 10,
                  max_broadcast: int = MAX_BROADCAST_WINDOWS) -> DataFrame:
    """Verified hits: doc_id, start (first word, from 0), n (words) and items.

    Each document is scanned once for windows of every length that the items
    have (``length``, and less for short items).
    """
    windows = item_windows(benchmark, length)
    sizes = {r["n"]: r["rows"] for r in windows.groupBy("n").agg(F.count(F.lit(1)).alias("rows")).collect()}
    lengths = sorted(sizes) or [length]
    small = sum(sizes.values()) <= max_broadcast
    words = documents.select("doc_id", normalised_words(F.col("text")).alias("_w"))
    scanned = words.select("doc_id", "_w", F.posexplode(
        F.concat(*[_window_hashes("_w", k) for k in lengths])).alias("_i", "hash"))
    # Where the windows of each length begin in the concatenated array.
    begins, begin = {}, F.lit(0)
    for k in lengths:
        begins[k], begin = begin, begin + F.greatest(F.size("_w") - k + 1, F.lit(0))

    def start_for(n: Column) -> Column:
        at = F.lit(0)
        for k, first in begins.items():
            at = F.when(n == k, first).otherwise(at)
        return F.col("_i") - at

    if small:
        hits = scanned.join(F.broadcast(windows), "hash").withColumn("start", start_for(F.col("n")))
        found = hits.withColumn("_found", F.slice("_w", F.col("start") + 1, F.col("n")))
    else:
        # Too many windows to broadcast: shuffle by hash, with only the window's own words.
        length_at = F.lit(lengths[0])
        for k in lengths[1:]:
            length_at = F.when(F.col("_i") >= begins[k], F.lit(k)).otherwise(length_at)
        cut = scanned.withColumn("_n", length_at).withColumn("start", start_for(F.col("_n")))
        found = cut.select("doc_id", "hash", "start",
                           F.slice("_w", F.col("start") + 1, F.col("_n")).alias("_found")).join(windows, "hash")
    return found.where(F.col("_found") == F.col("window")).select("doc_id", "start", "n", "items")


def contamination(documents: DataFrame, benchmark: DataFrame, length: int = 10,
                  max_broadcast: int = MAX_BROADCAST_WINDOWS) -> DataFrame:
    """One row per document with a passage of a test item: doc_id, spans (sorted
    [start, end) of hit windows), n_hit (words inside any) and items (sorted ids
    as text; items without an id mark words but are not listed).

    Null and empty texts have no row. Rows that share a doc_id are pooled.
    """
    hits = find_passages(documents, benchmark, length, max_broadcast)
    per_doc = hits.groupBy("doc_id").agg(
        F.sort_array(F.collect_set(F.struct("start", (F.col("start") + F.col("n")).alias("end")))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.col("items").cast("array<string>"))))).alias("items"))
    start = F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).alias("reach"))
    walked = F.aggregate("spans", start, lambda acc, s: F.struct(
        (acc["hit"] + F.greatest(s["end"] - F.greatest(s["start"], acc["reach"]), F.lit(0))).alias("hit"),
        F.greatest(acc["reach"], s["end"]).alias("reach")))
    return per_doc.withColumn("n_hit", walked["hit"])


def decontaminate(documents: DataFrame, benchmark: DataFrame, length: int = 10,
                  remove: str = "documents") -> DataFrame:
    """``documents`` without test passages, in its own columns.

    ``remove="documents"`` drops every document with a hit; ``"spans"`` cuts the
    hit words, with the characters up to the next word, and keeps the rest.
    Documents with null or empty text stay as they are.
    """
    found = contamination(documents, benchmark, length).select(F.col("doc_id").alias("_id"), "spans")
    if remove == "documents":
        return documents.join(found, F.col("doc_id") == F.col("_id"), "left_anti")
    if remove != "spans":
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    word = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
    both = documents.join(found, F.col("doc_id") == F.col("_id"), "left").withColumn(
        "_parts", F.when(F.col("spans").isNotNull(), F.regexp_extract_all(
            "text", F.lit(word + r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*"), F.lit(0))))
    hit = F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["end"] - 1)))
    left = both.withColumn("_left", F.array_except(F.sequence(F.lit(0), F.size("_parts") - 1), hit))
    lead = F.regexp_extract("text", r"^[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*", 0)
    # _parts is read twice inside the lambda so that it is not evaluated per word.
    kept = F.concat(lead, F.array_join(F.transform(
        "_left", lambda i: F.coalesce(F.get("_parts", i), F.get("_parts", i))), ""))
    return left.withColumn("text", F.when(F.col("spans").isNull(), F.col("text")).otherwise(kept)).select(
        *documents.columns)


def count_words(text: Column) -> Column:
    """Number of normalised words, without making an array of them."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[0-9A-Za-z\x{80}-\x{10FFFF}]+")), F.lit(0)).cast("long")
