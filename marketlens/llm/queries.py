"""Corpus jobs over a folder of tables, each a function of (spark, tables_dir).

Every function applies one operator to a whole table and returns its result in
digest form: counts, checksums and ids instead of full texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import (decontamination, jaccard_groups, lexical_search, packing, page_text, quality_rules,
                            token_files, virtual_slots, warc_bundles, weak_labels, whole_packing)
from marketlens.llm import repeated_passages as repeats
from marketlens.llm.tables import WHITE_SPACE
from marketlens.session import new_work_path
from marketlens.sources.tables import read_table


def adaptive_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics and the verdict of the adaptive quality rules per document."""
    judged = quality_rules.judge(read_table(spark, tables_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that lie in a ten-word passage of a benchmark item, and the items."""
    documents = read_table(spark, tables_dir, "documents")
    found = decontamination.contamination(documents, read_table(spark, tables_dir, "benchmark"))
    counted = documents.select("doc_id", decontamination.count_words(F.col("text")).alias("n_words"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    return counted.join(found, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.coalesce("n_hit", F.lit(0).cast("long")) > 0).alias("contaminated"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents into 40 shards of nearly equal bytes and list them from the written files."""
    path = new_work_path(spark, "shards")
    slots = virtual_slots.shard_documents(read_table(spark, tables_dir, "documents"), 40, path)
    written = spark.read.parquet(f"{path}/data").select(
        "doc_id", "vslot", "shard", virtual_slots.document_bytes(F.col("text")).alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"))
    return virtual_slots.positions(written, slots).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"),
        "slot", F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of all documents in training sequences of at most 2048 tokens."""
    pieces = packing.pack_documents(read_table(spark, tables_dir, "documents"), size=2048, end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def token_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as compressed token files and list them as read back."""
    folder = new_work_path(spark, "token-files")
    manifest = token_files.write_token_files(read_table(spark, tables_dir, "documents"), folder, end_id=0)
    return token_files.read_token_files(spark, manifest, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all web pages in WARC bundles and list the records as read back."""
    folder = new_work_path(spark, "warc")
    index = warc_bundles.write_bundles(read_table(spark, tables_dir, "pages"), folder)
    return warc_bundles.read_bundles(spark, index, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that repeat an earlier passage of 20 words, and a digest of the rest."""
    kept = repeats.remove_repeats(read_table(spark, tables_dir, "documents"), length=20)
    words = F.array_remove(F.split(F.coalesce("text", F.lit("")), WHITE_SPACE), "")
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.array_join(words, " "), 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles are at least 85 percent alike."""
    return jaccard_groups.similar_documents(read_table(spark, tables_dir, "documents"), length=4, percent=85)


def weakly_labelled_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of junk and of toxic language for each document, and whether it is kept."""
    documents = read_table(spark, tables_dir, "documents")
    return weak_labels.classify(documents, weak_labels.fit(documents, read_table(spark, tables_dir, "labels")))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.main_text(read_table(spark, tables_dir, "pages")).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def whole_document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in as few sequences of 4096 tokens as possible, none cut that fits one."""
    pieces = whole_packing.pack_whole_documents(read_table(spark, tables_dir, "documents"), size=4096, end_id=1)
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def benchmark_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match the words of each benchmark item best."""
    return lexical_search.search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), 20)
