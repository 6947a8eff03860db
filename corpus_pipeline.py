"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept. Its result is written
as Parquet and read again, so a lost executor costs one stage at most.

    run(spark, "/data/tables")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import decontamination, jaccard_groups, packing, repeated_passages, weak_labels
from marketlens.llm.tables import stored
from marketlens.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are neither junk nor toxic."""
    model = weak_labels.fit(docs, read_table(spark, sf_dir, "labels"))
    kept = weak_labels.classify(docs, model).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    first = jaccard_groups.similar_documents(docs, length=5, percent=80).where("doc_id = component_id")
    return docs.join(first.select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 50 words that earlier ones hold; those left without words go."""
    kept = repeated_passages.remove_repeats(docs, length=50).where("n_words > n_removed")
    return kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def decontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of a benchmark item."""
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 2048 tokens, as pieces of documents."""
    return packing.pack_documents(docs, size=2048)


STAGES = [
    ("quality", quality),
    ("near duplicates", near_duplicates),
    ("repeated passages", passages),
    ("decontamination", decontaminated),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
