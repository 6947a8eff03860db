"""Streaming scoring: stored posts read as a file stream are labelled and
appended to the scored table once each, never rescored.

The job is stateless. The Parquet sink and the checkpoint together make it
exactly once: the checkpoint records which input files each micro-batch read
and the sink's log records which output files it committed, so a restart
resumes after the last committed batch and re-runs an interrupted one
without duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.operators.scoring import StandInModel, label_posts
from marketlens.schemas import RAW_POSTS

SCORED_STREAM_COLUMNS = ["raw_id", "tweet_id", "created_at", "tweet", "polarity",
                         "retweet_cnt", "like_cnt", "username", "verified"]


def stored_posts_stream(spark: SparkSession, source_dir: str, file_glob: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stored-post files landing in ``source_dir`` as a stream with the fixed schema."""
    reader = spark.readStream.schema(RAW_POSTS)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def score_stream(posts: DataFrame, labels: list[str], model=None) -> DataFrame:
    """Label every streamed post on its masked text; the text stays unmasked."""
    labelled = label_posts(posts, model or StandInModel(), labels)
    return labelled.select(F.col("id").alias("raw_id"), *SCORED_STREAM_COLUMNS[1:])


def start_scoring(spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str,
                  labels: list[str], model=None, file_glob: str | None = None,
                  max_files_per_trigger: int | None = None,
                  available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the scoring stream; with ``available_now`` it processes what has
    landed and stops, so a scheduler can run it as an incremental batch."""
    scored = score_stream(stored_posts_stream(spark, source_dir, file_glob, max_files_per_trigger),
                          labels, model)
    writer = (scored.writeStream.format("parquet").outputMode("append")
              .option("path", output_dir).option("checkpointLocation", checkpoint_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_scored(spark: SparkSession, output_dir: str) -> DataFrame:
    """Committed rows of the scored stream's sink."""
    return spark.read.parquet(output_dir)
