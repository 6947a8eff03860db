"""Streaming runs over an input folder: the landed tables are read as file
streams (the folder is the landing area, or the table's own folder if it has
one), with checkpoints and outputs in fresh folders under the session's work
folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators.scoring import POST_MODEL, model_labels
from marketlens.session import new_work_path
from marketlens.sources.tables import read_table, stream_source
from marketlens.streaming import ingest as SI
from marketlens.streaming import scoring as SS


def incremental_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed search responses ingested as a stream, then the remaining open
    requests flushed; returns the stored-post rows the stream appended."""
    run = new_work_path(spark, "ingest_stream")
    state = SI.IngestState(spark, f"{run}/state", f"{run}/posts")
    landing, file_name = stream_source(spark, tables_dir, "search_responses")
    query = SI.start_ingest(spark, landing, state, f"{run}/checkpoint",
                            stored=read_table(spark, tables_dir, "raw_posts"), file_glob=file_name)
    query.awaitTermination()
    SI.flush(state)
    return state.output()


def incremental_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored posts scored as a stream into the scored table; returns its rows."""
    run = new_work_path(spark, "scoring_stream")
    labels = model_labels(read_table(spark, tables_dir, "model_classes"), POST_MODEL)
    landing, file_name = stream_source(spark, tables_dir, "raw_posts")
    query = SS.start_scoring(spark, landing, f"{run}/scored", f"{run}/checkpoint", labels, file_glob=file_name)
    query.awaitTermination()
    return SS.read_scored(spark, f"{run}/scored")
