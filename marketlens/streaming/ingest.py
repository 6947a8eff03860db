"""Streaming ingest: landed search responses read as a file stream become
stored-post rows, each usable page counted once, surviving restarts.

A post takes its author from the first listing of that author id anywhere in
its request, which can be on a later page. So a page's posts are released
only once its request has ended: a usable page without a cursor, or a 401
response, closes it; ``flush`` releases what is left when the landing is done.

State lives in Parquet tables under ``state_dir``, each partitioned by the
micro-batch id: the usable pages taken, their author listings, closed
requests, released pages and rejected rows. Micro-batch N reads only partitions below N and overwrites its
own partition (dynamic partition overwrite), so a re-run batch after a crash
writes the same rows again instead of adding them. The stream's checkpoint
gives every batch the same input files on a re-run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marketlens.operators import posts as P
from marketlens.operators.ids import stored_max_id, with_page_offsets
from marketlens.schemas import RAW_POSTS, SEARCH_RESPONSES
from marketlens.sources.search import PAGE_KEY, count_items, is_usable, parse_body
from marketlens.sources.tables import path_exists

BATCH = "batch_id"
PAGES = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("page_no", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()), T.StructField("body", T.StringType()),
    T.StructField("next_token", T.StringType()), T.StructField(BATCH, T.LongType())])
CLOSED = T.StructType([T.StructField("request_id", T.LongType()), T.StructField(BATCH, T.LongType())])
RELEASED = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("page_no", T.IntegerType()),
    T.StructField("n_posts", T.LongType()), T.StructField(BATCH, T.LongType())])
AUTHORS = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("page_no", T.IntegerType()),
    T.StructField("pos", T.IntegerType()), T.StructField("auth_id", T.StringType()),
    T.StructField("username", T.StringType()), T.StructField("verified", T.BooleanType()),
    T.StructField(BATCH, T.LongType())])
REJECTED = T.StructType([f for f in SEARCH_RESPONSES.fields] + [T.StructField(BATCH, T.LongType())])
OUTPUT = T.StructType([f for f in RAW_POSTS.fields] + [T.StructField(BATCH, T.LongType())])
BASE = T.StructType([T.StructField("base_id", T.LongType())])
DONE = "step long"
CLOSING_STATUS = 401


class IngestState:
    """The state tables and output table of one streaming ingest."""

    def __init__(self, spark: SparkSession, state_dir: str, output_dir: str):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.output_dir = output_dir.rstrip("/")

    def path(self, name: str) -> str:
        return self.output_dir if name == "output" else f"{self.state_dir}/{name}"

    def read(self, name: str, schema: T.StructType, below: int | None = None) -> DataFrame:
        if path_exists(self.spark, self.path(name)):
            df = self.spark.read.schema(schema).parquet(self.path(name))
        else:
            df = self.spark.createDataFrame([], schema)
        if below is not None and BATCH in schema.fieldNames():
            df = df.where(F.col(BATCH) < F.lit(below))
        return df

    def write(self, name: str, df: DataFrame, batch: int) -> None:
        (df.withColumn(BATCH, F.lit(batch).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH)
         .parquet(self.path(name)))

    def base_id(self, stored: DataFrame | None) -> int:
        """Largest stored id when the stream first started, kept across restarts."""
        known = self.read("base", BASE).collect()
        if known:
            return known[0]["base_id"]
        base = stored_max_id(stored) if stored is not None else 0
        self.spark.createDataFrame([(base,)], BASE).write.mode("ignore").parquet(self.path("base"))
        return self.read("base", BASE).collect()[0]["base_id"]

    def output(self) -> DataFrame:
        """The stored-post rows the stream has released."""
        return self.read("output", OUTPUT).drop(BATCH)

    def quarantined(self) -> DataFrame:
        """Cursor positions with landed rows but no usable one, latest row kept."""
        rejected = self.read("rejected", REJECTED)
        taken = self.read("pages", PAGES).select(*PAGE_KEY)
        latest = rejected.groupBy(*PAGE_KEY).agg(F.max(F.struct("fetched_at", "status", "body")).alias("_l"))
        return (latest.join(taken, PAGE_KEY, "left_anti")
                .select(*PAGE_KEY, "_l.fetched_at", "_l.status", "_l.body"))


def _release(state: IngestState, batch: int, base: int, close_all: bool) -> None:
    """Release the posts of taken pages whose request has ended.

    Only narrow state is scanned whole: page keys, released keys and author
    listings. Page bodies are read only from batch partitions at or above the
    oldest batch that still holds an unreleased page, so released history is
    skipped by partition pruning.
    """
    keys = state.read("pages", PAGES, below=batch + 1).select(*PAGE_KEY, BATCH)
    released = state.read("released", RELEASED, below=batch)
    waiting = keys.join(released.select(*PAGE_KEY), PAGE_KEY, "left_anti")
    if not close_all:
        closed = state.read("closed", CLOSED, below=batch + 1).select("request_id").distinct()
        waiting = waiting.join(closed, "request_id", "left_semi")
    oldest = waiting.agg(F.min(BATCH).alias("b")).first()["b"]
    doc = parse_body(F.col("body"))
    if oldest is None:
        ready = state.spark.createDataFrame([], PAGES).select(*PAGE_KEY, "fetched_at", doc.alias("doc"))
    else:
        ready = (state.read("pages", PAGES, below=batch + 1).where(F.col(BATCH) >= F.lit(oldest))
                 .join(waiting.select(*PAGE_KEY), PAGE_KEY, "left_semi")
                 .select(*PAGE_KEY, "fetched_at", doc.alias("doc")))
    requests = waiting.select("request_id").distinct()
    listings = (state.read("authors", AUTHORS, below=batch + 1)
                .join(requests, "request_id", "left_semi").drop(BATCH))
    authors = P.dedup_authors(listings)
    paged = with_page_offsets(ready)
    offset = released.agg(F.coalesce(F.sum("n_posts"), F.lit(0)).alias("n")).collect()[0]["n"]
    numbered = P.flatten_posts(paged, extra=["page_offset"]).withColumn(
        "id", F.lit(base + offset).cast("long") + F.col("page_offset") + F.col("pos").cast("long") + 1)
    rows = P.as_stored(P.attach_authors(numbered.drop("page_offset"), authors), keep=["id"])
    state.write("output", rows.select(*[f.name for f in RAW_POSTS.fields]), batch)
    state.write("released", ready.select(*PAGE_KEY, count_items("doc.data").cast("long").alias("n_posts")), batch)


def process_batch(state: IngestState, base: int):
    """foreachBatch function: take new usable pages, note ended requests, release."""

    def run(batch_df: DataFrame, batch_id: int) -> None:
        n = 2 * int(batch_id)
        landed = batch_df.select(*[f.name for f in SEARCH_RESPONSES.fields])
        usable = is_usable(F.col("status"), F.col("body"))
        taken = state.read("pages", PAGES, below=n).select(*PAGE_KEY)
        first = (landed.where(usable).groupBy(*PAGE_KEY)
                 .agg(F.min(F.struct("fetched_at", "body")).alias("_f")))
        new_pages = (first.join(taken, PAGE_KEY, "left_anti")
                     .select(*PAGE_KEY, "_f.fetched_at", "_f.body",
                             parse_body(F.col("_f.body")).alias("_doc"))
                     .select(*PAGE_KEY, "fetched_at", "body",
                             F.col("_doc.meta.next_token").alias("next_token")))
        state.write("pages", new_pages, n)
        taken_now = state.read("pages", PAGES).where(F.col(BATCH) == F.lit(n))
        listings = P.flatten_authors(taken_now.select(*PAGE_KEY, parse_body(F.col("body")).alias("doc")))
        state.write("authors", listings, n)
        state.write("rejected", landed.where(~F.coalesce(usable, F.lit(False))), n)
        ended = (new_pages.where(F.col("next_token").isNull()).select("request_id")
                 .unionByName(landed.where(F.col("status") == CLOSING_STATUS).select("request_id"))
                 .distinct())
        state.write("closed", ended, n)
        _release(state, n, base, close_all=False)
        state.write("done", state.spark.createDataFrame([(n,)], DONE), n)

    return run


def start_ingest(spark: SparkSession, source_dir: str, state: IngestState, checkpoint_dir: str,
                 stored: DataFrame | None = None, file_glob: str | None = None,
                 max_files_per_trigger: int | None = None,
                 available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream over response files landing in ``source_dir``.

    ``stored`` is the stored posts table; new ids start above its largest id
    as it was when the stream first started.
    """
    base = state.base_id(stored)
    reader = spark.readStream.schema(SEARCH_RESPONSES)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(source_dir).writeStream.foreachBatch(process_batch(state, base))
              .option("checkpointLocation", checkpoint_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def flush(state: IngestState) -> None:
    """Release every taken page not yet released, e.g. when a landing is complete.

    A step between the last batch the stream has processed, as the state tables
    tell, and the next one; restarts without new data don't move it. Nothing
    happens before the first batch, and a repeated flush changes nothing.
    """
    if not path_exists(state.spark, state.path("done")):
        return
    last = state.spark.read.parquet(state.path("done")).agg(F.max("step")).first()[0]
    _release(state, last + 1, state.base_id(None), close_all=True)
