"""A transport that answers from landed responses, so the fetch jobs are tested offline."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.plans.fetch import crawl
from marketlens.session import new_work_path
from marketlens.sources.fetch import RESPONSE_FIELDS, fetch_search_pages
from marketlens.sources.tables import read_table


class ReplayTransport:
    """Responses landed earlier, matched to requests on ``keys``.

    ``landed`` has the key columns and fetched_at, status, body, error. With
    ``attempts`` the n-th request for a key gets the n-th landed row in
    fetched_at order; otherwise every landed row of the key is returned. A
    request with nothing landed gets one row with null status and an error.
    """

    def __init__(self, landed: DataFrame, keys: list[str], attempts: bool = False):
        self.landed = landed
        self.keys = keys
        self.attempts = attempts
        self._prepared = None

    def _answers(self) -> DataFrame:
        """The landed rows keyed for matching, prepared once and kept."""
        if self._prepared is None:
            landed = self.landed
            if "error" not in landed.columns:
                landed = landed.withColumn("error", F.lit(None).cast("string"))
            landed = landed.select(*self.keys, *[f.name for f in RESPONSE_FIELDS])
            landed = landed.withColumn("body", F.col("body").cast("binary"))
            if self.attempts:
                # Attempts of one key are the retries of one request: few rows.
                order = Window.partitionBy(*self.keys).orderBy("fetched_at", "status", "body")
                landed = landed.withColumn("attempt", F.row_number().over(order))
            self._prepared = landed.persist(StorageLevel.MEMORY_AND_DISK)
        return self._prepared

    def release(self) -> None:
        """Drop the kept landed rows once the job that replays them is done."""
        if self._prepared is not None:
            self._prepared.unpersist()
            self._prepared = None

    def fetch(self, requests: DataFrame) -> DataFrame:
        on = list(self.keys) + (["attempt"] if self.attempts else [])
        joined = requests.join(self._answers(), on, "left")
        missing = F.col("fetched_at").isNull()
        return joined.withColumn("error", F.when(missing, F.lit("not landed")).otherwise(F.col("error")))


def search_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every search request's cursor chain followed and landed, page by page."""
    requests = read_table(spark, tables_dir, "search_requests")
    transport = ReplayTransport(read_table(spark, tables_dir, "search_responses"),
                                ["request_id", "page_no"], attempts=True)
    try:
        return fetch_search_pages(spark, requests, transport, new_work_path(spark, "search_landing"))
    finally:
        transport.release()


def url_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed crawl re-run over its own day range, replaying its landings."""
    archive_pages = read_table(spark, tables_dir, "archive_pages")
    article_pages = read_table(spark, tables_dir, "article_pages")
    ranges = archive_pages.groupBy("crawl_id").agg(F.min("dt").alias("start"), F.max("dt").alias("end"))
    archive_t = ReplayTransport(archive_pages.withColumnRenamed("dt", "Dt"), ["crawl_id", "Dt"])
    article_t = ReplayTransport(article_pages, ["crawl_id", "url"])
    try:
        return crawl(spark, ranges, archive_t, article_t, new_work_path(spark, "crawl_landing"))
    finally:
        archive_t.release()
        article_t.release()
