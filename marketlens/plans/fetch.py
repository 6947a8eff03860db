"""The news crawl, which fetches pages from executors through a transport."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.urls import absolute_link
from marketlens.operators import news as N
from marketlens.operators.html import anchors
from marketlens.schemas import CRAWLED_PAGES
from marketlens.session import ship_package
from marketlens.sources.fetch import fetch_urls
from marketlens.sources.tables import conform, path_exists


def _landed(spark: SparkSession, path: str) -> DataFrame:
    """What earlier runs of a crawl landed; no rows before the first."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], CRAWLED_PAGES)
    return spark.read.schema(CRAWLED_PAGES).parquet(path)


def crawl(spark: SparkSession, ranges: DataFrame, archive_transport, article_transport,
          landing_dir: str, max_attempts: int | None = None) -> DataFrame:
    """Fetch the archive page of every day of each crawl's ranges, then every
    market article they link, landing both; failures stay as rows.

    ``ranges`` has crawl_id, start, end. The article URLs are the distinct
    links of each crawl, dated by the first day that lists them. A crawl that
    stopped is continued by calling this again with the same ``landing_dir``:
    days and articles that were fetched successfully are not asked for again,
    nor those that failed ``max_attempts`` times.
    """
    ship_package(spark)

    def land(kind: str, queue: DataFrame, transport, path: str) -> DataFrame:
        if max_attempts is not None:
            queue = queue.where(F.col("attempts") < max_attempts)
        asked = queue.select("crawl_id", F.col("first_dt").alias("Dt"), "url")
        got = fetch_urls(asked, transport).withColumn("kind", F.lit(kind))
        conform(got, CRAWLED_PAGES).write.mode("append").parquet(path)
        return _landed(spark, path)

    keys = ("crawl_id", "url")
    archive_dir, article_dir = f"{landing_dir.rstrip('/')}/archive", f"{landing_dir.rstrip('/')}/articles"
    days = N.archive_days(ranges).select("crawl_id", "Dt", "url")
    archive = land("archive", N.fetch_queue(days, _landed(spark, archive_dir), keys), archive_transport, archive_dir)
    found = (N.fetched_ok(archive)
             .select("crawl_id", "Dt", F.explode(anchors(F.col("body"))).alias("_x"))
             .select("crawl_id", "Dt", F.col("_x.href").alias("href"), F.col("_x.n_attrs").alias("n_attrs")))
    links = N.market_links(found).select("crawl_id", "Dt", absolute_link(F.col("href")).alias("url"))
    articles = land("article", N.fetch_queue(links, _landed(spark, article_dir), keys), article_transport, article_dir)
    return archive.unionByName(articles)
