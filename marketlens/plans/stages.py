"""Row counts of each stage of the post and news jobs, for monitoring a run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.urls import absolute_link
from marketlens.operators import news as N
from marketlens.operators import posts as P
from marketlens.operators.html import anchors
from marketlens.session import ship_package
from marketlens.sources.search import PAGE_KEY, count_items, is_usable, parse_body
from marketlens.sources.tables import read_table


def post_counts(responses: DataFrame) -> DataFrame:
    """One row: landed_pages, usable_pages and posts, from one pass over the responses."""
    usable = is_usable(F.col("status"), F.col("body"))
    pages = (responses.groupBy(*PAGE_KEY)
             .agg(F.count(F.lit(1)).alias("n"), F.min(F.when(usable, F.struct("fetched_at", "body"))).alias("_first"))
             .select("n", F.col("_first").isNotNull().alias("usable"), parse_body(F.col("_first.body")).alias("doc")))
    return pages.agg(F.sum("n").alias("landed_pages"), F.count_if("usable").alias("usable_pages"),
                     F.sum(count_items("doc.data")).alias("posts"))


def news_counts(archive_pages: DataFrame, article_pages: DataFrame) -> DataFrame:
    """One row: archive_pages, links, articles and corpus; every page is parsed once.

    Pages without links go on as rows with a null link, so that they count."""
    found = F.filter(anchors(F.col("body")), lambda a: N.is_market_link(a["href"], a["n_attrs"]))
    pages = N.fetched_ok(N.in_days(archive_pages, "dt", N.ARCHIVE_DAYS))
    links = (pages.select(found.alias("links")).select(F.posexplode_outer("links").alias("pos", "link"))
             .groupBy(absolute_link(F.col("link.href")).alias("href"))
             .agg(F.count("link").alias("n_links"), F.count_if(F.coalesce("pos", F.lit(0)) == 0).alias("pages")))
    articles = N.chosen_articles(article_pages).where("fetched")
    return (links.join(articles, links["href"] == articles["url"], "left")
            .agg(F.sum("pages").alias("archive_pages"), *N.link_counts()))


def tier_counts(posts: DataFrame) -> DataFrame:
    """One row: stored posts of tier_a and tier_b."""
    return P.engagement_tiers(posts).agg(F.count_if(F.col("tier") == "A").alias("tier_a"),
                                         F.count_if(F.col("tier") == "B").alias("tier_b"))


def _as_rows(counts: DataFrame) -> DataFrame:
    pairs = [c for name in counts.columns for c in (F.lit(name), F.coalesce(name, F.lit(0)).cast("bigint"))]
    return counts.select(F.stack(F.lit(len(counts.columns)), *pairs).alias("stage", "n"))


def stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per stage with its row count n; every stage present, 0 when empty.
    Each source is read once."""
    ship_package(spark)
    posts = post_counts(read_table(spark, tables_dir, "search_responses"))
    news = news_counts(read_table(spark, tables_dir, "archive_pages"), read_table(spark, tables_dir, "article_pages"))
    tiers = tier_counts(read_table(spark, tables_dir, "raw_posts"))
    return _as_rows(posts).unionByName(_as_rows(news)).unionByName(_as_rows(tiers))
