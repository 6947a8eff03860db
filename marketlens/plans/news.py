"""News queries: archive links, article blocks and their cleaning, the news
corpus and its CSV copies, crawl failures and news sentiment."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.text import body_normalize, synopsis_clean
from marketlens.functions.urls import NEWS_SITE, absolute_link
from marketlens.operators import news as N
from marketlens.operators.scoring import NEWS_MODEL, StandInModel, model_labels, with_scores
from marketlens.operators.summaries import summarize
from marketlens.schemas import NEWS_CORPUS
from marketlens.session import new_work_path, ship_package
from marketlens.sources.csv import read_csv, write_csv
from marketlens.sources.tables import read_table, written

log = logging.getLogger(__name__)


def _archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    ship_package(spark)
    return read_table(spark, tables_dir, "archive_pages")


def _articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    ship_package(spark)
    return read_table(spark, tables_dir, "article_pages")


def page_anchors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every anchor of each fetched archive page: position, href, attribute count."""
    return N.page_anchors(_archive(spark, tables_dir)).drop("dt")


def market_link_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive-page anchors that point to market stories."""
    return N.market_links(N.page_anchors(_archive(spark, tables_dir))) \
        .select("fetch_id", "dt", "pos", "href")


def absolute_links(spark: SparkSession, tables_dir: str, base: str = NEWS_SITE) -> DataFrame:
    """Market links with the site's base URL prefixed."""
    links = N.market_links(N.page_anchors(_archive(spark, tables_dir)))
    return links.select("fetch_id", "pos", "dt", "href", absolute_link(F.col("href"), base).alias("url"))


def archive_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day and absolute URL of every market link in the archive day range."""
    return N.archive_links(_archive(spark, tables_dir))


def article_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Synopsis and body blocks of each fetched article page, blank ones kept."""
    return N.article_blocks(_articles(spark, tables_dir))


def nonblank_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article blocks without white-space-only entries."""
    return N.nonblank_blocks(N.article_blocks(_articles(spark, tables_dir)))


def _nonempty(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.nonempty(N.nonblank_blocks(N.article_blocks(_articles(spark, tables_dir))))


def nonempty_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetched articles with at least one non-blank block."""
    return _nonempty(spark, tables_dir)


def article_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw synopsis (block 0) and body (block 1) of each non-empty article."""
    return N.split_columns(_nonempty(spark, tables_dir))


def synopsis_clean_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned synopsis of each non-empty article."""
    return _nonempty(spark, tables_dir).select(
        "fetch_id", synopsis_clean(F.get(F.col("blocks"), 0)).alias("synopsis"))


def body_normalize_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized body of each article with at least two non-blank blocks."""
    return (_nonempty(spark, tables_dir).where(F.size("blocks") >= 2)
            .select("fetch_id", body_normalize(F.get(F.col("blocks"), 1)).alias("body")))


def body_fallback_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each article's News text, falling back to the synopsis."""
    return N.clean_columns(_nonempty(spark, tables_dir)).select("fetch_id", "News")


def clean_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned synopsis and body of every fetched article with a block."""
    return N.clean_columns(_nonempty(spark, tables_dir)).select("fetch_id", "url", "Synopsis", "News")


def raw_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every market link with the non-blank blocks of its chosen article fetch."""
    links = N.archive_links(_archive(spark, tables_dir))
    return N.raw_articles(links, _articles(spark, tables_dir))


def news_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned corpus rows (not written)."""
    links = N.archive_links(_archive(spark, tables_dir))
    return N.news_corpus(links, _articles(spark, tables_dir))


def crawl_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed archive and article fetches, marked when later retried successfully."""
    return N.crawl_failures(read_table(spark, tables_dir, "archive_pages"),
                            read_table(spark, tables_dir, "article_pages"))


def article_fetch_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market stories the archive lists that no crawl has fetched yet, with the
    attempts made so far: what a crawl still has to do."""
    links = N.market_links(N.page_anchors(_archive(spark, tables_dir))).select(
        F.col("dt").alias("Dt"), absolute_link(F.col("href")).alias("url"))
    return N.fetch_queue(links, _articles(spark, tables_dir))


def _linked_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    links = N.archive_links(_archive(spark, tables_dir))
    return N.linked_corpus(N.linked_articles(links, _articles(spark, tables_dir)))


def news_sentiment(spark: SparkSession, tables_dir: str, model=None) -> DataFrame:
    """Class ranking, rounded label scores and label of every corpus body.
    An article is scored once, however many links it has."""
    labels = model_labels(read_table(spark, tables_dir, "model_classes"), NEWS_MODEL)
    scored = with_scores(_linked_corpus(spark, tables_dir), "News", model or StandInModel(), labels, mask=False,
                         wanted=("ranking", "scores", "label"))
    return N.per_link(scored).select("Dt", "href", "News", "ranking", "scores", "label")


def news_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every news article summarized by its three most telling sentences."""
    articles = N.latest_articles(_articles(spark, tables_dir)).select("url", "fetch_id", F.col("News").alias("text"))
    return summarize(written(articles, "article-texts"))


# ---- CSV ---------------------------------------------------------------

@dataclass
class CorpusRun:
    """Where a corpus was written and the row counts of its stages."""

    path: str
    counts: dict = field(default_factory=dict)


def write_corpus(spark: SparkSession, tables_dir: str, path: str | None = None) -> CorpusRun:
    """Build the corpus and write it as CSV with a header, failing if the
    target exists. Failed fetches are rows (they give no blocks), not errors.

    Link, article and corpus counts are observed during the write itself; the
    archive page count is one more aggregate over the page metadata.
    """
    target = path or new_work_path(spark, "news_corpus_csv")
    obs = Observation("news_corpus_stages")
    pages = N.fetched_ok(N.in_days(_archive(spark, tables_dir), "dt", N.ARCHIVE_DAYS))
    links = N.market_links(N.page_anchors(pages)).select(
        F.col("dt").alias("Dt"), absolute_link(F.col("href")).alias("href"))
    arts = N.linked_articles(links, _articles(spark, tables_dir)).observe(obs, *N.link_counts())
    corpus = N.per_link(N.linked_corpus(arts)).select("Dt", "href", "Synopsis", "News")
    write_csv(corpus, target)
    counts = dict(obs.get)
    counts["archive_pages"] = pages.select("fetch_id").count()
    log.info("news corpus %s: %s", target, counts)
    return CorpusRun(target, counts)


def build_news_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive days to a cleaned news corpus written as CSV; returns the
    written corpus read back."""
    return read_csv(spark, write_corpus(spark, tables_dir).path, NEWS_CORPUS)


def corpus_csv_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus written as CSV with a header and read back with its schema."""
    return read_csv(spark, write_corpus(spark, tables_dir).path, NEWS_CORPUS)


def corpus_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The written corpus CSV read back with no schema: every column text."""
    return read_csv(spark, write_corpus(spark, tables_dir).path)


def corpus_csv_recompress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The written corpus copied as gzip CSV (header kept) and read back."""
    source = write_corpus(spark, tables_dir).path
    target = new_work_path(spark, "news_corpus_csv_gz")
    write_csv(read_csv(spark, source, NEWS_CORPUS), target, compression="gzip")
    return read_csv(spark, target, NEWS_CORPUS)


def news_sentiment_pretrained(spark: SparkSession, tables_dir: str, model_path: str,
                              tokenizer_path: str, max_length: int = 512,
                              batch_size: int = 16) -> DataFrame:
    """Corpus bodies scored by a pretrained financial classifier (ONNX export
    and its tokenizer), truncated to its input limit, batched on executors."""
    from marketlens.operators.models import BatchModel, onnx_sequence_classifier

    model = BatchModel(f"news:{model_path}", onnx_sequence_classifier(model_path, tokenizer_path, max_length),
                       batch_size)
    return news_sentiment(spark, tables_dir, model=model)


def archive_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every day of each crawl's date range with its archive URL, how often it
    was fetched and whether a fetch succeeded, so that gaps can be re-crawled."""
    pages = read_table(spark, tables_dir, "archive_pages")
    ranges = pages.groupBy("crawl_id").agg(F.min("dt").alias("start"), F.max("dt").alias("end"))
    days = N.archive_days(ranges).select("crawl_id", "Dt", "url")
    fetches = (pages.groupBy("crawl_id", F.col("dt").alias("Dt"))
               .agg(F.count(F.lit(1)).alias("n_fetches"),
                    F.count_if((F.col("status") == 200) & F.col("body").isNotNull()).alias("_ok")))
    return (days.join(fetches, ["crawl_id", "Dt"], "left")
            .select("crawl_id", "Dt", "url",
                    F.coalesce(F.col("n_fetches"), F.lit(0)).cast("bigint").alias("n_fetches"),
                    (F.coalesce(F.col("_ok"), F.lit(0)) > 0).alias("fetched_ok")))


def archive_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every day of each crawl's date range (first to last archive day it
    fetched) with the day's archive list URL, both ends included."""
    pages = read_table(spark, tables_dir, "archive_pages")
    ranges = pages.groupBy("crawl_id").agg(F.min("dt").alias("start"), F.max("dt").alias("end"))
    return N.archive_days(ranges).select("crawl_id", "Dt", "url")


def archive_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive list URL of the day of every archive fetch, with the day's
    serial number (39448 for 2008-01-01, one more per day)."""
    from marketlens.functions.urls import archive_serial, archive_url

    pages = read_table(spark, tables_dir, "archive_pages")
    return pages.select("fetch_id", "dt", archive_serial(F.col("dt")).alias("serial"),
                        archive_url(F.col("dt")).alias("url"))


def news_sentiment_by_day(spark: SparkSession, tables_dir: str, model=None) -> DataFrame:
    """Per archive day and news label: corpus articles and their mean top-class
    probability (unrounded), the daily news sentiment series."""
    labels = model_labels(read_table(spark, tables_dir, "model_classes"), NEWS_MODEL)
    scored = with_scores(_linked_corpus(spark, tables_dir), "News", model or StandInModel(), labels,
                         mask=False, wanted=("probs", "label"))
    return (N.per_link(scored.drop("News", "Synopsis")).groupBy("Dt", "label")
            .agg(F.count(F.lit(1)).alias("n_articles"),
                 F.avg(F.array_max("probs")).alias("mean_top_prob")))
