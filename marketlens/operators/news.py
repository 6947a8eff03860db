"""News operators: market links of archive pages, the chosen fetch of each
article, its text blocks, and the cleaned synopsis and body."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.text import body_fallback, drop_blank, synopsis_clean
from marketlens.functions.urls import NEWS_SITE, absolute_link
from marketlens.operators.html import anchors, text_blocks

MARKET_PATH = "/markets"
RECOS_PATH = "/markets/stocks/recos"
ARCHIVE_DAYS = ("2012-01-01", "2024-05-31")


def fetched_ok(fetches: DataFrame) -> DataFrame:
    """Fetch rows with status 200 and a body."""
    return fetches.where((F.col("status") == 200) & F.col("body").isNotNull())


def page_anchors(archive_pages: DataFrame) -> DataFrame:
    """One row per <a> of each fetched archive page: fetch_id, dt, pos
    (0-based in document order), href (null when absent) and n_attrs."""
    found = fetched_ok(archive_pages).select("fetch_id", "dt", anchors(F.col("body")).alias("_a"))
    return found.select("fetch_id", "dt", F.posexplode("_a").alias("pos", "_x")).select(
        "fetch_id", "dt", F.col("pos").cast("int").alias("pos"),
        F.col("_x.href").alias("href"), F.col("_x.n_attrs").alias("n_attrs"))


def is_market_link(href: Column, n_attrs: Column, include: str = MARKET_PATH,
                   exclude: str = RECOS_PATH) -> Column:
    """An href that contains ``include`` but not ``exclude``, on an anchor with exactly one attribute."""
    return href.contains(include) & ~href.contains(exclude) & (n_attrs == 1)


def market_links(anchors_df: DataFrame) -> DataFrame:
    """Anchors that point to market stories; repeats are kept."""
    return anchors_df.where(is_market_link(F.col("href"), F.col("n_attrs")))


def in_days(df: DataFrame, col: str, days: tuple[str, str]) -> DataFrame:
    return df.where(F.col(col).between(F.lit(days[0]).cast("date"), F.lit(days[1]).cast("date")))


def archive_links(archive_pages: DataFrame, days: tuple[str, str] = ARCHIVE_DAYS,
                  base: str = NEWS_SITE) -> DataFrame:
    """Dt and absolute href of every market link on archive pages of ``days``."""
    pages = in_days(archive_pages, "dt", days)
    links = market_links(page_anchors(pages))
    return links.select(F.col("dt").alias("Dt"), absolute_link(F.col("href"), base).alias("href"))


def chosen_articles(article_pages: DataFrame) -> DataFrame:
    """Per url, the fetch that counts (latest fetched_at, ties larger fetch_id):
    url, fetch_id, fetched (it succeeded) and ``news``, its non-blank text
    blocks, null unless fetched.

    Blocks are extracted before the fetch is chosen, so page bodies never leave
    the task that reads them, and each page is parsed once.
    """
    ok = F.coalesce((F.col("status") == 200) & F.col("body").isNotNull(), F.lit(False))
    texts = article_pages.select("url", "fetched_at", "fetch_id", ok.alias("fetched"),
                                 drop_blank(text_blocks(F.when(ok, F.col("body")))).alias("news"))
    best = texts.groupBy("url").agg(F.max_by(F.struct("fetch_id", "fetched", "news"),
                                             F.struct("fetched_at", "fetch_id")).alias("_f"))
    return best.select("url", "_f.fetch_id", "_f.fetched", "_f.news")


def article_blocks(article_pages: DataFrame) -> DataFrame:
    """fetch_id, url and the artText / artSyn blocks of each fetched article."""
    return fetched_ok(article_pages).select("fetch_id", "url",
                                            text_blocks(F.col("body")).alias("blocks"))


def nonblank_blocks(blocks_df: DataFrame, col: str = "blocks") -> DataFrame:
    return blocks_df.withColumn(col, drop_blank(F.col(col)))


def nonempty(blocks_df: DataFrame, col: str = "blocks") -> DataFrame:
    return blocks_df.where(F.size(col) > 0)


def split_columns(blocks_df: DataFrame, col: str = "blocks") -> DataFrame:
    """Synopsis = block 0, News = block 1 (null when missing), both raw."""
    df = blocks_df.withColumnRenamed(col, "_blocks")
    return (df.withColumn("Synopsis", F.get(F.col("_blocks"), 0))
            .withColumn("News", F.get(F.col("_blocks"), 1)).drop("_blocks"))


def clean_columns(blocks_df: DataFrame, col: str = "blocks") -> DataFrame:
    """Cleaned Synopsis and News from an article's non-blank blocks."""
    # Column names are case-insensitive: move the blocks out of the way of News.
    df = blocks_df.withColumnRenamed(col, "_blocks")
    syn = synopsis_clean(F.get(F.col("_blocks"), 0))
    return (df.withColumn("Synopsis", syn)
            .withColumn("News", body_fallback(F.col("_blocks"), F.col("Synopsis"))).drop("_blocks"))


def latest_articles(article_pages: DataFrame) -> DataFrame:
    """url, fetch_id, Synopsis and News of each url's latest fetch that has text (ties: larger fetch_id)."""
    texts = nonempty(fetched_ok(article_pages).select(
        "url", "fetched_at", "fetch_id", drop_blank(text_blocks(F.col("body"))).alias("news")), "news")
    best = texts.groupBy("url").agg(F.max_by(F.struct("fetch_id", "news"), F.struct("fetched_at", "fetch_id")).alias("_f"))
    return clean_columns(best.select("url", "_f.fetch_id", "_f.news"), "news")


def raw_articles(links: DataFrame, article_pages: DataFrame) -> DataFrame:
    """Every link with the non-blank blocks of its chosen article fetch; an
    empty array when the article was not fetched or the fetch failed.
    AQE splits a link side skewed on one url."""
    articles = chosen_articles(article_pages).where("fetched").select("url", "news")
    joined = links.join(articles, links["href"] == articles["url"], "left")
    return joined.select("Dt", "href", F.coalesce("news", F.array().cast("array<string>")).alias("news"))


def linked_articles(links: DataFrame, article_pages: DataFrame) -> DataFrame:
    """One row per linked url: href, n_links, days (how often each day links it),
    fetched and the article's non-blank blocks ``news``, null unless fetched.

    However often a story is linked, its text is joined, cleaned and scored once;
    ``per_link`` gives every link its row again. ``days`` holds at most one entry
    per archive day.
    """
    listed = (links.groupBy("href", "Dt").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("href").agg(F.sum("n").alias("n_links"), F.collect_list(F.struct("Dt", "n")).alias("days")))
    articles = chosen_articles(article_pages).where("fetched").select("url", "fetched", "news")
    return (listed.join(articles, listed["href"] == articles["url"], "left")
            .select("href", "n_links", "days", F.coalesce("fetched", F.lit(False)).alias("fetched"), "news"))


def link_counts() -> list[Column]:
    """Aggregates over ``linked_articles``: links, those with a fetched article, and those in the corpus."""
    def links_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n_links"))), F.lit(0))

    return [links_where(F.lit(True)).alias("links"), links_where(F.col("fetched")).alias("articles"),
            links_where(F.size("news") > 0).alias("corpus")]


def per_link(articles: DataFrame) -> DataFrame:
    """A row with Dt for every link of each article of ``linked_articles``."""
    rest = [c for c in articles.columns if c not in ("days", "n_links")]
    return (articles.select(F.explode("days").alias("_d"), *rest)
            .select("_d.Dt", *rest, F.explode(F.sequence(F.lit(1).cast("long"), F.col("_d.n"))).alias("_k")).drop("_k"))


def linked_corpus(articles: DataFrame) -> DataFrame:
    """Cleaned Synopsis and News of the linked articles that have a block."""
    return clean_columns(nonempty(articles, "news"), "news").select("href", "n_links", "days", "Synopsis", "News")


def news_corpus(links: DataFrame, article_pages: DataFrame) -> DataFrame:
    """Dt, href, Synopsis, News for every link whose article has a block."""
    return per_link(linked_corpus(linked_articles(links, article_pages)))


def fetch_queue(links: DataFrame, article_pages: DataFrame, keys: tuple[str, ...] = ("url",)) -> DataFrame:
    """Links that were never fetched successfully, each once: ``keys``, first_dt
    (the first day that lists it), attempts so far, and last_status and
    last_error of the latest one.

    ``links`` has the keys and Dt; repeats add nothing. Both sides are reduced to
    one row per key before they meet, and page bodies are only tested for null.
    """
    wanted = links.groupBy(*keys).agg(F.min("Dt").alias("first_dt"))
    ok = F.coalesce((F.col("status") == 200) & F.col("body").isNotNull(), F.lit(False))
    latest = F.struct(*[c for c in ("fetched_at", "fetch_id") if c in article_pages.columns])
    tried = article_pages.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("attempts"), F.bool_or(ok).alias("_done"),
        F.max_by(F.struct("status", "error"), latest).alias("_last"))
    return (wanted.join(tried, list(keys), "left").where(~F.coalesce("_done", F.lit(False)))
            .select(*keys, "first_dt", F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
                    F.col("_last.status").alias("last_status"), F.col("_last.error").alias("last_error")))


def crawl_failures(archive_pages: DataFrame, article_pages: DataFrame) -> DataFrame:
    """Every failed archive or article fetch, and whether a later fetch of the
    same target succeeded."""
    arch = archive_pages.select(F.lit("archive").alias("source"), "fetch_id", "crawl_id",
                                F.date_format("dt", "yyyy-MM-dd").alias("target"),
                                "fetched_at", "status", "body", "error")
    art = article_pages.select(F.lit("article").alias("source"), "fetch_id", "crawl_id",
                               F.col("url").alias("target"), "fetched_at", "status", "body", "error")
    rows = arch.unionByName(art)
    success = (F.col("status") == 200) & F.col("body").isNotNull()
    failure = F.col("status").isNull() | (F.col("status") != 200) | F.col("body").isNull()
    latest_ok = (rows.where(success).groupBy("source", "target")
                 .agg(F.max("fetched_at").alias("_last_ok")))
    failed = rows.where(failure).drop("body")
    return (failed.join(latest_ok, ["source", "target"], "left")
            .select("source", "fetch_id", "crawl_id", "target", "fetched_at", "status", "error",
                    F.coalesce(F.col("_last_ok") > F.col("fetched_at"), F.lit(False)).alias("retried")))


def archive_days(ranges: DataFrame, start_col: str = "start", end_col: str = "end") -> DataFrame:
    """One row per day of each (start, end) range, both ends included, with
    the archive URL of the day. Ranges starting before the archive's first day
    or ending before they start are rejected, in the job, row by row."""
    from marketlens.functions.urls import ARCHIVE_FIRST_DAY, archive_url

    first = F.lit(ARCHIVE_FIRST_DAY).cast("date")
    s, e = F.col(start_col).cast("date"), F.col(end_col).cast("date")
    checked = ranges.withColumn(
        "_ok", F.when(s < first, F.raise_error(F.concat(F.lit("archive starts on " + ARCHIVE_FIRST_DAY + ", not "), s.cast("string"))))
        .when(e < s, F.raise_error(F.concat(F.lit("range ends before it starts: "), s.cast("string"), F.lit(" > "), e.cast("string"))))
        .otherwise(F.lit(True)))
    days = checked.where(F.col("_ok")).withColumn("Dt", F.explode(F.sequence(s, e)))
    return days.drop("_ok").withColumn("url", archive_url(F.col("Dt")))


def archive_calendar(spark, start: str, end: str | None = None) -> DataFrame:
    """Days from ``start`` to ``end`` (default: today in UTC) with their URLs."""
    import datetime as _dt

    end = end or _dt.datetime.now(_dt.timezone.utc).date().isoformat()
    ranges = spark.createDataFrame([(start, end)], "start string, end string")
    return archive_days(ranges).select("Dt", "url")
