"""Post operators: unnesting search pages, authors, the author join, and the
filters and tiers applied to stored posts.

Arrival order of a landed post is (request_id, page_no, pos); every "first"
and every tie in these operators is decided by it, never by physical order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.text import contains_phrase
from marketlens.functions.times import lookback_start, ntz, utc_seconds

ARRIVAL = ["request_id", "page_no", "pos"]
STORED_COLUMNS = ["id", "tweet_id", "created_at", "tweet", "lang", "retweet_cnt",
                  "like_cnt", "username", "verified"]
SCORED_ORDER = ["tweet_id", "created_at", "tweet", "retweet_cnt", "like_cnt",
                "username", "verified"]
SEARCH_PHRASE = "S&P500"
RETWEET_TYPE = "retweeted"


def flatten_posts(pages: DataFrame, keep_text_time: bool = False,
                  extra: list[str] | None = None) -> DataFrame:
    """One row per data[] element of each usable page (see sources.search).

    pos is the 0-based position in data[]; ids stay text; created_at is cut to
    whole seconds of UTC wall clock; counts are lifted out of public_metrics;
    is_retweet marks posts that reference a retweeted post.
    """
    extra = extra or []
    exploded = pages.select("request_id", "page_no", *extra,
                            F.posexplode("doc.data").alias("pos", "p"))
    retweet = F.coalesce(
        F.exists("p.referenced_tweets", lambda r: r["type"] == F.lit(RETWEET_TYPE)),
        F.lit(False))
    cols = [
        "request_id", "page_no", F.col("pos").cast("int").alias("pos"),
        F.col("p.id").alias("tweet_id"),
        F.col("p.author_id").alias("auth_id"),
        utc_seconds(F.col("p.created_at")).alias("created_at"),
        F.col("p.text").alias("tweet"),
        F.col("p.lang").alias("lang"),
        F.col("p.public_metrics.retweet_count").alias("retweet_cnt"),
        F.col("p.public_metrics.like_count").alias("like_cnt"),
        retweet.alias("is_retweet"),
    ]
    if keep_text_time:
        cols.append(F.col("p.created_at").alias("created_at_text"))
    return exploded.select(*cols, *extra)


def flatten_authors(pages: DataFrame) -> DataFrame:
    """One row per includes.users element of each usable page, pos 0-based."""
    return (pages.select("request_id", "page_no",
                         F.posexplode("doc.includes.users").alias("pos", "u"))
            .select("request_id", "page_no", F.col("pos").cast("int").alias("pos"),
                    F.col("u.id").alias("auth_id"),
                    F.col("u.username").alias("username"),
                    F.col("u.verified").alias("verified")))


def dedup_authors(authors: DataFrame) -> DataFrame:
    """One row per (request_id, auth_id): the entry with the smallest
    (page_no, pos), so a later page's verified flag never wins.

    min_by aggregates partially before the shuffle; a prolific author adds at
    most one row per page to its group.
    """
    first = (authors.groupBy("request_id", "auth_id")
             .agg(F.min_by(F.struct("username", "verified"),
                           F.struct("page_no", "pos")).alias("_a")))
    return first.select("request_id", "auth_id",
                        F.col("_a.username").alias("username"),
                        F.col("_a.verified").alias("verified"))


def attach_authors(posts: DataFrame, authors: DataFrame) -> DataFrame:
    """Left join of posts to their request's author rows on the author id.

    SQL equality, so a null author id matches nothing. With deduplicated
    authors this keeps exactly one row per post; with raw author rows a post
    repeats once per listing of its author. auth_id is dropped.
    """
    a = authors.select(F.col("request_id").alias("_rid"), F.col("auth_id").alias("_aid"),
                       "username", "verified")
    # The request id is never null; a null-safe match keeps Spark from
    # inferring a filter on one side only, so posts and authors read one
    # shared exchange of the decoded pages.
    joined = posts.join(
        a, F.col("request_id").eqNullSafe(F.col("_rid")) & (F.col("auth_id") == F.col("_aid")), "left")
    return joined.drop("_rid", "_aid", "auth_id")


def posts_with_authors(pages: DataFrame) -> DataFrame:
    """Landed posts with username and verified from the request's first listing."""
    posts = flatten_posts(pages)
    return attach_authors(posts, dedup_authors(flatten_authors(pages)))


def as_stored(posts_with_authors_df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Landed posts in the stored-posts columns (without id), tweet_id as bigint."""
    return posts_with_authors_df.select(
        *ARRIVAL, *(keep or []),
        F.col("tweet_id").try_cast("bigint").alias("tweet_id"),
        "created_at", "tweet", "lang", "retweet_cnt", "like_cnt", "username", "verified")


# ---- filters on landed or stored posts -------------------------------------

def is_english_phrase(lang: Column, text: Column, phrase: str = SEARCH_PHRASE) -> Column:
    """For filters: a null language or text is simply not a match, and the
    plain comparison on lang can be pushed to the scan."""
    return (lang == F.lit("en")) & contains_phrase(text, phrase)


def search_filter(posts: DataFrame, start: str, phrase: str = SEARCH_PHRASE,
                  lang: str = "en") -> DataFrame:
    """The search's terms on landed posts: language, phrase, no retweets, and
    created at or after ``start`` ('yyyy-MM-dd HH:mm:ss')."""
    cond = ((F.col("lang") == F.lit(lang)) & contains_phrase(F.col("tweet"), phrase)
            & ~F.col("is_retweet") & (F.col("created_at") >= ntz(start)))
    return posts.where(cond)


def date_range_filter(posts: DataFrame, since: str, until: str,
                      phrase: str = SEARCH_PHRASE) -> DataFrame:
    """English posts with the phrase and since <= created_at < until; retweets kept."""
    cond = (is_english_phrase(F.col("lang"), F.col("tweet"), phrase)
            & (F.col("created_at") >= ntz(since)) & (F.col("created_at") < ntz(until)))
    return posts.where(cond)


def lookback_filter(posts: DataFrame, run_date: str, days: int = 1) -> DataFrame:
    """Posts strictly newer than midnight ``days`` days before the run date;
    no upper bound."""
    return posts.where(F.col("created_at") > lookback_start(run_date, days))


def is_verified() -> Column:
    """Verified is true; null counts as not verified in filters and CASE
    branches alike, and the plain comparison can be pushed to the scan."""
    return F.col("verified") == F.lit(True)


def engagement_filter(posts: DataFrame, min_likes: int = 10) -> DataFrame:
    """Verified authors, or at least ``min_likes`` likes; null verified is false."""
    return posts.where(is_verified() | (F.col("like_cnt") >= min_likes))


def tier(a_likes: int = 10, b_likes: int = 100) -> Column:
    """'A' for verified with ``a_likes`` likes, else 'B' for ``b_likes`` likes, else null."""
    return (F.when(is_verified() & (F.col("like_cnt") >= a_likes), F.lit("A"))
            .when(F.col("like_cnt") >= b_likes, F.lit("B")))


def engagement_tiers(posts: DataFrame, a_likes: int = 10, b_likes: int = 100) -> DataFrame:
    return posts.withColumn("tier", tier(a_likes, b_likes)).where(F.col("tier").isNotNull())


def project_scored(posts: DataFrame) -> DataFrame:
    """Stored posts in the scored table's column order, without id and lang."""
    return posts.select(*SCORED_ORDER)
