"""Post queries: decoding landed search pages, authors, filters, rankings,
curation and sentiment of stored and landed posts."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.text import WHITESPACE, mask_text, ticker_mentions
from marketlens.functions.times import search_start_text, utc_seconds
from marketlens.functions.urls import search_url
from marketlens.operators import posts as P
from marketlens.operators.ids import stored_max_id, with_page_offsets, with_rank
from marketlens.operators.scoring import (POST_MODEL, StandInModel, label_posts,
                                          model_labels, with_scores)
from marketlens.sources.search import decode_responses, rejected_responses, resume_points, usable_pages
from marketlens.sources.tables import quarantine_table, read_table

RUN_TIME = "2024-05-31 12:00:00"
RUN_DATE = "2024-05-31"
DAY = ("2024-05-13 00:00:00", "2024-05-14 00:00:00")


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usable_pages(read_table(spark, tables_dir, "search_responses"))


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_posts")


def _labels(spark: SparkSession, tables_dir: str, model: str = POST_MODEL) -> list[str]:
    return model_labels(read_table(spark, tables_dir, "model_classes"), model)


# ---- landed pages ----------------------------------------------------------

def search_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed response with its ok flag, counts, cursor and error text.
    Those that can't be used also go to a quarantine table, like the pages that an ingest rejects."""
    decoded = decode_responses(read_table(spark, tables_dir, "search_responses"))
    quarantine_table(spark).create_if_missing().append(rejected_responses(decoded))
    return decoded


def posts_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed post rows of every usable landed page."""
    return P.flatten_posts(_pages(spark, tables_dir)).drop("is_retweet")


def authors_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Author rows of every usable landed page, one per listing."""
    return P.flatten_authors(_pages(spark, tables_dir))


def authors_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One author per request and id, the first listed in page order."""
    return P.dedup_authors(P.flatten_authors(_pages(spark, tables_dir)))


def posts_with_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed posts with their request's first-listed author fields."""
    return P.posts_with_authors(_pages(spark, tables_dir)).drop("is_retweet")


def posts_with_authors_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed posts joined to every listing of their author in the request."""
    pages = _pages(spark, tables_dir)
    return P.attach_authors(P.flatten_posts(pages), P.flatten_authors(pages)).drop("is_retweet")


def timestamp_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creation time text of landed posts and its whole-second UTC timestamp."""
    exploded = _pages(spark, tables_dir).select(
        "request_id", "page_no", F.posexplode("doc.data").alias("pos", "p"))
    return exploded.select("request_id", "page_no", F.col("pos").cast("int").alias("pos"),
                           F.col("p.created_at").alias("created_at_text"),
                           utc_seconds(F.col("p.created_at")).alias("created_at"))


def search_filter(spark: SparkSession, tables_dir: str, run_time: str = RUN_TIME,
                  hours_back: int = 24) -> DataFrame:
    """Landed posts that satisfy the search's own terms from its start time on."""
    start = (datetime.fromisoformat(run_time) - timedelta(hours=hours_back)).isoformat(sep=" ")
    posts = P.flatten_posts(_pages(spark, tables_dir))
    return P.search_filter(posts, start).drop("is_retweet")


def run_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search start text and run date of every search request."""
    req = read_table(spark, tables_dir, "search_requests")
    return req.select("request_id", search_start_text(F.col("run_ts")).alias("start_time"),
                      F.to_date("run_ts").alias("run_date"))


def search_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request URL of page 1 of each search and of the page after every usable
    page that has a cursor."""
    req = read_table(spark, tables_dir, "search_requests").select(
        "request_id", "query", "page_size", search_start_text(F.col("run_ts")).alias("start"))
    nexts = (_pages(spark, tables_dir)
             .select("request_id", (F.col("page_no") + 1).alias("page_no"),
                     F.col("doc.meta.next_token").alias("token"))
             .where(F.col("token").isNotNull()))
    firsts = req.select("request_id", F.lit(1).alias("page_no"), F.lit(None).cast("string").alias("token"))
    pages = firsts.unionByName(nexts.join(req.select("request_id"), "request_id", "left_semi"))
    return (pages.join(req, "request_id")
            .select("request_id", F.col("page_no").cast("int").alias("page_no"),
                    search_url(F.col("query"), F.col("start"), F.col("page_size"),
                               F.col("token")).alias("url")))


def search_resume_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each request's cursor chain got, and where fetching resumes."""
    return resume_points(read_table(spark, tables_dir, "search_requests"),
                         read_table(spark, tables_dir, "search_responses"))


def surrogate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids for newly landed posts that continue the stored ids in arrival order.

    Each usable page gets the number of posts on all earlier pages (a prefix
    sum over pages, see operators.ids); a post's id is the stored maximum +
    that offset + its position + 1.
    """
    base = stored_max_id(_raw(spark, tables_dir))
    paged = with_page_offsets(_pages(spark, tables_dir))
    posts = paged.select("request_id", "page_no", "page_offset",
                         F.posexplode("doc.data").alias("pos", "_p"))
    return posts.select("request_id", "page_no", F.col("pos").cast("int").alias("pos"),
                        (F.lit(base).cast("long") + F.col("page_offset") + F.col("pos") + 1).alias("id"))


# ---- stored posts ----------------------------------------------------------

def posts_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored posts in the scored table's columns, id and language dropped."""
    return P.project_scored(_raw(spark, tables_dir))


def search_date_range(spark: SparkSession, tables_dir: str, since: str = DAY[0],
                      until: str = DAY[1]) -> DataFrame:
    """Stored English posts with the phrase in a half-open time range."""
    return P.date_range_filter(_raw(spark, tables_dir), since, until)


def lookback_filter(spark: SparkSession, tables_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    """Stored posts newer than midnight of the day before the run date."""
    return P.lookback_filter(_raw(spark, tables_dir), run_date)


def engagement_filter(spark: SparkSession, tables_dir: str, min_likes: int = 10) -> DataFrame:
    """Stored posts by verified authors or with at least ``min_likes`` likes."""
    return P.engagement_filter(_raw(spark, tables_dir), min_likes)


def engagement_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored posts in tier A or B; the rest dropped."""
    return P.engagement_tiers(_raw(spark, tables_dir))


def sort_by_likes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored posts by likes descending, ties in arrival (id) order, ranked.

    Only ids and like counts are ranked and checkpointed (see operators.ids); a
    hot like count is split across partitions by id. The ranks are joined to the
    posts, which are then laid out in their order.
    """
    raw = _raw(spark, tables_dir)
    ranks = with_rank(raw.select("id", "like_cnt"), [F.col("like_cnt").desc_nulls_last(), F.col("id").asc()], "rank")
    return raw.join(ranks.select("id", "rank"), "id").select("rank", *P.STORED_COLUMNS).orderBy("rank")


def first_n(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` stored posts in arrival order (a preview)."""
    return _raw(spark, tables_dir).orderBy("id").limit(n)


def post_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored posts whose id a caller asked for, once per stored row.

    A requested id counts after stripping white space, and only when written in
    canonical decimal (no sign, no leading zeros).
    """
    lookups = read_table(spark, tables_dir, "post_lookups")
    wanted = F.regexp_replace(F.col("tweet_id"), rf"\A{WHITESPACE}+|{WHITESPACE}+\z", "")
    ids = (lookups.select(wanted.alias("t"))
           .where(F.col("t").rlike(r"^(0|[1-9][0-9]*)$"))
           .select(F.col("t").try_cast("bigint").alias("tweet_id"))
           .where(F.col("tweet_id").isNotNull()).distinct())
    return _raw(spark, tables_dir).join(ids, "tweet_id", "left_semi").select(*P.STORED_COLUMNS)


def union_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored posts (without id) followed by a newly landed batch, all kept."""
    stored = _raw(spark, tables_dir).drop("id").withColumn("origin", F.lit("stored"))
    landed = (P.as_stored(P.posts_with_authors(_pages(spark, tables_dir)))
              .drop(*P.ARRIVAL).withColumn("origin", F.lit("landed")))
    return stored.unionByName(landed)


def _curated(spark: SparkSession, tables_dir: str, limit: int, most_liked: bool,
             since: str, until: str, scan_cap: int) -> DataFrame:
    cands = P.date_range_filter(_raw(spark, tables_dir), since, until)
    # The scan cap is part of the report: only the first scan_cap candidates,
    # so every window below sees at most scan_cap rows.
    window = cands.orderBy("id").limit(scan_cap)
    everything = Window.partitionBy()
    tiered = (window.withColumn("tier", P.tier()).where(F.col("tier").isNotNull())
              .withColumn("n_a", F.sum(F.when(F.col("tier") == "A", 1).otherwise(0)).over(everything))
              .withColumn("n_b", F.sum(F.when(F.col("tier") == "B", 1).otherwise(0)).over(everything))
              .withColumn("b_rank", F.row_number().over(
                  Window.partitionBy("tier").orderBy(F.col("like_cnt").desc(), F.col("id").asc()))))
    want = F.greatest(F.lit(limit) - F.col("n_a"), F.lit(0))
    if most_liked:
        top_up = (F.col("b_rank") <= want)
    else:
        top_up = (F.col("b_rank") > F.col("n_b") - want)
    chosen = tiered.where((F.col("tier") == "A") | ((F.col("tier") == "B") & top_up))
    order = Window.orderBy(F.col("tier"), F.when(F.col("tier") == "A", F.col("id"))
                           .otherwise(F.col("b_rank").cast("long")))
    return chosen.select(
        F.row_number().over(order).cast("int").alias("pos"),
        F.col("created_at").alias("Dt"), F.col("tweet_id").alias("ID"),
        F.col("username").alias("User"), F.col("verified").alias("Verified"),
        F.col("retweet_cnt").alias("RetweetCnt"), F.col("like_cnt").alias("LikeCnt"),
        F.col("tweet").alias("Tweet"))


def curated_posts(spark: SparkSession, tables_dir: str, limit: int = 60,
                  since: str = DAY[0], until: str = DAY[1], scan_cap: int = 1000) -> DataFrame:
    """Curated posts of a day: all of tier A in the scan window, topped up to
    ``limit`` with the least liked of the ``limit - |A|`` tier B posts at the
    tail of the likes ranking, as the scheduled report does."""
    return _curated(spark, tables_dir, limit, False, since, until, scan_cap)


def curated_posts_most_liked(spark: SparkSession, tables_dir: str, limit: int = 60,
                             since: str = DAY[0], until: str = DAY[1],
                             scan_cap: int = 1000) -> DataFrame:
    """Curated posts of a day topped up from the most liked tier B posts."""
    return _curated(spark, tables_dir, limit, True, since, until, scan_cap)


# ---- sentiment -------------------------------------------------------------

def mask_text_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored post texts with mentions and links masked."""
    return _raw(spark, tables_dir).select("id", mask_text(F.col("tweet")).alias("masked"))


def text_logits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stand-in model logits of every stored post text (unmasked)."""
    return with_scores(_raw(spark, tables_dir), "tweet", StandInModel(), [], False,
                       ("logits",)).select("id", "logits")


def softmax_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class probabilities of every stored post text."""
    return with_scores(_raw(spark, tables_dir), "tweet", StandInModel(), [], False,
                       ("probs",)).select("id", "probs")


def class_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class indices of every stored post text by falling probability."""
    return with_scores(_raw(spark, tables_dir), "tweet", StandInModel(), [], False,
                       ("ranking",)).select("id", "ranking")


def score_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label -> probability (4 decimals, ties to even) of every stored post text."""
    labels = _labels(spark, tables_dir)
    return with_scores(_raw(spark, tables_dir), "tweet", StandInModel(), labels, False,
                       ("scores",)).select("id", "scores")


def top_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most probable label of every stored post text."""
    labels = _labels(spark, tables_dir)
    return with_scores(_raw(spark, tables_dir), "tweet", StandInModel(), labels, False,
                       ("label",)).select("id", "label")


def post_sentiment(spark: SparkSession, tables_dir: str, model=None) -> DataFrame:
    """Every stored post with a polarity label scored on its masked text."""
    labels = _labels(spark, tables_dir)
    return label_posts(_raw(spark, tables_dir), model or StandInModel(), labels) \
        .select(*P.STORED_COLUMNS, "polarity")


def post_sentiment_scores(spark: SparkSession, tables_dir: str, model=None) -> DataFrame:
    """Every stored post with its whole rounded label -> probability map."""
    labels = _labels(spark, tables_dir)
    return with_scores(_raw(spark, tables_dir), "tweet", model or StandInModel(), labels,
                       True, ("scores",)).select("id", "tweet", "scores")


def recent_post_sentiment(spark: SparkSession, tables_dir: str, run_date: str = RUN_DATE,
                          model=None) -> DataFrame:
    """Sentiment and author of each landed post in the run's lookback."""
    labels = _labels(spark, tables_dir)
    pages = _pages(spark, tables_dir)
    posts = P.lookback_filter(P.flatten_posts(pages), run_date)
    joined = P.attach_authors(posts, P.dedup_authors(P.flatten_authors(pages)))
    scored = label_posts(joined, model or StandInModel(), labels)
    return scored.select(
        "request_id", "page_no", "pos", F.col("tweet_id").try_cast("bigint").alias("tweet_id"),
        "created_at", "tweet", "polarity", "retweet_cnt", "like_cnt", "username", "verified")


def post_sentiment_pretrained(spark: SparkSession, tables_dir: str, model_path: str,
                              tokenizer_path: str, max_length: int = 512,
                              batch_size: int = 32) -> DataFrame:
    """Stored posts labelled by a pretrained classifier (ONNX export and its
    tokenizer, labels of the post model), masked text, batched on executors."""
    from marketlens.operators.models import BatchModel, onnx_sequence_classifier
    from marketlens.session import ship_package

    ship_package(spark)
    model = BatchModel(f"post:{model_path}", onnx_sequence_classifier(model_path, tokenizer_path, max_length),
                       batch_size)
    return post_sentiment(spark, tables_dir, model=model)


def latest_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored posts with one row per post id, the one stored last (the highest id), unchanged."""
    raw = _raw(spark, tables_dir)
    return (raw.groupBy("tweet_id").agg(F.max_by(F.struct(*raw.columns), F.col("id")).alias("_l"))
            .select("_l.*"))


def daily_sentiment(spark: SparkSession, tables_dir: str, model=None) -> DataFrame:
    """Posts, likes and retweets per creation day and polarity, counting each
    post once with its latest stored counts (the highest stored id).

    Rows of one post are combined by a partial max_by before the shuffle, so a
    post stored many times moves once per task.
    """
    latest = latest_posts(spark, tables_dir)
    labels = _labels(spark, tables_dir)
    scored = label_posts(latest, model or StandInModel(), labels)
    return (scored.groupBy(F.to_date("created_at").alias("day"), "polarity")
            .agg(F.count(F.lit(1)).alias("n_posts"),
                 F.sum(F.col("like_cnt").cast("bigint")).alias("likes"),
                 F.sum(F.col("retweet_cnt").cast("bigint")).alias("retweets")))


def ticker_sentiment(spark: SparkSession, tables_dir: str, model=None) -> DataFrame:
    """Per creation day, ticker and polarity: posts that mention the ticker, with
    their likes and retweets. Each post counts once, as it was stored last, and
    only posts that mention a ticker are scored."""
    raw = _raw(spark, tables_dir)
    latest = (raw.groupBy("tweet_id")
              .agg(F.max_by(F.struct("created_at", "tweet", "like_cnt", "retweet_cnt"), "id").alias("_l"))
              .select("_l.*"))
    mentioning = latest.withColumn("tickers", ticker_mentions(F.col("tweet"))).where(F.size("tickers") > 0)
    scored = label_posts(mentioning, model or StandInModel(), _labels(spark, tables_dir))
    return (scored.select(F.to_date("created_at").alias("dt"), F.explode("tickers").alias("ticker"), "polarity",
                          "like_cnt", "retweet_cnt")
            .groupBy("dt", "ticker", "polarity")
            .agg(F.count(F.lit(1)).alias("posts"), F.sum(F.col("like_cnt").cast("bigint")).alias("likes"),
                 F.sum(F.col("retweet_cnt").cast("bigint")).alias("retweets")))


def author_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per author and creation day: posts, likes and retweets, each post once
    with its latest stored row (highest id), and the author's verified flag
    on that day's latest post. Posts without an author are grouped under a
    null username.

    Both aggregations combine rows before the shuffle, so an account that
    wrote a large share of all posts sends one partial row per task and day.
    """
    raw = _raw(spark, tables_dir)
    latest = (raw.groupBy("tweet_id")
              .agg(F.max_by(F.struct("id", "created_at", "username", "verified", "like_cnt",
                                     "retweet_cnt"), F.col("id")).alias("_l"))
              .select("tweet_id", "_l.*"))
    return (latest.groupBy("username", F.to_date("created_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_posts"),
                 F.sum(F.col("like_cnt").cast("bigint")).alias("likes"),
                 F.sum(F.col("retweet_cnt").cast("bigint")).alias("retweets"),
                 F.max_by("verified", "id").alias("verified")))
