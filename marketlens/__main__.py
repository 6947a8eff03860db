"""Run one query or job over a folder of input tables.

    python -m marketlens QUERY TABLES_DIR [--output PATH] [--format parquet|csv|json]
    spark-submit --py-files marketlens.zip -m marketlens ...

Without --output the first rows are shown; with it the result is written
(failing if PATH exists).
"""

from __future__ import annotations

import argparse
import sys

from marketlens.plans import news, posts, stages, streams

QUERIES = {
    **{name: getattr(posts, name) for name in (
        "search_decode", "posts_flatten", "authors_flatten", "authors_dedup", "posts_with_authors",
        "posts_with_authors_fanout", "timestamp_normalize", "search_filter", "run_bounds",
        "search_urls", "search_resume_points", "surrogate_ids", "posts_project", "search_date_range",
        "lookback_filter", "engagement_filter", "engagement_tiers", "sort_by_likes", "first_n",
        "post_lookup", "union_batches", "curated_posts", "curated_posts_most_liked", "text_logits",
        "softmax_scores", "class_ranking", "score_map", "top_label", "post_sentiment",
        "post_sentiment_scores", "recent_post_sentiment", "daily_sentiment", "author_activity",
        "latest_posts", "ticker_sentiment")},
    "mask_text": posts.mask_text_query,
    **{name: getattr(news, name) for name in (
        "page_anchors", "market_link_filter", "absolute_links", "archive_links", "article_blocks",
        "nonblank_blocks", "nonempty_articles", "article_columns", "clean_articles", "raw_articles",
        "build_news_corpus", "news_sentiment", "crawl_failures", "corpus_csv_write",
        "corpus_csv_scan", "corpus_csv_recompress", "archive_coverage", "archive_calendar",
        "archive_urls", "news_sentiment_by_day", "article_fetch_queue", "news_summaries")},
    "synopsis_clean": news.synopsis_clean_query,
    "body_normalize": news.body_normalize_query,
    "body_fallback": news.body_fallback_query,
    "stage_counts": stages.stage_counts,
    "incremental_ingest": streams.incremental_ingest,
    "incremental_scoring": streams.incremental_scoring,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="marketlens", description=__doc__.split("\n\n")[0])
    parser.add_argument("query", choices=sorted(QUERIES))
    parser.add_argument("tables_dir")
    parser.add_argument("--output")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--master", default=None, help="e.g. local[8]; default: from spark-submit")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    from marketlens.session import build_session
    spark = build_session(args.master) if args.master else SparkSession.builder.getOrCreate()
    df = QUERIES[args.query](spark, args.tables_dir)
    if args.output:
        writer = df.write.mode("errorifexists")
        if args.format == "csv":
            from marketlens.sources.csv import WRITE_OPTIONS
            writer = writer.options(**WRITE_OPTIONS)
        getattr(writer, args.format)(args.output)
    else:
        df.show(20, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
