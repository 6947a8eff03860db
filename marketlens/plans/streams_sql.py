"""Reference SQL (DuckDB dialect) for the streaming runs over an input folder,
whose landing arrives as one batch: the stream's final rows equal the batch
jobs' rows."""

from marketlens.plans.jobs_sql import INGEST_POSTS_SQL
from marketlens.plans.posts_sql import POST_SENTIMENT_SQL

INCREMENTAL_INGEST_SQL = INGEST_POSTS_SQL

INCREMENTAL_SCORING_SQL = """
SELECT id AS raw_id, tweet_id, created_at, tweet, polarity, retweet_cnt, like_cnt, username, verified
FROM (""" + POST_SENTIMENT_SQL + ")"
