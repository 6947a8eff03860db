"""Reference SQL (DuckDB dialect) for the batch jobs' results, over views
named after the input tables."""

from marketlens.plans.posts_sql import _LANDED, _STANDIN, _labels, _mask

_NEW_ROWS = _LANDED + """
, batch AS (
  SELECT request_id, page_no, pos, CAST(tweet_id AS BIGINT) AS tweet_id, created_at, tweet, lang,
         retweet_cnt, like_cnt, username, verified FROM joined
), new_rows AS (
  SELECT (SELECT coalesce(max(id), 0) FROM raw_posts)
         + row_number() OVER (ORDER BY request_id, page_no, pos) AS id,
         tweet_id, created_at, tweet, lang, retweet_cnt, like_cnt, username, verified
  FROM batch
)
"""

INGEST_POSTS_SQL = _NEW_ROWS + "SELECT * FROM new_rows"

INGEST_POSTS_IDEMPOTENT_SQL = _LANDED + """
, batch AS (
  SELECT request_id, page_no, pos, CAST(tweet_id AS BIGINT) AS tweet_id, created_at, tweet, lang,
         retweet_cnt, like_cnt, username, verified FROM joined
), fresh AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY request_id, page_no, pos) AS k
    FROM batch WHERE tweet_id NOT IN (SELECT tweet_id FROM raw_posts WHERE tweet_id IS NOT NULL))
  WHERE k = 1
)
SELECT (SELECT coalesce(max(id), 0) FROM raw_posts)
       + row_number() OVER (ORDER BY request_id, page_no, pos) AS id,
       tweet_id, created_at, tweet, lang, retweet_cnt, like_cnt, username, verified
FROM fresh
"""

# The newest version of each post: landed before stored, then the latest.
MERGE_LANDED_POSTS_SQL = _LANDED + """
, versions AS (
  SELECT CAST(j.tweet_id AS BIGINT) AS tweet_id, j.created_at, j.tweet, j.lang, j.retweet_cnt, j.like_cnt,
         j.username, j.verified, 1 AS landed, u.fetched_at, j.request_id, j.page_no, j.pos, 0 AS id
  FROM joined j JOIN usable u USING (request_id, page_no) WHERE j.tweet_id IS NOT NULL
  UNION ALL
  SELECT tweet_id, created_at, tweet, lang, retweet_cnt, like_cnt, username, verified, 0, NULL, 0, 0, 0, id FROM raw_posts
)
SELECT CAST(created_at AS DATE) AS dt, tweet_id, created_at, tweet, lang, retweet_cnt, like_cnt, username, verified
FROM versions
QUALIFY row_number() OVER (PARTITION BY tweet_id
                           ORDER BY landed DESC, fetched_at DESC, request_id DESC, page_no DESC, pos DESC, id DESC) = 1
"""

RAW_POSTS_APPEND_SQL = _NEW_ROWS + "SELECT * FROM raw_posts UNION ALL SELECT * FROM new_rows"


def _scored(source: str, id_offset: str = "0") -> str:
    return "WITH " + _labels("post-sentiment-base") + f"""
src AS (SELECT *, {_mask('tweet')} AS t FROM ({source})
        WHERE created_at > TIMESTAMP '2024-05-30 00:00:00'),
""" + _STANDIN.strip() + f"""
SELECT {id_offset} + row_number() OVER (ORDER BY id) AS id, tweet_id, created_at, tweet,
       top AS polarity, retweet_cnt, like_cnt, username, verified
FROM labelled
"""


SCORE_RECENT_POSTS_SQL = _scored("SELECT * FROM raw_posts")

SCORED_POSTS_APPEND_SQL = (
    "SELECT * FROM (" + _scored("SELECT * FROM raw_posts") + ") UNION ALL "
    "SELECT * FROM (" + _scored("SELECT * FROM raw_posts",
                                "(SELECT count(*) FROM raw_posts WHERE created_at > TIMESTAMP '2024-05-30 00:00:00')")
    + ")")

ENGAGED_SCORED_POSTS_SQL = ("SELECT * FROM (" + _scored("SELECT * FROM raw_posts")
                            + ") WHERE coalesce(verified, false) OR like_cnt >= 10")


def _ingest_then_score() -> str:
    enlarged = ("SELECT * FROM raw_posts UNION ALL SELECT * FROM ("
                + INGEST_POSTS_SQL + ")")
    return _scored(enlarged)


INGEST_AND_SCORE_RUN_SQL = _ingest_then_score()
