"""Reference SQL (DuckDB dialect) for the post queries, over views named after
the input tables. Each constant states what its query returns; tests compare
the Spark plans with it."""

# Usable page per cursor position and the landed posts and author listings.
_LANDED = """
WITH ok AS (
  SELECT request_id, page_no, fetched_at, body,
         row_number() OVER (PARTITION BY request_id, page_no ORDER BY fetched_at, body) AS rn
  FROM search_responses
  WHERE status = 200 AND json_valid(body) AND regexp_matches(body, '^[ \t\n\r]*[{]')
), usable AS (
  SELECT request_id, page_no, fetched_at, body::JSON AS doc FROM ok WHERE rn = 1
), post_elems AS (
  SELECT request_id, page_no,
         unnest(range(CAST(coalesce(json_array_length(doc, '$.data'), 0) AS BIGINT))) AS pos,
         unnest(coalesce(json_extract(doc, '$.data[*]'), []::JSON[])) AS p
  FROM usable
), posts AS (
  SELECT request_id, page_no, CAST(pos AS INTEGER) AS pos,
         p->>'id' AS tweet_id, p->>'author_id' AS auth_id,
         CAST(date_trunc('second', strptime(substr(p->>'created_at', 1, 19), '%Y-%m-%dT%H:%M:%S')) AS TIMESTAMP) AS created_at,
         p->>'created_at' AS created_at_text,
         p->>'text' AS tweet, p->>'lang' AS lang,
         CAST(p->'public_metrics'->>'retweet_count' AS INTEGER) AS retweet_cnt,
         CAST(p->'public_metrics'->>'like_count' AS INTEGER) AS like_cnt,
         coalesce(list_contains(CAST(json_extract_string(p, '$.referenced_tweets[*].type') AS VARCHAR[]), 'retweeted'), false) AS is_retweet
  FROM post_elems
), user_elems AS (
  SELECT request_id, page_no,
         unnest(range(CAST(coalesce(json_array_length(doc, '$.includes.users'), 0) AS BIGINT))) AS pos,
         unnest(coalesce(json_extract(doc, '$.includes.users[*]'), []::JSON[])) AS u
  FROM usable
), authors AS (
  SELECT request_id, page_no, CAST(pos AS INTEGER) AS pos, u->>'id' AS auth_id,
         u->>'username' AS username, CAST(u->>'verified' AS BOOLEAN) AS verified
  FROM user_elems
), first_authors AS (
  SELECT request_id, auth_id, username, verified FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id, auth_id ORDER BY page_no, pos) AS rn
    FROM authors) WHERE rn = 1
), joined AS (
  SELECT p.request_id, p.page_no, p.pos, p.tweet_id, p.created_at, p.tweet, p.lang,
         p.retweet_cnt, p.like_cnt, a.username, a.verified, p.is_retweet
  FROM posts p LEFT JOIN first_authors a ON p.request_id = a.request_id AND p.auth_id = a.auth_id
)
"""

# Mask, stand-in logits (m = 7, 11, 13) and softmax of a text column `t`.
_STANDIN = """
scored AS (
  SELECT *, ((L * 7) % 101) / 25.0 - 2 AS l0, ((L * 11) % 101) / 25.0 - 2 AS l1,
            ((L * 13) % 101) / 25.0 - 2 AS l2
  FROM (SELECT *, length(t) AS L FROM src)
), probs AS (
  SELECT *, exp(l0 - greatest(l0, l1, l2)) / (exp(l0 - greatest(l0, l1, l2)) + exp(l1 - greatest(l0, l1, l2)) + exp(l2 - greatest(l0, l1, l2))) AS p0,
            exp(l1 - greatest(l0, l1, l2)) / (exp(l0 - greatest(l0, l1, l2)) + exp(l1 - greatest(l0, l1, l2)) + exp(l2 - greatest(l0, l1, l2))) AS p1,
            exp(l2 - greatest(l0, l1, l2)) / (exp(l0 - greatest(l0, l1, l2)) + exp(l1 - greatest(l0, l1, l2)) + exp(l2 - greatest(l0, l1, l2))) AS p2
  FROM scored
), labelled AS (
  SELECT *, CASE WHEN t IS NULL THEN NULL
                 WHEN p2 >= p1 AND p2 >= p0 THEN (SELECT label FROM labels WHERE class_index = 2)
                 WHEN p1 >= p0 THEN (SELECT label FROM labels WHERE class_index = 1)
                 ELSE (SELECT label FROM labels WHERE class_index = 0) END AS top
  FROM probs
)
"""


def _mask(col: str) -> str:
    return (f"array_to_string(list_transform(string_split({col}, ' '), lambda x: CASE "
            "WHEN starts_with(x, '@') AND length(x) > 1 THEN '@user' "
            "WHEN starts_with(x, 'http') THEN 'http' ELSE x END), ' ')")


def _labels(model: str) -> str:
    return (f"labels AS (SELECT DISTINCT class_index, label FROM model_classes "
            f"WHERE model_name = '{model}'),")


SEARCH_DECODE_SQL = """
SELECT request_id, page_no, fetched_at, status, ok,
       CASE WHEN ok THEN CAST(coalesce(json_array_length(body, '$.data'), 0) AS INTEGER) END AS n_posts,
       CASE WHEN ok THEN CAST(coalesce(json_array_length(body, '$.includes.users'), 0) AS INTEGER) END AS n_users,
       CASE WHEN ok THEN json_extract_string(body, '$.meta.next_token') END AS next_token,
       CASE WHEN NOT ok THEN body END AS error
FROM (SELECT *, coalesce(status = 200 AND json_valid(body) AND regexp_matches(body, '^[ \t\n\r]*[{]'), false) AS ok
      FROM search_responses)
"""

POSTS_FLATTEN_SQL = _LANDED + """
SELECT request_id, page_no, pos, tweet_id, auth_id, created_at, tweet, lang, retweet_cnt, like_cnt
FROM posts
"""

AUTHORS_FLATTEN_SQL = _LANDED + "SELECT * FROM authors"

AUTHORS_DEDUP_SQL = _LANDED + "SELECT * FROM first_authors"

POSTS_WITH_AUTHORS_SQL = _LANDED + """
SELECT request_id, page_no, pos, tweet_id, created_at, tweet, lang, retweet_cnt, like_cnt,
       username, verified FROM joined
"""

POSTS_WITH_AUTHORS_FANOUT_SQL = _LANDED + """
SELECT p.request_id, p.page_no, p.pos, p.tweet_id, p.created_at, p.tweet, p.lang,
       p.retweet_cnt, p.like_cnt, a.username, a.verified
FROM posts p LEFT JOIN authors a ON p.request_id = a.request_id AND p.auth_id = a.auth_id
"""

TIMESTAMP_NORMALIZE_SQL = _LANDED + """
SELECT request_id, page_no, pos, created_at_text, created_at FROM posts
"""

SEARCH_FILTER_SQL = _LANDED + """
SELECT request_id, page_no, pos, tweet_id, auth_id, created_at, tweet, lang, retweet_cnt, like_cnt
FROM posts
WHERE lang = 'en' AND contains(lower(tweet), 's&p500') AND NOT is_retweet
  AND created_at >= TIMESTAMP '2024-05-30 12:00:00'
"""

RUN_BOUNDS_SQL = """
SELECT request_id, strftime(run_ts - INTERVAL 24 HOUR, '%Y-%m-%dT%H:%M:%S') || '.000Z' AS start_time,
       CAST(run_ts AS DATE) AS run_date
FROM search_requests
"""

SEARCH_URLS_SQL = _LANDED + """
, req AS (
  SELECT request_id, page_size,
         array_to_string(list_transform(string_split(query, ''), lambda c: CASE
           WHEN regexp_full_match(c, '[A-Za-z0-9._*-]') THEN c
           ELSE regexp_replace(upper(hex(encode(c))), '(..)', '%\\1', 'g') END), '') AS q,
         strftime(run_ts - INTERVAL 24 HOUR, '%Y-%m-%dT%H:%M:%S') || '.000Z' AS s
  FROM search_requests
), pages AS (
  SELECT request_id, 1 AS page_no, NULL AS token FROM req
  UNION ALL
  SELECT u.request_id, u.page_no + 1, json_extract_string(u.doc, '$.meta.next_token')
  FROM usable u JOIN req r ON u.request_id = r.request_id
  WHERE json_extract_string(u.doc, '$.meta.next_token') IS NOT NULL
)
SELECT p.request_id, CAST(p.page_no AS INTEGER) AS page_no,
       'https://api.posts.example/2/tweets/search/recent?query=' || r.q || '&start_time=' || r.s
       || '&max_results=' || CAST(r.page_size AS VARCHAR)
       || CASE WHEN p.token IS NOT NULL THEN '&pagination_token=' || p.token ELSE '' END
       || '&tweet.fields=context_annotations,created_at,lang,public_metrics&expansions=author_id&user.fields=verified' AS url
FROM pages p JOIN req r ON p.request_id = r.request_id
"""

SEARCH_RESUME_POINTS_SQL = _LANDED + """
, pg AS (SELECT request_id, page_no, json_extract_string(doc, '$.meta.next_token') AS token FROM usable),
pg2 AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY page_no) AS rn,
         sum(CASE WHEN token IS NULL THEN 1 ELSE 0 END) OVER (
           PARTITION BY request_id ORDER BY page_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ended_before
  FROM pg WHERE page_no >= 1
), chain AS (
  SELECT r.request_id, coalesce(max(pg2.page_no), 0) AS pages_ok
  FROM search_requests r LEFT JOIN pg2
    ON pg2.request_id = r.request_id AND pg2.page_no = pg2.rn AND coalesce(pg2.ended_before, 0) = 0
  GROUP BY r.request_id
)
SELECT c.request_id, CAST(c.pages_ok AS INTEGER) AS pages_ok,
       coalesce(c.pages_ok > 0 AND pg.token IS NULL, false) AS complete,
       CASE WHEN NOT coalesce(c.pages_ok > 0 AND pg.token IS NULL, false) THEN CAST(c.pages_ok + 1 AS INTEGER) END AS next_page,
       CASE WHEN NOT coalesce(c.pages_ok > 0 AND pg.token IS NULL, false) THEN pg.token END AS next_token
FROM chain c LEFT JOIN pg ON pg.request_id = c.request_id AND pg.page_no = c.pages_ok
"""

SURROGATE_IDS_SQL = _LANDED + """
SELECT request_id, page_no, pos,
       (SELECT coalesce(max(id), 0) FROM raw_posts)
       + row_number() OVER (ORDER BY request_id, page_no, pos) AS id
FROM posts
"""

POSTS_PROJECT_SQL = """
SELECT tweet_id, created_at, tweet, retweet_cnt, like_cnt, username, verified FROM raw_posts
"""

SEARCH_DATE_RANGE_SQL = """
SELECT * FROM raw_posts
WHERE lang = 'en' AND contains(lower(tweet), 's&p500')
  AND created_at >= TIMESTAMP '2024-05-13 00:00:00' AND created_at < TIMESTAMP '2024-05-14 00:00:00'
"""

LOOKBACK_FILTER_SQL = """
SELECT * FROM raw_posts WHERE created_at > TIMESTAMP '2024-05-30 00:00:00'
"""

ENGAGEMENT_FILTER_SQL = """
SELECT * FROM raw_posts WHERE coalesce(verified, false) OR like_cnt >= 10
"""

ENGAGEMENT_TIERS_SQL = """
SELECT * FROM (
  SELECT *, CASE WHEN coalesce(verified, false) AND like_cnt >= 10 THEN 'A'
                 WHEN like_cnt >= 100 THEN 'B' END AS tier
  FROM raw_posts) WHERE tier IS NOT NULL
"""

SORT_BY_LIKES_SQL = """
SELECT row_number() OVER (ORDER BY like_cnt DESC, id ASC) AS rank, * FROM raw_posts
"""

FIRST_N_SQL = "SELECT * FROM raw_posts ORDER BY id LIMIT 10"

POST_LOOKUP_SQL = """
SELECT * FROM raw_posts r
WHERE CAST(r.tweet_id AS VARCHAR) IN (
  SELECT regexp_replace(tweet_id,
    '^[\\x{09}-\\x{0D}\\x{1C}-\\x{20}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+|[\\x{09}-\\x{0D}\\x{1C}-\\x{20}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+$',
    '', 'g')
  FROM post_lookups WHERE tweet_id IS NOT NULL)
"""

UNION_BATCHES_SQL = _LANDED + """
SELECT tweet_id, created_at, tweet, lang, retweet_cnt, like_cnt, username, verified, 'stored' AS origin
FROM raw_posts
UNION ALL
SELECT CAST(tweet_id AS BIGINT), created_at, tweet, lang, retweet_cnt, like_cnt, username, verified, 'landed'
FROM joined
"""


def _curated_sql(most_liked: bool) -> str:
    pick = ("b_rank <= greatest(60 - n_a, 0)" if most_liked
            else "b_rank > n_b - greatest(60 - n_a, 0)")
    return f"""
WITH cands AS (
  SELECT * FROM raw_posts
  WHERE lang = 'en' AND contains(lower(tweet), 's&p500')
    AND created_at >= TIMESTAMP '2024-05-13 00:00:00' AND created_at < TIMESTAMP '2024-05-14 00:00:00'
  ORDER BY id LIMIT 1000
), tiered AS (
  SELECT *, CASE WHEN coalesce(verified, false) AND like_cnt >= 10 THEN 'A'
                 WHEN like_cnt >= 100 THEN 'B' END AS tier FROM cands
), counted AS (
  SELECT *, sum(CASE WHEN tier = 'A' THEN 1 ELSE 0 END) OVER () AS n_a,
            sum(CASE WHEN tier = 'B' THEN 1 ELSE 0 END) OVER () AS n_b,
            row_number() OVER (PARTITION BY tier ORDER BY like_cnt DESC, id ASC) AS b_rank
  FROM tiered WHERE tier IS NOT NULL
), chosen AS (
  SELECT * FROM counted WHERE tier = 'A' OR (tier = 'B' AND {pick})
)
SELECT CAST(row_number() OVER (ORDER BY tier, CASE WHEN tier = 'A' THEN id ELSE b_rank END) AS INTEGER) AS pos,
       created_at AS Dt, tweet_id AS ID, username AS "User", verified AS Verified,
       retweet_cnt AS RetweetCnt, like_cnt AS LikeCnt, tweet AS Tweet
FROM chosen
"""


CURATED_POSTS_SQL = _curated_sql(False)
CURATED_POSTS_MOST_LIKED_SQL = _curated_sql(True)

MASK_TEXT_SQL = f"SELECT id, {_mask('tweet')} AS masked FROM raw_posts"

TEXT_LOGITS_SQL = """
WITH src AS (SELECT id, tweet AS t FROM raw_posts),
""" + _STANDIN.strip().rstrip() + """
SELECT id, CASE WHEN t IS NULL THEN NULL ELSE [l0, l1, l2] END AS logits FROM scored
"""

SOFTMAX_SCORES_SQL = """
WITH src AS (SELECT id, tweet AS t FROM raw_posts),
""" + _STANDIN.strip() + """
SELECT id, CASE WHEN t IS NULL THEN NULL ELSE [p0, p1, p2] END AS probs FROM probs
"""

CLASS_RANKING_SQL = """
WITH src AS (SELECT id, tweet AS t FROM raw_posts),
""" + _STANDIN.strip() + """
SELECT id, CASE WHEN t IS NULL THEN NULL ELSE
  list_transform(list_sort(list_transform([p0, p1, p2], lambda x, i: {'p': x, 'i': i - 1}), 'DESC'), lambda s: CAST(s.i AS INTEGER))
  END AS ranking FROM probs
"""

SCORE_MAP_SQL = "WITH " + _labels("post-sentiment-base") + """
src AS (SELECT id, tweet AS t FROM raw_posts),
""" + _STANDIN.strip() + """
SELECT id, CASE WHEN t IS NULL THEN NULL ELSE map_from_entries([
  ((SELECT label FROM labels WHERE class_index = 0), round_even(p0 * 10000, 0) / 10000),
  ((SELECT label FROM labels WHERE class_index = 1), round_even(p1 * 10000, 0) / 10000),
  ((SELECT label FROM labels WHERE class_index = 2), round_even(p2 * 10000, 0) / 10000)]) END AS scores
FROM probs
"""

TOP_LABEL_SQL = "WITH " + _labels("post-sentiment-base") + """
src AS (SELECT id, tweet AS t FROM raw_posts),
""" + _STANDIN.strip() + """
SELECT id, top AS label FROM labelled
"""

POST_SENTIMENT_SQL = "WITH " + _labels("post-sentiment-base") + f"""
src AS (SELECT *, {_mask('tweet')} AS t FROM raw_posts),
""" + _STANDIN.strip() + """
SELECT id, tweet_id, created_at, tweet, lang, retweet_cnt, like_cnt, username, verified, top AS polarity
FROM labelled
"""

POST_SENTIMENT_SCORES_SQL = "WITH " + _labels("post-sentiment-base") + f"""
src AS (SELECT *, {_mask('tweet')} AS t FROM raw_posts),
""" + _STANDIN.strip() + """
SELECT id, tweet, CASE WHEN t IS NULL THEN NULL ELSE map_from_entries([
  ((SELECT label FROM labels WHERE class_index = 0), round_even(p0 * 10000, 0) / 10000),
  ((SELECT label FROM labels WHERE class_index = 1), round_even(p1 * 10000, 0) / 10000),
  ((SELECT label FROM labels WHERE class_index = 2), round_even(p2 * 10000, 0) / 10000)]) END AS scores
FROM probs
"""

RECENT_POST_SENTIMENT_SQL = _LANDED + ", " + _labels("post-sentiment-base") + f"""
src AS (SELECT *, {_mask('tweet')} AS t FROM joined WHERE created_at > TIMESTAMP '2024-05-30 00:00:00'),
""" + _STANDIN.strip() + """
SELECT request_id, page_no, pos, CAST(tweet_id AS BIGINT) AS tweet_id, created_at, tweet,
       top AS polarity, retweet_cnt, like_cnt, username, verified
FROM labelled
"""

DAILY_SENTIMENT_SQL = "WITH " + _labels("post-sentiment-base") + f"""
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY id DESC) AS k
                          FROM raw_posts) WHERE k = 1),
src AS (SELECT *, {_mask('tweet')} AS t FROM latest),
""" + _STANDIN.strip() + """
SELECT CAST(created_at AS DATE) AS day, top AS polarity, count(*) AS n_posts,
       sum(CAST(like_cnt AS BIGINT)) AS likes, sum(CAST(retweet_cnt AS BIGINT)) AS retweets
FROM labelled GROUP BY ALL
"""

# A mention is a whole run of letters, digits, '_' and '$'.
TICKER_SENTIMENT_SQL = "WITH " + _labels("post-sentiment-base") + f"""
latest AS (SELECT * FROM raw_posts QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY id DESC) = 1),
src AS (SELECT *, {_mask('tweet')} AS t FROM latest),
""" + _STANDIN.strip() + """,
mentions AS (
  SELECT created_at, top, like_cnt, retweet_cnt,
         unnest(list_distinct([upper(substr(r, 2)) FOR r IN regexp_split_to_array(tweet, '[^A-Za-z0-9_$]+')
                               IF regexp_full_match(r, '[$][A-Za-z]{1,6}')])) AS ticker
  FROM labelled
)
SELECT CAST(created_at AS DATE) AS dt, ticker, top AS polarity, count(*) AS posts,
       CAST(sum(like_cnt) AS BIGINT) AS likes, CAST(sum(retweet_cnt) AS BIGINT) AS retweets
FROM mentions GROUP BY ALL
"""

AUTHOR_ACTIVITY_SQL = """
WITH latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY id DESC) AS k
                               FROM raw_posts) WHERE k = 1),
daily AS (SELECT *, CAST(created_at AS DATE) AS day,
                 row_number() OVER (PARTITION BY username, CAST(created_at AS DATE) ORDER BY id DESC) AS d
          FROM latest)
SELECT username, day, count(*) AS n_posts,
       sum(CAST(like_cnt AS BIGINT)) AS likes, sum(CAST(retweet_cnt AS BIGINT)) AS retweets,
       max(CASE WHEN d = 1 THEN CAST(verified AS INTEGER) END) = 1 AS verified
FROM daily GROUP BY username, day
"""

LATEST_POSTS_SQL = """
SELECT * FROM raw_posts QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY id DESC) = 1
"""
