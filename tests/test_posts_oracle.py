"""Post queries against their DuckDB reference SQL, on sf0.01 and on the odd
tables (nulls, repeated rows, repeated keys)."""

import pytest

from marketlens.plans import posts as Q
from marketlens.plans import posts_sql as S
from tests.oracle import assert_same_rows

CASES = [
    (Q.search_decode, S.SEARCH_DECODE_SQL),
    (Q.posts_flatten, S.POSTS_FLATTEN_SQL),
    (Q.authors_flatten, S.AUTHORS_FLATTEN_SQL),
    (Q.authors_dedup, S.AUTHORS_DEDUP_SQL),
    (Q.posts_with_authors, S.POSTS_WITH_AUTHORS_SQL),
    (Q.posts_with_authors_fanout, S.POSTS_WITH_AUTHORS_FANOUT_SQL),
    (Q.timestamp_normalize, S.TIMESTAMP_NORMALIZE_SQL),
    (Q.search_filter, S.SEARCH_FILTER_SQL),
    (Q.run_bounds, S.RUN_BOUNDS_SQL),
    (Q.search_urls, S.SEARCH_URLS_SQL),
    (Q.search_resume_points, S.SEARCH_RESUME_POINTS_SQL),
    (Q.surrogate_ids, S.SURROGATE_IDS_SQL),
    (Q.posts_project, S.POSTS_PROJECT_SQL),
    (Q.search_date_range, S.SEARCH_DATE_RANGE_SQL),
    (Q.lookback_filter, S.LOOKBACK_FILTER_SQL),
    (Q.engagement_filter, S.ENGAGEMENT_FILTER_SQL),
    (Q.engagement_tiers, S.ENGAGEMENT_TIERS_SQL),
    (Q.sort_by_likes, S.SORT_BY_LIKES_SQL),
    (Q.first_n, S.FIRST_N_SQL),
    (Q.post_lookup, S.POST_LOOKUP_SQL),
    (Q.union_batches, S.UNION_BATCHES_SQL),
    (Q.curated_posts, S.CURATED_POSTS_SQL),
    (Q.curated_posts_most_liked, S.CURATED_POSTS_MOST_LIKED_SQL),
    (Q.mask_text_query, S.MASK_TEXT_SQL),
    (Q.text_logits, S.TEXT_LOGITS_SQL),
    (Q.softmax_scores, S.SOFTMAX_SCORES_SQL),
    (Q.class_ranking, S.CLASS_RANKING_SQL),
    (Q.score_map, S.SCORE_MAP_SQL),
    (Q.top_label, S.TOP_LABEL_SQL),
    (Q.post_sentiment, S.POST_SENTIMENT_SQL),
    (Q.post_sentiment_scores, S.POST_SENTIMENT_SCORES_SQL),
    (Q.recent_post_sentiment, S.RECENT_POST_SENTIMENT_SQL),
    (Q.daily_sentiment, S.DAILY_SENTIMENT_SQL),
    (Q.author_activity, S.AUTHOR_ACTIVITY_SQL),
    (Q.ticker_sentiment, S.TICKER_SENTIMENT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, duck001, query, sql):
    assert_same_rows(query(spark, sf001), duck001, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_tables(spark, odd, duck_odd, query, sql):
    assert_same_rows(query(spark, odd), duck_odd, sql)
