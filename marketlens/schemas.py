"""Fixed schemas of the tables the post and news jobs read and write."""

from pyspark.sql import types as T

# Only the fields of a search response body that the jobs use; from_json
# ignores the rest, which keeps the parse cheap.
SEARCH_POST = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("author_id", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("public_metrics", T.StructType([
        T.StructField("retweet_count", T.IntegerType()),
        T.StructField("like_count", T.IntegerType()),
    ])),
    T.StructField("referenced_tweets", T.ArrayType(T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("id", T.StringType()),
    ]))),
])

SEARCH_USER = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("verified", T.BooleanType()),
])

SEARCH_BODY = T.StructType([
    T.StructField("data", T.ArrayType(SEARCH_POST)),
    T.StructField("includes", T.StructType([
        T.StructField("users", T.ArrayType(SEARCH_USER)),
    ])),
    T.StructField("meta", T.StructType([
        T.StructField("result_count", T.IntegerType()),
        T.StructField("next_token", T.StringType()),
    ])),
])

SEARCH_RESPONSES = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# The stored posts table: one appended row per post per ingest run.
RAW_POSTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("tweet_id", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("tweet", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("retweet_cnt", T.IntegerType()),
    T.StructField("like_cnt", T.IntegerType()),
    T.StructField("username", T.StringType()),
    T.StructField("verified", T.BooleanType()),
])

# Stored posts with one row per post, its newest version.
CURRENT_POSTS = T.StructType(RAW_POSTS.fields[1:])

# The scored posts table: stored posts without language, plus a polarity label.
SCORED_POSTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("tweet_id", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("tweet", T.StringType()),
    T.StructField("polarity", T.StringType()),
    T.StructField("retweet_cnt", T.IntegerType()),
    T.StructField("like_cnt", T.IntegerType()),
    T.StructField("username", T.StringType()),
    T.StructField("verified", T.BooleanType()),
])

FETCHES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("crawl_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.BinaryType()),
    T.StructField("error", T.StringType()),
])

# Archive and article pages as a crawl lands them.
CRAWLED_PAGES = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("crawl_id", T.LongType()),
    T.StructField("Dt", T.DateType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.BinaryType()),
    T.StructField("error", T.StringType()),
])

# The cleaned news corpus as written to CSV.
NEWS_CORPUS = T.StructType([
    T.StructField("Dt", T.DateType()),
    T.StructField("href", T.StringType()),
    T.StructField("Synopsis", T.StringType()),
    T.StructField("News", T.StringType()),
])

ANCHOR = T.StructType([
    T.StructField("href", T.StringType()),
    T.StructField("n_attrs", T.IntegerType()),
])

# Cursor positions with no usable landed response, kept for refetching.
QUARANTINED_PAGES = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])
