"""Hand-built cases for decoding, link prefixes, fetch pacing and plan shape."""

import datetime as dt
import io
import time
from contextlib import redirect_stdout


from marketlens.operators import news as N
from marketlens.operators import posts as P
from marketlens.operators.models import BatchModel, stand_in_predictor
from marketlens.operators.scoring import label_posts
from marketlens.session import ship_package
from marketlens.sources.fetch import HttpTransport, fetch_urls
from marketlens.sources.search import decode_responses, quarantined_pages, usable_pages

T0 = dt.datetime(2024, 5, 1, 12, 0, 0)


def _responses(spark, rows):
    return spark.createDataFrame(rows, "request_id bigint, page_no int, fetched_at timestamp_ntz, "
                                       "status int, body string")


def test_decoding_last_pages_empty_pages_and_errors(spark):
    # Response bodies made up for the test.
    last = ('{"data":[{"id":"1","author_id":"7","created_at":"2024-05-01T10:00:00.500Z","text":"x",'
            '"lang":"en","public_metrics":{"retweet_count":1,"like_count":2}}],'
            '"includes":{"users":[{"id":"7","username":"sam","verified":false}]},"meta":{"result_count":1}}')
    empty = '{"meta":{"result_count":0}}'
    limited = '{"title": "Too Many Requests", "status": 429}'
    truncated = '{"data":[{"id":"2"'
    rows = [(1, 1, T0, 429, limited), (1, 1, T0 + dt.timedelta(seconds=5), 200, last),
            (2, 1, T0, 200, empty), (3, 1, T0, 200, truncated), (3, 1, T0, 200, truncated)]
    df = _responses(spark, rows)
    dec = {(r.request_id, r.fetched_at): r for r in decode_responses(df).collect()}
    r429 = dec[(1, T0)]
    assert (r429.ok, r429.error, r429.n_posts) == (False, limited, None)
    ok = dec[(1, T0 + dt.timedelta(seconds=5))]
    assert (ok.ok, ok.n_posts, ok.n_users, ok.next_token, ok.error) == (True, 1, 1, None, None)
    assert dec[(2, T0)].n_posts == 0 and dec[(3, T0)].ok is False
    posts = P.flatten_posts(usable_pages(df)).collect()
    assert [(p.request_id, p.tweet_id, p.created_at) for p in posts] == [(1, "1", dt.datetime(2024, 5, 1, 10, 0, 0))]
    q = quarantined_pages(df).collect()
    assert [(r.request_id, r.n_rows, r.body) for r in q] == [(3, 2, truncated)]


def test_absolute_hrefs_are_prefixed_anyway(spark):
    page = '<a href="/markets/a">a</a><a href="https://markets-daily.example/markets/b">b</a>'
    df = spark.createDataFrame([(1, 1, dt.date(2024, 1, 1), T0, 200, bytearray(page.encode()), None)],
                               "fetch_id bigint, crawl_id bigint, dt date, fetched_at timestamp_ntz, "
                               "status int, body binary, error string")
    got = [r.href for r in N.archive_links(df).collect()]
    assert got == ["https://markets-daily.example/markets/a",
                   "https://markets-daily.example" + "https://markets-daily.example/markets/b"]


def test_http_transport_paces_requests(spark, tmp_path):
    page = tmp_path / "p.html"
    page.write_text("ok")
    urls = spark.createDataFrame([(i, page.as_uri()) for i in range(6)], "k int, url string")
    start = time.monotonic()
    rows = fetch_urls(urls, HttpTransport(requests_per_second=20, partitions=1)).collect()
    elapsed = time.monotonic() - start
    assert len(rows) == 6 and all(r.status == 200 for r in rows)
    assert elapsed >= 5 / 20


def test_python_model_runs_in_one_arrow_node(spark):
    ship_package(spark)
    df = spark.createDataFrame([(1, "a b"), (2, "@x http://y")], "id int, tweet string")
    model = BatchModel("stand-in", stand_in_predictor)
    out = label_posts(df, model, ["neg", "neu", "pos"])
    buf = io.StringIO()
    with redirect_stdout(buf):
        out.explain()
    assert buf.getvalue().count("ArrowEvalPython") == 1
    assert {r.id for r in out.collect()} == {1, 2}


def test_post_lookup_normalizes_requested_ids(spark, tmp_path):
    from marketlens.plans import posts as Q
    from marketlens.schemas import RAW_POSTS
    stored = [(1, 1739084112108863489, T0, "a", "en", 0, 0, "u", False),
              (2, 1739084112108863489, T0, "a", "en", 0, 5, "u", False),
              (3, 42, T0, "b", "en", 0, 0, None, None),
              (4, 7, T0, "c", None, 0, 0, "v", True)]
    spark.createDataFrame(stored, RAW_POSTS).write.parquet(str(tmp_path / "raw_posts.parquet"))
    # Lookup texts as callers type them, made up for the test.
    asks = [" 1739084112108863489\t", "1739084112108863489", " 42　", "042", "+7", "-7",
            "", None, "abc", "99999999999999999999", "7\n"]
    spark.createDataFrame([(i, t, T0) for i, t in enumerate(asks)],
                          "lookup_id bigint, tweet_id string, requested_at timestamp_ntz") \
        .write.parquet(str(tmp_path / "post_lookups.parquet"))
    got = sorted(r.id for r in Q.post_lookup(spark, str(tmp_path)).collect())
    assert got == [1, 2, 3, 4]


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    from marketlens.plans import news as NQ
    from marketlens.plans import posts as Q
    plan = _plan(Q.lookback_filter(spark, sf0001))
    assert "GreaterThan(created_at,2024-05-30T00:00)" in plan
    plan = _plan(Q.posts_project(spark, sf0001))
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "lang" not in read and "id:" not in read.replace("tweet_id", "")
    plan = _plan(NQ.archive_links(spark, sf0001))
    assert "EqualTo(status,200)" in plan and "GreaterThanOrEqual(dt,2012-01-01)" in plan
    plan = _plan(Q.search_date_range(spark, sf0001))
    assert "EqualTo(lang,en)" in plan and "LessThan(created_at,2024-05-14T00:00)" in plan


def _simple_plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_each_page_is_parsed_once(spark, sf0001):
    from marketlens.plans import news as NQ
    assert _simple_plan(NQ.market_link_filter(spark, sf0001)).count("BatchEvalPython [") == 1
    assert _simple_plan(NQ.raw_articles(spark, sf0001)).count("BatchEvalPython [") == 2
