"""Fetch jobs: cursor following over replayed landings, the HTTP transport on
local files, and the archive calendar."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlens.operators import news as N
from marketlens.plans import posts as Q
from marketlens.plans.fetch import crawl
from marketlens.sources.fetch import HttpTransport, fetch_urls
from marketlens.sources.search import usable_pages
from tests import replay


def test_replayed_search_follows_each_chain_to_its_end(spark, sf0001):
    landed = replay.search_pages(spark, sf0001)
    got = usable_pages(landed).select("request_id", "page_no", "body").collect()
    resume = {r.request_id: r.pages_ok for r in Q.search_resume_points(spark, sf0001).collect()}
    want_pages = {(rid, p) for rid, n in resume.items() for p in range(1, n + 1)}
    assert {(r.request_id, r.page_no) for r in got} == want_pages
    chosen = {(r.request_id, r.page_no): r.body for r in usable_pages(
        spark.read.parquet(f"{sf0001}/search_responses.parquet")).collect()}
    assert all(chosen[(r.request_id, r.page_no)] == r.body for r in got)


def test_http_transport_keeps_failures_as_rows(spark, tmp_path):
    page = tmp_path / "page.html"
    page.write_bytes("<a href='/markets/x'>₹</a>".encode())
    urls = spark.createDataFrame([(1, page.as_uri()), (2, (tmp_path / "missing.html").as_uri())],
                                 "k int, url string")
    rows = {r.k: r for r in fetch_urls(urls, HttpTransport(partitions=2)).collect()}
    assert rows[1].status == 200 and bytes(rows[1].body).decode() == "<a href='/markets/x'>₹</a>"
    assert rows[2].status is None and rows[2].error


def test_archive_serials_and_range_checks(spark):
    days = N.archive_calendar(spark, "2008-01-01", "2008-01-03").collect()
    assert [d.url.rsplit("starttime-", 1)[1] for d in days] == ["39448.cms", "39449.cms", "39450.cms"]
    def one(day):
        return N.archive_calendar(spark, day, day).collect()[0].url

    assert one("2008-03-01").endswith("year-2008,month-3,starttime-39508.cms")
    assert one("2012-01-01").endswith("year-2012,month-1,starttime-40909.cms")
    with pytest.raises(Exception):
        N.archive_calendar(spark, "2007-12-31", "2008-01-02").collect()
    with pytest.raises(Exception):
        N.archive_calendar(spark, "2010-01-02", "2010-01-01").collect()


def test_replayed_crawl_relands_every_fetch(spark, sf001):
    got = replay.url_fetch(spark, sf001)
    archive = spark.read.parquet(f"{sf001}/archive_pages.parquet")
    landed_archive = got.where((F.col("kind") == "archive") & F.col("fetched_at").isNotNull())
    assert landed_archive.count() == archive.count()
    links = (N.market_links(N.page_anchors(archive))
             .join(archive.select("fetch_id", "crawl_id"), "fetch_id")
             .select("crawl_id", F.concat(F.lit("https://markets-daily.example"), "href").alias("url"))
             .distinct())
    articles = got.where(F.col("kind") == "article").select("crawl_id", "url").distinct()
    assert articles.exceptAll(links).count() == 0 and links.exceptAll(articles).count() == 0
    assert got.where(F.col("status").isNull() & F.col("error").isNull()).count() == 0


def test_stopped_search_resumes_where_it_stopped(spark, sf0001, tmp_path):
    from marketlens.sources.fetch import fetch_search_pages
    requests = spark.read.parquet(f"{sf0001}/search_requests.parquet")
    responses = spark.read.parquet(f"{sf0001}/search_responses.parquet")
    transport = replay.ReplayTransport(responses, ["request_id", "page_no"], attempts=True)
    landing = str(tmp_path / "landing")
    fetch_search_pages(spark, requests, transport, landing, max_rounds=3)
    resumed = fetch_search_pages(spark, requests, transport, landing, resume=True)
    whole = replay.search_pages(spark, sf0001)
    assert sorted(usable_pages(resumed).select("request_id", "page_no", "body").collect()) == \
        sorted(usable_pages(whole).select("request_id", "page_no", "body").collect())


def test_command_line_offers_no_fetch_without_a_transport():
    from marketlens.__main__ import QUERIES
    assert not {"search_pages", "url_fetch"} & set(QUERIES)


def test_stopped_crawl_goes_on_with_what_is_missing(spark, tmp_path):
    site = "https://markets-daily.example"
    asked = []

    class Site:
        """Made-up pages; a URL in ``down`` fails."""

        def __init__(self, pages, down=()):
            self.pages, self.down = pages, down

        def fetch(self, requests):
            rows = requests.collect()
            asked.append(sorted(r.url for r in rows))
            out = [(r.crawl_id, r.Dt, r.url, dt.datetime(2024, 1, 5, 0, len(asked)),
                    *((None, None, "timeout") if r.url in self.down else (200, self.pages(r.url), None))) for r in rows]
            return spark.createDataFrame(out, "crawl_id long, Dt date, url string, fetched_at timestamp_ntz, "
                                              "status int, body binary, error string")

    days = [r.url for r in N.archive_calendar(spark, "2024-01-01", "2024-01-02").orderBy("Dt").collect()]
    links = {days[0]: b"<a href='/markets/a'>x</a><a href='/markets/b'>x</a>", days[1]: b"<a href='/markets/c'>x</a>"}
    ranges = spark.createDataFrame([(1, "2024-01-01", "2024-01-02")], "crawl_id long, start string, end string")
    article = Site(lambda url: b"text", down=[site + "/markets/b"])
    landing = str(tmp_path / "crawl")
    crawl(spark, ranges, Site(links.get, down=[days[1]]), article, landing)
    assert asked == [days, [site + "/markets/a", site + "/markets/b"]]
    landed = crawl(spark, ranges, Site(links.get), article, landing)
    assert asked[2:] == [[days[1]], [site + "/markets/b", site + "/markets/c"]]
    assert landed.count() == 7  # failures stay as rows
    crawl(spark, ranges, Site(links.get), article, landing, max_attempts=2)
    assert asked[4:] == [[], []]
