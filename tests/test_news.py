"""News plans: hand-built edge cases, and whole tables checked against an
independent regex reading of the HTML."""

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marketlens.operators import news as N
from marketlens.operators.scoring import StandInModel
from marketlens.plans import news as Q
from marketlens.plans import news_sql as S
from marketlens.plans.stages import stage_counts
from marketlens.schemas import NEWS_CORPUS
from marketlens.sources.csv import read_csv, write_csv
from tests import brute_html as B
from tests.oracle import assert_same_rows


def _fetches(spark, rows, kind="archive"):
    if kind == "archive":
        schema = ("fetch_id bigint, crawl_id bigint, dt date, fetched_at timestamp_ntz, "
                  "status int, body binary, error string")
    else:
        schema = ("fetch_id bigint, crawl_id bigint, url string, fetched_at timestamp_ntz, "
                  "status int, body binary, error string")
    return spark.createDataFrame(rows, schema)


T0 = dt.datetime(2024, 5, 1, 0, 0, 0)


def test_market_links_keep_repeats_and_one_attribute_only(spark):
    page = ('<html><body><a href="/markets/a">x</a><a href="/markets/a">x</a>'
            '<a class="c" href="/markets/a">x</a><a href="/markets/stocks/recos/b">r</a>'
            '<a href="/sports/c">s</a><a>no href</a><a href="/markets/q?x=1&amp;y=2">e</a>')
    df = _fetches(spark, [(1, 1, dt.date(2024, 1, 1), T0, 200, page.encode(), None)])
    links = N.market_links(N.page_anchors(df)).orderBy("pos").collect()
    assert [(r.pos, r.href) for r in links] == [(0, "/markets/a"), (1, "/markets/a"),
                                               (6, "/markets/q?x=1&y=2")]
    all_anchors = N.page_anchors(df).orderBy("pos").collect()
    assert [(r.href, r.n_attrs) for r in all_anchors][2:6] == [
        ("/markets/a", 2), ("/markets/stocks/recos/b", 1), ("/sports/c", 1), (None, 0)]


def test_blocks_whole_class_tokens_nested_and_entities(spark):
    body = ('<div class="x artSyn"><h2>Synopsis</h2>A &amp; B</div><div class="artTextX">no</div>'
            '<div class="artText big">out<div class="artText">in</div>er<br>x</div>'
            '<div class="artText">unclosed')
    df = _fetches(spark, [(1, 1, "u", T0, 200, body.encode(), None)], "article")
    got = N.article_blocks(df).collect()[0].blocks
    assert got == ["SynopsisA & B", "outinerx", "in", "unclosed"]


def test_cleaning_rules(spark):
    # Blocks as they come out of article pages; values made up for the test.
    cases = [
        (["Synopsis Up  2% "], "Up  2%", "Up  2%"),
        (["SynopsisUp", " a\n b c ", "extra"], "Up", "a b c"),
        (["SynopsisUp", "ERR-RTF"], "Up", "Up"),
        (["SynopsisUp", " ERR-RTF"], "Up", "ERR-RTF"),
        (["short"], "", ""),
        (["Synopsis 　x ", "a  b "], "x", "a b"),
    ]
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "i int, blocks array<string>")
    got = {r.i: (r.Synopsis, r.News) for r in N.clean_columns(df).collect()}
    assert got == {i: (c[1], c[2]) for i, c in enumerate(cases)}


def test_blank_blocks_and_empty_articles_dropped(spark):
    df = spark.createDataFrame([(1, []), (2, [" \n"]), (3, ["　", "x ", ""])],
                               "fetch_id int, blocks array<string>")
    out = N.nonempty(N.nonblank_blocks(df)).collect()
    assert [(r.fetch_id, r.blocks) for r in out] == [(3, ["x "])]


def _brute_anchor_rows(archive_rows):
    out = Counter()
    for r in archive_rows:
        if r.status != 200 or r.body is None:
            continue
        for pos, (href, n) in enumerate(B.anchors(bytes(r.body).decode("utf-8", "replace"))):
            out[(r.fetch_id, pos, href, n)] += 1
    return out


def _brute_blocks(article_rows):
    return {r.fetch_id: B.blocks(bytes(r.body).decode("utf-8", "replace"))
            for r in article_rows if r.status == 200 and r.body is not None}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_anchors_match_brute_force(spark, request, folder):
    tables = request.getfixturevalue(folder)
    archive = spark.read.parquet(f"{tables}/archive_pages.parquet").collect()
    got = Counter(tuple(r) for r in Q.page_anchors(spark, tables).collect())
    assert got == _brute_anchor_rows(archive)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_blocks_match_brute_force(spark, request, folder):
    tables = request.getfixturevalue(folder)
    articles = spark.read.parquet(f"{tables}/article_pages.parquet").collect()
    got = {r.fetch_id: r.blocks for r in Q.article_blocks(spark, tables).collect()}
    assert got == _brute_blocks(articles)


def _brute_links(page):
    return ["https://markets-daily.example" + href
            for href, n in B.anchors(bytes(page.body).decode("utf-8", "replace"))
            if href is not None and "/markets" in href and "/markets/stocks/recos" not in href and n == 1]


def _brute_chosen(articles):
    return {r.url: r for r in sorted(articles, key=lambda r: (r.fetched_at, r.fetch_id))}


def _brute_corpus(spark, tables):
    archive = spark.read.parquet(f"{tables}/archive_pages.parquet").collect()
    chosen = _brute_chosen(spark.read.parquet(f"{tables}/article_pages.parquet").collect())
    out = Counter()
    for r in archive:
        if r.status != 200 or r.body is None or not (dt.date(2012, 1, 1) <= r.dt <= dt.date(2024, 5, 31)):
            continue
        for url in _brute_links(r):
            art = chosen.get(url)
            if art is None or art.status != 200 or art.body is None:
                continue
            bs = B.nonblank(B.blocks(bytes(art.body).decode("utf-8", "replace")))
            if bs:
                out[(r.dt, url) + B.clean(bs)] += 1
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_corpus_matches_brute_force(spark, request, folder):
    tables = request.getfixturevalue(folder)
    want = _brute_corpus(spark, tables)
    assert sum(want.values()) > 0
    assert Counter(tuple(r) for r in Q.build_news_corpus(spark, tables).collect()) == want
    assert Counter(tuple(r) for r in Q.news_corpus(spark, tables).collect()) == want


def test_csv_round_trip_and_scan(spark, sf001):
    want = Counter(tuple(r) for r in Q.news_corpus(spark, sf001).collect())
    assert Counter(tuple(r) for r in Q.corpus_csv_write(spark, sf001).collect()) == want
    assert Counter(tuple(r) for r in Q.corpus_csv_recompress(spark, sf001).collect()) == want
    scanned = Q.corpus_csv_scan(spark, sf001)
    assert [f.dataType.simpleString() for f in scanned.schema] == ["string"] * 4
    as_text = Counter((d.isoformat(), h, s, n) for d, h, s, n in want.elements())
    assert Counter(tuple(r) for r in scanned.collect()) == as_text


def test_csv_keeps_awkward_values_and_refuses_existing_target(spark, tmp_path):
    rows = [(dt.date(2024, 1, 1), "a\nb", ' pad "q", \\x ', ""), (dt.date(2024, 1, 2), None, "", None)]
    df = spark.createDataFrame(rows, NEWS_CORPUS)
    target = str(tmp_path / "corpus")
    write_csv(df, target)
    assert sorted(read_csv(spark, target, NEWS_CORPUS).collect()) == sorted(df.collect())
    with pytest.raises(Exception):
        write_csv(df, target)
    assert sorted(read_csv(spark, target, NEWS_CORPUS).collect()) == sorted(df.collect())


def test_news_sentiment_uses_news_labels(spark, sf001):
    out = Q.news_sentiment(spark, sf001).collect()
    assert out and all(set(r.scores) == {"positive", "negative", "neutral"} for r in out)
    for r in out:
        n = len(r.News)
        logits = [((n * m) % 101) / 25.0 - 2 for m in (7, 11, 13)]
        best = max(range(3), key=lambda i: (logits[i], i))
        assert r.ranking[0] == best
        assert r.label == ["positive", "negative", "neutral"][best]


@pytest.mark.parametrize("folder,duck", [("sf001", "duck001"), ("odd", "duck_odd")])
def test_crawl_failures_sql(spark, request, folder, duck):
    tables = request.getfixturevalue(folder)
    assert_same_rows(Q.crawl_failures(spark, tables), request.getfixturevalue(duck),
                     S.CRAWL_FAILURES_SQL)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stage_counts_match_brute_force(spark, request, folder):
    tables = request.getfixturevalue(folder)
    archive, articles, responses, posts = (spark.read.parquet(f"{tables}/{name}.parquet").collect() for name in (
        "archive_pages", "article_pages", "search_responses", "raw_posts"))
    usable = {}
    for r in sorted(responses, key=lambda r: (r.fetched_at, r.body)):
        try:
            body = json.loads(r.body) if r.status == 200 else None
        except ValueError:
            continue
        if isinstance(body, dict):
            usable.setdefault((r.request_id, r.page_no), body)
    pages = [r for r in archive if r.status == 200 and r.body is not None
             and r.dt is not None and dt.date(2012, 1, 1) <= r.dt <= dt.date(2024, 5, 31)]
    links = [url for r in pages for url in _brute_links(r)]
    chosen = _brute_chosen(articles)
    fetched = [chosen[u] for u in links if u in chosen and chosen[u].status == 200 and chosen[u].body is not None]
    tier_a = sum(bool(p.verified) and p.like_cnt >= 10 for p in posts)
    want = {"landed_pages": len(responses), "usable_pages": len(usable),
            "posts": sum(len(b.get("data") or []) for b in usable.values()), "archive_pages": len(pages),
            "links": len(links), "articles": len(fetched), "corpus": sum(_brute_corpus(spark, tables).values()),
            "tier_a": tier_a, "tier_b": sum(p.like_cnt >= 100 for p in posts if not (p.verified and p.like_cnt >= 10))}
    got = stage_counts(spark, tables)
    assert {r.stage: r.n for r in got.collect()} == want
    assert got.count() == 9


def test_stage_counts_of_empty_tables_are_zero(spark, sf0001, tmp_path):
    for name in ("archive_pages", "article_pages", "search_responses", "raw_posts"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    got = stage_counts(spark, str(tmp_path)).collect()
    assert len(got) == 9 and all(r.n == 0 for r in got)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_article_columns_match_brute_force(spark, request, folder):
    tables = request.getfixturevalue(folder)
    want = {}
    for fetch_id, found in _brute_blocks(spark.read.parquet(f"{tables}/article_pages.parquet").collect()).items():
        if B.nonblank(found):
            want[fetch_id] = (B.nonblank(found) + [None])[:2]
    got = {r.fetch_id: [r.Synopsis, r.News] for r in Q.article_columns(spark, tables).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_fetch_queue_matches_brute_force(spark, request, folder):
    tables = request.getfixturevalue(folder)
    first, tries = {}, {}
    for r in spark.read.parquet(f"{tables}/archive_pages.parquet").collect():
        if r.status == 200 and r.body is not None:
            for url in _brute_links(r):
                first[url] = min(first.get(url, r.dt), r.dt)
    for r in spark.read.parquet(f"{tables}/article_pages.parquet").collect():
        tries.setdefault(r.url, []).append((r.fetched_at, r.fetch_id, r.status, r.error, r.body is not None))
    want = set()
    for url, day in first.items():
        made = tries.get(url, [])
        if not any(status == 200 and body for *_, status, _e, body in made):
            last = max(made, key=lambda t: t[:2]) if made else (None,) * 5
            want.add((url, day, len(made), last[2], last[3]))
    got = Q.article_fetch_queue(spark, tables).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_fetch_queue_is_empty_once_everything_was_fetched(spark):
    page = b"<a href='/markets/a'>x</a><a href='/markets/a'>x</a><a href='/markets/b'>x</a>"
    links = N.market_links(N.page_anchors(_fetches(spark, [(1, 1, dt.date(2024, 1, 1), T0, 200, page, None)]))) \
        .selectExpr("dt as Dt", "href as url")
    tried = [(1, 1, "/markets/a", T0, 429, b"slow", None), (2, 1, "/markets/a", T0, None, None, "timeout")]
    queue = N.fetch_queue(links, _fetches(spark, tried, "article")).collect()
    assert sorted((r.url, r.attempts, r.last_status, r.last_error) for r in queue) == [
        ("/markets/a", 2, None, "timeout"), ("/markets/b", 0, None, None)]
    done = tried + [(3, 2, "/markets/a", T0, 200, b"", None), (4, 2, "/markets/b", T0, 200, b"x", None)]
    assert N.fetch_queue(links, _fetches(spark, done, "article")).count() == 0


def test_each_article_is_scored_once_and_no_page_body_is_shuffled(spark, sf001):
    seen = spark.sparkContext.accumulator(0)

    class CountingModel(StandInModel):
        def logits(self, text):
            return F.udf(lambda t: seen.add(1) or [0.0, 1.0, 2.0], "array<double>").asNondeterministic()(text)

    scored = Q.news_sentiment(spark, sf001, CountingModel())
    links = [r.href for r in scored.collect()]
    assert seen.value == len(set(links)) < len(links)
    plan = scored._jdf.queryExecution().optimizedPlan().toString()
    assert all("body" not in line for line in plan.splitlines() if "Join" in line or "Aggregate" in line)


@pytest.mark.parametrize("folder,duck", [("sf001", "duck001"), ("odd", "duck_odd")])
def test_archive_coverage_sql(spark, request, folder, duck):
    tables = request.getfixturevalue(folder)
    assert_same_rows(Q.archive_coverage(spark, tables), request.getfixturevalue(duck),
                     S.ARCHIVE_COVERAGE_SQL)


@pytest.mark.parametrize("query,sql", [(Q.archive_calendar, S.ARCHIVE_CALENDAR_SQL),
                                       (Q.archive_urls, S.ARCHIVE_URLS_SQL)],
                         ids=["archive_calendar", "archive_urls"])
@pytest.mark.parametrize("folder,duck", [("sf001", "duck001"), ("odd", "duck_odd")])
def test_archive_calendar_and_urls_sql(spark, request, folder, duck, query, sql):
    tables = request.getfixturevalue(folder)
    assert_same_rows(query(spark, tables), request.getfixturevalue(duck), sql)


def test_news_sentiment_by_day_matches_python(spark, sf001):
    import math
    corpus = Q.news_corpus(spark, sf001).collect()
    labels = ["positive", "negative", "neutral"]
    groups = {}
    for r in corpus:
        n = len(r.News)
        logits = [((n * m) % 101) / 25.0 - 2 for m in (7, 11, 13)]
        top = max(logits)
        exps = [math.exp(x - top) for x in logits]
        probs = [e / sum(exps) for e in exps]
        best = max(range(3), key=lambda i: (probs[i], i))
        groups.setdefault((r.Dt, labels[best]), []).append(probs[best])
    got = {(r.Dt, r.label): (r.n_articles, r.mean_top_prob)
           for r in Q.news_sentiment_by_day(spark, sf001).collect()}
    assert set(got) == set(groups)
    for k, v in groups.items():
        assert got[k][0] == len(v) and abs(got[k][1] - sum(v) / len(v)) < 1e-12


@pytest.mark.parametrize("query", [
    Q.nonempty_articles,
    Q.raw_articles,
    Q.news_corpus,
])
def test_pages_reach_python_in_small_batches(spark, odd, query):
    # Arrow's batches are as large as the session allows, 10,000 pages by default.
    plan = query(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan
