"""Cases at the edges of formats and settings: strict JSON, clock changes, the CSV
null marker, ANSI mode off, rounds that broke off, one model call per post."""

import datetime as dt
import re

from pyspark.sql import functions as F

from marketlens.functions.times import lookback_start, search_start_text, utc_seconds
from marketlens.operators.posts import lookback_filter
from marketlens.plans import posts as Q
from marketlens.plans import posts_sql as S
from marketlens.schemas import RAW_POSTS
from marketlens.session import new_work_path
from marketlens.sources import fetch
from marketlens.sources.csv import read_csv, write_csv
from marketlens.sources.search import decode_responses, is_usable
from marketlens.sources.tables import ParquetTable, quarantine_table
from tests.oracle import assert_same_rows


def test_only_one_strict_json_object_is_usable(spark):
    # Bodies made up for the test, most of them damaged on purpose.
    bodies = ['{"a":1}', "{}", '{"a":1} x', '{"a":1}{"b":2}', "{'a':1}", "[1]", '{"a":', "", None,
              '{"a":1,"a":2}', '{"b":{"a":1,"a":2}}', '[{"a":1}]', '{"a":1}]', "{a:1}"]
    df = spark.createDataFrame([(k, b) for k, b in enumerate(bodies)], "k int, body string")
    good = df.where(is_usable(F.lit(200), F.col("body"))).collect()
    assert sorted(r.k for r in good) == [0, 1, 9, 10]


def test_search_start_and_times_hold_in_any_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("SELECT TIMESTAMP_NTZ'2024-03-11 02:30:00.5' AS t, 'no time' AS bad")
        row = df.select(search_start_text(F.col("t")).alias("start"), utc_seconds(F.col("bad")).alias("bad")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row.start == "2024-03-10T02:30:00.000Z" and row.bad is None


def test_texts_like_the_null_marker_survive_csv(spark, tmp_path):
    values = ["\\N", "\\\\N", "N", "", None, "a\\N"]
    df = spark.createDataFrame([(str(k), v) for k, v in enumerate(values)], "k string, v string")
    write_csv(df, str(tmp_path / "out"))
    assert {r.k: r.v for r in read_csv(spark, str(tmp_path / "out")).collect()} == {
        str(k): v for k, v in enumerate(values)}


def test_pages_without_posts_count_none_with_ansi_off(spark):
    df = spark.createDataFrame([(1, 1, dt.datetime(2024, 5, 1), 200, "{}")],
                               "request_id long, page_no int, fetched_at timestamp, status int, body string")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        row = decode_responses(df).first()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert (row.n_posts, row.n_users) == (0, 0)


def test_search_resumes_after_its_first_round(spark, sf0001, tmp_path):
    from tests.replay import ReplayTransport
    requests = spark.read.parquet(f"{sf0001}/search_requests.parquet").limit(2)
    responses = spark.read.parquet(f"{sf0001}/search_responses.parquet")
    transport = ReplayTransport(responses, ["request_id", "page_no"], attempts=True)
    (tmp_path / "landing" / "round=1" / "_temporary").mkdir(parents=True)  # a write that broke off
    landing = str(tmp_path / "landing")
    first = fetch.fetch_search_pages(spark, requests, transport, landing, max_rounds=1)
    assert fetch.unfinished_chains(requests, first).count() > 0
    whole = fetch.fetch_search_pages(spark, requests, transport, landing, resume=True)
    assert whole.count() > first.count()


def test_latest_posts_match_reference_sql(spark, odd, duck_odd):
    assert_same_rows(Q.latest_posts(spark, odd), duck_odd, S.LATEST_POSTS_SQL)


def test_decoding_quarantines_what_it_rejects(spark, odd, monkeypatch):
    made = []
    monkeypatch.setattr(Q, "quarantine_table", lambda spark: made.append(quarantine_table(spark)) or made[0])
    rejected = Q.search_decode(spark, odd).where("not ok").select("request_id", "page_no", "status", "error").collect()
    kept = made[0].read().select("request_id", "page_no", "status", "body").collect()
    assert rejected and sorted(map(tuple, kept)) == sorted(map(tuple, rejected))


def test_lookback_reads_only_its_days(spark, odd):
    store = ParquetTable(spark, new_work_path(spark, "posts"), RAW_POSTS, by_day="created_at").create_if_missing()
    assert store.read().count() == 0
    raw = spark.read.parquet(f"{odd}/raw_posts.parquet")
    store.append(raw)
    recent = lookback_filter(store.read(since=lookback_start("2024-05-31")), "2024-05-31")
    assert sorted(recent.collect()) == sorted(lookback_filter(raw, "2024-05-31").collect())
    scan = next(line for line in recent._jdf.queryExecution().executedPlan().toString().splitlines()
                if "FileScan" in line)
    assert re.search(r"PartitionFilters: \[[^]]*dt#\d+ >= 2024-05-30", scan), scan
    assert store.read().exceptAll(raw).count() == 0 and raw.exceptAll(store.read()).count() == 0
