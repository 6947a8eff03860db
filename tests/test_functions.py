"""Column functions on hand-built edge cases and property checks against
Python's own string rules."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlens.functions.scores import class_ranking, round_half_even, score_map, softmax, top_label
from marketlens.functions.text import (body_normalize, collapse_whitespace, mask_text, ticker_mentions,
                                       strip_whitespace, synopsis_clean)
from marketlens.functions.times import search_start_text, utc_seconds
from marketlens.operators import posts as P
from marketlens.operators.scoring import StandInModel

PY_WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def _one(spark, expr_fn, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr_fn(F.col("v"))).collect()]


def test_python_whitespace_is_the_29_characters():
    assert len(PY_WS) == 29


def test_mask_cases(spark):
    # Post texts made up for the test.
    cases = {"@bob, ok": "@user ok", "@bob\nnext word": "@user word", "httpd": "http",
             "@": "@", "(@amy)": "(@amy)", "HTTP://A": "HTTP://A", "a\n@c": "a\n@c",
             "x  y": "x  y", "": "", "see https://x.example/a and @al": "see http and @user"}
    assert _one(spark, mask_text, list(cases)) == list(cases.values())
    assert _one(spark, mask_text, [None]) == [None]


def _py_mask(s):
    out = []
    for t in s.split(" "):
        out.append("@user" if t.startswith("@") and len(t) > 1 else "http" if t.startswith("http") else t)
    return " ".join(out)


texts = st.text(alphabet=st.sampled_from(list("ab@h tp\n\t") + list(PY_WS[:6]) + [" ", "　", "é", "😀"]),
                max_size=40)


@settings(max_examples=60, deadline=None)
@given(st.lists(texts, min_size=1, max_size=20))
def test_text_functions_match_python(spark, values):
    assert _one(spark, mask_text, values) == [_py_mask(v) for v in values]
    assert _one(spark, strip_whitespace, values) == [v.strip() for v in values]
    assert _one(spark, collapse_whitespace, values) == [" ".join(v.split()) for v in values]
    assert _one(spark, body_normalize, values) == [" ".join(v.split()) for v in values]
    assert _one(spark, synopsis_clean, values) == [v[8:].strip() for v in values]
    assert _one(spark, F.length, values) == [len(v) for v in values]


def test_softmax_ranking_and_rounding(spark):
    df = spark.createDataFrame([([0.0, 0.0, 0.0],), ([1000.0, 0.0, -1000.0],), ([1.0, 3.0, 2.0],)],
                               "l array<double>")
    rows = df.select(softmax("l").alias("p")).select(
        "p", class_ranking(F.col("p")).alias("r"),
        top_label(class_ranking(F.col("p")), ["neg", "neu", "pos"]).alias("t"),
        score_map(F.col("p"), ["neg", "neu", "pos"]).alias("m")).collect()
    assert rows[0].r == [2, 1, 0] and rows[0].t == "pos"
    assert rows[1].p == [1.0, 0.0, 0.0] and rows[1].t == "neg" and rows[1].r[0] == 0
    assert rows[2].r == [1, 2, 0] and rows[2].t == "neu"
    assert abs(sum(rows[2].p) - 1) < 1e-12
    got = _one(spark, round_half_even, [0.03125, 0.00015], "v double")
    assert got == [0.0312, 0.0001]


def test_stand_in_logits(spark):
    got = _one(spark, StandInModel().logits, ["", "abc", None])
    assert got[0] == [-2.0, -2.0, -2.0]
    assert got[1] == [((3 * m) % 101) / 25.0 - 2 for m in (7, 11, 13)]
    assert got[2] is None


def test_times(spark):
    assert _one(spark, utc_seconds, ["2022-12-15T15:35:34.987Z", "2024-05-03T10:11:12.000Z",
                                     "2024-05-03T12:11:12.999+02:00"]) == [
        dt.datetime(2022, 12, 15, 15, 35, 34), dt.datetime(2024, 5, 3, 10, 11, 12),
        dt.datetime(2024, 5, 3, 10, 11, 12)]
    df = spark.createDataFrame([(dt.datetime(2024, 5, 20, 8, 15, 42, 918311),)], "t timestamp_ntz")
    assert df.select(search_start_text(F.col("t"))).first()[0] == "2024-05-19T08:15:42.000Z"


def _stored(spark, rows):
    return spark.createDataFrame(rows, "id bigint, created_at timestamp_ntz, like_cnt int, verified boolean")


def test_lookback_boundaries_and_tiers(spark):
    rows = [(1, dt.datetime(2022, 12, 22, 0, 0, 0), 9, True), (2, dt.datetime(2022, 12, 22, 0, 0, 1), 10, True),
            (3, dt.datetime(2022, 12, 24), 100, True), (4, dt.datetime(2022, 12, 24), 99, False),
            (5, dt.datetime(2022, 12, 24), 100, None)]
    df = _stored(spark, rows)
    assert sorted(r.id for r in P.lookback_filter(df, "2022-12-23").collect()) == [2, 3, 4, 5]
    tiers = {r.id: r.tier for r in P.engagement_tiers(df).collect()}
    assert tiers == {2: "A", 3: "A", 5: "B"}
    assert sorted(r.id for r in P.engagement_filter(df).collect()) == [1, 2, 3, 4, 5]
    assert sorted(r.id for r in P.engagement_filter(df, 100).collect()) == [1, 2, 3, 5]


def test_first_listing_wins_and_missing_author_kept(spark):
    pages = spark.createDataFrame(
        [(1, 1, {"data": [{"id": "10", "author_id": "a", "created_at": "2024-05-01T00:00:00.000Z"},
                          {"id": "11", "author_id": "zz", "created_at": "2024-05-01T00:00:00.000Z"},
                          {"id": "12", "author_id": None, "created_at": "2024-05-01T00:00:00.000Z"}],
                 "includes": {"users": [{"id": "a", "username": "ann", "verified": False}]}}),
         (1, 2, {"data": [{"id": "13", "author_id": "a", "created_at": "2024-05-01T00:00:00.000Z"}],
                 "includes": {"users": [{"id": "a", "username": "ann", "verified": True}]}}),
         (1, 3, {"meta": {"next_token": None}})],
        "request_id bigint, page_no int, doc struct<data:array<struct<id:string,author_id:string,"
        "created_at:string,text:string,lang:string,public_metrics:struct<retweet_count:int,like_count:int>,"
        "referenced_tweets:array<struct<type:string,id:string>>>>,includes:struct<users:array<struct<"
        "id:string,username:string,verified:boolean>>>,meta:struct<next_token:string>>")
    got = {r.tweet_id: (r.username, r.verified) for r in P.posts_with_authors(pages).collect()}
    assert got == {"10": ("ann", False), "11": (None, None), "12": (None, None), "13": ("ann", False)}
    fan = P.attach_authors(P.flatten_posts(pages), P.flatten_authors(pages)).collect()
    assert sorted(r.tweet_id for r in fan) == ["10", "10", "11", "12", "13", "13"]


def _raw_posts_folder(spark, tmp_path, rows):
    from marketlens.schemas import RAW_POSTS
    full = [(i, 1000 + i, dt.datetime(2024, 5, 13, 9, 0, i), f"S&P500 post {i}", "en", 0, likes, f"u{i}", ver)
            for i, likes, ver in rows]
    spark.createDataFrame(full, RAW_POSTS).write.parquet(str(tmp_path / "raw_posts.parquet"))
    return str(tmp_path)


def test_curated_top_up_modes(spark, tmp_path):
    from marketlens.plans import posts as Q
    folder = _raw_posts_folder(spark, tmp_path, [(1, 50, True), (2, 500, False), (3, 300, False),
                                                 (4, 200, None), (5, 100, False), (6, 99, False)])
    least = [r.LikeCnt for r in Q.curated_posts(spark, folder, limit=3).orderBy("pos").collect()]
    most = [r.LikeCnt for r in Q.curated_posts_most_liked(spark, folder, limit=3).orderBy("pos").collect()]
    assert least == [50, 200, 100]
    assert most == [50, 500, 300]


def test_curated_never_cuts_tier_a(spark, tmp_path):
    from marketlens.plans import posts as Q
    folder = _raw_posts_folder(spark, tmp_path, [(i, 10 + i, True) for i in range(1, 6)] + [(9, 999, False)])
    out = Q.curated_posts(spark, folder, limit=3).orderBy("pos").collect()
    assert [r.pos for r in out] == [1, 2, 3, 4, 5] and [r.ID for r in out] == [1001, 1002, 1003, 1004, 1005]


def test_ticker_mentions(spark):
    # Texts made up for the test.
    cases = {"$AAPL up, $aapl $Msft!": ["AAPL", "MSFT"], "$TOOLONGX $A1 a$B $C_ $$D $E$F $": [], "($G) \u20ac$H": ["G", "H"],
             "$ABCDEF.$I\n$J\u00e9": ["ABCDEF", "I", "J"], "": []}
    df = spark.createDataFrame([(k,) for k in cases], "text string")
    got = {r.text: r.tickers for r in df.select("text", ticker_mentions(F.col("text")).alias("tickers")).collect()}
    assert got == cases
