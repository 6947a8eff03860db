"""Batch jobs: their results against reference SQL, and the laws of appends."""

import pytest
from pyspark.sql import functions as F

from marketlens.operators import merging
from marketlens.operators.merging import merge_posts
from marketlens.plans import jobs_sql as S
from marketlens.schemas import CURRENT_POSTS
from marketlens.sources.days import DayTable
from marketlens.sources.tables import written
from tests.oracle import assert_same_rows


def test_merging_rewrites_only_the_days_that_change(spark, tmp_path):
    def posts(*rows):  # made-up posts: id, creation day, likes
        return spark.createDataFrame([(i, f"2024-05-{d:02d} 10:00:00", "t", "en", 0, n, "u", None) for i, d, n in rows],
                                     "tweet_id long, created_at string, tweet string, lang string, retweet_cnt int, "
                                     "like_cnt int, username string, verified boolean") \
            .withColumn("created_at", F.col("created_at").cast("timestamp_ntz"))

    def stored(table):
        return sorted((r.tweet_id, r.dt.day, r.like_cnt) for r in table.read().collect())

    table = DayTable(spark, str(tmp_path / "posts"), CURRENT_POSTS, by_day="created_at")
    assert table.read().count() == 0
    assert merge_posts(table, posts((1, 1, 5), (2, 1, 5), (3, 2, 5), (4, 3, 5))) == 3
    assert merge_posts(table, posts((1, 1, 4), (3, 2, 5), (5, 9, 1))) == 2  # a fallen count, the same, a new post
    assert stored(table) == [(1, 1, 4), (2, 1, 5), (3, 2, 5), (4, 3, 5), (5, 9, 1)]
    assert merge_posts(table, posts((1, 1, 4), (5, 9, 1))) == 0
    assert merge_posts(table, posts((4, 2, 5))) == 2  # the only post of a day moves to another
    assert stored(table) == [(1, 1, 4), (2, 1, 5), (3, 2, 5), (4, 2, 5), (5, 9, 1)]
    assert {r.dt.day for r in table.read(F.col("dt") >= F.lit("2024-05-02").cast("date")).collect()} == {2, 9}
    assert len(table.read(F.col("dt") >= F.lit("2024-05-02").cast("date")).inputFiles()) < len(table.read().inputFiles())


def test_merging_finds_changed_posts_without_moving_texts(spark, tmp_path, monkeypatch):
    def posts(*rows):  # made-up posts: id, creation time, text
        return spark.createDataFrame([(i, t, x, "en", 0, 1, "u", None) for i, t, x in rows],
                                     "tweet_id long, created_at string, tweet string, lang string, retweet_cnt int, "
                                     "like_cnt int, username string, verified boolean") \
            .withColumn("created_at", F.col("created_at").cast("timestamp_ntz"))

    stored = {}
    monkeypatch.setattr(merging, "written", lambda df, name: stored.setdefault(name, written(df, name)))
    table = DayTable(spark, str(tmp_path / "posts"), CURRENT_POSTS, by_day="created_at")
    merge_posts(table, posts((1, "2024-05-01 10:00:00.000001", "a"), (2, "2024-05-02 10:00:00", ""), (3, "2024-05-03 10:00:00", "c")))
    # A microsecond, and null instead of an empty text, are changes too.
    later = posts((1, "2024-05-01 10:00:00.000002", "a"), (2, "2024-05-02 10:00:00", None), (3, "2024-05-03 10:00:00", "c"))
    assert merge_posts(table, later) == 2
    assert sorted(r.tweet_id for r in stored["changed-posts"].collect()) == [1, 2]
    assert "tweet" not in stored["changed-posts"].columns
    assert sorted(table.read().select(*later.columns).collect()) == sorted(later.collect())
