"""Merging landed posts into stored ones, each post once with its newest values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.operators import posts as P
from marketlens.schemas import CURRENT_POSTS
from marketlens.sources.days import DayTable
from marketlens.sources.tables import DAY, written

COLUMNS = [f.name for f in CURRENT_POSTS.fields]


def newest_landed(pages: DataFrame) -> DataFrame:
    """The newest landed version of each post: latest page first, then the last position."""
    seen = P.flatten_posts(pages, extra=["fetched_at"])
    authors = P.dedup_authors(P.flatten_authors(pages))
    rows = P.as_stored(P.attach_authors(seen, authors), keep=["fetched_at"]).where("tweet_id is not null")
    return (rows.groupBy("tweet_id").agg(F.max_by(F.struct(*COLUMNS[1:]), F.struct("fetched_at", *P.ARRIVAL)).alias("_v"))
            .select("tweet_id", "_v.*"))


def _fingerprint() -> Column:
    """SHA-256 of a post's values, which tells versions apart without moving their texts."""
    # As strings, so that times keep their microseconds; nulls have no field.
    return F.unhex(F.sha2(F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in COLUMNS[1:]])), 256))


def merge_posts(table: DayTable, landed: DataFrame) -> int:
    """Give known posts their landed values and add new posts; returns the days rewritten.

    ``landed`` has one row per post. Only days that a changed post enters, leaves
    or stays on are rewritten, so merging the same posts again rewrites none.
    Changed posts are found by fingerprints, so texts move only to be rewritten, and
    the stored table is not shuffled at all if the landed side is small enough to broadcast.
    """
    if not table.started():
        return table.replace(None, landed.select(*COLUMNS))
    landed = written(landed.select(*COLUMNS), "landed-posts")
    old = table.read().select("tweet_id", F.col(DAY).alias(f"old_{DAY}"), _fingerprint().alias("old_print"))
    known = old.join(landed.select("tweet_id"), "tweet_id", "left_semi").withColumn("known", F.lit(True))
    changed = written(landed.select("tweet_id", F.to_date("created_at").alias(DAY), _fingerprint().alias("print"))
                      .join(known, "tweet_id", "left").where(~F.col("print").eqNullSafe(F.col("old_print")))
                      .select("tweet_id", DAY, f"old_{DAY}", "known"), "changed-posts")
    days = written(changed.select(DAY)
                   .unionByName(changed.where("known").select(F.col(f"old_{DAY}").alias(DAY))).distinct(), "changed-days")
    touched = [r[DAY] for r in days.collect()]  # at most one short row per day
    if not touched:
        return 0
    on_touched = F.col(DAY).isin([d for d in touched if d is not None])
    if None in touched:
        on_touched = on_touched | F.col(DAY).isNull()
    ids = changed.select(F.col("tweet_id").alias("_id"))
    stay = table.read(on_touched).join(ids, F.col("tweet_id") == F.col("_id"), "left_anti")
    new = landed.join(ids, F.col("tweet_id").eqNullSafe(F.col("_id")), "left_semi")
    return table.replace(days, stay.select(*COLUMNS).unionByName(new))
