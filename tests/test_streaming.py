"""Streaming jobs across stops and restarts equal their batch counterparts."""

import glob
import os
import shutil
from collections import Counter

from marketlens.operators.scoring import model_labels
from marketlens.plans import posts as Q
from marketlens.plans import streams
from marketlens.streaming import scoring as SS


def _land_in_chunks(spark, df, folder, order_col, n_chunks):
    """Write ``df`` as n_chunks files in ``order_col`` order, returning their paths."""
    rows = df.orderBy(order_col).collect()
    size = max(1, (len(rows) + n_chunks - 1) // n_chunks)
    paths = []
    for i in range(0, len(rows), size):
        path = f"{folder}/chunk-{i // size:04d}"
        spark.createDataFrame(rows[i:i + size], df.schema).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _land(src_dir, target, stamp):
    """Copy a chunk's file into the landing folder, stamped ``stamp`` seconds
    after the first: file streams take files in modification-time order."""
    for f in glob.glob(f"{src_dir}/*.parquet"):
        shutil.copy(f, target)
        os.utime(target, (1_700_000_000 + stamp, 1_700_000_000 + stamp))


def _without_id(rows):
    return Counter(tuple(v for k, v in r.asDict().items() if k != "id") for r in rows)


def test_scoring_stream_with_restart_scores_each_row_once(spark, odd, tmp_path):
    raw = spark.read.parquet(f"{odd}/raw_posts.parquet")
    labels = model_labels(spark.read.parquet(f"{odd}/model_classes.parquet"), "post-sentiment-base")
    landing = tmp_path / "landing"
    chunks = _land_in_chunks(spark, raw, str(tmp_path / "staging"), "id", 4)
    landing.mkdir()
    out, ck = str(tmp_path / "scored"), str(tmp_path / "ck")
    for i, c in enumerate(chunks):
        _land(c, landing / f"part-{i}.parquet", i)
        q = SS.start_scoring(spark, str(landing), out, ck, labels, max_files_per_trigger=1)
        q.awaitTermination()
    q = SS.start_scoring(spark, str(landing), out, ck, labels)
    q.awaitTermination()
    got = SS.read_scored(spark, out).collect()
    want = Q.post_sentiment(spark, odd).collect()
    assert sorted(r.raw_id for r in got) == sorted(r.id for r in want)
    assert {r.raw_id: r.polarity for r in got} == {r.id: r.polarity for r in want}


def test_registered_scoring_stream(spark, sf001):
    got = streams.incremental_scoring(spark, sf001)
    assert got.columns == SS.SCORED_STREAM_COLUMNS
    assert got.count() == spark.read.parquet(f"{sf001}/raw_posts.parquet").count()


def test_registered_streams_match_reference_sql(spark, sf001, duck001):
    from marketlens.plans import streams_sql as S
    from tests.oracle import assert_same_rows
    assert_same_rows(streams.incremental_ingest(spark, sf001), duck001, S.INCREMENTAL_INGEST_SQL)
    assert_same_rows(streams.incremental_scoring(spark, sf001), duck001, S.INCREMENTAL_SCORING_SQL)


def test_streams_read_tables_stored_as_folders(spark, odd, tmp_path):
    for name in ("search_responses", "raw_posts", "model_classes"):
        spark.read.parquet(f"{odd}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for run in (streams.incremental_scoring, streams.incremental_ingest):
        got = _without_id(run(spark, str(tmp_path)).collect())
        assert got and got == _without_id(run(spark, odd).collect())
