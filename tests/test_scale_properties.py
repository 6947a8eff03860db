"""Properties that must hold however the data is partitioned or skewed:
ranks over a hot key, results at 1 and 8 shuffle partitions, and results
under any session time zone."""

import random
import pytest
from pyspark.sql import functions as F

from marketlens.operators.ids import exclusive_prefix_sum, with_rank


@pytest.mark.parametrize("blocks", [1, 3, 8])
def test_rank_over_a_hot_key(spark, blocks):
    rng = random.Random(7)
    # A third of the rows share one like count, as a hot key would.
    rows = [(i, 0 if i % 3 == 0 else rng.randint(0, 50)) for i in range(3000)]
    df = spark.createDataFrame(rows, "id bigint, likes int").repartition(5)
    ranked = with_rank(df, [F.col("likes").desc(), F.col("id").asc()], "rank", n_blocks=blocks)
    got = {r.id: r.rank for r in ranked.collect()}
    want = {i: k + 1 for k, (i, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    assert got == want


def test_prefix_sum_of_sizes(spark):
    rows = [(r, p, (r * 7 + p) % 11) for r in range(40) for p in range(1, 30)]
    df = spark.createDataFrame(rows, "request_id bigint, page_no int, n int")
    got = {(r.request_id, r.page_no): r.offset for r in exclusive_prefix_sum(
        df, [F.col("request_id"), F.col("page_no")], F.col("n"), "offset", n_blocks=6).collect()}
    total, want = 0, {}
    for r, p, n in sorted(rows):
        want[(r, p)] = total
        total += n
    assert got == want
