"""Consecutive ranks and surrogate ids in a global order, without a window
over all rows in one partition.

Rows are range-partitioned on the order key into blocks, the block
assignment is checkpointed to shared storage so that every later use sees the
same blocks, each block computes a running sum locally, and the block totals
(one row per block, bounded by the block count) give each block its start.
The order key must be unique per row; a hot value of a leading column is split
across blocks by the later columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import work_dir



def _in_blocks(df: DataFrame, order: list[Column], n_blocks: int | None) -> DataFrame:
    """Rows range-partitioned on ``order``. Unless their number is given, there are up to
    spark.sql.shuffle.partitions blocks, and Spark merges them where rows are few."""
    return df.repartitionByRange(*([] if n_blocks is None else [n_blocks]), *order)


def exclusive_prefix_sum(df: DataFrame, order: list[Column], size: Column | None = None,
                         out: str = "offset", n_blocks: int | None = None) -> DataFrame:
    """Add ``out``: the sum of ``size`` (1 per row when None) over all rows
    before this one in ``order``. Keep ``df`` narrow; it is checkpointed."""
    work_dir(df.sparkSession)  # makes sure a checkpoint folder is set
    size = F.lit(1).cast("long") if size is None else size.cast("long")
    sized = df.withColumn("_size", F.coalesce(size, F.lit(0).cast("long")))
    ranged = _in_blocks(sized, order, n_blocks).withColumn("_block", F.spark_partition_id())
    ranged = ranged.checkpoint(eager=True)
    before = Window.unboundedPreceding
    local_w = Window.partitionBy("_block").orderBy(*order).rowsBetween(before, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum("_size").over(local_w), F.lit(0).cast("long")))
    totals = ranged.groupBy("_block").agg(F.sum("_size").alias("_total"))
    # One row per block, at most spark.sql.shuffle.partitions rows: a
    # single-partition window and a broadcast are bounded by construction.
    start_w = Window.orderBy("_block").rowsBetween(before, -1)
    starts = totals.select("_block", F.coalesce(F.sum("_total").over(start_w),
                                                F.lit(0).cast("long")).alias("_start"))
    return (local.join(F.broadcast(starts), "_block")
            .withColumn(out, F.col("_start") + F.col("_local"))
            .drop("_block", "_size", "_local", "_start"))


def with_rank(df: DataFrame, order: list[Column], out: str = "rank",
              n_blocks: int | None = None) -> DataFrame:
    """Add a 1-based rank in ``order`` (a unique key), consecutive over all rows.
    Keep ``df`` narrow, as it is checkpointed: rank keys and join the ranks.

    One range shuffle: inside each sorted range partition the row's position
    is monotonically_increasing_id() minus the partition's offset, so no
    window and no second shuffle is needed. The positions are checkpointed,
    then each block adds the count of all earlier blocks (one row per block,
    broadcast). The result keeps the range partitioning and sort order.
    """
    work_dir(df.sparkSession)  # makes sure a checkpoint folder is set
    block = F.spark_partition_id()
    ranged = (_in_blocks(df, order, n_blocks).sortWithinPartitions(*order)
              .withColumn("_block", block)
              .withColumn("_local", F.monotonically_increasing_id()
                          - F.shiftleft(F.col("_block").cast("long"), 33)))
    ranged = ranged.checkpoint(eager=True)
    totals = ranged.groupBy("_block").agg(F.count(F.lit(1)).alias("_total"))
    start_w = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("_block", F.coalesce(F.sum("_total").over(start_w),
                                                F.lit(0).cast("long")).alias("_start"))
    return (ranged.join(F.broadcast(starts), "_block")
            .withColumn(out, F.col("_start") + F.col("_local") + F.lit(1).cast("long"))
            .drop("_block", "_local", "_start"))


def stored_max_id(stored: DataFrame, col: str = "id") -> int:
    """Largest stored id, 0 for an empty table (one aggregate row to the driver)."""
    return stored.agg(F.coalesce(F.max(col), F.lit(0).cast("long")).alias("m")).collect()[0]["m"]


def page_offsets(pages: DataFrame, n_blocks: int | None = None) -> DataFrame:
    """Per usable page, the number of landed posts on all earlier pages in
    (request_id, page_no) order. Pages are bounded (one page holds at most its
    page size), so ranking pages rather than posts keeps the checkpoint small
    and the key unique."""
    sizes = pages.select("request_id", "page_no",
                         F.when(F.col("doc.data").isNotNull(), F.size("doc.data")).otherwise(0).alias("_n"))
    return exclusive_prefix_sum(sizes, [F.col("request_id"), F.col("page_no")],
                                F.col("_n"), "page_offset", n_blocks).drop("_n")


def with_page_offsets(pages: DataFrame, n_blocks: int | None = None) -> DataFrame:
    """Usable pages with ``page_offset``, joined on the page key so that the
    pages (already partitioned by it) are not shuffled again."""
    return pages.join(page_offsets(pages, n_blocks), ["request_id", "page_no"], "inner")
