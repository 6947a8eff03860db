"""Sharding through fixed virtual slots.

Documents hash into thousands of slots that never change. A small versioned
map assigns slots to shards by their bytes; growing or rebalancing edits the
map and moves whole slots, leaving all others where they are.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


N_SLOTS = 8192
#: Bytes that a document takes besides its text.
ROW_BYTES = 16
MAP_SCHEMA = "version int, vslot int, shard int, bytes long, rows long, first long"


def slot_of(doc_id: Column, n_slots: int = N_SLOTS) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(n_slots)).cast("int")


def document_bytes(text: Column) -> Column:
    """UTF-8 bytes of the text (0 for null) plus a fixed ``ROW_BYTES``."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long")


def slot_sizes(documents: DataFrame, n_slots: int = N_SLOTS) -> list[tuple[int, int, int]]:
    """(slot, bytes, rows) of the slots in use: at most ``n_slots`` rows."""
    sizes = documents.groupBy(slot_of(F.col("doc_id"), n_slots).alias("vslot")).agg(
        F.sum(document_bytes(F.col("text"))).alias("bytes"), F.count(F.lit(1)).alias("rows"))
    return [(r["vslot"], r["bytes"], r["rows"]) for r in sizes.collect()]


def assign_slots(sizes: list[tuple[int, int, int]], n_shards: int,
                 current: dict[int, int] | None = None, tolerance: float = 0.01) -> dict[int, int]:
    """Slot to shard, balanced by bytes.

    Without ``current``, largest slots go first, each to the lightest shard.
    With it, only as many slots move, from the heaviest shard to the lightest,
    as it takes to bring the shards within ``tolerance`` of the mean.
    """
    size = {slot: n for slot, n, _ in sizes}
    if current is None:
        heap, out = [(0, k) for k in range(n_shards)], {}
        for slot in sorted(size, key=lambda s: (-size[s], s)):
            load, shard = heapq.heappop(heap)
            out[slot] = shard
            heapq.heappush(heap, (load + size[slot], shard))
        return out
    out = {s: k if (k := current.get(s, s % n_shards)) < n_shards else s % n_shards for s in size}
    load = [0] * n_shards
    held: list[list[int]] = [[] for _ in load]
    for slot, shard in out.items():
        load[shard] += size[slot]
        held[shard].append(slot)
    mean = sum(load) / n_shards
    for _ in size:
        high, low = max(range(n_shards), key=load.__getitem__), min(range(n_shards), key=load.__getitem__)
        gap = load[high] - load[low]
        movable = [s for s in held[high] if 0 < size[s] < gap]
        if gap <= 2 * tolerance * mean or not movable:
            break
        slot = min(movable, key=lambda s: (abs(gap / 2 - size[s]), s))
        held[high].remove(slot)
        held[low].append(slot)
        load[high] -= size[slot]
        load[low] += size[slot]
        out[slot] = low
    return out


def slot_map(spark: SparkSession, sizes: list[tuple[int, int, int]], shards: dict[int, int],
             version: int = 1) -> DataFrame:
    """The map as a table: version, vslot, shard, bytes, rows, and first, the
    number of rows that the shard's lower slots hold."""
    rows, before = [], {}
    for slot, n_bytes, n_rows in sorted(sizes):
        shard = shards[slot]
        rows.append((version, slot, shard, n_bytes, n_rows, before.get(shard, 0)))
        before[shard] = before.get(shard, 0) + n_rows
    return spark.createDataFrame(rows, MAP_SCHEMA)


def rebalance(spark: SparkSession, old_map: DataFrame, documents: DataFrame, n_shards: int,
              n_slots: int = N_SLOTS) -> DataFrame:
    """The next version of a stored map for the documents as they are now."""
    old = old_map.select("version", "vslot", "shard").collect()
    sizes = slot_sizes(documents, n_slots)
    moved = assign_slots(sizes, n_shards, {r["vslot"]: r["shard"] for r in old})
    return slot_map(spark, sizes, moved, max((r["version"] for r in old), default=0) + 1)


def write_shards(documents: DataFrame, slots: DataFrame, path: str, n_slots: int = N_SLOTS) -> None:
    """Write ``documents`` to ``path``/shard=N, in slot and doc_id order. Any
    slot can spread over several tasks, so none has to hold a whole shard."""
    placed = (documents.drop("shard", "vslot").withColumn("vslot", slot_of(F.col("doc_id"), n_slots))
              .join(F.broadcast(slots.select("vslot", "shard")), "vslot"))
    (placed.repartitionByRange("shard", "vslot", "doc_id").sortWithinPartitions("shard", "vslot", "doc_id")
     .write.partitionBy("shard").parquet(path))


def positions(rows: DataFrame, slots: DataFrame) -> DataFrame:
    """Add ``slot``: the row's place in its shard, without gaps from 0, in the
    order of the shard's files. Pass narrow rows: each virtual slot is sorted by itself."""
    local = Window.partitionBy("vslot").orderBy("doc_id")
    return (rows.withColumn("_nth", F.row_number().over(local) - 1)
            .join(F.broadcast(slots.select("vslot", "first")), "vslot")
            .withColumn("slot", F.col("first") + F.col("_nth")).drop("_nth", "first"))


def shard_documents(documents: DataFrame, n_shards: int, path: str, n_slots: int = N_SLOTS) -> DataFrame:
    """Write documents into ``n_shards`` shards under ``path``/data and the slot
    map under ``path``/slots; returns the map.

    Null texts count as empty; repeated rows stay together; an empty table
    gives an empty map and no shard.
    """
    spark = documents.sparkSession
    sizes = slot_sizes(documents, n_slots)
    slots = slot_map(spark, sizes, assign_slots(sizes, n_shards))
    slots.write.parquet(f"{path}/slots")
    slots = spark.read.schema(slots.schema).parquet(f"{path}/slots")
    write_shards(documents, slots, f"{path}/data", n_slots)
    return slots
