"""Near copies by n-gram Jaccard similarity, with a token-group matrix.

Documents are sets of word n-grams. Min-hash keys bring similar sets together:
sets that agree in a key are compared with the key's first set, and those that
link form groups. For each group the matrix holds the union of its members'
tokens, as a row of bits. A set outside the group that shares a key with it can
link to a member only if nearly all its tokens are in the union; only groups
that pass this bound are opened and their members compared. Every comparison
that counts is exact, on the whole sets.

Equal sets are one set throughout, links never leave the executors, and a
key held by very many sets costs one comparison a set, not one a pair. Two sets
at the very threshold share no key with a probability below one in a billion;
the more similar they are, the smaller it gets.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.tables import stored
from marketlens.llm.text_hash import join, mix, windows, word_hashes
from marketlens.llm.tokens import spread
from marketlens.session import ship_package

#: Min-hashes joined to a key, and the chance of missing a pair at the threshold.
ROWS_PER_KEY, MISS = 5, 1e-9
#: 64-bit words of a row of the matrix, and sets of one key that are compared in one task.
WORDS, BLOCK_SETS = 32, 512
#: Up to this many ids (a few ten MB) are broadcast instead of shuffling the texts.
MAX_BROADCAST_IDS = 1_000_000
SKETCH = "doc_id long, n_shingles long, digest binary, keys array<long>"
SETS = "id long, size long, tokens binary, bits binary"


def shingle_sets(texts: list[str | None], length: int) -> list[np.ndarray]:
    """Sorted distinct hashes of the ``length``-word shingles of each text, A-Z
    lower-cased. A shorter text is one shingle; one without words has none."""
    words, begins = word_hashes(texts, lower=True)
    hashes, out = windows(words, length), []
    for a, b in zip(begins[:-1].tolist(), begins[1:].tolist()):
        if b - a >= length:
            out.append(np.unique(hashes[a:b - length + 1]))
        else:
            whole = words[a:b][:1]
            for k in range(a + 1, b):
                whole = join(whole, words[k:k + 1])
            out.append(mix(whole + np.uint64(b - a)))
    return out


class KeyMaker:
    """Min-hash keys of token sets."""

    def __init__(self, percent: int):
        chance = (percent / 100) ** ROWS_PER_KEY
        self.n_keys = math.ceil(math.log(MISS) / math.log(1 - chance))
        seeds = mix(np.arange(1, 2 * self.n_keys * ROWS_PER_KEY + 1, dtype=np.uint64)).astype(np.uint32)
        self._flip, self._times = seeds[::2, None], seeds[1::2, None] | np.uint32(1)

    def keys(self, tokens: np.ndarray) -> np.ndarray:
        short, least = tokens.astype(np.uint32), None
        for k in range(0, len(short), 4096):  # bounded memory for very long texts
            part = ((short[None, k:k + 4096] ^ self._flip) * self._times).min(axis=1)
            least = part if least is None else np.minimum(least, part)
        key = np.arange(self.n_keys, dtype=np.uint64)
        for column in least.reshape(self.n_keys, ROWS_PER_KEY).T:
            key = mix(key ^ column) + key
        return key.view(np.int64)


def token_bits(tokens: np.ndarray) -> np.ndarray:
    flags = np.zeros(64 * WORDS, dtype=bool)
    flags[(tokens >> np.uint64(40)) % np.uint64(64 * WORDS)] = True
    return np.packbits(flags)


def sketches(documents: DataFrame, length: int, percent: int) -> DataFrame:
    """doc_id, n_shingles, digest of the set (null if empty) and its keys."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        maker = KeyMaker(percent)
        for batch in batches:
            for k in range(0, batch.num_rows, 256):
                part = batch.slice(k, 256)
                sets = shingle_sets(part["text"].to_pylist(), length)
                yield pa.record_batch({
                    "doc_id": part["doc_id"], "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "digest": pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None
                                        for s in sets], pa.binary()),
                    "keys": pa.array([maker.keys(s) if len(s) else [] for s in sets], pa.list_(pa.int64()))})
    return documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, SKETCH)


def token_sets(documents: DataFrame, ids: DataFrame, length: int) -> DataFrame:
    """Whole token sets of the documents listed in ``ids``, and their matrix bits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 256):
                part = batch.slice(k, 256)
                sets = shingle_sets(part["text"].to_pylist(), length)
                yield pa.record_batch([part["id"], pa.array([len(s) for s in sets], pa.int64()),
                                       pa.array([s.tobytes() for s in sets], pa.binary()),
                                       pa.array([token_bits(s).tobytes() for s in sets], pa.binary())],
                                      names=["id", "size", "tokens", "bits"])
    wanted = F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids
    return (documents.selectExpr("cast(doc_id as long) id", "text").join(wanted, "id", "left_semi")
            .mapInArrow(run, SETS))


def linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (id, other) whose exact similarity reaches ``percent``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, two in zip(batch["one"], batch["two"]):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (one, two))
                both = np.concatenate((a, b))
                both.sort(kind="stable")  # two sorted runs are merged
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["id", "other"]).filter(pa.array(keep, pa.bool_()))
    sized = F.col("size") * 100 >= F.col("_size") * percent
    tokens = sets.select("id", "size", F.col("tokens").alias("one"))
    others = sets.select(F.col("id").alias("other"), F.col("size").alias("_size"), F.col("tokens").alias("two"))
    return (pairs.join(tokens, "id").join(others, "other")
            .where(sized & (F.col("_size") * 100 >= F.col("size") * percent))
            .select("id", "other", "one", "two").mapInArrow(run, "id long, other long"))


def components(links: DataFrame) -> DataFrame:
    """(id, component) of every linked id: the smallest id it is connected with.

    Each round takes the least label among neighbours, then that label's own
    label, so distances halve. Rounds end when no label moves."""
    edges = stored(links.select("id", "other").union(links.select("other", "id")).distinct(), "links")
    labels = stored(edges.groupBy("id").agg(F.min("other").alias("_n")).select(
        "id", F.least("id", "_n").alias("component")), "labels")
    while True:
        near = (edges.join(labels.select(F.col("id").alias("other"), F.col("component").alias("_c")), "other")
                .groupBy("id").agg(F.min("_c").alias("_c")))
        lower = labels.join(near, "id").select("id", F.col("component").alias("_old"),
                                               F.least("component", "_c").alias("component"))
        jump = labels.select(F.col("id").alias("component"), F.col("component").alias("_next"))
        moved = stored(lower.join(jump, "component", "left").select(
            "id", "_old", F.least("component", "_next").alias("component")), "labels")
        labels = moved.select("id", "component")
        if moved.where("component <> _old").isEmpty():
            return labels


def _apart(ones: np.ndarray, least: np.ndarray, most: np.ndarray) -> np.ndarray:
    """At least how many tokens a set and a member of a group don't share: bits of the set
    outside the group's union, and bits that all members have and the set hasn't."""
    return (np.bitwise_count(ones & ~most).sum(axis=-1, dtype=np.int64)
            + np.bitwise_count(least & ~ones).sum(axis=-1, dtype=np.int64))


def open_groups(ids: np.ndarray, family: np.ndarray, size: np.ndarray, bits: np.ndarray, side: np.ndarray,
                percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of sets of different families that may link, by the token-group matrix.

    Sets of ``side`` 0 are compared with groups of those of side 1. Two sets of a
    and b tokens link only if at most (100 - percent) / (100 + percent) * (a + b)
    tokens are in one of them alone. A set opens a family, and then a member, only if
    the bits allow for that; bits never count more tokens than there are.
    """
    held = np.flatnonzero(side == 1)
    held = held[np.argsort(family[held], kind="stable")]
    names, begin, count = np.unique(family[held], return_index=True, return_counts=True)
    union, common = np.bitwise_or.reduceat(bits[held], begin), np.bitwise_and.reduceat(bits[held], begin)
    top, found = np.maximum.reduceat(size[held], begin), []
    asking = np.flatnonzero(side == 0)
    for k in range(0, len(asking), 64):
        q = asking[k:k + 64]
        apart = _apart(bits[q][:, None], common[None], union[None])
        may = (100 + percent) * apart <= (100 - percent) * (size[q][:, None] + top[None])
        row, group = np.nonzero(may & (family[q][:, None] != names[None]))
        one, other = np.repeat(q[row], count[group]), held[spread(begin[group], count[group])]
        close = (100 + percent) * _apart(bits[one], bits[other], bits[other]) <= (100 - percent) * (
            size[one] + size[other])
        found.append(np.stack((ids[one[close]], ids[other[close]])))
    return tuple(np.concatenate(found, axis=1))


def candidates(members: DataFrame, percent: int) -> DataFrame:
    """Pairs (id, other) of sets that share a key, may link and are of different families.

    ``members``: key, n (sets with that key), id, family, size, bits. Sets of a common
    key are dealt out in blocks, and each two blocks are compared in a task of their own.
    """
    def compare(table: pa.Table) -> pa.Table:
        ids, family, size, block, one, two = (
            table[c].to_numpy() for c in ("id", "family", "size", "block", "one", "two"))
        bits = np.frombuffer(b"".join(table["bits"].to_pylist()), np.uint64).reshape(len(ids), WORDS)
        if one[0] == two[0]:  # a block with itself
            ids, family, size, bits = (np.concatenate((x, x)) for x in (ids, family, size, bits))
            side = np.repeat([0, 1], len(block))
        else:
            side = (block == two[0]).astype(np.int64)
        if not (side == 0).any() or not (side == 1).any():
            return pa.table({"id": pa.array([], pa.int64()), "other": pa.array([], pa.int64())})
        pairs = open_groups(ids, family, size, bits, side, percent)
        return pa.table({"id": np.minimum(*pairs), "other": np.maximum(*pairs)})

    blocks = F.ceil(F.col("n") / BLOCK_SETS).cast("int")
    dealt = members.withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int")).withColumn(
        "_with", F.explode(F.sequence(F.lit(0), blocks - 1))).select(
        "key", "id", "family", "size", "bits", "block",
        F.least("block", "_with").alias("one"), F.greatest("block", "_with").alias("two"))
    return dealt.groupBy("key", "one", "two").applyInArrow(compare, "id long, other long").distinct()


def similar_documents(documents: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``documents``: doc_id, n_shingles and component_id, the
    smallest doc_id reachable through links of at least ``percent`` similarity.

    Null texts and texts without words have no shingles and link with nothing.
    Repeated rows are equal sets. Rows without doc_id get no component.
    """
    ship_package(documents.sparkSession)
    sketch = stored(sketches(documents, length, percent), "shingle-sketches")
    copies = sketch.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("id"))
    firsts = copies.join(sketch.withColumnRenamed("doc_id", "id"), ["digest", "id"]).dropDuplicates(["id"])
    keyed = firsts.select("id", F.explode("keys").alias("key"))
    leaders = keyed.groupBy("key").agg(F.min("id").alias("leader"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    shared = stored(keyed.join(leaders.drop("_n"), "key"), "shared-keys")
    sets = stored(token_sets(documents, shared.select("id").distinct(), length).dropDuplicates(["id"]), "token-sets")

    near = shared.where("id <> leader").select("id", F.col("leader").alias("other")).distinct()
    families = components(linked(near, sets, percent))
    member = F.coalesce("component", "id")
    placed = shared.select("key", "id").join(families, "id", "left").select("key", "id", member.alias("family"))
    mixed = placed.groupBy("key").agg(F.min("family").alias("_a"), F.max("family").alias("_b"),
                                        F.count(F.lit(1)).alias("n")).where("_a <> _b")
    members = placed.join(mixed.select("key", "n"), "key").join(sets.drop("tokens"), "id")
    late = linked(candidates(members, percent), sets, percent)
    # Links between families join whole families.
    names = families.withColumnsRenamed({"id": "_id", "component": "_family"})
    between = late
    for c in ("id", "other"):
        between = between.join(names, F.col(c) == F.col("_id"), "left").withColumn(
            c, F.coalesce("_family", c)).drop("_id", "_family")
    merged = components(between).withColumnsRenamed({"id": "_family", "component": "_merged"})
    groups = copies.join(families, "id", "left").withColumn("_family", member).join(
        merged, "_family", "left").select("digest", F.coalesce("_merged", "_family").alias("_group"))
    return sketch.join(groups, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("_group", "doc_id").alias("component_id"))
