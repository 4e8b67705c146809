"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint has 64 bits, each the majority vote of the hashes of a document's
runs of three words, so alike documents differ in few bits.  Fingerprints within
a radius are linked:

1. Equal fingerprints form a class; only its smallest id goes on.
2. The bits are cut into one block more than the radius.  Two fingerprints within
   the radius agree in at least one block, so those that agree in a block form a
   shard.  A shard with too many is dealt again by its other bits; as few bits
   tell few fingerprints apart, each shard ends up small, however many copies a
   document has.
3. Each shard gets a BK-tree: children hang on edges named by their distance from
   the parent.  A search follows only edges within the radius of its own distance.
4. Links are joined into components, named by their smallest id.

The trees of all documents grow with the corpus, so none is sent to all
executors: it is built in the task that holds its shard's fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tramo.llm.common import documents, saved
from tramo.llm.components import components
from tramo.operators.udfs import ship_package

SHINGLE_WORDS = 3
HASH_SEED = 42
RADIUS = 2
#: Fingerprints that one tree holds at most.
SHARD_FINGERPRINTS = 2048
#: Searches that go down a tree together; bounds their memory.
SEARCHES = 2048


def fingerprint(text: str | None) -> int:
    """Majority of the hashes' bits over all runs of three words; A-Z count as a-z.

    Repeated runs count each time.  A shorter text is one run; without words the
    fingerprint is zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.r_[0, ends[:-1] + 1]
    ends = ends[min(SHINGLE_WORDS, len(words)) - 1 :]
    votes = np.zeros(64, np.int64)
    for at in range(0, len(ends), 65_536):  # bounds the memory for very long texts
        runs = zip(starts[at : at + 65_536].tolist(), ends[at : at + 65_536].tolist())
        hashes = np.array([xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in runs], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(ends), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id and fingerprint (as a signed long) of every row."""
    ship_package()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py()) for t in batch.column(1)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values)], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, "doc_id long, fingerprint long")


class BKForest:
    """One BK-tree for each shard, all built and searched together, level by level."""

    def __init__(self, shards: np.ndarray, values: np.ndarray):
        """``values`` are unsigned and differ within a shard."""
        self.values = values
        n = len(values)
        self.root = np.zeros(n, np.int64)
        self.parent = np.full(n, -1)
        self.edge = np.zeros(n, np.int64)
        waiting = np.arange(n)
        group = np.unique(shards, return_inverse=True)[1]
        while len(waiting):
            # The first of each group becomes a node, the others its descendants.
            _, first, which = np.unique(group, return_index=True, return_inverse=True)
            node = waiting[first][which]
            if len(waiting) == n:
                self.root[waiting] = node
            below = waiting != node
            waiting, node = waiting[below], node[below]
            self.parent[waiting] = node
            self.edge[waiting] = np.bitwise_count(values[waiting] ^ values[node])
            group = node * 65 + self.edge[waiting]
        # Children of a node stand together, in the order of their edges.
        self.place = self.parent * 65 + self.edge
        self.children = np.argsort(self.place, kind="stable")
        self.place = self.place[self.children]

    def pairs(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All pairs of values in the same tree within the radius, in both directions."""
        for at in range(0, len(self.values), SEARCHES):
            search = np.arange(at, min(at + SEARCHES, len(self.values)))
            node = self.root[search]
            while len(search):
                distance = np.bitwise_count(self.values[search] ^ self.values[node]).astype(np.int64)
                near = (distance <= radius) & (search != node)
                yield search[near], node[near]
                start = np.searchsorted(self.place, node * 65 + np.maximum(distance - radius, 0))
                count = np.searchsorted(self.place, node * 65 + np.minimum(distance + radius, 64), "right") - start
                offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                node = self.children[np.repeat(start, count) + offset]
                search = np.repeat(search, count)


def smallest_reachable(ids: np.ndarray, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each id, the smallest that pairs of positions connect it with."""
    order = np.argsort(ids)
    rank = np.empty(len(ids), np.int64)
    rank[order] = np.arange(len(ids))
    least = np.arange(len(ids))  # by rank; points to an equal or smaller rank
    for one, other in pairs:
        one, other = rank[one], rank[other]
        while True:
            a, b = least[one], least[other]
            apart = a != b
            if not apart.any():
                break
            one, other = one[apart], other[apart]
            np.minimum.at(least, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
            while (least[least] != least).any():
                least = least[least]
    return ids[order][least[rank]]


def _shards(classes: DataFrame, radius: int) -> DataFrame:
    """doc_id, fingerprint and shard, such that each pair within the radius shares a small shard."""
    parts = radius + 1
    waiting = classes.select("doc_id", "fingerprint", F.lit(0).cast("long").alias("shard"), F.lit(0).alias("dealing"))
    free, ready = [list(range(64))], []  # free bits of each way of dealing so far
    while True:
        fixed, rest = [], []
        for bits in free:
            for k in range(parts):
                block = bits[k * len(bits) // parts : (k + 1) * len(bits) // parts]
                fixed.append(sum(1 << bit for bit in block))
                rest.append([bit for bit in bits if bit not in block])
        free = rest
        masks = F.array(*[F.lit(int(np.uint64(mask).view(np.int64))) for mask in fixed])
        first = F.col("dealing") * parts
        dealt = (
            waiting.withColumn("dealing", F.explode(F.sequence(first, first + radius)))
            .withColumn("agreed", F.col("fingerprint").bitwiseAND(masks[F.col("dealing")]))
            .withColumn("shard", F.xxhash64("shard", "dealing", "agreed"))
            .drop("agreed")
        )
        dealt = saved(dealt, "dealt")
        sizes = dealt.groupBy("shard").agg(F.count("*").alias("n")).where("n > 1")
        if 2 ** max(map(len, free)) <= SHARD_FINGERPRINTS or not sizes.where(F.col("n") > SHARD_FINGERPRINTS).head(1):
            ready.append(dealt.join(sizes, "shard"))
            return reduce(DataFrame.union, [r.select("doc_id", "fingerprint", "shard") for r in ready])
        ready.append(dealt.join(sizes.where(F.col("n") <= SHARD_FINGERPRINTS), "shard"))
        waiting = dealt.join(sizes.where(F.col("n") > SHARD_FINGERPRINTS), "shard").select(*dealt.columns)


def group_by_fingerprint(docs: DataFrame, radius: int = RADIUS) -> DataFrame:
    """doc_id, fingerprint (signed long) and component_id of every row.

    ``component_id`` is the smallest id that can be reached over fingerprints
    that differ in at most ``radius`` bits (10 at most).  Null and empty texts have the
    fingerprint zero and are linked like any other.  Rows without an id link
    nothing and have no component.  ``doc_id`` must be a whole number; other
    columns are ignored.
    """
    signed = saved(fingerprints(docs), "fingerprints")
    classes = saved(
        signed.where("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "classes"
    )

    def search(task: pa.Table) -> pa.Table:
        ids, values, shards = (task.column(c).to_numpy() for c in ("doc_id", "fingerprint", "shard"))
        least = smallest_reachable(ids, BKForest(shards, values.view(np.uint64)).pairs(radius))
        linked = least < ids
        return pa.table({"high": ids[linked], "low": least[linked]})

    ship_package()
    shards = _shards(classes, radius)
    # Several small shards go to one task together; a tree never leaves its shard.
    tasks = max(1, classes.count() * (radius + 1) // (32 * SHARD_FINGERPRINTS))
    links = (
        shards.withColumn("task", F.pmod("shard", F.lit(tasks))).groupBy("task").applyInArrow(search, "high long, low long")
    )
    found = components(links)
    named = classes.join(found, F.col("doc_id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "doc_id").alias("component_id")
    )
    return signed.join(named, "fingerprint", "left").select(
        "doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")
    )


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents by fingerprint: doc_id, fingerprint (16 hex digits), component_id."""
    return group_by_fingerprint(documents(spark, data_dir)).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
