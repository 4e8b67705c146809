"""Near-duplicate documents by SetSketch registers.

A document is the set of its runs of five words.  A sketch holds, for each of
some 250 hash functions, the smallest value over the set, rounded down on an
exponential scale.  Equal registers are as likely as the sets are similar.

1. Documents with equal sets form a class; only its smallest id goes on.
2. Registers are grouped into bands.  Documents that agree in a whole band are
   connected, and the connected clusters are looked at one by one.
3. Within a cluster the similarity of a pair is estimated from all registers by
   maximum likelihood; pairs that may pass are confirmed on their full sets.
4. Confirmed links are joined into components; the smallest id of each stays.

A pair exactly at the threshold escapes step 2 with a chance below 1 in 100,000.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tramo.llm.common import documents, saved, text_or_empty
from tramo.llm.components import components
from tramo.llm.hashing import mixed, run_hashes, word_hashes

SHINGLE_WORDS = 5
REGISTERS = 256
#: Ratio between neighbouring register values; near 1, so that few unequal minima meet.
BASE = 1.001
#: Chance that a pair at the threshold shares no band.
MISSED = 1e-5
#: The likelihood filter keeps pairs estimated this far below the threshold (5 standard errors).
MARGIN = 0.12
#: Documents compared by one task.  A larger cluster is compared in tiles of two blocks.
TILE_DOCUMENTS = 3000

_RANDOM = np.random.default_rng(20240229)
_LOW, _HIGH = _RANDOM.integers(1, 2**32, (2, REGISTERS), np.uint32) | np.uint32(1)
_BAND_FACTORS = _RANDOM.integers(1, 2**63, REGISTERS, np.uint64) | np.uint64(1)


@dataclass(frozen=True)
class Bands:
    """How registers are grouped: the longest bands that still catch the threshold."""

    rows: int
    count: int

    @classmethod
    def for_threshold(cls, threshold: float) -> Bands:
        rows = max(r for r in range(1, 17) if r == 1 or (1 - threshold**r) ** (REGISTERS // r) < MISSED)
        return cls(rows, REGISTERS // rows)


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the runs of five words; A-Z count as a-z.

    A shorter text is one run; a text without words has none.
    """
    words = word_hashes((text or "").encode().lower().split())
    if 0 < len(words) < SHINGLE_WORDS:
        return run_hashes(words, len(words), seed=len(words))
    return np.unique(run_hashes(words, SHINGLE_WORDS))


def sketch(runs: np.ndarray) -> np.ndarray:
    """Registers of a non-empty set.  Sketches of two sets merge by their maximum."""
    low, high = runs.astype(np.uint32), (runs >> np.uint64(32)).astype(np.uint32)
    least = np.full(REGISTERS, 2**32 - 1, np.uint32)
    for at in range(0, len(runs), 1024):  # bounds the memory for very long texts
        part = low[at : at + 1024, None] * _LOW + high[at : at + 1024, None] * _HIGH
        np.minimum(least, part.min(axis=0), out=least)
    exponential = -np.log1p(-(least + 0.5) / 2.0**32)
    return np.clip(1 - np.log(exponential) / np.log(BASE), 0, 65534).astype(np.uint16)


def _signatures(docs: DataFrame, bands: Bands) -> DataFrame:
    """doc_id, n_shingles, a digest of the whole set and one hash per band."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used = bands.rows * bands.count
        band_seed = np.arange(bands.count, dtype=np.uint64) << np.uint64(40)
        for batch in batches:
            sizes, digests, keys = [], [], []
            for text in batch.column(1).to_pylist():
                runs = shingles(text)
                sizes.append(len(runs))
                digests.append(xxh3_128_digest(runs.tobytes()))
                if len(runs):
                    weighted = sketch(runs)[:used] * _BAND_FACTORS[:used]
                    keys.append(mixed(weighted.reshape(bands.count, bands.rows).sum(axis=1) + band_seed).view(np.int64))
                else:
                    keys.append([])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "digest", "bands"],
            )

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        sign, f"doc_id {key}, n_shingles long, digest binary, bands array<long>"
    )


def _may_be_similar(own: np.ndarray, own_size: int, others: np.ndarray, sizes: np.ndarray, least: float) -> np.ndarray:
    """Whether the most likely similarity is at least ``least``, given both set sizes.

    The likelihood of how many registers are larger, smaller and equal has one
    peak; its slope at ``least`` tells on which side the peak lies.
    """
    larger = (own > others).sum(axis=1)
    smaller = (own < others).sum(axis=1)
    equal = others.shape[1] - larger - smaller
    share = own_size / (own_size + sizes)
    only_own, only_other = share - (1 - share) * least, (1 - share) - share * least
    possible = (only_own > 0) & (only_other > 0)  # else the sizes differ too much
    slope = equal / least - larger * (1 - share) / np.where(possible, only_own, 1) - smaller * share / np.where(possible, only_other, 1)
    return possible & (slope >= 0)


def linked(texts: list[str], threshold: float) -> np.ndarray:
    """For each text, the first text that it is connected with by confirmed links."""
    percent = round(threshold * 100)
    sets = [shingles(t) for t in texts]
    sizes = np.array([len(s) for s in sets])
    registers = np.stack([sketch(s) for s in sets])
    starts = np.r_[0, np.cumsum(sizes)]
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    group = np.arange(len(texts))
    present = np.zeros(codes.max() + 1, bool)
    for i in range(len(texts) - 1):
        other = i + 1 + np.flatnonzero(group[i + 1 :] != group[i])
        other = other[_may_be_similar(registers[i], sizes[i], registers[other], sizes[other], threshold - MARGIN)]
        if not len(other):
            continue
        present[codes[starts[i] : starts[i + 1]]] = True
        shared = np.array([np.count_nonzero(present[codes[starts[j] : starts[j + 1]]]) for j in other])
        present[codes[starts[i] : starts[i + 1]]] = False
        union = sizes[i] + sizes[other] - shared
        for j in other[100 * shared >= percent * union]:
            if group[j] != group[i]:
                first, last = sorted((group[i], group[j]))
                group[group == last] = first
    return group


def _links(clustered: DataFrame, threshold: float) -> DataFrame:
    """Confirmed links (high, low) within clusters: enough to connect what belongs together.

    ``clustered`` has doc_id, text, cluster and cluster_size.
    """

    def compare(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        ids = tile.column("doc_id").to_numpy()
        first = ids[linked(tile.column("text").to_pylist(), threshold)]
        joined = first != ids
        return pa.table({"high": ids[joined], "low": first[joined]})

    # A cluster of k blocks needs each pair of blocks once; a small one is a single tile.
    blocks = F.when(F.col("cluster_size") <= TILE_DOCUMENTS, 1).otherwise(
        F.ceil(F.col("cluster_size") / (TILE_DOCUMENTS // 2)).cast("int")
    )
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: (F.col("blocks") == 1) | (b != F.col("block")))
    tiles = (
        clustered.withColumn("blocks", blocks)
        .withColumn("block", block)
        .withColumn("other", F.explode(others))
        .select("doc_id", "text", "cluster", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))
    )
    return tiles.groupBy("cluster", "first", "second").applyInArrow(compare, "high long, low long")


def group_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """doc_id, n_shingles and component_id of every row.

    ``component_id`` is the smallest id that can be reached over links; a
    document without words is linked with nothing.  Rows that share an id are one
    document.  ``doc_id`` must be a long; rows with a null id get a null component.
    Other columns are ignored.
    """
    bands = Bands.for_threshold(threshold)
    signed = saved(_signatures(docs, bands), "signatures")
    with_words = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = saved(with_words.groupBy("digest").agg(F.min("doc_id").alias("class_id")), "classes")
    members = with_words.join(classes, "digest").select("doc_id", "class_id", "bands")
    keys = members.where("doc_id = class_id").select("doc_id", F.explode("bands").alias("band"))
    # Every document of a band is connected with the band's smallest id.
    shared = keys.groupBy("band").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("most")).where("low < most")
    near = keys.join(shared, "band").where("doc_id > low").select(F.col("doc_id").alias("high"), "low")
    clusters = saved(components(near), "clusters")
    sizes = clusters.groupBy("component").agg(F.count("*").alias("cluster_size"))
    clustered = (
        docs.select("doc_id", "text")
        .join(clusters.join(sizes, "component").hint("merge"), F.col("doc_id") == F.col("node"))
        .select("doc_id", "text", F.col("component").alias("cluster"), "cluster_size")
    )
    found = components(_links(clustered, threshold))
    class_component = classes.join(found, F.col("class_id") == F.col("node"), "left").select(
        "digest", F.coalesce("component", "class_id").alias("component_id")
    )
    return signed.join(class_component, "digest", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
    )


#: Keys from here on stand for further texts of an id; ids are expected below.
OTHER_TEXTS = 2**62


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The documents without those that are near copies of one with a smaller id.

    Rows without an id or without words stay.  Of rows that share an id but not the
    text, each is judged by its own text; all but one count as having a large id.
    """
    text_hash = F.xxhash64(text_or_empty("doc.text"))
    rows = docs.select(F.struct("*").alias("doc"), "doc_id")
    texts = rows.groupBy("doc_id").agg(F.min(text_hash).alias("one_text"), F.max(text_hash).alias("other_text"))
    several = saved(texts.where("doc_id IS NOT NULL AND one_text <> other_text").select("doc_id", "one_text"), "shared-ids")
    key = F.col("doc_id")
    if several.head(1):
        rows = rows.join(several, "doc_id", "left")
        other = F.lit(OTHER_TEXTS).bitwiseOR(F.shiftrightunsigned(F.xxhash64("doc_id", text_hash), 2))
        key = F.when(F.col("one_text") != text_hash, other).otherwise(key)
    keyed = rows.select("doc", key.alias("key"))
    groups = group_near_duplicates(keyed.select(F.col("key").alias("doc_id"), "doc.text"), threshold)
    copies = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("key")).distinct()
    return keyed.join(copies.hint("merge"), "key", "left_anti").select("doc.*")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents of which 85 % or more of all runs of five words are shared.

    Columns: doc_id, n_shingles, component_id, kept.
    """
    groups = group_near_duplicates(documents(spark, data_dir), threshold=0.85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
