"""Remove passages that an earlier document already has, word by word.

A window is a run of consecutive words.  Every word that lies in a window which
also starts in a document with a smaller id is removed; windows are judged on the
texts as they came in.

Windows are compared through hashes that travel in compact blocks, never as rows.
Documents are dealt into groups and windows into buckets:

1. For each different window, however often it occurs there, a group sends 4 bytes
   to the window's bucket, which answers one bit: may another group have it, too?
2. For those windows alone, the group sends the full hash and the smallest id it
   has for it.  The answer is again one bit: does another group have a smaller id?
3. The group removes the words.

A group finds out which bit belongs to which window by hashing its texts again.
Full hashes have 128 bits: among 10^14 different windows, the chance that any two
are taken for one is below 1 in 10^10.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tramo.llm.common import documents, text_or_empty
from tramo.llm.hashing import run_hashes, wide_word_hashes
from tramo.operators.udfs import ship_package

WINDOW_WORDS = 13
#: Windows that one group sends to one bucket, on average.  Groups and buckets grow
#: with the square root of the corpus: some 300,000 windows each at 1 GB, 5 million at 200 GB.
BLOCK_WINDOWS = 1024
#: Characters per word, to estimate the number of windows.
WORD_CHARACTERS = 6
_NO_ID = np.int64(2**63 - 1)


def _changes(*sorted_columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it; the first one does."""
    new = np.zeros(len(sorted_columns[0]), bool)
    new[:1] = True
    for column in sorted_columns:
        new[1:] |= column[1:] != column[:-1]
    return new


class _Group:
    """The windows of a group's documents, in an order that every pass reproduces."""

    def __init__(self, table: pa.Table, buckets: int, window: int) -> None:
        self.table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.words = [t.encode().split() for t in self.table.column("text").to_pylist()]
        self.number = table.column("group")[0].as_py()
        hashes = [wide_word_hashes(w) for w in self.words]
        self.counts = np.array([max(len(w) - window + 1, 0) for w in self.words])
        # Both halves of a window's hash; the second one also chooses the bucket.
        self.values, self.more = (np.concatenate([run_hashes(h[half], window) for h in hashes]) for half in (0, 1))
        self.bucket = self.more % np.uint64(buckets)
        ids = self.table.column("doc_id").fill_null(_NO_ID).to_numpy()
        self.ids = np.repeat(ids, self.counts)
        # One of each different window, and which one every window equals.  Windows are
        # in order of id and the sort is stable, so it is the one of the smallest id.
        order = np.lexsort((self.more, self.values))
        new = _changes(self.values[order], self.more[order])
        self.first = order[new]
        self.which = np.empty(len(order), np.int64)
        self.which[order] = np.cumsum(new) - 1

    def blocks(self, chosen: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]]]:
        """The chosen windows sorted by bucket, and where each bucket's part lies."""
        order = chosen[np.argsort(self.bucket[chosen], kind="stable")]
        found, starts = np.unique(self.bucket[order], return_index=True)
        ends = [*starts[1:].tolist(), len(order)]
        return order, [(b, slice(a, z)) for b, a, z in zip(found.astype(np.int64).tolist(), starts.tolist(), ends)]

    def marked(self, answers: pa.Table, step: int, chosen: np.ndarray) -> np.ndarray:
        """Those of the chosen windows whose bit is set in the answers of a step."""
        bits = {
            b: mask
            for s, b, mask in zip(*(answers.column(c).to_pylist() for c in ("step", "bucket", "mask")))
            if s == step
        }
        order, parts = self.blocks(chosen)
        flags = np.zeros(len(order), bool)
        for b, part in parts:
            if b in bits:
                flags[part] = np.unpackbits(np.frombuffer(bits[b], np.uint8), count=part.stop - part.start)
        return np.sort(order[flags])

    def question(self, step: int, chosen: np.ndarray) -> pa.Table:
        order, parts = self.blocks(chosen)
        if step == 1:
            values = (self.values[order] >> np.uint64(32)).astype(np.uint32)
            ids = None
        else:
            values, ids = np.stack([self.values[order], self.more[order]], axis=1), self.ids[order]
        return pa.table(
            {
                "step": pa.array([step] * len(parts), pa.int32()),
                "group": pa.array([self.number] * len(parts), pa.int64()),
                "bucket": pa.array([b for b, _ in parts], pa.int64()),
                "hashes": pa.array([values[p].tobytes() for _, p in parts], pa.binary()),
                "ids": pa.array([None if ids is None else ids[p].tobytes() for _, p in parts], pa.binary()),
            }
        )


QUESTION = "step int, group long, bucket long, hashes binary, ids binary"
ANSWER = "step int, group long, bucket long, mask binary"


def _answer(questions: pa.Table) -> pa.Table:
    """What a bucket knows about the windows that all groups sent to it."""
    step = questions.column("step")[0].as_py()
    blocks = [np.frombuffer(h, np.uint32 if step == 1 else np.uint64) for h in questions.column("hashes").to_pylist()]
    if step == 1:
        values = np.concatenate(blocks)
        order = np.argsort(values, kind="stable")
        same = values[order][1:] == values[order][:-1]
        marks = np.zeros(len(values), bool)
        marks[order] = np.r_[same, False] | np.r_[False, same]
    else:
        blocks = [b.reshape(-1, 2) for b in blocks]
        values, more = np.concatenate(blocks).T
        ids = np.concatenate([np.frombuffer(i, np.int64) for i in questions.column("ids").to_pylist()])
        order = np.lexsort((ids, more, values))
        starts = np.flatnonzero(_changes(values[order], more[order]))
        least = np.repeat(ids[order][starts], np.diff(np.r_[starts, len(order)]))
        marks = np.zeros(len(values), bool)
        marks[order] = least < ids[order]
    bounds = np.cumsum([0, *map(len, blocks)])
    masks = [np.packbits(marks[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
    return questions.select(["step", "group", "bucket"]).append_column("mask", pa.array(masks, pa.binary()))


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """doc_id, n_words, n_removed and kept_text (remaining words joined by one space) of every row.

    Null texts have no words.  Rows that share an id never remove each other's
    words; rows with a null id count as later than all others.  Other columns are
    ignored.
    """
    ship_package()
    windows = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(1, math.ceil(math.sqrt(windows / WORD_CHARACTERS / BLOCK_WINDOWS)))
    grouped = docs.select(
        F.col("doc_id").cast("long"),
        text_or_empty().alias("text"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).alias("group"),
    )

    def ask_all(table: pa.Table) -> pa.Table:
        group = _Group(table, parts, window)
        return group.question(1, group.first)

    def ask_again(table: pa.Table, answers: pa.Table) -> pa.Table:
        group = _Group(table, parts, window)
        return group.question(2, group.marked(answers, 1, group.first))

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        group = _Group(table, parts, window)
        earlier = np.zeros(len(group.values), bool)
        earlier[group.marked(answers, 2, group.marked(answers, 1, group.first))] = True
        same = group.first[group.which]
        repeated = earlier[same] | (group.ids > group.ids[same])
        kept, removed, at = [], [], 0
        for words, count in zip(group.words, group.counts.tolist()):
            starts = np.flatnonzero(repeated[at : at + count])
            change = np.zeros(len(words) + 1, np.int64)
            change[starts] += 1
            change[starts + window] -= 1
            covered = np.cumsum(change[:-1]) > 0
            removed.append(int(covered.sum()))
            kept.append(b" ".join(w for w, c in zip(words, covered.tolist()) if not c) if removed[-1] else b" ".join(words))
            at += count
        return pa.table(
            {
                "doc_id": group.table.column("doc_id"),
                "n_words": pa.array(map(len, group.words), pa.int64()),
                "n_removed": pa.array(removed, pa.int64()),
                "kept_text": pa.array([k.decode() for k in kept], pa.string()),
            }
        )

    texts = grouped.groupBy("group")
    seen = texts.applyInArrow(ask_all, QUESTION).groupBy("bucket").applyInArrow(_answer, ANSWER)
    earlier = (
        texts.cogroup(seen.groupBy("group")).applyInArrow(ask_again, QUESTION).groupBy("bucket").applyInArrow(_answer, ANSWER)
    )
    return texts.cogroup(seen.union(earlier).groupBy("group")).applyInArrow(
        remove, "doc_id long, n_words long, n_removed long, kept_text string"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of 13 words that an earlier document has: doc_id, n_words, n_removed, kept_sha256."""
    return remove_repeated_passages(documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256")
    )
