"""Score the quality of texts with naive-Bayes support vectors.

A text is the set of its runs of one to three characters and of its immediate
word repetitions.  Each of these indicators is scaled by the log-ratio of its
frequency in good and bad texts; a linear model with hinge loss is fitted on
the scaled indicators by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tramo.llm.common import documents, sent_to_workers
from tramo.llm.hashing import mixed
from tramo.llm.language import held_out
from tramo.llm.training import sample_each_label
from tramo.tables import read_table

#: Labelled texts that the model is fitted on, at most; the driver holds their indicators (about 6 KB each).
TRAINING_TEXTS = 6_000
#: Indicators are hashed into so many slots.
SLOTS = 1 << 18
PENALTY = 0.1
SWEEPS = 20


class Indicators:
    """Finds the distinct indicators of texts; lives in a worker."""

    def __init__(self) -> None:
        self._last = np.zeros(SLOTS, np.int64)

    def of(self, text: str | None) -> np.ndarray:
        codes = np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
        runs = [codes + np.uint64(1)]
        for k in (1, 2):
            runs.append((runs[-1][:-1] << np.uint64(21)) + codes[k:] + np.uint64(1))
        words = (text or "").split()
        repeats = sum(map(str.__eq__, words[1:], words[:-1]))
        # One indicator for each power of two of the share of repeated words.
        shares = np.arange(10)[repeats * 2.0 ** np.arange(10) >= max(len(words), 1)].astype(np.uint64)
        slots = (mixed(np.concatenate([*runs, shares + np.uint64(2**63)])) % np.uint64(SLOTS)).astype(np.int64)
        places = np.arange(len(slots))
        self._last[slots] = places
        return slots[self._last[slots] == places]


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float

    def score(self, slots: np.ndarray) -> float:
        """Between 0 and 1; higher means that label 1 is likelier."""
        margin = self.weights[slots].sum() / np.sqrt(max(len(slots), 1)) + self.bias
        return float(1 / (1 + np.exp(-np.clip(2 * margin, -50, 50))))


def fit(texts: list[np.ndarray], good: np.ndarray) -> QualityModel:
    """Fit the model on the indicators of texts and whether each is good."""
    if not len(texts) or good.all() or not good.any():
        return QualityModel(np.zeros(SLOTS), 0.0 if not len(texts) else float(2 * good[0] - 1))
    counts = np.ones((2, SLOTS))
    for slots, label in zip(texts, good.tolist()):
        counts[int(label), slots] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    rows = [ratio[slots] / np.sqrt(max(len(slots), 1)) for slots in texts]
    sizes = np.array([r @ r + 1 for r in rows])
    signs = np.where(good, 1.0, -1.0)
    # Both classes weigh the same in total.
    limits = PENALTY * np.where(good, len(good) / (2 * good.sum()), len(good) / (2 * (~good).sum()))
    weights, bias, dual = np.zeros(SLOTS), 0.0, np.zeros(len(texts))
    order = np.random.default_rng(0)
    for _ in range(SWEEPS):
        for i in order.permutation(len(texts)).tolist():
            slots, row = texts[i], rows[i]
            slope = signs[i] * (weights[slots] @ row + bias) - 1
            moved = min(max(dual[i] - slope / sizes[i], 0.0), limits[i])
            if moved != dual[i]:
                change = (moved - dual[i]) * signs[i]
                weights[slots] += change * row
                bias += change
                dual[i] = moved
    return QualityModel(weights * ratio, bias)


def learn_quality(labelled: DataFrame, most: int = TRAINING_TEXTS) -> QualityModel:
    """Fit on rows with doc_id, text and quality (0 or 1; null rows are left out).

    About half of ``most`` rows are drawn of each quality, by their ids, so a rare one
    is learnt at any size of the table.  Rows that share an id are drawn together.
    """

    def indicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indicators = Indicators()
        for batch in batches:
            slots = [indicators.of(t).astype(np.int32).tobytes() for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(slots, pa.binary()), batch.column(1)], ["slots", "quality"])

    chosen = sample_each_label(labelled.where("quality IS NOT NULL"), "quality", ["doc_id"], most // 2)
    rows = chosen.select("text", F.col("quality").cast("int")).mapInArrow(indicate, "slots binary, quality int").collect()
    rows.sort()  # the same model for any order of arrival
    return fit([np.frombuffer(r.slots, np.int32) for r in rows], np.array([r.quality == 1 for r in rows], bool))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score of every row; null texts count as empty.  Other columns are ignored."""
    shared = sent_to_workers(docs.sparkSession, model)  # 2 MB

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indicators, model = Indicators(), shared()
        for batch in batches:
            scores = [model.score(indicators.of(t)) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {key}, score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from two thirds of the labelled ones.

    Columns: doc_id, held_out, score, predicted (1 from a score of 0.5).
    """
    docs = documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels", "doc_id", "quality")
    usable = labels.where(~held_out(3, 1) & F.col("quality").isNotNull()).dropDuplicates()
    # Drawn before the join, so that some thousand labels go to the texts and no text moves.
    chosen = sample_each_label(usable, "quality", ["doc_id"], TRAINING_TEXTS // 2)
    model = learn_quality(docs.join(F.broadcast(chosen), "doc_id"))
    return score_quality(docs, model).select(
        "doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
