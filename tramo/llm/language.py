"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  Three letters in a row are bound
into one vector: each is rotated by its position, then they are multiplied.  The
vectors of all of a text's letter triples are bundled (summed), and so are the
texts of a language.  A text has the language whose profile has the smallest
angle to it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tramo.llm.common import documents
from tramo.llm.training import sample_each_label
from tramo.tables import read_table

DIMENSIONS = 1024
#: Labelled texts that the profile of each language is learnt from, about, at most.
TRAINING_TEXTS = 10_000
#: Returned for texts without letters.
UNKNOWN = "und"
#: Triples remembered by a worker (100 MB at most); all are forgotten when there are more.
REMEMBERED_TRIPLES = 24_000
_SPACE = ord(" ")


class TextVectors:
    """Bundles texts into vectors; lives in a worker."""

    def __init__(self) -> None:
        self._is_letter = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
        self._letters: dict[int, np.ndarray] = {}
        self._rows: dict[int, int] = {}
        self._triples = np.empty((REMEMBERED_TRIPLES, DIMENSIONS), np.float32)

    def _letter(self, code: int) -> np.ndarray:
        if code not in self._letters:
            self._letters[code] = np.random.default_rng(code).choice(np.array([-1, 1], np.int8), DIMENSIONS)
        return self._letters[code]

    def _bound(self, triple: int) -> np.ndarray:
        a, b, c = triple >> 42, (triple >> 21) & 0x1FFFFF, triple & 0x1FFFFF
        return np.roll(self._letter(a), 2) * np.roll(self._letter(b), 1) * self._letter(c)

    def bundle(self, text: str | None) -> np.ndarray | None:
        """The text's vector with length 1; None without letters.  Case and non-letters do not matter."""
        codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
        letters = self._is_letter[codes]
        if not letters.any():
            return None
        codes = np.r_[_SPACE, np.where(letters, codes, _SPACE), _SPACE]
        codes = codes[np.r_[True, (codes[1:] != _SPACE) | (codes[:-1] != _SPACE)]]
        triples, counts = np.unique((codes[:-2] << 42) | (codes[1:-1] << 21) | codes[2:], return_counts=True)
        total = np.zeros(DIMENSIONS, np.float32)
        for at in range(0, len(triples), 4096):
            total += counts[at : at + 4096].astype(np.float32) @ self._vectors(triples[at : at + 4096].tolist())
        length = np.linalg.norm(total)
        return total / length if length else total

    def _vectors(self, triples: list[int]) -> np.ndarray:
        if len(self._rows) + len(triples) > REMEMBERED_TRIPLES:
            self._rows.clear()
        for t in triples:
            if t not in self._rows:
                self._triples[len(self._rows)] = self._bound(t)
                self._rows[t] = len(self._rows)
        return self._triples.take([self._rows[t] for t in triples], axis=0)


def learn_profiles(labelled: DataFrame, most: int = TRAINING_TEXTS) -> dict[str, np.ndarray]:
    """One vector per language from rows with doc_id, text and lang.

    Rows with a null language are left out.  About ``most`` texts of each language
    are used, and all of a language that has fewer, however large the others are.
    """

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, sums = TextVectors(), {}
        for batch in batches:
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                vector = vectors.bundle(text)
                if vector is not None:
                    sums[lang] = sums.get(lang, 0) + vector.astype(np.float64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(sums, pa.string()), pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))],
            ["lang", "vector"],
        )

    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    chosen = sample_each_label(usable, "lang", ["doc_id", "text"], most)
    parts = chosen.select("text", "lang").mapInArrow(bundle, "lang string, vector array<double>")
    sums = parts.select("lang", F.posexplode("vector")).groupBy("lang", "pos").agg(F.sum("col").alias("value"))
    profiles: dict[str, np.ndarray] = {}
    for lang, pos, value in sums.collect():  # languages x dimensions
        profiles.setdefault(lang, np.zeros(DIMENSIONS))[pos] = value
    return {lang: v / (np.linalg.norm(v) or 1) for lang, v in sorted(profiles.items())}


def identify(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """All columns of the documents, with lang_pred and lang_score (cosine, 0 to 1).

    Texts that are null or have no letters get ``und`` and 0, and so does every
    text if no language was learnt.  Input columns with those two names are
    replaced.
    """
    languages = list(profiles)
    matrix = np.array([profiles[lang] for lang in languages], np.float32).reshape(-1, DIMENSIONS)
    kept = [c for c in docs.columns if c not in ("lang_pred", "lang_score")]
    at = kept.index("text")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = TextVectors()
        for batch in batches:
            names, scores = [], []
            for text in batch.column(at).to_pylist():
                vector = vectors.bundle(text) if languages else None
                likeness = None if vector is None else matrix @ vector
                best = None if vector is None else int(likeness.argmax())
                names.append(UNKNOWN if best is None else languages[best])
                scores.append(0.0 if best is None else float(min(max(likeness[best], 0), 1)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                [*kept, "lang_pred", "lang_score"],
            )

    schema = docs.select(*kept).schema.add("lang_pred", "string").add("lang_score", "double")
    return docs.select(*kept).mapInArrow(predict, schema)


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept back from learning: CRC-32 of its id as text, by remainder."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from three quarters of the labelled ones.

    Columns: doc_id, held_out, lang_pred, score.
    """
    labelled = read_table(spark, data_dir, "documents", "doc_id", "text", "lang").where(~held_out(4, 2))
    return identify(documents(spark, data_dir), learn_profiles(labelled)).select(
        "doc_id", held_out(4, 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )
