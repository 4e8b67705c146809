"""Collocations: phrases of two to four words that belong together, per language.

A phrase scores high when its parts rarely occur apart.  Cut after its first
words, it scores occurrences / (occurrences of the first part + of the rest); the
weakest cut counts.  Phrases that mostly occur inside a longer one are dropped.

The best phrases are found by branch and bound.  A longer phrase occurs no more
often than its beginning, so f(beginning) / (f(beginning) + f(first word)) bounds
the score of everything that grows from a beginning, and the same holds from the
end backwards.  Starting with the best-scoring pairs of words, only phrases whose
bound reaches a score ``floor`` grow.  If enough phrases at or above it survive,
the list is settled, ties included; if not, the floor of that language falls and
more phrases grow.

Most pairs of words are rare, so pairs are counted twice: first by hash, which leaves
out those that cannot be frequent, then the rest word by word, exactly.  What is left
over or may grow reaches the workers as a set of bits of limited size.  A false match
there only counts a phrase in vain.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tramo.llm.common import saved, text_or_empty
from tramo.llm.hashing import run_hashes, word_hashes
from tramo.operators.udfs import ship_package
from tramo.tables import read_table

LONGEST = 4
LEAST_COUNT = 30
BEST = 2000
SCALE = 2_000_000
#: A phrase is dropped if a longer one around it has this share of its occurrences.
COVERED_PERCENT = 80
#: The first floor is the score of the pair at this multiple of the list's length; each later one goes as much further.
FRONTIER = 4
#: Characters that a worker splits into words at once; bounds its memory.
BLOCK_CHARACTERS = 5_000_000
#: Hashes that one task adds up, about.
PART_HASHES = 4_000_000
#: Most bits in a set of phrases, as a power of two (128 MB).  Beyond some 10^8 phrases it lets more pass.
SET_BITS = 30

#: These end a piece of text; no phrase reaches over them.
ENDS = b".,;:!?\n\x0b\x0c\r"
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_PLAIN = bytes.maketrans(ENDS + _CAPITALS, b"." * len(ENDS) + _CAPITALS.lower())


def _words(texts: list[str]) -> tuple[np.ndarray, pa.Array]:
    """Word numbers of all texts in order, and the different words; 0 is the end of a piece."""
    joined = " . ".join([".", *texts, "."]).encode().translate(_PLAIN).replace(b".", b" . ").strip()
    words = pc.ascii_split_whitespace(pa.array([joined]).cast(pa.large_string())).values.dictionary_encode()
    return words.indices.to_numpy(), words.dictionary


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[str, list[str]]]:
    """The texts of each language, in blocks of limited size."""
    table = pd.DataFrame({"lang": batch.column(0).to_pylist(), "text": batch.column(1).to_pylist()})
    for lang, texts in table.groupby("lang", sort=False)["text"]:
        part = texts.str.len().cumsum() // BLOCK_CHARACTERS
        for _, block in texts.groupby(part):
            yield lang, block.tolist()


def phrase_codes(lang: str, words: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` words of a language."""
    return run_hashes(words, length, seed=int(word_hashes([lang.encode()])[0]))


def phrase_set(phrases: DataFrame) -> np.ndarray:
    """The codes of the phrases as a set of bits, some 16 for each phrase, up to the limit."""
    size = min(SET_BITS, max(15, phrases.count().bit_length() + 4))
    place = F.shiftrightunsigned("code", 64 - size)
    bit = place.bitwiseAND(F.lit(2**15 - 1))
    parts = phrases.groupBy(F.shiftright(place, 15).alias("part")).agg(F.bitmap_construct_agg(bit).alias("bits"))
    bits = np.zeros(2**size // 8, np.uint8)
    for part, part_bits in parts.collect():  # as large as the set at most
        bits[part * 4096 : (part + 1) * 4096] = np.frombuffer(part_bits, np.uint8)
    return bits


def in_set(bits: np.ndarray, codes: np.ndarray) -> np.ndarray:
    at = codes >> np.uint64(61 - (len(bits).bit_length() - 1))
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & np.uint8(1) == 1


@dataclass(frozen=True)
class Part:
    """A condition on a phrase: its ``length`` words from ``start`` on are in the set."""

    phrases: Broadcast
    length: int
    start: int = 0


@dataclass
class Block:
    """The words of some texts of one language, and where the phrases to count begin."""

    lang: str
    words: np.ndarray
    dictionary: pa.Array
    codes: dict[int, np.ndarray]
    starts: np.ndarray


def _phrases(batches: Iterator[pa.RecordBatch], length: int, conditions: list[list[Part]]) -> Iterator[Block]:
    """Blocks with the phrases of ``length`` words that meet one part of each condition."""
    for batch in batches:
        for lang, texts in _blocks(batch):
            words, dictionary = _words(texts)
            hashes = word_hashes([w.encode() for w in dictionary.to_pylist()])[words]
            inside = np.r_[0, np.cumsum(words == 0)]
            starts = np.flatnonzero(inside[length:] == inside[:-length])
            codes = {k: phrase_codes(lang, hashes, k) for k in {length, *(p.length for c in conditions for p in c)}}
            for condition in conditions:
                met = [in_set(p.phrases.value, codes[p.length][starts + p.start]) for p in condition]
                starts = starts[np.logical_or.reduce(met)]
            if len(starts):
                yield Block(lang, words, dictionary, codes, starts)


def _maybe_frequent(docs: DataFrame, length: int, conditions: list[list[Part]], least: int) -> DataFrame:
    """Codes (their upper bits) of all phrases with ``least`` or more occurrences, and of a few others.

    Each block sends its different codes, sorted and cut into ranges; a task adds up one range.
    """
    characters = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    range_bits = min(30, (characters // (6 * PART_HASHES)).bit_length())
    enough = np.min_scalar_type(least)  # a higher count decides no more than ``least``

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _phrases(batches, length, conditions):
            codes = np.sort(block.codes[length][block.starts]) >> np.uint64(32 - range_bits)
            first = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]])
            counts = np.minimum(np.diff(np.r_[first, len(codes)]), least).astype(enough)
            codes = codes[first]
            ranges, at = np.unique(codes >> np.uint64(32), return_index=True)
            bounds = [*at.tolist(), len(codes)]
            cut = lambda values: pa.array([values[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ranges.astype(np.int64)), cut(codes.astype(np.uint32)), cut(counts)], ["range", "codes", "counts"]
            )

    def add(part: pa.Table) -> pa.Table:
        codes = np.frombuffer(b"".join(part.column("codes").to_pylist()), np.uint32)
        counts = np.frombuffer(b"".join(part.column("counts").to_pylist()), enough)
        order = np.argsort(codes)
        codes = codes[order]
        first = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]])
        often = codes[first[np.add.reduceat(counts[order], first, dtype=np.int64) >= least]].astype(np.uint64)
        whole = (np.uint64(part.column("range")[0].as_py() << 32) | often) << np.uint64(32 - range_bits)
        return pa.table({"code": whole.view(np.int64)})

    sent = docs.mapInArrow(send, "range long, codes binary, counts binary")
    return sent.groupBy("range").applyInArrow(add, "code long")


def count_phrases(docs: DataFrame, length: int, conditions: list[list[Part]], least: int) -> DataFrame:
    """lang, phrase, code and n (occurrences) of the frequent runs of ``length`` words within pieces.

    ``docs`` has lang and text.  A phrase must meet one part of each condition.  The
    phrase "" of a language, given with single words, counts all its words.
    """
    ship_package()
    if length == 2:  # single words are fewer, and of longer phrases the conditions leave few
        conditions = [[Part(_shared(saved(_maybe_frequent(docs, length, conditions, least), "codes")), length)]]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _phrases(batches, length, conditions):
            starts = block.starts
            # Numbers of shorter phrases keep the keys of longer ones exact within 64 bits.
            key = block.words[starts].astype(np.int64)
            for k in range(1, length):
                key = pd.factorize(key)[0] * len(block.dictionary) + block.words[starts + k]
            which, different = pd.factorize(key)
            example = np.empty(len(different), np.int64)
            example[which] = starts
            words = [block.dictionary.take(pa.array(block.words[example + k])) for k in range(length)]
            phrases = pc.binary_join_element_wise(*words, pa.scalar(" ", block.dictionary.type)).cast(pa.string())
            columns = [phrases, pa.array(block.codes[length][example].view(np.int64)), pa.array(np.bincount(which))]
            if length == 1:
                columns = [pa.concat_arrays([c, pa.array([x], c.type)]) for c, x in zip(columns, ("", 0, len(starts)))]
            lang = pa.DictionaryArray.from_arrays(np.zeros(len(columns[0]), np.int8), [block.lang]).dictionary_decode()
            yield pa.RecordBatch.from_arrays([lang, *columns], ["lang", "phrase", "code", "n"])

    counted = docs.mapInArrow(count, "lang string, phrase string, code long, n long")
    return counted.groupBy("lang", "phrase").agg(F.first("code").alias("code"), F.sum("n").alias("n")).where(f"n >= {least} OR phrase = ''")


def _shared(phrases: DataFrame) -> Broadcast:
    return phrases.sparkSession.sparkContext.broadcast(phrase_set(phrases))


def _scored(phrases: DataFrame, counts: DataFrame, length: int) -> DataFrame:
    """The phrases with l, r and score of their weakest cut, if ``counts`` has all their parts."""
    words = F.split("phrase", " ")
    cuts = phrases.select("*", F.posexplode(F.array(*[
        F.struct(F.array_join(F.slice(words, 1, k), " ").alias("first"), F.array_join(F.slice(words, k + 1, length), " ").alias("rest"))
        for k in range(1, length)
    ])).alias("cut", "parts"))
    left = counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    score = F.expr(f"(CAST(n AS DECIMAL(20, 0)) * {SCALE}) div (CAST(l AS DECIMAL(20, 0)) + r)")
    return (
        cuts.select("lang", "phrase", "code", "n", "cut", "parts.*")
        .join(left, ["lang", "first"])
        .join(right, ["lang", "rest"])
        .withColumn("score", score)
        .groupBy("lang", "phrase", "code", "n")
        .agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest"), F.count("*").alias("cuts"))
        .where(f"cuts = {length - 1}")
        .select("lang", "phrase", "code", "n", "weakest.l", "weakest.r", "weakest.score")
    )


def _without_covered(phrases: DataFrame, longer: DataFrame, length: int) -> DataFrame:
    """Drop phrases of ``length`` words that mostly occur inside one of the ``longer`` phrases.

    One more word is enough to look at: a phrase inside a still longer one is also
    inside one in between, which occurs at least as often.
    """
    words = F.split("phrase", " ")
    inner = F.explode(F.array(F.array_join(F.slice(words, 1, length), " "), F.array_join(F.slice(words, 2, length), " ")))
    around = longer.select("lang", "n", inner.alias("phrase")).groupBy("lang", "phrase").agg(F.max("n").alias("around"))
    return phrases.join(around, ["lang", "phrase"], "left").where(f"around IS NULL OR 100 * around < {COVERED_PERCENT} * n").drop("around")


def _score_at(phrases: DataFrame, rank: int) -> DataFrame:
    """lang and floor: the score of the phrase with this rank, 0 if there are fewer.

    Scores are whole numbers up to half of ``SCALE``, which bounds the rows of a window.
    """
    better = F.sum("n").over(Window.partitionBy("lang").orderBy(F.desc("score")))
    scores = phrases.groupBy("lang", "score").agg(F.count("*").alias("n")).withColumn("better", better)
    return scores.groupBy("lang").agg(F.coalesce(F.max(F.when(F.col("better") >= rank, F.col("score"))), F.lit(0)).alias("floor"))


def _growing(phrases: DataFrame, frequent: DataFrame, floors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The phrases that may begin, and those that may end, one whose score reaches the floor."""

    def within_bound(place: int) -> DataFrame:
        outer = frequent.select("lang", F.col("phrase").alias("outer"), F.col("n").alias("n_outer"))
        return (
            phrases.withColumn("outer", F.element_at(F.split("phrase", " "), place))
            .join(outer, ["lang", "outer"])
            .join(floors, "lang")
            .where(f"{SCALE}D * n / (n + n_outer) >= floor - 1")  # 1: more than the division can be off
        )

    return within_bound(1), within_bound(-1)


def _phrases_from(docs: DataFrame, frequent: DataFrame, pairs: DataFrame, floors: DataFrame, least: int) -> DataFrame:
    """All phrases whose score reaches their language's floor and that no longer one covers."""
    level, counts, found = pairs, frequent.select("lang", "phrase", "n"), []
    often = _shared(pairs)
    for length in range(2, LONGEST + 1):
        good = level.join(floors, "lang").where("score >= floor").drop("floor")
        if length < LONGEST:
            beginnings, endings = map(_shared, _growing(level, frequent, floors))
            conditions = [[Part(often, 2, k)] for k in range(length)]
            conditions.append([Part(beginnings, length), Part(endings, length, 1)])
            longer = saved(count_phrases(docs, length + 1, conditions, least), "phrases")
            good = _without_covered(good, longer, length)
            counts = counts.union(level.select("lang", "phrase", "n"))
            # A phrase with a part that was not counted is out of the bounds, so it cannot reach the floor.
            level = saved(_scored(longer, counts, length + 1), "scored")
        found.append(good)
    return saved(reduce(DataFrame.unionByName, found), "survivors")


def collocations(docs: DataFrame, best: int = BEST, least: int = LEAST_COUNT) -> DataFrame:
    """The ``best`` collocations of each language, of phrases with ``least`` or more occurrences.

    Returns lang, rank, phrase (words joined by a space), a (occurrences), l and r
    (those of the two parts), n (all words of the language) and score (parts per
    ``SCALE``).  Equal scores are ordered by occurrences, then by phrase.  A null
    language counts as ``und``, a null text as empty; A-Z count as a-z.  Copies of a
    text count each time.  Only the columns lang and text are used.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), text_or_empty().alias("text"))
    words = saved(count_phrases(docs, 1, [], least), "words")
    totals = words.where("phrase = ''").select("lang", F.col("n").alias("total"))
    frequent = words.where("phrase <> ''")
    often = _shared(frequent)
    pairs = saved(_scored(count_phrases(docs, 2, [[Part(often, 1)], [Part(often, 1, 1)]], least), frequent, 2), "pairs")

    settled, frontier = [], FRONTIER * best
    while True:
        floors = saved(_score_at(pairs, frontier), "floors")
        survivors = _phrases_from(docs, frequent, pairs, floors, least)
        enough = survivors.groupBy("lang").count().where(f"count >= {best}")
        open_languages = saved(floors.where("floor > 0").join(enough, "lang", "left_anti").select("lang"), "open")
        settled.append(survivors.join(open_languages, "lang", "left_anti"))
        if not open_languages.head(1):
            break
        docs, pairs = (rows.join(open_languages, "lang", "left_semi") for rows in (docs, pairs))
        frontier *= FRONTIER
    survivors = reduce(DataFrame.unionByName, settled)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("n"), "phrase"))
    return (
        survivors.join(_score_at(survivors, best), "lang")
        .where("score >= floor")
        .withColumn("rank", rank)
        .where(f"rank <= {best}")
        .join(totals, "lang")
        .select("lang", "rank", "phrase", F.col("n").alias("a"), "l", "r", F.col("total").alias("n"), "score")
    )


def corpus_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 best collocations of each language in all documents."""
    return collocations(read_table(spark, data_dir, "documents", "lang", "text"))
