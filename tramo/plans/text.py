"""Batch jobs over a text file (one row per line), each a function of ``(spark, data_dir)``."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tramo import tables
from tramo.functions.text import tokens
from tramo.operators.udfs import resource_scoped_map


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.TEXT_LINES, "line_no", "value")


def tokenize(lines: DataFrame, text: str = "value", key: str = "line_no") -> DataFrame:
    """Flat map: one row per token occurrence with its 0-based position in the line."""
    return lines.select(key, F.posexplode(tokens(F.col(text))).alias("pos", "token")).select(
        key, F.col("pos").cast("int").alias("pos"), "token"
    )


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word occurrence of the text file: line_no, pos, token."""
    return tokenize(_lines(spark, data_dir))


def count_words(words: DataFrame, word: str = "token") -> DataFrame:
    """Occurrences per distinct word (partial counts are combined before the shuffle)."""
    return words.groupBy(F.col(word).alias("word")).agg(F.count(F.lit(1)).alias("count"))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each word occurs; case, punctuation and accents kept."""
    return count_words(tokenize(_lines(spark, data_dir)))


def word_frequency_top(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent words, ties broken by code point order.

    ``orderBy(...).limit(k)`` plans as a distributed top-k: every task keeps
    its k best rows and only those are merged.
    """
    top = word_count(spark, data_dir).orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)
    w = Window.orderBy(F.col("count").desc(), F.col("word").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "word", "count")


class CaseMapper:
    """Per-task resource for upper-casing: full Unicode case mapping, no locale.

    Stands for any resource a transform opens once per task (a connection, a
    dictionary); ``close`` runs after the last batch, also on failure.
    """

    def __init__(self) -> None:
        self.open = True
        self.batches = 0

    def upper(self, words: pd.Series) -> pd.Series:
        if not self.open:
            raise RuntimeError("case mapper used after close")
        self.batches += 1
        return words.str.upper()

    def close(self) -> None:
        self.open = False


def uppercase(words: DataFrame, word: str = "token", open_resource=CaseMapper) -> DataFrame:
    """Upper-case ``word`` inside a resource opened once per task and always closed."""
    schema = ", ".join(
        [f"`{f.name}` {f.dataType.simpleString()}" for f in words.schema.fields if f.name != word]
        + ["`word` string"]
    )
    keep = [c for c in words.columns if c != word]

    def process(mapper: CaseMapper, batch: pd.DataFrame) -> pd.DataFrame:
        out = batch[keep].copy()
        out["word"] = mapper.upper(batch[word])
        return out

    return resource_scoped_map(words, open_resource, process, schema)


def uppercase_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word occurrence upper-cased: line_no, pos, word."""
    return uppercase(tokenize(_lines(spark, data_dir)))
