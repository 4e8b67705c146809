"""What the corpus operators share: input columns, word rules, saved steps."""

from __future__ import annotations

import pickle
from collections.abc import Callable
from typing import TypeVar

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tramo.session import run_dir
from tramo.tables import read_table

T = TypeVar("T")

#: The characters that separate words: space, tab, line feed, vertical tab,
#: form feed, carriage return.  Other Unicode spaces belong to words.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids and texts of the ``documents`` table."""
    return read_table(spark, data_dir, "documents", "doc_id", "text")


def text_or_empty(text: str | Column = "text") -> Column:
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write a step to the shared checkpoint folder and read it back.

    This cuts lineage: a lost executor costs its tasks, not the steps before.
    """
    spark = df.sparkSession
    path = run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def sent_to_workers(spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast a value of bounded size; the result returns it in a worker.

    Other than a plain broadcast, it also carries the value's class, which
    executors need not have installed.
    """
    sent = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: pickle.loads(sent.value)
