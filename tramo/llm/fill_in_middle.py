"""Fill-in-middle examples: a document's middle part moves behind its end.

A model trained on such texts learns to write what is missing between two given
parts.  A document is cut at two random places, counted in units: code points,
or the matches of a pattern, such as whole words.  Its parts come out as prefix,
suffix, middle or as suffix, prefix, middle, each behind its own mark.

An indexable skip list finds the cuts.  Each link of a lane knows how many units
and how many code points it skips, so a descent from the widest lane reaches the
unit of any rank, and its place in the text, in a few steps.
"""

from __future__ import annotations

import re
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tramo.llm.common import documents, text_or_empty
from tramo.operators.udfs import ship_package

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Percentage of documents that are cut, and of those the share with the suffix first.
CUT_PERCENT = 90
SUFFIX_FIRST_PERCENT = 20
#: Links of one lane that the next wider lane skips at once.
SKIP = 16


class SkipList:
    """Positions of a text's units.  Lane 0 links single units, each later lane ``SKIP`` times as many."""

    def __init__(self, widths: np.ndarray):
        """``widths`` are the code points of each unit."""
        self.lanes = [(np.broadcast_to(np.int64(1), len(widths)), widths)]
        while len(self.lanes[-1][0]) > SKIP:
            starts = np.arange(0, len(self.lanes[-1][0]), SKIP)
            self.lanes.append(tuple(np.add.reduceat(lane, starts) for lane in self.lanes[-1]))
        self.units = len(widths)

    def offset(self, rank: int) -> int:
        """Code points before the unit of this rank; for rank ``units``, the whole length."""
        link = passed = offset = 0
        for units, widths in reversed(self.lanes):
            link *= SKIP
            while link < len(units) and passed + units[link] <= rank:
                passed += int(units[link])
                offset += int(widths[link])
                link += 1
        return offset


def unit_widths(text: str, unit: str | None) -> np.ndarray:
    """Code points of each unit: of every code point, or of the matches of ``unit`` and the text between them."""
    if unit is None:
        return np.broadcast_to(np.int64(1), len(text))
    bounds = {0, len(text)}.union(*(m.span() for m in re.finditer(unit, text)))
    return np.diff(sorted(bounds))


def _cuts(unit: str | None):
    """A function of texts and two random numbers each, giving both cuts as code points."""

    @F.pandas_udf("n_units long, prefix_chars long, middle_chars long")
    def cuts(texts: pd.Series, one: pd.Series, other: pd.Series) -> pd.DataFrame:
        rows = []
        for text, *draws in zip(texts, one, other):
            units = SkipList(unit_widths(text, unit))
            first, last = (units.offset(rank) for rank in sorted(d % (units.units + 1) for d in draws))
            rows.append((units.units, first, last - first))
        return pd.DataFrame(rows, columns=["n_units", "prefix_chars", "middle_chars"])

    return cuts


def _draw(seed: int, number: int) -> Column:
    """A random number from 0 to 2^32 - 1 that depends on the document's id and the seed only."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    return F.conv(F.substring(F.sha2(key, 256), 8 * number + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, seed: int = 1, unit: str | None = None) -> DataFrame:
    """Rearrange every document; a row in, a row out.

    Returns doc_id, the original text, n_units, form (``psm``, ``spm`` or
    ``plain``), prefix_chars, middle_chars and output.  A text stays plain, with
    null cuts, if it is empty or null, holds one of the marks or isn't drawn.
    ``unit`` is a pattern of the units to cut between; without it, every code
    point is one.  Rows with the same id, or without one, draw the same numbers.
    Other columns are ignored.
    """
    ship_package()
    text = F.col("text")
    marked = reduce(Column.__or__, (text.contains(mark) for mark in (PREFIX, SUFFIX, MIDDLE)))
    form = (
        F.when((text == "") | marked | (_draw(seed, 2) % 100 >= CUT_PERCENT), "plain")
        .when(_draw(seed, 3) % 100 < SUFFIX_FIRST_PERCENT, "spm")
        .otherwise("psm")
    )
    cut = (
        docs.select("doc_id", text_or_empty().alias("text"))
        .withColumn("cuts", _cuts(unit)("text", _draw(seed, 0), _draw(seed, 1)))
        .select("doc_id", "text", "cuts.*", form.alias("form"))
    )
    prefix = F.concat(F.lit(PREFIX), F.expr("substring(text, 1, prefix_chars)"))
    middle = F.concat(F.lit(MIDDLE), F.expr("substring(text, prefix_chars + 1, middle_chars)"))
    suffix = F.concat(F.lit(SUFFIX), F.expr("substring(text, prefix_chars + middle_chars + 1)"))
    is_cut = F.col("form") != "plain"
    return cut.select(
        "doc_id",
        "text",
        "n_units",
        "form",
        F.when(is_cut, F.col("prefix_chars")).alias("prefix_chars"),
        F.when(is_cut, F.col("middle_chars")).alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
        .when(F.col("form") == "spm", F.concat(suffix, prefix, middle))
        .otherwise(text)
        .alias("output"),
    )


def restored(output: str = "output", form: str = "form") -> Column:
    """The original text, rebuilt from a rearranged one and its form alone."""
    parts = F.split(F.col(output), f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (
        F.when(F.col(form) == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(F.col(form) == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(F.col(output))
    )


def fill_in_middle_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rearrange all documents: doc_id, n, form, prefix_chars, middle_chars and digests of both texts.

    ``restored_sha256`` is the digest of the text rebuilt from the output.
    """
    return fill_in_middle(documents(spark, data_dir)).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored().cast("binary"), 256).alias("restored_sha256"),
    )
