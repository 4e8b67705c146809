"""From raw documents to packed training sequences, stage by stage.

Each stage works on what the one before it kept.  The result of a stage is
written to the shared checkpoint folder before the next one reads it, so a
failure costs one stage at most.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tramo.llm.common import saved
from tramo.llm.exact_dedup import DigestIndex, new_documents
from tramo.llm.language import DIMENSIONS, UNKNOWN, identify, learn_profiles
from tramo.llm.near_dedup import drop_near_duplicates
from tramo.llm.packing import pack_documents, stored_row
from tramo.llm.secret_scan import mask_secrets
from tramo.session import run_dir
from tramo.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str, languages: Collection[str] | None = None
) -> DataFrame:
    """Drop documents whose language cannot be told: no text, or no letters in it.

    With ``languages``, only documents recognised as one of them stay, whatever
    their label says.  Where ``lang`` is null, it gets the recognised language.
    """
    labelled = docs.select("doc_id", "text", "lang").where(f"lang <> '{UNKNOWN}'")
    profiles = learn_profiles(labelled)
    unlabelled = set(languages or ()) - set(profiles)
    if unlabelled:
        raise ValueError(f"no labelled document to learn from: {', '.join(sorted(unlabelled))}")
    # If no language is labelled, a single stand-in takes every text with letters.
    known = identify(docs, profiles or {"any": np.ones(DIMENSIONS)}).where(f"lang_pred <> '{UNKNOWN}'")
    if languages is not None:
        known = known.where(F.col("lang_pred").isin(*languages))
    if profiles:
        known = known.withColumn("lang", F.coalesce("lang", "lang_pred"))
    return known.select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text, white space aside."""
    return new_documents(docs, DigestIndex(spark, run_dir(spark, "digest-index")), batch="documents")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its runs of five words."""
    return drop_near_duplicates(docs, threshold=0.8)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by the name of their kind; every document stays."""
    return mask_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fill training sequences with the remaining texts; ``docs`` is read straight from files."""
    return pack_documents(docs, row=stored_row())


STAGES = [
    ("language", keep_known_languages),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, languages: Collection[str] | None = None) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed sequences.

    ``languages`` names those that the sequences may hold; by default all that are labelled.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if stage is keep_known_languages:
            stage = partial(stage, languages=languages)
        docs = saved(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs
