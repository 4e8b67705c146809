"""Rearranged texts against a plain version, and their exact way back.  All texts are made up."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tramo.llm.fill_in_middle import SkipList, fill_in_middle, fill_in_middle_documents, restored, unit_widths

TEXTS = [None, "", "a", "ab", "a<P>b", "<", "<S", "S><M", "é\U0001f600\n" * 50, "x\r\n\x00 y", "word " * 40_000] + [
    f"text {i} <" + "ß" * i for i in range(150)
]


def expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    if h[3] % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return len(text), "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_cuts_and_way_back(spark):
    rows = [*enumerate(TEXTS), (3, "again, with the id of another"), (None, "without an id")]
    docs = spark.createDataFrame([(i, t, "x", 7) for i, t in rows], "doc_id long, text string, form string, cuts int")
    found = fill_in_middle(docs).withColumn("back", restored()).collect()
    got = sorted(((r.doc_id, r.text, r.n_units, r.form, r.prefix_chars, r.middle_chars, r.output) for r in found), key=repr)
    assert got == sorted(((i, t or "", *expected(i, t)) for i, t in rows), key=repr)
    assert all(r.back == r.text for r in found)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).count() == 0


@pytest.mark.parametrize("length", [0, 1, 15, 16, 17, 256, 257, 5000])
def test_skip_list(length):
    widths = np.array([random.Random(length).randint(0, 9) for _ in range(length)], np.int64)
    units = SkipList(widths)
    bounds = [0, *np.cumsum(widths)]
    assert [units.offset(rank) for rank in range(length + 1)] == bounds


def test_cuts_between_words(spark):
    assert unit_widths(" two  words", r"\w+").tolist() == [1, 3, 2, 5]
    docs = spark.createDataFrame([(i, "one two three four") for i in range(50)], "doc_id long, text string")
    rows = fill_in_middle(docs, unit=r"\S+\s*").where("form <> 'plain'").collect()
    assert {r.prefix_chars for r in rows} == {0, 4, 8, 14, 18}
    assert all(r.n_units == 4 and r.prefix_chars + r.middle_chars in (0, 4, 8, 14, 18) for r in rows)


def test_documents(spark, sf0001):
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()}
    rows = fill_in_middle_documents(spark, sf0001).collect()
    want = {i: expected(i, t) for i, t in texts.items()}
    assert {r.doc_id: tuple(r)[1:6] for r in rows} == {i: (*w[:4], sha(w[4])) for i, w in want.items()}
    assert all(r.restored_sha256 == sha(texts[r.doc_id] or "") for r in rows)
