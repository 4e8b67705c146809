"""Collocations against a plain count of all phrases.  All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from tramo.llm import collocations as module


def plain(rows, best, least):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    result = []
    for lang, f in counts.items():
        covered, scored = Counter(), []
        for p, a in f.items():
            for k in range(2, len(p) if a >= least else 0):
                for i in range(len(p) - k + 1):
                    covered[p[i : i + k]] = max(covered[p[i : i + k]], a)
        for p, a in f.items():
            if len(p) > 1 and a >= least and 100 * covered[p] < 80 * a:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:best], 1):
            result.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(result)


def corpus(seed, n):
    pick = random.Random(seed)
    words = [f"w{i}" for i in range(40)] + ["É", "ß\x1c", "IN", "of"]
    fixed = ["new york city hall", "in spite of", "as well as", "Ad hoc", "one two three four five"]
    rows = []
    for i in range(n):
        parts = [pick.choice(fixed) if pick.random() < 0.2 else pick.choices(words, range(1, 45))[0] for _ in range(60)]
        rows.append((pick.choice(["en", "en", "de", None]), "".join(p + pick.choice([" ", " ", "  ", "\t", ". ", ",", "\n"]) for p in parts)))
    return rows


@pytest.mark.parametrize("best, least", [(2000, 5), (15, 5), (3, 30)])
def test_against_all_phrases(spark, best, least):
    """Short lists settle early, or after some rounds; long ones need every phrase."""
    rows = corpus(best, 400) + [("en", None), ("en", ""), ("fr", " .,"), ("fr", "seul"), ("en", "long " * 50_000)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n int, phrase string")
    assert sorted(map(tuple, module.collocations(docs, best, least).collect())) == plain(rows, best, least)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, None), ("en", "a b")], "lang string, text string")
    assert module.collocations(docs).count() == 0
    assert module.collocations(docs.limit(0)).count() == 0


def test_documents(spark, sf0001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("lang", "text").collect()]
    assert sorted(map(tuple, module.corpus_collocations(spark, sf0001).collect())) == plain(rows, 2000, 30)
