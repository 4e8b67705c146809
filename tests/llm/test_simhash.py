"""Fingerprints and their groups against plain versions.  All texts are made up."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tramo.llm import simhash

WORDS = "alpha beta gamma delta eps zeta eta theta iota kappa".split()


def plain_fingerprint(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0d]+", text)
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values, radius):
    """Smallest position reachable, by comparing all pairs."""
    least = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= radius and least[i] != least[j]:
                low, high = sorted((least[i], least[j]))
                least = [low if x == high else x for x in least]
    return least


def near(pick, values, n, flips):
    return [pick.choice(values) ^ sum(1 << b for b in pick.sample(range(64), flips)) for _ in range(n)]


def test_documents(spark):
    pick = random.Random(5)
    base = [" ".join(pick.choices(WORDS, k=k)) for k in (80, 400, 400, 3000)]
    texts = [None, "", " \n", "One", "one", "TWO words", "É \x1c x y", "long " * 90_000, *base, *base]
    texts += [t + " end" for t in base] + [t.replace("alpha", "Alpha") for t in base]
    rows = [*enumerate(texts), (2, "repeated id"), (None, "without id"), (None, base[0])]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, shard int, fingerprint string")
    found = simhash.group_by_fingerprint(docs).collect()
    values = [plain_fingerprint(t) for t in texts]
    least = plain_groups(values, 2)
    signed = lambda v: int(np.uint64(v).view(np.int64))
    got = {(r.doc_id, r.fingerprint): r.component_id for r in found}
    assert all(got[i, signed(v)] == c for i, (v, c) in enumerate(zip(values, least)))
    assert len(found) == len(rows)
    assert got[2, signed(plain_fingerprint("repeated id"))] == 2
    assert got[None, signed(values[texts.index(base[0])])] is None
    assert simhash.group_by_fingerprint(docs.limit(0)).count() == 0


@pytest.mark.parametrize("limit", [2048, 16])
def test_groups_of_fingerprints(spark, monkeypatch, limit):
    """Also where near copies crowd a shard, so that it is dealt several times."""
    monkeypatch.setattr(simhash, "SHARD_FINGERPRINTS", limit)
    pick = random.Random(limit)
    values = [pick.getrandbits(64) for _ in range(150)]
    values += near(pick, values, 100, 2) + near(pick, values, 100, 3) + near(pick, values[:1], 300, 2)
    values = list(dict.fromkeys(values))
    classes = spark.createDataFrame([(i, int(np.uint64(v).view(np.int64))) for i, v in enumerate(values)], "doc_id long, fingerprint long")
    shards = simhash._shards(classes, 2).toPandas()
    assert limit == 2048 or shards.groupby("shard").size().max() < 64
    pairs = set()
    for _, shard in shards.groupby("shard"):
        ids = shard.doc_id.to_numpy()
        forest = simhash.BKForest(np.zeros(len(ids), np.int64), shard.fingerprint.to_numpy().view(np.uint64))
        pairs |= {(ids[a], ids[b]) for one, other in forest.pairs(2) for a, b in zip(one, other)}
    n = len(values)
    assert pairs == {(i, j) for i in range(n) for j in range(n) if i != j and (values[i] ^ values[j]).bit_count() <= 2}
    one, other = np.array(sorted(pairs)).T
    assert simhash.smallest_reachable(np.arange(n), [(one, other)]).tolist() == plain_groups(values, 2)


def test_table(spark, sf0001):
    rows = simhash.fingerprint_groups(spark, sf0001).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()}
    ids = sorted(texts)
    values = [plain_fingerprint(texts[i]) for i in ids]
    want = {i: (f"{v:016x}", ids[c]) for i, v, c in zip(ids, values, plain_groups(values, 2))}
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == want
