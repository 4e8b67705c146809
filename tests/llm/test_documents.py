"""Corpus operators on small odd inputs, against plain Python.

All texts, names and credentials here are made up for the tests.
"""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tramo.llm import chat_format, exact_dedup, language, near_dedup, nearest, packing, passages, quality, secret_scan
from tramo.llm.components import components
from tramo.session import run_dir

SCHEMA = "doc_id long, text string, lang string, digest string, spans string"
WORDS = "alpha beta gamma delta eps zeta eta theta iota kappa".split()


def make(spark, texts):
    """Documents with columns whose names also occur inside the operators."""
    return spark.createDataFrame([(i, t, None, "x", None) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(3)
    base = [" ".join(pick.choices(WORDS, k=60)) for _ in range(12)]
    near = [t.replace(t.split()[-1], "OTHER", 1) if k % 2 else t + " more words" for k, t in enumerate(base)]
    joined = [base[0] + " " + base[1][:150], base[2] + "\n" + base[2]]
    return base + near + joined + [None, "", " \t\n", "one two", "ONE  two", "\x1c word x", "é" * 70_000]


def test_exact_duplicates(spark, texts):
    docs = make(spark, [*texts, (texts[0] or "").replace(" ", "\n "), texts[3]])
    index = exact_dedup.DigestIndex(spark, run_dir(spark, "index"), buckets=2)
    groups = {}
    for r in docs.collect():
        groups.setdefault(re.sub(r"[\x20\x09-\x0d]", "", r.text or ""), []).append((-len(r.text or ""), r.doc_id))
    first = {i: (min(g)[1], len(g)) for g in groups.values() for _, i in g}
    rows = exact_dedup.classify(docs, index).collect()
    assert {r.doc_id: (r.keep_id, r.group_size) for r in rows} == first
    assert all(r.kept == (r.doc_id == r.keep_id) for r in rows)
    # A second batch with the same texts brings nothing new.
    assert exact_dedup.new_documents(docs, index, "second").count() == 0
    assert index.read().count() == len(groups)
    index = exact_dedup.DigestIndex(spark, run_dir(spark, "index"))
    exact_dedup.new_documents(docs, index, "first")  # a job that failed before it stored the result
    fresh = exact_dedup.new_documents(docs, index, "first")
    assert sorted(r.doc_id for r in fresh.collect()) == sorted({k for k, _ in first.values()})
    assert fresh.columns == docs.columns


def test_near_duplicates(spark, texts):
    rows = near_dedup.group_near_duplicates(make(spark, texts), 0.85).collect()
    sets = {}
    for i, t in enumerate(texts):
        w = (t or "").encode().lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(len(w) - 4, 1))} - {()}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 85 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), root[i]) for i, s in sets.items()}
    assert near_dedup.group_near_duplicates(make(spark, []), 0.85).count() == 0


def test_components_of_a_long_chain(spark):
    chain = spark.range(1, 40).select(F.col("id").alias("high"), (F.col("id") - 1).alias("low"))
    assert {r.component for r in components(chain).collect()} == {0}


def test_repeated_passages(spark, texts):
    rows = {r.doc_id: r for r in passages.remove_repeated_passages(make(spark, texts)).collect()}
    first = {}
    words = [(t or "").encode().split() for t in texts]
    for i, w in enumerate(words):
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k : k + 13]), i)
    for i, w in enumerate(words):
        gone = {j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < i for j in range(k, k + 13)}
        kept = b" ".join(x for j, x in enumerate(w) if j not in gone).decode()
        assert (rows[i].n_words, rows[i].n_removed, rows[i].kept_text) == (len(w), len(gone), kept)
    assert passages.remove_repeated_passages(make(spark, [])).count() == 0


def test_secrets(spark):
    secret = "api_key = 'abcdef123' x AKIA" + "Q" * 16 + " " + "0f" * 12 + "\n🙂 Token:short Password=token=abc.def"
    docs = make(spark, [secret, None, "", "nothing here", "a" * 23 + "g", "secret=token password:abcdefg"])
    rows = secret_scan.find_secrets(docs).orderBy("doc_id").collect()
    assert [[r.text[s.start : s.end] for s in r.secrets] for r in rows[:1]] == [
        ["api_key = 'abcdef123", "AKIA" + "Q" * 16, "0f" * 12, "Password=token=abc.def"]
    ]
    assert [len(r.secrets) for r in rows] == [4, 0, 0, 0, 0, 1]
    masked = secret_scan.mask_secrets(docs).orderBy("doc_id").collect()
    assert masked[0].text == "<assign>' x <access> <hex>\n🙂 Token:short <assign>"
    assert masked[1].text is None and masked[3].text == "nothing here"
    assert secret_scan.trigram_query("[0-9a-f]{24,}") == []
    assert secret_scan.find_secrets(make(spark, [])).count() == 0


def test_private_keys_are_masked_whole(spark):
    # Made-up keys: random characters, no real credential.
    pick = random.Random(7)
    lines = ["".join(pick.choices("ABCxyz0189+/", k=n)) for n in [64] * 20 + [18]]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    coded = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n\n"
    key = "\n".join(lines)
    cases = {
        f"a\n{begin}\n{key}\n{end}\nsome text": "a\n<private_key>\nsome text",
        f"a\n{begin}\n{coded}{key}\n{end}\nsome text": "a\n<private_key>\nsome text",
        f"a\n{begin}\n{key}\nsome text": "a\n<private_key>\nsome text",
        f"a\r\n{begin}\r\n{coded}{key}": "a\r\n<private_key>",
        "'" + f"{begin}\n{key}\n".replace("\n", "\\n") + "' some text": "'<private_key>\\n' some text",
        f"{begin}\n{key}\n\nsome text\n{begin}\n{key}\n{end}": "<private_key>\n\nsome text\n<private_key>",
        f"{begin} starts a key": "<private_key> starts a key",
        f"{begin}\n" + f"{key}\n" * 1000 + "some text": "<private_key>\nsome text",
        f"{begin}\n" + "a-b\n" * 100_000 + end: "<private_key>",
    }
    masked = secret_scan.mask_secrets(make(spark, list(cases))).orderBy("doc_id").collect()
    assert [r.text for r in masked] == list(cases.values())


def test_chat_round_trip(spark):
    texts = ["\\### <|end|>\n <\\|", "", None, "a\\\\<|turn|>b", "<|text|>"]
    events = [(1, t, 1, s, "delta", "assistant" if t % 2 else "user", x) for t, x in enumerate(texts) for s in (0, 0)]
    events += [(2, 0, 1, 0, "delta", "assistant", "draft"), (2, 0, 1, 1, "edit", None, "fin"), (2, 0, 1, 2, "delta", None, "al")]
    log = spark.createDataFrame(events, "conv_id long, turn long, copy int, seq long, kind string, role string, text string")
    rows = chat_format.format_chats(log).withColumn("turns", chat_format.read_turns(F.col("formatted"))).orderBy("conv_id").collect()
    assert [t.text for t in rows[0].turns] == [t or "" for t in texts]
    assert [t.text for t in rows[1].turns] == ["final"]
    learned = [rows[0].formatted[m.start : m.end] for m in rows[0].loss_mask]
    assert learned == ["", "a\\\\\\\\<\\|turn|>b"]
    assert chat_format.format_chats(log.limit(0)).count() == 0


def test_packing_keeps_every_character(spark, texts):
    docs = make(spark, texts)
    rows = packing.pack_documents(docs).collect()
    assert sum(len(r.text) for r in rows) == sum(len(t or "") for t in texts)
    assert all(len(r.text) == r.n_chars <= r.capacity and r.capacity in packing.LENGTHS for r in rows)
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_packing_with_null_and_repeated_ids(spark):
    big = 2**60 + 1
    rows = [(None, "a" * 3000), (None, "b" * 20_000), (None, "a" * 3000), (big, "c" * 10), (big, "d" * 16_000), (big, "c" * 10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    packed = packing.pack_documents(docs).collect()
    assert all(len(r.text) == r.n_chars <= r.capacity for r in packed)
    assert sorted("".join(r.text for r in packed)) == sorted("".join(t for _, t in rows))
    assert {i for r in packed for i in r.doc_ids} == {None, big}
    for r in packed:  # every piece can be cut out again
        ends = np.cumsum(r.sizes).tolist()
        parts = [r.text[a:b] for a, b in zip([0, *ends], ends)]
        assert len(parts) == len(r.doc_ids) and all(len(set(part)) == 1 for part in parts)
    assert packing.place_pieces(docs).select("row").distinct().count() == len(rows)


def test_nearest_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(300, 8)).astype(np.float32)
    vectors[100:150] = vectors[7]  # ties
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (904, [1.0] * 3)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest.nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=5).collect()
    exact = vectors.astype(float) @ vectors.astype(float).T
    for q in range(0, 300, 20):
        order = sorted((i for i in range(300) if i != q), key=lambda i: (-(vectors[i].astype(float) * vectors[q]).sum(), i))[:5]
        got = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q)
        assert [i for _, i, _ in got] == order and np.allclose([s for *_, s in got], exact[q, order])


def test_classifiers_on_held_out_rows(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    scored = language.document_languages(spark, sf001).where("held_out").join(docs, "doc_id")
    assert scored.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.97
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    scored = quality.document_quality(spark, sf001).where("held_out").join(labels, "doc_id")
    assert scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.95


def test_classifiers_on_odd_rows(spark):
    docs = make(spark, [None, "", "123 ...", "word"])
    rows = language.identify(docs, {"xx": np.ones(language.DIMENSIONS)}).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows] == ["und", "und", "und", "xx"]
    assert {r.lang_pred for r in language.identify(docs, language.learn_profiles(docs)).collect()} == {"und"}
    model = quality.learn_quality(docs.withColumn("quality", F.lit(None).cast("int")))
    assert all(0 <= r.score <= 1 for r in quality.score_quality(docs, model).collect())


def test_rare_language_is_learnt_beside_a_large_one(spark):
    rows = [(i, f"alpha beta {i}", "xx") for i in range(3000)] + [(3000 + i, "zeta theta", "yy") for i in range(3)]
    rows += [(4000 + i, "123", "yy") for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    profiles = language.learn_profiles(docs, most=30)
    assert set(profiles) == {"xx", "yy"}
    alone = language.learn_profiles(docs.where("lang = 'yy'"))
    assert np.allclose(profiles["yy"], alone["yy"])


@pytest.mark.parametrize("lang", [None, "und"])
def test_language_stage_keeps_texts_with_letters(spark, lang):
    docs = make(spark, [None, "", "123 ...", "word", "слово 1"]).withColumn("lang", F.lit(lang).cast("string"))
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.text for r in kept.collect()) == ["word", "слово 1"]


def test_pipeline_keeps_the_languages_that_are_named(spark):
    """Texts decide, not labels; a missing label is filled in."""
    english, german = "the quick brown fox and the lazy dog", "der schnelle braune fuchs und der faule hund"
    rows = [(i, english, "en") for i in range(9)] + [(i, german, "de") for i in range(10, 19)]
    rows += [(20, english, None), (21, german, None), (22, german, "en"), (23, "12 34", "en"), (24, None, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    every = {r.doc_id: r.lang for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert len(every) == 21 and (every[20], every[21], every[22]) == ("en", "de", "en")
    named = corpus_pipeline.keep_known_languages(spark, docs, "", languages=["de"]).collect()
    assert sorted(r.doc_id for r in named) == [*range(10, 19), 21, 22]
    with pytest.raises(ValueError):
        corpus_pipeline.keep_known_languages(spark, docs, "", languages=["fr"])


def test_pipeline_accounts_for_every_document(spark, tmp_path):
    """The texts and the password are made up."""
    pick = random.Random(8)
    texts = [" ".join(pick.choices([f"{w}{i}" for w in WORDS for i in range(9)], k=300)) for _ in range(6)]
    rows = [(i, t) for i, t in enumerate(texts)]
    rows += [(10, texts[0] + " end"), (11, texts[1] + " "), (12, None), (13, ""), (14, "123"), (15, "long word " * 4000)]
    rows += [(None, "no id"), (None, "none here either"), (16, "password = abcdef123"), (17, "short")]
    docs = spark.createDataFrame([(i, t, None, None, 0) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    found = {}
    for r in corpus_pipeline.run(spark, str(tmp_path)).collect():
        ends = np.cumsum(r.sizes).tolist()
        for i, a, b in zip(r.doc_ids, [0, *ends], ends):
            found.setdefault(i, []).append(r.text[a:b])
    assert "".join(found.pop(15)).count("long word") >= 3998  # cut to fit; a cut may fall into the words
    assert sorted(found.pop(None)) == ["no id", "none here either"]
    assert "abcdef123" not in found.pop(16)[0]
    # 11 has more white space than 1, so the longer of these equal texts stays.
    want = {0: texts[0], 11: texts[1] + " ", **{i: texts[i] for i in range(2, 6)}, 17: "short"}
    assert {i: "".join(parts) for i, parts in found.items()} == want


def test_near_copies_go_but_other_texts_of_their_id_stay(spark, texts):
    """Also with a column whose name occurs inside the operator."""
    rows = [(1, texts[0]), (5, texts[0] + " end"), (5, texts[3]), (6, texts[3] + " end"), (None, texts[0]), (7, None), (8, "")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, digest string")
    kept = [tuple(r)[:2] for r in near_dedup.drop_near_duplicates(docs).collect()]
    first, other, rest = (1, texts[0]), {(5, texts[3]), (6, texts[3] + " end")}, [(None, texts[0]), (7, None), (8, "")]
    assert len(kept) == 5 and first in kept and all(r in kept for r in rest) and len(other & set(kept)) == 1


def test_rare_quality_is_learnt_beside_a_common_one(spark):
    rows = [(i, f"junk spam {i}", 0) for i in range(3000)] + [(3000 + i, f"fine prose {i}", 1) for i in range(4)]
    model = quality.learn_quality(spark.createDataFrame(rows, "doc_id long, text string, quality int"), most=60)
    asked = spark.createDataFrame([(1, "fine prose again"), (2, "junk spam again")], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in quality.score_quality(asked, model).collect()}
    assert scores[1] > 0.5 > scores[2]


def test_repeated_passages_without_ids(spark, texts):
    """Rows without an id come after all others and, like rows that share one, keep what only they repeat."""
    shared = " ".join(f"w{k}" for k in range(20))
    own = " ".join(f"v{k}" for k in range(20))
    rows = [(None, shared), (None, shared), (None, own), (None, own), (7, shared), (7, own + " x"), (7, own), (9, own)]
    docs = spark.createDataFrame([*rows, *((100 + i, t) for i, t in enumerate(texts))], "doc_id long, text string")
    found = passages.remove_repeated_passages(docs).where("doc_id IS NULL OR doc_id < 100")
    counts = sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in found.collect())
    assert counts == [(0, 20, 20)] * 4 + [(7, 20, 0), (7, 20, 0), (7, 21, 0), (9, 20, 20)]
    small = spark.createDataFrame([r for r in rows if r[0] is None], "doc_id long, text string")
    assert {r.n_removed for r in passages.remove_repeated_passages(small).collect()} == {0}
