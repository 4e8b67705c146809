"""The vectorised encoder equals the library, id for id."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from tramo.llm.sentencepiece import Vocabulary, WordEncoder, encode_texts

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR names no tokenizer folder")

ODD = [
    "", " ", "  a  b ", "a\x00b", "▁x y", "\tq\n\n  z ", "<s> hi</s>", "é é ﬁ ①　x", "𝔘", "aaaaaaa" * 90,
    "=-" * 300 + "---===" * 99, "\n" * 77, " " * 201, "你好世界这是一个测试" * 50, "<0x0A><unk>", "abababab thethethe",
]


def test_equals_library():
    library, encoder = SentencePieceProcessor(model_file=MODEL), WordEncoder(Vocabulary(MODEL))
    pick = random.Random(1)
    parts = ["the", "a", "b", " ", "  ", "é", "ing", "\n", "on", "好", "🙂", "=", "--", "0", "12", "t", "h", "e", "in", "n"]
    texts = ODD + ["".join(pick.choices(parts, k=pick.randint(1, 60))) for _ in range(2000)]
    for text, ids in zip(texts, encoder.encode(texts)):
        expected = library.encode(text, add_bos=True, add_eos=True)
        assert np.frombuffer(ids, "<u4").tolist() == expected, text
        assert encoder.decode(ids) == library.decode(expected), text


def test_null_text_and_clashing_column(spark):
    docs = spark.createDataFrame([(1, None, "x"), (1, "a b", "y")], "doc_id long, text string, ids string")
    rows = sorted(encode_texts(docs, MODEL).collect(), key=lambda r: r.decoded)
    assert [r.decoded for r in rows] == ["", "a b"] and len(rows[0].ids) == 8
    assert encode_texts(docs.limit(0), MODEL).count() == 0
