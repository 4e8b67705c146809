"""Encode and decode texts with a SentencePiece BPE model, in vectorised rounds.

Texts are cut into words; each distinct word is encoded once per worker.  New
words are encoded together: their characters lie in one flat array of symbols,
each round finds the best mergeable pair of every word, merges all its
occurrences from left to right, and compacts the array, until no pair is left.

The result equals the library's own encoding.  The model must be a BPE model
with byte fallback that changes no characters before encoding, puts one space in
front of a text and has no piece with a space after another character.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tramo.llm.common import documents, sent_to_workers

SPACE = "▁"
#: Words remembered by a worker; all are forgotten when there are more.
REMEMBERED_WORDS = 400_000
#: Texts whose new words are merged together.
TEXTS_TOGETHER = 256
#: Rank of a pair that no piece joins.
NO_PAIR = np.int64(2**62)
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class Vocabulary:
    """Pieces of a model in the form that workers need; about 2 MB for 32,000 pieces."""

    def __init__(self, model_file: str) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.vocab_size())
        normal = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.ids = {model.id_to_piece(i): i for i in normal}
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.ids):
            raise ValueError("the model joins words, which this encoder does not support")
        self.bytes = {int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)}
        self.begin, self.end = model.bos_id(), model.eos_id()
        # What each id stands for when decoding; control ids stand for nothing.
        self.output = [b""] * len(ids)
        for piece, i in self.ids.items():
            self.output[i] = piece.replace(SPACE, " ").encode()
        for byte, i in self.bytes.items():
            self.output[i] = bytes([byte])
        self.output[model.unk_id()] = " ⁇ ".encode()
        # Mergeable pairs as (left << 32 | right), sorted, with the rank of the joined piece.
        by_score = sorted(normal, key=lambda i: -model.get_score(i))
        rank = {i: r for r, i in enumerate(by_score)}
        pairs = sorted(
            ((self.ids[p[:k]] << 32) | self.ids[p[k:]], rank[i], i)
            for p, i in self.ids.items()
            for k in range(1, len(p))
            if p[:k] in self.ids and p[k:] in self.ids
        )
        self.pairs, self.ranks, self.joined = (np.array(x, dtype=np.int64) for x in zip(*pairs))
        # Joining "ab" can make "ab"+"a" the better pair before the next "ab" is joined.
        # Such pairs are merged one at a time.
        left = self.pairs >> 32
        again, found = self.lookup((self.joined << 32) | left)
        self.one_by_one = np.unique(self.pairs[found & (again < self.ranks)])

    def lookup(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        found = self.pairs[at] == pairs
        return np.where(found, self.ranks[at], NO_PAIR), found


class WordEncoder:
    """Encodes words of one vocabulary; lives in a worker."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._v = vocabulary
        self._known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of texts as little-endian unsigned 32-bit integers, begin and end included."""
        words = [WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self._known) > REMEMBERED_WORDS:
            self._known.clear()
        new = sorted(set().union(*words).difference(self._known))
        self._known.update(zip(new, self.merge(new)))
        begin, end = (i.to_bytes(4, "little") for i in (self._v.begin, self._v.end))
        return [begin + b"".join(map(self._known.__getitem__, w)) + end for w in words]

    def _pairs(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        return (symbols[at] << 32) | symbols[at + 1]

    def _ranks(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Ranks of the pairs that start at the given places; a word's last symbol has none."""
        ranks = np.full(len(at), NO_PAIR)
        inner = np.flatnonzero(at < len(symbols) - 1)
        left = at[inner]
        inner = inner[(word[left] == word[left + 1]) & (symbols[left] >= 0) & (symbols[left + 1] >= 0)]
        ranks[inner] = self._v.lookup(self._pairs(symbols, at[inner]))[0]
        return ranks

    def merge(self, words: list[str]) -> list[bytes]:
        """Encode distinct words together, round by round."""
        v = self._v
        characters = "".join(words)
        # A character without a piece is a negative symbol: it never merges.
        symbols = np.fromiter((v.ids.get(c, -ord(c) - 1) for c in characters), np.int64, len(characters))
        word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        rank = self._ranks(symbols, word, np.arange(len(symbols)))
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            sizes = np.diff(np.r_[starts, len(symbols)])
            best = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            active = best < NO_PAIR
            if not active.all():  # finished words leave the array
                done.append((word[~active], symbols[~active]))
            hit = np.flatnonzero((rank == best) & active)
            pair = self._pairs(symbols, hit)
            # Different pairs can form the same piece; only a word's leftmost pair merges now.
            first = np.flatnonzero(np.r_[True, np.diff(word[hit]) != 0][: len(hit)])
            leader = np.repeat(first, np.diff(np.r_[first, len(hit)]))
            single = np.isin(pair, v.one_by_one) & (np.arange(len(hit)) != leader)
            chosen = (pair == pair[leader]) & ~single
            hit, pair = hit[chosen], pair[chosen]
            # Of a chain of overlapping pairs (aaaa), every second one merges.
            chain = np.flatnonzero(np.r_[True, np.diff(hit) != 1][: len(hit)])
            place = np.arange(len(hit)) - np.repeat(chain, np.diff(np.r_[chain, len(hit)]))
            hit, pair = hit[place % 2 == 0], pair[place % 2 == 0]
            symbols[hit] = v.joined[np.searchsorted(v.pairs, pair)]
            active[hit + 1] = False
            stale = np.zeros(len(symbols), bool)
            stale[hit] = stale[np.maximum(hit - 1, 0)] = True
            symbols, word, rank, stale = symbols[active], word[active], rank[active], stale[active]
            changed = np.flatnonzero(stale)
            rank[changed] = self._ranks(symbols, word, changed)
        if not done:
            return []
        owner = np.concatenate([w for w, _ in done])
        order = np.argsort(owner, kind="stable")
        owner, symbols = owner[order], np.concatenate([s for _, s in done])[order]
        bounds = np.searchsorted(owner, np.arange(len(words) + 1))
        return [self._ids(symbols[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]

    def _ids(self, symbols: np.ndarray) -> bytes:
        if len(symbols) and symbols.min() < 0:
            symbols = [
                i
                for s in symbols.tolist()
                for i in ([s] if s >= 0 else [self._v.bytes[b] for b in chr(-s - 1).encode()])
            ]
        return np.asarray(symbols, dtype="<u4").tobytes()

    def decode(self, ids: bytes) -> str:
        """The text of encoded ids; the space in front of a text is dropped."""
        text = b"".join(map(self._v.output.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return text.decode("utf-8", "replace").removeprefix(" ")


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode and decode every text: doc_id, ids (binary, 4 bytes each), decoded.

    ``ids`` holds little-endian unsigned 32-bit integers with the begin and end
    ids.  Null texts count as empty.  Other columns are ignored.  The model file
    is read on the driver; workers get its vocabulary.
    """
    vocabulary = sent_to_workers(docs.sparkSession, Vocabulary(model_file))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(vocabulary())
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_TOGETHER):
                part = batch.slice(at, TEXTS_TOGETHER)
                ids = encoder.encode([text or "" for text in part.column(1).to_pylist()])
                decoded = map(encoder.decode, ids)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, pa.binary()), pa.array(decoded, pa.string())],
                    ["doc_id", "ids", "decoded"],
                )

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {key}, ids binary, decoded string")


def encoded_documents(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again.

    Without ``model_file``, ``piece_bpe_32k.model`` in the folder that the
    environment variable TOKENIZER_DIR names is used.  Columns: doc_id, n_tokens,
    ids_sha256, decoded_sha256.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_texts(documents(spark, data_dir), model_file).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
