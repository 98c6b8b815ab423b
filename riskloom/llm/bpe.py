"""Byte-pair encoding and decoding with a published tokenizer file.

Reads a tokenizer in the JSON format of the ``tokenizers`` library whose model
is BPE over byte symbols with an end-of-word suffix, and gives the ids and the
decoded text that the library gives.

A word's symbols are merged with a segment tree over the ranks of adjacent
pairs. The root holds the leftmost pair of the lowest rank; a merge changes at
most three leaves, each in logarithmic time, so even one very long word costs
n log n steps.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.sources.tables import read_table

# Encoded words that a task keeps, about 300 bytes each; the older half goes when the newer half is full.
CACHED_WORDS = 100_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself, or the next free one from U+0100 on."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class BytePairCodec:
    """Encodes and decodes single texts; built from the tokenizer's JSON text."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        if model["type"] != "BPE" or not model.get("end_of_word_suffix") or spec.get("decoder"):
            raise ValueError("expected a BPE tokenizer with an end-of-word suffix and no decoder")
        vocab, suffix = model["vocab"], model["end_of_word_suffix"]
        self.names = {i: t for t, i in vocab.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names.update({i: t for t, i in self.special.items()})
        self.inner = [vocab[c] for c in byte_symbols()]
        self.last = [vocab[c + suffix] for c in byte_symbols()]
        self.ranks: dict[tuple[int, int], int] = {}
        self.merged: list[int] = []
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks[vocab[left], vocab[right]] = rank
            self.merged.append(vocab[left + right])
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(split).findall
        self.splits_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split
        self.young: dict[str, tuple[bytes, str]] = {}
        self.old: dict[str, tuple[bytes, str]] = {}

    def merge(self, symbols: list[int]) -> list[int]:
        """Merge the leftmost pair of the lowest rank until no pair has a rank."""
        n = len(symbols)
        if n < 2:
            return symbols
        rank, none = self.ranks.get, len(self.merged)
        symbols = [*symbols]
        size = 1 << (n - 2).bit_length()
        tree = [none * n] * (2 * size)
        for i in range(n - 1):
            tree[size + i] = rank((symbols[i], symbols[i + 1]), none) * n + i
        for i in range(size - 1, 0, -1):
            a, b = tree[2 * i], tree[2 * i + 1]
            tree[i] = a if a < b else b
        after, before = [*range(1, n + 1)], [*range(-1, n - 1)]

        def put(at: int, value: int) -> None:
            at += size
            tree[at] = value
            while at > 1:
                a, b = tree[at], tree[at ^ 1]
                at >>= 1
                low = a if a < b else b
                if tree[at] == low:
                    break
                tree[at] = low

        while tree[1] < none * n:
            best, left = divmod(tree[1], n)
            right = after[left]
            symbols[left] = self.merged[best]
            symbols[right] = -1
            after[left] = following = after[right]
            if following < n:
                before[following] = left
                put(right, none * n)
                put(left, rank((symbols[left], symbols[following]), none) * n + left)
            else:
                put(left, none * n)
            if before[left] >= 0:
                put(before[left], rank((symbols[before[left]], symbols[left]), none) * n + before[left])
        return [s for s in symbols if s >= 0]

    def _word(self, word: str) -> tuple[bytes, str]:
        found = self.old.get(word)
        if found is None:
            data = word.encode()
            ids = self.merge([*[self.inner[b] for b in data[:-1]], self.last[data[-1]]])
            found = np.array(ids, dtype="<u4").tobytes(), self.decode(ids)
        if len(self.young) >= CACHED_WORDS // 2:
            self.young, self.old = {}, self.young
        if len(word) <= 100:
            self.young[word] = found
        return found

    def pieces(self, text: str) -> list[tuple[bytes, str]]:
        """(ids as little-endian unsigned 32-bit integers, decoded text) of every word of ``text``, in order."""
        out = []
        for i, part in enumerate(self.splits_special(text) if self.special else [text]):
            if i % 2:
                out.append((np.array([self.special[part]], dtype="<u4").tobytes(), part))
                continue
            # A capital sigma always becomes a plain small one, wherever it stands in a word.
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            known = self.young.get
            out += [known(w) or self._word(w) for w in self.words(part)]
        return out

    def decode(self, ids: list[int]) -> str:
        """The tokens' names, joined by spaces."""
        return " ".join([self.names[i] for i in ids])


def encode_texts(docs: DataFrame, tokenizer_file: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids`` and ``decoded`` for every row.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers, the
    layout of token files for training. Null texts count as empty and have no
    tokens. Special tokens are not added, but their strings in a text are
    encoded as such. Other columns are ignored; repeated rows stay.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One for each task: the Python process outlives it, and would hold the tables and words during all later work.
        codec = BytePairCodec(definition.value)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                pieces = [codec.pieces(t.as_py() or "") for t in part.column(1)]
                ids = [b"".join([p[0] for p in ps]) for ps in pieces]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary()),
                     pa.array([" ".join([p[1] for p in ps]) for ps in pieces], pa.string())],
                    names=["doc_id", "n_tokens", "ids", "decoded"])

    source = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    return source.mapInArrow(run, "doc_id long, n_tokens long, ids binary, decoded string")


def default_tokenizer() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of its decoded text."""
    encoded = encode_texts(read_table(spark, folder, "documents"), default_tokenizer())
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
