"""Stupid-backoff language-model scores of documents against the whole corpus.

Documents are packed into blocks of word codes. Each block counts its own
n-grams first, so the count tables get one entry per n-gram and block, however
often it occurs. The tables are partitioned by the n-gram's hash and send every
block the corpus totals of its own n-grams, with which it scores its documents.
No task holds all uses of a word. The orders are counted one after another, and
only their totals are kept, so the disk holds the hashes of one order at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.hashing import mix, word_hashes
from riskloom.llm.storage import discard, written
from riskloom.sources.tables import read_table

BACKOFF = 0.4
MIN_COUNT = 2
# Words of the longest n-grams.
ORDER = 3
# Characters of text whose n-grams one part of the count tables holds, on average.
PART_CHARS = 8_000_000
# Characters of the texts that one block holds; a longer text is a block of its own.
BLOCK_CHARS = 2_000_000
_CODE = np.uint64((1 << 40) - 1)
# Stands before a text's first word.
_START = np.uint64(1)
_RATIO = np.uint64(0x9E3779B97F4A7C17)
_SCORES = "doc_id long, n_words long, log_score double"
_BLOCKS = "ids binary, lengths binary, words binary, n_words long"
_COUNTS = "block long, part long, keys binary, n binary, ends binary"
_TOTALS = "block long, part long, n binary, ends binary"


def _narrow(codes: np.ndarray) -> bytes:
    """40-bit codes as five bytes each."""
    return codes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def _wide(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 5, 8), dtype=np.uint8)
    out[:, :5] = np.frombuffer(data, np.uint8).reshape(-1, 5)
    return out.reshape(-1).view("<u8")


def _planes(values: np.ndarray) -> bytes:
    """How many bytes the largest value takes, then all lowest bytes, all next ones and so on. Most counts take one."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return bytes([width]) + values.view(np.uint8).reshape(-1, values.itemsize).T[:width].tobytes()


def _from_planes(data: bytes, kind: str) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    out = np.zeros((planes.shape[1], np.dtype(kind).itemsize), dtype=np.uint8)
    out[:, :len(planes)] = planes.T
    return out.view(kind).reshape(-1)


def _block(ids: list[int], words: list[np.ndarray]) -> pa.RecordBatch:
    lengths = np.array([len(w) for w in words], dtype="<u4")
    return pa.RecordBatch.from_pydict({
        "ids": [np.array(ids, dtype=np.int64).tobytes()], "lengths": [lengths.tobytes()],
        "words": [_narrow(np.concatenate(words))], "n_words": [int(lengths.sum())]})


def _grams(words: np.ndarray, lengths: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Places in a block's texts, each text led by its mark: how many stand before it in its text, whether it is the
    last, and per order the hash of the n-gram that ends there. Only n-grams within a text count."""
    sizes = lengths[lengths > 0].astype(np.int64) + 1
    first = np.cumsum(sizes) - sizes
    depth = np.arange(sizes.sum()) - np.repeat(first, sizes)
    last = np.zeros(len(depth), dtype=bool)
    last[first + sizes - 1] = True
    text = np.full(len(depth), _START)
    text[depth > 0] = words
    keys = [mix(text + _RATIO)]
    for _ in range(1, order):
        keys.append(mix(np.roll(keys[-1], 1) * _RATIO + text))
    return depth, last, keys


def score_documents(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", backoff: float = BACKOFF,
                    min_count: int = MIN_COUNT, order: int = ORDER) -> DataFrame:
    """``doc_id``, ``n_words``, ``log_score`` (natural log, summed over the words) and ``perplexity`` per document.

    A word w after the words h scores c(h, w) / c(h) if the n-gram occurs
    ``min_count`` times in the corpus, where c(h) counts the uses of h before a
    word. Else it scores ``backoff`` times its score after one word less, and in
    the end c(w) / N over all N words of the corpus. h has up to ``order`` - 1
    words; a text's first word follows a mark of its own.
    Texts without words, null ones included, have 0 words, score 0 and a null
    perplexity. Rows that share an id count as one document, null ids too. Other
    columns are ignored. Words are told apart by 40-bit codes: of ten million different words, about 90 share theirs.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    parts = int((source.agg(F.sum(F.length("text"))).first()[0] or 0) // PART_CHARS + 1)
    missing = np.iinfo(np.int64).min

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, words, size = [], [], 0
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_pylist()
            for at, text, own in zip(batch.column(0).fill_null(missing).to_pylist(), batch.column(1), sizes, strict=True):
                if words and size + own > BLOCK_CHARS:
                    yield _block(ids, words)
                    ids, words, size = [], [], 0
                ids.append(at)
                words.append(word_hashes(text.as_py()) & _CODE)
                size += own
        if words:
            yield _block(ids, words)

    def counter(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        """Counts of every block's n-grams of k + 1 words, cut into the parts of the count table."""

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block, lengths, words in zip(*[batch[n] for n in ("block", "lengths", "words")], strict=True):
                    depth, last, keys = _grams(_wide(words.as_py()), np.frombuffer(lengths.as_py(), "<u4"), k + 1)
                    known, place = np.unique(keys[k][depth >= k], return_inverse=True)
                    n = np.bincount(place, minlength=len(known)).astype("<u4")
                    ends = np.bincount(place[last[depth >= k]], minlength=len(known)).astype("<u4")
                    cuts = np.searchsorted((known >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32), np.arange(parts + 1))
                    held = np.flatnonzero(np.diff(cuts))
                    yield pa.RecordBatch.from_pydict({
                        "block": pa.array([block.as_py()] * len(held), pa.int64()), "part": pa.array(held, pa.int64()),
                        "keys": pa.array([_planes(np.diff(known[cuts[p]:cuts[p + 1]], prepend=np.uint64(0))) for p in held],
                                         pa.binary()),
                        **{name: pa.array([_planes(a[cuts[p]:cuts[p + 1]]) for p in held], pa.binary())
                           for name, a in (("n", n), ("ends", ends))}})

        return count

    def add_up(table: pa.Table) -> pa.Table:
        keys = [np.cumsum(_from_planes(k.as_py(), "<u8"), dtype=np.uint64) for k in table["keys"]]
        cuts = np.cumsum([len(k) for k in keys])[:-1]
        _, place = np.unique(np.concatenate(keys), return_inverse=True)
        out = {"block": table["block"], "part": table["part"]}
        for name in ("n", "ends"):
            own = np.concatenate([_from_planes(d.as_py(), "<u4") for d in table[name]])
            total = np.bincount(place, own).astype("<i8")[place]
            out[name] = pa.array([_planes(t) for t in np.split(total, cuts)], pa.binary())
        return pa.table(out)

    def score(block: pa.Table, totals: pa.Table) -> pa.Table:
        ids, lengths, words = (block[n][0].as_py() for n in ("ids", "lengths", "words"))
        ids, lengths = np.frombuffer(ids, np.int64), np.frombuffer(lengths, "<u4")
        depth, _, keys = _grams(_wide(words), lengths, order)
        at = {(k, part): i for i, (k, part) in enumerate(zip(totals["k"].to_pylist(), totals["part"].to_pylist(), strict=True))}
        before, result = None, np.zeros(len(depth))
        for k in range(order):
            inside = depth >= k
            own = [at[place] for place in sorted(at) if place[0] == k]
            counts, uses = np.zeros(len(depth)), np.ones(len(depth))
            if inside.any():
                place = np.unique(keys[k][inside], return_inverse=True)[1]
                n, ends = (np.concatenate([_from_planes(totals[name][i].as_py(), "<i8") for i in own])[place]
                           for name in ("n", "ends"))
                counts[inside], uses[inside] = n, n - ends
            if k == 0:
                result = np.log(counts / n_words)
            else:
                often = inside & (counts >= min_count)
                result = np.where(often, np.log(np.maximum(counts, 1) / np.maximum(before, 1)), result + inside * np.log(backoff))
            before = np.roll(uses, 1)
        doc = np.repeat(np.arange(len(ids)), lengths)
        held = lengths > 0
        return pa.table({"doc_id": ids[held], "n_words": lengths[held].astype(np.int64),
                         "log_score": np.bincount(doc, result[depth > 0], len(ids))[held]})

    blocks = written(source.mapInArrow(pack, _BLOCKS).filter("n_words > 0").withColumn(
        "block", F.monotonically_increasing_id()), "word_blocks")
    n_words = blocks.agg(F.sum("n_words")).first()[0] or 1
    tables = [written(blocks.select("block", "lengths", "words").mapInArrow(counter(k), _COUNTS).groupBy("part")
                      .applyInArrow(add_up, _TOTALS).withColumn("k", F.lit(k)), "ngram_totals") for k in range(order)]
    totals = reduce(DataFrame.union, tables)
    scores = written(blocks.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(score, _SCORES), "block_scores")
    discard(blocks, *tables)
    summed = scores.groupBy("doc_id").agg(F.sum("n_words").alias("n_words"), F.sum("log_score").alias("log_score"))
    ids = source.select(F.coalesce("id", F.lit(missing)).alias("doc_id")).distinct()
    return ids.join(summed, "doc_id", "left").select(
        F.when(F.col("doc_id") != missing, F.col("doc_id")).alias("doc_id"), F.coalesce("n_words", F.lit(0)).alias("n_words"),
        F.coalesce("log_score", F.lit(0.0)).alias("log_score"), F.exp(-F.col("log_score") / F.col("n_words")).alias("perplexity"))


def corpus_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How well the corpus's own n-grams predict each document."""
    return score_documents(read_table(spark, folder, "documents"))
