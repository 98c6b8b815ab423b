"""Removal of lines that repeat across documents.

Lines are compared by a key: the line without white space at its ends, A-Z
lower-cased. Repeated keys are few against all lines, so documents don't join
them. A minimal perfect hash per shard maps each repeated key to a slot of two
compact arrays, a fingerprint and the document that keeps the line. Documents
probe the arrays in one pass over the text. The arrays of one pass have a fixed
largest size; with more keys the text is passed over again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.hashing import WHITE_SPACE, mix
from riskloom.llm.storage import written
from riskloom.sources.tables import read_table

# Keys of one shard, and shards that one pass over the documents holds in memory (16 bytes a key).
SHARD_KEYS = 500_000
PASS_SHARDS = 4
_NO_ID = np.iinfo(np.int64).min
_UPPER = bytes(range(256)).lower()


def line_keys(text: str | None, min_chars: int) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The lines of ``text``, the places of those long enough to compare, and their keys' 128-bit hashes."""
    lines = (text or "").split("\n")
    places, digests = [], []
    for i, line in enumerate(lines):
        if len(line) >= min_chars:
            key = line.strip(WHITE_SPACE.decode())
            if len(key) >= min_chars:
                places.append(i)
                digests.append(xxhash.xxh3_128_digest(key.encode("utf-8", "surrogatepass").translate(_UPPER)))
    return lines, np.array(places, dtype=np.int64), np.frombuffer(b"".join(digests), dtype=np.uint64).reshape(-1, 2)


class PerfectHash:
    """Maps each of n known 64-bit keys to its own slot below n.

    Every level has one bit for about two keys' room each. Keys alone on their
    bit get it, the others go on to the next level. A key's slot is the number
    of set bits before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.before = np.cumsum([0, *[int(x.sum()) for x in levels]])
        self.ranks = [np.cumsum(x, dtype=np.int32) for x in levels]

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels: list[np.ndarray] = []
        while len(keys):
            size = 2 * len(keys) + 1
            at = cls._bit(keys, len(levels), size)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(alone)
            keys = keys[~alone[at]]
        return cls(levels)

    @staticmethod
    def _bit(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(level)) % np.uint64(size)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of every key; -1 for some keys that the hash wasn't built from, any slot for the others."""
        out = np.full(len(keys), -1, dtype=np.int64)
        left = np.arange(len(keys))
        for level, bits in enumerate(self.levels):
            at = self._bit(keys[left], level, len(bits))
            hit = bits[at]
            out[left[hit]] = self.before[level] + self.ranks[level][at[hit]] - 1
            left = left[~hit]
        return out


def _count_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """(key, print, n, last): each key with its documents so far and the largest id among them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[bytes, list[int]] = {}
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                at = doc_id.as_py()
                at = _NO_ID if at is None else at
                for key in {row.tobytes() for row in line_keys(text.as_py(), min_chars)[2]}:
                    if known := seen.get(key):
                        known[0] += 1
                        known[1] = max(known[1], at)
                    else:
                        seen[key] = [1, at]
            keys = np.frombuffer(b"".join(seen), dtype=np.int64).reshape(-1, 2)
            counts = np.array([*seen.values()], dtype=np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(x)) for x in (*keys.T, *counts.T)],
                                             names=["key", "print", "n", "last"])

    return docs.mapInArrow(run, "key long, print long, n long, last long")


def _shard_arrays(repeated: DataFrame, shards: int) -> DataFrame:
    """One row per shard: the perfect hash's levels, and the fingerprints and keeping documents by slot."""

    def build(table: pa.Table) -> pa.Table:
        keys = table["key"].to_numpy().view(np.uint64)
        # Two keys may share their first half; the later ones form further layers of the shard.
        order = np.argsort(keys, kind="stable")
        first = np.concatenate([[True], keys[order][1:] != keys[order][:-1]])
        depth = np.arange(len(keys)) - np.maximum.accumulate(np.where(first, np.arange(len(keys)), 0))
        rows = []
        for layer in range(int(depth.max()) + 1):
            own = order[depth == layer]
            hashed = PerfectHash.build(keys[own])
            slots = hashed.slots(keys[own])
            prints, last = np.empty((2, len(own)), dtype=np.int64)
            prints[slots] = table["print"].to_numpy()[own]
            last[slots] = table["last"].to_numpy()[own]
            rows.append({"shard": table["shard"][0].as_py(), "sizes": [len(x) for x in hashed.levels],
                         "levels": [np.packbits(x).tobytes() for x in hashed.levels],
                         "prints": prints.tobytes(), "last": last.tobytes()})
        return pa.Table.from_pylist(rows, schema=pa.schema([
            ("shard", pa.int64()), ("sizes", pa.list_(pa.int64())), ("levels", pa.list_(pa.binary())),
            ("prints", pa.binary()), ("last", pa.binary())]))

    keyed = repeated.withColumn("shard", F.pmod("key", F.lit(shards)).cast("long"))
    return keyed.groupBy("shard").applyInArrow(
        build, "shard long, sizes array<long>, levels array<binary>, prints binary, last binary")


def _drop_lines(docs: DataFrame, arrays: list, shards: int, min_chars: int) -> DataFrame:
    """One pass: remove the lines whose key is in ``arrays`` and kept by another document."""
    shared = docs.sparkSession.sparkContext.broadcast([tuple(r) for r in arrays])
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probes = [(shard, PerfectHash([np.unpackbits(np.frombuffer(b, np.uint8), count=n).astype(bool)
                                       for b, n in zip(levels, sizes, strict=True)]),
                   np.frombuffer(prints, np.int64), np.frombuffer(last, np.int64))
                  for shard, sizes, levels, prints, last in shared.value]
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                ids = [i.as_py() for i in part.column(0)]
                split = [line_keys(t.as_py(), min_chars) for t in part.column(1)]
                counts = [len(s[1]) for s in split]
                keys = np.concatenate([s[2] for s in split])
                own = np.repeat(np.array([_NO_ID if i is None else i for i in ids], dtype=np.int64), counts)
                drop = np.zeros(len(keys), dtype=bool)
                home = np.mod(keys[:, 0].view(np.int64), shards)
                for shard, hashed, prints, last in probes:
                    mine = np.flatnonzero(home == shard)
                    slots = hashed.slots(keys[mine, 0])
                    mine, slots = mine[slots >= 0], slots[slots >= 0]
                    drop[mine] |= (prints[slots] == keys[mine, 1].view(np.int64)) & (last[slots] != own[mine])
                texts, dropped = [], []
                for (lines, places, _), flags in zip(split, np.split(drop, np.cumsum(counts)[:-1]), strict=True):
                    gone = set(places[flags].tolist())
                    texts.append("\n".join([x for i, x in enumerate(lines) if i not in gone]) if gone
                                 else "\n".join(lines))
                    dropped.append(len(gone))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(texts, pa.string()), part.column(2),
                     pa.array(np.array(dropped) + part.column(3).to_numpy()), *part.columns[4:]], names=names)

    return docs.mapInArrow(run, docs.schema)


def drop_repeated_lines(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 20,
                        min_docs: int = 3) -> DataFrame:
    """Remove lines of ``min_chars`` characters or more that ``min_docs`` or more rows hold, but for the last holder's.

    Returns every row with the kept lines as its text, and with ``n_lines``
    (before) and ``n_dropped``, which replace columns of these names. The row with the largest id keeps its copies;
    rows that tie on it all do. A null id counts as smaller than any other. A
    null or empty text is one empty line, and comes back empty.
    """
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                         F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    repeated = written(_count_lines(source, min_chars).groupBy("key", "print").agg(
        F.sum("n").alias("n"), F.max("last").alias("last")).filter(F.col("n") >= min_docs), "repeated_lines")
    shards = repeated.count() // SHARD_KEYS + 1
    arrays = written(_shard_arrays(repeated, shards), "line_arrays")
    others = [c for c in docs.columns if c not in (text_col, "n_lines", "n_dropped")]
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    out = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"),
                      (F.length(text) - F.length(F.replace(text, F.lit("\n"))) + 1).cast("long").alias("n_lines"),
                      F.lit(0).cast("long").alias("n_dropped"), *[F.col(c).alias(f"c{i}") for i, c in enumerate(others)])
    for first in range(0, shards, PASS_SHARDS):
        if first:
            out = written(out, "kept_lines")
        held = arrays.filter(F.col("shard").between(first, first + PASS_SHARDS - 1)).collect()
        out = _drop_lines(out, held, shards, min_chars)
    return out.select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(others)], F.col("text").alias(text_col),
                      "n_lines", "n_dropped")


def repeated_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and dropped lines of every document, with a digest of the text that stays."""
    kept = drop_repeated_lines(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
