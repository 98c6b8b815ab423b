"""Language identification by nearest centroid.

A text's vector holds its hashed three-byte letter sequences, weighted by
TF-IDF and normalised. Each language has several centroids, found by
clustering its training vectors by cosine, because one language comes in
several styles. A text takes the language of the nearest centroid, and is
rejected when even that one is far outside the distances seen in training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.llm.storage import written
from riskloom.sources.tables import read_table

BUCKETS = 4096
CENTROIDS = 4
# Different labelled texts of each language that the centroids are fitted on.
TRAINING_ROWS = 1500
UNKNOWN = "und"
# A text is rejected below this share of its centroid's low similarities in training.
REJECT_SHARE = 0.4
# Texts with fewer different letter sequences are nearer to nothing by nature, so their limit falls.
FULL_TEXT = 300
_ROUNDS = 8
_LETTER = regex.compile(r"\p{L}")


def _letters_only() -> np.ndarray:
    """Byte map that turns all ASCII but a-z into a space."""
    out = np.arange(256, dtype=np.uint32)
    out[:128] = 32
    out[97:123] = np.arange(97, 123)
    return out


_LETTERS = _letters_only()


def letter_counts(text: str) -> np.ndarray:
    """How often each hashed three-byte sequence occurs in the lower-cased text."""
    code = _LETTERS[np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), dtype=np.uint8)]
    if len(code) < 3:
        return np.zeros(BUCKETS)
    runs = (code[:-2] << 16) | (code[1:-1] << 8) | code[2:]
    runs = runs[(runs & 0xFFFF) != 0x2020]
    return np.bincount(_buckets(runs), minlength=BUCKETS)


def _buckets(runs: np.ndarray) -> np.ndarray:
    return ((runs * np.uint32(2654435761)) >> np.uint32(20)).astype(np.int64)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.sqrt((rows**2).sum(1, keepdims=True)), 1e-12)


def _vectors(texts: list[str], idf: np.ndarray) -> np.ndarray:
    """Normalised TF-IDF rows."""
    counts = np.array([letter_counts(t) for t in texts], dtype=np.float32).reshape(-1, BUCKETS)
    return _unit(np.log1p(counts) * idf)


def _clusters(vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Centroids by cosine, and a low similarity of each one's members (their first percentile)."""
    centers = vectors[:1]
    while len(centers) < min(k, len(vectors)):
        centers = np.vstack([centers, vectors[(vectors @ centers.T).max(1).argmin()]])
    for _ in range(_ROUNDS):
        home = (vectors @ centers.T).argmax(1)
        centers = _unit(np.array([vectors[home == c].sum(0) if (home == c).any() else centers[c]
                                  for c in range(len(centers))]))
    near = vectors @ centers.T
    home = near.argmax(1)
    low = [np.quantile(near[home == c, c], 0.01) if (home == c).any() else 1.0 for c in range(len(centers))]
    return centers, np.array(low)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    centroids: np.ndarray
    low: np.ndarray
    idf: np.ndarray


def fit_languages(labelled: DataFrame, *, text_col: str = "text", lang_col: str = "lang",
                  rows_per_language: int = TRAINING_ROWS) -> LanguageModel:
    """Fit on up to about ``rows_per_language`` different texts of every language, picked by a hash of the text.

    Rows with a null text or language are left out. Without any row left the
    model knows no language and calls every text unknown.
    """
    rows = labelled.select(F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang"))
    rows = rows.filter("text is not null and lang is not null")
    sizes = {r[0]: r[1] for r in rows.groupBy("lang").agg(F.count_distinct(F.xxhash64("text"))).collect()}
    spark = rows.sparkSession
    if not sizes:
        return LanguageModel([], np.zeros((0, BUCKETS)), np.zeros(0), np.ones(BUCKETS))
    rate = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, rows_per_language / n)])
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    sample = written(rows.filter(place < rate[F.col("lang")]).distinct(), "language_sample")

    def holders(table: pa.Table) -> pa.Table:
        held = sum((letter_counts(t) > 0).astype(np.int64) for t in table["text"].to_pylist())
        return pa.table({"n": [len(table)], "held": [held.tolist()]})

    found = sample.groupBy("lang").applyInArrow(holders, "n long, held array<long>").collect()
    held, n = np.sum([r["held"] for r in found], axis=0), sum(r["n"] for r in found)
    idf = spark.sparkContext.broadcast(np.log((1 + n) / (1 + held)).astype(np.float32) + 0.1)

    def cluster(table: pa.Table) -> pa.Table:
        # In a fixed order, since the first vectors start the clusters.
        centers, low = _clusters(_vectors(sorted(table["text"].to_pylist()), idf.value), CENTROIDS)
        return pa.table({"lang": [table["lang"][0].as_py()] * len(low), "center": centers.astype(float).tolist(),
                         "low": low.astype(float)})

    rows = sample.groupBy("lang").applyInArrow(cluster, "lang string, center array<double>, low double").collect()
    rows = sorted(rows, key=lambda r: (r["lang"], r["center"]))
    return LanguageModel([r["lang"] for r in rows], np.array([r["center"] for r in rows], dtype=np.float32),
                         np.array([r["low"] for r in rows]), idf.value)


def identify_languages(docs: DataFrame, model: LanguageModel, *, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine with the nearest centroid) and ``rejected`` to every row.

    Columns of these names in the input are replaced. A null text and one
    without a letter are ``und`` with score 0, and rejected. Centroids at equal
    distance go by language name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c not in ("lang_pred", "score", "rejected")]
    source = docs.select(*kept)
    at_text = kept.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                texts = part.column(at_text).to_pylist()
                able = [i for i, t in enumerate(texts) if t and known.languages and _LETTER.search(t)]
                langs, scores, rejected = [UNKNOWN] * len(texts), np.zeros(len(texts)), np.ones(len(texts), dtype=bool)
                if able:
                    vectors = _vectors([texts[i] for i in able], known.idf)
                    near = vectors @ known.centroids.T
                    best = near.argmax(1)
                    scores[able] = np.clip(near[np.arange(len(able)), best], 0, 1)
                    fullness = np.sqrt(np.minimum(1, (vectors > 0).sum(1) / FULL_TEXT))
                    rejected[able] = scores[able] < REJECT_SHARE * known.low[best] * fullness
                    for i, b in zip(able, best, strict=True):
                        langs[i] = known.languages[b]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(langs), pa.array(scores), pa.array(rejected)],
                                                 names=[*kept, "lang_pred", "score", "rejected"])

    added = T.StructType().add("lang_pred", "string").add("score", "double").add("rejected", "boolean")
    return source.mapInArrow(run, T.StructType([*source.schema, *added]))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them by a checksum of the id."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2).alias("held_out"))
    model = fit_languages(docs.filter("not held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected")
