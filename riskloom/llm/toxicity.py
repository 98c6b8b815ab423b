"""Toxicity scores from boosted trees over dense features of the whole text.

The features are densities of a learned lexicon, how near its words stand to a
second-person word, and the rates of capitals, punctuation and disguised words.
Every labelled row serves all three steps: the lexicon, the trees and the
isotonic map from tree scores to probabilities. To keep the steps honest, the
sample is split into folds by a hash of the text, so that copies stay together.
A row's features come from a lexicon, and its score for the map from trees,
that were learned on the other folds.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.llm.storage import written
from riskloom.sources.tables import read_table

# Labelled rows that the model is fitted on, at most about.
TRAINING_ROWS = 24_000
FOLDS = 3
TREES = 12
DEPTH = 3
# Lexicon entries are word beginnings of this many letters, so that inflected forms count.
STEM = 4
MIN_HOLDERS = 4
LEXICON_TERMS = 4000
MILD, STRONG = 1.5, 3.0
NEAR_WORDS = 6
# Second-person words of English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours u ur du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti usted ustedes".split())
FEATURES = ("strong_density", "mild_density", "strong_words", "weight", "near_second_person", "capitals", "punctuation",
            "disguised", "length")

_WORDS = re.compile(r"[^\W_]+")
_DISGUISED = re.compile(r"[^\W\d_][\d@$!*]+[^\W\d_]")
_MARKS = str.maketrans("", "", "!?*#$%&@")


def text_features(text: str, lexicon: dict[str, float]) -> list[float]:
    """The values of FEATURES for one text; all 0 for a text without words."""
    words = _WORDS.findall(text.lower())
    if not words:
        return [0.0] * len(FEATURES)
    known = lexicon.get
    found = [(i, w) for i, w in enumerate([known(x[:STEM], 0.0) for x in words]) if w]
    strong = [i for i, w in found if w >= STRONG]
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR_WORDS): i + NEAR_WORDS + 1]) for i in strong)
    n, chars = len(words), len(text)
    capitals = sum(map(str.isupper, _WORDS.findall(text))) / n if not text.islower() else 0.0
    return [len(strong) / n, (len(found) - len(strong)) / n, math.log1p(len(strong)), sum(w for _, w in found) / n,
            near / (len(strong) or 1), capitals, (chars - len(text.translate(_MARKS))) / chars,
            len(_DISGUISED.findall(text)) / n, math.log1p(n)]


def _with_features(rows: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    """Replace the column ``text``, the last one, by the vector ``features``."""
    shared = rows.sparkSession.sparkContext.broadcast(lexicon)
    names = rows.columns[:-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [text_features(t.as_py() or "", shared.value) for t in batch.column(len(names))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(values, pa.list_(pa.float64()))],
                                             names=[*names, "values"])

    schema = T.StructType([*rows.select(*names).schema, T.StructField("values", T.ArrayType(T.DoubleType()))])
    return rows.mapInArrow(run, schema).select(*names, array_to_vector("values").alias("features"))


def learn_lexicon(rows: DataFrame) -> dict[str, float]:
    """Word beginnings with the log ratio of their share of toxic texts to that of others, where it is high."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [Counter(), Counter()]
            for toxic, text in zip(batch.column(0), batch.column(1), strict=True):
                held[toxic.as_py()].update({w[:STEM] for w in _WORDS.findall((text.as_py() or "").lower())
                                            if len(w) >= STEM})
            terms = sorted(held[0].keys() | held[1].keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array(terms, pa.string()), *[pa.array([h[t] for t in terms], pa.int64()) for h in held]],
                names=["term", "clean", "toxic"])

    sizes = {r[0]: r[1] for r in rows.groupBy("toxic").count().collect()}
    weight = F.log((F.col("toxic") + 0.5) / (sizes.get(1, 0) + 1)) - F.log((F.col("clean") + 0.5) / (sizes.get(0, 0) + 1))
    counted = rows.select("toxic", "text").mapInArrow(run, "term string, clean long, toxic long").groupBy("term").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    best = (counted.filter(F.col("toxic") + F.col("clean") >= MIN_HOLDERS).select("term", weight.alias("weight"))
            .filter(F.col("weight") >= MILD).orderBy(F.desc("weight"), "term").limit(LEXICON_TERMS))
    return {r[0]: r[1] for r in best.collect()}


@dataclass(frozen=True)
class ToxicityModel:
    """``trees`` and ``calibration`` are None when a fold lacks a class; ``rate`` is the sample's share of toxic rows."""

    lexicon: dict[str, float]
    trees: Any
    calibration: Any
    rate: float


def fit_toxicity(labelled: DataFrame, *, text_col: str = "text", label_col: str = "toxic",
                 max_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on about ``max_rows`` labelled rows, picked by a hash of the text; null labels are left out."""
    rows = labelled.select(F.col(label_col).cast("int").alias("toxic"),
                           F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")).filter("toxic in (0, 1)")
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_003))
    sample = written(rows.filter(place < 1_000_003 * min(1.0, max_rows / max(rows.count(), 1))).withColumn(
        "fold", F.pmod(F.xxhash64("text", F.lit(1)), F.lit(FOLDS))), "toxicity_sample")
    seen = {(r[0], r[1]): r[2] for r in sample.groupBy("fold", "toxic").count().collect()}
    toxic, total = sum(n for (_, t), n in seen.items() if t), sum(seen.values())
    if any(not seen.get((fold, t)) for fold in range(FOLDS) for t in (0, 1)):
        return ToxicityModel({}, None, None, toxic / total if total else 0.0)
    rows = sample.select("fold", F.col("toxic").cast("double").alias("toxic"), "text")
    parts = [_with_features(rows.filter(F.col("fold") == fold), learn_lexicon(sample.filter(F.col("fold") != fold)))
             for fold in range(FOLDS)]
    ready = written(reduce(DataFrame.union, parts).select("fold", "toxic", vector_to_array("features").alias("values")),
                    "toxicity_features")
    ready = ready.select("fold", "toxic", array_to_vector("values").alias("features")).coalesce(4)
    learner = GBTClassifier(labelCol="toxic", maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=1, maxBins=64, cacheNodeIds=False)
    unseen = [learner.fit(ready.filter(F.col("fold") != fold)).transform(ready.filter(F.col("fold") == fold))
              .select("toxic", vector_to_array("probability")[1].alias("raw")) for fold in range(FOLDS)]
    calibration = IsotonicRegression(labelCol="toxic", featuresCol="raw", predictionCol="score").fit(reduce(DataFrame.union, unseen))
    return ToxicityModel(learn_lexicon(sample), learner.fit(ready), calibration, toxic / total)


def score_toxicity(docs: DataFrame, model: ToxicityModel, *, text_col: str = "text") -> DataFrame:
    """Replace the text by ``score``, the probability that the document is toxic.

    All other columns stay, but for one already named ``score``. Null and empty
    texts are scored as texts without words.
    """
    others = [c for c in docs.columns if c not in (text_col, "score")]
    if model.trees is None:
        return docs.select(*others, F.lit(model.rate).alias("score"))
    inner = [f"c{i}" for i in range(len(others))]
    source = docs.select(*[F.col(c).alias(i) for c, i in zip(others, inner, strict=True)], F.col(text_col).cast("string"))
    scored = model.trees.transform(_with_features(source, model.lexicon)).select(
        *inner, vector_to_array("probability")[1].alias("raw"))
    return model.calibration.transform(scored).select(
        *[F.col(i).alias(c) for c, i in zip(others, inner, strict=True)],
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")).alias("score"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels by a checksum of the id."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1).alias("held_out"), "text")
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic")
    model = fit_toxicity(docs.filter("not held_out").join(labels, "doc_id"))
    return score_toxicity(docs, model).withColumn("predicted", F.when(F.col("score") >= 0.7, 1).otherwise(0))
