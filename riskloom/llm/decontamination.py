"""Benchmark passages in documents, found by comparing item-sized windows.

A window of a document that resembles a benchmark item shares most of the
item's word shingles, in whatever order they stand, so it holds at least one of
a few of them, the item's anchors. Documents with an anchor are searched for
stretches that hold enough of the item's shingles, and every window over such a
stretch is compared with the item. Each window is as long as its item. All of
it runs as SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.storage import written
from riskloom.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Anchors up to this number (16 bytes each) are sent to every executor; more are joined by shuffle.
BROADCAST_ANCHORS = 2_000_000


def words_of(text: Column) -> Column:
    """The lower-cased runs of letters and digits of a text."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _shingle_hashes(words: str, size: int) -> Column:
    places = F.sequence(F.lit(1), F.greatest(F.size(words) - size + 1, F.lit(1)))
    return F.transform(places, lambda p: F.xxhash64(*[F.element_at(words, p + i) for i in range(size)]))


def find_passages(docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document and benchmark item that it holds.

    Columns: ``doc_id``, ``item_id``, ``start`` (the passage's first word, from
    1), ``n_words`` and ``similarity``, of the best window and the first of
    equal ones. Letters' case, white space and punctuation don't matter. Items
    shorter than a shingle are found by all of their words; null and wordless
    ones never. Null texts and null ids find nothing, rows that share an id
    count as one document, and other columns are ignored.
    """
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), words_of(F.col(text_col)).alias("words")).filter(
        "doc_id is not null and size(words) > 0")
    items = written(benchmark.select(F.col(item_col).alias("item_id"), words_of(F.col(item_text_col)).alias("item_words"))
                    .filter("size(item_words) > 0").distinct(), "benchmark_words")
    sizes = [r[0] for r in items.select(F.least(F.size("item_words"), F.lit(SHINGLE_WORDS))).distinct().collect()]
    out = None
    for size in sizes or [SHINGLE_WORDS]:
        own = items.filter(F.least(F.size("item_words"), F.lit(SHINGLE_WORDS)) == size)
        found = _find(source, own, size)
        out = found if out is None else out.union(found)
    return out


def _find(source: DataFrame, items: DataFrame, size: int) -> DataFrame:
    hashed = written(items.select("item_id", F.size("item_words").alias("n_words"), _shingle_hashes("item_words", size)
                                  .alias("item_hashes")).withColumn("repeats", _repeats("item_hashes")), "item_shingles")
    anchors = written(_anchors(hashed), "anchors")
    if anchors.count() <= BROADCAST_ANCHORS:
        anchors, hashed = F.broadcast(anchors), F.broadcast(hashed)
    source = source.filter(F.size("words") >= size)
    places = source.select("doc_id", "words", F.explode(F.sequence(F.lit(1), F.size("words") - size + 1)).alias("at"))
    shingles = places.select("doc_id", F.xxhash64(*[F.element_at("words", F.col("at") + i) for i in range(size)]).alias("hash"))
    pairs = written(shingles.join(anchors, "hash").select("doc_id", "item_id").distinct(), "anchored")
    held = source.join(pairs, "doc_id").select("doc_id", "item_id", _shingle_hashes("words", size).alias("hashes"))
    # Pairs without a similar window go after the grouping: a filter before it would work out every window twice.
    best = (held.join(hashed, "item_id").withColumn("starts", _starts()).select("doc_id", "item_id", _best_window().alias("best"))
            .groupBy("doc_id", "item_id").agg(F.max("best").alias("best")).filter("best is not null"))
    return best.select("doc_id", "item_id", (-F.col("best.first")).alias("start"), "best.n_words", "best.similarity")


def _repeats(hashes: str) -> Column:
    """(hash, n) of the shingles that an item holds more than once."""
    counted = F.transform(F.array_distinct(hashes), lambda h: F.struct(
        h.alias("hash"), F.size(F.filter(hashes, lambda other: other == h)).alias("n")))
    return F.filter(counted, lambda c: c["n"] > 1)


def _anchors(hashed: DataFrame) -> DataFrame:
    """(hash, item_id): of each item, one distinct shingle more than a similar window may lack.

    Those that fewest items hold come first.
    """
    rows = hashed.select("item_id", F.size("item_hashes").alias("total"), F.explode(F.array_distinct("item_hashes")).alias("hash"))
    holders = rows.groupBy("hash").agg(F.count("*").alias("holders"))
    return (rows.join(holders, "hash").groupBy("item_id", "total")
            .agg(F.array_sort(F.collect_set(F.struct("holders", "hash"))).alias("ranked"))
            .select("item_id", F.explode(F.slice("ranked", F.lit(1), F.floor(
                F.col("total") * (1 - SIMILARITY) + 1e-9).cast("int") + 1)).alias("pick"))
            .select("pick.hash", "item_id").distinct())


def _starts() -> Column:
    """Where the windows start that hold at least as many of the item's shingles as the similarity takes."""
    total = F.size("item_hashes")
    least = F.ceil(total * SIMILARITY - 1e-9).cast("int")
    shared = F.size(F.array_intersect("hashes", "item_hashes")) + total - F.size(F.array_distinct("item_hashes"))
    hits = F.filter(F.sequence(F.lit(1), F.size("hashes")), lambda p: F.array_contains(
        F.col("item_hashes"), F.element_at("hashes", p)))
    none = F.array().cast("array<int>")

    def over(found: Column) -> Column:
        """Starts of the windows over each run of ``least`` places that fits into one."""
        runs = F.transform(F.sequence(F.lit(1), F.size(found) - least + 1), lambda i: F.struct(
            F.element_at(found, i).alias("first"), F.element_at(found, i + least - 1).alias("last")))
        return F.array_distinct(F.flatten(F.transform(F.filter(runs, lambda r: r["last"] - r["first"] < total), lambda r: F.sequence(
            F.greatest(F.lit(1), r["last"] - total + 1), r["first"]))))

    # A transform over one element names the places, so that they are worked out once.
    found = F.transform(F.array(hits), lambda h: F.when(F.size(h) >= least, over(h)).otherwise(none))
    return F.when(shared >= least, F.element_at(found, 1)).otherwise(none)


def _best_window() -> Column:
    """(similarity, first, n_words) of the most similar window, ``first`` being its start's negative; null if none is similar."""
    total = F.size("item_hashes")

    def compared(start: Column) -> Column:
        window = F.slice("hashes", start, total)
        again = F.aggregate("repeats", F.lit(0), lambda n, r: n + F.greatest(F.lit(0), F.least(
            r["n"], F.size(F.filter(window, lambda h: h == r["hash"]))) - 1))
        shared = F.size(F.array_intersect(window, "item_hashes")) + again
        size = F.least(total, F.size("hashes") - start + 1)
        return F.struct((shared / (size + total - shared)).alias("similarity"), (-start).alias("first"), F.col("n_words"))

    return F.array_max(F.filter(F.transform("starts", compared), lambda w: w["similarity"] >= SIMILARITY))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that each document holds, with their place and similarity."""
    return find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
