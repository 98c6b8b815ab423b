"""Exact similarity join of documents on their word n-gram sets.

Two sets link when their Jaccard similarity reaches a threshold, which bounds
how many elements may differ: with t the sum of both sizes, at most
t * (1 - J) / (1 + J). The join finds every link's component in three steps.

1. Index lists. A set is cut by hash into a fixed number of parts for its size
   class, one more than can differ, so linked sets agree on a whole part. Each
   part value is an index list. Before the first part on which two sets agree
   every part differs, so a set skips all lists at positions beyond the number
   of differences that it may have.
2. Leaders. In every list the best connected set is the leader, and only
   the leader is compared with the others, element by element. In a short list
   the sets still in different components are then compared with each other.
3. Derived answers. A member's difference from its leader stands for the whole
   set. Two members that are close enough to the leader link by the triangle
   inequality, and one link each to the closest member states that. All other
   linked members share an element among the rarest of their differences, so
   those elements form the next, much smaller index lists. The steps repeat
   until no list holds two components.

No step lists the pairs within a large group, and no link between two texts is lost.
Sets are compared as 64-bit hashes of their n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.components import connected_components
from riskloom.llm.hashing import mix, shingles, word_hashes
from riskloom.llm.storage import discard, written
from riskloom.sources.tables import read_table

# Upper size of a class over its lower size.
CLASS_RATIO = 2
# Lists of up to this many sets are settled by comparing all of their pairs.
SHORT_LIST = 128
# Keys that are brought together at once, and the most parts that they are cut into for it: each part reads the index again.
KEYS_AT_ONCE = 8_000_000
MOST_KEY_PARTS = 16
# Bits of a set's sketch, which rules out most unlinked pairs before their elements are compared.
SKETCH_BITS = 1024
_SEED = np.uint64(0x8CB92BA72F3D8DD7)


def max_difference(total: int, similarity: tuple[int, int]) -> int:
    """Most elements in which two linked sets with ``total`` elements together may differ."""
    num, den = similarity
    return total * (den - num) // (den + num)


def size_classes(n: int, similarity: tuple[int, int]) -> list[tuple[int, int]]:
    """(class's lower size, number of parts) of the classes in which a set of ``n`` elements meets its partners.

    Partners of one pair meet in the larger one's class, so a set joins its own
    class and every class in reach above it.
    """
    num, den = similarity
    low, found = 1, []
    while low <= n * den // num:
        high = max(low + 1, int(low * CLASS_RATIO) + 1)
        if high > n:
            found.append((low, max_difference(2 * (high - 1), similarity) + 1))
        low = high
    return found


def list_keys(elements: np.ndarray, similarity: tuple[int, int]) -> np.ndarray:
    """Keys of the index lists that hold the set ``elements``.

    Each difference spoils one part at most. A set with more parts in use than
    it may have differences therefore shares one of those with every partner,
    and needs no list of an empty part. Only a set with fewer joins these too.
    """
    n = len(elements)
    num, den = similarity
    own = max_difference(n + n * den // num, similarity)
    keys = []
    for low, parts in size_classes(n, similarity):
        content = np.zeros(parts, dtype=np.uint64)
        part = (elements % np.uint64(parts)).astype(np.int64)
        np.add.at(content, part, mix(elements ^ _SEED))
        used = np.unique(part)
        used = used[: own + 1] if len(used) > own else np.union1d(used, np.arange(min(parts, own + 1)))
        place = np.arange(parts, dtype=np.uint64) + (np.uint64(low) << np.uint64(32))
        keys.append(mix(content + mix(place))[used])
    return np.concatenate(keys) if keys else elements


def _element_set(text: str | None, size: int) -> np.ndarray:
    return np.unique(shingles(word_hashes(text), size))


def _long_lists(values: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, values)]).astype(np.int32)
    flat = np.concatenate(values).view(np.int64) if values else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))


def parity_sketch(elements: np.ndarray, bits: int = SKETCH_BITS) -> np.ndarray:
    """Whether an odd number of elements falls on each bit.

    Two sketches differ in at most as many bits as the sets do in elements,
    since common elements cancel out. The halves of a sketch, laid over each other, are one of half its ``bits``.
    """
    odd = np.bincount((elements % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool)).view(np.uint64)


def _signature(elements: np.ndarray) -> int:
    """A hash of the whole set; equal sets have equal ones."""
    return int((mix(elements + _SEED).sum(dtype=np.uint64) + np.uint64(len(elements))).view(np.int64))


def _index(docs: DataFrame, size: int, similarity: tuple[int, int]) -> DataFrame:
    """Per document: its set's size, signature, list keys and sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                sets = [_element_set(t.as_py(), size) for t in part.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([_signature(s) for s in sets], pa.int64()),
                     _long_lists([list_keys(s, similarity) for s in sets]),
                     _long_lists([parity_sketch(s) for s in sets])],
                    names=["id", "n", "node", "keys", "sketch"])

    return docs.mapInArrow(run, "id long, n long, node long, keys array<long>, sketch array<long>")


def _sets(docs: DataFrame, size: int) -> DataFrame:
    """Per document: its set's signature, size, elements, and a sketch with at least a bit for each of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                sets = [_element_set(t.as_py(), size) for t in batch.column(1).slice(at, 1000)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_signature(s) for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                     _long_lists(sets),
                     _long_lists([parity_sketch(s, max(SKETCH_BITS, 1 << len(s).bit_length())) for s in sets])],
                    names=["node", "n", "elements", "sketch"])

    return docs.mapInArrow(run, "node long, n long, elements array<long>, sketch array<long>")


def _shared(sets: DataFrame) -> DataFrame:
    """(key, path, node, n) of the lists that hold more than one set.

    Most lists hold a single one, so the keys of the others are stored first:
    with their size known, Spark can broadcast them while they are few. A large
    index is gone through in parts by key, so that only one part's keys lie in shuffle files. It is stored for that,
    or every part would work out ``sets`` again.
    """
    n_keys = sets.agg(F.sum(F.size("keys"))).first()[0] or 0
    parts = max(1, min(MOST_KEY_PARTS, -(-n_keys // KEYS_AT_ONCE)))
    stored = [written(sets.select("node", "n", "keys"), "distinct_sets")] if parts > 1 else []
    sets = stored[0] if stored else sets
    found = []
    for part in range(parts):
        keys = F.col("keys") if parts == 1 else F.filter("keys", lambda key: F.pmod(key, F.lit(parts)) == part)
        lists = sets.select(F.explode(keys).alias("key"), F.lit(0).cast("long").alias("path"), "node", "n")
        several = written(lists.groupBy("key").count().filter("count > 1").select("key"), "shared_keys")
        found.append(written(lists.join(several, "key"), "lists"))
        discard(several)
    if parts == 1:
        return found[0]
    lists = written(reduce(DataFrame.union, found), "lists")
    discard(*found, *stored)
    return lists


def _no_longer(sketch: Column, other: Column) -> Column:
    """``sketch``, laid over itself where it is twice as long as ``other``. Sets that differ more in size never link."""
    half = F.size(other)
    folded = F.zip_with(F.slice(sketch, F.lit(1), half), F.slice(sketch, half + 1, half), lambda x, y: x.bitwiseXOR(y))
    return F.when(F.size(sketch) > half, folded).otherwise(sketch)


def _may_link(a: str, b: str, similarity: tuple[int, int]) -> Column:
    """Whether the sets in the structs ``a`` and ``b`` (n, sketch) may link by their sizes and sketches."""
    num, den = similarity
    most = (F.col(f"{a}.n") + F.col(f"{b}.n")) * (den - num)
    own, other = F.col(f"{a}.sketch"), F.col(f"{b}.sketch")
    own, other = _no_longer(own, other), _no_longer(other, own)
    apart = F.aggregate(F.zip_with(own, other, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, x: total + x)
    return (F.abs(F.col(f"{a}.n") - F.col(f"{b}.n")) * (den + num) <= most) & (apart * (den + num) <= most)


def _led(sized: DataFrame, sketches: DataFrame, similarity: tuple[int, int]) -> DataFrame:
    """(path, node, n, leader, leader_n, settled): each list's sets beside its leader.

    The leader is the set that most others share lists with. ``settled`` is
    true for short lists, which need no next round. Their sets are left out
    where the sketches show that they do not link with the leader.
    """
    reach = sized.groupBy("node").agg(F.sum("size").alias("reach"))
    leaders = sized.join(reach, "node").groupBy("key").agg(F.max(F.struct("reach", "node", "n")).alias("top"))
    settled = F.col("size") <= SHORT_LIST
    pairs = sized.join(leaders, "key").filter("node <> top.node").select(
        F.when(settled, F.lit(0)).otherwise(F.col("path")).cast("long").alias("path"), "node",
        F.col("top.node").alias("leader"), settled.alias("settled")).distinct()
    own = sketches.select("node", F.struct("n", "sketch").alias("own"))
    top = own.select(F.col("node").alias("leader"), F.col("own").alias("top"))
    return pairs.join(own, "node").join(top, "leader").filter(
        ~F.col("settled") | _may_link("own", "top", similarity)).select(
        "path", "node", "own.n", "leader", F.col("top.n").alias("leader_n"), "settled")


def _open_pairs(sized: DataFrame, labels: DataFrame, sketches: DataFrame, similarity: tuple[int, int]) -> DataFrame:
    """The pairs of short lists that are in different components and may link by their sketches, as from :func:`_led`."""
    short = _with_components(sized.filter(F.col("size") <= SHORT_LIST), labels)
    spread = (short.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
              .filter("low <> high").select("key"))
    one = (short.select("key", "node", "component").join(spread, "key").join(sketches, "node")
           .select("key", F.struct("node", "n", "component", "sketch").alias("one")))
    other = one.withColumnRenamed("one", "other")
    return one.join(other, "key").filter(
        (F.col("one.node") < F.col("other.node")) & (F.col("one.component") != F.col("other.component"))
        & _may_link("one", "other", similarity)).select(
        F.lit(0).cast("long").alias("path"), "one.node", "one.n", F.col("other.node").alias("leader"),
        F.col("other.n").alias("leader_n"), F.lit(True).alias("settled")).distinct()


def _with_components(rows: DataFrame, labels: DataFrame) -> DataFrame:
    return rows.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))


def _differences(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Each compared set's number of differences from its leader, and the differences of those not yet settled."""
    theirs = sets.select(F.col("node").alias("leader"), F.col("elements").alias("leader_elements"))
    apart = F.concat(F.array_except("elements", "leader_elements"), F.array_except("leader_elements", "elements"))
    return (members.join(sets, "node").join(theirs, "leader")
            .select("path", "node", "n", "leader", "leader_n", "settled", apart.alias("apart"))
            .select("path", "node", "n", "leader", "leader_n", "settled", F.size("apart").cast("long").alias("apart_n"),
                    F.when(~F.col("settled"), F.col("apart")).alias("apart")))


def _compared(pairs: DataFrame, source: DataFrame, ids: DataFrame, size: int, similarity: tuple[int, int]) -> DataFrame:
    """:func:`_differences` of ``pairs``. Only the texts that take part are read and turned into sets.

    A short sketch is full for a long set. Settled pairs are therefore checked again with
    sketches as long as the sets, before the elements of those left are brought together.
    """
    pairs = written(pairs, "pairs")
    nodes = pairs.select("node").union(pairs.select("leader")).distinct()
    needed = written(ids.join(nodes, "node", "left_semi").select("id"), "compared_ids")
    sets = written(_sets(source.join(needed, "id", "left_semi"), size).dropDuplicates(["node"]), "sets")
    own = sets.filter(F.col("n") > SKETCH_BITS // 2).select("node", F.struct("n", "sketch").alias("own"))
    top = own.select(F.col("node").alias("leader"), F.col("own").alias("top"))
    apart = written(pairs.filter("settled").join(own, "node").join(top, "leader").filter(~_may_link("own", "top", similarity))
                    .select("node", "leader"), "unlinked_pairs")
    left = pairs.join(apart.withColumn("settled", F.lit(True)), ["node", "leader", "settled"], "left_anti").select(*pairs.columns)
    found = written(_differences(left, sets.select("node", "elements")), "differences")
    discard(pairs, needed, sets, apart)
    return found


def _links(found: DataFrame, similarity: tuple[int, int]) -> DataFrame:
    """Links (a, b) that the differences prove.

    Sets a and b link when (den + num) * |a ^ b| <= (den - num) * (|a| + |b|).
    ``slack`` is a set's share of that inequality when it is reached through the
    leader: two sets whose slacks add up to 0 or more link for certain.
    """
    num, den = similarity
    slack = F.col("n") * (den - num) - F.col("apart_n") * (den + num)
    own = found.select("node", "leader", "leader_n", slack.alias("slack"))
    direct = own.filter(F.col("slack") + F.col("leader_n") * (den - num) >= 0).select(
        F.col("node").alias("a"), F.col("leader").alias("b"))
    closest = own.groupBy("leader").agg(F.max(F.struct("slack", "node")).alias("best"))
    derived = (own.join(closest, "leader").filter("node <> best.node and slack + best.slack >= 0")
               .select(F.col("node").alias("a"), F.col("best.node").alias("b")))
    return direct.union(derived)


def similar_documents(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                      similarity: tuple[int, int] = (80, 100)) -> DataFrame:
    """Components of documents whose n-gram sets are similar.

    ``similarity`` is a fraction (numerator, denominator) above 0. Returns one
    row per input row: ``doc_id``, ``n_shingles`` (size of its set) and
    ``component_id`` (smallest id reachable by links, its own included).

    Null, empty and blank texts have an empty set and link with nothing. A text
    of fewer than ``shingle_words`` words is one n-gram. Rows with a null id are
    kept and count as larger than any id. Rows that repeat an id stay apart
    unless their texts link. Other columns are ignored.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    indexed = written(_index(source, shingle_words, similarity), "set_index")
    rows = written(indexed.select("id", "n", "node"), "set_sizes")
    ids = written(rows.filter("n > 0 and id is not null").groupBy("node").agg(F.min("id").alias("id")), "set_ids")
    first = ids.withColumnRenamed("id", "first_id")
    repeats = written(rows.join(first, "node").filter("id <> first_id").select("id", "node"), "repeated_sets")
    one_each = indexed.filter("n > 0 and id is not null").join(repeats, ["id", "node"], "left_anti")
    lists = _shared(one_each)
    if lists.isEmpty():
        discard(indexed, ids, repeats, lists)
        return _described(rows, None)

    listed = lists.select("node").distinct()
    sketches = written(one_each.select("node", "n", "sketch").join(listed, "node", "left_semi")
                       .dropDuplicates(["node"]), "sketches")
    discard(indexed, repeats)
    links = labels = None
    while not lists.isEmpty():
        sized = written(lists.join(lists.groupBy("key").agg(F.count("*").alias("size")), "key"), "sized_lists")
        discard(lists)
        found = _compared(_led(sized, sketches, similarity), source, ids, shingle_words, similarity)
        proven = written(_links(found, similarity), "proven_links")
        links = proven if links is None else links.union(proven)
        labels = connected_components(links)
        more = _compared(_open_pairs(sized, labels, sketches, similarity), source, ids, shingle_words, similarity)
        discard(sized)
        if not more.isEmpty():
            links = links.union(written(_links(more, similarity), "proven_links"))
            labels = connected_components(links)
        lists = written(_open_lists(found, labels, similarity), "lists")
        discard(found, more)
    discard(lists, ids, sketches)
    return _described(rows, labels)


def _open_lists(found: DataFrame, labels: DataFrame, similarity: tuple[int, int]) -> DataFrame:
    """Index lists over the differences from one leader, where they still hold more than one component.

    Linked members differ from each other in at most ``reach`` elements, so among
    the reach + 1 rarest of a member's differences one is also its partner's.
    ``path`` stands for the leaders that a list's sets have been compared with.
    None of those is in the list again, so the rounds come to an end.

    Differences that one member alone has are its rarest and make no list, so they are only counted.
    """
    num, den = similarity
    rows = found.filter("not settled").select(
        F.xxhash64("path", "leader").alias("path"), "node", "n", "apart_n", F.explode("apart").alias("element"))
    rarity = rows.groupBy("path", "element").agg(F.count("*").alias("holders")).filter("holders > 1")
    member = Window.partitionBy("path", "node")
    alone = F.col("apart_n") - F.count("*").over(member)
    reach = F.expr(f"(n + n * {den} div {num}) * {den - num} div {den + num}")
    lists = (rows.join(rarity, ["path", "element"])
             .withColumn("place", alone + F.row_number().over(member.orderBy("holders", "element")))
             .filter(F.col("place") <= reach + 1)
             .select(F.xxhash64("path", "element").alias("key"), "path", "node", "n"))
    open_keys = (_with_components(lists, labels).groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                 .filter("low <> high").select("key"))
    return lists.join(open_keys, "key")


def _described(rows: DataFrame, labels: DataFrame | None) -> DataFrame:
    rows = rows.withColumn("component", F.col("node")) if labels is None else (
        rows.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node")))
    smallest = (rows.filter("n > 0").groupBy("component").agg(F.min("id").alias("first_id"), F.count("*").alias("size"))
                .filter("size > 1").select("component", "first_id"))
    return rows.join(smallest, (rows.component == smallest.component) & (rows.n > 0), "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"),
        F.coalesce("first_id", "id").alias("component_id"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share at least 90 % of their 3-word shingles, by connected component."""
    return similar_documents(read_table(spark, folder, "documents"), shingle_words=3, similarity=(90, 100))
