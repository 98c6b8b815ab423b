"""Detection of periodic runs: stretches of a text that say the same words over and over.

A run with period p repeats its first p words at least four times. Short
periods show when the words are compared with those a few places on. For longer
ones, a string synchronising set is drawn at every power of two t: places where
the hash of the next t words is lowest in its neighbourhood. Equal text around
two places selects both or neither, so the repeats of a run are selected alike,
and two selected places with equal context, t to 2t words apart, propose their
distance as a period. Regions with a short period would select far too many
places. They are left out, since the first comparison has found their runs.

Texts are handled together in one array, with a value between them that occurs
once, so no run crosses from one text to the next. Words are compared by 64-bit
hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.llm.hashing import exact_word_hashes, mix

REPEATS = 4
SHORTEST_RUN = 6
# Periods below this are found by direct comparison, longer ones through synchronising sets.
_FIRST_SCALE = 8
# Bytes of text that are searched together; a longer text is searched alone.
_GROUP_BYTES = 1 << 21
_RATIO = np.uint64(0x9E3779B97F4A7C15)
_HIGHEST = np.uint64(2**64 - 1)
RUNS = "array<struct<start:long,length:long,period:long>>"


def _stretches(row: np.ndarray, period: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of every longest stretch of at least ``period`` + 1 items that has the period."""
    same = np.zeros(len(row) - period + 2, dtype=bool)
    same[1:-1] = row[period:] == row[:-period]
    edges = np.flatnonzero(same[1:] != same[:-1])
    return edges[::2], edges[1::2] - edges[::2] + period


def _equal_items(x: np.ndarray, y: np.ndarray) -> int:
    """Number of leading items that x and y share, read in growing pieces."""
    at, size, end = 0, 64, min(len(x), len(y))
    while at < end:
        stop = min(at + size, end)
        differs = x[at:stop] != y[at:stop]
        if differs.any():
            return at + int(differs.argmax())
        at, size = stop, 2 * size
    return end


def _lowest_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """Lowest of the ``width`` values from each place on; ``width`` is a power of two."""
    low, step = values.copy(), 1
    while step < width:
        low[:-step] = np.minimum(low[:-step], low[step:])
        step *= 2
    return low


def _doubled(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of twice ``width`` items from hashes of ``width`` items."""
    out = hashes * _RATIO
    out[:-width] += hashes[width:]
    return mix(out)


def _proposals(row: np.ndarray, sizes: np.ndarray, regions: list[tuple[np.ndarray, np.ndarray, int]]
               ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and distances of equal contexts between selected places, for every scale."""
    width, places = 1, np.arange(len(row))
    hashes = row
    while len(sizes):
        # Texts too short for a run of this scale leave the array with the value behind them.
        stay = sizes >= REPEATS * max(width, _FIRST_SCALE)
        kept = np.repeat(stay, sizes + 1)
        hashes, places, sizes = hashes[kept], places[kept], sizes[stay]
        if not len(sizes):
            return
        wider = _doubled(hashes, width)
        if width >= _FIRST_SCALE:
            periodic = np.zeros(len(row) + 1, dtype=np.int64)
            for start, length, period in regions:
                if period * 3 <= width:
                    long = length >= width
                    np.add.at(periodic, start[long], 1)
                    np.add.at(periodic, start[long] + length[long] - width + 1, -1)
            ids = np.where(np.cumsum(periodic)[places] > 0, _HIGHEST, hashes)
            ahead = ids[width:]
            low = np.minimum(_lowest_ahead(ids, width)[:-width], ahead)
            chosen = np.flatnonzero(((low == ids[:-width]) | (low == ahead)) & (low != _HIGHEST))
            chosen = chosen[np.argsort(wider[chosen], kind="stable")]
            context, apart = wider[chosen], np.diff(chosen)
            good = (context[1:] == context[:-1]) & (apart >= width) & (apart < 2 * width)
            yield places[chosen[:-1][good]], apart[good]
        hashes, width = wider, 2 * width


def find_runs(texts: list[np.ndarray]) -> list[np.ndarray]:
    """The runs of every text, given as arrays of word hashes: rows of start, length and period, by start and period."""
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    ends = np.cumsum(sizes + 1) - 1
    row = np.empty(len(texts) + int(sizes.sum()), dtype=np.uint64)
    between = np.zeros(len(row), dtype=bool)
    between[ends] = True
    row[between] = mix(np.arange(1, len(texts) + 1, dtype=np.uint64) * _RATIO)
    row[~between] = np.concatenate(texts) if texts else 0
    found, regions = [np.zeros((0, 3), dtype=np.int64)], []
    for period in range(1, min(_FIRST_SCALE, len(row))):
        start, length = _stretches(row, period)
        regions.append((start, length, period))
        good = length >= max(SHORTEST_RUN, REPEATS * period)
        found.append(np.stack([start[good], length[good], np.full(good.sum(), period)], axis=1))
    for places, apart in _proposals(row, sizes, regions):
        done, last = 0, 0
        for period, place in sorted(set(zip(apart.tolist(), places.tolist(), strict=True))):
            if period == last and place < done:
                continue
            ahead = _equal_items(row[place:], row[place + period:])
            behind = _equal_items(row[:place][::-1], row[:place + period][::-1])
            last, done = period, place + ahead
            if ahead + behind + period >= REPEATS * period:
                found.append(np.array([[place - behind, ahead + behind + period, period]]))
    runs = np.concatenate(found)
    # A multiple of a run's period finds the same stretch again.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    again = np.zeros(len(runs), dtype=bool)
    again[1:] = (runs[1:, :2] == runs[:-1, :2]).all(axis=1)
    runs = runs[~again]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    home = np.searchsorted(ends, runs[:, 0])
    runs[:, 0] -= (ends - sizes)[home]
    return np.split(runs, np.searchsorted(home, np.arange(1, len(texts))))


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words that no run holds after its first period, joined by single spaces."""
    if not len(runs):
        return b" ".join(words)
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)])


def _groups(column: pa.Array) -> Iterator[list[bytes]]:
    held, size = [], 0
    for text in column:
        held.append(text.as_py() or b"")
        size += len(held[-1])
        if size >= _GROUP_BYTES:
            yield held
            held, size = [], 0
    yield held


def collapse_runs(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """Add ``runs`` and ``collapsed`` to every row; columns of these names in the input are replaced.

    Words are runs of characters other than ASCII white space, numbered from 0.
    A run is a stretch of at least six words and four periods that no
    neighbouring word continues, with its smallest period. ``runs`` holds start,
    length and period by start, then period. ``collapsed`` joins by single spaces the words
    that stay when every run keeps only its first period. Null, empty and blank
    texts have no runs and an empty ``collapsed``.
    """
    kept = [c for c in docs.columns if c not in ("runs", "collapsed")]
    source = docs.select(*kept, F.col(text_col).cast("string").cast("binary").alias("collapsed"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for group in _groups(batch.column(len(kept))):
                found = find_runs([exact_word_hashes(text) for text in group]) if group else []
                texts = [_collapsed(text.split(), runs) for text, runs in zip(group, found, strict=True)]
                offsets = np.cumsum([0, *[len(r) for r in found]])
                parts = np.concatenate([np.zeros((0, 3), dtype=np.int64), *found]).T
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(
                    [pa.array(np.ascontiguousarray(x)) for x in parts], names=["start", "length", "period"]))
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(at, len(group)).columns[:-1], lists, pa.array(texts, pa.binary()).cast(pa.string())],
                    names=[*kept, "runs", "collapsed"])
                at += len(group)

    added = T.StructType().add("runs", T._parse_datatype_string(RUNS)).add("collapsed", "string")
    return source.mapInArrow(run, T.StructType([*source.schema[:-1], *added]))


def strongest_run(runs: str | Column) -> Column:
    """The run that repeats its period most often; of equals the first, then the one with the shorter period."""
    runs = F.col(runs) if isinstance(runs, str) else runs
    return F.aggregate(runs, F.element_at(runs, 1), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))


def describe_runs(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the strongest one, and digests of all runs and of the collapsed text."""
    found = collapse_runs(docs.select("doc_id", "text")).withColumn(
        "best", F.when(F.size("runs") > 0, strongest_run("runs")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
