"""Exact top-k inner-product search as a Voronoi join.

A bounded sample of the vectors serves as pivots. Queries and data both belong
to the cell of their nearest pivot, and of every cell only a summary is kept:
for queries their number, largest distance and lowest floor, for data the
number of rows and the largest distance. The pivots are rows themselves, so a
query's k-th best score among them is a floor for its result. For a query q and a
data cell with pivot p and radius r, no score is above q.p + r * |q|. The
summaries rule out pairs of cells first, then single queries, and each query goes to the cells that are left.
The data, which are far more, are not copied for that. Every cell is solved in pieces of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.sources.tables import read_table

# Sampled rows that serve as pivots.
PIVOTS = 128
# Data rows, and queries, that one local solution holds at most, on average.
PIECE_ROWS = 20_000
PIECE_QUERIES = 20_000
# Vectors that a task works on at a time.
SLICE = 500


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _scores(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Whole-number inner products, through floating point where that is exact."""
    if not len(rows) or not len(queries):
        return np.zeros((len(queries), len(rows)), dtype=np.int64)
    largest = float(np.abs(queries.astype(float)).max()) * float(np.abs(rows.astype(float)).max()) * rows.shape[1]
    if largest < 2**52:
        return (queries.astype(float) @ rows.astype(float).T).astype(np.int64)
    return queries @ rows.T


def _nearest(vectors: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest pivot and its distance."""
    square = (vectors**2).sum(1)[:, None] - 2 * vectors @ pivots.T + (pivots**2).sum(1)
    cell = square.argmin(1)
    return cell, np.sqrt(((vectors - pivots[cell]) ** 2).sum(1))


def _valid(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    whole = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale))
    bad = F.exists(F.col(vector_col), lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.filter(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & ~bad & (F.size(vector_col) > 0)).select(
        F.col(id_col).cast("long").alias("id"), whole.alias("codes"), F.size(vector_col).alias("width"))


def top_k_products(vectors: DataFrame, queries: DataFrame, k: int = 5, *, id_col: str = "vec_id",
                   vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each row of ``queries``.

    Components are first turned into floor(scale * x). Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id. A
    query never finds rows of its own id, and finds all rows if there are fewer
    than k. Null and empty vectors, those with a null or non-finite component and
    those with a null id take no part. Vectors meet only others of their own length. Repeated rows
    are rows of their own. Other columns are ignored.
    """
    data = _valid(vectors, id_col, vector_col, scale)
    asked = _valid(queries, id_col, vector_col, scale)
    widths = [r[0] for r in asked.select("width").distinct().collect()]
    parts = [_search(data.filter(F.col("width") == w), asked.filter(F.col("width") == w), k) for w in widths]
    if not parts:
        return data.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out


def _search(data: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    spark = data.sparkSession
    sample = data.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).select("id", "codes").collect()
    if not sample:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    shared = spark.sparkContext.broadcast((np.array([r[0] for r in sample]), np.array([r[1] for r in sample], dtype=np.int64)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each row's cell and distance, and for queries the floor of their result."""
        ids, pivots = shared.value
        for part in _slices(batches):
            codes = _matrix(part.column(1))
            cell, distance = _nearest(codes.astype(float), pivots.astype(float))
            floor = np.full(len(codes), -np.inf)
            if part.num_columns == 3 and len(ids) > k:
                scores = np.where(part.column(0).to_numpy()[:, None] == ids, -np.inf, _scores(codes, pivots).astype(float))
                floor = np.sort(scores, axis=1)[:, -k]
            yield pa.RecordBatch.from_arrays([*part.columns[:2], pa.array(cell), pa.array(distance), pa.array(floor)],
                                             names=["id", "codes", "cell", "distance", "floor"])

    placed = "id long, codes array<long>, cell long, distance double, floor double"
    rows = data.select("id", "codes").mapInArrow(place, placed)
    queries = asked.select("id", "codes", F.lit(True).alias("asks")).mapInArrow(place, placed)
    summary = [F.count("*"), F.max("distance"), F.min("floor")]
    held = np.array([tuple(r) for r in rows.groupBy("cell").agg(*summary).collect()], dtype=float).T
    asking = np.array([tuple(r) for r in queries.groupBy("cell").agg(*summary).collect()], dtype=float).T
    reach = spark.sparkContext.broadcast((held[0].astype(int), held[2], _open_cells(shared.value[1].astype(float), held, asking)))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A copy of every query for each cell that may hold a part of its result."""
        cells, radius, open_cells = reach.value
        pivots = shared.value[1][cells].astype(float)
        for part in _slices(batches):
            codes = _matrix(part.column(1)).astype(float)
            best = _above(codes @ pivots.T + np.sqrt((codes**2).sum(1))[:, None] * radius)
            wanted = (best >= part.column(4).to_numpy()[:, None]) & open_cells[part.column(2).to_numpy()]
            for at in range(0, len(cells), 16):
                row, cell = np.nonzero(wanted[:, at:at + 16])
                yield pa.RecordBatch.from_arrays([*[part.column(i).take(pa.array(row)) for i in (0, 1)],
                                                  pa.array(cells[at:at + 16][cell])], names=["id", "codes", "cell"])

    # A large cell is solved in pieces: its rows are dealt to several, and so are queries where too many ask one cell.
    pieces = {int(c): int(n) // PIECE_ROWS + 1 for c, n in held[:2].T}
    blocks = int(asking[1].sum()) // PIECE_QUERIES + 1
    n_pieces = F.element_at(F.create_map(*[F.lit(x) for pair in pieces.items() for x in pair]), F.col("cell").cast("int"))
    dealt = (rows.select("id", "codes", "cell", F.pmod(F.xxhash64("id"), n_pieces).cast("int").alias("piece"))
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    sent = (queries.mapInArrow(send, "id long, codes array<long>, cell long")
            .withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
            .withColumn("piece", F.explode(F.sequence(F.lit(0), n_pieces - 1))))

    def solve(rows: pa.Table, queries: pa.Table) -> pa.Table:
        ids, asked_ids = rows["id"].to_numpy(), queries["id"].to_numpy()
        out = []
        if len(ids) and len(asked_ids):
            order = np.argsort(ids, kind="stable")
            ids, codes = ids[order], _matrix(rows["codes"].combine_chunks())[order]
            own = _matrix(queries["codes"].combine_chunks())
            for at in range(0, len(own), 200):
                for query, scores in zip(asked_ids[at:at + 200], _scores(own[at:at + 200], codes), strict=True):
                    others = np.flatnonzero(ids != query)
                    if len(others) > k:
                        others = others[scores[others] >= np.partition(scores[others], -k)[-k]]
                    top = others[np.argsort(-scores[others], kind="stable")[:k]]
                    out.append((np.full(len(top), query), ids[top], scores[top]))
        columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [np.zeros(0, np.int64)] * 3
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    keys = ["cell", "block", "piece"]
    solved = dealt.groupBy(*keys).cogroup(sent.groupBy(*keys)).applyInArrow(solve, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (solved.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), SLICE):
            yield batch.slice(at, SLICE)


def _above(bound: np.ndarray) -> np.ndarray:
    """A little more than ``bound``, so that rounding never loses a row."""
    return bound + 1e-9 * np.abs(bound) + 1


def _open_cells(pivots: np.ndarray, held: np.ndarray, asking: np.ndarray) -> np.ndarray:
    """Per query cell (row), which data cells may hold a result of any of its queries, by the summaries alone."""
    cells, _, radius, _ = held
    out = np.zeros((len(pivots), len(cells)), dtype=bool)
    for cell, _, spread, floor in asking.T:
        centre, theirs = pivots[int(cell)], pivots[cells.astype(int)]
        highest = theirs @ centre + spread * np.sqrt((theirs**2).sum(1)) + radius * (np.sqrt((centre**2).sum()) + spread)
        out[int(cell)] = _above(highest) >= floor
    return out


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches, by inner product, of every fiftieth embedding among all others."""
    vectors = read_table(spark, folder, "embeddings")
    return top_k_products(vectors, vectors.filter(F.col("vec_id") % 50 == 0))
