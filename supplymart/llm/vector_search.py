"""Exact search for the vectors with the highest inner product to each query vector.

Every component is a term with a list of the rows that hold it. A term can add
at most so much to a query's score, which splits the terms in two: those that
together can't lift a row over the query's current k-th best score are looked
up only for rows that are still competitive after the others, the essential
ones, have been added. Embeddings hold every component, so a list is an array over all rows.

Queries are taken in blocks of a fixed size. For each block one Spark job reads
all rows, keeps the best matches of each partition and merges them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplymart.functions.lineage import Scratch

# Components of the queries that are broadcast at once, and of the rows that a task indexes at once.
BLOCK = 4_000_000

SCALE = 256

# Non-essential terms looked up between two checks of which rows are still competitive.
PROBED = 6

_NONE = np.iinfo(np.int64).min


def _whole_vectors(ids: pa.Array, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scaled components, floored, of the rows that have an id and only finite
    components. Shorter vectors end in zeros."""
    lengths = np.asarray(vectors.value_lengths().fill_null(0))
    values = np.asarray(vectors.flatten().cast(pa.float64()).fill_null(float("nan")))
    row = np.repeat(np.arange(len(lengths)), lengths)
    usable = np.asarray(vectors.is_valid()) & np.asarray(ids.is_valid())
    usable[row[~np.isfinite(values)]] = False
    matrix = np.zeros((len(lengths), lengths.max(initial=0)))
    matrix[row, np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    scaled = np.clip(np.floor(matrix[usable] * SCALE), -(2.0 ** 62), 2.0 ** 62)
    return np.asarray(ids.fill_null(0))[usable], scaled


class BestMatches:
    """The k best rows seen so far for each query."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self._query_ids, self._queries, self._k = ids, queries, k
        self.scores = np.full((len(ids), k), _NONE)
        self.ids = np.zeros((len(ids), k), np.int64)

    def add(self, ids: np.ndarray, rows: np.ndarray) -> None:
        width = min(rows.shape[1], self._queries.shape[1])
        terms, queries = np.ascontiguousarray(rows[:, :width].T), self._queries[:, :width]
        if not len(ids) or not len(queries):
            return
        # Floating-point sums of whole numbers are exact up to 2 ** 53; beyond, integers are summed without bounds.
        exact = np.abs(terms).max(initial=0) * np.abs(queries).max(initial=0) * width < 2.0 ** 53
        if not exact:
            terms, queries = terms.astype(np.int64), queries.astype(np.int64)
        bounds = np.maximum(queries * terms.min(axis=1), queries * terms.max(axis=1)) if width else queries
        orders = np.argsort(-bounds, axis=1)
        # What the terms from each place of the order on can add at most.
        rests = np.cumsum(np.take_along_axis(bounds, orders, 1)[:, ::-1], axis=1)[:, ::-1]
        for q, (query, order, rest) in enumerate(zip(queries, orders, rests)):
            worst = self.scores[q, -1]
            bounded = exact and worst > _NONE
            n = int(np.argmax(rest < worst)) if bounded and (rest < worst).any() else width
            scores = query[order[:n]] @ terms[order[:n]]
            near = np.arange(len(ids))
            while n < width:
                alive = scores + rest[n] >= worst
                near, scores = near[alive], scores[alive]
                probed = order[n:n + PROBED]
                scores = scores + query[probed] @ terms[np.ix_(probed, near)]
                n += PROBED
            alive = (scores >= worst) & (ids[near] != self._query_ids[q])
            if alive.any():
                self._keep(q, ids[near[alive]], scores[alive].astype(np.int64))

    def _keep(self, q: int, ids: np.ndarray, scores: np.ndarray) -> None:
        known = self.scores[q] > _NONE
        ids, scores = np.concatenate([self.ids[q, known], ids]), np.concatenate([self.scores[q, known], scores])
        best = np.lexsort((ids, -scores))[:self._k]
        self.ids[q, :len(best)], self.scores[q, :len(best)] = ids[best], scores[best]


def top_matches(queries: DataFrame, rows: DataFrame, k: int = 5, row_id: str = "vec_id",
                vector: str = "embedding") -> DataFrame:
    """The ``k`` rows with the highest score for each query: (``query_id``, ``rank``, ``vec_id``, ``score``).

    A score is the inner product of both vectors' components, each times 256 and
    floored. Ties go to the smaller id. Rows with a query's own id are left out.
    A repeated row counts each time, as a query too. Rows without an id, and vectors that are null or hold
    a null or infinite component or NaN, take no part; an empty vector scores 0 with all.
    """
    scratch = Scratch(rows.sparkSession)
    columns = [F.col(row_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector")]
    queries, rows = queries.select(*columns), rows.select(*columns)
    n, longest = queries.agg(F.count("*"), F.max(F.size("vector"))).first()
    n_blocks = max(1, -(-n * max(longest or 0, 1) // BLOCK))
    blocks = scratch.write(queries.repartition(n_blocks).withColumn("block", F.spark_partition_id()), "query-blocks")
    found = [_search_block(scratch, blocks.filter(F.col("block") == b), rows, k) for b in range(n_blocks)]
    scratch.release(blocks)
    return reduce(DataFrame.unionByName, found)


def _search_block(scratch: Scratch, block: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    given = block.toArrow().combine_chunks()
    context = rows.sparkSession.sparkContext
    shared = context.broadcast(_whole_vectors(*(
        given[c].combine_chunks() if given.num_rows else pa.array([], given.schema.field(c).type) for c in ("id", "vector"))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, vectors = shared.value
        best = BestMatches(query_ids, vectors, k)
        for batch in batches:
            step = max(1, BLOCK // max(1, vectors.shape[1]))
            for start in range(0, len(batch), step):
                part = batch.slice(start, step)
                best.add(*_whole_vectors(part["id"], part["vector"]))
        query, place = np.nonzero(best.scores > _NONE)
        yield pa.RecordBatch.from_arrays(
            [pa.array(a) for a in (query, query_ids[query], best.ids[query, place], best.scores[query, place])],
            ["query", "query_id", "vec_id", "score"])

    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    found = scratch.write(
        rows.mapInArrow(search, "query long, query_id long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score"), "matches")
    shared.destroy()
    return found
