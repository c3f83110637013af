"""Exact top-k search by inner product over vector-approximation files.

Candidates are dealt to blocks. A block keeps, beside the exact vectors, an
approximation that names one of sixteen slices for every dimension. Scanning
the slices bounds each score from both sides. Exact vectors are then read from
the highest upper bound down, until no vector left can reach the k best.
The best of all blocks are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Candidates and queries that meet in one task.
BLOCK_VECTORS = 8_192
BLOCK_QUERIES = 4_096
SLICES = 16
#: Queries whose bounds are held at once.
SCANNED_QUERIES = 256


def approximate(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Borders of the slices of each dimension, and each vector's slice numbers."""
    borders = np.quantile(vectors, np.linspace(0, 1, SLICES + 1), axis=0)
    borders[0], borders[-1] = vectors.min(axis=0), vectors.max(axis=0)
    slices = [np.clip(np.searchsorted(b, v, side="right") - 1, 0, SLICES - 1) for b, v in zip(borders.T, vectors.T, strict=True)]
    return borders, np.array(slices, np.uint8).T


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers of queries and vectors, and scores, of the ``k`` best of each query; integers throughout."""
    borders, slices = approximate(vectors.astype(np.float64))
    dims = np.arange(vectors.shape[1])
    low, high = borders[slices, dims], borders[slices + np.uint8(1), dims]
    parts = []
    for first in range(0, len(queries), SCANNED_QUERIES):
        some = slice(first, first + SCANNED_QUERIES)
        query, row, score = _scanned(queries[some], query_ids[some], vectors, ids, low, high, k)
        parts.append((query + first, row, score))
    return tuple(np.concatenate(x) for x in zip(*parts, strict=True))


def _scanned(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, low: np.ndarray, high: np.ndarray,
             k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The best of a block for some of the queries; ``low`` and ``high`` bound the vectors."""
    largest = max(np.abs(low).max(), np.abs(high).max())
    up, down = np.maximum(queries, 0).astype(np.float64), np.minimum(queries, 0).astype(np.float64)
    slack = 1e-9 * (1 + np.abs(queries).sum(axis=1, keepdims=True) * largest)
    least, most = up @ low.T + down @ high.T - slack, up @ high.T + down @ low.T + slack
    own = query_ids[:, None] == ids
    least[own], most[own] = -np.inf, -np.inf
    bar = -np.partition(-least, k - 1, axis=1)[:, k - 1] if k < len(ids) else np.full(len(queries), -np.inf)
    found = []
    for q, vector in enumerate(queries):
        order = np.flatnonzero((most[q] >= bar[q]) & ~own[q])
        order = order[np.argsort(-most[q, order])]
        rows, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        for first in range(0, len(order), 64):
            if len(scores) >= k and scores[k - 1] > most[q, order[first]]:
                break
            read = order[first : first + 64]
            rows, scores = np.append(rows, read), np.append(scores, vectors[read] @ vector)
            top = np.lexsort((ids[rows], -scores))[:k]
            rows, scores = rows[top], scores[top]
        found.append((np.full(len(rows), q), rows, scores))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _searched(frame: pd.DataFrame, k: int) -> pd.DataFrame:
    parts = []
    for _, rows in frame.groupby(frame["vector"].str.len()):
        asks, held = rows[rows["asks"]], rows[~rows["asks"]]
        if len(asks) and len(held):
            ids = held["id"].to_numpy()
            query, row, scores = best_of_block(np.stack(asks["vector"].to_numpy()), asks["id"].to_numpy(),
                                               np.stack(held["vector"].to_numpy()), ids, k)
            parts.append(pd.DataFrame({"asked": asks["asked"].to_numpy()[query], "query_id": asks["id"].to_numpy()[query],
                                       "vec_id": ids[row], "score": scores}))
    return pd.concat(parts) if parts else pd.DataFrame(columns=["asked", "query_id", "vec_id", "score"])


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """The ``k`` candidates of highest inner product for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Vectors are arrays of integers, and scores are exact. A query meets only
    vectors of its own length and never those of its own id. Ties go to the
    smaller id. Null vectors and null ids take no part; empty vectors neither.
    A query with fewer than ``k`` candidates gets all of them. A repeated query
    is answered once, a repeated candidate counts as often as it occurs.
    """
    ask, held = (d.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<long>").alias("vector"))
                 .where("id is not null and size(vector) > 0") for d in (queries, candidates))
    ask = ask.distinct()
    columns = max(1, -(-held.count() // BLOCK_VECTORS))
    lines = max(1, -(-ask.count() // BLOCK_QUERIES))
    own, other = lambda n: F.pmod(F.xxhash64("id", F.lit(7)), F.lit(n)), lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = F.xxhash64("id", "vector")
    blocks = (ask.select("id", "vector", F.lit(True).alias("asks"), asked.alias("asked"), own(lines).cast("int").alias("line"), other(columns).alias("column"))
              .unionByName(held.select("id", "vector", F.lit(False).alias("asks"), F.lit(0).cast("long").alias("asked"),
                                       own(columns).cast("int").alias("column"), other(lines).alias("line"))))
    found = blocks.groupBy("line", "column").applyInPandas(lambda frame: _searched(frame, k), "asked long, query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id", "asked").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
