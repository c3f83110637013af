"""k-means over vectors of whole numbers, with exact distances read from lookup tables.

Vectors are packed into blocks once: for each dimension a block keeps the
different values that occur in it, and for each vector the place of its value
among them. A round tabulates, for each dimension, occurring value and
centroid, their squared difference. The distance of a vector to every
centroid is then a sum of table entries, one per dimension, and nothing is
multiplied per vector. Sums and centroids are whole numbers, so results
depend neither on the order of rows nor on how they are partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.llm.components import stored

#: Vectors in a block; their places among the occurring values fit 16 bits.
BLOCK_VECTORS = 8_192
#: Components from here on could make a squared distance of 64 dimensions exceed 63 bits.
MAX_COMPONENT = 2**27


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids, places (dimension by dimension), occurring values and their number in each dimension."""
    for batch in batches:
        for first in range(0, batch.num_rows, BLOCK_VECTORS):
            ids, vectors = batch.slice(first, BLOCK_VECTORS).columns
            columns = vectors.flatten().to_numpy().reshape(len(ids), -1).T
            values, places = zip(*(np.unique(column, return_inverse=True) for column in columns), strict=True)
            packed = (np.concatenate(places).astype(np.uint16), np.concatenate(values),
                      np.array([len(v) for v in values], np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                 *(pa.array([part.tobytes()], pa.binary()) for part in packed)], ["ids", "places", "occurring", "widths"])


class _Block:
    """A block of vectors, assigned to their nearest centroids."""

    def __init__(self, batch: pa.RecordBatch, row: int, centroids: np.ndarray):
        self.ids = batch.column("ids")[row].values
        widths = np.frombuffer(batch.column("widths")[row].as_py(), np.int64)
        self.places = np.frombuffer(batch.column("places")[row].as_py(), np.uint16).reshape(len(widths), -1)
        self.values = np.split(np.frombuffer(batch.column("occurring")[row].as_py(), np.int64), np.cumsum(widths)[:-1])
        distances = np.zeros((len(self.ids), len(centroids)), np.int64)
        for values, places, centre in zip(self.values, self.places, centroids.T, strict=True):
            table = (values[:, None] - centre) ** 2
            distances += table[places]
        self.cluster = distances.argmin(axis=1)
        self.distance = distances[np.arange(len(distances)), self.cluster]


def _members(blocks: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per centroid: number of its vectors, their componentwise sum and the sum of their distances."""
    k, dimensions = centroids.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, dimensions + 2), np.int64)
        for batch in batches:
            for row in range(batch.num_rows):
                block = _Block(batch, row, centroids)
                sums[:, 0] += np.bincount(block.cluster, minlength=k)
                np.add.at(sums[:, 1], block.cluster, block.distance)
                for d, (values, places) in enumerate(zip(block.values, block.places, strict=True), start=2):
                    # Sums of a block stay far below 2^53, so the float sums of bincount are exact.
                    sums[:, d] += np.bincount(block.cluster, values[places], k).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(range(k), pa.int32()), pa.array(list(sums), pa.list_(pa.int64()))],
                                         ["cluster", "sums"])

    parts = blocks.mapInArrow(summed, "cluster int, sums array<long>")
    rows = parts.groupBy("cluster").agg(F.array(*[F.sum(F.col("sums")[d]) for d in range(dimensions + 2)]).alias("sums")).collect()
    totals = np.zeros((k, dimensions + 2), np.int64)
    for row in rows:
        totals[row["cluster"]] = row["sums"]
    return totals[:, 0], totals[:, 2:], totals[:, 1]


def cluster(vectors: DataFrame, starts: list[list[int]], rounds: int) -> DataFrame:
    """Assign every vector to one of the clusters that grow from ``starts``.

    ``vectors`` has an id and an array of whole numbers, in this order. In
    each round every vector goes to its nearest centroid by squared Euclidean
    distance, ties to the smaller number, and each centroid then moves to the
    componentwise floor of its vectors' mean; one without vectors stays.
    After the last round vectors are assigned once more.

    Returns the id, ``cluster``, ``distance`` (squared), ``cluster_inertia``
    and ``inertia`` (distances summed over the cluster and over all) and
    ``centroid``. Vectors that are null, hold nulls, have another length than
    the starts, or a component of 2^27 or more in size are left out. Repeated rows
    are vectors of their own. Without starts the result is empty.
    """
    id_col, vector_col = vectors.columns
    centroids = np.array(starts, np.int64).reshape(len(starts), len(starts[0]) if starts else 0)
    fits = (F.size("vector") == centroids.shape[1]) & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < MAX_COMPONENT))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<long>").alias("vector"))
    id_type = rows.schema["id"].dataType.simpleString()
    blocks = stored(rows.where(fits if starts else F.lit(False)).mapInArrow(
        _blocks, f"ids array<{id_type}>, places binary, occurring binary, widths binary"))
    inertia = np.zeros(len(starts), np.int64)
    if starts:
        for _ in range(rounds):
            counts, sums, _ = _members(blocks, centroids)
            centroids = np.where(counts[:, None] > 0, sums // np.maximum(counts, 1)[:, None], centroids)
        inertia = _members(blocks, centroids)[2]

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = _Block(batch, row, centroids)
                yield pa.RecordBatch.from_arrays(
                    [block.ids, pa.array(block.cluster.astype(np.int32)), pa.array(block.distance)],
                    ["id", "cluster", "distance"])

    about = vectors.sparkSession.createDataFrame(
        [(k, int(inertia[k]), int(inertia.sum()), centroids[k].tolist()) for k in range(len(starts))],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return (blocks.mapInArrow(assigned, f"id {id_type}, cluster int, distance long").join(F.broadcast(about), "cluster")
            .select(F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid"))
