"""Near-duplicate vectors found within the cells of a spherical k-means clustering.

Each vector belongs to the cell of its nearest centroid. A vector that lies so
close to the border of another cell that a near duplicate may lie beyond it is
copied there as a guest, so no pair at or above the threshold is missed,
wherever the centroids are. The cells can therefore be fitted on a bounded
sample. Within a cell, blocks of vectors are compared by matrix products.
Equal vectors are compared once, and their number counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.llm.components import components, paired_blocks, stored

THRESHOLD = 0.98
#: Vectors that the centroids are fitted on, different vectors for each centroid, and most centroids.
SAMPLE_VECTORS = 8_192
CELL_VECTORS = 8_192
MAX_CELLS = 1_024
#: Vectors that one task compares with each other.
BLOCK_VECTORS = 3_000


def finite(vector: str) -> Column:
    """Whether a vector is not null and holds only finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def spherical_kmeans(vectors: np.ndarray, cells: int, steps: int = 12) -> np.ndarray:
    """Unit centroids of unit vectors; each step moves them to the mean direction of their cells."""
    centroids = vectors[np.linspace(0, len(vectors) - 1, cells).astype(int)].copy()
    for _ in range(steps):
        home = (vectors @ centroids.T).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, home, vectors)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centroids)
    return centroids


def _placed(frame: pd.DataFrame, centroids: np.ndarray, reach: float) -> pd.DataFrame:
    """A row for the own cell of each vector and for every lower-numbered cell within reach of it."""
    parts = []
    for width, rows in frame.groupby(frame["vector"].str.len()):
        units = _unit(np.stack(rows["vector"].to_numpy()).astype(np.float64))
        if width == centroids.shape[1]:
            near = units @ centroids.T
            home = near.argmax(axis=1)
            apart = np.sqrt(np.maximum(0, 2 - 2 * centroids @ centroids.T))[home]
            own = near[np.arange(len(near)), home]
            reached = (own[:, None] - near <= reach * apart + 1e-9) & (np.arange(near.shape[1]) < home[:, None])
        else:
            home, reached = np.zeros(len(rows), np.int64), np.zeros((len(rows), 1), bool)
        guest, cell = np.nonzero(reached)
        row = np.concatenate([np.arange(len(rows)), guest])
        parts.append(pd.DataFrame({
            "label": rows["label"].to_numpy()[row], "width": width, "cell": np.concatenate([home, cell]),
            "guest": np.arange(len(row)) >= len(rows), "node": rows["node"].to_numpy()[row],
            "copies": rows["copies"].to_numpy()[row], "unit": [units[k].tobytes() for k in row]}))
    return pd.concat(parts)


def _near(frame: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links of a pair of blocks: each linked vector with the copies it links to and a node that stands for its component."""
    units = np.frombuffer(b"".join(frame["unit"]), np.float64).reshape(len(frame), -1)
    guest, block = frame["guest"].to_numpy(), frame["block"].to_numpy()
    near = units @ units.T >= threshold
    near &= ~(guest[:, None] & guest)
    if frame["left"].iat[0] < frame["right"].iat[0]:
        near &= block[:, None] != block
    np.fill_diagonal(near, False)
    linked = np.flatnonzero(near.any(axis=1))
    near = near[np.ix_(linked, linked)]
    head = np.arange(len(linked))
    while len(head):
        least = np.minimum(head, np.where(near, head, len(head)).min(axis=1))
        if (least == head).all():
            break
        head = least
    node, copies = frame["node"].to_numpy()[linked], frame["copies"].to_numpy()[linked]
    return pd.DataFrame({"node": node, "links": near @ copies, "head": node[head]})


def near_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label", threshold: float = THRESHOLD) -> DataFrame:
    """One row per vector: ``id_col``, ``n_links``, ``component_id`` and ``kept``.

    Vectors of the same label and length link when their cosine, in double
    precision, reaches ``threshold``. Vectors that are null, empty, zero or hold
    null or non-finite numbers, and those without a label, link with nothing.
    ``n_links`` counts the other rows linked directly, ``component_id`` is the
    smallest id reachable over links, and ``kept`` marks the row with that id.
    Repeated rows are vectors of their own. Other columns are ignored.
    """
    usable = finite("vector") & F.col("label").isNotNull() & F.exists("vector", lambda x: x != 0)
    rows = (vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                           F.col(label_col).alias("label"))
            .withColumn("node", F.when(usable, F.concat(F.hex(F.xxhash64("label", "vector")), F.lit("-"),
                                                        F.hex(F.xxhash64("vector", "label", F.lit(1)))))))
    different = stored(rows.where("node is not null").groupBy("node", "label", "vector").agg(F.count("*").alias("copies")))
    n = different.count()
    if not n:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"),
                           F.col("id").alias("component_id"), F.lit(True).alias("kept"))

    some = (different.where(F.pmod(F.xxhash64("node"), F.lit(-(-n // SAMPLE_VECTORS))) == 0)
            .select("vector").toPandas()["vector"])
    some = some if len(some) else different.select("vector").limit(1).toPandas()["vector"]
    sample = _unit(np.stack(some[some.str.len() == some.str.len().mode()[0]].to_numpy()))
    centroids = spherical_kmeans(sample, min(MAX_CELLS, len(sample), -(-n // CELL_VECTORS)))
    reach = float(np.sqrt(2 - 2 * threshold))

    def placed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                yield _placed(frame, centroids, reach)

    label_type = rows.schema["label"].dataType.simpleString()
    cells = stored(different.mapInPandas(placed, f"label {label_type}, width long, cell long, guest boolean, node string, copies long, unit binary"))
    cell = ["label", "width", "cell"]
    blocks = cells.groupBy(*cell).agg(F.ceil(F.count("*") * 2 / BLOCK_VECTORS).alias("twice"))
    blocks = blocks.select(*cell, F.when(F.col("twice") <= 2, 1).otherwise(F.col("twice")).cast("long").alias("blocks"))
    links = stored(paired_blocks(cells.join(blocks, cell), "blocks", "node").groupBy(*cell, "left", "right")
                   .applyInPandas(lambda frame: _near(frame, threshold), "node string, links long, head string"))

    linked = components(links.select("node", "head"))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    about = (rows.where("node is not null").groupBy("node").agg(F.count("*").alias("copies"), F.min("id").alias("least"))
             .join(counts, "node", "left").join(linked, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    named = about.groupBy("component").agg(F.min("least").alias("component_id"))
    about = about.join(named, "component").select(
        "node", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return (rows.select("id", "node").join(about, "node", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))
