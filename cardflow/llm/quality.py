"""Text quality by a vote of the nearest labelled texts.

Texts become latent-semantic vectors: counts of hashed byte trigrams, damped
and weighted by rarity, projected on the leading singular vectors of a
labelled sample. A document's score is the share of label 1 among its nearest
labelled texts, weighted by cosine similarity. The sample is bounded, so its
vectors go to every task, where blocks of documents meet all of them exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.llm.batches import text_chunks
from cardflow.llm.samples import first_by_hash

#: Labelled texts of each label to learn from.
SAMPLE_TEXTS = 1_000
TERMS = 4_096
DIMENSIONS = 48
NEIGHBOURS = 15


@dataclass
class LabelledVectors:
    rarity: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def _terms(texts: list[str]) -> np.ndarray:
    """Damped counts of hashed byte trigrams; the last column marks all texts alike, so none is without terms."""
    parts = [b"  " + text.encode("utf-8", "replace") + b" " for text in texts]
    b = np.frombuffer(b"".join(parts), np.uint8).astype(np.uint32)
    owner = np.repeat(np.arange(len(parts), dtype=np.int64), [len(p) for p in parts])
    code = ((b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761)) >> np.uint32(20)
    counts = np.bincount(owner[:-2] * TERMS + code, minlength=len(parts) * TERMS)
    return np.log1p(counts.reshape(-1, TERMS)).astype(np.float32)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def train(texts: list[str], labels: list[int], dimensions: int = DIMENSIONS) -> LabelledVectors:
    """Latent-semantic vectors of labelled texts. Labels are 0 and 1."""
    terms = np.concatenate([_terms(texts[k : k + 100]) for k in range(0, len(texts), 100)] or [np.zeros((0, TERMS), np.float32)])
    rarity = (1 + np.log((1 + len(texts)) / (1 + np.count_nonzero(terms, axis=0)))).astype(np.float32)
    weighted = _unit(terms * rarity)
    values, left = np.linalg.eigh(weighted @ weighted.T)
    top = np.argsort(-values)[:dimensions]
    axes = weighted.T @ (left[:, top] / np.sqrt(np.maximum(values[top], 1e-6)))
    return LabelledVectors(rarity, axes, _unit(weighted @ axes), np.array(labels, np.float32))


def score_texts(model: LabelledVectors, texts: list[str], neighbours: int = NEIGHBOURS) -> np.ndarray:
    """Likelihood of label 1 for each text; 0.5 if nothing was learned."""
    if not len(model.labels):
        return np.full(len(texts), 0.5)
    near = _unit(_unit(_terms(texts) * model.rarity) @ model.axes) @ model.vectors.T
    k = min(neighbours, near.shape[1])
    best = np.argpartition(-near, k - 1, axis=1)[:, :k]
    weight = np.maximum(np.take_along_axis(near, best, axis=1), 1e-6) ** 4
    return np.clip((weight * model.labels[best]).sum(axis=1) / weight.sum(axis=1), 0, 1).astype(np.float64)


def labelled_texts(docs: DataFrame, labels: DataFrame, training: Column, per_label: int = SAMPLE_TEXTS) -> pd.DataFrame:
    """Texts of up to ``per_label`` documents of each label, chosen by a hash of the id."""
    known = labels.where(training & F.col("quality").isin(0, 1)).select("doc_id", "quality").distinct()
    chosen = first_by_hash(known, "quality", per_label)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "quality").agg(F.min("text").alias("text"))
    return rows.toPandas().fillna({"text": ""}).sort_values(["doc_id", "quality"])


def score(docs: DataFrame, model: LabelledVectors, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher: label 1 likelier) in place of the text. Null texts count as empty."""
    known = docs.sparkSession.sparkContext.broadcast(model)
    rest = [c for c in docs.columns if c not in (text_col, "score")]

    def scored(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in text_chunks(frames, text_col, 2_000_000):
            texts = chunk[text_col].tolist()
            found = [score_texts(known.value, texts[k : k + 1000]) for k in range(0, len(texts), 1000)]
            yield chunk[rest].assign(score=np.concatenate(found))

    schema = docs.select(*rest, F.lit(0.0).alias("score")).schema
    return docs.select(*rest, text_col).mapInPandas(scored, schema)
