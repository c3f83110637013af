"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts of up to three bytes with counts of
what followed them. A byte unseen after a context costs an escape, and the next
shorter context predicts it. The counts are frozen after training, so a text's
exact code length under a language is a sum over its bytes, and the language
with the shortest code wins. For speed, the cost of every byte after every kept
context is worked out once and looked up.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.llm.batches import text_chunks
from cardflow.llm.samples import first_by_hash

#: Training texts for each language.
SAMPLE_TEXTS = 400
#: Contexts of each length that the trees keep, the most frequent first.
KEPT_CONTEXTS = 6_000
UNDETERMINED = "und"
#: Bits a byte of plain text takes. A text with a longer code is in none of the languages; short ones have some bits to spare.
PLAIN_BITS = 8
SPARE_BITS = 64
#: A byte that makes up at least this share of a language's texts is usual there.
USUAL_SHARE = 1 / 4_096


@dataclass
class ContextTrees:
    """Frozen code lengths: ``bits[context, symbol, language]``; ``context`` finds the longest kept context.

    ``usual`` tells for each byte whether some language uses it regularly.
    """

    languages: list[str]
    symbol: np.ndarray
    context: np.ndarray
    bits: np.ndarray
    usual: np.ndarray


def _symbols(texts: list[str], symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of all texts in a row, each text led by three blanks, and where each starts."""
    parts = [b"   " + " ".join(text.lower().split()).encode("utf-8", "replace") for text in texts]
    starts = np.cumsum([0, *map(len, parts)])
    return symbol[np.frombuffer(b"".join(parts), np.uint8)].astype(np.int32), starts


def train(samples: dict[str, list[str]], kept: int = KEPT_CONTEXTS) -> ContextTrees:
    """Context trees of the languages from their sample texts."""
    languages = sorted(samples)
    if not languages:
        return ContextTrees([], np.zeros(256, np.int32), np.zeros(1, np.int32), np.zeros((1, 1, 0), np.float32), np.zeros(256, bool))
    seen = np.unique(np.frombuffer("".join(" " + t.lower() for k in languages for t in samples[k]).encode("utf-8", "replace"), np.uint8))
    symbol = np.zeros(256, np.int32)
    symbol[seen] = np.arange(1, len(seen) + 1)
    size = len(seen) + 1
    codes = []
    for language in languages:
        s, starts = _symbols(samples[language], symbol)
        first = np.zeros(len(s), bool)
        first[(starts[:-1, None] + np.arange(3)).ravel()] = True
        at = np.flatnonzero(~first)
        codes.append((((s[at - 3] * size + s[at - 2]) * size + s[at - 1]).astype(np.int64), s[at]))

    # Order 0: every symbol, unseen ones too, is possible after the last escape.
    bits = np.empty((1, size, len(languages)), np.float32)
    usual = np.zeros(size, bool)
    for k, (_, s) in enumerate(codes):
        counts = np.bincount(s, minlength=size)
        usual |= counts > len(s) * USUAL_SHARE
        kinds = np.count_nonzero(counts)
        chance = np.where(counts > 0, counts, kinds / max(1, size - kinds)) / max(1, len(s) + kinds)
        bits[0, :, k] = -np.log2(chance if len(s) else np.full(size, 1 / size))
    context = np.zeros(1, np.int32)
    for order in (1, 2, 3):
        width = size**order
        totals = sum(np.bincount(c % width, minlength=width) for c, _ in codes)
        top = np.argsort(-totals, kind="stable")[:kept]
        top = np.sort(top[totals[top] > 1])
        shorter = context[top % size ** (order - 1)]
        grown = np.tile(context, size)
        grown[top] = len(bits) + np.arange(len(top))
        place = np.full(width, -1, np.int64)
        place[top] = np.arange(len(top))
        added = bits[shorter].copy()
        for k, (c, s) in enumerate(codes):
            at = place[c % width]
            counts = np.bincount(at[at >= 0] * size + s[at >= 0], minlength=len(top) * size).reshape(-1, size)
            n, kinds = counts.sum(axis=1), np.count_nonzero(counts, axis=1)
            known = n > 0
            whole = np.maximum(n + kinds, 1)[:, None]
            escape = np.where(known, -np.log2(np.maximum(kinds, 1) / whole[:, 0]), 0)[:, None]
            added[:, :, k] = np.where(counts > 0, -np.log2(np.maximum(counts, 1) / whole), escape + added[:, :, k])
        bits, context = np.concatenate([bits, added]), grown
    return ContextTrees(languages, symbol, context, bits, usual[symbol])


def code_lengths(trees: ContextTrees, texts: list[str]) -> np.ndarray:
    """Bits that each text takes in each language."""
    s, starts = _symbols(texts, trees.symbol)
    size = trees.bits.shape[1]
    before = (s[:-3] * size + s[1:-2]) * size + s[2:-1]
    cost = trees.bits.reshape(-1, len(trees.languages))[trees.context[before] * size + s[3:]]
    cost = np.concatenate([cost, np.zeros((4, cost.shape[1]), np.float32)])
    for k in range(3):  # what follows the end of a text belongs to the next
        cost[np.maximum(starts[1:] - 1 - k, 0)] = 0
    return np.add.reduceat(cost, starts[:-1], axis=0, dtype=np.float64)


def in_another_script(trees: ContextTrees, text: str) -> bool:
    """Whether more than half of a text's letters belong to scripts that no learned language uses."""
    letters = "".join(filter(str.isalpha, text.lower()))
    first = np.frombuffer(letters.encode("utf-8", "replace"), np.uint8)
    return 2 * np.count_nonzero(~trees.usual[first] & (first >= 0xC0)) > len(letters)


def sample_texts(docs: DataFrame, training: Column, per_language: int = SAMPLE_TEXTS) -> dict[str, list[str]]:
    """Up to ``per_language`` labelled texts of each language, chosen by a hash of the id."""
    known = docs.where(training & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang", "text")
    rows = first_by_hash(known, "lang", per_language, "doc_id", "text").toPandas()
    return {lang: frame["text"].tolist() for lang, frame in rows.groupby("lang")}


def identify(docs: DataFrame, trees: ContextTrees, text_col: str = "text", most_bits: float = math.inf) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` in place of the text.

    ``score`` is the posterior probability of the language among those
    learned. Texts that are null or hold no letter are undetermined, with
    score 0, and so is every text if no language was learned, and one whose
    shortest code takes more than ``most_bits`` a byte, unless it is written in a
    script that no learned language uses, where code lengths say little. Upper and
    lower case count alike. Ties go to the first language by name.
    """
    known = docs.sparkSession.sparkContext.broadcast(trees)
    rest = [c for c in docs.columns if c not in (text_col, "lang_pred", "score")]

    def identified(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in text_chunks(frames, text_col, 2_000_000):
            texts = chunk[text_col].tolist()
            language, score = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            if known.value.languages:
                bits = code_lengths(known.value, texts)
                likely = np.exp2(-np.minimum(bits - bits.min(axis=1, keepdims=True), 1000))
                lettered = np.array([any(map(str.isalpha, text)) for text in texts])
                size = np.array([len(" ".join(text.lower().split()).encode("utf-8", "replace")) for text in texts])
                short = bits.min(axis=1) - SPARE_BITS <= np.maximum(size, 1) * most_bits
                told = lettered & [fits or in_another_script(known.value, text) for fits, text in zip(short, texts, strict=True)]
                score = np.where(told, 1 / likely.sum(axis=1), 0)
                language = np.where(told, np.array(known.value.languages, object)[bits.argmin(axis=1)], UNDETERMINED)
            yield chunk[rest].assign(lang_pred=language, score=score)

    schema = docs.select(*rest, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return docs.select(*rest, text_col).mapInPandas(identified, schema)
