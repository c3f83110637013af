"""How likely texts are under a language model learned from the corpus.

All training texts are counted: their distinct words with counts are a table
of their own. The words frequent enough to be listed in bounded space go to every
task; the counts of all other words reach the documents by a join. A causal
self-attention model scores frequent words and the first pieces of all others in
overlapping windows. How a rare word goes on follows from its count among the
words of the same first piece, or, if it was never seen, from how often its
other pieces occur in words.

The attention model gets its first weights from a few texts. Then it reads
all training texts: tasks go on from the first weights, each with
its part of the texts, and the mean of what they arrive at is the model.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from copy import deepcopy

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.llm.attention_model import PIECE_CODES, Adam, AttentionModel, Units, log10_of_texts, pieces, train, train_further
from cardflow.llm.batches import text_chunks
from cardflow.llm.components import stored

#: A word is frequent from this share of all tokens upwards, so there are never more frequent words than this.
FREQUENT_WORDS = 2_000_000
#: Texts that the attention model gets its first weights from.
SAMPLE_TEXTS = 2_000
#: Characters of these texts that one task reads.
TASK_CHARS = 4_000_000
#: Weights that one task adds up.
SUMMED = 32


def _words(text: str) -> list[bytes]:
    """Runs without ASCII white space, with A-Z lower-cased."""
    return text.encode("utf-8", "replace").lower().split()


def _counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for chunk in text_chunks(frames, max_chars=16_000_000):
        found: Counter[bytes] = Counter()
        for text in chunk["text"]:
            found.update(_words(text))
        yield pd.DataFrame({"word": list(found), "n": list(found.values())})


def fitted_further(texts: DataFrame, about: tuple, model: AttentionModel) -> tuple[AttentionModel, int]:
    """The model after it has read all ``texts`` (column ``text``) in parallel, and how many windows these have."""
    known = texts.sparkSession.sparkContext.broadcast((about, model))
    names = list(model.weights)

    def fitted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        units = adam = None
        read = 0
        for chunk in text_chunks(frames):
            if adam is None:
                units, adam = Units(*known.value[0]), Adam(deepcopy(known.value[1]))
            read += train_further(adam, units, [_words(x) for x in chunk["text"]])
        if read:
            weights = np.concatenate([adam.model.weights[name].ravel() for name in names])
            yield pd.DataFrame({"windows": [read], "weights": [(weights.astype(np.float64) * read).tobytes()]})

    def added(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        read, total = 0, np.zeros(1)
        for frame in frames:
            for windows, weights in zip(frame["windows"], frame["weights"], strict=True):
                read, total = read + windows, total + np.frombuffer(weights)
        if read:
            yield pd.DataFrame({"windows": [read], "weights": [total.tobytes()]})

    tasks = -(-(texts.agg(F.sum(F.length("text"))).first()[0] or 0) // TASK_CHARS) or 1
    order = F.xxhash64("text")
    sums = texts.repartition(tasks, order).sortWithinPartitions(order).mapInPandas(fitted, "windows long, weights binary")
    while tasks > SUMMED:
        tasks = -(-tasks // SUMMED)
        sums = sums.repartition(tasks).mapInPandas(added, "windows long, weights binary")
    parts = sums.toPandas()
    read = int(parts["windows"].sum())
    if read:
        mean, model, at = sum(map(np.frombuffer, parts["weights"])) / read, deepcopy(model), 0
        for name in names:
            shape, size = model.weights[name].shape, model.weights[name].size
            model.weights[name] = mean[at : at + size].reshape(shape).astype(np.float32)
            at += size
    return model, read


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its likelihood: ``id_col``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` and ``score``, and all columns of ``docs`` other than the text.

    Tokens are the words of a text and one end. ``n_known`` counts those that
    occur in the ``training`` rows, ``train_tokens`` is the number of tokens
    there. ``base_score`` adds up log10((c + 0.5) / (N + 0.5 (V + 1))) over the
    tokens, where c is a token's count, N that of all and V that of distinct
    ones. ``score`` is the attention model's log10 probability of the text.
    Null texts are empty: one end. Without training rows nothing is known.
    """
    text = F.col(text_col)
    learned = docs.where(training)
    counts = stored(learned.select(text.alias("text")).mapInPandas(_counted, "word binary, n long")
                    .groupBy("word").agg(F.sum("n").alias("n")))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    ends = learned.count()
    total, distinct = total + ends, distinct + (ends > 0)
    whole = np.log10(total + 0.5 * (distinct + 1))

    least = max(3, -(-total // FREQUENT_WORDS))
    frequent = counts.where(F.col("n") >= least).toPandas().sort_values(["n", "word"], ascending=[False, True])

    def spelled(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            codes, number = pieces(frame["word"].tolist())
            first = np.zeros(len(codes), bool)
            first[np.cumsum(number) - number] = True
            uses = np.where(frame["n"] < least, frame["n"], 0)
            for leads, code, weight in ((True, codes[first], uses), (False, codes[~first], np.ones((~first).sum()))):
                code, place = np.unique(code, return_inverse=True)
                yield pd.DataFrame({"leads": leads, "code": code, "n": np.bincount(place, weights=weight, minlength=len(code)).astype(np.int64)})

    codes = (counts.mapInPandas(spelled, "leads boolean, code int, n long").groupBy("leads", "code").agg(F.sum("n").alias("n"))
             .where("n > 0").toPandas().sort_values("code"))
    firsts, others = codes[codes["leads"]], codes[~codes["leads"]]
    about = (frequent["word"].tolist(), frequent["n"].to_numpy(), firsts["code"].to_numpy(), firsts["n"].to_numpy(), ends)
    spelling = (others["code"].to_numpy(), np.log10(others["n"] / (others["n"].sum() + 1)).to_numpy())

    # Of the rare words, as many are still to come as have been seen just once.
    rare_tokens, single = counts.where(F.col("n") < least).agg(F.sum("n"), F.sum((F.col("n") == 1).cast("long"))).first()
    unseen = min(0.9, max(0.01, (single or 1) / (rare_tokens or 1)))

    share = -(-ends // SAMPLE_TEXTS) or 1
    sample = (learned.where(F.pmod(F.xxhash64(id_col, text), F.lit(share)) == 0)
              .select(F.coalesce(text, F.lit("")).alias("text")).toPandas()["text"])
    model = train(Units(*about), [_words(x) for x in sample])
    model, _ = fitted_further(learned.select(F.coalesce(text, F.lit("")).alias("text")), about, model)
    known = docs.sparkSession.sparkContext.broadcast((about, model, spelling))

    rest = [c for c in docs.columns if c not in (text_col, "n_tokens", "n_known", "train_tokens", "base_score", "score")]
    keyed = docs.select(*rest, F.coalesce(text, F.lit("")).alias("text"), F.xxhash64(text_col).alias("text_hash"))

    def scored(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        about, model, _ = known.value
        units = Units(*about)
        # What each unit adds to a text: its base score, whether it is a known token, and the share of a rare word's first piece.
        base, listed, held = np.zeros((3, len(units.shares)))
        frequent, leads = list(units.word.values()), list(units.first.values())
        base[frequent], listed[frequent] = np.log10(about[1] + 0.5) - whole, 1
        base[units.end], listed[units.end] = np.log10(ends + 0.5) - whole, ends > 0
        held[leads] = -np.log10(about[3])
        for chunk in text_chunks(frames, max_chars=2_000_000):
            found, stops = units.encode([_words(x) for x in chunk["text"]])
            starts = np.append(0, stops[:-1])
            yield chunk[[*rest, "text_hash"]].assign(
                n_tokens=stops - starts, n_known=np.add.reduceat(listed[found], starts).astype(np.int64),
                base_score=np.add.reduceat(base[found], starts),
                score=log10_of_texts(model, units, found, stops) + np.add.reduceat(held[found], starts))

    def rare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        (frequent, _, codes, uses, _), _, (rest_codes, rest_logs) = known.value
        listed = frozenset(frequent)
        led = np.append(uses, 1)
        logs = np.append(rest_logs, -np.log10(PIECE_CODES) - 1)

        def place(code: np.ndarray, among: np.ndarray) -> np.ndarray:
            at = np.searchsorted(among, code)
            return np.where(np.append(among, -1)[at] == code, at, len(among))

        for chunk in text_chunks(frames, max_chars=2_000_000):
            held = [Counter(word for word in _words(x) if word not in listed) for x in chunk["text"]]
            size = np.array([len(x) + 1 for x in held])
            words = [word for x in held for word in x]
            code, number = pieces(words)
            first = np.cumsum(number) - number
            spelt = logs[place(code, rest_codes)]
            spelt[first] = 0
            spelt = np.add.reduceat(spelt, first) if len(words) else spelt
            # One row without a word leads each document and counts how often the document is repeated.
            lead = np.cumsum(size) - size
            frame = pd.DataFrame({"id": np.repeat(chunk["id"].to_numpy(), size), "hash": np.repeat(chunk["text_hash"].to_numpy(), size),
                                  "word": [word for x in held for word in (None, *x)],
                                  "times": [n for x in held for n in (1, *x.values())], "unseen": 0.0})
            frame.loc[~np.isin(np.arange(len(frame)), lead), "unseen"] = unseen * led[place(code[first], codes)] * 10 ** np.maximum(spelt, -250)
            yield frame

    schema = keyed.select(*rest, "text_hash", *(F.lit(0).cast("long").alias(c) for c in ("n_tokens", "n_known")),
                          *(F.lit(0.0).alias(c) for c in ("base_score", "score"))).schema
    id_type = docs.schema[id_col].dataType.simpleString()
    words = keyed.select(F.col(id_col).alias("id"), "text", "text_hash").mapInPandas(
        rare, f"id {id_type}, hash long, word binary, times int, unseen double")
    worth = F.col("times") * (F.log10(F.coalesce("n", F.lit(0)) + 0.5) - F.lit(float(whole)))
    goes_on = F.col("times") * F.log10((1 - unseen) * F.coalesce("n", F.lit(0)) + F.col("unseen"))
    # Rows without a word get keys that no word has, as white space does not occur in words, and so spread over all tasks.
    key = F.coalesce("word", F.concat(F.lit(" ").cast("binary"), F.hex("hash").cast("binary")))
    rare_counts = counts.where(F.col("n") < least).select(F.col("word").alias("key"), "n")
    rest_of_words = (words.withColumn("key", key).join(rare_counts, "key", "left").groupBy("id", "hash").agg(
        F.sum(F.when(F.col("word").isNull(), F.col("times"))).alias("copies"),
        F.sum(F.when(F.col("word").isNotNull(), worth)).alias("rare_base"),
        F.sum(F.when(F.col("word").isNotNull(), goes_on)).alias("rare_score"),
        F.sum(F.when(F.col("n").isNotNull(), F.col("times"))).alias("rare_known")))
    return (keyed.mapInPandas(scored, schema)
            .join(rest_of_words, F.col(id_col).eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")), "left")
            .select(*rest, "n_tokens",
                    (F.col("n_known") + F.coalesce(F.col("rare_known") / F.col("copies"), F.lit(0))).cast("long").alias("n_known"),
                    F.lit(total).cast("long").alias("train_tokens"),
                    (F.col("base_score") + F.coalesce(F.col("rare_base") / F.col("copies"), F.lit(0.0))).alias("base_score"),
                    (F.col("score") + F.coalesce(F.col("rare_score") / F.col("copies"), F.lit(0.0))).alias("score")))
