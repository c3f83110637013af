"""Removal of lines that many documents share.

The 64-bit hashes of all long lines are counted in Spark. Those found in enough
documents go into an index: each shard maps its hashes by a minimal perfect hash to places
in compact arrays, which hold the hash as a fingerprint, the number of documents and
the one document that keeps the line. Documents probe the arrays where they are read, so neither
lines nor texts are shuffled.

The index goes to every task only while it is small (``INDEX_BYTES``). A larger one
is joined with the hashes of the documents' lines instead.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.llm.components import stored

MIN_CHARS = 40
MIN_DOCS = 5
SHARD_LINES = 65_536
#: Bytes of an indexed line: fingerprint, keeper, count and its part of the perfect hash.
LINE_BYTES = 21
INDEX_BYTES = 64_000_000
CHUNK_BYTES = 8_000_000
#: Stands for a missing id, below all others.
NO_ID = -(2**63)


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    h = keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    return ((h ^ (h >> np.uint64(31))) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Gives each of ``n`` different 64-bit keys its own number from 0 to n - 1.

    Keys are thrown at a row of bits twice as long as they are many. A bit hit
    by one key alone is set and names that key; the others go on to the next row.
    A key's number is how many bits are set before its own.
    """

    def __init__(self, keys: np.ndarray):
        rows = []
        while len(keys):
            size = 16 * (len(keys) // 8 + 1)
            places = _places(keys, len(rows), size)
            alone = np.bincount(places, minlength=size) == 1
            rows.append(np.packbits(alone, bitorder="little"))
            keys = keys[~alone[places]]
        self.rows = rows
        ones = [np.bitwise_count(row).astype(np.int64) for row in rows]
        before = np.cumsum(np.concatenate([[0], *ones]))[:-1].astype(np.uint32)
        self.before = np.split(before, np.cumsum([len(row) for row in rows])[:-1]) if rows else []

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; of other values -1 or any number."""
        out = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, (row, before) in enumerate(zip(self.rows, self.before, strict=True)):
            places = _places(keys[left], level, 8 * len(row))
            byte, bit = row[places >> 3], (places & 7).astype(np.uint8)
            hit = (byte >> bit) & 1 == 1
            below = np.bitwise_count(byte & ((np.uint8(1) << bit) - np.uint8(1)))
            out[left[hit]] = (before[places >> 3] + below)[hit]
            left = left[~hit]
        return out


class LineShard:
    """Fingerprint, document count and keeper of the lines of one shard."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, keepers: np.ndarray):
        self.hash = PerfectHash(keys)
        order = np.argsort(self.hash.numbers(keys))
        self.keys, self.counts, self.keepers = keys[order], counts[order], keepers[order]

    def surplus(self, keys: np.ndarray, order: int) -> np.ndarray:
        """For each line of the document ``order``: the number of documents that hold it, or 0 if it stays."""
        numbers = self.hash.numbers(keys)
        return np.where((numbers >= 0) & (self.keys[numbers] == keys) & (self.keepers[numbers] != order), self.counts[numbers], 0)


def line_keys(lines: list[bytes], min_chars: int = MIN_CHARS) -> np.ndarray:
    """Hash of each line without ASCII white space at both ends and with A-Z lower-cased; 0 for a line of fewer characters."""
    keys = np.zeros(len(lines), np.uint64)
    for k, line in enumerate(lines):
        if len(line) >= min_chars:
            line = line.strip().lower()
            if len(line) >= min_chars and (line.isascii() or len(line.decode()) >= min_chars):
                keys[k] = xxhash.xxh3_64_intdigest(line) or 1
    return keys


def _lines(text: pa.Scalar) -> list[bytes]:
    return (text.as_py() or b"").split(b"\n")


def _hashed(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    """The different long lines of each document: its order and the line's hash."""
    for batch in batches:
        orders, texts = batch.column(0).to_numpy(), batch.column(1)
        found = [np.unique(line_keys(_lines(text), min_chars)) for text in texts]
        found = [keys[keys > 0] for keys in found]
        keys = np.concatenate(found) if found else np.empty(0, np.uint64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(orders, [len(k) for k in found])), pa.array(keys.view(np.int64))], ["order", "key"])


def _rewritten(batches: Iterator[pa.RecordBatch], min_chars: int,
               surplus: Callable[[np.ndarray, int, dict], np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Documents without their surplus lines."""
    for batch in batches:
        ids, orders = batch.column("id"), batch.column("order").to_numpy()
        first, size, rows = 0, 0, []
        for k, text in enumerate(batch.column("text")):
            lines = _lines(text)
            keys = line_keys(lines, min_chars)
            docs = np.zeros(len(lines), np.int64)
            docs[keys > 0] = surplus(keys[keys > 0], orders[k], {name: batch.column(name)[k] for name in batch.schema.names[3:]})
            kept = b"\n".join([line for line, gone in zip(lines, docs.tolist(), strict=True) if not gone])
            rows.append((len(lines), np.count_nonzero(docs), docs.max(), kept))
            size += len(kept)
            if size > CHUNK_BYTES or k == batch.num_rows - 1:
                *numbers, texts = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(first, len(rows)), *(pa.array(n, pa.int64()) for n in numbers),
                     pa.array(texts, pa.binary()).cast(pa.string())], ["id", "n_lines", "n_dropped", "most_docs", "kept"])
                first, size, rows = k + 1, 0, []


def line_index(repeated: DataFrame, lines: int) -> list[LineShard | None]:
    """Arrays over ``lines`` repeated lines (``key``, ``docs``, ``keeper``), built in Spark shard by shard."""
    shards = -(-lines // SHARD_LINES)

    def built(frame: pd.DataFrame) -> pd.DataFrame:
        shard = LineShard(frame["key"].to_numpy().view(np.uint64), frame["docs"].to_numpy(np.uint32), frame["keeper"].to_numpy())
        return pd.DataFrame({"shard": frame["shard"].iloc[:1], "arrays": [pickle.dumps(shard)]})

    numbered = repeated.withColumn("shard", F.pmod("key", F.lit(shards)).cast("int"))
    index: list[LineShard | None] = [None] * shards
    for row in numbered.groupBy("shard").applyInPandas(built, "shard int, arrays binary").collect():
        index[row.shard] = pickle.loads(row.arrays)
    return index


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_docs: int = MIN_DOCS,
                        min_chars: int = MIN_CHARS, index_bytes: int = INDEX_BYTES) -> DataFrame:
    """One row per document: ``id_col``, ``n_lines``, ``n_dropped``, ``most_docs`` and ``kept``.

    Lines end at ``\\n`` and are compared without ASCII white space at both
    ends and with A-Z lower-cased. A line of at least ``min_chars`` characters
    found in at least ``min_docs`` documents stays only in the document with
    the greatest id, there as often as it occurs. ``n_lines`` counts a
    document's lines before, ``n_dropped`` those that went, ``most_docs`` is
    the greatest number of documents that share one of the dropped lines (0
    if none went), and ``kept`` holds the other lines.

    Ids are whole numbers; a missing one counts as the smallest. A null or
    empty text is one empty line. Rows that repeat an id are documents of
    their own, of which each with the greatest id keeps its lines. Other
    columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("order"),
                       F.col(text_col).cast("binary").alias("text"))
    lines = rows.select("order", "text").mapInArrow(lambda batches: _hashed(batches, min_chars), "order long, key long")
    repeated = stored(lines.groupBy("key").agg(F.count("*").alias("docs"), F.max("order").alias("keeper"))
                      .where(F.col("docs") >= min_docs))
    number = repeated.count()
    if number * LINE_BYTES <= index_bytes:
        index = line_index(repeated, number)

        def surplus(keys: np.ndarray, order: int, _: dict) -> np.ndarray:
            found = np.zeros(len(keys), np.int64)
            shard = keys.view(np.int64) % max(1, len(index))
            for k in np.unique(shard) if index else ():
                if index[k]:
                    found[shard == k] = index[k].surplus(keys[shard == k], order)
            return found
    else:
        dropped = (lines.join(repeated, "key").where(F.col("order") != F.col("keeper")).groupBy("order")
                   .agg(F.sort_array(F.collect_set(F.struct("key", "docs"))).alias("dropped"))
                   .select("order", F.col("dropped.key").alias("dropped"), F.col("dropped.docs").alias("docs")))
        rows = rows.join(dropped, "order", "left").select("id", "order", "text", "dropped", "docs")

        def surplus(keys: np.ndarray, _: int, row: dict) -> np.ndarray:
            if not row["dropped"].is_valid:
                return np.zeros(len(keys), np.int64)
            known, counts = (row[name].values.to_numpy() for name in ("dropped", "docs"))
            place = np.minimum(np.searchsorted(known, keys.view(np.int64)), len(known) - 1)
            return np.where(known[place] == keys.view(np.int64), counts[place], 0)

    id_type = rows.schema["id"].dataType.simpleString()
    kept = rows.mapInArrow(lambda batches: _rewritten(batches, min_chars, surplus),
                           f"id {id_type}, n_lines long, n_dropped long, most_docs long, kept string")
    return kept.withColumnRenamed("id", id_col)
