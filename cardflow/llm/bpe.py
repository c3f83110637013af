"""Byte-pair encoding of whole texts by way of a table of distinct words.

A tokenizer first cuts text into words and then merges bytes within each word
only, so a word always has the same ids. Texts are cut in Spark tasks, words
are counted over the whole corpus, and each frequent word is encoded once. That
table goes to every task, where ids join back by the words' positions. A word
is frequent from a fixed share of the corpus upwards, which bounds the number
of rows of the table. The long tail of rare words, most of which occur once, is
encoded where it stands, once a task.

Decoding joins each id to its piece of bytes.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardflow.llm.batches import text_chunks

#: A word counts as frequent if it makes up one in so many characters of the corpus, so the table has no more words than this.
TABLE_WORDS = 2_000_000
#: Rare words that a task remembers before it starts afresh.
REMEMBERED_WORDS = 100_000

#: Texts of these characters alone are cut by the pattern below; the tokenizer itself cuts all others.
_OTHER = re.compile("[^\\x00-\\x1b\\x20-\\xb1\\xb4-\\xb8\\xba\\xbb\\xbf-ɀ‐-‧‰-⁞₠-₿]")
_WORD = re.compile(r"'(?:s|t|re|ve|m|ll|d)| ?[^\W\d_]+| ?\d+| ?(?:[^\w\s]|_)+|\s+(?!\S)|\s+")


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Lists of ids in a row, and where each ends, from 0."""
    return np.concatenate([[0], np.cumsum([len(x) for x in lists], dtype=np.int64)]), np.fromiter(chain.from_iterable(lists), np.int32)


class Words:
    """Cuts texts into the words of a byte-level tokenizer and gives their ids."""

    def __init__(self, tokenizer: str, table: tuple[list[str], np.ndarray, np.ndarray] | None = None):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile(f"({'|'.join(sorted(special, key=len, reverse=True))})") if special else None
        words, self.ends, self.ids = table or ([], np.zeros(1, np.int64), np.empty(0, np.int32))
        self.number = dict(zip(words, range(len(words)), strict=True))
        self.listed, self.recent = len(words), []

    def _remember(self, words: list[str]) -> None:
        """Encode words that the table lacks; those remembered before go if they are too many."""
        if len(self.recent) + len(words) > REMEMBERED_WORDS:
            for word in self.recent:
                del self.number[word]
            self.ends = self.ends[: self.listed + 1]
            self.ids, self.recent = self.ids[: self.ends[-1]], []
        self.number.update(zip(words, range(len(self.number), len(self.number) + len(words)), strict=True))
        self.recent += words
        ends, ids = _flat(self.encode_words(words))
        self.ends, self.ids = np.concatenate([self.ends, self.ends[-1] + ends[1:]]), np.concatenate([self.ids, ids])

    def cut(self, text: str) -> list[str]:
        """The words of a text in order; a special token is a word of its own."""
        words: list[str] = []
        for part in self.special.split(text) if self.special else [text]:
            if _OTHER.search(part):
                words += [part[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(part)]
            elif self.special and self.special.fullmatch(part):
                words.append(part)
            else:
                words += _WORD.findall(part)
        return words

    def encode_words(self, words: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        cut = [self.cut(text) for text in texts]
        present = {word for words in cut for word in words}
        new = present.difference(self.number)
        if len(self.recent) + len(new) > REMEMBERED_WORDS:
            new |= present.intersection(self.recent)
        if new:
            self._remember(list(new))
        place = np.array([n for words in cut for n in map(self.number.__getitem__, words)], np.int64)
        first = self.ends[place]
        length = self.ends[place + 1] - first
        before = np.concatenate([[0], np.cumsum(length)])
        ids = self.ids[np.repeat(first - before[:-1], length) + np.arange(before[-1])]
        return np.split(ids, before[np.cumsum([len(words) for words in cut])[:-1]])


def _frequent_words(texts: DataFrame, tokenizer: str) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Every frequent word of the corpus, each encoded once: the words, where the ids of each end, and all ids."""
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = Words(tokenizer)
        for chunk in text_chunks(frames):
            found: Counter[str] = Counter()
            for text in chunk["text"]:
                found.update(words.cut(text))
            often = [(word, n) for word, n in found.items() if n > 1]
            yield pd.DataFrame(often, columns=["word", "n"])

    def encoded(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = Words(tokenizer)
        for frame in frames:
            yield pd.DataFrame({"word": frame["word"], "ids": words.encode_words(frame["word"].tolist())})

    table = (texts.mapInPandas(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") * F.length("word") * TABLE_WORDS >= chars).select("word")
            .mapInPandas(encoded, "word string, ids array<int>").toPandas())
    return (table["word"].tolist(), *_flat(table["ids"].tolist()))


def encode(docs: DataFrame, tokenizer_file: str, text_col: str = "text", ids_col: str = "ids",
           decoded_col: str | None = None) -> DataFrame:
    """``docs`` with the token ids of each whole text in place of the text.

    The ids equal those of the tokenizers library for the given byte-level
    BPE file, without added special tokens; a special token's string within a
    text becomes its id. Null and empty texts give no ids. All other columns
    stay as they are. ``decoded_col`` names a column for the text that the ids
    decode to, for checking the encoding in the same pass.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file).to_str()
    spark = docs.sparkSession
    added = [ids_col, *([decoded_col] if decoded_col else [])]
    table = spark.sparkContext.broadcast(
        _frequent_words(docs.select(F.col(text_col).alias("text")), tokenizer))
    known = spark.sparkContext.broadcast(_pieces(Tokenizer.from_str(tokenizer)))
    rest = [c for c in docs.columns if c != text_col]

    def encoded(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = Words(tokenizer, table.value)
        for chunk in text_chunks(frames, text_col, 1_500_000):
            ids = words.encode(chunk[text_col].tolist())
            found = [ids, *([_joined(ids, known.value)] if decoded_col else [])]
            yield chunk[rest].assign(**dict(zip(added, found, strict=True)))

    kinds = [F.array().cast("array<int>").alias(ids_col), F.lit("").alias(added[-1])]
    schema = docs.select(*rest, *kinds[: len(added)]).schema
    return docs.select(*rest, text_col).mapInPandas(encoded, schema)


def _pieces(tokenizer: Tokenizer) -> np.ndarray:
    """The bytes of every id. Byte-level vocabularies write bytes as printable characters: those of
    Latin-1 that print stand for themselves, and the others follow from U+0100 in order."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}
    special = {k for k, t in tokenizer.get_added_tokens_decoder().items()}
    vocabulary = tokenizer.get_vocab(with_added_tokens=True)
    pieces = np.full(max(vocabulary.values()) + 1, b"", object)
    for piece, k in vocabulary.items():
        pieces[k] = piece.encode() if k in special else bytes(byte[c] for c in piece)
    return pieces


def _joined(ids: list[np.ndarray | None], pieces: np.ndarray) -> list[str]:
    """The text of each sequence of ids."""
    return [b"".join(pieces[x]).decode("utf-8", "replace") if x is not None else "" for x in ids]


def decode(docs: DataFrame, tokenizer_file: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """``docs`` with the text of each sequence of ids in place of the ids.

    Bytes that are not UTF-8 turn into U+FFFD, special tokens into their
    strings, and null or empty sequences into empty texts. All other columns
    stay as they are.
    """
    pieces = docs.sparkSession.sparkContext.broadcast(_pieces(Tokenizer.from_file(tokenizer_file)))
    rest = [c for c in docs.columns if c != ids_col]

    def decoded(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame[rest].assign(**{text_col: _joined(frame[ids_col].tolist(), pieces.value)})

    schema = docs.select(*rest, F.lit("").alias(text_col)).schema
    return docs.select(*rest, ids_col).mapInPandas(decoded, schema)
