"""Repeated lines and periodic runs of words against plain versions of the same rules."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardflow.llm import queries
from cardflow.llm.repeated_lines import PerfectHash, drop_repeated_lines
from cardflow.llm.word_runs import collapse_runs, find_runs, lyndon_array

SPACE = " \t\n\x0b\f\r"
LONG = "The same long line that many documents share"


def without_repeated(docs, min_docs=5):
    """Line by line, with a set of documents for every line."""
    def key(line):
        return "".join(c.lower() if c.isascii() else c for c in line.strip(SPACE))
    holders = {}
    for number, (order, text) in enumerate(docs):
        for line in set(map(key, (text or "").split("\n"))):
            holders.setdefault(line, []).append((order if order is not None else -1, number))
    out = []
    for order, text in docs:
        lines = (text or "").split("\n")
        out.append("\n".join(x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < min_docs
                             or max(holders[key(x)])[0] == (order if order is not None else -1)))
    return out


def line_docs():
    docs = [(k, f"Title {k}\n  {LONG.upper() if k % 2 else LONG}\t\nend") for k in range(1, 7)]
    docs += [(20 + k, "é" * 39 + "\n" + "É" * 40) for k in range(5)]
    docs += [(30 + k, f"four documents hold this line, one too few {LONG}") for k in range(4)]
    docs += [(40, None), (41, ""), (42, "\n\n"), (6, f"{LONG}\n{LONG}"), (None, LONG), (43, "word " * 300_000)]
    return docs


@pytest.mark.parametrize("index_bytes", [64_000_000, 0])
def test_lines_stay_in_the_last_document_alone(spark, index_bytes):
    docs = line_docs()
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("key", F.lit(1)).withColumn("docs", F.lit("x"))
    got = drop_repeated_lines(table.repartition(3), index_bytes=index_bytes).collect()
    assert sorted((str(r.doc_id), r.kept) for r in got) == sorted(
        (str(order), kept) for (order, _), kept in zip(docs, without_repeated(docs), strict=True))
    first = next(r for r in got if r.doc_id == 1)
    assert (first.n_lines, first.n_dropped, first.most_docs) == (3, 1, 8)
    assert drop_repeated_lines(table.where("doc_id = 1"), index_bytes=index_bytes).first().n_dropped == 0
    assert drop_repeated_lines(table.limit(0), index_bytes=index_bytes).collect() == []


def test_perfect_hash_numbers_every_key_once():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**64, 50_000, np.uint64))
    assert sorted(PerfectHash(keys).numbers(keys)) == list(range(len(keys)))
    assert list(PerfectHash(keys[:0]).numbers(keys[:3])) == [-1, -1, -1]


def plain_runs(words):
    runs = []
    for period in range(1, len(words) // 4 + 1):
        place = 0
        while place < len(words) - period:
            start = place
            while place < len(words) - period and words[place] == words[place + period]:
                place += 1
            length = place - start + period
            smaller = any(all(words[k] == words[k + p] for k in range(start, start + length - p)) for p in range(1, period))
            if length >= max(6, 4 * period) and not smaller:
                runs.append((start, length, period))
            place = max(place, start + 1)
    return sorted(runs, key=lambda run: (run[0], run[2]))


def phrases(chance):
    words = []
    for _ in range(chance.randint(1, 8)):
        words += [chance.choice(b"abc"[: chance.randint(1, 3)].decode()) for _ in range(chance.randint(1, 6))] * chance.randint(1, 7)
    return words


def test_lyndon_words_are_the_longest():
    chance = random.Random(2)
    for _ in range(300):
        text = [chance.randint(1, 3) for _ in range(chance.randint(1, 12))]
        longest = [max(end - k for end in range(k + 1, len(text) + 1) if all(text[k:end] < text[j:end] for j in range(k + 1, end)))
                   for k in range(len(text))]
        assert lyndon_array([0, *text, 0])[1:-1] == longest


def test_runs_equal_a_search_by_every_period():
    chance = random.Random(3)
    for _ in range(1_000):
        words = phrases(chance)
        assert find_runs([word.encode() for word in words]) == plain_runs(words)


def test_documents_are_left_with_one_phrase_of_a_run(spark):
    docs = [(1, "so " + "la la\tla\n" * 3 + "end"), (2, None), (3, ""), (3, "a b c " * 4 + "x x x x x x"), (4, "x x x x x"),
            (5, "one two three " * 100_000), (None, "Ha ha " * 4), (6, "a a a a a a B c c c c c c")]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("runs", F.lit(1)).withColumn("id", F.lit(2))
    got = {(r.doc_id, len(r.runs)): (r.strongest and tuple(r.strongest), r.collapsed) for r in collapse_runs(table).collect()}
    assert got == {
        (1, 1): ((1, 9, 1), "so la end"), (2, 0): (None, ""), (3, 0): (None, ""), (3, 2): ((12, 6, 1), "a b c x"),
        (4, 0): (None, "x x x x x"), (5, 1): ((0, 300_000, 3), "one two three"), (None, 1): ((0, 8, 2), "Ha ha"),
        (6, 2): ((0, 6, 1), "a B c")}
    assert collapse_runs(table.limit(0)).collect() == []


def test_fingerprints_of_runs(spark):
    row = queries.collapsed_runs(spark.createDataFrame([(1, "a b " * 4 + "a")], "doc_id long, text string")).first()
    plain = spark.sql("select sha2('0,9,2\n', 256) as runs, sha2('a b', 256) as collapsed").first()
    assert tuple(row) == (1, 1, 0, 9, 2, 4500, plain.runs, plain.collapsed)
