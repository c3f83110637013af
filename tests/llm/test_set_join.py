"""Similar documents against a comparison of all pairs of plain Python sets."""

import re
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest

from cardflow.llm import set_join

SCHEMA = "doc_id long, text string, size string, component string, digest int"


def plain_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    if 0 < len(words) < 5:
        return {tuple(words)}
    return {tuple(words[k : k + 5]) for k in range(len(words) - 4)}


def plain_components(sets, percent=75):
    label = list(range(len(sets)))
    for x in range(len(sets)):
        for y in range(x):
            common = len(sets[x] & sets[y])
            if common and 100 * common >= percent * (len(sets[x]) + len(sets[y]) - common):
                old, new = label[x], label[y]
                label = [new if k == old else k for k in label]
    return label


def expected(rows):
    sets = [plain_set(text) for _, text in rows]
    label = plain_components(sets)
    least = {}
    for (doc, _), k in zip(rows, label, strict=True):
        least[k] = min(doc, least.get(k, doc))
    return sorted((doc, len(s), least[k]) for (doc, _), s, k in zip(rows, sets, label, strict=True))


def varied_texts():
    """Texts made up for the test: copies with a growing number of changed words, and odd ones."""
    rng = np.random.default_rng(5)
    words = [f"w{k}" for k in range(400)]
    texts = [None, "", " \t\n", "One", "one", "a b c", "A  b\nc", "Été été", "x y x"]
    for size in (5, 6, 12, 60, 300):
        base = [str(w) for w in rng.choice(words, size)]
        texts += [" ".join(base), " ".join(base).upper(), "\n".join(base)]
        for changes in (1, 1, 2, 3, 5, 8, 12):
            copy = base.copy()
            for place in rng.integers(0, size, changes):
                copy[place] = str(rng.choice(words))
            texts += [" ".join(copy), " ".join(copy + ["end", "of", "it"])]
    return texts


@pytest.mark.parametrize("block_sets", [1_500, 7])
def test_components_equal_those_of_all_pairs(spark, monkeypatch, block_sets):
    monkeypatch.setattr(set_join, "BLOCK_SETS", block_sets)
    monkeypatch.setattr(set_join, "RANGE_CHARS", 5_000)
    rows = [(900 - k, text) for k, text in enumerate(varied_texts())]
    rows += rows[:3] + [(1, rows[40][1]), (1, "another text under the same id, which links with nothing")]
    docs = spark.createDataFrame([(a, b, "x", "y", 1) for a, b in rows], SCHEMA).repartition(3)
    assert sorted(map(tuple, set_join.similar_sets(docs).collect())) == expected(rows)


def test_incremental_overlaps_equal_those_of_all_pairs():
    rng = np.random.default_rng(1)
    for _ in range(20):
        base = rng.choice(500, 60, replace=False)
        sets = [np.unique(np.concatenate([rng.choice(base, rng.integers(20, 61), replace=False),
                                          rng.integers(500, 900, rng.integers(0, 12))])).astype(np.uint64)
                for _ in range(40)]
        found = set_join.linked_sets(np.array([len(s) for s in sets]), sets)
        plain = plain_components([set(s.tolist()) for s in sets])
        pairs = set(zip(found.tolist(), plain, strict=True))
        assert len(pairs) == len(set(found.tolist())) == len(set(plain))


def test_real_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    assert sorted(map(tuple, set_join.similar_sets(docs).collect())) == expected(rows)


def test_no_documents(spark):
    found = set_join.similar_sets(spark.createDataFrame([], SCHEMA))
    assert found.columns == ["doc_id", "n_shingles", "component_id"] and found.count() == 0


def test_dealing_hashes_grows_with_the_text_and_not_with_the_ranges(monkeypatch):
    monkeypatch.setattr(set_join.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 3))
    texts = pd.DataFrame({"text": [" ".join(f"word{k * n}" for n in range(300)) for k in range(1, 60)]})
    sizes = []
    for ranges in (1, 43, 25_000):
        dealt = pd.concat(list(set_join._dealt(iter([texts]), ranges)))
        hashes = dealt[dealt["range"] >= 0]
        assert hashes["hashes"].str.len().sum() == 3 * hashes["owners"].str.len().sum() > 0
        sizes.append(hashes["hashes"].str.len().sum() + hashes["owners"].str.len().sum())
    assert len(set(sizes)) == 1
