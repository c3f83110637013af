"""The package's queries on a small folder of tables, each against a plain version in Python. All texts are made up for the tests."""

import random
import re
from collections import Counter
from hashlib import sha256
from math import isclose, log10
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from cardflow.llm import queries

WORDS = {
    "en": "the and moon river looked under green house with another seven while birds were quietly singing over it".split(),
    "de": "der und mond fluss schaute unter grünes haus mit noch sieben während vögel leise über ihm gesungen haben".split(),
}
LINE = "All rights to this page and what it links to are reserved"
SOURCES = ["web", "books", None, "é-news", "Wiki"]


def documents():
    rng = random.Random(5)
    rows = []
    for k in range(150):
        lang = "de" if k % 3 == 0 else "en"
        text = " ".join(rng.choices(WORDS[lang], k=rng.randint(3, 90)))
        rows.append((k, text + (f"\n {LINE.upper() if k % 2 else LINE}\t" if k % 10 == 0 else ""), lang, SOURCES[k * k % 5]))
    copies = [(200 + k, rows[k][1] + " End" * (k % 2), rows[k][2], "web") for k in range(0, 40, 3)]
    odd = [None, "", " \n\t", "12 34 !?", "Ωmega 😀  <|endoftext|>", "x"]
    return [*rows, *copies, rows[7], *((300 + k, text, None, None) for k, text in enumerate(odd)), (None, "without an id", "en", "web")]


def vectors():
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(9, 64))
    rows = [(k, (centres[k % 9] + rng.normal(scale=0.1, size=64)).astype(np.float32).tolist(), k % 2 if k % 5 else None) for k in range(180)]
    return [*rows, (500, None, 1), (550, [float("nan")] * 64, 1), (600, [None] * 64, 0), (650, [0.0] * 64, 0)]


DOCS, VECTORS = documents(), vectors()
SOUND = [(k, np.array(v, np.float32).astype(float), label) for k, v, label in VECTORS if v and None not in v and np.isfinite(v).all()]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")

    def write(name, rows, **types):
        columns = zip(*rows, strict=True)
        pq.write_table(pa.table([pa.array(c, t) for c, t in zip(columns, types.values(), strict=True)], names=list(types)), path / f"{name}.parquet")

    write("documents", [(*row, len(row[1] or "")) for row in DOCS], doc_id=pa.int64(), text=pa.string(), lang=pa.string(), source=pa.string(), n_chars=pa.int64())
    write("embeddings", VECTORS, vec_id=pa.int64(), embedding=pa.list_(pa.float32()), label=pa.int32())
    write("labels", [(k, int(k % 3 > 0), 0) for k in range(150)], doc_id=pa.int64(), quality=pa.int32(), toxic=pa.int32())
    write("pages", [(1, "http://a.org/x", "<nav>Menu</nav><p>One &amp; two</p>"), (2, None, None)], page_id=pa.int64(), url=pa.string(), html=pa.string())
    return str(path)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def digest(text):
    return sha256(text.encode()).hexdigest()


def in_order(rows):
    return sorted(rows, key=repr)


def least_reachable(ids, near):
    head = list(ids)
    for _ in ids:
        head = [min([head[j] for j in range(len(ids)) if near[i][j]] + [head[i]]) for i in range(len(ids))]
        if all(head[i] == head[j] for i in range(len(ids)) for j in range(len(ids)) if near[i][j]):
            break
    return head


def in_fold(doc_id, folds, k):
    return doc_id is not None and crc32(str(doc_id).encode()) % folds == k


def test_encoded_documents(spark, folder):
    plain = Tokenizer.from_file(queries.tokenizer_file())
    plain.no_truncation()
    plain.no_padding()
    expected = []
    for doc_id, text, *_ in DOCS:
        ids = plain.encode(text or "", add_special_tokens=False).ids
        expected.append((doc_id, len(ids), digest(",".join(map(str, ids))), digest(plain.decode(ids, skip_special_tokens=False))))
    assert in_order(map(tuple, queries.encoded_documents(spark, folder).collect())) == in_order(expected)


def test_near_duplicate_vectors(spark, folder):
    near = [[i != j and a[2] is not None and a[2] == b[2] and a[1].any() and b[1].any()
             and a[1] @ b[1] >= 0.98 * np.linalg.norm(a[1]) * np.linalg.norm(b[1]) for j, b in enumerate(SOUND)] for i, a in enumerate(SOUND)]
    head = least_reachable([k for k, *_ in SOUND], near)
    expected = {k: (sum(near[i]), head[i], k == head[i]) for i, (k, *_) in enumerate(SOUND)}
    found = queries.near_duplicate_vectors(spark, folder).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == {k: expected.get(k, (0, k, True)) for k, *_ in VECTORS}
    assert len(found) == len(VECTORS) and any(map(any, near))


def test_nearest_vectors(spark, folder):
    grid = {k: np.floor(v * 256).astype(int) for k, v, _ in SOUND}
    expected = []
    for q in (k for k in grid if k % 50 == 0):
        best = sorted((-int(grid[q] @ v), k) for k, v in grid.items() if k != q)[:5]
        expected += [(q, rank, k, -score) for rank, (score, k) in enumerate(best, 1)]
    found = queries.nearest_vectors(spark, folder).select("query_id", "rank", "vec_id", "score").collect()
    assert sorted(map(tuple, found)) == sorted(expected)


def test_clustered_vectors(spark, folder):
    ids, x = np.array([k for k, *_ in SOUND]), np.array([np.floor(v * 1024) for _, v, _ in SOUND]).astype(int)
    centres = x[sorted(range(len(ids)), key=lambda i: digest(f"3:{ids[i]}"))[:8]]
    for last in [False] * 10 + [True]:
        far = ((x[:, None] - centres) ** 2).sum(axis=2)
        cluster, distance = far.argmin(axis=1), far.min(axis=1)
        if not last:
            centres = np.array([x[cluster == c].sum(axis=0) // (cluster == c).sum() if (cluster == c).any() else old for c, old in enumerate(centres)])
    expected = [(int(k), int(c), int(d), int(distance[cluster == c].sum()), int(distance.sum()), digest(",".join(map(str, centres[c]))))
                for k, c, d in zip(ids, cluster, distance, strict=True)]
    assert sorted(map(tuple, queries.clustered_vectors(spark, folder).collect())) == sorted(expected)


def test_similar_documents(spark, folder):
    rows = [(doc_id, words(text)) for doc_id, text, *_ in DOCS if doc_id is not None]
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for _, w in rows]
    near = [[bool(a) and 100 * len(a & b) >= 75 * len(a | b) for b in sets] for a in sets]
    head = least_reachable([k for k, _ in rows], near)
    found = queries.similar_documents(spark, folder).where("doc_id is not null").collect()
    assert sorted(map(tuple, found)) == sorted((k, len(s), h) for (k, _), s, h in zip(rows, sets, head, strict=True))


def test_documents_without_repeated_lines(spark, folder):
    def key(line):
        return re.sub("[A-Z]+", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))

    holders = {}
    for doc_id, text, *_ in DOCS:
        for line in set(map(key, (text or "").split("\n"))):
            holders.setdefault(line, set()).add(-1 if doc_id is None else doc_id)
    expected, dropped = [], 0
    for doc_id, text, *_ in DOCS:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == doc_id]
        expected.append((doc_id, len(lines), len(lines) - len(kept), digest("\n".join(kept))))
        dropped += len(lines) - len(kept)
    found = queries.documents_without_repeated_lines(spark, folder).select("doc_id", "n_lines", "n_dropped", "kept_sha256").collect()
    assert in_order(map(tuple, found)) == in_order(expected) and dropped


def test_document_likelihood(spark, folder):
    training = [words(text) for doc_id, text, *_ in DOCS if doc_id is not None and not in_fold(doc_id, 5, 1)]
    counts = Counter(word for own in training for word in own)
    total, distinct = sum(counts.values()) + len(training), len(counts) + 1
    expected = []
    for doc_id, text, *_ in DOCS:
        uses = [*(counts[w] for w in words(text)), len(training)]
        expected.append((doc_id, in_fold(doc_id, 5, 1), len(uses), sum(n > 0 for n in uses), total,
                         sum(log10((n + 0.5) / (total + 0.5 * (distinct + 1))) for n in uses)))
    found = queries.document_likelihood(spark, folder).collect()
    assert all(r.score < 0 for r in found)
    got = in_order((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in found)
    for row, plain in zip(got, in_order(expected), strict=True):
        assert row[:-1] == plain[:-1] and isclose(row[-1], plain[-1], rel_tol=1e-9)


def test_document_languages(spark, folder):
    texts = {doc_id: (text, lang) for doc_id, text, lang, _ in DOCS}
    found = queries.document_languages(spark, folder).collect()
    assert len(found) == len(DOCS)
    for r in found:
        text, lang = texts[r.doc_id]
        assert r.held_out == in_fold(r.doc_id, 5, 0) and 0 <= r.score <= 1
        assert (r.lang_pred == "und") == (not any(map(str.isalpha, text or "")))
        assert lang is None or r.lang_pred == lang


def test_document_quality(spark, folder):
    found = queries.document_quality(spark, folder).collect()
    assert len(found) == len(DOCS)
    for r in found:
        assert r.held_out == in_fold(r.doc_id, 3, 1) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5)
    # Every third document is German, and these alone are marked poor.
    held = [r.predicted == int(r.doc_id % 3 > 0) for r in found if r.held_out and r.doc_id < 150]
    assert sum(held) > 0.9 * len(held)


def test_mixed_documents(spark, folder):
    size = {source: sum(len(words(text)) for _, text, _, own in DOCS if own == source) for source in SOURCES}
    order = sorted(size, key=lambda s: (s is None, s or ""))
    weight = {source: (5, 2, 1)[k % 3] for k, source in enumerate(order)}
    target, free, left = {}, list(order), sum(size.values())
    while free:
        each = left / sum(weight[s] for s in free)
        full = [s for s in free if weight[s] * each > 3 * size[s]]
        target |= {s: 3 * size[s] if full else weight[s] * each for s in full or free}
        left -= sum(target[s] for s in full)
        free = [s for s in free if s not in target]
    found = queries.mixed_documents(spark, folder).collect()
    sources, taken = {doc_id: source for doc_id, _, _, source in DOCS}, Counter()
    assert in_order((r.doc_id, r["size"]) for r in found) == in_order((doc_id, len(words(text))) for doc_id, text, *_ in DOCS)
    for r in found:
        source = sources[r.doc_id]
        assert r.source_size == size[source] and isclose(r.target, target[source]) and 0 <= r.taken <= 3 * r["size"]
        taken[source] += r.taken
    assert all(abs(taken[s] - target[s]) <= 0.05 * target[s] + 128 for s in order)


def test_pages(spark, folder):
    assert [tuple(r)[:4] for r in queries.page_texts(spark, folder).orderBy("page_id").collect()] == [
        (1, "http://a.org/x", "One & two", 9), (2, None, "", 0)]
    assert [tuple(r)[:5] for r in queries.judged_urls(spark, folder).orderBy("page_id").collect()] == [
        (1, "a.org", "/x", "org/", "allow"), (2, "", "", None, "allow")]
