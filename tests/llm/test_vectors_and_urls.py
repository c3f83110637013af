"""Vector and url operators against plain versions of the same questions."""

import numpy as np

from cardflow.llm import near_vectors, url_rules, vector_search


def test_near_duplicates_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "CELL_VECTORS", 40)
    monkeypatch.setattr(near_vectors, "BLOCK_VECTORS", 30)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 8))
    x = np.concatenate([centres[k % 12] + rng.normal(scale=0.12, size=8) for k in range(300)]).reshape(300, 8)
    rows = [(k, v.tolist(), k % 3 if k % 7 else None) for k, v in enumerate(x)] + [(300, x[1].tolist(), 1), (301, x[1].tolist(), 1)]
    odd = [(400, None, 1), (401, [0.0] * 8, 1), (402, [float("nan")] * 8, 1), (403, [None, 1.0], 1), (404, [], 1), (405, [1.0, 2.0], 1)]
    found = near_vectors.near_duplicates(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")).collect()
    units = np.array([v for _, v, _ in rows], np.float32).astype(float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    label = np.array([-k if c is None else c + 1000 for k, (_, _, c) in enumerate(rows)])
    near = (units @ units.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    head = np.arange(len(rows))
    for _ in rows:
        head = np.minimum(head, np.where(near, head, len(rows)).min(axis=1))
    expected = [(k, int(near[k].sum()), int(head[k]), bool(head[k] == k)) for k in range(len(rows))]
    assert near.any() and sorted(map(tuple, found)) == expected + [(k, 0, k, True) for k, *_ in odd]


def test_search_equals_sorting_all_scores(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_VECTORS", 50)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 4)
    x = np.random.default_rng(4).integers(-3, 4, (200, 6))
    docs = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)] + [(900, None), (901, [])], "vec_id long, vector array<long>")
    found = vector_search.top_k(docs.where("vec_id % 20 = 0"), docs).collect()
    expected = []
    for q in range(0, 200, 20):
        best = sorted((-int(x[q] @ x[k]), k) for k in range(200) if k != q)[:5]
        expected += [(q, rank + 1, k, -score) for rank, (score, k) in enumerate(best)]
    assert sorted(map(tuple, found)) == sorted(expected)
    assert vector_search.top_k(docs.limit(0), docs).count() == 0


def test_longest_rule_decides(spark):
    rules = {"org/": "allow", "example.org/es/": "block", "com/de/": "block"}
    urls = ["http://A.Example.ORG/es/1?x", "https://example.org/es", "x.org/es/", None, "http://b.com/de/#y", "http://org", "://com/de/"]
    found = url_rules.judge(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    assert [tuple(r)[1:] for r in sorted(found)] == [
        ("a.example.org", "/es/1", "example.org/es/", "block"), ("example.org", "/es", "org/", "allow"), ("", "", None, "allow"),
        ("", "", None, "allow"), ("b.com", "/de/", "com/de/", "block"), ("org", "", None, "allow"), ("com", "/de/", "com/de/", "block")]


def test_colliding_digests_are_told_apart_by_text():
    digests = url_rules.DigestArray(np.array([url_rules.xxh64_intdigest(b"a/")] * 2, np.uint64), np.array([0, 3, 6], np.uint64),
                                    np.frombuffer(b"bz/aa/", np.uint8))
    assert digests.find([b"a/", b"z/"]) == ["allow", None]
