"""Encoding, language, quality, mixture, likelihood and page text on small tables, odd rows included."""

import math
import os
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardflow.llm import attention_model, bpe, language_id, mixture, page_text, quality, text_likelihood
from cardflow.llm.components import stored
from cardflow.llm.samples import first_by_hash

ENGLISH = "the cat sat on the mat and looked at the moon while it was raining "
GERMAN = "der hund und die katze sitzen auf der matte, weil es draussen regnet "
#: Texts made up for the tests.
ODD = [None, "", "  \n\t ", "it's 42² <|endoftext|>x  y\n\nz", "日本語 Ωmega 😀   a՘b", "don't" * 50, "x"]
SCHEMA = "doc_id long, text string, lang string, source string, score string"


def table(spark, texts, lang=None, source="s"):
    return spark.createDataFrame([(k, t, lang, source, "clash") for k, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_equal_the_tokenizers_and_decode_to_the_text(spark, tokenizer_file):
    texts = [*ODD, ENGLISH * 20, ENGLISH * 20, "".join(map(chr, range(1, 0x2100)))]
    own = Tokenizer.from_file(tokenizer_file)
    coded = bpe.encode(table(spark, texts), tokenizer_file)
    back = {r.doc_id: r.text for r in bpe.decode(coded, tokenizer_file).collect()}
    for row in coded.collect():
        text = texts[row.doc_id] or ""
        assert row.ids == own.encode(text, add_special_tokens=False).ids
        assert back[row.doc_id] == text and row.score == "clash"
    assert bpe.encode(table(spark, []), tokenizer_file).count() == 0


def test_languages_of_unseen_texts(spark):
    trees = language_id.train({"en": [ENGLISH] * 3, "de": [GERMAN] * 3})
    docs = table(spark, [*ODD[:3], "123 !!", "THE MOON AND THE CAT", "die katze und der regen"])
    found = {r.doc_id: (r.lang_pred, r.score) for r in language_id.identify(docs, trees).collect()}
    assert [found[k] for k in range(4)] == [("und", 0.0)] * 4
    assert (found[4][0], found[5][0]) == ("en", "de") and 0.5 < found[4][1] <= 1
    nothing = language_id.identify(docs, language_id.train({}))
    assert {r.lang_pred for r in nothing.collect()} == {"und"}


def test_noise_is_told_from_texts_in_other_scripts(spark):
    trees = language_id.train({"en": [ENGLISH] * 100, "de": [GERMAN + "für β-Werte"] + [GERMAN] * 99})
    #: Made up for the test: a Greek sentence, characters without sense, and a known language with a foreign word.
    texts = ["Η γάτα κάθεται στο χαλί και κοιτάζει το φεγγάρι ενώ βρέχει. " * 5, "qX7#zK9@vB2$" * 40, ENGLISH * 3 + "φεγγάρι"]
    found = language_id.identify(table(spark, texts), trees, most_bits=language_id.PLAIN_BITS).orderBy("doc_id").collect()
    assert [r.lang_pred != "und" for r in found] == [True, False, True]


def test_samples_hold_the_lowest_hashes_of_each_group(spark):
    rows = spark.range(5000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 100 == 0, "few").otherwise("many").alias("lang"))
    found = {(r.lang, r.doc_id) for r in first_by_hash(rows, "lang", 60).collect()}
    ranked = rows.orderBy(F.xxhash64("doc_id")).collect()
    assert found == {("few", k) for k in range(0, 5000, 100)} | {tuple(r)[::-1] for r in [r for r in ranked if r.lang == "many"][:60]}


def test_samples_of_rows_without_ids(spark):
    rows = spark.range(5000).select(F.lit(None).cast("long").alias("doc_id"), F.lit("en").alias("lang"), F.col("id").cast("string").alias("text"))
    assert len({r.text for r in first_by_hash(rows, "lang", 60, "doc_id", "text").collect()}) == 60
    assert first_by_hash(rows.withColumn("text", F.lit("a copy")), "lang", 60, "doc_id", "text").count() == 60


def test_code_length_is_a_sum_of_escapes_and_counts():
    trees = language_id.train({"a": ["ab" * 50]})
    usual, unusual = language_id.code_lengths(trees, ["ab" * 20, "bbaaz"])[:, 0]
    assert 0 < usual < 10 < unusual


def test_quality_of_held_out_texts(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    fold = F.crc32(F.col("doc_id").cast("string")) % 3
    known = quality.labelled_texts(docs, labels, fold != 1)
    model = quality.train(known["text"].tolist(), known["quality"].tolist())
    scored = quality.score(docs.select("doc_id", "text"), model).where(fold == 1).join(labels, "doc_id").collect()
    assert sum((r.score >= 0.5) == r.quality for r in scored) >= 0.95 * len(scored)
    odd = quality.score(table(spark, ODD), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)


def test_mix_meets_its_targets(spark):
    rows = [(k, None if k % 50 == 0 else "w " * (k % 40 + (source == "b")), "x", source, "clash")
            for k, source in enumerate(["a", "b", None, "c", "a", "a"] * 100)] + [(7, "w " * 7, "x", "tiny", "clash")] * 2
    docs = spark.createDataFrame(rows, SCHEMA)
    found = mixture.mixed_sizes(docs, block_words=4).collect()
    assert len(found) == len(rows) and all(r.taken <= 3 * r.size for r in found)
    taken, target = Counter(), {}
    for r in found:
        taken[r.source_size] += r.taken
        target[r.source_size] = r.target
    assert math.isclose(sum(target.values()), sum(r.size for r in found))
    assert target[14] <= 42 and all(abs(taken[k] - target[k]) < 0.03 * target[k] + 8 for k in target)
    assert sorted(found) == sorted(mixture.mixed_sizes(docs, block_words=4).collect())
    words = sum(len(r.text.split()) for r in mixture.mixed_texts(docs, block_words=4).collect())
    assert words == sum(taken.values())
    assert mixture.mixed_sizes(docs.limit(0)).count() == 0


def test_mixed_texts_are_unbroken_passages(spark):
    #: Texts made up for the test: numbered words with line breaks between them.
    texts = {k: "".join(f"d{k}w{n}" + ("\n\n" if n % 5 == 0 else " ") for n in range(30 + k)) for k in range(40)}
    docs = spark.createDataFrame([(k, t, "x", "ab"[k % 2], "clash") for k, t in texts.items()], SCHEMA)
    found = mixture.mixed_texts(docs, block_words=4).collect()
    assert all(r.text in texts[r.doc_id] for r in found)
    assert any(r.text != texts[r.doc_id] for r in found) and any(r.text == texts[r.doc_id] for r in found)
    taken = {r.doc_id: r.taken for r in mixture.mixed_sizes(docs, block_words=4).collect()}
    words = Counter()
    for r in found:
        words[r.doc_id] += len(r.text.split())
    assert all(words[k] == n for k, n in taken.items())


def test_permutation_is_one_to_one(spark):
    for n in (1, 2, 7, 100):
        found = spark.range(n).select(mixture.permuted(F.col("id"), F.lit(n), F.lit("s")).alias("x")).collect()
        assert sorted(r.x for r in found) == list(range(n))


def test_base_score_follows_from_counts(spark):
    texts = [*ODD, *[ENGLISH + f"rare{k}" for k in range(30)], "Never SEEN the cat", "the the"]
    docs = table(spark, texts + texts[-1:])
    found = text_likelihood.score_texts(docs, F.col("doc_id") < 37).collect()
    words = [(t or "").encode().lower().split() for t in texts + texts[-1:]]
    counts = Counter(w for own in words[:37] for w in own)
    total, distinct = sum(counts.values()) + 37, len(counts) + 1
    for r in found:
        uses = [*(counts[w] for w in words[r.doc_id]), 37]
        base = sum(math.log10((c + 0.5) / (total + 0.5 * (distinct + 1))) for c in uses)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(uses), sum(c > 0 for c in uses), total)
        assert math.isclose(r.base_score, base, abs_tol=1e-6) and r.score < 0 and math.isfinite(r.score)


@pytest.mark.parametrize(("html", "text"), [
    (None, ""), ("", ""), ("<script>x</script>", ""), ("a &lt; b", "a < b"),
    ("<nav><a href=x>Home</a></nav><article><h1>T</h1><p>One <b>t</b>wo<br>three<p>Four &amp;\n five</article><footer>c</footer>",
     "T\n\nOne two three\n\nFour & five"),
    ("<body><form><p>All in a form</p><p>as some sites do</p></form>", "All in a form\n\nas some sites do"),
    ("<article><p>Text of it</p><p>more text</p></article><div class='user comments'><p>first!</p><p>second</p><p>third</p></div>",
     "Text of it\n\nmore text"),
])
def test_main_text(html, text):
    assert page_text.main_text(html or "") == text


#: Text made up for the tests.
LONG = " ".join(["Some words of the article."] * 12)
SECTION = f"<p>{LONG}</p>" * 5
LINKS = "<ul>" + "<li><a href=x>Another page</a></li>" * 8 + "</ul>"


@pytest.mark.parametrize("part", ["section", "div"])
@pytest.mark.parametrize("whole", ["article", "div"])
def test_all_sections_of_an_article(part, whole):
    sections = f"<{part}>{SECTION}</{part}>" * 3
    page = f"<body>{LINKS}<{whole}><h1>A title</h1><p>In short.</p>{sections}<{part}><p>The end.</p></{part}></{whole}>{LINKS}</body>"
    assert page_text.main_text(page).split("\n\n") == ["A title", "In short.", *[LONG] * 15, "The end."]


@pytest.mark.parametrize("wrapper", ["class='content-sidebar-wrap'", "class='content has-sidebar'", "id=main-search role=search"])
@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_wrappers_named_after_what_stands_beside_the_article(wrapper, tag):
    beside = "<div class=sidebar><p>Read this too.</p></div><div id=comments><article class=comment><p>I agree.</p></article></div>"
    page = f"<body>{LINKS}<div {wrapper}><{tag}>{SECTION}</{tag}>{beside}</div></body>"
    assert page_text.main_text(page).split("\n\n") == [LONG] * 5


def test_names_with_another_sense_stay_in_an_article():
    article = (f"<h1>Shares</h1><h2 id=search>Search</h2><p>{LONG}</p><h2 id=related-work>Related work</h2>"
               f"<section id=related-work><p>{LONG}</p></section><p class=share-price>It rose.</p><h2>Sources</h2><ul><li><a href=x>One</a><li><a href=y>Two</a></ul>")
    boxes = "<div class=related-posts><p>Read on.</p></div><div class='share buttons'>Share</div><div id=newsletter-signup>Join</div>"
    text = page_text.main_text(f"<body>{LINKS}<article>{article}{boxes}</article>{LINKS}</body>")
    assert text.split("\n\n") == ["Shares", "Search", LONG, "Related work", LONG, "It rose.", "Sources", "One", "Two"]


def test_stray_end_tags_cost_no_search():
    def seconds(n):
        start = time.process_time()
        page_text.main_text("<div>" * n + "</p>" * n)
        return time.process_time() - start

    assert seconds(16_000) < 8 * seconds(4_000) + 0.5


def test_long_comments_and_adverts_are_no_article():
    comments = f"<div id=comments class=comments-area><article class=comment-body>{SECTION}</article></div>"
    assert page_text.main_text(f"<div class=ad>{LONG}</div><article><p>Short.</p><p>{LONG[:80]}</p></article>") == f"Short.\n\n{LONG[:80]}"
    for tag in ("article", "div"):
        assert page_text.main_text(f"<main><{tag}><p>{LONG}</p><p>{LONG}</p></{tag}>{comments}</main>") == f"{LONG}\n\n{LONG}"


def test_likelihood_without_rows_or_training_rows(spark):
    docs = table(spark, ["some words", None])
    assert text_likelihood.score_texts(docs.limit(0), F.lit(True)).collect() == []
    found = text_likelihood.score_texts(docs, F.lit(False)).collect()
    assert [(r.n_known, r.train_tokens) for r in found] == [(0, 0), (0, 0)]
    assert all(math.isfinite(r.base_score) and math.isfinite(r.score) for r in found)


def test_every_given_text_is_read_when_the_model_is_fitted_further(spark, monkeypatch):
    monkeypatch.setattr(text_likelihood, "TASK_CHARS", 1_000)
    monkeypatch.setattr(text_likelihood, "SUMMED", 4)
    texts = [f"the cat number{k % 7} sat on the mat " * (1 + k % 9) for k in range(200)]
    words = [text.encode().split() for text in texts]
    counts = Counter(word for own in words for word in own)
    about = list(counts), np.array(list(counts.values())), np.empty(0, int), np.empty(0, int), len(texts)
    units, first = attention_model.Units(*about), attention_model.AttentionModel()
    model, read = text_likelihood.fitted_further(table(spark, texts).select("text"), about, first)
    assert read == len(attention_model.windows(*units.encode(words))[0])
    before, after = (attention_model.log10_of_texts(m, units, *units.encode(words)).sum() for m in (first, model))
    assert after > before
    same, read = text_likelihood.fitted_further(table(spark, texts).select("text").limit(0), about, first)
    assert same is first and read == 0


def test_a_mix_broadcasts_nothing_that_grows(spark):
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.lit(ENGLISH).alias("text"), (F.col("id") % 3).cast("string").alias("source"))
    spans, _ = mixture.mix(stored(mixture.laid_out(docs)))
    plan = spans._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_likelihood_is_learned_from_every_training_text(spark, monkeypatch):
    read, fitted = [], text_likelihood.fitted_further

    def counted(texts, *about):
        read.append(texts.count())
        return fitted(texts, *about)

    monkeypatch.setattr(text_likelihood, "fitted_further", counted)
    docs = table(spark, [f"text number{k}" for k in range(40)])
    assert text_likelihood.score_texts(docs, F.lit(True)).count() == 40
    assert read == [40]
