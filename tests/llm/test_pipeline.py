"""The corpus pipeline on stored tables, odd rows and empty tables included."""

import random
import string

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cardflow.llm import set_join


def documents(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_all_stages_over_odd_tables(spark, data_root):
    folder = f"{data_root}/odd"
    found = corpus_pipeline.run(spark, folder)
    assert found.columns == ["doc_id", "lang", "source", "n_chars", "ids", "n_tokens"]
    assert found.count() > 0 and found.where("n_tokens != size(ids) or n_tokens = 0").count() == 0
    assert found.join(documents(spark, folder), "doc_id", "left_anti").where("doc_id is not null").count() == 0


def test_no_documents(spark, data_root, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_one_document_of_each_group_stays(spark, data_root):
    docs = documents(spark, f"{data_root}/sf0.001")
    groups = set_join.similar_sets(docs)
    kept = corpus_pipeline.distinct_documents(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r[0] for r in groups.select("component_id").distinct().collect())


@pytest.mark.parametrize("ids", [(3, 3, 3, 4), (None, None, None, None), (None, 7, 7, None)])
def test_null_and_repeated_ids_lose_no_text(spark, ids):
    text = " ".join(f"w{k}" for k in range(40))
    #: Texts made up for the test: a text, the same again, a near copy, and another text.
    texts = [text, text, text + " more", "another text of a few words only"]
    docs = spark.createDataFrame([(i, "en", "s", len(t), t) for i, t in zip(ids, texts, strict=True)],
                                 "doc_id long, lang string, source string, n_chars long, text string")
    kept = sorted(r.text for r in corpus_pipeline.distinct_documents(spark, docs, "").collect())
    assert len(kept) == 2 and kept[0] == texts[3] and kept[1] in texts[:3]


def test_language_stage_drops_what_no_language_explains(spark, data_root):
    docs = documents(spark, f"{data_root}/sf0.001").where("text rlike '[a-z]'")
    letters = random.Random(1).choices(string.ascii_letters + string.digits, k=600)
    #: Random characters made up for the test.
    noise = docs.limit(1).withColumns({"doc_id": F.lit(-1).cast("long"), "lang": F.lit(None).cast("string"), "text": F.lit("".join(letters))})
    kept = corpus_pipeline.documents_of_a_language(spark, docs.unionByName(noise.select(docs.columns)), "")
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r.doc_id for r in docs.collect())


def test_lettered_documents_stay_if_none_names_its_language(spark):
    #: Texts made up for the test.
    docs = spark.createDataFrame([(1, None, "some text"), (2, None, "12 34"), (3, None, None), (4, None, "Ω")], "doc_id long, lang string, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.documents_of_a_language(spark, docs, "").collect()) == [1, 4]
