"""Turns a table of crawled documents into token sequences for training a language model.

Each stage takes the documents that the one before it kept, and is written as
Parquet before the next one starts, so a failure costs one stage at most:

1. quality: documents that a classifier finds poor go.
2. language: documents without a determinable language go.
3. near duplicates: one document of each group of similar ones stays.
4. mixture: sources are sampled and repeated to their target weights.
5. tokens: every text becomes token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.llm import bpe, language_id, mixture, quality, set_join
from cardflow.llm.components import stored
from cardflow.llm.queries import table, tokenizer_file
from cardflow.session import join_path, run_dir


#: Leads the names of the documents' own columns while a stage adds others.
OWN = "document's "


def set_apart(docs: DataFrame) -> DataFrame:
    """``docs`` under column names that no stage uses for what it adds."""
    return docs.toDF(*(OWN + name for name in docs.columns))


def as_before(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` under their own names."""
    return found.select(*(F.col(f"`{OWN}{name}`").alias(name) for name in docs.columns))


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labelled ones, takes for good."""
    known = quality.labelled_texts(docs, table(spark, sf_dir, "labels"), F.lit(True))
    model = quality.train(known["text"].tolist(), known["quality"].tolist())
    scored = quality.score(set_apart(docs).withColumn("text", F.col(OWN + "text")), model)
    return as_before(scored.where("score >= 0.5"), docs)


def documents_of_a_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages learned from the labelled ones.

    Those that are empty or hold no letters go, and those whose code is longer
    than their plain bytes in every language, such as random characters. Texts
    in a script that no labelled document uses stay, and if no document names its
    language, all that hold letters do.
    """
    trees = language_id.train(language_id.sample_texts(docs, F.lit(True)))
    if not trees.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify(set_apart(docs).withColumn("text", F.col(OWN + "text")), trees, most_bits=language_id.PLAIN_BITS)
    return as_before(found.where(F.col("lang_pred") != language_id.UNDETERMINED), docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar ones: the one with the smallest id, null last.

    Rows are told apart by id and text, so null and repeated ids do no harm. Of
    rows that agree in both, one stays.
    """
    row = F.concat(F.coalesce(F.lpad(F.col("doc_id").cast("string"), 20, "0"), F.lit("~")), F.lit("-"),
                   F.hex(F.xxhash64("text")))
    groups = set_join.similar_sets(docs.select(row.alias("row"), "text"), "row")
    kept = stored(groups.where("row = component_id").groupBy(F.col("row").alias("kept_row")).agg(F.count("*").alias("times")))
    once, repeated = (docs.join(kept.where(times), row == F.col("kept_row"), "left_semi") for times in ("times = 1", "times > 1"))
    return once.unionByName(repeated.dropDuplicates(["doc_id", "text"])).select(*docs.columns)


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the proportions of the mix, a row for each time that one is taken."""
    mixed = mixture.mixed_texts(set_apart(docs), *(OWN + name for name in ("doc_id", "text", "source")))
    return as_before(mixed.withColumn(OWN + "n_chars", F.length(OWN + "text").cast("long")), docs)


def tokenized_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with their number."""
    ids = bpe.encode(docs.select("doc_id", "lang", "source", "n_chars", "text"), tokenizer_file())
    return ids.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality", good_documents),
    ("language", documents_of_a_language),
    ("near duplicates", distinct_documents),
    ("mixture", mixed_documents),
    ("tokens", tokenized_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; intermediate tables go to the shared folder."""
    docs = table(spark, sf_dir, "documents")
    folder = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = join_path(folder, f"stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
