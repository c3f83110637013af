"""The package's operators applied to the tables of a data folder with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.llm import (
    bpe, integer_kmeans, language_id, mixture, near_vectors, page_text, quality, repeated_lines, set_join, text_likelihood,
    url_rules, vector_search, word_runs,
)
from cardflow.session import join_path

TOKENIZER = "byte_bpe_50k.json"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def fold(folds: int, k: int) -> Column:
    """Whether a document belongs to fold ``k``; one without an id belongs to none."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == k, F.lit(False))


def other_folds(folds: int, k: int) -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds != k, F.lit(False))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least three quarters of their five-word shingles."""
    return set_join.similar_sets(table(spark, data_dir, "documents"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and fingerprints of the ids and of the decoded text of every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.encode(docs, tokenizer_file(), decoded_col="decoded").select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of them is held out from training."""
    docs = table(spark, data_dir, "documents")
    trees = language_id.train(language_id.sample_texts(docs, other_folds(5, 0)))
    return language_id.identify(docs.select("doc_id", fold(5, 0).alias("held_out"), "text"), trees)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a third of the labels is held out from training."""
    docs = table(spark, data_dir, "documents")
    known = quality.labelled_texts(docs, table(spark, data_dir, "labels"), other_folds(3, 1))
    model = quality.train(known["text"].tolist(), known["quality"].tolist())
    scored = quality.score(docs.select("doc_id", fold(3, 1).alias("held_out"), "text"), model)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings of one label whose cosine is at least 0.98, grouped, with one kept of each group."""
    return near_vectors.near_duplicates(table(spark, data_dir, "embeddings"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others, on a grid of 1/256."""
    grid = table(spark, data_dir, "embeddings").where(near_vectors.finite("embedding")).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return vector_search.top_k(grid.where("vec_id % 50 = 0"), grid)


URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's url."""
    return url_rules.judge(table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources to their target weights takes of each document."""
    return mixture.mixed_sizes(table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page with its length in characters."""
    pages = page_text.extract(table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under models of the corpus; a fifth is held out from training."""
    docs = table(spark, data_dir, "documents")
    return text_likelihood.score_texts(docs.select("doc_id", fold(5, 1).alias("held_out"), "text"), other_folds(5, 1))


def clustered_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings of 64 components on a grid of 1/1024, in eight clusters after ten rounds."""
    grid = (table(spark, data_dir, "embeddings").where(near_vectors.finite("embedding") & (F.size("embedding") == 64))
            .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("vector")))
    starts = grid.orderBy(F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256), "vector").limit(8).collect()
    grouped = integer_kmeans.cluster(grid, [row["vector"] for row in starts], rounds=10)
    return grouped.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                          F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))


def collapsed_runs(docs: DataFrame) -> DataFrame:
    """Runs of repeated phrases in every document, with fingerprints of the runs and of the text without them."""
    found = word_runs.collapse_runs(docs)
    line = F.array_join(F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"])), "\n")
    best = F.col("strongest")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "strongest.start", "strongest.length", "strongest.period",
        F.call_function("div", best["length"] * 1000, best["period"]).alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(line, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document before and after those go that at least five documents share, and a fingerprint of the rest."""
    kept = repeated_lines.drop_repeated_lines(table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"), "most_docs")
