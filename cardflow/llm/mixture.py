"""Mixing sources to target weights.

The words of each source, its documents in a pseudorandom order, form one long
sequence that is cut into blocks of equal length. A mix takes a number of
blocks of each source in proportion to its target. The blocks fall at random on
output shards, so every shard holds a multinomial draw over the sources. The
slots of a source are mapped to its blocks by a pseudorandom permutation for
each pass over the source, and the blocks join by their index.

All steps are DataFrame operations. Sums run within buckets of bounded size,
and then over one row for each bucket, so no source is gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardflow.llm.components import stored

WEIGHTS = (5, 2, 1)
#: The most times that a mix repeats a source.
MAX_REPEATS = 3
BLOCK_WORDS = 128
SHARD_BLOCKS = 1_024
BUCKET_DOCS = 20_000
#: Slots that one row of the plan expands to, and rows that one task expands.
RUN_SLOTS = 4_096
TASK_RUNS = 32
MAX_TASKS = 20_000
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]*"


def targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = MAX_REPEATS) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from one row per source with its size.

    Sources in order of code point, null last, weigh ``weights``, repeating.
    Targets share the sum of all sizes by weight, and stop at ``repeats``
    times the source's size; the others share the excess by weight. That makes
    every target the smaller of this cap and a common level times the weight.
    Sorted by cap per unit of weight, the sources below the level come first,
    so running sums give the level.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (number % len(weights) + 1).cast("int")).cast("double")
    cap = F.col("source_size") * F.lit(float(repeats))
    rows = sizes.withColumn("weight", weight).withColumn("cap", cap)
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    level = left / F.sum("weight").over(after)
    rows = rows.withColumn("level", F.when(level * F.col("weight") <= F.col("cap"), level))
    return rows.select("source", "source_size", F.least(
        "cap", F.coalesce(F.max("level").over(whole), F.lit(0.0)) * F.col("weight")).alias("target"))


def laid_out(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Each document's ``size`` in words and the place ``start`` of its first word within its source."""
    rows = stored(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.xxhash64(text_col).alias("text_hash"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    buckets = max(1, -(-rows.count() // BUCKET_DOCS))
    rows = rows.withColumn("order", F.xxhash64("id", "text_hash")).withColumn("bucket", F.pmod("order", F.lit(buckets)))
    sums = rows.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    before = Window.partitionBy("source").orderBy("bucket")
    firsts = sums.select(F.col("source").alias("of"), F.col("bucket").alias("in"),
                         (F.sum("bucket_size").over(before) - F.col("bucket_size")).alias("first"))
    within = Window.partitionBy("source", "bucket").orderBy("order", "id").rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn("upto", F.sum("size").over(within))
            .join(firsts, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("in")))
            .select("id", "text_hash", "source", "size", (F.col("first") + F.col("upto") - F.col("size")).alias("start")))


def permuted(index: Column, n: Column, *seeds: Column) -> Column:
    """A pseudorandom permutation of the numbers below ``n``.

    Each round pairs every number with another and swaps the two, or not, by a
    hash of the pair, which keeps the mapping one to one for any ``n``.
    """
    def swapped(x: Column, turn: Column) -> Column:
        other = F.pmod(F.xxhash64(*seeds, turn) - x, n)
        return F.when(F.xxhash64(*seeds, turn, F.greatest(x, other)) % 2 == 0, other).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(12)), index, swapped)


def mix(documents: DataFrame, block_words: int = BLOCK_WORDS, repeats: int = MAX_REPEATS,
        weights: tuple[int, ...] = WEIGHTS) -> tuple[DataFrame, DataFrame]:
    """The mix of laid-out documents as spans of their words, and the targets of the sources.

    A span has ``shard``, ``slot``, ``repeat``, ``source`` and ``start``, which
    name the document, its ``first`` word within the document, from 0, and its
    number of ``words``. Reruns give the same spans. No word is taken more than
    ``repeats`` times, and documents without words give no spans.
    """
    sizes = documents.groupBy("source").agg(F.sum("size").alias("source_size"))
    goals = stored(targets(sizes, weights, repeats))
    blocks = (goals.agg(F.sum("source_size")).first()[0] or 0) // block_words
    shards = max(1, blocks // SHARD_BLOCKS)
    tasks = min(MAX_TASKS, blocks // (RUN_SLOTS * TASK_RUNS) + 1)
    known = (goals.where("source_size > 0")
             .withColumn("blocks", F.ceil(F.col("source_size") / block_words).cast("long"))
             .withColumn("wanted", F.least(F.round(F.col("target") * F.col("blocks") / F.col("source_size")).cast("long"),
                                           F.col("blocks") * repeats))
             .where("wanted > 0"))
    runs = known.withColumn("run", F.explode(F.expr(f"sequence(0L, (wanted - 1) div {RUN_SLOTS})"))).repartition(tasks, "source", "run")
    slots = (runs.withColumn("slot", F.explode(F.expr(f"sequence(run * {RUN_SLOTS}, least((run + 1) * {RUN_SLOTS}, wanted) - 1)")))
             .withColumn("repeat", F.expr("slot div blocks"))
             .select(F.col("source").alias("of"), "slot", "repeat",
                     F.pmod(F.xxhash64("source", "slot", F.lit(1)), F.lit(shards)).alias("shard"),
                     permuted(F.col("slot") % F.col("blocks"), F.col("blocks"), F.col("source"), F.col("repeat")).alias("index")))
    parts = (documents.where("size > 0").select("source", "start", "size", F.explode(F.expr(
        f"sequence(start div {block_words}, (start + size - 1) div {block_words})")).alias("block"))
        .withColumn("from", F.greatest("start", F.col("block") * block_words))
        .withColumn("words", F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words) - F.col("from")))
    # Spark estimates the slots from the few rows they expand from, and would broadcast them all.
    spans = (slots.hint("merge").join(parts, F.col("of").eqNullSafe(F.col("source")) & (F.col("index") == F.col("block")))
             .select("shard", "slot", "repeat", "source", "start", (F.col("from") - F.col("start")).alias("first"), "words"))
    return spans, goals


def mixed_sizes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                **settings) -> DataFrame:
    """How much of each document a mix takes: ``id_col``, ``size``, ``source_size``, ``target``, ``taken``.

    Sizes are in words, runs without ASCII white space. Null texts have size 0,
    a null source is a source like any other, and repeated rows are documents
    of their own. Other columns are ignored.
    """
    documents = stored(laid_out(docs, id_col, text_col, source_col))
    spans, goals = mix(documents, **settings)
    taken = spans.groupBy(F.col("source").alias("of"), F.col("start").alias("at")).agg(F.sum("words").alias("taken"))
    goals = goals.withColumnRenamed("source", "goal")
    return (documents.join(taken.hint("merge"), F.col("source").eqNullSafe(F.col("of")) & (F.col("start") == F.col("at")) & (F.col("size") > 0), "left")
            .join(goals, F.col("source").eqNullSafe(F.col("goal")))
            .select(F.col("id").alias(id_col), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))


def stretches(parts: str) -> Column:
    """Sorted spans of words, those that touch united."""
    def touch(left: Column, right: Column) -> Column:
        return F.coalesce(left["first"] + left["words"] == right["first"], F.lit(False))

    firsts = F.filter(parts, lambda p, k: ~touch(F.get(parts, k - 1), p))
    lasts = F.filter(parts, lambda p, k: ~touch(p, F.get(parts, k + 1)))
    return F.zip_with(firsts, lasts, lambda a, b: F.struct(
        a["first"].alias("first"), (b["first"] + b["words"] - a["first"]).alias("words")))


def mixed_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                **settings) -> DataFrame:
    """The passages of a mix, with the columns of ``docs``.

    Each stretch of a document that one pass over its source takes without a
    gap is a row of its own, cut from the text with its white space as it was.
    A document taken whole stays as it is.
    """
    documents = stored(laid_out(docs, id_col, text_col, source_col))
    spans, _ = mix(documents, **settings)
    parts = F.sort_array(F.collect_list(F.struct("first", "words")))
    taken = spans.groupBy(F.col("source").alias("of"), F.col("start").alias("at"), "repeat").agg(parts.alias("parts"))
    taken = (documents.join(taken.hint("merge"), F.col("source").eqNullSafe(F.col("of")) & (F.col("start") == F.col("at")) & (F.col("size") > 0))
             .select(F.col("id").alias("taken_id"), "text_hash", "size", stretches("parts").alias("stretches")))
    texts = docs.withColumn("own_hash", F.xxhash64(text_col)).dropDuplicates([id_col, "own_hash"])
    words = F.regexp_extract_all(text_col, F.lit(SPACE + WORD), F.lit(0))
    passages = F.transform("stretches", lambda s: F.regexp_replace(
        F.array_join(F.slice("spaced_words", s["first"].cast("int") + 1, s["words"].cast("int")), ""), "^" + SPACE, ""))
    whole = F.element_at("stretches", 1)["words"] == F.col("size")
    return (texts.join(taken.hint("merge"), F.col(id_col).eqNullSafe(F.col("taken_id")) & (F.col("own_hash") == F.col("text_hash")))
            .withColumn("spaced_words", F.when(~whole, words))
            .withColumn(text_col, F.explode(F.when(whole, F.array(text_col)).otherwise(passages)))
            .select(*docs.columns))
