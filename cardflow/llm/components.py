"""Connected components of a graph of links, and splitting of large groups into pairs of blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.session import shared_dir


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def components(links: DataFrame) -> DataFrame:
    """The component of every linked node: columns ``node`` and ``component``.

    ``links`` has two columns of one orderable type, an undirected link per
    row; repeated links, self-links and nulls do no harm. ``component`` is the smallest
    node of the component, which has a row of its own. Nodes without a link
    to another node are absent.

    Large-star and small-star steps alternate until nothing changes. Each
    looks only at a node's smallest neighbour, so a node with very many links
    is summed up before the shuffle and never gathered in one task.
    """
    first, second = links.columns
    a, b = F.col(first), F.col(second)
    edges = stored(links.where(a != b)
                   .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        large = (both.join(least, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(least, "a").where("b > least")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")))
        edges = stored(small.unionByName(least.withColumnRenamed("least", "b")).distinct())
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def paired_blocks(df: DataFrame, blocks: str, key: str) -> DataFrame:
    """Spread the rows of each group over pairs of blocks, so that any two rows meet in a bounded task.

    ``blocks`` is the number of blocks of the row's group and ``key`` the
    column that deals a row to one of them (``block``). Each row is repeated
    once per block of its group, under the pair (``left``, ``right``) of its
    own block and the other. A group of one block is not repeated.
    """
    block = F.pmod(F.xxhash64(key), F.col(blocks)).cast("int")
    return (df.withColumn("block", block)
            .withColumn("other", F.explode(F.sequence(F.lit(0), (F.col(blocks) - 1).cast("int"))))
            .withColumn("left", F.least("block", "other"))
            .withColumn("right", F.greatest("block", "other"))
            .drop("other"))
