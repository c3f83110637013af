"""Bounded samples of each group of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_by_hash(rows: DataFrame, group: str, size: int, id_col: str = "doc_id", *ties: str) -> DataFrame:
    """The ``size`` rows of each ``group`` whose ids and ``ties`` hash lowest; all rows of a smaller group.

    The size of a group tells below which hash about twice the wanted rows lie.
    All others drop out where they are read, so the task that ranks a group
    does not grow with the table. Rows with the lowest hash always stay, so a
    group of copies that share one hash is not lost. ``group`` names a column
    of few values, such as a label or a language.
    """
    order = F.xxhash64(id_col, *ties)
    sizes = rows.groupBy(F.col(group).alias("of_group")).agg(F.count("*").alias("group_size"), F.min(order).alias("lowest"))
    near = (rows.join(F.broadcast(sizes), F.col(group) == F.col("of_group"))
            .where(((order / F.lit(2.0**64) + 0.5) * F.col("group_size") < 2 * size) | (order == F.col("lowest"))))
    place = F.row_number().over(Window.partitionBy(group).orderBy(order, id_col, *ties))
    return near.withColumn("place", place).where(F.col("place") <= size).select(*rows.columns)
