"""Upkeep of the stored layers: compacting small files and deleting replaced ones."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardflow.operators.maintenance import RETENTION_HOURS, apply_retention, file_profile
from cardflow.operators.summaries import category_totals
from cardflow.plans.lakehouse import BRONZE_TABLE, SILVER_TABLE, Lakehouse
from cardflow.schemas import BRONZE, SILVER

#: Tables that loads leave with many small files, and their columns.
COMPACTED: dict[tuple[str, str], StructType | None] = {
    BRONZE_TABLE: BRONZE, SILVER_TABLE: SILVER, ("gold", "monthly_summary"): None}
_REPORT = ("table_name string, files_before long, files_after long, rows_before long, rows_after long, "
           "fingerprint_before string, fingerprint_after string")


def compact_layers(lake: Lakehouse) -> DataFrame:
    """Rewrite the raw, cleaned and monthly tables as few files; one row per table proves that no row changed.

    The totals per category, read from the cleaned table before and after,
    must agree as well.
    """
    totals = category_totals(lake.silver()).collect()
    rows = []
    for (layer, name), schema in COMPACTED.items():
        done = lake.store.compact(layer, name, schema)
        rows.append((f"{layer}.{name}", done["files_before"], done["files_after"], done["row_count_before"],
                     done["row_count_after"], done["fingerprint_before"], done["fingerprint_after"]))
    if category_totals(lake.silver()).collect() != totals:
        raise RuntimeError("compaction changed the totals per category")
    return lake.spark.createDataFrame(rows, _REPORT)


def delete_expired(lake: Lakehouse, tables: Iterable[tuple[str, str]], now: datetime, hours: int = RETENTION_HOURS) -> int:
    """Delete files of ``tables`` that were replaced more than ``hours`` before ``now``; returns their number."""
    return lake.store.delete_listed(reduce(
        DataFrame.unionByName, [apply_retention(lake.store.files(*table), now, hours) for table in tables]))


def run_upkeep(lake: Lakehouse, now: datetime) -> DataFrame:
    """Compact, delete what has expired, then profile the live files of each table."""
    report = compact_layers(lake).select("table_name", "files_before", F.col("rows_after").alias("row_count"))
    delete_expired(lake, COMPACTED, now)
    files = reduce(DataFrame.unionByName, [lake.store.files(*table) for table in COMPACTED])
    replaced = files.groupBy("table_name").agg(F.count_if(F.col("removed_at").isNotNull()).alias("replaced_files"))
    return (file_profile(files).select("table_name", "live_files", "live_bytes").join(report, "table_name").join(replaced, "table_name")
            .select("table_name", "files_before", "live_files", "live_bytes", "row_count", "replaced_files").orderBy("table_name"))
