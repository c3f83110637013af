"""Erasure of card holders from the stored layers, for good."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame

from cardflow.operators.cleanse import rejected_rows
from cardflow.operators.summaries import GOLD_TABLES
from cardflow.plans.lakehouse import BRONZE_TABLE, REJECTED_TABLE, SILVER_TABLE, Lakehouse

TABLES = (BRONZE_TABLE, REJECTED_TABLE, SILVER_TABLE, *(("gold", name) for name in GOLD_TABLES))


def erase_card_holders(lake: Lakehouse, cards: DataFrame, as_of: date | str) -> DataFrame:
    """Erase the cards of ``cards`` (``cc_num``) from all layers; ``table_name``, ``rows_before`` and ``rows_after`` of each table.

    The cards are listed first, so that later loads leave them out even if
    this run is stopped; it can then be repeated. The raw layer is written anew without
    them and the tables above it are built from that, so they hold what they
    would if the cards had never landed. Earlier versions of a table go as soon as
    it is written anew and not after the retention period, so there are never two copies of all tables. Versions that other runs
    wrote are left to the owner of the storage and named in a warning, and
    quarantined records, whose columns could not be read, are not searched.
    """
    def sizes() -> dict[str, int]:
        return {f"{layer}.{name}": lake.store.read(layer, name).count() if (layer, name) != BRONZE_TABLE else lake.bronze().count()
                for layer, name in TABLES}

    before = sizes()
    lake.keep_out(cards)
    lake.rewrite_bronze(lake.without_erased(lake.bronze()))
    left = lake.store.delete_replaced(*BRONZE_TABLE)
    lake.store.write(rejected_rows(lake.bronze(), as_of), *REJECTED_TABLE)
    left += lake.store.delete_replaced(*REJECTED_TABLE)
    silver = lake.build_silver(as_of)
    left += lake.store.delete_replaced(*SILVER_TABLE)
    lake.refresh_gold(silver)
    left += [path for name in GOLD_TABLES for path in lake.store.delete_replaced("gold", name)]
    after = sizes()
    left += [path for table in lake.store.staged() for path in lake.store.delete_replaced(*table, newest_too=True)]
    if left:
        logging.getLogger(__name__).warning("these versions may still hold erased cards; delete them: %s", ", ".join(left))
    return lake.spark.createDataFrame([(name, before[name], after[name]) for name in before],
                                      "table_name string, rows_before long, rows_after long")
