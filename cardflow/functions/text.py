"""Case standardisation of the descriptive text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Columns upper-cased and title-cased by the cleaning step.
UPPER_COLUMNS = ("merchant", "category", "state", "gender")
TITLE_COLUMNS = ("city",)


def upper_case(col: Column) -> Column:
    """Full Unicode upper case ('é' to 'É'); no trimming."""
    return F.upper(col)


def title_case(col: Column) -> Column:
    """Each space-separated word: first letter upper, the rest lower."""
    return F.initcap(col)
