"""Landed CSV files, read by the header of each file.

The first lines of all files are gathered in Spark, and files that share a
header are read together with typed columns. A record that does not fit (too
few or too many fields, or a value not of its column's type) is kept whole
in ``BAD_RECORD`` instead of turning into nulls.
"""

from __future__ import annotations

import csv
import re
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cardflow.schemas import CARD_TXNS

BAD_RECORD = "bad_record"
#: Tells a missing value from an empty quoted text.
_MISSING = "\u0001"


def headers(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """Column names to the files below ``path`` that begin with them; files without a line are absent."""
    lines = spark.read.option("recursiveFileLookup", True).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("at"),
        F.monotonically_increasing_id().alias("place"), "value")
    first = lines.where("at = 0").groupBy("file").agg(F.min_by("value", "place").alias("header"))
    found: dict[tuple[str, ...], list[str]] = {}
    for row in first.orderBy("file").collect():
        names = next(csv.reader([row.header.removeprefix("\ufeff").rstrip("\r")]), [])
        # The reader takes paths as patterns, so signs with a meaning there are escaped.
        found.setdefault(tuple(names), []).append(re.sub(r"([\\{}\[\]*?])", r"\\\1", unquote(row.file)))
    return found


def source_of(path: Column, root: str) -> Column:
    """Name of a landed file: its ``source_file=`` folder if it has one, else its path below ``root``."""
    plain = F.url_decode(F.regexp_replace(F.regexp_replace(path, r"^\w+:(//[^/]*)?", ""), r"\+", "%2B"))
    folder = F.regexp_extract(plain, "/source_file=([^/]+)/", 1)
    below = re.sub(r"^\w+:(//[^/]*)?", "", root).rstrip("/") + "/"
    return (F.when(folder != "", F.url_decode(F.regexp_replace(folder, r"\+", "%2B")))
            .when(F.startswith(plain, F.lit(below)), F.substr(plain, F.lit(len(below) + 1))).otherwise(plain))


def read_csv(spark: SparkSession, path: str, schema: StructType | str = CARD_TXNS) -> DataFrame:
    """Records of all CSV files below ``path`` with the columns of ``schema``, ``source_file`` and ``bad_record``.

    ``source_file`` comes from the file's path, unless its header has a column of that name.

    Each file's values go to the columns that its own header names. Columns a
    file lacks are null, and those that ``schema`` lacks are left out. An
    empty field is null and a quoted empty one an empty text; quotes in quoted
    text are doubled; line breaks and spaces in it stay. ``bad_record``
    is the text of a record that does not fit, whose other columns are then
    not to be relied on, and null for all others.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    kinds = {f.name: f for f in schema.fields if f.name != "source_file"}
    reader = (spark.read.option("header", True).option("multiLine", True).option("escape", '"').option("dateFormat", "yyyy-MM-dd")
              .option("nullValue", _MISSING).option("emptyValue", "").option("columnNameOfCorruptRecord", BAD_RECORD))
    parts = [spark.createDataFrame([], StructType([*kinds.values(), StructField("source_file", StringType()), StructField(BAD_RECORD, StringType())]))]
    for names, files in headers(spark, path).items():
        held = [StructField(f"{k}:{name}", kinds[name].dataType if name in kinds else StringType()) for k, name in enumerate(names)]
        rows = reader.schema(StructType([*held, StructField(BAD_RECORD, StringType())])).csv(files)
        place = {name: f"`{k}:{name}`" for k, name in reversed(list(enumerate(names)))}
        source = source_of(F.col("_metadata.file_path"), path)
        source = F.coalesce(place["source_file"], source) if "source_file" in place else source
        parts.append(rows.select(
            *[(F.col(place[c]) if c in place else F.lit(None).cast(f.dataType)).alias(c) for c, f in kinds.items()],
            source.alias("source_file"), BAD_RECORD))
    return reduce(DataFrame.unionByName, parts)
