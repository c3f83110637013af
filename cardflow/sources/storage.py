"""Path-based Parquet table store for the layers.

Tables live at ``<root>/<layer>/<name>``. Replacing a table whole writes a new
version beside the old ones, and reads take the newest that is complete, so
results read earlier stay readable and a failed write changes nothing. A partitioned table can
also be replaced partition by partition (dynamic overwrite), which makes a rerun of one load
batch replace that batch's rows and nothing else. Reads use the declared
schema and the stored column order, so partition columns keep their type
and place.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime, timezone
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardflow.functions.encode import fingerprint_sum, row_hash_column
from cardflow.session import join_path

TARGET_BYTES = 134_217_728
#: Size of the parts of a compacted file that tasks can read side by side.
ROW_GROUP_BYTES = TARGET_BYTES // 8


def table_digest(df: DataFrame) -> DataFrame:
    """Number of rows and order-independent fingerprint of a table."""
    hashed = df.select(row_hash_column(df).alias("hash"))
    return hashed.agg(F.count("*").alias("row_count"), fingerprint_sum(F.col("hash")).alias("fingerprint"))


def gathered(df: DataFrame, column: str) -> DataFrame:
    """``df`` to be written by ``column``: rows that lie scattered are brought together, so that no task writes many small files.

    Landed rows mostly come file by file, and then stay where they are: they
    are shuffled only if tasks would write more than two files for each value
    and task. To tell, one column is read.
    """
    held = df.select(F.spark_partition_id().alias("task"), column).distinct()
    files, tasks, values = held.agg(F.count("*"), F.count_distinct("task"), F.count_distinct(column)).first()
    return df if files <= 2 * (tasks + values) else df.hint("rebalance", column)


class TableStore:
    """Stored layer tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._schemas: dict[tuple[str, str], T.StructType] = {}
        self._partitions: dict[tuple[str, str], tuple[str, ...]] = {}
        #: Columns of the versions that this object wrote, by folder: they need not be read from the files.
        self._columns: dict[str, list[str]] = {}
        #: Versions that this object wrote, by table; only these are ever deleted.
        self._made: dict[tuple[str, str], set[str]] = {}

    def _found(self, pattern: str) -> list:
        """Status of the files and folders below the root that match ``pattern``."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(join_path(self.root, pattern))
        return list(path.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(path) or [])

    def _versions(self, layer: str, name: str) -> dict[str, datetime]:
        """Complete versions of a table with the time each was finished, oldest first."""
        found = {f.getPath().getParent().getName(): datetime.fromtimestamp(f.getModificationTime() / 1000, timezone.utc)
                 for f in self._found(f"{layer}/{name}/v*/_SUCCESS")}
        return dict(sorted(found.items()))

    def path(self, layer: str, name: str) -> str:
        """Folder of the newest complete version of a table."""
        return join_path(self.root, layer, name, *list(self._versions(layer, name))[-1:])

    def write(self, df: DataFrame, layer: str, name: str,
              partition_by: Sequence[str] = (), replace_partitions: bool = False,
              mode: str = "overwrite", row_group_bytes: int | None = None) -> DataFrame:
        """Store ``df``; replace the whole table, or only the partitions it holds.

        Replacing partitions of a table whose files are not laid out by them,
        as after compaction, writes it whole once, with the other rows it holds.
        """
        versions = list(self._versions(layer, name))
        replace_partitions = replace_partitions and bool(versions)
        if replace_partitions and not self._found(f"{layer}/{name}/{versions[-1]}/{partition_by[0]}=*"):
            stored, held = self.read(layer, name, df.schema), df.select(*partition_by).distinct().alias("held")
            same = [stored[c].eqNullSafe(F.col(f"held.{c}")) for c in partition_by]
            df = df.unionByName(stored.join(held, reduce(Column.__and__, same), "left_anti"))
            replace_partitions = False
        if mode == "overwrite" and not replace_partitions or not versions:
            number = int(versions[-1][1:7]) + 1 if versions else 0
            versions.append(f"v{number:06d}-{uuid.uuid4().hex[:8]}")
        writer = df.write.mode(mode).format("parquet")
        if row_group_bytes:
            writer = writer.option("parquet.block.size", row_group_bytes)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
            writer = writer.option("partitionOverwriteMode",
                                   "dynamic" if replace_partitions else "static")
        path = join_path(self.root, layer, name, versions[-1])
        writer.save(path)
        if mode == "overwrite" and not replace_partitions:
            self._columns[path] = df.columns
        if not replace_partitions and mode == "overwrite":
            self._made.setdefault((layer, name), set()).add(versions[-1])
        self._schemas[(layer, name)] = df.schema
        self._partitions[(layer, name)] = tuple(partition_by)
        return self.read(layer, name, df.schema)

    def compact(self, layer: str, name: str, schema: T.StructType | None = None, target_bytes: int = TARGET_BYTES) -> dict:
        """Rewrite a table as few files of about ``target_bytes``, in a version of its own.

        Readers of the replaced version go on with its files. The new version
        is taken back, and an error raised, unless it holds the same rows.
        Returns files, rows and fingerprint before and after.
        """
        def state(table: DataFrame) -> dict:
            return {"files": len(table.inputFiles()), **table_digest(table).first().asDict()}

        stored = self.read(layer, name, schema)
        before = state(stored)
        size = self.files(layer, name, [self.path(layer, name)]).agg(F.coalesce(F.sum("size_bytes"), F.lit(0))).first()[0]
        number = max(1, min(-(-size // target_bytes), before["files"] - 1))
        # Whole files are put together, which needs no shuffle.
        after = state(self.write(stored.coalesce(number), layer, name, row_group_bytes=ROW_GROUP_BYTES))
        if (after["row_count"], after["fingerprint"]) != (before["row_count"], before["fingerprint"]):
            self._delete(self.path(layer, name))
            raise RuntimeError(f"compacting {layer}.{name} changed its rows")
        return {f"{what}_{when}": found[what] for what in before for when, found in (("before", before), ("after", after))}

    def files(self, layer: str, name: str, folders: list[str] | None = None) -> DataFrame:
        """Data files of a table, those of replaced versions included, as an inventory like ``table_files``.

        Versions count from 0; a file is removed when a newer version is complete.
        """
        versions = self._versions(layer, name)
        times = list(versions.values())
        about = self.spark.createDataFrame(
            [(v, k, times[k], k + 1 if v != list(versions)[-1] else None, times[k + 1] if v != list(versions)[-1] else None)
             for k, v in enumerate(versions)],
            "version string, added_version long, added_at timestamp, removed_version long, removed_at timestamp")
        found = (self.spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", True)
                 .load(folders or [join_path(self.root, layer, name)]).select("path", "length"))
        inside = F.regexp_extract("path", r"/(v\d{6}-[0-9a-f]{8})/(?:(.*)/)?[^/]*$", 2)
        return found.withColumn("version", F.regexp_extract("path", r"/(v\d{6}-[0-9a-f]{8})/", 1)).join(F.broadcast(about), "version").select(
            F.col("path").alias("file_path"), F.lit(f"{layer}.{name}").alias("table_name"), F.nullif(inside, F.lit("")).alias("partition_value"),
            "added_version", "added_at", "removed_version", "removed_at", F.col("length").alias("size_bytes"),
            F.lit(None).cast("long").alias("n_rows"), F.lit("WRITE").alias("operation"))

    def _delete(self, path: str) -> None:
        hadoop = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        hadoop.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(hadoop, True)

    def delete_listed(self, files: DataFrame) -> int:
        """Delete the files listed by ``file_path`` that this object wrote and has replaced since; returns their number.

        All others are passed over: live files, those of earlier runs, which
        the owner of the storage removes, and files that are not here.
        """
        folders = [join_path(self.root, *table, version) for table, made in self._made.items()
                   for version in list(self._versions(*table))[:-1] if version in made]
        if not folders:
            return 0
        held = (self.spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", True)
                .load(folders).select("path"))
        gone = [row.path for row in held.join(files.select(F.col("file_path").alias("path")), "path", "left_semi").collect()]
        for path in gone:
            self._delete(path)
        return len(gone)

    def delete_replaced(self, layer: str, name: str, newest_too: bool = False) -> list[str]:
        """Delete all versions of a table but the newest, or that as well, at once.

        Only those that this object wrote go. Returns the folders of the others.
        """
        versions = list(self._versions(layer, name))
        left = []
        for version in versions if newest_too else versions[:-1]:
            path = join_path(self.root, layer, name, version)
            if version in self._made.get((layer, name), ()):
                self._delete(path)
            else:
                left.append(path)
        return left

    def staged(self) -> list[tuple[str, str]]:
        """Tables that this object wrote as steps of a load."""
        return [table for table in self._made if table[0] == "staging"]

    def read(self, layer: str, name: str, schema: T.StructType | None = None) -> DataFrame:
        """A stored table, columns in ``schema`` order when it is given.

        Columns that the stored files lack are absent, so schema checks see
        what is really there.
        """
        schema = schema or self._schemas.get((layer, name))
        path = self.path(layer, name)
        if schema is None:
            return self.spark.read.parquet(path)
        held = self._columns.get(path)
        if held is None:
            try:
                held = self.spark.read.parquet(path).columns
            except AnalysisException:  # a partitioned table without rows has no file to tell
                held = schema.names
        schema = T.StructType([f for f in schema.fields if f.name in held])
        return self.spark.read.schema(schema).parquet(path).select(*schema.names)

    def register(self, layer: str, name: str) -> str:
        """Expose a stored table in the session catalog as ``layer.name``.

        The database is created if missing. The entry is an external table
        over the stored path, re-created so it never points at an older
        location; dropping an external table leaves its files alone.
        Partitions of a partitioned table are recovered from the folders.
        """
        qualified = f"`{layer}`.`{name}`"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")
        self.spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        location = self.path(layer, name).replace("'", "\\'")
        self.spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{location}'")
        if self._partitions.get((layer, name)):
            self.spark.sql(f"ALTER TABLE {qualified} RECOVER PARTITIONS")
        return f"{layer}.{name}"

    def complete(self, layer: str, name: str) -> bool:
        """Whether a version of the table is stored, be it without rows."""
        return bool(self._versions(layer, name))

    def exists(self, layer: str, name: str) -> bool:
        try:
            self.spark.read.format("parquet").load(self.path(layer, name)).schema
            return True
        except Exception:
            return False
