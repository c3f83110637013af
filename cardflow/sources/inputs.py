"""Readers of the four input tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardflow.schemas import INPUTS
from cardflow.session import join_path


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table, ``<data_dir>/<name>.parquet``, read with its declared schema."""
    schema = INPUTS[name]
    return spark.read.schema(schema).parquet(join_path(data_dir, f"{name}.parquet"))


def read_card_txns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "card_txns")


def read_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "landing_files")


def read_recon_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "recon_results")


def read_table_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "table_files")


def stored_columns(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """The columns that an input table really has, declared or not."""
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet")).columns
