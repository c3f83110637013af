"""Declared schemas of the input tables and of the stored layers.

Reading with a declared schema skips the inference pass and keeps one
malformed value from turning a numeric column into text.
"""

from pyspark.sql import types as T

CARD_TXNS = T.StructType([
    T.StructField("trans_num", T.StringType()),
    T.StructField("trans_date_trans_time", T.StringType()),
    T.StructField("cc_num", T.LongType()),
    T.StructField("merchant", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("amt", T.DoubleType()),
    T.StructField("first", T.StringType()),
    T.StructField("last", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("zip", T.StringType()),
    T.StructField("job", T.StringType()),
    T.StructField("dob", T.DateType()),
    T.StructField("merch_lat", T.DoubleType()),
    T.StructField("merch_long", T.DoubleType()),
    T.StructField("is_fraud", T.IntegerType()),
    T.StructField("source_file", T.StringType()),
])

LANDING_FILES = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("batch_id", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("n_bytes", T.LongType()),
    T.StructField("sender", T.StringType()),
])

RECON_RESULTS = T.StructType([
    T.StructField("validation_type", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("validation_timestamp", T.TimestampType()),
    T.StructField("pipeline_name", T.StringType()),
    T.StructField("batch_id", T.StringType()),
    T.StructField("details", T.StringType()),
    T.StructField("executed_by", T.StringType()),
])

TABLE_FILES = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("partition_value", T.StringType()),
    T.StructField("added_version", T.LongType()),
    T.StructField("added_at", T.TimestampType()),
    T.StructField("removed_version", T.LongType()),
    T.StructField("removed_at", T.TimestampType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("operation", T.StringType()),
])

INPUTS = {
    "card_txns": CARD_TXNS,
    "landing_files": LANDING_FILES,
    "recon_results": RECON_RESULTS,
    "table_files": TABLE_FILES,
}

LINEAGE = T.StructType([
    T.StructField("ingestion_timestamp", T.TimestampType()),
    T.StructField("load_date", T.DateType()),
    T.StructField("batch_id", T.StringType()),
])

BRONZE = T.StructType(CARD_TXNS.fields + LINEAGE.fields)

SILVER_DERIVED = T.StructType([
    T.StructField("transaction_timestamp", T.TimestampType()),
    T.StructField("transaction_year", T.IntegerType()),
    T.StructField("transaction_month", T.IntegerType()),
    T.StructField("transaction_day", T.IntegerType()),
    T.StructField("customer_age", T.LongType()),
    T.StructField("dq_status", T.StringType()),
])

SILVER = T.StructType(BRONZE.fields + SILVER_DERIVED.fields)

RESULTS = T.StructType([
    T.StructField("validation_type", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("details", T.StringType()),
    T.StructField("validation_timestamp", T.TimestampType()),
    T.StructField("pipeline_name", T.StringType()),
    T.StructField("batch_id", T.StringType()),
    T.StructField("executed_by", T.StringType()),
])

TXN_COLUMNS = CARD_TXNS.names
BRONZE_COLUMNS = BRONZE.names
SILVER_COLUMNS = SILVER.names
