"""Declared schemas and readers for the exports, silver and the load log.

Exports keep the columns that their files have, so a load notices new and
missing ones; declared columns are read in their declared types.  All readers are
lazy: column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHAT_EXPORT_SCHEMA = T.StructType([
    T.StructField("ID", T.LongType()),
    T.StructField("SENDER_ID", T.StringType()),
    T.StructField("CREATED_TIME", T.StringType()),
    T.StructField("LAST_UPDATED_TIME", T.StringType()),
    T.StructField("MESSAGE_TYPE", T.StringType()),
    T.StructField("MESSAGE_TEXT", T.StringType()),
    T.StructField("CHANNEL", T.StringType()),
    T.StructField("_file", T.StringType()),
    T.StructField("_row", T.LongType()),
])

PREDICT_EXPORT_SCHEMA = T.StructType([
    T.StructField("ID", T.LongType()),
    T.StructField("ID_CHATLOG", T.LongType()),
    T.StructField("INTENT_NAME", T.StringType()),
    T.StructField("INTENT_CONFIDENCE", T.DoubleType()),
    T.StructField("NLU_THRESHOLD", T.DoubleType()),
    T.StructField("CREATED_TIME", T.StringType()),
    T.StructField("LAST_UPDATED_TIME", T.StringType()),
    T.StructField("MODEL_VERSION", T.StringType()),
    T.StructField("_file", T.StringType()),
    T.StructField("_row", T.LongType()),
])

# Silver: the prediction's columns, the message's columns, then the label.
SILVER_SCHEMA = T.StructType([
    T.StructField("ID", T.LongType()),
    T.StructField("ID_CHATLOG", T.LongType()),
    T.StructField("INTENT_NAME", T.StringType()),
    T.StructField("INTENT_CONFIDENCE", T.DoubleType()),
    T.StructField("NLU_THRESHOLD", T.DoubleType()),
    T.StructField("CREATED_TIME", T.StringType()),
    T.StructField("LAST_UPDATED_TIME", T.StringType()),
    T.StructField("MODEL_VERSION", T.StringType()),
    T.StructField("SENDER_ID", T.StringType()),
    T.StructField("MESSAGE_TYPE", T.StringType()),
    T.StructField("MESSAGE_TEXT", T.StringType()),
    T.StructField("CHANNEL", T.StringType()),
    T.StructField("FINAL_INTENT", T.StringType()),
])
SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]
PREDICTION_COLUMNS = SILVER_COLUMNS[:8]
MESSAGE_COLUMNS = ["SENDER_ID", "MESSAGE_TYPE", "MESSAGE_TEXT", "CHANNEL"]

LOAD_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("finished_at", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("checkpoint_before", T.TimestampNTZType()),
    T.StructField("checkpoint_after", T.TimestampNTZType()),
    T.StructField("chat_rows_read", T.LongType()),
    T.StructField("predict_rows_read", T.LongType()),
    T.StructField("rows_written", T.LongType()),
])


def table_path(data_dir: str, name: str) -> str:
    """Where a table of an exported-tables folder lives."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _as_declared(df: DataFrame, schema: T.StructType) -> DataFrame:
    """``df`` with its declared columns in their declared types; its other columns follow."""
    kinds = {f.name: f.dataType for f in schema.fields}
    return df.select(*[F.col(c).cast(kinds[c]).alias(c) for c in kinds if c in df.columns],
                     *[c for c in df.columns if c not in kinds])


def read_chat_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message rows with the columns that the files really have."""
    return _as_declared(spark.read.option("mergeSchema", True)
                        .parquet(table_path(data_dir, "chat_export")), CHAT_EXPORT_SCHEMA)


def read_predict_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction rows with the columns that the files really have."""
    return _as_declared(spark.read.option("mergeSchema", True)
                        .parquet(table_path(data_dir, "predict_export")), PREDICT_EXPORT_SCHEMA)


def read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(SILVER_SCHEMA).parquet(table_path(data_dir, "processed_logs"))


def read_load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(LOAD_LOG_SCHEMA).parquet(table_path(data_dir, "load_log"))


def read_parquet_view(spark: SparkSession, path: str, view: str) -> DataFrame:
    """Read a Parquet batch and expose it to SQL under ``view``."""
    df = spark.read.parquet(path)
    df.createOrReplaceTempView(view)
    return df
