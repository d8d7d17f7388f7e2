"""Readers for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from siteledger.sources.tables import table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table: `doc_id`, `text` and any metadata columns."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `embeddings` table: `vec_id`, `embedding` and `label`."""
    return spark.read.parquet(table_path(data_dir, "embeddings"))


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `conversations` table: one row per `conv_id` and `turn`, with its `role` and `text`."""
    return spark.read.parquet(table_path(data_dir, "conversations"))
