"""Read corpus tables (``documents``, ``labels``, ``benchmark``) from ``NAME.parquet`` and locate tokenizer files."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardbook.operators.joins import join_lookup


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file. ``tokenizer_dir`` defaults to the TOKENIZER_DIR environment variable."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name


def read_trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents marked as high quality (``quality == 1``) in ``labels``."""
    trusted_ids_df = (
        read_table(spark, data_dir, "labels")
        .filter(col("quality") == 1)
        .select("doc_id")
    )
    return join_lookup(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        trusted_ids_df,
        ["doc_id"],
        "left_semi",
    )
