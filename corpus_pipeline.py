"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination, redaction and tokenization.

Each stage takes the Spark session, the previous stage's output, and the corpus directory.
All but the last preserve the input schema, including extra columns. Every stage accepts an empty
DataFrame, and nulls in columns other than ``doc_id`` and ``text`` pass through unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, size

from wardbook.llm.byte_pairs import decode_token_ids, encode, read_ranks
from wardbook.llm.decontamination import drop_contaminated
from wardbook.llm.inputs import (
    read_table,
    resolve_tokenizer_path,
    read_trusted_documents,
)
from wardbook.llm.quality_rules import fit_log_ratios, drop_low_quality
from wardbook.llm.queries import ENCODING_RANKS
from wardbook.llm.secret_scan import mask_secrets
from wardbook.llm.simhash import drop_near_duplicates
from wardbook.sources.scratch import written


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Duplicates get the same result."""
    return drop_low_quality(
        docs, fit_log_ratios(read_trusted_documents(spark, sf_dir), docs)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per cluster of exact and near-duplicates. Texts with no words form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Texts with no words are retained."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask all detected secrets without dropping any documents. Null text remains null."""
    return mask_secrets(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and the SHA-256 of the decoded text. Null text has no tokens."""
    ranks = read_ranks(resolve_tokenizer_path(ENCODING_RANKS))
    token_ids = col("token_ids")
    summary_columns = {
        "n_tokens": size(token_ids).cast("long"),
        "decoded_sha256": sha2(decode_token_ids(token_ids, ranks), 256),
    }
    return encode(docs, ranks).withColumns(summary_columns)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", redact),
    ("byte_pair_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs
