"""Queries that run each corpus operator with its production settings over all documents in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
    zeroifnull,
)

from wardbook.llm.byte_pairs import decode_token_ids, encode, read_ranks
from wardbook.llm.decontamination import find_contamination
from wardbook.llm.inputs import (
    read_table,
    resolve_tokenizer_path,
    read_trusted_documents,
)
from wardbook.llm.license_scan import find_licenses
from wardbook.llm.quality_classifier import classify, fit_classifier
from wardbook.llm.quality_rules import fit_log_ratios, evaluate_quality
from wardbook.llm.secret_scan import SECRET_PATTERNS, find_secrets
from wardbook.llm.sharding import assign_shards
from wardbook.llm.simhash import group_near_duplicates
from wardbook.llm.suffix_tree import fit_suffix_tree, score_texts
from wardbook.llm.texts import text_or_empty
from wardbook.llm.token_counts import count_tokens

NUM_FOLDS = 5
MIN_QUALITY_SCORE = 0.3
CONTEXT_TOKENS = 2048
COUNTING_TOKENIZER = "word_bpe_49k.json"
ENCODING_RANKS = "byte_bpe_50k.tiktoken"
NUM_SHARDS = 40
ROW_OVERHEAD_BYTES = 16


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each document is high quality with a byte-level network, holding out one of five label folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0)
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", col("quality").alias("label"))
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int")
    scored = classify(docs, fit_classifier(docs, labels))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for length, repetition and similarity to the documents labelled high quality."""
    docs = read_table(spark, data_dir, "documents")
    return evaluate_quality(
        docs, fit_log_ratios(read_trusted_documents(spark, data_dir), docs)
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the model's context window."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(COUNTING_TOKENIZER),
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses each document names or grants, their spans, and how many words differ from the standard text."""
    notices = col("notices")
    diff_count = aggregate(
        notices,
        lit(0),
        lambda acc, notice: acc + size(notice.missing) + size(notice.added),
    )
    return find_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        size(notices).cast("long").alias("n_notices"),
        array_join(sort_array(array_distinct(notices.license)), ",").alias("licenses"),
        _format_spans(notices, "license").alias("spans"),
        zeroifnull(array_max(notices.saved_bytes))
        .cast("long")
        .alias("most_saved_bytes"),
        diff_count.cast("long").alias("n_different_words"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a suffix tree model trained on four of five folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1)
    tree = fit_suffix_tree(docs.filter(~held_out))
    return score_texts(docs, tree).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(tree.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "mean_context",
    )


def encoding_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SHA-256 digests of each document's token ids and of the bytes they decode to."""
    ranks = read_ranks(resolve_tokenizer_path(ENCODING_RANKS))
    token_ids = col("token_ids")
    return encode(read_table(spark, data_dir, "documents"), ranks).select(
        "doc_id",
        size(token_ids).cast("long").alias("n_tokens"),
        sha2(array_join(token_ids.cast("array<string>"), " "), 256).alias("ids_sha256"),
        sha2(decode_token_ids(token_ids, ranks), 256).alias("decoded_sha256"),
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum. Shard row counts differ by at most one."""
    metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    return assign_shards(metadata, "doc_id", NUM_SHARDS).withColumn(
        "grown_shard", lit(None).cast("int")
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its exact and near duplicates."""
    grouped = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return grouped.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's verbatim overlap with benchmark text, and flag contaminated documents for removal."""
    overlap = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        zeroifnull(array_max("matches.length")).alias("longest_match"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all secret spans in each document, plus counts and a digest of those that match known patterns."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    pattern_kinds = [rule.kind for rule in SECRET_PATTERNS]
    return find_secrets(
        read_table(spark, data_dir, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ],
        sha2(_format_spans(filter_by_kind(*pattern_kinds), "kind"), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("secrets"), "kind").alias("spans"),
    )


def _in_fold(fold: int) -> Column:
    """Return whether a document belongs to ``fold``. A document with a null id is in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % NUM_FOLDS).eqNullSafe(
        fold
    )


def _format_spans(spans: Column, label: str) -> Column:
    return array_join(
        transform(
            spans, lambda span: concat_ws(":", span[label], span.start, span.end)
        ),
        ",",
    )
