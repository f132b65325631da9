"""Filters out documents that are short, repetitive, or closer to the raw corpus than to trusted text.

The last check uses the importance weight from Xie et al., "Data Selection for Language Models via
Importance Resampling" (2023), normalized by text length and compared with a fixed threshold.
Everything runs in the JVM. Only hashes and counts are shuffled, provided the duplicate weights can be broadcast.
"""

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_union,
    arrays_zip,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from wardbook.functions.columns import bind, evaluate_once
from wardbook.llm.texts import constant_array, text_or_empty
from wardbook.operators.joins import join_lookup
from wardbook.sources.scratch import written

SYMBOL_PATTERN = "[#*$%&|<>]"
# ASCII whitespace and punctuation. Java matches listed characters with one lookup, but checks ranges sequentially.
_SPACES = re.escape(string.whitespace)
_MARKS = re.escape(string.punctuation)
WORD_PATTERN = f"[^{_SPACES}]+"
# Punctuation is tokenized separately, so that "buy!!" and "now!!" share an n-gram.
TOKEN_PATTERN = f"[^{_SPACES}{_MARKS}]+|[{_MARKS}]+"
REPEAT_WINDOW = 8
# A MinHash sketch holds the smallest hashes of a text's token shingles, so it samples the whole text.
SHINGLE_TOKENS = 5
SKETCH_SIZE = 128
# Texts are compared if they share a blocking key: one of this many smallest hashes, or the full-text hash.
NUM_BLOCKING_KEYS = 8
# Texts are duplicates if the Jaccard similarity estimated from their sketches reaches this threshold.
MIN_JACCARD_SIMILARITY = 0.5
# A duplicate group's total weight is capped at one document, or at this fraction of the corpus if that is larger.
MOST_COPY_SHARE = 1e-4
# Weights are integers, so that their sums don't depend on summation order.
_FULL_WEIGHT = 2**16


@dataclass(frozen=True)
class Thresholds:
    least_words: int = 20
    most_repeat_percent: int = 30
    # Half a bit per n-gram, in nats. Ordinary text scores near 0, or slightly below when the trusted set is small.
    least_log_ratio: float = -math.log(2) / 2


def fit_log_ratios(
    trusted: DataFrame, raw: DataFrame, num_buckets: int = 2**14, smoothing: float = 5.0
) -> list[float]:
    """Return the log probability ratio of ``trusted`` to ``raw`` for each hash bucket of unigrams and bigrams.

    Every n-gram in both tables is counted. Exact and near duplicates of a text share one weight,
    so a good text isn't penalized for being duplicated. Both tables' counts are scaled to the
    smaller total before ``smoothing`` is added, so a sparse bucket gets a log ratio near 0
    regardless of the relative table sizes. If either table has no text, all log ratios are 0.
    """
    histograms = _count_ngrams_by_bucket(trusted, num_buckets), _count_ngrams_by_bucket(
        raw, num_buckets
    )
    totals = [math.fsum(counts) for counts in histograms]
    if not all(totals):
        return [0.0] * num_buckets
    smoothed = [
        [n * min(totals) / total + smoothing for n in counts]
        for counts, total in zip(histograms, totals)
    ]
    return [
        round(math.log(trusted_count / raw_count), 6)
        for trusted_count, raw_count in zip(*smoothed)
    ]


def evaluate_quality(
    docs: DataFrame, log_ratios: Sequence[float], thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return each document's ``doc_id``, quality metrics and pass/fail flags.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line
    - ``n_repeat_words``: words inside an 8-word window that occurs more than once in the text
    - ``base_failed``: too few words, or too many repeated words
    - ``kept``: not ``base_failed``, and ``log_ratio``, the mean over the text's n-grams, meets the threshold

    Thresholds are inclusive. A null or empty text scores 0 on every metric and fails.
    """
    verdict = evaluate_once(_build_verdict(text_or_empty(), log_ratios, thresholds))
    return docs.select("doc_id", verdict.alias("verdict")).select("doc_id", "verdict.*")


def drop_low_quality(
    docs: DataFrame, log_ratios: Sequence[float], thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return only the documents that pass ``evaluate_quality``."""
    verdict = evaluate_once(_build_verdict(text_or_empty(), log_ratios, thresholds))
    return (
        docs.select(struct("*").alias("row"), verdict.alias("verdict"))
        .filter("verdict.kept")
        .select("row.*")
    )


def _count_ngrams_by_bucket(docs: DataFrame, num_buckets: int) -> list[float]:
    """Count weighted n-grams per bucket. Avoids lambdas between tokens and sums so Spark compiles a single loop."""
    tokens = col("tokens")
    token = col("token")
    next_token = col("following")
    adjacent_tokens = arrays_zip(tokens, F.slice(tokens, 2, size(tokens)))
    pairs = _compute_weighted_tokens(docs).select(
        "weight", inline(adjacent_tokens).alias("token", "following")
    )
    ngram_hashes = array(
        token, when(next_token.isNotNull(), _hash_bigram(token, next_token))
    )
    ngrams = pairs.select("weight", explode(ngram_hashes).alias("gram"))
    bucket_weights = dict(
        ngrams.groupBy(pmod("gram", num_buckets)).agg(F.sum("weight")).collect()
    )
    return [
        bucket_weights.get(bucket, 0) / _FULL_WEIGHT for bucket in range(num_buckets)
    ]


def _compute_weighted_tokens(docs: DataFrame) -> DataFrame:
    """Return each document's hashed ``tokens`` and ``weight``, downweighting heavily duplicated documents."""
    # Keep doc_id so that a salted join can spread exact duplicates across tasks.
    texts = docs.select(
        "doc_id",
        text_or_empty().alias("text"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )
    weight = coalesce("share", lit(_FULL_WEIGHT)).alias("weight")
    weighted_texts = join_lookup(
        texts, _compute_duplicate_weights(texts), ["text_hash"], "left"
    )
    return weighted_texts.select(_hash_tokens(col("text")).alias("tokens"), weight)


def _compute_duplicate_weights(texts: DataFrame) -> DataFrame:
    """Return each heavily duplicated ``text_hash`` and its ``share`` of its largest duplicate group's weight.

    Texts that share a blocking key are compared with one representative, and those similar to it form a group.
    Each key picks its representative independently, so one unrelated text can't prevent duplicates from matching.
    """
    sketches = written(
        texts.select(
            "doc_id", "text_hash", _minhash_sketch(col("text")).alias("sketch")
        )
    )
    max_copies = max(1.0, sketches.count() * MOST_COPY_SHARE)
    copies = col("copies")
    blocking_keys = concat(
        array("text_hash"), F.slice("sketch", 1, NUM_BLOCKING_KEYS).cast("array<long>")
    )
    candidates = sketches.withColumn("landmark", explode(blocking_keys))

    representative = min_by("text_hash", xxhash64("text_hash", "landmark")).alias(
        "text_hash"
    )
    hot_keys = (
        candidates.groupBy("landmark")
        .agg(F.count("*").alias("copies"), representative)
        .filter(copies > max_copies)
    )
    representatives = (
        join_lookup(sketches, hot_keys, ["text_hash"])
        .selectExpr("landmark", "sketch AS of_leader")
        .distinct()
    )
    is_duplicate = (
        _estimate_jaccard(col("sketch"), col("of_leader")) >= MIN_JACCARD_SIMILARITY
    )
    duplicates = join_lookup(candidates, representatives, ["landmark"]).filter(
        is_duplicate
    )
    members = written(duplicates.groupBy("landmark", "text_hash").count())

    groups = (
        members.groupBy("landmark")
        .agg(F.sum("count").alias("copies"))
        .filter(copies > max_copies)
    )
    weight_share = ceil(_FULL_WEIGHT * max_copies / F.max(copies)).alias("share")
    return (
        join_lookup(members, groups, ["landmark"])
        .groupBy("text_hash")
        .agg(weight_share)
    )


def _minhash_sketch(text: Column) -> Column:
    """Return the text's smallest shingle hashes, sorted. A text shorter than a shingle counts as one shingle."""

    def hash_shingles(tokens: Column) -> Column:
        def hash_at(first: Column, index: Column) -> Column:
            # Several times faster than taking a slice.
            return F.hash(
                first,
                *[get(tokens, index + offset) for offset in range(1, SHINGLE_TOKENS)],
            )

        return transform(
            F.slice(tokens, 1, greatest(size(tokens) - SHINGLE_TOKENS + 1, lit(1))),
            hash_at,
        )

    def take_bottom_k(hashes: Column) -> Column:
        # Sorting is expensive, so prefilter: about 1.5 * SKETCH_SIZE hashes fall below this bound.
        bound = (1.5 * SKETCH_SIZE / size(hashes) - 0.5) * 2**32
        filtered = array_distinct(
            bind(bound, lambda cutoff: F.filter(hashes, lambda value: value <= cutoff))
        )
        candidates = bind(
            filtered,
            lambda xs: when(size(xs) >= SKETCH_SIZE, xs).otherwise(
                array_distinct(hashes)
            ),
        )
        return F.slice(sort_array(candidates), 1, SKETCH_SIZE)

    tokens = bind(
        _hash_tokens(text),
        lambda hashes: when(size(hashes) > 0, hashes).otherwise(array(lit(0))),
    )
    return bind(bind(tokens, hash_shingles), take_bottom_k)


def _estimate_jaccard(first: Column, second: Column) -> Column:
    """Estimate the Jaccard similarity of two texts from their bottom-k sketches (Broder, 1997)."""
    union_sketch = F.slice(sort_array(array_union(first, second)), 1, SKETCH_SIZE)
    intersection = array_intersect(first, second)
    return bind(
        union_sketch,
        lambda sample: size(array_intersect(sample, intersection)) / size(sample),
    )


def _build_verdict(
    text: Column, log_ratios: Sequence[float], thresholds: Thresholds
) -> Column:
    def compute_metrics(words: Column) -> Column:
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        counts = {
            "n_words": size(words),
            "word_chars": F.length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": bind(lines, _count_duplicates),
            "n_repeat_words": bind(_hash_windows(words), _count_repeated_words),
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    def apply_thresholds(metrics: Column, log_ratio: Column) -> Column:
        is_repetitive = (
            100 * metrics.n_repeat_words
            > thresholds.most_repeat_percent * metrics.n_words
        )
        failed = (metrics.n_words < thresholds.least_words) | is_repetitive
        passed = ~failed & (log_ratio >= thresholds.least_log_ratio)
        return (
            metrics.withField("base_failed", failed)
            .withField("kept", passed)
            .withField("log_ratio", log_ratio)
        )

    text_metrics = bind(regexp_extract_all(text, lit(WORD_PATTERN), 0), compute_metrics)
    return zip_with(
        array(text_metrics), array(_mean_log_ratio(text, log_ratios)), apply_thresholds
    )[0]


def _hash_tokens(text: Column) -> Column:
    return transform(
        regexp_extract_all(text, lit(TOKEN_PATTERN), 0), lambda token: xxhash64(token)
    )


def _hash_bigram(first: Column, second: Column) -> Column:
    """Hash two consecutive tokens. All bigrams of two identical tokens map to the same value."""
    return when(first == second, lit(0).cast("long")).otherwise(xxhash64(first, second))


def _mean_log_ratio(text: Column, log_ratios: Sequence[float]) -> Column:
    def mean(ngrams: Column, lookup: Column) -> Column:
        total = aggregate(
            ngrams,
            lit(0.0),
            lambda acc, ngram: acc + lookup[pmod(ngram, len(log_ratios))],
        )
        return total / greatest(size(ngrams), lit(1))

    ngrams = bind(
        _hash_tokens(text),
        lambda tokens: concat(tokens, _zip_with_offset(tokens, 1, _hash_bigram)),
    )
    return zip_with(array(ngrams), array(constant_array(log_ratios, "double")), mean)[0]


def _zip_with_offset(values: Column, offset: int, combine) -> Column:
    """Apply ``combine`` to each element and the one ``offset`` positions later, where that exists."""
    num_pairs = greatest(size(values) - offset, lit(0))
    return zip_with(
        F.slice(values, 1, num_pairs), F.slice(values, 1 + offset, num_pairs), combine
    )


def _hash_windows(words: Column) -> Column:
    """Compute a 64-bit hash of each sliding window by doubling the width: 1, 2, 4, then 8 words."""
    hashes, width = transform(words, lambda word: xxhash64(word)), 1
    while width < REPEAT_WINDOW:
        hashes = bind(
            hashes,
            lambda halves: _zip_with_offset(
                halves, width, lambda left, right: xxhash64(left, right)
            ),
        )
        width *= 2
    return hashes


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by windows that occur more than once. Sorting makes equal windows adjacent."""

    def find_repeats(by_hash: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return (entry.hash == get(by_hash, index - 1).hash) | (
                entry.hash == get(by_hash, index + 1).hash
            )

        return sort_array(F.filter(by_hash, is_duplicate).start)

    def count_covered(starts: Column) -> Column:
        lengths = _zip_with_offset(
            starts,
            1,
            lambda start, next_start: least(next_start - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(lengths, lit(REPEAT_WINDOW), lambda acc, length: acc + length)

    entries = transform(
        windows, lambda value, index: struct(value.alias("hash"), index.alias("start"))
    )
    return when(_count_duplicates(windows) == 0, 0).otherwise(
        bind(bind(sort_array(entries), find_repeats), count_covered)
    )
