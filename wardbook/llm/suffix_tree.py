"""A word-level probabilistic suffix tree (Ron, Singer and Tishby, "The Power of Amnesia", 1996).

The root predicts a token from its unigram count. The other states are contexts of one or more
words. Each pass over the corpus adds one level: n-grams with a frequent (n-1)-gram prefix and suffix
are counted exactly, and a context becomes a state if its next-token distribution diverges enough
from that of its longest suffix state. Each level is a distributed table with no size limit.

A text's score is a sum over its n-grams, since each state only corrects the next shorter one. The
score terms of the most frequent n-grams can therefore be added map-side, and the rest through a join.

The n-grams of a corpus are several times its size, so they are shuffled in compressed blocks, one
per hash bucket, over as many rounds as needed. Each round's files are cleaned up before the next.
Hashes are only used for routing; n-grams are counted and joined on their exact bytes.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    lit,
    log,
    log10,
    log2,
    octet_length,
    pmod,
    rint,
    sequence,
    substring_index,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_64_intdigest

from wardbook.llm.batches import (
    bounded_batches,
    map_text_batches,
    sizes_to_offsets,
    text_slices,
    with_text_bytes,
)
from wardbook.llm.blocks import (
    BLOCK_SCHEMA,
    split_at_offsets,
    coalesce_batches,
    pack_blocks,
    unpack_blocks,
)
from wardbook.llm.texts import text_or_empty
from wardbook.operators.joins import salted_join
from wardbook.sources.scratch import eager_shuffle_cleanup, temporary_table, written

# End-of-text token. It is whitespace, so it cannot collide with a word.
END_TOKEN = b"\n"
# Additive smoothing for every unigram count, including one extra token that represents all unknown words.
ROOT_SMOOTHING = 0.5
# Broadcast size limits. They affect shuffle volume, never results.
HEAD_BYTES = 16 * 2**20
FILTER_BYTES = 16 * 2**20
# Target n-gram bytes per task, and uncompressed data per round as a multiple of the input text size.
# They affect how the work is partitioned, never results.
BUCKET_BYTES = 32 * 2**20
COUNTING_ROUND = 3
# Scoring writes n-grams to disk three times: as a table, in the shuffle to look up their terms, and in the shuffle back.
SCORING_ROUND = 0.5
_SLICE_BYTES = 4 * 2**20
# Multi-step array operations process this many rows at a time to keep intermediate results small.
_CHUNK_ROWS = 2**14
# Target input bytes per output file, regardless of the number of shuffle partitions.
_BYTES_PER_FILE = 32 * 2**20
# Terms of rare n-grams are shuffled back to their documents in pages of at most this many rows.
_PAGE_ROWS = 4096
# Logarithms are stored as fixed-point integers with this scale, so their sums are order-independent.
_FIXED_POINT_SCALE = 2**32
# Score terms. Each n-gram occurrence adds to its text's known-token count, log10 ratio of root to unknown-token
# probability, log10 ratio of tree to root probability, and total context length.
_TERM_COLUMNS = ("known", "root", "lift", "context_words")


@dataclass(frozen=True)
class GrowthConfig:
    """Hyperparameters for growing the tree.

    ``least_count`` is the minimum count for a context or its successor, regardless of corpus size.
    ``least_gain`` is the threshold of the divergence test: the context's count times the
    Kullback-Leibler divergence, in nats per successor. ``prior`` is the weight of the shorter
    state's prediction, as a pseudo-count.
    """

    depth: int = 3
    least_count: int = 5
    least_gain: float = 2.0
    prior: float = 50.0


@dataclass(frozen=True)
class SuffixTree:
    """A fitted tree. ``grams`` has a row for every token, state and state-successor pair.

    Its columns are ``gram`` (the space-joined tokens), ``length``, ``count`` and the score terms.
    The states are the rows with a positive ``context_words``.
    """

    grams: DataFrame
    train_tokens: int
    root_total: float
    depth: int


def fit_suffix_tree(
    docs: DataFrame, config: GrowthConfig = GrowthConfig()
) -> SuffixTree:
    """Fit a tree on every token of ``docs``: the ASCII-lowercased words plus one end token per row.

    A null or empty text contributes only its end token, and duplicate rows are each counted. With
    no input rows, the tree contains only the unknown token, with probability 1.
    """
    spark, count = docs.sparkSession, col("count")
    with eager_shuffle_cleanup(spark), bounded_batches(
        spark, _SLICE_BYTES
    ), ExitStack() as level_stack:
        texts = with_text_bytes(docs)
        size = _total_text_bytes(docs)
        num_files = _num_output_files(spark, size)
        vocabulary = written(_count_ngrams(texts, size, 1).coalesce(num_files))
        num_tokens, vocab_size = vocabulary.agg(
            zeroifnull(F.sum("count")), F.count("*")
        ).first()
        root_total = num_tokens + ROOT_SMOOTHING * (vocab_size + 1)

        is_frequent = count >= config.least_count
        unigrams = _select_terms(
            vocabulary,
            1,
            known=lit(1),
            root=_fixed_point_log10(1 + count / ROOT_SMOOTHING),
        )
        parts, successors = [unigrams.where(~is_frequent)], unigrams.where(is_frequent)
        root_columns = {
            "probability": (count + ROOT_SMOOTHING) / root_total,
            "depth": lit(0),
        }
        level = vocabulary.where(is_frequent).withColumns(root_columns)
        for depth in range(1, config.depth + 1):
            # Clean up the previous level along with this step's tables, once the next level is written.
            with level_stack.pop_all() as step_stack:
                round_dfs = _extend_ngrams(
                    texts, size, num_tokens, level, depth + 1, config.least_count
                )
                ngram_counts = _union_all(
                    _kept(step_stack, df, num_files) for df in round_dfs
                )
                ngrams = _kept(
                    step_stack,
                    _with_backoff_probability(ngram_counts, level, depth),
                    num_files,
                )
                ngrams = ngrams.withColumn("context", _sub_ngram(depth))
                states = _kept(
                    step_stack, _select_states(ngrams, level, config), num_files
                )
                level = _kept(
                    level_stack,
                    _smooth_probabilities(ngrams, states, depth, config),
                    num_files,
                )

                backoff, added_words = col("backoff"), depth - col("shorter_depth")
                contexts = states.withColumnsRenamed(
                    {"context": "gram", "seen": "count"}
                )
                contexts = _select_terms(
                    contexts,
                    depth,
                    lift=_fixed_point_log10(backoff),
                    context_words=added_words,
                )
                merged = successors.unionByName(contexts).groupBy(
                    "gram", "length", "count"
                )
                merged = written(
                    merged.agg(
                        *[F.sum(term).alias(term) for term in _TERM_COLUMNS]
                    ).coalesce(num_files)
                )
                # A literal length lets Spark prune the other levels when a query filters on one length.
                parts.append(merged.withColumn("length", lit(depth)))
            # A state applies its backoff weight to every next token, so cancel it for its explicit successors.
            lift = _fixed_point_log10(
                col("probability") / col("inherited")
            ) - _fixed_point_log10(backoff)
            successors = _select_terms(
                level.where(backoff.isNotNull()), depth + 1, lift=lift
            )
        parts.append(written(successors).withColumn("length", lit(config.depth + 1)))
        return SuffixTree(_union_all(parts), num_tokens, root_total, config.depth)


def score_texts(docs: DataFrame, tree: SuffixTree) -> DataFrame:
    """Return each document's log10 probability: ``score`` from each token's longest state, ``base_score`` from the root.

    Also returns ``doc_id``, ``n_tokens`` (including the end token), ``n_known`` (tokens seen in training) and
    ``mean_context`` (average length of the states used). Contexts never cross document boundaries. Frequent
    n-grams are scored map-side. Rare ones are shuffled, once per text, and joined to their terms.
    """
    spark = docs.sparkSession
    with eager_shuffle_cleanup(spark), bounded_batches(spark, _SLICE_BYTES):
        frequent = _FrequentNgramTable(tree.grams)
        bloom_filters = {
            n: _GramFilter(tree.grams.where(col("length") == n))
            for n in range(2, tree.depth + 2)
        }
        model_bc = spark.sparkContext.broadcast((frequent, bloom_filters))

        # Estimate the size of the rare n-grams as a multiple of the text size, assuming texts resemble the training data.
        rare_ratio = 1 + sum(
            n * bloom.passing_share(tree.train_tokens)
            for n, bloom in bloom_filters.items()
        )
        rare_ratio -= frequent.covered_tokens / max(tree.train_tokens, 1)
        num_rounds = _num_rounds(rare_ratio, SCORING_ROUND)
        size = _total_text_bytes(docs)
        num_buckets = _num_buckets(
            spark, frequent.tree_bytes + size * rare_ratio / num_rounds
        )
        num_files = _num_output_files(spark, size / num_rounds)
        round_id = (
            pmod(xxhash64("doc_id", "text"), num_rounds) if num_rounds > 1 else lit(0)
        )
        with temporary_table(
            _pack_term_blocks(tree.grams, num_buckets).coalesce(
                _num_output_files(spark, frequent.tree_bytes)
            )
        ) as terms:
            sums = _union_all(
                _sum_terms_by_document(
                    docs.where(round_id == n), model_bc, terms, num_buckets, num_files
                )
                for n in range(num_rounds)
            )

    known, root, lift, context_words = map(col, _TERM_COLUMNS)
    base_score = root / _FIXED_POINT_SCALE + col("n_tokens") * math.log10(
        ROOT_SMOOTHING / tree.root_total
    )
    return sums.select(
        "doc_id",
        "n_tokens",
        known.alias("n_known"),
        base_score.alias("base_score"),
        (base_score + lift / _FIXED_POINT_SCALE).alias("score"),
        (context_words / col("n_tokens")).alias("mean_context"),
    )


def _union_all(parts: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _total_text_bytes(docs: DataFrame) -> int:
    return docs.agg(zeroifnull(F.sum(octet_length(text_or_empty())))).first()[0]


def _num_rounds(size: float, size_per_round: float) -> int:
    return max(math.ceil(size / size_per_round), 1)


def _num_buckets(spark: SparkSession, size: float) -> int:
    return max(
        math.ceil(size / BUCKET_BYTES),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def _num_output_files(spark: SparkSession, size: float) -> int:
    """Return a multiple of the core count. Small files are costly: Hadoop may spawn several processes per local file."""
    num_cores = spark.sparkContext.defaultParallelism
    return num_cores * _num_rounds(size, num_cores * _BYTES_PER_FILE)


def _kept(owner: ExitStack, rows: DataFrame, files: int) -> DataFrame:
    """Materialize ``rows`` as a temporary table of at most ``files`` files, deleted when ``owner`` closes."""
    return owner.enter_context(temporary_table(rows.coalesce(files)))


def _hash_to_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map hashes to bucket IDs of a narrow integer type, which NumPy sorts in linear time."""
    return ((hashes >> 32) * num_buckets >> 32).astype(np.min_scalar_type(num_buckets))


def _partition_and_group_by_key(blocks: DataFrame, num_partitions: int) -> GroupedData:
    """Assign keys to partitions round-robin and group by key. With so few keys, hash partitioning would cause skew."""
    return (
        blocks.withColumn("key", col("key").cast("int"))
        .repartitionById(num_partitions, "key")
        .groupBy("key")
    )


def _count_ngrams(
    texts: DataFrame,
    size: int,
    length: int,
    min_count: int = 1,
    bloom_bc: Broadcast | None = None,
    round_id: int = 0,
    num_rounds: int = 1,
) -> DataFrame:
    """Return the ``gram`` and ``count`` of one round's frequent n-grams in ``texts``, which total ``size`` bytes.

    ``bloom_bc`` is a broadcast Bloom filter used to skip n-grams whose prefix or suffix is already too rare.
    """
    num_buckets = _num_buckets(texts.sparkSession, size * length / num_rounds)

    def compute_partial_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, text_slice in text_slices(batches, _SLICE_BYTES):
            tokenized = _TokenizedSlice(text_slice)
            if length == 1:
                yield pack_blocks(
                    _hash_to_bucket(tokenized.word_hashes, num_buckets),
                    [np.bincount(tokenized.tokens)],
                    tokenized.words,
                )
                continue
            maybe_frequent = bloom_bc.value.may_hold(tokenized.hashes(length - 1))
            hashes = tokenized.hashes(length)
            starts = tokenized.starts(
                length,
                maybe_frequent[:-1]
                & maybe_frequent[1:]
                & (hashes % num_rounds == round_id),
            )
            starts, counts = tokenized.merged(starts, hashes, length)
            yield pack_blocks(
                _hash_to_bucket(hashes[starts], num_buckets),
                [counts],
                tokenized.grams(starts, length),
            )

    def merge_counts(blocks: pa.Table) -> pa.Table:
        [counts], ngrams = unpack_blocks(blocks, 1)
        return _filter_frequent_ngrams(ngrams, counts, min_count)

    return _partition_and_group_by_key(
        texts.mapInArrow(compute_partial_counts, BLOCK_SCHEMA), num_buckets
    ).applyInArrow(merge_counts, "gram binary, count long")


def _filter_frequent_ngrams(
    ngrams: pa.Array, counts: np.ndarray, min_count: int
) -> pa.Table:
    """Return the distinct ``ngrams`` whose ``counts`` sum to at least ``min_count``, as ``gram`` and ``count``.

    Most n-grams are rare, and dictionary-encoding all of them would take several times their size. A hash slot's
    total is an upper bound on the count of each of its n-grams, so slots below the threshold are dropped first.
    """
    if min_count > 1:
        slots = _hash_to_bucket(_hash_prefixes(ngrams), len(ngrams)).astype(np.intp)
        maybe_frequent = (_sum_by_group(slots, counts, len(ngrams)) >= min_count)[slots]
        ngrams = ngrams.filter(maybe_frequent)
        counts = counts[maybe_frequent]
    ngrams, [counts] = _sums_by(ngrams, [counts])
    return pa.table({"gram": ngrams, "count": counts}).filter(counts >= min_count)


def _extend_ngrams(
    texts: DataFrame,
    size: int,
    num_tokens: int,
    level: DataFrame,
    length: int,
    min_count: int,
) -> list[DataFrame]:
    """Return frequent n-grams of ``length`` tokens with prefix and suffix in ``level``, one DataFrame per sequential round."""
    bloom = _GramFilter(level)
    bloom_bc = texts.sparkSession.sparkContext.broadcast(bloom)
    num_rounds = _num_rounds(length * bloom.passing_share(num_tokens), COUNTING_ROUND)
    return [
        _count_ngrams(texts, size, length, min_count, bloom_bc, round_id, num_rounds)
        for round_id in range(num_rounds)
    ]


def _sub_ngram(num_tokens: int) -> Column:
    return substring_index(col("gram").cast("string"), " ", num_tokens).cast("binary")


def _with_backoff_probability(
    ngrams: DataFrame, level: DataFrame, depth: int
) -> DataFrame:
    """Add each n-gram's probability under the shorter state as ``inherited``, along with that state's depth."""
    lower_order = level.selectExpr(
        "gram AS shorter", "probability AS inherited", "depth AS shorter_depth"
    )
    return salted_join(
        ngrams.withColumn("shorter", _sub_ngram(-depth)), lower_order, ["shorter"]
    ).drop("shorter")


def _select_states(
    ngrams: DataFrame, level: DataFrame, config: GrowthConfig
) -> DataFrame:
    """Return the contexts that pass the divergence test, with their count (``seen``) and backoff weight.

    Successors missing from ``ngrams`` get the backoff weight, and are pooled into one extra outcome for
    the test. Sums use decimals so that they are order-independent.
    """
    count, context_count, listed_count, inherited = map(
        col, ("count", "seen", "listed", "inherited")
    )
    contexts = ngrams.groupBy("context", "shorter_depth").agg(
        F.count("*").alias("successors"),
        F.sum(count).alias("listed"),
        (1 - F.sum(inherited.cast("decimal(26,24)")))
        .cast("double")
        .alias("inherited_rest"),
        F.sum((count * log(count / inherited)).cast("decimal(28,12)"))
        .cast("double")
        .alias("logs"),
    )
    residual_count = context_count - listed_count
    residual_mass = greatest("inherited_rest", lit(1e-15))
    gain = (
        col("logs")
        - listed_count * log(context_count)
        + residual_count
        * log(greatest(residual_count, lit(1)) / (context_count * residual_mass))
    )
    backoff = (residual_count / residual_mass + config.prior) / (
        context_count + config.prior
    )
    return (
        contexts.join(level.selectExpr("gram AS context", "count AS seen"), "context")
        .where(gain >= config.least_gain * col("successors"))
        .select("context", "seen", "shorter_depth", backoff.alias("backoff"))
    )


def _smooth_probabilities(
    ngrams: DataFrame, states: DataFrame, depth: int, config: GrowthConfig
) -> DataFrame:
    """Build the next level: each n-gram's ``probability`` under its context's longest state, and that state's depth."""
    smoothed = (col("count") + config.prior * col("inherited")) / (
        col("seen") + config.prior
    )
    return salted_join(
        ngrams, states.drop("shorter_depth"), ["context"], "left"
    ).select(
        "gram",
        "count",
        "inherited",
        "backoff",
        coalesce(smoothed, "inherited").alias("probability"),
        when(isnotnull("seen"), depth).otherwise(col("shorter_depth")).alias("depth"),
    )


def _fixed_point_log10(value: Column) -> Column:
    return rint(log10(value) * _FIXED_POINT_SCALE).cast("long")


def _select_terms(ngrams: DataFrame, length: int, **term_exprs: Column) -> DataFrame:
    terms = [
        term_exprs.get(term, lit(0)).cast("long").alias(term) for term in _TERM_COLUMNS
    ]
    return ngrams.select("gram", lit(length).alias("length"), "count", *terms)


def _pack_term_blocks(ngrams: DataFrame, num_buckets: int) -> DataFrame:
    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, 4 * _SLICE_BYTES):
            keys = _hash_to_bucket(_hash_ngrams(batch["gram"]), num_buckets)
            yield pack_blocks(
                keys, [batch[term].to_numpy() for term in _TERM_COLUMNS], batch["gram"]
            )

    return ngrams.select("gram", *_TERM_COLUMNS).mapInArrow(pack_batches, BLOCK_SCHEMA)


def _sum_terms_by_document(
    docs: DataFrame,
    model_bc: Broadcast,
    term_blocks: DataFrame,
    num_buckets: int,
    files: int,
) -> DataFrame:
    """Materialize ``doc_id``, ``n_tokens`` and term sums, using ``model_bc`` for frequent n-grams and a join for the rest."""
    schema = ", ".join(
        [
            *[f"{name} long" for name in ("row", "n_tokens", *_TERM_COLUMNS)],
            f"rare array<struct<{BLOCK_SCHEMA}>>",
        ]
    )
    scored = map_text_batches(
        docs,
        lambda: _SliceScorer(*model_bc.value, num_buckets),
        schema,
        slice_bytes=_SLICE_BYTES,
    )
    with temporary_table(scored) as partial_scores:
        sums = [
            (col(term) + zeroifnull(f"rare_{term}")).alias(term)
            for term in _TERM_COLUMNS
        ]
        joined = partial_scores.join(
            _sum_rare_terms(partial_scores, term_blocks, num_buckets), "row", "left"
        )
        return written(joined.select("doc_id", "n_tokens", *sums).coalesce(files))


def _sum_rare_terms(
    partial_scores: DataFrame, term_blocks: DataFrame, num_buckets: int
) -> DataFrame:
    """Sum the terms of rare n-grams per ``row``. Skewed buckets are salted, with their terms replicated to each split."""
    block_sizes = partial_scores.select(
        inline(arrays_zip("rare.key", "rare.size")).alias("key", "size")
    )
    splits = broadcast(
        block_sizes.groupBy("key").agg(
            ceil(F.sum("size") / (2 * BUCKET_BYTES)).alias("shares")
        )
    )
    probe_side = partial_scores.select(
        "row", inline("rare"), lit(True).alias("asks")
    ).join(splits, "key")
    probe_side = probe_side.withColumn("share", pmod(xxhash64("row"), "shares")).drop(
        "row"
    )
    build_side = term_blocks.withColumn("asks", lit(False)).join(splits, "key")
    build_side = build_side.withColumn(
        "share", explode(sequence(lit(0), col("shares") - 1))
    )
    salted_blocks = probe_side.unionByName(build_side).withColumn(
        "key", col("key") + col("share") * num_buckets
    )

    def join_terms(blocks: pa.Table) -> pa.Table:
        (row_ids, counts), probe_ngrams = unpack_blocks(
            blocks.filter(blocks["asks"]), 2
        )
        terms, build_ngrams = unpack_blocks(
            blocks.filter(pc.invert(blocks["asks"])), len(_TERM_COLUMNS)
        )
        indices = pc.index_in(probe_ngrams, build_ngrams).fill_null(-1).to_numpy()
        row_ids, counts, indices = [
            column[indices >= 0] for column in (row_ids, counts, indices)
        ]
        row_ids, sums = _sums_by(
            pa.array(row_ids), (term[indices] * counts for term in terms)
        )
        return pa.table(
            pack_blocks(row_ids.to_numpy() // _PAGE_ROWS, [row_ids.to_numpy(), *sums])
        )

    output_columns = ["row", *[f"rare_{term}" for term in _TERM_COLUMNS]]

    def merge_sums(blocks: pa.Table) -> pa.Table:
        (row_ids, *terms), _ = unpack_blocks(blocks, len(output_columns))
        row_ids, sums = _sums_by(pa.array(row_ids), terms)
        return pa.table([row_ids, *sums], output_columns)

    # Use one more partition than buckets so that a bucket's splits land in different partitions.
    pages = (
        _partition_and_group_by_key(salted_blocks, num_buckets + 1)
        .applyInArrow(join_terms, BLOCK_SCHEMA)
        .groupBy("key")
    )
    return pages.applyInArrow(
        merge_sums, ", ".join(f"{name} long" for name in output_columns)
    )


def _sums_by(
    keys: pa.Array, columns: Iterable[np.ndarray]
) -> tuple[pa.Array, list[np.ndarray]]:
    """Return the distinct ``keys`` and each column's sum per key."""
    encoded = keys.dictionary_encode()
    group_ids = encoded.indices.to_numpy()
    return encoded.dictionary, [
        _sum_by_group(group_ids, column, len(encoded.dictionary)) for column in columns
    ]


def _sum_by_group(group_ids: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    sums = np.zeros(size, np.int64)
    np.add.at(sums, group_ids, values)
    return sums


def _hash_words(words: pa.Array) -> np.ndarray:
    """Hash each word of a dictionary. Nearly all fit in two 64-bit integers and take the vectorized path."""
    hashes = _hash_prefixes(words)
    long_indices = np.flatnonzero(pc.binary_length(words).to_numpy() > 16)
    hashes[long_indices] = np.fromiter(
        map(xxh3_64_intdigest, words.take(long_indices).to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    return hashes


def _hash_prefixes(strings: pa.Array) -> np.ndarray:
    """Hash the first 16 bytes of each string."""

    def mix_bits(values: np.ndarray) -> np.ndarray:
        for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
            values = (values ^ values >> 33) * np.uint64(factor)
        return values ^ values >> 33

    lengths = pc.binary_length(strings).to_numpy()
    data = b"".join([strings.buffers()[2], bytes(16)])
    windows = np.ndarray(len(data) - 15, "V16", data, strides=(1,))
    starts = sizes_to_offsets(lengths)[:-1]
    masks = (255 * np.tri(17, 16, -1, np.uint8)).view("<u8")
    hashes = np.empty(len(strings), np.uint64)
    for chunk in _chunk_slices(len(strings)):
        prefixes = windows[starts[chunk]].view("<u8").reshape(-1, 2) & masks.take(
            lengths[chunk], axis=0, mode="clip"
        )
        hashes[chunk] = mix_bits(mix_bits(prefixes[:, 0]) + prefixes[:, 1])
    return hashes


def _chunk_slices(size: int) -> Iterator[slice]:
    return (slice(start, start + _CHUNK_ROWS) for start in range(0, size, _CHUNK_ROWS))


def _hash_windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every complete sliding window of ``length`` tokens."""
    num_windows = max(len(hashes) - length + 1, 0)
    shifted = [hashes[offset : offset + num_windows] for offset in range(length)]
    return reduce(lambda acc, x: acc * np.uint64(0x9E3779B97F4A7C15) + x, shifted)


def _hash_ngrams(ngrams: pa.Array) -> np.ndarray:
    """Hash each n-gram to the same value that ``_hash_windows`` gives its tokens within a text."""
    token_lists = pc.split_pattern(ngrams, b" ")
    encoded = token_lists.flatten().dictionary_encode()
    lengths = token_lists.value_lengths().to_numpy()
    token_hashes = _hash_words(encoded.dictionary)[encoded.indices.to_numpy()]
    starts = sizes_to_offsets(lengths)[:-1]
    hashes = np.empty(len(ngrams), np.uint64)
    for length in np.unique(lengths).tolist():
        hashes[lengths == length] = _hash_windows(token_hashes, length)[
            starts[lengths == length]
        ]
    return hashes


class _TokenizedSlice:
    """A slice of texts as concatenated ``tokens`` (indices into ``words``). ``owners`` holds each token's text index."""

    def __init__(self, texts: Sequence[bytes]):
        separator = b" " + END_TOKEN + b" "
        data = (b" " + separator.join([*texts, b""])).lower()
        codes = np.frombuffer(data, np.uint8)
        ends = np.cumsum([len(text) + len(separator) for text in texts]) - 1
        in_token = (codes != 0x20) & ((codes < 0x09) | (codes > 0x0D))
        in_token[ends] = True
        # The segments between boundaries alternate between tokens and whitespace.
        boundaries = np.flatnonzero(in_token[1:] != in_token[:-1]) + 1
        encoded = (
            split_at_offsets(data, boundaries)
            .take(np.arange(0, len(boundaries), 2))
            .dictionary_encode()
        )
        self.words = encoded.dictionary
        self.tokens = encoded.indices.to_numpy()
        self.word_hashes = _hash_words(self.words)
        self.token_hashes = self.word_hashes.take(self.tokens)
        self.sizes = np.diff(np.searchsorted(boundaries, ends) // 2, prepend=-1)
        self.owners = np.repeat(np.arange(len(texts)), self.sizes)

    def hashes(self, length: int) -> np.ndarray:
        return _hash_windows(self.token_hashes, length)

    def starts(self, length: int, mask: np.ndarray) -> np.ndarray:
        """Return the positions selected by ``mask`` whose window of ``length`` tokens stays within one text."""
        end_text_ids = self.owners[length - 1 :]
        return np.flatnonzero(mask & (self.owners[: len(end_text_ids)] == end_text_ids))

    def grams(self, starts: np.ndarray, length: int) -> pa.Array:
        piece_indices = [
            self.tokens[i:][starts] + (len(self.words) if i else 0)
            for i in range(length)
        ]
        _, offsets, data = self._pieces.take(
            np.stack(piece_indices, axis=1).ravel()
        ).buffers()
        return split_at_offsets(
            data, np.frombuffer(offsets, np.int32, len(starts) * length + 1)[::length]
        )

    @cached_property
    def _pieces(self) -> pa.Array:
        """The strings used to build n-grams: ``words``, followed by a space-prefixed copy of each word."""
        return pa.concat_arrays(
            [self.words, pc.binary_join_element_wise(b"", self.words, b" ")]
        )

    def merged(
        self,
        starts: np.ndarray,
        hashes: np.ndarray,
        length: int,
        per_text: bool = False,
    ) -> list[np.ndarray]:
        """Deduplicate n-grams across the slice or within each text, returning one start position and a count for each.

        Sorting by ``hashes`` makes duplicates adjacent. A hash collision may split an n-gram over several entries.
        """
        index_bits = len(self.tokens).bit_length()
        starts = (
            np.sort(hashes[starts] >> index_bits << index_bits | starts.view(np.uint64))
            & (2**index_bits - 1)
        ).view(np.int64)
        key_columns = [self.tokens[i:] for i in range(length)] + [
            self.owners
        ] * per_text
        group_starts = np.flatnonzero(
            reduce(
                np.logical_or,
                (np.diff(column[starts], prepend=-1) for column in key_columns),
            )
        )
        counts = np.zeros(len(self.tokens), np.int32)
        counts[starts[group_starts]] = np.diff(group_starts, append=len(starts))
        starts = np.flatnonzero(counts > 0)
        return [starts, counts[starts]]


class _FrequentNgramTable:
    """An in-memory lookup of the most frequent n-grams and their ``terms``, limited to ``HEAD_BYTES``.

    ``covered_tokens`` counts the tokens in all their occurrences. ``tree_bytes`` is the estimated size of the full tree.
    """

    def __init__(self, ngrams: DataFrame):
        count_bin = floor(8 * log2("count"))
        metrics = F.sum(octet_length("gram") + 12 + 8 * len(_TERM_COLUMNS)), F.sum(
            col("count") * col("length")
        )
        self.tree_bytes = 0
        self.covered_tokens = 0
        within_limit = lit(False)
        for bin_id, size, num_tokens in sorted(
            ngrams.groupBy(count_bin).agg(*metrics).collect(), reverse=True
        ):
            self.tree_bytes += size
            if self.tree_bytes <= HEAD_BYTES:
                within_limit = count_bin >= bin_id
                self.covered_tokens = self.covered_tokens + num_tokens
        frequent = ngrams.where(within_limit).select("gram", *_TERM_COLUMNS).toArrow()
        hashes = [
            np.empty(0, np.uint64),
            *[_hash_ngrams(chunk) for chunk in frequent["gram"].chunks if len(chunk)],
        ]
        # Keep one n-gram per hash. Any that collide with it fall back to the join.
        hashes, unique_indices = np.unique(np.concatenate(hashes), return_index=True)
        self.hashes = pd.Index(hashes)
        self.grams = frequent["gram"].take(unique_indices).combine_chunks()
        self.terms = np.stack(
            [frequent[term].to_numpy()[unique_indices] for term in _TERM_COLUMNS],
            axis=1,
        )

    def places(
        self, hashes: np.ndarray, get_ngrams: Callable[[np.ndarray], pa.Array]
    ) -> np.ndarray:
        """Return each n-gram's index in ``terms``, or -1. ``get_ngrams`` maps positions in ``hashes`` to n-gram bytes."""
        indices = self.hashes.get_indexer(hashes)
        hits = np.flatnonzero(indices >= 0)
        is_collision = pc.not_equal(self.grams.take(indices[hits]), get_ngrams(hits))
        indices[hits[is_collision.to_numpy(zero_copy_only=False)]] = -1
        return indices


class _SliceScorer:
    """Scores a task's slices against the frequent n-gram table and packs the remaining n-grams for the join."""

    def __init__(
        self,
        frequent: _FrequentNgramTable,
        bloom_filters: dict[int, "_GramFilter"],
        num_buckets: int,
    ):
        self.head = frequent
        self.listed = bloom_filters
        self.buckets = num_buckets
        self.next_row = TaskContext.get().partitionId() << 40

    def __call__(self, texts: list[bytes]) -> list:
        """Return each text's row ID, token count and frequent n-gram term sums. The first row holds the slice's blocks."""
        tokenized = _TokenizedSlice(texts)
        row_ids = self.next_row + np.arange(len(texts))
        self.next_row += math.ceil(len(texts) / _PAGE_ROWS) * _PAGE_ROWS
        sums = np.zeros((len(_TERM_COLUMNS), len(texts)), np.int64)
        rare_ngrams = []
        for length in (1, *self.listed):
            hashes = tokenized.hashes(length)
            starts, indices = self._places(tokenized, hashes, length)
            hits = np.flatnonzero(indices >= 0)
            misses = np.flatnonzero(indices < 0)
            for chunk in _chunk_slices(len(hits)):
                text_ids = tokenized.owners[starts[hits[chunk]]]
                terms = self.head.terms.take(indices[hits[chunk]], axis=0)
                group_starts = np.flatnonzero(np.diff(text_ids, prepend=-1))
                sums[:, text_ids[group_starts]] += np.add.reduceat(
                    terms, group_starts
                ).T
            starts, counts = tokenized.merged(
                starts[misses], hashes, length, per_text=True
            )
            rare_ngrams.append(
                (
                    hashes[starts],
                    row_ids[tokenized.owners[starts]],
                    counts,
                    tokenized.grams(starts, length),
                )
            )

        *int_columns, ngrams = zip(*rare_ngrams)
        hashes, *int_columns = map(np.concatenate, int_columns)
        blocks = pack_blocks(
            _hash_to_bucket(hashes, self.buckets), int_columns, pa.concat_arrays(ngrams)
        ).to_struct_array()
        return [
            row_ids,
            tokenized.sizes,
            *sums,
            pa.ListArray.from_arrays([0, *[len(blocks)] * len(texts)], blocks),
        ]

    def _places(
        self, part: _TokenizedSlice, hashes: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions of n-grams that may be in the tree, and their indices in the frequent n-gram table."""
        if length == 1:
            return np.arange(len(part.tokens)), self.head.places(
                part.word_hashes, part.words.take
            ).take(part.tokens)
        starts = part.starts(length, self.listed[length].may_hold(hashes))
        return starts, self.head.places(
            hashes[starts], lambda hits: part.grams(starts[hits], length)
        )


class _GramFilter:
    """A Bloom filter of a table's n-grams, used to drop most other n-grams before a shuffle.

    There are no false negatives. False positives are still counted or joined on their exact
    bytes, so a saturated filter costs time but does not affect results.
    """

    def __init__(self, ngrams: DataFrame):
        num_ngrams, self.occurrences = ngrams.agg(
            F.count("*"), zeroifnull(F.sum("count"))
        ).first()
        num_slots = 1 + min(num_ngrams // 4, FILTER_BYTES // 8 - 1)

        def compute_bitmasks(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in coalesce_batches(batches, _SLICE_BYTES):
                slot_masks = _GramFilter._marks(_hash_ngrams(batch["gram"]), num_slots)
                yield pa.record_batch(list(slot_masks), names=["slot", "bits"])

        slot_masks = ngrams.select("gram").mapInArrow(
            compute_bitmasks, "slot long, bits long"
        )
        merged = slot_masks.groupBy("slot").agg(bit_or("bits").alias("bits")).toArrow()
        self.bits = np.zeros(num_slots, np.int64)
        self.bits[merged["slot"].to_numpy()] = merged["bits"].to_numpy()

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        maybe_present = np.empty(len(hashes), bool)
        for chunk in _chunk_slices(len(hashes)):
            slots, masks = self._marks(hashes[chunk], len(self.bits))
            maybe_present[chunk] = (self.bits.take(slots) & masks) == masks
        return maybe_present

    def passing_share(self, num_tokens: int) -> float:
        """Estimate the fraction of positions that pass the filter in the table's source corpus of ``num_tokens`` tokens."""
        match_rate = self.occurrences / max(num_tokens, 1)
        fill_ratio = np.bitwise_count(self.bits.view(np.uint64)).mean() / 64
        return match_rate + (1 - match_rate) * float(fill_ratio) ** 4

    @staticmethod
    def _marks(hashes: np.ndarray, num_slots: int) -> tuple[np.ndarray, np.ndarray]:
        """Map each hash to a slot index and a 64-bit mask with up to four bits set."""
        masks = reduce(
            np.bitwise_or,
            (np.uint64(1) << (hashes >> shift & 63) for shift in (8, 14, 20, 26)),
        )
        return ((hashes >> 32) * num_slots >> 32).view(np.int64), masks.view(np.int64)
