import math
import random
import time
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.accumulators import AddingAccumulatorParam

from tests.llm.corpus import (
    ascii_lower,
    create_documents_df,
    split_words,
    read_stored_rows,
)
from wardbook.llm import batches, suffix_tree
from wardbook.llm.blocks import pack_blocks, unpack_blocks
from wardbook.llm.queries import language_model_scores
from wardbook.llm.suffix_tree import GrowthConfig, fit_suffix_tree, score_texts
from wardbook.session import temporary_setting
from wardbook.sources import scratch

END_TOKEN = None


def tokens_of(text: str | None) -> list:
    return [*split_words(ascii_lower(text)), END_TOKEN]


def generate_patterned_text(seed: int) -> str:
    """Generate random words and phrases where the token after "b" depends on the one or two words before it."""
    rng = random.Random(seed)
    phrases = ["a b c", "d b e", "x a b f", "g", "h", "i"]
    parts = [*rng.choices(phrases, k=rng.randint(0, 25)), f"rare{rng.randrange(150)}"]
    return " ".join(parts[: rng.randint(0, 40)])


def fit_reference_model(texts: list[str], config: GrowthConfig):
    """Count all n-grams in memory and return a P(token | context) function and the unigram counts."""
    next_token_counts = defaultdict(Counter)
    for tokens in map(tokens_of, texts):
        for i, token in enumerate(tokens):
            for depth in range(min(i, config.depth) + 1):
                next_token_counts[tuple(tokens[i - depth : i])][token] += 1
    unigram_counts = next_token_counts[()]

    def probability(token, context: tuple) -> float:
        if not context:
            return (unigram_counts[token] + 0.5) / (
                unigram_counts.total() + 0.5 * (len(unigram_counts) + 1)
            )
        total = next_token_counts[context].total()
        frequent = {
            word: count
            for word, count in next_token_counts[context].items()
            if count >= config.least_count
        }
        backoff = {word: probability(word, context[1:]) for word in [*frequent, token]}
        outcomes = [(count, backoff[word]) for word, count in frequent.items()]
        outcomes.append(
            (
                total - sum(frequent.values()),
                1 - sum(backoff[word] for word in frequent),
            )
        )
        gain = sum(
            count * math.log(count / total / backoff_prob)
            for count, backoff_prob in outcomes
            if count
        )
        if not frequent or gain < config.least_gain * len(frequent):
            return backoff[token]
        smoothed = {
            word: (n + config.prior * backoff[word]) / (total + config.prior)
            for word, n in frequent.items()
        }
        return (
            smoothed.get(token)
            or backoff[token] * (1 - sum(smoothed.values())) / outcomes[-1][1]
        )

    return probability, unigram_counts


def test_base_scores_match_brute_force(spark, any_corpus):
    def is_held_out(doc_id: int | None) -> bool:
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 1

    docs = [(doc_id, tokens_of(text)) for doc_id, text in read_stored_rows(any_corpus)]
    counts = Counter(
        token for doc_id, tokens in docs if not is_held_out(doc_id) for token in tokens
    )
    total, expected = counts.total(), []
    for doc_id, tokens in docs:
        score = sum(
            math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for token in tokens
        )
        expected.append(
            (
                doc_id,
                is_held_out(doc_id),
                len(tokens),
                sum(token in counts for token in tokens),
                total,
                score,
            )
        )

    def sort_rows(rows) -> list:
        return sorted((row[:6] for row in rows), key=lambda row: (str(row[0]), row[-1]))

    rows = language_model_scores(spark, any_corpus).collect()
    assert sort_rows(rows) == [
        (*fields, pytest.approx(score, rel=1e-9))
        for *fields, score in sort_rows(expected)
    ]
    assert all(-math.inf < row.score <= 0 for row in rows)


def test_scores_match_normalized_reference_model(spark):
    config = GrowthConfig(prior=5)
    texts = [generate_patterned_text(seed) for seed in range(240)]
    probability, unigram_counts = fit_reference_model(texts[:200], config)
    for context in [("b",), ("a", "b"), ("x", "a", "b"), ("g", "h", "i")]:
        assert sum(
            probability(token, context) for token in [*unigram_counts, "unknown"]
        ) == pytest.approx(1)

    tree = fit_suffix_tree(create_documents_df(spark, enumerate(texts[:200])), config)
    for row in score_texts(
        create_documents_df(spark, enumerate(texts[190:], 190)), tree
    ).collect():
        tokens = tokens_of(texts[row.doc_id])
        log_probs = [
            math.log10(probability(token, tuple(tokens[max(i - 3, 0) : i])))
            for i, token in enumerate(tokens)
        ]
        assert row.score == pytest.approx(sum(log_probs))

    states = {
        bytes(row.gram) for row in tree.grams.filter("context_words > 0").collect()
    }
    assert b"d b" in states and b"g h" not in states


def test_predictive_context_is_retained_regardless_of_corpus_size(spark):
    phrases = ["seldom seen", f"{'long' * 20} word"]
    filler_df = spark.range(2, 702).selectExpr(
        "id AS doc_id", "repeat('la ', 10000) AS text"
    )
    tree = fit_suffix_tree(
        filler_df.union(create_documents_df(spark, enumerate(phrases * 5)))
    )
    root_total = 700 * 10_001 + 30 + 0.5 * 7
    second_word_prob, end_prob = [
        (5 + 50 * (count + 0.5) / root_total) / 55 for count in (5, 710)
    ]
    # The end token always follows both the second word and the whole phrase, so it is smoothed twice.
    expected = math.log10(
        5.5 / root_total * second_word_prob * (5 + 50 * end_prob) / 55
    )
    rows = score_texts(create_documents_df(spark, enumerate(phrases)), tree).collect()
    assert [(row.score, row.mean_context) for row in rows] == [
        pytest.approx((expected, 1))
    ] * 2


def test_scores_are_independent_of_broadcast_size(spark, monkeypatch, at_scale):
    docs_df = create_documents_df(
        spark, [(seed, generate_patterned_text(seed)) for seed in range(240)]
    )
    expected = sorted(
        score_texts(docs_df, fit_suffix_tree(docs_df.filter("doc_id < 200"))).collect()
    )
    monkeypatch.setattr(suffix_tree, "FILTER_BYTES", 8)
    tree = fit_suffix_tree(docs_df.filter("doc_id < 200"))
    for head_bytes in (0, 2000):
        monkeypatch.setattr(suffix_tree, "HEAD_BYTES", head_bytes)
        assert sorted(score_texts(docs_df, tree).collect()) == expected


def test_scores_are_independent_of_rounds_and_bucket_splits(spark, monkeypatch):
    train_df = create_documents_df(
        spark, [(seed, generate_patterned_text(seed)) for seed in range(200)]
    )
    # Skew the input: one word that is rare in training far exceeds its bucket's capacity.
    docs_df = train_df.union(create_documents_df(spark, [(None, "rare7")] * 5000))
    config = GrowthConfig(depth=1)
    expected = Counter(
        score_texts(docs_df, fit_suffix_tree(train_df, config)).collect()
    )
    for name, value in {
        "HEAD_BYTES": 0,
        "COUNTING_ROUND": 1,
        "SCORING_ROUND": 1.5,
        "BUCKET_BYTES": 4000,
    }.items():
        monkeypatch.setattr(suffix_tree, name, value)
    assert (
        Counter(score_texts(docs_df, fit_suffix_tree(train_df, config)).collect())
        == expected
    )


def test_ngrams_with_colliding_hashes_are_counted_separately():
    tokenized = suffix_tree._TokenizedSlice([b"a b a b a c"])
    counts = Counter()
    starts, frequencies = tokenized.merged(np.arange(5), np.zeros(5, np.uint64), 2)
    for ngram, count in zip(tokenized.grams(starts, 2).to_pylist(), frequencies):
        counts[ngram] += count
    assert counts == {b"a b": 2, b"b a": 2, b"a c": 1}


def test_task_input_batches_are_bounded_by_slice_size(spark, monkeypatch):
    slice_bytes = 50_000
    text_bytes = 3000
    text_slices = batches.text_slices
    batch_sizes = spark.sparkContext.accumulator([], AddingAccumulatorParam([]))

    def text_slices_spy(input_batches, size):
        for batch in input_batches:
            batch_sizes.add([batch.nbytes])
            yield from text_slices([batch], size)

    monkeypatch.setattr(suffix_tree, "_SLICE_BYTES", slice_bytes)
    for module in (batches, suffix_tree):
        monkeypatch.setattr(module, "text_slices", text_slices_spy)
    num_rows = 100 * spark.sparkContext.defaultParallelism
    original_conf = spark.conf.getAll
    docs_df = spark.range(num_rows).selectExpr(
        "id AS doc_id", f"repeat('la ', {text_bytes // 3}) AS text"
    )
    scores_df = score_texts(docs_df, fit_suffix_tree(docs_df, GrowthConfig(depth=1)))
    assert [row.n_known for row in scores_df.collect()] == [
        text_bytes // 3 + 1
    ] * num_rows
    assert max(batch_sizes.value) <= slice_bytes + 2 * text_bytes
    assert spark.conf.getAll == original_conf


def test_rare_ngrams_are_pruned_before_exact_aggregation(monkeypatch):
    prefix = b"one and the same opening "
    rows = [(b"rare %d" % i, 1) for i in range(40_000)]
    rows += (
        [(b"a b", 1)] * 5
        + [(b"a c", 2)] * 2
        + [(prefix + b"x", 4), (prefix + b"y", 3), (prefix + b"y", 4)]
    )
    input_sizes, sums_by = [], suffix_tree._sums_by

    def sums_by_spy(keys, columns):
        input_sizes.append(len(keys))
        return sums_by(keys, columns)

    monkeypatch.setattr(suffix_tree, "_sums_by", sums_by_spy)
    ngrams, counts = zip(*rows)
    frequent = suffix_tree._filter_frequent_ngrams(
        pa.array(ngrams), np.array(counts), 5
    )
    assert frequent.to_pydict() == {"gram": [b"a b", prefix + b"y"], "count": [5, 7]}
    assert max(input_sizes) < len(rows) / 10


def test_blocks_round_trip_integers_of_all_sizes():
    values = [0, 1, 254, 255, 256, 511, -1, -255, 2**63 - 1, -(2**63)]
    keys = np.arange(len(values)) % 3
    strings = [b"x" * 51 * i for i in range(len(values))]
    blocks = pa.table(
        pack_blocks(keys, [np.array(values), np.array(values[::-1])], pa.array(strings))
    )
    for key in range(3):
        numbers, texts = unpack_blocks(blocks.take([key, key]), 2)
        assert numbers.tolist() == [values[key::3] * 2, values[::-1][key::3] * 2]
        assert texts.to_pylist() == strings[key::3] * 2


def test_intermediate_and_shuffle_files_are_cleaned_up(
    spark, tmp_path, folder, monkeypatch
):
    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir.getPath()).glob("*/shuffle_*.data")
        }

    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    )
    docs_df = create_documents_df(
        spark, [(seed, generate_patterned_text(seed)) for seed in range(200)]
    )
    files_before = list_shuffle_files()
    unrelated_file = tmp_path / "foreign.parquet"
    unrelated_file.touch()
    monkeypatch.setattr(scratch, "shared_folder", lambda _: folder)
    tree = fit_suffix_tree(docs_df, GrowthConfig(depth=2))
    scores_df = score_texts(docs_df, tree)
    expected_files = {
        *tree.grams.inputFiles(),
        *scores_df.inputFiles(),
        unrelated_file.as_uri(),
    }
    assert {file.as_uri() for file in tmp_path.rglob("*.parquet")} == expected_files
    # Spark removes shuffle files asynchronously.
    deadline = time.monotonic() + 10
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - files_before
    assert len(scores_df.collect()) == 200


def test_small_tree_writes_few_files_regardless_of_shuffle_partitions(spark):
    docs_df = create_documents_df(
        spark, [(seed, generate_patterned_text(seed)) for seed in range(200)]
    )
    cores = spark.sparkContext.defaultParallelism
    with temporary_setting(spark, "spark.sql.shuffle.partitions", str(4 * cores)):
        tree = fit_suffix_tree(docs_df, GrowthConfig(depth=1))
    assert (
        max(Counter(Path(file).parent for file in tree.grams.inputFiles()).values())
        <= cores
    )


def test_contexts_improve_held_out_likelihood(spark, supplied_data):
    rows = language_model_scores(spark, supplied_data).filter("held_out").collect()
    assert sum(row.score for row in rows) > sum(row.base_score for row in rows)


def test_empty_training_set_gives_unknown_tokens_probability_one(spark):
    [row] = score_texts(
        create_documents_df(spark, [(1, "some words")]),
        fit_suffix_tree(create_documents_df(spark, [])),
    ).collect()
    assert tuple(row) == pytest.approx((1, 3, 0, 0, 0, 0))
