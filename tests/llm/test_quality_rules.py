import math
import random
import re
from collections import Counter

import pytest

from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    assert_jvm_only,
    create_documents_df,
    split_words,
    get_plan_operators,
    generate_prose,
    read_stored_rows,
)
from wardbook.llm import quality_rules
from wardbook.llm.quality_rules import fit_log_ratios, evaluate_quality
from wardbook.llm.queries import quality_verdicts


def compute_expected_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    num_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 20 or 100 * num_repeated_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        base_failed,
    )


def test_metrics_match_brute_force(spark, any_corpus):
    quality_df = quality_verdicts(spark, any_corpus)
    rows = quality_df.collect()
    assert_rows_equal(
        [row[:7] for row in rows],
        [
            (doc_id, *compute_expected_metrics(text))
            for doc_id, text in read_stored_rows(any_corpus)
        ],
    )
    assert not any(row.kept and row.base_failed for row in rows)
    assert_jvm_only(quality_df)
    assert "Exchange" not in get_plan_operators(quality_df)


def test_values_at_threshold_pass(spark):
    def make_unique_words(start: int, count: int) -> str:
        return " ".join(f"w{i}" for i in range(start, start + count))

    repeated_passage = f"{make_unique_words(100, 9)} gap {make_unique_words(100, 9)}"
    texts = [
        make_unique_words(0, 19),
        make_unique_words(0, 20),
        f"{repeated_passage} {make_unique_words(0, 41)}",
        f"{repeated_passage} {make_unique_words(0, 40)}",
    ]
    quality_df = evaluate_quality(
        create_documents_df(spark, enumerate(texts)), [-0.0625]
    ).select("doc_id", "n_repeat_words", "kept")
    assert_rows_equal(
        quality_df, [(0, 0, False), (1, 0, True), (2, 18, True), (3, 18, False)]
    )


def test_log_ratio_is_mean_over_unigrams_and_bigrams(spark):
    log_ratios = fit_log_ratios(
        create_documents_df(spark, [(0, "a b")]),
        create_documents_df(spark, [(0, "a b"), (1, "a !")]),
        smoothing=1,
    )
    # After scaling to the trusted total, the raw counts are 1 for "a" and 0.5 each for "b", "!", "a b" and "a !".
    expected = [
        (0, 2 * math.log(2 / 1.5) / 3),
        (1, 2 * math.log(1 / 1.5) / 3),
        (2, 0.0),
    ]
    actual = sorted(
        evaluate_quality(
            create_documents_df(spark, enumerate(["a b", "a!", "unseen"])), log_ratios
        ).collect()
    )
    assert [(row.doc_id, row.log_ratio) for row in actual] == [
        pytest.approx(row, abs=1e-6) for row in expected
    ]


def test_quality_filter_matches_held_out_labels(spark, supplied_data):
    true_labels = dict(read_stored_rows(supplied_data, "labels", ["doc_id", "quality"]))
    docs = create_documents_df(spark, read_stored_rows(supplied_data))
    trusted_df = docs.filter(
        docs.doc_id.isin(
            [
                doc_id
                for doc_id, is_high_quality in true_labels.items()
                if is_high_quality and doc_id % 2
            ]
        )
    )
    held_out_rows = [
        row
        for row in evaluate_quality(docs, fit_log_ratios(trusted_df, docs)).collect()
        if row.doc_id % 2 == 0
    ]
    label_prediction_pairs = [
        (true_labels[row.doc_id], row.kept)
        for row in held_out_rows
        if row.doc_id in true_labels and not row.base_failed
    ]
    assert set(label_prediction_pairs) == {(1, True), (0, False)}


def test_keeps_high_quality_text_when_duplicates_are_half_of_corpus(spark):
    docs = create_documents_df(
        spark,
        [(doc_id, generate_prose(min(doc_id, 200), 100)) for doc_id in range(400)],
    )
    assert (
        evaluate_quality(docs, fit_log_ratios(docs.filter("doc_id < 100"), docs))
        .filter("NOT kept")
        .isEmpty()
    )


@pytest.mark.parametrize("edits", [1, 2])
def test_keeps_high_quality_text_when_near_duplicates_are_a_third_of_corpus(
    spark, edits
):
    def make_near_duplicate(seed: int) -> str:
        words = generate_prose(-1, 100).split()
        for i in random.Random(seed).sample(range(len(words)), edits):
            words[i] = f"edit{seed}"
        return " ".join(words)

    docs = create_documents_df(
        spark,
        [
            (n, make_near_duplicate(n) if n >= 1000 else generate_prose(n + 2, 100))
            for n in range(1500)
        ],
    )
    assert (
        evaluate_quality(docs, fit_log_ratios(docs.filter("doc_id < 500"), docs))
        .filter("NOT kept")
        .isEmpty()
    )


def test_texts_sharing_only_a_passage_are_not_downweighted(spark, monkeypatch):
    docs = create_documents_df(
        spark,
        [
            (doc_id, f"{generate_prose(0, 40)} {generate_prose(doc_id, 80)}")
            for doc_id in range(1, 200)
        ],
    )
    log_ratios = fit_log_ratios(docs.filter("doc_id < 50"), docs)
    monkeypatch.setattr(quality_rules, "MOST_COPY_SHARE", 1.0)
    assert log_ratios == fit_log_ratios(docs.filter("doc_id < 50"), docs)


def test_duplicates_count_once_among_texts_sharing_a_passage(spark, at_scale):
    texts = [
        f"{generate_prose(0, 40)} {generate_prose(seed, 80)}" for seed in range(1, 50)
    ]
    unique_df = create_documents_df(spark, enumerate(texts))
    duplicated_df = create_documents_df(spark, enumerate(texts + texts[:1] * 63))
    assert not any(fit_log_ratios(unique_df, duplicated_df))


def test_only_base_rules_apply_without_trusted_documents(spark):
    docs = create_documents_df(spark, [(0, generate_prose(0, 50)), (1, "short")])
    assert_rows_equal(
        evaluate_quality(docs, fit_log_ratios(docs.limit(0), docs)).select(
            "doc_id", "kept"
        ),
        [(0, True), (1, False)],
    )
