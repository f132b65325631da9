import random
import zlib

import numpy as np
import pytest

from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_prose,
    read_stored_rows,
    write_corpus,
)
from wardbook.llm import byte_network, quality_classifier
from wardbook.llm.byte_network import (
    REPEAT_SYMBOL,
    REPEAT_MAX_DISTANCE,
    BOUNDARY_SYMBOL,
    FILTER_BYTES,
    ByteNetwork,
)
from wardbook.llm.queries import quality_scores


@pytest.fixture
def network() -> ByteNetwork:
    rng = np.random.default_rng(1)
    return ByteNetwork.untrained(rng, 0.5)._replace(
        output=rng.normal(0, 0.3, byte_network.NUM_FILTERS)
    )


@pytest.mark.parametrize("size", [0, 1, 55, 56, 57, 64, 4088, 4089, 9000])
def test_chunked_score_matches_full_text_convolution(network, size):
    text = (random.Random(size).randbytes(size // 2) + b"again " * size)[:size]
    repeat_flags = [
        i + 8 <= size
        and text[i : i + 8] in text[max(i - REPEAT_MAX_DISTANCE, 0) : i + 7]
        for i in range(size)
    ]
    padding = [BOUNDARY_SYMBOL] * FILTER_BYTES
    channels = network.channels()
    symbols = [
        *padding,
        *[
            byte + REPEAT_SYMBOL * is_repeat
            for byte, is_repeat in zip(text, repeat_flags)
        ],
        *padding,
    ]
    windows = [
        channels[symbols[i : i + FILTER_BYTES]].ravel()
        for i in range(size + FILTER_BYTES + 1)
    ]
    features = np.maximum(
        (np.array(windows) @ network.filters.T).max(0) + network.bias, 0
    )
    expected = 1 / (1 + np.exp(-(features @ network.output + network.offset)))
    assert network.probabilities([text]) == pytest.approx(expected, abs=1e-6)


def test_gradients_match_finite_differences(network):
    texts = [b"some words", b"other text!!"]
    labels = np.array([1.0, 0.0])

    def compute_loss() -> float:
        return -np.log(np.abs(1 - labels - network.probabilities(texts))).mean()

    for param, gradient in zip(network, network.gradients(texts, labels)):
        index = np.unravel_index(np.abs(gradient).argmax(), param.shape)
        baseline_loss = compute_loss()
        param[index] += 1e-4
        assert (compute_loss() - baseline_loss) / 1e-4 == pytest.approx(
            gradient[index], rel=0.02
        )


def test_held_out_recall_meets_thresholds(spark, supplied_data):
    true_labels = dict(read_stored_rows(supplied_data, "labels", ["doc_id", "quality"]))
    rows = quality_scores(spark, supplied_data).collect()
    assert len(rows) == len(read_stored_rows(supplied_data))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    for label, min_recall in ((0, 0.75), (1, 0.97)):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) >= min_recall


def test_detects_noise_at_end_of_long_text(spark):
    # The noise is synthetic test data.
    rows = [
        (doc_id, generate_prose(doc_id, 60) + " ### $$$ ###" * (doc_id % 2))
        for doc_id in range(60)
    ]
    labels_df = spark.createDataFrame(
        [(doc_id, 1 - doc_id % 2) for doc_id, _ in rows], "doc_id long, label int"
    )
    model = quality_classifier.fit_classifier(
        create_documents_df(spark, rows), labels_df, steps=60
    )
    clean_text = generate_prose(99, 30_000).encode()
    assert list(
        model.probabilities([clean_text, clean_text + b" ### $$$ ###"]) > 0.5
    ) == [True, False]


def test_held_out_labels_do_not_affect_scores(spark, tmp_path_factory):
    rows = [(doc_id, generate_prose(doc_id, 10)) for doc_id in range(30)]

    def compute_scores(flip_held_out: bool) -> list:
        labels = [
            (n, (n + flip_held_out * (zlib.crc32(str(n).encode()) % 5 == 0)) % 2)
            for n, _ in rows
        ]
        return sorted(
            quality_scores(
                spark, write_corpus(tmp_path_factory.mktemp("folds"), rows, labels)
            ).collect()
        )

    assert compute_scores(False) == compute_scores(True)


@pytest.mark.parametrize(
    ("bounds", "expected"), [({"sample_rows": 7}, 7), ({"sample_bytes": 350}, 3)]
)
def test_training_sample_respects_limits_without_truncating_texts(
    spark, monkeypatch, bounds, expected
):
    monkeypatch.setattr(quality_classifier, "train", lambda texts, labels, steps: texts)
    docs = create_documents_df(
        spark, [(doc_id, f"{doc_id:100}") for doc_id in range(40)] * 2
    )
    labels_df = spark.range(40).selectExpr("id AS doc_id", "id % 2 AS label")
    assert [
        len(text)
        for text in quality_classifier.fit_classifier(docs, labels_df, **bounds)
    ] == [100] * expected


def test_edge_case_rows_get_valid_probabilities(spark, odd_corpus, empty_corpus):
    rows = quality_scores(spark, odd_corpus).collect()
    scores = {row.doc_id: row.score for row in rows}
    assert (
        len(rows) == len(make_edge_case_rows())
        and all(0 <= row.score <= 1 for row in rows)
        and scores[0] == scores[1]
    )
    assert quality_scores(spark, empty_corpus).collect() == []


def test_empty_or_single_class_training_set_gives_constant_score():
    assert byte_network.train([], np.array([]), 5).probabilities(
        [b"", b"text"]
    ) == pytest.approx([0.5, 0.5])
    assert byte_network.train([b"a", b"b"], np.ones(2), 5).probabilities(
        [b"text"]
    ) == pytest.approx([0.75])
