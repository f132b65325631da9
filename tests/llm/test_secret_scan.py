"""Tests for secret detection and masking. All credentials in this file are fake."""

import math
import random
import re
import string
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    assert_jvm_only,
    create_documents_df,
    get_plan_operators,
    read_stored_rows,
    write_corpus,
)
from wardbook.llm.queries import secret_spans
from wardbook.llm.secret_scan import (
    CHARACTER_CLASSES,
    MASK,
    find_secrets,
    mask_secrets,
    peak_entropy,
)

REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
RANDOM_KEY = "q7Zp2LmX9vRt4KbN8wYc3HdF6sJg1AeU"


def compute_expected_matches(doc_id: int | None, text: str | None) -> tuple:
    spans = sorted(
        (match.start(), pattern_index, match.end(), kind)
        for pattern_index, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, end, kind in spans
    )
    counts = Counter(span[-1] for span in spans)
    return (
        doc_id,
        *[counts[kind] for kind in REFERENCE_PATTERNS],
        sha256(serialized_spans.encode()).hexdigest(),
    )


def generate_fuzz_rows() -> list[tuple[int, str]]:
    rng = random.Random(0)
    parts = [
        "token",
        "API_KEY",
        "Passwd",
        "to\u212aen",
        "=",
        " : ",
        '"',
        " ",
        "\n",
        "😀",
        "\ufeff",
        "AKIA",
        "ABCD2345",
    ]
    parts += ["0a1b2c3d4e5f", "12345", "x", "secret=", RANDOM_KEY]
    return [
        (doc_id, "".join(rng.choices(parts, k=rng.randint(0, 60))))
        for doc_id in range(300)
    ]


def test_known_patterns_match_brute_force(spark, any_corpus):
    spans_df = secret_spans(spark, any_corpus)
    assert_rows_equal(
        spans_df.drop("spans"),
        [compute_expected_matches(*row) for row in read_stored_rows(any_corpus)],
    )
    assert_jvm_only(spans_df)
    assert "Exchange" not in get_plan_operators(spans_df)


def test_known_patterns_handle_fuzzed_text_and_many_matches(spark, tmp_path):
    rows = [
        *generate_fuzz_rows(),
        (-1, "é token=abcdef " * 5000),
        (-2, "token: token : abcdefgh"),
        (-3, "AKIA" + "A" * 15),
    ]
    assert_rows_equal(
        secret_spans(spark, write_corpus(tmp_path, rows)).drop("spans"),
        [compute_expected_matches(*row) for row in rows],
    )


def test_assignment_span_includes_keyword_but_only_value_is_masked(spark, tmp_path):
    # These credentials are fake.
    rows = [(1, f"😀 Token = '{'a' * 24}' secret=short")]
    [row] = secret_spans(spark, write_corpus(tmp_path, rows)).collect()
    expected_spans = "assign:2:35,hex:11:35"
    assert tuple(row) == (
        1,
        1,
        0,
        1,
        sha256(expected_spans.encode()).hexdigest(),
        expected_spans,
    )
    assert (
        mask_secrets(create_documents_df(spark, rows)).first().text
        == f"😀 Token = '{MASK}' secret=short"
    )


@pytest.mark.parametrize(
    "characters", CHARACTER_CLASSES, ids=lambda characters: characters.kind
)
def test_sliding_window_entropy_matches_brute_force(spark, characters):
    rng = random.Random(0)
    window_size = characters.window
    texts = [
        "".join(
            rng.choices(
                characters.alphabet[: rng.randint(1, 64)], k=window_size + extra
            )
        )
        for extra in range(80)
    ]

    def compute_entropy(window: str) -> float:
        return -sum(
            count / window_size * math.log2(count / window_size)
            for count in Counter(window).values()
        )

    entropy_df = create_documents_df(spark, enumerate(texts)).select(
        "text", peak_entropy(col("text"), characters)
    )
    for text, peak in entropy_df.collect():
        assert peak == pytest.approx(
            max(
                compute_entropy(text[start : start + window_size])
                for start in range(len(text) - window_size + 1)
            ),
            abs=1e-9,
        )


def test_entropy_scan_detects_bare_keys_and_respects_allowlist(spark):
    expected = {
        f"😀 {RANDOM_KEY}.": [("entropy_base64", 2, 34)],
        "z" * 500 + RANDOM_KEY + "z" * 500: [("entropy_base64", 0, 1032)],
        "9F86D081884C7D659A2FEA": [("entropy_hex", 0, 22)],
        "123e4567-e89b-12d3-a456-426614174000": [],
        f"sha512-{RANDOM_KEY}": [],
        f"{RANDOM_KEY}EXAMPLE": [],
        "abcdefghijklmnopqrstuvwxyz0123456789": [],
        "31415926535897932384062": [],
        "src/main/QuickBrownFoxJumpsOverTheLazyDog_2024": [],
        "password=changeme": [("assign", 9, 17)],
    }
    actual = find_secrets(create_documents_df(spark, enumerate(expected))).collect()
    assert [row.secrets for row in sorted(actual)] == list(expected.values())


def test_random_keys_are_masked_without_a_keyword(spark):
    # These keys are randomly generated test data.
    letter_sets = [
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.ascii_letters,
        "ABCDEF",
    ]
    rng = random.Random(0)
    key_formats = [
        (letters + string.digits, length)
        for letters in letter_sets
        for length in (20, 24, 32, 40)
    ]
    rows = [
        (format_index, f"use {''.join(rng.choices(alphabet, k=length))} here")
        for format_index, (alphabet, length) in enumerate(key_formats)
        for _ in range(500)
    ]
    masked_rows = mask_secrets(create_documents_df(spark, rows)).collect()
    false_negatives = Counter(
        key_formats[format_index]
        for format_index, text in masked_rows
        if text != f"use {MASK} here"
    )
    assert all(count <= 5 for count in false_negatives.values()), false_negatives


def test_masking_replaces_exactly_the_detected_spans(spark):
    rows = [*generate_fuzz_rows(), (-1, None)]
    docs = create_documents_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    spans_by_doc = dict(find_secrets(docs).collect())
    expected = []
    for doc_id, text in rows:
        masked_positions = {
            i
            for secret in spans_by_doc[doc_id]
            for i in range(secret.start, secret.end)
        }
        masked_text = text and re.sub(
            "\0+",
            MASK,
            "".join(
                "\0" if i in masked_positions else char for i, char in enumerate(text)
            ),
        )
        expected.append(
            (doc_id, masked_text, None if text is None else len(masked_text))
        )
    assert_rows_equal(mask_secrets(docs), expected)
    assert mask_secrets(docs).dtypes == docs.dtypes
