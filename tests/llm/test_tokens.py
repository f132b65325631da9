"""Test token counts and byte-level BPE against the reference libraries."""

import json
import random
import sys
import unicodedata
from hashlib import sha256
from itertools import batched

import pytest
import regex
import tiktoken
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tests.comparing import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, read_stored_rows
from wardbook.llm.batches import BoundedCache
from wardbook.llm.byte_pairs import ChunkConfig, decode_token_ids, encode, read_ranks
from wardbook.llm.merging import TOMBSTONE, merge_pairs, build_merge_rules
from wardbook.llm.pre_tokens import SPLIT_PATTERN
from wardbook.llm.queries import (
    COUNTING_TOKENIZER,
    ENCODING_RANKS,
    encoding_digests,
    token_counts,
)
from wardbook.llm.token_counts import count_tokens

SYMBOL = st.integers(0, 4)


def generate_fuzz_texts(count: int) -> list[str]:
    """Generate synthetic texts from random characters that exercise pre-token boundaries."""
    rng = random.Random(0)
    parts = [
        " ",
        "  ",
        "\n",
        "\u00a0",
        "'",
        "'re",
        "'ll",
        "s",
        "r",
        "e",
        "A",
        "é",
        "\u0301",
        "7",
        "!",
    ]
    parts += ["😀", "Σ", "\ua7ce", "\U00011de0", "a" * 40]
    return ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(count)]


def build_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@given(
    st.lists(SYMBOL, max_size=30),
    st.dictionaries(st.tuples(SYMBOL, SYMBOL), st.integers(0, 14)),
)
def test_heap_merge_matches_naive_rescan(symbols, ranks):
    expected = list(symbols)
    rules = build_merge_rules(
        [(*pair, rank, rank % 5) for pair, rank in ranks.items()], 5
    )
    while pairs := [
        (ranks[pair], i)
        for i, pair in enumerate(zip(expected, expected[1:]))
        if pair in ranks
    ]:
        rank, i = min(pairs)
        expected[i : i + 2] = [rank % 5]
    assert len(symbols) - merge_pairs(symbols, rules) == len(expected)
    assert [symbol for symbol in symbols if symbol != TOMBSTONE] == expected


def test_cache_stays_bounded(monkeypatch):
    monkeypatch.setattr(BoundedCache, "MOST_ENTRIES", 3)
    cache = BoundedCache(len)
    assert [cache["x" * size] for size in range(100)] == list(range(100))
    assert len(cache) <= 3 and max(map(len, cache)) <= BoundedCache.LONGEST_KEY


def test_token_counts_match_reference(spark, any_corpus, tokenizer_dir):
    reference = Tokenizer.from_file(str(tokenizer_dir / COUNTING_TOKENIZER))
    expected = []
    for doc_id, text in read_stored_rows(any_corpus):
        count = len(reference.encode(text or "", add_special_tokens=False))
        expected.append((doc_id, len((text or "").encode()), count, count > 2048))
    assert_rows_equal(token_counts(spark, any_corpus), expected)


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, "byte_bpe_50k.json"])
def test_fuzzed_token_counts_match_reference_with_and_without_preserved_spaces(
    spark, tokenizer_dir, name
):
    reference = Tokenizer.from_file(str(tokenizer_dir / name))
    rows = list(enumerate(EDGE_CASE_TEXTS + generate_fuzz_texts(400)))
    expected = [
        (doc_id, len(reference.encode(text or "", add_special_tokens=False)))
        for doc_id, text in rows
    ]
    assert_rows_equal(
        count_tokens(create_documents_df(spark, rows), tokenizer_dir / name).drop(
            "n_bytes"
        ),
        expected,
    )


def test_unsupported_tokenizer_is_rejected(spark, tmp_path):
    path = tmp_path / "tokenizer.json"
    path.write_text(
        json.dumps(
            {"model": {"byte_fallback": True}, "added_tokens": [], "normalizer": None}
        )
    )
    with pytest.raises(ValueError, match="byte_fallback"):
        count_tokens(create_documents_df(spark, []), path)


def test_token_ids_match_reference_and_round_trip(spark, any_corpus, tokenizer_dir):
    reference = build_tiktoken_encoding(read_ranks(tokenizer_dir / ENCODING_RANKS))
    expected = []
    for doc_id, text in read_stored_rows(any_corpus):
        ids = reference.encode_ordinary(text or "")
        digests = [
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text or "")
        ]
        expected.append((doc_id, len(ids), *digests))
    assert_rows_equal(encoding_digests(spark, any_corpus), expected)


@pytest.mark.parametrize(
    "chunking", [ChunkConfig(1, 0), ChunkConfig(7, 5), ChunkConfig(50, 20)], ids=str
)
def test_token_ids_are_independent_of_chunk_boundaries(spark, tokenizer_dir, chunking):
    ranks = read_ranks(tokenizer_dir / "byte_bpe_multi_50k.tiktoken")
    rows = [
        *enumerate(EDGE_CASE_TEXTS + generate_fuzz_texts(200)),
        *[(None, "a repeated row " * 9)] * 3,
        (None, "another " * 9),
    ]
    reference = build_tiktoken_encoding(ranks)
    expected = [
        (doc_id, reference.encode_ordinary(text or "")) for doc_id, text in rows
    ]
    assert_rows_equal(
        encode(create_documents_df(spark, rows), ranks, chunking), expected
    )


def test_splitting_of_recent_unicode_letters_and_digits_matches_reference(
    spark, tokenizer_dir
):
    ranks = read_ranks(tokenizer_dir / ENCODING_RANKS)
    alphanumerics = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    # An apostrophe is grouped with a preceding symbol, but starts a contraction after a letter or digit.
    probes = [
        f"{char}'s"
        for char in alphanumerics
        if unicodedata.ucd_3_2_0.category(char) == "Cn"
    ]
    rows = list(enumerate(map(" ".join, batched(probes, 50))))
    reference = build_tiktoken_encoding(ranks)
    expected = {doc_id: reference.encode_ordinary(text) for doc_id, text in rows}
    assert dict(encode(create_documents_df(spark, rows), ranks).collect()) == expected


def test_decode_returns_raw_bytes_or_null_for_invalid_ids(spark):
    ranks = {b"\xc3": 0, b"\xa9": 1, b"ab": 3}
    id_lists = [[0, 1, 3], [0], [], None, [2], [4], [99], [-1], [0, None]]
    decoded_df = spark.createDataFrame(
        enumerate(id_lists), "number int, ids array<int>"
    ).select(decode_token_ids(col("ids"), ranks))
    assert [row[0] for row in decoded_df.collect()] == [
        "éab".encode(),
        b"\xc3",
        b"",
        *[None] * 6,
    ]
