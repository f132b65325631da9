import random
import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    ascii_lower,
    create_documents_df,
    get_plan_operators,
    generate_prose,
    read_stored_rows,
    write_corpus,
)
from wardbook.llm import decontamination
from wardbook.llm.inputs import read_table
from wardbook.llm.queries import benchmark_overlap
from wardbook.llm.suffix_arrays import SEPARATOR, SuffixArray


def split_normalized_words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def compute_expected_overlaps(data_dir: str) -> list[tuple]:
    ngram_index = {}
    for item_id, text in read_stored_rows(data_dir, "benchmark", ["item_id", "text"]):
        words = split_normalized_words(text)
        for start in range(max(len(words) - 12, 1) if words else 0):
            ngram_index.setdefault(words[start : start + 13], set()).add(str(item_id))
    rows, lengths = [], set(map(len, ngram_index))
    for doc_id, text in read_stored_rows(data_dir):
        words = split_normalized_words(text)
        matched_positions = set()
        matched_items = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(words[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_items |= item_ids
        digest = sha256(",".join(sorted(matched_items)).encode()).hexdigest()
        rows.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                len(matched_items),
                digest,
                bool(matched_positions) and 20 * len(matched_positions) >= len(words),
            )
        )
    return rows


@given(st.lists(st.sampled_from([SEPARATOR, 1, 1, 1, 2]), max_size=80))
def test_suffixes_are_sorted_up_to_first_separator(symbols):
    symbols = [*symbols, SEPARATOR]
    order = SuffixArray(np.array(symbols)).order.tolist()
    suffixes = [symbols[start : symbols.index(SEPARATOR, start)] for start in order]
    assert suffixes == sorted(suffixes) and sorted(order) == list(range(len(symbols)))


def test_overlap_matches_brute_force(spark, any_corpus):
    assert_rows_equal(
        benchmark_overlap(spark, any_corpus).drop("longest_match"),
        compute_expected_overlaps(any_corpus),
    )


@pytest.mark.parametrize(("block_bytes", "shard_bytes"), [(2**20, 2**20), (400, 300)])
def test_dense_overlaps_are_independent_of_block_and_shard_size(
    spark, tmp_path, monkeypatch, block_bytes, shard_bytes
):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(decontamination, "SHARD_BYTES", shard_bytes)
    rng = random.Random(0)

    def generate_text(min_words: int, max_words: int) -> str:
        return " ".join(
            rng.choices(
                ["a", "B,", "é"], [12, 4, 1], k=rng.randint(min_words, max_words)
            )
        )

    rows = [(n, generate_text(0, 200)) for n in range(60)]
    items = [(n, generate_text(7, 40)) for n in range(15)]
    corpus_dir = write_corpus(tmp_path, rows + rows[:3], items=items)
    expected = compute_expected_overlaps(corpus_dir)
    assert_rows_equal(
        benchmark_overlap(spark, corpus_dir).drop("longest_match"), expected
    )
    clean_df = decontamination.drop_contaminated(
        *[read_table(spark, corpus_dir, name) for name in ("documents", "benchmark")]
    )
    assert_rows_equal(
        clean_df.select("doc_id"),
        [(doc_id,) for doc_id, *_, contaminated in expected if not contaminated],
    )


def test_matches_are_maximal_and_never_span_documents(spark):
    item_words = [f"w{i}" for i in range(40)]
    doc_words = [
        ["x", "y", *item_words[5:30], "z", *item_words[:13]],
        item_words[:12],
        item_words[12:24],
    ]
    benchmark_df = create_documents_df(spark, [(None, " ".join(item_words))]).toDF(
        "item_id", "text"
    )
    docs = create_documents_df(spark, enumerate(map(" ".join, doc_words)))
    matches_by_doc = dict(
        decontamination.find_contamination(docs, benchmark_df)
        .select("doc_id", "matches")
        .collect()
    )
    assert matches_by_doc == {0: [(2, 25, ""), (28, 13, "")], 1: [], 2: []}


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    item_text = generate_prose(0, 13)
    rows = [
        (1, f"{item_text} {generate_prose(1, 247)}"),
        (1, f"{item_text} {generate_prose(1, 248)}"),
        (None, item_text),
        (None, None),
        (2, ""),
    ]
    benchmark_df = create_documents_df(spark, [(0, item_text)]).toDF("item_id", "text")
    assert_rows_equal(
        decontamination.drop_contaminated(
            create_documents_df(spark, rows), benchmark_df
        ),
        [rows[1], *rows[3:]],
    )
    assert_rows_equal(
        decontamination.drop_contaminated(
            create_documents_df(spark, rows), benchmark_df.limit(0)
        ),
        rows,
    )


def test_drop_contaminated_avoids_shuffle_and_preserves_values(spark, at_scale):
    item_text = generate_prose(0, 13)
    docs = spark.range(
        90, numPartitions=3 * spark.sparkContext.defaultParallelism
    ).selectExpr(
        "id AS doc_id",
        f"CASE id % 3 WHEN 0 THEN '{item_text}' WHEN 1 THEN 'clean é' END AS text",
        "timestamp_micros(id) AS seen",
        "timestamp_ntz'2024-03-10 02:30:00' AS n_words",
        "named_struct('price', CAST(id / 7 AS decimal(20, 9)), 'tags', map(id, array(NULL, 'a'))) AS `odd.name`",
    )
    clean_df = decontamination.drop_contaminated(
        docs, create_documents_df(spark, [(0, item_text)]).toDF("item_id", "text")
    )
    assert clean_df.dtypes == docs.dtypes and not re.search(
        "Exchange|Join", get_plan_operators(clean_df)
    )
    assert clean_df.collect() == docs.filter("doc_id % 3 > 0").collect()
