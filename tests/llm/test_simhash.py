import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    ascii_lower,
    create_documents_df,
    split_words,
    generate_prose,
    read_stored_rows,
)
from wardbook.llm import simhash
from wardbook.llm.queries import near_copy_groups


def reference_simhash(text: str | None) -> int:
    words = split_words(ascii_lower(text))
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return components


def find_close_pairs(fingerprints, max_distance: int) -> list[tuple[int, int]]:
    return [
        (left, right)
        for left in fingerprints
        for right in fingerprints
        if ((left ^ right) % 2**64).bit_count() <= max_distance
    ]


def test_clusters_match_brute_force(spark, any_corpus):
    doc_fingerprints = [
        (doc_id, reference_simhash(text))
        for doc_id, text in read_stored_rows(any_corpus)
    ]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = find_connected_components(
        fingerprints, find_close_pairs(fingerprints, 4)
    )

    def get_min_doc_id(fingerprint: int) -> int | None:
        return min(
            (
                doc_id
                for doc_id, other in doc_fingerprints
                if other in components[fingerprint] and doc_id is not None
            ),
            default=None,
        )

    assert_rows_equal(
        near_copy_groups(spark, any_corpus),
        [
            (doc_id, f"{fingerprint:016x}", get_min_doc_id(fingerprint))
            for doc_id, fingerprint in doc_fingerprints
        ],
    )


@pytest.mark.parametrize(
    ("tile_size", "distance"), [(4096, 4), (16, 4), (4, 4), (16, 0), (16, 7)]
)
def test_tiling_and_list_intersection_preserve_connected_components(
    spark, monkeypatch, tile_size, distance
):
    monkeypatch.setattr(simhash, "TILE_SIZE", tile_size)
    rng, fingerprints = random.Random(0), set()
    for _ in range(30):
        fingerprint = rng.getrandbits(64)
        for _ in range(20):
            fingerprint ^= sum(
                1 << 8 * byte + rng.randrange(8)
                for byte in rng.sample(range(8), rng.randint(3, 5))
            )
            fingerprints.add(fingerprint - 2**63)
    fingerprints_df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )
    edges = simhash.link_fingerprints(fingerprints_df, distance).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_close_pairs(fingerprints, distance)
    )


def test_dense_cluster_produces_few_edges(spark):
    edges = simhash.link_fingerprints(
        spark.range(2000).toDF("fingerprint"), 4
    ).collect()
    assert (
        len(edges) < 5 * 2000
        and len(find_connected_components(range(2000), edges)[0]) == 2000
    )


def test_deduplication_keeps_one_row_per_cluster(spark, at_scale):
    long_text = generate_prose(0, 5000)
    frequent_text = generate_prose(1, 50)
    duplicate_text = generate_prose(2, 50)
    case_variants = [
        (doc_id, frequent_text.upper() if doc_id % 2 else frequent_text)
        for doc_id in range(100, 400)
    ]
    rows = [
        (7, long_text),
        (5, long_text + " more"),
        (None, long_text),
        *case_variants,
        (1, duplicate_text),
        (1, duplicate_text),
        (1, "same id"),
    ]
    deduplicated_df = simhash.drop_near_duplicates(
        create_documents_df(spark, [*rows, (None, "no id"), (9, None), (8, " ")])
    )
    assert_rows_equal(
        deduplicated_df,
        [
            (5, long_text + " more"),
            (100, frequent_text),
            (1, duplicate_text),
            (1, "same id"),
            (None, "no id"),
            (8, " "),
        ],
    )
