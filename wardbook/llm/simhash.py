"""Groups near duplicates by their 64-bit SimHash fingerprints (Charikar, 2002).

Fingerprints within Hamming distance d agree in at least 8 - d of their 8 bytes. An inverted
index maps each byte position and value to its fingerprints. Within a posting list, pairs that
share at least 8 - d bytes are verified bit by bit, and each task emits only enough edges to
connect them. Identical fingerprints are indexed once, however many documents share them.
"""

from collections.abc import Iterable, Iterator
from itertools import batched, combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)
from xxhash import xxh64_digest

from wardbook.llm.batches import map_text_batches
from wardbook.llm.texts import identity, matching, exclude_documents
from wardbook.operators.components import label_components
from wardbook.operators.joins import Lookup, join_lookup
from wardbook.sources.scratch import written

HASH_SEED = 42
# A posting list is split into tiles of about this many fingerprints, and a task holds two tiles at a time.
TILE_SIZE = 4096
_SHINGLES_PER_BATCH = 2**15
_PAIRS_PER_BATCH = 2**16


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (signed bigint) and ``component_id``, the connected component's smallest id.

    Text is split on ASCII whitespace, with A to Z lowercased. A text with fewer words than a shingle
    counts as one shingle. A null text, or one with no words, has fingerprint 0 and is grouped like
    any other. A null id is used as the ``component_id`` only if the group has no other id.
    """
    return _assign_duplicate_groups(docs, shingle_words, max_distance).select(
        "identity.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, breaking ties by row hash."""
    duplicates = _assign_duplicate_groups(docs, shingle_words, max_distance).filter(
        "has_copies"
    )
    members = written(duplicates.groupBy("identity", "leader").count())
    is_leader = col("identity") == col("leader")
    is_repeated = col("count") > 1
    unique_docs = exclude_documents(docs, members.filter(~is_leader | is_repeated))
    repeated_leaders = Lookup(
        members.filter(is_leader & is_repeated).select("identity"), ["identity"]
    )
    if not repeated_leaders.size:
        return unique_docs
    canonical_row = min_by("row", xxhash64(to_json("row"))).alias("row")
    return unique_docs.union(
        matching(docs, repeated_leaders, "left_semi")
        .groupBy("identity")
        .agg(canonical_row)
        .select("row.*")
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash by a bitwise majority vote over the shingles' XXH64 hashes. A tied bit is 0."""
    words = text.lower().split()
    shingles = zip(
        *[
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ]
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for hashes in batched(
        map(xxh64_digest, map(b" ".join, shingles), repeat(HASH_SEED)),
        _SHINGLES_PER_BATCH,
    ):
        bit_counts += (
            np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8))
            .reshape(-1, 64)
            .sum(0, dtype=np.uint16)
        )
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def link_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (``one``, ``other``) between the distinct ``fingerprint`` values in the input.

    The edges give the same connected components as linking every pair within ``max_distance``.
    """
    if not 0 <= max_distance < 8:
        raise ValueError(
            "the distance must be from 0 to 7 bits, or close fingerprints need not share a byte"
        )

    def compare_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tile_pairs = zip(batch["left"], batch["right"])
            edges = [
                _find_tile_links(
                    *[tile.values.to_numpy() for tile in pair], max_distance
                )
                for pair in tile_pairs
            ]
            yield pa.record_batch(
                list(np.concatenate(edges, axis=1)), names=["one", "other"]
            )

    return _build_tile_pairs(
        _build_inverted_index(fingerprints, max_distance)
    ).mapInArrow(compare_tiles, "one long, other long")


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``identity``, ``fingerprint``, ``leader`` (its group's canonical identity) and ``has_copies``."""

    def hash_batch(texts: list[bytes]) -> list:
        return [[fingerprint(text, shingle_words) for text in texts]]

    hashed_docs = written(
        map_text_batches(docs, lambda: hash_batch, "fingerprint long", [identity()])
    )
    sort_key = struct(isnull("identity.doc_id").alias("unnamed"), "identity")
    nodes = written(
        hashed_docs.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), count("*").alias("rows")
        )
    )
    components = label_components(
        nodes, "fingerprint", link_fingerprints(nodes, max_distance), "label"
    )
    groups = components.groupBy("label").agg(
        F.min("first").identity.alias("leader"), F.sum("rows").alias("size")
    )
    duplicates = join_lookup(
        components, groups.filter(col("size") > 1).select("label", "leader"), ["label"]
    )
    with_leaders = join_lookup(
        hashed_docs, duplicates.select("fingerprint", "leader"), ["fingerprint"], "left"
    )
    return with_leaders.withColumns(
        {"has_copies": isnotnull("leader"), "leader": coalesce("leader", "identity")}
    )


def _build_inverted_index(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Index each distinct ``fingerprint`` by a mask of byte ``positions`` and its ``bytes`` at those positions.

    A pair within distance d matches in at least one of any d + 1 positions, so only that many are indexed.
    Single-byte posting lists grow with the corpus, so k-byte keys are used once they would exceed half a tile:
    such a pair also matches in k of the first d + k positions. This affects only the cost, not the result.
    """
    num_fingerprints, key_bytes = fingerprints.count(), 1
    while (
        key_bytes < 8 - max_distance
        and num_fingerprints / 256**key_bytes > TILE_SIZE / 2
    ):
        key_bytes += 1
    masks = [
        int.from_bytes(
            bytes(255 * (position in key_positions) for position in range(8)),
            signed=True,
        )
        for key_positions in combinations(range(max_distance + key_bytes), key_bytes)
    ]
    positions = explode(array(*[lit(mask).cast("long") for mask in masks]))
    postings = fingerprints.select("fingerprint", positions.alias("positions"))
    return postings.withColumn("bytes", col("fingerprint").bitwiseAND(col("positions")))


def _build_tile_pairs(postings: DataFrame) -> DataFrame:
    """Pair each posting list's tiles as arrays ``left`` and ``right``. An empty ``right`` means a self-comparison."""
    key_cols = ["positions", "bytes"]
    hot_keys = (
        postings.groupBy(*key_cols)
        .agg(ceil(count("*") / TILE_SIZE).alias("tiles"))
        .filter("tiles > 1")
    )
    num_tiles = coalesce("tiles", lit(1))
    tile = col("tile")
    other_tile = col("partner")
    return (
        join_lookup(postings, hot_keys, key_cols, "left")
        .withColumn("tile", pmod(xxhash64("fingerprint"), num_tiles))
        .withColumn("partner", explode(sequence(lit(0), num_tiles - 1)))
        .groupBy(*key_cols, least(tile, other_tile), greatest(tile, other_tile))
        .agg(
            collect_list(when(tile <= other_tile, col("fingerprint"))).alias("left"),
            collect_list(when(tile > other_tile, col("fingerprint"))).alias("right"),
        )
        .filter(size("left") + size("right") > 1)
        .select("left", "right")
    )


def _find_tile_links(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return a 2 x N array of edges from each non-root fingerprint in the tile pair to its component's root."""
    fingerprints = np.concatenate([left, right])
    roots = np.arange(len(fingerprints))
    batch_size = max(1, _PAIRS_PER_BATCH // len(fingerprints))
    for left_start in range(0, len(left), batch_size):
        right_start = len(left) if len(right) else left_start + 1
        diff_bits = (
            left[left_start : left_start + batch_size, None]
            ^ fingerprints[right_start:]
        )
        shared_bytes = np.bitwise_count((diff_bits.view(np.uint8) == 0).view(np.uint64))
        candidates = np.flatnonzero(shared_bytes >= 8 - max_distance)
        matches = candidates[
            np.bitwise_count(diff_bits.view(np.uint64).ravel()[candidates])
            <= max_distance
        ]
        if len(matches):
            src, dst = np.unravel_index(matches, diff_bits.shape)
            _union_pairs(roots, src + left_start, dst + right_start)
    return np.stack([fingerprints, fingerprints[roots]])[
        :, roots != np.arange(len(fingerprints))
    ]


def _union_pairs(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Run vectorized union-find, updating ``roots`` in place so that both ends of every edge share a root."""
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
