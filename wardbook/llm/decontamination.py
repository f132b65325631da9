"""Detect benchmark text in training documents and drop contaminated documents.

Each task splits its documents into shards, builds a word-level suffix array per shard, and searches
it for every suffix of every benchmark item. The corpus is read in place and never shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from itertools import chain, repeat

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    greatest,
    lit,
    octet_length,
    sort_array,
    struct,
    zeroifnull,
)

from wardbook.llm.batches import map_text_batches, sizes_to_offsets
from wardbook.llm.suffix_arrays import SEPARATOR, SuffixArray
from wardbook.llm.texts import (
    identity,
    replicate_rows,
    text_or_empty,
    exclude_documents,
)
from wardbook.operators.ordering import OrderedGroups
from wardbook.sources.scratch import written

SHARD_BYTES = 4 * 2**20
# Target size of a broadcast benchmark block, exceeded by at most one item. Each block costs one corpus scan.
BLOCK_BYTES = 16 * 2**20

_MATCHES_TYPE = "array<struct<start: long, length: long, item_id: string>>"
# A word is a run of ASCII letters (lowercased), digits and non-ASCII characters.
_NORMALIZATION_TABLE = bytes(
    value if value > 127 or chr(value).isalnum() else ord(" ") for value in range(256)
).lower()


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Report each document's overlap with the items in ``benchmark`` (``item_id``, ``text``).

    - ``matches``: the maximal exact matches, each with its starting word index, length and item id.
      A match has at least ``window`` words, or covers all of a shorter item.
    - ``n_words`` and ``n_hit``: the total word count and the number of words covered by a match
    - ``item_ids``: the matched item ids, as sorted strings
    - ``contaminated``: true if ``n_hit`` is positive and at least ``min_percent`` percent of ``n_words``

    Null or empty text has no words, in both documents and items. Duplicate items count once, and
    a null ``item_id`` is treated as the empty string.
    """
    flagged_df = _flag_contamination(
        _search_all_blocks(docs, _blocks(benchmark), window), min_percent
    )
    return flagged_df.select("identity.doc_id", *flagged_df.drop("identity").columns)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Drop the documents that ``find_contamination`` flags as contaminated.

    If the benchmark fits in one block, the search tasks filter the documents in a single scan,
    regardless of how many match. With multiple blocks, the flags are joined back to the documents.
    """
    blocks = _blocks(benchmark)
    if len(blocks) > 1:
        return exclude_documents(
            docs,
            _flag_contamination(
                _search_all_blocks(docs, blocks, window), min_percent
            ).filter("contaminated"),
        )
    matches_df = _search_block(docs, blocks[0], window, struct("*").alias("row"))
    return (
        _flag_contamination(matches_df, min_percent)
        .filter("NOT contaminated")
        .select("row.*")
    )


def _flag_contamination(matches_df: DataFrame, min_percent: int) -> DataFrame:
    hits = col("n_hit")
    return matches_df.withColumns(
        {
            "n_hit": _count_covered_words(col("matches")),
            "item_ids": sort_array(array_distinct("matches.item_id")),
        }
    ).withColumn(
        "contaminated", (hits > 0) & (100 * hits >= min_percent * col("n_words"))
    )


def _blocks(benchmark: DataFrame) -> list[Broadcast]:
    """Broadcast the benchmark as one or more blocks of (item_id, text) pairs."""
    item_id = coalesce(col("item_id").cast("string"), lit(""))
    items = benchmark.select(
        item_id.alias("item_id"), text_or_empty().cast("binary").alias("text")
    )
    item_bytes = octet_length("item_id") + F.length("text") + 16
    num_blocks = math.ceil(
        items.agg(zeroifnull(F.sum(item_bytes))).first()[0] / BLOCK_BYTES
    )
    blocks = [items]
    if num_blocks > 1:
        ordered_items = OrderedGroups.of(
            items.distinct().withColumn("all", lit(0)), ["all"], ["item_id", "text"]
        )
        cumulative_df = written(
            ordered_items.with_running_total("bytes", item_bytes).rows
        )
        blocks = [
            cumulative_df.filter(ceil(col("bytes") / BLOCK_BYTES) == i + 1)
            for i in range(num_blocks)
        ]
    broadcast = benchmark.sparkSession.sparkContext.broadcast
    return [
        broadcast([(row.item_id, bytes(row.text)) for row in block.collect()])
        for block in blocks
    ]


def _search_block(
    docs: DataFrame, block: Broadcast, window: int, passthrough_col: Column
) -> DataFrame:
    if window < 1:
        raise ValueError("a window needs at least one word")
    schema = f"n_words long, matches {_MATCHES_TYPE}"
    return map_text_batches(
        docs,
        lambda: _BenchmarkIndex(block.value, window).search_shard,
        schema,
        [passthrough_col],
        SHARD_BYTES,
    )


def _search_all_blocks(
    docs: DataFrame, blocks: Sequence[Broadcast], window: int
) -> DataFrame:
    """Return ``identity``, ``n_words`` and the ``matches`` across all blocks for each input row."""
    block_results = [_search_block(docs, block, window, identity()) for block in blocks]
    if len(block_results) == 1:
        return block_results[0]
    matches = sort_array(array_distinct(flatten(collect_set("matches"))))
    copies = (count("*") / len(block_results)).cast("long")
    grouped = reduce(DataFrame.union, block_results).groupBy("identity", "n_words")
    return replicate_rows(
        grouped.agg(matches.alias("matches"), copies.alias("copies")), "copies"
    )


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. ``matches`` must be sorted by start."""

    def add_match(acc: Column, match: Column) -> Column:
        end = greatest(acc.end, match.start + match.length)
        return struct(
            (acc.words + end - greatest(acc.end, match.start)).alias("words"),
            end.alias("end"),
        )

    zero = lit(0).cast("long")
    return aggregate(
        matches, struct(zero.alias("words"), zero.alias("end")), add_match
    ).words


def _split_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


class _BenchmarkIndex:
    """Benchmark items as one sequence of word ids. Out-of-vocabulary words can't match and map to ``SEPARATOR``."""

    def __init__(self, items: Sequence[tuple[str, bytes]], window: int):
        item_words = [_split_words(text) for _, text in items]
        lengths = np.array(list(map(len, item_words)), np.int64)
        self.numbers = {
            word: word_id
            for word_id, word in enumerate(
                dict.fromkeys(chain.from_iterable(item_words)), 1
            )
        }
        self.symbols = np.concatenate(
            [np.empty(0, np.int32), *map(self._numbered, item_words)]
        )
        self.item_ids = np.repeat(
            np.array([item_id for item_id, _ in items], object), lengths + 1
        )
        self.least_lengths = np.repeat(np.minimum(lengths, window), lengths + 1)

    def search_shard(self, texts: list[bytes]) -> tuple[np.ndarray, list[list[tuple]]]:
        encoded_texts = [self._numbered(_split_words(text)) for text in texts]
        offsets = sizes_to_offsets(list(map(len, encoded_texts)))
        suffix_array = SuffixArray(np.concatenate(encoded_texts))
        ranges_by_item = defaultdict(dict)
        for start, length, low, high in suffix_array.search(
            self.symbols, self.least_lengths
        ):
            ranges_by_item[self.item_ids[start]][low, high] = length

        matches = [[] for _ in texts]
        for item_id, ranges in ranges_by_item.items():
            starts, lengths = _find_maximal_matches(suffix_array.order, ranges)
            doc_indices = np.searchsorted(offsets, starts, "right") - 1
            for doc_idx, start, length in zip(
                doc_indices.tolist(),
                (starts - offsets[doc_indices]).tolist(),
                lengths.tolist(),
            ):
                matches[doc_idx].append((start, length, item_id))
        return np.diff(offsets) - 1, list(map(sorted, matches))

    def _numbered(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(
            chain(map(self.numbers.get, words, repeat(SEPARATOR)), [SEPARATOR]),
            np.int32,
            len(words) + 1,
        )


def _find_maximal_matches(
    suffix_order: np.ndarray, ranges: dict[tuple[int, int], int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of the matches not contained in any other match.

    ``ranges`` maps each suffix array range to its match length.
    """
    edges = np.unique(list(ranges))
    max_lengths = np.zeros(len(edges) - 1, np.int64)
    for (low, high), length in zip(
        np.searchsorted(edges, list(ranges)), ranges.values()
    ):
        max_lengths[low:high] = np.maximum(max_lengths[low:high], length)
    matched = np.flatnonzero(max_lengths)
    starts = np.concatenate(
        [suffix_order[edges[segment] : edges[segment + 1]] for segment in matched]
    )
    sort_idx = np.argsort(starts)
    starts = starts[sort_idx]
    lengths = np.repeat(max_lengths[matched], np.diff(edges)[matched])[sort_idx]
    is_maximal = np.diff(np.maximum.accumulate(starts + lengths), prepend=0) > 0
    return starts[is_maximal], lengths[is_maximal]
