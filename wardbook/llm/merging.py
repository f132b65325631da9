"""Byte-pair merging of a single pre-token in O(n log n) time."""

from collections.abc import Iterable
from heapq import heapify, heappop, heappush
from itertools import pairwise

# (ranks, results): ranks[left][right] is the pair's merge rank, and results[rank] is the merged symbol.
MergeRules = tuple[list[dict[int, int]], dict[int, int]]
TOMBSTONE = -1


def build_merge_rules(
    merges: Iterable[tuple[int, int, int, int]], vocab_size: int
) -> MergeRules:
    """Build lookup tables from (left, right, rank, result) merges over symbols 0 to ``vocab_size - 1``."""
    ranks = [{} for _ in range(vocab_size)]
    results = {}
    for left, right, rank, result in merges:
        ranks[left][right], results[rank] = rank, result
    return ranks, results


def merge_pairs(symbols: list[int], rules: MergeRules) -> int:
    """Repeatedly merge the lowest-ranked adjacent pair, leftmost on ties, and return the number of merges.

    ``symbols`` is modified in place: the merged symbol replaces the left one, and ``TOMBSTONE``
    replaces the right. A doubly linked list tracks the live symbols, and a heap holds candidate pairs,
    each packed into one integer from its rank and position. Stale entries are skipped when popped.
    """
    (ranks, results), size, num_merges = rules, len(symbols), 0
    rank_at = [*[ranks[left].get(right) for left, right in pairwise(symbols)], None]
    heap = [rank * size + left for left, rank in enumerate(rank_at) if rank is not None]
    heapify(heap)
    prev_idx = list(range(-1, size))
    next_idx = list(range(1, size + 1))
    while heap:
        rank, left = divmod(heappop(heap), size)
        if rank_at[left] != rank:
            continue
        num_merges += 1
        right = next_idx[left]
        symbols[left] = merged = results[rank]
        next_idx[left] = successor = next_idx[right]
        symbols[right], rank_at[right], prev_idx[successor] = TOMBSTONE, None, left
        if (predecessor := prev_idx[left]) >= 0:
            rank_at[predecessor] = rank = ranks[symbols[predecessor]].get(merged)
            if rank is not None:
                heappush(heap, rank * size + predecessor)
        rank_at[left] = rank = (
            ranks[merged].get(symbols[successor]) if successor < size else None
        )
        if rank is not None:
            heappush(heap, rank * size + left)
    return num_merges
