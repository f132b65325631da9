"""Byte-level BPE encoding and decoding using the merge ranks in a ``.tiktoken`` file."""

import base64
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, filterfalse, pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    concat_ws,
    count,
    exists,
    get,
    isnull,
    lit,
    octet_length,
    sort_array,
    struct,
    transform,
    when,
)

from wardbook.functions.columns import bind
from wardbook.llm.batches import (
    BoundedCache,
    SliceFunction,
    map_text_batches,
    sizes_to_offsets,
)
from wardbook.llm.merging import TOMBSTONE, MergeRules, merge_pairs, build_merge_rules
from wardbook.llm.pre_tokens import LOOKAHEAD, pre_token_span, pre_tokenize
from wardbook.llm.texts import constant_array, identity, replicate_rows, text_or_empty

_PIECES_PER_BATCH = 2**18
_NO_MERGE = 2**31 - 1


@dataclass(frozen=True)
class ChunkConfig:
    """Chunking settings: chunks start every ``step`` characters and overlap by ``overlap`` characters."""

    step: int = 2**15
    overlap: int = 256


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a rank file. Each line holds a base64-encoded token and its rank, which is also its token id."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(
    docs: DataFrame, ranks: dict[bytes, int], chunk_config: ChunkConfig = ChunkConfig()
) -> DataFrame:
    """Tokenize each document and return ``doc_id`` and ``token_ids``.

    There are no special tokens, and null or empty text produces no ids.

    Long texts are split into overlapping chunks, which are shuffled and pre-tokenized in parallel,
    then stitched at shared pre-token boundaries and encoded. Texts that fit in a single chunk need
    no stitching and are never shuffled. The result doesn't depend on ``chunk_config``.
    """
    broadcast_rules = docs.sparkSession.sparkContext.broadcast(_rules_from_ranks(ranks))
    byte_ids = [ranks[bytes([value])] for value in range(256)]

    def init_task() -> SliceFunction:
        encode_packed = _Encoder(byte_ids, broadcast_rules.value).packed_ids
        return lambda texts: [
            _unpack_token_ids(
                encode_packed(
                    [pre_tokenize(text.decode(errors="replace")) for text in texts]
                )
            )
        ]

    def stitch_and_encode(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode_packed = _Encoder(byte_ids, broadcast_rules.value).packed_ids
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            piece_batches = batched(
                _stitch_pre_tokens(row["chunks"][0].values, chunk_config),
                _PIECES_PER_BATCH,
            )
            ids = _unpack_token_ids(
                [b"".join(encode_packed([pieces])[0] for pieces in piece_batches)]
            )
            yield row.select(["doc_id", "copies"]).append_column("token_ids", ids)

    is_long = octet_length(text_or_empty()) > chunk_config.step
    chunked_df = _pre_tokenize_chunks(docs.where(is_long), chunk_config)
    schema = (
        chunked_df.drop("chunks")
        .withColumn("token_ids", lit(None).cast("array<int>"))
        .schema
    )
    stitched_df = replicate_rows(
        chunked_df.mapInArrow(stitch_and_encode, schema), "copies"
    )
    return stitched_df.unionByName(
        map_text_batches(docs.where(~is_long), init_task, "token_ids array<int>")
    )


def decode_token_ids(token_ids: Column, ranks: dict[bytes, int]) -> Column:
    """Decode token ids to raw bytes in the JVM. Return null if the array is null or has a null or unknown id."""
    tokens_by_id = {
        rank: base64.b64encode(token).decode() for token, rank in ranks.items()
    }
    # Spark concatenates strings bytewise, so a token can safely end in the middle of a character.
    vocab = constant_array(
        map(tokens_by_id.get, range(max(tokens_by_id) + 1)), "binary"
    ).cast("array<string>")

    def concat_tokens(tokens: Column) -> Column:
        return when(~exists(tokens, isnull), concat_ws("", tokens).cast("binary"))

    return bind(
        vocab,
        lambda lookup: bind(
            transform(token_ids, lambda token_id: get(lookup, token_id)), concat_tokens
        ),
    )


def _rules_from_ranks(ranks: dict[bytes, int]) -> MergeRules:
    """Derive merge rules: two tokens merge if their concatenation is a token, with its rank as the priority."""
    merges = (
        (ranks[token[:split]], ranks[token[split:]], rank, rank)
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    )
    return build_merge_rules(merges, max(ranks.values()) + 1)


class _Encoder:
    """Per-task BPE encoder. Short pieces (pre-tokens) are batch-merged and cached; long ones use a heap-based merge."""

    def __init__(self, byte_ids: Sequence[int], rules: MergeRules):
        def encode_piece(piece: str) -> bytes:
            symbols = [byte_ids[value] for value in piece.encode()]
            merge_pairs(symbols, rules)
            return array(
                "i", [symbol for symbol in symbols if symbol != TOMBSTONE]
            ).tobytes()

        merge_ranks, _ = rules
        ranks = {
            left << 32 | right: rank
            for left, rights in enumerate(merge_ranks)
            for right, rank in rights.items()
        }
        self.pairs = pd.Index(list(ranks), np.int64)
        self.pair_ranks = np.array([*ranks.values(), _NO_MERGE])
        self.byte_ids = np.array(byte_ids)
        self.known = BoundedCache(encode_piece)

    def packed_ids(self, texts: Sequence[Sequence[str]]) -> list[bytes]:
        """Return the token ids of each pre-tokenized text, packed as 32-bit integers."""
        uncached_by_length = defaultdict(list)
        for piece in filterfalse(self.known.__contains__, set().union(*texts)):
            if (length := len(piece.encode())) <= BoundedCache.LONGEST_KEY:
                uncached_by_length[length].append(piece)
        self.known.update(self._merged_together(uncached_by_length))
        packed = [b"".join(map(self.known.__getitem__, pieces)) for pieces in texts]
        self.known.make_room()
        return packed

    def _merged_together(
        self, pieces_by_length: dict[int, list[str]]
    ) -> Iterator[tuple[str, bytes]]:
        """Run vectorized BPE merges and yield each piece with its packed token ids.

        Pieces of equal length form the rows of a matrix. Each row applies its lowest-ranked merge,
        then moves on to the matrix of pieces that are one symbol shorter.
        """
        pieces = np.empty(0, object)
        symbols = np.empty(0, np.int64)
        for length in range(max(pieces_by_length, default=0), 0, -1):
            new_pieces = pieces_by_length.get(length, [])
            pieces = np.concatenate([pieces, np.array(new_pieces, object)])
            symbols = np.concatenate(
                [
                    symbols,
                    self.byte_ids[
                        np.frombuffer("".join(new_pieces).encode(), np.uint8)
                    ],
                ]
            )
            rows = symbols.reshape(-1, length)
            ranks = np.full(rows.shape, _NO_MERGE)
            pairs = rows[:, :-1] << 32 | rows[:, 1:]
            ranks[:, :-1] = self.pair_ranks[
                self.pairs.get_indexer(pairs.ravel())
            ].reshape(pairs.shape)

            merge_idx = ranks.argmin(1) + np.arange(0, symbols.size, length)
            done = ranks.ravel()[merge_idx] == _NO_MERGE
            yield from zip(
                pieces[done],
                rows[done].astype(np.int32).view(f"V{4 * length}").ravel().tolist(),
            )
            keep_mask = np.repeat(~done, length)
            symbols[merge_idx], keep_mask[merge_idx[~done] + 1] = (
                ranks.ravel()[merge_idx],
                False,
            )
            pieces = pieces[~done]
            symbols = symbols[keep_mask]


def _unpack_token_ids(packed: Sequence[bytes]) -> pa.Array:
    ids = np.frombuffer(b"".join(packed), np.int32)
    return pa.ListArray.from_arrays(
        sizes_to_offsets(list(map(len, packed))) // ids.itemsize, ids
    )


def _pre_tokenize_chunks(docs: DataFrame, chunk_config: ChunkConfig) -> DataFrame:
    """Return ``doc_id``, ``copies`` and ordered ``chunks`` with pre-token end offsets for each distinct document."""

    def split_into_chunks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            text = row["text"][0].as_py().decode(errors="replace")
            starts = range(0, len(text), chunk_config.step)
            chunks = [
                text[start : start + chunk_config.step + chunk_config.overlap]
                for start in starts
            ]
            doc_keys = row["identity"].take([0] * len(starts))
            yield pa.record_batch(
                {"identity": doc_keys, "start": starts, "text": chunks}
            )

    @arrow_udf("array<int>")
    def find_pre_token_ends(texts: pa.Array) -> pa.Array:
        ends = [
            np.cumsum(list(map(len, pre_tokenize(text.as_py()))), dtype=np.int32)
            for text in texts
        ]
        return pa.array(ends, pa.list_(pa.int32()))

    texts_df = docs.select(identity(), col("text").cast("binary"))
    chunks_df = texts_df.mapInArrow(
        split_into_chunks, f"identity {texts_df.dtypes[0][1]}, start long, text string"
    )
    return (
        chunks_df.groupBy("identity", "start", "text")
        .agg(count("*").alias("copies"))
        .withColumn("ends", find_pre_token_ends("text"))
        .groupBy("identity", "copies")
        .agg(sort_array(collect_list(struct("start", "text", "ends"))).alias("chunks"))
        .select("identity.doc_id", "copies", "chunks")
    )


def _stitch_pre_tokens(
    chunks: pa.StructArray, chunk_config: ChunkConfig
) -> Iterator[str]:
    """Yield the same pre-tokens as a single scan of the full text.

    A chunk may start inside a pre-token, so its first boundaries may be wrong. The pattern has no
    lookbehind, so once a chunk shares a boundary with the preceding text, later boundaries are correct.
    Until then, such as when a pre-token is longer than the overlap, fall back to scanning the full text.
    """
    text = "".join(
        chunk[: chunk_config.step] for chunk in chunks.field("text").to_pylist()
    )
    cursor = 0
    for start, ends in zip(chunks.field("start").to_pylist(), chunks.field("ends")):
        boundaries = start + np.concatenate([[0], ends.values.to_numpy()])
        if boundaries[-1] < len(text):
            # Boundaries near the end of a chunk may be truncation artifacts.
            boundaries = boundaries[
                boundaries <= max(start, boundaries[-1] - LOOKAHEAD)
            ]
        while cursor < boundaries[-1]:
            idx = np.searchsorted(boundaries, cursor)
            is_aligned = boundaries[idx] == cursor
            valid_boundaries = (
                boundaries[idx:].tolist()
                if is_aligned
                else pre_token_span(text, cursor)
            )
            yield from (
                text[piece_start:piece_end]
                for piece_start, piece_end in pairwise(valid_boundaries)
            )
            cursor = valid_boundaries[-1]
