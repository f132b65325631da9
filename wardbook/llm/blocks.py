"""Pack many small rows into one compressed block per key, so shuffle overhead is per block rather than per row."""

from collections.abc import Buffer, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from zstandard import ZstdCompressor, ZstdDecompressor

from wardbook.llm.batches import sizes_to_offsets

# ``size`` is the block's unpacked size in bytes.
BLOCK_SCHEMA = "key long, size long, strings binary, narrow binary, wide binary"
# Each integer takes one byte in ``narrow``. This marker means it overflowed and is the next value in ``wide``.
_OVERFLOW_MARKER = 255


def pack_blocks(
    keys: np.ndarray, int_columns: Sequence[np.ndarray], strings: pa.Array | None = None
) -> pa.RecordBatch:
    """Pack rows (a key, ``int_columns`` values and an optional byte string) into one ``BLOCK_SCHEMA`` row per key."""
    sort_indices = np.argsort(keys, kind="stable")
    distinct_keys, row_counts = np.unique(keys[sort_indices], return_counts=True)
    strings = (
        pa.repeat(b"", len(keys)) if strings is None else strings.take(sort_indices)
    )
    lengths = pc.binary_length(strings).to_numpy()
    matrix = np.stack(
        [lengths, *[column[sort_indices] for column in int_columns]],
        axis=1,
        dtype="<i8",
    )
    string_offsets = sizes_to_offsets(lengths)[sizes_to_offsets(row_counts)]
    int_offsets = sizes_to_offsets(row_counts) * matrix.shape[1]
    unsigned = matrix.ravel().view("<u8")
    narrow = unsigned.astype(np.uint8)
    overflow_indices = np.flatnonzero(unsigned >= _OVERFLOW_MARKER)
    narrow[overflow_indices] = _OVERFLOW_MARKER
    return pa.record_batch(
        {
            "key": distinct_keys.astype(np.int64),
            "size": np.diff(string_offsets + 8 * int_offsets),
            "strings": _compress_slices(strings.buffers()[2], string_offsets),
            "narrow": _compress_slices(pa.py_buffer(narrow), int_offsets),
            "wide": _compress_slices(
                pa.py_buffer(unsigned[overflow_indices]),
                8 * np.searchsorted(overflow_indices, int_offsets),
            ),
        }
    )


def unpack_blocks(blocks: pa.Table, num_columns: int) -> tuple[np.ndarray, pa.Array]:
    """Unpack all ``blocks`` into ``num_columns`` integer columns and an array of byte strings."""
    narrow = np.frombuffer(_decompress_slices(blocks["narrow"]), np.uint8)
    values = narrow.astype(np.int64)
    values[narrow == _OVERFLOW_MARKER] = np.frombuffer(
        _decompress_slices(blocks["wide"]), "<i8"
    )
    matrix = values.reshape(-1, 1 + num_columns).T
    return matrix[1:], split_at_offsets(
        _decompress_slices(blocks["strings"]), sizes_to_offsets(matrix[0])
    )


def split_at_offsets(data: Buffer, offsets: np.ndarray) -> pa.Array:
    """Return the byte strings between consecutive ``offsets`` without copying ``data``."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches so that each output batch, except possibly the last, has at least ``min_bytes``."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= min_bytes:
            yield pa.concat_batches(buffered)
            buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.concat_batches(buffered)


def _compress_slices(data: pa.Buffer, offsets: np.ndarray) -> pa.Array:
    view = memoryview(data)
    compress = ZstdCompressor(level=1).compress
    return pa.array(
        [compress(view[start:end]) for start, end in pairwise(offsets.tolist())],
        pa.binary(),
    )


def _decompress_slices(slices: pa.ChunkedArray) -> bytes:
    return b"".join(map(ZstdDecompressor().decompress, slices.to_numpy()))
