"""Pass texts to Python tasks in size-bounded slices."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from wardbook.functions.columns import ColumnOrName
from wardbook.llm.texts import text_or_empty
from wardbook.operators.skew import ensure_min_parallelism
from wardbook.session import temporary_setting

SLICE_BYTES = 2**20
# Spark's Parquet reader can limit batch size only by row count.
_SCANNED_ROWS = 256

# Takes a slice of UTF-8 texts and returns the output columns, each with one value per text.
SliceFunction = Callable[[list[bytes]], Iterable]


def map_text_batches(
    docs_df: DataFrame,
    init_task: Callable[[], SliceFunction],
    columns: str,
    passthrough_cols: Sequence[ColumnOrName] = ("doc_id",),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return each document's ``passthrough_cols`` plus the ``columns`` (a DDL string) computed from its text.

    Each task calls ``init_task`` once, then calls the returned function once per slice.
    """
    input_df = with_text_bytes(docs_df, passthrough_cols)
    computed_fields = StructType.fromDDL(columns).fields
    schema = StructType([*input_df.schema.fields[:-1], *computed_fields])
    names = schema.names
    arrow_types = [to_arrow_type(field.dataType) for field in computed_fields]

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        process_slice = init_task()
        for passthrough, texts in text_slices(batches, slice_bytes):
            computed = [
                pa.array(values, dtype)
                for values, dtype in zip(process_slice(texts), arrow_types, strict=True)
            ]
            yield pa.record_batch([*passthrough, *computed], names=names)

    return input_df.mapInArrow(process_partition, schema)


@contextmanager
def bounded_batches(spark: SparkSession, batch_bytes: int) -> Iterator[None]:
    """Use small Parquet read batches and limit Arrow batches to about ``batch_bytes`` for actions in this context.

    Spark's default batches hold thousands of rows. With large rows, one batch can be a task's entire input, which
    is then held once on the heap, twice in JVM direct memory, and once more in Python.
    """
    with (
        temporary_setting(
            spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(batch_bytes)
        ),
        temporary_setting(
            spark, "spark.sql.parquet.columnarReaderBatchSize", str(_SCANNED_ROWS)
        ),
    ):
        yield


def with_text_bytes(
    docs_df: DataFrame, passthrough_cols: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Build the input for ``text_slices``: ``passthrough_cols`` followed by the text as UTF-8 bytes."""
    return ensure_min_parallelism(
        docs_df.select(
            *passthrough_cols, text_or_empty().cast("binary").alias("text_bytes")
        )
    )


def text_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int
) -> Iterator[tuple[list[pa.Array], list[bytes]]]:
    """Yield the passthrough columns and texts in slices that exceed ``slice_bytes`` by at most one text."""
    for batch in batches:
        sizes = pc.binary_length(batch.columns[-1]).to_numpy()
        slice_ids = (np.cumsum(sizes) - sizes) // slice_bytes
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(batch)]
        ):
            *passthrough, texts = batch.slice(start, end - start).columns
            yield passthrough, texts.to_pylist()


def sizes_to_offsets(sizes: Sequence[int]) -> np.ndarray:
    """Return the start offsets of contiguous segments with the given sizes, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


class BoundedCache(dict):
    """Memoization cache for short string keys, cleared when full to bound memory use."""

    MOST_ENTRIES = 500_000
    LONGEST_KEY = 64

    def __init__(self, compute: Callable):
        self.compute = compute

    def __missing__(self, key):
        value = self.compute(key)
        if len(key) <= self.LONGEST_KEY:
            self.make_room()
            self[key] = value
        return value

    def make_room(self) -> None:
        if len(self) >= self.MOST_ENTRIES:
            self.clear()
