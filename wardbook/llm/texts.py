"""Column expressions and joins shared by the corpus operators."""

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    from_json,
    lit,
    sequence,
    struct,
    xxhash64,
)

from wardbook.operators.joins import Lookup


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build an array that Catalyst folds into a single literal, keeping planning cheap even with thousands of values."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def identity() -> Column:
    """Return a non-null composite key of ID and text hash, which distinguishes documents with duplicate or null IDs."""
    return struct("doc_id", xxhash64(text_or_empty()).alias("text_hash")).alias(
        "identity"
    )


def matching(docs: DataFrame, identities: Lookup, how: str) -> DataFrame:
    """Semi or anti join on ``identity``. Each document is wrapped in a ``row`` struct to avoid column name collisions."""
    return identities.attach(docs.select(identity(), struct("*").alias("row")), how)


def exclude_documents(docs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Return the documents whose ``identity`` is not in ``exclusions``."""
    return matching(
        docs, Lookup(exclusions.select("identity"), ["identity"]), "left_anti"
    ).select("row.*")


def replicate_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Reverse deduplication by repeating each row ``count_col`` times, then drop that column."""
    return df.withColumn(count_col, explode(sequence(lit(1), col(count_col)))).drop(
        count_col
    )
