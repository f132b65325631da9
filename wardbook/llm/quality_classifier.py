"""Train a text quality classifier on labelled documents and use it to score the corpus."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, length, xxhash64

from wardbook.llm.batches import map_text_batches
from wardbook.llm.byte_network import ByteNetwork, train
from wardbook.llm.texts import text_or_empty
from wardbook.operators.joins import join_lookup
from wardbook.sources.scratch import written


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 8000,
    sample_bytes: int = 32 * 2**20,
    steps: int = 400,
) -> ByteNetwork:
    """Train on a sample of the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``label``).

    The sample is capped at ``sample_rows`` untruncated texts and ``sample_bytes`` bytes. Sampling is
    hash-based, so it doesn't depend on the tables' storage layout. Null labels and ids are ignored, and
    duplicate rows count once. Unless both classes are present, the model scores every text with the
    smoothed positive rate, which is 0.5 for an empty sample.
    """
    valid_labels_df = (
        labels.filter(col("label").isin(0, 1)).select("doc_id", "label").distinct()
    )
    matched_labels_df = join_lookup(
        docs.select("doc_id"), valid_labels_df, ["doc_id"]
    ).distinct()
    sampled_labels_df = matched_labels_df.orderBy(xxhash64("doc_id"), "label").limit(
        sample_rows
    )
    examples_df = written(
        docs.select("doc_id", text_or_empty().cast("binary").alias("text"))
        .join(broadcast(sampled_labels_df), "doc_id")
        .filter(length("text") <= sample_bytes)
        .select(xxhash64("doc_id", "text", "label").alias("draw"), "text", "label")
        .distinct()
    )
    sizes = (
        examples_df.select("draw", length("text").alias("size"))
        .orderBy("draw")
        .take(sample_rows)
    )
    selected_hashes = [
        row.draw
        for row, total in zip(sizes, np.cumsum([row.size for row in sizes]))
        if total <= sample_bytes
    ]
    sample = (
        sorted(examples_df.filter(col("draw") <= selected_hashes[-1]).collect())
        if selected_hashes
        else []
    )
    return train(
        [bytes(row.text) for row in sample],
        np.array([row.label for row in sample], float),
        steps,
    )


def classify(docs: DataFrame, model: ByteNetwork) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability of label 1, using only the bytes of the full text.

    Null or empty text is scored on its boundaries alone. No shuffle is needed, and the model, which
    has a fixed size of about 16 kB, is serialized in the task closure.
    """
    return map_text_batches(
        docs, lambda: lambda texts: [model.probabilities(texts)], "score double"
    )
