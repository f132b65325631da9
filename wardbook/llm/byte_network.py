"""A small byte-level convolutional network for text classification.

Each byte is represented by a learned embedding plus a repeat channel, which flags whether the eight bytes
starting there also occurred shortly before. Narrow filters could not otherwise detect repetition.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

NUM_FILTERS = 32
FILTER_BYTES = 8
NUM_CHANNELS = 8
REPEAT_MAX_DISTANCE = 24
# The repeat signal is large relative to the embeddings, so it can be learned from a few examples.
REPEAT_LEVEL = 4
# Windows per chunk. Adjacent chunks overlap by the filter width minus one.
# Multiplying a chunk by the filters is a small enough operation for BLAS to stay single-threaded.
CHUNK_WINDOWS = 64
# Number of chunks convolved at a time, which bounds memory regardless of text length.
CHUNKS_PER_BATCH = 64
# Maximum number of examples per training step.
BATCH_SIZE = 32
# Padding symbol before a text's first byte and after its last.
BOUNDARY_SYMBOL = 256
# Offset added to the symbol of a byte flagged as a repeat.
REPEAT_SYMBOL = BOUNDARY_SYMBOL + 1


class ByteNetwork(NamedTuple):
    """Byte embeddings, one convolutional layer, global max pooling, and a logistic output."""

    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    offset: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator, positive_rate: float) -> "ByteNetwork":
        """Initialize with random filters and zero output weights, so every text scores ``positive_rate``."""
        fan_in = FILTER_BYTES * NUM_CHANNELS
        params = (
            rng.normal(0, 0.3, (BOUNDARY_SYMBOL + 1, NUM_CHANNELS - 1)),
            rng.normal(0, fan_in**-0.5, (NUM_FILTERS, fan_in)),
            np.zeros(NUM_FILTERS),
            np.zeros(NUM_FILTERS),
            np.log([positive_rate / (1 - positive_rate)]),
        )
        return cls(*[param.astype(np.float32) for param in params])

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        return self._forward(self._strongest_windows(texts))[-1]

    def gradients(self, texts: Sequence[bytes], labels: np.ndarray) -> "ByteNetwork":
        """Compute the gradient of the mean log loss. Max pooling routes it to one window per text and filter."""
        windows = self._strongest_windows(texts)
        inputs, features, probabilities = self._forward(windows)
        grad_logits = (probabilities - labels) / len(texts)
        grad_features = np.outer(grad_logits, self.output) * (features > 0)
        grad_inputs = (grad_features[..., None] * self.filters).reshape(
            -1, NUM_CHANNELS
        )
        grad_embedding = np.stack(
            [
                np.bincount(
                    windows.ravel() % REPEAT_SYMBOL, grad_channel, REPEAT_SYMBOL
                )
                for grad_channel in grad_inputs.T[:-1]
            ],
            axis=1,
        )
        grad_filters = np.einsum("tf,tfi->fi", grad_features, inputs)
        return ByteNetwork(
            grad_embedding,
            grad_filters,
            grad_features.sum(0),
            grad_logits @ features,
            grad_logits.sum(keepdims=True),
        )

    def channels(self) -> np.ndarray:
        """Return each symbol's input vector: its embedding plus the repeat channel."""
        repeat_channel = np.repeat(np.float32([0, REPEAT_LEVEL]), REPEAT_SYMBOL)
        return np.column_stack([np.vstack([self.embedding] * 2), repeat_channel])

    def _forward(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inputs = (
            self.channels()[windows]
            .reshape(len(windows), NUM_FILTERS, -1)
            .astype(np.float64)
        )
        features = np.maximum((inputs * self.filters).sum(2) + self.bias, 0)
        logits = (features * self.output).sum(1) + self.offset
        return inputs, features, 0.5 + 0.5 * np.tanh(logits / 2)

    def _strongest_windows(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the symbols of the window with the highest response for each text and filter."""
        best_windows = np.empty((len(texts), NUM_FILTERS, FILTER_BYTES), np.intp)
        channels = self.channels()
        for text, windows in zip(texts, best_windows):
            chunks = _split_overlapping_chunks(text)
            max_responses = np.full(NUM_FILTERS, -np.inf)
            for start in range(0, len(chunks), CHUNKS_PER_BATCH):
                responses, candidates = self._pool(
                    chunks[start : start + CHUNKS_PER_BATCH], channels
                )
                is_new_max = responses > max_responses
                max_responses[is_new_max], windows[is_new_max] = (
                    responses[is_new_max],
                    candidates[is_new_max],
                )
        return best_windows

    def _pool(
        self, chunks: np.ndarray, channels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's maximum response over the chunks and the window that produced it."""
        width = FILTER_BYTES * NUM_CHANNELS
        embedded = channels.take(chunks, axis=0).reshape(len(chunks), -1)
        inputs = sliding_window_view(embedded, width, axis=1)[:, ::NUM_CHANNELS]
        responses = np.empty((NUM_FILTERS, len(chunks) * CHUNK_WINDOWS), np.float32)
        responses_by_chunk = responses.reshape(
            NUM_FILTERS, len(chunks), CHUNK_WINDOWS
        ).swapaxes(0, 1)
        np.matmul(
            self.filters,
            np.ascontiguousarray(inputs).swapaxes(1, 2),
            out=responses_by_chunk,
        )
        max_indices = responses.argmax(1)
        chunk_indices, offsets = np.divmod(max_indices[:, None], CHUNK_WINDOWS)
        return (
            responses[np.arange(NUM_FILTERS), max_indices],
            chunks[chunk_indices, offsets + np.arange(FILTER_BYTES)],
        )


def _split_overlapping_chunks(text: bytes) -> np.ndarray:
    """Pad the text with boundary symbols and split it so each window is fully contained in exactly one chunk."""
    num_chunks = (len(text) + FILTER_BYTES - 1) // CHUNK_WINDOWS + 1
    symbols = np.full(
        num_chunks * CHUNK_WINDOWS + FILTER_BYTES - 1, BOUNDARY_SYMBOL, np.uint16
    )
    symbols[FILTER_BYTES : FILTER_BYTES + len(text)] = np.frombuffer(text, np.uint8)
    symbols[FILTER_BYTES + _find_repeat_positions(text)] += REPEAT_SYMBOL
    return sliding_window_view(symbols, CHUNK_WINDOWS + FILTER_BYTES - 1)[
        ::CHUNK_WINDOWS
    ]


def _find_repeat_positions(text: bytes) -> np.ndarray:
    ngrams = np.ndarray(max(len(text) - 7, 0), np.uint64, text, strides=1).copy()
    is_repeat = np.zeros(len(ngrams), bool)
    for lag in range(1, REPEAT_MAX_DISTANCE + 1):
        is_repeat[lag:] |= ngrams[lag:] == ngrams[:-lag]
    return np.flatnonzero(is_repeat)


def train(
    texts: Sequence[bytes],
    labels: np.ndarray,
    num_steps: int,
    learning_rate: float = 0.02,
    weight_decay: float = 0.1,
) -> ByteNetwork:
    """Train with AdamW and linear learning rate decay. Deterministic for the same examples in the same order."""
    rng = np.random.default_rng(0)
    network = ByteNetwork.untrained(rng, (labels.sum() + 1) / (len(labels) + 2))
    if len(set(labels)) < 2:
        return network
    moments = [(np.zeros(param.shape), np.zeros(param.shape)) for param in network]
    for step in range(1, num_steps + 1):
        batch_indices = rng.choice(
            len(texts), min(BATCH_SIZE, 1 + len(texts) // 16), replace=False
        )
        gradients = network.gradients(
            [texts[index] for index in batch_indices], labels[batch_indices]
        )
        for param, gradient, (first_moment, second_moment) in zip(
            network, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            direction = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6)
            )
            param -= (
                learning_rate
                * (1 - step / (num_steps + 1))
                * (direction + weight_decay * param)
            )
    return network
