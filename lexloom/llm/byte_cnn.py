"""A small byte-level convolutional network, implemented in NumPy.

Each text is split into overlapping chunks that cover all of it. A chunk's bytes are embedded, convolved and max-pooled,
then passed through a hidden layer. Mean and max pooling of the hidden activations across chunks feed a single logit,
so either the text as a whole or a single passage can determine the prediction.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from lexloom.llm.batches import lengths_to_offsets
from lexloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

CHUNK, STRIDE = 72, 64
WIDTH, EMBEDDING, FILTERS, HIDDEN = 4, 8, 32, 16

# Pads texts shorter than one chunk. This byte never occurs in valid UTF-8.
_PADDING = b"\xff"
# Number of chunks per convolution batch, small enough to keep the feature maps in the CPU cache.
_CHUNKS_AT_ONCE = 64


class Chunks(NamedTuple):
    """The chunks of a batch of texts as rows of bytes, with the chunk count for each text."""

    rows: np.ndarray
    counts: np.ndarray

    @classmethod
    def cut(cls, texts: Sequence[bytes]) -> "Chunks":
        """Split texts into overlapping chunks, aligning the last chunk of each text with its end."""
        padded = [text.ljust(CHUNK, _PADDING) for text in texts]
        offsets = lengths_to_offsets([len(text) for text in padded])
        starts = [
            np.r_[start : stop - CHUNK : STRIDE, stop - CHUNK]
            for start, stop in zip(offsets, offsets[1:])
        ]
        windows = sliding_window_view(np.frombuffer(b"".join(padded), np.uint8), CHUNK)
        return cls(
            windows[np.concatenate(starts)],
            np.array([len(chunk_starts) for chunk_starts in starts]),
        )


class Network(NamedTuple):
    """The network weights. Gradients and optimizer moments have the same shapes."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        chunks = Chunks.cut(texts)
        maxima = np.concatenate(
            [feature_maps.max(axis=2) for feature_maps in self._convolve(chunks.rows)]
        )
        return self._combine(maxima, chunks.counts)[-1]

    def gradient(self, texts: Sequence[bytes], targets: np.ndarray) -> "Network":
        """Compute the gradient of the mean cross-entropy loss."""
        chunks = Chunks.cut(texts)
        pool_results = [
            (maps.max(axis=2), maps.argmax(axis=2))
            for maps in self._convolve(chunks.rows)
        ]
        maxima, max_pos = map(np.concatenate, zip(*pool_results))
        pooled, activations, text_features, probabilities = self._combine(
            maxima, chunks.counts
        )

        d_logit = (probabilities - targets) / len(texts)
        text_idx = np.repeat(np.arange(len(texts)), chunks.counts)
        is_max = activations == text_features[text_idx, HIDDEN:]
        ties = np.add.reduceat(
            is_max, lengths_to_offsets(chunks.counts)[:-1], dtype=np.int64
        )
        coeffs = (
            self.output[:HIDDEN] / chunks.counts[text_idx, None]
            + self.output[HIDDEN:] * is_max / ties[text_idx]
        )
        d_hidden = d_logit[text_idx, None] * coeffs * (1 - activations**2)
        d_pooled = d_hidden @ self.hidden.T

        # Only bytes in a filter's argmax window get a gradient. Accumulate by filter, window position and byte value.
        window_bytes = chunks.rows[
            np.arange(len(max_pos))[:, None, None],
            max_pos[:, :, None] + np.arange(WIDTH),
        ]
        bins = np.arange(FILTERS * WIDTH).reshape(FILTERS, WIDTH) * 256 + window_bytes
        d_bins = np.bincount(
            bins.ravel(), np.repeat(d_pooled, WIDTH), FILTERS * WIDTH * 256
        ).reshape(-1, 256)
        return Network(
            embedding=d_bins.T @ self.filters.reshape(-1, EMBEDDING),
            filters=(d_bins @ self.embedding).reshape(FILTERS, -1),
            filter_bias=d_pooled.sum(axis=0),
            hidden=pooled.T @ d_hidden,
            hidden_bias=d_hidden.sum(axis=0),
            output=d_logit @ text_features,
            output_bias=d_logit.sum(keepdims=True),
        )

    def _convolve(self, rows: np.ndarray):
        """Yield feature maps of shape (chunk, filter, position), one batch of chunks at a time."""
        embedding = self.embedding.astype(np.float32)
        filters = self.filters.astype(np.float32)
        for start in range(0, len(rows), _CHUNKS_AT_ONCE):
            embedded = embedding.take(
                rows[start : start + _CHUNKS_AT_ONCE], axis=0
            ).reshape(-1, CHUNK * EMBEDDING)
            windows = sliding_window_view(embedded, WIDTH * EMBEDDING, axis=1)[
                :, ::EMBEDDING
            ]
            yield filters @ np.ascontiguousarray(windows).transpose(0, 2, 1)

    def _combine(
        self, maxima: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the output of each layer after the convolution, ending with the probabilities."""
        pooled = maxima + self.filter_bias
        activations = np.tanh(pooled @ self.hidden + self.hidden_bias)
        starts = lengths_to_offsets(counts)[:-1]
        features = np.c_[
            np.add.reduceat(activations, starts) / counts[:, None],
            np.maximum.reduceat(activations, starts),
        ]
        logits = (features * self.output).sum(axis=1) + self.output_bias
        return pooled, activations, features, (1 + np.tanh(logits / 2)) / 2


def train(
    texts: Sequence[bytes],
    labels: np.ndarray,
    steps: int,
    seed: int,
    batch_size=16,
    lr=0.02,
) -> Network:
    """Train a network with Adam on class-balanced mini-batches of whole texts."""
    rng = np.random.default_rng(seed)
    network = _init_network(rng, texts)
    classes = [
        indices
        for indices in (np.flatnonzero(labels), np.flatnonzero(~labels))
        if len(indices)
    ]
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1) if classes else ():
        batch_indices = np.concatenate(
            [rng.choice(indices, batch_size // len(classes)) for indices in classes]
        )
        gradient = network.gradient(
            [texts[idx] for idx in batch_indices], labels[batch_indices]
        )
        step_size = (
            lr
            * min(1, 2 * (1 - step / (steps + 1)))
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for weights, grad, first_moment, second_moment in zip(
            network, gradient, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def _init_network(rng: np.random.Generator, texts: Sequence[bytes]) -> Network:
    """Initialize random weights that predict 0.5 for any text, zero-centering the pooled outputs on the first texts."""
    network = Network(
        embedding=rng.normal(size=(256, EMBEDDING)),
        filters=rng.normal(size=(FILTERS, WIDTH * EMBEDDING))
        / np.sqrt(WIDTH * EMBEDDING),
        filter_bias=np.zeros(FILTERS),
        hidden=rng.normal(size=(FILTERS, HIDDEN)) / np.sqrt(FILTERS),
        hidden_bias=np.zeros(HIDDEN),
        output=np.zeros(2 * HIDDEN),
        output_bias=np.zeros(1),
    )
    if texts:
        maxima = [
            feature_maps.max(axis=2)
            for feature_maps in network._convolve(Chunks.cut(texts[:64]).rows)
        ]
        network.filter_bias[:] = -np.concatenate(maxima).mean(axis=0)
    return network
