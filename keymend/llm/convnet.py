"""A small convolutional network that classifies fixed-length windows of bytes.

The layers are a byte embedding, convolutions of several widths, max-over-time pooling and a
softmax classifier (Kim, 2014).
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from keymend.llm.words import run_positions

# Filter positions per window. Windows include extra bytes so the widest filter fits at the last position.
WINDOW_SIZE = 128
PADDING_ID = 256
EMBEDDING_SIZE = 8

TRAINING_BATCH_SIZE = 64
LEARNING_RATE = 0.02
# Keep inference batches small so that their activations fit in the CPU cache.
SCORING_BATCH_SIZE = 16


class ByteConvNet(NamedTuple):
    """Model parameters. All filters share one matrix, with narrower filters zero-padded."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @property
    def width(self) -> int:
        """Maximum filter width in bytes."""
        return len(self.filters) // EMBEDDING_SIZE

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Predict the class probabilities for each window."""
        pooled = np.empty((len(windows), len(self.filter_bias)), self.filters.dtype)
        for start in range(0, len(windows), SCORING_BATCH_SIZE):
            batch = slice(start, start + SCORING_BATCH_SIZE)
            self._responses(self._patches(windows[batch])).max(
                axis=0, out=pooled[batch]
            )
        return self._classify(np.maximum(pooled + self.filter_bias, 0))

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> "ByteConvNet":
        """Compute the gradient of the mean cross-entropy loss with respect to each parameter."""
        patches = self._patches(windows)
        row_indices = np.arange(len(windows))
        activations = self._responses(patches)
        features = np.maximum(activations.max(axis=0) + self.filter_bias, 0)
        grad_logits = self._classify(features)
        grad_logits[row_indices, labels] -= 1
        grad_logits /= len(windows)

        # Max pooling propagates the gradient only to the patch with each filter's highest activation.
        grad_features = (grad_logits @ self.weights.T) * (features > 0)
        max_patches = patches[activations.argmax(axis=0), row_indices[:, None]]
        inputs = self.embedding[max_patches].reshape(*grad_features.shape, -1)
        grad_inputs = grad_features[:, :, None] * self.filters.T
        grad_embedding = np.zeros_like(self.embedding)
        np.add.at(
            grad_embedding, max_patches.ravel(), grad_inputs.reshape(-1, EMBEDDING_SIZE)
        )
        grad_filters = np.einsum("wfi,wf->if", inputs, grad_features)
        return ByteConvNet(
            grad_embedding,
            grad_filters,
            grad_features.sum(axis=0),
            features.T @ grad_logits,
            grad_logits.sum(axis=0),
        )

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        return sliding_window_view(windows.T, self.width, axis=0)

    def _responses(self, patches: np.ndarray) -> np.ndarray:
        inputs = self.embedding.take(patches, axis=0).reshape(-1, len(self.filters))
        return (inputs @ self.filters).reshape(*patches.shape[:2], -1)

    def _classify(self, features: np.ndarray) -> np.ndarray:
        logits = features @ self.weights + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def split_into_windows(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return padded windows covering every byte of the texts, and each window's source text index."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    window_counts = -(-np.diff(offsets) // WINDOW_SIZE)
    text_indices = np.repeat(np.arange(len(texts)), window_counts)
    starts = offsets[text_indices] + WINDOW_SIZE * run_positions(window_counts)

    span = WINDOW_SIZE + width - 1
    windows = sliding_window_view(
        np.pad(np.frombuffer(data, np.uint8), (0, span)), span
    )[starts]
    valid_mask = np.arange(span) < (offsets[text_indices + 1] - starts)[:, None]
    return np.where(valid_mask, windows, np.uint16(PADDING_ID)), text_indices


def fit(
    windows: np.ndarray,
    labels: np.ndarray,
    widths: Sequence[int],
    filters_per_width: int,
    steps: int,
) -> ByteConvNet:
    """Train with Adam on mini-batches drawn by class-balanced sampling, using a fixed seed."""
    rng = np.random.default_rng(0)
    taps = np.arange(max(widths) * EMBEDDING_SIZE)[:, None] // EMBEDDING_SIZE
    filter_mask = taps < np.repeat(widths, filters_per_width)
    class_counts = np.bincount(labels)
    initial_params = (
        rng.normal(0, 0.5, (PADDING_ID + 1, EMBEDDING_SIZE)),
        rng.normal(0, 1, filter_mask.shape)
        * filter_mask
        / np.sqrt(filter_mask.sum(axis=0)),
        np.zeros(filter_mask.shape[1]),
        rng.normal(0, 0.1, (filter_mask.shape[1], len(class_counts))),
        np.zeros(len(class_counts)),
    )
    network = ByteConvNet(*(param.astype(np.float32) for param in initial_params))

    sample_probs = 1 / (class_counts[labels] * len(class_counts))
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in network]
    for step, batch in enumerate(
        rng.choice(len(labels), (steps, TRAINING_BATCH_SIZE), p=sample_probs), 1
    ):
        gradients = network.gradients(windows[batch], labels[batch])
        gradients.filters[~filter_mask] = 0
        lr = LEARNING_RATE * (1 - (step - 1) / steps)
        for param, gradient, (exp_avg, exp_avg_sq) in zip(network, gradients, moments):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.01 * (gradient**2 - exp_avg_sq)
            param -= (
                lr
                * exp_avg
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-8)
            )
    return network
