"""A small byte-level CNN text classifier (Kim, 2014; Zhang, Zhao and LeCun, 2015).

The network consists of a byte embedding, convolutional filters of several widths, global max pooling and a softmax
output layer. Filters are stored as the columns of one matrix, with the narrower ones zero-padded, so convolving a
batch of windows takes a single matrix multiplication.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyward.llm.arrays import split_into_chunks

WINDOW_BYTES = 128
FILTER_WIDTHS = (2, 3, 4, 5)
FILTERS_PER_WIDTH = 12
EMBEDDING_DIM = 8
# UTF-8 never uses this byte.
PADDING_BYTE = 0xFF

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
# Windows overlap just enough for every filter to cover every position of a text.
_STRIDE = WINDOW_BYTES - _MAX_FILTER_WIDTH + 1
_FILTER_MASK = (
    np.arange(_MAX_FILTER_WIDTH * EMBEDDING_DIM)[:, None]
    < np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH) * EMBEDDING_DIM
)
_BATCH_SIZE = 64
_LEARNING_RATE = 0.02
_TRUNCATION_RATE = 0.3


class ByteNetwork(NamedTuple):
    """Weights of the byte-level CNN."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def classify(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each text's class probabilities as the length-weighted mean over its windows."""
        sizes = np.diff(offsets)
        text_indices, window_offsets = split_into_chunks(sizes, _STRIDE)
        starts = offsets[text_indices] + window_offsets
        remaining_bytes = sizes[text_indices] - window_offsets
        window_probs = np.empty((len(text_indices), len(self.output_bias)))
        padded = _pad_bytes(data)
        for batch_start in range(0, len(text_indices), _BATCH_SIZE):
            batch = slice(batch_start, batch_start + _BATCH_SIZE)
            _, feature_maps = self._convolve(
                _extract_windows(padded, starts[batch], remaining_bytes[batch])
            )
            window_probs[batch] = self._decide(feature_maps.max(axis=0))[1]
        weighted_sums = np.zeros((len(sizes), window_probs.shape[1]))
        np.add.at(
            weighted_sums,
            text_indices,
            window_probs * np.minimum(remaining_bytes, _STRIDE)[:, None],
        )
        return weighted_sums / np.maximum(sizes, 1)[:, None]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> ByteNetwork:
        """Compute gradients of the mean cross-entropy loss. Max pooling backpropagates only to each filter's argmax."""
        patches, feature_maps = self._convolve(windows)
        batch_indices = np.arange(len(windows))[:, None]
        max_positions = feature_maps.argmax(axis=0)
        hidden, logits_grad = self._decide(feature_maps.max(axis=0))
        logits_grad[batch_indices[:, 0], labels] -= 1
        logits_grad /= len(windows)
        pooled_grad = (logits_grad @ self.output.T) * (hidden > 0)
        filters_grad = (
            np.einsum("bfp,bf->pf", patches[max_positions, batch_indices], pooled_grad)
            * _FILTER_MASK
        )
        patch_bytes = windows[
            batch_indices[:, :, None],
            max_positions[:, :, None] + np.arange(_MAX_FILTER_WIDTH),
        ]
        embedding_grad = np.zeros_like(self.embedding)
        np.add.at(
            embedding_grad,
            patch_bytes,
            (pooled_grad[:, :, None] * self.filters.T).reshape(
                *patch_bytes.shape, EMBEDDING_DIM
            ),
        )
        return ByteNetwork(
            embedding_grad,
            filters_grad,
            pooled_grad.sum(axis=0),
            hidden.T @ logits_grad,
            logits_grad.sum(axis=0),
        )

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded input patches and the feature maps, both indexed by position and window."""
        embedded = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        patches = sliding_window_view(
            embedded, _MAX_FILTER_WIDTH * EMBEDDING_DIM, axis=1
        )[:, ::EMBEDDING_DIM].swapaxes(0, 1)
        feature_maps = (
            patches.reshape(-1, _MAX_FILTER_WIDTH * EMBEDDING_DIM) @ self.filters
        )
        return patches, feature_maps.reshape(_STRIDE, len(windows), -1)

    def _decide(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train_network(
    data: np.ndarray, offsets: np.ndarray, labels: np.ndarray, *, steps: int, seed: int
) -> ByteNetwork:
    """Train a network with Adam on randomly sampled text windows. ``labels`` are zero-based class indices.

    Some windows are truncated to match the short texts and partial final windows seen at inference time.
    """
    rng = np.random.default_rng(seed)
    network = _init_network(int(labels.max()) + 1, rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    sizes, padded = np.diff(offsets), _pad_bytes(data)
    for step in range(1, steps + 1):
        text_indices = rng.integers(len(sizes), size=_BATCH_SIZE)
        window_offsets = rng.integers(
            np.maximum(sizes[text_indices] - WINDOW_BYTES, 0) + 1
        )
        lengths = np.where(
            rng.random(_BATCH_SIZE) < _TRUNCATION_RATE,
            rng.integers(_MAX_FILTER_WIDTH, WINDOW_BYTES, _BATCH_SIZE),
            WINDOW_BYTES,
        )
        windows = _extract_windows(
            padded,
            offsets[text_indices] + window_offsets,
            np.minimum(sizes[text_indices] - window_offsets, lengths),
        )
        learning_rate = _LEARNING_RATE * (1 - (step - 1) / steps)
        for weights, grad, m, v in zip(
            network,
            network.gradients(windows, labels[text_indices]),
            first_moments,
            second_moments,
        ):
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            weights -= (
                learning_rate
                * m
                / (1 - 0.9**step)
                / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
            )
    return network


def _init_network(num_classes: int, rng: np.random.Generator) -> ByteNetwork:
    num_filters = _FILTER_MASK.shape[1]
    weights = (
        rng.normal(0, 0.5, (256, EMBEDDING_DIM)),
        rng.normal(0, 1, _FILTER_MASK.shape)
        * _FILTER_MASK
        / np.sqrt(_FILTER_MASK.sum(axis=0)),
        np.zeros(num_filters),
        rng.normal(0, num_filters**-0.5, (num_filters, num_classes)),
        np.zeros(num_classes),
    )
    return ByteNetwork(*(weight.astype(np.float32) for weight in weights))


def _pad_bytes(data: np.ndarray) -> np.ndarray:
    return np.pad(data, (0, WINDOW_BYTES), constant_values=PADDING_BYTE)


def _extract_windows(
    padded: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    windows = sliding_window_view(padded, WINDOW_BYTES)[starts]
    windows[np.arange(WINDOW_BYTES) >= lengths[:, None]] = PADDING_BYTE
    return windows
