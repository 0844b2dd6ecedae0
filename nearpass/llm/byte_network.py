"""A convolutional network that classifies fixed-length windows of bytes.

The layers are a byte embedding, convolutions of several widths, global max pooling and a softmax
output. See Kim, "Convolutional Neural Networks for Sentence Classification", 2014.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# This byte never occurs in valid UTF-8, so it is safe to use as padding.
PADDING = 0xFF

_ADAM_DECAYS = 0.9, 0.999
_MIN_EXAMPLE_LENGTH = 6


@dataclass(frozen=True)
class NetworkConfig:
    """Architecture and training hyperparameters. Filters are applied at ``positions`` offsets per window."""

    widths: tuple[int, ...] = (2, 3, 4)
    filters_per_width: int = 16
    embedding_size: int = 8
    positions: int = 128
    steps: int = 700
    batch_size: int = 48
    learning_rate: float = 0.02

    @property
    def window(self) -> int:
        """The window length in bytes, which fits the widest filter at the last position."""
        return self.positions + max(self.widths) - 1


@dataclass(frozen=True)
class ByteNetwork:
    """A byte-level CNN. ``filters`` has one column per filter, zero-padded beyond that filter's width."""

    shape: NetworkConfig
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def train(
        cls,
        windows: np.ndarray,
        labels: np.ndarray,
        n_classes: int,
        config: NetworkConfig,
    ) -> ByteNetwork:
        """Minimise cross-entropy with Adam, using class-balanced sampling and randomly truncating half the windows."""
        rng = np.random.default_rng(0)
        widths = np.repeat(config.widths, config.filters_per_width)
        filter_mask = (
            np.repeat(np.arange(widths.max()), config.embedding_size)[:, None] < widths
        )
        initial_weights = (
            rng.normal(0, 0.5, (256, config.embedding_size)),
            rng.normal(0, 0.2, filter_mask.shape) * filter_mask,
            np.zeros(len(widths)),
            rng.normal(0, 0.1, (len(widths), n_classes)),
            np.zeros(n_classes),
        )
        weights = [param.astype(np.float32) for param in initial_weights]
        network = cls(config, *weights)
        first_moments, second_moments = (
            [np.zeros_like(param) for param in weights] for _ in _ADAM_DECAYS
        )

        sample_weights = 1 / np.bincount(labels)[labels]
        batches = rng.choice(
            len(windows),
            (config.steps, config.batch_size),
            p=sample_weights / sample_weights.sum(),
        )
        for step, batch_idx in enumerate(batches, 1):
            lengths = _MIN_EXAMPLE_LENGTH * (config.window / _MIN_EXAMPLE_LENGTH) ** (
                2 * rng.random((len(batch_idx), 1))
            )
            inputs = np.where(
                np.arange(config.window) < lengths, windows[batch_idx], PADDING
            )
            gradients = network.gradients(inputs, labels[batch_idx])
            gradients[1] *= filter_mask
            learning_rate = config.learning_rate * (1 - (step - 1) / config.steps)
            for param, gradient, first_moment, second_moment in zip(
                weights, gradients, first_moments, second_moments
            ):
                first_moment += (1 - _ADAM_DECAYS[0]) * (gradient - first_moment)
                second_moment += (1 - _ADAM_DECAYS[1]) * (gradient**2 - second_moment)
                denominator = (
                    np.sqrt(second_moment / (1 - _ADAM_DECAYS[1] ** step)) + 1e-6
                )
                param -= (
                    learning_rate
                    * first_moment
                    / (1 - _ADAM_DECAYS[0] ** step)
                    / denominator
                )
        return network

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of class probabilities per window."""
        return self._classify(self._respond(windows)[1].max(axis=0))[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss, in the order of the weight fields."""
        embedded, feature_maps = self._respond(windows)
        max_idx = feature_maps.argmax(axis=0)[None]
        hidden, grad_logits = self._classify(
            np.take_along_axis(feature_maps, max_idx, 0)[0]
        )
        grad_logits[np.arange(len(labels)), labels] -= 1
        grad_logits /= len(labels)
        grad_pooled = grad_logits @ self.output.T * (hidden > 0)
        grad_maps = np.zeros_like(feature_maps)
        np.put_along_axis(grad_maps, max_idx, grad_pooled[None], 0)
        grad_maps = grad_maps.reshape(len(embedded), -1)

        grad_spans = (grad_maps @ self.filters.T).reshape(-1, self.shape.embedding_size)
        spans = self._spans(windows).ravel().astype(np.intp)
        grad_embedding = np.column_stack(
            [np.bincount(spans, column, 256) for column in grad_spans.T]
        )
        return [
            grad_embedding,
            embedded.T @ grad_maps,
            grad_pooled.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]

    def _spans(self, windows: np.ndarray) -> np.ndarray:
        """Return the bytes in the widest filter's receptive field, indexed by position and window."""
        return np.lib.stride_tricks.sliding_window_view(
            windows.T, max(self.shape.widths), axis=0
        )

    def _respond(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded spans and the feature maps, the latter indexed by position, window and filter."""
        embedded = self.embedding.take(
            self._spans(windows), axis=0, mode="wrap"
        ).reshape(-1, len(self.filters))
        return embedded, (embedded @ self.filters).reshape(
            self.shape.positions, len(windows), -1
        )

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)
