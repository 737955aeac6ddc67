"""A convolutional network over byte windows, with multiple filter widths, max pooling, ReLU and softmax."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np

# This byte never occurs in valid UTF-8.
PADDING = 0xFF
WIDTHS = (2, 3, 4)
WINDOWS_PER_PASS = 512
LEARNING_RATE = 0.02
MOMENT_DECAYS = (0.9, 0.999)


@dataclass
class ByteConvNet:
    """Byte-level CNN. ``filters[offset, byte, filter]`` is a byte's weight at an offset, or 0 past the filter width."""

    filters: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def untrained(
        cls, n_classes: int, filters_per_width: int, rng: np.random.Generator
    ) -> ByteConvNet:
        widths = np.repeat(WIDTHS, filters_per_width)
        width_mask = np.arange(max(WIDTHS))[:, None, None] < widths
        filters = rng.normal(0, 0.1, (max(WIDTHS), 256, len(widths))) * width_mask
        params = (
            filters,
            rng.normal(0, 0.1, (len(widths), n_classes)),
            np.zeros(n_classes),
        )
        return cls(*(param.astype(np.float32) for param in params))

    def logits(self, windows: np.ndarray) -> np.ndarray:
        """Return the class logits for each byte window, processing small batches for CPU cache locality."""
        pairs = windows[:, :-1].astype(np.uint16) << 8 | windows[:, 1:]
        pooled = np.zeros((len(windows), len(self.weights)), np.float32)
        first_pair_table, second_pair_table = self._pair_responses
        for start in range(0, len(windows), WINDOWS_PER_PASS):
            columns = pairs[start : start + WINDOWS_PER_PASS].T.astype(
                np.intp, order="C"
            )
            running_max = pooled[start : start + WINDOWS_PER_PASS]
            for position in range(len(columns) - 2):
                activations = first_pair_table.take(columns[position], axis=0)
                activations += second_pair_table.take(columns[position + 2], axis=0)
                np.maximum(running_max, activations, out=running_max)
        return pooled @ self.weights + self.biases

    def train(
        self, batches: Iterable[tuple[np.ndarray, np.ndarray]], n_steps: int
    ) -> None:
        """Minimize cross-entropy on ``(windows, labels)`` batches using Adam with linear learning rate decay."""
        params = [self.filters, self.weights, self.biases]
        first_moments, second_moments = (
            [np.zeros_like(param) for param in params] for _ in MOMENT_DECAYS
        )
        beta1, beta2 = MOMENT_DECAYS
        for step, (windows, labels) in zip(range(1, n_steps + 1), batches):
            bias_correction = (1 - beta2**step) ** 0.5 / (1 - beta1**step)
            step_size = LEARNING_RATE * (1 - (step - 1) / n_steps) * bias_correction
            for param, grad, m, v in zip(
                params, self.gradients(windows, labels), first_moments, second_moments
            ):
                m += (1 - beta1) * (grad - m)
                v += (1 - beta2) * (grad**2 - v)
                param -= step_size * m / (np.sqrt(v) + 1e-6)
        vars(self).pop("_pair_responses", None)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute gradients of the mean cross-entropy. Each filter backpropagates only through its argmax position."""
        n_positions = windows.shape[1] - len(self.filters) + 1
        activations = sum(
            table[windows[:, offset : offset + n_positions]]
            for offset, table in enumerate(self.filters)
        )
        max_indices = activations.argmax(axis=1)
        pooled = activations.max(axis=1, initial=0)
        grad_logits = softmax(pooled @ self.weights + self.biases)
        grad_logits[np.arange(len(labels)), labels] -= 1
        grad_logits /= len(labels)
        grad_pooled = grad_logits @ self.weights.T * (pooled > 0)
        grad_filters = np.zeros_like(self.filters)
        for offset, table in enumerate(grad_filters):
            np.add.at(
                table,
                (
                    np.take_along_axis(windows, max_indices + offset, axis=1),
                    np.arange(table.shape[1]),
                ),
                grad_pooled,
            )
        return [
            grad_filters * self.filters.any(axis=1, keepdims=True),
            pooled.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]

    @cached_property
    def _pair_responses(self) -> np.ndarray:
        """Precompute summed weights per byte pair for the first two and last two filter offsets, halving lookups."""
        return (self.filters[0::2, :, None] + self.filters[1::2, None]).reshape(
            2, 256 * 256, -1
        )


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
