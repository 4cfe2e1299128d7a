"""A small byte-level convolutional network and its training loop, in NumPy.

Each chunk of a text passes through a convolution, global max pooling and a hidden layer. The hidden activations are
averaged over the text's chunks, and a logistic output unit converts them to a single probability.
"""

from dataclasses import dataclass, fields, replace
from functools import cached_property

import numpy as np

CHUNK_BYTES, FILTER_BYTES = 128, 4
FILTERS, HIDDEN = 24, 16

_POSITIONS = CHUNK_BYTES - FILTER_BYTES + 1
# Small enough for a batch's activations to fit in the CPU cache.
_CHUNKS_PER_BATCH = 1024
_BATCH_TEXTS, _BATCH_CHUNKS = 32, 4


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class Network:
    """The network parameters. Each filter has one weight per kernel position and byte value."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "Network":
        shapes = [(FILTER_BYTES, 256, FILTERS), (FILTERS, HIDDEN), HIDDEN, HIDDEN, 1]
        scales = [0.1, FILTERS**-0.5, 0.1, 0, 0]
        return cls(
            *(
                rng.normal(0, scale, shape).astype(np.float32)
                for shape, scale in zip(shapes, scales, strict=True)
            )
        )

    def weights(self) -> list[np.ndarray]:
        return [getattr(self, field.name) for field in fields(self)]

    def probabilities(self, chunks: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return one probability per text, given the concatenated chunks and each text's chunk count."""
        return _sigmoid(self.summaries(chunks, counts) @ self.output + self.output_bias)

    def summaries(self, chunks: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return one embedding per text: the hidden activations averaged over its chunks."""
        starts = range(0, len(chunks), _CHUNKS_PER_BATCH)
        hidden = np.concatenate(
            [
                self._hidden(self._maxima(chunks[i : i + _CHUNKS_PER_BATCH]))
                for i in starts
            ]
        )
        return (
            np.add.reduceat(hidden, np.cumsum(counts) - counts, dtype=np.float64)
            / counts[:, None]
        )

    def gradients(self, chunks: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return mean logistic loss gradients in :meth:`weights` order. All texts must have the same chunk count."""
        chunks_per_text = len(chunks) // len(labels)
        activations = sum(
            table.take(chunks.T[i : i + _POSITIONS], axis=0)
            for i, table in enumerate(self.filters)
        )
        pooled = activations.max(axis=0)
        hidden = self._hidden(pooled)
        embeddings = hidden.reshape(len(labels), chunks_per_text, HIDDEN).mean(axis=1)
        errors = (_sigmoid(embeddings @ self.output + self.output_bias) - labels) / len(
            labels
        )

        d_hidden = np.outer(
            np.repeat(errors / chunks_per_text, chunks_per_text), self.output
        ) * (hidden > 0)
        d_pooled = d_hidden @ self.hidden.T
        max_positions = (activations == pooled).argmax(axis=0)
        d_filters = np.zeros(self.filters.shape)
        for i, table in enumerate(d_filters):
            np.add.at(
                table,
                (
                    np.take_along_axis(chunks, max_positions + i, axis=1),
                    np.arange(FILTERS),
                ),
                d_pooled,
            )
        return [
            d_filters,
            pooled.T @ d_hidden,
            d_hidden.sum(axis=0),
            errors @ embeddings,
            errors.sum(keepdims=True),
        ]

    def _hidden(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled @ self.hidden + self.hidden_bias, 0)

    @cached_property
    def _pair_tables(self) -> list[np.ndarray]:
        """Precomputed activations of each half of the filters for every byte pair, which halves the lookups."""
        return [
            (self.filters[i][:, None] + self.filters[i + 1]).reshape(-1, FILTERS)
            for i in (0, 2)
        ]

    def _maxima(self, chunks: np.ndarray) -> np.ndarray:
        columns = np.ascontiguousarray(chunks.T).astype(np.intp)
        pairs = columns[:-1] * 256 + columns[1:]
        first_half, second_half = self._pair_tables
        pooled = np.full((len(chunks), FILTERS), -np.inf, first_half.dtype)
        for position in range(_POSITIONS):
            activations = first_half.take(pairs[position], axis=0)
            activations += second_half.take(pairs[position + 2], axis=0)
            np.maximum(pooled, activations, out=pooled)
        return pooled


def train(
    chunks: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    steps: int,
    seed: int = 0,
) -> Network:
    """Train all layers with Adam on class-balanced batches, then refit the output layer to the true class priors."""
    rng = np.random.default_rng(seed)
    network = Network.untrained(rng)
    if not len(labels):
        return network
    offsets = np.cumsum(counts) - counts
    class_indices = [np.flatnonzero(labels == label) for label in np.unique(labels)]
    moments = [
        (np.zeros_like(param), np.zeros_like(param)) for param in network.weights()
    ]
    for step in range(1, steps + 1):
        text_idx = np.concatenate(
            [
                rng.choice(idx, _BATCH_TEXTS // len(class_indices))
                for idx in class_indices
            ]
        )
        chunk_idx = offsets[text_idx, None] + rng.integers(
            counts[text_idx, None], size=(len(text_idx), _BATCH_CHUNKS)
        )
        gradients = network.gradients(chunks[chunk_idx.ravel()], labels[text_idx])
        learning_rate = 0.02 * (1 - step / (steps + 1))
        for param, gradient, (exp_avg, exp_avg_sq) in zip(
            network.weights(), gradients, moments, strict=True
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.01 * (gradient**2 - exp_avg_sq)
            param -= (
                learning_rate
                * exp_avg
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-6)
            )
    output = _fit_logistic(
        network.summaries(chunks, counts), labels, weights / weights.mean()
    )
    return replace(network, output=output[:-1], output_bias=output[-1:])


def _fit_logistic(
    inputs: np.ndarray, labels: np.ndarray, weights: np.ndarray, ridge: float = 1.0
) -> np.ndarray:
    """Fit a logistic regression with Newton's method and return the coefficients followed by the intercept."""
    inputs = np.column_stack([inputs, np.ones(len(inputs))])
    coefficients = np.zeros(inputs.shape[1])
    for _ in range(20):
        probs = _sigmoid(inputs @ coefficients)
        gradient = inputs.T @ (weights * (probs - labels)) + ridge * coefficients
        hessian = (
            inputs.T * (weights * probs * (1 - probs))
        ) @ inputs + ridge * np.eye(len(coefficients))
        coefficients -= np.linalg.solve(hessian, gradient)
    return coefficients
