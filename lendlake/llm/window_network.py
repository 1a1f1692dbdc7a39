"""A small neural network that predicts a masked word's class from its left and right context."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from lendlake.llm.arrays import lengths_to_run_ids

# Learning rate multiplier for embeddings, since each is updated by only a few examples per batch.
_EMBEDDING_STEP = 20


@dataclass(frozen=True)
class NetworkShape:
    """Dimensions of a network with a context window of `radius` words on each side."""

    symbols: int = 8192
    classes: int = 96
    radius: int = 2
    embedding: int = 16
    hidden: int = 32

    def layers(self) -> list[tuple[int, ...]]:
        """Return the shapes of the embeddings (with a padding row), weights and biases."""
        return [
            (self.symbols + 1, self.embedding),
            (2 * self.radius * self.embedding, self.hidden),
            (self.hidden,),
            (self.hidden, self.classes),
            (self.classes,),
        ]

    def windows(
        self,
        symbols: np.ndarray,
        lengths: np.ndarray,
        masked_indices: np.ndarray,
        batch_size: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of context windows and target symbols for the `masked_indices`."""
        positions = np.arange(len(symbols)) + self.radius * (
            lengths_to_run_ids(lengths) + 1
        )
        padded = np.full(len(symbols) + self.radius * (len(lengths) + 1), self.symbols)
        padded[positions] = symbols
        context_offsets = np.delete(
            np.arange(-self.radius, self.radius + 1), self.radius
        )
        for start in range(0, len(masked_indices), batch_size):
            centres = positions[masked_indices[start : start + batch_size]]
            yield padded[centres[:, None] + context_offsets], padded[centres]


class WindowNetwork:
    """Concatenated embeddings, a tanh layer and a softmax, as views of one parameter vector."""

    def __init__(self, shape: NetworkShape, parameters: np.ndarray) -> None:
        self.parameters = parameters.astype(np.float32)
        end_offsets = np.cumsum(
            [math.prod(layer_shape) for layer_shape in shape.layers()]
        )
        (
            self._embeddings,
            self._inner,
            self._inner_bias,
            self._outer,
            self._outer_bias,
        ) = (
            layer_params.reshape(layer_shape)
            for layer_params, layer_shape in zip(
                np.split(self.parameters, end_offsets), shape.layers()
            )
        )

    @classmethod
    def untrained(
        cls, shape: NetworkShape, class_counts: np.ndarray, seed: int
    ) -> WindowNetwork:
        """Initialise a network that predicts the class frequencies regardless of context."""
        rng = np.random.default_rng(seed)
        network = cls(shape, np.zeros(sum(map(math.prod, shape.layers()))))
        network._embeddings[:] = rng.normal(0, 0.3, network._embeddings.shape)
        network._inner[:] = rng.normal(
            0, len(network._inner) ** -0.5, network._inner.shape
        )
        network._outer_bias[:] = np.log(
            (class_counts + 1e-3) / (class_counts.sum() + 1)
        )
        return network

    def log_probabilities(
        self, contexts: np.ndarray, classes: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each target class given its context."""
        *_, logits = self._forward(contexts)
        target_logits = logits[classes, np.arange(len(classes))]
        return target_logits - np.log(np.exp(logits, out=logits).sum(axis=0))

    def learn(self, contexts: np.ndarray, classes: np.ndarray, rate: float) -> None:
        """Run one gradient descent step on the summed cross-entropy loss of a batch."""
        inputs, hidden, logits = self._forward(contexts)
        output_grad = np.exp(logits, out=logits)
        output_grad *= rate / output_grad.sum(axis=0)
        output_grad[classes, np.arange(len(classes))] -= rate
        hidden_grad = (output_grad.T @ self._outer.T) * (1 - hidden * hidden)
        input_grad = hidden_grad @ (_EMBEDDING_STEP * self._inner.T)

        self._outer -= (output_grad @ hidden).T
        self._outer_bias -= output_grad.sum(axis=1)
        self._inner -= inputs.T @ hidden_grad
        self._inner_bias -= hidden_grad.sum(axis=0)
        embedding_dim = self._embeddings.shape[1]
        flat_indices = contexts.reshape(-1, 1) * embedding_dim + np.arange(
            embedding_dim
        )
        np.subtract.at(
            self._embeddings.reshape(-1), flat_indices.ravel(), input_grad.ravel()
        )

    def _forward(
        self, contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the forward pass and return the inputs, hidden activations and logits.

        Logits have one column per context, since NumPy reduces long rows much faster.
        """
        inputs = self._embeddings.take(contexts, axis=0).reshape(len(contexts), -1)
        hidden = np.tanh(inputs @ self._inner + self._inner_bias)
        logits = self._outer.T @ hidden.T
        logits += self._outer_bias[:, None]
        logits -= logits.max(axis=0)
        return inputs, hidden, logits
