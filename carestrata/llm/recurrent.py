"""A small gated recurrent unit (GRU) language model with a fixed vocabulary, trained and evaluated within one task.

The output layer is a class-factored softmax, as in Mikolov et al., "Extensions of Recurrent Neural Network Language
Model" (2011): one softmax predicts a class and a second predicts a token within it, which avoids scoring the whole
vocabulary. Tokens are called ``units`` in the API. Arrays hold one column per sequence.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from carestrata.llm.arrays import (
    lengths_to_offsets,
    get_parent_indices,
    slice_by_weight,
    concat_ranges,
    find_run_offsets,
)

# End-of-document token. It is also the input before a document's first token, with a zero hidden state.
EOS_ID = 0

_PREDICTIONS_AT_ONCE = 8192
_CHOICES_AT_ONCE = 1024
_DOCUMENTS_AT_ONCE = 512
# Exponentials of values up to this limit, and sums of many of them, don't overflow float32.
_MAX_SAFE_EXPONENT = 70


@dataclass(frozen=True)
class Shape:
    """A network's hidden size and the token ID boundaries of its output classes."""

    hidden: int
    class_edges: tuple[int, ...]

    @classmethod
    def binned(cls, hidden: int, frequencies: np.ndarray, num_classes: int) -> "Shape":
        """Bin tokens into classes of equal total square-root frequency, so frequent tokens get smaller classes."""
        sqrt_freqs = np.sqrt(frequencies)
        bins = (
            (np.cumsum(sqrt_freqs) - sqrt_freqs) / sqrt_freqs.sum() * num_classes
        ).astype(int)
        return cls(hidden, tuple(find_run_offsets(bins).tolist()))

    @property
    def units(self) -> int:
        return self.class_edges[-1]

    @property
    def matrices(self) -> list[tuple[int, ...]]:
        """The shapes of the weight matrices. The last column of each output layer is its bias."""
        gates = (3 * self.hidden, self.hidden)
        num_features = self.hidden + 1
        embedding = (self.units, self.hidden)
        gate_bias = (3 * self.hidden, 1)
        return [
            embedding,
            gates,
            gates,
            gate_bias,
            (len(self.class_edges) - 1, num_features),
            (self.units, num_features),
        ]

    @property
    def size(self) -> int:
        return sum(map(math.prod, self.matrices))


class Network:
    """A GRU whose matrices are named views into one flat array of weights or gradients."""

    def __init__(self, shape: Shape, weights: np.ndarray):
        self.shape, self.weights = shape, weights
        chunks = np.split(
            weights, np.cumsum([math.prod(dims) for dims in shape.matrices[:-1]])
        )
        (
            self.embedding,
            self.from_input,
            self.from_state,
            self.gate_bias,
            self.to_class,
            self.to_member,
        ) = (chunk.reshape(dims) for chunk, dims in zip(chunks, shape.matrices))

    @classmethod
    def untrained(
        cls, shape: Shape, frequencies: np.ndarray, seed: int = 0
    ) -> "Network":
        """Initialize a network that predicts the unigram distribution regardless of context."""
        network = cls(shape, np.zeros(shape.size, np.float32))
        rng = np.random.default_rng(seed)
        for matrix in (network.embedding, network.from_input, network.from_state):
            matrix[:] = rng.normal(0, shape.hidden**-0.5, matrix.shape)
        # Spread the update gate biases from nearly closed to open, so the state covers different time scales.
        network.gate_bias[: shape.hidden, 0] = np.linspace(-1.5, 1, shape.hidden)
        class_freqs = np.add.reduceat(frequencies, shape.class_edges[:-1])
        network.to_class[:, -1] = np.log(class_freqs / class_freqs.sum())
        network.to_member[:, -1] = np.log(
            frequencies / np.repeat(class_freqs, np.diff(shape.class_edges))
        )
        return network

    def log_likelihoods(self, units: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each document's natural log probability, carrying the hidden state through the whole document.

        Documents are batched by length, so the few very long ones share the cost of their many time steps.
        """
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        totals = np.zeros(len(lengths))
        for start in range(0, len(order), _DOCUMENTS_AT_ONCE):
            doc_indices = order[start : start + _DOCUMENTS_AT_ONCE]
            totals[doc_indices] = self._score_side_by_side(
                units, offsets[doc_indices], lengths[doc_indices]
            )
        return totals

    def empty_state(self, batch_size: int) -> np.ndarray:
        return np.zeros((self.shape.hidden, batch_size), self.weights.dtype)

    def backpropagate(
        self, window: np.ndarray, state: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the mean next-token loss, its gradient and the final state for a window with one row per time step.

        The gradient is truncated: it doesn't flow into the ``state`` carried over from the previous window.
        """
        hidden = self.shape.hidden
        gradient = Network(self.shape, np.zeros_like(self.weights))
        embedded = self._embed(window[:-1])
        state_masks = (window[:-1] != EOS_ID).astype(state.dtype)
        input_weights = np.hstack([self.from_input, self.gate_bias])
        steps = []
        states = []
        for inputs, state_mask in zip(embedded, state_masks):
            prev_state = state * state_mask
            state, *activations = self._step(input_weights @ inputs.T, prev_state)
            steps.append((inputs, state_mask, prev_state, *activations))
            states.append(state)
        log_probabilities, grad_outputs = self._read_out(
            np.hstack(states), window[1:].ravel(), gradient
        )

        grad_outputs = np.hsplit(grad_outputs, len(steps))
        grad_next = 0
        grad_embedded = []
        grad_preact = np.empty((3 * hidden, state.shape[1]), state.dtype)
        grad_input_weights = np.zeros_like(input_weights)
        grad_update, grad_reset, grad_candidate_preact = np.split(grad_preact, 3)
        for (
            inputs,
            state_mask,
            prev_state,
            gates,
            gated_state_proj,
            candidate,
            state_delta,
        ) in reversed(steps):
            grad_state = grad_outputs.pop() + grad_next
            grad_candidate = grad_state * gates[:hidden]
            grad_state -= grad_candidate
            np.multiply(
                grad_candidate, 1 - candidate * candidate, out=grad_candidate_preact
            )
            np.multiply(grad_state, state_delta, out=grad_update)
            grad_state_proj = grad_candidate_preact * gates[hidden:]
            np.multiply(
                grad_candidate_preact - grad_state_proj,
                gated_state_proj,
                out=grad_reset,
            )
            grad_preact[: 2 * hidden] *= 2
            grad_input_weights += grad_preact @ inputs
            grad_embedded.append(self.from_input.T @ grad_preact)
            grad_candidate_preact[:] = grad_state_proj
            gradient.from_state += grad_preact @ prev_state.T
            grad_next = self.from_state.T @ grad_preact
            grad_next += grad_state
            grad_next *= state_mask
        gradient.from_input[:], gradient.gate_bias[:] = np.hsplit(
            grad_input_weights, [hidden]
        )
        units = window[-2::-1].ravel().astype(np.intp)
        for feature, values in enumerate(np.hstack(grad_embedded)):
            gradient.embedding[:, feature] = np.bincount(
                units, values, self.shape.units
            )
        return (
            -float(log_probabilities.mean()),
            gradient.weights / len(log_probabilities),
            state,
        )

    def _score_side_by_side(
        self, units: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the log probabilities of documents sorted by descending length, shrinking the batch as they end."""
        batch_sizes = np.searchsorted(-lengths, -np.arange(lengths[0]))
        input_weights = np.hstack([self.from_input, self.gate_bias])
        state = self.empty_state(len(starts))
        totals = np.zeros(len(starts))
        for window in slice_by_weight(batch_sizes, _PREDICTIONS_AT_ONCE):
            step_offsets = lengths_to_offsets(batch_sizes[window])
            doc_indices = concat_ranges(0, batch_sizes[window])
            positions = window.start + get_parent_indices(step_offsets)
            token_indices = starts[doc_indices] + positions
            input_proj = (
                input_weights
                @ self._embed(
                    np.where(positions > 0, units[token_indices - 1], EOS_ID)
                ).T
            )
            states = []
            for start, stop in pairwise(step_offsets.tolist()):
                state = self._step(input_proj[:, start:stop], state[:, : stop - start])[
                    0
                ]
                states.append(state)
            log_probabilities, _ = self._read_out(
                np.concatenate(states, axis=1), units[token_indices]
            )
            totals += np.bincount(doc_indices, log_probabilities, len(starts))
        return totals

    def _embed(self, units: np.ndarray) -> np.ndarray:
        """Look up each token's embedding, with a constant 1 appended for the bias term."""
        return np.hstack([self.embedding, np.ones_like(self.embedding[:, :1])]).take(
            units, axis=0
        )

    def _step(
        self, input_proj: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run one GRU step and return the next state and the activations needed for the backward pass."""
        hidden = len(state)
        state_proj = self.from_state.dot(state)
        gates = state_proj[: 2 * hidden]
        gated_state_proj = state_proj[2 * hidden :]
        gates += input_proj[: 2 * hidden]
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        gated_state_proj *= gates[hidden:]
        candidate = gated_state_proj + input_proj[2 * hidden :]
        np.tanh(candidate, out=candidate)
        state_delta = candidate - state
        state_delta *= gates[:hidden]
        return state + state_delta, gates, gated_state_proj, candidate, state_delta

    def _read_out(
        self, states: np.ndarray, targets: np.ndarray, gradient: "Network | None" = None
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return target log probabilities. With ``gradient``, accumulate into it and also return state gradients."""
        order = np.argsort(targets, kind="stable")
        targets = targets[order].astype(np.intp)
        edges = self.shape.class_edges
        bounds = np.searchsorted(targets, edges)
        columns = np.arange(len(targets))
        features = np.ones((len(targets), len(states) + 1), states.dtype)
        features[:, :-1] = states.T
        features = features.take(order, axis=0)
        probabilities = np.ones(len(targets))
        grad_features = np.zeros_like(features) if gradient else None
        # Hidden states lie in [-1, 1], so the weights alone bound the logits.
        may_overflow = (
            np.abs(np.vstack([self.to_class, self.to_member])).sum(axis=1).max()
            > _MAX_SAFE_EXPONENT
        )

        def apply_softmax(
            weights: np.ndarray,
            grad_weights: np.ndarray,
            rows: slice,
            labels: np.ndarray,
        ) -> None:
            scores = weights @ features[rows].T
            if may_overflow:
                scores -= scores.max(axis=0)
            np.exp(scores, out=scores)
            totals = scores.sum(axis=0)
            flat_indices = labels * len(labels) + columns[: len(labels)]
            label_probabilities = scores.take(flat_indices) / totals
            probabilities[rows] *= label_probabilities
            if gradient:
                scores *= 1 / totals
                scores.ravel()[flat_indices] = label_probabilities - 1
                grad_weights += scores @ features[rows]
                grad_features[rows] += scores.T @ weights

        classes = get_parent_indices(bounds)
        for start in range(0, len(targets), _CHOICES_AT_ONCE):
            rows = slice(start, start + _CHOICES_AT_ONCE)
            apply_softmax(
                self.to_class, (gradient or self).to_class, rows, classes[rows]
            )
        for members, rows in zip(
            map(slice, edges, edges[1:]),
            map(slice, bounds.tolist(), bounds[1:].tolist()),
        ):
            if rows.start < rows.stop and members.start + 1 < members.stop:
                labels = targets[rows] - members.start
                apply_softmax(
                    self.to_member[members],
                    (gradient or self).to_member[members],
                    rows,
                    labels,
                )
        inverse_order = np.empty_like(order)
        inverse_order[order] = columns
        log_probabilities = np.log(
            np.maximum(probabilities[inverse_order], np.finfo(np.float64).tiny)
        )
        return log_probabilities, (
            grad_features.take(inverse_order, axis=0)[:, :-1].T.copy()
            if gradient
            else None
        )


class Trainer:
    """Truncated backpropagation through time with the Adam optimizer."""

    WINDOW = 16
    MAX_LANES = 512
    LEAST_UPDATES = 64

    def __init__(self, network: Network, learning_rate: float):
        self.network = network
        self.learning_rate = learning_rate
        self._mean, self._mean_square = np.zeros(
            (2, network.shape.size), network.weights.dtype
        )
        self._updates = 0

    def learn(self, units: np.ndarray) -> None:
        """Train for one pass over concatenated documents, split into a batch of equal-length sequences."""
        batch_size = int(
            np.clip(len(units) // (self.WINDOW * self.LEAST_UPDATES), 1, self.MAX_LANES)
        )
        seq_length = math.ceil(len(units) / batch_size)
        batch = units.take(
            np.arange(-1, seq_length)[:, None] + seq_length * np.arange(batch_size),
            mode="wrap",
        )
        state = self.network.empty_state(batch_size)
        for start in range(0, seq_length, self.WINDOW):
            _, gradient, state = self.network.backpropagate(
                batch[start : start + self.WINDOW + 1], state
            )
            self._update(gradient)

    def _update(self, gradient: np.ndarray) -> None:
        self._updates += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._mean_square += 0.01 * (gradient * gradient - self._mean_square)
        step_size = (
            self.learning_rate
            * math.sqrt(1 - 0.99**self._updates)
            / (1 - 0.9**self._updates)
        )
        self.network.weights -= (
            step_size * self._mean / (np.sqrt(self._mean_square) + 1e-4)
        )
