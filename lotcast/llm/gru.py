"""A GRU language model over integer symbol IDs (Cho et al., 2014), small enough to train on every token.

The output is a class-factored softmax (Goodman, 2001): ``P(symbol) = P(class) * P(symbol | class)``, so each step
computes two small softmaxes instead of one over the full vocabulary. A class is a contiguous range of symbol IDs.

Sequences are processed in batches, one window of time steps at a time. Arrays have shape (step, feature, batch).
"""

import math
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from lotcast.llm.adam import Adam

# Marks the end of a document and serves as the first input of the next one.
EOS_ID = 0

BPTT_STEPS = 16
_MAX_BATCH_SIZE = 512
_MIN_UPDATES = 120


class Weights(NamedTuple):
    """Named views of a flat parameter vector. Gate rows are ordered: reset gate, update gate, candidate state."""

    embedding: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    gate_bias: np.ndarray
    to_class: np.ndarray
    class_bias: np.ndarray
    to_symbol: np.ndarray
    symbol_bias: np.ndarray


class Gru:
    """A GRU language model whose weights are all views of the flat ``parameters`` vector."""

    def __init__(
        self,
        class_bounds: Sequence[int],
        embedding_size: int,
        state_size: int,
        parameters=None,
    ):
        self.class_bounds = list(class_bounds)
        self.embedding_size = embedding_size
        self.state_size = state_size
        n_symbols = self.class_bounds[-1]
        n_classes = len(self.class_bounds) - 1
        gate_dim = 3 * state_size
        self._class_of = np.repeat(
            np.arange(n_classes, dtype=np.uint16), np.diff(self.class_bounds)
        )
        self._shapes = [
            *(
                (n_symbols, embedding_size),
                (gate_dim, embedding_size),
                (gate_dim, state_size),
                (gate_dim, 1),
            ),
            *(
                (n_classes, state_size),
                (n_classes, 1),
                (n_symbols, state_size),
                (n_symbols, 1),
            ),
        ]
        self._ends = np.cumsum(list(map(math.prod, self._shapes)))
        self.parameters = (
            np.zeros(self._ends[-1], np.float32) if parameters is None else parameters
        )

    @classmethod
    def untrained(
        cls,
        frequencies: np.ndarray,
        n_classes: int,
        embedding_size: int,
        state_size: int,
        seed: int,
    ) -> "Gru":
        """Initialize a model that predicts ``frequencies`` in any context. Frequent symbols get small classes."""
        cum_mass = np.sqrt(frequencies).cumsum()
        inner_bounds = (
            np.searchsorted(
                cum_mass, np.linspace(0, cum_mass[-1], n_classes, endpoint=False)[1:]
            )
            + 1
        )
        model = cls(
            np.unique([0, *inner_bounds, len(frequencies)]).tolist(),
            embedding_size,
            state_size,
        )
        weights = model.weights()
        rng = np.random.default_rng(seed)
        for matrix in (weights.embedding, weights.from_input, weights.from_state):
            matrix[:] = rng.normal(0, 0.5 / math.sqrt(matrix.shape[1]), matrix.shape)
        # Spread the update gate biases so that the units' initial timescales range from a few words to a few dozen.
        weights.gate_bias[state_size : 2 * state_size, 0] = np.linspace(
            0, 3, state_size
        )
        weights.class_bias[:, 0] = np.log(
            np.add.reduceat(frequencies, model.class_bounds[:-1]) / frequencies.sum()
        )
        weights.symbol_bias[:, 0] = np.log(frequencies / frequencies.sum())
        return model

    def with_parameters(self, parameters: np.ndarray) -> "Gru":
        """Return a model with the same architecture and the given parameters."""
        return Gru(self.class_bounds, self.embedding_size, self.state_size, parameters)

    def weights(self, vector: np.ndarray | None = None) -> Weights:
        """Return named views of ``parameters``, or of another vector of the same length."""
        parts = np.split(self.parameters if vector is None else vector, self._ends[:-1])
        return Weights(*map(np.reshape, parts, self._shapes))

    def trained_on(self, symbols: np.ndarray, start_lr: float, end_lr: float) -> "Gru":
        """Return a copy trained for one epoch on ``symbols``, a concatenation of whole documents.

        Uses truncated backpropagation through time: gradients stop at window boundaries, but the state carries over.
        """
        batch_size = int(
            np.clip(len(symbols) // (BPTT_STEPS * _MIN_UPDATES), 1, _MAX_BATCH_SIZE)
        )
        n_steps = math.ceil(len(symbols) / batch_size)
        inputs, targets = (
            np.resize(stream, (batch_size, n_steps)).T
            for stream in (np.roll(symbols, 1), symbols)
        )
        model = self.with_parameters(self.parameters.copy())
        optimizer = Adam(model.parameters)
        state = np.zeros((self.state_size, batch_size), np.float32)
        for start in range(0, n_steps, BPTT_STEPS):
            window = slice(start, start + BPTT_STEPS)
            grads, state = model.gradient(inputs[window], targets[window], state)
            optimizer.step(grads, start_lr + (end_lr - start_lr) * start / n_steps)
        return model

    def log_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each document's natural log probability. ``offsets`` are the document boundaries in ``symbols``."""
        weights = self.weights()
        lengths = np.diff(offsets)
        inputs = np.roll(symbols, 1)
        totals = np.zeros(len(lengths))
        longest_first = np.argsort(-lengths)
        for batch_start in range(0, len(lengths), _MAX_BATCH_SIZE):
            batch = longest_first[batch_start : batch_start + _MAX_BATCH_SIZE]
            start = 0
            state = np.zeros((self.state_size, len(batch)), self.parameters.dtype)
            while len(batch := batch[lengths[batch] > start]):
                window_size = min(
                    BPTT_STEPS * math.isqrt(_MAX_BATCH_SIZE // len(batch)),
                    lengths[batch[0]] - start,
                )
                steps = np.arange(start, start + window_size)[:, None]
                positions = offsets[batch] + np.minimum(steps, lengths[batch] - 1)
                states, _ = self._read(
                    weights, inputs[positions], state[:, : len(batch)]
                )
                log_probs, _ = self._predict(weights, states, symbols[positions])
                totals[batch] += log_probs.sum(
                    axis=0, dtype=float, where=steps < lengths[batch]
                )
                state, start = states[-1], start + window_size
        return totals

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of one window's negative log likelihood and the final hidden state."""
        flat_grads = np.zeros_like(self.parameters)
        size = self.state_size
        weights = self.weights()
        grads = self.weights(flat_grads)
        states, cache = self._read(weights, inputs, state)
        _, d_states = self._predict(weights, states, targets, grads)

        embedded = weights.embedding.take(inputs, axis=0)
        d_embedded = np.empty((self.embedding_size, *inputs.shape), flat_grads.dtype)
        d_gates, d_bias = np.zeros((2, 3 * size, inputs.shape[1]), flat_grads.dtype)
        d_state = np.zeros_like(state)
        for step in reversed(range(len(inputs))):
            state_mask, prev_state, reset, update, gated_state_proj, candidate = cache[
                step
            ]
            d_state += d_states[step]
            d_candidate = d_state * (1 - update)
            d_gates[2 * size :] = d_candidate * (1 - candidate * candidate)
            d_gates[size : 2 * size] = d_candidate * update * (prev_state - candidate)
            d_gates[:size] = d_gates[2 * size :] * gated_state_proj * (1 - reset)
            d_bias += d_gates
            grads.from_input[:] += d_gates @ embedded[step]
            d_embedded[:, step] = weights.from_input.T @ d_gates
            d_gates[2 * size :] *= reset
            grads.from_state[:] += d_gates @ prev_state.T
            d_state = (d_state * update + weights.from_state.T @ d_gates) * state_mask
        grads.gate_bias[:, 0] = d_bias.sum(axis=1)
        flat_inputs = inputs.ravel().astype(np.intp)
        for feature, d_feature in enumerate(d_embedded):
            grads.embedding[:, feature] = np.bincount(
                flat_inputs, d_feature.ravel(), len(weights.embedding)
            )
        return flat_grads, states[-1]

    def _read(
        self, weights: Weights, inputs: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, list[tuple]]:
        """Run the forward pass, returning each step's hidden state and the activations cached for backpropagation."""
        size, cache = self.state_size, []
        states = np.empty((len(inputs), *state.shape), state.dtype)
        embedded = weights.embedding.take(inputs, axis=0)
        state_masks = (inputs != EOS_ID).astype(state.dtype)
        for step, state_mask in enumerate(state_masks):
            prev_state = state * state_mask
            input_proj = weights.from_input @ embedded[step].T
            state_proj = weights.from_state @ prev_state
            input_proj += weights.gate_bias
            gates = 0.5 + 0.5 * np.tanh(
                0.5 * (input_proj[: 2 * size] + state_proj[: 2 * size])
            )
            reset, update = gates[:size], gates[size:]
            gated_state_proj = reset * state_proj[2 * size :]
            candidate = np.tanh(input_proj[2 * size :] + gated_state_proj)
            state = np.add(
                candidate, update * (prev_state - candidate), out=states[step]
            )
            cache.append(
                (state_mask, prev_state, reset, update, gated_state_proj, candidate)
            )
        return states, cache

    def _predict(
        self,
        weights: Weights,
        states: np.ndarray,
        targets: np.ndarray,
        grads: Weights | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return each target's log probability.

        If ``grads`` is given, also write the output layer gradients to it and return the hidden state gradients.
        """
        classes = self._class_of.take(targets.ravel())
        order = np.argsort(classes, kind="stable")
        classes = classes.take(order)
        symbols = targets.ravel().take(order)
        hidden = (
            states.transpose(0, 2, 1).reshape(-1, self.state_size).take(order, axis=0)
        )
        log_probs, d_logits = _softmax(
            weights.to_class @ hidden.T + weights.class_bias, classes
        )
        if grads:
            grads.to_class[:], grads.class_bias[:, 0] = d_logits @ hidden, d_logits.sum(
                axis=1
            )
            d_hidden = d_logits.T @ weights.to_class
        class_rows = pairwise(
            np.searchsorted(classes, np.arange(len(self.class_bounds))).tolist()
        )
        for (low, high), (start, end) in zip(
            pairwise(self.class_bounds), class_rows, strict=True
        ):
            if high - low > 1 and end > start:
                class_symbols = slice(low, high)
                rows = slice(start, end)
                logits = (
                    weights.to_symbol[class_symbols] @ hidden[rows].T
                    + weights.symbol_bias[class_symbols]
                )
                symbol_log_probs, d_logits = _softmax(logits, symbols[rows] - low)
                log_probs[rows] += symbol_log_probs
                if grads:
                    grads.to_symbol[class_symbols] = d_logits @ hidden[rows]
                    grads.symbol_bias[class_symbols, 0] = d_logits.sum(axis=1)
                    d_hidden[rows] += d_logits.T @ weights.to_symbol[class_symbols]
        inv_order = np.empty(targets.shape, np.intp)
        inv_order.ravel()[order] = np.arange(len(order))
        return log_probs.take(inv_order), (
            d_hidden.take(inv_order, axis=0).transpose(0, 2, 1) if grads else None
        )


def _softmax(logits: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each column's target log probability and the cross-entropy gradient, which overwrites ``logits``."""
    flat_indices = targets * np.intp(len(targets)) + np.arange(len(targets))
    logits -= logits.max(axis=0)
    target_logits = logits.take(flat_indices)
    sum_exp = np.exp(logits, out=logits).sum(axis=0)
    logits *= 1 / sum_exp
    logits.ravel()[flat_indices] -= 1
    return target_logits - np.log(sum_exp), logits
