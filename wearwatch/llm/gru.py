"""A NumPy gated recurrent unit (GRU) network over symbols, with a class-factored softmax.

The input is a single symbol stream in which every document ends with ``END_SYMBOL``. Activation matrices have one
column per token, so many documents can be processed as a batch.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from wearwatch.llm.arrays import sizes_to_offsets, segment_positions, slice_by_size
from wearwatch.runtime.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

END_SYMBOL = 0

_MAX_LANES = 512
_UPDATES_PER_PASS = 256
_TOKENS_PER_SCORED_WINDOW = 8192


@dataclass(frozen=True)
class Architecture:
    """GRU hyperparameters.

    Symbol ``s`` is member ``s % members`` of class ``s // members``. Backpropagation is truncated to ``window`` tokens.
    """

    hidden: int = 16
    embedding: int = 8
    classes: int = 24
    members: int = 24
    window: int = 16
    learning_rate: float = 0.02

    @property
    def symbols(self) -> int:
        return self.classes * self.members


class _StepState(NamedTuple):
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    proposal: np.ndarray
    after: np.ndarray


class Network:
    """GRU weights, or their gradients, stored as named views into the single vector ``flat``."""

    def __init__(self, architecture: Architecture, flat: np.ndarray | None = None):
        hidden_size = architecture.hidden
        num_classes = architecture.classes
        class_size = architecture.members
        shapes = [
            (architecture.symbols, architecture.embedding),
            (3 * hidden_size, architecture.embedding),
            (3 * hidden_size, 1),
            (3 * hidden_size, hidden_size),
            (num_classes, hidden_size),
            (num_classes, 1),
            (num_classes, class_size, hidden_size),
            (num_classes, class_size, 1),
        ]
        offsets = sizes_to_offsets([math.prod(shape) for shape in shapes])
        self.architecture = architecture
        self.flat = np.zeros(offsets[-1], np.float32) if flat is None else flat
        (
            self.embeddings,
            self.input_weights,
            self.input_bias,
            self.recurrent_weights,
            self.class_weights,
            self.class_bias,
            self.member_weights,
            self.member_bias,
        ) = (
            self.flat[start:end].reshape(shape)
            for (start, end), shape in zip(pairwise(offsets), shapes, strict=True)
        )

    @classmethod
    def initial(
        cls, architecture: Architecture, frequencies: np.ndarray, seed: int
    ) -> Network:
        """Initialize a network that predicts the unigram distribution of ``frequencies``, which must be positive."""
        network = cls(architecture)
        rng = np.random.default_rng(seed)
        network.embeddings[:] = rng.normal(0, 0.5, network.embeddings.shape)
        for weights in (network.input_weights, network.recurrent_weights):
            weights[:] = rng.normal(0, weights.shape[1] ** -0.5, weights.shape)
        # Spread the update gate biases so that memory timescales range from a whole document to the last word.
        network.input_bias[: architecture.hidden, 0] = np.linspace(
            -3, 2, architecture.hidden
        )
        freq_by_class = frequencies.reshape(
            architecture.classes, architecture.members, 1
        )
        network.class_bias[:] = np.log(freq_by_class.sum(axis=1) / freq_by_class.sum())
        network.member_bias[:] = np.log(
            freq_by_class / freq_by_class.sum(axis=1, keepdims=True)
        )
        return network

    def train(self, stream: np.ndarray) -> None:
        """Train for one pass over a stream, using Adam and truncated backpropagation through time.

        The stream is reshaped into a batch of sequences (lanes), each carrying its hidden state across windows.
        """
        window = self.architecture.window
        batch_size = min(
            max(len(stream) // (window * _UPDATES_PER_PASS), 1), _MAX_LANES
        )
        num_steps = math.ceil(len(stream) / batch_size)
        inputs, targets = (
            np.resize(symbols, (batch_size, num_steps)).T
            for symbols in (np.roll(stream, 1), stream)
        )
        state = np.zeros((self.architecture.hidden, batch_size), self.flat.dtype)
        moment1 = np.zeros_like(self.flat)
        moment2 = np.zeros_like(self.flat)
        for update, start in enumerate(range(0, num_steps, window), 1):
            gradient, state = self.gradient(
                inputs[start : start + window], targets[start : start + window], state
            )
            moment1 += 0.1 * (gradient - moment1)
            moment2 += 0.01 * (gradient * gradient - moment2)
            learning_rate = self.architecture.learning_rate * (1 - start / num_steps)
            self.flat -= (
                learning_rate
                * moment1
                / (1 - 0.9**update)
                / (np.sqrt(moment2 / (1 - 0.99**update)) + 1e-6)
            )

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of the mean loss over a (steps, batch size) window, and the final hidden state."""
        hidden_size = self.architecture.hidden
        batch_size = inputs.shape[1]
        symbols = inputs.ravel()
        carry_masks = (inputs != END_SYMBOL).astype(self.flat.dtype)
        embedded = self.embeddings.take(symbols, axis=0)
        steps = []
        for step, mask in enumerate(carry_masks):
            steps.append(
                self._advance(
                    self._drive(embedded[step * batch_size : (step + 1) * batch_size]),
                    state * mask,
                )
            )
            state = steps[-1].after

        gradient = Network(self.architecture, np.zeros_like(self.flat))
        d_states = self._learn_outputs(
            np.hstack([step.after for step in steps]), targets.ravel(), gradient
        )
        d_embedded = np.empty(embedded.shape[::-1], self.flat.dtype)
        d_next = np.zeros_like(state)
        for index, (prev_state, gates, recurrent_term, candidate, _) in reversed(
            list(enumerate(steps))
        ):
            token_slice = slice(index * batch_size, (index + 1) * batch_size)
            d_hidden = d_states[:, token_slice] + d_next
            d_candidate = d_hidden * gates[:hidden_size]
            d_preact = d_candidate * (1 - candidate * candidate)
            d_proj = np.vstack(
                [
                    d_hidden * (candidate - prev_state),
                    d_preact * recurrent_term,
                    d_preact,
                ]
            )
            d_proj[: 2 * hidden_size] *= 2 * (gates - gates * gates)
            gradient.input_weights += d_proj @ embedded[token_slice]
            gradient.input_bias += d_proj.sum(axis=1, keepdims=True)
            d_embedded[:, token_slice] = self.input_weights.T @ d_proj
            d_proj[2 * hidden_size :] *= gates[hidden_size:]
            gradient.recurrent_weights += d_proj @ prev_state.T
            d_next = (
                d_hidden - d_candidate + self.recurrent_weights.T @ d_proj
            ) * carry_masks[index]
        for dimension, values in enumerate(d_embedded):
            gradient.embeddings[:, dimension] = np.bincount(
                symbols, values, self.architecture.symbols
            )
        return gradient.flat / inputs.size, state

    def log_likelihoods(self, stream: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each document's log-likelihood (base e), carrying the hidden state through the whole document."""
        inputs = np.roll(stream, 1)
        lengths = np.diff(offsets)
        totals = np.zeros(len(lengths))
        longest_first = np.argsort(-lengths, kind="stable")
        for batch in np.split(
            longest_first, range(_MAX_LANES, len(lengths), _MAX_LANES)
        ):
            active_counts = np.searchsorted(
                -lengths[batch], -np.arange(lengths[batch[0]])
            )
            state = np.zeros((self.architecture.hidden, len(batch)), self.flat.dtype)
            for window in slice_by_size(active_counts, _TOKENS_PER_SCORED_WINDOW):
                batch_sizes = active_counts[window]
                seq_idx = segment_positions(batch_sizes)
                positions = offsets[batch][seq_idx] + np.repeat(
                    np.arange(window.start, window.stop), batch_sizes
                )
                input_proj = self._drive(
                    self.embeddings.take(inputs[positions], axis=0)
                )
                states = []
                for start, end in pairwise(sizes_to_offsets(batch_sizes).tolist()):
                    state = self._advance(
                        input_proj[:, start:end], state[:, : end - start]
                    ).after
                    states.append(state)
                totals[batch] += np.bincount(
                    seq_idx,
                    self._log_chances(np.hstack(states), stream[positions]),
                    len(batch),
                )
        return totals

    def _drive(self, embedded: np.ndarray) -> np.ndarray:
        input_proj = self.input_weights @ embedded.T
        input_proj += self.input_bias
        return input_proj

    def _advance(self, input_proj: np.ndarray, state: np.ndarray) -> _StepState:
        """Run one GRU step. Projections are stacked in the order update gate, reset gate, candidate state."""
        hidden_size = self.architecture.hidden
        recurrent_proj = self.recurrent_weights @ state
        # 0.5 + 0.5 * tanh(x) equals sigmoid(2 * x).
        gates = 0.5 + 0.5 * np.tanh(
            input_proj[: 2 * hidden_size] + recurrent_proj[: 2 * hidden_size]
        )
        recurrent_term = recurrent_proj[2 * hidden_size :]
        candidate = np.tanh(
            input_proj[2 * hidden_size :] + gates[hidden_size:] * recurrent_term
        )
        return _StepState(
            state,
            gates,
            recurrent_term,
            candidate,
            state + gates[:hidden_size] * (candidate - state),
        )

    def _predict(
        self, states: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, list[slice]]:
        """Return class probabilities, within-class probabilities and per-class slices for sorted ``targets``."""
        class_offsets = (
            np.arange(self.architecture.classes + 1) * self.architecture.members
        )
        spans = [
            slice(start, end)
            for start, end in pairwise(np.searchsorted(targets, class_offsets).tolist())
        ]
        member_logits = np.empty(
            (self.architecture.members, len(targets)), states.dtype
        )
        for weights, bias, span in zip(
            self.member_weights, self.member_bias, spans, strict=True
        ):
            np.add(weights @ states[:, span], bias, out=member_logits[:, span])
        return (
            _softmax(self.class_weights @ states + self.class_bias),
            _softmax(member_logits),
            spans,
        )

    def _log_chances(self, states: np.ndarray, targets: np.ndarray) -> np.ndarray:
        order = np.argsort(targets, kind="stable")
        token_idx = np.arange(len(targets))
        class_probs, member_probs, _ = self._predict(
            states.take(order, axis=1), targets[order]
        )
        classes, members = np.divmod(targets[order], self.architecture.members)
        probs = np.empty(len(targets))
        probs[order] = (
            class_probs[classes, token_idx].astype(np.float64)
            * member_probs[members, token_idx]
        )
        return np.log(np.maximum(probs, np.finfo(np.float64).tiny))

    def _learn_outputs(
        self, states: np.ndarray, targets: np.ndarray, gradient: Network
    ) -> np.ndarray:
        """Write the output layer gradients into ``gradient`` and return the gradient with respect to ``states``."""
        order = np.argsort(targets, kind="stable")
        token_idx = np.arange(len(targets))
        states = states.take(order, axis=1)
        d_class_logits, d_member_logits, spans = self._predict(states, targets[order])
        classes, members = np.divmod(targets[order], self.architecture.members)
        d_class_logits[classes, token_idx] -= 1
        d_member_logits[members, token_idx] -= 1
        gradient.class_weights[:] = d_class_logits @ states.T
        gradient.class_bias[:] = d_class_logits.sum(axis=1, keepdims=True)
        d_states = self.class_weights.T @ d_class_logits
        for index, span in enumerate(spans):
            gradient.member_weights[index] = (
                d_member_logits[:, span] @ states[:, span].T
            )
            gradient.member_bias[index] = d_member_logits[:, span].sum(
                axis=1, keepdims=True
            )
            d_states[:, span] += self.member_weights[index].T @ d_member_logits[:, span]
        inverse_order = np.empty_like(order)
        inverse_order[order] = token_idx
        return d_states.take(inverse_order, axis=1)


def _softmax(logits: np.ndarray) -> np.ndarray:
    """Apply softmax to each column in place."""
    logits -= logits.max(axis=0)
    np.exp(logits, out=logits)
    logits *= 1 / logits.sum(axis=0)
    return logits
