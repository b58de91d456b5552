"""A GRU language model with a class-factored softmax, in numpy.

Each class is a contiguous range of token IDs. A token's probability is factored as
P(class) * P(token | class), which takes two small softmaxes instead of a large one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from types import SimpleNamespace

import numpy as np

from wattledger.llm.arrays import PackedSequences

# Terminates every document. As an input it starts the next one, with a zero hidden state.
EOS_ID = 0

_SCORED_TOGETHER = 8192


@dataclass(frozen=True)
class Gru:
    """A GRU defined by a flat weight array, its ``hidden`` size and the token class boundaries."""

    flat: np.ndarray
    hidden: int
    class_bounds: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray, hidden: int, classes: int) -> Gru:
        """Initialise a model to the unigram distribution of ``counts``, which must be positive."""
        # Binning by equal square-root frequency mass keeps the classes of frequent tokens small.
        roots = np.sqrt(counts)
        bins = ((roots.cumsum() - roots) / roots.sum() * classes).astype(int)
        bounds = np.append(np.flatnonzero(np.diff(bins, prepend=-1)), len(counts))
        num_params = sum(
            np.prod(shape) for shape in _weight_shapes(hidden, bounds).values()
        )
        model = cls(np.zeros(num_params, np.float32), hidden, bounds)
        weights = model.named(model.flat)
        rng = np.random.default_rng(0)
        for matrix in (weights.embedding, weights.from_input, weights.from_state):
            matrix[:] = rng.standard_normal(matrix.shape) / np.sqrt(hidden)
        weights.gate_bias[0] = 1
        weights.class_bias[:, 0] = np.log(
            np.add.reduceat(counts, bounds[:-1]) / counts.sum()
        )
        weights.symbol_bias[:, 0] = np.log(counts / counts.sum())
        return model

    def named(self, flat: np.ndarray) -> SimpleNamespace:
        """Return named views into a flat array with the same layout as the weights."""
        shapes = _weight_shapes(self.hidden, self.class_bounds)
        parts = np.split(flat, np.cumsum([np.prod(shape) for shape in shapes.values()]))
        return SimpleNamespace(
            **{
                name: part.reshape(shape)
                for (name, shape), part in zip(shapes.items(), parts)
            }
        )

    def log_probabilities(self, tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each token in ``EOS_ID``-terminated documents.

        Documents are processed as one batch, window by window. Hidden states carry over between
        windows, so each token is conditioned on all preceding tokens in its document.
        """
        weights = self.named(self.flat)
        packing = PackedSequences.of(lengths)
        inputs = packing.pack(np.roll(tokens, 1))
        targets = packing.pack(tokens)
        gate_inputs = weights.embedding @ weights.from_input + weights.gate_bias
        state = np.zeros((len(lengths), self.hidden), np.float32)
        scores = np.empty(len(tokens), np.float32)
        window = []
        offset = 0
        for start, stop in zip(packing.bounds, packing.bounds[1:]):
            step_inputs = gate_inputs.take(inputs[start:stop], axis=1)
            state = _gru_step(step_inputs, state[: stop - start], weights.from_state)[0]
            window.append(state)
            if stop - offset >= _SCORED_TOGETHER or stop == len(tokens):
                states = np.concatenate(window)
                scores[offset:stop], _ = self._output(
                    weights, states, targets[offset:stop]
                )
                window, offset = [], stop
        return packing.unpack(scores)

    def window_gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the loss gradient and final hidden state for a (time, batch) window.

        Backpropagation is truncated at the window's initial ``state``.
        """
        weights, grads = self.named(self.flat), self.named(
            gradient := np.zeros_like(self.flat)
        )
        embedded = weights.embedding.take(inputs, axis=0)[:, None]
        gates = embedded @ weights.from_input
        gates += np.broadcast_to(weights.gate_bias, gates.shape[1:]).copy()
        h_prev, h_next, h_proj = np.empty(
            (3, *inputs.shape, self.hidden), self.flat.dtype
        )
        is_doc_start = inputs == EOS_ID
        for step in range(len(inputs)):
            h_prev[step] = state
            h_prev[step, is_doc_start[step]] = 0
            h_next[step], h_proj[step] = _gru_step(
                gates[step], h_prev[step], weights.from_state
            )
            state = h_next[step]

        states = h_next.reshape(-1, self.hidden)
        grad_states = self._output(weights, states, targets.ravel(), grads)[1].reshape(
            h_next.shape
        )
        recurrent_weights_t = weights.from_state.transpose(0, 2, 1).copy()
        grad_carry = np.zeros_like(state)
        for step in reversed(range(len(inputs))):
            # Overwrite each gate's activation in place with its pre-activation gradient.
            grad_h, (update, reset, candidate) = (
                grad_states[step] + grad_carry,
                gates[step],
            )
            grad_carry = grad_h * update
            grad_h -= grad_carry
            update *= grad_h * (h_prev[step] - candidate)
            candidate[:] = grad_h * (1 - candidate * candidate)
            grad_proj = candidate * reset
            reset[:] = grad_proj * h_proj[step] * (1 - reset)
            grad_recurrent = np.stack([update, reset, grad_proj])
            grads.from_state += h_prev[step].T @ grad_recurrent
            grad_carry += (grad_recurrent @ recurrent_weights_t).sum(axis=0)
            grad_carry[is_doc_start[step]] = 0

        grads.from_input += (embedded.swapaxes(2, 3) @ gates).sum(axis=0)
        grads.gate_bias += gates.sum(axis=0).sum(axis=1, keepdims=True)
        grad_embedded = (gates @ weights.from_input.transpose(0, 2, 1).copy()).sum(
            axis=1
        )
        flat_idx = inputs.reshape(-1, 1) * self.hidden + np.arange(self.hidden)
        np.add.at(grads.embedding.ravel(), flat_idx.ravel(), grad_embedded.ravel())
        return gradient, state

    def _output(
        self,
        weights: SimpleNamespace,
        states: np.ndarray,
        targets: np.ndarray,
        grads: SimpleNamespace | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return the targets' log probabilities and, if ``grads`` is given, the state gradients.

        Output layer gradients are accumulated into ``grads`` in place.
        """
        sizes = np.diff(self.class_bounds)
        classes = np.arange(len(sizes), dtype=np.int16).repeat(sizes)[targets]
        order = np.argsort(classes, kind="stable")
        states = states.take(order, axis=0)
        targets = targets[order]
        classes = classes[order]
        scores = np.zeros(len(targets), states.dtype)
        grad_states = np.zeros_like(states)
        for layer, outputs, rows, labels in self._softmaxes(targets, classes):
            matrix = getattr(weights, f"{layer}_weights")[outputs]
            logits = matrix @ states[rows].T
            logits += getattr(weights, f"{layer}_bias")[outputs]
            logits -= logits.max(axis=0)
            label_idx = labels.astype(np.int64) * len(labels) + np.arange(len(labels))
            scores[rows] += logits.take(label_idx)
            sum_exp = np.exp(logits, out=logits).sum(axis=0)
            scores[rows] -= np.log(sum_exp)
            if grads:
                logits *= 1 / sum_exp
                logits.ravel()[label_idx] -= 1
                getattr(grads, f"{layer}_weights")[outputs] += logits @ states[rows]
                getattr(grads, f"{layer}_bias")[outputs] += logits.sum(
                    axis=1, keepdims=True
                )
                grad_states[rows] += logits.T @ matrix
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return scores[inverse_order], (
            grad_states.take(inverse_order, axis=0) if grads else None
        )

    def _softmaxes(self, targets: np.ndarray, classes: np.ndarray) -> Iterator[tuple]:
        """Yield (layer, outputs, rows, labels) for each softmax. Rows must be sorted by class."""
        yield "class", slice(None), slice(None), classes
        bounds = self.class_bounds.tolist()
        rows = np.searchsorted(classes, np.arange(len(bounds))).tolist()
        for first, stop, start, end in zip(bounds, bounds[1:], rows, rows[1:]):
            if stop - first > 1 and end > start:
                yield "symbol", slice(first, stop), slice(start, end), targets[
                    start:end
                ] - first


class Trainer:
    """Trains a copy of a model with Adam and truncated backpropagation through time."""

    def __init__(
        self, model: Gru, learning_rate: float, window: int = 16, lanes: int = 384
    ):
        self.model = replace(model, flat=model.flat.copy())
        self._rate = learning_rate
        self._window = window
        self._lanes = lanes
        self._mean, self._square = np.zeros((2, len(model.flat)), np.float32)
        self._steps = 0

    def learn(self, tokens: np.ndarray) -> None:
        """Train for one pass over ``tokens``, carrying hidden states across batched windows."""
        batch_size = min(self._lanes, len(tokens) // (4 * self._window) + 1)
        shape = (batch_size, -(-len(tokens) // batch_size))
        inputs, targets = (
            np.resize(seq, shape).T.copy() for seq in (np.roll(tokens, 1), tokens)
        )
        state = np.zeros((batch_size, self.model.hidden), np.float32)
        for start in range(0, len(inputs), self._window):
            steps = slice(start, start + self._window)
            gradient, state = self.model.window_gradient(
                inputs[steps], targets[steps], state
            )
            self._descend(gradient)

    def _descend(self, gradient: np.ndarray) -> None:
        self._steps += 1
        # The epsilons keep unused weights' moment estimates from decaying into slow subnormals.
        self._mean += 0.1 * (gradient + 1e-20 - self._mean)
        self._square += 0.01 * (gradient * gradient + 1e-20 - self._square)
        step_size = self._rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        self.model.flat[:] -= step_size * self._mean / (np.sqrt(self._square) + 1e-3)


def _gru_step(
    gates: np.ndarray, state: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the next hidden state and the candidate's recurrent projection.

    The input projections in ``gates`` are overwritten in place with the activations.
    """
    h_proj = state @ weights
    sigmoid_gates = gates[:2]
    candidate = gates[2]
    sigmoid_gates += h_proj[:2]
    sigmoid_gates *= 0.5
    np.tanh(sigmoid_gates, out=sigmoid_gates)
    sigmoid_gates *= 0.5
    sigmoid_gates += 0.5
    candidate += sigmoid_gates[1] * h_proj[2]
    np.tanh(candidate, out=candidate)
    return candidate + sigmoid_gates[0] * (state - candidate), h_proj[2]


def _weight_shapes(hidden: int, class_bounds: np.ndarray) -> dict[str, tuple[int, ...]]:
    vocab_size = int(class_bounds[-1])
    num_classes = len(class_bounds) - 1
    return {
        "embedding": (vocab_size, hidden),
        "from_input": (3, hidden, hidden),
        "from_state": (3, hidden, hidden),
        "gate_bias": (3, 1, hidden),
        "class_weights": (num_classes, hidden),
        "class_bias": (num_classes, 1),
        "symbol_weights": (vocab_size, hidden),
        "symbol_bias": (vocab_size, 1),
    }
