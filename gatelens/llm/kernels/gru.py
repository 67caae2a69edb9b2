"""A gated recurrent unit (GRU) language model with a class-factored softmax.

Symbols are partitioned by ID into equal-sized classes. The next symbol's probability is
P(class) * P(symbol | class), so each step needs two small softmaxes instead of one over the full
vocabulary. Symbol 0 (EOS) ends a document; as an input it starts the next one and resets the hidden state.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from gatelens.llm.kernels.arrays import lengths_to_offsets
from gatelens.llm.kernels.optimise import Adam

Weights = dict[str, np.ndarray]

EOS_SYMBOL = 0
_BATCH_SIZE = 256
_SCORING_STEPS = 32


def init_weights(
    counts: np.ndarray, class_size: int, embedding: int, hidden: int, seed: int
) -> Weights:
    """Initialise random weights, with output biases set from the unigram ``counts``, which must be positive."""
    rng = np.random.default_rng(seed)
    counts = counts.reshape(-1, class_size)
    weights = {
        "embedding": rng.normal(0, 0.1, (counts.size, embedding)),
        "from_input": rng.normal(0, embedding**-0.5, (3, embedding, hidden)),
        "from_state": rng.normal(0, 0.5 * hidden**-0.5, (3, hidden, hidden)),
        # Spread the update gate biases so that units cover both short- and long-term dependencies.
        "gate_bias": np.stack(
            [np.zeros(hidden), np.linspace(2, -3, hidden), np.zeros(hidden)]
        )[:, None],
        "to_class": rng.normal(0, 0.01, (len(counts), hidden)),
        "class_bias": np.log(counts.sum(axis=1, keepdims=True) / counts.sum()),
        "to_member": rng.normal(0, 0.01, (*counts.shape, hidden)),
        "member_bias": np.log(counts / counts.sum(axis=1, keepdims=True))[:, :, None],
    }
    return {name: value.astype(np.float32) for name, value in weights.items()}


def _sigmoid_of_negative(values: np.ndarray) -> np.ndarray:
    """Compute ``sigmoid(-values)`` in place."""
    np.exp(values, out=values)
    values += 1
    return np.divide(1, values, out=values)


class _StepActivations(NamedTuple):
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray


class _GRULayer:
    """GRU forward pass over a window of ``inputs`` with shape ``(time steps, batch size)``.

    Input and recurrent weights each stack three matrices: reset gate, update gate and candidate state.
    """

    def __init__(self, weights: Weights, inputs: np.ndarray, state: np.ndarray):
        self.weights, self.inputs = weights, inputs
        self.embedded = weights["embedding"].take(inputs.ravel(), axis=0)
        input_proj = self.embedded @ weights["from_input"]
        input_proj += weights["gate_bias"]
        input_proj = input_proj.reshape(3, *inputs.shape, -1)
        self.carried = {
            t: inputs[t, :, None] != EOS_SYMBOL
            for t in np.flatnonzero((inputs == EOS_SYMBOL).any(axis=1))
        }
        self.states = np.empty(input_proj.shape[1:], input_proj.dtype)
        self.steps = []
        with np.errstate(over="ignore"):
            for t in range(len(inputs)):
                prev_state = state * self.carried[t] if t in self.carried else state
                state_proj = prev_state @ weights["from_state"]
                gates = _sigmoid_of_negative(input_proj[:2, t] + state_proj[:2])
                # Compute tanh via exp, which is much faster.
                candidate = 1 - 2 * _sigmoid_of_negative(
                    2 * (input_proj[2, t] + gates[0] * state_proj[2])
                )
                state = np.add(
                    candidate, gates[1] * (prev_state - candidate), out=self.states[t]
                )
                self.steps.append(
                    _StepActivations(prev_state, gates, state_proj[2], candidate)
                )

    def gradients(self, grad_states: np.ndarray) -> Weights:
        """Backpropagate through time, truncating at the start of the window."""
        weights = self.weights
        grad_input_proj = np.empty((3, *self.states.shape), self.states.dtype)
        grad_recurrent_weights = np.zeros_like(weights["from_state"])
        transposed_weights = weights["from_state"].transpose(0, 2, 1).copy()
        grad_hidden = 0
        for t, step in reversed(list(enumerate(self.steps))):
            grad_hidden = grad_hidden + grad_states[t]
            grad_carry = grad_hidden * step.gates[1]
            grad_candidate = (grad_hidden - grad_carry) * (
                1 - step.candidate * step.candidate
            )
            grad_step = grad_input_proj[:, t]
            np.multiply(grad_candidate, step.recalled, out=grad_step[0])
            np.multiply(grad_hidden, step.before - step.candidate, out=grad_step[1])
            np.multiply(grad_candidate, step.gates[0], out=grad_step[2])
            grad_step[:2] *= step.gates * (step.gates - 1)
            grad_recurrent_weights += step.before.T @ grad_step
            grad_hidden = sum(grad_step @ transposed_weights, grad_carry)
            grad_step[2] = grad_candidate
            if t in self.carried:
                grad_hidden *= self.carried[t]
        grad_input_proj = grad_input_proj.reshape(3, self.inputs.size, -1)
        grad_embedded = sum(weights["from_input"] @ grad_input_proj.transpose(0, 2, 1))
        symbols = self.inputs.ravel().astype(np.intp)
        n_symbols = len(weights["embedding"])
        return {
            "embedding": np.stack(
                [np.bincount(symbols, row, n_symbols) for row in grad_embedded], axis=1
            ),
            "from_input": self.embedded.T @ grad_input_proj,
            "from_state": grad_recurrent_weights,
            "gate_bias": np.ones((1, self.inputs.size), grad_input_proj.dtype)
            @ grad_input_proj,
        }


class _Softmax:
    """Column-wise softmax that computes the log-probabilities of ``targets``. Overwrites ``logits``."""

    def __init__(self, logits: np.ndarray, targets: np.ndarray):
        self._picked = targets.astype(np.intp) * len(targets) + np.arange(len(targets))
        logits -= logits.max(axis=0)
        target_logits = logits.take(self._picked)
        self._odds = np.exp(logits, out=logits)
        self._totals = self._odds.sum(axis=0)
        self.log_probabilities = target_logits - np.log(self._totals)

    def gradient(self) -> np.ndarray:
        self._odds *= 1 / self._totals
        self._odds.ravel()[self._picked] -= 1
        return self._odds


class _OutputLayer:
    """Class-factored softmax for ``targets`` given ``states``. Computes member logits only for each target's class."""

    def __init__(self, weights: Weights, states: np.ndarray, targets: np.ndarray):
        n_classes, class_size, _ = weights["to_member"].shape
        self.weights = weights
        self.order = np.argsort(targets // class_size, kind="stable")
        self.states = states.take(self.order, axis=0)
        classes, members = np.divmod(targets[self.order], class_size)
        bounds = pairwise(
            lengths_to_offsets(np.bincount(classes, minlength=n_classes)).tolist()
        )
        self.parts = [
            (class_id, slice(start, end))
            for class_id, (start, end) in enumerate(bounds)
            if start < end
        ]
        logits = np.empty((class_size, len(targets)), states.dtype)
        for class_id, span in self.parts:
            np.add(
                weights["to_member"][class_id] @ self.states[span].T,
                weights["member_bias"][class_id],
                logits[:, span],
            )
        self.of_member = _Softmax(logits, members)
        self.of_class = _Softmax(
            weights["to_class"] @ self.states.T + weights["class_bias"], classes
        )

    def _unsorted(self, values: np.ndarray) -> np.ndarray:
        inverse_order = np.empty_like(self.order)
        inverse_order[self.order] = np.arange(len(inverse_order))
        return values.take(inverse_order, axis=0)

    def log_probabilities(self) -> np.ndarray:
        return self._unsorted(
            self.of_class.log_probabilities + self.of_member.log_probabilities
        )

    def gradients(self) -> tuple[Weights, np.ndarray]:
        grad_classes = self.of_class.gradient()
        grad_members = self.of_member.gradient()
        grads = {
            name: np.zeros_like(self.weights[name])
            for name in ("to_member", "member_bias")
        }
        ones = np.ones((len(self.states), 1), self.states.dtype)
        grad_states = grad_classes.T @ self.weights["to_class"]
        for class_id, span in self.parts:
            grads["to_member"][class_id] = grad_members[:, span] @ self.states[span]
            grads["member_bias"][class_id] = grad_members[:, span] @ ones[span]
            grad_states[span] += (
                grad_members[:, span].T @ self.weights["to_member"][class_id]
            )
        grads |= {
            "to_class": grad_classes @ self.states,
            "class_bias": grad_classes @ ones,
        }
        return grads, self._unsorted(grad_states)


def window_gradients(
    weights: Weights, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Return the gradients of a window's negative log-likelihood and the final hidden state."""
    layer = _GRULayer(weights, inputs, state)
    states = layer.states
    grads, grad_states = _OutputLayer(
        weights, states.reshape(inputs.size, -1), targets.ravel()
    ).gradients()
    return grads | layer.gradients(grad_states.reshape(states.shape)), states[-1]


def train(
    weights: Weights, stream: np.ndarray, window: int, rate: float, passes: int = 1
) -> Weights:
    """Train on concatenated documents using truncated backpropagation through time.

    The stream is split into a batch of contiguous sequences. The hidden state carries over between windows
    of ``window`` steps, but gradients do not. The learning rate decays linearly from ``rate`` to zero.
    """
    batch_size = int(np.clip(len(stream) // (window * _BATCH_SIZE), 1, _BATCH_SIZE))
    seq_len = -(-len(stream) // batch_size)
    # Pad the last sequence by wrapping around to the start of the stream.
    inputs, targets = (
        np.resize(seq, (batch_size, seq_len)).T.copy()
        for seq in (np.roll(stream, 1), stream)
    )
    starts = range(0, seq_len, window)
    optimiser = Adam(weights, rate, passes * len(starts))
    for _ in range(passes):
        state = np.zeros((batch_size, weights["from_state"].shape[1]), np.float32)
        for start in starts:
            steps = slice(start, start + window)
            grads, state = window_gradients(
                optimiser.weights, inputs[steps], targets[steps], state
            )
            optimiser.step(grads)
    return optimiser.weights


def _windows(lengths: np.ndarray, steps: int) -> Iterator[tuple[np.ndarray, int]]:
    """Yield each window's time steps and number of active documents. ``lengths`` must be in descending order."""
    start = 0
    while n_active := int((lengths > start).sum()):
        end = min(start + steps * max(1, _BATCH_SIZE // (4 * n_active)), lengths[0])
        yield np.arange(start, end)[:, None], n_active
        start = end


def log_likelihoods(
    weights: Weights,
    stream: np.ndarray,
    offsets: np.ndarray,
    steps: int = _SCORING_STEPS,
) -> np.ndarray:
    """Return each document's log-likelihood in nats, carrying the hidden state across windows."""
    lengths = np.diff(offsets)
    inputs = np.roll(stream, 1)
    totals = np.zeros(len(lengths))
    longest_first = np.argsort(-lengths, kind="stable")
    for batch_start in range(0, len(lengths), _BATCH_SIZE):
        doc_ids = longest_first[batch_start : batch_start + _BATCH_SIZE]
        state = np.zeros(
            (len(doc_ids), weights["from_state"].shape[1]), weights["from_state"].dtype
        )
        for time_steps, n_active in _windows(lengths[doc_ids], steps):
            doc_ids = doc_ids[:n_active]
            mask = time_steps < lengths[doc_ids]
            positions = np.minimum(offsets[doc_ids] + time_steps, len(stream) - 1)
            states = _GRULayer(weights, inputs[positions], state[:n_active]).states
            log_probs = np.zeros(mask.shape)
            log_probs[mask] = _OutputLayer(
                weights, states[mask], stream[positions[mask]]
            ).log_probabilities()
            totals[doc_ids] += log_probs.sum(axis=0)
            state = states[-1]
    return totals
