"""Mini-batch forward and backward passes for the dense and LSTM autoencoders."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from gatelens.models.arrays import Arrays

# Takes the loss gradient at a layer's output, records its weight gradients, and returns its input gradient.
# The first layer returns an empty array, since there is no earlier layer to backpropagate to.
Backward = Callable[[np.ndarray, Arrays], np.ndarray]


class ForwardPass(NamedTuple):
    """Network outputs for a batch. ``way_back`` is the gradient tape: each layer's backward function, in order."""

    embedding: np.ndarray
    reconstruction: np.ndarray
    way_back: list[Backward]

    def gradients(self, d_output: np.ndarray) -> Arrays:
        """Backpropagate the reconstruction gradient and return the gradient of every weight."""
        grads: Arrays = {}
        for backward in reversed(self.way_back):
            d_output = backward(d_output, grads)
        return grads


def _init_weights(random: np.random.Generator, **layers: tuple[int, int]) -> Arrays:
    """Initialise Glorot-uniform weights from each layer's ``(fan_in, fan_out)``. The last row is the bias."""
    weights = {}
    for name, (fan_in, fan_out) in layers.items():
        limit = np.sqrt(6 / (fan_in + fan_out))
        weights[name] = np.vstack(
            [random.uniform(-limit, limit, (fan_in, fan_out)), np.zeros(fan_out)]
        )
    return {name: values.astype(np.float32) for name, values in weights.items()}


def _dense(
    weights: Arrays,
    name: str,
    x: np.ndarray,
    tape: list[Backward],
    rectify: bool = False,
) -> np.ndarray:
    matrix = weights[name]
    x_flat = x.reshape(-1, x.shape[-1])
    y, is_first_layer = x_flat @ matrix[:-1], not tape
    y += matrix[-1]
    if rectify:
        np.maximum(y, 0, out=y)

    def backward(dy: np.ndarray, grads: Arrays) -> np.ndarray:
        dy = dy.reshape(y.shape) * (y > 0) if rectify else dy.reshape(y.shape)
        grads[name] = np.vstack([x_flat.T @ dy, dy.sum(axis=0)])
        return x[..., :0] if is_first_layer else (dy @ matrix[:-1].T).reshape(x.shape)

    tape.append(backward)
    return y.reshape(*x.shape[:-1], -1)


def _lstm(
    weights: Arrays, name: str, x: np.ndarray, tape: list[Backward]
) -> np.ndarray:
    """Run an LSTM over ``x``, shaped (batch, step, feature), and return the hidden state after each step.

    Each step is computed in place, on arrays with the batch as their last axis.
    """
    matrix, is_first_layer = weights[name], not tape
    batch, steps, width = x.shape
    units = matrix.shape[1] // 4
    # sigmoid(z) = (tanh(z / 2) + 1) / 2, so one tanh call covers all three gates and the candidate cell state.
    scaled_matrix = matrix.astype(np.result_type(matrix, x))
    scaled_matrix[:, : 3 * units] *= 0.5
    inputs = np.empty((steps + 1, width + units + 1, batch), scaled_matrix.dtype)
    inputs[:-1, :width], inputs[0, width:-1], inputs[:, -1] = x.transpose(1, 2, 0), 0, 1
    cell = np.zeros((units, batch), scaled_matrix.dtype)
    cache = []
    for step in range(steps):
        activations = (scaled_matrix.T @ inputs[step]).reshape(4, units, batch)
        input_gate, forget_gate, output_gate, candidate = np.tanh(
            activations, out=activations
        )
        activations[:3] *= 0.5
        activations[:3] += 0.5
        previous_cell, cell = cell, forget_gate * cell
        cell += input_gate * candidate
        tanh_cell = np.tanh(cell)
        np.multiply(output_gate, tanh_cell, out=inputs[step + 1, width:-1])
        cache.append((activations, previous_cell, tanh_cell))

    def backward(d_states: np.ndarray, grads: Arrays) -> np.ndarray:
        n_skipped = width if is_first_layer else 0
        grads[name], dx = np.zeros_like(matrix), np.empty(
            (steps, width - n_skipped, batch), x.dtype
        )
        dz, (d_hidden, d_cell) = np.empty((4, units, batch), inputs.dtype), np.zeros(
            (2, units, batch), inputs.dtype
        )
        for step in reversed(range(steps)):
            activations, previous_cell, tanh_cell = cache[step]
            input_gate, forget_gate, output_gate, candidate = activations
            d_hidden += d_states[:, step].T
            d_cell += d_hidden * output_gate * (1 - tanh_cell * tanh_cell)
            np.multiply(d_cell, candidate, out=dz[0])
            np.multiply(d_cell, previous_cell, out=dz[1])
            np.multiply(d_hidden, tanh_cell, out=dz[2])
            np.multiply(d_cell, input_gate, out=dz[3])
            dz[:3] *= activations[:3]
            dz[:3] *= 1 - activations[:3]
            dz[3] *= 1 - candidate * candidate
            d_cell *= forget_gate
            grads[name] += inputs[step] @ dz.reshape(-1, batch).T
            if step or not is_first_layer:
                d_inputs = matrix[:-1] @ dz.reshape(-1, batch)
                dx[step], d_hidden = d_inputs[n_skipped:-units], d_inputs[-units:]
        return dx.transpose(2, 0, 1)

    tape.append(backward)
    return np.stack([hidden.T for hidden in inputs[1:, width:-1]], axis=1)


def _last_step(states: np.ndarray, tape: list[Backward]) -> np.ndarray:
    def backward(d_last: np.ndarray, _: Arrays) -> np.ndarray:
        d_states = np.zeros_like(states, order="F")
        d_states[:, -1] = d_last
        return d_states

    tape.append(backward)
    return np.ascontiguousarray(states[:, -1])


class DenseNetwork:
    """Dense autoencoder over flattened windows, with a ReLU hidden layer on each side of the embedding."""

    HIDDEN_UNITS = 48

    @classmethod
    def initial(
        cls, steps: int, width: int, embedding: int, random: np.random.Generator
    ) -> Arrays:
        """Return randomly initialised weights."""
        io_dim, hidden = steps * width, cls.HIDDEN_UNITS
        return _init_weights(
            random,
            encoder=(io_dim, hidden),
            embed=(hidden, embedding),
            decoder=(embedding, hidden),
            out=(hidden, io_dim),
        )

    @staticmethod
    def encode(
        weights: Arrays, windows: np.ndarray, tape: list[Backward]
    ) -> np.ndarray:
        """Return the embeddings of a batch of flattened windows."""
        return _dense(
            weights,
            "embed",
            _dense(weights, "encoder", windows, tape, rectify=True),
            tape,
        )

    @classmethod
    def run(cls, weights: Arrays, windows: np.ndarray) -> ForwardPass:
        """Encode and decode a batch of flattened windows."""
        tape: list[Backward] = []
        embedding = cls.encode(weights, windows, tape)
        decoded = _dense(weights, "decoder", embedding, tape, rectify=True)
        return ForwardPass(embedding, _dense(weights, "out", decoded, tape), tape)


class RecurrentNetwork:
    """LSTM autoencoder. The decoder receives the encoder's embedding at every step and reconstructs the window."""

    HIDDEN_UNITS = 32

    @classmethod
    def initial(
        cls, steps: int, width: int, embedding: int, random: np.random.Generator
    ) -> Arrays:
        """Return randomly initialised weights, which are shared across all ``steps``."""
        hidden = cls.HIDDEN_UNITS
        return _init_weights(
            random,
            encoder=(width + hidden, 4 * hidden),
            embed=(hidden, embedding),
            decoder=(embedding + hidden, 4 * hidden),
            out=(hidden, width),
        )

    @staticmethod
    def encode(
        weights: Arrays, windows: np.ndarray, tape: list[Backward]
    ) -> np.ndarray:
        """Return the embeddings of a batch of flattened windows."""
        sequences = windows.reshape(len(windows), -1, weights["out"].shape[1])
        last_hidden = _last_step(_lstm(weights, "encoder", sequences, tape), tape)
        return _dense(weights, "embed", last_hidden, tape)

    @classmethod
    def run(cls, weights: Arrays, windows: np.ndarray) -> ForwardPass:
        """Encode and decode a batch of flattened windows."""
        tape: list[Backward] = []
        embedding = cls.encode(weights, windows, tape)
        steps = windows.shape[1] // weights["out"].shape[1]
        repeated = np.broadcast_to(
            np.asfortranarray(embedding)[:, None],
            (len(windows), steps, embedding.shape[1]),
        )
        tape.append(lambda d_repeated, _: np.ascontiguousarray(d_repeated.sum(axis=1)))
        reconstruction = _dense(
            weights, "out", _lstm(weights, "decoder", repeated, tape), tape
        )
        return ForwardPass(embedding, reconstruction.reshape(windows.shape), tape)
