"""A single-layer LSTM with a linear output layer, used by the Spark tasks in :mod:`airshed.models.sequence`.

Inputs have shape (time step, batch, channel). All weights are stored in one flat vector so that Spark can
average them. Internal arrays have shape (time step, channel, batch), which makes each gate one contiguous block.
Only the recurrent terms are computed step by step.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

# Decay rates of Adam's two moment estimates (Kingma and Ba, arXiv:1412.6980).
_MOMENTUM, _SQUARE_MOMENTUM = 0.9, 0.999


@dataclass(frozen=True)
class Lstm:
    """An LSTM architecture, defined by its input, hidden and output sizes."""

    inputs: int
    hidden: int
    outputs: int

    def initial_weights(self, seed: int) -> np.ndarray:
        """Initialize the gate weights to small random values and the output weights to zero."""
        fan_in = self.inputs + self.hidden + 1
        w_gates = np.random.default_rng(seed).normal(
            0, fan_in**-0.5, fan_in * 4 * self.hidden
        )
        return np.concatenate([w_gates, np.zeros((self.hidden + 1) * self.outputs)])

    def predict(self, weights: np.ndarray, inputs: np.ndarray) -> np.ndarray:
        """Return the outputs at every time step."""
        w_gates, w_out = self._unpack(weights)
        return self._unroll(w_gates, inputs)[0][1:, self.inputs :].mT @ w_out

    def gradient(
        self, weights: np.ndarray, inputs: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the mean squared error by backpropagation through time, ignoring NaN targets."""
        w_gates, w_out = self._unpack(weights)
        concat, gates, cells, tanh_cells = self._unroll(w_gates, inputs)
        states = concat[1:, self.inputs :].mT.reshape(-1, self.hidden + 1)
        errors = (states @ w_out).reshape(targets.shape)
        errors -= targets
        is_missing = np.isnan(errors)
        np.putmask(errors, is_missing, 0.0)
        d_states = w_out[:-1] @ errors.mT

        input_gate, forget_gate, output_gate, candidate = gates.swapaxes(0, 1)
        d_preact = np.empty_like(gates)
        np.multiply(candidate * input_gate, 1 - input_gate, out=d_preact[:, 0])
        np.multiply(cells[:-1] * forget_gate, 1 - forget_gate, out=d_preact[:, 1])
        np.multiply(tanh_cells * output_gate, 1 - output_gate, out=d_preact[:, 2])
        np.multiply(input_gate, 1 - candidate**2, out=d_preact[:, 3])
        dh_dc = output_gate * (1 - tanh_cells**2)
        w_recurrent = w_gates[self.inputs : -1]
        d_preact_flat = d_preact.reshape(len(inputs), 4 * self.hidden, -1)
        d_hidden, d_cell = np.zeros((2, *cells[0].shape))
        for step in reversed(range(len(inputs))):
            d_hidden += d_states[step]
            d_cell += d_hidden * dh_dc[step]
            d_output_preact = d_preact[step, 2] * d_hidden
            d_preact[step] *= d_cell
            d_preact[step, 2] = d_output_preact
            np.dot(w_recurrent, d_preact_flat[step], out=d_hidden)
            d_cell *= forget_gate[step]
        d_w_gates = (concat[:-1] @ d_preact_flat.mT).sum(axis=0)
        d_w_out = states.T @ errors.reshape(-1, self.outputs)
        n_targets = max(errors.size - np.count_nonzero(is_missing), 1)
        return np.concatenate([d_w_gates.ravel(), d_w_out.ravel()]) * (2 / n_targets)

    def train(
        self,
        weights: np.ndarray,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        learning_rate: float,
    ) -> tuple[np.ndarray, int]:
        """Take one Adam step per batch of inputs and targets. Returns the updated weights and the number of steps."""
        first_moment, second_moment, steps = 0.0, 0.0, 0
        for steps, (inputs, targets) in enumerate(batches, start=1):
            gradient = self.gradient(weights, inputs, targets)
            first_moment = _MOMENTUM * first_moment + (1 - _MOMENTUM) * gradient
            second_moment = (
                _SQUARE_MOMENTUM * second_moment + (1 - _SQUARE_MOMENTUM) * gradient**2
            )
            denominator = np.sqrt(second_moment / (1 - _SQUARE_MOMENTUM**steps)) + 1e-8
            weights = (
                weights
                - learning_rate * first_moment / (1 - _MOMENTUM**steps) / denominator
            )
        return weights, steps

    def _unpack(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        w_gates, w_out = np.split(weights, [-(self.hidden + 1) * self.outputs])
        return w_gates.reshape(-1, 4 * self.hidden), w_out.reshape(-1, self.outputs)

    def _unroll(
        self, w_gates: np.ndarray, inputs: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run the forward pass.

        Returns, per time step, the concatenated [input, hidden state, bias] vector, the four gate activations,
        the previous cell state and the tanh of the new cell state. The concatenated vectors and cell states have
        one extra entry, which holds the state after the final step.
        """
        steps, batch_size, _ = inputs.shape
        concat = np.zeros((steps + 1, len(w_gates), batch_size))
        cells = np.zeros((steps + 1, self.hidden, batch_size))
        concat[:-1, : self.inputs], concat[:, -1] = inputs.mT, 1.0
        gates = np.empty((steps, 4, self.hidden, batch_size))
        tanh_cells = np.empty((steps, self.hidden, batch_size))
        # sigmoid(x) = (1 + tanh(x / 2)) / 2, so a single tanh call covers all four gates.
        w_scaled = np.ascontiguousarray(
            (w_gates * np.repeat([0.5, 0.5, 0.5, 1.0], self.hidden)).T
        )
        input_gate, forget_gate, output_gate, candidate = gates.swapaxes(0, 1)
        for step, preact in enumerate(
            gates.reshape(steps, 4 * self.hidden, batch_size)
        ):
            sigmoid_gates = np.tanh(
                np.dot(w_scaled, concat[step], out=preact), out=preact
            )[: -self.hidden]
            sigmoid_gates += 1.0
            sigmoid_gates *= 0.5
            cell = np.multiply(forget_gate[step], cells[step], out=cells[step + 1])
            cell += input_gate[step] * candidate[step]
            np.multiply(
                output_gate[step],
                np.tanh(cell, out=tanh_cells[step]),
                out=concat[step + 1, self.inputs : -1],
            )
        return concat, gates, cells, tanh_cells
