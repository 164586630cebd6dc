"""A bidirectional gated recurrent unit (GRU) network for per-byte classification.

Batches have shape (position, window). In each direction, with x the byte's embedding:

    z = gate(x_z + h U_z)    r = gate(x_r + h U_r)    n = softsign(x_n + r * (h U_n))
    h <- h + z * (n - h)

Here softsign(x) = x / (1 + |x|) and gate(x) = (1 + softsign(x)) / 2. These activations are shaped
like tanh and sigmoid but need only basic arithmetic, which NumPy runs fast on any processor.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

# Padding symbol for short windows. Its update gate is 0, so it leaves the hidden state unchanged.
PAD = 256

DIRECTIONS = (slice(None), slice(None, None, -1))


class BidirectionalGru(NamedTuple):
    inputs: np.ndarray  # shape: (direction, gate, symbol, unit)
    recurrent: np.ndarray  # shape: (direction, gate, unit, unit)
    outputs: np.ndarray  # shape: (direction, class, unit)
    bias: np.ndarray  # shape: (class, 1)

    @classmethod
    def random(
        cls, hidden_size: int, n_classes: int, rng: np.random.Generator
    ) -> BidirectionalGru:
        def sample_normal(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        inputs = sample_normal(0.5, 2, 3, PAD + 1, hidden_size)
        inputs[:, 0] -= 1
        inputs[:, 0, PAD] = -1e20
        recurrent = sample_normal(hidden_size**-0.5, 2, 3, hidden_size, hidden_size)
        return cls(
            inputs,
            recurrent,
            sample_normal(0.1, 2, n_classes, hidden_size),
            sample_normal(0, n_classes, 1),
        )

    def probabilities(self, symbols: np.ndarray) -> np.ndarray:
        """Return class probabilities of shape (position, class, window), with zeros at padding."""
        logits = self._bias_logits(symbols)
        for direction, order in enumerate(DIRECTIONS):
            for logit, (state, _, _) in zip(
                logits[order], self._steps(direction, symbols[order])
            ):
                logit += self.outputs[direction] @ state.T
        return _softmax(logits, symbols)

    def gradients(self, symbols: np.ndarray, labels: np.ndarray) -> BidirectionalGru:
        """Backpropagate the mean cross-entropy loss through time, given one label per window."""
        activations = [
            self._recorded(direction, symbols[order])
            for direction, order in enumerate(DIRECTIONS)
        ]
        logits = self._bias_logits(symbols)
        for direction, order in enumerate(DIRECTIONS):
            logits[order] += self.outputs[direction] @ activations[direction][
                0
            ].swapaxes(1, 2)
        grad_logits = _softmax(logits, symbols)
        grad_logits[:, labels, np.arange(len(labels))] -= symbols != PAD
        grad_logits /= np.count_nonzero(symbols != PAD)
        direction_grads = [
            self._backward(
                direction, symbols[order], grad_logits[order], *activations[direction]
            )
            for direction, order in enumerate(DIRECTIONS)
        ]
        return BidirectionalGru(
            *map(np.stack, zip(*direction_grads)), grad_logits.sum(axis=(0, 2))[:, None]
        )

    def _bias_logits(self, symbols: np.ndarray) -> np.ndarray:
        return np.tile(self.bias, (symbols.shape[0], 1, symbols.shape[1]))

    def _steps(
        self, direction: int, symbols: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the new hidden state, the gates z, r and n, and ``h U_n`` for each position.

        The next step overwrites these buffers, because allocating arrays of this size can cause
        page faults.
        """
        inputs = self.inputs[direction]
        recurrent = self.recurrent[direction]
        state = np.zeros((symbols.shape[1], recurrent.shape[-1]), recurrent.dtype)
        gates, hidden_proj = np.empty((2, 3, *state.shape), state.dtype)
        zr_gates = gates[:2]
        candidate = gates[2]
        scratch = hidden_proj[0]
        for row in symbols:
            inputs.take(row, axis=1, out=gates, mode="clip")
            np.matmul(state, recurrent, out=hidden_proj)
            zr_gates += hidden_proj[:2]
            _softsign(zr_gates, hidden_proj[:2])
            zr_gates += 1
            zr_gates *= 0.5
            candidate += np.multiply(gates[1], hidden_proj[2], out=scratch)
            _softsign(candidate, scratch)
            delta = np.subtract(candidate, state, out=scratch)
            delta *= gates[0]
            state += delta
            yield state, gates, hidden_proj[2]

    def _recorded(self, direction: int, symbols: np.ndarray) -> list[np.ndarray]:
        """Run the forward pass and stack each output of ``_steps`` over all positions."""
        steps = [
            [value.copy() for value in step] for step in self._steps(direction, symbols)
        ]
        return [np.stack(values) for values in zip(*steps)]

    def _backward(
        self,
        direction: int,
        symbols: np.ndarray,
        grad_logits: np.ndarray,
        states: np.ndarray,
        gates: np.ndarray,
        hidden_proj: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Compute the gradients of one direction's input, recurrent and output weights."""
        hidden_size = states.shape[-1]
        prev_states = np.concatenate((np.zeros_like(states[:1]), states[:-1]))
        grad_from_output = grad_logits.swapaxes(1, 2) @ self.outputs[direction]
        recurrent_transposed = self.recurrent[direction].swapaxes(1, 2).copy()
        grad_gates = np.empty_like(gates)
        grad_recurrent = np.zeros_like(recurrent_transposed)
        grad_state = np.zeros_like(states[0])
        for t in reversed(range(len(states))):
            z, r, n = gates[t]
            grad_state += grad_from_output[t]
            grad_gates[t, 2] = grad_state * z * np.square(1 - np.abs(n))
            grad_gates[t, 1] = grad_gates[t, 2] * hidden_proj[t] * _gate_derivative(r)
            grad_gates[t, 0] = grad_state * (n - prev_states[t]) * _gate_derivative(z)
            grad_hidden_proj = grad_gates[t].copy()
            grad_hidden_proj[2] *= r
            grad_recurrent += prev_states[t].T @ grad_hidden_proj
            grad_state = grad_state * (1 - z) + (
                grad_hidden_proj @ recurrent_transposed
            ).sum(axis=0)
        grad_inputs = np.zeros_like(self.inputs[direction])
        flat_indices = (
            symbols.astype(np.intp)[..., None] * hidden_size + np.arange(hidden_size)
        ).ravel()
        for gate in range(3):
            np.add.at(
                grad_inputs[gate].reshape(-1), flat_indices, grad_gates[:, gate].ravel()
            )
        return grad_inputs, grad_recurrent, (grad_logits @ states).sum(axis=0)


def train(
    network: BidirectionalGru,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    learning_rates: Iterable[float],
) -> None:
    """Train the network in place, with one Adam step per batch of symbols and labels."""
    first_moments = [np.zeros_like(weights) for weights in network]
    second_moments = [np.zeros_like(weights) for weights in network]
    for step, (learning_rate, batch) in enumerate(
        zip(learning_rates, batches), start=1
    ):
        step_size = learning_rate * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        for weights, grad, m, v in zip(
            network, network.gradients(*batch), first_moments, second_moments
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad * grad - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-8)


def _softsign(values: np.ndarray, scratch: np.ndarray) -> None:
    scale = np.abs(values, out=scratch)
    scale += 1
    values /= scale


def _gate_derivative(gate: np.ndarray) -> np.ndarray:
    return 2 * np.square(np.minimum(gate, 1 - gate))


def _softmax(logits: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits *= (symbols != PAD)[:, None] / logits.sum(axis=1, keepdims=True)
    return logits
