"""A bidirectional gated recurrent unit (GRU) network that classifies each byte of a window.

Inputs are integer arrays of shape (seq_len, batch) holding byte values, or `PAD` past the end of
a text. The batch axis is always last, so each time step is vectorised across all windows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

PAD = 256

_DIRECTIONS = (slice(None), slice(None, None, -1))


class _StepCache(NamedTuple):
    """Forward-pass values from one time step, cached for backpropagation."""

    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    proposal: np.ndarray
    state: np.ndarray


class BidirectionalGru(NamedTuple):
    """GRU weights. Axis 0 is the direction; the 3H rows are update gate, reset gate and candidate."""

    inputs: np.ndarray  # (2, 3H, vocab_size)
    recurrent: np.ndarray  # (2, 3H, H)
    readout: np.ndarray  # (2, n_labels, H)
    bias: np.ndarray  # (n_labels, 1)

    @classmethod
    def random(
        cls, n_labels: int, hidden_size: int, rng: np.random.Generator
    ) -> BidirectionalGru:
        scale = hidden_size**-0.5
        w_input = rng.normal(0, 0.3, (2, 3 * hidden_size, PAD + 1))
        # Bias update gates towards the previous state so gradients propagate far early in training.
        w_input[:, :hidden_size] += 1
        w_recurrent = rng.normal(0, scale, (2, 3 * hidden_size, hidden_size))
        w_readout = rng.normal(0, scale, (2, n_labels, hidden_size))
        weights = (w_input, w_recurrent, w_readout, np.zeros((n_labels, 1)))
        return cls(*(array.astype(np.float32) for array in weights))

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return per-position label probabilities with shape (seq_len, n_labels, batch)."""
        return self._read_out(
            windows, (self._steps(direction, windows) for direction in (0, 1))
        )

    def loss_and_gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[float, BidirectionalGru]:
        """Return the mean per-byte cross-entropy and its gradients, given one label per window."""
        caches = [list(self._steps(direction, windows)) for direction in (0, 1)]
        d_logits = self._read_out(windows, caches)
        is_byte = windows != PAD
        loss_weights = (is_byte / is_byte.sum()).astype(d_logits.dtype)
        target_index = (slice(None), labels, np.arange(len(labels)))
        loss = -float((np.log(d_logits[target_index] + 1e-30) * loss_weights).sum())
        d_logits[target_index] -= 1
        d_logits *= loss_weights[:, None]

        gradients = [
            self._through_time(
                direction, windows[order], caches[direction], d_logits[order]
            )
            for direction, order in enumerate(_DIRECTIONS)
        ]
        return loss, BidirectionalGru(
            *map(np.stack, zip(*gradients)), d_logits.sum(axis=(0, 2))[:, None]
        )

    def _steps(self, direction: int, windows: np.ndarray) -> Iterator[_StepCache]:
        w_input = self.inputs[direction]
        w_recurrent = self.recurrent[direction]
        hidden_size = w_recurrent.shape[1]
        state = np.zeros((hidden_size, windows.shape[1]), w_input.dtype)
        for tokens in windows[_DIRECTIONS[direction]]:
            input_proj = w_input.take(tokens, axis=1, mode="clip")
            hidden_proj = w_recurrent @ state
            gates = input_proj[: 2 * hidden_size]
            candidate = input_proj[2 * hidden_size :]
            gates += hidden_proj[: 2 * hidden_size]
            _sigmoid_in_place(gates)
            candidate += gates[hidden_size:] * hidden_proj[2 * hidden_size :]
            np.tanh(candidate, out=candidate)
            prev_state, state = state, state - candidate
            state *= gates[:hidden_size]
            state += candidate
            yield _StepCache(
                prev_state, gates, hidden_proj[2 * hidden_size :], candidate, state
            )

    def _read_out(
        self, windows: np.ndarray, caches: Iterable[Iterable[_StepCache]]
    ) -> np.ndarray:
        scores = np.tile(self.bias, (len(windows), 1, windows.shape[1]))
        for w_readout, order, cache in zip(self.readout, _DIRECTIONS, caches):
            for position_scores, step in zip(scores[order], cache):
                position_scores += w_readout @ step.state
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def _through_time(
        self,
        direction: int,
        tokens: np.ndarray,
        cache: list[_StepCache],
        d_logits: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Backpropagate through time for one direction. Arguments must be in its time-step order."""
        w_recurrent = self.recurrent[direction]
        w_readout = self.readout[direction]
        hidden_size = w_recurrent.shape[1]
        d_w_recurrent = np.zeros_like(w_recurrent)
        d_w_readout = np.zeros_like(w_readout)
        d_input_proj = np.empty((3 * hidden_size, *tokens.shape), d_logits.dtype)
        d_state = np.zeros_like(cache[0].state)
        for position, step in reversed([*enumerate(cache)]):
            update = step.gates[:hidden_size]
            reset = step.gates[hidden_size:]
            d_w_readout += d_logits[position] @ step.state.T
            d_state += w_readout.T @ d_logits[position]
            d_candidate = d_state * (1 - update) * (1 - step.proposal**2)
            d_update = d_state * (step.before - step.proposal) * update * (1 - update)
            d_reset = d_candidate * step.recalled * reset * (1 - reset)
            d_input_proj[:, position] = np.concatenate([d_update, d_reset, d_candidate])
            d_hidden_proj = np.concatenate([d_update, d_reset, d_candidate * reset])
            d_w_recurrent += d_hidden_proj @ step.before.T
            d_state = d_state * update + w_recurrent.T @ d_hidden_proj
        flat_tokens = tokens.ravel()
        d_w_input = np.stack(
            [np.bincount(flat_tokens, row.ravel(), PAD + 1) for row in d_input_proj]
        )
        return d_w_input.astype(d_logits.dtype), d_w_recurrent, d_w_readout


def _sigmoid_in_place(values: np.ndarray) -> None:
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5


def train(
    model: BidirectionalGru,
    batches: Iterator[tuple[np.ndarray, np.ndarray]],
    steps: int,
    learning_rate: float = 0.03,
) -> None:
    """Train the model in place using Adam with gradient clipping and linear learning rate decay."""
    first_moments = [np.zeros_like(weights) for weights in model]
    second_moments = [np.zeros_like(weights) for weights in model]
    for step in range(1, steps + 1):
        _, gradients = model.loss_and_gradients(*next(batches))
        grad_norm = (
            sum(float(np.square(gradient).sum()) for gradient in gradients) ** 0.5
        )
        step_lr = learning_rate * (1 - 0.95 * step / steps)
        for weights, gradient, m, v in zip(
            model, gradients, first_moments, second_moments
        ):
            gradient /= max(grad_norm, 1.0)
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            weights -= (
                step_lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
            )
