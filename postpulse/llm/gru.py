"""A small bidirectional gated recurrent network over bytes, in numpy.

One unit reads forwards, one backwards; at every position their states together
give the odds of each class. Bytes of many text pieces are processed side by
side. Training is backpropagation through time with Adam.
"""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    np.negative(x, out=x)
    np.exp(x, out=x)
    x += 1
    return np.reciprocal(x, out=x)


class ByteGRU:
    """Weights by name; the first axis is the direction (0 forwards, 1 backwards)."""

    def __init__(self, classes: int, hidden: int = 8, seed: int = 0):
        rng = np.random.default_rng(seed)
        normal = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
        self.hidden = hidden
        self.weights = {
            "bytes": normal(2, 3 * hidden, 256),  # update gate, reset gate, candidate
            "state": normal(2, 3 * hidden, hidden),
            "out": normal(2, classes, hidden),
            "bias": np.zeros((classes, 1), dtype=np.float32),
        }

    def _step(self, way: int, data: np.ndarray, state: np.ndarray) -> tuple:
        h, w = self.hidden, self.weights
        inputs = w["bytes"][way][:, data]
        recurrent = w["state"][way] @ state
        gates = _sigmoid(inputs[: 2 * h] + recurrent[: 2 * h])
        update, reset = gates[:h], gates[h:]
        candidate = np.tanh(inputs[2 * h :] + reset * recurrent[2 * h :])
        return candidate + update * (state - candidate), (update, reset, candidate, recurrent[2 * h :], state)

    def _run(self, data: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Class scores (position, class, piece) of data (position, piece)."""
        length, pieces = data.shape
        scores = np.empty((length, len(self.weights["bias"]), pieces), dtype=np.float32)
        scores[:] = self.weights["bias"]
        for way in (0, 1):
            state = np.zeros((self.hidden, pieces), dtype=np.float32)
            for at in range(length)[:: 1 - 2 * way]:
                state, used = self._step(way, data[at], state)
                scores[at] += self.weights["out"][way] @ state
                if keep is not None:
                    keep.append((way, at, state, used))
        return scores

    def probabilities(self, data: np.ndarray) -> np.ndarray:
        """The odds of each class at each position."""
        scores = self._run(data)
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def gradients(self, data: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean cross entropy over all positions, and its gradient for each weight."""
        h, w, kept = self.hidden, self.weights, []
        odds = self._run(data, kept)
        odds -= odds.max(axis=1, keepdims=True)
        np.exp(odds, out=odds)
        odds /= odds.sum(axis=1, keepdims=True)
        pieces = np.arange(data.shape[1])
        loss = float(-np.log(odds[:, labels, pieces] + 1e-9).mean())
        odds[:, labels, pieces] -= 1
        odds /= data.size
        grads = {name: np.zeros_like(value) for name, value in w.items()}
        grads["bias"] += odds.sum(axis=(0, 2))[:, None]
        inputs = np.zeros((2, *data.shape, 3 * h), dtype=np.float32)
        back = np.zeros((2, h, data.shape[1]), dtype=np.float32)
        for way, at, state, (update, reset, candidate, recurrent, before) in reversed(kept):
            grads["out"][way] += odds[at] @ state.T
            d_state = back[way] + w["out"][way].T @ odds[at]
            d_candidate = d_state * (1 - update) * (1 - candidate * candidate)
            d_update = d_state * (before - candidate) * update * (1 - update)
            d_reset = d_candidate * recurrent * reset * (1 - reset)
            d_recurrent = np.concatenate([d_update, d_reset, d_candidate * reset])
            grads["state"][way] += d_recurrent @ before.T
            back[way] = d_state * update + w["state"][way].T @ d_recurrent
            inputs[way, at] = np.concatenate([d_update, d_reset, d_candidate]).T
        order = np.argsort(data, axis=None, kind="stable")
        present, first = np.unique(data.ravel()[order], return_index=True)
        for way in (0, 1):
            by_byte = np.add.reduceat(inputs[way].reshape(-1, 3 * h)[order], first)
            grads["bytes"][way][:, present] = by_byte.T
        return loss, grads

    def train(self, data: np.ndarray, labels: np.ndarray, steps: int, batch: int = 256, rate: float = 0.02) -> float:
        """Fits the weights to labelled pieces (position, piece), classes in equal parts; returns the last loss."""
        rng = np.random.default_rng(1)
        by_class = [np.flatnonzero(labels == c) for c in np.unique(labels)]
        mean = {name: np.zeros_like(value) for name, value in self.weights.items()}
        square = {name: np.zeros_like(value) for name, value in self.weights.items()}
        loss = 0.0
        for step in range(1, steps + 1):
            chosen = np.concatenate([rng.choice(own, batch // len(by_class) + 1) for own in by_class])
            loss, grads = self.gradients(data[:, chosen], labels[chosen])
            for name, grad in grads.items():
                mean[name] += 0.1 * (grad - mean[name])
                square[name] += 0.01 * (grad * grad - square[name])
                scale = np.sqrt(square[name] / (1 - 0.99**step)) + 1e-7
                self.weights[name] -= rate * (1 - step / (steps + 1)) * mean[name] / (1 - 0.9**step) / scale
        return loss
