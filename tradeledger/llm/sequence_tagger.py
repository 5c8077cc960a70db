"""A small character tagger in numpy: bidirectional LSTM with CRF transitions.

Two recurrent layers read a window of characters, one from each side. Together they
score the labels of every character, and a table of transitions scores which label
follows which. Training maximises the likelihood of the labelled windows; decoding
returns the best sequence of labels.

Arrays are time-major: ``codes`` and labels are (length, windows).
"""

from __future__ import annotations

import numpy as np

HIDDEN = 16
N_CODES = 130


def encode(text: str) -> np.ndarray:
    """Codes below ``N_CODES``: ASCII as it is, all other characters alike."""
    return np.minimum(np.frombuffer(text.encode("utf-32-le"), np.uint32), 128).astype(np.uint8)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class SequenceTagger:
    """Scores and decodes labels 0 to ``n_labels - 1``; label 0 is "nothing"."""

    def __init__(self, n_labels: int, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        rows = {"in0": N_CODES, "in1": N_CODES, "back0": HIDDEN, "back1": HIDDEN}
        self.w = {k: rng.normal(0, 0.2, (n, 4 * HIDDEN)).astype(np.float32) for k, n in rows.items()}
        for side in "01":  # remember by default
            self.w[f"in{side}"][:, HIDDEN:2 * HIDDEN] += 1
        self.w["out"] = rng.normal(0, 0.2, (2 * HIDDEN, n_labels)).astype(np.float32)
        self.w["bias"] = np.zeros(n_labels, np.float32)
        self.w["next"] = np.zeros((n_labels, n_labels), np.float32)

    def _read(self, codes: np.ndarray, side: str, steps: list | None = None) -> np.ndarray:
        """Hidden states of one layer; ``steps`` collects what training needs."""
        inputs, back, n = self.w[f"in{side}"], self.w[f"back{side}"], HIDDEN
        hidden = cell = np.zeros((codes.shape[1], n), np.float32)
        states = np.empty((*codes.shape, n), np.float32)
        for t in range(len(codes)):
            x = inputs[codes[t]] + hidden @ back
            gates, new = _sigmoid(x[:, :3 * n]), np.tanh(x[:, 3 * n:])
            before, cell = cell, gates[:, n:2 * n] * cell + gates[:, :n] * new
            squashed = np.tanh(cell)
            if steps is not None:
                steps.append((gates, new, before, squashed, hidden))
            hidden = states[t] = gates[:, 2 * n:] * squashed
        return states

    def _unread(self, codes: np.ndarray, side: str, steps: list, grad: np.ndarray, out: dict) -> None:
        """Add one layer's gradients to ``out``."""
        back, n = self.w[f"back{side}"], HIDDEN
        d_x = np.empty((*codes.shape, 4 * n), np.float32)
        d_hidden = d_cell = np.zeros(grad.shape[1:], np.float32)
        for t in range(len(codes) - 1, -1, -1):
            gates, new, before, squashed, _ = steps[t]
            write, keep, show = gates[:, :n], gates[:, n:2 * n], gates[:, 2 * n:]
            d_hidden = d_hidden + grad[t]
            d_cell = d_cell + d_hidden * show * (1 - squashed**2)
            d_gates = np.concatenate([d_cell * new, d_cell * before, d_hidden * squashed], 1) * gates * (1 - gates)
            d_x[t] = np.concatenate([d_gates, d_cell * write * (1 - new**2)], 1)
            d_hidden, d_cell = d_x[t] @ back.T, d_cell * keep
        before, d_x = np.concatenate([s[4] for s in steps]), d_x.reshape(-1, 4 * n)
        out[f"in{side}"] = (codes.reshape(1, -1) == np.arange(N_CODES)[:, None]).astype(np.float32) @ d_x
        out[f"back{side}"] = before.T @ d_x

    def _scores(self, codes: np.ndarray, steps: tuple = (None, None)) -> tuple[np.ndarray, np.ndarray]:
        states = np.concatenate([self._read(codes, "0", steps[0]), self._read(codes[::-1], "1", steps[1])[::-1]], 2)
        return states, states @ self.w["out"] + self.w["bias"]

    def gradients(self, codes: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood per character, and its gradients."""
        steps: tuple[list, list] = ([], [])
        states, scores = self._scores(codes, steps)
        n, chars, follow = len(codes), codes.size, np.exp(self.w["next"])
        top = scores.max(2, keepdims=True)
        local = np.exp(scores - top)
        # Forward and backward sums, scaled at every character.
        ahead, scale, behind = np.empty_like(local), np.empty((n, codes.shape[1], 1), np.float32), np.ones_like(local)
        for t in range(n):
            ahead[t] = local[t] * (ahead[t - 1] @ follow if t else 1)
            scale[t] = ahead[t].sum(1, keepdims=True)
            ahead[t] /= scale[t]
        for t in range(n - 2, -1, -1):
            behind[t] = (local[t + 1] * behind[t + 1]) @ follow.T / scale[t + 1]
        rows = np.arange(codes.shape[1])
        true = scores[np.arange(n)[:, None], rows, labels].sum() + self.w["next"][labels[:-1], labels[1:]].sum()
        loss = float((np.log(scale) + top).sum() - true) / chars
        d_scores = ahead * behind
        d_scores[np.arange(n)[:, None], rows, labels] -= 1
        d_next = np.einsum("tbi,tbj->ij", ahead[:-1], local[1:] * behind[1:] / scale[1:]) * follow
        np.subtract.at(d_next, (labels[:-1], labels[1:]), 1)
        grads = {"next": d_next, "bias": d_scores.sum((0, 1)), "out": np.einsum("tbi,tbj->ij", states, d_scores)}
        d_states = d_scores @ self.w["out"].T
        self._unread(codes, "0", steps[0], d_states[..., :HIDDEN], grads)
        self._unread(codes[::-1], "1", steps[1], d_states[::-1, :, HIDDEN:], grads)
        return loss, {k: g / chars for k, g in grads.items()}

    def fit(self, codes: np.ndarray, labels: np.ndarray, steps: int, batch: int = 64, rate: float = 0.02) -> float:
        """Train with Adam on random batches; returns the mean loss of the last tenth."""
        rng, losses = np.random.default_rng(1), []
        mean, square = ({k: np.zeros_like(v) for k, v in self.w.items()} for _ in range(2))
        for step in range(1, steps + 1):
            some = rng.integers(0, codes.shape[1], batch)
            loss, grads = self.gradients(codes[:, some], labels[:, some])
            losses.append(loss)
            pace = rate * (1 - (step - 1) / steps)
            for k, g in grads.items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                self.w[k] -= pace * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
        return float(np.mean(losses[-max(steps // 10, 1):]))

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The most likely labels of every window."""
        scores, follow = self._scores(codes)[1], self.w["next"]
        best, came = scores[0], np.empty(scores.shape, np.uint8)
        for t in range(1, len(codes)):
            paths = best[:, :, None] + follow
            came[t] = paths.argmax(1)
            best = paths.max(1) + scores[t]
        labels = np.empty(codes.shape, np.uint8)
        labels[-1] = best.argmax(1)
        rows = np.arange(codes.shape[1])
        for t in range(len(codes) - 1, 0, -1):
            labels[t - 1] = came[t, rows, labels[t]]
        return labels
