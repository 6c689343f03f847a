"""A small sequence tagger in numpy: character-level bidirectional LSTM with a CRF."""

from __future__ import annotations

import numpy as np

CHARACTERS = " \n.@+-_()%,:;/'\"#$&*!?|=<>[]{}~^`\\abcdefghijklmnopqrstuvwxyz"
#: Character classes: beyond ASCII, digit, capital, then each other character.
CLASSES = 3 + len(CHARACTERS) + 1
_CLASS = np.zeros(129, dtype=np.int64)
_CLASS[:128] = CLASSES - 1
_CLASS[48:58], _CLASS[65:91] = 1, 2
for _k, _c in enumerate(CHARACTERS):
    _CLASS[ord(_c)] = 3 + _k


def classes_of(text: str) -> np.ndarray:
    """The class of each character of a text."""
    return _CLASS[np.minimum(np.frombuffer(text.encode("utf-32-le"), dtype="<u4"), 128)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class Tagger:
    """Tags the characters of windows of equal length; arrays are (time, window, value)."""

    def __init__(self, tags: int, *, embedding: int = 12, hidden: int = 16, seed: int = 3):
        random, self.hidden = np.random.default_rng(seed), hidden
        draw = lambda *shape: (random.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.p = {"embed": draw(CLASSES, embedding) * 4, "out": draw(2 * hidden, tags), "out_bias": np.zeros(tags, np.float32)}
        self.p["turn"] = np.zeros((tags, tags), np.float32)
        for side in ("ahead", "back"):
            self.p |= {f"{side}_x": draw(embedding, 4 * hidden), f"{side}_h": draw(hidden, 4 * hidden)}
            self.p[f"{side}_bias"] = np.repeat([0, 1, 0, 0], hidden).astype(np.float32)

    def _lstm(self, x: np.ndarray, side: str) -> tuple[np.ndarray, list]:
        """Hidden states in time order, and what the backward pass needs."""
        n, steps = self.hidden, []
        h = c = np.zeros((x.shape[1], n), np.float32)
        ready, out = x @ self.p[f"{side}_x"] + self.p[f"{side}_bias"], np.empty((*x.shape[:2], n), np.float32)
        for t in range(len(x)) if side == "ahead" else range(len(x) - 1, -1, -1):
            z = ready[t] + h @ self.p[f"{side}_h"]
            gates, new = _sigmoid(z[:, : 3 * n]), np.tanh(z[:, 3 * n :])
            i, f, o = gates[:, :n], gates[:, n : 2 * n], gates[:, 2 * n :]
            before, c = (h, c), f * c + i * new
            squashed = np.tanh(c)
            h = out[t] = o * squashed
            steps.append((t, before, i, f, o, new, squashed))
        return out, steps

    def _lstm_gradients(self, x: np.ndarray, side: str, steps: list, d_out: np.ndarray, grads: dict) -> np.ndarray:
        d_z = np.empty((*x.shape[:2], 4 * self.hidden), np.float32)
        d_h = d_c = 0
        recurrent = np.zeros_like(self.p[f"{side}_h"])
        for t, (h, c), i, f, o, new, squashed in reversed(steps):
            d_h = d_out[t] + d_h
            d_c = d_c + d_h * o * (1 - squashed**2)
            parts = (d_c * new * i * (1 - i), d_c * c * f * (1 - f), d_h * squashed * o * (1 - o), d_c * i * (1 - new**2))
            d_z[t] = np.concatenate(parts, axis=1)
            recurrent += h.T @ d_z[t]
            d_h, d_c = d_z[t] @ self.p[f"{side}_h"].T, d_c * f
        flat = d_z.reshape(-1, d_z.shape[2])
        grads[f"{side}_h"], grads[f"{side}_bias"] = recurrent, flat.sum(axis=0)
        grads[f"{side}_x"] = x.reshape(-1, x.shape[2]).T @ flat
        return d_z @ self.p[f"{side}_x"].T

    def emissions(self, chars: np.ndarray) -> np.ndarray:
        """Scores of every tag for every character, before transitions."""
        x = self.p["embed"][chars]
        states = np.concatenate([self._lstm(x, "ahead")[0], self._lstm(x, "back")[0]], axis=2)
        return states @ self.p["out"] + self.p["out_bias"]

    def gradients(self, chars: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the tags, and its gradient for each parameter."""
        x, turn, grads, n = self.p["embed"][chars], self.p["turn"], {}, chars.shape[1]
        ahead, ahead_steps = self._lstm(x, "ahead")
        back, back_steps = self._lstm(x, "back")
        states = np.concatenate([ahead, back], axis=2)
        scores = states @ self.p["out"] + self.p["out_bias"]
        # CRF: the sums over all taggings up to and from each character.
        alpha, beta = np.empty_like(scores), np.zeros_like(scores)
        alpha[0] = scores[0]
        for t in range(1, len(scores)):
            alpha[t] = scores[t] + _log_sum(alpha[t - 1][:, :, None] + turn, 1)
        for t in range(len(scores) - 2, -1, -1):
            beta[t] = _log_sum((scores[t + 1] + beta[t + 1])[:, None, :] + turn, 2)
        total = _log_sum(alpha[-1], 1)
        d_scores = np.exp(alpha + beta - total[None, :, None])
        both = np.exp(alpha[:-1, :, :, None] + turn + (scores + beta)[1:, :, None, :] - total[None, :, None, None])
        grads["turn"] = both.sum(axis=(0, 1))
        np.subtract.at(grads["turn"], (tags[:-1], tags[1:]), 1)
        t, w = np.indices(tags.shape)
        right = scores[t, w, tags].sum() + turn[tags[:-1], tags[1:]].sum()
        d_scores[t, w, tags] -= 1
        grads["out_bias"] = d_scores.sum(axis=(0, 1))
        grads["out"] = states.reshape(-1, states.shape[2]).T @ d_scores.reshape(-1, d_scores.shape[2])
        d_states = d_scores @ self.p["out"].T
        d_x = self._lstm_gradients(x, "ahead", ahead_steps, d_states[:, :, : self.hidden], grads)
        d_x = d_x + self._lstm_gradients(x, "back", back_steps, d_states[:, :, self.hidden :], grads)
        grads["embed"] = np.zeros_like(self.p["embed"])
        np.add.at(grads["embed"], chars, d_x)
        return float(total.sum() - right) / n, {k: g / n for k, g in grads.items()}

    def train(self, chars: np.ndarray, tags: np.ndarray, *, epochs: int, batch: int = 64, rate: float = 0.02, seed: int = 5) -> float:
        """Fit to tagged windows with Adam; returns the mean loss of the last epoch."""
        random, step, losses = np.random.default_rng(seed), 0, [0.0]
        mean, square = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for epoch in range(epochs):
            order, losses = random.permutation(chars.shape[1]), []
            for at in range(0, len(order), batch):
                loss, grads = self.gradients(chars[:, order[at : at + batch]], tags[:, order[at : at + batch]])
                losses.append(loss)
                step += 1
                for k, g in grads.items():
                    g = np.clip(g, -5, 5)
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.01 * (g**2 - square[k])
                    size = rate * (1 - epoch / epochs) * mean[k] / (1 - 0.9**step)
                    self.p[k] = (self.p[k] - size / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
        return float(np.mean(losses)) if losses else 0.0

    def decode(self, chars: np.ndarray) -> np.ndarray:
        """The best tagging of each window (Viterbi)."""
        scores, turn = self.emissions(chars), self.p["turn"]
        came, best = np.empty(scores.shape, np.int8), scores[0]
        for t in range(1, len(scores)):
            reached = best[:, :, None] + turn
            came[t] = reached.argmax(axis=1)
            best = scores[t] + reached.max(axis=1)
        tags = np.empty(chars.shape, np.int64)
        tags[-1] = best.argmax(axis=1)
        for t in range(len(scores) - 1, 0, -1):
            tags[t - 1] = came[t][np.arange(chars.shape[1]), tags[t]]
        return tags
