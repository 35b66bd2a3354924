"""A character tagger: a bidirectional LSTM under a linear-chain CRF, trained and run with numpy.

Characters map to a small alphabet. One LSTM reads a window forwards and one backwards; a linear
layer scores every tag at every character, and learned transitions join the scores to a best path.
"""

from __future__ import annotations

import numpy as np

ALPHABET = 98  # printable ASCII, other letters, other characters, padding
PADDING = ALPHABET - 1


def encode(text: str) -> np.ndarray:
    """Alphabet numbers of a text's characters."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.int64)
    return np.where((points >= 32) & (points < 127), points - 32, np.where(points >= 192, 95, 96))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class CharTagger:
    """Arrays are ordered (position, window, ...)."""

    def __init__(self, tags: int, hidden: int = 20, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.tags, self.hidden = tags, hidden
        normal = lambda *shape: (rng.standard_normal(shape) * 0.2).astype(np.float32)
        self.weights = {"out": normal(2 * hidden, tags), "bias": np.zeros(tags, np.float32), "move": np.zeros((tags, tags), np.float32)}
        for d in "fb":
            self.weights |= {f"in_{d}": normal(ALPHABET, 4 * hidden), f"state_{d}": normal(hidden, 4 * hidden)}
            self.weights[f"in_{d}"][:, hidden:2 * hidden] += 1  # remember by default

    def _read(self, x: np.ndarray, d: str) -> tuple[np.ndarray, list]:
        """Hidden states of one direction, and what the gradient needs."""
        n = self.hidden
        h, c = np.zeros((2, x.shape[1], n), np.float32)
        states, steps = np.empty((*x.shape, n), np.float32), []
        given = self.weights[f"in_{d}"][x]
        for t in range(len(x)) if d == "f" else reversed(range(len(x))):
            z = given[t] + h @ self.weights[f"state_{d}"]
            gates, new = _sigmoid(z[:, :3 * n]), np.tanh(z[:, 3 * n:])
            take, keep, show = gates[:, :n], gates[:, n:2 * n], gates[:, 2 * n:]
            before_h, before_c, c = h, c, keep * c + take * new
            seen = np.tanh(c)
            h = states[t] = show * seen
            steps.append((t, take, keep, show, new, seen, before_h, before_c))
        return states, steps

    def _scores(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, dict]:
        read = {d: self._read(x, d) for d in "fb"}
        states = np.concatenate([read["f"][0], read["b"][0]], axis=2)
        return states @ self.weights["out"] + self.weights["bias"], states, {d: r[1] for d, r in read.items()}

    def _gradient(self, x: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean negative log-likelihood of the tag sequences."""
        scores, states, steps = self._scores(x)
        move, last, (length, batch) = self.weights["move"], len(x) - 1, x.shape
        alpha, beta = np.empty_like(scores), np.zeros_like(scores)
        total = lambda a, axis: (m := a.max(axis=axis)) + np.log(np.exp(a - np.expand_dims(m, axis)).sum(axis=axis))
        alpha[0] = scores[0]
        for t in range(last):
            alpha[t + 1] = scores[t + 1] + total(alpha[t][:, :, None] + move, 1)
        for t in reversed(range(last)):
            beta[t] = total(move + (scores[t + 1] + beta[t + 1])[:, None, :], 2)
        whole = total(alpha[last], 1)
        d_scores = np.exp(alpha + beta - whole[None, :, None])
        pairs = np.exp(alpha[:-1, :, :, None] + move + (scores + beta)[1:, :, None, :] - whole[None, :, None, None]).sum(axis=(0, 1))
        np.subtract.at(pairs, (tags[:-1].ravel(), tags[1:].ravel()), 1)
        np.subtract.at(d_scores, (*np.indices(tags.shape), tags), 1)
        d_scores /= batch
        gradient = {"move": pairs / batch, "bias": d_scores.sum(axis=(0, 1)), "out": np.einsum("tbh,tbk->hk", states, d_scores)}
        d_states, n = d_scores @ self.weights["out"].T, self.hidden
        for k, d in enumerate("fb"):
            own, state = d_states[:, :, k * n:(k + 1) * n], self.weights[f"state_{d}"]
            d_h, d_c = np.zeros((2, batch, n), np.float32)
            d_state, d_z = np.zeros_like(state), np.empty((length, batch, 4 * n), np.float32)
            for t, take, keep, show, new, seen, before_h, before_c in reversed(steps[d]):
                d_h = d_h + own[t]
                d_c = d_c + d_h * show * (1 - seen**2)
                d_z[t] = np.concatenate([d_c * new * take * (1 - take), d_c * before_c * keep * (1 - keep), d_h * seen * show * (1 - show), d_c * take * (1 - new**2)], axis=1)
                d_state += before_h.T @ d_z[t]
                d_h, d_c = d_z[t] @ state.T, d_c * keep
            d_in = np.zeros_like(self.weights[f"in_{d}"])
            np.add.at(d_in, x.ravel(), d_z.reshape(-1, 4 * n))
            gradient |= {f"state_{d}": d_state, f"in_{d}": d_in}
        return gradient

    def fit(self, x: np.ndarray, tags: np.ndarray, epochs: int = 6, batch: int = 64, rate: float = 0.01, seed: int = 0) -> CharTagger:
        """Adam over shuffled batches of windows (position, window)."""
        rng, step = np.random.default_rng(seed), 0
        first, second = ({k: np.zeros_like(w) for k, w in self.weights.items()} for _ in range(2))
        for epoch in range(epochs):
            order = rng.permutation(x.shape[1])
            for i in range(0, len(order), batch):
                step += 1
                for k, g in self._gradient(x[:, order[i:i + batch]], tags[:, order[i:i + batch]]).items():
                    g = np.clip(g, -5, 5)
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.99 * second[k] + 0.01 * g * g
                    move = (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)
                    self.weights[k] = (self.weights[k] - rate * (1 - 0.8 * epoch / epochs) * move).astype(np.float32)
        return self

    def decode(self, x: np.ndarray) -> np.ndarray:
        """The best tag path of each window."""
        best, back = (scores := self._scores(x)[0])[0], []
        for t in range(1, len(x)):
            paths = best[:, :, None] + self.weights["move"]
            back.append(paths.argmax(axis=1))
            best = paths.max(axis=1) + scores[t]
        path = [best.argmax(axis=1)]
        for step in reversed(back):
            path.append(step[np.arange(len(path[-1])), path[-1]])
        return np.array(path[::-1])
