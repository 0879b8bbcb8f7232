"""A character-level bidirectional LSTM with CRF transitions, in numpy.

``Tagger.fit`` learns from (character ids, tag ids) windows, ``Tagger.decode`` returns the
best tag sequence of each window. Both work on whole batches of equally long windows.
"""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _total(x: np.ndarray, axis: int) -> np.ndarray:
    """log(sum(exp(x))) along an axis."""
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def _read(ids: np.ndarray, p: dict, side: str, keep: bool = False):
    """Hidden states ``(time, batch, hidden)`` of one direction, and what its gradient needs."""
    steps, batch = ids.shape
    size = len(p[side + "h"])
    h = c = np.zeros((batch, size), p[side + "h"].dtype)
    states = np.empty((steps, batch, size), h.dtype)
    memory = []
    for t in range(steps):
        gates = p[side + "x"][ids[t]] + h @ p[side + "h"]
        gates[:, :3 * size] = _sigmoid(gates[:, :3 * size])
        gates[:, 3 * size:] = np.tanh(gates[:, 3 * size:])
        i, f, o, g = np.split(gates, 4, 1)
        before, c = c, f * c + i * g
        squashed = np.tanh(c)
        if keep:
            memory.append((i, f, o, g, before, squashed, h))
        states[t] = h = o * squashed
    return states, memory


def _read_gradient(pull: np.ndarray, ids: np.ndarray, memory: list, p: dict, side: str) -> dict:
    inputs, hidden = np.zeros_like(p[side + "x"]), np.zeros_like(p[side + "h"])
    dh = dc = np.zeros_like(pull[0])
    for t in reversed(range(len(ids))):
        i, f, o, g, before, squashed, h = memory[t]
        dh = dh + pull[t]
        dc = dc + dh * o * (1 - squashed**2)
        gates = np.hstack([dc * g * i * (1 - i), dc * before * f * (1 - f),
                           dh * squashed * o * (1 - o), dc * i * (1 - g**2)])
        np.add.at(inputs, ids[t], gates)
        hidden += h.T @ gates
        dh, dc = gates @ p[side + "h"].T, dc * f
    return {side + "x": inputs, side + "h": hidden}


class Tagger:
    def __init__(self, symbols: int, tags: int, hidden: int = 16, seed: int = 7, dtype=np.float32):
        draw = np.random.default_rng(seed)
        shapes = {"fx": (symbols, 4 * hidden), "fh": (hidden, 4 * hidden),
                  "bx": (symbols, 4 * hidden), "bh": (hidden, 4 * hidden),
                  "out": (2 * hidden, tags), "bias": (tags,), "next": (tags, tags)}
        self.p = {k: (draw.standard_normal(s) * 0.2).astype(dtype) for k, s in shapes.items()}

    def _scores(self, ids: np.ndarray, keep: bool = False):
        ahead, m1 = _read(ids, self.p, "f", keep)
        back, m2 = _read(ids[::-1], self.p, "b", keep)
        states = np.concatenate([ahead, back[::-1]], 2)
        return states @ self.p["out"] + self.p["bias"], states, m1, m2

    def gradient(self, ids: np.ndarray, tags: np.ndarray) -> tuple[float, dict]:
        """Mean negative log likelihood of ``(time, batch)`` tags, and its gradient."""
        scores, states, m1, m2 = self._scores(ids, True)
        steps, batch, kinds = scores.shape
        follow, each = self.p["next"], np.arange(batch)
        ahead, back = scores.copy(), np.zeros_like(scores)
        for t in range(1, steps):
            ahead[t] += _total(ahead[t - 1][:, :, None] + follow, 1)
        for t in reversed(range(steps - 1)):
            back[t] = _total(follow + (scores[t + 1] + back[t + 1])[:, None, :], 2)
        whole = _total(ahead[-1], 1)
        pull = np.exp(ahead + back - whole[:, None])
        loss = whole.sum()
        turns = np.zeros_like(follow)
        for t in range(steps):
            loss -= scores[t, each, tags[t]].sum()
            pull[t, each, tags[t]] -= 1
            if t:
                loss -= follow[tags[t - 1], tags[t]].sum()
                pair = (ahead[t - 1][:, :, None] + follow + (scores[t] + back[t])[:, None, :]
                        - whole[:, None, None])
                turns += np.exp(pair).sum(0)
                np.subtract.at(turns, (tags[t - 1], tags[t]), 1)
        reach = pull @ self.p["out"].T
        half = reach.shape[2] // 2
        out = {"out": np.einsum("tbh,tbk->hk", states, pull), "bias": pull.sum((0, 1)), "next": turns}
        out |= _read_gradient(reach[:, :, :half], ids, m1, self.p, "f")
        out |= _read_gradient(reach[::-1, :, half:], ids[::-1], m2, self.p, "b")
        return float(loss) / batch, {k: v / batch for k, v in out.items()}

    def fit(self, ids: np.ndarray, tags: np.ndarray, rounds: int, batch: int = 64, rate: float = 0.02):
        """Adam over ``(window, time)`` rows in their given order."""
        first = {k: np.zeros_like(v) for k, v in self.p.items()}
        second = {k: np.zeros_like(v) for k, v in self.p.items()}
        for step in range(1, rounds + 1):
            at = np.arange(step * batch, (step + 1) * batch) % len(ids)
            _, slope = self.gradient(ids[at].T, tags[at].T)
            size = np.sqrt(sum(float((g**2).sum()) for g in slope.values()))
            for k, g in slope.items():
                g = g * min(1.0, 5.0 / (size + 1e-9))
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g**2
                self.p[k] -= (rate * (1 - 0.9 * step / rounds) * first[k] / (1 - 0.9**step)
                              / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)).astype(self.p[k].dtype)
        return self

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The likeliest tags of ``(window, time)`` character ids."""
        scores = self._scores(ids.T)[0]
        best, came = scores[0], np.zeros(scores.shape, np.int8)
        for t in range(1, len(scores)):
            options = best[:, :, None] + self.p["next"]
            came[t] = options.argmax(1)
            best = options.max(1) + scores[t]
        tags = np.empty(ids.T.shape, np.int8)
        tags[-1] = best.argmax(1)
        for t in reversed(range(1, len(scores))):
            tags[t - 1] = came[t, np.arange(ids.shape[0]), tags[t]]
        return tags.T
