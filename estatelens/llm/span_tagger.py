"""A character tagger: bidirectional LSTM with CRF transitions, in numpy.

It learns spans of a few kinds from labelled texts and finds spans in others.
Texts come as windows of one length; digits count as one character, letters
without their case, and all characters beyond ASCII alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_PAD, _OTHER = 0, 1
_TABLE = np.arange(128)
_TABLE[65:91] += 32
_TABLE[48:58] = 48


def encoded(windows: list[str], length: int) -> np.ndarray:
    """A row per window, cut or padded to ``length``."""
    text = "".join([w[:length].ljust(length, "\0") for w in windows])
    code = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").reshape(-1, length)
    return np.where(code < 128, _TABLE[np.minimum(code, 127)], _OTHER)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis, keepdims=True))).squeeze(axis)


class SpanTagger:
    """Tag 0 lies outside all spans; kind k has the tags 2k + 1 for the first
    character of a span and 2k + 2 for the others."""

    def __init__(self, kinds: int, hidden: int = 24, seed: int = 0):
        rng = np.random.default_rng(seed)
        tags = 2 * kinds + 1
        draw = lambda *shape: rng.normal(0, hidden ** -0.5, shape).astype(np.float32)
        self.hidden, self.kinds = hidden, kinds
        # Both directions share each array; gates stand as input, forget, output, new.
        self.weights = {"chars": draw(2, 128, 4 * hidden), "again": draw(2, hidden, 4 * hidden),
                        "out": draw(2, hidden, tags), "bias": np.zeros(tags, np.float32),
                        "follow": np.zeros((tags, tags), np.float32)}
        self.weights["chars"][:, :, hidden:2 * hidden] += 1

    def _states(self, x: np.ndarray) -> tuple[np.ndarray, ...]:
        """Gates, cells and outputs by step, direction and window."""
        both = np.stack([x.T, x.T[::-1]], 1)
        steps, _, n = both.shape
        h = self.hidden
        gates = np.empty((steps, 2, n, 4 * h), np.float32)
        cells, outs = np.zeros((2, steps + 1, 2, n, h), np.float32)
        side = np.arange(2)[:, None]
        for t in range(steps):
            z = self.weights["chars"][side, both[t]] + outs[t - 1] @ self.weights["again"]
            g = gates[t]
            g[..., :3 * h] = _sigmoid(z[..., :3 * h])
            g[..., 3 * h:] = np.tanh(z[..., 3 * h:])
            cells[t] = g[..., h:2 * h] * cells[t - 1] + g[..., :h] * g[..., 3 * h:]
            outs[t] = g[..., 2 * h:3 * h] * np.tanh(cells[t])
        # The last place stays zero: it is what the first step reads as its past.
        return both, gates, cells, outs

    def _scores(self, outs: np.ndarray) -> np.ndarray:
        out = self.weights["out"]
        return outs[:-1, 0] @ out[0] + outs[-2::-1, 1] @ out[1] + self.weights["bias"]

    def _gradient(self, x: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean negative log likelihood of the tags."""
        both, gates, cells, outs = self._states(x)
        scores, follow = self._scores(outs), self.weights["follow"]
        steps, n, _ = scores.shape
        ahead, back = scores.copy(), np.zeros_like(scores)
        for t in range(1, steps):
            ahead[t] += _log_sum(ahead[t - 1][:, :, None] + follow, 1)
            back[-t - 1] = _log_sum(follow + (scores[-t] + back[-t])[:, None, :], 2)
        whole = _log_sum(ahead[-1], 1)
        wrong = np.exp(ahead + back - whole[:, None])
        # Likelihood of each pair of tags in a row, scaled so that nothing overflows.
        left, right = ahead[:-1], (scores + back)[1:]
        top = left.max(2, keepdims=True), right.max(2, keepdims=True)
        left = np.exp(left - top[0]) * np.exp(top[0] + top[1] - whole[:, None])
        pairs = np.exp(follow) * np.tensordot(left, np.exp(right - top[1]), ((0, 1), (0, 1)))
        np.subtract.at(pairs, (tags.T[:-1].ravel(), tags.T[1:].ravel()), 1)
        wrong[np.arange(steps)[:, None], np.arange(n), tags.T] -= 1

        h, again = self.hidden, self.weights["again"].swapaxes(1, 2)
        wrong = np.stack([wrong, wrong[::-1]], 1)
        down = wrong @ self.weights["out"].swapaxes(1, 2)
        change = np.empty_like(gates)
        late, carried = np.zeros((2, 2, n, h), np.float32)
        for t in range(steps - 1, -1, -1):
            i, f, o, g = (gates[t, ..., k * h:(k + 1) * h] for k in range(4))
            late = down[t] + late
            bent = np.tanh(cells[t])
            cell = carried + late * o * (1 - bent ** 2)
            c = change[t]
            c[..., :h] = cell * g * i * (1 - i)
            c[..., h:2 * h] = cell * cells[t - 1] * f * (1 - f)
            c[..., 2 * h:3 * h] = late * bent * o * (1 - o)
            c[..., 3 * h:] = cell * i * (1 - g ** 2)
            carried = cell * f
            late = c @ again
        past = np.concatenate([outs[-1:], outs[:-2]])
        flat = lambda a: a.swapaxes(0, 1).reshape(2, steps * n, -1)
        is_char = (both.swapaxes(0, 1).reshape(2, 1, -1) == np.arange(128)[:, None]).astype(np.float32)
        grads = {"chars": is_char @ flat(change), "again": flat(past).swapaxes(1, 2) @ flat(change),
                 "out": flat(outs[:-1]).swapaxes(1, 2) @ flat(wrong), "bias": wrong[:, 0].sum((0, 1)), "follow": pairs}
        return {k: g / n for k, g in grads.items()}

    def fit(self, x: np.ndarray, tags: np.ndarray, rounds: int = 8, batch: int = 64, rate: float = 0.03,
            seed: int = 0) -> SpanTagger:
        """Learn by Adam, with a rate that falls to nothing."""
        rng = np.random.default_rng(seed)
        first, second = ({k: np.zeros_like(w) for k, w in self.weights.items()} for _ in range(2))
        total, step = rounds * -(-len(x) // batch), 0
        for _ in range(rounds):
            for part in np.array_split(rng.permutation(len(x)), -(-len(x) // batch)):
                step += 1
                for k, g in self._gradient(x[part], tags[part]).items():
                    first[k] += 0.1 * (g - first[k])
                    second[k] += 0.01 * (g * g - second[k])
                    size = np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8
                    self.weights[k] -= rate * (1 - step / (total + 1)) * first[k] / (1 - 0.9 ** step) / size
        return self

    def _read(self, x: np.ndarray) -> np.ndarray:
        """The same scores by step, tag and window, without keeping what only
        learning needs. Gates lie one after the other in memory, and as their
        weights are halved, one tanh serves all."""
        h, (n, steps) = self.hidden, x.shape
        half = np.repeat(np.array([0.5, 0.5, 0.5, 1], np.float32), h)
        by_gate = lambda w: np.ascontiguousarray((w * half).reshape(2, -1, 4, h).transpose(2, 0, 1, 3))
        chars, again = by_gate(self.weights["chars"]).reshape(-1, h), by_gate(self.weights["again"])
        both, first = np.stack([x.T, x.T[::-1]], 1), 128 * np.arange(8).reshape(4, 2, 1)
        out = self.weights["out"].swapaxes(1, 2)
        scores = np.empty((steps, out.shape[1], n), np.float32)
        scores[:] = self.weights["bias"][:, None]
        gates, past = np.empty((2, 4, 2, n, h), np.float32)
        cell, state = np.zeros((2, 2, n, h), np.float32)
        for t in range(steps):
            np.take(chars, both[t] + first, axis=0, out=gates, mode="clip")
            gates += np.matmul(state, again, out=past)
            np.tanh(gates, out=gates)
            gates[:3] *= 0.5
            gates[:3] += 0.5
            cell *= gates[1]
            cell += np.multiply(gates[0], gates[3], out=gates[0])
            np.tanh(cell, out=state)
            state *= gates[2]
            ahead, back = out @ state.swapaxes(1, 2)
            scores[t] += ahead
            scores[-t - 1] += back
        return scores

    def spans(self, x: np.ndarray) -> Iterator[tuple[int, int, int, int, float]]:
        """Window, kind, start, end and score of each span on the likeliest path.
        The score says how much likelier it is than no span there."""
        scores, follow = self._read(x), self.weights["follow"]
        # The most that a tag can gain on tag 0 by the steps to it and back. Where
        # even so none reaches it, the likeliest path holds no span.
        most = np.maximum(follow.max(0) - follow[0, 0], 0) + np.maximum(follow[:, 0] - follow[0, 0], 0)
        some = np.flatnonzero(((scores[:, 1:] + most[1:, None]).max(1) > scores[:, 0] - 1e-3).any(0))
        scores = scores[:, :, some]
        steps, _, n = scores.shape
        best = scores.copy()
        for t in range(1, steps):
            best[t] += (best[t - 1][:, None] + follow[:, :, None]).max(0)
        path = np.empty((steps, n), np.int64)
        path[-1] = best[-1].argmax(0)
        for t in range(steps - 1, 0, -1):
            path[t - 1] = (best[t - 1] + follow[:, path[t]]).argmax(0)
        gain = np.take_along_axis(scores, path[:, None], 1)[:, 0] - scores[:, 0]
        gain[1:] += follow[path[:-1], path[1:]] - follow[0, 0]
        path, gain = path.T, gain.T
        kind = (path - 1) // 2
        begins = (path > 0) & ((path % 2 == 1) | (np.diff(kind, axis=1, prepend=-1) != 0))
        for w, start in zip(*np.nonzero(begins)):
            end = start + 1
            while end < steps and path[w, end] > 0 and not begins[w, end]:
                end += 1
            yield int(some[w]), int(kind[w, start]), int(start), end, float(gain[w, start:end].sum())


def tags_of(spans: list[tuple[int, int, int]], length: int) -> np.ndarray:
    """Tags of a window from its (kind, start, end)."""
    tags = np.zeros(length, np.int64)
    for kind, start, end in spans:
        tags[max(0, start):end] = 2 * kind + 2
        if 0 <= start < length:
            tags[start] = 2 * kind + 1
    return tags
