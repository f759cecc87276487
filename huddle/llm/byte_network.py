"""A bidirectional gated recurrent network over bytes, in numpy.

Two gated recurrent layers read a stretch of bytes, one from each end. At every position
their states together give the probability of each label; a text has the mean over all its
positions. Training is backpropagation through time on labelled stretches.

Arrays have the positions first, then the units, then the stretches, so that each step
works on contiguous memory.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

UNITS = 8
STRETCH = 128  # bytes that the network reads at once
TOGETHER = 4096  # stretches


def _squash(x: np.ndarray) -> np.ndarray:
    """x / (1 + |x|): shaped like the hyperbolic tangent, and far cheaper."""
    return x / (np.abs(x) + 1)


def _slope(x: np.ndarray) -> np.ndarray:
    return 1 / np.square(np.abs(x) + 1)


@dataclass
class ByteNetwork:
    """Labels and weights. Each direction has what a byte and the last state add to its gates."""

    labels: list[str]
    of_byte: np.ndarray  # (2, 3 * UNITS, 256): update gate, reset gate, candidate
    of_state: np.ndarray  # (2, 3 * UNITS, UNITS)
    out: np.ndarray  # (labels, 2 * UNITS)
    bias: np.ndarray  # (labels, 1)

    def _read(self, side: int, steps: np.ndarray, trace: list | None = None):
        """States after each step, in reading order."""
        of_byte, of_state = self.of_byte[side], self.of_state[side]
        state = np.zeros((UNITS, steps.shape[1]), np.float32)
        for codes in steps:
            given, kept = np.take(of_byte, codes, axis=1), of_state @ state
            raw = given[:2 * UNITS] + kept[:2 * UNITS]
            gates = _squash(raw)
            gates *= 0.5
            gates += 0.5
            update, reset = gates[:UNITS], gates[UNITS:]
            wish = kept[2 * UNITS:] * reset
            wish += given[2 * UNITS:]
            new = _squash(wish)
            if trace is not None:
                trace.append((codes, state, kept, raw, update, reset, wish, new))
            state = state + update * (new - state)
            yield state

    def _probabilities(self, forth: np.ndarray, back: np.ndarray) -> np.ndarray:
        scores = self.out[:, :UNITS] @ forth + self.out[:, UNITS:] @ back + self.bias
        np.exp(scores, out=scores)  # states stay within one, so the scores are small
        return scores / scores.sum(0)

    def _sums(self, steps: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Probabilities summed over the positions of each stretch; it may be shorter than the array."""
        forth = list(self._read(0, steps))
        sums = np.zeros((len(self.labels), steps.shape[1]), np.float32)
        short = int(lengths.min(initial=len(steps)))
        for at, back in zip(range(len(steps) - 1, -1, -1), self._read(1, steps[::-1])):
            found = self._probabilities(forth[at], back)
            sums += found if at < short else found * (at < lengths)
        return sums

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """One row per text with the mean probability of each label over all its bytes; zeros for an empty text."""
        sizes = np.array([len(t) for t in texts], np.int64)
        stretches = -(-sizes // STRETCH)
        of = np.repeat(np.arange(len(texts)), stretches)
        lengths = np.full(len(of), STRETCH)
        lengths[(np.cumsum(stretches) - 1)[sizes > 0]] = (sizes - (stretches - 1) * STRETCH)[sizes > 0]
        data = np.frombuffer(b"".join([t.ljust(n * STRETCH, b" ") for t, n in zip(texts, stretches.tolist())]), np.uint8)
        data = data.reshape(-1, STRETCH)
        sums = np.zeros((len(texts), len(self.labels)))
        for at in range(0, len(of), TOGETHER):
            some = slice(at, at + TOGETHER)
            np.add.at(sums, of[some], self._sums(np.ascontiguousarray(data[some].T), lengths[some]).T)
        return sums / np.maximum(sizes, 1)[:, None]

    def gradients(self, steps: np.ndarray, truth: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean cross-entropy over all positions, and its slope for of_byte, of_state, out and bias."""
        traces: tuple[list, list] = ([], [])
        states = [list(self._read(0, steps, traces[0])), list(self._read(1, steps[::-1], traces[1]))[::-1]]
        right = np.eye(len(self.labels), dtype=np.float32)[:, truth]
        loss, scale = 0.0, 1 / steps.size
        slopes = [np.zeros_like(a) for a in (self.of_byte, self.of_state, self.out, self.bias)]
        to_state = [[], []]
        for forth, back in zip(*states):
            found = self._probabilities(forth, back)
            loss -= float(np.log((found * right).sum(0) + 1e-9).sum()) * scale
            error = (found - right) * scale
            slopes[2] += error @ np.concatenate((forth, back)).T
            slopes[3] += error.sum(1, keepdims=True)
            to_state[0].append(self.out[:, :UNITS].T @ error)
            to_state[1].append(self.out[:, UNITS:].T @ error)
        to_state[1].reverse()
        for side in (0, 1):
            carried = np.zeros_like(to_state[side][0])
            codes_seen, given_seen = [], []
            for here, (codes, state, kept, raw, update, reset, wish, new) in zip(reversed(to_state[side]), reversed(traces[side])):
                carried = carried + here
                to_wish = carried * update * _slope(wish)
                to_raw = np.concatenate((carried * (new - state), to_wish * kept[2 * UNITS:])) * 0.5 * _slope(raw)
                to_kept = np.concatenate((to_raw, to_wish * reset))
                slopes[1][side] += to_kept @ state.T
                carried = carried * (1 - update) + self.of_state[side].T @ to_kept
                codes_seen.append(codes)
                given_seen.append(np.concatenate((to_raw, to_wish)))
            codes, given = np.concatenate(codes_seen), np.concatenate(given_seen, axis=1)
            for unit, row in enumerate(given):
                slopes[0][side, unit] += np.bincount(codes, row, 256)
        return loss, slopes


def train(texts: list[bytes], labels: list[str], rounds: int = 240, length: int = 48, batch: int = 256, seed: int = 7) -> ByteNetwork:
    """Fit a network to labelled texts. Each round takes random stretches, as many of each label.

    Without any text the network has no labels, and stays as it was drawn.
    """
    names = sorted(set(labels))
    random = np.random.default_rng(seed)
    normal = lambda *shape: random.normal(0, 0.4, shape).astype(np.float32)
    net = ByteNetwork(names, normal(2, 3 * UNITS, 256), normal(2, 3 * UNITS, UNITS), normal(len(names), 2 * UNITS), np.zeros((len(names), 1), np.float32))
    by_label = [[np.frombuffer(t.ljust(length, b" "), np.uint8) for t, l in zip(texts, labels) if l == name] for name in names]
    weights = [net.of_byte, net.of_state, net.out, net.bias]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for k in range(1, rounds + 1 if names else 1):
        truth = np.arange(batch) % len(names)
        picked = [by_label[t][random.integers(len(by_label[t]))] for t in truth]
        starts = [random.integers(len(p) - length + 1) for p in picked]
        steps = np.stack([p[s:s + length] for p, s in zip(picked, starts)], axis=1)
        _, slopes = net.gradients(steps, truth)
        rate = 0.03 * min(1, 2 * (1 - k / (rounds + 1)))
        for w, m, s, g in zip(weights, means, squares, slopes):  # Adam
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= rate * (m / (1 - 0.9 ** k)) / (np.sqrt(s / (1 - 0.99 ** k)) + 1e-8)
    return net
