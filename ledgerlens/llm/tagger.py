"""A small bidirectional LSTM over characters with CRF transitions, in numpy.

Gates and cell outputs are clipped lines instead of sigmoid and tanh, which
makes tagging several times as fast. Arrays hold one column per window, so a
step over thousands of windows is a few contiguous operations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

HIDDEN = 8
# Characters of one group look the same to the tagger; 0 stands for all others of ASCII, the last group for the rest.
GROUPS = ["0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "@", ".", "-", "+", "(", ")", " ", ":", "_%", "[]", "=/'\""]
SYMBOLS = len(GROUPS) + 2
GROUP_OF = np.zeros(129, np.uint8)
for _number, _group in enumerate(GROUPS):
    GROUP_OF[[ord(one) for one in _group]] = _number + 1
GROUP_OF[128] = SYMBOLS - 1
NUMBERS = np.arange(SYMBOLS, dtype=np.uint8)[:, None]
# Windows overlap by twice the margin; only the labels of their core are used.
CORE, MARGIN = 448, 32
WINDOWS = 1024
# Slope that training passes on where a clipped line is flat.
LEAK = 0.05
# Bound of what one step passes back to the step before it.
STEEPEST = 2.0


def symbols(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    return GROUP_OF[np.minimum(codes, 128)]


@dataclass
class Tagger:
    """``weights`` holds a matrix for each reading direction: gates by state and symbol."""

    weights: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    def parameters(self) -> list[np.ndarray]:
        return [self.weights, self.output, self.bias, self.transitions]

    def read(self, ids: np.ndarray, side: int, states: np.ndarray, keep: list | None = None) -> None:
        """Read ``ids`` (steps, windows) in one direction into ``states`` (steps, HIDDEN, windows).

        ``keep`` receives what training needs of every step.
        """
        steps, width = ids.shape
        below = np.zeros((HIDDEN + SYMBOLS, width), np.float32)
        cell, gates, new = (np.zeros((n * HIDDEN, width), np.float32) for n in (1, 3, 1))
        raw = np.empty((4 * HIDDEN, width), np.float32)
        for t in range(steps) if side == 0 else range(steps - 1, -1, -1):
            np.equal(ids[t], NUMBERS, out=below[HIDDEN:])
            np.matmul(self.weights[side], below, out=raw)
            np.clip(raw[:3 * HIDDEN], 0, 1, out=gates)
            np.clip(raw[3 * HIDDEN:], -1, 1, out=new)
            if keep is not None:
                keep.append([t, raw.copy(), gates.copy(), new.copy(), cell.copy(), below.copy()])
            cell *= gates[HIDDEN:2 * HIDDEN]
            new *= gates[:HIDDEN]
            cell += new
            if keep is not None:
                keep[-1].append(cell.copy())
            np.clip(cell, -1, 1, out=cell)
            below[:HIDDEN] = np.multiply(gates[2 * HIDDEN:], cell, out=states[t])

    def states(self, ids: np.ndarray, keep: tuple = (None, None)) -> np.ndarray:
        """States of both directions: (steps, 2 * HIDDEN, windows)."""
        both = np.empty((len(ids), 2 * HIDDEN, ids.shape[1]), np.float32)
        for side in (0, 1):
            self.read(ids, side, both[:, side * HIDDEN:(side + 1) * HIDDEN], keep[side])
        return both

    def emissions(self, ids: np.ndarray) -> np.ndarray:
        """Score of every label at every step: (steps, labels, windows)."""
        return self.output @ self.states(ids) + self.bias[:, None]

    def best_path(self, emissions: np.ndarray) -> np.ndarray:
        """The labels of the highest total score: (steps, windows)."""
        labels = np.zeros((emissions.shape[0], emissions.shape[2]), np.uint8)
        # Another label than 0 brings at most two changes of label with it. Windows in which
        # no step makes up for them are plain text throughout.
        gain = 2 * max(0.0, float((self.transitions - self.transitions[0, 0]).max()))
        open_windows = np.flatnonzero((emissions[:, 1:].max(axis=1) - emissions[:, 0]).max(axis=0) + gain > 0)
        scores = emissions[:, :, open_windows]
        for t in range(1, len(scores)):
            scores[t] += (scores[t - 1][:, None] + self.transitions[:, :, None]).max(axis=0)
        path = np.empty((len(scores), len(open_windows)), np.uint8)
        path[-1] = scores[-1].argmax(axis=0)
        for t in range(len(scores) - 1, 0, -1):
            path[t - 1] = (scores[t - 1] + self.transitions[:, path[t]]).argmax(axis=0)
        labels[:, open_windows] = path
        return labels

    def label(self, characters: np.ndarray) -> np.ndarray:
        """One label per character. Overlapping windows are decoded, and every
        label comes from the window in whose core the character lies."""
        count = -(-len(characters) // CORE)
        padded = np.zeros(count * CORE + 2 * MARGIN, np.uint8)
        padded[MARGIN:MARGIN + len(characters)] = characters
        windows = np.lib.stride_tricks.sliding_window_view(padded, CORE + 2 * MARGIN)[::CORE]
        parts = [self.best_path(self.emissions(np.ascontiguousarray(some.T)))[MARGIN:-MARGIN].T.ravel()
                 for some in np.array_split(windows[:count], max(1, -(-count // WINDOWS)))]
        return np.concatenate([*parts, np.empty(0, np.uint8)])[:len(characters)]


def _slope(values: np.ndarray, low: float) -> np.ndarray:
    return np.where((values > low) & (values < 1), np.float32(1), np.float32(LEAK))


def _crf_gradient(tagger: Tagger, emissions: np.ndarray, gold: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradient of the negative log-likelihood for emissions and transitions."""
    steps, labels, width = emissions.shape
    potentials, moves = np.exp(emissions - emissions.max(axis=1, keepdims=True)), np.exp(tagger.transitions)
    ahead, behind = np.empty_like(potentials), np.ones_like(potentials)
    ahead[0] = potentials[0] / potentials[0].sum(axis=0)
    for t in range(1, steps):
        ahead[t] = (moves.T @ ahead[t - 1]) * potentials[t]
        ahead[t] /= ahead[t].sum(axis=0)
    for t in range(steps - 2, -1, -1):
        behind[t] = moves @ (potentials[t + 1] * behind[t + 1])
        behind[t] /= behind[t].sum(axis=0)
    likely = ahead * behind
    likely /= likely.sum(axis=1, keepdims=True)
    later = potentials[1:] * behind[1:]
    total = ((moves.T @ ahead[:-1]) * later).sum(axis=1, keepdims=True)
    expected = moves * np.einsum("tib,tjb->ij", ahead[:-1] / total, later, optimize=True)
    counts = np.zeros((labels, labels))
    np.add.at(counts, (gold[:-1].ravel(), gold[1:].ravel()), 1)
    likely -= gold[:, None] == np.arange(labels)[:, None]
    return likely, (expected - counts).astype(np.float32)


def _gradients(tagger: Tagger, ids: np.ndarray, gold: np.ndarray) -> list[np.ndarray]:
    kept: tuple[list, list] = ([], [])
    states = tagger.states(ids, kept)
    error, moves = _crf_gradient(tagger, tagger.output @ states + tagger.bias[:, None], gold)
    to_output, to_weights = np.einsum("tkb,thb->kh", error, states, optimize=True), np.zeros_like(tagger.weights)
    for side in (0, 1):
        from_output = tagger.output[:, side * HIDDEN:(side + 1) * HIDDEN].T @ error
        to_state, to_cell = np.zeros_like(from_output[0]), np.zeros_like(from_output[0])
        for t, raw, gates, new, before, below, cell in reversed(kept[side]):
            to_state = np.clip(to_state + from_output[t], -STEEPEST, STEEPEST)
            to_cell = np.clip((to_cell + to_state * gates[2 * HIDDEN:]) * _slope(cell, -1), -STEEPEST, STEEPEST)
            to_raw = np.concatenate([to_cell * new, to_cell * before, to_state * np.clip(cell, -1, 1), to_cell * gates[:HIDDEN]])
            to_raw[:3 * HIDDEN] *= _slope(raw[:3 * HIDDEN], 0)
            to_raw[3 * HIDDEN:] *= _slope(raw[3 * HIDDEN:], -1)
            to_weights[side] += to_raw @ below.T
            to_state, to_cell = tagger.weights[side][:, :HIDDEN].T @ to_raw, to_cell * gates[HIDDEN:2 * HIDDEN]
    return [to_weights, to_output, error.sum(axis=(0, 2)), moves]


def train(texts: list[np.ndarray], labels: list[np.ndarray], kinds: int, length: int = 96, steps: int = 300,
          batch: int = 96, rate: float = 0.01, seed: int = 7) -> Tagger:
    """Fit a tagger with Adam on pieces of at most ``length`` characters.

    ``labels`` holds 0 for plain text and 1 to ``kinds`` for the kinds. Without
    pieces the tagger labels everything as plain text.
    """
    draw = np.random.default_rng(seed)
    small = lambda *shape: draw.normal(0, 0.25, shape).astype(np.float32)
    tagger = Tagger(small(2, 4 * HIDDEN, HIDDEN + SYMBOLS), small(kinds + 1, 2 * HIDDEN),
                    np.eye(1, kinds + 1, dtype=np.float32)[0], np.zeros((kinds + 1, kinds + 1), np.float32))
    tagger.weights[:, :3 * HIDDEN, HIDDEN:] += 0.5
    if not texts:
        tagger.output[:] = 0
        return tagger
    ids, gold = np.zeros((length, len(texts)), np.uint8), np.zeros((length, len(texts)), np.uint8)
    for k, (text, marks) in enumerate(zip(texts, labels, strict=True)):
        ids[:len(text), k], gold[:len(text), k] = text[:length], marks[:length]
    first = [np.zeros_like(one) for one in tagger.parameters()]
    second = [np.zeros_like(one) for one in tagger.parameters()]
    for step in range(1, steps + 1):
        chosen = draw.integers(0, len(texts), batch)
        pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        gradients = _gradients(tagger, ids[:, chosen], gold[:, chosen])
        norm = max(float(batch), float(np.sqrt(sum(np.sum(one.astype(np.float64) ** 2) for one in gradients))))
        for one, m, v, gradient in zip(tagger.parameters(), first, second, gradients, strict=True):
            gradient = gradient / norm
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient * gradient - v)
            one -= pace * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-6)
    return tagger
