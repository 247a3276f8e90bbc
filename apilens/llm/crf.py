"""A linear-chain conditional random field with two labels, over many sequences at once.

Sequences lie one after another in flat arrays. Each step of the dynamic programs
works on one position of all sequences that are long enough.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def _steps(lengths: np.ndarray) -> list[np.ndarray]:
    """For each position, its row in every sequence that has it; longer sequences come first."""
    order = np.argsort(-lengths, kind="stable")
    starts, ranked = (np.cumsum(lengths) - lengths)[order], lengths[order]
    many = np.searchsorted(-ranked, -np.arange(ranked[0] if len(ranked) else 0), "left")
    return [starts[:k] + t for t, k in enumerate(many.tolist())]


@dataclass
class ChainCRF:
    """``weights`` score label 1 against 0 from a row's features; ``moves`` score each pair of adjacent labels."""

    weights: np.ndarray
    moves: np.ndarray

    def _passes(self, rows: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each label in each row, and the expected number of each pair of labels."""
        score = np.clip(rows @ self.weights, -30, 30)
        own = np.exp(np.stack([-score / 2, score / 2], axis=1))
        moves, steps = np.exp(self.moves), _steps(lengths)
        forward, after, size = np.empty_like(own), np.ones_like(own), np.ones((len(own), 1))
        for t, at in enumerate(steps):
            now = own[at] if t == 0 else (forward[steps[t - 1][: len(at)]] @ moves) * own[at]
            size[at] = now.sum(axis=1, keepdims=True)
            forward[at] = now / size[at]
        pairs = np.zeros((2, 2))
        for before, at in zip(steps[-2::-1], steps[:0:-1]):
            coming = own[at] * after[at] / size[at]
            after[before[: len(at)]] = coming @ moves.T
            pairs += forward[before[: len(at)]].T @ coming * moves
        return forward * after, pairs

    def marginals(self, rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Probability of label 1 in each row, by the forward-backward algorithm."""
        return self._passes(rows, lengths)[0][:, 1]

    def best(self, rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The likeliest labels of each sequence as a whole, by the Viterbi algorithm."""
        score = rows @ self.weights
        own, steps = np.stack([-score / 2, score / 2], axis=1), _steps(lengths)
        total, source = own.copy(), np.zeros((len(own), 2), np.int8)
        for before, at in zip(steps, steps[1:]):
            ways = total[before[: len(at)]][:, :, None] + self.moves
            source[at] = ways.argmax(axis=1)
            total[at] += ways.max(axis=1)
        labels = total.argmax(axis=1)
        for before, at in zip(steps[-2::-1], steps[:0:-1]):
            labels[before[: len(at)]] = source[at, labels[at]]
        return labels


def fit(rows: np.ndarray, labels: np.ndarray, lengths: np.ndarray, turns: int = 200, rate: float = 0.2, decay: float = 1e-3) -> ChainCRF:
    """Maximum-likelihood weights by gradient ascent (Adam). Without rows, every label is as likely as the other."""
    crf = ChainCRF(np.zeros(rows.shape[1]), np.zeros((2, 2)))
    if not len(rows):
        return crf
    inner = np.ones(len(rows), bool)
    inner[np.cumsum(lengths)[lengths > 0] - 1] = False
    at = np.flatnonzero(inner)
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels[at], labels[at + 1]), 1)
    first = second = np.zeros(rows.shape[1] + 4)
    for turn in range(1, turns + 1):
        likely, pairs = crf._passes(rows, lengths)
        values = np.concatenate([crf.weights, crf.moves.ravel()])
        slope = np.concatenate([rows.T @ (labels - likely[:, 1]), (seen - pairs).ravel()]) / len(rows) - decay * values
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        values = values + rate * (first / (1 - 0.9**turn)) / (np.sqrt(second / (1 - 0.99**turn)) + 1e-8)
        crf = ChainCRF(values[:-4], values[-4:].reshape(2, 2))
    return crf
