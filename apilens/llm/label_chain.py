"""A linear-chain conditional random field with any number of labels, for few very long sequences as well as many short ones.

Sequences are cut into blocks. What a block does to the message that passes through it
is a small matrix, so messages first go from block to block, and then all blocks
are worked through side by side.
"""

from __future__ import annotations

import numpy as np

BLOCK = 64


def _unit(x: np.ndarray) -> np.ndarray:
    """``x`` scaled so that the last axis (of a matrix, the last two) adds up to 1."""
    return x / x.sum(axis=tuple(range(1, x.ndim)), keepdims=True)


def marginals(scores: np.ndarray, moves: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each label at each place by the forward-backward algorithm, and the expected number of each pair of neighbours.

    ``scores`` has a row per place and a column per label; sequences of ``lengths``
    places lie one after another. ``moves`` scores each label after each other.
    """
    places, labels = scores.shape
    if not places:
        return np.zeros((0, labels)), np.zeros((labels, labels))
    own = np.exp(scores - scores.max(axis=1, keepdims=True))
    own = np.maximum(own, 1e-30)
    move = np.exp(moves - moves.max())
    lengths = lengths[lengths > 0]
    many = -(-lengths // BLOCK)  # blocks of each sequence
    first = np.cumsum(many) - many
    turn = np.arange(many.sum()) - np.repeat(first, many)
    begins = np.repeat(np.cumsum(lengths) - lengths, many) + turn * BLOCK
    sizes = np.minimum(np.repeat(lengths, many) - turn * BLOCK, BLOCK)
    # Longer blocks come first, so that those with a given place are a slice.
    order = np.argsort(-sizes, kind="stable")
    with_place = np.searchsorted(-sizes[order], -np.arange(sizes.max()), "left")
    at = [begins[order[:k]] + t for t, k in enumerate(with_place.tolist())]

    through = np.zeros((len(sizes), labels, labels))
    through[order] = np.eye(labels) * own[at[0]][:, None, :]
    for rows, k in zip(at[1:], with_place[1:].tolist()):
        through[order[:k]] = _unit(through[order[:k]] @ move * own[rows][:, None, :])

    # From block to block: what comes in from the left, and from the right.
    into, back = np.ones((len(sizes), labels)), np.ones((len(sizes), labels))
    by_blocks = np.argsort(-many, kind="stable")
    with_block = np.searchsorted(-many[by_blocks], -np.arange(many.max()), "left").tolist()
    for t in range(1, len(with_block)):
        here = first[by_blocks[: with_block[t]]] + t
        into[here] = _unit(((into[here - 1][:, None, :] @ through[here - 1])[:, 0] @ move))
    for t in range(len(with_block) - 1, 0, -1):
        here = first[by_blocks[: with_block[t]]] + t
        back[here - 1] = _unit((through[here] @ back[here][:, :, None])[:, :, 0] @ move.T)

    forward, after = np.empty_like(own), np.empty_like(own)
    message = into[order]
    for rows in at:
        forward[rows] = _unit(message[: len(rows)] * own[rows])
        message = forward[rows] @ move
    after[begins + sizes - 1] = back
    for before, rows in zip(at[-2::-1], at[:0:-1]):
        after[before[: len(rows)]] = _unit((own[rows] * after[rows]) @ move.T)
    likely = _unit(forward * after)

    inner = np.ones(places, bool)
    inner[np.cumsum(lengths) - 1] = False
    before = np.flatnonzero(inner)
    pairs = np.zeros((labels, labels))
    for i in range(0, len(before), 100_000):
        left = before[i : i + 100_000]
        pairs += _unit(forward[left][:, :, None] * move * (own[left + 1] * after[left + 1])[:, None, :]).sum(axis=0)
    return likely, pairs
