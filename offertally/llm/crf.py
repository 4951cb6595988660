"""A linear-chain conditional random field in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def padded(rows: list[list[list[int]]], unknown: int, width: int) -> np.ndarray:
    """Feature numbers of all tokens as one array (sequence, position, feature), filled with ``unknown``."""
    longest = max((len(row) for row in rows), default=0)
    table = np.full((len(rows), longest, width), unknown, np.int64)
    for i, row in enumerate(rows):
        for j, numbers in enumerate(row):
            table[i, j, :len(numbers)] = numbers[:width]
    return table


def _total(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


@dataclass
class ChainModel:
    """Weights of features per label, and of each label after another."""

    emit: np.ndarray
    move: np.ndarray

    def decode(self, table: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The likeliest labels of each sequence (Viterbi), for all sequences at once."""
        score = self.emit[table].sum(2)
        count, longest, _ = score.shape
        best = score[:, 0]
        back = np.zeros(score.shape, np.int64)
        for t in range(1, longest):
            paths = best[:, :, None] + self.move
            back[:, t] = paths.argmax(1)
            best = np.where((t < sizes)[:, None], paths.max(1) + score[:, t], best)
        labels = np.zeros((count, longest), np.int64)
        now = best.argmax(1)
        for t in range(longest - 1, -1, -1):
            labels[:, t] = np.where(t < sizes, now, 0)
            now = np.where((t < sizes) & (t > 0), back[np.arange(count), t, now], now)
        return labels


def train_chain(table: np.ndarray, sizes: np.ndarray, labels: np.ndarray, features: int, kinds: int,
                epochs: int = 250, step: float = 0.1, shrink: float = 0.002) -> ChainModel:
    """Maximise the likelihood of the labels by gradient steps; ``features`` numbers the unknown feature."""
    emit, move = np.zeros((features + 1, kinds)), np.zeros((kinds, kinds))
    count, longest, width = table.shape
    there = np.arange(longest) < sizes[:, None]
    truth = np.eye(kinds)[labels] * there[:, :, None]
    follow = there[:, 1:]
    moved = np.einsum("sti,stj->ij", truth[:, :-1] * follow[:, :, None], truth[:, 1:])
    state = [[np.zeros_like(p), np.zeros_like(p)] for p in (emit, move)]
    for epoch in range(1, epochs + 1):
        score = emit[table].sum(2)
        ahead, behind = score.copy(), np.zeros_like(score)
        for t in range(1, longest):
            ahead[:, t] = np.where(there[:, t, None], _total(ahead[:, t - 1, :, None] + move, 1) + score[:, t],
                                   ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            behind[:, t] = np.where(there[:, t + 1, None],
                                    _total(move + (score[:, t + 1] + behind[:, t + 1])[:, None], 2), 0)
        whole = _total(ahead[:, -1], 1)
        chance = np.exp(ahead + behind - whole[:, None, None]) * there[:, :, None]
        pairs = np.exp(ahead[:, :-1, :, None] + move + (score[:, 1:] + behind[:, 1:])[:, :, None]
                       - whole[:, None, None, None]) * follow[:, :, None, None]
        slope = np.zeros_like(emit)
        np.add.at(slope, table, np.broadcast_to((chance - truth)[:, :, None], (count, longest, width, kinds)))
        slope[features] = 0
        for value, grad, (speed, size) in zip((emit, move), (slope + shrink * emit, pairs.sum((0, 1)) - moved + shrink * move), state):
            speed += 0.1 * (grad - speed)
            size += 0.01 * (grad**2 - size)
            value -= step * (speed / (1 - 0.9**epoch)) / (np.sqrt(size / (1 - 0.99**epoch)) + 1e-9)
    emit[features] = 0
    return ChainModel(emit, move)
