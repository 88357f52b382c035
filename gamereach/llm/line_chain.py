"""A linear-chain conditional random field that labels the lines of a text good or bad."""

from __future__ import annotations

import numpy as np


class LineChain:
    """Weights of the features and of pairs of neighbouring labels; label 1 is good."""

    def __init__(self, features: int):
        self.mean, self.scale = np.zeros(features), np.ones(features)
        self.weights = np.zeros(features + 1)
        self.pairs = np.zeros((2, 2))

    def inputs(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([(x - self.mean) / self.scale, np.ones(len(x))])

    def marginals(self, inputs: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How likely each line is good, by forward-backward sums, and the expected pairs of labels.

        ``first`` has the first line of each text and the number of all lines.
        All texts are worked on together, line by line.
        """
        lengths = np.diff(first)
        order = np.argsort(-lengths, kind="stable")
        start, lengths = first[:-1][order], lengths[order]
        active = np.searchsorted(-lengths, -np.arange(int(lengths.max(initial=0))), side="left")
        odds = np.clip(inputs @ self.weights, -30, 30)
        own = np.column_stack([np.exp(-np.maximum(odds, 0)), np.exp(np.minimum(odds, 0))])
        step = np.exp(self.pairs - self.pairs.max())
        ahead, behind = own.copy(), np.ones_like(own)
        for t, n in enumerate(active):
            at = start[:n] + t
            if t:
                ahead[at] *= ahead[at - 1] @ step
            ahead[at] /= ahead[at].sum(axis=1, keepdims=True)
        expected = np.zeros((2, 2))
        for t in range(len(active) - 1, 0, -1):
            at = start[: active[t]] + t
            later = own[at] * behind[at]
            both = ahead[at - 1][:, :, None] * step * later[:, None, :]
            expected += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            before = later @ step.T
            behind[at - 1] = before / before.sum(axis=1, keepdims=True)
        good = ahead * behind
        return good[:, 1] / good.sum(axis=1), expected

    def fit(self, x: np.ndarray, first: np.ndarray, size: np.ndarray, label: np.ndarray, steps: int = 150) -> LineChain:
        """Learn from texts with one label each; ``size`` weighs their lines.

        A bad text may have good lines.  A plain regression on single lines
        finds those first, and the chain is fitted to the lines' own labels.
        """
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-6
        inputs, lengths = self.inputs(x), np.diff(first)
        target = np.repeat(label, lengths).astype(float)
        weight = size / np.repeat(np.add.reduceat(size, first[:-1]), lengths)
        climb = Climb(self.weights)
        for _ in range(2 * steps):
            good = 1 / (1 + np.exp(-np.clip(inputs @ self.weights, -30, 30)))
            climb.move(inputs.T @ (weight * (target - good)) / len(label) - 1e-4 * self.weights)
        good = inputs @ self.weights > 0
        all_good = np.repeat(np.logical_and.reduceat(good, first[:-1]), lengths)
        target = np.where((target == 0) & good & ~all_good, 1.0, target)
        follows = np.ones(len(x), bool)
        follows[first[:-1]] = False
        at, seen = np.flatnonzero(follows), np.zeros((2, 2))
        np.add.at(seen, (target[at - 1].astype(int), target[at].astype(int)), 1)
        both = Climb(self.weights), Climb(self.pairs)
        for _ in range(steps):
            good, expected = self.marginals(inputs, first)
            both[0].move(inputs.T @ (target - good) / len(x) - 1e-4 * self.weights)
            both[1].move((seen - expected) / len(x) - 1e-4 * self.pairs)
        return self

    def score(self, x: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
        """The share of each text, by ``size`` of its lines, that is good."""
        good, _ = self.marginals(self.inputs(x), first)
        return np.clip(np.add.reduceat(good * size, first[:-1]) / np.add.reduceat(size, first[:-1]), 0, 1)


class Climb:
    """Gradient ascent in place, with a step of its own for each parameter."""

    def __init__(self, values: np.ndarray, rate: float = 0.1):
        self.values, self.rate, self.turn = values, rate, 0
        self.mean, self.square = np.zeros_like(values), np.zeros_like(values)

    def move(self, gradient: np.ndarray) -> None:
        self.turn += 1
        self.mean += 0.1 * (gradient - self.mean)
        self.square += 0.01 * (gradient**2 - self.square)
        self.values += self.rate * (self.mean / (1 - 0.9**self.turn)) / (np.sqrt(self.square / (1 - 0.99**self.turn)) + 1e-8)
