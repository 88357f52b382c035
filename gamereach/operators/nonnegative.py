"""Least squares with no negative numbers in the result, for many small systems at once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

#: Steps without fewer wrong signs, after which a system changes one number at a time.
PATIENCE = 3
#: Steps after which what counts as negative grows, so that rounding cannot keep a system going for ever.
EXACT_STEPS = 100
#: Numbers that a step holds at once; small enough for a processor's cache.
STEP_NUMBERS = 500_000
#: Players with more ratings than this are solved together with others that have up to as many more.
ALIKE = 8

Block = Callable[[np.ndarray, np.ndarray], np.ndarray]


def solve(right: np.ndarray, positive: np.ndarray, block: Block, product: Block) -> np.ndarray:
    """For each row the x >= 0 with the least x'Hx / 2 - right'x, for a positive definite H.

    ``positive`` guesses which numbers are above zero; the nearer it is, the
    fewer steps are needed.  It is corrected in place.  ``block(rows, at)``
    gives the rows and columns ``at`` of each H, ``product(rows, x)`` each Hx.
    """
    found, size = np.zeros(right.shape), np.abs(right).max(axis=1, keepdims=True)
    fewest, patience = np.full(len(right), right.shape[1] + 1), np.full(len(right), PATIENCE)
    rows, step = np.arange(len(right)), 0
    while len(rows):
        free, b = positive[rows], right[rows]
        x, n = np.zeros(b.shape), free.sum(axis=1)
        columns = np.nonzero(free)[1]
        ends = np.cumsum(n)
        for width in np.unique(n[n > 0]).tolist():
            own = np.flatnonzero(n == width)
            at = columns[(ends[own] - width)[:, None] + np.arange(width)]
            x[own[:, None], at] = np.linalg.solve(block(rows[own], at), b[own[:, None], at][:, :, None])[:, :, 0]
        slack = 1e-10 * 2.0 ** max(0, step - EXACT_STEPS)
        wrong = np.where(free, x < -slack * np.abs(x).max(axis=1, keepdims=True), product(rows, x) - b < -slack * size[rows])
        found[rows] = np.maximum(x, 0)
        n = wrong.sum(axis=1)
        rows, wrong, n = rows[n > 0], wrong[n > 0], n[n > 0]
        patience[rows] = np.where(n < fewest[rows], PATIENCE, patience[rows] - 1)
        fewest[rows] = np.minimum(n, fewest[rows])
        # Changing all wrong signs is fast but may go in circles; changing only the last one cannot.
        stuck = np.flatnonzero(patience[rows] < 0)
        last = right.shape[1] - 1 - np.argmax(wrong[stuck, ::-1], axis=1)
        wrong[stuck] = False
        wrong[stuck, last] = True
        positive[rows] ^= wrong
        step += 1
    return found


def solve_games(full: np.ndarray, side: np.ndarray) -> np.ndarray:
    """Solve systems that are given as whole matrices."""
    return solve(side, side > 0, lambda rows, at: full[rows[:, None, None], at[:, :, None], at[:, None, :]],
                 lambda rows, x: np.matmul(full[rows], x[:, :, None])[:, :, 0])


def solve_players(games: np.ndarray, shared: np.ndarray, regular: np.ndarray, counts: np.ndarray, place: np.ndarray,
                  extra: np.ndarray, pull: np.ndarray, guess: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of players with ``counts`` ratings each, and which of their numbers are above zero.

    A player's matrix is ``shared``, the products of their games' vectors
    weighted by ``extra``, and ``regular`` on the diagonal.  It is never built
    whole, since only few numbers of a vector are above zero.
    """
    first, rank = np.cumsum(counts) - counts, games.shape[1]
    found, positive = np.empty((len(counts), rank)), np.empty((len(counts), rank), bool)
    alike = np.where(counts > ALIKE, -(-counts // ALIKE) * ALIKE, counts)
    for n in np.unique(alike).tolist():
        same = np.flatnonzero(alike == n)
        for own in np.array_split(same, -(-len(same) * (n + 4) * rank // STEP_NUMBERS)):
            real = np.arange(n) < counts[own][:, None]
            at = np.where(real, first[own][:, None] + np.arange(n), 0)
            where, weight, diagonal = place[at] * rank, extra[at] * real, regular[own]
            vectors = games[place[at]]
            right = np.matmul((pull[at] * real)[:, None, :], vectors)[:, 0]

            def block(rows: np.ndarray, at: np.ndarray) -> np.ndarray:
                rated = games.ravel().take(where[rows][:, :, None] + at[:, None, :])
                out = np.matmul((rated * weight[rows][:, :, None]).transpose(0, 2, 1), rated)
                out += shared.ravel().take(at[:, :, None] * rank + at[:, None, :])
                out[:, np.arange(at.shape[1]), np.arange(at.shape[1])] += diagonal[rows][:, None]
                return out

            def product(rows: np.ndarray, x: np.ndarray) -> np.ndarray:
                rated = vectors if len(rows) == len(vectors) else vectors[rows]
                along = np.matmul(rated, x[:, :, None])[:, :, 0] * weight[rows]
                return x @ shared + diagonal[rows][:, None] * x + np.matmul(along[:, None, :], rated)[:, 0]

            free = right > 0 if guess is None else guess[own]
            found[own] = solve(right, free, block, product)
            positive[own] = free
    return found, positive
