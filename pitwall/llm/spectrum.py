"""The eigenvalues and eigenvectors of a covariance that grows by one vector after the other."""

from __future__ import annotations

import numpy as np

EPSILON = np.finfo(float).eps
#: The roots of the secular equation take about six steps; bisection alone would take so many.
MOST_STEPS = 60


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The roots of 1 + sum(weights / (poles - root)), one above each pole, for ascending poles.

    Returns the roots and, for each root, its distances from all poles. Each root is measured from
    the nearer one of the poles around it, so that small distances keep their precision.
    """
    size = len(poles)
    ends = np.append(poles[1:], poles[-1] + weights.sum())
    middle = (poles + ends) / 2
    at_middle = 1 + (weights / (poles - middle[:, None])).sum(axis=1)
    origin = np.where((at_middle < 0) & (np.arange(size) < size - 1), ends, poles)
    gaps = poles - origin[:, None]
    left, right = poles - origin, ends - origin
    low, high = np.where(at_middle < 0, middle - origin, left), np.where(at_middle < 0, right, middle - origin)
    below = np.tri(size, dtype=bool)
    root = (low + high) / 2
    for _ in range(MOST_STEPS):
        share = weights / (gaps - root[:, None])
        value = 1 + share.sum(axis=1)
        slopes = share / (gaps - root[:, None])
        slope = slopes.sum(axis=1)
        slope_below = np.where(below, slopes, 0).sum(axis=1)
        low, high = np.where(value < 0, root, low), np.where(value < 0, high, root)
        # a function with the two poles around the root, with the same value and slopes, has this root
        one, other = left - root, right - root
        c = value - one * slope_below - other * (slope - slope_below)
        a = (one + other) * value - one * other * slope
        b = one * other * value
        with np.errstate(all="ignore"):
            turn = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
            step = np.where(a <= 0, (a - turn) / (2 * c), 2 * b / (a + turn))
        moved = root + step
        moved = np.where((moved > low) & (moved < high), moved, (low + high) / 2)
        done = np.abs(value) <= 4 * EPSILON * (1 + np.abs(share).sum(axis=1))
        root = np.where(done, root, moved)
        if done.all():
            break
    return origin + root, gaps - root[:, None]


class Spectrum:
    """Eigenvalues (ascending) and eigenvectors of the scatter of vectors around their mean."""

    def __init__(self, dimension: int) -> None:
        self.n, self.sums = 0, np.zeros(dimension)
        self.values, self.vectors = np.zeros(dimension), np.eye(dimension)

    def add_square(self, vector: np.ndarray) -> None:
        """Add the product of a vector with itself to the matrix: a rank-one update."""
        values, vectors = self.values, self.vectors
        weights = vectors.T @ vector
        total = weights @ weights
        least = 8 * EPSILON * max(values[-1], total)
        if not total > 0:
            return
        # of eigenvectors with equal eigenvalues, one can be turned towards the vector
        bounds = np.flatnonzero(np.diff(values) > least) + 1
        for first, last in zip([0, *bounds], [*bounds, len(values)], strict=True):
            if last - first > 1 and np.abs(weights[first : last - 1]).max() * np.sqrt(total) > least:
                mirror = weights[first:last].copy()
                length = -np.copysign(np.linalg.norm(mirror), mirror[-1])
                mirror[-1] -= length
                turned = vectors[:, first:last]
                turned -= np.outer(turned @ mirror, mirror) * (2 / (mirror @ mirror))
                weights[first:last] = 0
                weights[last - 1] = length
        # eigenvectors that are at right angles to the vector stay as they are
        met = np.flatnonzero(np.abs(weights) * np.sqrt(total) > least)
        poles, part = values[met], weights[met]
        if len(met):
            roots, distances = secular_roots(poles, part * part)
            # the weights for which these roots are exact give eigenvectors at right angles
            between = poles[:, None] - poles
            np.fill_diagonal(between, -1.0)
            exact = np.sqrt(np.abs(np.prod(distances / between, axis=0)))
            turned = np.copysign(exact, part) / distances
            turned /= np.linalg.norm(turned, axis=1, keepdims=True)
            vectors[:, met] = vectors[:, met] @ turned.T
            values[met] = roots
        order = np.argsort(values, kind="stable")
        self.values, self.vectors = values[order], vectors[:, order]

    def _merge_means(self, n: int, sums: np.ndarray) -> None:
        if self.n:
            apart = sums / n - self.sums / self.n
            self.add_square(apart * np.sqrt(self.n * n / (self.n + n)))
        self.n, self.sums = self.n + n, self.sums + sums

    def add(self, rows: np.ndarray) -> None:
        """Add vectors. Many are first condensed to as many as they have dimensions, by a QR decomposition."""
        if len(rows):
            centred = rows - rows.mean(axis=0)
            for vector in np.linalg.qr(centred, mode="r") if len(rows) > rows.shape[1] else centred:
                self.add_square(vector)
            self._merge_means(len(rows), rows.sum(axis=0))

    def merge(self, other: Spectrum) -> None:
        """Add the vectors that another spectrum was made of."""
        if other.n:
            for value, vector in zip(other.values, other.vectors.T, strict=True):
                self.add_square(vector * np.sqrt(max(value, 0.0)))
            self._merge_means(other.n, other.sums)
