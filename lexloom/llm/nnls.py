"""Non-negative least squares for wide matrices with sparse columns.

Implements the active-set method of Lawson and Hanson, "Solving least squares problems" (1974). The solution has at
most one nonzero coefficient per matrix row, so rounding it to integers introduces little error.
"""

import numpy as np

_TOLERANCE = 1e-9


def solve(
    columns: np.ndarray,
    weights: np.ndarray,
    target: np.ndarray,
    min_slope: float = 1e-6,
) -> np.ndarray:
    """Return the x >= 0 that minimizes the sum of `weights * (A @ x - target) ** 2`.

    Row j of `columns` lists the row indices at which column j of A is 1; an index listed twice gives a 2. Iteration
    stops when no inactive column reduces the error with a slope greater than `min_slope`.
    """
    active = _ActiveSet(columns, weights, target)
    row_indices = np.ascontiguousarray(columns.T)
    coefs = np.zeros(0)
    # In exact arithmetic no active set repeats. The iteration limit only guards against cycles from rounding errors.
    for _ in range(10 * len(target) if len(columns) else 0):
        weighted_residual = weights * (target - active.combine(coefs))
        slopes = sum(weighted_residual.take(rows) for rows in row_indices)
        best_column = slopes.argmax()
        if slopes[best_column] <= min_slope or not active.add(best_column):
            break
        coefs = np.append(coefs, 0)
        while (is_negative := active.solution < -_TOLERANCE).any():
            # Step towards the unconstrained solution until a coefficient reaches zero, then remove that column.
            step_sizes = np.divide(
                coefs,
                coefs - active.solution,
                out=np.full(len(coefs), np.inf),
                where=is_negative,
            )
            coefs = np.delete(
                coefs + step_sizes.min() * (active.solution - coefs),
                step_sizes.argmin(),
            )
            active.remove(step_sizes.argmin())
        coefs = active.solution.clip(0)
    return np.bincount(active.members, coefs, len(columns))


class _ActiveSet:
    """The active columns and their unconstrained least-squares `solution`.

    Maintains a factor R such that R @ R.T is their inverse Gram matrix, so updates take quadratic instead of cubic time.
    """

    def __init__(self, columns: np.ndarray, weights: np.ndarray, target: np.ndarray):
        self.members = np.zeros(0, np.int64)
        self.solution = np.zeros(0)
        self._columns = columns
        self._weights = weights
        self._projections = (weights * target)[columns].sum(axis=1)
        self._root = np.zeros((len(target) + 1, len(target) + 1))

    def combine(self, coefs: np.ndarray) -> np.ndarray:
        rows = self._columns[self.members]
        return np.bincount(
            rows.ravel(), coefs.repeat(rows.shape[1]), len(self._weights)
        )

    def add(self, column: int) -> bool:
        """Add a column to the active set, or return False if it is linearly dependent on the active columns."""
        size = len(self.members)
        rows = self._columns[column]
        weighted = self._weights * np.bincount(rows, minlength=len(self._weights))
        # Unlike `@`, einsum starts no threads, whose overhead would dominate these thousands of small products.
        projection = np.einsum(
            "i,ij",
            weighted[self._columns[self.members]].sum(axis=1),
            self._root[:size, :size],
        )
        residual_norm_sq = weighted[rows].sum() - projection @ projection
        if residual_norm_sq <= _TOLERANCE:
            return False
        direction = np.append(
            -np.einsum("ij,j", self._root[:size, :size], projection), 1
        ) / np.sqrt(residual_norm_sq)
        self._root[size, :size], self._root[: size + 1, size] = 0, direction
        self.members = np.append(self.members, column)
        self.solution = np.append(self.solution, 0) + direction * (
            direction @ self._projections[self.members]
        )
        return True

    def remove(self, index: int) -> None:
        """Remove a member: a Householder reflection moves its row of R into the last column, then both are dropped."""
        factor = self._root[: len(self.members), : len(self.members)]
        reflector = factor[index].copy()
        reflector[-1] += np.copysign(np.linalg.norm(reflector), reflector[-1])
        reflector *= np.sqrt(2) / np.linalg.norm(reflector)
        # Process rows in blocks so they stay in the CPU cache between the read and the update.
        for block in np.array_split(factor, len(factor) // 32 + 1):
            block -= np.outer(block @ reflector, reflector)
        self.solution = np.delete(
            self.solution - factor[:, -1] * (self.solution[index] / factor[index, -1]),
            index,
        )
        self.members = np.delete(self.members, index)
        factor[index:-1] = factor[index + 1 :]
