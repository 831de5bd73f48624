"""Non-negative least squares for sparse matrices, using the Lawson-Hanson active-set method."""

from itertools import cycle, islice

import numpy as np

TOLERANCE = 1e-7
SECTIONS = 7
STEPS_PER_ROW = 20


def nonnegative_least_squares(columns: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the `x >= 0` that minimizes `||A @ x - target||`, with at most as many nonzeros as `A` has rows.

    `A[i, j]` is the number of times row index `i` occurs in `columns[j]`. Row 0 is padding and is ignored.
    """
    scale = max(float(target[1:].max(initial=0)), 1.0)
    active_set = _ActiveSet(columns, target / scale)
    norms = np.sqrt(
        ((columns[:, :, None] == columns[:, None, :]) & (columns[:, :, None] > 0)).sum(
            axis=(1, 2)
        )
    )
    # Partial pricing: search one section per iteration, and stop when no section has an improving column.
    sections = [
        np.arange(start, len(columns), SECTIONS)
        for start in range(min(SECTIONS, len(columns)))
    ]
    pricing_data = [
        (section, columns[section].T.copy(), norms[section]) for section in sections
    ]
    stalled_steps = 0
    for section, row_indices, section_norms in islice(
        cycle(pricing_data), STEPS_PER_ROW * len(target)
    ):
        gradients = active_set.residual().take(row_indices).sum(axis=0)
        best_index = (gradients / section_norms).argmax()
        stalled_steps = (
            0
            if gradients[best_index] > TOLERANCE
            and active_set.enter(section[best_index], gradients[best_index])
            else stalled_steps + 1
        )
        if stalled_steps == len(sections):
            break
    solution = np.zeros(len(columns))
    solution[active_set.chosen] = active_set.values * scale
    return solution


class _ActiveSet:
    """The active columns and their coefficients. `factor @ factor.T` is the inverse of their Gram matrix."""

    def __init__(self, columns: np.ndarray, target: np.ndarray):
        self.columns, self.wanted = columns, target
        self.chosen = np.zeros(0, np.int64)
        self.values = np.zeros(0)
        self.factor = np.zeros((len(target), len(target)))

    def residual(self) -> np.ndarray:
        row_indices = self.columns[self.chosen]
        residual = self.wanted - np.bincount(
            row_indices.ravel(),
            self.values.repeat(row_indices.shape[1]),
            len(self.wanted),
        )
        residual[0] = 0
        return residual

    def enter(self, column_index: int, gradient: float) -> bool:
        """Add a column and re-solve for non-negative coefficients, or return False if it is linearly dependent."""
        size = len(self.chosen)
        dense_column = np.bincount(
            self.columns[column_index], minlength=len(self.wanted)
        )
        dense_column[0] = 0
        dot_products = dense_column[self.columns[self.chosen]].sum(axis=1)
        nonzero_indices = np.flatnonzero(dot_products)
        projection = dot_products[nonzero_indices] @ self.factor[nonzero_indices, :size]
        schur_complement = dense_column @ dense_column - projection @ projection
        if schur_complement < TOLERANCE:
            return False
        direction = np.append(-(self.factor[:size, :size] @ projection), 1)
        self.factor[size, :size], self.factor[: size + 1, size] = (
            0,
            direction / np.sqrt(schur_complement),
        )
        self.chosen, self.values = np.append(self.chosen, column_index), np.append(
            self.values, 0
        )

        solution = self.values + direction * gradient / schur_complement
        while len(negative_indices := np.flatnonzero(solution < 0)):
            step_sizes = self.values[negative_indices] / (
                self.values[negative_indices] - solution[negative_indices]
            )
            self.values = np.maximum(
                self.values + step_sizes.min() * (solution - self.values), 0
            )
            solution = self._leave(negative_indices[step_sizes.argmin()], solution)
        self.values = solution
        return True

    def _leave(self, index: int, solution: np.ndarray) -> np.ndarray:
        """Remove a column using a Householder reflection and return the least-squares solution for the rest."""
        size = len(self.chosen)
        factor = self.factor[:size, :size]
        reflector = factor[index].copy()
        inverse_gram_column = factor @ reflector
        signed_norm = np.copysign(np.linalg.norm(reflector), reflector[-1])
        solution = (
            solution
            - inverse_gram_column * solution[index] / inverse_gram_column[index]
        )
        reflector[-1] += signed_norm
        factor -= np.outer(
            (inverse_gram_column + signed_norm * factor[:, -1])
            * 2
            / (reflector @ reflector),
            reflector,
        )
        for array in (factor, self.chosen, self.values, solution):
            array[index] = array[-1]
        self.chosen, self.values = self.chosen[:-1], self.values[:-1]
        return solution[:-1]
