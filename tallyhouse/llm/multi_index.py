"""Product quantiser for an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector is quantised with a separate codebook. The pair of centroids identifies the
vector's cell, so two codebooks of k centroids give k * k cells. A query's distance to a cell is the
sum of its halves' distances to the two centroids, where distance is the negative inner product.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush, heapreplace
from itertools import islice

import numpy as np

KMEANS_ITERATIONS = 12
# Relative to an inner product's terms. Floating-point differences across machines are far smaller.
ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Quantiser:
    """Centroid codebooks for the first and second halves of a vector."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_centroids: int) -> "Quantiser":
        """Run k-means on each half of the vectors. ``sample`` must be in random order."""
        return cls(
            *[
                _fit_kmeans(half, num_centroids)
                for half in np.array_split(sample, 2, axis=1)
            ]
        )

    @property
    def cell_count(self) -> int:
        return len(self.first) * len(self.second)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell ID of each vector."""
        first_half, second_half = np.array_split(vectors, 2, axis=1)
        return _find_nearest_centroids(first_half, self.first) * len(
            self.second
        ) + _find_nearest_centroids(second_half, self.second)

    def distances(self, queries: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return each cell's distance to a query, or a row of distances for a matrix of queries."""
        row_dists, column_dists = self._half_distances(queries)
        rows, columns = np.divmod(cells, len(self.second))
        return row_dists[rows] + column_dists[columns]

    def visit(
        self,
        query: np.ndarray,
        min_cells: int,
        cell_sizes: np.ndarray,
        min_entries: int,
    ) -> tuple[np.ndarray, float]:
        """Return the cells to probe for a query, and the search radius.

        Takes the nearest ``min_cells`` cells, then more until they hold ``min_entries`` entries.
        Cells tied with the last are included, so the probed cells are exactly those within the
        radius, and callers can pass the radius instead of the cell list.
        """
        traversal = self.traverse(query)
        cells = list(islice(traversal, min_cells))
        remaining_entries = min_entries - cell_sizes[cells].sum()
        while remaining_entries > 0 and len(cells) < self.cell_count:
            cells.append(next(traversal))
            remaining_entries -= cell_sizes[cells[-1]]
        max_component = max(np.abs(self.first).max(), np.abs(self.second).max())
        radius = (
            self.distances(query, cells[-1])
            + ROUNDING_TOLERANCE * np.abs(query).sum() * max_component
        )
        row_dists, column_dists = self._half_distances(query)
        num_within_radius = np.searchsorted(
            np.sort(column_dists), radius - row_dists, "right"
        ).sum()
        cells += islice(traversal, max(num_within_radius - len(cells), 0))
        return np.array(cells), float(radius)

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Lazily yield all cells in order of increasing distance, using a min-heap.

        With each half's centroids sorted by distance, the cells form a matrix with ascending rows
        and columns. The heap holds the next cell of every row started so far.
        """
        row_dists, column_dists = self._half_distances(query)
        rows = np.argsort(row_dists, kind="stable")
        columns = np.argsort(column_dists, kind="stable")
        row_dists = row_dists[rows].tolist()
        column_dists = column_dists[columns].tolist()
        rows = (rows * len(columns)).tolist()
        columns = columns.tolist()
        heap = [(row_dists[0] + column_dists[0], 0, 0)]
        while heap:
            _, row, column = heap[0]
            yield rows[row] + columns[column]
            if column + 1 < len(columns):
                heapreplace(
                    heap, (row_dists[row] + column_dists[column + 1], row, column + 1)
                )
            else:
                heappop(heap)
            if column == 0 and row + 1 < len(rows):
                heappush(heap, (row_dists[row + 1] + column_dists[0], row + 1, 0))

    def _half_distances(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first_half, second_half = np.array_split(queries.T, 2)
        return -(self.first @ first_half), -(self.second @ second_half)


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmax(points @ centroids.T - (centroids**2).sum(axis=1) / 2, axis=1)


def _fit_kmeans(points: np.ndarray, num_centroids: int) -> np.ndarray:
    """Fit centroids with Lloyd's algorithm, initialized from the first distinct points."""
    first_indices = {
        point.tobytes(): idx for idx, point in reversed(list(enumerate(points)))
    }
    centroids = points[sorted(first_indices.values())[:num_centroids]]
    for _ in range(KMEANS_ITERATIONS):
        assignments = _find_nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, points)
        counts = np.bincount(assignments, minlength=len(centroids))[:, None]
        centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
    return centroids
