"""A geometric near-neighbour access tree (GNAT; Brin, 1995) for inner product range queries.

An extra coordinate maps all rows onto the unit sphere, and queries are normalized onto its equator.
The distance from a query to a row then decreases as their inner product increases, so a score range
corresponds to an annulus around the query. Each node assigns its rows to the nearest of several
pivots and stores the distance range from every pivot to every subtree. By the triangle inequality,
a subtree can be pruned if its range from any pivot cannot intersect the annulus.

Distances are used only for pruning, with a tolerance for rounding error. Leaf rows get exact
integer scores.
"""

from dataclasses import dataclass

import numpy as np

FAN_OUT = 12
LEAF_ROWS = 512

# Distances on the unit sphere are computed with square roots, which lose half of a double's
# precision near zero.
_MARGIN = 1e-5

_EXACT_DOUBLE_LIMIT = 2.0**52
_NO_SCORE = -(2**63) + 1


def row_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the Euclidean norm of each row."""
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64))


def lift_to_unit_sphere(vectors: np.ndarray, radius: float) -> np.ndarray:
    """Map rows with norm at most ``radius`` onto the unit sphere, prepending a coordinate."""
    extra_coord = np.sqrt((1 - (row_norms(vectors) / radius) ** 2).clip(0))
    return np.column_stack([extra_coord, vectors / radius])


def pairwise_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    """Return distances between two sets of unit vectors, treating missing coordinates as zero."""
    dims = min(points.shape[1], other_points.shape[1])
    return _chord_distance(points[:, :dims] @ other_points[:, :dims].T)


def sample_farthest_points(points: np.ndarray, count: int) -> np.ndarray:
    """Select up to ``count`` distinct points by greedy farthest-point sampling."""
    selected = [0]
    min_distances = pairwise_distances(points, points[:1])[:, 0]
    while len(selected) < count and min_distances.max() > _MARGIN:
        selected.append(min_distances.argmax())
        min_distances = np.minimum(
            min_distances, pairwise_distances(points, points[selected[-1:]])[:, 0]
        )
    return points[selected]


def _chord_distance(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt((2 - 2 * cosines).clip(0))


class RangeQueries:
    """A batch of integer query vectors, each with an inclusive score range."""

    def __init__(
        self, vectors: np.ndarray, low: np.ndarray, high: np.ndarray, radius: float
    ):
        self.vectors = vectors
        self.low = low.copy()
        self.high = high
        norms = row_norms(vectors)
        self.reach = radius * norms
        # A zero query cannot be normalized. It stays at the origin, equidistant from every row.
        self.points = np.column_stack(
            [np.zeros(len(norms)), vectors / norms.clip(1)[:, None]]
        )

    def annuli(self, query_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the inner and outer search radii of the given queries as column vectors."""
        max_scores = self.reach[query_ids].clip(1)
        inner, outer = (
            _chord_distance(bound[query_ids] / max_scores)[:, None]
            for bound in (self.high, self.low)
        )
        return inner - _MARGIN, outer + _MARGIN


@dataclass(frozen=True)
class Split:
    """A node's pivots, with the minimum and maximum distance from pivot ``i`` to subtree ``j``."""

    points: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray

    def bounds(self, query_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the distance from each query to each subtree's rows."""
        distances = pairwise_distances(query_points, self.points)
        lower = np.zeros(distances.shape)
        upper = np.full(distances.shape, np.inf)
        for pivot_dist, min_dist, max_dist in zip(
            distances.T[:, :, None], self.nearest, self.farthest
        ):
            np.maximum(
                lower,
                np.maximum(min_dist - pivot_dist, pivot_dist - max_dist),
                out=lower,
            )
            np.minimum(upper, pivot_dist + max_dist, out=upper)
        return lower, upper

    def reaches(self, queries: RangeQueries) -> np.ndarray:
        """Return whether each query's annulus overlaps each subtree's distance bounds."""
        lower, upper = self.bounds(queries.points)
        inner, outer = queries.annuli(np.arange(len(lower)))
        return (lower <= outer) & (upper >= inner)


@dataclass(frozen=True)
class _Node:
    rows: np.ndarray
    split: Split | None = None
    children: tuple["_Node", ...] = ()


class RangeTree:
    """An index over one block of integer vectors. ``scored`` counts the inner products computed."""

    def __init__(self, vectors: np.ndarray, leaf_rows: int = LEAF_ROWS):
        self._vectors = vectors
        self._leaf_rows = leaf_rows
        self.radius = max(row_norms(vectors).max(), 1.0)
        self.scored = 0
        max_depth = 2 * len(vectors).bit_length()
        self._root = self._grow(
            np.arange(len(vectors)),
            lift_to_unit_sphere(vectors, self.radius),
            max_depth,
        )

    def best(
        self,
        queries: RangeQueries,
        count: int,
        row_tags: np.ndarray,
        excluded_tags: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query indices, row indices and scores of the top ``count`` rows in each range.

        Each query skips rows with its excluded tag. Ties are broken by lowest row index. Once a
        query has ``count`` results, its annulus narrows to the scores that could replace one.
        """
        top_k = _TopK(queries, count)

        def visit(node: _Node, query_ids: np.ndarray) -> None:
            if node.split is None:
                for begin in range(0, len(node.rows), self._leaf_rows):
                    rows = node.rows[begin : begin + self._leaf_rows]
                    is_allowed = row_tags[rows] != excluded_tags[query_ids, None]
                    top_k.offer(
                        query_ids,
                        rows,
                        self._scores(queries, query_ids, rows),
                        is_allowed,
                    )
                return
            lower, upper = node.split.bounds(queries.points[query_ids])
            # Visit each query's most promising subtree first, as it narrows the annulus most.
            is_nearest = lower.argmin(axis=1)[:, None] == np.arange(len(node.children))
            for pass_mask in (is_nearest, ~is_nearest):
                for i, child in enumerate(node.children):
                    inner, outer = (
                        radius[:, 0] for radius in queries.annuli(query_ids)
                    )
                    overlaps = (lower[:, i] <= outer) & (upper[:, i] >= inner)
                    if len(child_query_ids := query_ids[overlaps & pass_mask[:, i]]):
                        visit(child, child_query_ids)

        visit(self._root, np.arange(len(queries.vectors)))
        return top_k.found()

    def _grow(
        self, rows: np.ndarray, points: np.ndarray, remaining_depth: int
    ) -> _Node:
        pivot_count = (
            min(FAN_OUT, -(-len(rows) // self._leaf_rows)) if remaining_depth else 1
        )
        pivots = sample_farthest_points(points, pivot_count)
        if len(pivots) == 1:
            return _Node(rows)
        distances = pairwise_distances(points, pivots)
        clusters = [
            np.flatnonzero(mask)
            for mask in distances.argmin(axis=1) == np.c_[: len(pivots)]
        ]
        min_dist = np.column_stack(
            [distances[cluster].min(axis=0) for cluster in clusters]
        )
        max_dist = np.column_stack(
            [distances[cluster].max(axis=0) for cluster in clusters]
        )
        children = tuple(
            self._grow(rows[cluster], points[cluster], remaining_depth - 1)
            for cluster in clusters
        )
        return _Node(rows, Split(pivots, min_dist, max_dist), children)

    def _scores(
        self, queries: RangeQueries, query_ids: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        self.scored += len(query_ids) * len(rows)
        dims = min(queries.vectors.shape[1], self._vectors.shape[1])
        exact_dtype = (
            np.float64
            if queries.reach[query_ids].max() < _EXACT_DOUBLE_LIMIT
            else np.int64
        )
        query_vectors = queries.vectors[query_ids, :dims]
        row_vectors = self._vectors[rows, :dims]
        return (
            query_vectors.astype(exact_dtype) @ row_vectors.astype(exact_dtype).T
        ).astype(np.int64)


class _TopK:
    """The top-k rows seen so far for each query, sorted by descending score."""

    def __init__(self, queries: RangeQueries, count: int):
        self._windows = queries
        self._scores = np.full((len(queries.vectors), count), _NO_SCORE)
        self._rows = np.zeros(self._scores.shape, np.int64)

    def offer(
        self,
        query_ids: np.ndarray,
        rows: np.ndarray,
        scores: np.ndarray,
        is_allowed: np.ndarray,
    ) -> None:
        low, high = self._windows.low, self._windows.high
        is_candidate = (
            is_allowed
            & (scores >= low[query_ids, None])
            & (scores <= high[query_ids, None])
        )
        query_pos, row_pos = np.divmod(np.flatnonzero(is_candidate), len(rows))
        if not len(query_pos):
            return
        updated_ids = query_ids[np.unique(query_pos)]
        count = self._scores.shape[1]
        merged_query_ids = np.concatenate(
            [query_ids[query_pos], np.repeat(updated_ids, count)]
        )
        scores = np.concatenate(
            [scores[query_pos, row_pos], self._scores[updated_ids].ravel()]
        )
        rows = np.concatenate([rows[row_pos], self._rows[updated_ids].ravel()])
        order = np.lexsort((rows, -scores, merged_query_ids))
        top_indices = order[
            np.searchsorted(merged_query_ids[order], updated_ids)[:, None]
            + np.arange(count)
        ]
        self._scores[updated_ids], self._rows[updated_ids] = (
            scores[top_indices],
            rows[top_indices],
        )
        low[updated_ids] = np.maximum(low[updated_ids], self._scores[updated_ids, -1])

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        is_filled = self._scores > _NO_SCORE
        return np.nonzero(is_filled)[0], self._rows[is_filled], self._scores[is_filled]
