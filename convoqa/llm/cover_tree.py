"""A cover tree for exact top-k integer inner product search within a score range.

Vectors are mapped onto the unit sphere, where the angle to a query determines the inner product. A node
at level ``i`` has all its points within ``BASE ** i`` of its centre, and its children's centres, the first
of which is its own, are more than ``BASE ** (i - 1)`` apart. The angle to a centre, plus or minus the
covering radius, therefore gives lower and upper bounds for every score in the subtree. See Beygelzimer,
Kakade and Langford, "Cover trees for nearest neighbor" (2006).
"""

import heapq
import math
from collections import defaultdict
from typing import NamedTuple

import numpy as np

from convoqa.llm.vectors import augment_to_unit_norm
from convoqa.operators.tiling import top_k_indices_per_group

BASE = 1.3
MAX_LEAF_SIZE = 64
SCORE_LIMIT = 2**62

# In radians. Much larger than the rounding error of an angle, so bounds are never too tight.
_TOLERANCE = 1e-6

# Priority buckets per unit of cosine. Queries whose bounds fall in the same bucket visit a node as one batch.
_PRIORITY_STEPS = 8

_MATMUL_BATCH_SIZE = 256


class Node(NamedTuple):
    """A tree node. ``radius`` is its covering angle, and ``leaves`` are the points not assigned to any child."""

    centre: int
    radius: float
    leaves: np.ndarray
    children: list[int]


class RangeQueries(NamedTuple):
    """A batch of queries for scores in ``[low, high]``. Each query excludes the points that share its tag."""

    vectors: np.ndarray
    tags: np.ndarray
    low: np.ndarray
    high: np.ndarray


class CoverTree:
    """An index over the rows of an integer matrix. ``verified`` counts the exact scores computed by searches."""

    def __init__(
        self, vectors: np.ndarray, tags: np.ndarray, leaf_size: int = MAX_LEAF_SIZE
    ):
        self.vectors = vectors
        self.tags = tags
        self.leaf_size = leaf_size
        self.longest = np.linalg.norm(vectors.astype(float), axis=1).max()
        self.points = augment_to_unit_norm(vectors, self.longest)
        self.nodes: list[Node] = []
        self.verified = 0
        self._grow(np.arange(len(vectors)))

    def _grow(self, indices: np.ndarray) -> int:
        """Build the subtree centred on ``indices[0]``, appending nodes in post-order, and return its root's index."""
        points = self.points[indices]
        max_distance = math.sqrt(max(2 - 2 * (points @ points[0]).min(), 0))
        leaves, children = indices, []
        if len(indices) > self.leaf_size and max_distance > _TOLERANCE:
            level = math.ceil(math.log(max_distance, BASE) - 0.01)
            groups = [
                indices[group]
                for group in _build_greedy_net(points, BASE ** (level - 1))
            ]
            # Scoring a small group directly is cheaper than computing bounds for it.
            min_node_size = max(self.leaf_size // 2, 2)
            leaves = np.concatenate(
                [
                    indices[:0],
                    *(group for group in groups if len(group) < min_node_size),
                ]
            )
            children = [
                self._grow(group) for group in groups if len(group) >= min_node_size
            ]
        self.nodes.append(
            Node(
                indices[0],
                2 * math.asin(min(max_distance / 2, 1)) + _TOLERANCE,
                leaves,
                children,
            )
        )
        return len(self.nodes) - 1

    def search(
        self, windows: RangeQueries, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the top ``k`` points per query as query indices, row indices and scores. Ties go to the earlier row.

        The search is best-first by upper bound. A query prunes the nodes whose bounds fall outside
        its score range or below its current ``k``-th best score.
        """
        top_k = _TopK(windows, k)
        norms = np.linalg.norm(windows.vectors.astype(float), axis=1)
        directions = augment_to_unit_norm(windows.vectors, norms)
        max_scores = norms * self.longest
        # Doubles represent every partial sum below 2 ** 53 exactly, and multiply much faster than integers.
        exact_dtype = np.float64 if max_scores.max(initial=0) < 2**52 else np.int64
        queries = windows.vectors.astype(exact_dtype)
        root_bounds = np.minimum(max_scores + 1, windows.high)

        root_key = (0, 1 - len(self.nodes))
        frontier = [root_key]
        pending = defaultdict(
            list, {root_key: [(np.arange(len(queries)), root_bounds)]}
        )
        while frontier:
            key = heapq.heappop(frontier)
            node, (active, bound) = self.nodes[-key[1]], map(
                np.concatenate, zip(*pending.pop(key), strict=True)
            )
            active, bound = (
                active[bound >= top_k.floor[active]],
                bound[bound >= top_k.floor[active]],
            )
            active_queries = queries[active]
            for start in range(
                0, len(node.leaves) if len(active) else 0, _MATMUL_BATCH_SIZE
            ):
                leaves = node.leaves[start : start + _MATMUL_BATCH_SIZE]
                top_k.offer(
                    active,
                    leaves,
                    active_queries @ self.vectors[leaves].astype(exact_dtype).T,
                    self.tags[leaves],
                )
                self.verified += len(active) * len(leaves)

            centres = self.points[[self.nodes[child].centre for child in node.children]]
            angles = (
                np.arccos(np.clip(centres @ directions[active].T, -1, 1))
                if node.children
                else ()
            )
            for child, angle in zip(node.children, angles, strict=True):
                radius = self.nodes[child].radius
                upper = np.minimum(
                    max_scores[active]
                    * (np.cos(np.maximum(angle - radius, 0)) + _TOLERANCE),
                    bound,
                )
                lower = max_scores[active] * (
                    np.cos(np.minimum(angle + radius, np.pi)) - _TOLERANCE
                )
                in_range = (upper >= top_k.floor[active]) & (
                    lower <= windows.high[active]
                )
                priorities = (
                    (root_bounds[active] - upper)
                    / np.maximum(max_scores[active], 1)
                    * _PRIORITY_STEPS
                ).astype(np.int64)
                for priority in np.unique(priorities[in_range]).tolist():
                    if (priority, -child) not in pending:
                        heapq.heappush(frontier, (priority, -child))
                    selected = in_range & (priorities == priority)
                    pending[priority, -child].append(
                        (active[selected], upper[selected])
                    )
        return top_k.found()


def _build_greedy_net(points: np.ndarray, radius: float) -> list[np.ndarray]:
    """Greedily group unit vectors within ``radius`` of a centre: the first point not covered by an earlier group."""
    uncovered, groups = np.arange(len(points)), []
    while len(uncovered):
        within_radius = (
            points[uncovered[:64]] @ points[uncovered].T >= 1 - radius**2 / 2
        )
        np.fill_diagonal(within_radius, True)
        unassigned = np.ones(len(uncovered), bool)
        for centre, covered in enumerate(within_radius):
            if unassigned[centre]:
                groups.append(uncovered[covered & unassigned])
                unassigned &= ~covered
        uncovered = uncovered[unassigned]
    return groups


class _TopK:
    """The running top ``k`` points for each query. ``floor`` is the minimum score a new candidate must reach."""

    def __init__(self, windows: RangeQueries, k: int):
        self.windows = windows
        self.k = k
        self.floor = windows.low.copy()
        self.points = np.full((len(self.floor), k), -1)
        self.scores = np.full((len(self.floor), k), -SCORE_LIMIT)

    def offer(
        self,
        active: np.ndarray,
        points: np.ndarray,
        scores: np.ndarray,
        tags: np.ndarray,
    ) -> None:
        """Update the top ``k`` from the matrix of ``scores`` between the ``active`` queries and ``points``."""
        eligible = (scores >= self.floor[active, None].astype(scores.dtype)) & (
            self.windows.tags[active, None] != tags
        )
        eligible &= scores <= self.windows.high[active, None].astype(scores.dtype)
        if np.count_nonzero(eligible) > 4 * self.k * len(active):
            eligible &= (
                scores
                >= np.partition(
                    np.where(eligible, scores, -SCORE_LIMIT), -self.k, axis=1
                )[:, -self.k, None]
            )
        row, column = np.divmod(np.flatnonzero(eligible), len(points))
        updated = np.unique(active[row])
        query_idx = np.concatenate([active[row], np.repeat(updated, self.k)])
        points = np.concatenate([points[column], self.points[updated].ravel()])
        scores = np.concatenate(
            [scores[row, column].astype(np.int64), self.scores[updated].ravel()]
        )
        top_idx = top_k_indices_per_group(query_idx, scores, points, self.k).reshape(
            -1, self.k
        )
        self.points[updated], self.scores[updated] = points[top_idx], scores[top_idx]
        self.floor[updated] = np.maximum(self.floor[updated], self.scores[updated, -1])

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        query_idx, rank = np.nonzero(self.points >= 0)
        return query_idx, self.points[query_idx, rank], self.scores[query_idx, rank]
