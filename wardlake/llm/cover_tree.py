"""Cover trees over blocks of integer vectors, with dual-tree maximum inner product search.

Based on Beygelzimer, Kakade and Langford, "Cover Trees for Nearest Neighbor" (2006), and Curtin and
Ram, "Dual-tree Fast Exact Max-kernel Search" (2014).
"""

from __future__ import annotations

import io
from typing import NamedTuple

import numpy as np

from wardlake.llm.ragged import lengths_to_offsets, ragged_ranges

BASE = 1.3
MAX_CHILDREN = 64
NO_SCORE = np.iinfo(np.int64).min

_MATMUL_BATCH_SIZE = 2048
_ROUNDING_TOLERANCE = 1e-9


class CoverTree(NamedTuple):
    """An array-backed cover tree rooted at node 0.

    Node ``n`` covers ``points[first[n]:][:count[n]]``. The first of these points is its centre, and
    all are within ``radius[n]`` of it. Its children are the ``children[n]`` consecutive nodes
    starting at ``first_child[n]``.
    """

    ids: np.ndarray
    points: np.ndarray
    first: np.ndarray
    count: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray
    children: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray, leaf_size: int) -> CoverTree:
        """Build a tree, splitting nodes larger than ``leaf_size`` with a net at the next scale.

        A node shares its centre with its first child, and child centres are more than
        ``radius / BASE`` apart. Duplicate vectors stay in the same leaf.
        """
        order = np.arange(len(ids))
        float_points = points.astype(float)
        node_ranges, node_attrs = [(0, len(ids))], []
        for start, count in node_ranges:
            members = order[start : start + count]
            distances = _l2_norms(float_points[members] - float_points[members[0]])
            radius, child_sizes = distances.max(), []
            if count > leaf_size and radius > 0:
                max_centres = min(MAX_CHILDREN, 4 * count // leaf_size)
                labels, distances = _farthest_point_clustering(
                    float_points[members], distances, radius / BASE, max_centres
                )
                members[:] = members[np.lexsort([distances, labels])]
                child_sizes = np.bincount(labels)
            node_attrs.append((radius, len(node_ranges), len(child_sizes)))
            node_ranges.extend(
                zip(start + lengths_to_offsets(child_sizes), child_sizes)
            )
        columns = (
            np.array(column) for column in (*zip(*node_ranges), *zip(*node_attrs))
        )
        return cls(ids[order], points[order], *columns)

    def to_bytes(self) -> bytes:
        """Serialize the tree for a binary column, using the smallest dtype that fits the points."""
        min_dtype = np.min_scalar_type(-int(np.abs(self.points).max(initial=0)) - 1)
        buffer = io.BytesIO()
        np.savez(
            buffer, **self._replace(points=self.points.astype(min_dtype))._asdict()
        )
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, payload: bytes) -> CoverTree:
        """Deserialize a tree written by ``to_bytes``."""
        tree = cls(**np.load(io.BytesIO(payload)))
        return tree._replace(points=tree.points.astype(np.int64))


class DualTreeSearch:
    """Top-``k`` search for each point in a query tree, across any number of data trees.

    Matches are ranked by descending score, then ascending id; a point never matches its own id.
    ``scores`` and ``matches`` have one row per query, best first, with ``NO_SCORE`` marking unused
    slots. Results from each data tree tighten the pruning bounds for the next. ``scored`` counts
    the point pairs that were evaluated rather than pruned.
    """

    def __init__(self, queries: CoverTree, k: int):
        self.queries = queries
        self.scores = np.full((len(queries.ids), k), NO_SCORE)
        self.matches = np.zeros_like(self.scores)
        self.scored = 0

    def visit(self, data: CoverTree) -> None:
        """Traverse both trees, expanding the node with the larger radius in each unpruned pair."""
        queries = self.queries
        centres = data.points[data.first].astype(float)
        norms = _l2_norms(centres)
        stack = [(0, np.zeros(1, int))]
        while stack:
            query_node, nodes = stack.pop()
            rows = slice(
                queries.first[query_node],
                queries.first[query_node] + queries.count[query_node],
            )
            centre = queries.points[rows.start].astype(float)
            radius = queries.radius[query_node]
            # Any score between the two nodes is at most the score of their centres plus this slack.
            max_norm_products = (_l2_norms(centre) + radius) * (
                norms[nodes] + data.radius[nodes]
            )
            slack = (
                max_norm_products * (1 + _ROUNDING_TOLERANCE)
                - _l2_norms(centre) * norms[nodes]
            )
            bounds = centres[nodes] @ centre + slack
            is_candidate = bounds >= self.scores[rows, -1].min()
            nodes, bounds = nodes[is_candidate], bounds[is_candidate]

            is_leaf = queries.children[query_node] == 0
            to_expand = (data.children[nodes] > 0) & (
                is_leaf | (data.radius[nodes] >= radius)
            )
            if to_expand.any():
                data_children = ragged_ranges(
                    data.first_child[nodes[to_expand]], data.children[nodes[to_expand]]
                ).values
                stack.append((query_node, np.r_[nodes[~to_expand], data_children]))
            elif nodes.size and is_leaf:
                self._scan(rows, data, nodes, bounds, max_norm_products.max() < 2**53)
            elif nodes.size:
                query_children = queries.first_child[query_node] + np.arange(
                    queries.children[query_node]
                )
                stack.extend((child, nodes) for child in query_children)

    def _scan(
        self,
        rows: slice,
        data: CoverTree,
        leaves: np.ndarray,
        bounds: np.ndarray,
        use_float: bool,
    ) -> None:
        """Score ``leaves`` by descending upper bound, until none can improve the top ``k``.

        ``use_float`` selects floating point, which is much faster and is exact below ``2**53``.
        """
        order = np.argsort(-bounds)
        dtype = float if use_float else np.int64
        leaves, bounds = leaves[order], bounds[order]
        query_points = self.queries.points[rows].astype(dtype)
        target_size = 4 * self.scores.shape[1]
        while leaves.size:
            n_leaves = 1 + np.searchsorted(np.cumsum(data.count[leaves]), target_size)
            indices = ragged_ranges(
                data.first[leaves[:n_leaves]], data.count[leaves[:n_leaves]]
            ).values
            for start in range(0, len(indices), _MATMUL_BATCH_SIZE):
                batch = indices[start : start + _MATMUL_BATCH_SIZE]
                scores = query_points @ data.points[batch].astype(dtype).T
                self._offer(rows, scores.astype(np.int64), data.ids[batch])
            n_candidates = np.count_nonzero(bounds >= self.scores[rows, -1].min())
            leaves = leaves[n_leaves:n_candidates]
            bounds = bounds[n_leaves:n_candidates]
            target_size = min(4 * target_size, _MATMUL_BATCH_SIZE)

    def _offer(self, rows: slice, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge a matrix of ``scores`` into the top ``k`` matches for the queries in ``rows``."""
        self.scored += scores.size
        top_scores = self.scores[rows]
        top_ids = self.matches[rows]
        n_queries, k = top_scores.shape
        scores[self.queries.ids[rows, None] == ids] = NO_SCORE
        is_better = (scores > top_scores[:, -1:]) | (
            (scores == top_scores[:, -1:]) & (ids < top_ids[:, -1:])
        )
        row_idx, col_idx = np.nonzero(is_better)
        if row_idx.size:
            query_idx = np.r_[np.repeat(np.arange(n_queries), k), row_idx]
            merged_scores = np.r_[top_scores.ravel(), scores[is_better]]
            merged_ids = np.r_[top_ids.ravel(), ids[col_idx]]
            order = np.lexsort([merged_ids, ~merged_scores, query_idx])
            top_idx = order[
                lengths_to_offsets(np.bincount(query_idx))[:-1, None] + np.arange(k)
            ]
            top_scores[:], top_ids[:] = merged_scores[top_idx], merged_ids[top_idx]


def _farthest_point_clustering(
    points: np.ndarray, distances: np.ndarray, radius: float, max_centres: int
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster ``points`` by repeatedly adding the farthest point as a new centre.

    ``distances`` holds each point's distance to the first centre. Stops at ``max_centres``, or when
    every point is within ``radius`` of a centre. Returns each point's cluster label and distance to
    its centre.
    """
    labels = np.zeros(len(points), int)
    for label in range(1, max_centres):
        if distances.max() <= radius:
            break
        new_distances = _l2_norms(points - points[distances.argmax()])
        labels[new_distances < distances] = label
        distances = np.minimum(distances, new_distances)
    return labels, distances


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("...i,...i->...", vectors, vectors))
