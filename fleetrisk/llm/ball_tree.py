"""Exact maximum inner product search in one shard, by branch and bound over a ball tree (Ram and Gray, 2012)."""

import numpy as np

NO_SCORE = -np.iinfo(np.int64).max
LEAF_ROWS = 256

_MAX_EXACT_DOUBLE = 2.0**52
_MAX_EXACT_LONG = 2.0**63 * (1 - 1e-9)
_ROUNDING_TOLERANCE = 1e-9


class BallTreeNode:
    """A bounding ball for a set of vectors. Internal nodes split them in half along the direction of widest spread."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int = LEAF_ROWS
    ):
        self.center = vectors.mean(axis=0)
        distances = np.linalg.norm(vectors - self.center, axis=1)
        self.radius = distances.max()
        self.min_id = ids.min()
        self.children = ()
        if len(ids) <= leaf_rows:
            id_order = np.argsort(ids)
            self.ids = ids[id_order]
            self.vectors = vectors[id_order]
        else:
            left_pivot = vectors[distances.argmax()].astype(np.float64)
            right_pivot = vectors[np.linalg.norm(vectors - left_pivot, axis=1).argmax()]
            splits = np.array_split(
                np.lexsort((ids, vectors @ (right_pivot - left_pivot))), 2
            )
            self.children = tuple(
                BallTreeNode(ids[indices], vectors[indices], leaf_rows)
                for indices in splits
            )


class TopKSearch:
    """Tracks the running top ``k`` results for a batch of queries during tree traversal.

    Each query's results are initialised with a threshold score and id, so a kth-best result from another shard can
    prune this search. ``found`` marks entries from this tree, and ``scored`` counts the inner products computed.
    """

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        k: int,
        kth_scores: np.ndarray,
        kth_ids: np.ndarray,
    ):
        self.query_ids = ids
        self.vectors = vectors
        self.points = vectors.astype(np.float64)
        self.k = k
        self.norms = np.linalg.norm(self.points, axis=1)
        self.scores = np.tile(kth_scores[:, None], k)
        self.ids = np.tile(kth_ids[:, None], k)
        self.found = np.zeros(self.scores.shape, bool)
        self.scored = 0

    def run(self, tree: BallTreeNode) -> None:
        """Update each query's top-k results from the tree, excluding vectors with the query's own id."""
        queries = np.arange(len(self.query_ids))
        self._visit(tree, queries, self._bounds(tree, queries))

    def _bounds(self, node: BallTreeNode, queries: np.ndarray) -> np.ndarray:
        """Return the score upper bounds ``dot(q, center) + |q| * radius``, floored because scores are integers."""
        padded_radius = node.radius + _ROUNDING_TOLERANCE * (
            np.linalg.norm(node.center) + node.radius
        )
        return np.floor(
            self.points[queries] @ node.center + self.norms[queries] * padded_radius
        )

    def _visit(
        self, node: BallTreeNode, queries: np.ndarray, bounds: np.ndarray
    ) -> None:
        kth_scores = self.scores[queries, -1]
        kth_ids = self.ids[queries, -1]
        queries = queries[
            (bounds > kth_scores) | (bounds == kth_scores) & (node.min_id < kth_ids)
        ]
        if not len(queries):
            return
        if not node.children:
            self._scan(node, queries)
            return
        left, right = node.children
        left_bounds = self._bounds(left, queries)
        right_bounds = self._bounds(right, queries)
        # Each query visits the child with the higher upper bound first.
        left_first = left_bounds >= right_bounds
        self._visit(left, queries[left_first], left_bounds[left_first])
        self._visit(right, queries, right_bounds)
        self._visit(left, queries[~left_first], left_bounds[~left_first])

    def _scan(self, leaf: BallTreeNode, queries: np.ndarray) -> None:
        scores = self._inner_products(leaf, queries)
        self.scored += scores.size
        scores[self.query_ids[queries, None] == leaf.ids] = NO_SCORE
        has_candidates = scores.max(axis=1) >= self.scores[queries, -1]
        queries = queries[has_candidates]
        scores = scores[has_candidates]

        top_indices = np.argsort(-scores, axis=1, kind="stable")[:, : self.k]
        top_scores = np.take_along_axis(scores, top_indices, axis=1)
        scores = np.hstack([self.scores[queries], top_scores])
        ids = np.hstack([self.ids[queries], leaf.ids[top_indices]])
        found = np.hstack([self.found[queries], top_scores > NO_SCORE])
        merged_top_indices = np.lexsort((ids, -scores), axis=1)[:, : self.k]
        for target, merged in (
            (self.scores, scores),
            (self.ids, ids),
            (self.found, found),
        ):
            target[queries] = np.take_along_axis(merged, merged_top_indices, axis=1)

    def _inner_products(self, leaf: BallTreeNode, queries: np.ndarray) -> np.ndarray:
        max_norm_product = (
            self.norms[queries].max() * np.linalg.norm(leaf.vectors, axis=1).max()
        )
        if max_norm_product < _MAX_EXACT_DOUBLE:
            return (self.points[queries] @ leaf.vectors.T.astype(np.float64)).astype(
                np.int64
            )
        if max_norm_product < _MAX_EXACT_LONG:
            return self.vectors[queries] @ leaf.vectors.T
        raise OverflowError(
            "the vectors are too long for their inner products to fit in 64 bits; scale them down"
        )
