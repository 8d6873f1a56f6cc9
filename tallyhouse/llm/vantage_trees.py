"""Link all 64-bit fingerprints within a given Hamming distance of each other using vantage-point trees.

Each tree node partitions fingerprints by their distance to its vantage point. By the triangle inequality, two
fingerprints within r of each other differ by at most r in that distance. The inner branch therefore also includes
fingerprints up to r beyond the boundary, which removes the need to search for pairs across branches.

This overlap is the tree's overhead, and it compounds with depth. Two fingerprints within r are within r // 2 in at
least one of their halves, so one tree is built per half, using only that narrower overlap. The top levels of each tree
partition the fingerprints into shards. Each shard's task builds the remaining subtree and compares pairs within leaves.
"""

from collections import deque
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from tallyhouse.llm.runtime import Batches, map_batches, map_groups, materialize

_ALL_BITS = 2**64 - 1
HALF_MASKS = (2**32 - 1, _ALL_BITS - (2**32 - 1))

_NODE_DTYPE = np.dtype(
    [
        ("mask", "u8"),
        ("vantage", "u8"),
        ("boundary", "i4"),
        ("overlap", "i4"),
        ("inner", "i8"),
    ]
)
_VANTAGE_TRIALS, _LARGEST_BRANCH = 4, 0.8
_SAMPLES_PER_SHARD = 64
_LEAF_SIZE = 512
_BLOCK_CELLS = 1 << 20


def find_spanning_links(
    fingerprints: DataFrame,
    max_distance: int,
    shard_size: int = 8192,
    max_sample_size: int = 1 << 18,
) -> DataFrame:
    """Return edges (node, other) that connect two ``fingerprint`` values if and only if a chain of close pairs does.

    Every pair within ``max_distance`` is found, but each shard emits at most one edge per fingerprint rather than
    all pairs. The top-level trees are fitted on 64 fingerprints per ``shard_size``, capped at ``max_sample_size``.
    The sample affects only shard balance: every fingerprint is routed, and the result doesn't depend on the sample.
    """
    points = materialize(fingerprints.select("fingerprint").distinct())
    sample_size = min(
        points.count() * _SAMPLES_PER_SHARD // shard_size, max_sample_size
    )
    sample = _to_uint64(
        points.orderBy(xxhash64("fingerprint"))
        .limit(sample_size)
        .toArrow()["fingerprint"]
    )
    routing_trees = [
        VantageTree(sample, half_mask, max_distance, _SAMPLES_PER_SHARD)
        for half_mask in HALF_MASKS
    ]
    broadcast_trees = points.sparkSession.sparkContext.broadcast(routing_trees)

    def assign_shards(batches: Batches) -> Batches:
        for batch in batches:
            for tree_index, tree in enumerate(broadcast_trees.value):
                indices, leaf_ids = tree.route(_to_uint64(batch["fingerprint"]))
                shards = leaf_ids * len(HALF_MASKS) + tree_index
                yield pa.record_batch(
                    [shards, batch["fingerprint"].take(indices)],
                    ["shard", "fingerprint"],
                )

    sharded = map_batches(points, assign_shards, "shard long, fingerprint long")
    return map_groups(
        sharded, "shard", partial(_link_shard, max_distance), "node long, other long"
    )


class VantageTree:
    """A vantage-point tree fitted to ``points``. Any two fingerprints close under ``half_mask`` share a leaf."""

    def __init__(
        self, points: np.ndarray, half_mask: int, max_distance: int, leaf_size: int
    ):
        # If the masked half can't separate the points, use the distance over all bits, with the full overlap.
        metrics = [(half_mask, max_distance // 2), (_ALL_BITS, max_distance)]
        rng = np.random.default_rng(len(points))
        nodes = []
        queue = deque([points])
        while queue:
            node_points = queue.popleft()
            split = (
                _find_best_split(node_points, metrics, rng)
                if len(node_points) > leaf_size
                else None
            )
            if split is None:
                nodes.append((0, 0, 0, 0, 0))
                continue
            nodes.append((*split, len(nodes) + len(queue) + 1))
            queue += [
                node_points[in_branch]
                for in_branch in _assign_branches(node_points, *split)
            ]
        self._nodes = np.array(nodes, _NODE_DTYPE)

    def route(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return every (point index, leaf id) pair that the triangle inequality doesn't prune."""
        indices = np.arange(len(points))
        node_ids = np.zeros(len(points), np.int64)
        while (is_internal := self._nodes["inner"][node_ids] > 0).any():
            active = indices[is_internal]
            nodes = self._nodes[node_ids[is_internal]]
            inner, outer = _assign_branches(
                points[active],
                nodes["mask"],
                nodes["vantage"],
                nodes["boundary"],
                nodes["overlap"],
            )
            indices = np.concatenate(
                [indices[~is_internal], active[inner], active[outer]]
            )
            node_ids = np.concatenate(
                [
                    node_ids[~is_internal],
                    nodes["inner"][inner],
                    nodes["inner"][outer] + 1,
                ]
            )
        return indices, node_ids


def find_close_pairs(
    points: np.ndarray, half_mask: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of index pairs within ``max_distance``.

    Such a pair is guaranteed to be found if it is also within ``max_distance // 2`` under ``half_mask``.
    """
    indices, leaf_ids = VantageTree(points, half_mask, max_distance, _LEAF_SIZE).route(
        points
    )
    order = np.argsort(leaf_ids)
    for leaf in np.split(indices[order], np.flatnonzero(np.diff(leaf_ids[order])) + 1):
        block_size = max(_BLOCK_CELLS // len(leaf), 1)
        for start in range(0, len(leaf), block_size):
            tail = leaf[start:]
            left, right = np.nonzero(
                np.bitwise_count(points[tail[:block_size], None] ^ points[tail])
                <= max_distance
            )
            yield tail[left[left < right]], tail[right[left < right]]


def _assign_branches(
    points: np.ndarray, mask, vantage, boundary, overlap
) -> tuple[np.ndarray, np.ndarray]:
    distances = np.bitwise_count((points ^ vantage) & mask)
    return distances <= boundary + overlap, distances > boundary


def _find_best_split(
    points: np.ndarray, metrics: list[tuple[int, int]], rng: np.random.Generator
) -> tuple | None:
    """Return the (mask, vantage, boundary, overlap) that minimizes the larger branch, or None if it is too large."""
    candidates = []
    for mask, overlap in metrics:
        for vantage in rng.integers(
            2**64, size=_VANTAGE_TRIALS, dtype=np.uint64
        ).tolist():
            cum_counts = np.bincount(
                np.bitwise_count((points ^ vantage) & mask), minlength=65 + overlap
            ).cumsum()
            max_branch_sizes = np.maximum(
                cum_counts[overlap:], len(points) - cum_counts[:65]
            )
            candidates.append(
                (
                    max_branch_sizes.min(),
                    (mask, vantage, int(max_branch_sizes.argmin()), overlap),
                )
            )
    branch_size, best_split = min(candidates)
    return best_split if branch_size <= _LARGEST_BRANCH * len(points) else None


def _link_shard(
    max_distance: int, shard: int, fingerprints: Sequence[int]
) -> Iterator[tuple[int, int]]:
    """Merge a shard's close pairs into connected components with union-find, and link each member to its root."""
    points = np.sort(np.array(fingerprints, np.int64))
    roots = np.arange(len(points))
    for left, right in find_close_pairs(
        points.view(np.uint64), HALF_MASKS[shard % len(HALF_MASKS)], max_distance
    ):
        while (needs_merge := roots[left] != roots[right]).any():
            left = roots[left[needs_merge]]
            right = roots[right[needs_merge]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while (roots[roots] != roots).any():
                roots = roots[roots]
    has_parent = roots != np.arange(len(points))
    return zip(points[has_parent].tolist(), points[roots[has_parent]].tolist())


def _to_uint64(fingerprints: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return fingerprints.to_numpy().view(np.uint64)
