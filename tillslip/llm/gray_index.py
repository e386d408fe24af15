"""A hierarchical index for Hamming search over 64-bit fingerprints (after Tang et al., EDBT 2015).

Fingerprints that are close in Gray order differ in few bits, wherever range boundaries fall. Each node
covers a contiguous range and stores a ``mask`` of the bits its members share and a ``pattern`` of their
values. The distance between two nodes is a lower bound for all their descendants, so the search can
prune entire subtrees.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

_FAN_OUT = 4
_PAIR_BATCH_SIZE = 1 << 14
_ALL_BITS = np.uint64(0xFFFFFFFFFFFFFFFF)


class Nodes(NamedTuple):
    mask: np.ndarray
    pattern: np.ndarray

    def take(self, index: np.ndarray | slice) -> "Nodes":
        return self._make((self.mask[index], self.pattern[index]))


class HammingRadius(NamedTuple):
    """The maximum Hamming distance over all bits (``total``) and over the leading 32 bits (``leading``)."""

    total: int
    leading: int

    def admits(self, left: Nodes, right: Nodes) -> np.ndarray:
        diff_bits = (left.pattern ^ right.pattern) & left.mask & right.mask
        return (np.bitwise_count(diff_bits) <= self.total) & (
            np.bitwise_count(diff_bits >> 32) <= self.leading
        )


class Frontier(NamedTuple):
    """Node indices at one level of a tree. Leaves are at level 0."""

    level: int
    index: np.ndarray


def leaves(fingerprints: np.ndarray) -> Nodes:
    return Nodes(np.broadcast_to(_ALL_BITS, fingerprints.shape), fingerprints)


def build_parent_level(nodes: Nodes, fan_out: int) -> Nodes:
    """Build one parent for every ``fan_out`` consecutive nodes, holding the bits that they share."""
    starts = np.arange(0, len(nodes.mask), fan_out)
    ones = np.bitwise_and.reduceat(nodes.pattern & nodes.mask, starts)
    zeros = np.bitwise_and.reduceat(~nodes.pattern & nodes.mask, starts)
    return Nodes(ones | zeros, ones)


def build_tree(leaf_nodes: Nodes) -> list[Nodes]:
    """Build the tree levels bottom-up. ``leaf_nodes`` must be non-empty and in Gray order."""
    levels = [leaf_nodes]
    while len(levels[-1].mask) > 1:
        levels.append(build_parent_level(levels[-1], _FAN_OUT))
    return levels


def _descend(
    tree: list[Nodes], nodes: Frontier, paired_nodes: Frontier
) -> tuple[Frontier, Frontier]:
    children = (nodes.index[:, None] * _FAN_OUT + np.arange(_FAN_OUT)).ravel()
    in_bounds = children < len(tree[nodes.level - 1].mask)
    paired_idx = paired_nodes.index.repeat(_FAN_OUT)
    return Frontier(nodes.level - 1, children[in_bounds]), Frontier(
        paired_nodes.level, paired_idx[in_bounds]
    )


def find_near_leaf_pairs(
    left: list[Nodes],
    right: list[Nodes],
    radius: HammingRadius,
    pair_filter: Callable[[Frontier, Frontier], np.ndarray] | None = None,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield leaf pairs within ``radius`` in bounded batches, pruning node pairs that fail ``pair_filter``."""
    root = np.zeros(1, np.intp)
    stack = [(Frontier(len(left) - 1, root), Frontier(len(right) - 1, root))]
    while stack:
        left_nodes, right_nodes = stack.pop()
        in_radius = radius.admits(
            left[left_nodes.level].take(left_nodes.index),
            right[right_nodes.level].take(right_nodes.index),
        )
        candidates = np.flatnonzero(
            in_radius & pair_filter(left_nodes, right_nodes)
            if pair_filter
            else in_radius
        )
        for start in range(0, len(candidates), _PAIR_BATCH_SIZE):
            batch = candidates[start : start + _PAIR_BATCH_SIZE]
            left_batch = Frontier(left_nodes.level, left_nodes.index[batch])
            right_batch = Frontier(right_nodes.level, right_nodes.index[batch])
            if left_nodes.level > right_nodes.level:
                stack.append(_descend(left, left_batch, right_batch))
            elif right_nodes.level:
                stack.append(_descend(right, right_batch, left_batch)[::-1])
            else:
                yield left_batch.index, right_batch.index


def _union_pairs(
    roots: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Apply vectorised union-find to the pairs and return the smallest index in each element's component."""
    roots = roots.copy()
    while (is_disjoint := roots[left_idx] != roots[right_idx]).any():
        left_idx = roots[left_idx[is_disjoint]]
        right_idx = roots[right_idx[is_disjoint]]
        np.minimum.at(
            roots, np.maximum(left_idx, right_idx), np.minimum(left_idx, right_idx)
        )
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def _common_roots(roots: np.ndarray) -> list[np.ndarray]:
    """Return, per level, the union-find root shared by all of each node's leaves, or -1 if they differ."""
    levels = [roots]
    while len(levels[-1]) > 1:
        starts = np.arange(0, len(levels[-1]), _FAN_OUT)
        min_roots = np.minimum.reduceat(levels[-1], starts)
        levels.append(
            np.where(
                min_roots == np.maximum.reduceat(levels[-1], starts), min_roots, -1
            )
        )
    return levels


def union_near_leaves(
    left: list[Nodes], right: list[Nodes], radius: HammingRadius, roots: np.ndarray
) -> np.ndarray:
    """Merge the components of leaves within ``radius``. Pass the same tree twice for a self-join.

    ``roots`` covers the left leaves, then the right. Node pairs already in a single component are pruned,
    which avoids enumerating every pair in a dense cluster.
    """
    n_left = len(left[0].mask)
    offset = len(roots) - len(right[0].mask)
    left_roots, right_roots = _common_roots(roots[:n_left]), _common_roots(
        roots[offset:]
    )

    def should_visit(left_nodes: Frontier, right_nodes: Frontier) -> np.ndarray:
        common_roots = left_roots[left_nodes.level][left_nodes.index]
        is_candidate = (common_roots < 0) | (
            common_roots != right_roots[right_nodes.level][right_nodes.index]
        )
        if left is right:
            is_candidate &= (
                left_nodes.index * _FAN_OUT**left_nodes.level
                < (right_nodes.index + 1) * _FAN_OUT**right_nodes.level - 1
            )
        return is_candidate

    for left_idx, right_idx in find_near_leaf_pairs(left, right, radius, should_visit):
        roots = _union_pairs(roots, left_idx, right_idx + offset)
        left_roots, right_roots = _common_roots(roots[:n_left]), _common_roots(
            roots[offset:]
        )
    return roots
