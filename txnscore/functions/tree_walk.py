"""Vectorized traversal of a random forest's trees over a batch of rows.

A forest expressed as nested SQL conditions is too large for the JVM to compile and runs several times slower.
"""

from typing import NamedTuple

import numpy as np


class FlatTrees(NamedTuple):
    """The nodes of a forest as parallel arrays. A leaf is its own left and right child."""

    roots: np.ndarray
    depths: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    vote: np.ndarray


def sum_tree_votes(trees: FlatTrees, features: np.ndarray) -> np.ndarray:
    """Sum the leaf votes across all trees for each observation in a (features, rows) matrix.

    On a tiny dataset a tree's bootstrap sample can be empty. Its vote is then NaN and is imputed with the mean
    of the other trees' votes.
    """
    has_vote = ~np.isnan(trees.vote[trees.roots])
    n_rows = features.shape[1]
    row_indices = np.arange(n_rows)
    feature_offsets = trees.feature * n_rows
    votes = np.zeros(n_rows)
    for node, depth in zip(trees.roots[has_vote], trees.depths[has_vote]):
        for _ in range(depth):
            goes_right = features.take(
                feature_offsets.take(node) + row_indices
            ) > trees.threshold.take(node)
            node = trees.children.take(2 * node + goes_right)
        votes += trees.vote.take(node)
    return votes if has_vote.all() else votes / max(has_vote.sum(), 1) * len(has_vote)


def sum_feature_contributions(trees: FlatTrees, features: np.ndarray) -> np.ndarray:
    """Sum the change in vote due to each feature's splits along each row's decision path, across all trees."""
    row_indices = np.arange(features.shape[1])
    contributions = np.zeros(features.shape)
    for node, depth in zip(trees.roots, trees.depths):
        for _ in range(depth):
            split_feature = trees.feature[node]
            child = trees.children[
                2 * node
                + (features[split_feature, row_indices] > trees.threshold[node])
            ]
            contributions[split_feature, row_indices] += (
                trees.vote[child] - trees.vote[node]
            )
            node = child
    return contributions
