"""Random forest representation (a node table plus feature order) and scoring.

Fitted, reloaded and imported forests share this representation, so batch and streaming use the same scoring code.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, coalesce, col, lit, when

from txnscore.functions.batches import as_double_array, as_matrix
from txnscore.functions.numeric import decision
from txnscore.functions.tree_walk import (
    FlatTrees,
    sum_feature_contributions,
    sum_tree_votes,
)
from txnscore.operators.requests import PAYLOAD_COLUMN, parse_payloads
from txnscore.schema import FOREST_NODE_SCHEMA, MODEL_FEATURES
from txnscore.sources.small import create_local_df

NODE_COLUMNS = tuple(name for name in FOREST_NODE_SCHEMA.names if name != "model_name")


@dataclass(frozen=True)
class Forest:
    """A random forest stored as a table of `NODE_COLUMNS`, sorted by tree and node number.

    Values at or below a node's threshold go to the left child. A tree's vote is the fraud rate of the leaf reached.
    """

    features: tuple[str, ...]
    nodes: pa.Table

    @property
    def num_trees(self) -> int:
        """The number of trees in the forest."""
        return len(self._trees.roots)

    def votes(self, start: int = 0, stop: int | None = None) -> Column:
        """Sum the votes of all trees, or of a slice of them; null unless all features are finite."""
        trees = self._trees._replace(
            roots=self._trees.roots[start:stop], depths=self._trees.depths[start:stop]
        )

        @arrow_udf("double")
        def forest_votes(rows: pa.Array) -> pa.Array:
            feature_matrix = as_matrix(rows)
            return pa.array(
                sum_tree_votes(trees, feature_matrix),
                mask=~np.isfinite(feature_matrix).all(axis=0),
            )

        return forest_votes(as_double_array(self.features))

    def probability(self) -> Column:
        """Return the fraud probability (the mean vote); null unless all features are finite."""
        return self.votes() / self.num_trees

    def probabilities_by_size(self, tree_counts: Sequence[int]) -> list[Column]:
        """Return the mean vote of the first n trees for each strictly increasing n, traversing each tree once."""
        slices = list(pairwise([0, *tree_counts]))
        if not all(start < stop <= self.num_trees for start, stop in slices):
            raise ValueError(
                f"tree counts must rise from 1 to at most {self.num_trees}, not {list(tree_counts)}"
            )
        cumulative_votes = accumulate(self.votes(start, stop) for start, stop in slices)
        return [votes / count for votes, count in zip(cumulative_votes, tree_counts)]

    @property
    def baseline(self) -> float:
        """The prior fraud probability: the mean vote of the root nodes."""
        return float(np.nanmean(self._trees.vote[self._trees.roots]))

    def contributions(self) -> Column:
        """Return per-feature contributions, which sum with `baseline` to the probability if all features are finite."""
        trees = self._trees
        n_voting_trees = np.count_nonzero(~np.isnan(trees.vote[trees.roots]))

        @arrow_udf("array<double>")
        def forest_contributions(rows: pa.Array) -> pa.Array:
            contributions = (
                sum_feature_contributions(trees, as_matrix(rows)) / n_voting_trees
            )
            return pa.ListArray.from_arrays(
                len(contributions) * np.arange(len(rows) + 1), contributions.T.ravel()
            )

        return forest_contributions(as_double_array(self.features))

    @cached_property
    def _trees(self) -> FlatTrees:
        tree, node, left, right, feature, threshold, normal_weight, fraud_weight = (
            self.nodes[name].to_numpy() for name in NODE_COLUMNS
        )
        is_leaf = left < 0
        node_keys = (tree.astype(np.int64) << 32) + node
        child_keys = np.column_stack(
            [node_keys + np.where(is_leaf, 0, child - node) for child in (left, right)]
        )
        roots = np.flatnonzero(node == 0)
        if not np.isin(child_keys, node_keys).all() or len(roots) != len(
            np.unique(tree)
        ):
            raise ValueError("the forest lacks some of its nodes")
        if not np.all(is_leaf | ((feature >= 0) & (feature < len(self.features)))):
            raise ValueError(
                f"the forest asks for a feature beyond its {len(self.features)}"
            )
        children = np.searchsorted(node_keys, child_keys)
        return FlatTrees(
            roots=roots,
            depths=np.array([_tree_depth(root, children, is_leaf) for root in roots]),
            feature=np.where(is_leaf, 0, feature).astype(np.int64),
            threshold=threshold,
            children=children.ravel(),
            vote=fraud_weight
            / np.where(
                normal_weight + fraud_weight > 0, normal_weight + fraud_weight, np.nan
            ),
        )


def score_forest(rows: DataFrame, forest: Forest | None) -> DataFrame:
    """Add `votes`, `probability` and `prediction`; all are null if the row can't be scored or `forest` is None."""
    return (
        rows.withColumn("votes", forest.votes() if forest else lit(None).cast("double"))
        .withColumn("probability", col("votes") / (forest.num_trees if forest else 1))
        .withColumn("prediction", decision(col("probability")))
    )


def with_class_vectors(
    scored_df: DataFrame, forest: Forest | None, probability_col: str
) -> DataFrame:
    """Add Spark ML-style [normal, fraud] vectors to scored rows as `rawPrediction` and `probability_col`."""
    votes = col("votes")
    num_trees = forest.num_trees if forest else 1

    def build_vector(divisor: int) -> Column:
        return when(
            votes.isNotNull(),
            array_to_vector(array((num_trees - votes) / divisor, votes / divisor)),
        )

    return scored_df.withColumns(
        {"rawPrediction": build_vector(1), probability_col: build_vector(num_trees)}
    )


def answer_requests(requests_df: DataFrame, forest: Forest | None) -> DataFrame:
    """Replace each request's payload with `probability` and `result`, or with an `error` if it can't be scored."""
    scored_df = score_forest(
        parse_payloads(requests_df, forest.features if forest else MODEL_FEATURES),
        forest,
    )
    error = col("error") if forest else coalesce("error", lit("there is no model"))
    passthrough_cols = [name for name in requests_df.columns if name != PAYLOAD_COLUMN]
    return scored_df.select(
        *passthrough_cols,
        "probability",
        col("prediction").alias("result"),
        error.alias("error"),
    )


def node_table(spark: SparkSession, forest: Forest | None) -> DataFrame:
    """Return the nodes with feature names resolved and null split columns for leaves; empty if `forest` is None."""

    def format_node(
        tree, node, left, right, feature, threshold, normal_weight, fraud_weight
    ) -> tuple:
        split = (
            (None,) * 4
            if left < 0
            else (forest.features[feature], threshold, left, right)
        )
        return tree, node, *split, normal_weight, fraud_weight

    return create_local_df(
        spark,
        (
            [format_node(*node.values()) for node in forest.nodes.to_pylist()]
            if forest
            else []
        ),
        "tree_no int, node_no int, feature string, threshold double, left_child int, right_child int, "
        "normal_weight double, fraud_weight double",
    )


def _tree_depth(root: int, children: np.ndarray, is_leaf: np.ndarray) -> int:
    """Return the number of splits on the longest root-to-leaf path."""
    frontier = np.array([root])
    for depth in range(len(is_leaf)):
        frontier = np.unique(children[frontier[~is_leaf[frontier]]])
        if not len(frontier):
            return depth
    raise ValueError("a tree of the forest runs in a circle")
