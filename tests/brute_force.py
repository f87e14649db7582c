"""Single-machine reference implementations for verifying the library's results on small tables."""

import numpy as np
import pandas as pd

from txnscore.schema import MODEL_FEATURES
from txnscore.sources.tables import table_path

FEATURES = list(MODEL_FEATURES)


def read(data_dir: str, name: str = "card_transactions") -> pd.DataFrame:
    return pd.read_parquet(table_path(data_dir, name))


def finite_values(values: pd.Series) -> np.ndarray:
    values = values.to_numpy(float)
    return values[np.isfinite(values)]


def load_valid_rows(data_dir: str, features=FEATURES) -> pd.DataFrame:
    df = read(data_dir)
    df = df[df.class_label.isin([0, 1]) & np.isfinite(df[list(features)]).all(axis=1)]
    return df.set_index("txn_id").sort_index()


def roc_area(scores, labels) -> float:
    scores = np.asarray(scores, float)
    labels = np.asarray(labels)
    return (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2


def pr_area(scores, labels) -> float:
    scores = np.asarray(scores, float)
    labels = np.asarray(labels)
    predicted_positive = scores >= np.unique(scores)[::-1, None]
    true_positives = predicted_positive[:, labels == 1].sum(axis=1)
    precision = true_positives / predicted_positive.sum(axis=1)
    return np.trapezoid(
        [precision[0], *precision], [0, *(true_positives / true_positives[-1])]
    )


def best_single_feature_auc(df: pd.DataFrame, auc_fn=roc_area) -> float:
    return max(
        auc_fn(sign * df[name], df.class_label) for name in FEATURES for sign in (1, -1)
    )


def ks_distance(sample_a: np.ndarray, sample_b: np.ndarray) -> float:
    points = np.concatenate([sample_a, sample_b])
    ecdfs = [
        np.searchsorted(np.sort(values), points, side="right") / len(values)
        for values in (sample_a, sample_b)
    ]
    return np.abs(ecdfs[0] - ecdfs[1]).max()


def log_loss(margins, labels) -> float:
    return np.mean(np.logaddexp(0, margins) - np.asarray(labels) * margins)


def fit_logistic(features, labels) -> tuple[np.ndarray, float]:
    """Fit a logistic regression and return its coefficients (intercept first) and log loss."""
    features, labels = np.asarray(features, float), np.asarray(labels, float)
    medians = np.median(features, axis=0)
    design = np.column_stack([np.ones(len(labels)), features - medians])
    weights = np.zeros(design.shape[1])
    for _ in range(80):
        probabilities = np.exp(-np.logaddexp(0, -design @ weights))
        hessian = design.T * (probabilities * (1 - probabilities)) @ design
        newton_step = np.linalg.solve(
            hessian + 1e-12 * np.eye(len(weights)), design.T @ (labels - probabilities)
        )
        candidates = [
            weights + step_size * newton_step for step_size in (1, 0.3, 0.1, 0.01, 0)
        ]
        weights = min(
            candidates, key=lambda candidate: log_loss(design @ candidate, labels)
        )
    return np.array([weights[0] - weights[1:] @ medians, *weights[1:]]), log_loss(
        design @ weights, labels
    )


def forest_probabilities(nodes: pd.DataFrame, df: pd.DataFrame) -> np.ndarray:
    """Return each row's fraud probability averaged over all trees. `nodes` must reference features by name."""
    nodes_by_key = {(node.tree_no, node.node_no): node for node in nodes.itertuples()}

    def predict_subtree(tree_no: int, node_no: int):
        node = nodes_by_key[tree_no, node_no]
        if pd.isna(node.feature):
            return np.full(
                len(df), node.fraud_weight / (node.normal_weight + node.fraud_weight)
            )
        left = predict_subtree(tree_no, node.left_child)
        right = predict_subtree(tree_no, node.right_child)
        return np.where(df[node.feature] <= node.threshold, left, right)

    return np.mean(
        [predict_subtree(tree_no, 0) for tree_no in nodes.tree_no.unique()], axis=0
    )


def assert_stratified_split(split_df: pd.DataFrame, input_df: pd.DataFrame) -> None:
    """Assert that each input row appears once with its label and that 70% of each class (rounded down) is in train."""
    assert split_df.index.tolist() == input_df.index.tolist()
    assert (split_df.class_label == input_df.class_label).all()
    for _, class_df in split_df.groupby("class_label"):
        assert (class_df.side == "train").sum() == 7 * len(class_df) // 10
        assert class_df.side.isin(["train", "test"]).all()
