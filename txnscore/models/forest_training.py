"""Reproducible random forest training with Spark ML."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from numbers import Integral
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession

from txnscore.models.forest import Forest
from txnscore.models.forest_store import as_forest
from txnscore.operators.prepare import FEATURE_VECTOR, build_feature_assembler
from txnscore.schema import CLASSES, KEY, LABEL, MODEL_FEATURES
from txnscore.sources.small import create_local_df

DEFAULT_TREES = 10
FOREST_SEED = 12345

# (rows per task, maximum task count at that size) tiers, so larger tables get larger partitions.
_TASK_SIZES = ((10_000, 8), (250_000, 4096), (4_000_000, math.inf))


def checked_tree_count(num_trees: object) -> int:
    """Return the tree count as an int; raise `ValueError` unless it is a positive integer."""
    return _require_positive_int(num_trees, "the tree count")


def _require_positive_int(value: object, description: str) -> int:
    if isinstance(value, bool) or not isinstance(value, Integral) or value < 1:
        raise ValueError(f"{description} must be a positive integer, not {value!r}")
    return int(value)


class ForestSettings(NamedTuple):
    """Random forest hyperparameters."""

    num_trees: int = DEFAULT_TREES
    max_depth: int = 5
    max_bins: int = 32
    min_leaf_rows: int = 1

    @classmethod
    def of(cls, overrides: Mapping[str, object]) -> "ForestSettings":
        """The defaults, some replaced; fails on an unknown name or a value that isn't a positive integer."""
        for name, value in overrides.items():
            if name not in cls._fields:
                raise ValueError(
                    f"unknown forest setting {name!r}; known are {', '.join(cls._fields)}"
                )
            _require_positive_int(value, name)
        return cls(**{name: int(value) for name, value in overrides.items()})


@contextmanager
def forest_trainer(
    train: DataFrame,
    features: Sequence[str] = MODEL_FEATURES,
    *,
    n_rows: int | None = None,
    seed: int = FOREST_SEED,
    key: str = KEY,
    label: str = LABEL,
) -> Iterator[Callable[[ForestSettings], PipelineModel]]:
    """Yield a function that fits a forest with given settings on valid rows, cached until the context exits.

    Trees use bootstrap sampling and Gini impurity, and consider sqrt(number of features) features per split.
    Spark ML sampling depends on partitioning and row order, so a seed alone isn't enough for reproducibility.
    Rows are first repartitioned and sorted by key, with a partition count that depends only on the row count.
    Pass the row count as `n_rows` if it is known.
    """
    n_rows = train.count() if n_rows is None else n_rows
    n_partitions = max(
        min(n_rows // rows_per_task + 1, max_tasks)
        for rows_per_task, max_tasks in _TASK_SIZES
    )
    partitioned_df = (
        train.select(key, *features, label)
        .repartition(n_partitions, key)
        .sortWithinPartitions(key)
        .drop(key)
        .persist()
    )
    # Set the class count in the label metadata so the estimator doesn't scan for the maximum label.
    annotated_df = partitioned_df.withMetadata(
        label, {"ml_attr": {"type": "nominal", "num_vals": len(CLASSES)}}
    )

    def fit(settings: ForestSettings) -> PipelineModel:
        classifier = RandomForestClassifier(
            featuresCol=FEATURE_VECTOR,
            labelCol=label,
            numTrees=settings.num_trees,
            maxDepth=settings.max_depth,
            maxBins=settings.max_bins,
            minInstancesPerNode=settings.min_leaf_rows,
            seed=seed,
        )
        return Pipeline(stages=[build_feature_assembler(features), classifier]).fit(
            annotated_df
        )

    try:
        yield fit
    finally:
        partitioned_df.unpersist()


def fit_forest_model(
    train: DataFrame, num_trees: int = DEFAULT_TREES, **options
) -> PipelineModel:
    """Fit one forest and return it as a Spark ML pipeline that records its feature order.

    `options` accepts the remaining `ForestSettings` fields and the keyword arguments of `forest_trainer`.
    """
    overrides = {
        name: options.pop(name) for name in ForestSettings._fields if name in options
    }
    settings = ForestSettings.of({"num_trees": num_trees, **overrides})
    with forest_trainer(train, **options) as fit:
        return fit(settings)


def fit_forest(train: DataFrame, num_trees: int = DEFAULT_TREES, **options) -> Forest:
    """Run `fit_forest_model` and convert the result to a `Forest` for scoring."""
    return as_forest(train.sparkSession, fit_forest_model(train, num_trees, **options))


def importance_table(spark: SparkSession, model: PipelineModel | None) -> DataFrame:
    """Return each feature's normalised impurity-based importance and its rank; empty if `model` is None."""
    importances = []
    if model:
        assembler, classifier = model.stages
        importances = zip(
            assembler.getInputCols(), classifier.featureImportances.toArray().tolist()
        )
    ranked = enumerate(sorted(importances, key=lambda pair: -pair[1]), start=1)
    return create_local_df(
        spark,
        [
            (feature, importance, rank, feature in MODEL_FEATURES)
            for rank, (feature, importance) in ranked
        ],
        "feature string, importance double, importance_rank int, hand_picked boolean",
    )
