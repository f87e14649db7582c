"""Logistic regression, fitted by Newton's method on distributed aggregates and scored as a column expression."""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, inline, lit, transform, when
from pyspark.sql.types import ArrayType

from txnscore.functions.batches import as_double_array, iter_matrices
from txnscore.functions.logistic_sums import compute_loss_and_derivatives
from txnscore.functions.numeric import all_finite, decision, double_array, sigmoid
from txnscore.models.newton import LossEvaluation, minimise
from txnscore.operators.sketches import sketch_columns
from txnscore.schema import LABEL, LOGISTIC_MODEL_SCHEMA, MODEL_FEATURES
from txnscore.sources.small import collect_as_arrow, create_local_df

MAX_ITERATIONS = 100
MAX_STORED_MODELS = 10_000
_SCALING_QUANTILES = 64


@dataclass(frozen=True)
class LogisticModel:
    """A model with weights for unscaled features. `losses` is the mean log loss initially and after each iteration."""

    features: tuple[str, ...]
    intercept: float
    weights: tuple[float, ...]
    losses: tuple[float, ...] = ()

    def __post_init__(self) -> None:
        if len(self.weights) != len(self.features):
            raise ValueError(
                f"{len(self.weights)} weights don't fit {len(self.features)} features"
            )

    def margin(self) -> Column:
        """Return the log odds of fraud; null unless all features are finite."""
        return _margin(lit(self.intercept), double_array(self.weights), self.features)

    def probability(self) -> Column:
        """Return the probability of fraud; null unless all features are finite."""
        return sigmoid(self.margin())


def fit_logistic(
    train: DataFrame, features: Sequence[str] = MODEL_FEATURES, label: str = LABEL
) -> LogisticModel:
    """Fit a maximum-likelihood model with an intercept. The rows must be valid and include both classes.

    The rows are cached and scanned once per iteration, typically about eight times. Extreme outliers, which stall
    L-BFGS, only add iterations. Raises `ConvergenceError` if the fit doesn't converge within `MAX_ITERATIONS`.
    """
    cached_df = train.select(label, *features).persist()
    try:
        sketches_df = sketch_columns(cached_df, cached_df.columns, _SCALING_QUANTILES)
        label_stats, *feature_stats = (
            collect_as_arrow(sketches_df, len(cached_df.columns), "sketches")
            .sort_by("column_no")
            .to_pylist()
        )
        centres, scales = np.array(
            [
                _robust_centre_and_scale(np.array(stats["quantiles"]))
                for stats in feature_stats
            ]
        ).T

        def evaluate(candidates: Sequence[np.ndarray]) -> list[LossEvaluation]:
            return _evaluate_loss(
                cached_df, label_stats["n"], centres, scales, candidates
            )

        initial_coefficients = np.array(
            [
                np.log(label_stats["mean"] / (1 - label_stats["mean"])),
                *np.zeros(len(features)),
            ]
        )
        history = minimise(evaluate, initial_coefficients, MAX_ITERATIONS)
    finally:
        cached_df.unpersist()
    intercept = history[-1].coefficients[0]
    weights = history[-1].coefficients[1:] / scales
    losses = tuple(fit.loss for fit in history)
    return LogisticModel(
        tuple(features),
        float(intercept - weights @ centres),
        tuple(weights.tolist()),
        losses,
    )


def score_logistic(df: DataFrame, model: LogisticModel | None) -> DataFrame:
    """Add `margin`, `probability` and `prediction`; all are null if the row can't be scored or `model` is None."""
    return _with_scores(df, model.margin() if model else lit(None).cast("double"))


def score_with_models(df: DataFrame, models: Mapping[str, LogisticModel]) -> DataFrame:
    """Score like `score_logistic` with every model in one scan, returning one row per input row and `model_name`."""
    model_array, features = _models_to_literal(models)
    margin = _margin(col("intercept"), col("coefficients"), features)
    return _with_scores(df.select(inline(model_array), "*"), margin).drop(
        "intercept", "coefficients"
    )


def compute_margins(models: Mapping[str, LogisticModel]) -> Column:
    """Return an array of margins in model order. The query plan size is independent of the number of models."""
    model_array, features = _models_to_literal(models)
    return transform(
        model_array,
        lambda model: _margin(model["intercept"], model["coefficients"], features),
    )


def _models_to_literal(
    models: Mapping[str, LogisticModel],
) -> tuple[Column, Sequence[str]]:
    """Return the models as a literal array of structs, along with their shared feature order."""
    feature_orders = {model.features for model in models.values()} or {MODEL_FEATURES}
    if len(feature_orders) > 1:
        raise ValueError("the models must take the same features")
    records = [
        {
            "model_name": name,
            "intercept": model.intercept,
            "coefficients": model.weights,
        }
        for name, model in models.items()
    ]
    return (
        from_json(lit(json.dumps(records)), ArrayType(LOGISTIC_MODEL_SCHEMA)),
        feature_orders.pop(),
    )


def load_logistic_models(
    models_df: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> dict[str, LogisticModel]:
    """Load models, keyed by name, from a table of `model_name`, `intercept` and `coefficients`."""
    return {
        row["model_name"]: LogisticModel(
            tuple(features), row["intercept"], tuple(row["coefficients"])
        )
        for row in collect_as_arrow(models_df, MAX_STORED_MODELS, "logistic models")
        .sort_by("model_name")
        .to_pylist()
    }


def load_logistic_model(
    models_df: DataFrame, name: str, features: Sequence[str] = MODEL_FEATURES
) -> LogisticModel:
    """Load the named model; raise `LookupError` if it is missing."""
    models = load_logistic_models(models_df.filter(col("model_name") == name), features)
    if not models:
        raise LookupError(f"there is no stored logistic model named {name!r}")
    return models[name]


def build_weight_table(spark: SparkSession, model: LogisticModel | None) -> DataFrame:
    """Return the `weight` of each `term` (the intercept and each feature); empty if `model` is None."""
    terms = (
        [("intercept", model.intercept), *zip(model.features, model.weights)]
        if model
        else []
    )
    return create_local_df(spark, terms, "term string, weight double")


def build_loss_table(spark: SparkSession, model: LogisticModel | None) -> DataFrame:
    """Return the `objective` at each `iteration`, starting from 0; empty if `model` is None."""
    losses = model.losses if model else ()
    history = [
        (iteration, loss, len(losses) - 1) for iteration, loss in enumerate(losses)
    ]
    return create_local_df(
        spark, history, "iteration int, objective double, total_iterations int"
    )


def _robust_centre_and_scale(quantiles: np.ndarray) -> tuple[float, float]:
    """Return the median and the median non-zero absolute deviation (1 if constant), both robust to outliers."""
    deviations = np.abs(quantiles - np.median(quantiles))
    return np.median(quantiles), (
        np.median(deviations[deviations > 0]) if deviations.any() else 1.0
    )


def _evaluate_loss(
    df: DataFrame,
    n_rows: int,
    centres: np.ndarray,
    scales: np.ndarray,
    candidates: Sequence[np.ndarray],
) -> list[LossEvaluation]:
    """Evaluate candidate coefficients for the centred and scaled features in one scan of label and features."""
    n_terms = len(centres) + 1

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(candidates) * (1 + n_terms + n_terms**2))
        for matrix in iter_matrices(batches):
            design = np.vstack(
                [
                    np.ones(matrix.shape[1]),
                    (matrix[1:] - centres[:, None]) / scales[:, None],
                ]
            )
            sums += np.concatenate(
                [
                    compute_loss_and_derivatives(matrix[0], design, candidate)
                    for candidate in candidates
                ]
            )
        yield pa.record_batch({"entry": np.arange(len(sums)), "value": sums})

    partial_sums_df = df.select(as_double_array(df.columns)).mapInArrow(
        aggregate_partition, "entry bigint, value double"
    )
    totals = (
        partial_sums_df.groupBy("entry")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("entry")
    )
    means = totals["value"].to_numpy().reshape(len(candidates), -1) / n_rows
    return [
        LossEvaluation(
            candidate,
            float(row[0]),
            row[1 : 1 + n_terms],
            row[1 + n_terms :].reshape(n_terms, n_terms),
        )
        for candidate, row in zip(candidates, means)
    ]


def _margin(intercept: Column, weights: Column, features: Sequence[str]) -> Column:
    weighted_sum = sum(
        weights[index] * col(name) for index, name in enumerate(features)
    )
    return when(all_finite(features), intercept + weighted_sum)


def _with_scores(df: DataFrame, margin: Column) -> DataFrame:
    return (
        df.withColumn("margin", margin)
        .withColumn("probability", sigmoid(col("margin")))
        .withColumn("prediction", decision(col("probability")))
    )
