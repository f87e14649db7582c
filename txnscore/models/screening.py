"""Univariate logistic regression for every feature, fitted together in a few shared scans.

Fitting the models separately would take around a hundred table scans. Here each scan is a grouped aggregation
that computes the loss, gradient and Hessian for a Newton step on every feature at once. Each model is
warm-started from a fit to a histogram of its values, which is close enough to converge in two or three scans.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import asinh, avg, col, floor

from txnscore.functions.numeric import double_array, log_loss, sigmoid
from txnscore.models.logistic import MAX_ITERATIONS
from txnscore.models.newton import LossEvaluation, minimise_batch
from txnscore.operators.prepare import filter_labelled
from txnscore.operators.reshape import unpivot_finite_values
from txnscore.operators.summaries import summary_aggs
from txnscore.schema import CLASSES, PCA_COMPONENTS, LABEL
from txnscore.sources.small import collect_as_arrow, create_local_df

# Histogram bins have a relative width of about 3%. The bin limit covers the full range of finite doubles.
_BINS_PER_LOG_UNIT = 32
_MAX_BINS = 2 * 720 * _BINS_PER_LOG_UNIT
# A warm start within this tolerance of the intercept-only loss is still good for an uninformative feature.
_WARM_START_TOLERANCE = 1e-6


@dataclass(frozen=True)
class _Histogram:
    """One feature's histogram: the label, mean value and fraction of rows for each bin."""

    labels: np.ndarray
    values: np.ndarray
    shares: np.ndarray

    @cached_property
    def centre(self) -> float:
        """The approximate median, which is robust to outliers."""
        order = np.argsort(self.values)
        return float(
            self.values[order][np.searchsorted(np.cumsum(self.shares[order]), 0.5)]
        )

    def flat_model(self) -> np.ndarray:
        """Return the intercept-only coefficients, which predict the overall fraud rate for every row."""
        fraud_rate = self.shares @ self.labels
        return np.array([math.log(fraud_rate / (1 - fraud_rate)), 0.0])

    def first_guess(self) -> LossEvaluation:
        """Return the best initial fit among the intercept-only model and one weight per sign and power of ten.

        From the intercept-only model alone, one extreme outlier would keep Newton steps too small to fit the rest.
        """
        deviations = np.abs(self.values - self.centre)
        magnitudes = 10.0 ** -np.unique(
            np.ceil(np.log10(deviations[deviations > 0])) + 1
        )
        candidates = (
            self.evaluate(self.flat_model() + [0, weight])
            for weight in (0, *magnitudes, *-magnitudes)
        )
        return min(candidates, key=lambda candidate: candidate.loss)

    def evaluate(self, coefficients: np.ndarray) -> LossEvaluation:
        """Compute the loss, gradient and Hessian, approximating each value by its bin's mean."""
        design = np.stack([np.ones_like(self.values), self.values - self.centre])
        margins = coefficients @ design
        probabilities = np.exp(-np.logaddexp(0, -margins))
        return LossEvaluation(
            coefficients,
            loss=self.shares @ (np.logaddexp(0, margins) - self.labels * margins),
            gradient=design @ (self.shares * (probabilities - self.labels)),
            hessian=design
            * (self.shares * probabilities * (1 - probabilities))
            @ design.T,
        )


def fit_univariate_models(
    df: DataFrame, features: Sequence[str] = PCA_COMPONENTS, label: str = LABEL
) -> DataFrame:
    """Fit one model per feature and return its `intercept`, `weight` and mean `log_loss`.

    All three are null if a class is absent or the feature is constant. `n` counts the finite labelled values.
    """
    df = filter_labelled(df, label)
    row_counts, histograms = _build_histograms(df, features, label)
    centres = {index: histogram.centre for index, histogram in histograms.items()}
    baselines = {
        index: histogram.evaluate(histogram.flat_model())
        for index, histogram in histograms.items()
    }

    def evaluate_approx(
        candidates: Mapping[int, np.ndarray],
    ) -> dict[int, LossEvaluation]:
        return {
            index: histograms[index].evaluate(candidate)
            for index, candidate in candidates.items()
        }

    def evaluate_exact(
        candidates: Mapping[int, np.ndarray],
    ) -> dict[int, LossEvaluation]:
        return (
            _evaluate_on_rows(df, features, label, centres, candidates)
            if candidates
            else {}
        )

    initial_guesses = {
        index: histogram.first_guess() for index, histogram in histograms.items()
    }
    approx_histories = minimise_batch(evaluate_approx, initial_guesses, MAX_ITERATIONS)
    initial_fits = evaluate_exact(
        {index: history[-1].coefficients for index, history in approx_histories.items()}
    )
    # A histogram that is too coarse can give a poor warm start. Fall back to the intercept-only model in that case.
    fallback_indices = [
        index
        for index, fit in baselines.items()
        if not initial_fits[index].loss <= fit.loss + _WARM_START_TOLERANCE
    ]
    initial_fits |= evaluate_exact(
        {index: baselines[index].coefficients for index in fallback_indices}
    )
    fits = {
        index: history[-1]
        for index, history in minimise_batch(
            evaluate_exact, initial_fits, MAX_ITERATIONS
        ).items()
    }

    def get_uncentred_fit(index: int) -> tuple:
        if index not in fits:
            return None, None, None
        intercept, weight = fits[index].coefficients
        return intercept - weight * centres[index], weight, fits[index].loss

    return create_local_df(
        df.sparkSession,
        [
            (name, row_counts.get(index, 0), *get_uncentred_fit(index))
            for index, name in enumerate(features)
        ],
        "feature string, n bigint, intercept double, weight double, log_loss double",
    )


def _build_histograms(
    df: DataFrame, features: Sequence[str], label: str
) -> tuple[dict[int, int], dict[int, _Histogram]]:
    """Return counts of finite values, and histograms of the features that can be fitted, keyed by feature index."""
    bin_id = floor(asinh("value") * _BINS_PER_LOG_UNIT)
    bins_df = (
        unpivot_finite_values(df, features, [label])
        .groupBy("column_no", col(label).alias("label"), bin_id.alias("cell"))
        .agg(*summary_aggs("value"))
    )
    bins_pdf = collect_as_arrow(
        bins_df, len(features) * len(CLASSES) * _MAX_BINS, "histogram cells"
    ).to_pandas()
    row_counts, histograms = {}, {}
    for index, group in bins_pdf.sort_values(["label", "cell"]).groupby("column_no"):
        row_counts[index] = int(group["n"].sum())
        if (
            group["label"].nunique() == len(CLASSES)
            and group["max_value"].max() > group["min_value"].min()
        ):
            labels, values, bin_counts = (
                group[name].to_numpy() for name in ("label", "mean", "n")
            )
            histograms[index] = _Histogram(
                labels, values, bin_counts / row_counts[index]
            )
    return row_counts, histograms


def _evaluate_on_rows(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    centres: Mapping[int, float],
    candidates: Mapping[int, np.ndarray],
) -> dict[int, LossEvaluation]:
    """Evaluate the candidate coefficients in one scan, reading only the features that haven't converged."""
    indices = list(candidates)
    column_no = col("column_no")
    x = col("value") - double_array(centres[index] for index in indices)[column_no]
    intercept, weight = (
        double_array(candidates[index][term] for index in indices)[column_no]
        for term in (0, 1)
    )
    margin = intercept + weight * x
    residual = sigmoid(margin) - col(label)
    variance = sigmoid(margin) * (1 - sigmoid(margin))
    terms = (
        log_loss(margin, col(label)),
        residual,
        residual * x,
        variance,
        variance * x,
        variance * x * x,
    )
    unpivoted_df = unpivot_finite_values(
        df, [features[index] for index in indices], [label]
    )
    return {
        indices[pos]: LossEvaluation(
            candidates[indices[pos]],
            loss,
            np.array([g0, g1]),
            np.array([[h0, h1], [h1, h2]]),
        )
        for pos, loss, g0, g1, h0, h1, h2 in unpivoted_df.groupBy(column_no)
        .agg(*map(avg, terms))
        .collect()
    }
