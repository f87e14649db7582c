"""Verify that approximate operators stay within their error bounds, including on edge-case distributions."""

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests import brute_force
from tests.support import assert_same_rows, to_indexed_pandas, settings
from txnscore.operators import sketches
from txnscore.operators.coarse_curves import coarse_threshold_counts
from txnscore.operators.curves import curve_areas, roc_points, threshold_counts
from txnscore.operators.quartiles import QUARTILES, estimate_quartiles, profile_columns
from txnscore.operators.trend import trend_bands
from txnscore.queries import evaluation, features, profiling
from txnscore.schema import RECORD_COLUMNS
from txnscore.sources.tables import read_table

DATA_DIR_FIXTURES = ["sample_dir", "hostile_dir", "empty_dir"]


@pytest.fixture(scope="module")
def awkward():
    """Return 40,000 labeled rows with several edge-case score distributions."""
    rng = np.random.default_rng(5)
    labels = (rng.random(40_000) < 0.2).astype(np.int32)
    margin = rng.normal(2 * labels, 1)
    return pd.DataFrame(
        {
            "class_label": labels,
            "plain": margin,
            "backwards": -margin,
            "saturated": 1 - 1e-9 / (1 + np.exp(margin)),
            "huge_range": np.exp(20 * margin),
            "third_tied": np.where(rng.random(len(labels)) < 1 / 3, 2.0, margin),
            "top_tied": np.minimum(margin, 2.0),
            "thousand_scores": np.argsort(np.argsort(margin)) // 40 * 1.0,
        }
    )


def to_spark_df(spark, pdf: pd.DataFrame):
    return spark.createDataFrame(pa.Table.from_pandas(pdf, preserve_index=False))


def assert_ranks_are_close(estimates: pd.DataFrame, pdf: pd.DataFrame):
    for name, estimate in estimates.iterrows():
        values = brute_force.finite_values(pdf[name])
        assert estimate.n == len(values)
        if not len(values):
            assert estimate.drop("n").isna().all()
            continue
        assert (estimate.min_value, estimate.max_value) == (values.min(), values.max())
        assert estimate.drop("n").is_monotonic_increasing
        for quartile, level in QUARTILES.items():
            assert (values < estimate[quartile]).sum() <= (level + 0.001) * len(values)
            assert (values <= estimate[quartile]).sum() >= (level - 0.001) * len(values)


def assert_downsampled_curves_match(points: pd.DataFrame, scored: pd.DataFrame):
    scored = scored[scored.class_label.isin([0, 1]) & np.isfinite(scored.raw_score)]
    rows_by_model = {
        name: rows
        for name, rows in scored.groupby("model_name")
        if rows.class_label.nunique() == 2
    }
    assert set(points.model_name) == set(rows_by_model)
    for name, rows in rows_by_model.items():
        curve = points[points.model_name == name].sort_values("point_no")
        thresholds = curve.threshold.to_numpy()[1:]
        assert curve.point_no.tolist() == list(range(len(curve)))
        assert (
            len(thresholds) <= 2000
            and thresholds[-1] == rows.raw_score.min()
            and np.isin(thresholds, rows.raw_score).all()
        )
        assert (
            rows.raw_score.nunique() > 1000
            or len(thresholds) == rows.raw_score.nunique()
        )
        for rate, label in (("fpr", 0), ("tpr", 1)):
            scores = np.sort(rows.raw_score[rows.class_label == label])
            np.testing.assert_allclose(
                curve[rate],
                [0, *(1 - np.searchsorted(scores, thresholds) / len(scores))],
                atol=1e-12,
            )


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_approx_quartiles_within_rank_error(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    estimates = to_indexed_pandas(
        profiling.quartile_profile_approx(spark, data_dir), "column_name"
    )

    assert set(estimates.index) == set(RECORD_COLUMNS)
    assert_ranks_are_close(estimates, brute_force.read(data_dir))


def test_quartiles_of_sorted_and_tied_values_in_many_partitions(spark, awkward):
    df = to_spark_df(spark, awkward).repartitionByRange(13, "plain")
    exact = to_indexed_pandas(profile_columns(df, list(awkward)), "column_name")

    assert_ranks_are_close(
        to_indexed_pandas(estimate_quartiles(df, list(awkward)), "column_name"), awkward
    )
    expected = awkward[exact.index].quantile(list(QUARTILES.values())).T
    np.testing.assert_allclose(exact[list(QUARTILES)], expected, rtol=1e-14)


def test_sketch_merge_fan_in_is_bounded_for_large_partitions(
    spark, awkward, monkeypatch
):
    def merge_with_limit(group: pa.Table, size: int):
        if len(group) > 40:
            raise MemoryError(f"{len(group)} sketches in one merge")
        return original_merge(group, size)

    original_merge = sketches.merge_sketches
    pdf = pd.concat([awkward[["plain", "third_tied"]]] * 10)
    monkeypatch.setattr(sketches, "merge_sketches", merge_with_limit)
    monkeypatch.setattr(sketches, "chunks", partial(sketches.chunks, max_values=1))
    df = (
        to_spark_df(spark, pdf)
        .repartitionByRange(2, "plain")
        .sortWithinPartitions("plain")
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 5000}):
        exact = to_indexed_pandas(profile_columns(df, list(pdf)), "column_name")
        assert_ranks_are_close(
            to_indexed_pandas(estimate_quartiles(df, list(pdf)), "column_name"), pdf
        )

    expected = pdf[exact.index].describe().T
    actual = exact[["n", "mean", "stddev", "min_value", *QUARTILES, "max_value"]]
    np.testing.assert_allclose(actual, expected, rtol=1e-12)


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_approx_densities_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    key_cols = ["column_name", "class_label", "point_no"]
    exact = to_indexed_pandas(
        profiling.class_density(spark, data_dir).where("column_name LIKE 'v%'"),
        key_cols,
    )
    estimate = to_indexed_pandas(
        profiling.class_density_approx(spark, data_dir), key_cols
    )

    assert estimate.index.equals(exact.index)
    np.testing.assert_allclose(estimate.x, exact.x, rtol=1e-9, atol=1e-12)
    peaks = exact.density.groupby(key_cols[:2]).transform("max")
    assert ((estimate.density - exact.density).abs() <= 0.01 * peaks).all()
    assert (estimate.density >= 0).all()


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_approx_feature_separation_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = to_indexed_pandas(features.feature_separation(spark, data_dir), "feature")
    estimate = to_indexed_pandas(
        features.feature_separation_approx(spark, data_dir), "feature"
    )

    pd.testing.assert_frame_equal(
        estimate[["n_fraud", "n_normal"]], exact[["n_fraud", "n_normal"]]
    )
    np.testing.assert_allclose(estimate.ks, exact.ks, atol=0.005)
    ranked = estimate.assign(number=[int(name[1:]) for name in estimate.index])
    ranked = ranked.sort_values(["ks", "number"], ascending=[False, True])
    assert ranked.ks_rank.tolist() == list(range(1, 29))
    assert (ranked.selected == ((ranked.ks_rank <= 13) & ranked.ks.notna())).all()


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_downsampled_curves_and_approx_auc_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    estimate = to_indexed_pandas(
        evaluation.curve_areas_approx(spark, data_dir), "model_name"
    )

    for query in (evaluation.area_under_roc, evaluation.area_under_pr):
        exact = to_indexed_pandas(query(spark, data_dir), "model_name")
        pd.testing.assert_frame_equal(
            estimate[exact.columns], exact, rtol=0, atol=0.001
        )
    points = evaluation.roc_curve_thinned(spark, data_dir).toPandas()
    assert_downsampled_curves_match(points, brute_force.read(data_dir, "past_scores"))


@pytest.mark.parametrize(
    "partitions_per_merge", [1000, 1], ids=["one block", "many blocks"]
)
def test_coarse_curves_handle_edge_case_scores(
    spark, awkward, monkeypatch, partitions_per_merge
):
    monkeypatch.setattr(sketches, "_PARTITIONS_PER_MERGE", partitions_per_merge)
    pdf = awkward.melt("class_label", var_name="model_name", value_name="raw_score")
    scored_df = to_spark_df(spark, pdf).repartitionByRange(5, "raw_score")
    group_cols = ["model_name"]
    coarse_df = coarse_threshold_counts(scored_df, group_cols, "raw_score")
    exact = to_indexed_pandas(
        curve_areas(threshold_counts(scored_df, group_cols, "raw_score"), group_cols),
        group_cols,
    )

    errors = (
        (to_indexed_pandas(curve_areas(coarse_df, group_cols), group_cols) - exact)
        .abs()
        .max()
    )
    assert (
        errors.n_fraud == errors.n_normal == 0
        and errors.area_roc < 0.001
        and errors.area_pr < 0.01
    )
    assert_downsampled_curves_match(roc_points(coarse_df, group_cols).toPandas(), pdf)


def test_coarse_curves_match_with_broadcast_disabled(spark, awkward):
    scored_df = to_spark_df(
        spark,
        awkward.melt(
            "class_label", ["plain", "third_tied"], var_name="model", value_name="score"
        ),
    )
    expected = coarse_threshold_counts(scored_df, ["model"], "score").toArrow()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert_same_rows(
            coarse_threshold_counts(scored_df, ["model"], "score", max_groups=1),
            expected,
        )


def test_coarse_auc_without_group_columns(spark, awkward):
    scored_df = to_spark_df(spark, awkward)
    estimate, exact = (
        curve_areas(count_fn(scored_df, [], "plain"), []).first()
        for count_fn in (coarse_threshold_counts, threshold_counts)
    )
    assert tuple(estimate) == pytest.approx(tuple(exact), abs=0.001)


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_trend_band_matches_row_level_bootstrap(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = brute_force.load_valid_rows(data_dir, ["time_s", "amount"])
    bands = to_indexed_pandas(
        profiling.class_trend_band(spark, data_dir), ["class_label", "point_no"]
    )
    rng = np.random.default_rng(1)

    assert len(bands) == 100 * rows.class_label.nunique()
    for label, class_rows in rows.groupby("class_label"):
        band, x, y = (
            bands.loc[label],
            class_rows.time_s.to_numpy(),
            class_rows.amount.to_numpy(),
        )
        np.testing.assert_allclose(band.time_s, np.linspace(x.min(), x.max(), 100))
        np.testing.assert_allclose(
            band.fitted, np.polyval(np.polyfit(x, y, 1), band.time_s)
        )
        resample_indices = rng.integers(len(x), size=(2000, len(x)))
        fitted_lines = [
            np.polyval(np.polyfit(x[indices], y[indices], 1), band.time_s)
            for indices in resample_indices
        ]
        low, high = np.quantile(fitted_lines, [0.025, 0.975], axis=0)
        assert (abs(band.band_low - low) < 0.12 * (high - low)).all()
        assert (abs(band.band_high - high) < 0.12 * (high - low)).all()
        assert (band.n_resamples == 1000).all()


def test_trend_band_is_independent_of_partitioning(spark, hostile_dir):
    df = read_table(spark, hostile_dir, "card_transactions")
    assert_same_rows(trend_bands(df.coalesce(1)), trend_bands(df.repartition(5)))
