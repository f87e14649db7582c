import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from tests import brute_force
from tests.brute_force import FEATURES
from tests.support import to_indexed_pandas
from txnscore.models import logistic
from txnscore.models.logistic import (
    LogisticModel,
    fit_logistic,
    load_logistic_model,
    score_logistic,
)
from txnscore.models.newton import ConvergenceError
from txnscore.models.screening import fit_univariate_models
from txnscore.plans.training import run_logistic
from txnscore.queries import features, training
from txnscore.schema import PCA_COMPONENTS
from txnscore.sources.small import create_local_df
from txnscore.sources.tables import read_table, table_path

DATA_DIR_FIXTURES = ["tiny_dir", "sample_dir", "hostile_dir"]


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_fit_converges_to_minimum_loss(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = brute_force.load_valid_rows(data_dir)
    expected, min_loss = brute_force.fit_logistic(rows[FEATURES], rows.class_label)
    weights = to_indexed_pandas(
        training.logistic_coefficients(spark, data_dir), "term"
    ).weight
    history = to_indexed_pandas(training.logistic_history(spark, data_dir), "iteration")

    np.testing.assert_allclose(weights[["intercept", *FEATURES]], expected, atol=1e-5)
    prior = rows.class_label.mean()
    assert history.objective.iloc[0] == pytest.approx(
        -prior * math.log(prior) - (1 - prior) * math.log(1 - prior)
    )
    assert history.objective.iloc[-1] == pytest.approx(min_loss, abs=1e-10)
    assert history.objective.is_monotonic_decreasing
    assert history.index.tolist() == list(range(len(history)))
    assert set(history.total_iterations) == {len(history) - 1}


def test_separable_classes_and_collinear_features_yield_finite_weights(spark):
    records = [(float(x), 2.0 * x, 1.0, int(x > 40)) for x in range(50)]
    df = create_local_df(
        spark, records, "a double, b double, c double, class_label int"
    )
    model = fit_logistic(df, ["a", "b", "c"])
    univariate_fits = to_indexed_pandas(
        fit_univariate_models(df, ["a", "c"]), "feature"
    )

    assert np.isfinite([model.intercept, *model.weights]).all()
    assert model.losses[-1] < 1e-5 and len(model.losses) <= 101
    assert univariate_fits.log_loss["a"] < 1e-5 and np.isfinite(
        univariate_fits.weight["a"]
    )
    assert univariate_fits.loc["c"].drop("n").isna().all()


def test_fit_converges_with_outliers_in_every_feature(spark, sample_dir):
    pdf = brute_force.load_valid_rows(sample_dir)[[*FEATURES, "class_label"]].astype(
        {"class_label": int}
    )
    for txn_id, name in zip(pdf.index[pdf.class_label == 0], FEATURES):
        pdf.loc[txn_id, name] = 1e4
    model = fit_logistic(spark.createDataFrame(pa.Table.from_pandas(pdf)).coalesce(1))

    expected, min_loss = brute_force.fit_logistic(pdf[FEATURES], pdf.class_label)
    np.testing.assert_allclose([model.intercept, *model.weights], expected, atol=1e-4)
    assert model.losses[-1] == pytest.approx(min_loss, abs=1e-9)
    assert (
        list(model.losses) == sorted(model.losses, reverse=True)
        and len(model.losses) <= 101
    )


@pytest.mark.parametrize(
    "spiked, size",
    [(["v14"], 1e12), (FEATURES, 1e9)],
    ids=["one feature", "all features"],
)
def test_correctly_classified_extreme_outlier_does_not_change_model(
    spark, sample_dir, spiked, size
):
    pdf = brute_force.load_valid_rows(sample_dir)[[*FEATURES, "class_label"]].astype(
        {"class_label": int}
    )
    outlier_id = pdf.index[pdf.class_label == 0][0]
    expected, inlier_loss = brute_force.fit_logistic(
        pdf.drop(outlier_id)[FEATURES], pdf.drop(outlier_id).class_label
    )
    for name in spiked:
        pdf.loc[outlier_id, name] = -size * np.sign(expected[1 + FEATURES.index(name)])
    model = fit_logistic(spark.createDataFrame(pa.Table.from_pandas(pdf)).coalesce(1))

    np.testing.assert_allclose([model.intercept, *model.weights], expected, atol=1e-4)
    assert model.losses[-1] == pytest.approx(
        inlier_loss * (len(pdf) - 1) / len(pdf), abs=1e-9
    )
    assert (
        list(model.losses) == sorted(model.losses, reverse=True)
        and len(model.losses) <= 101
    )


def test_fit_raises_when_max_iterations_exceeded(spark, hostile_dir, monkeypatch):
    monkeypatch.setattr(logistic, "MAX_ITERATIONS", 2)
    with pytest.raises(ConvergenceError):
        training.logistic_fit(spark, hostile_dir)


def test_screening_handles_perfect_separation_and_extreme_outlier(spark):
    labels = (np.arange(1500) % 40 == 0).astype(int)
    values = np.random.default_rng(0).normal(labels, 1)
    records = zip(labels * 1.0, [1e30, *values[1:]], labels.tolist())
    df = create_local_df(
        spark, records, "giveaway double, spiked double, class_label int"
    )
    losses = to_indexed_pandas(
        fit_univariate_models(df, ["giveaway", "spiked"]), "feature"
    ).log_loss

    assert losses["giveaway"] < 1e-8
    inlier_loss = brute_force.fit_logistic(values[1:, None], labels[1:])[1]
    assert losses["spiked"] == pytest.approx(inlier_loss * 1499 / 1500)


def test_fitted_model_can_be_reloaded_for_scoring(spark, hostile_dir):
    model_df = training.logistic_fit(spark, hostile_dir)
    model = load_logistic_model(model_df, "logit_fitted")
    scored = to_indexed_pandas(
        score_logistic(read_table(spark, hostile_dir, "card_transactions"), model)
    )
    rows = brute_force.load_valid_rows(hostile_dir)

    loss = brute_force.log_loss(scored.margin[rows.index], rows.class_label)
    assert loss == pytest.approx(
        brute_force.fit_logistic(rows[FEATURES], rows.class_label)[1]
    )
    with pytest.raises(LookupError):
        load_logistic_model(model_df, "another")
    with pytest.raises(ValueError, match="don't fit"):
        LogisticModel(("a", "b"), 0.0, (1.0,))


@pytest.mark.parametrize("tables", [*DATA_DIR_FIXTURES, "one_class_dir", "empty_dir"])
def test_univariate_models_minimize_loss_per_feature(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    fits = to_indexed_pandas(
        features.single_feature_logistic(spark, data_dir), "feature"
    )

    assert set(fits.index) == set(PCA_COMPONENTS)
    for name, fit in fits.iterrows():
        rows = brute_force.load_valid_rows(data_dir, [name])
        assert fit.n == len(rows)
        if rows.class_label.nunique() < 2 or rows[name].nunique() < 2:
            assert fit.drop("n").isna().all()
        else:
            recomputed_loss = brute_force.log_loss(
                fit.intercept + fit.weight * rows[name], rows.class_label
            )
            assert fit.log_loss == pytest.approx(recomputed_loss, abs=1e-9), name
            assert (
                fit.log_loss
                <= brute_force.fit_logistic(rows[[name]], rows.class_label)[1] + 1e-9
            ), name


def test_feature_set_comparison_uses_time_based_split(spark, sample_dir):
    rows = brute_force.load_valid_rows(sample_dir, ["time_s", *PCA_COMPONENTS])
    train = rows[rows.time_s < 86_400]
    test = rows[rows.time_s >= 86_400]
    fraud = train[train.class_label == 1]
    normal = train[train.class_label == 0]
    top_five = sorted(
        PCA_COMPONENTS,
        key=lambda name: -round(brute_force.ks_distance(fraud[name], normal[name]), 12),
    )[:5]
    feature_sets = {
        "chosen": FEATURES,
        "all": list(PCA_COMPONENTS),
        "top_5": [name for name in PCA_COMPONENTS if name in top_five],
    }
    results = to_indexed_pandas(
        features.feature_set_comparison(spark, sample_dir), "feature_set"
    )

    assert set(results.index) == set(feature_sets)
    for name, result in results.iterrows():
        weights, loss = brute_force.fit_logistic(
            train[feature_sets[name]], train.class_label
        )
        auc = brute_force.roc_area(
            test[feature_sets[name]] @ weights[1:], test.class_label
        )
        assert (result.features, result.n_train, result.n_test) == (
            ",".join(feature_sets[name]),
            len(train),
            len(test),
        )
        assert (result.train_log_loss, result.test_area_roc) == pytest.approx(
            (loss, auc), abs=1e-9
        )


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_logistic_job_fits_on_train_split_and_reports_match_scores(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    result = run_logistic(
        spark, table_path(data_dir, "card_transactions"), str(tmp_path)
    )
    rows = brute_force.load_valid_rows(data_dir)
    scored = to_indexed_pandas(result.table)
    reports = result.reports

    brute_force.assert_stratified_split(scored, rows)
    train = rows[scored.side == "train"]
    weights = to_indexed_pandas(reports["weights"], "term").weight
    np.testing.assert_allclose(
        scored.margin,
        weights["intercept"] + rows[FEATURES] @ weights[FEATURES],
        atol=1e-9,
    )
    np.testing.assert_allclose(
        scored.probability, np.exp(-np.logaddexp(0, -scored.margin)), atol=1e-12
    )
    assert (scored.prediction == (scored.probability > 0.5)).all()
    loss = brute_force.log_loss(scored.margin[train.index], train.class_label)
    assert (
        loss <= brute_force.fit_logistic(train[FEATURES], train.class_label)[1] + 1e-6
    )
    assert to_indexed_pandas(reports["loss_history"], "iteration").objective.iloc[
        -1
    ] == pytest.approx(loss)

    metrics = to_indexed_pandas(reports["quality"], "side")
    curves = to_indexed_pandas(reports["roc_curves"], "side")
    for split, group in scored.groupby("side"):
        aucs = [
            auc_fn(group.margin, group.class_label)
            for auc_fn in (brute_force.roc_area, brute_force.pr_area)
        ]
        n_errors = (group.class_label != group.prediction).sum()
        assert metrics.loc[split].tolist() == pytest.approx(
            [len(group), group.class_label.sum(), *aucs, n_errors]
        )
        curve = curves.loc[split].sort_values(["fpr", "tpr"])
        assert np.trapezoid(curve.tpr, curve.fpr) == pytest.approx(aucs[0])
    for metric, column in (("areaUnderROC", "area_roc"), ("areaUnderPR", "area_pr")):
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="margin",
            labelCol="class_label",
            metricName=metric,
            numBins=0,
        )
        assert evaluator.evaluate(result.table.where("side = 'test'")) == pytest.approx(
            metrics[column]["test"]
        )

    misclassified = scored[
        (scored.side == "test") & (scored.class_label != scored.prediction)
    ]
    assert (
        to_indexed_pandas(reports["misclassified"]).index.tolist()
        == misclassified.index.tolist()
    )
    assert reports["set_aside"].first().n_rows == len(brute_force.read(data_dir)) - len(
        rows
    )
    split_stats = to_indexed_pandas(
        reports["split_statistics"], ["side", "column_name"]
    )
    assert split_stats["mean"]["train"].tolist() == pytest.approx(
        [train.class_label.mean(), train.v1.mean()]
    )
    assert len(spark.read.parquet(str(tmp_path / "features")).first().features) == 13


def test_summary_auc_matches_curves_and_meets_single_feature_baseline(
    spark, sample_dir
):
    summary = to_indexed_pandas(training.logistic_summary(spark, sample_dir), "side")
    curves = to_indexed_pandas(
        training.logistic_roc_curves(spark, sample_dir), ["side", "fpr", "tpr"]
    ).reset_index()

    assert (
        summary.area_roc
        >= brute_force.best_single_feature_auc(brute_force.load_valid_rows(sample_dir))
        - 0.1
    ).all()
    for split, curve in curves.groupby("side"):
        assert np.trapezoid(curve.tpr, curve.fpr) == pytest.approx(
            summary.area_roc[split]
        )
