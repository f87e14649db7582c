"""Tests for feature selection, hyperparameter tuning, model promotion and backtesting."""

import math
import shutil

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql.functions import col, concat_ws

from tests import brute_force
from tests.support import to_indexed_pandas
from txnscore import cli
from txnscore.models.forest import node_table
from txnscore.models.forest_store import load_forest
from txnscore.models.forest_training import fit_forest
from txnscore.operators.prepare import filter_trainable
from txnscore.plans.backtest import CUTOFFS
from txnscore.plans.predict import run_predict
from txnscore.plans.promotion import run_promotion
from txnscore.plans.selection import run_selection
from txnscore.plans.training import run_forest
from txnscore.plans.tuning import run_grid_search
from txnscore.queries import features, training, tuning
from txnscore.sources.tables import read_table, table_path


def top_five_features(spark, data_dir) -> list[str]:
    return (
        to_indexed_pandas(features.feature_separation(spark, data_dir), "ks_rank")
        .feature[:5]
        .tolist()
    )


def test_model_tuned_on_top_five_features_scores_five_feature_requests(
    spark, hostile_dir, tmp_path
):
    feature_cols = top_five_features(spark, hostile_dir)
    model_path = str(tmp_path / "model")
    requests_path = str(tmp_path / "requests")
    path_args = [
        "--transactions",
        table_path(hostile_dir, "card_transactions"),
        "--output",
        str(tmp_path),
    ]
    tuning_args = [
        "--tree-counts",
        "3",
        "--metric",
        "area_roc",
        "--features",
        *feature_cols,
    ]
    cli.main(["tune", *path_args, "--model", model_path, *tuning_args])
    df = filter_trainable(
        read_table(spark, hostile_dir, "card_transactions"), feature_cols
    )
    df.select(
        col("txn_id").alias("request_id"),
        concat_ws(",", *feature_cols).alias("feature"),
    ).write.parquet(requests_path)
    responses = to_indexed_pandas(
        run_predict(spark, model_path, requests_path, str(tmp_path)), "request_id"
    )
    forest = load_forest(spark, model_path)

    assert list(forest.features) == feature_cols
    expected = brute_force.forest_probabilities(
        node_table(spark, forest).toPandas(), to_indexed_pandas(df)
    )
    np.testing.assert_allclose(responses.probability, expected)


def test_selects_top_ks_features_and_scores_both_classes(spark, sample_dir):
    scored = to_indexed_pandas(training.selected_features_job(spark, sample_dir))
    feature_cols = top_five_features(spark, sample_dir)
    rows = brute_force.load_valid_rows(sample_dir, feature_cols)
    raw_predictions = np.stack(scored.raw_prediction)

    assert {tuple(row_features) for row_features in scored.features} == {
        tuple(feature_cols)
    }
    brute_force.assert_stratified_split(scored, rows)
    np.testing.assert_allclose(raw_predictions.sum(axis=1), 10)
    np.testing.assert_allclose(np.stack(scored.probability), raw_predictions / 10)
    assert (scored.prediction == (raw_predictions[:, 1] > 5)).all()
    test_mask = (scored.side == "test").to_numpy()
    assert (
        brute_force.roc_area(raw_predictions[test_mask, 1], rows.class_label[test_mask])
        > 0.8
    )


def test_published_scores_are_compatible_with_spark_evaluators(
    spark, hostile_dir, tmp_path
):
    args = (spark, table_path(hostile_dir, "card_transactions"))
    feature_cols = ["v14", "amount", "time_s"]
    evaluator = BinaryClassificationEvaluator(labelCol="class_label", numBins=0)
    selection_result = run_selection(
        *args, str(tmp_path / "a"), str(tmp_path / "model"), feature_cols, num_trees=2
    )
    forest_result = run_forest(
        *args, str(tmp_path / "b"), 2, "chosen_scored", feature_cols
    )

    for scored_df, result in (
        (selection_result.table, selection_result),
        (spark.table("chosen_scored"), forest_result),
    ):
        auc = evaluator.evaluate(scored_df.where("side = 'test'"))
        assert auc == pytest.approx(result.reports["quality"].first().area_roc)


@pytest.mark.parametrize(
    "choice",
    [{}, {"pick": 0}, {"features": []}, {"features": ["v0"]}, {"features": ["v1"] * 2}],
)
def test_rejects_invalid_feature_selection_before_reading_input(spark, choice):
    with pytest.raises(ValueError):
        run_selection(spark, "nowhere", "nowhere", "nowhere", **choice)


@pytest.mark.parametrize(
    "grid, metric", [([], "area_pr"), ([{"depth": 3}], "area_pr"), ([{}], "accuracy")]
)
def test_rejects_invalid_grid_search_before_reading_input(spark, grid, metric):
    with pytest.raises(ValueError):
        run_grid_search(spark, "nowhere", "nowhere", "nowhere", grid, metric)


def test_grid_search_records_candidate_scores_and_refits_best_model(spark, hostile_dir):
    scored = to_indexed_pandas(tuning.grid_search_job(spark, hostile_dir))
    rows = brute_force.load_valid_rows(hostile_dir)
    validation, test = (
        scored[scored.side == split] for split in ("validation", "test")
    )
    scores = np.stack(validation.candidate_scores).T
    grid = [(10, 5), (10, 8), (20, 5), (20, 8)]

    def fit_and_score(params, train_ids, eval_rows):
        train_df = read_table(spark, hostile_dir, "card_transactions").where(
            col("txn_id").isin(train_ids.tolist())
        )
        nodes = node_table(
            spark, fit_forest(train_df, params[0], max_depth=params[1])
        ).toPandas()
        return brute_force.forest_probabilities(nodes, rows.loc[eval_rows.index])

    brute_force.assert_stratified_split(
        scored.replace({"side": {"fit": "train", "validation": "train"}}), rows
    )
    best_params = grid[
        np.argmax(
            [
                round(brute_force.roc_area(y_score, validation.class_label), 12)
                for y_score in scores
            ]
        )
    ]
    assert set(zip(scored.num_trees, scored.max_depth)) == {best_params}
    np.testing.assert_allclose(
        scores[1],
        fit_and_score(grid[1], scored.index[scored.side == "fit"], validation),
    )
    np.testing.assert_allclose(
        test.probability,
        fit_and_score(best_params, scored.index[scored.side != "test"], test),
    )
    assert (scored.candidate_scores.notna() == (scored.side == "validation")).all()
    assert (scored.probability.notna() == (scored.side == "test")).all()


def test_promotes_forest_only_when_strictly_better(spark, hostile_dir, tmp_path):
    model_path = shutil.copytree(
        table_path(hostile_dir, "forest_nodes"), str(tmp_path / "model")
    )
    args = (
        spark,
        table_path(hostile_dir, "card_transactions"),
        str(tmp_path),
        model_path,
    )
    result = run_promotion(*args, num_trees=5)
    first_run = to_indexed_pandas(result.table)
    decision = to_indexed_pandas(result.reports["decision"], "model")
    test = first_run[first_run.side == "test"]

    for name in ("old", "new"):
        auc = brute_force.pr_area(test[f"{name}_probability"], test.class_label)
        assert decision.area_pr[name] == pytest.approx(auc)
    assert (
        first_run.promoted.all()
        and decision.is_live["new"]
        and first_run.live_probability.equals(first_run.new_probability)
    )

    second_run = to_indexed_pandas(run_promotion(*args, num_trees=5).table)
    assert not second_run.promoted.any() and second_run.live_probability.equals(
        first_run.new_probability
    )
    assert len(list((tmp_path / "model").glob("_version-*"))) == 1


def test_backtest_trains_only_on_data_before_each_cutoff(spark, sample_dir):
    rows = brute_force.load_valid_rows(sample_dir, ["time_s", *brute_force.FEATURES])
    results = to_indexed_pandas(
        training.rolling_backtest_job(spark, sample_dir), "cutoff_s"
    )

    assert tuple(results.index) == CUTOFFS
    for (cutoff, result), window_end in zip(
        results.iterrows(), [*CUTOFFS[1:], math.inf]
    ):
        train, test = (
            rows[rows.time_s < cutoff],
            rows[rows.time_s.between(cutoff, window_end, "left")],
        )
        weights, loss = brute_force.fit_logistic(
            train[brute_force.FEATURES], train.class_label
        )
        margins = test[brute_force.FEATURES] @ result.coefficients
        aucs = [
            auc_fn(margins, test.class_label)
            for auc_fn in (brute_force.roc_area, brute_force.pr_area)
        ]
        assert (result.n_train, result.n_test, result.test_frauds) == (
            len(train),
            len(test),
            test.class_label.sum(),
        )
        np.testing.assert_allclose(
            [result.intercept, *result.coefficients], weights, atol=1e-4
        )
        assert [
            result.train_log_loss,
            result.area_roc,
            result.area_pr,
        ] == pytest.approx([loss, *aucs])
