import math
import os

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import col, when

from tests import brute_force
from tests.support import assert_same_rows, to_indexed_pandas
from txnscore.models.forest import node_table, score_forest
from txnscore.models.forest_store import (
    as_forest,
    current_version,
    get_forest_by_name,
    load_forest,
    save_forest_model,
)
from txnscore.models.forest_training import fit_forest, fit_forest_model
from txnscore.operators.prepare import filter_trainable
from txnscore.plans.predict import run_predict
from txnscore.plans.training import run_comparison, run_forest
from txnscore.queries import features, scoring, training
from txnscore.schema import PCA_COMPONENTS, MODEL_FEATURES
from txnscore.sources.small import create_local_df
from txnscore.sources.tables import read_table, table_path

DATA_DIR_FIXTURES = ["sample_dir", "hostile_dir"]


@pytest.fixture
def train(spark, hostile_dir):
    return filter_trainable(read_table(spark, hostile_dir, "card_transactions"))


@pytest.mark.parametrize("tables", ["tiny_dir", *DATA_DIR_FIXTURES])
def test_node_table_is_complete_and_reproduces_fitted_and_reloaded_scores(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    rows = brute_force.load_valid_rows(data_dir)
    nodes = to_indexed_pandas(
        training.forest_fit(spark, data_dir), ["tree_no", "node_no"]
    )
    scored = to_indexed_pandas(training.forest_save_reload(spark, data_dir))

    weights = nodes[["normal_weight", "fraud_weight"]]
    for (tree_no, node_no), node in nodes.dropna().iterrows():
        child_weights = (
            weights.loc[tree_no, node.left_child]
            + weights.loc[tree_no, node.right_child]
        )
        assert child_weights.tolist() == weights.loc[tree_no, node_no].tolist()
    for tree_no in range(10):
        assert abs(weights.loc[tree_no, 0].sum() - len(rows)) <= 5 * math.sqrt(
            len(rows)
        )

    expected = brute_force.forest_probabilities(nodes.reset_index(), rows)
    assert (
        brute_force.roc_area(expected, rows.class_label)
        >= brute_force.best_single_feature_auc(rows) - 0.05
    )
    assert scored.index.tolist() == rows.index.tolist()
    np.testing.assert_allclose(scored.probability_before, expected, rtol=0, atol=1e-13)
    np.testing.assert_allclose(scored.probability_after, expected, rtol=0, atol=1e-13)
    assert (scored.prediction == (scored.probability_after > 0.5)).all()


def test_trees_depend_only_on_data_and_seed(spark, train):
    baseline_df = node_table(spark, fit_forest(train, 3))

    assert_same_rows(
        node_table(
            spark, fit_forest(train.repartition(5).sortWithinPartitions("v3"), 3)
        ),
        baseline_df,
    )
    assert (
        not node_table(spark, fit_forest(train, 3, seed=1))
        .exceptAll(baseline_df)
        .isEmpty()
    )


def test_save_replaces_previous_model_and_preserves_feature_order(
    spark, train, tmp_path
):
    path = str(tmp_path / "model")
    save_forest_model(fit_forest_model(train, 2), path)
    save_forest_model(
        fit_forest_model(train, 4, features=["v9", "v1", "v4"], max_depth=9), path
    )
    forest = load_forest(spark, path)

    assert (forest.features, forest.num_trees) == (("v9", "v1", "v4"), 4)
    expected_df = PipelineModel.load(current_version(spark, path)).transform(train)
    expected_df = expected_df.withColumn(
        "probability", vector_to_array("probability")[1]
    )
    scored_df = score_forest(train.select(*reversed(train.columns)), forest)
    assert_same_rows(
        scored_df.select("txn_id", "probability"),
        expected_df.select("txn_id", "probability"),
        1e-12,
    )


def test_failed_save_preserves_previous_model(spark, train, tmp_path, monkeypatch):
    path = str(tmp_path)
    new_model = fit_forest_model(train, 3)
    save_forest_model(fit_forest_model(train, 2), path)

    def fail_during_save(model, model_dir):
        model.stages[0].save(f"{model_dir}/stages/0_assembler")
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(PipelineModel, "save", fail_during_save)
        save_forest_model(new_model, path)
    assert load_forest(spark, path).num_trees == 2
    save_forest_model(new_model, path)
    assert load_forest(spark, path).num_trees == 3


def test_trees_with_empty_bootstrap_samples_are_ignored_as_in_spark_ml(spark):
    df = create_local_df(
        spark, [(1, 0.0, 0), (2, 1.0, 1)], "txn_id bigint, x double, class_label int"
    )
    model = fit_forest_model(df, 30, features=["x"])
    forest = as_forest(spark, model)

    assert (
        not node_table(spark, forest)
        .where("normal_weight + fraud_weight = 0")
        .isEmpty()
    )
    expected_df = model.transform(df).select(
        "txn_id", vector_to_array("probability")[1].alias("probability")
    )
    assert_same_rows(
        score_forest(df, forest).select("txn_id", "probability"), expected_df, 1e-12
    )


def test_load_rejects_standalone_forest_with_wrong_feature_count(
    spark, train, tmp_path
):
    fit_forest_model(train, 1, features=["v9", "v1"]).stages[-1].save(
        str(tmp_path / "bare")
    )
    with pytest.raises(ValueError, match="takes 2 features"):
        load_forest(spark, str(tmp_path / "bare"))


def test_save_does_not_overwrite_unrelated_files(train, tmp_path):
    (tmp_path / "payments.csv").write_text("keep")
    with pytest.raises(FileExistsError):
        save_forest_model(fit_forest_model(train, 1), str(tmp_path))
    assert (tmp_path / "payments.csv").exists()


def test_saved_forests_match_fitted_forest(spark, hostile_dir):
    nodes = training.forest_fit(spark, hostile_dir).toPandas()
    summary = to_indexed_pandas(
        training.stored_forest_outline(spark, hostile_dir), "tree_no"
    )
    requests = scoring.parse_requests(spark, hostile_dir).toPandas()
    responses = training.bare_forest_answers(spark, hostile_dir).toPandas()

    assert (
        summary.n_nodes.tolist()
        == nodes.groupby("tree_no").size().tolist()
        == (2 * summary.n_leaves - 1).tolist()
    )
    assert summary.features[0] == ",".join(
        sorted(nodes[nodes.tree_no == 0].feature.dropna().unique())
    )
    assert responses.error.notna().sum() == (~requests.is_valid).sum()
    expected = brute_force.forest_probabilities(nodes, requests[requests.is_valid])
    np.testing.assert_allclose(
        np.sort(responses.probability.dropna()), np.sort(expected)
    )


@pytest.mark.parametrize(
    "column, value, complaint",
    [
        ("left_child", 999, "lacks some"),
        ("left_child", 0, "circle"),
        ("feature_index", 13, "beyond its 13"),
    ],
)
def test_rejects_corrupt_forest(spark, hostile_dir, column, value, complaint):
    nodes_df = read_table(spark, hostile_dir, "forest_nodes")
    corrupt_df = nodes_df.withColumn(
        column, when(col("node_no") == 0, value).otherwise(col(column))
    )
    with pytest.raises(ValueError, match=complaint):
        get_forest_by_name(corrupt_df, "stump").votes()


def test_predict_with_missing_model_fails_without_writing_output(
    spark, hostile_dir, tmp_path
):
    requests_path = table_path(hostile_dir, "score_requests")
    output_dir = tmp_path / "output"
    with pytest.raises(FileNotFoundError):
        run_predict(spark, str(tmp_path / "nowhere"), requests_path, str(output_dir))
    with pytest.raises(LookupError):
        run_predict(
            spark,
            table_path(hostile_dir, "forest_nodes"),
            requests_path,
            str(output_dir),
            "unknown",
        )
    assert not output_dir.exists()


def test_feature_importance_identifies_informative_features(spark, sample_dir):
    ranked = to_indexed_pandas(
        features.forest_feature_importance(spark, sample_dir), "importance_rank"
    )

    assert sorted(ranked.feature) == sorted(
        PCA_COMPONENTS
    ) and ranked.index.tolist() == list(range(1, 29))
    assert (
        ranked.importance.is_monotonic_decreasing
        and ranked.importance.sum() == pytest.approx(1)
    )
    assert set(ranked.feature[ranked.hand_picked]) == set(MODEL_FEATURES)
    assert ranked.importance[ranked.hand_picked].sum() > 0.7


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_forest_job_publishes_and_evaluates_test_split(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    result = run_forest(spark, table_path(data_dir, "card_transactions"), str(tmp_path))
    rows = brute_force.load_valid_rows(data_dir)
    scored = to_indexed_pandas(result.table)
    test = scored[scored.side == "test"]

    brute_force.assert_stratified_split(scored, rows)
    assert (
        scored.loc[scored.side == "train", ["votes", "probability", "prediction"]]
        .isna()
        .all(axis=None)
    )
    assert (test.probability == test.votes / 10).all() and (
        test.prediction == (test.probability > 0.5)
    ).all()
    assert to_indexed_pandas(
        spark.table("fraud_scored").select("txn_id", "votes")
    ).votes.equals(test.votes)

    metrics = result.reports["quality"].first()
    assert metrics.area_roc == pytest.approx(
        brute_force.roc_area(test.probability, test.class_label)
    )
    assert metrics.area_roc >= brute_force.best_single_feature_auc(rows) - 0.1
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probabilities",
        labelCol="class_label",
        metricName="areaUnderPR",
        numBins=0,
    )
    assert metrics.area_pr == pytest.approx(
        evaluator.evaluate(spark.table("fraud_scored"))
    )
    assert (
        metrics.misclassified
        == result.reports["misclassified"].count()
        == sum(test.class_label != test.prediction)
    )


def test_rerun_overwrites_table_even_if_dropped_from_catalog(
    spark, hostile_dir, tmp_path
):
    def run_and_read_scores():
        run_forest(
            spark,
            table_path(hostile_dir, "card_transactions"),
            os.path.relpath(tmp_path),
            num_trees=2,
        )
        return spark.table("fraud_scored").select("txn_id", "votes").toArrow()

    expected = run_and_read_scores()
    assert_same_rows(run_and_read_scores(), expected)
    spark.sql("DROP TABLE fraud_scored")
    assert any((tmp_path / "scored").iterdir())
    assert_same_rows(run_and_read_scores(), expected)


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_compares_logistic_and_forest_on_same_split(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    result = run_comparison(
        spark, table_path(data_dir, "card_transactions"), str(tmp_path)
    )
    rows = brute_force.load_valid_rows(data_dir)
    scored = to_indexed_pandas(result.table)
    metrics = to_indexed_pandas(result.reports["quality"], "model")
    test = scored[scored.side == "test"]

    brute_force.assert_stratified_split(scored, rows)
    for model_type in ("logistic", "forest"):
        probability = test[f"{model_type}_probability"]
        model_metrics = metrics.loc[model_type]
        assert model_metrics.area_roc == pytest.approx(
            brute_force.roc_area(probability, test.class_label)
        )
        assert model_metrics.area_pr == pytest.approx(
            brute_force.pr_area(probability, test.class_label)
        )
        assert (
            model_metrics.misclassified
            == ((probability > 0.5) != test.class_label).sum()
        )
        assert model_metrics.area_roc >= brute_force.best_single_feature_auc(rows) - 0.1
    assert metrics.index[metrics.is_better].tolist() == [metrics.area_pr.idxmax()]
