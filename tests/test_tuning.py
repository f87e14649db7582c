import math

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests import brute_force
from tests.support import assert_same_rows, to_indexed_pandas
from txnscore.models.forest import node_table
from txnscore.models.forest_store import load_forest
from txnscore.models.forest_training import fit_forest
from txnscore.models.tuning import search_by_holdout
from txnscore.operators.prepare import filter_trainable
from txnscore.operators.splits import TEST, TRAIN, holdout_split
from txnscore.plans import experiment
from txnscore.plans.tuning import evaluate_best_model, run_tuning
from txnscore.queries import training, tuning
from txnscore.schema import MODEL_FEATURES
from txnscore.sources.run_log import RunLog
from txnscore.sources.small import create_local_df
from txnscore.sources.tables import read_table, table_path


@pytest.mark.parametrize(
    "metric, area",
    [("area_pr", brute_force.pr_area), ("area_roc", brute_force.roc_area)],
)
def test_holdout_metrics_match_independently_trained_forests(
    spark, hostile_dir, metric, area
):
    df = filter_trainable(read_table(spark, hostile_dir, "card_transactions"))
    search = search_by_holdout(df, [6, 1, 3], metric=metric)
    split = holdout_split(df, 0.75)
    holdout_pdf = to_indexed_pandas(split.part(TEST))

    results = to_indexed_pandas(search.results, "num_trees")
    for num_trees, result in results.iterrows():
        nodes = node_table(spark, fit_forest(split.part(TRAIN), num_trees)).toPandas()
        scores = brute_force.forest_probabilities(nodes, holdout_pdf)
        assert result[metric] == pytest.approx(area(scores, holdout_pdf.class_label))
        assert (result.n_validation, result.validation_frauds) == (
            len(holdout_pdf),
            holdout_pdf.class_label.sum(),
        )
    assert (
        results.index[results.is_best].tolist()
        == [results[metric].idxmax()]
        == [search.best]
    )


def test_search_breaks_ties_by_fewest_trees(spark):
    rows = [(key, float(key % 2), key % 2) for key in range(200)]
    search = search_by_holdout(
        create_local_df(spark, rows, "txn_id bigint, x double, class_label int"),
        [7, 3],
        ["x"],
    )

    assert [row.area_pr for row in search.results.collect()] == [1.0, 1.0]
    assert search.best == 3


def test_best_model_is_refitted_on_train_and_scored_on_test(
    spark, sample_dir, tmp_path
):
    tuned = run_tuning(
        spark,
        table_path(sample_dir, "card_transactions"),
        str(tmp_path),
        str(tmp_path / "model"),
    )
    result = evaluate_best_model(tuned, str(tmp_path))
    valid_pdf = brute_force.load_valid_rows(sample_dir)
    search = to_indexed_pandas(tuned.search, "num_trees")
    output_pdf = to_indexed_pandas(result.table)
    test_pdf = output_pdf[output_pdf.side == TEST]

    brute_force.assert_stratified_split(output_pdf, valid_pdf)
    n_train = len(valid_pdf) - len(test_pdf)
    assert search.index.tolist() == [5, 10, 20, 30] and set(search.n_train) == {n_train}
    assert (abs(search.n_validation - n_train / 4) <= 2.5 * math.sqrt(n_train)).all()
    assert (
        search.area_pr
        >= brute_force.best_single_feature_auc(valid_pdf, brute_force.pr_area) / 2
    ).all()
    assert set(output_pdf.num_trees) == {search.area_pr.idxmax()}

    refitted_nodes = node_table(
        spark, fit_forest(tuned.split.part(TRAIN), tuned.num_trees)
    )
    np.testing.assert_allclose(
        test_pdf.probability,
        brute_force.forest_probabilities(
            refitted_nodes.toPandas(), valid_pdf.loc[test_pdf.index]
        ),
    )
    assert output_pdf.probability[output_pdf.side == TRAIN].isna().all()
    auc = result.reports["quality"].first().area_roc
    assert auc == pytest.approx(
        brute_force.roc_area(test_pdf.probability, test_pdf.class_label)
    )
    assert auc >= brute_force.best_single_feature_auc(valid_pdf) - 0.1


def test_tuning_ignores_test_set_and_keeps_saved_model_if_none_selected(
    spark, hostile_dir, one_class_dir, tmp_path
):
    model_path = str(tmp_path / "model")

    def tune(transactions_path):
        return run_tuning(spark, transactions_path, str(tmp_path), model_path, [2, 3])

    baseline_run = tune(table_path(hostile_dir, "card_transactions"))
    search = baseline_run.search.toArrow()
    nodes = baseline_run.winner().nodes
    corrupted_columns = {
        name: when(col("side") == TEST, 9.0).otherwise(col(name))
        for name in MODEL_FEATURES
    }
    baseline_run.split.rows.withColumns(corrupted_columns).write.parquet(
        str(tmp_path / "scrambled")
    )

    corrupted_run = tune(str(tmp_path / "scrambled"))
    assert_same_rows(corrupted_run.search, search)
    assert corrupted_run.winner().nodes.equals(nodes)

    assert tune(table_path(one_class_dir, "card_transactions")).winner() is None
    assert load_forest(spark, model_path).nodes.equals(nodes)


def test_search_queries_return_consistent_results(spark, hostile_dir):
    search_df = tuning.tuning_job(spark, hostile_dir)
    curve = to_indexed_pandas(tuning.tuning_results(spark, hostile_dir), "num_trees")
    best_num_trees = search_df.where("is_best").first().num_trees

    assert_same_rows(tuning.holdout_search(spark, hostile_dir), search_df)
    assert (
        tuning.best_model(spark, hostile_dir).where("node_no = 0").count()
        == best_num_trees
    )
    assert (
        curve.index.tolist() == [1, 2, 5, 10, 20, 30, 50]
        and curve.area_pr[50] > curve.area_pr[1]
    )
    assert curve.index[curve.is_best].tolist() == [curve.area_pr.idxmax()]


@pytest.mark.parametrize("tables", ["sample_dir", "hostile_dir"])
def test_cross_validation(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    valid_pdf = brute_force.load_valid_rows(data_dir)
    results = to_indexed_pandas(
        tuning.forest_kfold_search(spark, data_dir), ["num_trees", "fold_no"]
    )
    mean_aucs = results.area_pr.groupby("num_trees").mean()

    assert len(results) == 12
    for (num_trees, fold), result in results.iterrows():
        n_normal, n_fraud = (
            (sum(valid_pdf.class_label == label) + 2 - fold) // 3 for label in (0, 1)
        )
        assert (result.n_rows, result.n_fraud) == (n_normal + n_fraud, n_fraud)
        assert result.mean_area_pr == pytest.approx(mean_aucs[num_trees])
        assert result.is_best == (num_trees == mean_aucs.idxmax())
    assert (
        results.area_pr
        >= brute_force.best_single_feature_auc(valid_pdf, brute_force.pr_area) / 2
    ).all()


def test_experiment_metrics_match_forest_training_job(spark, hostile_dir):
    output_pdf = to_indexed_pandas(training.forest_job(spark, hostile_dir))
    test_pdf = output_pdf[output_pdf.side == TEST]
    auc = brute_force.roc_area(test_pdf.probability, test_pdf.class_label)

    (entry,) = tuning.experiment_job(spark, hostile_dir).collect()
    assert tuple(entry) == pytest.approx(
        (
            10,
            len(output_pdf) - len(test_pdf),
            len(test_pdf),
            test_pdf.class_label.sum(),
            auc,
        )
    )
    assert tuple(tuning.forest_experiment(spark, hostile_dir).first()) == pytest.approx(
        (10, auc)
    )


def test_experiments_append_to_run_log(spark, hostile_dir, tmp_path):
    log_path = str(tmp_path / "runs")
    initial_count = experiment.import_metrics(
        read_table(spark, hostile_dir, "run_metrics"), log_path
    ).count()
    transactions_path = table_path(hostile_dir, "card_transactions")
    entries = [
        experiment.run_experiment(spark, transactions_path, log_path, 2).first()
        for _ in range(2)
    ]

    assert entries[0].run_id != entries[1].run_id
    assert {(entry.num_trees, entry.metric_name) for entry in entries} == {(2, "auroc")}
    assert RunLog(spark, log_path).entries().count() == initial_count + 2


@pytest.mark.parametrize("num_trees", [None, 0, -3, 2.5, "10", True])
def test_experiment_rejects_invalid_num_trees_before_reading_input(
    spark, tmp_path, num_trees
):
    with pytest.raises(ValueError, match="positive integer"):
        experiment.run_experiment(
            spark, str(tmp_path / "missing"), str(tmp_path / "runs"), num_trees
        )


def test_interrupted_sweep_resumes(spark, sample_dir):
    log = to_indexed_pandas(tuning.experiment_sweep(spark, sample_dir), "num_trees")

    assert log.attempt.to_dict() == {5: 1, 10: 1, 20: 2, 30: 2} and len(log) == 4
    assert log.n_train.nunique() == log.n_test.nunique() == 1
    assert (
        log.auroc
        >= brute_force.best_single_feature_auc(brute_force.load_valid_rows(sample_dir))
        - 0.1
    ).all()


def test_sweep_skips_completed_runs_after_crash(
    spark, hostile_dir, tmp_path, monkeypatch
):
    sweep_args = (
        spark,
        table_path(hostile_dir, "card_transactions"),
        str(tmp_path / "runs"),
        [1, 2, 3],
    )
    original_score_forest = experiment.score_forest

    def crash_on_two_trees(df, forest):
        if forest.num_trees == 2:
            raise ConnectionError
        return original_score_forest(df, forest)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(experiment, "score_forest", crash_on_two_trees)
        experiment.run_sweep(*sweep_args)

    completed_df = experiment.run_sweep(*sweep_args)
    assert sorted(completed_df.select("num_trees", "attempt").collect()) == [
        (1, 1),
        (2, 2),
        (3, 2),
    ]
    assert_same_rows(experiment.run_sweep(*sweep_args), completed_df)
