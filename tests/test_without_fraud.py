"""Training requires both classes. If either is missing, queries keep their schema and return nulls or no rows."""

import pytest

from tests import brute_force
from txnscore.queries import features, preparation, training, tuning

EMPTY_RESULT_QUERIES = [
    features.feature_set_comparison,
    features.forest_feature_importance,
    training.logistic_fit,
    training.logistic_coefficients,
    training.logistic_history,
    training.logistic_roc_curves,
    training.forest_fit,
    training.stored_forest_outline,
    tuning.best_model,
]

# Maps each query to its expected row count (None means one row per valid transaction) and expected null columns.
NULL_RESULT_QUERIES = {
    training.logistic_job: (None, ["margin", "probability", "prediction"]),
    training.forest_job: (None, ["votes", "probability", "prediction"]),
    training.forest_save_reload: (
        None,
        ["probability_before", "probability_after", "prediction"],
    ),
    training.logistic_vs_forest: (None, ["logistic_probability", "forest_probability"]),
    training.selected_features_job: (
        None,
        ["raw_prediction", "probability", "prediction"],
    ),
    training.model_promotion_job: (None, ["new_probability"]),
    training.rolling_backtest_job: (
        4,
        ["intercept", "coefficients", "train_log_loss", "area_roc", "area_pr"],
    ),
    tuning.grid_search_job: (
        None,
        ["candidate_scores", "num_trees", "max_depth", "probability"],
    ),
    tuning.best_model_scores: (None, ["num_trees", "probability", "prediction"]),
    tuning.tuning_job: (4, ["area_pr"]),
    tuning.forest_kfold_search: (12, ["area_pr", "mean_area_pr"]),
    tuning.experiment_job: (1, ["auroc"]),
    tuning.experiment_sweep: (4, ["auroc"]),
}


@pytest.fixture(params=["one_class_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "query", EMPTY_RESULT_QUERIES, ids=lambda query: query.__name__
)
def test_result_is_empty(spark, data_dir, query):
    assert query(spark, data_dir).collect() == []


@pytest.mark.parametrize("query", NULL_RESULT_QUERIES, ids=lambda query: query.__name__)
def test_scores_are_null(spark, data_dir, query):
    n_rows, null_columns = NULL_RESULT_QUERIES[query]
    result = query(spark, data_dir).toPandas()

    feature_columns = next(iter(result.get("features", [])), brute_force.FEATURES)
    assert len(result) == (
        n_rows or len(brute_force.load_valid_rows(data_dir, feature_columns))
    )
    assert result[null_columns].isna().all(axis=None)
    assert result.drop(columns=null_columns).notna().all(axis=None)
    assert not any(result.get("is_best", []))


def test_logistic_summary_lists_non_empty_splits(spark, data_dir):
    split_counts = (
        preparation.split_profile(spark, data_dir)
        .select("side", "n_rows", "n_fraud")
        .collect()
    )
    summary = training.logistic_summary(spark, data_dir).collect()

    assert sorted(map(tuple, summary)) == sorted(
        (*row, None, None, None) for row in split_counts
    )


def test_full_run_returns_transactions_with_null_predictions(spark, data_dir):
    result = training.full_run_job(spark, data_dir).toPandas()

    assert set(brute_force.load_valid_rows(data_dir).index) <= set(result.txn_id)
    assert result[["num_trees", "probability", "prediction"]].isna().all(axis=None)
    assert (result.n_train == 28).all()
