"""Compare every query expressible in SQL with its reference SQL run in DuckDB."""

import pytest

from tests.support import assert_same_rows, physical_plan, run_sql, settings
from txnscore.operators.running import ROWS_PER_RANGE_CONF
from txnscore.queries import (
    evaluation,
    features,
    loading,
    preparation,
    profiling,
    scoring,
    streams,
    tuning,
)

SQL_BY_QUERY = {
    loading.csv_scan_inferred: loading.CSV_SCAN_INFERRED_SQL,
    loading.csv_scan_typed: loading.CSV_SCAN_TYPED_SQL,
    loading.csv_quarantine: loading.CSV_QUARANTINE_SQL,
    loading.csv_file_audit: loading.CSV_FILE_AUDIT_SQL,
    loading.explore_job: loading.EXPLORED_RECORDS_SQL,
    loading.keyed_ingest_job: loading.NUMBERED_RECORDS_SQL,
    loading.parquet_scan: loading.PARQUET_SCAN_SQL,
    loading.parquet_sink: loading.FLAGGED_TRANSACTIONS_SQL,
    loading.feature_table_sink: loading.FEATURE_TABLE_SQL,
    preparation.select_features: preparation.SELECT_FEATURES_SQL,
    preparation.label_flag: preparation.LABEL_FLAG_SQL,
    preparation.assemble_features: preparation.ASSEMBLE_FEATURES_SQL,
    preparation.drop_incomplete: preparation.DROP_INCOMPLETE_SQL,
    preparation.class_filter: preparation.CLASS_FILTER_SQL,
    preparation.union_all: preparation.UNION_ALL_SQL,
    preparation.order_rows: preparation.ORDER_ROWS_SQL,
    preparation.time_ordered_union: preparation.TIME_ORDERED_UNION_SQL,
    preparation.first_rows: preparation.FIRST_ROWS_SQL,
    profiling.describe_columns: profiling.DESCRIBE_COLUMNS_SQL,
    profiling.null_audit: profiling.NULL_AUDIT_SQL,
    profiling.quartile_profile: profiling.QUARTILE_PROFILE_SQL,
    profiling.class_quartiles: profiling.CLASS_QUARTILES_SQL,
    profiling.class_rollup: profiling.CLASS_ROLLUP_SQL,
    profiling.hourly_class_profile: profiling.HOURLY_CLASS_PROFILE_SQL,
    profiling.class_histogram: profiling.CLASS_HISTOGRAM_SQL,
    profiling.class_density: profiling.CLASS_DENSITY_SQL,
    profiling.class_trend: profiling.CLASS_TREND_SQL,
    profiling.class_grid: profiling.CLASS_GRID_SQL,
    features.feature_separation: features.FEATURE_SEPARATION_SQL,
    features.feature_roc_ranking: features.FEATURE_ROC_RANKING_SQL,
    features.feature_correlations: features.FEATURE_CORRELATIONS_SQL,
    features.request_feature_drift: features.REQUEST_FEATURE_DRIFT_SQL,
    scoring.parse_requests: scoring.PARSE_REQUESTS_SQL,
    scoring.score_requests: scoring.RESPONSES_SQL,
    scoring.predict_job: scoring.RESPONSES_SQL,
    scoring.logistic_score: scoring.LOGISTIC_SCORE_SQL,
    scoring.forest_score: scoring.FOREST_SCORE_SQL,
    scoring.scored_table_sink: scoring.SCORED_TABLE_SQL,
    scoring.top_risk_transactions: scoring.TOP_RISK_TRANSACTIONS_SQL,
    scoring.model_disagreement: scoring.MODEL_DISAGREEMENT_SQL,
    scoring.stored_model_comparison: scoring.STORED_MODEL_COMPARISON_SQL,
    scoring.forest_size_curve: scoring.FOREST_SIZE_CURVE_SQL,
    scoring.alert_reasons: scoring.ALERT_REASONS_SQL,
    evaluation.roc_curve: evaluation.ROC_CURVE_SQL,
    evaluation.pr_curve: evaluation.PR_CURVE_SQL,
    evaluation.area_under_roc: evaluation.AREA_UNDER_ROC_SQL,
    evaluation.area_under_pr: evaluation.AREA_UNDER_PR_SQL,
    evaluation.best_threshold: evaluation.BEST_THRESHOLD_SQL,
    evaluation.hourly_model_quality: evaluation.HOURLY_MODEL_QUALITY_SQL,
    evaluation.misclassified_rows: evaluation.MISCLASSIFIED_ROWS_SQL,
    evaluation.misclassified_count: evaluation.MISCLASSIFIED_COUNT_SQL,
    evaluation.misclassified_amounts: evaluation.MISCLASSIFIED_AMOUNTS_SQL,
    tuning.experiment_log: tuning.CURRENT_METRICS_SQL,
    tuning.experiment_leaderboard: tuning.EXPERIMENT_LEADERBOARD_SQL,
    streams.score_request_stream: streams.RESPONSE_LOG_SQL,
    streams.response_upsert_stream: streams.CURRENT_RESPONSES_SQL,
    streams.request_hourly_stream: streams.HOURLY_REQUESTS_SQL,
    streams.csv_ingest_stream: streams.INGESTED_RECORDS_SQL,
    streams.class_profile_stream: streams.CLASS_PROFILE_SQL,
    streams.confusion_stream: streams.CONFUSION_SQL,
}

# These queries range-partition large groups. The small test tables only trigger this with a lower rows-per-range limit.
RANKING_QUERIES = [
    preparation.time_ordered_union,
    profiling.quartile_profile,
    profiling.class_quartiles,
    features.feature_separation,
    features.feature_roc_ranking,
    features.request_feature_drift,
    scoring.stored_model_comparison,
    scoring.forest_size_curve,
    evaluation.roc_curve,
    evaluation.pr_curve,
    evaluation.area_under_roc,
    evaluation.area_under_pr,
    evaluation.best_threshold,
    evaluation.hourly_model_quality,
]


def name_of(query):
    return query.__name__


@pytest.mark.parametrize("tables", ["sample_dir", "hostile_dir", "empty_dir"])
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=name_of)
def test_query_matches_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    result = query(spark, data_dir)

    assert_same_rows(result, run_sql(SQL_BY_QUERY[query], data_dir), tolerance=1e-7)
    for forbidden_operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython"):
        assert forbidden_operator not in physical_plan(result)


@pytest.mark.parametrize("query", RANKING_QUERIES, ids=name_of)
def test_query_matches_sql_with_range_partitioned_groups(spark, hostile_dir, query):
    with settings(
        spark, {ROWS_PER_RANGE_CONF: 10, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        assert_same_rows(
            query(spark, hostile_dir),
            run_sql(SQL_BY_QUERY[query], hostile_dir),
            tolerance=1e-7,
        )
