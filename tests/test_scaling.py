"""Scalability tests for the operators: scan pruning, shuffle volume and skew handling."""

import re
from fractions import Fraction
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.support import assert_same_rows, physical_plan, settings
from txnscore.functions.numeric import fraction_sort_key
from txnscore.operators import running
from txnscore.operators.joins import look_up
from txnscore.operators.score_columns import roc_corner_counts
from txnscore.queries import evaluation, features, preparation, profiling, scoring
from txnscore.sources import scratch
from txnscore.sources.small import TooManyRows, collect_as_arrow, create_local_df

MANY_PARTITIONS_CONF = {
    running.ROWS_PER_RANGE_CONF: 500,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


def final_plan(df):
    df.collect()
    return physical_plan(df)


@pytest.mark.parametrize(
    "query",
    [
        preparation.seeded_split,
        preparation.stratified_split,
        preparation.first_rows,
        scoring.parse_requests,
        scoring.score_requests,
        scoring.logistic_score,
        scoring.forest_score,
        scoring.model_disagreement,
        scoring.top_risk_transactions,
    ],
    ids=lambda query: query.__name__,
)
def test_row_wise_queries_avoid_shuffles_and_repeated_forest_scoring(
    spark, sample_dir, query
):
    plan = final_plan(query(spark, sample_dir))
    assert "Exchange" not in plan and "Join" not in plan
    assert plan.count("forest_votes(") <= 1


@pytest.mark.parametrize(
    "query",
    [
        profiling.class_rollup,
        profiling.null_audit,
        profiling.class_trend_band,
        profiling.quartile_profile_approx,
        features.feature_separation,
        features.feature_correlations,
        scoring.stored_model_comparison,
        evaluation.roc_curve,
    ],
    ids=lambda query: query.__name__,
)
def test_all_columns_or_models_share_one_scan(spark, sample_dir, query):
    assert final_plan(query(spark, sample_dir)).count("FileScan") == 1


def test_forest_size_curve_evaluates_each_tree_once(spark, sample_dir):
    assert (
        final_plan(scoring.forest_size_curve(spark, sample_dir)).count("forest_votes(")
        == 4
    )


def test_filters_and_projections_are_pushed_down(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 2000}):
        assert "EqualTo(class_label,1)" in final_plan(
            preparation.class_filter(spark, sample_dir)
        )
        assert "In(class_label, [0,1])" in final_plan(
            preparation.assemble_features(spark, sample_dir)
        )
        trend_plan = final_plan(profiling.class_trend(spark, sample_dir))
    assert re.findall(r"ReadSchema: struct<(.*)>", trend_plan) == [
        "time_s:double,amount:double,class_label:int"
    ]


@pytest.mark.parametrize(
    "max_broadcast_rows", [1000, 0], ids=["broadcast offsets", "shuffled offsets"]
)
def test_running_totals_distribute_skewed_group_across_partitions(
    spark, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(running, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    df = spark.range(40_000).selectExpr(
        "if(id < 38000, NULL, id DIV 100) AS owner", "id", "1 AS one"
    )
    with settings(
        spark, {**MANY_PARTITIONS_CONF, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        totals_df = running.with_running_totals(df, ["owner"], ["id"], ["one"])
        result = totals_df.withColumn("task", spark_partition_id()).toPandas()

    is_hot_key = result.owner.isna()
    assert len(result) == 40_000
    assert (result.one_upto == result.id.where(is_hot_key, result.id % 100) + 1).all()
    assert (result.one_total == is_hot_key.map({True: 38_000, False: 100})).all()
    assert result.task.value_counts(normalize=True).max() < 0.3


def test_lookup_distributes_duplicate_hot_key_rows_across_partitions(spark):
    df = spark.range(0, 30_000, 1, 40).selectExpr(
        "CASE WHEN id % 3 > 0 THEN 7 WHEN id > 30 THEN id END AS key"
    )
    lookup_df = spark.range(20_000).selectExpr("id AS key", "-id AS partner")
    with settings(
        spark, {**MANY_PARTITIONS_CONF, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        result = (
            look_up(df, lookup_df, "key")
            .withColumn("task", spark_partition_id())
            .toArrow()
        )

    assert_same_rows(result.drop_columns("task"), df.join(lookup_df, "key"))
    assert result["task"].to_pandas().value_counts(normalize=True).max() < 0.3


def test_single_score_column_is_ranked_across_partitions(spark):
    df = spark.range(40_000).selectExpr(
        "if(id % 3 = 0, 0.5D, sin(id)) AS score", "int(id % 10 = 0) AS class_label"
    )
    with settings(spark, MANY_PARTITIONS_CONF):
        corners = (
            roc_corner_counts(df, ["score"])
            .withColumn("task", spark_partition_id())
            .toPandas()
        )

    assert corners.task.nunique() > 1
    sorted_pdf = corners.sort_values("threshold", ascending=False)
    assert (
        sorted_pdf.normal.cumsum() == sorted_pdf.normal_upto
    ).all() and sorted_pdf.normal.sum() == 36_000


def count_shuffled_rows(df) -> int:
    """Execute the DataFrame and return the total shuffle records written by all exchanges."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    records_written = 0
    while nodes:
        node = nodes.pop()
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
        if node.nodeName() == "Exchange":
            records_written += node.metrics().apply("shuffleRecordsWritten").value()
    return records_written


def test_shuffled_runs_grow_subquadratically_with_partitions_and_ranges(spark):
    def build_corners(n_parts: int):
        df = spark.range(0, 100 * n_parts, 1, n_parts).selectExpr(
            "sin(id) AS score", "int(id % 10 = 0) AS class_label"
        )
        return roc_corner_counts(df, ["score"], fan_out=5)

    with settings(
        spark, {running.ROWS_PER_RANGE_CONF: 100, "spark.sql.adaptive.enabled": False}
    ):
        small_df = build_corners(2)
        large_df = build_corners(20)
        assert count_shuffled_rows(large_df) < 40 * count_shuffled_rows(small_df)
        sorted_pdf = large_df.toPandas().sort_values("threshold", ascending=False)
    assert (
        sorted_pdf.normal.cumsum() == sorted_pdf.normal_upto
    ).all() and sorted_pdf.normal.sum() == 1800


def test_fraction_sort_key_is_exact_for_large_counts(spark):
    huge = 10**23
    fractions = [
        (huge - 1, huge),
        (huge - 2, huge - 1),
        (1, 3),
        (huge, 3 * huge),
        (huge, 3 * huge + 1),
        (0, 5),
        (7, 7),
    ]
    df = create_local_df(
        spark,
        [(str(numer), str(denom)) for numer, denom in fractions],
        "top string, bottom string",
    )
    key = fraction_sort_key(*(col(name).cast("decimal(38, 0)") for name in df.columns))
    keys = [row[0] for row in df.select(key).collect()]

    values = [Fraction(*fraction) for fraction in fractions]
    assert [sorted(keys).index(key) for key in keys] == [
        sorted(values).index(value) for value in values
    ]


def test_collect_as_arrow_enforces_row_limit(spark):
    assert collect_as_arrow(spark.range(10), 10, "numbers").num_rows == 10
    with pytest.raises(TooManyRows, match="more than 9 numbers"):
        collect_as_arrow(spark.range(10), 9, "numbers")


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(scratch.CHECKPOINT_DIR_CONF)
    first_path, second_path = (
        scratch.new_scratch_path(spark, "trial") for _ in range(2)
    )
    assert first_path != second_path and first_path.startswith(
        f"file:{checkpoint_dir}/"
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
