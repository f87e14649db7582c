import math

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit

from tests import brute_force
from tests.support import assert_same_rows, to_indexed_pandas, physical_plan
from txnscore.operators.splits import (
    TEST,
    TRAIN,
    stratified_folds,
    split_by_class,
    with_random_split,
)
from txnscore.queries import preparation


def make_labelled_rows(spark, n_normal, n_fraud):
    label = (col("id") >= n_normal).cast("int").alias("class_label")
    return spark.range(n_normal + n_fraud).select(col("id").alias("txn_id"), label)


def count_by_split_and_class(split):
    return {
        (part, label): n
        for part, label, n in split.rows.groupBy(split.column, "class_label")
        .count()
        .collect()
    }


@pytest.mark.parametrize(
    "sizes", [(0, 0), (1, 0), (1, 2), (90, 10), (170, 3), (3_000_000, 5_001)]
)
def test_stratified_split_has_exact_class_counts(spark, sizes):
    split = split_by_class(make_labelled_rows(spark, *sizes))

    for label, n in enumerate(sizes):
        assert (split.counts[TRAIN, label], split.counts[TEST, label]) == (
            7 * n // 10,
            n - 7 * n // 10,
        )
    assert count_by_split_and_class(split) == {
        key: n for key, n in split.counts.items() if n
    }


@pytest.mark.parametrize("share, side", [(0, TEST), (1, TRAIN)])
def test_boundary_train_fraction_assigns_all_rows_to_one_split(spark, share, side):
    assert count_by_split_and_class(
        split_by_class(make_labelled_rows(spark, 700, 5), share)
    ) == {(side, 0): 700, (side, 1): 5}


@pytest.mark.parametrize("sizes", [(1, 2), (1000, 101)])
def test_folds_differ_by_at_most_one_row_per_class(spark, sizes):
    expected = {
        (fold, label): (n + 2 - fold) // 3
        for label, n in enumerate(sizes)
        for fold in range(3)
    }
    split = stratified_folds(make_labelled_rows(spark, *sizes), 3)

    assert split.counts == expected
    assert count_by_split_and_class(split) == {
        key: n for key, n in expected.items() if n
    }


def test_split_depends_on_seed_but_not_partitioning(spark):
    df = make_labelled_rows(spark, 900, 100)
    baseline_df = split_by_class(df).rows

    assert_same_rows(
        split_by_class(df.repartition(7).sortWithinPartitions(desc("txn_id"))).rows,
        baseline_df,
    )
    assert 300 < split_by_class(df, seed=1).rows.exceptAll(baseline_df).count() < 540
    assert "Exchange" not in physical_plan(baseline_df)


def test_random_split_assignment_is_independent_of_other_rows(spark):
    small_df, large_df = (
        with_random_split(make_labelled_rows(spark, n, 0)) for n in (300, 900)
    )

    assert small_df.exceptAll(large_df).isEmpty()
    assert (
        not with_random_split(make_labelled_rows(spark, 300, 0), seed=1)
        .exceptAll(small_df)
        .isEmpty()
    )


def test_rejects_invalid_arguments(spark):
    df = make_labelled_rows(spark, 10, 10)
    with pytest.raises(ValueError, match="different txn_id"):
        split_by_class(df.withColumn("txn_id", lit(1)))
    with pytest.raises(ValueError, match="between 0 and 1"):
        split_by_class(df, 70)
    with pytest.raises(ValueError, match="at least 2 folds"):
        stratified_folds(df, 1)


@pytest.mark.parametrize("tables", ["sample_dir", "hostile_dir"])
@pytest.mark.parametrize(
    "query", [preparation.seeded_split, preparation.stratified_split]
)
def test_sampling_is_uniform_across_classes_and_key_ranges(
    spark, request, query, tables
):
    data_dir = request.getfixturevalue(tables)
    transactions = brute_force.read(data_dir).set_index("txn_id").sort_index()
    assignments = to_indexed_pandas(query(spark, data_dir))

    if query is preparation.stratified_split:
        brute_force.assert_stratified_split(
            assignments, transactions[transactions.class_label.isin([0, 1])]
        )
    else:
        assert assignments.index.tolist() == transactions.index.tolist()
    for _, class_pdf in assignments.groupby("class_label"):
        is_train = (class_pdf.side == TRAIN).to_numpy()
        for subset in (is_train, *np.array_split(is_train, 10)):
            assert abs(subset.sum() - 0.7 * len(subset)) <= 1 + 4 * math.sqrt(
                0.21 * len(subset)
            )


@pytest.mark.parametrize("tables", ["sample_dir", "hostile_dir"])
def test_pooled_split_profiles_match_statistics_of_all_valid_rows(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    valid_pdf = brute_force.load_valid_rows(data_dir)
    profiles = to_indexed_pandas(preparation.split_profile(spark, data_dir), "side")

    assert profiles.n_rows.sum() == len(valid_pdf)
    assert profiles.n_fraud[TRAIN] == 7 * valid_pdf.class_label.sum() // 10
    assert (profiles.fraud_rate == profiles.n_fraud / profiles.n_rows).all()
    assert (profiles.v1_min.min(), profiles.v1_max.max()) == (
        valid_pdf.v1.min(),
        valid_pdf.v1.max(),
    )
    assert profiles.v1_mean @ profiles.n_rows == pytest.approx(valid_pdf.v1.sum())
    sum_of_squares = (
        profiles.v1_stddev**2 @ (profiles.n_rows - 1)
        + profiles.v1_mean**2 @ profiles.n_rows
    )
    assert sum_of_squares == pytest.approx((valid_pdf.v1**2).sum())
