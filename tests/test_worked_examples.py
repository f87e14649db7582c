"""Test operator semantics on examples small enough to verify by hand."""

import math

import pyarrow as pa
import pytest

from tests.support import assert_same_rows
from txnscore.operators import curves
from txnscore.operators.distributions import density_curves, histograms
from txnscore.operators.prepare import drop_incomplete_rows, sort_by_time
from txnscore.operators.quartiles import profile_columns
from txnscore.operators.requests import parse_payloads
from txnscore.operators.score_columns import evaluate_scores
from txnscore.operators.summaries import means_by_class
from txnscore.operators.trend import trend_lines
from txnscore.sources.small import create_local_df


@pytest.fixture
def scored(spark):
    rows = [
        (0.9, 1),
        (0.8, 0),
        (0.8, 1),
        (0.4, 0),
        (0.3, 1),
        (0.1, 0),
        (math.nan, 1),
        (0.5, 2),
    ]
    return create_local_df(spark, rows, "score double, class_label int")


def test_tied_scores_produce_one_roc_point(scored):
    points_df = curves.roc_points(curves.threshold_counts(scored, [], "score"), [])
    assert sorted(points_df.collect()) == [
        (0, None, 0, 0),
        (1, 0.9, 0, 1 / 3),
        (2, 0.8, 1 / 3, 2 / 3),
        (3, 0.4, 2 / 3, 2 / 3),
        (4, 0.3, 2 / 3, 1),
        (5, 0.1, 1, 1),
    ]


def test_auc_by_group_matches_auc_by_column(scored):
    expected = (3, 3, 13 / 18, 143 / 180)
    by_group = curves.curve_areas(
        curves.threshold_counts(scored, [], "score"), []
    ).first()
    low_cutoff, high_cutoff = sorted(
        evaluate_scores(scored, ["score", "score"], [0.3, 0.8]).collect()
    )

    assert tuple(by_group) == pytest.approx(expected)
    assert tuple(low_cutoff) == pytest.approx((0, *expected, 3))
    assert tuple(high_cutoff) == pytest.approx((1, *expected, 2))


def test_best_threshold_maximizes_f1(scored):
    best_df = curves.best_f1_thresholds(
        curves.threshold_counts(scored, [], "score"), []
    )
    assert best_df.collect() == [(0.3, 3, 2, 0, 0.75)]


def test_nan_is_missing_but_infinity_is_not(spark):
    df = create_local_df(
        spark,
        [(math.inf, 0), (None, 1), (math.nan, 1), (3.0, None)],
        "x double, class_label int",
    )
    assert drop_incomplete_rows(df).collect() == [(math.inf, 0)]


def test_rollup_distinguishes_grand_total_from_null_class(spark):
    df = create_local_df(
        spark, [(1.0, 0), (None, 1), (3.0, None)], "x double, class_label int"
    )
    assert set(means_by_class(df, ["x"]).collect()) == {
        ("x", False, 0, 1, 1.0),
        ("x", False, 1, 0, None),
        ("x", False, None, 1, 3.0),
        ("x", True, None, 2, 2.0),
    }


def test_quartiles_are_interpolated(spark):
    df = create_local_df(
        spark, [(1.0,), (2.0,), (4.0,), (8.0,), (math.inf,), (None,)], "x double"
    )
    assert profile_columns(df, ["x"]).select(
        "n", "n_missing", "q1", "median", "q3"
    ).first() == (4, 2, 1.75, 3, 5)


def test_last_bin_is_closed_and_constant_values_have_one_bin_and_no_density(spark):
    df = create_local_df(
        spark,
        [(0.0, 0), (5.0, 0), (6.0, 0), (7.0, 1), (7.0, 1)],
        "x double, class_label int",
    )
    assert sorted(histograms(df, ["x"], bins=3).drop("column_name").collect()) == [
        (0, 0, 0, 2, 1, 1 / 6),
        (0, 1, 2, 4, 0, 0),
        (0, 2, 4, 6, 2, 1 / 3),
        (1, 0, 7, 7, 2, None),
    ]
    curve = density_curves(df, ["x"]).toPandas().sort_values("x")
    assert set(curve.class_label) == {0}
    assert (curve.density * curve.x.diff()).sum() == pytest.approx(1, abs=0.003)


def test_constant_time_gives_null_trend_and_constant_amount_gives_null_correlation(
    spark,
):
    rows = [
        (0.0, 5.0, 0),
        (1.0, 5.0, 0),
        (2.0, 5.0, 0),
        (0.1, 1.0, 1),
        (0.1, 2.0, 1),
        (0.1, 4.0, 1),
    ]
    trends_df = trend_lines(
        create_local_df(spark, rows, "time_s double, amount double, class_label int")
    )
    assert sorted(trends_df.collect()) == [
        (0, 3, 0, 5, None, 0),
        (1, 3, None, None, None, None),
    ]


def test_sort_by_time_puts_nulls_first_nan_last_and_breaks_ties_by_key(spark):
    rows = [(1, math.nan), (3, 5.0), (2, 5.0), (4, None), (5, math.inf)]
    sorted_df = sort_by_time(
        create_local_df(spark, rows, "txn_id bigint, time_s double")
    )
    assert [row.txn_id for row in sorted_df.collect()] == [4, 2, 3, 5, 1]


def test_invalid_payloads_return_descriptive_errors(spark):
    # Synthetic payloads; only the first is valid.
    payloads = [" 1e1,\t-.5\n,ignored", None, "1", "1,nan", "1,1e999"]
    parsed = parse_payloads(
        create_local_df(spark, enumerate(payloads), "request_id int, feature string"),
        ["a", "b"],
    )
    assert sorted(parsed.collect()) == [
        (0, True, 10, -0.5, None),
        (1, False, None, None, "the payload is empty"),
        (2, False, None, None, "expected 2 values, got 1"),
        (3, False, None, None, "a value is not a decimal number"),
        (4, False, None, None, "a value is too large"),
    ]


@pytest.mark.parametrize(
    "other", [[1.0], [1.0, 1.0], [1.0, math.nan], [1.001, None], [1, None]]
)
def test_assert_same_rows_detects_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_rows(pa.table({"x": [None, 1.0]}), pa.table({"x": other}))
