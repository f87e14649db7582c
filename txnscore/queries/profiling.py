"""Queries that profile the transactions, overall and per class."""

from pyspark.sql import DataFrame, SparkSession

from txnscore.operators import distributions, quartiles, summaries, trend
from txnscore.queries import sql_parts as sql
from txnscore.schema import (
    AMOUNT,
    PCA_COMPONENTS,
    LABEL,
    MEASURES,
    RECORD_COLUMNS,
    TIME,
)
from txnscore.sources.tables import read_table

_DESCRIBE_COLUMNS = (TIME, "v1", "v2", AMOUNT, LABEL)
_NULL_AUDIT_COLUMNS = (TIME, AMOUNT, LABEL)
_COMPARISON_COLUMNS = (*PCA_COMPONENTS, AMOUNT)


def _read_transactions(
    spark: SparkSession, data_dir: str, *, spread: bool = False
) -> DataFrame:
    return read_table(spark, data_dir, "card_transactions", spread=spread)


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation and range of time, v1, v2, amount and label."""
    return summaries.describe(_read_transactions(spark, data_dir), _DESCRIBE_COLUMNS)


DESCRIBE_COLUMNS_SQL = f"""
SELECT name AS column_name, {sql.SUMMARY_AGGS}
FROM {sql.names(_DESCRIBE_COLUMNS)} LEFT JOIN {sql.unpivot_columns("card_transactions", _DESCRIBE_COLUMNS)} USING (name) GROUP BY name
"""


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for time, amount and label before and after dropping incomplete rows."""
    return summaries.audit_missing(
        _read_transactions(spark, data_dir), _NULL_AUDIT_COLUMNS
    )


NULL_AUDIT_SQL = f"""
WITH complete AS (FROM card_transactions WHERE {sql.RECORD_COMPLETE})
SELECT 'all' AS stage, name AS column_name, (SELECT count(*) FROM card_transactions) AS n_rows, {sql.SUMMARY_AGGS}
FROM {sql.names(_NULL_AUDIT_COLUMNS)} LEFT JOIN {sql.unpivot_columns("card_transactions", _NULL_AUDIT_COLUMNS)} USING (name) GROUP BY name
UNION ALL
SELECT 'complete', name, (SELECT count(*) FROM complete), {sql.SUMMARY_AGGS}
FROM {sql.names(_NULL_AUDIT_COLUMNS)} LEFT JOIN {sql.unpivot_columns("complete", _NULL_AUDIT_COLUMNS)} USING (name) GROUP BY name
"""


def quartile_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric column's missing count, mean, standard deviation, range and exact quartiles."""
    return quartiles.profile_columns(
        _read_transactions(spark, data_dir), RECORD_COLUMNS
    )


_QUARTILES_SQL = "quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3"

QUARTILE_PROFILE_SQL = f"""
SELECT name AS column_name, count(value) AS n, (SELECT count(*) FROM card_transactions) - count(value) AS n_missing,
       avg(value) AS mean, stddev_samp(value) AS stddev, min(value) AS min_value,
       {_QUARTILES_SQL}, max(value) AS max_value
FROM {sql.names(RECORD_COLUMNS)} LEFT JOIN {sql.unpivot_finite_values("card_transactions", RECORD_COLUMNS)} USING (name)
GROUP BY name
"""


def quartile_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each numeric column's quartiles in a single scan, with at most 0.1% rank error."""
    return quartiles.estimate_quartiles(
        _read_transactions(spark, data_dir), RECORD_COLUMNS
    )


def class_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact per-class quartiles for each feature and the amount."""
    return quartiles.quartiles_by_class(
        _read_transactions(spark, data_dir), _COMPARISON_COLUMNS
    )


CLASS_QUARTILES_SQL = f"""
SELECT name AS column_name, class_label, count(*) AS n, {_QUARTILES_SQL}
FROM {sql.unpivot_finite_values(sql.LABELLED_ROWS, _COMPARISON_COLUMNS)} GROUP BY name, class_label
"""


def class_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and mean of each of the 28 features per class, with a rollup total over all classes."""
    return summaries.means_by_class(_read_transactions(spark, data_dir))


CLASS_ROLLUP_SQL = f"""
SELECT name AS feature, grouping(class_label) = 1 AS is_total, class_label, count(value) AS n, avg(value) AS mean
FROM {sql.unpivot_columns("card_transactions", PCA_COMPONENTS)} GROUP BY name, ROLLUP (class_label)
"""


def hourly_class_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate normal and fraud transaction counts and amounts by hour."""
    return summaries.profile_by_hour(_read_transactions(spark, data_dir))


HOURLY_CLASS_PROFILE_SQL = f"""
SELECT floor(time_s / 3600)::BIGINT AS hour_no,
       count(*) FILTER (class_label = 0) AS n_normal, count(*) FILTER (class_label = 1) AS n_fraud,
       n_fraud / count(*) AS fraud_rate,
       coalesce(sum(amount) FILTER (class_label = 0 AND isfinite(amount)), 0) AS normal_amount,
       coalesce(sum(amount) FILTER (class_label = 1 AND isfinite(amount)), 0) AS fraud_amount
FROM {sql.LABELLED_ROWS} WHERE isfinite(time_s) GROUP BY hour_no
"""


def class_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class 50-bin density histograms for time, amount and each feature."""
    return distributions.histograms(_read_transactions(spark, data_dir), MEASURES)


CLASS_HISTOGRAM_SQL = f"""
WITH finite AS {sql.unpivot_finite_values(sql.LABELLED_ROWS, MEASURES)},
axes AS (
    SELECT name, class_label, count(*) AS total, min(value) AS low, (max(value) - low) / 50 AS width
    FROM finite GROUP BY name, class_label
),
binned AS (
    SELECT name, class_label, value, if(width > 0, least(floor((value - low) / width), 49), 0) AS bin_no
    FROM finite JOIN axes USING (name, class_label)
)
SELECT name AS column_name, class_label, bin_no::INTEGER AS bin_no, low + bin_no * width AS lo,
       low + (bin_no + 1) * width AS hi, count(value) AS n, n / nullif(total * width, 0) AS density
FROM (SELECT *, unnest(range(if(width > 0, 50, 1))) AS bin_no FROM axes)
LEFT JOIN binned USING (name, class_label, bin_no)
GROUP BY name, class_label, bin_no, low, width, total
"""


def class_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact per-class kernel density curves for time, amount and each feature."""
    return distributions.density_curves(
        _read_transactions(spark, data_dir, spread=True), MEASURES
    )


CLASS_DENSITY_SQL = f"""
WITH finite AS {sql.unpivot_finite_values(sql.LABELLED_ROWS, MEASURES)},
axes AS (
    SELECT name, class_label, stddev_samp(value) * count(*) ** -0.2 AS h,
           min(value) - 3 * h AS low, max(value) + 3 * h AS high
    FROM finite GROUP BY name, class_label HAVING max(value) > min(value)
),
points AS (SELECT *, low + point_no * (high - low) / 99 AS x FROM (SELECT *, unnest(range(100)) AS point_no FROM axes)),
curves AS (
    SELECT name, class_label, point_no, x, avg(exp(-pow((x - value) / h, 2) / 2)) / (h * sqrt(2 * pi())) AS density
    FROM points JOIN finite USING (name, class_label) GROUP BY name, class_label, point_no, x, h
)
SELECT name AS column_name, class_label, point_no::INTEGER AS point_no, x, if(density < 1e-12, 0, density) AS density
FROM curves
"""


def class_density_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each feature's density curve per class, with error within 1% of the peak density."""
    return distributions.estimate_density_curves(
        _read_transactions(spark, data_dir, spread=True), PCA_COMPONENTS
    )


def class_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of amount on time per class, reporting the correlation and slope standard error."""
    return trend.trend_lines(_read_transactions(spark, data_dir))


_POINTS_SQL = f"(FROM {sql.LABELLED_ROWS} WHERE isfinite(time_s) AND isfinite(amount))"

CLASS_TREND_SQL = f"""
WITH lines AS (
    SELECT class_label, count(*) AS n, regr_sxx(amount, time_s) AS sxx,
           CASE WHEN max(time_s) > min(time_s) THEN regr_slope(amount, time_s) END AS slope,
           avg(amount) - slope * avg(time_s) AS intercept,
           CASE WHEN slope IS NOT NULL AND max(amount) > min(amount) THEN corr(amount, time_s) END AS r
    FROM {_POINTS_SQL} GROUP BY class_label
)
SELECT class_label, n, slope, intercept, r,
       CASE WHEN n > 2 THEN sqrt(sum(pow(amount - intercept - slope * time_s, 2)) / (n - 2) / sxx) END AS slope_se
FROM lines JOIN {_POINTS_SQL} USING (class_label) GROUP BY class_label, n, slope, intercept, r, sxx
"""


def class_trend_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% confidence band for each class's regression of amount on time.

    Uses 1,000 bootstrap resamples, evaluated at 100 time points.
    """
    return trend.trend_bands(_read_transactions(spark, data_dir))


def class_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-by-50 histogram of amount against time per class, with shared bin edges."""
    return distributions.amount_time_grid(_read_transactions(spark, data_dir))


CLASS_GRID_SQL = f"""
WITH on_axes AS (
    SELECT *, min(time_s) OVER () AS time_low, (max(time_s) OVER () - time_low) / 50 AS time_width,
              min(amount) OVER () AS amount_low, (max(amount) OVER () - amount_low) / 50 AS amount_width
    FROM {_POINTS_SQL}
),
cells AS (
    SELECT class_label,
           if(time_width > 0, least(floor((time_s - time_low) / time_width), 49), 0)::INTEGER AS time_bin,
           if(amount_width > 0, least(floor((amount - amount_low) / amount_width), 49), 0)::INTEGER AS amount_bin,
           time_low + time_bin * time_width AS time_lo, amount_low + amount_bin * amount_width AS amount_lo
    FROM on_axes
)
SELECT *, count(*) AS n FROM cells GROUP BY ALL
"""
