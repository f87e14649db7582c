"""DuckDB SQL fragments shared across queries."""

from collections.abc import Sequence

from txnscore.schema import PCA_COMPONENTS, MEASURES, MODEL_FEATURES, RECORD_COLUMNS

FEATURES = ", ".join(MODEL_FEATURES)
RECORD_SELECT_LIST = ", ".join(RECORD_COLUMNS)

FEATURES_FINITE = " AND ".join(f"isfinite({name})" for name in MODEL_FEATURES)
RECORD_COMPLETE = " AND ".join(f"NOT isnan({name})" for name in RECORD_COLUMNS)

LABELLED_ROWS = "(FROM card_transactions WHERE class_label IN (0, 1))"
TRAINABLE_ROWS = f"(FROM {LABELLED_ROWS} WHERE {FEATURES_FINITE})"

DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def names(columns: Sequence[str]) -> str:
    """Build a subquery listing each column's `name` and 1-based `position`."""
    return f"(SELECT unnest({list(columns)}) AS name, unnest(range(1, {len(columns) + 1})) AS position)"


def unpivot_columns(table: str, columns: Sequence[str]) -> str:
    """Build a subquery that unpivots the columns into rows of `class_label`, `name` and `value`."""
    cast_columns = ", ".join(f"{name}::DOUBLE" for name in columns)
    return f"(SELECT class_label, unnest({list(columns)}) AS name, unnest([{cast_columns}]) AS value FROM {table})"


def unpivot_finite_values(table: str, columns: Sequence[str]) -> str:
    """Build a subquery that filters the output of `unpivot_columns` to finite values."""
    return f"(FROM {unpivot_columns(table, columns)} WHERE isfinite(value))"


COMPONENT_VALUES = unpivot_finite_values(LABELLED_ROWS, PCA_COMPONENTS)

# DuckDB's stddev_samp fails on NaN and infinities, whereas Spark's returns NaN.
SUMMARY_AGGS = """
    count(value) AS n, avg(value) AS mean,
    CASE WHEN count(value) > 1 AND bool_or(NOT isfinite(value)) THEN 'NaN'::DOUBLE
         ELSE stddev_samp(value) FILTER (isfinite(value)) END AS stddev,
    min(value) AS min_value, max(value) AS max_value
"""


def parse_csv_double(field: str) -> str:
    """Build an expression that parses a CSV field as a double, or null if invalid."""
    return f"CASE WHEN regexp_full_match({field}, ' *{DECIMAL_PATTERN} *|NaN|-?Inf') THEN trim({field})::DOUBLE END"


def parse_csv_integer(field: str, data_type: str = "INTEGER") -> str:
    """Build an expression that parses a CSV field as an integer, or null if invalid."""
    return f"CASE WHEN regexp_full_match({field}, '[+-]?[0-9]+') THEN try_cast({field} AS {data_type}) END"


CSV_FIELDS = """(
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_no) = 1 AS is_header,
           list_transform(regexp_extract_all(',' || line_text, ',("[^"]*"|[^,]*)', 1),
                          lambda field: trim(field, '"')) AS fields
    FROM csv_lines WHERE replace(line_text, ' ', '') <> ''
)"""

_CSV_MEASURES = ", ".join(
    f"{parse_csv_double(f'fields[{i}]')} AS {name}"
    for i, name in enumerate(MEASURES, 1)
)

CSV_RECORDS = f"""(
    SELECT *, {_CSV_MEASURES}, {parse_csv_integer("fields[31]")} AS class_label FROM {CSV_FIELDS} WHERE NOT is_header
)"""


def parsed_requests(table: str = "score_requests") -> str:
    """Build a subquery that parses each request into a 13-element feature vector `x` or an `error`."""
    whitespace = r"[ \t\n\x0B\f\r]"
    is_decimal = (
        f"regexp_full_match(token, '{whitespace}*{DECIMAL_PATTERN}{whitespace}*')"
    )
    parsed_value = f"CASE WHEN {is_decimal} THEN try_cast(regexp_replace(token, '{whitespace}', '', 'g') AS DOUBLE) END"
    return f"""(
        SELECT * EXCLUDE (tokens),
               CASE WHEN len(list_filter(tokens, lambda value: isfinite(value))) = 13 THEN tokens END AS x,
               CASE WHEN x IS NOT NULL THEN NULL
                    WHEN regexp_full_match(coalesce(feature, ''), '{whitespace}*') THEN 'the payload is empty'
                    WHEN len(tokens) < 13 THEN 'expected 13 values, got ' || len(tokens)
                    WHEN list_count(tokens) = 13 THEN 'a value is too large'
                    ELSE 'a value is not a decimal number' END AS error
        FROM (SELECT *, list_transform(string_split(feature, ',')[:13], lambda token: {parsed_value}) AS tokens
              FROM {table})
    )"""


TRANSACTION_VECTORS = f"(SELECT *, CASE WHEN {FEATURES_FINITE} THEN [{FEATURES}] END AS x FROM card_transactions)"


def tree_votes(table: str, model_filter: str = "model_name = 'serving'") -> str:
    """Build a subquery returning one `vote` per tree of the matching models and distinct feature vector `x`."""
    return f"""(
        WITH RECURSIVE walk AS (
            SELECT x, root.* FROM (SELECT DISTINCT x FROM {table} WHERE x IS NOT NULL)
            JOIN forest_nodes root ON node_no = 0 AND {model_filter}
            UNION ALL
            SELECT x, child.* FROM walk JOIN forest_nodes child
              ON child.model_name = walk.model_name AND child.tree_no = walk.tree_no AND child.node_no =
                 if(x[walk.feature_index + 1] <= walk.threshold, walk.left_child, walk.right_child)
        )
        SELECT x, model_name, tree_no, fraud_weight / (normal_weight + fraud_weight) AS vote
        FROM walk WHERE left_child < 0
    )"""


def score_with_forest(table: str) -> str:
    """Build a subquery adding the serving forest's `votes`, `probability` and `prediction` for feature vector `x`."""
    return f"""(
        FROM {table} LEFT JOIN (
            SELECT x, sum(vote ORDER BY tree_no) AS votes, votes / count(*) AS probability,
                   (probability > 0.5)::DOUBLE AS prediction
            FROM {tree_votes(table)} GROUP BY x
        ) USING (x)
    )"""


MARGIN = (
    "intercept + ("
    + " + ".join(f"coefficients[{i}] * x[{i}]" for i in range(1, 14))
    + ")"
)


def threshold_counts(table: str, group_by: str) -> str:
    """Build a subquery of class counts per group and distinct `score`: at that threshold, at or above it, and total."""
    return f"""(
        SELECT {group_by}, score AS threshold, row_number() OVER descending AS point_no,
               count(*) FILTER (class_label = 1) AS fraud, count(*) FILTER (class_label = 0) AS normal,
               (sum(fraud) OVER descending)::BIGINT AS tp, (sum(normal) OVER descending)::BIGINT AS fp,
               (sum(fraud) OVER whole)::BIGINT AS n_fraud, (sum(normal) OVER whole)::BIGINT AS n_normal
        FROM {table} WHERE class_label IN (0, 1) AND isfinite(score) GROUP BY {group_by}, score
        WINDOW whole AS (PARTITION BY {group_by}), descending AS (PARTITION BY {group_by} ORDER BY score DESC)
    )"""


def areas(table: str, group_by: str) -> str:
    """Build a subquery computing the ROC AUC and PR AUC of `score` per group with the trapezoidal rule.

    The output has the grouping columns, `n_fraud`, `n_normal`, `area_roc` and `area_pr`.
    """
    return f"""(
        SELECT {group_by}, n_fraud, n_normal,
               CASE WHEN n_fraud * n_normal > 0
                    THEN sum(normal * (2 * tp - fraud)) / (2 * n_fraud * n_normal) END AS area_roc,
               CASE WHEN n_fraud * n_normal > 0
                    THEN sum(fraud * (share + coalesce(previous, share)) / 2) / n_fraud END AS area_pr
        FROM (SELECT *, tp / (tp + fp) AS share, lag(share) OVER (PARTITION BY {group_by} ORDER BY point_no) AS previous
              FROM {threshold_counts(table, group_by)})
        GROUP BY {group_by}, n_fraud, n_normal
    )"""
