"""Toxicity classifier: gradient-boosted trees over dense text features, calibrated by isotonic regression.

The features are lexicon word densities, the proximity of those words to second-person words, and rates of
capitalization, punctuation and obfuscated spelling. The lexicon combines a short list of common insults with
word stems, in any language, that are associated with toxic labels in the training data.

Training uses a bounded sample. Scoring is a single pass over the full texts, with no shuffle.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    expr,
    greatest,
    lit,
    log,
    struct,
    when,
)

from txnscore.llm.corpus import labelled_sample, temp_column_name, text_or_empty
from txnscore.llm.kernels import insults
from txnscore.llm.kernels.insults import Lexicon
from txnscore.llm.kernels.text import Texts, matrix_to_list_column, iter_row_slices
from txnscore.sources.scratch import workspace
from txnscore.sources.small import materialise, create_local_df

MAX_STEMS = 50_000
_FOLDS = 8
# Folds below this index are held out for calibration; the rest are used to train the trees.
_CALIBRATION_FOLDS = 2
# The calibration curve has long plateaus. Blending in the raw score with this weight preserves ranking within them.
_TIE_BREAK = 0.001


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model. If the training data lacks a class, only `prior` is set and every text gets that score."""

    prior: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 12_000,
    num_trees: int = 12,
    max_depth: int = 3,
) -> ToxicityModel:
    """Fit a model on up to `max_documents` documents labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    Near-duplicates are counted once. Each example's features use an out-of-fold lexicon, so the trees are trained
    on features that behave as they would on unseen text. Null labels and labels with no document are ignored.
    """
    with workspace(docs.sparkSession, "toxicity") as stage:
        sample = labelled_sample(docs, labels, "toxic", max_documents)
        dedup_key = _apply_text_udf(insults.family_keys, pa.int64(), "long")
        deduplicated = sample.groupBy("label", dedup_key).agg(
            F.min(struct("draw", "text")).alias("first")
        )
        examples = stage(
            deduplicated.selectExpr(
                "label", "first.*", f"pmod(first.draw, {_FOLDS}) AS fold"
            )
        )
        class_counts = np.zeros((_FOLDS, 2))
        for fold, label, count in examples.groupBy("fold", "label").count().collect():
            class_counts[fold, label] = count
        prior = float(class_counts[:, 1].sum() / (class_counts.sum() + 1))
        if not class_counts[_CALIBRATION_FOLDS:].sum(axis=0).all():
            return ToxicityModel(prior)

        *out_of_fold_lexicons, lexicon = _fit_fold_lexicons(examples, class_counts)
        features_df = examples.select(
            "draw",
            "fold",
            "label",
            _extract_features(out_of_fold_lexicons, col("fold")).alias("features"),
        )
        df = materialise(features_df.orderBy("draw"), max_documents).coalesce(1)

    df = df.withColumn("features", array_to_vector("features"))
    booster = GBTClassifier(
        maxIter=num_trees, maxDepth=max_depth, maxBins=256, stepSize=0.3, seed=1
    )
    # A large minimum leaf size prevents overfitting to toxic texts that no feature explains.
    booster.setMinInstancesPerNode(math.ceil(math.sqrt(class_counts.sum() / 2)))
    trees = booster.fit(df.filter(col("fold") >= _CALIBRATION_FOLDS))
    holdout_df = _with_tree_score(
        df.filter(col("fold") < _CALIBRATION_FOLDS), trees, "features", "raw"
    )
    # Add both endpoints so the curve covers the full score range, even with few calibration rows.
    endpoints_df = create_local_df(
        docs.sparkSession, [(0.0, 0), (1.0, 1)], "raw double, label int"
    )
    calibration = IsotonicRegression(featuresCol="raw").fit(
        holdout_df.select("raw", "label").union(endpoints_df)
    )
    return ToxicityModel(prior, lexicon, trees, calibration)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that the text is toxic, and `predicted`, which is 1 if `score` >= 0.5, else 0.

    The score depends only on the full text, so duplicate texts get the same score regardless of other columns,
    even null ones. Null text is treated as empty. Existing columns with these names are overwritten, and empty
    input produces empty output.
    """
    features_col = temp_column_name()
    raw_col = temp_column_name()
    score_col = temp_column_name()
    if model.trees is None:
        scored = docs.withColumn(score_col, lit(model.prior))
    else:
        features_df = docs.withColumn(
            features_col, array_to_vector(_extract_features([model.lexicon], lit(0)))
        )
        params = {
            model.calibration.featuresCol: raw_col,
            model.calibration.predictionCol: score_col,
        }
        scored = model.calibration.transform(
            _with_tree_score(features_df, model.trees, features_col, raw_col), params
        )
        scored = scored.withColumn(
            score_col, col(score_col) + _TIE_BREAK * (col(raw_col) - col(score_col))
        )
    output_columns = {
        "score": col(score_col),
        "predicted": (col(score_col) >= 0.5).cast("int"),
    }
    return scored.withColumns(output_columns).drop(features_col, raw_col, score_col)


def _with_tree_score(
    df: DataFrame, trees: GBTClassificationModel, features_col: str, output_col: str
) -> DataFrame:
    output_params = {
        trees.probabilityCol: output_col,
        trees.rawPredictionCol: "",
        trees.predictionCol: "",
    }
    scored = trees.transform(df, {trees.featuresCol: features_col, **output_params})
    return scored.withColumn(output_col, vector_to_array(output_col)[1])


def _fit_fold_lexicons(examples: DataFrame, class_counts: np.ndarray) -> list[Lexicon]:
    """Fit one out-of-fold lexicon per fold, then one on all folds. `class_counts` is indexed by fold and label."""
    stems = _apply_text_udf(insults.salient_stems, pa.list_(pa.int64()), "array<long>")
    fold_label_pairs = [(fold, label) for fold in range(_FOLDS) for label in (0, 1)]
    stem_counts = (
        examples.select("fold", "label", explode(stems).alias("stem"))
        .groupBy("stem")
        .agg(
            *(
                expr(f"count_if(fold = {fold} AND label = {label}) AS n_{fold}_{label}")
                for fold, label in fold_label_pairs
            )
        )
    )
    names = [f"without_{fold}" for fold in range(_FOLDS + 1)]
    llr_columns = []
    for holdout_fold, name in enumerate(names):
        train_folds = [fold for fold in range(_FOLDS) if fold != holdout_fold]
        n_clean, n_toxic = (
            expr(" + ".join(f"n_{fold}_{label}" for fold in train_folds))
            for label in (0, 1)
        )
        base_rate = (class_counts[train_folds, 1].sum() + 0.5) / (
            class_counts[train_folds].sum() + 1
        )
        llr_columns.append(
            _log_likelihood_ratio(n_toxic, n_clean, float(base_rate)).alias(name)
        )
    max_llr = greatest(*names)
    informative_stems = stem_counts.select("stem", *llr_columns).filter(
        max_llr >= insults.EVIDENCE_TIERS[0]
    )
    table = informative_stems.orderBy(max_llr.desc(), "stem").limit(MAX_STEMS).toArrow()
    return [
        Lexicon(table["stem"].to_numpy().view(np.uint64), table[name].to_numpy())
        for name in names
    ]


def _log_likelihood_ratio(n_toxic: Column, n_clean: Column, base_rate: float) -> Column:
    """Return the log-likelihood ratio of a stem's toxic rate against `base_rate`, or 0 unless it is well above it."""
    rate = (n_toxic + 0.01) / (n_toxic + n_clean + 0.02)
    llr = n_toxic * log(rate / base_rate) + n_clean * log((1 - rate) / (1 - base_rate))
    return when(
        (n_toxic >= 2) & (rate >= min(3 * base_rate, (1 + base_rate) / 2)), llr
    ).otherwise(0.0)


def _apply_text_udf(
    func: Callable[[Texts], Sequence], arrow_type: pa.DataType, spark_type: str
) -> Column:
    def apply(column: pa.Array) -> pa.Array:
        return pa.array(
            [
                value
                for row_slice in iter_row_slices(column)
                for value in func(Texts.of(column[row_slice]))
            ],
            arrow_type,
        )

    # Mark the UDF as nondeterministic so the optimizer doesn't evaluate it again for a filter.
    return arrow_udf(apply, spark_type).asNondeterministic()("text")


def _extract_features(lexicons: Sequence[Lexicon], lexicon_index: Column) -> Column:
    """Compute the features of `text` using the lexicon at `lexicon_index`."""

    def featurize(column: pa.Array, lexicon_indices: pa.Array) -> pa.Array:
        lexicon_indices = lexicon_indices.to_numpy()
        matrices = []
        for index in np.unique(lexicon_indices):
            texts = (
                column
                if len(lexicons) == 1
                else column.filter(lexicon_indices == index)
            )
            featurize_slice = partial(insults.features, lexicon=lexicons[index])
            matrices += [
                featurize_slice(Texts.of(texts[row_slice]))
                for row_slice in iter_row_slices(texts)
            ]
        return matrix_to_list_column(
            np.vstack(matrices)[np.argsort(np.argsort(lexicon_indices, kind="stable"))]
        )

    return arrow_udf(featurize, "array<double>")(text_or_empty(), lexicon_index)
