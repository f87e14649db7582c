"""Random forest hyperparameter tuning by PR AUC or ROC AUC, using a holdout set or cross-validation.

Each candidate is fitted separately. The fits run concurrently on the same cached, repartitioned training data,
and all the forests are then scored in one scan.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from statistics import fmean

from pyspark.sql import DataFrame

from txnscore.concurrency import run_concurrently
from txnscore.models.forest import Forest
from txnscore.models.forest_store import as_forest
from txnscore.models.forest_training import (
    ForestSettings,
    checked_tree_count,
    forest_trainer,
)
from txnscore.operators.curves import curve_areas
from txnscore.operators.score_columns import roc_corner_counts
from txnscore.operators.splits import (
    TEST,
    TRAIN,
    VALIDATION_SEED,
    SubsetId,
    Split,
    stratified_folds,
    holdout_split,
)
from txnscore.schema import FRAUD, MODEL_FEATURES
from txnscore.sources.small import create_local_df

TREE_COUNTS = (5, 10, 20, 30)
HOLDOUT_TRAIN_RATIO = 0.75
NUM_FOLDS = 3

AREA_PR, AREA_ROC = "area_pr", "area_roc"
METRICS = (AREA_PR, AREA_ROC)


@dataclass(frozen=True)
class Grid:
    """An ordered hyperparameter grid and its evaluation metric."""

    points: tuple[ForestSettings, ...]
    metric: str

    def __post_init__(self) -> None:
        if not self.points:
            raise ValueError("a search needs at least one candidate")
        if self.metric not in METRICS:
            raise ValueError(
                f"unknown metric {self.metric!r}; known are {', '.join(METRICS)}"
            )

    @classmethod
    def of(cls, points: Sequence[Mapping[str, int]], metric: str = AREA_PR) -> "Grid":
        """Build a grid from one mapping of setting names to values per grid point."""
        return cls(tuple(map(ForestSettings.of, points)), metric)

    @classmethod
    def of_tree_counts(
        cls, tree_counts: Sequence[int], metric: str = AREA_PR
    ) -> "Grid":
        """Build a grid over tree counts only, sorted ascending so that ties go to fewer trees."""
        return cls(
            tuple(
                map(ForestSettings, sorted(set(map(checked_tree_count, tree_counts))))
            ),
            metric,
        )

    def best(self, aucs: Sequence[float | None]) -> ForestSettings | None:
        """Return the first grid point with the highest AUC, or None if any AUC is missing."""
        return None if None in aucs else self.points[aucs.index(max(aucs))]


@dataclass(frozen=True)
class TrialResult:
    """Each grid point's forest and validation AUC. If a class is missing, there are no forests and each AUC is None."""

    split: Split
    forests: list[Forest]
    areas: list[float | None]


@dataclass(frozen=True)
class SearchResult:
    """Per-candidate `results` and the best tree count, which is None if any subset is missing a class."""

    results: DataFrame
    best: int | None


def evaluate_grid_on_holdout(
    train: DataFrame,
    grid: Grid,
    features: Sequence[str] = MODEL_FEATURES,
    train_ratio: float = HOLDOUT_TRAIN_RATIO,
    seed: int = VALIDATION_SEED,
) -> TrialResult:
    """Fit every grid point on a random fraction of the valid rows and evaluate it on the rest."""
    return _run_trial(
        holdout_split(train, train_ratio, seed), (TRAIN, TEST), TEST, grid, features
    )


def search_by_holdout(
    train: DataFrame,
    tree_counts: Sequence[int] = TREE_COUNTS,
    features: Sequence[str] = MODEL_FEATURES,
    train_ratio: float = HOLDOUT_TRAIN_RATIO,
    seed: int = VALIDATION_SEED,
    metric: str = AREA_PR,
) -> SearchResult:
    """Evaluate each tree count on a random holdout of the valid rows. Ties go to fewer trees."""
    grid = Grid.of_tree_counts(tree_counts, metric)
    trial = evaluate_grid_on_holdout(train, grid, features, train_ratio, seed)
    split, best = trial.split, grid.best(trial.areas)
    results_df = create_local_df(
        train.sparkSession,
        [
            (
                settings.num_trees,
                split.size(),
                split.size(TEST),
                split.counts[TEST, FRAUD],
                auc,
                settings == best,
            )
            for settings, auc in zip(grid.points, trial.areas)
        ],
        "num_trees int, n_train bigint, n_validation bigint, validation_frauds bigint, "
        f"{metric} double, is_best boolean",
    )
    return SearchResult(results_df, best and best.num_trees)


def search_by_cross_validation(
    df: DataFrame,
    tree_counts: Sequence[int] = TREE_COUNTS,
    features: Sequence[str] = MODEL_FEATURES,
    num_folds: int = NUM_FOLDS,
    seed: int = VALIDATION_SEED,
    metric: str = AREA_PR,
) -> SearchResult:
    """Evaluate each tree count by its mean AUC over stratified folds of the valid rows. Ties go to fewer trees."""
    grid = Grid.of_tree_counts(tree_counts, metric)
    split = stratified_folds(df, num_folds, seed)
    fold_jobs = (
        partial(_run_trial, split, range(num_folds), fold, grid, features)
        for fold in range(num_folds)
    )
    aucs_by_candidate = list(
        zip(*(trial.areas for trial in run_concurrently(df.sparkSession, fold_jobs)))
    )
    mean_aucs = [
        None if None in fold_aucs else fmean(fold_aucs)
        for fold_aucs in aucs_by_candidate
    ]
    best = grid.best(mean_aucs)
    results_df = create_local_df(
        df.sparkSession,
        [
            (
                settings.num_trees,
                fold,
                split.size(fold),
                split.counts[fold, FRAUD],
                auc,
                mean_auc,
                settings == best,
            )
            for settings, fold_aucs, mean_auc in zip(
                grid.points, aucs_by_candidate, mean_aucs
            )
            for fold, auc in enumerate(fold_aucs)
        ],
        "num_trees int, fold_no int, n_rows bigint, n_fraud bigint, "
        f"{metric} double, mean_{metric} double, is_best boolean",
    )
    return SearchResult(results_df, best and best.num_trees)


def _run_trial(
    split: Split,
    parts: Sequence[SubsetId],
    held_out: SubsetId,
    grid: Grid,
    features: Sequence[str],
) -> TrialResult:
    """Fit a forest per grid point on all subsets except `held_out`, and evaluate each on `held_out`."""
    if not split.has_both_classes(*parts):
        return TrialResult(split, [], [None] * len(grid.points))
    spark = split.rows.sparkSession
    n_held_out = split.size(held_out)
    with forest_trainer(
        split.without(held_out), features, n_rows=split.size() - n_held_out
    ) as fit:

        def fit_candidate(settings: ForestSettings) -> Forest:
            return as_forest(spark, fit(settings))

        forests = run_concurrently(
            spark, (partial(fit_candidate, settings) for settings in grid.points)
        )
    roc_counts_df = roc_corner_counts(
        split.part(held_out),
        [forest.probability() for forest in forests],
        n_rows=n_held_out,
    )
    return TrialResult(
        split,
        forests,
        [
            row[grid.metric]
            for row in sorted(curve_areas(roc_counts_df, ["column_no"]).collect())
        ],
    )
