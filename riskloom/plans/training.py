"""Fold assignment, the four standard training runs, and model diagnostics.

Each run first builds and saves its feature table, unless `data_dir` already contains one written by a `feature_sets`
job. Callers can override a run's default configuration with:

max_trees  a cap on the number of trees, for quick experiments.
settings   a `Boosting`, a mapping that overrides some of its fields, or the path to a JSON file with such a mapping.
n_folds    the number of folds.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from statistics import fmean
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.features.recipes import MONTH
from riskloom.functions.clock import month_index
from riskloom.models.boosting import AucCurve, Boosting
from riskloom.models.cross_validation import (
    CrossValidation,
    FoldedTable,
    FoldedVectors,
    deliver,
    folded_vectors,
    write_fold_predictions,
)
from riskloom.models.ensemble import FoldModels
from riskloom.models.inputs import ModelInput, small_domains
from riskloom.operators.folds import (
    FOLD,
    PLACED_PER_FOLD,
    with_group_folds,
    with_shuffled_folds,
)
from riskloom.operators.frames import require_columns, create_small_dataframe
from riskloom.plans import feature_sets
from riskloom.schema import ID, LABEL, SECONDS
from riskloom.session import run_in_parallel
from riskloom.sources.csv_files import write_csv
from riskloom.sources.feature_tables import (
    FeatureTable,
    has_feature_table,
    read_feature_table,
)
from riskloom.sources.tables import read_table
from riskloom.storage import new_scratch_path, read_json, materialize, write_json

Settings = Boosting | Mapping[str, Any] | str

SHUFFLED_FOLDS = 3
GROUP_FOLDS = 6


def _shuffled_folds(rows: DataFrame, n_folds: int) -> DataFrame:
    return with_shuffled_folds(rows.select(ID), n_folds)


def _month_folds(rows: DataFrame, n_folds: int) -> DataFrame:
    require_columns(rows, [MONTH], "the table to fold by month")
    return with_group_folds(rows.select(ID, MONTH).dropna(), MONTH, n_folds)


@dataclass(frozen=True)
class TrainingRun:
    """Configuration for a training run: its feature job, fold strategy and boosting hyperparameters.

    Unless `use_categories` is set, all features are treated as numeric and nulls are filled with the table's sentinel.
    """

    make_features: Callable[[SparkSession, str, str], DataFrame]
    make_folds: Callable[[DataFrame, int], DataFrame]
    n_folds: int
    boosting: Boosting
    use_categories: bool = False

    def adjusted(
        self,
        spark: SparkSession,
        max_trees: int | None,
        settings: Settings | None = None,
        n_folds: int | None = None,
    ) -> TrainingRun:
        """Return a copy of this run with the given overrides applied."""
        overrides = (
            read_json(spark, settings) if isinstance(settings, str) else settings or {}
        )
        boosting = (
            overrides
            if isinstance(overrides, Boosting)
            else replace(self.boosting, **overrides)
        )
        return replace(
            self,
            boosting=boosting.limited_to(max_trees),
            n_folds=n_folds or self.n_folds,
        )

    def feature_table(
        self, spark: SparkSession, data_dir: str, output_dir: str
    ) -> FeatureTable:
        """Read the feature table from `data_dir` if it exists; otherwise build it and save it to `output_dir`."""
        if has_feature_table(spark, data_dir):
            return read_feature_table(spark, data_dir)
        self.make_features(spark, data_dir, output_dir)
        return read_feature_table(spark, output_dir)

    def train(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str,
        trace_training: bool = False,
    ) -> tuple[FeatureTable, CrossValidation]:
        """Train one model per fold on the labelled rows and return the feature table and cross-validation result."""
        table = self.feature_table(spark, data_dir, output_dir)
        return table, self.folded(table).cross_validate(self.boosting, trace_training)

    def folded(self, table: FeatureTable) -> FoldedVectors | FoldedTable:
        """Assign the table's labelled rows to folds and prepare them for training."""
        return folded_vectors(
            table.labelled,
            self.make_folds(table.labelled, self.n_folds),
            self._inputs(table),
        )

    def _inputs(self, table: FeatureTable) -> ModelInput:
        if not self.use_categories:
            return ModelInput(table.features, table.missing)
        categories = small_domains(
            table.labelled, table.categorical, self.boosting.bins
        )
        return ModelInput(table.features, categories=categories)


# Configurations for the four standard training runs.
SHUFFLED = TrainingRun(
    feature_sets.features_device_pairs,
    _shuffled_folds,
    SHUFFLED_FOLDS,
    Boosting(
        0.05,
        max_trees=1000,
        max_depth=8,
        row_share=0.95,
        feature_share=0.6,
        min_rows_per_leaf=41,
        bins=63,
    ),
    use_categories=True,
)
SHUFFLED_FILLED = TrainingRun(
    feature_sets.features_freq_target,
    _shuffled_folds,
    SHUFFLED_FOLDS,
    Boosting(
        0.048, max_trees=1000, max_depth=9, row_share=0.85, feature_share=0.85, bins=256
    ),
)
BY_MONTH = TrainingRun(
    feature_sets.features_client_groups,
    _month_folds,
    GROUP_FOLDS,
    Boosting(
        0.01,
        max_trees=10_000,
        max_depth=8,
        row_share=0.7,
        feature_share=0.7,
        patience=100,
        bins=255,
    ),
    use_categories=True,
)
BY_MONTH_FILLED = TrainingRun(
    feature_sets.features_client_groups,
    _month_folds,
    GROUP_FOLDS,
    Boosting(
        0.02,
        max_trees=5000,
        max_depth=12,
        row_share=0.8,
        feature_share=0.4,
        patience=200,
        bins=256,
    ),
)
RUNS = {
    "shuffled_folds": SHUFFLED,
    "shuffled_filled": SHUFFLED_FILLED,
    "month_folds": BY_MONTH,
    "month_filled": BY_MONTH_FILLED,
}

# Default candidates for the hyperparameter search.
CANDIDATES = {
    "shallow": Boosting(0.2, max_trees=60, max_depth=3, bins=255),
    "medium": Boosting(0.1, max_trees=40, max_depth=6, bins=255),
    "deep": Boosting(0.05, max_trees=30, max_depth=9, bins=63),
}


def shuffled_fold_assign(
    spark: SparkSession, data_dir: str, n_folds: int = SHUFFLED_FOLDS
) -> DataFrame:
    """Assign labelled training rows to reproducible random folds of equal size."""
    return with_shuffled_folds(_read_labelled_rows(spark, data_dir), n_folds).select(
        ID, col(LABEL).alias("label"), FOLD
    )


def month_fold_assign(
    spark: SparkSession, data_dir: str, n_folds: int = GROUP_FOLDS
) -> DataFrame:
    """Assign labelled training rows to balanced folds grouped by month, dropping rows with no transaction time."""
    return _month_folds(
        _read_labelled_rows(spark, data_dir, SECONDS).withColumn(
            MONTH, month_index(col(SECONDS))
        ),
        n_folds,
    )


def card_fold_assign(
    spark: SparkSession,
    data_dir: str,
    n_folds: int = GROUP_FOLDS,
    placed_per_fold: int = PLACED_PER_FOLD,
) -> DataFrame:
    """Assign labelled training rows to balanced folds grouped by card, so that no card spans multiple folds."""
    folds = with_group_folds(
        _read_labelled_rows(spark, data_dir, "card1"),
        "card1",
        n_folds,
        placed_per_fold=placed_per_fold,
    )
    return folds.select(ID, "card1", FOLD)


def train_shuffled_folds(
    spark: SparkSession,
    data_dir: str,
    max_trees: int | None = None,
    settings: Settings | None = None,
    n_folds: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Train on device features with categoricals in shuffled folds; save the models, importances and submission."""
    output_dir = output_dir or new_scratch_path(spark, "training")
    table, cv_result = SHUFFLED.adjusted(spark, max_trees, settings, n_folds).train(
        spark, data_dir, output_dir
    )
    cv_result.models.save(spark, f"{output_dir}/models")
    write_csv(
        cv_result.models.importances(spark).drop("fold_splits").coalesce(1),
        f"{output_dir}/importances",
    )
    return deliver(cv_result, table.test, output_dir)


def train_shuffled_filled(
    spark: SparkSession,
    data_dir: str,
    max_trees: int | None = None,
    settings: Settings | None = None,
    n_folds: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Train on frequency features as numeric inputs in shuffled folds, and write the submission."""
    output_dir = output_dir or new_scratch_path(spark, "training")
    table, cv_result = SHUFFLED_FILLED.adjusted(
        spark, max_trees, settings, n_folds
    ).train(spark, data_dir, output_dir)
    return deliver(cv_result, table.test, output_dir)


def train_month_folds(
    spark: SparkSession,
    data_dir: str,
    max_trees: int | None = None,
    settings: Settings | None = None,
    n_folds: int | None = None,
    save_models: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Train on client features with categoricals in month folds, using early stopping, and write the submission."""
    output_dir = output_dir or new_scratch_path(spark, "training")
    table, cv_result = BY_MONTH.adjusted(spark, max_trees, settings, n_folds).train(
        spark, data_dir, output_dir
    )
    if save_models:
        cv_result.models.save(spark, f"{output_dir}/models")
    return deliver(cv_result, table.test, output_dir)


def train_month_filled(
    spark: SparkSession,
    data_dir: str,
    max_trees: int | None = None,
    settings: Settings | None = None,
    n_folds: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Train deep trees on client features as numeric inputs in month folds, and write the submission."""
    output_dir = output_dir or new_scratch_path(spark, "training")
    table, cv_result = BY_MONTH_FILLED.adjusted(
        spark, max_trees, settings, n_folds
    ).train(spark, data_dir, output_dir)
    return deliver(cv_result, table.test, output_dir)


def feature_importance_top(
    spark: SparkSession,
    data_dir: str,
    max_trees: int | None = None,
    settings: Settings | None = None,
    n_folds: int | None = None,
    top: int = 50,
) -> DataFrame:
    """Train the `train_shuffled_folds` models and return their top features by split count."""
    training_run = SHUFFLED.adjusted(spark, max_trees, settings, n_folds)
    _, cv_result = training_run.train(
        spark, data_dir, new_scratch_path(spark, "training")
    )
    return cv_result.models.importances(spark, top)


def early_stopping_curve(
    spark: SparkSession,
    data_dir: str,
    max_trees: int | None = None,
    settings: Settings | None = None,
    n_folds: int | None = None,
    run: str = "month_folds",
) -> DataFrame:
    """Train one of `RUNS` and return each fold's training and validation AUC curves and best iteration."""
    training_run = RUNS[run].adjusted(spark, max_trees, settings, n_folds)
    _, cv_result = training_run.train(
        spark, data_dir, new_scratch_path(spark, "training"), trace_training=True
    )
    return cv_result.curve_report()


def learner_settings_search(
    spark: SparkSession,
    data_dir: str,
    candidates: Mapping[str, Boosting | Mapping[str, Any]] | None = None,
    n_folds: int = 5,
    output_dir: str | None = None,
) -> DataFrame:
    """Cross-validate hyperparameter candidates on the same shuffled folds, record their AUC curves, and rank them.

    Uses the card group features unless `data_dir` contains a feature table. `mean_auc` is the mean validation AUC at
    the final iteration. The best candidate is saved to `best_settings.json`, which any run accepts as `settings`.
    """
    output_dir = output_dir or new_scratch_path(spark, "search")
    runs = {}
    for name, settings in (candidates or CANDIDATES).items():
        boosting = settings if isinstance(settings, Boosting) else Boosting(**settings)
        runs[name] = TrainingRun(
            feature_sets.features_card_groups, _shuffled_folds, n_folds, boosting
        )
    # The runs differ only in their hyperparameters, so they share the same materialized feature vectors.
    first_run = next(iter(runs.values()))
    cv_data = first_run.folded(first_run.feature_table(spark, data_dir, output_dir))

    def compute_auc_curves(run: TrainingRun) -> Sequence[AucCurve]:
        return cv_data.cross_validate(run.boosting, trace_training=True).curves

    curves = dict(
        zip(
            runs, run_in_parallel(spark, compute_auc_curves, runs.values()), strict=True
        )
    )
    final_aucs = {
        name: [c.valid_auc[-1] for c in curves[name] if c.valid_auc[-1] is not None]
        for name in runs
    }
    mean_auc = {name: fmean(aucs) for name, aucs in final_aucs.items() if aucs}
    ranking = sorted(runs, key=lambda name: (-mean_auc.get(name, -1), name))
    write_json(
        spark, f"{output_dir}/best_settings.json", asdict(runs[ranking[0]].boosting)
    )
    return create_small_dataframe(
        spark,
        [
            (
                name,
                fold,
                curve.n_train,
                curve.n_valid,
                curve.train_auc,
                curve.valid_auc,
                mean_auc.get(name),
                rank,
            )
            for rank, name in enumerate(ranking, start=1)
            for fold, curve in enumerate(curves[name])
        ],
        "candidate string, fold int, n_train bigint, n_valid bigint, train_auc array<double>, valid_auc array<double>,"
        " mean_auc double, place int",
    )


def score_saved_models(
    spark: SparkSession,
    data_dir: str,
    max_trees: int | None = None,
    settings: Settings | None = None,
    n_folds: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Train the `train_shuffled_filled` models and return test scores before and after a save/load round trip."""
    output_dir = output_dir or new_scratch_path(spark, "training")
    table, cv_result = SHUFFLED_FILLED.adjusted(
        spark, max_trees, settings, n_folds
    ).train(spark, data_dir, output_dir)
    cv_result.models.save(spark, f"{output_dir}/models")
    original_scores = cv_result.models.score(table.test, [ID]).select(
        ID, col("score").alias("score_before_save")
    )
    return score_stored_features(
        spark, table.path, f"{output_dir}/models", output_dir
    ).join(original_scores, ID)


def score_stored_features(
    spark: SparkSession, features_dir: str, models_dir: str, output_dir: str
) -> DataFrame:
    """Score the test rows of a stored feature table with saved models, and write the per-fold predictions."""
    models = FoldModels.load(spark, models_dir)
    scores = materialize(
        models.score(read_feature_table(spark, features_dir).test, [ID]),
        f"{output_dir}/test_scores",
    )
    write_fold_predictions(scores, len(models.models), f"{output_dir}/fold_predictions")
    return scores


def _read_labelled_rows(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "train_transaction", LABEL, *columns).filter(
        col(LABEL).isNotNull()
    )
