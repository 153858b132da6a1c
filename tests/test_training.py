"""Tests for model training, evaluated on held-out data."""

from __future__ import annotations

import json
import subprocess
import sys
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from riskloom.plans import training
from riskloom.plans.training_sql import MONTH_FOLDS
from riskloom.schema import ID, LABEL
from tests.support import pairwise_auc, query

FEW_TREES = 15


@pytest.fixture(scope="module")
def payments(spark):
    return synthetic_payments(spark)


def synthetic_payments(spark):
    """Generate payments whose label is derived from `signal`, with about 20% of the labels flipped."""
    return spark.range(900, numPartitions=2).selectExpr(
        f"id AS {ID}",
        "nullif(pmod(hash(id, 1), 100), 0) AS signal",
        "pmod(hash(id, 2), 1000) AS noise",
        "nullif(id % 12, 11) AS shop",
        f"bigint((pmod(hash(id, 1), 100) > 60) != (pmod(hash(id, 3), 5) = 0)) AS {LABEL}",
    )


def read_csv_parts(csv_dir: Path) -> pd.DataFrame:
    return (
        pd.concat(pd.read_csv(part) for part in csv_dir.glob("*.csv"))
        .set_index(ID)
        .sort_index()
    )


@pytest.mark.parametrize(
    ("job", "assign_folds", "saves_models"),
    [
        (training.train_shuffled_folds, training.shuffled_fold_assign, True),
        (training.train_shuffled_filled, training.shuffled_fold_assign, False),
        (training.train_month_folds, training.month_fold_assign, False),
        (training.train_month_filled, training.month_fold_assign, False),
    ],
)
def test_training_scores_held_out_rows_and_writes_submission(
    spark, sample_dir, tmp_path, job, assign_folds, saves_models
):
    scores = (
        job(spark, sample_dir, FEW_TREES, output_dir=str(tmp_path))
        .toPandas()
        .set_index(ID)
        .sort_index()
    )
    train, test = (scores[scores.split == split] for split in ("train", "test"))
    folds = assign_folds(spark, sample_dir).toPandas().set_index(ID).fold
    assert train.fold.to_dict() == folds.to_dict() and train.fold_scores.isna().all()
    assert scores.score.between(0, 1).all()
    assert train.score.mean() == pytest.approx(train.label.mean(), abs=0.01)

    aucs = [
        pairwise_auc(fold_rows.label, fold_rows.score)
        for _, fold_rows in train.groupby("fold")
    ]
    report = json.loads((tmp_path / "fold_auc.json").read_text())
    assert np.mean(aucs) >= 0.8
    assert [fold["valid_auc"] for fold in report] == pytest.approx(aucs)
    assert np.mean([fold["train_auc"] for fold in report]) > np.mean(aucs)

    fold_scores = np.stack(test.fold_scores)
    assert (
        test.index.tolist()
        == query(sample_dir, f"SELECT {ID} FROM test_transaction ORDER BY 1")[
            ID
        ].tolist()
    )
    assert fold_scores.shape[1] == folds.nunique() and test[
        ["label", "fold"]
    ].isna().all(axis=None)
    assert test.score.tolist() == pytest.approx(fold_scores.mean(axis=1))
    assert read_csv_parts(tmp_path / "submission")[LABEL].tolist() == pytest.approx(
        test.score.tolist()
    )
    assert read_csv_parts(tmp_path / "fold_predictions").to_numpy() == pytest.approx(
        fold_scores
    )
    assert (tmp_path / "models" / "models.json").exists() == saves_models


def test_feature_importances_are_ranked_by_mean_split_count(spark, sample_dir):
    top_features = (
        training.feature_importance_top(spark, sample_dir, FEW_TREES)
        .orderBy("place")
        .collect()
    )
    assert [row.place for row in top_features] == list(range(1, 51))
    assert top_features == sorted(
        top_features, key=lambda row: (-row.importance, row.feature)
    )
    assert len({row.feature for row in top_features} - {"split", ID, LABEL}) == 50
    assert all(
        len(row.fold_splits) == 3 and row.importance == sum(row.fold_splits) / 3
        for row in top_features
    )
    assert top_features[9].importance > 0


def test_early_stopping_curves_cover_all_month_folds(spark, sample_dir):
    curves = (
        training.early_stopping_curve(spark, sample_dir, FEW_TREES)
        .orderBy("fold")
        .collect()
    )
    sizes = query(sample_dir, MONTH_FOLDS).fold.value_counts().sort_index()
    assert [(curve.n_valid, curve.n_train) for curve in curves] == [
        (size, sizes.sum() - size) for size in sizes
    ]
    for curve in curves:
        assert len(curve.train_auc) == len(curve.valid_auc)
        assert (curve.best_auc, curve.best_round) == (
            max(curve.valid_auc),
            np.argmax(curve.valid_auc) + 1,
        )
    assert np.mean([curve.best_auc for curve in curves]) >= 0.8
