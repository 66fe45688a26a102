"""Tests for jobs that fit models with fixed hyperparameters, evaluated on held-out rows of the sample tables."""

from collections import Counter

import pandas as pd
import pytest

from holdfast.plans import models
from holdfast.plans.inputs_sql import WITH_SPLIT
from holdfast.streaming import feeds, feeds_sql
from tests.support import (
    collect_by_key,
    read_csv,
    roc_auc,
    run_sql,
    make_subscriber,
    write_input,
)

TOP_FEATURES = {"numeric__v8", "numeric__v20", "numeric__v5"}


def read_labels(data_dir, source):
    rows = run_sql(
        data_dir, f"{WITH_SPLIT} SELECT row_idx, y FROM {source}"
    ).to_pylist()
    return {row["row_idx"]: row["y"] for row in rows}


def assert_scores_cover(scores, expected_labels):
    assert len(scores) == len(expected_labels)
    assert dict(zip(scores.row_idx, scores.y, strict=True)) == expected_labels
    assert scores.score.between(0, 1).all()


def test_logistic_coefficients(spark, sample_dir):
    coefficients = collect_by_key(
        models.logistic_coefficients(spark, sample_dir), "feature_name"
    )
    assert coefficients["intercept"].n_rows == len(read_labels(sample_dir, "base"))
    assert all(coefficients[name].coefficient > 0.3 for name in TOP_FEATURES)
    # At the optimum, a column's one-hot coefficients sum to 0 because the intercept is not penalised.
    assert sum(
        row.coefficient for name, row in coefficients.items() if "__v1_" in name
    ) == pytest.approx(0, abs=1e-6)


def test_logistic_out_of_fold_scores(spark, sample_dir, tmp_path):
    scores = models.logistic_out_of_fold_scores(
        spark, sample_dir, str(tmp_path)
    ).toPandas()
    assert_scores_cover(scores, read_labels(sample_dir, "base"))
    assert roc_auc(scores.y, scores.score) >= 0.77
    accuracy = ((scores.score > 0.5) == scores.y).groupby(scores.fold).mean()
    summary = read_csv(tmp_path / "fold_summary").iloc[0]
    assert (summary.n_folds, summary.acc_mean, summary.acc_std) == pytest.approx(
        (5, accuracy.mean(), accuracy.std())
    )


def test_logistic_test_scores(spark, sample_dir):
    scores = models.logistic_test_scores(spark, sample_dir).toPandas()
    assert_scores_cover(
        scores, read_labels(sample_dir, "split WHERE split_set = 'test'")
    )
    assert roc_auc(scores.y, scores.score) >= 0.77


def test_forest_out_of_fold_scores(spark, sample_dir):
    scores = models.forest_out_of_fold_scores(spark, sample_dir).toPandas()
    assert_scores_cover(scores, read_labels(sample_dir, "base"))
    assert 0.86 <= roc_auc(scores.y, scores.score) <= 0.95


def test_extra_trees_test_scores(spark, sample_dir):
    scores = models.extra_trees_test_scores(spark, sample_dir).toPandas()
    assert_scores_cover(
        scores, read_labels(sample_dir, "split WHERE split_set = 'test'")
    )
    assert roc_auc(scores.y, scores.score) >= 0.83
    assert scores.flagged[scores.y == 1].mean() >= 0.85


def test_duplicate_leakage_inflates_roc_auc(spark, sample_dir):
    metrics = collect_by_key(
        models.duplicate_leakage_effect(spark, sample_dir), "test_rows"
    )
    seen = metrics["seen_in_training"]
    unseen = metrics["unseen"]
    overall = metrics["all"]
    assert overall.n == seen.n + unseen.n
    assert seen.roc_auc > overall.roc_auc > unseen.roc_auc


def test_rfe_assigns_consecutive_ranks(spark, sample_dir, tmp_path):
    ranks = collect_by_key(
        models.recursive_feature_elimination(spark, sample_dir, str(tmp_path), 7),
        "feature_name",
        "ranking",
    )
    assert sorted(ranks.values()) == [1] * 7 + list(range(2, len(ranks) - 5))
    assert {
        ranks[name]
        for name in read_csv(tmp_path / "selected_by_elimination").feature_name
    } == {1}


def test_tree_filter_selects_most_important_features(spark, sample_dir, tmp_path):
    ranked = (
        models.tree_feature_filter(spark, sample_dir, str(tmp_path))
        .orderBy("importance_rank")
        .collect()
    )
    assert ranked == sorted(ranked, key=lambda row: (-row.importance, row.feature_name))
    assert sum(row.importance for row in ranked) == pytest.approx(1)
    saved_features = set(read_csv(tmp_path / "selected_by_tree").feature_name)
    assert {row.feature_name for row in ranked[:8]} == saved_features >= TOP_FEATURES


def test_selection_stability(spark, sample_dir):
    selections = models.fold_selection_stability(spark, sample_dir).collect()
    feature_counts = Counter(
        (row.method, fold) for row in selections for fold in row.folds
    )
    assert feature_counts == {
        (method, fold): n
        for method, n in (("elimination", 5), ("tree", 8))
        for fold in range(5)
    }
    stable_features = {
        row.feature_name
        for row in selections
        if row.method == "tree" and row.n_folds == 5
    }
    assert stable_features >= {"numeric__v8", "numeric__v20"}


def test_ensemble_importances(spark, sample_dir, tmp_path):
    assert models.ensemble_importances(spark, sample_dir, str(tmp_path)).count() == 16
    for model in ("RF_Accuracy", "ET_Recall"):
        importances = read_csv(tmp_path / model / "features")
        assert importances.importance_rank.tolist() == list(range(1, 9))
        assert set(importances.feature_name) >= TOP_FEATURES


def test_batch_scoring_covers_current_accounts_and_scores_high_risk_higher(
    spark, sample_dir
):
    scored = models.batch_churn_scoring(spark, sample_dir).toPandas()
    current_accounts = run_sql(sample_dir, feeds_sql.CURRENT_ACCOUNTS).to_pandas()
    accounts = pd.merge(
        scored, current_accounts, on=["v4", "update_id"], validate="one_to_one"
    )
    assert len(accounts) == len(scored) == len(current_accounts)
    for is_high_risk in (accounts.v5 == 1, accounts.v20 >= 4):
        for score in (accounts.main_score, accounts.support_score):
            assert score[is_high_risk].mean() - score[~is_high_risk].mean() >= 0.15
    assert ((accounts.tier == "main") == (accounts.main_score >= 0.45)).all()
    assert (
        (accounts.tier == "none")
        == ((accounts.main_score < 0.45) & (accounts.support_score < 0.14))
    ).all()


@pytest.mark.parametrize(
    "job",
    [
        models.logistic_out_of_fold_scores,
        models.extra_trees_test_scores,
        feeds.stream_churn_scoring,
    ],
    ids=lambda job: job.__name__,
)
def test_models_handle_constant_null_and_extreme_columns(spark, awkward_dir, job):
    scores = job(spark, awkward_dir).toPandas().score
    assert len(scores) > 0 and scores.between(0, 1).all()


@pytest.mark.parametrize(
    "job",
    [models.logistic_out_of_fold_scores, models.forest_out_of_fold_scores],
    ids=lambda job: job.__name__,
)
def test_out_of_fold_scoring_handles_class_with_fewer_rows_than_folds(
    spark, tmp_path, job
):
    labels = {i: int(i < 4) for i in range(40)}
    data_dir = write_input(
        tmp_path,
        "subscribers",
        [make_subscriber(i, v8=i, y=label) for i, label in labels.items()],
    )
    assert_scores_cover(job(spark, data_dir).toPandas(), labels)
