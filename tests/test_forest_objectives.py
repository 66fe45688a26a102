"""Test that forest trials predict only the rows their objective needs and still match full-forest scores."""

from dataclasses import replace

import pytest

from holdfast.config import SplitSettings, ThresholdRules
from holdfast.functions.metrics import DEFAULT_PREDICTION_SQL
from holdfast.learning import forest
from holdfast.learning.dataset import prepare_model_data
from holdfast.learning.search import Search, cross_validate
from holdfast.learning.settings import EXTRA_TREES, ForestSetting
from holdfast.operators import ranking
from tests.support import make_input_df, generate_learnable_subscribers

SETTING = ForestSetting(EXTRA_TREES, 7, None, 2, 0.6, "balanced")
RULES = ThresholdRules()


@pytest.fixture(scope="module")
def data(spark):
    return prepare_model_data(
        make_input_df(spark, "subscribers", generate_learnable_subscribers(400)),
        None,
        SplitSettings(n_folds=2),
    )


def full_forest_fold_scores(data, setting, metric):
    (model,) = forest.fit_forests(data, [setting], data.folds)
    fold_metrics_df = ranking.confusion(
        forest.score_forest(data, model), ["fold"], DEFAULT_PREDICTION_SQL
    )
    return [row[metric] for row in sorted(fold_metrics_df.collect())]


@pytest.mark.parametrize("max_fit_rows", [400, 250, 100])
def test_recall_search_scores_only_positive_rows(data, max_fit_rows, monkeypatch):
    capped_data = replace(data, max_fit_rows=max_fit_rows)
    original_trial_votes = forest._trial_votes
    n_churners = data.class_sizes[1]
    expected = full_forest_fold_scores(capped_data, SETTING, "recall")

    def spy_trial_votes(settings, trees, cases):
        if cases.n_rows > n_churners:
            raise AssertionError("the trees voted on rows that stayed")
        return original_trial_votes(settings, trees, cases)

    monkeypatch.setattr(forest, "_trial_votes", spy_trial_votes)
    single_partition_data = replace(
        capped_data, training=capped_data.training.coalesce(1)
    )
    best_trial = cross_validate(
        single_partition_data, [Search("wide", [SETTING], RULES.recall)]
    ).winners()["wide"]
    assert best_trial.fold_scores == expected and min(expected) > 0


def test_recall_only_trial_returns_null_for_uncomputed_metrics(data):
    trials = {0: SETTING, 1: replace(SETTING, min_samples_leaf=4)}
    baseline, actual = (
        sorted(
            forest.validate_forests(data, trials, frozenset(recall_only_ids)).collect()
        )
        for recall_only_ids in ([], [1])
    )
    populated_columns = ("trial", "fold", "fn", "tp", "recall")
    expected = [
        {
            name: row[name] if name in populated_columns else None
            for name in row.asDict()
        }
        for row in baseline[2:]
    ]
    assert (
        actual[:2] == baseline[:2] and [row.asDict() for row in actual[2:]] == expected
    )


@pytest.mark.parametrize("max_fit_rows", [120, 30])
def test_fold_without_positives_reports_zero_recall(spark, max_fit_rows):
    rows = [
        row | {"y": int(row["row_idx"] < 2)}
        for row in generate_learnable_subscribers(120)
    ]
    imbalanced_data = prepare_model_data(
        make_input_df(spark, "subscribers", rows),
        None,
        SplitSettings(n_folds=3, max_fit_rows=max_fit_rows),
    )
    actual = forest.validate_forests(
        imbalanced_data, {0: SETTING}, frozenset([0])
    ).collect()
    assert sorted(row.fn + row.tp for row in actual) == [0, 1, 1]
    assert [row.recall for row in actual if row.fn + row.tp == 0] == [0]
