"""Test that hyperparameter tuning avoids redundant tree building and traversal."""

from dataclasses import replace

import numpy as np
import pytest

from holdfast.config import ACCURACY_RULE, SplitSettings
from holdfast.learning import forest
from holdfast.learning.dataset import prepare_model_data
from holdfast.learning.search import Search, tune
from holdfast.learning.settings import EXTRA_TREES, RANDOM_FOREST, ForestSetting
from holdfast.learning.trees import Cases, TreeBuilder
from tests.support import make_input_df, generate_learnable_subscribers

SETTING = ForestSetting(RANDOM_FOREST, 6, None, 1, 0.6)


def test_single_candidate_search_fits_each_tree_once_with_same_fold_scores(
    spark, monkeypatch
):
    subscribers_df = make_input_df(
        spark, "subscribers", generate_learnable_subscribers(400)
    )
    data = prepare_model_data(
        subscribers_df.filter("row_idx < 300"),
        subscribers_df.filter("row_idx >= 300"),
        SplitSettings(n_folds=2),
    )
    expected = [
        row.accuracy
        for row in sorted(forest.validate_forests(data, {0: SETTING}).collect())
    ]
    original_on_fit_sample = forest.on_fit_sample
    fitted_trees = []

    def spy_on_fit_sample(data, tasks, *args):
        fitted_trees.extend(
            (task.scope, tree_id) for task in tasks for tree_id in task.numbers
        )
        return original_on_fit_sample(data, tasks, *args)

    monkeypatch.setattr(forest, "on_fit_sample", spy_on_fit_sample)
    (model,) = tune(data, [Search("only", [SETTING], ACCURACY_RULE)])
    assert sorted(fitted_trees) == [
        (scope, tree_id) for scope in sorted(data.encodings) for tree_id in range(6)
    ]
    assert (model.fold_scores, model.test.n) == (expected, 100)


def test_reached_nodes_match_traversal_at_each_depth():
    rng = np.random.default_rng(0)
    cases = Cases(np.float32([rng.random(500), rng.integers(4, size=500)]), [4])
    trees, _ = TreeBuilder(cases, rng.integers(2, size=500), SETTING.growth, 0).grow(
        range(3), np.array([0, 12, np.inf])
    )
    nodes_by_depth = trees.reached(cases, [*range(500), np.inf])
    expected_nodes = np.zeros(1500, int)
    for depth, (paths, nodes) in enumerate(trees.walk(cases)):
        expected_nodes[paths] = nodes
        assert nodes_by_depth[depth].tolist() == expected_nodes.tolist()
    assert depth > 15 and nodes_by_depth[np.inf].tolist() == expected_nodes.tolist()


def test_trees_are_not_broadcast_when_fold_size_is_within_max_fit_rows(
    spark, monkeypatch
):
    subscribers_df = make_input_df(
        spark, "subscribers", generate_learnable_subscribers(600)
    )
    data = prepare_model_data(
        subscribers_df, None, SplitSettings(n_folds=3, max_fit_rows=250)
    )
    trials = {0: SETTING, 1: replace(SETTING, n_estimators=5, max_depth=3)}
    expected = sorted(forest._count_confusion_in_partitions(data, trials))
    monkeypatch.setattr(
        spark.sparkContext, "broadcast", lambda *_: pytest.fail("trees were broadcast")
    )
    actual = (
        forest.validate_forests(data, trials)
        .select("trial", "fold", "tn", "fp", "fn", "tp")
        .collect()
    )
    assert sorted(actual) == expected
    assert [sum(row[2:]) for row in actual] == [200] * 6


@pytest.mark.parametrize("family", [RANDOM_FOREST, EXTRA_TREES])
def test_partial_trees_match_full_tree_predictions_on_query_rows(family):
    rng = np.random.default_rng(0)
    train_cases, query_cases = (
        Cases(np.float32([*rng.random((2, n)), rng.integers(4, size=n)]), [4])
        for n in (3000, 20)
    )
    query_cases.values[2, :3] = -1
    builder = TreeBuilder(
        train_cases,
        rng.integers(2, size=3000),
        replace(SETTING, family=family, min_samples_leaf=2).growth,
        0,
    )
    full_trees, partial_trees = (
        builder.grow(range(3), np.full(3, np.inf), cases)[0]
        for cases in (None, query_cases)
    )
    np.testing.assert_equal(
        *(
            forest._predict_by_depth(trees, query_cases, [4, np.inf])
            for trees in (partial_trees, full_trees)
        )
    )
    assert partial_trees.sizes.sum() < full_trees.sizes.sum() / 2


def test_early_exit_for_decided_rows_preserves_confusion_counts(spark, monkeypatch):
    data = prepare_model_data(
        make_input_df(spark, "subscribers", generate_learnable_subscribers(600)),
        None,
        SplitSettings(n_folds=2),
    )
    sizes = [(40, None), (25, 3), (2, None), (1, 1)]
    trials = {
        i: replace(SETTING, n_estimators=n, max_depth=depth)
        for i, (n, depth) in enumerate(sizes)
    }
    expected = sorted(forest._count_confusion_in_partitions(data, trials))
    monkeypatch.setattr(forest, "_PAIRS_GROWN", 1)
    actual = (
        forest.validate_forests(data, trials)
        .select("trial", "fold", "tn", "fp", "fn", "tp")
        .collect()
    )
    assert sorted(actual) == expected
