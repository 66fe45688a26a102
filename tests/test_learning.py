"""Test the learning algorithms against reference implementations, on held-out rows and with a capped fit sample."""

from collections import Counter
from dataclasses import replace
from fractions import Fraction
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import LogisticRegression

from holdfast.config import SplitSettings
from holdfast.functions.metrics import DEFAULT_PREDICTION_SQL
from holdfast.learning import selection
from holdfast.learning.dataset import prepare_model_data
from holdfast.learning.forest import fit_forests, score_forest, validate_forests
from holdfast.learning.grids import (
    ACCURACY_FOREST_GRID,
    WIDE_NETWORK_GRID,
    ForestGrid,
    NetworkGrid,
)
from holdfast.learning.logistic import fit_logistic, init_logistic_model
from holdfast.learning.passes import (
    FAN_IN,
    column,
    on_fit_sample,
    score_rows,
    tree_sum_by_key,
)
from holdfast.learning.settings import (
    EXTRA_TREES,
    PLAIN_TREES,
    RANDOM_FOREST,
    ForestSetting,
    NetworkSetting,
)
from holdfast.learning.trees import Cases, TreeBuilder
from holdfast.operators import ranking
from holdfast.operators.encoding import ALL_FOLDS, impute_column
from tests.support import (
    assert_same_rows,
    collect_by_key,
    make_input_df,
    generate_learnable_subscribers,
    roc_auc,
)

THREE_FOLDS = SplitSettings(n_folds=3)
RANDOM_FOREST_SETTING = ForestSetting(
    RANDOM_FOREST, 12, None, 2, "sqrt", "balanced_subsample"
)
EXTRA_TREES_SETTING = ForestSetting(EXTRA_TREES, 12, 8, 4, 0.6, "balanced")
NETWORK_SETTING = NetworkSetting(
    (16, 8), "tanh", alpha=1e-3, learning_rate=0.02, max_passes=25
)


@pytest.fixture(scope="module")
def rows(spark):
    return make_input_df(spark, "subscribers", generate_learnable_subscribers(1600))


@pytest.fixture(scope="module")
def data(rows):
    return prepare_model_data(
        rows.filter("row_idx < 1200"), rows.filter("row_idx >= 1200"), THREE_FOLDS
    )


def collect_scores(df):
    return collect_by_key(df, "row_idx", "score")


def compute_auc(df):
    return roc_auc(*zip(*df.select("label", "score").collect(), strict=True))


def fit_reference_logistic(matrix, labels):
    """Fit L2 logistic regression by Newton's method on an (n_features, n_rows) matrix. The last weight is the intercept."""
    design = np.vstack([matrix, np.ones(len(labels))])
    weights = np.zeros(len(design))
    penalty = np.diag([1] * len(matrix) + [0])
    for _ in range(15):
        probabilities = 1 / (1 + np.exp(-weights @ design))
        hessian = design * probabilities * (1 - probabilities) @ design.T + penalty
        weights -= np.linalg.solve(
            hessian, design @ (probabilities - labels) + penalty @ weights
        )
    return weights


def test_tree_aggregation_sums_across_many_partitions(spark):
    def compute_partial_sums(batch):
        yield 7, np.array([batch.num_rows, column(batch, "id").sum()])

    sums = tree_sum_by_key(
        spark.range(1000, numPartitions=FAN_IN + 3), compute_partial_sums
    )
    assert sums[7].tolist() == [1000, 499_500]


def test_training_requires_both_classes(rows):
    with pytest.raises(ValueError, match="both classes"):
        prepare_model_data(rows.filter("y = 1"), folded=False)


def test_logistic_model_matches_mllib(data):
    (model,) = fit_logistic(data, [init_logistic_model(data)])
    encoding = data.encodings[ALL_FOLDS]
    features_df = encoding.add_vectors(
        encoding.apply(data.training, ["y"], scaled=True)
    ).coalesce(1)
    estimator = LogisticRegression(
        labelCol="y", regParam=1 / data.n_training, standardization=False
    )
    expected = estimator.setTol(1e-12).setMaxIter(300).fit(features_df)
    assert model.weights == pytest.approx(
        [*expected.coefficients, expected.intercept], abs=1e-3
    )

    sql_scores = (
        model.with_score(data.held_out, encoding).select("row_idx", "score").collect()
    )
    assert_same_rows(
        sql_scores, score_rows(data, [(0, model)]).select("row_idx", "score").collect()
    )


def test_logistic_fold_models_converge_even_with_poor_initialization(data, monkeypatch):
    monkeypatch.setattr("holdfast.learning.logistic._CELLS_PER_PASS", 1000)
    training = data.training.toArrow()
    initial_models = [init_logistic_model(data, fold) for fold in data.folds]
    initial_models[0] = replace(
        initial_models[0], weights=initial_models[0].weights + 1
    )
    for model in fit_logistic(data, initial_models):
        train_folds = training.filter(column(training, "fold") != model.scope)
        design = data.encodings[model.scope].design(train_folds)
        labels = column(train_folds, "y")
        assert model.weights == pytest.approx(
            fit_reference_logistic(design.dense(), labels), abs=1e-6
        )
        probabilities = model.probability(design)
        log_loss = -np.log(np.where(labels, probabilities, 1 - probabilities)).sum()
        assert model.objective == pytest.approx(
            log_loss + (model.weights[:-1] ** 2).sum() / 2, rel=1e-9
        )


def test_feature_elimination_matches_refitting_after_each_removal(data):
    training = data.training.toArrow()
    encoding = data.encodings[ALL_FOLDS]
    matrix = encoding.design(training).dense()
    labels = column(training, "y")
    remaining, removed = encoding.feature_names, []
    while len(remaining) > 3:
        weights = fit_reference_logistic(matrix[encoding.positions(remaining)], labels)
        removed.append(remaining.pop(np.abs(weights[:-1]).round(9).argmin()))
    elimination = selection.eliminate_features(data, 3)[ALL_FOLDS]
    assert (elimination.survivors, elimination.removed) == (remaining, removed)
    assert elimination.strongest(4) == [*remaining, removed[-1]]


def enumerate_greedy_trees(candidates, labels, weights, setting):
    """Return every greedy tree that tie-breaking can produce, using an exhaustive split search in exact arithmetic.

    Each tree is a tuple of the leaf probability per row and the Gini impurity decrease per feature.
    """

    def positive_rate(node_mask):
        return Fraction(
            int(weights[node_mask] @ labels[node_mask]), int(weights[node_mask].sum())
        )

    def impurity(node_mask):
        return (
            int(weights[node_mask].sum())
            * 2
            * positive_rate(node_mask)
            * (1 - positive_rate(node_mask))
        )

    def build_subtrees(node_mask, depth):
        valid_splits = [
            (
                impurity(node_mask)
                - impurity(node_mask & left_mask)
                - impurity(node_mask & ~left_mask),
                name,
                left_mask,
            )
            for name, left_mask in (
                candidates if depth < setting.max_depth and impurity(node_mask) else ()
            )
            if min(
                np.count_nonzero(weights[node_mask & side])
                for side in (left_mask, ~left_mask)
            )
            >= setting.min_samples_leaf
        ]
        if not valid_splits:
            return [(node_mask * float(positive_rate(node_mask)), Counter())]
        best_gain = max(gain for gain, *_ in valid_splits)
        best_splits = {
            (name, (node_mask & left_mask).tobytes()): (name, left_mask)
            for gain, name, left_mask in valid_splits
            if gain == best_gain
        }
        return [
            (
                left_tree[0] + right_tree[0],
                left_tree[1] + right_tree[1] + Counter({name: float(best_gain)}),
            )
            for name, left_mask in best_splits.values()
            for left_tree, right_tree in product(
                build_subtrees(node_mask & left_mask, depth + 1),
                build_subtrees(node_mask & ~left_mask, depth + 1),
            )
        ]

    return build_subtrees(np.ones(len(labels), bool), 0)


def enumerate_splits(table, encoding):
    """Return a (feature name, left-child mask) candidate split for each distinct numeric value and each category."""
    numeric_values = {
        numeric.feature_name: impute_column(table, numeric)
        for numeric in encoding.numeric
    }
    candidates = [
        (name, values <= threshold)
        for name, values in numeric_values.items()
        for threshold in np.unique(values)
    ]
    for nominal in encoding.nominal:
        indicators = np.equal.outer(nominal.categories, impute_column(table, nominal))
        candidates += zip(nominal.feature_names, indicators, strict=True)
    return candidates


def approx_importances(gains):
    return pytest.approx(
        {name: gain / gains.total() for name, gain in gains.items()}, abs=1e-6
    )


@pytest.mark.parametrize("class_weight", [None, "balanced"])
def test_decision_tree_matches_exhaustive_split_search(data, class_weight):
    setting = ForestSetting(PLAIN_TREES, 1, 4, 20, 1.0, class_weight)
    table = data.training.toArrow()
    labels = column(table, "y")
    weights = np.array(data.class_sizes_of(ALL_FOLDS) if class_weight else [1, 1])[
        1 - labels
    ]

    (forest,) = fit_forests(data, [setting])
    scores_by_row = collect_scores(forest.with_score(data.training))
    actual_scores = [scores_by_row[row_idx] for row_idx in column(table, "row_idx")]
    actual_importances = collect_by_key(
        forest.importances().filter("importance > 0"), "feature_name", "importance"
    )
    assert any(
        actual_scores == pytest.approx(scores, abs=1e-7)
        and actual_importances == approx_importances(gains)
        for scores, gains in enumerate_greedy_trees(
            enumerate_splits(table, data.encodings[ALL_FOLDS]), labels, weights, setting
        )
    )


def test_feature_selection_importances_match_reference_gini_tree(data):
    setting = ForestSetting(PLAIN_TREES, 1, 5, 20, 1.0)
    table = data.training.toArrow()
    actual = collect_by_key(
        selection.rank_by_tree_importance(data, n_bins=1200).filter("importance > 0"),
        "feature_name",
        "importance",
    )
    trees = enumerate_greedy_trees(
        enumerate_splits(table, data.encodings[ALL_FOLDS]),
        column(table, "y"),
        np.ones(1200, int),
        setting,
    )
    assert any(actual == approx_importances(gains) for _, gains in trees)


def test_random_split_thresholds_are_uniform_over_value_range_not_ranks():
    values = np.append(np.linspace(0, 1, 99), 100)
    builder = TreeBuilder(
        Cases(np.float32([values]), []),
        np.arange(100) % 2,
        replace(EXTRA_TREES_SETTING, min_samples_leaf=1).growth,
        0,
    )
    stumps, _ = builder.grow(range(2000), np.ones(2000))
    assert np.quantile(stumps.cut[::3], [0.1, 0.5, 0.9]) == pytest.approx(
        [10, 50, 90], abs=4
    )


def test_trials_sharing_trees_match_independently_fitted_forests(data):
    trials = [
        RANDOM_FOREST_SETTING,
        replace(RANDOM_FOREST_SETTING, n_estimators=5, max_depth=3),
        replace(RANDOM_FOREST_SETTING, n_estimators=20, max_depth=6),
    ]
    actual = validate_forests(data, dict(enumerate(trials))).collect()
    for trial, forest in enumerate(fit_forests(data, trials, data.folds)):
        confusion_df = ranking.confusion(
            score_forest(data, forest), ["fold"], DEFAULT_PREDICTION_SQL
        )
        expected = collect_by_key(confusion_df, "fold", "tn_fp_fn_tp")
        assert {
            row.fold: row.tn_fp_fn_tp for row in actual if row.trial == trial
        } == expected


def test_forests_fitted_on_sample_are_validated_on_full_folds(data, monkeypatch):
    capped_data = replace(data, max_fit_rows=300)
    trials = [
        replace(RANDOM_FOREST_SETTING, n_estimators=5),
        EXTRA_TREES_SETTING,
        replace(RANDOM_FOREST_SETTING, max_depth=3),
    ]
    with monkeypatch.context() as patch:
        patch.setattr("holdfast.learning.forest.PAGE_BYTES", 8_000)
        actual = validate_forests(capped_data, dict(enumerate(trials))).collect()
    fold_sizes = collect_by_key(data.training.groupBy("fold").count(), "fold", "count")
    for trial, forest in enumerate(fit_forests(capped_data, trials, data.folds)):
        counts_by_fold = {
            row.fold: row.tn_fp_fn_tp for row in actual if row.trial == trial
        }
        assert {
            fold: sum(counts) for fold, counts in counts_by_fold.items()
        } == fold_sizes
        expected_df = ranking.confusion(
            score_forest(capped_data, forest), ["fold"], DEFAULT_PREDICTION_SQL
        )
        assert counts_by_fold == collect_by_key(expected_df, "fold", "tn_fp_fn_tp")


def test_scoring_avoids_shuffle_and_is_independent_of_page_size(data, monkeypatch):
    (forest,) = fit_forests(data, [EXTRA_TREES_SETTING], data.folds)
    scored_df = forest.with_score(data.training)
    assert "Exchange" not in scored_df._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr("holdfast.learning.forest.PAGE_BYTES", 12_000)
    assert collect_scores(forest.with_score(data.training)) == pytest.approx(
        collect_scores(scored_df), abs=1e-12
    )


def test_each_job_reads_fit_sample_in_its_own_task_without_driver_collect(
    data, monkeypatch
):
    def emit_row_ids(job, sample):
        yield pa.record_batch({"job": [job], "ids": [sample["row_idx"].to_pylist()]})

    for target, method in (
        (type(data.training), "toArrow"),
        (data.training.sparkSession.sparkContext, "broadcast"),
    ):
        monkeypatch.setattr(
            target, method, lambda *_: pytest.fail("training rows were collected")
        )
    result_df = on_fit_sample(
        replace(data), "abc", emit_row_ids, "job string, ids array<long>"
    )
    actual = result_df.selectExpr("spark_partition_id()", "job", "ids").collect()
    assert actual == [
        (partition_id, job, list(range(1200))) for partition_id, job in enumerate("abc")
    ]
    assert "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_grid_sizes_and_deterministic_sampling():
    assert (len(NetworkGrid().settings()), len(WIDE_NETWORK_GRID.settings())) == (
        36,
        96,
    )
    assert len(set(ACCURACY_FOREST_GRID.draw(EXTRA_TREES, 42))) == 18
    assert ForestGrid().draw(RANDOM_FOREST, 42) == ForestGrid().draw(RANDOM_FOREST, 42)
    assert [
        len(set(ForestGrid(n_draws=999).draw(family, 42)))
        for family in (RANDOM_FOREST, EXTRA_TREES)
    ] == [432, 288]


@pytest.mark.parametrize(
    ("setting", "wrong"),
    [
        (RANDOM_FOREST_SETTING, {"family": "boosting"}),
        (RANDOM_FOREST_SETTING, {"max_features": "log2"}),
        (RANDOM_FOREST_SETTING, {"max_depth": 0}),
        (NETWORK_SETTING, {"activation": "step"}),
        (NETWORK_SETTING, {"learning_rate": 0}),
    ],
)
def test_rejects_invalid_hyperparameters(setting, wrong):
    with pytest.raises(ValueError):
        replace(setting, **wrong)
