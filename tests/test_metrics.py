"""Test ranking metrics, thresholds and guardrails against hand-computed and brute-force results."""

import numpy as np
import pytest

from holdfast.config import (
    STANDARD_GUARDRAILS,
    Guardrails,
    ThresholdRule,
    make_threshold_grid,
)
from holdfast.operators import drift, ranking, thresholds
from holdfast.plans import evaluation
from holdfast.sources.tables import create_local_table
from tests.support import collect_by_key, roc_auc


def make_scores_df(spark, groups):
    rows = [
        (name, int(label), float(score))
        for name, (labels, scores) in groups.items()
        for label, score in zip(labels, scores, strict=True)
    ]
    return create_local_table(spark, rows, "model string, label int, score double")


def test_auc_handles_ties_and_single_class_groups(spark):
    groups = {
        "ties": ([1, 0, 1, 1, 0, 0, 1], [0.9, 0.8, 0.8, 0.6, 0.4, 0.2, 0.1]),
        "constant": ([1, 0, 0, 0], [0.3] * 4),
        "positives": ([1, 1], [0.1, 0.2]),
        "negatives": ([0, 0], [0.1, 0.2]),
    }
    actual = collect_by_key(
        ranking.evaluate(make_scores_df(spark, groups), ["model"]), "model"
    )
    assert {name: (row.roc_auc, row.pr_auc) for name, row in actual.items()} == {
        "ties": (0.625, pytest.approx(0.7470238095)),
        "constant": (0.5, 0.25),
        "positives": (None, 1.0),
        "negatives": (None, 0.0),
    }


def test_auc_matches_brute_force(spark):
    rng = np.random.default_rng(0)
    scores = rng.random(900).round(2)
    labels = rng.random(900) < scores
    row = ranking.evaluate(
        make_scores_df(spark, {"only": (labels, scores)}), []
    ).first()
    assert row.roc_auc == pytest.approx(roc_auc(labels, scores))
    assert row.pr_auc == pytest.approx(
        np.mean([labels[scores >= score].mean() for score in scores[labels]])
    )


def test_approximate_auc_is_accurate_across_score_distributions(spark):
    rng, n_rows = np.random.default_rng(1), 30_000
    scores = rng.random(n_rows)
    labels = rng.random(n_rows) < scores**3
    groups = {
        "spread": (labels, scores),
        "bunched": (labels, 0.5 + scores * 1e-9),
        "tied": (labels, scores.round(1)),
        "rare": (scores > 0.9999, scores),
        "striped": (np.arange(n_rows) % 7 == 0, np.arange(n_rows) / n_rows),
        "tiny": ([1, 0, 1], [0.2, 0.3, 0.4]),
        "one class": ([0, 0], [0.2, 0.3]),
    }
    scores_df = make_scores_df(spark, groups)
    exact = collect_by_key(ranking.evaluate(scores_df, ["model"]), "model")
    estimates = collect_by_key(ranking.estimate_auc(scores_df, ["model"]), "model")
    for name, row in exact.items():
        expected = (row.n, row.tp + row.fn, row.roc_auc, row.pr_auc)
        assert estimates[name][1:] == pytest.approx(expected, abs=0.005), name


def test_approximate_auc_is_accurate_on_logged_scores(spark, sample_dir):
    exact = (
        evaluation.ranking_metrics(spark, sample_dir)
        .filter("split_set = 'train_val'")
        .collect()
    )
    estimates = collect_by_key(
        evaluation.approx_ranking_metrics(spark, sample_dir), "model_id"
    )
    assert len(estimates) == len(exact)
    for row in exact:
        assert estimates[row.model_id][1:] == pytest.approx(
            (row.n, row.n_positive, row.roc_auc, row.pr_auc), abs=0.005
        )


def test_threshold_is_an_inclusive_lower_bound(spark):
    boundary_scores = np.arange(1, 101) / 100
    scores_df = make_scores_df(
        spark,
        {
            "edge": (
                [1] * 100 + [0] * 100,
                [*boundary_scores, *np.nextafter(boundary_scores, 0)],
            )
        },
    )
    sweep_df = thresholds.sweep_by_rule(
        scores_df,
        "model",
        {"edge": ThresholdRule("accuracy", make_threshold_grid(1, 100))},
    )
    expected = [(step / 100, 101 - step, 100 - step) for step in range(1, 101)]
    assert sorted(sweep_df.select("threshold", "tp", "fp").collect()) == expected


def test_threshold_selection_with_ties_guardrails_and_fallback(spark):
    rules = {
        "accuracy": ThresholdRule("accuracy", make_threshold_grid(10, 90)),
        "free recall": ThresholdRule("recall", make_threshold_grid(5, 70)),
        "guarded recall": ThresholdRule(
            "recall", make_threshold_grid(5, 70), Guardrails(0.75, 1.0)
        ),
        "unreachable": ThresholdRule(
            "recall", make_threshold_grid(5, 70), Guardrails(1.1, None)
        ),
        "any list": ThresholdRule(
            "recall", [0.75, 0.333, 0.025, 0.333, 0.6], Guardrails(0.7, None)
        ),
    }
    scores_df = make_scores_df(
        spark,
        dict.fromkeys(rules, ([0, 0, 0, 1, 1, 1], [0.1, 0.2, 0.4, 0.6, 0.8, 0.9])),
    )
    sweep_df = thresholds.sweep_by_rule(scores_df, "model", rules)
    selected_df = thresholds.select_best_rows(
        sweep_df, ["model"], thresholds.within_guardrails()
    )
    assert {
        name: (row.threshold, row.n_tied, row.n_qualifying)
        for name, row in collect_by_key(selected_df, "model").items()
    } == {
        "accuracy": (0.41, 20, 81),
        "free recall": (0.05, 56, 66),
        "guarded recall": (0.21, 40, 50),
        "unreachable": (0.05, 56, 0),
        "any list": (0.333, 2, 3),
    }


def test_rejects_unknown_objective():
    with pytest.raises(ValueError, match="f1"):
        ThresholdRule("f1", make_threshold_grid(10, 90))


def test_metric_equal_to_guardrail_passes(spark):
    metrics_df = create_local_table(
        spark,
        [(0.28, 0.35), (0.27, 0.4), (0.27, 0.34)],
        "precision double, pr_auc double",
    )
    assert thresholds.check_guardrails(metrics_df, STANDARD_GUARDRAILS).select(
        "is_valid", "violations"
    ).collect() == [
        (True, []),
        (False, ["precision<0.28"]),
        (False, ["precision<0.28", "pr_auc<0.35"]),
    ]


def test_drift_matches_hand_computed_values(spark):
    baseline_df = create_local_table(spark, zip([1, 1, 3, 3, None]), "x int")
    samples = [
        ("same", 1),
        ("same", 3),
        ("above", 4),
        ("above", None),
        ("between", 2),
        ("gone", None),
    ]
    drift_df = drift.measure_drift(
        baseline_df,
        create_local_table(spark, samples, "sample string, x int"),
        "sample",
        ["x"],
    )
    assert {
        name: row[2:] for name, row in collect_by_key(drift_df, "sample").items()
    } == {
        "same": (2, 0, 0, 0),
        "above": (2, 0.5, 2, 1),
        "between": (1, 0, 0, 0.5),
        "gone": (1, 1, None, None),
    }
