"""Tests for the feature acceptance and model adoption rules, using hand-computed cases."""

import pytest

from holdfast.config import Tolerances
from holdfast.operators import sheets, trials
from holdfast.plans import experiments
from holdfast.schema import SHEET_METRICS
from tests.support import (
    collect_by_key,
    make_input_df,
    read_csv,
    read_json,
    write_input,
)


def make_sheet_row(experiment_id, objective, **overrides):
    """Build a candidate sheet row whose metrics equal the baseline unless overridden."""
    defaults = dict.fromkeys(SHEET_METRICS, 0.5)
    return {
        "experiment_id": experiment_id,
        "candidate": "total_calls",
        "objective": objective,
        **defaults,
        **overrides,
    }


def test_evaluate_candidates_returns_decision_and_reason(spark):
    accepted = (sheets.ACCEPT, sheets.ALL_TESTS_PASSED)
    all_failed = (
        sheets.REJECT,
        "; ".join([sheets.NO_IMPROVEMENT, sheets.GUARDRAILS_VIOLATED, sheets.UNSTABLE]),
    )
    cases = [
        (
            "accuracy",
            {"acc_ext_mean": 0.51, "recall_ext_mean": 0.49, "precision_ext_mean": 0.1},
            accepted,
        ),
        (
            "recall",
            {"recall_ext_mean": 0.51, "acc_ext_mean": 0.1, "primary_std_ext": 0.6},
            accepted,
        ),
        ("accuracy", {}, (sheets.REJECT, sheets.NO_IMPROVEMENT)),
        (
            "accuracy",
            {"acc_ext_mean": 0.51, "recall_ext_mean": 0.48},
            (sheets.REJECT, sheets.GUARDRAILS_VIOLATED),
        ),
        (
            "accuracy",
            {"acc_ext_mean": 0.51, "primary_std_ext": 0.61},
            (sheets.REJECT, sheets.UNSTABLE),
        ),
        (
            "recall",
            {"prauc_ext_mean": 0.4, "primary_std_base": 0.0, "primary_std_ext": 0.0},
            all_failed,
        ),
        ("f1", {}, (sheets.PENDING, sheets.UNKNOWN_OBJECTIVE)),
        ("f1", {"acc_base_mean": None}, (sheets.PENDING, sheets.METRICS_MISSING)),
        (None, {}, (sheets.PENDING, sheets.METRICS_MISSING)),
    ]
    rows = [
        make_sheet_row(i, objective, **overrides)
        for i, (objective, overrides, _) in enumerate(cases)
    ]
    decisions_df = sheets.evaluate_candidates(
        make_input_df(spark, "candidate_sheets", rows)
    ).orderBy("experiment_id")
    assert decisions_df.select("decision", "reason").collect() == [
        expected for *_, expected in cases
    ]


def test_applies_custom_tolerances_and_writes_results(spark, tmp_path):
    tradeoff_row = make_sheet_row(
        1, "accuracy", acc_ext_mean=0.6, recall_ext_mean=0.45, primary_std_ext=0.7
    )
    data_dir = write_input(
        tmp_path,
        "candidate_sheets",
        [tradeoff_row, {"experiment_id": 2, "objective": "recall"}],
    )
    output_dir = tmp_path / "out"
    relaxed_tolerances = Tolerances(recall_drop=0.1, std_increase=0.5)
    experiments.sheet_decision_run(spark, data_dir, str(output_dir), relaxed_tolerances)
    assert read_csv(output_dir / "decisions").decision.tolist() == [
        sheets.ACCEPT,
        sheets.PENDING,
    ]
    assert read_csv(output_dir / "blank_sheets").experiment_id.tolist() == [2]

    experiments.accepted_features(spark, data_dir, str(output_dir), relaxed_tolerances)
    assert sorted(
        read_json(output_dir / "accepted_features_by_experiment"),
        key=lambda row: row["experiment_id"],
    ) == [
        {"experiment_id": 1, "accuracy": ["total_calls"], "recall": []},
        {"experiment_id": 2, "accuracy": [], "recall": []},
    ]


def test_model_adoption_selects_expected_family(spark):
    cases = [
        ("accuracy", {"mlp": (0.8, 0.5), "rf": (0.8, 0.5)}, "mlp"),
        ("accuracy", {"mlp": (0.8, 0.5), "rf": (0.9, 0.1), "et": (0.9, 0.9)}, "rf"),
        ("recall", {"mlp": (0.8, 0.5), "rf": (0.8, 0.28)}, "rf"),
        ("recall", {"mlp": (0.8, 0.5), "rf": (0.9, 0.27)}, "mlp"),
        ("recall", {"mlp": (0.8, 0.5), "rf": (0.9, None)}, "mlp"),
        ("recall", {"rf": (0.9, 0.3), "et": (0.899999, 0.4)}, "et"),
        ("recall", {"rf": (0.9, 0.3), "et": (0.8999, 0.4)}, "rf"),
        ("recall", {"mlp": (0.1, None)}, "mlp"),
    ]
    rows = [
        dict(
            experiment_id=i,
            objective=objective,
            family=family,
            fold_scores=[mean] * 5,
            oof_precision=precision,
        )
        for i, (objective, candidates, _) in enumerate(cases)
        for family, (mean, precision) in candidates.items()
    ]
    trials_df = make_input_df(
        spark, "search_trials", [{"trial_id": i, **row} for i, row in enumerate(rows)]
    )
    chosen_ids = collect_by_key(
        trials.decide_model_adoption(trials.complete_trials(trials_df)),
        "experiment_id",
        "chosen_trial_id",
    )
    assert [rows[chosen_ids[i]]["family"] for i in range(len(cases))] == [
        expected for *_, expected in cases
    ]


def test_fold_score_order_does_not_affect_tie_breaking(spark):
    scores = {1: [0.3, 0.2, 0.1, 0.7, 0.7], 2: [0.1, 0.2, 0.3, 0.7, 0.7], 3: [0.9] * 4}
    rows = [
        {
            "trial_id": trial_id,
            "experiment_id": 1,
            "objective": "recall",
            "fold_scores": s,
        }
        for trial_id, s in scores.items()
    ]
    leaderboard = collect_by_key(
        trials.leaderboard(
            trials.complete_trials(make_input_df(spark, "search_trials", rows))
        ),
        "trial_id",
    )
    assert {trial_id: row.overall_rank for trial_id, row in leaderboard.items()} == {
        1: 1,
        2: 2,
    }
    assert leaderboard[1].cv_std == leaderboard[2].cv_std == pytest.approx(0.064**0.5)
