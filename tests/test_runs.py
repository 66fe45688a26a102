"""Tests for hyperparameter searches and end-to-end runs, using synthetic subscribers and small grids."""

import json
import shutil
from dataclasses import replace
from datetime import datetime
from statistics import fmean

import numpy as np
import pytest

from holdfast.config import SplitSettings
from holdfast.learning.grids import ForestGrid, NetworkGrid
from holdfast.learning.settings import BoostingSetting, SvmSetting
from holdfast.operators import sheets
from holdfast.plans import (
    exploration,
    feature_evaluation,
    final_models,
    preparation,
    searches,
)
from holdfast.plans.models import batch_churn_scoring
from holdfast.plans.study import ProtocolError
from holdfast.schema import SHEET_MEANS
from tests.support import (
    to_csv_lines,
    to_export_line_rows,
    collect_by_key,
    generate_learnable_subscribers,
    read_csv,
    read_json,
    make_subscriber,
    write_input,
)

ROWS = generate_learnable_subscribers(1000)
DUPLICATE_POSITIVES = [
    {**row, "row_idx": 1000 + row["row_idx"]} for row in ROWS if row["y"]
]
UNLABELLED = [
    make_subscriber(5000, y=9, v8=float("nan")),
    make_subscriber(5001, y=None, v1=None, v2=-4),
]
N_TEST_POSITIVE = int(len(DUPLICATE_POSITIVES) / 5 + 0.5)

FORESTS = ForestGrid(
    n_estimators=(15, 30),
    max_depth=(None, 6),
    min_samples_leaf=(4,),
    max_features=(0.6,),
    n_draws=3,
)
NETWORKS = NetworkGrid(
    hidden_layers=((8,), (8, 4)),
    activation=("tanh",),
    alpha=(1e-3,),
    learning_rate=(1e-5, 0.03),
)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("customers")
    assignments = [
        {"row_idx": i, "split_set": "train_val" if i % 4 else "test"}
        for i in range(len(ROWS))
    ]
    write_input(input_dir, "saved_split", assignments)
    write_input(
        input_dir,
        "export_lines",
        to_export_line_rows(1, to_csv_lines(ROWS))
        + to_export_line_rows(2, [*to_csv_lines(DUPLICATE_POSITIVES), "not a record"]),
    )
    timestamps = {
        "updated_at": datetime(2025, 6, 1),
        "received_at": datetime(2025, 6, 1),
    }
    write_input(
        input_dir,
        "account_updates",
        [{**row, **timestamps, "update_id": row["row_idx"]} for row in ROWS],
    )
    return write_input(
        input_dir, "subscribers", ROWS + DUPLICATE_POSITIVES + UNLABELLED
    )


@pytest.fixture(scope="module")
def evaluated(spark, data_dir, tmp_path_factory):
    """Run the feature evaluation and return its output directory and decision rows."""
    output_dir = tmp_path_factory.mktemp("study")
    return (
        output_dir,
        feature_evaluation.feature_evaluation_run(
            spark, data_dir, str(output_dir)
        ).collect(),
    )


def assert_test_metrics_consistent(row):
    tn, fp, fn, tp = row.tn_fp_fn_tp
    assert (
        (tn + fp + fn + tp, fn + tp)
        == (row.n_test, row.n_test_positive)
        == (200, N_TEST_POSITIVE)
    )
    assert (row.accuracy, row.recall, row.precision) == pytest.approx(
        ((tn + tp) / 200, tp / (tp + fn), tp / (tp + fp))
    )


def best_threshold(threshold_metrics, metric):
    return threshold_metrics.sort_values(
        [metric, "threshold"], ascending=[False, True]
    ).threshold.iloc[0]


def test_feature_evaluation(spark, evaluated):
    output_dir, decisions = evaluated
    assert len({(row.candidate, row.objective) for row in decisions}) == 14
    assert (
        len(
            {
                (row.acc_base_mean, row.prauc_base_mean, row.n_train_val)
                for row in decisions
            }
        )
        == 1
    )
    assert decisions[0].n_train_val == 800 and decisions[0].prauc_base_mean > 0.55
    for row in decisions:
        if row.candidate == "customer_service_intensity":
            assert all(
                abs(row[f"{name}_ext_mean"] - row[f"{name}_base_mean"]) < 0.01
                for name in SHEET_MEANS
            )

    (saved_features,) = read_json(output_dir / "accepted_features")
    for objective in ("accuracy", "recall"):
        accepted = [
            row.candidate
            for row in decisions
            if (row.objective, row.decision) == (objective, sheets.ACCEPT)
        ]
        assert saved_features[objective] == sorted(accepted)
    base_df, ready_df = (
        spark.read.parquet(str(output_dir / name)) for name in ("test", "test_ready")
    )
    assert (
        set(ready_df.columns) - set(base_df.columns)
        == {*saved_features["accuracy"], *saved_features["recall"]}
        != set()
    )


def test_holdout_rows_do_not_leak_into_feature_evaluation(spark, evaluated, tmp_path):
    output_dir, decisions = evaluated
    test_ids = set(
        collect_by_key(spark.read.parquet(str(output_dir / "test")), "row_idx")
    )
    modified_rows = [
        {**row, "v1": 99, "v8": 1e6} if row["row_idx"] in test_ids else row
        for row in ROWS
    ]
    rerun_df = feature_evaluation.feature_evaluation_run(
        spark, write_input(tmp_path, "subscribers", modified_rows)
    )
    assert sorted(rerun_df.collect()) == sorted(decisions)


def test_final_models_reuse_split_and_features_and_tune_thresholds_out_of_fold(
    spark, data_dir, evaluated, tmp_path
):
    output_dir, decisions = evaluated
    other_settings = SplitSettings(seed=1, test_size=0.5, n_folds=3)
    models = collect_by_key(
        final_models.final_models_run(
            spark, data_dir, str(output_dir), other_settings, FORESTS
        ),
        "model",
    )
    for row in models.values():
        assert_test_metrics_consistent(row)
        assert row.roc_auc > 0.8

    models_dir = output_dir / "final_models"
    accuracy_sweep, recall_sweep = (
        read_csv(models_dir / name / "thresholds")
        for name in ("RF_Accuracy", "ET_Recall")
    )
    assert (
        len(accuracy_sweep),
        len(recall_sweep),
        sum(json.loads(recall_sweep.tn_fp_fn_tp[0])),
    ) == (81, 66, 800)
    assert models["RF_Accuracy"].threshold == best_threshold(accuracy_sweep, "accuracy")
    assert models["ET_Recall"].threshold == best_threshold(
        recall_sweep[recall_sweep.precision >= 0.28], "recall"
    )

    (report,) = read_json(models_dir / "run_report")
    assert report["settings"] == {
        "seed": 1,
        "test_size": 0.2,
        "n_folds": 3,
        "max_fit_rows": 250_000,
    }
    assert report["accepted_features"] == sorted(
        {row.candidate for row in decisions if row.decision == sheets.ACCEPT}
    )
    assert all(report["checks"].values())

    shutil.copytree(
        f"{data_dir}/account_updates.parquet", tmp_path / "account_updates.parquet"
    )
    accounts = batch_churn_scoring(
        spark, str(tmp_path), study_dir=str(output_dir)
    ).toPandas()
    flagged_by_main = accounts.main_score >= models["RF_Accuracy"].threshold
    flagged_by_support = accounts.support_score >= models["ET_Recall"].threshold
    assert len(accounts) == len(ROWS)
    assert (
        accounts.tier
        == np.select([flagged_by_main, flagged_by_support], ["main", "support"], "none")
    ).all()


def test_rejects_split_from_different_dataset_before_writing_output(
    spark, data_dir, tmp_path
):
    output_dir = str(tmp_path / "out")
    preparation.stratified_split(
        spark, write_input(tmp_path, "subscribers", ROWS[:-1]), output_dir
    )
    files_before = sorted(tmp_path.rglob("*"))
    with pytest.raises(ProtocolError, match="other data"):
        final_models.final_models_run(spark, data_dir, output_dir, grid=FORESTS)
    assert sorted(tmp_path.rglob("*")) == files_before


def test_rejects_features_selected_on_different_split(
    spark, data_dir, evaluated, tmp_path
):
    output_dir = str(shutil.copytree(evaluated[0], tmp_path / "out"))
    preparation.stratified_split(spark, data_dir, output_dir, SplitSettings(seed=9))
    with pytest.raises(ProtocolError, match="another split"):
        final_models.final_models_run(spark, data_dir, output_dir, grid=FORESTS)


def test_run_resumed_between_phases_matches_uninterrupted_run(
    spark, data_dir, tmp_path, monkeypatch
):
    def run_pipeline(subdir):
        return final_models.end_to_end_run(
            spark, data_dir, str(tmp_path / subdir), grid=FORESTS
        ).first()

    def interrupt(*_):
        raise InterruptedError

    uninterrupted = run_pipeline("unbroken")
    assert uninterrupted[:8] == (
        42,
        0.2,
        5,
        len(ROWS + DUPLICATE_POSITIVES),
        len(ROWS),
        len(DUPLICATE_POSITIVES),
        800,
        200,
    )
    assert all(uninterrupted[-4:])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(final_models, "fit_final_models", interrupt)
        run_pipeline("stopped")
    monkeypatch.setattr(final_models, "evaluate_features", interrupt)
    assert run_pipeline("stopped") == uninterrupted


@pytest.mark.parametrize(
    ("job", "folder", "n_features"),
    [
        (exploration.elimination_network_run, "elimination_network", 5),
        (exploration.tree_network_run, "tree_network", 8),
    ],
    ids=["elimination", "tree"],
)
def test_network_baselines(spark, data_dir, tmp_path, job, folder, n_features):
    (row,) = job(spark, data_dir, str(tmp_path), grid=NETWORKS).collect()
    assert_test_metrics_consistent(row)
    assert len(set(row.features)) == n_features and row.roc_auc > 0.7
    assert (
        read_csv(tmp_path / folder / row.model / "features").feature_name.tolist()
        == row.features
    )
    (settings,) = read_json(tmp_path / folder / "best_settings")
    assert settings[row.model]["best_params"] == json.loads(row.best_params)


def test_exploration_selects_one_model_per_objective_by_cross_validation(
    spark, data_dir
):
    grids = {
        "baseline_grid": NETWORKS,
        "wide_grid": NETWORKS,
        "accuracy_grid": FORESTS,
        "recall_grid": FORESTS,
    }
    models = exploration.model_exploration_run(
        spark, data_dir, feature_counts=(3, 8), **grids
    ).collect()
    selected = {row.objective: row for row in models if row.adopted}
    assert (len(models), sum(row.adopted for row in models), len(selected)) == (8, 2, 2)
    for objective, best_model in selected.items():
        assert best_model.cv_score == max(
            row.cv_score for row in models if row.objective == objective
        )


def test_network_grid_flags_one_best_trial_per_objective(spark, data_dir):
    trials = searches.network_grid_search(spark, data_dir, grid=NETWORKS).collect()
    assert len({row[:4] for row in trials}) == 4 and {row.n_rows for row in trials} == {
        750
    }
    for objective in ("accuracy", "recall"):
        (best_trial,) = (row for row in trials if row[f"best_for_{objective}"])
        assert best_trial[f"{objective}_mean"] == max(
            row[f"{objective}_mean"] for row in trials
        )
    assert max(trials, key=lambda row: row.roc_auc_mean).learning_rate == 0.03


def test_wide_search_produces_nested_feature_sets(spark, data_dir):
    small_model, large_model = sorted(
        searches.wide_accuracy_search(
            spark, data_dir, grid=NETWORKS, feature_counts=(6, 1)
        ).collect()
    )
    assert (small_model.rfe_n_features, large_model.rfe_n_features) == (1, 6)
    assert set(small_model.features) < set(large_model.features)
    assert large_model.cv_accuracy_best > small_model.cv_accuracy_best and (
        small_model.chosen,
        large_model.chosen,
    ) == (False, True)


def test_random_search_lists_every_trial(spark, data_dir, tmp_path):
    trials = searches.ensemble_random_search(
        spark, data_dir, str(tmp_path), grid=replace(FORESTS, n_draws=4)
    ).collect()
    for family in ("rf", "et"):
        family_trials = sorted(row for row in trials if row.family == family)
        assert [row.trial for row in family_trials] == [1, 2, 3, 4] and len(
            {row[2:7] for row in family_trials}
        ) == 4
        assert [row.cv_mean for row in family_trials] == pytest.approx(
            [fmean(row.fold_scores) for row in family_trials]
        )
        assert [row for row in family_trials if row.is_best] == [
            max(family_trials, key=lambda row: row.cv_mean)
        ]
    assert len(read_csv(tmp_path / "ET_Recall" / "features")) == 8


@pytest.mark.parametrize(
    ("job", "objective", "names"),
    [
        (searches.accuracy_family_search, "accuracy", {"RF", "ET"}),
        (searches.recall_family_search, "recall", {"RF_Recall", "ET_Recall"}),
    ],
    ids=["accuracy", "recall"],
)
def test_family_search_selects_by_cross_validation(
    spark, data_dir, job, objective, names
):
    rejected, selected = sorted(
        job(spark, data_dir, grid=FORESTS).collect(), key=lambda row: row.chosen
    )
    assert {rejected.model, selected.model} == names and (
        rejected.chosen,
        selected.chosen,
    ) == (False, True)
    assert selected[f"cv_{objective}_best"] >= rejected[f"cv_{objective}_best"]
    assert selected[f"test_{objective}"] > 0.8 and selected.n_test == 250


def test_benchmark_selects_among_three_families_by_cross_validation(
    spark, data_dir, tmp_path
):
    grids = [BoostingSetting(1, 1, 0.3), BoostingSetting(3, 3, 0.3)], [
        SvmSetting(0.01, 8)
    ]
    result_df = exploration.boosting_svm_benchmark(
        spark, data_dir, str(tmp_path), SplitSettings(n_folds=2), *grids
    )
    models = collect_by_key(result_df, "model")
    assert models.keys() == {"RF_Accuracy", "GB_Accuracy", "SVM_Accuracy"}
    for row in models.values():
        assert_test_metrics_consistent(row)
        assert (
            row.cv_score == pytest.approx(fmean(row.fold_scores)) and row.roc_auc > 0.75
        )
    assert [row.cv_score for row in models.values() if row.chosen] == [
        max(row.cv_score for row in models.values())
    ]
    assert json.loads(models["GB_Accuracy"].best_params)["max_depth"] == 3
    assert len(read_csv(tmp_path / "benchmark" / "GB_Accuracy" / "trials")) == 2
