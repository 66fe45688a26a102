"""Tests for stored models, score explanations, calibration and config-driven studies."""

import json
import random

import numpy as np
import pytest
from holdfast.plans import configured, deployment, ingest_sql
from tests.support import (
    to_export_line_rows,
    collect_by_key,
    read_json,
    run_sql,
    write_input,
)


def test_feature_contributions_are_additive_and_identify_churn_drivers(
    spark, sample_dir
):
    explanations = deployment.churn_score_explanations(spark, sample_dir).toPandas()
    by_account = explanations.sort_values(
        ["contribution", "column_name"], ascending=[False, True]
    ).groupby("v4")
    assert (by_account.size() == 15).all() and (
        by_account.cumcount().sort_index() + 1 == explanations.reason_rank
    ).all()
    assert explanations.base_score.nunique() == 1
    assert np.allclose(
        by_account.contribution.sum(),
        by_account.score.first() - explanations.base_score[0],
        atol=1e-9,
    )
    assert (
        explanations.query(
            "column_name == 'v20' and predictor_value >= 4"
        ).contribution.mean()
        > 0.2
    )
    assert (
        explanations.query(
            "column_name == 'v5' and predictor_value == 1"
        ).contribution.mean()
        > 0.1
    )
    assert explanations.query("column_name == 'v3'").contribution.abs().mean() < 0.02


def test_stored_models_generalize_to_newly_delivered_records(spark, sample_dir):
    metrics = collect_by_key(
        deployment.stored_model_evaluation(spark, sample_dir), "model"
    )
    new_records = (
        run_sql(sample_dir, ingest_sql.MERGED_RECORDS)
        .to_pandas()
        .query("n_stored == 0 and y in (0, 1)")
    )
    assert {(row.n, row.n_positive) for row in metrics.values()} == {
        (len(new_records), new_records.y.sum())
    }
    assert min(row.roc_auc for row in metrics.values()) >= 0.85
    assert (
        metrics["RF_Accuracy"].accuracy >= 0.89 and metrics["ET_Recall"].recall >= 0.88
    )


def test_isotonic_calibration_matches_min_max_formula_with_linear_interpolation(
    spark, tmp_path
):
    rng = np.random.default_rng(0)
    train_scores = rng.integers(5, 36, 300) / 40
    test_scores = np.append(rng.random(50), [0, 0.5, 1])
    labels = (rng.random(300) < train_scores).astype(int)
    knots = np.unique(train_scores)

    def positive_rate(low, high):
        return labels[(train_scores >= low) & (train_scores <= high)].mean()

    fitted = [
        max(min(positive_rate(a, b) for b in knots[i:]) for a in knots[: i + 1])
        for i in range(len(knots))
    ]
    calibrated = np.interp(test_scores, knots, fitted)
    rows = [(1, "train_val", *pair) for pair in zip(labels, train_scores, strict=True)]
    rows += [*((1, "test", 1, score) for score in test_scores), (3, "test", 0, 1)]
    rows += [
        (2, "train_val", 1, 0.3),
        (2, "train_val", 0, 0.3),
        (2, "test", 0, 0.9),
        (2, "test", 7, 0.9),
    ]
    records = [
        dict(zip(("model_id", "split_set", "label", "score"), row, strict=True))
        for row in rows
    ]
    actual = collect_by_key(
        deployment.score_calibration(
            spark, write_input(tmp_path, "validation_scores", records)
        ),
        "model_id",
    )
    brier_scores = np.mean((1 - test_scores) ** 2), np.mean((1 - calibrated) ** 2)
    assert actual.keys() == {1, 2} and actual[2][1:] == pytest.approx(
        (2, 1, 0, 0.9, 0.5, 0.81, 0.25)
    )
    assert actual[1][1:] == pytest.approx(
        (300, 53, 1, test_scores.mean(), calibrated.mean(), *brier_scores)
    )


def test_study_config_supports_custom_export_schema(spark, tmp_path):
    setting = {
        "family": "rf",
        "n_estimators": 9,
        "max_depth": None,
        "min_samples_leaf": 1,
        "max_features": 1.0,
    }
    config = {
        "columns": {"account": "bigint", "bill": "double", "left_us": "int"},
        "target": "left_us",
        "dropped": ["account"],
        "missing_tokens": ["-999"],
        "thresholds": [0.4375],
        "models": {"small": {"objective": "accuracy", "setting": setting}},
        "split": {"n_folds": 2, "test_size": 0.25},
    }
    bills = [-999, *random.Random(0).sample(range(100), 79)]
    lines = [
        "BILL,ACCOUNT,LEFT_US",
        "?,1,1",
        *(f"{bill},{i},{int(bill > 60)}" for i, bill in enumerate(bills)),
    ]
    data_dir = write_input(tmp_path, "export_lines", to_export_line_rows(1, lines))
    output_dir = tmp_path / "out"
    (row,) = configured.configured_study_run(
        spark, data_dir, str(output_dir), json.loads(json.dumps(config))
    ).collect()
    assert (row.threshold, row.top_features, *row[-3:]) == (
        0.4375,
        ["numeric__bill"],
        80,
        60,
        20,
    )
    assert row.accuracy > 0.9
    assert (
        spark.read.parquet(str(output_dir / "accepted")).where("bill IS NULL").count()
        == 1
    )
    assert (
        read_json(output_dir / "final_models" / "run_report")[0]["columns"][
            "missing_tokens"
        ][-1]
        == "-999"
    )
