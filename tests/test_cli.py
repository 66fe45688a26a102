"""Tests for the command-line interface."""

import pytest

from holdfast.cli import discover_jobs, main
from tests.support import (
    HEADER_LINE,
    to_csv_lines,
    generate_learnable_subscribers,
    read_json,
)

pytestmark = pytest.mark.usefixtures("shared_session")


@pytest.fixture
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("holdfast.cli.build_session", lambda master: spark)


@pytest.fixture
def export(tmp_path):
    rows = generate_learnable_subscribers(300)
    path = tmp_path / "export.csv"
    path.write_text("\n".join(to_csv_lines(rows + rows[:25])))
    return str(path)


def test_default_job_validates_export(spark, export, tmp_path):
    assert main(["--csv", export, "--save-result", str(tmp_path / "result")]) == 0
    assert spark.read.parquet(str(tmp_path / "result")).first()[:3] == (325, 300, 25)


def test_both_phases_run_from_csv_with_custom_settings(export, tmp_path):
    options = [
        "--seed",
        "5",
        "--test-size",
        "0.3",
        "--n-folds",
        "2",
        "--recall-drop",
        "0.5",
    ]
    options += [
        "--max-fit-rows",
        "150",
        "--min-precision",
        "0.6",
        "--recall-thresholds",
        "0.333",
        "0.025",
    ]
    grid = '{"n_estimators": [10], "n_draws": 2}'
    assert (
        main(
            [
                "all",
                "--csv",
                export,
                "--output",
                str(tmp_path / "out"),
                "--grid",
                grid,
                *options,
            ]
        )
        == 0
    )
    (report,) = read_json(tmp_path / "out" / "final_models" / "run_report")
    assert report["settings"] == {
        "seed": 5,
        "test_size": 0.3,
        "n_folds": 2,
        "max_fit_rows": 150,
    }
    assert (
        report["split"]["n_test"],
        report["models"]["ET_Recall"]["n_settings_tried"],
    ) == (90, 2)
    assert report["tolerances"]["recall_drop"] == 0.5 and report["n_fit_rows"] == 150
    recall_report = report["models"]["ET_Recall"]
    assert recall_report["threshold_rule"]["guardrails"] == {
        "min_precision": 0.6,
        "min_prauc": 0.35,
    }
    assert (
        recall_report["threshold"]
        in recall_report["threshold_rule"]["thresholds"]
        == [0.333, 0.025]
    )


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["--csv", "/no/such/export.csv"], "no CSV export found"),
        (["phase1", "--data", "/no/such/folder"], "subscribers not found"),
        (["missing_summary", "--data", ".", "--seed", "1"], "does not take"),
        (["phase2", "--data", ".", "--test-size", "2"], "test_size"),
        (["phase3", "--data", ".", "--grid", '{"depth": [3]}'], "has no ['depth']"),
    ],
)
def test_invalid_arguments_fail_with_error_message(capsys, arguments, message):
    assert main(arguments) == 1
    assert message in capsys.readouterr().err


def test_missing_target_column_error_includes_filename(capsys, tmp_path):
    (tmp_path / "unlabelled.csv").write_text(HEADER_LINE.removesuffix(",Y"))
    assert main(["--csv", str(tmp_path)]) == 1
    assert "unlabelled.csv: missing ['Y']" in capsys.readouterr().err


def test_lists_every_job_with_description(capsys):
    assert main(["--list"]) == 0
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        set(listed_jobs)
        == set(discover_jobs())
        >= {"missing_summary", "stream_alert_volume"}
    )
    assert all(description.endswith(".") for description in listed_jobs.values())
