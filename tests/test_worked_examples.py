"""Test jobs on a small synthetic telecom dataset, with expected results computed by hand independently of the SQL."""

import math
from datetime import date, datetime, timedelta

import pytest

from holdfast.plans import (
    audit,
    evaluation,
    experiments,
    ingest,
    monitoring,
    preparation,
)
from holdfast.schema import SHEET_METRICS
from holdfast.streaming import feeds, predictions
from tests.support import (
    HEADER_LINE,
    to_export_line_rows,
    assert_same_rows,
    make_csv_line,
    make_subscriber,
    write_input,
)

MONDAY = datetime(2025, 3, 3)
MARCH = date(2025, 3, 1)


def make_rows(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=False)) for row in rows]


def timestamp_at_day(days: float) -> datetime:
    return MONDAY + timedelta(days=days)


def make_sheet_row(candidate: str, objective: str, **metrics: float | None) -> dict:
    key_fields = {"experiment_id": 1, "candidate": candidate, "objective": objective}
    return key_fields | dict.fromkeys(SHEET_METRICS, 0.5) | metrics


TABLES = {
    "export_lines": [
        *to_export_line_rows(
            1,
            [
                HEADER_LINE,
                make_csv_line(v1="7"),
                make_csv_line(v1="7.0"),
                "",
                make_csv_line(v2="NA", v3="x"),
                "," * 21,
            ],
        ),
        *to_export_line_rows(2, ["V1", "1", "2"]),
    ],
    # Rows 0, 1 and 2 are duplicates of the same churned subscriber.
    "subscribers": [
        *(make_subscriber(row_idx, v1=9) for row_idx in range(3)),
        *(
            make_subscriber(row_idx, v4=row_idx, v1=state, y=0)
            for row_idx, state in ((3, 10), (4, None), (5, 10), (6, 9))
        ),
    ],
    "saved_split": make_rows(
        "row_idx split_set",
        *((row_idx, "train_val") for row_idx in (0, 3, 3, 4, 5, 99)),
        *((1, "test"), (6, "test"), (99, "test"), (2, "Test")),
    ),
    "experiments": make_rows(
        "experiment_id feature_json",
        (
            1,
            '{"accuracy": ["total_minutes", "log1p_v2"], "recall": ["log1p_v2"], "note": 3}',
        ),
        (2, '{"recall": ["Total_calls", "total_calls"]}'),
        (3, '{"accuracy": "total_calls"}'),
        (4, None),
    ),
    "candidate_sheets": [
        make_sheet_row("total_minutes", "accuracy", acc_ext_mean=0.75),
        make_sheet_row(
            "total_calls", "accuracy", acc_ext_mean=0.75, recall_ext_mean=0.25
        ),
        make_sheet_row("total_calls", "accuracy"),
        make_sheet_row(
            "total_minutes", "recall", recall_ext_mean=0.625, prauc_ext_mean=math.nan
        ),
    ],
    "search_trials": make_rows(
        "trial_id experiment_id objective family params fold_scores",
        (1, 1, "recall", "et", [{"name": "depth", "setting": "10"}], [0.5] * 5),
        (
            2,
            1,
            "recall",
            "et",
            [{"name": "depth", "setting": None}],
            [0.6, 0.8, 0.7, 0.7, 0.7],
        ),
        (3, 2, "recall", "et", [{"name": "depth", "setting": "10"}] * 2, [0.3] * 5),
        (4, 2, "recall", "et", [{"name": "depth", "setting": "20"}], [0.9] * 4),
    ),
    "churn_models": make_rows(
        "model_id model_name objective threshold min_precision min_prauc rerun_of",
        (1, "main", "accuracy", 0.5),
        (2, "support", "recall", 0.2, 0.6, None, 1),
    ),
    "validation_scores": [
        {
            "model_id": model_id,
            "sample_id": sample_id,
            "split_set": split_set,
            "label": label,
            "score": scores[model_id - 1],
        }
        for sample_id, (split_set, label, *scores) in enumerate(
            [
                *(
                    ("train_val", 0, 0.2, 0.1),
                    ("train_val", 0, 0.4, 0.4),
                    ("train_val", 1, 0.6, 0.3),
                ),
                *(
                    ("train_val", 1, 0.6, 0.6),
                    ("test", 1, 0.9, 0.9),
                    ("test", 0, 0.41, 0.11),
                    ("test", 1, 0.4, 0.11),
                ),
                ("test", 0, 0.1, 0.1),
            ]
        )
        for model_id in (1, 2)
    ],
    # Cases 1 and 2 churn, case 3 is retained, and case 4 has no valid outcome.
    "live_scores": make_rows(
        "prediction_id case_id model_id score scored_at state_code",
        *[(1, 1, 1, 0.5, timestamp_at_day(0), 7)] * 2,
        *(
            (2, 2, 1, 0.25, timestamp_at_day(0), 7),
            (3, 3, 1, 0.375, timestamp_at_day(1), 7),
        ),
        *(
            (4, 4, 1, 0.125, timestamp_at_day(7), 7),
            (5, 4, 1, 1.5, timestamp_at_day(0), 7),
        ),
        *(
            (6, 1, 2, 0.25, timestamp_at_day(0), None),
            (7, 2, 2, 0.75, timestamp_at_day(0), None),
            (8, 3, 2, 0.25, timestamp_at_day(1), 7),
        ),
    ),
    "churn_outcomes": make_rows(
        "outcome_id case_id churned observed_at",
        *(
            (1, 1, 1, timestamp_at_day(60)),
            (2, 2, 0, timestamp_at_day(5.9)),
            (3, 2, 1, timestamp_at_day(60.1)),
            (4, 3, 0, timestamp_at_day(0.5)),
            (5, 4, 9, timestamp_at_day(9)),
        ),
    ),
    "account_updates": make_rows(
        "update_id v4 updated_at received_at v8",
        *(
            (1, 100, timestamp_at_day(0), timestamp_at_day(1), 10.0),
            (3, 100, timestamp_at_day(0), timestamp_at_day(1.5), math.inf),
            (2, 200, timestamp_at_day(0), timestamp_at_day(0), 20.0),
        ),
        *(
            (2, 200, timestamp_at_day(0), timestamp_at_day(0), 20.0),
            (4, 200, timestamp_at_day(-1), timestamp_at_day(2), 30.0),
            (5, None, timestamp_at_day(0), timestamp_at_day(0), 40.0),
        ),
    ),
}

# Maps each job to (filter condition, selected columns, expected rows).
EXAMPLES = {
    ingest.export_type_profile: (
        "column_name IN ('v1', 'v2', 'v3', 'y')",
        "*",
        [(1, "v1", 0, 2, 1, 0, "float64"), (1, "v2", 1, 2, 0, 0, "float64")]
        + [(1, "v3", 0, 2, 0, 1, "text"), (1, "y", 0, 3, 0, 0, "int64")],
    ),
    ingest.delivery_reconciliation: (
        "true",
        "*",
        [(1, 5, 1, 2, 0, 1, 1, 1), (2, 2, 0, 0, 2, 0, 0, 0)],
    ),
    audit.churn_rate_by_category: (
        "column_name = 'v1'",
        "*",
        [
            ("v1", 9, 2, 1, 0.5, 2.5),
            ("v1", 10, 2, 0, 0.0, 0.0),
            ("v1", None, 1, 0, 0.0, 0.0),
        ],
    ),
    preparation.requested_features: (
        "true",
        "*",
        [
            (1, "ok", ["log1p_v2", "total_minutes"], []),
            (2, "unsupported", ["total_calls"], ["Total_calls"]),
        ]
        + [(3, "malformed", [], []), (4, "absent", [], [])],
    ),
    preparation.split_leakage_checks: (
        "true",
        "check_name n_violations",
        [
            ("train_test_disjoint", 1),
            ("all_rows_listed", 1),
            ("no_unknown_rows", 1),
            ("no_repeated_entries", 1),
        ]
        + [("set_names_valid", 1), ("records_disjoint", 1), ("thresholds_valid", 0)],
    ),
    preparation.leaked_records: ("true", "*", [(0, 1, 3, 1, 1)]),
    preparation.split_class_weights: (
        "true",
        "*",
        [
            ("train_val", 0, 3, 0.75, 2 / 3),
            ("train_val", 1, 1, 0.25, 2.0),
            ("test", 0, 1, 1.0, None),
        ],
    ),
    preparation.encoded_feature_names: (
        "feature_index < 4",
        "*",
        [("nominal__v1_9", 0, "v1", 9, 1), ("nominal__v1_10", 1, "v1", 10, 3)]
        + [("nominal__v3_1", 2, "v3", 1, 4), ("numeric__v5", 3, "v5", None, 4)],
    ),
    experiments.sheet_completeness: (
        "experiment_id = 1 AND candidate LIKE 'total%'",
        "candidate objective n_rows n_filled status",
        [
            ("total_minutes", "accuracy", 1, 10, "complete"),
            ("total_minutes", "recall", 1, 9, "partial"),
        ]
        + [
            ("total_calls", "accuracy", 2, 10, "complete"),
            ("total_calls", "recall", 0, 0, "absent"),
        ],
    ),
    experiments.decision_counts: (
        "true",
        "*",
        [
            (1, "accuracy", "aceptar", 1),
            (1, "accuracy", "rechazar", 2),
            (1, "recall", "pendiente", 1),
        ],
    ),
    experiments.decision_deltas: (
        "true",
        "decision delta_acc delta_recall delta_precision delta_prauc",
        [("aceptar", 0.25, 0.0, 0.0, 0.0), ("rechazar", 0.25, -0.25, 0.0, 0.0)]
        + [("rechazar", 0.0, 0.0, 0.0, 0.0), ("pendiente", 0.0, 0.125, 0.0, None)],
    ),
    experiments.settings_tried_and_chosen: (
        "true",
        "setting n_trials n_chosen mean_cv best_cv",
        [("10", 2, 1, 0.4, 0.5), (None, 1, 1, 0.7, 0.7)],
    ),
    evaluation.precision_recall_curve: (
        "model_id = 1",
        "*",
        [
            (1, 0.6, 2, 0, 1.0, 1.0, 0.0),
            (1, 0.4, 2, 1, 2 / 3, 1.0, 0.5),
            (1, 0.2, 2, 2, 0.5, 1.0, 1.0),
        ],
    ),
    # Lowest qualifying thresholds: 0.41 for main (all four train_val rows correct), 0.11 for support (min_precision met).
    evaluation.locked_test_comparison: (
        "true",
        "*",
        [(1, "main", 0.41, 0.5, 0.5, 0.5, 0.5, 0.75, 5 / 6, [1, 1, 1, 1])]
        + [(2, "support", 0.11, 0.75, 1.0, 2 / 3, 0.8, 0.875, 5 / 6, [1, 1, 0, 2])],
    ),
    evaluation.rerun_comparison: ("true", "*", [(2, 1, 8, 0, 0, 4, 0.3, False)]),
    monitoring.support_model_coverage: (
        "true",
        "*",
        [
            (MARCH, "main", 1, 1, 1, 1.0, 0.5),
            (MARCH, "support", 2, 2, 1, 0.5, 0.5),
            (MARCH, "none", 1, 0, 0, 0.0, 0.0),
        ],
    ),
    monitoring.blended_model_ranking: (
        "true",
        "*",
        [("main", 3, 0.5, 5 / 6), ("support", 3, 0.75, 5 / 6), ("blend", 3, 1.0, 1.0)],
    ),
    monitoring.state_performance: (
        "true",
        "*",
        [
            (1, 7, 3, 2 / 3, 0.5, 1.0, 2 / 3, 0.5, 5 / 6),
            (2, None, 2, 1.0, 1.0, 1.0, 1.0, None, 1.0),
        ]
        + [(2, 7, 1, 0.0, 0.0, 0.0, 0.0, None, 0.0)],
    ),
    monitoring.threshold_recalibration: (
        "true",
        "*",
        [(1, MARCH, 3, 0.1, 2 / 3, 2 / 3, 2 / 3), (2, MARCH, 3, 0.05, 1.0, 1.0, 2 / 3)],
    ),
    feeds.stream_account_upsert: (
        "true",
        "v4 update_id v8",
        [(100, 3, None), (200, 2, 20.0)],
    ),
    feeds.stream_quality_monitor: (
        "column_name = 'v8'",
        "*",
        [
            (date(2025, 3, 3), "v8", 4, 1, 1, 0.25),
            (date(2025, 3, 2), "v8", 1, 1, 0, 0.0),
        ],
    ),
    predictions.stream_outcome_join: (
        "true",
        "prediction_id outcome_id churned lag_days",
        [(1, 1, 1, 60), (6, 1, 1, 60), (2, 2, 0, 5), (7, 2, 0, 5)],
    ),
    predictions.stream_performance_monitor: (
        "model_id = 1",
        "*",
        [(1, date(2025, 3, 3), 3, 1, 0, 1, 1, 2 / 3, 0.5, 1.0)]
        + [(1, date(2025, 3, 10), 1, 0, 0, 0, 0, None, None, None)],
    ),
    predictions.stream_alert_volume: (
        "model_id = 1 AND window_start IN ('2025-02-24', '2025-02-25', '2025-03-03', '2025-03-04')",
        "window_start n_predictions n_flagged mean_score",
        [
            (date(2025, 2, 25), 2, 1, 0.375),
            (date(2025, 3, 3), 3, 1, 0.375),
            (date(2025, 3, 4), 2, 0, 0.25),
        ],
    ),
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("worked")
    for table, rows in TABLES.items():
        write_input(input_dir, table, rows)
    return str(input_dir)


@pytest.mark.parametrize("job", EXAMPLES, ids=lambda job: job.__name__)
def test_job_returns_expected_rows(spark, data_dir, job):
    condition, columns, expected = EXAMPLES[job]
    assert_same_rows(
        job(spark, data_dir).filter(condition).select(*columns.split()).collect(),
        expected,
    )
