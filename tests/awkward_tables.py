"""Input tables sampled from small pools of edge-case values. All data, including the malformed text, is synthetic.

Most tables are skewed, with one hot key holding about a third of the rows.
"""

import random
from datetime import datetime, timedelta
from math import inf, nan
from typing import Any

from holdfast.schema import ATTRIBUTE_TYPES, RECORD, SHEET_METRICS
from tests.support import HEADER_LINE, to_export_line_rows, make_csv_line

Rows = list[dict[str, Any]]

# Both sides of a week and month boundary, and a time in the US daylight saving gap.
BOUNDARY_TIMESTAMPS = [
    datetime(2025, 8, 31, 23, 59, 59, 999999),
    datetime(2025, 9, 1),
    datetime(2025, 3, 9, 2, 30),
]
ONE_MICROSECOND = timedelta(microseconds=1)


def _with_duplicates(rng: random.Random, rows: Rows) -> Rows:
    return rows + rng.sample(rows, len(rows) // 8)


def _skewed_choice(rng: random.Random, hot_value: Any, other_values: Any) -> Any:
    return hot_value if rng.random() < 1 / 3 else rng.choice(other_values)


def _generate_attributes(rng: random.Random) -> dict[str, Any]:
    values_by_type = {
        "int": [None, -3, 0, 0, 1, 1, 2, 7, 2_000_000_000],
        "double": [None, nan, inf, -inf, 0.0, -0.0, -1.5, 0.1, 0.1, 7.25, 180.0, 1e6],
        "bigint": [None, 5, 5, 5, 6, 7, 8, 999_000_000_001],
    }
    return {
        name: rng.choice(values_by_type[data_type])
        for name, data_type in ATTRIBUTE_TYPES.items()
    }


def _generate_subscribers(rng: random.Random) -> Rows:
    labels = [0, 0, 0, 1, 1, 9, -1, None]
    records = [
        {
            **_generate_attributes(rng),
            "v6": 1,
            "v7": None,
            "v16": 0.1,
            "y": rng.choice(labels),
        }
        for _ in range(70)
    ]
    for record in records[:30]:
        record.update(
            v8=rng.uniform(0, 300), v11=2.0, v14=3.0, v17=rng.choice([0.0, 4.0])
        )
    for name, values in (("y", labels), ("v4", [11, 12]), ("v13", [0.5, None])):
        records += [
            {**record, name: rng.choice(values)} for record in rng.sample(records, 15)
        ]
    rows = records + [_skewed_choice(rng, records[0], records) for _ in range(200)]
    rng.shuffle(rows)
    return [{"row_idx": 2 * i - 10, **row} for i, row in enumerate(rows)]


def _generate_saved_split(rng: random.Random) -> Rows:
    valid_rows = [
        (row_idx, rng.choice(["train_val", "train_val", "test"]))
        for row_idx in range(-10, 560, 2)
    ]
    noisy_rows = [
        (
            _skewed_choice(rng, 4, range(700)),
            rng.choice(["train_val", "test", "Test", "test ", None]),
        )
        for _ in range(90)
    ]
    return [
        {"row_idx": row_idx, "split_set": name}
        for row_idx, name in valid_rows + noisy_rows
    ]


def _generate_export_lines(rng: random.Random) -> Rows:
    fields = [
        "",
        "NA",
        "N/A",
        "null",
        "na",
        " 7 ",
        '"8"',
        '" 9 "',
        '"1,5"',
        "310.0",
        "2.5",
        "-0",
        "-0.0",
        "+4",
        "1e2",
    ]
    fields += [
        "1e-2",
        "1e999",
        "5.",
        ".5",
        ".",
        "1d",
        "0x10",
        "Infinity",
        "٣",
        "2147483648",
        "99999999999999999999",
    ]

    def generate_body() -> list[str]:
        lines = [
            make_csv_line(**{rng.choice(RECORD): rng.choice(fields)}) for _ in range(60)
        ]
        return [
            *lines,
            "",
            "   ",
            "1,2,3",
            ",,",
            make_csv_line() + ",",
            HEADER_LINE,
            "error: " + "x" * 5000,
        ]

    reversed_quoted_header = ",".join(
        f'"{name}"' for name in reversed(HEADER_LINE.split(","))
    )
    files = [
        [HEADER_LINE, *generate_body(), *generate_body()],
        [f"{line}\r" for line in ["\ufeff" + HEADER_LINE, *generate_body()]],
        [reversed_quoted_header, *generate_body()],
        [HEADER_LINE],
        [HEADER_LINE.lower(), make_csv_line(), ""],
        [HEADER_LINE + ",V2,,é,é", make_csv_line()],
        [HEADER_LINE.replace(",", ";"), make_csv_line()],
        [" ", make_csv_line()],
    ]
    headerless_rows = [{"file_id": 99, "line_no": 2, "line": make_csv_line()}]
    return [
        row
        for file_id, lines in enumerate(files)
        for row in to_export_line_rows(file_id, lines)
    ] + headerless_rows


def _generate_account_updates(rng: random.Random) -> Rows:
    rows = []
    for update_id in range(80):
        updated_at = rng.choice(BOUNDARY_TIMESTAMPS)
        delay = rng.choice(
            [
                -ONE_MICROSECOND,
                timedelta(hours=24),
                timedelta(hours=24) + ONE_MICROSECOND,
            ]
        )
        rows.append(
            {
                "update_id": update_id,
                "updated_at": updated_at,
                "received_at": updated_at + delay,
                **_generate_attributes(rng),
            }
        )
    for row in rows[::7]:
        row["v1"] = 77
    return _with_duplicates(rng, rows)


def _generate_churn_models() -> Rows:
    columns = (
        "model_id",
        "objective",
        "threshold",
        "min_precision",
        "min_prauc",
        "rerun_of",
    )
    models = [
        (1, "accuracy", 0.45, 0.99, 0.99, None),
        (2, "recall", 0.14, 0.55, 0.35, 1),
        (3, "recall", 0.29, nan, None, 3),
        (4, "recall", 1.5, 0.28, 0.999, 9),
        (5, "f1", 0.5, None, None, None),
        (6, "accuracy", 0.0, None, None, None),
        (7, "recall", 0.58, 0.28, inf, None),
        (8, "accuracy", 0.5, None, None, 42),
    ]
    return [
        {
            **dict(zip(columns, model, strict=True)),
            "model_name": f"model {model[0] % 3}",
        }
        for model in models
    ]


def _generate_score(rng: random.Random) -> float | None:
    # In floating point, 0.29, 0.57 and 0.58 times 100 fall just below an integer.
    boundary_scores = [
        0.0,
        -0.0,
        0.05,
        0.14,
        0.29,
        0.45,
        0.5,
        0.57,
        0.58,
        0.5799999999999998,
        0.9,
        1.0,
    ]
    return rng.choice(
        [
            *boundary_scores,
            *boundary_scores,
            rng.random(),
            rng.random(),
            None,
            nan,
            -0.1,
            1.1,
        ]
    )


def _generate_validation_scores(rng: random.Random) -> Rows:
    rows = []
    for _ in range(700):
        model_id = _skewed_choice(rng, 2, [1, 3, 4, 5, 6, 7, 9])
        score = _generate_score(rng)
        label = rng.choice([int((score or 0) > 0.4)] * 5 + [0, 1, 2, None])
        rows.append(
            {
                "sample_id": rng.randrange(60),
                "model_id": model_id,
                "split_set": rng.choice(
                    ["train_val"] * 4 + ["test"] * 2 + ["TEST", None]
                ),
                "fold": rng.choice([0, 1, 2, None]) if model_id != 5 else 0,
                "label": {6: 1, 7: 0}.get(model_id, label),
                "score": 0.5 if model_id == 4 else score,
            }
        )
    return _with_duplicates(rng, rows)


def _generate_live_scores(rng: random.Random) -> Rows:
    rows = [
        {
            "prediction_id": prediction_id,
            "case_id": _skewed_choice(rng, 0, range(50)),
            "model_id": rng.choice([1, 1, 1, 2, 2, 3, 5, 9]),
            "state_code": rng.choice([1, 2, None]),
            "score": _generate_score(rng),
            "scored_at": rng.choice(BOUNDARY_TIMESTAMPS),
            "received_at": BOUNDARY_TIMESTAMPS[1],
        }
        for prediction_id in range(330)
    ]
    return _with_duplicates(rng, rows)


def _generate_churn_outcomes(rng: random.Random) -> Rows:
    lags = [
        -ONE_MICROSECOND,
        timedelta(0),
        timedelta(days=1) - ONE_MICROSECOND,
        timedelta(days=60),
        timedelta(days=60) + ONE_MICROSECOND,
    ]
    rows = [
        {
            "outcome_id": outcome_id,
            "case_id": _skewed_choice(rng, 0, range(55)),
            "churned": rng.choice([0, 0, 1, 1, 9, None]),
            "observed_at": rng.choice(BOUNDARY_TIMESTAMPS) + rng.choice(lags),
            "received_at": BOUNDARY_TIMESTAMPS[1],
        }
        for outcome_id in range(150)
    ]
    return _with_duplicates(rng, rows)


def _generate_experiments() -> Rows:
    json_documents = [
        None,
        "",
        "{}",
        "[]",
        "null",
        '{"accuracy": ["total_calls", "total_calls"], "recall": ["log1p_v2"], "remark": {"recall": 1}}',
        '{"accuracy": null, "recall": ["total\\u005fminutes", "Total_Calls", "größe", ""]}',
        '{"accuracy": "total_calls"}',
        '{"accuracy": [1]}',
        '{"accuracy": [null]}',
        '{"accuracy": [["total_calls"]]}',
        '{"recall": {}}',
        '{"Accuracy": ["total_calls"]}',
        '{"accuracy": ["total_calls"]',
        '{"accuracy": []} trailing',
        '{"accuracy": []}, "more": {}',
        '[{"accuracy": []}]',
        "{'accuracy': []}",
    ]
    return [
        {"experiment_id": i, "started_at": BOUNDARY_TIMESTAMPS[0], "feature_json": text}
        for i, text in enumerate(json_documents)
    ]


def _generate_candidate_sheets(rng: random.Random) -> Rows:
    def generate_metric(name: str) -> float | None:
        typical_values = (
            [0.0, 0.01, 0.01, 0.012, 0.013] if "std" in name else [0.48, 0.5, 0.5, 0.52]
        )
        return (
            rng.choice([None, nan, inf])
            if rng.random() < 0.02
            else rng.choice(typical_values)
        )

    rows = [
        {
            "experiment_id": _skewed_choice(rng, 1, [2, 3, 4, 99]),
            "candidate": rng.choice(
                ["total_calls", "log1p_v2", "total_minutes", "Zeta", "ñ", 'a,"b"', None]
            ),
            "objective": rng.choice(["accuracy", "recall"] * 4 + ["Recall", None]),
            **{name: generate_metric(name) for name in SHEET_METRICS},
        }
        for _ in range(400)
    ]
    null_metric_rows = [
        {"experiment_id": 5, "candidate": "total_calls", "objective": "recall"}
    ]
    return _with_duplicates(rng, rows) + null_metric_rows


def _generate_search_trials(rng: random.Random) -> Rows:
    param_entries = [
        None,
        {"name": None, "setting": "1"},
        {"name": "depth", "setting": None},
    ]
    param_entries += [
        {"name": name, "setting": setting}
        for name in ("depth", "trees")
        for setting in ("10", "20")
    ]
    invalid_scores = [
        None,
        [],
        [0.9] * 4,
        [0.9] * 6,
        [0.9] * 4 + [None],
        [0.9] * 4 + [nan],
        [0.9] * 4 + [inf],
    ]

    def generate_fold_scores() -> list[float] | None:
        valid_scores = rng.sample(
            [0.1, 0.2, 0.3, 0.7, rng.choice([0.8, 0.800001, 0.9])], 5
        )
        return rng.choice(invalid_scores) if rng.random() < 0.2 else valid_scores

    return [
        {
            "trial_id": trial_id,
            "experiment_id": _skewed_choice(rng, 1, range(30)),
            "objective": rng.choice(["accuracy", "recall", "recall", "f1"]),
            "family": rng.choice(["mlp", "rf", "et"] * 3 + ["RF"]),
            "params": rng.choice(
                [
                    None,
                    [],
                    rng.choices(param_entries, k=3),
                    rng.choices(param_entries, k=3),
                ]
            ),
            "fold_scores": generate_fold_scores(),
            "oof_precision": rng.choice([None, nan, 0.27, 0.28, 0.5]),
        }
        for trial_id in range(500)
    ]


def generate_edge_case_tables(seed: int = 7) -> dict[str, Rows]:
    rng = random.Random(seed)
    return {
        "subscribers": _generate_subscribers(rng),
        "saved_split": _generate_saved_split(rng),
        "export_lines": _generate_export_lines(rng),
        "account_updates": _generate_account_updates(rng),
        "churn_models": _generate_churn_models(),
        "validation_scores": _generate_validation_scores(rng),
        "live_scores": _generate_live_scores(rng),
        "churn_outcomes": _generate_churn_outcomes(rng),
        "experiments": _generate_experiments(),
        "candidate_sheets": _generate_candidate_sheets(rng),
        "search_trials": _generate_search_trials(rng),
    }
