"""Column names and roles for the subscriber export, and schemas for the input tables."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

ROW_ID = "row_idx"
LABEL = "y"
PHONE = "v4"

# Usage has four categories: day, evening, night and international.
MINUTES = ("v8", "v11", "v14", "v17")
CALLS = ("v9", "v12", "v15", "v18")
COSTS = ("v10", "v13", "v16", "v19")

NOMINAL = ("v1", "v3")  # state, area code
BINARY = ("v5", "v6")  # international plan, voice-mail plan
DISCRETE = (
    "v2",
    "v7",
    *CALLS,
    "v20",
)  # account length, voice messages, calls, service calls
CONTINUOUS = MINUTES
NUMERIC = BINARY + DISCRETE + CONTINUOUS

ATTRIBUTES = tuple(f"v{number}" for number in range(1, 21))
RECORD = (*ATTRIBUTES, LABEL)
NEVER_PREDICTORS = tuple(sorted((PHONE, *COSTS)))
PREDICTORS = tuple(name for name in ATTRIBUTES if name not in NEVER_PREDICTORS)
MEASURES = tuple(name for name in ATTRIBUTES if name in DISCRETE + MINUTES + COSTS)

ATTRIBUTE_TYPES = {
    name: "double" if name in MINUTES + COSTS else "bigint" if name == PHONE else "int"
    for name in ATTRIBUTES
}
RECORD_TYPES = {**ATTRIBUTE_TYPES, LABEL: "int"}

TRAIN_VAL = "train_val"
TEST = "test"
OBJECTIVES = ("accuracy", "recall")

SHEET_MEANS = ("acc", "recall", "precision", "prauc")
SHEET_METRICS = (
    *(
        f"{metric}_{variant}_mean"
        for metric in SHEET_MEANS
        for variant in ("base", "ext")
    ),
    "primary_std_base",
    "primary_std_ext",
)

# Timestamps are UTC and stored without a time zone, so results do not depend on the session time zone.
TABLES: Mapping[str, Mapping[str, str]] = {
    "subscribers": {ROW_ID: "bigint", **RECORD_TYPES},
    "export_lines": {"file_id": "bigint", "line_no": "int", "line": "string"},
    "saved_split": {ROW_ID: "bigint", "split_set": "string"},
    "account_updates": {
        "update_id": "bigint",
        "updated_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        **ATTRIBUTE_TYPES,
    },
    "churn_models": {
        "model_id": "bigint",
        "model_name": "string",
        "objective": "string",
        "threshold": "double",
        "min_precision": "double",
        "min_prauc": "double",
        "rerun_of": "bigint",
    },
    "validation_scores": {
        "sample_id": "bigint",
        "model_id": "bigint",
        "split_set": "string",
        "fold": "int",
        "label": "int",
        "score": "double",
    },
    "live_scores": {
        "prediction_id": "bigint",
        "case_id": "bigint",
        "model_id": "bigint",
        "phone": "bigint",
        "state_code": "int",
        "score": "double",
        "scored_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
    },
    "churn_outcomes": {
        "outcome_id": "bigint",
        "case_id": "bigint",
        "churned": "int",
        "observed_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
    },
    "experiments": {
        "experiment_id": "bigint",
        "started_at": "timestamp_ntz",
        "feature_json": "string",
    },
    "candidate_sheets": {
        "experiment_id": "bigint",
        "candidate": "string",
        "objective": "string",
        **dict.fromkeys(SHEET_METRICS, "double"),
    },
    "search_trials": {
        "trial_id": "bigint",
        "experiment_id": "bigint",
        "objective": "string",
        "family": "string",
        "params": "array<struct<name: string, setting: string>>",
        "fold_scores": "array<double>",
        "oof_precision": "double",
    },
}


@dataclass(frozen=True)
class Roles:
    """Predictor columns by role: nominal (integer codes that are one-hot encoded) and numeric."""

    nominal: Sequence[str] = NOMINAL
    numeric: Sequence[str] = NUMERIC

    @property
    def predictors(self) -> list[str]:
        return [*self.nominal, *self.numeric]

    def with_numeric(self, columns: Iterable[str]) -> "Roles":
        return Roles(self.nominal, (*self.numeric, *columns))


class SchemaError(ValueError):
    """Raised when an input does not have the columns that a job expects."""


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a name-to-type mapping to a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


def column_roles(columns: Iterable[str]) -> dict[str, list[str]]:
    """Group the predictors in ``columns`` by role, which determines how they are encoded."""
    roles = {
        "nominal": NOMINAL,
        "binary": BINARY,
        "discrete": DISCRETE,
        "continuous": CONTINUOUS,
    }
    present = set(columns)
    return {
        role: [name for name in names if name in present]
        for role, names in roles.items()
    }


def check_columns(
    source: str,
    actual: Iterable[str],
    expected: Iterable[str],
    *,
    allow_extra: bool = False,
) -> None:
    """Validate column names, raising a ``SchemaError`` that lists all missing and unexpected columns."""
    actual, expected = set(actual), set(expected)
    missing = sorted(expected - actual)
    extra = [] if allow_extra else sorted(actual - expected)
    if missing or extra:
        raise SchemaError(
            f"{source} has the wrong columns: missing {missing}, extra {extra}"
        )
