"""Candidate usage features derived from the export columns."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.schema import CALLS, MINUTES

_TOTAL_MINUTES_SQL = f"({' + '.join(MINUTES)})"
_TOTAL_CALLS_SQL = f"({' + '.join(f'bigint({name})' for name in CALLS)})"


class CandidateFeature(NamedTuple):
    sql: str
    purpose: str


def _log1p_sql(expression: str) -> str:
    return f"log1p(IF({expression} < 0, 0, {expression}))"


CANDIDATE_FEATURES = {
    "total_minutes": CandidateFeature(
        _TOTAL_MINUTES_SQL, "How much the line is used, at any time of day."
    ),
    "total_calls": CandidateFeature(
        _TOTAL_CALLS_SQL, "How often the line is used, at any time of day."
    ),
    "minutes_per_call": CandidateFeature(
        f"IF({_TOTAL_CALLS_SQL} > 0, {_TOTAL_MINUTES_SQL} / {_TOTAL_CALLS_SQL}, NULL)",
        "The length of an average call.",
    ),
    "international_share_minutes": CandidateFeature(
        f"IF({_TOTAL_MINUTES_SQL} > 0, v17 / {_TOTAL_MINUTES_SQL}, 0)",
        "How much of the use goes abroad.",
    ),
    "log1p_v2": CandidateFeature(
        _log1p_sql("v2"), "Account length, with the long tail pulled in."
    ),
    "log1p_total_minutes": CandidateFeature(
        _log1p_sql(_TOTAL_MINUTES_SQL), "Total use, with the long tail pulled in."
    ),
    "customer_service_intensity": CandidateFeature(
        "v20", "Calls to customer service, a sign of discontent."
    ),
}


def add_features(df: DataFrame, feature_names: Iterable[str]) -> DataFrame:
    """Add one derived column per distinct feature name. Features are computed before missing values are imputed."""
    feature_names = list(feature_names)
    unknown_names = sorted(set(feature_names) - set(CANDIDATE_FEATURES))
    if unknown_names:
        raise ValueError(
            f"unknown derived features {unknown_names}; the known ones are {list(CANDIDATE_FEATURES)}"
        )
    return df.withColumns(
        {name: F.expr(CANDIDATE_FEATURES[name].sql) for name in feature_names}
    )
