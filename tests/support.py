"""Helpers for building small input tables and comparing results."""

import json
import math
import random
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.schema import CALLS, COSTS, MINUTES, RECORD, TABLES, to_ddl
from holdfast.sources.tables import create_local_table

HEADER_LINE = ",".join(RECORD).upper()


def make_subscriber(row_idx: int, **overrides: Any) -> dict[str, Any]:
    """Build a subscriber row; unspecified values default to 1."""
    return {"row_idx": row_idx, **dict.fromkeys(RECORD, 1), **overrides}


def make_csv_line(**fields: str) -> str:
    """Build a CSV export line; unspecified fields default to 1."""
    return ",".join(fields.get(name, "1") for name in RECORD)


def generate_learnable_subscribers(n_rows: int, seed: int = 0) -> list[dict[str, Any]]:
    """Generate synthetic subscribers who tend to churn with many service calls, high day minutes or an international plan."""
    rng, rows = random.Random(seed), []
    for row_idx in range(n_rows):
        row = make_subscriber(
            row_idx,
            v1=rng.randrange(6),
            v2=rng.randrange(200),
            v3=rng.choice([310, 520]),
            v4=row_idx,
        )
        row.update(
            v5=int(rng.random() < 0.15),
            v6=rng.randrange(2),
            v7=rng.randrange(30),
            v20=rng.randrange(6),
        )
        for minutes, calls, cost in zip(MINUTES, CALLS, COSTS, strict=True):
            row[minutes], row[calls] = round(rng.gauss(180, 50), 1), rng.randrange(
                50, 150
            )
            row[cost] = round(row[minutes] * 0.17, 2)
        at_risk = row["v20"] >= 5 or row["v8"] > 250 or row["v5"] == 1
        row["y"] = int(rng.random() < (0.75 if at_risk else 0.05))
        row.update({name: None for name in ("v3", "v14", "v15") if rng.random() < 0.03})
        rows.append(row)
    return rows


def to_csv_lines(rows: Iterable[Mapping[str, Any]]) -> list[str]:
    """Serialize subscriber rows as CSV export lines, including the header."""
    return [
        HEADER_LINE,
        *(
            ",".join("NA" if row[name] is None else str(row[name]) for name in RECORD)
            for row in rows
        ),
    ]


def to_export_line_rows(file_id: int, lines: Iterable[str]) -> list[dict[str, Any]]:
    return [
        {"file_id": file_id, "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, start=1)
    ]


def make_input_df(
    spark: SparkSession, table: str, rows: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Create a DataFrame with an input table's schema; omitted columns are null."""
    return create_local_table(
        spark,
        [[row.get(name) for name in TABLES[table]] for row in rows],
        to_ddl(TABLES[table]),
    )


def write_input(
    data_dir: Path, table: str, rows: Iterable[Mapping[str, Any]], part: int = 0
) -> str:
    """Write a Parquet part file to an input table; omitted columns are null. Requires an active SparkSession."""
    schema = to_arrow_schema(StructType.fromDDL(to_ddl(TABLES[table])))
    (data_dir / f"{table}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema),
        data_dir / f"{table}.parquet" / f"part-{part}.parquet",
    )
    return str(data_dir)


def read_input(data_dir: str, table: str) -> list[dict[str, Any]]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def read_csv(path: Path) -> pd.DataFrame:
    parts = [pd.read_csv(part) for part in sorted(path.glob("*.csv"))]
    return pd.concat([part for part in parts if len(part)] or parts, ignore_index=True)


def read_json(path: Path) -> list[dict[str, Any]]:
    return [
        json.loads(line)
        for part in sorted(path.glob("*.json"))
        for line in part.read_text().splitlines()
    ]


def collect_by_key(
    df: DataFrame, key_col: str, value_col: str | None = None
) -> dict[Any, Any]:
    """Collect rows, or one column's values, into a dict keyed by a column that must be unique."""
    rows = df.collect()
    by_key = {
        row[key_col]: row if value_col is None else row[value_col] for row in rows
    }
    assert len(by_key) == len(rows), f"{key_col} is not unique"
    return by_key


def roc_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    labels = np.asarray(labels, bool)
    scores = np.asarray(scores)
    return (np.sign(np.subtract.outer(scores[labels], scores[~labels])).mean() + 1) / 2


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in the data directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def _sort_key(row: Sequence[Any]) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return (
        non_floats,
        [value is None for value in row],
        [round(value, 7) for value in row if isinstance(value, float)],
    )


def _values_match(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: Iterable[Sequence[Any]], expected: Iterable[Sequence[Any]]
) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a tolerance."""
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for row, expected_row in zip(actual, expected, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"got {row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result_df: DataFrame, data_dir: str, query: str) -> None:
    expected = run_sql(data_dir, query)
    assert result_df.columns == expected.column_names
    assert_same_rows(
        result_df.collect(), (row.values() for row in expected.to_pylist())
    )
