"""Tests for input tables, output folders and shared storage."""

import pytest

from holdfast.schema import SchemaError, column_roles
from holdfast.sources.outputs import MissingOutputError, OutputFolder
from holdfast.sources.storage import materialize, shared_folder
from holdfast.sources.tables import read_table, create_local_table
from holdfast.sources.versions import UpsertTable
from tests.support import (
    collect_by_key,
    make_input_df,
    read_csv,
    make_subscriber,
    write_input,
)


def test_schema_error_lists_missing_and_extra_columns(spark, tmp_path):
    df = (
        make_input_df(spark, "subscribers", [make_subscriber(0)])
        .withColumnRenamed("y", "churn")
        .drop("v2")
    )
    df.write.parquet(str(tmp_path / "subscribers.parquet"))
    with pytest.raises(SchemaError, match=r"missing \['v2', 'y'\], extra \['churn'\]"):
        read_table(spark, str(tmp_path), "subscribers")


def test_column_roles_skip_missing_and_non_predictor_columns():
    roles = column_roles(["v20", "v10", "v4", "v2", "v3", "y"])
    assert roles == {
        "nominal": ["v3"],
        "binary": [],
        "discrete": ["v2", "v20"],
        "continuous": [],
    }


def test_non_finite_numbers_are_read_as_null(spark, tmp_path):
    data_dir = write_input(
        tmp_path,
        "subscribers",
        [make_subscriber(0, v8=float("nan"), v11=float("-inf"))],
    )
    assert read_table(spark, data_dir, "subscribers").select(
        "v8", "v11", "v14"
    ).first() == (None, None, 1.0)


def test_outputs_round_trip(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path), "test")
    document = {
        "names": [],
        "limit": None,
        "share": 0.1 + 0.2,
        "nested": {"shape": [3, 4], "text": 'año "1"'},
    }
    output.write_document("settings", document)
    assert output.read_document("settings") == document

    output.write_reports(
        {
            "report": create_local_table(
                spark, [(' a,"b" ', [1, 2])], "name string, counts array<int>"
            )
        }
    )
    assert read_csv(tmp_path / "report").values.tolist() == [[' a,"b" ', "[1,2]"]]


def test_incomplete_output_is_treated_as_missing(spark, tmp_path):
    (tmp_path / "half_written").mkdir()
    with pytest.raises(MissingOutputError, match="half_written"):
        OutputFolder(spark, str(tmp_path), "test").require(["half_written"])


def test_default_output_and_checkpoints_use_shared_folder(spark):
    assert OutputFolder(spark, None, "test").root.startswith(shared_folder(spark))
    assert materialize(spark.range(3)).count() == 3
    assert shared_folder(spark) in spark.sparkContext.getCheckpointDir()


def test_upsert_handles_replayed_batches_and_snapshots(spark, tmp_path):
    schema = "key int, batch int"
    table = UpsertTable(
        OutputFolder(spark, str(tmp_path), "test"),
        "table",
        schema,
        ["key"],
        snapshot_every=2,
    )
    for batch_id, keys in ((0, [1, 2]), (1, [2, 3]), (1, [2, 3]), (2, [1])):
        table.upsert(
            create_local_table(spark, [(key, batch_id) for key in keys], schema),
            batch_id,
        )
    assert collect_by_key(table.read(), "key", "batch") == {1: 2, 2: 1, 3: 1}
