"""Test that each job's output files match the DataFrame it returns."""

import pytest

from holdfast.plans import evaluation, experiments, preparation
from tests.support import read_csv, read_json


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (experiments.decision_counts, ["decision_counts"]),
        (experiments.decision_deltas, ["decision_deltas"]),
        (evaluation.threshold_sweep, ["thresholds_accuracy", "thresholds_recall"]),
    ],
    ids=["counts", "deltas", "thresholds"],
)
def test_csv_outputs_match_result_columns_and_row_count(
    spark, awkward_dir, tmp_path, job, tables
):
    result_df = job(spark, awkward_dir, str(tmp_path))
    written_tables = [read_csv(tmp_path / name) for name in tables]
    assert all(table.columns.tolist() == result_df.columns for table in written_tables)
    assert sum(map(len, written_tables)) == result_df.count()


def test_comparison_sorts_by_model_and_preserves_unrelated_files(
    spark, awkward_dir, tmp_path
):
    (tmp_path / "notes.txt").write_text("kept")
    result_df = evaluation.locked_test_comparison(spark, awkward_dir, str(tmp_path))
    assert read_csv(tmp_path / "model_comparison").model.tolist() == sorted(
        row.model for row in result_df.collect()
    )
    assert (tmp_path / "notes.txt").read_text() == "kept"


@pytest.mark.parametrize(
    "job",
    [preparation.linear_design_matrix, preparation.tree_design_matrix],
    ids=lambda job: job.__name__,
)
def test_design_matrix_vectors_align_with_feature_names(
    spark, awkward_dir, tmp_path, job
):
    job(spark, awkward_dir, str(tmp_path))
    feature_names = read_json(tmp_path / "feature_names")[0]["feature_names"]
    rows = spark.read.parquet(str(tmp_path / "design_matrix")).collect()
    assert rows
    for row in rows:
        feature_values = dict(zip(feature_names, row.features.toArray(), strict=True))
        active_one_hot_features = {
            name
            for name, value in feature_values.items()
            if name.startswith("nominal__") and value
        }
        assert active_one_hot_features == {row.v1_feature, row.v3_feature} - {None}
        assert feature_values["numeric__v8"] == row.v8
