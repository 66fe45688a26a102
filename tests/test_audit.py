"""Tests for profiling the raw export, checked against hand-computed values and numpy."""

import numpy as np
import pandas as pd
import pytest

from holdfast.operators import correlation, profiling, records
from holdfast.plans import audit, inputs
from holdfast.schema import MEASURES, RECORD
from holdfast.sources.tables import create_local_table
from tests.support import (
    collect_by_key,
    make_input_df,
    read_csv,
    read_input,
    make_subscriber,
    write_input,
)


@pytest.fixture(scope="module")
def sample_rows(sample_dir):
    return pd.DataFrame(read_input(sample_dir, "subscribers")).replace(
        [np.inf, -np.inf], np.nan
    )[list(RECORD)]


def test_counts_duplicates_at_three_levels(spark):
    overrides = [
        {"v3": None},
        {"v3": None},
        {"v3": None},
        {},
        {"v4": 2},
        {"v10": 2},
        {"y": 0},
    ]
    df = make_input_df(
        spark,
        "subscribers",
        [make_subscriber(i, **override) for i, override in enumerate(overrides)],
    )
    assert records.count_duplicates(df).first() == (7, 2, 3, 4, 1, 3)


def test_detects_phone_conflicts(spark):
    overrides = [
        {"y": 0},
        {"y": 1},
        {"y": 1},
        {"y": 9},
        {"y": None},
        {"v2": 5},
        {"v4": 2},
        {"v4": 2},
    ]
    df = make_input_df(
        spark,
        "subscribers",
        [make_subscriber(i, **override) for i, override in enumerate(overrides)],
    )
    assert records.conflicting_phones(df).collect() == [(1, 6, 5, 3, 1, 0)]


def test_describe_preserves_precision_for_large_values(spark):
    offsets = np.random.default_rng(0).integers(0, 50, 501)
    df = create_local_table(
        spark,
        [(999_000_000_000 + int(x),) for x in offsets] + [(None,)],
        "phone bigint",
    )
    row = profiling.describe(df, ["phone"]).first()
    assert row.n == 501
    assert row.std == pytest.approx(offsets.std(ddof=1), rel=1e-12)
    assert [row.q25, row.q50, row.q75] == list(
        999_000_000_000 + np.quantile(offsets, [0.25, 0.5, 0.75])
    )


def test_distinct_counts_distinguish_consecutive_bigints(spark):
    df = create_local_table(spark, [(2**60,), (2**60 + 1,), (None,)], "phone bigint")
    row = profiling.column_counts(df, ["phone"]).first()
    assert (row.n_unique, row.missing_count) == (2, 1)


def test_percentages_round_half_to_even(spark):
    distinct_df = create_local_table(
        spark, [(0, 1), (1, 3), (2, 796)], "y int, n_copies bigint"
    )
    assert collect_by_key(
        profiling.class_balance(distinct_df, "y"), "y", "pct_raw"
    ) == {0: 0.12, 1: 0.38, 2: 99.5}


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    values = [-1.1, -1, 2, 3, 3, 3, 4, 7, 7.1]
    row = profiling.count_extreme_values(
        create_local_table(spark, zip(values), "x double"), ["x"]
    ).first()
    assert (row.q25, row.q75, row.n_negative, row.n_low, row.n_high) == (2, 4, 2, 1, 1)


def test_correlation_uses_complete_pairs_and_is_null_for_constant_column(spark):
    df = create_local_table(
        spark,
        [(1, -2, 0.1), (2, -4, 0.1), (4, -8, 0.1), (9, None, 0.1)],
        "a int, b int, c double",
    )
    correlations = collect_by_key(
        correlation.compute_correlations(df, [("a", "b"), ("a", "c")]), "column_b"
    )
    assert correlations["b"][2:] == (3, pytest.approx(-1), True)
    assert correlations["c"][2:] == (4, None, False)


def test_approx_cardinality_is_within_tolerance_and_ignores_duplicates_and_order(
    spark, sample_dir, sample_rows
):
    profile_df = audit.approx_cardinality(spark, sample_dir)
    estimates = collect_by_key(profile_df, "column_name", "approx_unique")
    exact_counts = {
        **sample_rows.nunique(),
        "record": len(sample_rows.drop_duplicates()),
    }
    assert estimates == pytest.approx(exact_counts, rel=0.05)
    assert collect_by_key(profile_df, "column_name", "n_present") == {
        **sample_rows.count(),
        "record": len(sample_rows),
    }

    subscribers_df = inputs.read_subscribers(spark, sample_dir)
    duplicated_profile_df = profiling.estimate_cardinality(
        subscribers_df.union(subscribers_df).repartition(5), RECORD
    )
    assert (
        collect_by_key(duplicated_profile_df, "column_name", "approx_unique")
        == estimates
    )


def test_approx_cardinality_is_zero_for_empty_input(spark, empty_dir):
    assert [
        row[1:] for row in audit.approx_cardinality(spark, empty_dir).collect()
    ] == [(0, 0)] * 22


def test_approx_quartiles_are_within_rank_error_bound(spark, sample_dir, sample_rows):
    profile = audit.approx_quartiles(spark, sample_dir).collect()
    assert len(profile) == 2 * len(MEASURES)
    for row in profile:
        values = sample_rows.loc[sample_rows.y == row.y, row.column_name].dropna()
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for quantile, estimate in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            assert (values == estimate).any()
            assert (values < estimate).sum() <= (quantile + 0.001) * row.n + 1
            assert (values <= estimate).sum() >= (quantile - 0.001) * row.n - 1


def test_approx_quartiles_are_null_for_all_missing_column(spark, awkward_dir):
    rows = (
        audit.approx_quartiles(spark, awkward_dir).where("column_name = 'v7'").collect()
    )
    assert [row[2:] for row in rows] == [(0, None, None, None, None, None)] * 2


def test_audit_writes_six_tables_and_logs_only_dropped_cost_columns(spark, tmp_path):
    rows = [
        make_subscriber(i, v8=x, v10=2 * x, v11=x, v13=x * x)
        for i, x in enumerate([1, 2, 3, 3])
    ]
    output_dir = tmp_path / "out"
    log = collect_by_key(
        audit.data_audit_run(
            spark, write_input(tmp_path, "subscribers", rows), str(output_dir)
        ),
        "decision",
    )
    assert log["deduplicate_before_split"].detail == "1 duplicados eliminados"
    assert log["redundancy_rule"].detail == "Variables eliminadas: ['V10']"
    assert log["dataset_shape_transition"].value == "(4, 21) -> (3, 21) -> (3, 19)"
    assert {table.name: len(read_csv(table)) for table in output_dir.iterdir()} == {
        "quality_summary": 21,
        "identifier_check": 21,
        "target_distribution": 1,
        "pair_correlations": 4,
        "redundancy_decisions": 4,
        "decision_log": 4,
    }
