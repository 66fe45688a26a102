"""Tests for the model base table, derived features, splits, folds and encodings."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from holdfast.config import SplitSettings
from holdfast.functions.features import CANDIDATE_FEATURES, add_features
from holdfast.operators import encoding, splits
from holdfast.plans import preparation
from holdfast.schema import NOMINAL, NUMERIC
from holdfast.sources.tables import create_local_table
from tests.support import (
    collect_by_key,
    make_input_df,
    generate_learnable_subscribers,
    read_json,
    make_subscriber,
    write_input,
)


def make_labels_df(spark, n_negative, n_positive):
    return create_local_table(
        spark, enumerate([0] * n_negative + [1] * n_positive), "row_idx bigint, y int"
    )


def test_deduplicates_before_dropping_columns(spark, tmp_path):
    data_dir = write_input(
        tmp_path,
        "subscribers",
        [make_subscriber(5), make_subscriber(3), make_subscriber(8, v4=2)],
    )
    output_dir = tmp_path / "out"
    assert (
        preparation.model_base(
            spark, data_dir, str(output_dir), deduplicate=False
        ).count()
        == 3
    )
    assert set(
        collect_by_key(
            preparation.model_base(spark, data_dir, str(output_dir)), "row_idx"
        )
    ) == {3, 8}
    (summary,) = read_json(output_dir / "model_base_summary")
    assert summary == {
        "n_rows_raw": 3,
        "n_rows_model_base": 2,
        "duplicates_removed": 1,
        "dropped_columns": ["v10", "v13", "v16", "v19", "v4"],
    }


def test_derived_features_handle_nulls_and_zeros(spark):
    cases = [
        ({"v8": 5}, [8, 4, 2, 1 / 8, math.log(2), math.log(9), 1]),
        (
            {"v9": 0, "v12": 0, "v15": 0, "v18": 0, "v2": -3},
            [4, 0, None, 1 / 4, 0, math.log(5), 1],
        ),
        ({"v14": None, "v2": None, "v20": None}, [None, 4, None, 0, None, None, None]),
        ({"v15": None, "v8": -7}, [-4, None, None, 0, math.log(2), 0, 1]),
    ]
    df = make_input_df(
        spark,
        "subscribers",
        [make_subscriber(i, **overrides) for i, (overrides, _) in enumerate(cases)],
    )
    for i, row in collect_by_key(
        add_features(df, CANDIDATE_FEATURES), "row_idx"
    ).items():
        assert [row[name] for name in CANDIDATE_FEATURES] == pytest.approx(cases[i][1])
    with pytest.raises(ValueError, match="total_cost"):
        add_features(df, ["total_calls", "total_cost"])


@pytest.mark.parametrize(
    ("sizes", "test_size", "expected"),
    [
        ((80, 20), 0.2, (16, 4)),
        ((2832, 706), 0.2, (567, 141)),
        ((1200, 303), 0.2, (240, 61)),
        ((50, 50), 0.07, (3, 4)),
    ],
)
def test_holdout_sizes(sizes, test_size, expected):
    assert splits.holdout_sizes(dict(enumerate(sizes)), test_size) == dict(
        enumerate(expected)
    )


@pytest.mark.parametrize(
    "wrong", [{"test_size": 0}, {"test_size": 1}, {"n_folds": 1}, {"seed": -1}]
)
def test_rejects_invalid_split_settings(wrong):
    with pytest.raises(ValueError):
        SplitSettings(**wrong)


def test_holdout_is_exactly_stratified_shuffled_and_deterministic(spark):
    def get_holdout_ids(df, seed):
        return {
            row.row_idx
            for row in splits.filter_split_set(
                splits.assign_holdout(df, SplitSettings(seed)), "test"
            ).collect()
        }

    df = make_labels_df(spark, 1200, 303)
    holdout_ids = get_holdout_ids(df, 42)
    other_seed_ids = get_holdout_ids(df, 7)
    assert holdout_ids == get_holdout_ids(df.repartition(7), 42) != other_seed_ids
    for ids in (holdout_ids, other_seed_ids):
        assert Counter(row_idx >= 1200 for row_idx in ids) == {False: 240, True: 61}
    assert 90 < sum(row_idx < 600 for row_idx in holdout_ids) < 150


@pytest.mark.parametrize(("sizes", "n_test"), [((0, 0), 0), ((1, 0), 1), ((9, 1), 2)])
def test_holdout_handles_tiny_inputs(spark, sizes, n_test):
    assert (
        splits.filter_split_set(
            splits.assign_holdout(make_labels_df(spark, *sizes)), "test"
        ).count()
        == n_test
    )


@pytest.mark.parametrize(("sizes", "n_folds"), [((503, 128), 5), ((2, 2), 3)])
def test_folds_are_balanced_per_class_and_overall(spark, sizes, n_folds):
    assignments = splits.assign_folds(
        make_labels_df(spark, *sizes), SplitSettings(n_folds=n_folds)
    ).collect()
    for labels in ({0}, {1}, {0, 1}):
        counts = [
            sum(row.fold == fold and row.y in labels for row in assignments)
            for fold in range(n_folds)
        ]
        assert sum(counts) == sum(sizes[label] for label in labels)
        assert max(counts) - min(counts) <= 1


def test_split_job_writes_assignments_and_config(spark, tmp_path):
    rows = generate_learnable_subscribers(100) + [
        make_subscriber(100, y=9),
        make_subscriber(101, y=None),
    ]
    output_dir = tmp_path / "out"
    settings = SplitSettings(seed=3, test_size=0.25)
    split_df = preparation.stratified_split(
        spark, write_input(tmp_path, "subscribers", rows), str(output_dir), settings
    )
    assert Counter(collect_by_key(split_df, "row_idx", "split_set").values()) == {
        "train_val": 75,
        "test": 25,
    }
    (config,) = read_json(output_dir / "split_config")
    assert (
        config.items()
        >= {
            "seed": 3,
            "test_size": 0.25,
            "n_folds": 5,
            "dataset_shape": [100, 16],
        }.items()
    )


def test_excludes_rows_with_missing_or_conflicting_split_assignments(spark, tmp_path):
    assignments = [
        (0, "train_val"),
        (0, "train_val"),
        (1, "test"),
        (1, "Test"),
        (2, "train_val"),
        (2, "test"),
        (3, None),
    ]
    write_input(
        tmp_path,
        "saved_split",
        [{"row_idx": row_idx, "split_set": name} for row_idx, name in assignments],
    )
    data_dir = write_input(
        tmp_path, "subscribers", [make_subscriber(i, v4=i) for i in range(5)]
    )
    ready_df = preparation.ready_tables(spark, data_dir, str(tmp_path / "out"))
    assert collect_by_key(ready_df, "row_idx", "split_set") == {
        0: "train_val",
        1: "test",
    }
    unassigned_df = spark.read.parquet(str(tmp_path / "out" / "unplaced_rows"))
    assert collect_by_key(unassigned_df, "row_idx", "problem") == {
        2: "both",
        3: "unlisted",
        4: "unlisted",
    }
    assert list(
        collect_by_key(preparation.stratified_folds(spark, data_dir), "row_idx")
    ) == [0]


def test_encoding_imputes_scales_and_ignores_unseen_categories(spark):
    values = [(9, 1.0), (9, 2.0), (4, 3.0), (4, 10.0), (None, None)]
    train_rows = [
        make_subscriber(i, v1=v1, v8=v8, v7=None) for i, (v1, v8) in enumerate(values)
    ]
    encoder = encoding.fit_encoding(make_input_df(spark, "subscribers", train_rows))
    assert encoder.feature_names[:4] == [
        "nominal__v1_4",
        "nominal__v1_9",
        "nominal__v3_1",
        "numeric__v5",
    ]
    assert "numeric__v7" not in encoder.feature_names

    test_df = make_input_df(
        spark, "subscribers", [make_subscriber(0, v1=None, v3=2, v8=None, v2=4)]
    )
    vectors_df = encoder.add_vectors(encoder.apply(test_df, ["row_idx"], scaled=True))
    ml_attrs = [
        attr
        for group in vectors_df.schema["features"].metadata["ml_attr"]["attrs"].values()
        for attr in group
    ]
    assert {attr["idx"]: attr["name"] for attr in ml_attrs} == dict(
        enumerate(encoder.feature_names)
    )
    row = vectors_df.first()
    imputed = np.array([1, 2, 3, 10, 2.5])
    assert (row.v1_feature, row.v3_feature, row.v2, row.v7) == (
        "nominal__v1_4",
        None,
        3,
        None,
    )
    assert row.v8 == pytest.approx((2.5 - imputed.mean()) / imputed.std())
    assert row.features.toArray() == pytest.approx(
        encoder.design(test_df.toArrow()).dense()[:, 0]
    )


def test_high_cardinality_column_is_encoded_sparsely(spark):
    df = make_input_df(
        spark, "subscribers", [make_subscriber(i, v3=i) for i in range(2001)]
    )
    encoder = encoding.fit_encoding(df)
    encoded = collect_by_key(
        encoder.add_vectors(encoder.apply(df, ["row_idx"], scaled=True)), "row_idx"
    )
    assert [encoded[i].v3_feature for i in range(2001)] == [
        f"nominal__v3_{i}" for i in range(2001)
    ]
    assert encoded[2000].features.indices.tolist() == [0, 2001]


def test_each_fold_is_encoded_with_out_of_fold_statistics(spark, tmp_path):
    rows = generate_learnable_subscribers(120)
    rows[0]["v1"] = 50
    data_dir = write_input(tmp_path, "subscribers", rows)
    encoded = (
        preparation.fold_safe_encoding(spark, data_dir)
        .toPandas()
        .set_index("row_idx")
        .sort_index()
    )
    derived = (
        preparation.derived_features(spark, data_dir)
        .drop("y")
        .toPandas()
        .set_index("row_idx")
    )
    raw = pd.DataFrame(rows).set_index("row_idx").join(derived)
    assert encoded.v1_feature[0] is None
    for fold in range(5):
        validation, train = raw[encoded.fold == fold], raw[encoded.fold != fold]
        for name in NOMINAL:
            imputed = validation[name].fillna(train[name].mode().min())
            expected = [
                f"nominal__{name}_{x:.0f}" if x in set(train[name]) else None
                for x in imputed
            ]
            assert encoded.loc[validation.index, f"{name}_feature"].tolist() == expected
        for name in (*NUMERIC, *CANDIDATE_FEATURES):
            median = train[name].median()
            imputed = train[name].fillna(median)
            expected = (validation[name].fillna(median) - imputed.mean()) / imputed.std(
                ddof=0
            )
            assert encoded.loc[validation.index, name].tolist() == pytest.approx(
                expected.tolist(), abs=1e-10
            )
