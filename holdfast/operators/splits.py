"""Exact, deterministic stratified holdout and k-fold splits, and validation of saved splits.

Rows are ordered by a seeded hash of their id. Each set is a hash range with boundaries at exact ranks in each class.
Only the few boundaries are precomputed; assigning a row is then a comparison that needs no shuffle or join and does
not depend on input order or partitioning.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.config import SplitSettings
from holdfast.functions.numbers import total
from holdfast.schema import LABEL, RECORD, ROW_ID, TEST, TRAIN_VAL
from holdfast.sources.storage import materialize
from holdfast.sources.tables import create_local_table


def class_sizes(df: DataFrame) -> dict[int, int]:
    """Return the row counts for labels 0 and 1."""
    return dict(
        enumerate(
            df.selectExpr(f"count_if({LABEL} = 0)", f"count_if({LABEL} = 1)").first()
        )
    )


def holdout_sizes(sizes: Mapping[int, int], test_size: float) -> dict[int, int]:
    """Allocate test rows to classes proportionally. The total is rounded up, and rounding ties go to class 1."""
    n_rows = sum(sizes.values())
    n_test = math.ceil(n_rows * Fraction(str(test_size)))
    n_positives = (2 * n_test * sizes[1] + n_rows) // (2 * n_rows) if n_rows else 0
    return {0: n_test - n_positives, 1: n_positives}


def fold_sizes(sizes: Mapping[int, int], n_folds: int) -> dict[int, list[int]]:
    """Allocate each class's rows to folds round-robin. Fold sizes differ by at most 1, per class and in total."""
    offset, quotas = 0, {}
    for label, size in sorted(sizes.items()):
        quotas[label] = [
            size // n_folds + ((fold - offset) % n_folds < size % n_folds)
            for fold in range(n_folds)
        ]
        offset += size
    return quotas


def _assign_stratified_buckets(
    df: DataFrame, quotas: Mapping[int, Sequence[int]], salt: str
) -> Column:
    """Return an expression for each row's split index, dividing every class into the exact sizes in ``quotas``."""
    # This hash is a bijection on a single 64-bit integer, so there are no collisions.
    hash_sql = f"xxhash64('{salt}', bigint({ROW_ID}))"
    boundary_ranks = [
        (label, rank)
        for label, sizes in quotas.items()
        for rank in accumulate(sizes[:-1])
    ]
    ranks_df = create_local_table(
        df.sparkSession, set(boundary_ranks), f"{LABEL} int, rank bigint"
    )

    # Use about sqrt(n) hash buckets of about sqrt(n) rows: count them all, then sort only those containing a boundary.
    bits = max(1, sum(map(sum, quotas.values())).bit_length() // 2)
    hashed_df = df.selectExpr(
        LABEL, f"{hash_sql} AS lot", f"shiftright({hash_sql}, {64 - bits}) AS bucket"
    )
    buckets = hashed_df.groupBy(LABEL, "bucket").agg(F.count("*").alias("size"))
    boundary_buckets = (
        buckets.withColumn(
            "before",
            F.sum("size").over(Window.partitionBy(LABEL).orderBy("bucket"))
            - F.col("size"),
        )
        .join(F.broadcast(ranks_df), LABEL)
        .filter("before < rank AND rank <= before + size")
    )
    boundaries_df = (
        hashed_df.join(
            F.broadcast(boundary_buckets), [LABEL, "bucket"]
        )  # The broadcast side has one row per boundary.
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy(LABEL, "rank").orderBy("lot")),
        )
        .filter("before + place = rank")
    )
    boundaries = {
        (label, rank): value
        for label, rank, value in boundaries_df.select(LABEL, "rank", "lot").collect()
    }
    above_boundary = [
        (
            f"int({LABEL} = {label} AND {hash_sql} > {boundaries[label, rank]}L)"
            if rank
            else f"int({LABEL} = {label})"
        )
        for label, rank in boundary_ranks
    ]
    return F.expr(" + ".join(above_boundary))


def assign_holdout(
    df: DataFrame, settings: SplitSettings = SplitSettings()
) -> DataFrame:
    """Add ``split_set``. Requires unique ids and 0/1 labels. Materialize ``df`` first, as it is scanned repeatedly."""
    sizes = class_sizes(df)
    test_sizes = holdout_sizes(sizes, settings.test_size)
    quotas = {
        label: [test_sizes[label], size - test_sizes[label]]
        for label, size in sizes.items()
    }
    split_idx = _assign_stratified_buckets(df, quotas, f"hold-out {settings.seed}")
    return df.withColumn("split_set", F.when(split_idx == 0, TEST).otherwise(TRAIN_VAL))


def fold_number(
    train_df: DataFrame,
    sizes: Mapping[int, int],
    settings: SplitSettings = SplitSettings(),
) -> Column:
    """Return an expression for each training row's fold, given the counts from ``class_sizes``."""
    return _assign_stratified_buckets(
        train_df, fold_sizes(sizes, settings.n_folds), f"folds {settings.seed}"
    )


def sample(
    df: DataFrame, sizes: Mapping[int, int], n_rows: int, seed: int
) -> DataFrame:
    """Sample exactly ``n_rows`` rows, stratified by the class ``sizes``. Return all rows if there are fewer."""
    if n_rows >= sum(sizes.values()):
        return df
    n_positives = min(
        max(1, round(n_rows * sizes[1] / sum(sizes.values()))), n_rows - 1
    )
    quotas = {
        label: [count, sizes[label] - count]
        for label, count in enumerate((n_rows - n_positives, n_positives))
    }
    return df.filter(_assign_stratified_buckets(df, quotas, f"sample {seed}") == 0)


def assign_folds(
    train_df: DataFrame, settings: SplitSettings = SplitSettings()
) -> DataFrame:
    """Add ``fold``. Requires unique ids and 0/1 labels. Materialize ``train_df`` first, as it is scanned repeatedly."""
    return train_df.withColumn(
        "fold", fold_number(train_df, class_sizes(train_df), settings)
    )


def _membership_flags() -> list[Column]:
    return [
        F.expr(f"bool_or(split_set <=> '{name}') AS in_{name}")
        for name in (TRAIN_VAL, TEST)
    ]


def _join_split_membership(df: DataFrame, saved_split: DataFrame) -> DataFrame:
    membership = saved_split.groupBy(ROW_ID).agg(*_membership_flags())
    return df.join(membership, ROW_ID, "left").fillna(
        False, ["in_train_val", "in_test"]
    )


def assign_saved_split(df: DataFrame, saved_split: DataFrame) -> DataFrame:
    """Add ``split_set`` from a saved split: ``train_val``, ``test``, ``both`` or ``unlisted``."""
    split_set_sql = f"""CASE WHEN in_train_val AND in_test THEN 'both' WHEN in_train_val THEN '{TRAIN_VAL}'
                     WHEN in_test THEN '{TEST}' ELSE 'unlisted' END"""
    return _join_split_membership(df, saved_split).selectExpr(
        *df.columns, f"{split_set_sql} AS split_set"
    )


def is_assigned() -> Column:
    """Return a predicate for whether ``split_set`` is ``train_val`` or ``test``."""
    return F.expr(f"split_set IN ('{TRAIN_VAL}', '{TEST}')")


def restore_split(df: DataFrame, saved_split: DataFrame) -> DataFrame:
    """Add ``split_set`` from a saved split, keeping only rows assigned to exactly one set."""
    return assign_saved_split(df, saved_split).filter(is_assigned())


def filter_split_set(df: DataFrame, split_name: str) -> DataFrame:
    """Filter to the given set and drop the ``split_set`` column."""
    return df.filter(F.col("split_set") == split_name).drop("split_set")


def class_weights(split_df: DataFrame) -> DataFrame:
    """Compute class counts and proportions per set, and balanced class weights for the training set."""
    counts = split_df.groupBy("split_set", LABEL).agg(F.count("*").alias("n"))
    split_window = Window.partitionBy("split_set")
    n_rows = F.sum("n").over(split_window)
    n_classes = F.count("*").over(split_window)
    weight = F.when(F.col("split_set") == TRAIN_VAL, n_rows / (n_classes * F.col("n")))
    return counts.withColumns({"share": F.col("n") / n_rows, "class_weight": weight})


def find_leaked_records(df: DataFrame, saved_split: DataFrame) -> DataFrame:
    """Find records that appear in both the training and test sets of a split made before deduplication."""
    records = (
        _join_split_membership(df, saved_split)
        .groupBy(*RECORD)
        .agg(
            F.min(ROW_ID).alias("first_row_idx"),
            F.count("*").alias("n_copies"),
            F.count_if("in_train_val").alias("n_train_val"),
            F.count_if("in_test").alias("n_test"),
        )
    )
    leaked_df = records.filter("n_train_val > 0 AND n_test > 0")
    return leaked_df.select("first_row_idx", LABEL, "n_copies", "n_train_val", "n_test")


def mark_seen_in_training(split_df: DataFrame) -> DataFrame:
    """Return the test row ids of a split of raw rows, flagged as ``seen`` if the training set has a duplicate."""
    keyed_df = split_df.select(ROW_ID, "split_set", F.struct(*RECORD).alias("record"))
    # Materialize so that AQE can split test partitions skewed by a heavily duplicated record.
    train_df = materialize(
        filter_split_set(keyed_df, TRAIN_VAL)
        .select("record")
        .distinct()
        .withColumn("seen", F.lit(True))
    )
    return (
        filter_split_set(keyed_df, TEST)
        .join(train_df, "record", "left")
        .selectExpr(ROW_ID, "seen IS NOT NULL AS seen")
    )


def unpivot_checks(violations: DataFrame) -> DataFrame:
    """Unpivot a single row of violation counts into one row per check."""
    checks = violations.unpivot([], violations.columns, "check_name", "n_violations")
    return checks.withColumn("passed", F.expr("n_violations = 0"))


def check_split(df: DataFrame, saved_split: DataFrame) -> DataFrame:
    """Validate a saved split against the raw rows: overlap, coverage, invalid or duplicate entries, and leakage."""
    entries = saved_split.groupBy(ROW_ID, "split_set").agg(F.count("*").alias("times"))
    membership = entries.groupBy(ROW_ID).agg(
        *_membership_flags(),
        F.expr("sum(times - 1) AS repeats"),
        total("times", ~F.coalesce(is_assigned(), F.lit(False))).alias("misnamed"),
    )
    checks = {
        "train_test_disjoint": "count_if(in_train_val AND in_test)",
        "all_rows_listed": "count_if(known AND NOT coalesce(in_train_val OR in_test, false))",
        "no_unknown_rows": "count_if(known IS NULL)",
        "no_repeated_entries": "sum(repeats)",
        "set_names_valid": "sum(misnamed)",
        "records_disjoint": "int(known AND bool_or(in_train_val) AND bool_or(in_test))",
    }
    record_violations = (
        df.withColumn("known", F.lit(True))
        .join(membership, ROW_ID, "full")
        .groupBy(*RECORD, "known")
        .agg(*(F.expr(count_sql).alias(name) for name, count_sql in checks.items()))
    )
    return unpivot_checks(
        record_violations.agg(*(total(name).alias(name) for name in checks))
    )
