"""Prepare model-ready tables from the raw export: the model base, derived features, splits and encodings."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.config import SplitSettings
from holdfast.functions.features import CANDIDATE_FEATURES, add_features
from holdfast.functions.numbers import row_hash_sql
from holdfast.operators import (
    accounts,
    drift,
    encoding,
    handover,
    profiling,
    records,
    splits,
)
from holdfast.plans.inputs import (
    labelled_base,
    restored_split,
    read_subscribers,
    training_rows,
)
from holdfast.schema import (
    LABEL,
    NEVER_PREDICTORS,
    NUMERIC,
    PREDICTORS,
    ROW_ID,
    TEST,
    TRAIN_VAL,
    Roles,
)
from holdfast.sources.outputs import OutputFolder
from holdfast.sources.storage import materialize
from holdfast.sources.tables import read_table

# The derived features that the last feature evaluation accepted for either objective.
STANDARD_FEATURES = (
    "international_share_minutes",
    "log1p_total_minutes",
    "minutes_per_call",
    "total_calls",
    "total_minutes",
)


def store_model_base(
    raw_df: DataFrame, output: OutputFolder, *, deduplicate: bool = True
) -> DataFrame:
    """Write ``model_base`` and ``model_base_summary``, and return the model base read back from storage."""
    records_df = records.distinct_records(raw_df) if deduplicate else raw_df
    base = output.write_table("model_base", records.select_model_columns(records_df))
    n_raw, n_base = raw_df.count(), base.count()
    summary = {
        "n_rows_raw": n_raw,
        "n_rows_model_base": n_base,
        "duplicates_removed": n_raw - n_base,
    }
    output.write_document(
        "model_base_summary", {**summary, "dropped_columns": NEVER_PREDICTORS}
    )
    return base


def describe_base(base: DataFrame) -> dict[str, Any]:
    """Return the shape of a model base and a content fingerprint that is independent of row order."""
    fingerprint_sql = f"hex(coalesce(bit_xor({row_hash_sql(base.columns)}), 0))"
    n_rows, fingerprint = base.selectExpr("count(*)", fingerprint_sql).first()
    return {
        "dataset_shape": [n_rows, len(base.columns) - 1],
        "fingerprint": fingerprint,
    }


def store_split(
    base: DataFrame, output: OutputFolder, settings: SplitSettings
) -> DataFrame:
    """Split a materialized labelled base, write ``split`` and ``split_config``, and return it with ``split_set``."""
    split = splits.assign_holdout(base, settings)
    output.write_table("split", split.select(ROW_ID, LABEL, "split_set"))
    output.write_document("split_config", {**settings.of_split, **describe_base(base)})
    return split


def store_sides(
    split: DataFrame, output: OutputFolder, suffix: str = ""
) -> dict[str, DataFrame]:
    """Write the training and test sets as separate tables, and return them read back from storage."""
    return {
        name: output.write_table(
            f"{name}{suffix}", splits.filter_split_set(split, name)
        )
        for name in (TRAIN_VAL, TEST)
    }


def model_base(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    deduplicate: bool = True,
) -> DataFrame:
    """Build and store the modelling table: remove exact duplicates, then drop the phone number and cost columns.

    Records that differ only in a dropped column are retained, as are those with a null or invalid label.
    """
    output = OutputFolder(spark, output_dir, "model-base")
    return store_model_base(
        read_subscribers(spark, data_dir), output, deduplicate=deduplicate
    )


def derived_features(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = tuple(CANDIDATE_FEATURES),
) -> DataFrame:
    """Compute the candidate usage features for every distinct record, regardless of its label."""
    base = records.distinct_records(read_subscribers(spark, data_dir))
    return add_features(base, features).select(ROW_ID, LABEL, *dict.fromkeys(features))


def requested_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feature lists in each experiment's ``feature_json`` document, and flag unsupported feature names.

    The status is ``absent`` if the document is null, ``malformed`` unless it is a JSON object with lists of strings,
    ``unsupported`` if it names an unknown feature, and ``ok`` otherwise.
    """
    return handover.parse_feature_requests(
        read_table(spark, data_dir, "experiments"), "experiment_id", "feature_json"
    )


def ready_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features: Sequence[str] = STANDARD_FEATURES,
) -> DataFrame:
    """Restore the saved split, write both sets with the accepted features, and report unassigned rows."""
    output = OutputFolder(spark, output_dir, "ready-tables")
    base = records.select_model_columns(
        records.distinct_records(read_subscribers(spark, data_dir))
    )
    split = materialize(
        splits.assign_saved_split(base, read_table(spark, data_dir, "saved_split"))
    )
    output.write_table(
        "unplaced_rows",
        split.filter(~splits.is_assigned()).selectExpr(ROW_ID, "split_set AS problem"),
    )

    columns = [ROW_ID, "split_set", *PREDICTORS, *sorted(set(features)), LABEL]
    split_dfs = store_sides(
        add_features(split, features).selectExpr(*columns), output, "_ready"
    )
    train_val_df, test_df = (
        df.withColumn("split_set", F.lit(name)) for name, df in split_dfs.items()
    )
    return train_val_df.unionByName(test_df).selectExpr(*columns)


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: SplitSettings = SplitSettings(),
) -> DataFrame:
    """Create and store an exact, deterministic, stratified hold-out split of the labelled base.

    The test set size is rounded up, and class proportions are preserved. The split depends only on the data and the
    seed.
    """
    output = OutputFolder(spark, output_dir, "split")
    store_split(materialize(labelled_base(spark, data_dir)), output, settings)
    return output.read_table("split")


def stratified_folds(
    spark: SparkSession, data_dir: str, settings: SplitSettings = SplitSettings()
) -> DataFrame:
    """Assign the training rows of the saved split to shuffled, stratified folds.

    Fold sizes differ by at most one row, within each class and in total.
    """
    return splits.assign_folds(
        materialize(training_rows(spark, data_dir).select(ROW_ID, LABEL)), settings
    )


def split_leakage_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the saved split and the model thresholds in use.

    Return one row per check with its violation count: train/test overlap, unlisted and unknown rows, duplicate entries,
    invalid set names, records duplicated across both sets, and thresholds outside [0, 1].
    """
    models_df = read_table(spark, data_dir, "churn_models")
    threshold_checks_df = models_df.selectExpr(
        "count_if(NOT coalesce(threshold BETWEEN 0 AND 1, false)) AS thresholds_valid"
    )
    split_checks_df = splits.check_split(
        read_subscribers(spark, data_dir), read_table(spark, data_dir, "saved_split")
    )
    return split_checks_df.unionByName(splits.unpivot_checks(threshold_checks_df))


def leaked_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records that are duplicated across the training and test sets of the saved split."""
    return splits.find_leaked_records(
        read_subscribers(spark, data_dir), read_table(spark, data_dir, "saved_split")
    )


def split_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the class balance of the saved training and test sets, and compute balanced training class weights."""
    return splits.class_weights(restored_split(spark, data_dir))


def split_feature_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure train/test drift for each numeric predictor to check whether the test set is representative."""
    split = materialize(restored_split(spark, data_dir).select("split_set", *NUMERIC))
    test_df = split.filter(F.col("split_set") == TEST)
    drift_df = drift.measure_drift(
        splits.filter_split_set(split, TRAIN_VAL), test_df, "split_set", NUMERIC
    )
    return drift_df.drop("split_set").withColumnRenamed("n", "n_test")


def preprocessing_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the imputation and scaling statistics of every predictor on the training rows.

    Nominal columns are imputed with the mode, breaking ties by the smallest value. Numeric columns are imputed with the
    exact median; their center and scale are the mean and the population standard deviation after imputation.
    """
    statistics_df = encoding.column_statistics(training_rows(spark, data_dir))
    return profiling.fill_missing_profile_rows(statistics_df, PREDICTORS, ["n_missing"])


def encoded_feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the encoded features of the training set in order, with their source column and row count."""
    return encoding.list_features(training_rows(spark, data_dir))


def _store_design_matrix(
    output: OutputFolder, encoder: encoding.Encoding, encoded_df: DataFrame
) -> DataFrame:
    """Write the feature names and the rows with their MLlib vectors; return the rows without the vector column."""
    output.write_document("feature_names", {"feature_names": encoder.feature_names})
    return output.write_table("design_matrix", encoder.add_vectors(encoded_df)).drop(
        "features"
    )


def linear_design_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute, one-hot encode and standardise both sets for linear and neural models, fitting on training rows only.

    The result holds the name of the active one-hot feature for each nominal column. The written ``design_matrix`` also
    holds each row as an MLlib vector, whose entries are listed in ``feature_names``.
    """
    split = materialize(restored_split(spark, data_dir))
    encoder = encoding.fit_encoding(splits.filter_split_set(split, TRAIN_VAL))
    encoded_df = encoder.apply(split, [ROW_ID, "split_set", LABEL], scaled=True)
    return _store_design_matrix(
        OutputFolder(spark, output_dir, "linear-design"), encoder, encoded_df
    )


def tree_design_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute and one-hot encode new account snapshots for tree models, using statistics from the labelled base.

    No scaling is applied, and unseen categories are encoded as all zeros. Vectors are written as in
    ``linear_design_matrix``.
    """
    encoder = encoding.fit_encoding(labelled_base(spark, data_dir))
    updates_df = accounts.distinct_updates(
        read_table(spark, data_dir, "account_updates")
    )
    n_imputed_sql = " + ".join(f"int({name} IS NULL)" for name in PREDICTORS)
    encoded_df = encoder.apply(
        updates_df, ["update_id", f"{n_imputed_sql} AS n_imputed"], scaled=False
    )
    encoded_df = encoded_df.select(*encoded_df.drop("n_imputed").columns, "n_imputed")
    return _store_design_matrix(
        OutputFolder(spark, output_dir, "tree-design"), encoder, encoded_df
    )


def fold_safe_encoding(
    spark: SparkSession, data_dir: str, settings: SplitSettings = SplitSettings()
) -> DataFrame:
    """Encode every row, including derived features, with statistics fitted on the other folds only."""
    features_df = add_features(
        splits.assign_folds(materialize(labelled_base(spark, data_dir)), settings),
        CANDIDATE_FEATURES,
    )
    encoders = encoding.fit_encodings(
        features_df, Roles().with_numeric(CANDIDATE_FEATURES), range(settings.n_folds)
    )
    return encoding.encode_by_fold(features_df, encoders, [ROW_ID, LABEL, "fold"])
