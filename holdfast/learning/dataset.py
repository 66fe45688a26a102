"""Experiment datasets, partitioned and materialized for repeated scans."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.config import SplitSettings
from holdfast.functions.features import add_features
from holdfast.operators import splits
from holdfast.operators.encoding import ALL_FOLDS, Encoding, fit_encodings
from holdfast.schema import LABEL, ROW_ID, TEST, TRAIN_VAL, Roles
from holdfast.sources.outputs import OutputFolder
from holdfast.sources.storage import materialize

# Minimum partition count and approximate maximum rows per partition for the training data.
MIN_PARTITIONS = 8
ROWS_PER_PARTITION = 250_000


@dataclass(frozen=True)
class ModelData:
    """Training data with fold assignments, held-out data for scoring, and a fitted encoding for each scope.

    Held-out rows have ``fold`` set to ``ALL_FOLDS``. Every model is fitted on the training rows where ``fold != scope``
    and scores the rows where ``fold == scope``, so it never scores a row it was trained on.
    """

    training: DataFrame
    held_out: DataFrame
    class_sizes: Mapping[int, int]
    n_held_out: int
    encodings: Mapping[int, Encoding]
    seed: int
    max_fit_rows: int

    @property
    def n_training(self) -> int:
        return sum(self.class_sizes.values())

    @property
    def n_fit_rows(self) -> int:
        return min(self.n_training, self.max_fit_rows)

    @cached_property
    def fit_sample(self) -> DataFrame:
        """A sample of up to ``max_fit_rows`` training rows for forests and neural networks, materialized as Parquet."""
        sample_df = splits.sample(
            self.training, self.class_sizes, self.max_fit_rows, self.seed
        )
        return OutputFolder(sample_df.sparkSession, None, "fit-sample").write_table(
            "rows", sample_df.repartition(1)
        )

    def fit_sample_with_whole_fold(self, fold: int) -> DataFrame:
        """Return the full validation fold plus the sampled rows of the other folds, materialized as Parquet."""
        df = self.fit_sample.filter(F.col("fold") != fold).unionByName(
            self.training.filter(F.col("fold") == fold)
        )
        return OutputFolder(df.sparkSession, None, "fit-sample").write_table("rows", df)

    @property
    def folds(self) -> list[int]:
        return [scope for scope in self.encodings if scope != ALL_FOLDS]

    def class_sizes_of(self, scope: int) -> list[int]:
        """Return the training row counts of class 0 and class 1 for the given scope."""
        if scope == ALL_FOLDS:
            return list(self.class_sizes.values())
        fold_sizes = splits.fold_sizes(self.class_sizes, len(self.folds))
        return [
            size - fold_sizes[label][scope] for label, size in self.class_sizes.items()
        ]

    def scored_by(self, scopes: Sequence[int]) -> DataFrame:
        """Return the validation or held-out rows to score for the given scopes."""
        if set(scopes) == {ALL_FOLDS}:
            return self.held_out
        return self.training.unionByName(self.held_out).filter(
            F.col("fold").isin(*scopes)
        )


def prepare_model_data(
    training_df: DataFrame,
    held_out_df: DataFrame | None = None,
    settings: SplitSettings = SplitSettings(),
    *,
    features: Sequence[str] = (),
    folded: bool = True,
    roles: Roles = Roles(),
) -> ModelData:
    """Assign folds (if ``folded`` is true), add derived ``features`` and fit the encodings.

    Both inputs must contain the modelling columns and should be materialized, as they are scanned several times. For
    reproducible fits, the output partitioning and order depend only on the training rows, not on the input
    partitioning or the cluster.
    """
    class_sizes = splits.class_sizes(training_df)
    if not all(class_sizes.values()):
        raise ValueError(
            f"the training rows must hold both classes, but the class sizes are {class_sizes}"
        )
    if folded and min(class_sizes.values()) < 2:
        raise ValueError(
            f"every fold must leave both classes to learn from, but the class sizes are {class_sizes}"
        )

    columns = [ROW_ID, "fold", LABEL, *roles.predictors]
    fold = (
        splits.fold_number(training_df, class_sizes, settings) if folded else F.lit(0)
    )
    n_partitions = max(
        MIN_PARTITIONS, math.ceil(sum(class_sizes.values()) / ROWS_PER_PARTITION)
    )
    folds_df = (
        training_df.withColumn("fold", fold)
        .selectExpr(*columns)
        .repartition(n_partitions, ROW_ID)
    )
    folds_df = materialize(
        add_features(folds_df.sortWithinPartitions(ROW_ID), features)
    )

    n_held_out = 0 if held_out_df is None else held_out_df.count()
    scoring_df = (
        training_df.filter(F.lit(False)) if held_out_df is None else held_out_df
    ).withColumn("fold", F.lit(ALL_FOLDS))
    scopes = [*(range(settings.n_folds) if folded else ()), ALL_FOLDS]
    return ModelData(
        training=folds_df,
        held_out=add_features(scoring_df.selectExpr(*columns), features),
        class_sizes=class_sizes,
        n_held_out=n_held_out,
        encodings=fit_encodings(folds_df, roles.with_numeric(features), scopes),
        seed=settings.seed,
        max_fit_rows=settings.max_fit_rows,
    )


def prepare_split(
    df: DataFrame,
    settings: SplitSettings = SplitSettings(),
    *,
    features: Sequence[str] = (),
    folded: bool = True,
) -> ModelData:
    """Run ``prepare_model_data`` on a DataFrame with a ``split_set`` column, holding out the test set."""
    return prepare_model_data(
        splits.filter_split_set(df, TRAIN_VAL),
        splits.filter_split_set(df, TEST),
        settings,
        features=features,
        folded=folded,
    )
