"""Imputation, one-hot encoding and scaling, fitted on training rows only.

Nominal columns are imputed with the mode and one-hot encoded; an unseen category encodes as all zeros. Numeric
columns are imputed with the exact median and optionally standardised. Statistics for all cross-validation folds are
computed in a single scan. High-cardinality columns are supported: categories are looked up with a join, and
indicators stay sparse.

A *scope* identifies the rows used for fitting: scope k is all training rows outside fold k, and
``ALL_FOLDS`` is all training rows.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import product
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.numbers import position_in
from holdfast.operators.distributions import (
    add_cumulative_counts,
    melt,
    moments,
    quantile,
)
from holdfast.operators.running import add_row_numbers
from holdfast.schema import Roles
from holdfast.sources.storage import BROADCAST_ROW_LIMIT, materialize
from holdfast.sources.tables import create_local_table

ALL_FOLDS = -1

_MODE_SQL = "min_by(value, struct(-present, value))"


def _double_literal(value: float | None) -> str:
    return "double(NULL)" if value is None else f"double('{value!r}')"


def _is_nominal(roles: Roles) -> str:
    return (
        f"column_name IN ({', '.join(map(repr, roles.nominal))})"
        if roles.nominal
        else "false"
    )


def category_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a category lookup table, with a broadcast hint if it fits within ``BROADCAST_ROW_LIMIT``."""
    lookup_df = create_local_table(spark, rows, schema)
    return F.broadcast(lookup_df) if len(rows) <= BROADCAST_ROW_LIMIT else lookup_df


@dataclass(frozen=True)
class NominalColumn:
    name: str
    fill: float | None
    categories: Sequence[int]

    @property
    def prefix(self) -> str:
        return f"nominal__{self.name}"

    @property
    def feature_names(self) -> list[str]:
        return [f"{self.prefix}_{category}" for category in self.categories]

    @property
    def filled_sql(self) -> str:
        return f"bigint(coalesce({self.name}, {_double_literal(self.fill)}))"

    def places(self, batch: pa.Table | pa.RecordBatch) -> np.ndarray:
        """Return each row's index into ``categories``, or -1 for an unseen category."""
        values = impute_column(batch, self)
        return np.where(
            np.isin(values, self.categories),
            np.searchsorted(self.categories, values),
            -1,
        )

    def add_indicators(self, df: DataFrame) -> DataFrame:
        """Add a sparse one-hot vector column named ``prefix``, dropping the slot for unseen categories."""
        category_col = f"_{self.name}_category"
        index_col = f"_{self.name}_index"
        labels = [str(value) for value in self.categories]
        model = StringIndexerModel.from_labels(
            labels, inputCol=category_col, outputCol=index_col, handleInvalid="keep"
        )
        indexed = model.transform(
            df.withColumn(
                category_col, F.substring_index(f"{self.name}_feature", "_", -1)
            )
        )
        return (
            OneHotEncoder(inputCol=index_col, outputCol=self.prefix, dropLast=True)
            .fit(indexed)
            .transform(indexed)
        )


@dataclass(frozen=True)
class NumericColumn:
    name: str
    fill: float | None
    center: float | None
    scale: float | None

    @property
    def feature_name(self) -> str:
        return f"numeric__{self.name}"

    def value_sql(self, scaled: bool) -> str:
        imputed = f"coalesce({self.name}, {_double_literal(self.fill)})"
        return (
            f"({imputed} - {_double_literal(self.center)}) / {_double_literal(self.scale)}"
            if scaled
            else imputed
        )


def impute_column(
    batch: pa.Table | pa.RecordBatch, column: NominalColumn | NumericColumn
) -> np.ndarray:
    """Return one column of an Arrow batch with nulls replaced by its fill value."""
    return np.asarray(
        batch[column.name].cast(pa.float64(), safe=False).fill_null(column.fill)
    )


@dataclass(frozen=True)
class Design:
    """A design matrix of standardised numeric features and sparse one-hot indicators.

    ``indicators`` holds the active feature index per nominal column and row, or ``width`` if none is active.
    ``numbers`` has shape (numeric features, rows), and ``positions`` holds the indices of those features.
    """

    width: int
    indicators: np.ndarray
    positions: np.ndarray
    numbers: np.ndarray

    def dense(
        self, rows: np.ndarray | slice = slice(None), dtype: type = np.float64
    ) -> np.ndarray:
        """Return a dense matrix of shape (features, rows)."""
        numeric_values = self.numbers[:, rows]
        matrix = np.zeros((self.width + 1, numeric_values.shape[1]), dtype)
        matrix[self.indicators[:, rows], np.arange(numeric_values.shape[1])] = 1
        matrix[self.positions] = numeric_values
        return matrix[:-1]

    def weigh(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row's features with ``weights``."""
        return weights[self.positions] @ self.numbers + np.append(weights, 0).take(
            self.indicators
        ).sum(axis=0)

    def sum_rows(self, row_weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of each feature over all rows."""
        sums = np.zeros(self.width + 1)
        for feature_indices in self.indicators:
            sums += np.bincount(feature_indices, row_weights, self.width + 1)
        sums[self.positions] = self.numbers @ row_weights
        return sums[:-1]

    def sum_products(self, row_weights: np.ndarray) -> np.ndarray:
        """Return the weighted Gram matrix: the weighted sum over rows of each pairwise feature product."""
        gram = np.zeros((self.width + 1, self.width + 1))
        for left_indices, right_indices in product(self.indicators, repeat=2):
            np.add.at(
                gram.ravel(), left_indices * len(gram) + right_indices, row_weights
            )
        for position, values in zip(self.positions, self.numbers, strict=True):
            gram[position, :-1] = gram[:-1, position] = self.sum_rows(
                row_weights * values
            )
        return gram[:-1, :-1]

    def only(self, positions: Sequence[int]) -> "Design":
        """Select the features at ``positions``, in the given order."""
        index_map = np.full(self.width + 1, len(positions))
        index_map[positions] = np.arange(len(positions))
        mask = index_map[self.positions] < len(positions)
        return Design(
            len(positions),
            index_map[self.indicators],
            index_map[self.positions[mask]],
            self.numbers[mask],
        )


@dataclass(frozen=True)
class Encoding:
    """Fitted statistics for one scope. A column with no non-null training values produces no features."""

    nominal: Sequence[NominalColumn]
    numeric: Sequence[NumericColumn]

    @property
    def usable_numeric(self) -> list[NumericColumn]:
        return [column for column in self.numeric if column.fill is not None]

    @property
    def feature_names(self) -> list[str]:
        indicators = [name for column in self.nominal for name in column.feature_names]
        return indicators + [column.feature_name for column in self.usable_numeric]

    @property
    def column_names(self) -> list[str]:
        return [column.name for column in (*self.nominal, *self.numeric)]

    def behind(self, features: Iterable[str]) -> "Encoding":
        """Return the encoding restricted to the source columns of ``features``."""
        requested = set(features)
        return Encoding(
            [
                column
                for column in self.nominal
                if requested.intersection(column.feature_names)
            ],
            [column for column in self.numeric if column.feature_name in requested],
        )

    def apply(
        self, df: DataFrame, keep_columns: Sequence[str], *, scaled: bool
    ) -> DataFrame:
        """Return ``keep_columns``, each nominal column's active indicator (``<name>_feature``) and numeric columns."""
        return _encode(
            df.withColumn("_scope", F.lit(ALL_FOLDS)),
            {ALL_FOLDS: self},
            keep_columns,
            scaled,
        )

    def add_vectors(self, encoded_df: DataFrame) -> DataFrame:
        """Add an MLlib ``features`` vector to the output of ``apply``, with feature names in its metadata."""
        nominal = [column for column in self.nominal if column.categories]
        input_df = encoded_df.withColumns(
            {column.feature_name: F.col(column.name) for column in self.usable_numeric}
        )
        for column in nominal:
            input_df = column.add_indicators(input_df)
        input_cols = [column.prefix for column in nominal] + [
            column.feature_name for column in self.usable_numeric
        ]
        assembler = VectorAssembler(inputCols=input_cols, outputCol="features")
        return assembler.transform(input_df).select(*encoded_df.columns, "features")

    def design(self, batch: pa.Table | pa.RecordBatch) -> Design:
        """Build the standardised design matrix for an Arrow batch, in ``feature_names`` order."""
        numeric = self.usable_numeric
        offsets = np.cumsum([0, *(len(column.categories) for column in self.nominal)])
        width = offsets[-1] + len(numeric)
        codes = np.intp([column.places(batch) for column in self.nominal]).reshape(
            len(self.nominal), batch.num_rows
        )
        scaled_values = [
            (impute_column(batch, column) - column.center) / column.scale
            for column in numeric
        ]
        indicators = np.where(codes < 0, width, codes + offsets[:-1, None])
        matrix = np.reshape(scaled_values, (len(numeric), batch.num_rows))
        return Design(width, indicators, np.arange(offsets[-1], width), matrix)

    def positions(self, features: Sequence[str]) -> list[int]:
        """Return the indices of the named features in the design matrix."""
        index_by_name = {name: i for i, name in enumerate(self.feature_names)}
        return [index_by_name[name] for name in features]

    def to_document(self) -> dict[str, Any]:
        return asdict(self)

    @classmethod
    def from_document(cls, document: Mapping[str, Any]) -> "Encoding":
        return cls(
            [NominalColumn(**column) for column in document["nominal"]],
            [NumericColumn(**column) for column in document["numeric"]],
        )


def _encode(
    df: DataFrame,
    encodings: Mapping[int, Encoding],
    keep_columns: Sequence[str],
    scaled: bool,
) -> DataFrame:
    """Encode each row with the encoding of its ``_scope``."""
    encoded_exprs = []
    for fitted_columns in zip(
        *(encoding.nominal for encoding in encodings.values()), strict=True
    ):
        by_scope, name = (
            dict(zip(encodings, fitted_columns, strict=True)),
            f"{fitted_columns[0].name}_feature",
        )
        lookup_rows = [
            (scope, *category_and_feature)
            for scope, column in by_scope.items()
            for category_and_feature in zip(
                column.categories, column.feature_names, strict=True
            )
        ]
        lookup_df = category_table(
            df.sparkSession, lookup_rows, f"_scope int, _category bigint, {name} string"
        )
        impute_clauses = " ".join(
            f"WHEN {scope} THEN {column.filled_sql}"
            for scope, column in by_scope.items()
        )
        df = df.withColumn("_category", F.expr(f"CASE _scope {impute_clauses} END"))
        df = df.join(lookup_df, ["_scope", "_category"], "left")
        encoded_exprs.append(name)
    for fitted_columns in zip(
        *(encoding.numeric for encoding in encodings.values()), strict=True
    ):
        by_scope = zip(encodings, fitted_columns, strict=True)
        value_clauses = " ".join(
            f"WHEN {scope} THEN {column.value_sql(scaled)}"
            for scope, column in by_scope
        )
        encoded_exprs.append(
            f"CASE _scope {value_clauses} END AS {fitted_columns[0].name}"
        )
    return df.selectExpr(*keep_columns, *encoded_exprs)


def _cumulative_value_counts(
    train_df: DataFrame, roles: Roles, scopes: Sequence[int]
) -> DataFrame:
    in_scope = {
        scope: "true" if scope == ALL_FOLDS else f"fold != {scope}" for scope in scopes
    }
    structs = ", ".join(
        f"struct({scope} AS scope, count_if({cond}) AS frequency)"
        for scope, cond in in_scope.items()
    )
    counts = (
        melt(train_df, roles.predictors, ["fold"] if "fold" in train_df.columns else [])
        .groupBy("column_name", "value")
        .agg(F.expr(f"array({structs}) AS tallies"))
        .selectExpr("column_name", "value", "inline(tallies)")
        .filter("frequency > 0")
    )
    return add_cumulative_counts(counts, ["scope", "column_name"])


def _aggregate_column_statistics(counts: DataFrame, roles: Roles) -> DataFrame:
    summary = counts.groupBy("scope", "column_name").agg(
        *moments(),
        quantile(0.5).alias("median"),
        F.expr(f"{_MODE_SQL} AS mode"),
        F.expr("sum(frequency - present) AS n_missing"),
        F.sum("levels").alias("n_levels"),
    )
    # Imputation adds n_missing values equal to the median; the observed and imputed moments combine in closed form.
    missing_ratio = "n_missing / (n + n_missing)"
    is_nominal = _is_nominal(roles)
    variance = (
        f"(squares + n * ({missing_ratio}) * pow(median - mean, 2)) / (n + n_missing)"
    )
    return summary.selectExpr(
        "scope",
        "column_name",
        "n_missing",
        f"IF({is_nominal}, mode, median) AS fill_value",
        f"IF({is_nominal}, n_levels, NULL) AS n_categories",
        f"IF({is_nominal}, NULL, mean + {missing_ratio} * (median - mean)) AS center",
        f"CASE WHEN {is_nominal} THEN NULL WHEN {variance} = 0 THEN 1 ELSE sqrt({variance}) END AS scale",
    )


def column_statistics(train_df: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """Compute the statistics needed for encoding, one row per column."""
    return _aggregate_column_statistics(
        _cumulative_value_counts(train_df, roles, [ALL_FOLDS]), roles
    ).drop("scope")


def fit_encodings(
    train_df: DataFrame, roles: Roles = Roles(), scopes: Sequence[int] = (ALL_FOLDS,)
) -> dict[int, Encoding]:
    """Fit an encoding for each scope. Scopes other than ``ALL_FOLDS`` require a ``fold`` column.

    Only model-sized data is collected to the driver: a few statistics per column and one value per feature.
    """
    counts = _cumulative_value_counts(train_df, roles, scopes)
    stats = {
        (row.scope, row.column_name): row
        for row in _aggregate_column_statistics(counts, roles).collect()
    }
    categories = defaultdict(list)
    category_counts = counts.filter(f"{_is_nominal(roles)} AND value IS NOT NULL")
    for scope, name, value in sorted(
        category_counts.select("scope", "column_name", "value").collect()
    ):
        categories[scope, name].append(int(value))

    def build_nominal_column(scope: int, name: str) -> NominalColumn:
        row = stats.get((scope, name))
        return NominalColumn(
            name, row.fill_value if row else None, categories[scope, name]
        )

    def build_numeric_column(scope: int, name: str) -> NumericColumn:
        if row := stats.get((scope, name)):
            return NumericColumn(name, row.fill_value, row.center, row.scale)
        return NumericColumn(name, None, None, None)

    return {
        scope: Encoding(
            [build_nominal_column(scope, name) for name in roles.nominal],
            [build_numeric_column(scope, name) for name in roles.numeric],
        )
        for scope in scopes
    }


def fit_encoding(train_df: DataFrame, roles: Roles = Roles()) -> Encoding:
    """Fit a single encoding on all training rows."""
    return fit_encodings(train_df, roles)[ALL_FOLDS]


def encode_by_fold(
    df: DataFrame, encodings: Mapping[int, Encoding], keep_columns: Sequence[str]
) -> DataFrame:
    """Encode and standardise each row with the encoding that was fitted without its ``fold``."""
    return _encode(
        df.withColumn("_scope", F.col("fold")), encodings, keep_columns, scaled=True
    )


def list_features(train_df: DataFrame, roles: Roles = Roles()) -> DataFrame:
    """List the encoded features with their indices and training row counts."""
    columns = roles.predictors
    is_nominal = _is_nominal(roles)
    counts = materialize(
        melt(train_df, columns)
        .groupBy(
            "column_name", F.expr(f"IF({is_nominal}, int(value), NULL) AS category")
        )
        .agg(
            F.count("value").alias("present"),
            F.expr("count_if(value IS NULL) AS missing"),
        )
    )
    imputed_counts = (
        counts.filter(is_nominal)
        .withColumnRenamed("category", "value")
        .groupBy("column_name")
        .agg(F.expr(f"{_MODE_SQL} AS category"), F.sum("missing").alias("filled"))
    )
    features = counts.filter("present > 0").join(
        imputed_counts, ["column_name", "category"], "left"
    )
    return add_row_numbers(
        features, [], [position_in(columns, "column_name"), "category"], "number"
    ).selectExpr(
        f"concat_ws('_', IF({is_nominal}, 'nominal_', 'numeric_'), column_name, category) AS feature_name",
        "int(number - 1) AS feature_index",
        "column_name AS source_column",
        "category",
        "present + coalesce(filled, 0) AS n_rows",
    )
