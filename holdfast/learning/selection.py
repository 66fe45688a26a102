"""Feature selection: recursive feature elimination (RFE) with logistic regression, and shallow-tree importances."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.learning.dataset import ModelData
from holdfast.learning.forest import rank_features
from holdfast.learning.logistic import LogisticModel, fit_logistic, init_logistic_model
from holdfast.operators.encoding import ALL_FOLDS
from holdfast.schema import LABEL
from holdfast.sources.tables import create_local_table

N_RFE_FEATURES = 5
N_TREE_FEATURES = 8
FILTER_TREE_PARAMS = {"maxDepth": 5, "minInstancesPerNode": 20}
FILTER_BINS = 1024

# Number of elimination steps to predict ahead and fit in the same passes over the data.
LOOKAHEAD = 24

# Coefficient magnitudes this close are tied (e.g. both categories of a binary column); the first feature is dropped.
COEFFICIENT_TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class EliminationResult:
    """The selected features, and the eliminated features in order of removal."""

    survivors: Sequence[str]
    removed: Sequence[str]

    @property
    def ranking(self) -> dict[str, int]:
        """The rank of each feature: 1 if selected, 2 for the last one eliminated, and so on."""
        removed_ranks = enumerate(reversed(self.removed), start=2)
        return {
            **dict.fromkeys(self.survivors, 1),
            **{name: rank for rank, name in removed_ranks},
        }

    def strongest(self, n_features: int) -> list[str]:
        """Return the ``n_features`` top-ranked features."""
        return list(self.ranking)[:n_features]


def _drop_weakest_feature(model: LogisticModel) -> LogisticModel:
    """Drop the feature with the smallest absolute coefficient and estimate the new optimum from the Hessian."""
    magnitudes = np.abs(model.weights[:-1])
    drop_idx = int(
        np.argmax(magnitudes <= magnitudes.min() + COEFFICIENT_TIE_TOLERANCE)
    )
    keep_idx = np.delete(np.arange(len(model.weights)), drop_idx)
    hessian = model.curvature[np.ix_(keep_idx, keep_idx)]
    weight_update = np.linalg.solve(
        hessian, model.curvature[keep_idx, drop_idx] * model.weights[drop_idx]
    )
    features = [model.features[i] for i in keep_idx[:-1]]
    return replace(
        model,
        features=features,
        weights=model.weights[keep_idx] + weight_update,
        curvature=hessian,
    )


def eliminate_features(
    data: ModelData,
    n_selected: int = N_RFE_FEATURES,
    scopes: Sequence[int] = (ALL_FOLDS,),
) -> dict[int, EliminationResult]:
    """In each scope, refit and remove the weakest feature, one at a time, until ``n_selected`` remain.

    A naive implementation needs several scans per feature. Instead, upcoming steps are predicted from the Hessian and
    fitted in one batch. A step is accepted only if the preceding exact fit confirms it, so the result is the same.
    """
    if n_selected < 1:
        raise ValueError(f"at least one feature must be kept, not {n_selected}")
    model_by_scope = {
        model.scope: model
        for model in fit_logistic(
            data, [init_logistic_model(data, scope) for scope in scopes]
        )
    }
    removed: dict[int, list[str]] = {scope: [] for scope in scopes}
    while True:
        speculative_models = []
        for model in model_by_scope.values():
            for _ in range(min(LOOKAHEAD, len(model.features) - n_selected)):
                model = _drop_weakest_feature(model)
                speculative_models.append(model)
        if not speculative_models:
            return {
                scope: EliminationResult(model_by_scope[scope].features, removed[scope])
                for scope in scopes
            }
        for fitted in fit_logistic(data, speculative_models):
            previous = model_by_scope[fitted.scope]
            if fitted.features == _drop_weakest_feature(previous).features:
                removed[fitted.scope] += set(previous.features) - set(fitted.features)
                model_by_scope[fitted.scope] = fitted


def rank_by_tree_importance(
    data: ModelData,
    n_selected: int = N_TREE_FEATURES,
    scopes: Sequence[int] = (ALL_FOLDS,),
    n_bins: int = FILTER_BINS,
) -> DataFrame:
    """Rank features by their importance in one shallow tree per scope, marking the top ``n_selected`` as ``selected``.

    MLlib fits the tree on all rows, with ``n_bins`` quantile bins per column. The variance of a 0/1 label is half its
    Gini impurity, and the regressor, unlike the classifier, keeps splits whose children have the same majority class.
    """
    tree = DecisionTreeRegressor(
        labelCol=LABEL, maxBins=n_bins, seed=data.seed, **FILTER_TREE_PARAMS
    )
    rows = []
    for scope in scopes:
        encoding = data.encodings[scope]
        encoded_df = encoding.apply(
            data.training.filter(F.col("fold") != scope), [LABEL], scaled=False
        )
        importances = (
            tree.fit(encoding.add_vectors(encoded_df))
            .featureImportances.toArray()
            .tolist()
        )
        rows += [
            (scope, *pair)
            for pair in zip(encoding.feature_names, importances, strict=True)
        ]
    importances_df = create_local_table(
        data.training.sparkSession,
        rows,
        "scope int, feature_name string, importance double",
    )
    return rank_features(importances_df, ["scope"]).withColumn(
        "selected", F.col("importance_rank") <= n_selected
    )
