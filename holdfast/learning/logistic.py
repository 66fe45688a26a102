"""L2-regularised logistic regression that minimises summed log loss plus half the sum of squared coefficients.

The jobs fit tens to hundreds of closely related models: one per fold, per candidate feature or per elimination step.
MLlib would scan the data roughly a hundred times per model. Newton's method needs about six scans, which are shared
across all models.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.learning.dataset import ModelData
from holdfast.learning.passes import column, exclude_fold, sigmoid, tree_sum_by_key
from holdfast.operators.encoding import ALL_FOLDS, Design, Encoding, category_table
from holdfast.schema import LABEL

# Convergence is quadratic: after a step this small, the error in the weights is roughly the step size squared.
CONVERGENCE_TOLERANCE = 1e-4
MAX_ITERATIONS = 100

# Maximum number of Hessian entries aggregated per pass, unless a single model exceeds it.
_CELLS_PER_PASS = 4_000_000


@dataclass(frozen=True)
class LogisticModel:
    """``weights`` holds a coefficient per feature and then the intercept; ``curvature`` is the objective's Hessian."""

    scope: int
    features: Sequence[str]
    weights: np.ndarray
    objective: float = np.inf
    curvature: np.ndarray | None = None

    @property
    def coefficients(self) -> dict[str, float]:
        return dict(
            zip([*self.features, "intercept"], self.weights.tolist(), strict=True)
        )

    def probability(self, design: Design) -> np.ndarray:
        return sigmoid(design.weigh(self.weights[:-1]) + self.weights[-1])

    def with_score(self, df: DataFrame, encoding: Encoding) -> DataFrame:
        """Add the predicted probability as ``score``, from raw predictors without a Python UDF. Supports streaming."""
        weights, joined_df = self.coefficients, df
        terms = [f"{weights['intercept']!r}D"]
        for nominal in encoding.nominal:
            category_features = zip(
                nominal.categories, nominal.feature_names, strict=True
            )
            category_weights = [
                (category, weights[name])
                for category, name in category_features
                if name in weights
            ]
            lookup_df = category_table(
                df.sparkSession,
                category_weights,
                f"_category bigint, _{nominal.name}_weight double",
            )
            joined_df = joined_df.withColumn(
                "_category", F.expr(nominal.filled_sql)
            ).join(lookup_df, "_category", "left")
            terms.append(f"coalesce(_{nominal.name}_weight, 0)")
        for numeric in encoding.numeric:
            if numeric.feature_name in weights:
                terms.append(
                    f"{weights[numeric.feature_name]!r}D * {numeric.value_sql(scaled=True)}"
                )
        return joined_df.select(
            *df.columns, F.expr(f"1 / (1 + exp(-({' + '.join(terms)}))) AS score")
        )


def init_logistic_model(
    data: ModelData, scope: int = ALL_FOLDS, features: Sequence[str] | None = None
) -> LogisticModel:
    """Return an initial model that predicts the base rate. Uses all of the scope's features by default."""
    features = data.encodings[scope].feature_names if features is None else features
    log_odds = np.log(data.class_sizes[1] / data.class_sizes[0])
    return LogisticModel(scope, features, np.append(np.zeros(len(features)), log_odds))


class Derivatives(NamedTuple):
    objective: float
    gradient: np.ndarray
    curvature: np.ndarray


def _log_loss_terms(
    design: Design, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the log loss, gradient and Hessian for a batch of rows as one flat array."""
    margin = design.weigh(weights[:-1]) + weights[-1]
    probability = sigmoid(margin)
    loss = np.logaddexp(0, np.where(labels == 1, -margin, margin)).sum()
    residual = probability - labels
    variance = probability * (1 - probability)
    cross_terms = design.sum_rows(variance)
    hessian = np.block(
        [
            [design.sum_products(variance), cross_terms[:, None]],
            [cross_terms, variance.sum()],
        ]
    )
    return np.concatenate(
        [[loss], design.sum_rows(residual), [residual.sum()], hessian.ravel()]
    )


def _add_l2_penalty(terms: np.ndarray, weights: np.ndarray) -> Derivatives:
    n_weights = len(weights)
    penalty_mask = np.append(np.ones(n_weights - 1), 0)
    return Derivatives(
        objective=terms[0] + penalty_mask @ weights**2 / 2,
        gradient=terms[1 : n_weights + 1] + penalty_mask * weights,
        curvature=terms[n_weights + 1 :].reshape(n_weights, n_weights)
        + np.diag(penalty_mask),
    )


def _compute_derivatives(
    data: ModelData, models: Mapping[int, LogisticModel]
) -> dict[int, Derivatives]:
    """Compute the derivatives at each model's weights in a single pass over the training data."""
    encodings = {model.scope: data.encodings[model.scope] for model in models.values()}
    params_by_scope = defaultdict(list)
    for key, model in models.items():
        params_by_scope[model.scope].append(
            (key, encodings[model.scope].positions(model.features), model.weights)
        )

    def compute_batch_terms(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        for scope, encoding in encodings.items():
            rows = exclude_fold(batch, scope)
            design = encoding.design(rows)
            labels = column(rows, LABEL)
            for key, feature_indices, weights in params_by_scope[scope]:
                yield key, _log_loss_terms(
                    design.only(feature_indices), labels, weights
                )

    sums = tree_sum_by_key(data.training, compute_batch_terms)
    return {
        key: _add_l2_penalty(terms, models[key].weights) for key, terms in sums.items()
    }


def _compute_derivatives_batched(
    data: ModelData, models: Mapping[int, LogisticModel]
) -> dict[int, Derivatives]:
    """Run ``_compute_derivatives`` in as few passes as the per-pass Hessian size limit allows."""
    max_n_weights = max(len(model.weights) for model in models.values())
    derivatives = {}
    for model_batch in batched(
        models.items(), max(1, _CELLS_PER_PASS // max_n_weights**2)
    ):
        derivatives |= _compute_derivatives(data, dict(model_batch))
    return derivatives


def fit_logistic(
    data: ModelData, initial_models: Sequence[LogisticModel]
) -> list[LogisticModel]:
    """Fit each model with Newton's method, starting from its current weights."""
    best = [
        replace(initial_model, objective=np.inf) for initial_model in initial_models
    ]
    pending = dict(enumerate(initial_models))
    for _ in range(MAX_ITERATIONS):
        for key, (objective, gradient, hessian) in _compute_derivatives_batched(
            data, pending
        ).items():
            model = pending.pop(key)
            if objective > best[key].objective * (
                1 + 1e-12
            ):  # The step overshot, so backtrack by halving it.
                pending[key] = replace(
                    model, weights=(model.weights + best[key].weights) / 2
                )
                continue
            step = np.linalg.solve(hessian, gradient)
            updated = replace(model, weights=model.weights - step, curvature=hessian)
            if np.abs(step).max() < CONVERGENCE_TOLERANCE:
                best[key] = replace(updated, objective=objective - gradient @ step / 2)
            else:
                best[key], pending[key] = replace(model, objective=objective), updated
        if not pending:
            return best
    raise ArithmeticError(
        f"{len(pending)} logistic models did not converge in {MAX_ITERATIONS} passes"
    )
