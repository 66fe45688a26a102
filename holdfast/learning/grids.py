"""Hyperparameter grids and the settings of the two deployed models."""

import random
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from holdfast.learning.settings import (
    ACTIVATIONS,
    CLASS_WEIGHTS,
    EXTRA_TREES,
    RANDOM_FOREST,
    BoostingSetting,
    ForestSetting,
    NetworkSetting,
    SvmSetting,
)


@dataclass(frozen=True)
class ForestGrid:
    """Forest hyperparameter space and the number of settings to sample in a random search."""

    n_estimators: Sequence[int] = (300, 500, 700)
    max_depth: Sequence[int | None] = (None, 10, 14, 20)
    min_samples_leaf: Sequence[int] = (1, 2, 4, 8)
    max_features: Sequence[str | float] = ("sqrt", 0.6, 0.8)
    class_weight: Sequence[str | None] = CLASS_WEIGHTS
    n_draws: int = 24

    def draw(self, family: str, seed: int) -> list[ForestSetting]:
        """Sample distinct settings. ``balanced_subsample`` needs bootstrap samples, so only random forests use it."""
        weights = [
            weight
            for weight in self.class_weight
            if family == RANDOM_FOREST or weight != "balanced_subsample"
        ]
        space = product(
            self.n_estimators,
            self.max_depth,
            self.min_samples_leaf,
            self.max_features,
            weights,
        )
        settings = [ForestSetting(family, *values) for values in dict.fromkeys(space)]
        return random.Random(seed).sample(settings, min(self.n_draws, len(settings)))


@dataclass(frozen=True)
class NetworkGrid:
    """Neural network hyperparameter space for an exhaustive grid search."""

    hidden_layers: Sequence[Sequence[int]] = ((32,), (64,), (32, 16))
    activation: Sequence[str] = ACTIVATIONS
    alpha: Sequence[float] = (1e-4, 1e-3, 1e-2)
    learning_rate: Sequence[float] = (1e-3, 5e-3)
    max_passes: int = 1000

    def settings(self, features: Sequence[str] | None = None) -> list[NetworkSetting]:
        inputs = None if features is None else tuple(features)
        space = product(
            map(tuple, self.hidden_layers),
            self.activation,
            self.alpha,
            self.learning_rate,
        )
        return [
            NetworkSetting(*values, self.max_passes, inputs)
            for values in dict.fromkeys(space)
        ]


ACCURACY_FOREST_GRID = ForestGrid(
    max_depth=(None, 12, 18, 24), class_weight=(None,), n_draws=18
)
WIDE_NETWORK_GRID = NetworkGrid(
    hidden_layers=((32,), (64,), (128,), (64, 32)),
    alpha=(1e-5, 1e-4, 1e-3, 1e-2),
    learning_rate=(5e-4, 1e-3, 3e-3),
    max_passes=1200,
)
WIDE_FEATURE_COUNTS = (5, 8, 12)
BOOSTING_GRID = (
    BoostingSetting(n_estimators=20, max_depth=3, learning_rate=0.4),
    BoostingSetting(n_estimators=15, max_depth=5, learning_rate=0.2),
)
SVM_GRID = (SvmSetting(penalty=0.001), SvmSetting(penalty=0.01))


@dataclass(frozen=True)
class DeployedModel:
    name: str
    setting: ForestSetting
    threshold: float


# The main model is tuned for accuracy; the support model is tuned for recall to flag additional churners.
MAIN_MODEL = DeployedModel(
    "RF_Accuracy",
    ForestSetting(
        RANDOM_FOREST,
        n_estimators=500,
        max_depth=10,
        min_samples_leaf=4,
        max_features=0.6,
    ),
    threshold=0.45,
)
SUPPORT_MODEL = DeployedModel(
    "ET_Recall",
    ForestSetting(
        EXTRA_TREES,
        n_estimators=300,
        max_depth=14,
        min_samples_leaf=8,
        max_features=0.6,
        class_weight="balanced",
    ),
    threshold=0.14,
)
