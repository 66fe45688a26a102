"""Hyperparameter settings for each model family."""

import math
from dataclasses import asdict, dataclass
from typing import Any

RANDOM_FOREST = "rf"
EXTRA_TREES = "et"
PLAIN_TREES = "tree"
CLASS_WEIGHTS = (None, "balanced", "balanced_subsample")
ACTIVATIONS = ("relu", "tanh")


@dataclass(frozen=True)
class TreeParams:
    """Tree training parameters, excluding the number of trees and the maximum depth."""

    bootstrap: bool
    random_cuts: bool
    min_samples_leaf: int
    max_features: str | float
    class_weight: str | None


@dataclass(frozen=True)
class ForestSetting:
    """Forest hyperparameters. ``max_depth=None`` is unlimited; ``max_features`` is ``"sqrt"`` or a fraction per split.

    A random forest fits each tree on a bootstrap sample and uses each feature's best split threshold. Extra trees use
    all rows and try one random threshold per feature. Plain trees use all rows and the best threshold.
    """

    family: str
    n_estimators: int
    max_depth: int | None
    min_samples_leaf: int
    max_features: str | float
    class_weight: str | None = None

    PARAMETER_SCHEMA = "n_estimators int, max_depth int, min_samples_leaf int, max_features string, class_weight string"

    def __post_init__(self) -> None:
        if self.family not in (RANDOM_FOREST, EXTRA_TREES, PLAIN_TREES):
            raise ValueError(f"unknown family of trees {self.family!r}")
        if self.class_weight not in CLASS_WEIGHTS:
            raise ValueError(
                f"class_weight must be one of {CLASS_WEIGHTS}, not {self.class_weight!r}"
            )
        if self.max_features != "sqrt" and (
            isinstance(self.max_features, str) or not 0 < self.max_features <= 1
        ):
            raise ValueError(
                f"max_features must be 'sqrt' or a share, not {self.max_features!r}"
            )
        if min(self.n_estimators, self.min_samples_leaf, self.depth_limit) < 1:
            raise ValueError(f"trees, depth and leaf size must be at least 1 in {self}")

    @property
    def depth_limit(self) -> float:
        return math.inf if self.max_depth is None else self.max_depth

    @property
    def growth(self) -> TreeParams:
        bootstrap = self.family == RANDOM_FOREST
        random_cuts = self.family == EXTRA_TREES
        return TreeParams(
            bootstrap,
            random_cuts,
            self.min_samples_leaf,
            self.max_features,
            self.class_weight,
        )

    @property
    def parameters(self) -> dict[str, Any]:
        return {name: value for name, value in asdict(self).items() if name != "family"}


@dataclass(frozen=True)
class NetworkSetting:
    """MLP hyperparameters. ``alpha`` is the L2 regularization strength; ``features=None`` uses all encoded features."""

    hidden_layers: tuple[int, ...]
    activation: str
    alpha: float
    learning_rate: float
    max_passes: int = 1000
    features: tuple[str, ...] | None = None

    family = "mlp"
    PARAMETER_SCHEMA = (
        "hidden_layers string, activation string, alpha double, learning_rate double"
    )

    def __post_init__(self) -> None:
        if self.activation not in ACTIVATIONS:
            raise ValueError(
                f"activation must be one of {ACTIVATIONS}, not {self.activation!r}"
            )
        if (
            self.alpha < 0
            or min(*self.hidden_layers, self.learning_rate, self.max_passes) <= 0
        ):
            raise ValueError(
                f"widths, learning rate and passes must be positive, and alpha not negative, in {self}"
            )

    @property
    def parameters(self) -> dict[str, Any]:
        return {
            "hidden_layers": ",".join(map(str, self.hidden_layers)),
            "activation": self.activation,
            "alpha": self.alpha,
            "learning_rate": self.learning_rate,
        }


@dataclass(frozen=True)
class BoostingSetting:
    """Hyperparameters for gradient-boosted trees with log loss. The model's margin is half the log-odds."""

    n_estimators: int
    max_depth: int
    learning_rate: float
    min_samples_leaf: int = 10
    n_bins: int = 256

    family = "gb"
    scaled = False
    margin_factor = 2
    parameters = property(asdict)


@dataclass(frozen=True)
class SvmSetting:
    """Linear SVM hyperparameters. The objective is mean hinge loss plus ``penalty`` times half the squared L2 norm."""

    penalty: float
    max_passes: int = 30

    family = "svm"
    scaled = True
    margin_factor = 1
    parameters = property(asdict)


ChallengerSetting = BoostingSetting | SvmSetting
Setting = ForestSetting | NetworkSetting | ChallengerSetting
