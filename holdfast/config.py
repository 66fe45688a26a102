"""Experiment configuration: data splits, feature acceptance criteria and threshold selection."""

from collections.abc import Sequence
from dataclasses import dataclass

from holdfast.schema import OBJECTIVES


@dataclass(frozen=True)
class SplitSettings:
    """Global random seed, test set fraction and number of cross-validation folds.

    ``max_fit_rows`` caps the labelled rows used to fit a forest or neural network, selected by seeded, stratified
    hash sampling. Encodings, scores, cross-validation metrics, thresholds and test metrics use every row.
    """

    seed: int = 42
    test_size: float = 0.2
    n_folds: int = 5
    max_fit_rows: int = 250_000

    def __post_init__(self) -> None:
        if not 0 <= self.seed < 2**63:
            raise ValueError(
                f"the seed must be a non-negative 64-bit integer, not {self.seed}"
            )
        if not 0 < self.test_size < 1:
            raise ValueError(
                f"test_size must lie strictly between 0 and 1, not {self.test_size}"
            )
        if self.n_folds < 2:
            raise ValueError(
                f"cross-validation needs at least two folds, not {self.n_folds}"
            )
        if self.max_fit_rows < 10 * self.n_folds:
            raise ValueError(
                f"max_fit_rows must allow for ten rows in each fold, not {self.max_fit_rows} in all"
            )

    @property
    def of_split(self) -> dict[str, float]:
        """The settings that determine each row's split and fold assignment."""
        return {"seed": self.seed, "test_size": self.test_size, "n_folds": self.n_folds}


@dataclass(frozen=True)
class Tolerances:
    """Maximum metric degradation allowed when adding a candidate feature.

    Drops in secondary metrics are absolute; the increase in standard deviation is relative.
    """

    recall_drop: float = 0.02
    precision_drop: float = 0.02
    prauc_drop: float = 0.02
    std_increase: float = 0.2


@dataclass(frozen=True)
class Guardrails:
    """Minimum precision and average precision required of a model; ``None`` disables a constraint."""

    min_precision: float | None = None
    min_prauc: float | None = None


@dataclass(frozen=True)
class ThresholdRule:
    """Maximise ``objective`` over the candidate ``thresholds``, subject to the guardrails."""

    objective: str
    thresholds: Sequence[float]
    guardrails: Guardrails = Guardrails()

    def __post_init__(self) -> None:
        if self.objective not in OBJECTIVES:
            raise ValueError(
                f"objective must be one of {OBJECTIVES}, not {self.objective!r}"
            )
        if not self.thresholds or not all(
            0 <= threshold <= 1 for threshold in self.thresholds
        ):
            raise ValueError(
                f"there must be thresholds, all from 0 to 1, not {self.thresholds}"
            )


def make_threshold_grid(min_percent: int, max_percent: int) -> tuple[float, ...]:
    return tuple(percent / 100 for percent in range(min_percent, max_percent + 1))


STANDARD_GUARDRAILS = Guardrails(min_precision=0.28, min_prauc=0.35)
PRECISION_GUARDRAILS = Guardrails(min_precision=0.45, min_prauc=0.5)
RANKING_GUARDRAILS = Guardrails(min_precision=0.25, min_prauc=0.8)

ACCURACY_RULE = ThresholdRule("accuracy", make_threshold_grid(10, 90))
RECALL_RULE = ThresholdRule("recall", make_threshold_grid(5, 70), STANDARD_GUARDRAILS)
NETWORK_RECALL_RULE = ThresholdRule(
    "recall", make_threshold_grid(10, 90), PRECISION_GUARDRAILS
)


@dataclass(frozen=True)
class ThresholdRules:
    """Threshold selection rules for the accuracy-tuned and recall-tuned forests."""

    accuracy: ThresholdRule = ACCURACY_RULE
    recall: ThresholdRule = RECALL_RULE


# Two scores are treated as tied if they differ by at most the absolute plus the relative tolerance.
TIE_ABS_TOLERANCE = 1e-8
TIE_REL_TOLERANCE = 1e-5

# Two columns are considered redundant if their correlation is stronger than this threshold.
REDUNDANCY_THRESHOLD = 0.999
