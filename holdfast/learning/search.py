"""Model selection: cross-validate hyperparameters, tune the threshold out of fold, then evaluate on the test set."""

import json
from collections.abc import Container, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.config import TIE_ABS_TOLERANCE, TIE_REL_TOLERANCE, ThresholdRule
from holdfast.functions.metrics import (
    THRESHOLD_PREDICTION_SQL,
    DEFAULT_PREDICTION_SQL,
    OBJECTIVE_METRIC_SQL,
    REPORTED_METRICS,
)
from holdfast.functions.numbers import array_stddev_pop, array_mean
from holdfast.learning.challengers import Challenger, challenger_scores, fit_challengers
from holdfast.learning.dataset import ModelData
from holdfast.learning.forest import Forest, fit_forests, score_forest, validate_forests
from holdfast.learning.network import Network, fit_networks, validate_networks
from holdfast.learning.passes import score_rows
from holdfast.learning.settings import (
    ChallengerSetting,
    ForestSetting,
    NetworkSetting,
    Setting,
)
from holdfast.operators import ranking, thresholds
from holdfast.operators.encoding import ALL_FOLDS
from holdfast.schema import OBJECTIVES
from holdfast.sources.storage import materialize
from holdfast.sources.tables import create_local_table

TEST_RESULT_COLUMNS = ("threshold", *REPORTED_METRICS, "n_test", "n_test_positive")

# Round cross-validation means to this many decimals so that floating-point noise cannot break ties.
MEAN_DECIMALS = 14


@dataclass(frozen=True)
class Search:
    """A hyperparameter search that optimizes the objective of ``rule``. The selected model inherits ``name``."""

    name: str
    settings: Sequence[Setting]
    rule: ThresholdRule

    def __post_init__(self) -> None:
        if not self.settings:
            raise ValueError(f"search {self.name} has no settings to try")


def _filter_trials_by_type[Kind](
    trials: Mapping[int, Setting], setting_type: type[Kind]
) -> dict[int, Kind]:
    return {
        trial: setting
        for trial, setting in trials.items()
        if isinstance(setting, setting_type)
    }


@dataclass(frozen=True)
class Fits:
    """Fitted non-forest models, which are small enough to keep in memory for every trial and scope."""

    networks: Sequence[tuple[int, Network]]
    challengers: Sequence[Challenger]

    @classmethod
    def of(
        cls, data: ModelData, trials: Mapping[int, Setting], scopes: Sequence[int]
    ) -> "Fits":
        networks = fit_networks(
            data, _filter_trials_by_type(trials, NetworkSetting), scopes
        )
        return cls(
            networks,
            fit_challengers(
                data, _filter_trials_by_type(trials, ChallengerSetting), scopes
            ),
        )

    def scores(self, data: ModelData, trials: Container[int]) -> list[DataFrame]:
        """Score all rows in each model's scope for the given trials."""
        networks = [
            (trial, network) for trial, network in self.networks if trial in trials
        ]
        challengers = [
            challenger for challenger in self.challengers if challenger.trial in trials
        ]
        families = (score_rows, networks), (challenger_scores, challengers)
        return [score_fn(data, models) for score_fn, models in families if models]


@dataclass(frozen=True)
class ScoredForest:
    """A ``forest`` fitted on all folds, with the materialized out-of-fold scores for the same setting."""

    forest: Forest
    out_of_fold: DataFrame


def _fit_and_score_forests(
    data: ModelData, settings: Iterable[Setting]
) -> dict[Setting, ScoredForest]:
    """Fit each distinct forest setting on every scope and materialize its out-of-fold scores."""
    forest_settings = [
        setting
        for setting in dict.fromkeys(settings)
        if isinstance(setting, ForestSetting)
    ]
    return {
        forest.setting: ScoredForest(
            forest.on([ALL_FOLDS]),
            materialize(score_forest(data, forest.on(data.folds))),
        )
        for forest in fit_forests(data, forest_settings, [ALL_FOLDS, *data.folds])
    }


@dataclass(frozen=True)
class CrossValidation:
    """Cross-validation results: ``trials`` by ID, per-fold ``fits``, and a ``leaderboard`` by search and setting."""

    trials: Mapping[int, Setting]
    fits: Fits
    leaderboard: DataFrame

    def winners(self) -> dict[str, Row]:
        """Return the best leaderboard row for each search, keyed by search name."""
        return {row.model: row for row in self.leaderboard.filter("is_best").collect()}


@dataclass(frozen=True)
class TunedModel:
    """The best model from a search. Only ``test`` uses held-out data; ``forest``, if set, is fitted on all folds."""

    search: Search
    setting: Setting
    features: Sequence[str]
    fold_scores: Sequence[float]
    cv_score: float
    threshold: float
    oof_precision: float
    leaderboard: DataFrame
    threshold_table: DataFrame
    test: Row
    forest: Forest | None

    @property
    def name(self) -> str:
        return self.search.name


def build_trial_table(spark: SparkSession, trials: Mapping[int, Setting]) -> DataFrame:
    """Return one row per trial with its model family and JSON-encoded hyperparameters."""
    rows = [
        (trial, setting.family, json.dumps(setting.parameters))
        for trial, setting in trials.items()
    ]
    return create_local_table(spark, rows, "trial int, family string, params string")


def aggregate_fold_metrics(
    fold_metrics_df: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Aggregate each metric by ``keys`` into ``<metric>_folds`` (in fold order), ``_mean`` and population ``_std``."""
    grouped_df = fold_metrics_df.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("fold", *metrics))).alias("folds")
    )
    summary_cols = {}
    for metric in metrics:
        summary_cols[f"{metric}_folds"] = F.col(f"folds.{metric}")
        summary_cols[f"{metric}_mean"] = F.round(
            array_mean(f"folds.{metric}"), MEAN_DECIMALS
        )
        summary_cols[f"{metric}_std"] = array_stddev_pop(f"folds.{metric}")
    return grouped_df.withColumns(summary_cols).drop("folds")


def is_best(score_col: str, tie_break_col: str, *keys: str) -> Column:
    """Flag the highest-scoring row in each ``keys`` partition, breaking ties by the lowest ``tie_break_col``."""
    return (
        F.row_number().over(
            Window.partitionBy(*keys).orderBy(F.desc(score_col), tie_break_col)
        )
        == 1
    )


def cross_validate(
    data: ModelData,
    searches: Sequence[Search],
    fitted_forests: Mapping[Setting, ScoredForest] | None = None,
) -> CrossValidation:
    """Cross-validate all searches on the same folds, deduplicating settings shared between searches.

    Each search selects the setting with the highest mean objective, breaking ties by the lowest ``place``. Settings
    in ``fitted_forests`` are evaluated from their existing out-of-fold scores.
    """
    spark, fitted_forests = data.training.sparkSession, fitted_forests or {}
    trials = dict(
        enumerate(
            dict.fromkeys(setting for search in searches for setting in search.settings)
        )
    )
    trial_by_setting = {setting: trial for trial, setting in trials.items()}
    candidate_rows = [
        (search.name, search.rule.objective, position, trial_by_setting[setting])
        for search in searches
        for position, setting in enumerate(search.settings, start=1)
    ]
    candidates_df = create_local_table(
        spark, candidate_rows, "model string, objective string, place int, trial int"
    )

    # Most trials are discarded, so aggregate their scores into confusion counts as they are computed.
    fits = Fits.of(data, trials, data.folds)
    score_dfs = [
        fitted.out_of_fold.withColumn("trial", F.lit(trial_by_setting[setting]))
        for setting, fitted in fitted_forests.items()
    ]
    if fits.challengers:
        score_dfs.append(challenger_scores(data, fits.challengers))
    metric_dfs = [
        ranking.confusion(df, ["trial", "fold"], DEFAULT_PREDICTION_SQL)
        for df in score_dfs
    ]
    if fits.networks:
        metric_dfs.append(validate_networks(data, fits.networks))
    if forest_trials := {
        trial: setting
        for trial, setting in _filter_trials_by_type(trials, ForestSetting).items()
        if setting not in fitted_forests
    }:
        non_recall_trials = {
            trial for _, objective, _, trial in candidate_rows if objective != "recall"
        }
        metric_dfs.append(
            validate_forests(
                data,
                forest_trials,
                for_recall=frozenset(forest_trials) - non_recall_trials,
            )
        )
    fold_metrics_df = reduce(
        DataFrame.union, [df.select("trial", "fold", *OBJECTIVES) for df in metric_dfs]
    )
    fold_metrics_df = fold_metrics_df.join(F.broadcast(candidates_df), "trial")
    leaderboard = (
        aggregate_fold_metrics(
            fold_metrics_df.withColumn("cv", F.expr(OBJECTIVE_METRIC_SQL)),
            candidates_df.columns,
            ["cv"],
        )
        .withColumnRenamed("cv_folds", "fold_scores")
        .withColumn("is_best", is_best("cv_mean", "place", "model"))
        .join(build_trial_table(spark, trials), "trial")
    )
    return CrossValidation(trials, fits, materialize(leaderboard))


def tune(data: ModelData, searches: Sequence[Search]) -> list[TunedModel]:
    """Select the best setting for each search and tune its threshold on the out-of-fold scores of all training rows.

    The final model, fitted on all folds, is evaluated on the test set once, after selection is complete.
    """
    if not data.n_held_out:
        raise ValueError("there are no test rows to measure the tuned models on")
    spark = data.training.sparkSession
    # A forest that is its search's only candidate is always selected, so fit it up front and reuse the results.
    fitted_forests = _fit_and_score_forests(
        data,
        (search.settings[0] for search in searches if len(set(search.settings)) == 1),
    )
    cv_results = cross_validate(data, searches, fitted_forests)
    best_rows = cv_results.winners()
    best_trials_df = create_local_table(
        spark,
        [(name, row.trial) for name, row in best_rows.items()],
        "model string, trial int",
    )

    best_settings = {
        row.trial: cv_results.trials[row.trial] for row in best_rows.values()
    }
    fitted_forests |= _fit_and_score_forests(
        data,
        (
            setting
            for setting in best_settings.values()
            if setting not in fitted_forests
        ),
    )
    best_forests = {
        trial: fitted_forests[setting]
        for trial, setting in best_settings.items()
        if setting in fitted_forests
    }

    def union_scores(fits: Fits, forest_score_dfs: Iterable[DataFrame]) -> DataFrame:
        trial_dfs = [
            df.withColumn("trial", F.lit(trial))
            for trial, df in zip(best_forests, forest_score_dfs, strict=True)
        ]
        return reduce(
            DataFrame.unionByName,
            [*trial_dfs, *map(materialize, fits.scores(data, best_settings))],
        )

    rules = {search.name: search.rule for search in searches}
    oof_scores_df = union_scores(
        cv_results.fits, (fitted.out_of_fold for fitted in best_forests.values())
    ).join(F.broadcast(best_trials_df), "trial")
    sweep_df = materialize(thresholds.sweep_by_rule(oof_scores_df, "model", rules))
    best_thresholds = {
        row.model: row
        for row in thresholds.select_best_rows(
            sweep_df, ["model"], thresholds.within_guardrails()
        ).collect()
    }

    threshold_rows = [
        (name, row.trial, best_thresholds[name].threshold)
        for name, row in best_rows.items()
    ]
    thresholds_df = create_local_table(
        spark, threshold_rows, "model string, trial int, threshold double"
    )
    forest_test_dfs = (
        materialize(score_forest(data, fitted.forest))
        for fitted in best_forests.values()
    )
    test_scores_df = union_scores(
        Fits.of(data, best_settings, [ALL_FOLDS]), forest_test_dfs
    ).join(F.broadcast(thresholds_df), "trial")
    test_metrics = {
        row.model: row
        for row in ranking.evaluate(
            test_scores_df, ["model", "threshold"], THRESHOLD_PREDICTION_SQL
        ).collect()
    }

    def build_tuned_model(search: Search) -> TunedModel:
        best_row = best_rows[search.name]
        model_filter = F.col("model") == search.name
        setting = best_settings[best_row.trial]
        selected_features = (
            setting.features if isinstance(setting, NetworkSetting) else None
        )
        return TunedModel(
            search=search,
            setting=setting,
            features=selected_features or data.encodings[ALL_FOLDS].feature_names,
            fold_scores=best_row.fold_scores,
            cv_score=best_row.cv_mean,
            threshold=best_thresholds[search.name].threshold,
            oof_precision=best_thresholds[search.name].precision,
            leaderboard=cv_results.leaderboard.filter(model_filter).drop("trial"),
            threshold_table=sweep_df.filter(model_filter).select(
                "threshold", *REPORTED_METRICS
            ),
            test=test_metrics[search.name],
            forest=(
                best_forests[best_row.trial].forest
                if best_row.trial in best_forests
                else None
            ),
        )

    return [build_tuned_model(search) for search in searches]


def select_best_by_recall(baseline: TunedModel, candidate: TunedModel) -> TunedModel:
    """Prefer ``candidate`` only if its mean CV recall is higher, or nearly tied with higher out-of-fold precision."""
    tolerance = TIE_ABS_TOLERANCE + TIE_REL_TOLERANCE * abs(baseline.cv_score)
    wins_tie = (
        abs(candidate.cv_score - baseline.cv_score) <= tolerance
        and candidate.oof_precision > baseline.oof_precision
    )
    return candidate if candidate.cv_score > baseline.cv_score or wins_tie else baseline


def select_best_by_score(models: Sequence[TunedModel]) -> TunedModel:
    """Return the model with the highest mean cross-validation score, taking the first on ties."""
    return max(models, key=lambda model: model.cv_score)


def summarize(spark: SparkSession, models: Sequence[TunedModel]) -> DataFrame:
    """Return one row per tuned model, sorted by name, with its selection details and ``TEST_RESULT_COLUMNS``."""
    rows = []
    for model in sorted(models, key=lambda model: model.name):
        params, test_row = json.dumps(model.setting.parameters), model.test
        metadata = (
            model.name,
            model.search.rule.objective,
            model.setting.family,
            model.features,
            params,
        )
        cv_summary = (model.cv_score, model.oof_precision, model.threshold)
        rows.append(
            (
                *metadata,
                *cv_summary,
                *(test_row[name] for name in REPORTED_METRICS),
                test_row.n,
                test_row.fn + test_row.tp,
            )
        )
    schema = """
        model string, objective string, family string, features array<string>, best_params string,
        cv_score double, oof_precision double, threshold double,
        accuracy double, recall double, precision double, f1 double, roc_auc double, pr_auc double,
        tn_fp_fn_tp array<bigint>, n_test bigint, n_test_positive bigint"""
    return create_local_table(spark, rows, schema)
