"""MLlib's gradient-boosted trees and linear support vector machine, as challengers to the forests."""

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import GBTClassifier, LinearSVC
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.learning.dataset import ROWS_PER_PARTITION, ModelData
from holdfast.learning.settings import BoostingSetting, ChallengerSetting
from holdfast.schema import LABEL, ROW_ID
from holdfast.sources.storage import materialize

# Each fit is a long chain of small jobs, so several run at once. But each also caches its rows, at some hundred bytes
# a row, so fits that run together hold only about this many rows per core.
MAX_CONCURRENT_FITS = 8
CACHED_ROWS_PER_CORE = 1_000_000


def _build_feature_vectors(
    data: ModelData, rows: DataFrame, scope: int, scaled: bool
) -> DataFrame:
    encoding = data.encodings[scope]
    kept = [ROW_ID, "fold", f"{LABEL} AS label"]
    return encoding.add_vectors(encoding.apply(rows, kept, scaled=scaled)).select(
        ROW_ID, "fold", "label", "features"
    )


def _estimator(setting: ChallengerSetting, seed: int) -> Estimator:
    if isinstance(setting, BoostingSetting):
        shape = {
            "maxIter": setting.n_estimators,
            "maxDepth": setting.max_depth,
            "maxBins": setting.n_bins,
        }
        pace = {
            "stepSize": setting.learning_rate,
            "minInstancesPerNode": setting.min_samples_leaf,
        }
        return GBTClassifier(seed=seed, **shape, **pace)
    return LinearSVC(
        regParam=setting.penalty, maxIter=setting.max_passes, standardization=False
    )


@dataclass(frozen=True)
class Challenger:
    trial: int
    scope: int
    setting: ChallengerSetting
    model: Model


def fit_challengers(
    data: ModelData, settings: Mapping[int, ChallengerSetting], scopes: Sequence[int]
) -> list[Challenger]:
    """Fit each trial's model on all training rows of each scope."""

    def encode(key: tuple[int, bool]) -> DataFrame:
        vectors = _build_feature_vectors(
            data, data.training.filter(F.col("fold") != key[0]), *key
        )
        n_partitions = 1 + data.n_training // ROWS_PER_PARTITION
        return materialize(
            vectors.repartition(n_partitions, ROW_ID).sortWithinPartitions(ROW_ID)
        )

    def fit(job: tuple[int, int]) -> Challenger:
        trial, scope = job
        model = _estimator(settings[trial], data.seed).fit(
            training[scope, settings[trial].scaled]
        )
        return Challenger(trial, scope, settings[trial], model)

    room = (
        CACHED_ROWS_PER_CORE
        * data.training.sparkSession.sparkContext.defaultParallelism
    )
    with ThreadPoolExecutor(
        min(MAX_CONCURRENT_FITS, max(1, room // data.n_training))
    ) as pool:
        keys = list(product(scopes, {setting.scaled for setting in settings.values()}))
        training = dict(zip(keys, pool.map(encode, keys), strict=True))
        return list(pool.map(fit, product(settings, scopes)))


def challenger_scores(data: ModelData, challengers: Sequence[Challenger]) -> DataFrame:
    """Let each model score the rows of its scope, by the logistic function of its log-odds or margin."""
    keys = {(one.scope, one.setting.scaled) for one in challengers}
    vectors = {
        key: _build_feature_vectors(data, data.scored_by(key[:1]), *key) for key in keys
    }

    def scores(one: Challenger) -> DataFrame:
        margin = one.setting.margin_factor * vector_to_array(F.col("rawPrediction"))[1]
        scored = one.model.transform(vectors[one.scope, one.setting.scaled]).withColumn(
            "trial", F.lit(one.trial)
        )
        return scored.select(
            "trial", ROW_ID, "fold", "label", (1 / (1 + F.exp(-margin))).alias("score")
        )

    return reduce(DataFrame.union, map(scores, challengers))
