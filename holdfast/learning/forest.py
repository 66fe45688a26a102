"""Random forests and extremely randomised trees: trained in parallel, stored as a table, and scored without a shuffle.

Trees are distributed across tasks, which all read the same size-limited fit sample. Each fitted tree is one row of a
Parquet table. Scoring broadcasts that table in size-limited pages and does not need the training data.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from holdfast.functions.metrics import (
    CONFUSION_COLUMNS,
    DEFAULT_PREDICTION_SQL,
    confusion_counts,
    confusion_metrics,
)
from holdfast.functions.numbers import safe_divide
from holdfast.learning.dataset import ModelData
from holdfast.learning.passes import (
    column,
    on_fit_sample,
    run_on_stored_rows,
    exclude_fold,
)
from holdfast.learning.settings import ForestSetting, TreeParams
from holdfast.learning.trees import LEAF, Cases, TreeBuilder, TreeBatch
from holdfast.operators.encoding import ALL_FOLDS, Encoding, impute_column
from holdfast.schema import LABEL, ROW_ID
from holdfast.sources.outputs import OutputFolder
from holdfast.sources.storage import materialize, temporary_table
from holdfast.sources.tables import create_local_table

# Approximate size of one broadcast page of trees. Larger forests are scored in multiple passes.
PAGE_BYTES = 64 << 20

# Per-task batch limits: (tree, row) pairs for training, (tree, row) pairs for traversal, and trees traversed together.
_PAIRS_GROWN = 400_000
_PAIRS_WALKED = 60_000
_TREES_WALKED = 25
_TASKS_PER_CORE = 3
# Estimated cost, in full levels, of a tree with no depth limit.
_MAX_LEVELS = 40

# Routing validation rows through a tree during training pays off once at most this fraction of a fold is undecided.
_UNDECIDED_FRACTION_THRESHOLD = 0.5
# Upper bound on the floating-point error in a sum of votes.
_VOTE_TOLERANCE = 1e-6

_NODE_DTYPES = {"feature": np.int32, "cut": np.float32, "probability": np.float32}
_TREES_SCHEMA = """trial int, scope int, tree int, n_nodes bigint, feature binary, cut binary, probability binary,
            feature_names array<string>, gain_shares array<double>"""


def build_tree_inputs(encoding: Encoding, rows: pa.Table | pa.RecordBatch) -> Cases:
    """Encode rows as float32 tree inputs, imputing missing values and clipping to the float32 range."""
    float32_max = np.finfo(np.float32).max
    imputed = [
        impute_column(rows, numeric).clip(-float32_max, float32_max)
        for numeric in encoding.usable_numeric
    ]
    category_indices = [nominal.places(rows) for nominal in encoding.nominal]
    return Cases(
        np.float32([*imputed, *category_indices]),
        [len(nominal.categories) for nominal in encoding.nominal],
    )


def get_tree_feature_names(encoding: Encoding) -> list[str]:
    """Return the names of the columns produced by ``build_tree_inputs``."""
    return [
        predictor.name for predictor in (*encoding.usable_numeric, *encoding.nominal)
    ]


@dataclass(frozen=True)
class _TreeTask:
    """The trees that one task trains on one scope, shared by trials that differ only in tree count and depth."""

    scope: int
    encoding: Encoding
    seed: int
    numbers: Sequence[int]
    trials: Mapping[int, ForestSetting]
    for_recall: frozenset[int] = frozenset()

    def steps(
        self, sample: pa.Table
    ) -> Iterator[Callable[..., tuple[TreeBatch, np.ndarray]]]:
        """Yield a ``TreeBuilder.grow`` partial per batch of trees, using the maximum depth each tree's trials need."""
        rows = exclude_fold(sample, self.scope)
        settings = list(self.trials.values())
        builder = TreeBuilder(
            build_tree_inputs(self.encoding, rows),
            column(rows, LABEL),
            settings[0].growth,
            self.seed,
        )
        for tree_ids in batched(self.numbers, math.ceil(_PAIRS_GROWN / rows.num_rows)):
            depths = [
                max(s.depth_limit for s in settings if tree_id < s.n_estimators)
                for tree_id in tree_ids
            ]
            yield partial(builder.grow, tree_ids, np.array(depths))


def _predict_by_depth(
    trees: TreeBatch, cases: Cases, depths: Iterable[float]
) -> dict[float, np.ndarray]:
    """Return a (trees, rows) array of churn probabilities for each truncation depth."""
    shape = (len(trees.sizes), cases.n_rows)
    node_ids = trees.reached(cases, depths)
    return {
        depth: trees.probability.take(nodes).reshape(shape).astype(float)
        for depth, nodes in node_ids.items()
    }


def _trial_votes(
    settings: Collection[ForestSetting], trees: TreeBatch, cases: Cases
) -> np.ndarray:
    """Return a (rows, settings) array of summed votes, applying each setting's tree count and depth limit."""
    votes = _predict_by_depth(
        trees, cases, {setting.depth_limit for setting in settings}
    )
    return np.column_stack(
        [
            votes[s.depth_limit][trees.numbers < s.n_estimators].sum(axis=0)
            for s in settings
        ]
    )


def _fit_tree_batches(stand: _TreeTask, sample: pa.Table) -> Iterator[pa.RecordBatch]:
    indicators = [
        name for nominal in stand.encoding.nominal for name in nominal.feature_names
    ]
    names = pa.array(
        [numeric.feature_name for numeric in stand.encoding.usable_numeric]
        + indicators,
        pa.string(),
    )
    for grow in stand.steps(sample):
        trees, gains = grow()
        tree_ids = trees.numbers
        feature_gains = np.zeros((len(tree_ids), len(names)))
        is_split = trees.feature != LEAF
        np.add.at(
            feature_gains,
            (
                np.arange(len(tree_ids)).repeat(trees.sizes)[is_split],
                trees.feature[is_split],
            ),
            gains[is_split],
        )
        tree_idx, feature_idx = feature_gains.nonzero()
        offsets, ends = (
            tree_idx.searchsorted(np.arange(len(tree_ids) + 1)),
            trees.sizes.cumsum()[:-1],
        )
        gain_shares = (
            feature_gains[tree_idx, feature_idx] / feature_gains.sum(axis=1)[tree_idx]
        )
        yield pa.record_batch(
            {
                "trial": np.full(len(tree_ids), min(stand.trials), np.int32),
                "scope": np.full(len(tree_ids), stand.scope, np.int32),
                "tree": tree_ids.astype(np.int32),
                "n_nodes": trees.sizes,
                **{
                    field: [
                        arr.tobytes() for arr in np.split(getattr(trees, field), ends)
                    ]
                    for field in _NODE_DTYPES
                },
                "feature_names": pa.ListArray.from_arrays(
                    offsets, names.take(feature_idx)
                ),
                "gain_shares": pa.ListArray.from_arrays(offsets, gain_shares),
            }
        )


def _deserialize_trees(page: pa.Table, scope: int) -> Iterator[TreeBatch]:
    for batch in (
        page.filter(column(page, "scope") == scope)
        .sort_by("tree")
        .to_batches(_TREES_WALKED)
    ):
        arrays = [
            np.frombuffer(b"".join(batch[field].to_pylist()), dtype)
            for field, dtype in _NODE_DTYPES.items()
        ]
        yield TreeBatch(column(batch, "tree"), column(batch, "n_nodes"), *arrays)


def _sum_votes(trees: TreeBatch, cases: Cases) -> np.ndarray:
    return _predict_by_depth(trees, cases, [math.inf])[math.inf].sum(axis=0)[:, None]


def _sum_feature_contributions(trees: TreeBatch, cases: Cases) -> np.ndarray:
    """Sum the probability changes along each row's decision paths by split column.

    Returns a (rows, columns + 1) array whose last column is the sum of the root probabilities.
    """
    width = len(cases.values) + 1
    sums = np.zeros(cases.n_rows * width)
    prev_nodes = np.full(len(trees.sizes) * cases.n_rows, -1)
    probability = np.append(trees.probability, 0.0)
    split_col = np.append(cases.column[trees.feature], width - 1)
    for paths, nodes in trees.walk(cases):
        parents, prev_nodes[paths] = prev_nodes[paths], nodes
        np.add.at(
            sums,
            paths % cases.n_rows * width + split_col[parents],
            probability[nodes] - probability[parents],
        )
    return sums.reshape(-1, width)


def _accumulate_tree_batch(
    df: DataFrame,
    page: Broadcast,
    encodings: Mapping[int, Encoding],
    sum_fn: Callable[[TreeBatch, Cases], np.ndarray],
) -> DataFrame:
    """Apply ``sum_fn`` to the page's trees in each row's ``_scope``, accumulating into the last column, ``_sums``."""

    def accumulate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        trees_by_scope = {
            scope: list(_deserialize_trees(page.value, scope)) for scope in encodings
        }
        for batch in batches:
            sums = np.array(batch["_sums"].flatten()).reshape(batch.num_rows, -1)
            for scope, encoding in encodings.items():
                row_indices = np.flatnonzero(column(batch, "_scope") == scope)
                for chunk in np.array_split(
                    row_indices, len(row_indices) * _TREES_WALKED // _PAIRS_WALKED + 1
                ):
                    cases = build_tree_inputs(encoding, batch.take(chunk))
                    sums[chunk] += sum(
                        sum_fn(trees, cases) for trees in trees_by_scope[scope]
                    )
            sums_array = pa.ListArray.from_arrays(
                np.arange(0, sums.size + 1, sums.shape[1]), sums.ravel()
            )
            yield pa.record_batch([*batch.columns[:-1], sums_array], batch.column_names)

    return df.mapInArrow(accumulate_partition, df.schema.toNullable())


def rank_features(importances: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``importance_rank`` within each model, breaking ties by ``feature_name``."""
    window = Window.partitionBy(*keys).orderBy(F.desc("importance"), "feature_name")
    return importances.withColumn("importance_rank", F.row_number().over(window))


@dataclass(frozen=True)
class Forest:
    """A forest fitted with one setting on one or more scopes, with an encoding per scope and a table row per tree."""

    setting: ForestSetting
    encodings: Mapping[int, Encoding]
    trees: DataFrame

    def on(self, scopes: Sequence[int]) -> "Forest":
        encodings = {scope: self.encodings[scope] for scope in scopes}
        return Forest(
            self.setting, encodings, self.trees.filter(F.col("scope").isin(*scopes))
        )

    def _with_sums(
        self,
        df: DataFrame,
        width: int,
        sum_fn: Callable[[TreeBatch, Cases], np.ndarray],
    ) -> DataFrame:
        n_bytes = (
            self.trees.agg(F.sum("n_nodes")).first()[0]
            * np.dtype(list(_NODE_DTYPES.items())).itemsize
        )
        trees_per_page = max(1, self.setting.n_estimators * PAGE_BYTES // n_bytes)
        scope = (
            F.lit(ALL_FOLDS) if list(self.encodings) == [ALL_FOLDS] else F.col("fold")
        )
        sums_df = df.select(
            "*", scope.alias("_scope"), F.array_repeat(F.lit(0.0), width).alias("_sums")
        )
        for start in range(0, self.setting.n_estimators, trees_per_page):
            trees = self.trees.filter(
                F.col("tree").between(start, start + trees_per_page - 1)
            )
            page = df.sparkSession.sparkContext.broadcast(
                trees.drop("feature_names", "gain_shares").toArrow()
            )
            sums_df = _accumulate_tree_batch(
                materialize(sums_df) if start else sums_df, page, self.encodings, sum_fn
            )
        return sums_df

    def with_score(self, df: DataFrame, name: str = "score") -> DataFrame:
        """Add the mean churn probability across trees. With multiple scopes, each row's ``fold`` selects its scope."""
        sums_df = self._with_sums(df, 1, _sum_votes)
        return sums_df.withColumn(
            name, F.col("_sums")[0] / self.setting.n_estimators
        ).drop("_scope", "_sums")

    def with_contributions(self, df: DataFrame) -> DataFrame:
        """Add ``base_score`` and a ``contributions`` map that attributes the rest of the score to the input columns.

        The change in probability at each split on a decision path is attributed to the split column.
        """
        names = get_tree_feature_names(self.encodings[ALL_FOLDS])
        sums_df = self.on([ALL_FOLDS])._with_sums(
            df, len(names) + 1, _sum_feature_contributions
        )
        means = F.transform("_sums", lambda total: total / self.setting.n_estimators)
        contributions = F.map_from_arrays(F.lit(names), F.slice(means, 1, len(names)))
        explained_df = sums_df.withColumns(
            {"base_score": F.element_at(means, -1), "contributions": contributions}
        )
        return explained_df.drop("_scope", "_sums")

    def importances(self) -> DataFrame:
        """Return the normalised Gini importance per ``scope`` and feature, averaged over trees that have a split."""
        features = [
            (scope, name, 0.0)
            for scope, encoding in self.encodings.items()
            for name in encoding.feature_names
        ]
        zeros_df = create_local_table(
            self.trees.sparkSession,
            features,
            "scope int, feature_name string, share double",
        )
        per_tree_df = self.trees.selectExpr(
            "scope", "inline(arrays_zip(feature_names, gain_shares))"
        )
        # Sum as decimals so the result does not depend on row order.
        total = F.expr("sum(CAST(share AS decimal(16, 15))) AS shares")
        sums_df = (
            zeros_df.union(per_tree_df).groupBy("scope", "feature_name").agg(total)
        )
        scope_total = F.sum("shares").over(Window.partitionBy("scope"))
        importance = safe_divide(
            F.col("shares").cast("double"), scope_total.cast("double")
        )
        return rank_features(
            sums_df.select("scope", "feature_name", importance.alias("importance")),
            ["scope"],
        )


def _get_largest_setting(trials: Mapping[int, ForestSetting]) -> ForestSetting:
    return max(trials.values(), key=lambda setting: setting.n_estimators)


def _estimate_total_levels(trials: Mapping[int, ForestSetting]) -> float:
    """Estimate the total number of levels in the trials' shared trees, the main driver of training time."""
    return sum(
        min(
            _MAX_LEVELS,
            max(
                setting.depth_limit
                for setting in trials.values()
                if tree_id < setting.n_estimators
            ),
        )
        for tree_id in range(_get_largest_setting(trials).n_estimators)
    )


def _fit_trees(
    data: ModelData,
    groups: Sequence[Mapping[int, ForestSetting]],
    scopes: Sequence[int],
) -> DataFrame:
    """Fit the shared trees of each trial group on each scope and return one row per tree."""
    n_trees = len(scopes) * sum(
        _get_largest_setting(trials).n_estimators for trials in groups
    )
    n_tasks = (
        _TASKS_PER_CORE * data.training.sparkSession.sparkContext.defaultParallelism
    )
    trees_per_task = max(math.ceil(n_trees / n_tasks), _PAIRS_GROWN // data.n_fit_rows)
    tasks = [
        _TreeTask(scope, data.encodings[scope], data.seed, tree_ids, trials)
        for trials in groups
        for tree_ids in batched(
            range(_get_largest_setting(trials).n_estimators), trees_per_task
        )
        for scope in scopes
    ]
    return on_fit_sample(data, tasks, _fit_tree_batches, _TREES_SCHEMA)


def fit_forests(
    data: ModelData,
    settings: Sequence[ForestSetting],
    scopes: Sequence[int] = (ALL_FOLDS,),
) -> list[Forest]:
    """Fit a forest per setting on each scope of the fit sample and write the trees to a table in the shared folder."""
    if not settings:
        return []
    fitted_df = _fit_trees(
        data, [{trial: setting} for trial, setting in enumerate(settings)], scopes
    )
    trees = OutputFolder(fitted_df.sparkSession, None, "forests").write_table(
        "trees", fitted_df
    )
    encodings = {scope: data.encodings[scope] for scope in scopes}
    return [
        Forest(s, encodings, trees.filter(F.col("trial") == i).drop("trial"))
        for i, s in enumerate(settings)
    ]


def score_forest(data: ModelData, forest: Forest) -> DataFrame:
    """Return (row_idx, fold, label, score) for every row scored by the forest's scopes, including unsampled rows."""
    scored_df = forest.with_score(data.scored_by(list(forest.encodings)))
    return scored_df.selectExpr(ROW_ID, "fold", f"{LABEL} AS label", "score")


def _predict_majority_votes(
    stand: _TreeTask, sample: pa.Table, cases: Cases, row_mask: np.ndarray
) -> np.ndarray:
    """Return a (rows, trials) array of whether each trial's mean vote exceeds 0.5, evaluating only ``row_mask`` rows.

    Votes are in [0, 1], so a row is decided early once its sum exceeds half the tree count or can no longer do so.
    Later trees only need the branches reached by undecided rows.
    """
    n_trees = np.array([setting.n_estimators for setting in stand.trials.values()])
    totals = np.zeros((cases.n_rows, len(n_trees)))
    undecided = np.flatnonzero(row_mask)
    undecided_cases = cases.only(undecided)
    for grow in stand.steps(sample):
        trees, _ = grow(
            undecided_cases
            if len(undecided) <= _UNDECIDED_FRACTION_THRESHOLD * cases.n_rows
            else None
        )
        totals[undecided] = votes = totals[undecided] + _trial_votes(
            stand.trials.values(), trees, undecided_cases
        )
        remaining = n_trees - trees.numbers[-1] - 1
        is_undecided = (
            (remaining > 0)
            & (2 * votes <= n_trees)
            & (2 * (votes + remaining) + _VOTE_TOLERANCE > n_trees)
        )
        undecided = undecided[is_undecided.any(axis=1)]
        if not len(undecided):
            break
        if len(undecided) < undecided_cases.n_rows:
            undecided_cases = cases.only(undecided)
    return 2 * totals > n_trees


def _count_confusion_in_sample(
    stand: _TreeTask, sample: pa.Table
) -> Iterator[pa.RecordBatch]:
    fold_rows = sample.filter(column(sample, "fold") == stand.scope)
    row_mask = (column(fold_rows, LABEL) == 1) | (
        not stand.for_recall.issuperset(stand.trials)
    )
    predictions = _predict_majority_votes(
        stand, sample, build_tree_inputs(stand.encoding, fold_rows), row_mask
    )
    for predicted, trial in zip(predictions.T, stand.trials, strict=True):
        counts = np.bincount(2 * column(fold_rows, LABEL) + predicted, minlength=4)
        yield pa.record_batch(
            [*np.int32([[trial], [stand.scope]]), *counts[:, None]],
            ["trial", "fold", *CONFUSION_COLUMNS],
        )


def _count_confusion_in_partitions(
    data: ModelData,
    trials: Mapping[int, ForestSetting],
    for_recall: frozenset[int] = frozenset(),
) -> list[Row]:
    """Compute confusion counts by scoring the existing training partitions with trees held in a temporary table."""
    encodings = {fold: data.encodings[fold] for fold in data.folds}
    settings = list(trials.values())
    trial_idx = F.col("place")
    df = data.training
    # A fold with no churners would be missing from the counts if its non-churners were filtered out.
    churners_in_every_fold = all(
        data.class_sizes_of(fold)[1] < data.class_sizes[1] for fold in data.folds
    )
    if for_recall.issuperset(trials) and churners_in_every_fold:
        df = df.filter(F.col(LABEL) == 1)
    with temporary_table(
        _fit_trees(data, [trials], data.folds), "trial-trees"
    ) as trees:
        forest = Forest(_get_largest_setting(trials), encodings, trees)
        sums_df = forest._with_sums(df, len(trials), partial(_trial_votes, settings))
        votes_df = sums_df.selectExpr(
            "fold", f"{LABEL} AS label", "posexplode(_sums) AS (place, total)"
        )
        n_trees = F.lit([setting.n_estimators for setting in settings])[trial_idx]
        scores_df = votes_df.withColumns(
            {"trial": F.lit(list(trials))[trial_idx], "score": F.col("total") / n_trees}
        )
        return (
            scores_df.groupBy("trial", "fold")
            .agg(*confusion_counts(DEFAULT_PREDICTION_SQL))
            .collect()
        )


def _with_metrics(counts: DataFrame, for_recall: frozenset[int]) -> DataFrame:
    """Add the metric columns. Counts and metrics that depend on non-churners are null for trials in ``for_recall``."""
    metrics = confusion_metrics()
    has_all_counts = ~F.col("trial").isin(sorted(for_recall))
    cols_to_mask = [
        name
        for name in (*CONFUSION_COLUMNS, *metrics)
        if name not in ("fn", "tp", "recall")
    ]
    return counts.withColumns(metrics).withColumns(
        {name: F.when(has_all_counts, F.col(name)) for name in cols_to_mask}
    )


def validate_forests(
    data: ModelData,
    settings: Mapping[int, ForestSetting],
    for_recall: frozenset[int] = frozenset(),
) -> DataFrame:
    """Return confusion counts and metrics per ``trial`` and ``fold`` at a 0.5 threshold, over all rows in the fold.

    Trees are trained on the fit sample and evaluated within the same task unless a fold is larger than that sample.
    Trials in ``for_recall`` only report ``fn``, ``tp`` and ``recall``, which only require scoring the fold's churners.
    """
    trials_by_params: dict[TreeParams, dict[int, ForestSetting]] = defaultdict(dict)
    for trial, setting in settings.items():
        trials_by_params[setting.growth][trial] = setting
    # Schedule the longest tasks first to avoid stragglers.
    groups = sorted(trials_by_params.values(), key=_estimate_total_levels, reverse=True)
    schema = "trial int, fold int, " + ", ".join(
        f"{name} bigint" for name in CONFUSION_COLUMNS
    )

    def build_tasks(folds: Sequence[int]) -> list[_TreeTask]:
        return [
            _TreeTask(
                fold,
                data.encodings[fold],
                data.seed,
                range(_get_largest_setting(trials).n_estimators),
                trials,
                for_recall,
            )
            for trials in groups
            for fold in folds
        ]

    if data.n_training == data.n_fit_rows:
        counts = on_fit_sample(
            data, build_tasks(data.folds), _count_confusion_in_sample, schema
        )
    elif data.n_training <= data.n_fit_rows * len(data.folds):
        tables = {fold: data.fit_sample_with_whole_fold(fold) for fold in data.folds}
        fold_counts = [
            run_on_stored_rows(
                table, build_tasks([fold]), _count_confusion_in_sample, schema
            )
            for fold, table in tables.items()
        ]
        counts = reduce(DataFrame.union, fold_counts)
    else:
        rows = [
            row
            for trials in groups
            for row in _count_confusion_in_partitions(data, trials, for_recall)
        ]
        counts = create_local_table(data.training.sparkSession, rows, schema)
    return _with_metrics(counts, for_recall)
