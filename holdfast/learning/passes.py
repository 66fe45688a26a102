"""Helpers for training and scoring many models in shared passes over an experiment's data."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import holdfast
from holdfast.learning.dataset import MIN_PARTITIONS, ModelData
from holdfast.operators.encoding import Design, Encoding
from holdfast.schema import LABEL, ROW_ID

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(holdfast)

SCORES_SCHEMA = f"trial int, {ROW_ID} bigint, fold int, label int, score double"

# Maximum number of partition results merged by a single task.
FAN_IN = 16
_PARTIAL_SUMS_SCHEMA = "key int, part int, total array<double>"


class Classifier(Protocol):
    """A model fitted on a subset of its scope's standardised features."""

    scope: int
    features: Sequence[str]

    def probability(self, design: Design) -> np.ndarray: ...


def sigmoid(margin: np.ndarray) -> np.ndarray:
    exp_neg_abs = np.exp(-np.abs(margin))
    return np.where(margin >= 0, 1, exp_neg_abs) / (1 + exp_neg_abs)


def column(rows: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    return np.asarray(rows[name])


def exclude_fold[Rows: (pa.Table, pa.RecordBatch)](rows: Rows, scope: int) -> Rows:
    """Return the training rows for a scope by filtering out its held-out fold."""
    return rows.filter(column(rows, "fold") != scope)


def select_required_columns(df: DataFrame, encodings: Iterable[Encoding]) -> DataFrame:
    """Select the row ID, fold and label columns, plus the predictors used by the encodings."""
    predictors = dict.fromkeys(
        name for encoding in encodings for name in encoding.column_names
    )
    return df.select(ROW_ID, "fold", LABEL, *predictors)


def on_fit_sample[Job](
    data: ModelData,
    jobs: Sequence[Job],
    work: Callable[[Job, pa.Table], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run each job in its own task, where ``work`` reads the fit sample and yields the job's output rows.

    Each task scans the stored sample directly, so no training data is collected or broadcast.
    """
    return run_on_stored_rows(data.fit_sample, jobs, work, schema)


def run_on_stored_rows[Job](
    df: DataFrame,
    jobs: Sequence[Job],
    work: Callable[[Job, pa.Table], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run jobs as in ``on_fit_sample``, but on any stored table of bounded size."""

    def run_job(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        (job_id,) = table["_job"].unique().to_pylist()
        table = table.drop_columns("_job").sort_by(ROW_ID)
        yield from work(jobs[job_id], table)

    job_ids_df = df.sparkSession.range(len(jobs), numPartitions=len(jobs)).toDF("_job")
    return (
        df.coalesce(1)
        .crossJoin(job_ids_df.hint("shuffle_replicate_nl"))
        .mapInArrow(run_job, schema)
    )


def _make_partial_batch(
    key: int, partition_id: int, total: np.ndarray
) -> pa.RecordBatch:
    totals = pa.ListArray.from_arrays([0, total.size], total.ravel())
    return pa.record_batch(
        {"key": np.int32([key]), "part": np.int32([partition_id]), "total": totals}
    )


def _sum_partials(partials: pa.Table) -> dict[int, np.ndarray]:
    totals: dict[int, np.ndarray] = {}
    keys = column(partials, "key").tolist()
    for i in np.argsort(column(partials, "part"), kind="stable"):
        totals[keys[i]] = totals.get(keys[i], 0) + np.asarray(
            partials["total"][i].values
        )
    return totals


def _merge_partials(partials: pa.Table) -> pa.Table:
    ((key, total),) = _sum_partials(partials).items()
    return pa.Table.from_batches(
        [_make_partial_batch(key, partials["merged"][0].as_py(), total)]
    )


def tree_sum_by_key(
    df: DataFrame, map_fn: Callable[[pa.RecordBatch], Iterable[tuple[int, np.ndarray]]]
) -> dict[int, np.ndarray]:
    """Apply ``map_fn`` to each batch of a materialized DataFrame and sum the flattened output arrays by key.

    Partial sums are merged by tree aggregation until only a few remain to collect. The merge order is fixed, so
    reruns give bit-identical results.
    """

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for key, values in map_fn(batch):
                totals[key] = totals.get(key, 0) + values.astype(np.float64)
        for key, total in totals.items():
            yield _make_partial_batch(key, TaskContext.get().partitionId(), total)

    partials = df.mapInArrow(sum_partition, _PARTIAL_SUMS_SCHEMA)
    n_partitions = df.rdd.getNumPartitions()
    while n_partitions > MIN_PARTITIONS:
        groups = partials.withColumn("merged", F.expr(f"part DIV {FAN_IN}")).groupBy(
            "key", "merged"
        )
        partials = groups.applyInArrow(_merge_partials, _PARTIAL_SUMS_SCHEMA)
        n_partitions = math.ceil(n_partitions / FAN_IN)
    return _sum_partials(partials.toArrow())


def score_rows(data: ModelData, models: Sequence[tuple[int, Classifier]]) -> DataFrame:
    """Score each ``(trial, model)`` pair on its scope's held-out rows, in a single pass without a shuffle."""
    features = {name for _, model in models for name in model.features}
    scopes = dict.fromkeys(model.scope for _, model in models)
    encodings = {scope: data.encodings[scope].behind(features) for scope in scopes}

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for scope, encoding in encodings.items():
                rows = batch.filter(column(batch, "fold") == scope)
                design = encoding.design(rows)
                for trial, model in models:
                    if model.scope == scope:
                        scores = model.probability(
                            design.only(encoding.positions(model.features))
                        )
                        trials = np.full(len(scores), trial, np.int32)
                        columns = [
                            trials,
                            rows[ROW_ID],
                            rows["fold"],
                            rows[LABEL],
                            scores,
                        ]
                        yield pa.record_batch(
                            columns, names=["trial", ROW_ID, "fold", "label", "score"]
                        )

    return select_required_columns(
        data.scored_by(list(scopes)), encodings.values()
    ).mapInArrow(score_partition, SCORES_SCHEMA)
