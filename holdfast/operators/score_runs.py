"""Ranking metrics at scale: scores are shuffled as binary-encoded sorted runs instead of one row per score.

Each group is range-partitioned into slices at randomly sampled scores, so a large group is spread over many tasks.
Sampling affects only which slice a score is counted in, not the result.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import holdfast
from holdfast.sources.outputs import OutputFolder
from holdfast.sources.storage import broadcast_if_small

# Pickle this package by value so it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(holdfast)

# A task buffers about ROWS_AT_ONCE rows before sorting them into runs; a slice averages SLICE_SCORES scores.
ROWS_AT_ONCE, SLICE_SCORES = 1_000_000, 400_000

_RUN_SCHEMA = (
    "label int, _flagged boolean, scores binary, counts binary, edges array<double>"
)
_SEGMENT_SCHEMA = (
    "label int, _flagged boolean, scores binary, counts binary, _slice long, above long"
)
_SLICE_SUMS_SCHEMA = "tn long, fp long, fn long, tp long, ordered_pairs double, precision_sum double, n_scores long"


def _build_sorted_runs(
    table: pa.Table, rng: np.random.Generator
) -> list[pa.RecordBatch]:
    """Group by the non-score columns and return sorted distinct scores, their counts and sampled slice boundaries."""
    groups = table.group_by(
        table.drop_columns("score").column_names, use_threads=False
    ).aggregate([("score", "list")])
    runs = [
        np.unique(np.asarray(scores.values), return_counts=True)
        for scores in groups["score_list"]
    ]
    packed = {
        "scores": [scores.tobytes() for scores, _ in runs],
        "counts": [counts.astype(np.int32).tobytes() for _, counts in runs],
        "edges": [
            scores[rng.random(len(scores)) * SLICE_SCORES < 1] for scores, _ in runs
        ],
    }
    return pa.table(
        {name: groups[name] for name in table.column_names if name != "score"} | packed
    ).to_batches()


def _pack_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    n_rows = 0
    rng = np.random.default_rng(TaskContext.get().partitionId())
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= ROWS_AT_ONCE:
            yield from _build_sorted_runs(pa.Table.from_batches(buffer), rng)
            buffer, n_rows = [], 0
    if n_rows:
        yield from _build_sorted_runs(pa.Table.from_batches(buffer), rng)


def _split_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each run into one segment per slice of its group. ``above`` counts the run's rows in higher slices."""
    for batch in batches:
        segments = []
        for run_idx, (scores, counts, edges) in enumerate(
            zip(*batch.columns[-3:], strict=True)
        ):
            scores = np.frombuffer(scores.as_py())
            counts = np.frombuffer(counts.as_py(), np.int32)
            start, n_above = 0, counts.sum()
            for slice_id, end in enumerate(
                [*scores.searchsorted(edges.values), len(scores)]
            ):
                n_above -= counts[start:end].sum()
                segments.append(
                    (
                        run_idx,
                        scores[start:end].tobytes(),
                        counts[start:end].tobytes(),
                        slice_id,
                        n_above,
                    )
                )
                start = end
        run_indices, *arrays = map(pa.array, zip(*segments, strict=True))
        keys = batch.drop_columns(["scores", "counts", "edges"]).take(run_indices)
        yield pa.record_batch(
            [*keys.columns, *arrays],
            [*keys.column_names, "scores", "counts", "_slice", "above"],
        )


def _aggregate_slice(segments: pa.Table) -> dict[str, list]:
    labels, flagged, n_above = (
        np.asarray(segments[name]) for name in ("label", "_flagged", "above")
    )
    scores = [np.frombuffer(packed) for packed in segments["scores"].to_pylist()]
    counts = np.frombuffer(b"".join(segments["counts"].to_pylist()), np.int32)
    sizes = list(map(len, scores))
    confusion_counts = np.bincount(
        (2 * labels + flagged).repeat(sizes), counts, 4
    ).astype(np.int64)

    distinct, score_indices = np.unique(np.concatenate(scores), return_inverse=True)
    histogram = (
        np.bincount(2 * score_indices + labels.repeat(sizes), counts, 2 * len(distinct))
        .reshape(-1, 2)[::-1]
        .T
    )
    negatives, positives = histogram
    cum_negatives, cum_positives = (
        histogram.cumsum(axis=1) + np.bincount(labels, n_above, 2)[:, None]
    )
    ordered_pairs = (negatives * (cum_positives - positives / 2)).sum()
    precision_sum = (
        positives * (cum_positives / (cum_positives + cum_negatives))
    ).sum()
    sums = {
        name: [count]
        for name, count in zip(("tn", "fp", "fn", "tp"), confusion_counts, strict=True)
    }
    return sums | {
        "ordered_pairs": [ordered_pairs],
        "precision_sum": [precision_sum],
        "n_scores": [len(distinct)],
    }


def slice_sums(
    scored_df: DataFrame, keys: Sequence[str], prediction_sql: str
) -> DataFrame:
    """Compute additive partial aggregates per group and slice: confusion counts, ROC and PR AUC sums, and ``n_scores``.

    ``label`` and ``score`` must be non-null. Null keys are grouped like any other value.
    """

    def schema_with_keys(ddl: str) -> StructType:
        return StructType(
            [*scored_df.select(*keys).schema.toNullable(), *StructType.fromDDL(ddl)]
        )

    def sum_slice(segments: pa.Table) -> pa.Table:
        return pa.table(
            {key: segments[key][:1] for key in keys} | _aggregate_slice(segments)
        )

    df = scored_df.selectExpr(
        *keys,
        "int(label) AS label",
        f"({prediction_sql}) IS TRUE AS _flagged",
        "double(score) AS score",
    )
    runs = OutputFolder(df.sparkSession, None, "score-runs").write_table(
        "runs", df.mapInArrow(_pack_runs, schema_with_keys(_RUN_SCHEMA))
    )
    grouped = runs.withColumn("_group", F.struct(*keys))
    edges = grouped.groupBy("_group").agg(
        F.expr("sort_array(array_distinct(flatten(collect_list(edges)))) AS edges")
    )
    with_edges = (
        grouped.drop("edges")
        .join(broadcast_if_small(edges), "_group")
        .select(*runs.columns)
    )
    return (
        with_edges.mapInArrow(_split_runs, schema_with_keys(_SEGMENT_SCHEMA))
        .groupBy(*keys, "_slice")
        .applyInArrow(sum_slice, schema_with_keys(_SLICE_SUMS_SCHEMA))
    )
