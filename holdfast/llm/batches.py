"""Shared utilities for Python tasks: Arrow batch slicing, word encoding and aggregation across partitions."""

import gc
import math
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import holdfast
from holdfast.llm.scratch import releasing_shuffles

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(holdfast)

# Approximate amount of text a task processes at a time. A single longer text is never split.
SLICE_BYTES = 4 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BLOCK_LENGTH = 1 << 17
_FAN_IN = 64
_PARTIAL_SUMS_SCHEMA = "block int, part int, total binary"


class _PickleByValue:
    """Wrapper that serializes a value with cloudpickle and unpickles as the value itself.

    Broadcasts use plain pickle, which would serialize this package's classes by reference.
    """

    def __init__(self, value: object) -> None:
        self.value = value

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (cloudpickle.dumps(self.value),)


def broadcast(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model whose size is bounded by its configuration. Read the value only in tasks, not on the driver."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to twice ``SLICE_BYTES``, unless the session already configures a limit.

    The JVM and Python each hold several off-heap copies of a batch, costing about 200 MB per core at Spark's default.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, 2 * SLICE_BYTES)


def freeze_worker_gc() -> None:
    """Exclude loaded modules from garbage collection, once per worker. Scanning them costs about 0.1 s per task."""
    if not gc.get_freeze_count():
        gc.collect()
        gc.freeze()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def chunk_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into consecutive chunks. A chunk may exceed ``target_size`` by less than its last item's size."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // target_size, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def chunk_texts(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    return chunk_by_size(np.asarray(pc.binary_length(texts).fill_null(0)), target_bytes)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``target_bytes`` in the ``text`` column."""
    for batch in batches:
        yield from (batch[chunk] for chunk in chunk_texts(batch["text"], target_bytes))
        # Workers are reused across jobs, and Arrow's pool would otherwise retain memory that numpy needs next.
        pa.default_memory_pool().release_unused()


def sum_segments(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Sum each segment ``values[offsets[i]:offsets[i + 1]]`` along the first axis. Empty segments sum to 0."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros((len(non_empty), *values.shape[1:]), dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and each string's offset. Nulls are treated as empty."""
    binary = strings.cast(pa.binary()).fill_null(b"")
    if not len(binary):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(binary) + 1, 4 * binary.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack segments of a numeric array into binary values, which Spark transfers much faster than numeric arrays."""
    bounds = (offsets * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(bounds), pa.py_buffer(values)],
    )


def as_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words. The words of text ``i`` are ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        return np.bincount(self.codes, minlength=len(self.distinct))


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace. Null and blank texts produce no words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = word_lists.flatten().dictionary_encode()
    lengths = np.asarray(word_lists.value_lengths().fill_null(0))
    return EncodedWords(
        encoded.dictionary, np.asarray(encoded.indices), lengths_to_offsets(lengths)
    )


def iter_time_steps(
    offsets: np.ndarray, backwards: bool = False, only: np.ndarray | bool = True
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each time step with the flat indices of its elements, one per active sequence.

    ``only`` is an optional mask of the sequences to include. Sequences are sorted by descending length, so those active
    at step ``t + 1`` are a prefix of those active at step ``t``.
    """
    lengths = np.diff(offsets) * only
    order = np.argsort(-lengths, kind="stable")
    starts = offsets[order]
    steps = range(lengths.max(initial=0))
    n_active = np.searchsorted(-lengths[order], -np.arange(len(steps))).tolist()
    for step in reversed(steps) if backwards else steps:
        yield step, starts[: n_active[step]] + step


def iter_time_major_batches(
    offsets: np.ndarray, target_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield time-major batches of about ``target_size`` elements as (flat indices, offset of each time step).

    The order matches ``iter_time_steps``. Sequences of similar length are batched together, as they vectorize best.
    """
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    for chunk in chunk_by_size(lengths[order], target_size):
        sequence_ids = order[chunk]
        steps = np.arange(lengths[sequence_ids[0]])
        n_active = np.searchsorted(-lengths[sequence_ids], -steps)
        step_offsets = lengths_to_offsets(n_active)
        batch_indices = np.arange(step_offsets[-1]) - step_offsets[:-1].repeat(n_active)
        yield offsets[sequence_ids].take(batch_indices) + steps.repeat(
            n_active
        ), step_offsets


def sum_partitions(
    df: DataFrame,
    length: int,
    dtype: type,
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
) -> np.ndarray:
    """Accumulate each partition's batches into a zero-initialized array and return the sum of those arrays.

    ``accumulate`` updates the array in place. Partial sums are merged block by block with a tree aggregation in a
    deterministic order. Only the final sum is collected to the driver.
    """

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(length, dtype)
        for batch in batches:
            accumulate(total, batch)
        partition_id = np.int32([TaskContext.get().partitionId()])
        for start in range(0, length, _BLOCK_LENGTH):
            if (block := total[start : start + _BLOCK_LENGTH]).any():
                yield pa.record_batch(
                    {
                        "block": np.int32([start]),
                        "part": partition_id,
                        "total": [block.tobytes()],
                    }
                )

    def merge_partial_sums(partials: pa.Table) -> pa.Table:
        total = sum(
            np.frombuffer(partial.as_buffer(), dtype)
            for partial in partials.sort_by("part")["total"]
        )
        return pa.table(
            {
                "block": partials["block"][:1],
                "part": partials["parent"][:1],
                "total": [total.tobytes()],
            }
        )

    sums_df = df.mapInArrow(aggregate_partition, _PARTIAL_SUMS_SCHEMA)
    for _ in range(math.ceil(math.log(max(2, df.rdd.getNumPartitions()), _FAN_IN))):
        grouped = sums_df.withColumn(
            "parent", F.expr(f"int(part DIV {_FAN_IN})")
        ).groupBy("block", "parent")
        sums_df = grouped.applyInArrow(merge_partial_sums, _PARTIAL_SUMS_SCHEMA)
    result = np.zeros(length, dtype)
    with releasing_shuffles(df.sparkSession):
        for start, _, block in sums_df.collect():
            result[start : start + _BLOCK_LENGTH] += np.frombuffer(block, dtype)
    return result
