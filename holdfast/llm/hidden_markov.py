"""A word-level hidden Markov language model, trained with Baum-Welch and scored with the scaled forward algorithm.

Each text is tokenized into ASCII-lowercased words followed by an end token. The expected count of every training word
in each state is stored in a distributed table, sharded by word hash. Texts are packed into blocks. In each pass, a
block fetches the counts for its own words only and sends updated counts back to their shards. Only parameters whose
size is independent of the vocabulary are collected to the driver: initial states, transitions, and the emissions of
the end token and the out-of-vocabulary (OOV) token.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from holdfast.llm.batches import (
    SLICE_BYTES,
    EncodedWords,
    as_binary,
    as_lists,
    limit_arrow_batch_size,
    flatten_bytes,
    iter_time_major_batches,
    lengths_to_offsets,
    freeze_worker_gc,
    split_words,
    sum_segments,
    slice_text_batches,
)
from holdfast.llm.scratch import materialize_table, stored_briefly

END, UNSEEN, FIRST_WORD = 0, 1, 2

# Additive smoothing pseudocount for every token, including the OOV token.
SMOOTHING = 0.1

# Approximate text size per block, and training text size per vocabulary shard. A word's counts are shuffled once for
# each block that contains it, so larger blocks reduce shuffle volume but use more task memory.
BLOCK_BYTES = 6 * SLICE_BYTES
SHARD_BYTES = 4 * SLICE_BYTES

# Blocks are processed in sequential waves, each of which frees its shuffle files. There is one wave per WAVE_BYTES of
# training text, up to WAVES.
WAVES, WAVE_BYTES = 4, 40 << 20

# Approximate number of tokens whose state posteriors a task keeps in memory. A single longer text can exceed this.
TOKENS_AT_ONCE = 1 << 19

# Posteriors are accumulated in chunks of this many tokens so that they fit in the CPU cache.
_TOKENS_ADDED = 2048
_FREQUENT_WORD_THRESHOLD = 4

SCORE_COLUMNS = ("n_tokens", "n_known", "train_tokens", "base_score", "score")

# Reserved shard ID for initial-state, transition and end-token counts, which are aggregated like word counts.
_CHAIN_SHARD = -1

# A slot is a word's index within its shard. Counts have shape (slots, states), and totals are their per-state sums.
_COUNTS_SCHEMA = "shard int, slots binary, counts binary, totals array<double>"
_BLOCKS_SCHEMA = """block long, wave int, symbols binary, offsets binary,
             needs array<struct<shard: int, words: binary, n: binary>>"""


def _view_as_complex(matrix: np.ndarray) -> np.ndarray:
    """View column pairs as complex numbers if the column count is even, halving the number of elements to add."""
    return (
        matrix
        if matrix.shape[1] % 2
        else matrix.view(np.result_type(matrix, np.complex64))
    )


class Chain(NamedTuple):
    """Initial-state, transition and emission parameters of an HMM, as probabilities or expected counts."""

    start: np.ndarray
    moves: np.ndarray
    emissions: np.ndarray

    @classmethod
    def view(cls, flat: np.ndarray, n_states: int) -> "Chain":
        rows = flat.reshape(-1, n_states)
        return cls(rows[0], rows[1 : 1 + n_states], rows[1 + n_states :])

    def _forward(
        self, symbols: np.ndarray, step_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the scaled forward probabilities, with shape (tokens, states), and their scaling factors.

        ``symbols`` must be ordered by ``iter_time_major_batches``. Each scaling factor is the probability of a symbol
        given all preceding symbols. Dividing by it prevents underflow.
        """
        alphas = self.emissions.take(symbols, axis=0)
        scales = np.empty((len(symbols), 1), self.start.dtype)
        predicted = self.start[None]
        ones = np.ones_like(self.start)[:, None]
        for start, end in pairwise(step_offsets.tolist()):
            alpha = alphas[start:end]
            alpha *= predicted[: end - start]
            alpha /= alpha.dot(ones, scales[start:end])
            predicted = alpha.dot(self.moves)
        return alphas, scales[:, 0]

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, marginalised over all state paths."""
        conditionals = np.empty(len(symbols))
        for positions, step_offsets in iter_time_major_batches(
            offsets, math.ceil(TOKENS_AT_ONCE / 2)
        ):
            conditionals[positions] = self._forward(
                symbols.take(positions), step_offsets
            )[1]
        return sum_segments(np.log10(conditionals, out=conditionals), offsets)

    def add_expected_counts(
        self, counts: "Chain", symbols: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Run the E-step on the given sequences, updating ``counts`` in place."""
        for positions, step_offsets in iter_time_major_batches(offsets, TOKENS_AT_ONCE):
            self._smooth(counts, symbols.take(positions).astype(np.intp), step_offsets)

    def _smooth(
        self, counts: "Chain", symbols: np.ndarray, step_offsets: np.ndarray
    ) -> None:
        """Compute state posteriors by forward filtering and backward smoothing, and add them to ``counts``."""
        posteriors, _ = self._forward(symbols, step_offsets)
        transition_weights = np.zeros(self.moves.shape)
        transposed_transitions = self.moves.T.copy()
        steps = (
            posteriors[start:end]
            for end, start in pairwise(step_offsets[::-1].tolist())
        )
        for next_step, current_step in pairwise(steps):
            active = current_step[: len(next_step)]
            posterior_ratio = next_step / active.dot(self.moves)
            transition_weights += active.T.dot(posterior_ratio)
            active *= posterior_ratio.dot(transposed_transitions)
        counts.start[:] += posteriors[: step_offsets[1]].sum(axis=0)
        counts.moves[:] += transition_weights * self.moves

        # Accumulate frequent symbols from zero: in float32, small posteriors are lost when added to large totals.
        frequent = np.flatnonzero(np.bincount(symbols) >= _FREQUENT_WORD_THRESHOLD)
        saved_counts, counts.emissions[frequent] = counts.emissions[frequent], 0
        totals = _view_as_complex(counts.emissions)
        increments = _view_as_complex(posteriors)
        width = increments.shape[1]
        columns = np.tile(np.arange(width), _TOKENS_ADDED)
        for start in range(0, len(symbols), _TOKENS_ADDED):
            chunk = slice(start, start + _TOKENS_ADDED)
            row_offsets = (symbols[chunk] * width).repeat(width)
            np.add.at(
                totals.ravel(),
                row_offsets + columns[: len(row_offsets)],
                increments[chunk].ravel(),
            )
        counts.emissions[frequent] += saved_counts


@dataclass(frozen=True)
class Estimate:
    """A chain that emits only ``END`` and ``UNSEEN``, plus the per-state normalisers for word emission counts."""

    chain: Chain
    norms: np.ndarray

    @classmethod
    def of(cls, counts: Chain, word_totals: np.ndarray, n_words: int) -> "Estimate":
        """Run the M-step from the chain's counts and the per-state totals of ``n_words`` distinct words."""
        start = counts.start + SMOOTHING
        transitions = counts.moves + SMOOTHING
        occupancy = counts.emissions.sum(axis=0) + word_totals
        prior = SMOOTHING * (occupancy + 1) / (occupancy + 1).sum()
        norms = occupancy + prior * (FIRST_WORD + n_words)
        emissions = (counts.emissions + prior) / norms
        return cls(
            Chain(
                start / start.sum(),
                transitions / transitions.sum(axis=1, keepdims=True),
                emissions,
            ),
            norms,
        )

    def with_words(self, word_counts: pa.Table, dtype: type) -> Chain:
        """Return the chain extended with emission probabilities for a block's words, given their fetched counts."""
        start, transitions, special_emissions = (
            param.astype(dtype) for param in self.chain
        )
        counts = (
            np.frombuffer(word_counts["counts"][i].as_buffer(), np.float32)
            for i in np.argsort(word_counts["shard"])
        )
        emissions = np.concatenate([special_emissions.ravel(), *counts]).reshape(
            -1, len(start)
        )
        emissions[FIRST_WORD:] /= self.norms.astype(dtype)
        emissions[FIRST_WORD:] += special_emissions[UNSEEN]
        return Chain(start, transitions, emissions)


@dataclass(frozen=True)
class Vocabulary:
    """The ``n_words`` distinct training words. ``table`` has one row per shard, with its words and their counts."""

    table: DataFrame
    n_shards: int
    n_words: int
    n_texts: int
    n_tokens: int


@dataclass(frozen=True)
class HiddenMarkovModel:
    """A fitted model. ``state_counts`` has one row per shard, with the per-state counts of each of its words."""

    estimate: Estimate
    vocabulary: Vocabulary
    state_counts: DataFrame


def _unpack_arrays(values: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Deserialize binary values into a single concatenated array of ``dtype``."""
    return flatten_bytes(
        values.chunk(0) if values.num_chunks == 1 else values.combine_chunks()
    )[0].view(dtype)


def _pack_words(words: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pc.binary_join(as_lists(words, offsets), b" ")


def _unpack_words(table: pa.Table) -> pa.ListArray:
    return pc.split_pattern(table["words"].combine_chunks(), " ")


def _get_corpus_size(docs: DataFrame) -> tuple[int, int]:
    """Return the number of texts and their total size in bytes."""
    return docs.agg(F.count("*"), F.zeroifnull(F.sum(F.octet_length("text")))).first()


def _n_waves(n_bytes: int, n_shards: int) -> int:
    return max(1, math.ceil(n_bytes / max(WAVE_BYTES, n_shards * SHARD_BYTES / WAVES)))


def _concat_slices(
    slices: Sequence[tuple[pa.RecordBatch, EncodedWords]],
) -> tuple[pa.RecordBatch, EncodedWords]:
    """Concatenate slices and re-encode their words with a shared dictionary."""
    batches, parts = zip(*slices, strict=True)
    encoded = pa.concat_arrays([part.distinct for part in parts]).dictionary_encode()
    code_maps = np.split(
        np.asarray(encoded.indices),
        np.cumsum([len(part.distinct) for part in parts[:-1]], dtype=int),
    )
    codes = np.concatenate(
        [
            code_map.take(part.codes)
            for code_map, part in zip(code_maps, parts, strict=True)
        ]
    )
    offsets = lengths_to_offsets(
        np.concatenate([np.diff(part.offsets) for part in parts])
    )
    return pa.Table.from_batches(batches).combine_chunks().to_batches()[
        0
    ], EncodedWords(encoded.dictionary, codes, offsets)


def _split_texts(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[tuple[pa.RecordBatch, EncodedWords]]:
    """Yield the non-text columns and encoded words for each block of about ``block_bytes`` of text.

    Only one slice of raw text is held in memory at a time.
    """
    slices, n_bytes = [], 0
    for batch in slice_text_batches(batches, min(SLICE_BYTES, block_bytes)):
        # Copy the columns, since a view would keep the batch's text in memory.
        metadata = batch.drop_columns("text").take(np.arange(len(batch)))
        slices.append((metadata, split_words(pc.ascii_lower(batch["text"]))))
        n_bytes += batch.nbytes
        if n_bytes >= block_bytes:
            yield _concat_slices(slices)
            slices, n_bytes = [], 0
    if slices:
        yield _concat_slices(slices)


def _pack_blocks(
    texts: DataFrame, n_shards: int, n_waves: int, block_bytes: int
) -> DataFrame:
    """Pack texts into blocks, passing through the ``kept`` column if present.

    Each block assigns symbol IDs to its words in shard order, matching the order of its ``needs`` column.
    """

    def pack_block(batch: pa.RecordBatch, words: EncodedWords) -> pa.RecordBatch:
        pa.default_memory_pool().release_unused()
        distinct = words.distinct.cast(pa.binary())
        hashes = np.fromiter(
            map(xxhash.xxh32_intdigest, distinct.to_numpy(zero_copy_only=False)),
            np.int64,
        )
        order = np.argsort(hashes % n_shards, kind="stable")
        shards, sizes = np.unique(hashes % n_shards, return_counts=True)
        shard_offsets = lengths_to_offsets(sizes)
        code_to_symbol = np.empty(len(order), np.int32)
        code_to_symbol[order] = FIRST_WORD + np.arange(len(order))
        lookups = {
            "shard": shards.astype(np.int32),
            "words": _pack_words(distinct.take(order), shard_offsets),
            "n": as_binary(words.counts().astype(np.int32)[order], shard_offsets),
        }
        symbols = np.insert(code_to_symbol[words.codes], words.offsets[1:], END)
        block = {
            "block": batch["row"][:1],
            "wave": batch["wave"][:1],
            "symbols": as_binary(symbols, np.array([0, len(symbols)])),
            "offsets": [(words.offsets + np.arange(len(words.offsets))).tobytes()],
            "needs": as_lists(
                pa.record_batch(lookups).to_struct_array(), np.array([0, len(shards)])
            ),
        }
        if "kept" in batch.column_names:
            block["kept"] = as_lists(batch["kept"], np.array([0, len(batch)]))
        return pa.record_batch(block)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from starmap(pack_block, _split_texts(batches, block_bytes))
        pa.default_memory_pool().release_unused()

    schema = StructType.fromDDL(_BLOCKS_SCHEMA)
    if "kept" in texts.columns:
        schema.add("kept", ArrayType(texts.schema["kept"].dataType))
    indexed = texts.withColumns(
        {
            "row": F.monotonically_increasing_id(),
            "wave": F.spark_partition_id() % n_waves,
        }
    )
    return indexed.mapInArrow(pack_partition, schema)


def _unpack_sequences(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return _unpack_arrays(block["symbols"], np.int32), _unpack_arrays(
        block["offsets"], np.int64
    )


def _build_vocabulary(blocks: DataFrame, n_shards: int, n_texts: int) -> Vocabulary:
    def count_words(lookups: pa.Table) -> pa.Table:
        partials = pa.table(
            {
                "word": _unpack_words(lookups).flatten(),
                "n": _unpack_arrays(lookups["n"], np.int32).copy(),
            }
        )
        totals = (
            partials.group_by("word", use_threads=False)
            .aggregate([("n", "sum")])
            .sort_by("word")
        )
        counts = np.asarray(totals["n_sum"])
        words = _pack_words(totals["word"].combine_chunks(), np.array([0, len(counts)]))
        stats = {"n_words": [len(counts)], "n_uses": [counts.sum()]}
        return pa.table(
            {
                "shard": lookups["shard"][:1],
                "words": words,
                "n": [counts.tobytes()],
                **stats,
            }
        )

    shards = blocks.select(F.inline("needs")).groupBy("shard")
    table = materialize_table(
        shards.applyInArrow(
            count_words, "shard int, words binary, n binary, n_words long, n_uses long"
        ),
        "words",
    )
    n_words, n_occurrences = table.agg(
        F.zeroifnull(F.sum("n_words")), F.zeroifnull(F.sum("n_uses"))
    ).first()
    return Vocabulary(table, n_shards, n_words, n_texts, n_occurrences + n_texts)


def _build_routing_table(blocks: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Look up the slots and training counts of the words in each (block, shard) pair. OOV words get slot -1."""

    def lookup_slots(lookups: pa.Table, shard: pa.Table) -> pa.Table:
        words = _unpack_words(lookups)
        slots = np.asarray(
            pc.index_in(words.flatten(), _unpack_words(shard).flatten()).fill_null(-1)
        )
        counts = np.append(_unpack_arrays(shard["n"], np.int64), 0)[slots]
        offsets = np.asarray(words.offsets)
        routes = lookups.drop_columns("words").append_column(
            "slots", as_binary(slots, offsets)
        )
        return routes.append_column("n", as_binary(counts, offsets))

    lookups = blocks.select("block", "wave", F.inline("needs")).drop("n")
    cogrouped = lookups.groupBy("shard").cogroup(vocabulary.table.groupBy("shard"))
    return cogrouped.applyInArrow(
        lookup_slots, "block long, wave int, shard int, slots binary, n binary"
    )


def _with_routes(state_counts: DataFrame, routes: DataFrame) -> DataFrame:
    """Join each shard to its ``routes``. Once materialized, the result can be read by every wave without a shuffle."""
    routes_by_shard = routes.groupBy("shard").agg(
        F.collect_list(F.struct(*routes.columns)).alias("routes")
    )
    return state_counts.join(routes_by_shard, "shard", "full")


def _fetch(shards: DataFrame, wave: int, n_states: int) -> DataFrame:
    """Return a wave's routes with the per-state ``counts`` of their words. OOV words get zero counts."""

    def lookup_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        freeze_worker_gc()
        for batch in batches:
            for routes, packed in zip(batch["routes"], batch["counts"], strict=True):
                route_batch = pa.RecordBatch.from_struct_array(routes.values)
                counts = np.append(
                    np.frombuffer(packed.as_buffer() or b"", np.float32),
                    np.zeros(n_states, np.float32),
                )
                slot_bytes, offsets = flatten_bytes(route_batch["slots"])
                slots = slot_bytes.view(np.int32)
                slot_counts = counts.reshape(-1, n_states).take(slots, axis=0).ravel()
                yield route_batch.append_column(
                    "counts",
                    as_binary(slot_counts, offsets // slots.itemsize * n_states),
                )

    schema = StructType(
        [*shards.schema["routes"].dataType.elementType, shards.schema["counts"]]
    )
    wave_shards = shards.select(
        F.filter("routes", lambda route: route.wave == wave).alias("routes"), "counts"
    )
    return wave_shards.filter(F.size("routes") > 0).mapInArrow(lookup_counts, schema)


def _make_counts_row(
    shard: pa.ChunkedArray, slots: np.ndarray, counts: np.ndarray
) -> pa.Table:
    packed = {
        "slots": [slots.astype(np.int32).tobytes()],
        "counts": [counts.astype(np.float32).tobytes()],
    }
    return pa.table({"shard": shard[:1], **packed, "totals": [counts.sum(axis=0)]})


def _sum_counts_by_shard(partials: DataFrame, n_states: int) -> DataFrame:
    """Aggregate partial counts, each covering a subset of a shard's slots, into one row per shard."""

    def sum_counts(rows: pa.Table) -> pa.Table:
        slot_mask = np.bincount(_unpack_arrays(rows["slots"], np.int32)) > 0
        slot_to_index = slot_mask.cumsum() - 1
        total = np.zeros((slot_mask.sum(), n_states))
        for i in np.argsort(rows["part"]):
            indices = slot_to_index.take(
                np.frombuffer(rows["slots"][i].as_buffer(), np.int32)
            )
            total[indices] += np.frombuffer(
                rows["counts"][i].as_buffer(), np.float32
            ).reshape(-1, n_states)
        return _make_counts_row(rows["shard"], np.flatnonzero(slot_mask), total)

    return (
        partials.select("part", "shard", "slots", "counts")
        .groupBy("shard")
        .applyInArrow(sum_counts, _COUNTS_SCHEMA)
    )


def _sum_state_totals(state_counts: DataFrame, n_states: int) -> np.ndarray:
    rows = (
        state_counts.filter(F.col("shard") != _CHAIN_SHARD)
        .select("shard", "totals")
        .collect()
    )
    return sum((row.totals for row in sorted(rows)), np.zeros(n_states))


def _init_state_counts(vocabulary: Vocabulary, n_states: int, seed: int) -> DataFrame:
    """Initialise per-state word counts by scaling the unigram counts with log-normal noise."""

    def perturb_counts(shard: pa.Table) -> pa.Table:
        counts = _unpack_arrays(shard["n"], np.int64)
        noise = np.random.default_rng([seed, shard["shard"][0].as_py()]).lognormal(
            size=(len(counts), n_states)
        )
        return _make_counts_row(
            shard["shard"], np.arange(len(counts)), counts[:, None] * noise
        )

    return (
        vocabulary.table.select("shard", "n")
        .groupBy("shard")
        .applyInArrow(perturb_counts, _COUNTS_SCHEMA)
    )


def _init_estimate(
    state_counts: DataFrame, vocabulary: Vocabulary, n_states: int
) -> Estimate:
    """Build the initial estimate. High self-transition probabilities make states differentiate within a few passes."""
    uniform = np.full(n_states, 1 / n_states)
    transitions = 0.95 * np.eye(n_states) + 0.05 * uniform
    counts = Chain(
        uniform, transitions, np.outer([vocabulary.n_texts, 0], np.ones(n_states))
    )
    estimate = Estimate.of(
        counts, _sum_state_totals(state_counts, n_states), vocabulary.n_words
    )
    return Estimate(estimate.chain._replace(moves=transitions), estimate.norms)


def _compute_expected_counts(
    blocks: DataFrame, shards: DataFrame, wave: int, estimate: Estimate
) -> DataFrame:
    """Run the E-step on a wave's blocks and aggregate the expected counts by shard."""
    n_states = len(estimate.norms)
    n_chain_slots = 1 + n_states + FIRST_WORD

    def run_e_step(block: pa.Table, word_counts: pa.Table) -> pa.Table:
        chain = estimate.with_words(word_counts, np.float32)
        total = np.zeros(sum(param.size for param in chain), np.float32)
        chain.add_expected_counts(
            Chain.view(total, n_states), *_unpack_sequences(block)
        )
        routes = word_counts.select(["shard", "slots"]).sort_by("shard")
        slots = [
            np.arange(n_chain_slots, dtype=np.int32).tobytes(),
            *routes["slots"].to_pylist(),
        ]
        offsets = (
            lengths_to_offsets([len(shard_slots) for shard_slots in slots])
            // np.dtype(np.int32).itemsize
        )
        return pa.table(
            {
                "part": np.full(len(slots), block["block"][0].as_py()),
                "shard": np.int32([_CHAIN_SHARD, *routes["shard"].to_pylist()]),
                "slots": slots,
                "counts": as_binary(total, offsets * n_states),
            }
        )

    word_counts = _fetch(shards, wave, n_states)
    cogrouped = (
        blocks.filter(F.col("wave") == wave)
        .groupBy("block")
        .cogroup(word_counts.groupBy("block"))
    )
    return _sum_counts_by_shard(
        cogrouped.applyInArrow(
            run_e_step, "part long, shard int, slots binary, counts binary"
        ),
        n_states,
    )


def _reestimate(
    state_counts: DataFrame, vocabulary: Vocabulary, n_states: int
) -> Estimate:
    total = np.zeros(n_states * (1 + n_states + FIRST_WORD))
    for row in (
        state_counts.filter(F.col("shard") == _CHAIN_SHARD).select("counts").collect()
    ):
        total += np.frombuffer(row.counts, np.float32)
    return Estimate.of(
        Chain.view(total, n_states),
        _sum_state_totals(state_counts, n_states),
        vocabulary.n_words,
    )


def fit_hidden_markov_model(
    docs: DataFrame, n_states: int = 16, n_passes: int = 4, seed: int = 42
) -> HiddenMarkovModel:
    """Fit an HMM on the full ``text`` of every row in ``docs``, using ``n_passes`` passes of Baum-Welch.

    Null texts are treated as empty, and rows are not deduplicated. With one state, the model reduces to the smoothed
    unigram model. Empty input produces an empty vocabulary.
    """
    if n_states < 1 or n_passes < 1:
        raise ValueError("the model needs a state and a pass")
    limit_arrow_batch_size(docs.sparkSession)
    n_texts, n_bytes = _get_corpus_size(docs)
    n_shards = max(1, math.ceil(n_bytes / SHARD_BYTES))
    n_waves = _n_waves(n_bytes, n_shards)
    with ExitStack() as fit_stack, ExitStack() as prev_pass_stack:
        with stored_briefly(
            _pack_blocks(docs.select("text"), n_shards, n_waves, BLOCK_BYTES), "blocks"
        ) as packed:
            vocabulary = _build_vocabulary(packed, n_shards, n_texts)
            routes = fit_stack.enter_context(
                stored_briefly(
                    _build_routing_table(packed, vocabulary).drop("n"), "routes"
                )
            )
            blocks = fit_stack.enter_context(
                stored_briefly(packed.drop("needs"), "symbols")
            )
        total = _init_state_counts(vocabulary, n_states, seed)
        counts = prev_pass_stack.enter_context(
            stored_briefly(_with_routes(total, routes), "state-counts")
        )
        estimate = _init_estimate(counts, vocabulary, n_states)
        for passes_left in reversed(range(n_passes)):
            with ExitStack() as pass_stack:
                partials = []
                for wave in range(n_waves):
                    wave_counts = _compute_expected_counts(
                        blocks, counts, wave, estimate
                    )
                    partials.append(
                        pass_stack.enter_context(
                            stored_briefly(
                                wave_counts.withColumn("part", F.lit(wave)), "wave"
                            )
                        )
                    )
                prev_pass_stack.close()
                total = (
                    _sum_counts_by_shard(reduce(DataFrame.union, partials), n_states)
                    if n_waves > 1
                    else partials[0].drop("part")
                )
                if passes_left:
                    counts = prev_pass_stack.enter_context(
                        stored_briefly(_with_routes(total, routes), "state-counts")
                    )
                else:
                    counts = materialize_table(total, "state-counts")
            estimate = _reestimate(counts, vocabulary, n_states)
    return HiddenMarkovModel(estimate, vocabulary, counts)


def score_texts(
    docs: DataFrame, model: HiddenMarkovModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Score each row of ``docs``, returning the ``keep`` columns and ``SCORE_COLUMNS``.

    ``score`` is the log10 probability of the full ``text`` under the HMM, and ``base_score`` is its log10 probability
    under the smoothed unigram model. ``n_tokens`` is the text's token count, ``n_known`` is the number of those tokens
    seen in training, and ``train_tokens`` is the token count of the training corpus.

    Score columns replace any ``keep`` columns with the same name. A null or empty text is scored as just the end token.
    IDs are not used, so they may be null or duplicated.
    """
    limit_arrow_batch_size(docs.sparkSession)
    estimate = model.estimate
    vocabulary = model.vocabulary
    n_texts = vocabulary.n_texts
    n_train_tokens = vocabulary.n_tokens
    smoothed_total = n_train_tokens + SMOOTHING * (
        vocabulary.n_words + bool(n_texts) + 1
    )

    def score_block(block: pa.Table, word_counts: pa.Table) -> pa.Table:
        symbols, offsets = _unpack_sequences(block)
        unigram_counts = np.concatenate(
            [
                [n_texts, 0],
                _unpack_arrays(
                    word_counts.select(["shard", "n"]).sort_by("shard")["n"], np.int64
                ),
            ]
        )
        return pa.table(
            {
                "kept": block["kept"][0].values,
                "n_tokens": np.diff(offsets),
                "n_known": sum_segments(
                    (unigram_counts > 0)[symbols], offsets, np.int64
                ),
                "train_tokens": np.full(len(offsets) - 1, n_train_tokens),
                "base_score": sum_segments(
                    np.log10((unigram_counts + SMOOTHING) / smoothed_total)[symbols],
                    offsets,
                ),
                "score": estimate.with_words(word_counts, np.float64).log10_likelihoods(
                    symbols, offsets
                ),
            }
        )

    texts = docs.select(
        F.struct(*(name for name in keep if name.lower() not in SCORE_COLUMNS)).alias(
            "kept"
        ),
        "text",
    )
    n_waves = _n_waves(_get_corpus_size(docs)[1], vocabulary.n_shards)
    score_schema = StructType.fromDDL(
        "n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
    # Halve the block size because scoring uses double precision.
    with (
        stored_briefly(
            _pack_blocks(texts, vocabulary.n_shards, n_waves, BLOCK_BYTES // 2),
            "blocks",
        ) as blocks,
        stored_briefly(
            _with_routes(model.state_counts, _build_routing_table(blocks, vocabulary)),
            "routes",
        ) as shards,
    ):
        schema = StructType().add("kept", blocks.schema["kept"].dataType.elementType)
        wave_scores = []
        for wave in range(n_waves):
            word_counts = _fetch(shards, wave, len(estimate.norms)).drop("slots")
            cogrouped = (
                blocks.filter(F.col("wave") == wave)
                .drop("needs")
                .groupBy("block")
                .cogroup(word_counts.groupBy("block"))
            )
            wave_scores.append(
                materialize_table(
                    cogrouped.applyInArrow(
                        score_block, StructType([*schema, *score_schema])
                    ),
                    "scores",
                )
            )
    return reduce(DataFrame.union, wave_scores).select("kept.*", *SCORE_COLUMNS)
