"""Byte-pair encoding (BPE) with a tokenization automaton.

A tokenizer's merge rules are compiled into a deterministic finite automaton (DFA) whose transitions are labelled with
tokens. It accepts exactly the token sequences that BPE can produce (Berglund, Martens and van der Merwe, "Constructing
a BPE Tokenization DFA", 2024). Every word has exactly one accepted path. Encoding finds that path through table
lookups, without applying any merges, and decoding emits its labels.

During encoding, the tokenizers library only normalises and pre-tokenizes, so those steps follow its Unicode tables.
"""

import json
import re
from array import array
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from holdfast.llm.batches import (
    SLICE_BYTES,
    EncodedWords,
    as_binary,
    as_lists,
    limit_arrow_batch_size,
    broadcast,
    flatten_bytes,
    iter_time_steps,
    lengths_to_offsets,
    chunk_by_size,
    split_words,
    slice_text_batches,
)
from holdfast.llm.pieces import PieceIndex

# Limits of the per-worker token id cache: maximum number of text chunks, and maximum characters per chunk.
CACHED_CHUNKS, CACHED_LENGTH = 300_000, 40

# Token ids of a merge rule: (left, right, merged).
Merge = tuple[int, int, int]


def _assign_token_columns(
    alphabet: Iterable[int], merges: Sequence[Merge]
) -> dict[int, int]:
    """Assign each token a transition table column in depth-first preorder.

    A token's children are the results of the merges that use it as the left token, visited latest merge first.
    """
    children = defaultdict(list)
    for left, _, merged in merges:
        children[left].append(merged)
    columns, stack = {}, list(alphabet)
    while stack:
        token = stack.pop()
        columns[token] = len(columns)
        stack += children[token]
    return columns


def _compute_column_ends(
    alphabet: Iterable[int], merges: Sequence[Merge], columns: Mapping[int, int]
) -> list[int]:
    """For each merge, return the exclusive end column of its right token and its descendants from that merge on."""
    subtree_sizes = dict.fromkeys(chain(alphabet, (merged for *_, merged in merges)), 1)
    ends = []
    for left, right, merged in reversed(merges):
        subtree_sizes[left] += subtree_sizes[merged]
        ends.append(columns[right] + subtree_sizes[right])
    return ends[::-1]


def _remove_transitions(gaps: array, start: int, end: int) -> array:
    """Return a copy of a state without the transitions in columns ``[start, end)``."""
    low = bisect_left(gaps, start)
    high = bisect_right(gaps, end)
    return (
        gaps[:low]
        + array("i", [start] * (low % 2 == 0) + [end] * (high % 2 == 0))
        + gaps[high:]
    )


class TokenAutomaton:
    """Tokenization DFA for ``merges`` over the tokens of ``alphabet``.

    Construction starts from a single state with a self-loop for every symbol. Merging ``left`` and ``right`` adds a
    transition for the merged token alongside every path that reads the pair, and redirects ``left`` to a copy of its
    target state that has no transition for ``right``.

    All transitions with the same label share a target, so the table only stores a target per token and the missing
    transitions per state. A state that rejects a token also rejects that token's later descendants, and columns are
    numbered so that these form one interval. Each state is therefore stored as the sorted bounds of those gaps.
    """

    def __init__(self, alphabet: Sequence[int], merges: Sequence[Merge]) -> None:
        known_tokens = set(alphabet)
        for left, right, merged in merges:
            if (
                left not in known_tokens
                or right not in known_tokens
                or merged in known_tokens
            ):
                raise ValueError(
                    "every merge must make a new token from tokens that were made before it"
                )
            known_tokens.add(merged)

        columns = _assign_token_columns(alphabet, merges)
        token_symbols = {symbol: (symbol,) for symbol in alphabet}
        targets = dict.fromkeys(alphabet, array("i"))
        for (left, right, merged), end in zip(
            merges, _compute_column_ends(alphabet, merges, columns), strict=True
        ):
            if (
                left in targets
                and right in targets
                and bisect_right(targets[left], columns[right]) % 2 == 0
            ):
                token_symbols[merged], targets[merged] = (
                    token_symbols[left] + token_symbols[right],
                    targets[right],
                )
                targets[left] = _remove_transitions(targets[left], columns[right], end)

        states = {b"": 0}
        row_width = len(columns) + 1
        self._column, self._target_row = np.zeros((2, max(known_tokens) + 1), np.int64)
        for token, gaps in targets.items():
            self._column[token] = columns[token]
            self._target_row[token] = (
                states.setdefault(gaps.tobytes(), len(states)) * row_width
            )
        rows = [
            np.frombuffer(gaps, np.int32) + np.int64(state * row_width)
            for gaps, state in states.items()
        ]
        self._gaps = np.concatenate(rows)
        self._labels = PieceIndex(token_symbols, max(alphabet) + 1)
        self.n_states = len(states)

    def _lacks(self, state_rows: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        return (
            np.searchsorted(self._gaps, state_rows + self._column[tokens], side="right")
            & 1
        )

    def accepts(self, tokens: Sequence[int]) -> bool:
        """Return whether ``tokens`` is the canonical BPE encoding of the word it represents."""
        path = np.asarray(tokens, np.int64)
        state_rows = np.concatenate([[0], self._target_row[path]])[:-1]
        is_label = np.isin(path, np.flatnonzero(self._labels.length))
        return bool(is_label.all() and not self._lacks(state_rows, path).any())

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words ``symbols[offsets[i]:offsets[i + 1]]``, returning the tokens and each word's token offset.

        Every prefix of a word also has a unique accepted path. Of the tokens that end at a given position, exactly one
        therefore has a transition from the final state of the path that precedes it.
        """
        last_tokens = self._labels.longest(symbols, offsets)
        state_rows = np.zeros(len(symbols) + 1, np.int64)
        for step, ends in iter_time_steps(offsets):
            pending = ends
            while len(pending):
                tokens = last_tokens[pending]
                rejected = np.flatnonzero(
                    self._lacks(
                        state_rows[self._labels.before(tokens, pending, step)], tokens
                    )
                )
                pending = pending[rejected]
                last_tokens[pending] = self._labels.shorter[tokens[rejected]]
            state_rows[ends] = self._target_row[last_tokens[ends]]

        on_path = np.zeros(len(symbols), bool)
        starts, ends = offsets[:-1], offsets[1:] - 1
        while (in_bounds := ends >= starts).any():
            starts, ends = starts[in_bounds], ends[in_bounds]
            on_path[ends] = True
            ends = ends - self._labels.length[last_tokens[ends]]
        return last_tokens[on_path], lengths_to_offsets(on_path)[offsets]


class BpeCodec:
    """A byte-level BPE tokenizer, compiled from a file in the JSON format of the tokenizers library.

    The output matches that library's ``encode(add_special_tokens=False)``, without truncation or padding, and its
    ``decode(skip_special_tokens=False)``. Added tokens are recognised in the input text.
    """

    def __init__(self, path: str) -> None:
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        added = config["added_tokens"]
        unsupported = [
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ]
        unsupported += [
            token[name]
            for token in added
            for name in ("single_word", "lstrip", "rstrip")
        ]
        unsupported += [token["normalized"] and config["normalizer"] for token in added]
        if (
            model.get("type", "BPE") != "BPE"
            or "ByteLevel" not in str(config["pre_tokenizer"])
            or any(unsupported)
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

        ids = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        byte_chars = [
            token for token in ids if len(token) == 1 and token + word_suffix in ids
        ]
        if len(byte_chars) != 256:
            raise ValueError(f"{path} does not have a token for each of the 256 bytes")
        self._symbols = np.zeros((2, ord(max(byte_chars)) + 1), np.int32)
        for char in byte_chars:
            self._symbols[:, ord(char)] = ids[char], ids[char + word_suffix]
        alphabet = sorted(
            {ids[char + suffix] for char in byte_chars for suffix in ("", word_suffix)}
        )
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self.automaton = TokenAutomaton(
            alphabet,
            [(ids[left], ids[right], ids[left + right]) for left, right in pairs],
        )

        self._added = {
            token["content"]: np.int32(token["id"]).tobytes() for token in added
        }
        longest_first = sorted(map(re.escape, self._added), key=len, reverse=True)
        self._added_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        labels = {token_id: token for token, token_id in ids.items()} | {
            token["id"]: token["content"] for token in added
        }
        self._labels = pa.array(
            [labels.get(token_id) for token_id in range(max(labels) + 1)]
        )

        overrides = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
            "post_processor": None,
        }
        pipeline = Tokenizer.from_str(json.dumps(config | overrides))
        self._normalizer = pipeline.normalizer
        self._splitter = pipeline.pre_tokenizer
        self._decoder = pipeline.decoder
        self._drops_space = self._split(" a,  .\n\t1 b ") == [
            *self._split("a,"),
            ".",
            "1",
            "b",
        ]
        self._cache: dict[str, bytes] = {}

    def _split(self, text: str) -> list[str]:
        normalised = (
            self._normalizer.normalize_str(text)
            if self._normalizer is not None
            else text
        )
        return [word for word, _ in self._splitter.pre_tokenize_str(normalised)]

    def _encode_plain(self, chunks: Sequence[str]) -> list[bytes]:
        """Encode chunks that contain no added tokens, returning each chunk's token ids packed as bytes."""
        word_lists = list(map(self._split, chunks))
        words = list(chain.from_iterable(word_lists))
        offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        symbols = self._symbols[0].take(code_points)
        symbols[offsets[1:] - 1] = self._symbols[1].take(code_points[offsets[1:] - 1])
        tokens, bounds = self.automaton.encode(symbols, offsets)
        return (
            as_binary(
                tokens,
                bounds[lengths_to_offsets(np.fromiter(map(len, word_lists), np.int64))],
            )
            .to_numpy(False)
            .tolist()
        )

    def _encode_chunks(self, chunks: Sequence[str]) -> list[bytes]:
        encoded = list(map(self._cache.get, chunks))
        cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
        plain_ids = self._encode_plain([chunks[index] for index in cache_misses])
        for index, ids in zip(cache_misses, plain_ids, strict=True):
            chunk = chunks[index]
            if self._added_pattern.search(chunk):
                parts = self._added_pattern.split(chunk)
                ids = b"".join(map(self._added.get, parts, self._encode_plain(parts)))
            encoded[index] = ids
            if len(self._cache) < CACHED_CHUNKS and len(chunk) <= CACHED_LENGTH:
                self._cache[chunk] = ids
        return encoded

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids, treating null as empty.

        If the tokenizer uses whitespace only as a delimiter, each distinct chunk is encoded once.
        """
        unsplit = EncodedWords(
            texts.fill_null(""), np.arange(len(texts)), np.arange(len(texts) + 1)
        )
        chunks = split_words(texts) if self._drops_space else unsplit
        encoded_chunks = pa.array(
            self._encode_chunks(chunks.distinct.to_numpy(False).tolist()), pa.binary()
        )
        id_bytes, byte_offsets = flatten_bytes(encoded_chunks.take(chunks.codes))
        return as_lists(id_bytes.view(np.int32), byte_offsets[chunks.offsets] // 4)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text. Null lists are treated as empty, and unknown ids are skipped."""
        flat_ids = np.asarray(ids.flatten().fill_null(-1))
        labels = self._labels.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._labels)))
        )
        offsets = lengths_to_offsets(np.asarray(ids.value_lengths().fill_null(0)))
        if labels.null_count:
            labels, offsets = (
                labels.drop_null(),
                lengths_to_offsets(np.asarray(labels.is_valid()))[offsets],
            )
        token_lists = as_lists(labels, offsets)
        if self._decoder is None:
            return pc.binary_join(token_lists, " ")
        return pa.array(map(self._decoder.decode, token_lists.to_pylist()), pa.string())


def encode_texts(
    docs_df: DataFrame,
    codec: BpeCodec,
    keep: Sequence[str] = ("doc_id",),
    decode: bool = False,
) -> DataFrame:
    """Tokenize ``text`` without a shuffle, returning the ``keep`` columns and untruncated ``ids`` for each input row.

    Null or empty text produces no ids. If ``decode`` is set, the same pass also decodes the ids into ``decoded``.
    These output columns replace any ``keep`` columns with the same name.
    """
    limit_arrow_batch_size(docs_df.sparkSession)
    broadcast_codec = broadcast(docs_df.sparkSession, codec)
    added_schema = StructType.fromDDL(
        "ids array<int>, decoded string" if decode else "ids array<int>"
    )
    passthrough_cols = [name for name in keep if name.lower() not in added_schema.names]
    output_cols = [*passthrough_cols, *added_schema.names]

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, SLICE_BYTES // 2):
            ids = broadcast_codec.value.encode(batch["text"])
            results = [ids, broadcast_codec.value.decode(ids)] if decode else [ids]
            yield pa.record_batch(
                [*batch.select(passthrough_cols).columns, *results], output_cols
            )

    schema = StructType([*docs_df.select(*passthrough_cols).schema, *added_schema])
    return docs_df.select(*dict.fromkeys([*passthrough_cols, "text"])).mapInArrow(
        encode_partition, schema
    )


def decode_ids(encoded_df: DataFrame, codec: BpeCodec) -> DataFrame:
    """Add or replace the ``decoded`` column by applying ``BpeCodec.decode`` to ``ids``."""
    broadcast_codec = broadcast(encoded_df.sparkSession, codec)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        chunks = chunk_by_size(
            np.asarray(ids.value_lengths().fill_null(0)), SLICE_BYTES // 4
        )
        return pa.concat_arrays(
            [broadcast_codec.value.decode(ids[chunk]) for chunk in chunks]
        )

    return encoded_df.withColumn("decoded", decode("ids"))
