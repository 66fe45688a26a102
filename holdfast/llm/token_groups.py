"""Task-local operations on shingle sets and groups of sets. A token is the 64-bit hash of a shingle."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from holdfast.llm.batches import lengths_to_offsets, split_words, sum_segments

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_COLUMNS_PER_BATCH = 4096


def shingle_tokens(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle tokens in order, including duplicates, and each text's offset into them.

    Only ASCII letters are lowercased. A text shorter than ``n_words`` words yields one shingle, or none if it has no
    words.
    """
    vocabulary, codes, offsets = split_words(pc.ascii_lower(texts))
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary.cast(pa.binary()).to_numpy(False)),
        np.uint64,
    )
    lengths = np.diff(offsets)
    padding = np.where(lengths > 0, np.maximum(n_words - lengths, 0), 0)
    words = (
        np.insert(hashes.take(codes), np.repeat(offsets[1:], padding), 0)
        if padding.any()
        else hashes.take(codes)
    )
    ends = lengths_to_offsets(lengths + padding)[1:][lengths > 0]

    tokens = words.copy()
    is_complete = np.ones(len(words), bool)
    for shift in range(1, n_words):
        tokens ^= tokens >> np.uint64(29)
        tokens *= _HASH_MULTIPLIER
        tokens[:-shift] += words[shift:]
        is_complete[ends - shift] = False
    return tokens[is_complete], lengths_to_offsets(
        np.maximum(lengths + padding - n_words + 1, 0)
    )


def sorted_set(tokens: np.ndarray) -> np.ndarray:
    sorted_tokens = np.sort(tokens)
    is_first = np.ones(len(tokens), bool)
    np.not_equal(sorted_tokens[1:], sorted_tokens[:-1], out=is_first[1:])
    return sorted_tokens[is_first]


def token_sets(tokens: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    return [sorted_set(tokens[start:end]) for start, end in pairwise(offsets.tolist())]


@dataclass(frozen=True)
class Group:
    """A group of similar token sets, stored as their sorted ``union`` and each member's indices into it (``columns``).

    Each member is a node in the similarity graph, weighted by the number of documents it represents.
    """

    nodes: np.ndarray
    weights: np.ndarray
    sizes: np.ndarray
    union: np.ndarray
    columns: np.ndarray

    _TYPES = (np.int64, np.int64, np.int64, np.uint64, np.int32)

    @classmethod
    def of(
        cls, nodes: np.ndarray, weights: np.ndarray, sets: list[np.ndarray]
    ) -> "Group":
        tokens = np.concatenate(sets)
        union = sorted_set(tokens)
        return cls(
            nodes,
            weights,
            np.int64([len(token_set) for token_set in sets]),
            union,
            union.searchsorted(tokens),
        )

    def pack(self) -> list[bytes]:
        return [
            array.astype(dtype).tobytes()
            for array, dtype in zip(vars(self).values(), self._TYPES, strict=True)
        ]

    @classmethod
    def unpack(cls, packed: Sequence[bytes]) -> "Group":
        return cls(*map(np.frombuffer, packed, cls._TYPES))

    def incidence(self, token_mask: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the member-by-token incidence matrix for ``union[token_mask]`` in bounded batches of columns."""
        selected = token_mask[self.columns]
        row_indices = np.repeat(np.arange(len(self.sizes)), self.sizes)[selected]
        col_indices = (np.cumsum(token_mask) - 1)[self.columns[selected]]
        for start in range(
            0, n_columns := np.count_nonzero(token_mask), _COLUMNS_PER_BATCH
        ):
            matrix = np.zeros(
                (len(self.sizes), min(_COLUMNS_PER_BATCH, n_columns - start)),
                np.float32,
            )
            in_batch = (col_indices >= start) & (
                col_indices < start + _COLUMNS_PER_BATCH
            )
            matrix[row_indices[in_batch], col_indices[in_batch] - start] = 1
            yield matrix


def _similarity_mask(queries: Group, group: Group, threshold_pct: int) -> np.ndarray:
    """Return a query-by-member mask of pairs that meet the Jaccard similarity threshold, excluding self-matches.

    A query's overlap with the group's union is an upper bound on its overlap with any member. Exact overlaps are
    computed only for queries whose bound meets the threshold.
    """
    if queries is group:
        query_mask = group_mask = np.bincount(group.columns) > 1
    else:
        positions = group.union.searchsorted(queries.union).clip(
            max=len(group.union) - 1
        )
        query_mask = group.union[positions] == queries.union
        group_mask = np.zeros(len(group.union), bool)
        group_mask[positions[query_mask]] = True
    upper_bounds = sum_segments(
        query_mask[queries.columns], lengths_to_offsets(queries.sizes), np.int64
    )
    is_candidate = 100 * upper_bounds >= threshold_pct * np.maximum(
        queries.sizes, group.sizes.min()
    )

    is_similar = np.zeros((len(queries.sizes), len(group.sizes)), bool)
    if is_candidate.any():
        blocks = zip(
            queries.incidence(query_mask), group.incidence(group_mask), strict=True
        )
        overlap = sum(
            (left[is_candidate] @ right.T).astype(np.int64) for left, right in blocks
        )
        is_similar[is_candidate] = 100 * overlap >= threshold_pct * (
            queries.sizes[is_candidate, None] + group.sizes - overlap
        )
    if queries is group:
        np.fill_diagonal(is_similar, False)
    return is_similar


def find_similar_pairs(queries: Group, group: Group, threshold_pct: int) -> np.ndarray:
    """Return (node, other, n_links) for each matched member of two groups. Pass one group twice for a self-join.

    ``other`` is the smallest node in the member's connected component, which preserves connectivity without emitting
    every pair.
    """
    is_similar = _similarity_mask(queries, group, threshold_pct)
    if not is_similar.any():
        return np.zeros((0, 3), np.int64)
    adjacency = (
        is_similar | np.eye(len(is_similar), dtype=bool)
        if queries is group
        else is_similar
    )
    query_labels = queries.nodes
    group_labels = group.nodes
    while True:
        group_labels = np.minimum(
            group_labels,
            np.where(adjacency, query_labels[:, None], group_labels).min(axis=0),
        )
        new_labels = np.minimum(
            query_labels,
            np.where(adjacency, group_labels, query_labels[:, None]).min(axis=1),
        )
        if (new_labels == query_labels).all():
            break
        query_labels = new_labels
    edges = np.column_stack([queries.nodes, query_labels, is_similar @ group.weights])
    if queries is not group:
        edges = np.concatenate(
            [
                edges,
                np.column_stack(
                    [group.nodes, group_labels, queries.weights @ is_similar]
                ),
            ]
        )
    return edges[edges[:, 2] > 0]
