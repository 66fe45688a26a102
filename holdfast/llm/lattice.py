"""The forward-backward algorithm over all segmentations of words into subword pieces.

The computation is vectorised across words, one byte position at a time. To keep a very long word from stalling the
batch, it is split into chunks that are also processed in parallel. Pieces may span chunk boundaries, and no
segmentation is lost: a chunk depends only on the probabilities of the last few prefixes of the previous chunk, its
*boundary window* (``_seams``). A small transfer matrix per chunk maps one boundary window to the next, and chaining
these matrices gives every chunk its exact initial values.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from holdfast.llm.batches import flatten_bytes, iter_time_steps, lengths_to_offsets
from holdfast.llm.pieces import NO_PIECE, PieceIndex

# Chunk size for long words. Affects performance only, not results.
STRETCH_BYTES = 256

# Sentinel for log(0). It is finite so that subtracting two such values does not produce NaN.
_LOG_ZERO = -1e30

# Position of the empty prefix at the start of every word.
_START = -1


def _log_add(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``np.logaddexp`` for finite values, using operations that NumPy vectorises."""
    return np.maximum(left, right) + np.log1p(
        np.exp(np.maximum(-np.abs(left - right), -60))
    )


class Lattice:
    """Segmentation lattice for a batch of words, each prefixed with a space to match byte-level vocabularies."""

    def __init__(self, index: PieceIndex, words: pa.Array) -> None:
        symbols, word_offsets = flatten_bytes(
            pc.binary_join_element_wise(" ", words.cast(pa.string()), "")
        )
        self._index = index
        self._longest = index.longest(symbols, word_offsets)
        self._word_ends = word_offsets[1:] - 1
        self._previous = np.arange(len(symbols)) - 1
        self._previous[word_offsets[:-1]] = _START

        # Each chunk must fit two pieces so that it reads the previous boundary window before that is overwritten.
        max_piece_length = int(index.length.max())
        chunk_size = max(STRETCH_BYTES, 2 * max_piece_length)
        n_chunks = -(-np.diff(word_offsets) // chunk_size)
        chunk_indices = np.arange(n_chunks.sum()) - lengths_to_offsets(n_chunks)[
            :-1
        ].repeat(n_chunks)
        self._offsets = np.append(
            word_offsets[:-1].repeat(n_chunks) + chunk_indices * chunk_size,
            len(symbols),
        )

        # For multi-chunk words, record each word's range of chunks and the positions of their boundary windows.
        self._chained = (n_chunks > 1).repeat(n_chunks)
        self._chains = lengths_to_offsets(n_chunks[n_chunks > 1])
        steps = np.arange(max_piece_length)
        leading_pieces = self._longest.take(
            self._offsets[:-1][chunk_indices > 0, None] + steps, mode="clip"
        )
        window_size = (index.length[leading_pieces] - steps).max(initial=1)
        self._seams = self._offsets[1:][self._chained, None] + np.arange(
            -window_size, 0
        )
        self._continued = np.delete(np.arange(len(self._seams)), self._chains[1:] - 1)

    def _arcs(
        self, ends: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (source positions, pieces, end positions) for the arcs into ``ends``, from longest to shortest."""
        pieces = self._longest[ends]
        while len(ends):
            yield self._previous.take(
                ends + 1 - self._index.length[pieces]
            ), pieces, ends
            pieces = self._index.shorter[pieces]
            remaining = np.flatnonzero(pieces != NO_PIECE)
            pieces, ends = pieces[remaining], ends[remaining]

    def _sweep(
        self,
        log_alphas: np.ndarray,
        log_pieces: np.ndarray,
        only: np.ndarray | bool = True,
    ) -> None:
        """Compute prefix log probabilities in place for the chunks selected by ``only``, given the boundary values."""
        for _, positions in iter_time_steps(self._offsets, only=only):
            for i, (sources, pieces, ends) in enumerate(self._arcs(positions)):
                arc_scores = log_alphas.take(sources, axis=0) + log_pieces.take(
                    pieces, axis=0
                )
                log_alphas[ends] = (
                    _log_add(log_alphas.take(ends, axis=0), arc_scores)
                    if i
                    else arc_scores
                )

    def _forward(self, log_pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the log probability of every prefix and the log posteriors of each chunk's entry positions.

        The posteriors are conditioned on the exit position and have shape (chunks, positions in the previous boundary
        window, positions in the chunk's own boundary window).
        """
        log_alphas = np.zeros((len(self._longest) + 1, *log_pieces.shape[1:]))
        transfer_rows = []
        entry_positions = self._seams[self._continued]
        for entry in entry_positions.T:
            log_alphas[entry_positions], log_alphas[entry] = _LOG_ZERO, 0
            self._sweep(log_alphas, log_pieces, only=self._chained)
            transfer_rows.append(log_alphas[self._seams])

        entry_log_probs = np.stack(transfer_rows, axis=1)
        boundary_log_probs = transfer_rows[0]
        for step, chunks in iter_time_steps(self._chains):
            if step:
                path_scores = (
                    boundary_log_probs[chunks - 1][:, :, None] + entry_log_probs[chunks]
                )
                boundary_log_probs[chunks] = np.logaddexp.reduce(path_scores, axis=1)
                entry_log_probs[chunks] = (
                    path_scores - boundary_log_probs[chunks][:, None]
                )
        log_alphas[entry_positions] = boundary_log_probs[self._continued]
        self._sweep(log_alphas, log_pieces)
        return log_alphas, entry_log_probs

    def log_likelihoods(self, log_pieces: np.ndarray) -> np.ndarray:
        """Return log likelihoods of shape (words, languages), given log probabilities of shape (pieces, languages)."""
        log_alphas, _ = self._forward(log_pieces)
        return log_alphas[self._word_ends]

    def expected_counts(
        self, log_pieces: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece for one language.

        Each word's count is propagated backwards through the lattice, weighted by the arc posteriors.
        """
        log_alphas, entry_log_probs = self._forward(log_pieces)
        node_counts = np.zeros_like(log_alphas)
        piece_counts = np.zeros_like(log_pieces)
        node_counts[self._word_ends] = word_counts

        exit_counts = np.zeros(self._seams.shape)
        last_chunks = self._chains[1:] - 1
        exit_counts[last_chunks, -1] = node_counts[self._seams[last_chunks, -1]]
        for step, chunks in iter_time_steps(self._chains, backwards=True):
            if step:
                exit_counts[chunks - 1] = (
                    np.exp(entry_log_probs[chunks]) * exit_counts[chunks][:, None]
                ).sum(axis=2)
        node_counts[self._seams[self._continued]] = exit_counts[self._continued]

        for _, positions in iter_time_steps(self._offsets, backwards=True):
            for sources, pieces, ends in self._arcs(positions):
                arc_counts = node_counts[ends] * np.exp(
                    log_alphas[sources] + log_pieces[pieces] - log_alphas[ends]
                )
                node_counts[sources] += arc_counts
                np.add.at(piece_counts, pieces, arc_counts)
        return piece_counts
