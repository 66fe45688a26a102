"""Match the subword pieces of a public tokenizer vocabulary within words."""

import os
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd

NO_PIECE = -1


def get_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


class PieceIndex:
    """A trie of reversed symbol sequences for finding the pieces that end at each position of a word.

    To enumerate all matches, start from the longest one and follow the suffix links in ``shorter``.
    """

    def __init__(self, vocabulary: Mapping[int, Sequence[int]], n_symbols: int) -> None:
        children: dict[int, int] = {}
        node_to_piece, paths = {}, {}
        for piece_id, piece_symbols in vocabulary.items():
            node, paths[piece_id] = 0, []
            for symbol in reversed(piece_symbols):
                paths[piece_id].append(node)
                node = children.setdefault(node * n_symbols + symbol, len(children) + 1)
            node_to_piece[node] = piece_id

        self._n_symbols = n_symbols
        self._edges = pd.Index(list(children), np.int64)
        self._piece_at = np.full(len(children) + 1, NO_PIECE, np.int32)
        self._piece_at[list(node_to_piece)] = list(node_to_piece.values())
        self.length = np.zeros(max(vocabulary) + 1, np.int32)
        self.shorter = np.full(len(self.length), NO_PIECE, np.int32)
        for piece_id, path in paths.items():
            self.length[piece_id] = len(path)
            self.shorter[piece_id] = next(
                (
                    node_to_piece[node]
                    for node in reversed(path)
                    if node in node_to_piece
                ),
                NO_PIECE,
            )

    def longest(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the longest piece ending at each position of the words ``symbols[offsets[i]:offsets[i + 1]]``."""
        is_continuation = np.ones(len(symbols) + 1, bool)
        is_continuation[offsets] = False
        longest_ids = np.full(len(symbols), NO_PIECE, np.int32)
        positions = np.arange(len(symbols))
        nodes = np.zeros(len(symbols), np.int64)
        depth = 0
        while len(positions):
            nodes = (
                self._edges.get_indexer(nodes * self._n_symbols + symbols[positions])
                + 1
            )
            piece_ids = self._piece_at[nodes]
            matched = np.flatnonzero(piece_ids != NO_PIECE)
            longest_ids[positions[matched] + depth] = piece_ids[matched]
            active = np.flatnonzero((nodes > 0) & is_continuation[positions])
            positions = positions[active] - 1
            nodes = nodes[active]
            depth = depth + 1
        return longest_ids

    def before(
        self, piece_ids: np.ndarray, ends: np.ndarray, offset_in_word: int
    ) -> np.ndarray:
        """Return the position preceding each piece that ends at ``offset_in_word``, or -1 if it starts the word."""
        lengths = self.length[piece_ids]
        return np.where(lengths > offset_in_word, -1, ends - lengths)
