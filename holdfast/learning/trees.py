"""Gini decision trees with options MLlib lacks: random thresholds, unlimited depth and per-subsample class weights.

Trees are built in batches, level by level, on exact values. Every random choice is a hash of the seed, the tree and
the path to the node, so a forest with fewer or shallower trees is an exact subset of a larger one.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import compress, count, pairwise

import numpy as np

from holdfast.learning.settings import TreeParams

LEAF = -1
NO_SPLIT = -1.0

# Maximum number of (node, feature) pairs evaluated at once.
_SPLIT_CANDIDATES_PER_BATCH = 1_000_000

# Minimum rows for a node to store a histogram. They must also contain more values than the columns have distinct ones.
_TALLIED_ROWS = 500

# Number of traversal steps between checks for paths that have reached a leaf.
_STEPS_PER_BATCH = 5


def splitmix64(keys: np.ndarray) -> np.ndarray:
    """Return the SplitMix64 hash of each key."""
    keys = keys.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    keys = (keys ^ (keys >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> 27)) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> 31)


def _start_offsets(sizes: np.ndarray) -> np.ndarray:
    return sizes.cumsum() - sizes


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values.flat[indices]``. NumPy gathers twice as fast without its bounds check."""
    return values.take(indices, mode="wrap")


def _downcast(values: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest dtype that fits, to reduce cache misses when gathering."""
    return values.astype(np.min_scalar_type(values.max(initial=0)))


class Cases:
    """Input matrix for the trees. ``values`` has shape (n_columns, n_rows), with the numeric columns first.

    A categorical value is its category index, or -1. A feature is a numeric column or one category of a categorical
    column. A row goes right if its value is above the split threshold and at most the feature's ``ceiling``.
    """

    def __init__(self, values: np.ndarray, n_categories: Sequence[int]) -> None:
        self.values = values
        self.n_categories = n_categories
        self.n_numeric = len(values) - len(n_categories)
        self.n_rows = values.shape[1]
        self.column = np.repeat(
            np.arange(len(values)), [1] * self.n_numeric + list(n_categories)
        )
        self.ceiling = np.concatenate(
            [np.full(self.n_numeric, np.inf), *map(np.arange, n_categories)], dtype="f4"
        )

    def only(self, rows: np.ndarray) -> "Cases":
        return Cases(self.values.take(rows, axis=1), self.n_categories)


@dataclass(frozen=True)
class TreeBatch:
    """Concatenated trees, each in breadth-first order: a tree's k-th internal node has children 2k + 1 and 2k + 2."""

    numbers: np.ndarray
    sizes: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    probability: np.ndarray

    @cached_property
    def _left_children(self) -> np.ndarray:
        n_internal_before = _start_offsets(self.feature != LEAF)
        roots = _start_offsets(self.sizes)
        return 2 * n_internal_before + (
            roots - 2 * n_internal_before[roots] + 1
        ).repeat(self.sizes)

    @cached_property
    def _endless(self) -> tuple[np.ndarray, np.ndarray]:
        """Left child indices and split thresholds, with each leaf made a self-loop with an infinite threshold."""
        is_leaf = self.feature == LEAF
        return np.where(
            is_leaf, np.arange(len(is_leaf)), self._left_children
        ), np.where(is_leaf, np.inf, self.cut)

    def walk(self, cases: Cases) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the active paths and their current nodes at each depth. Paths are indexed by tree, then by row."""
        left_children = self._left_children
        column_offsets = cases.column * cases.n_rows
        paths, nodes = np.arange(len(self.sizes) * cases.n_rows), _start_offsets(
            self.sizes
        ).repeat(cases.n_rows)
        rows = np.tile(np.arange(cases.n_rows), len(self.sizes))
        while len(paths):
            yield paths, nodes
            features = _take_unchecked(self.feature, nodes).astype(np.intp)
            if len(active_idx := np.flatnonzero(features != LEAF)) < len(paths):
                paths, rows, nodes, features = (
                    _take_unchecked(array, active_idx)
                    for array in (paths, rows, nodes, features)
                )
            values = _take_unchecked(
                cases.values, _take_unchecked(column_offsets, features) + rows
            )
            nodes = _take_unchecked(left_children, nodes) + (
                (values > _take_unchecked(self.cut, nodes))
                & (values <= _take_unchecked(cases.ceiling, features))
            )

    def reached(
        self, cases: Cases, max_depths: Iterable[float]
    ) -> dict[float, np.ndarray]:
        """Return the terminal node of each ``walk`` path with the trees truncated at each of ``max_depths``.

        Leaves are self-loops, so finished paths only need to be filtered out every few steps.
        """
        column_offsets, (left_children, thresholds) = (
            cases.column * cases.n_rows,
            self._endless,
        )
        nodes = _start_offsets(self.sizes).repeat(cases.n_rows)
        rows, paths = np.tile(np.arange(cases.n_rows), len(self.sizes)), np.arange(
            len(nodes)
        )
        terminal_nodes = nodes.copy()
        nodes_by_depth = {}
        depth = 0
        for max_depth in sorted(max_depths):
            while depth < max_depth and len(paths) and len(column_offsets):
                features = _take_unchecked(self.feature, nodes).astype(np.intp)
                if depth >= 2 * _STEPS_PER_BATCH and depth % _STEPS_PER_BATCH == 0:
                    terminal_nodes[paths], active_idx = nodes, np.flatnonzero(
                        features != LEAF
                    )
                    paths, rows, nodes, features = (
                        _take_unchecked(array, active_idx)
                        for array in (paths, rows, nodes, features)
                    )
                np.maximum(features, 0, out=features)
                values = _take_unchecked(
                    cases.values, _take_unchecked(column_offsets, features) + rows
                )
                nodes = _take_unchecked(left_children, nodes) + (
                    (values > _take_unchecked(thresholds, nodes))
                    & (values <= _take_unchecked(cases.ceiling, features))
                )
                depth += 1
            terminal_nodes[paths] = nodes
            nodes_by_depth[max_depth] = terminal_nodes.copy()
        return nodes_by_depth


@dataclass(frozen=True)
class _Nodes:
    """Nodes at one depth. ``rows`` holds row indices grouped by node, with class 0 before class 1.

    ``counts`` has a column per class, and ``odds`` is the relative weight of the positive (churn) class. ``tally``
    holds a histogram of row counts by column, value and class for each large node, and None for each small one.
    """

    rows: np.ndarray
    counts: np.ndarray
    tree: np.ndarray
    key: np.ndarray
    odds: np.ndarray
    tally: np.ndarray

    @cached_property
    def sizes(self) -> np.ndarray:
        return self.counts[:, 0] + self.counts[:, 1]

    @cached_property
    def totals(self) -> np.ndarray:
        """A (3, n_nodes) matrix of row counts, positive counts and positive class weights minus 1."""
        return np.float32([self.sizes, self.counts[:, 1], self.odds - 1])

    def only(self, mask: np.ndarray) -> "_Nodes":
        if mask.all():
            return self
        arrays = (self.counts, self.tree, self.key, self.odds, self.tally)
        return _Nodes(
            self.rows[mask.repeat(self.sizes)],
            *(array.compress(mask, axis=0) for array in arrays),
        )

    def gather(self, values: np.ndarray, chosen: np.ndarray) -> np.ndarray:
        """Return the values for the rows in the ``chosen`` nodes."""
        mask = np.zeros(len(self.sizes), bool)
        mask[chosen] = True
        return _take_unchecked(values, self.rows[mask.repeat(self.sizes)])

    def tallied(self, cells: slice, chosen: np.ndarray | slice) -> np.ndarray:
        """Concatenate the histogram bins selected by ``cells`` across the ``chosen`` nodes."""
        return np.concatenate([histogram[cells] for histogram in self.tally[chosen]])

    def children(self, cases: Cases, feature: np.ndarray, cut: np.ndarray) -> "_Nodes":
        """Split each node and return all left children in order, followed by all right children."""
        values = _take_unchecked(
            cases.values,
            self.rows + (cases.column[feature] * cases.n_rows).repeat(self.sizes),
        )
        goes_right = (values > cut.repeat(self.sizes)) & (
            values <= cases.ceiling[feature].repeat(self.sizes)
        )
        left_idx = np.flatnonzero(~goes_right)
        right_idx = np.flatnonzero(goes_right)
        n_left = np.diff(
            left_idx.searchsorted(self.counts.cumsum()), prepend=0
        ).reshape(-1, 2)
        return _Nodes(
            _take_unchecked(self.rows, np.concatenate([left_idx, right_idx])),
            np.concatenate([n_left, self.counts - n_left]),
            np.tile(self.tree, 2),
            splitmix64(np.concatenate([self.key, ~self.key])),
            np.tile(self.odds, 2),
            np.full(2 * len(n_left), None),
        )


def _runs_from_histogram(histogram: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the rank of each run of equal values per node, with row and positive counts cumulative across nodes.

    The ranks are only correct modulo the column's number of distinct values.
    """
    # View both class counts as one int64 to test and sum them in a single operation.
    (nonzero_idx,) = (histogram.view(np.int64) != 0).nonzero()
    cum_neg, cum_pos = (
        _take_unchecked(histogram.view(np.int64), nonzero_idx)
        .cumsum()
        .view(np.int32)
        .reshape(-1, 2)
        .T
    )
    return nonzero_idx, cum_neg + cum_pos, cum_pos


def _counted_runs(
    cells: np.ndarray, sizes: np.ndarray, n_ranks: int
) -> tuple[np.ndarray, ...]:
    """Compute ``_runs_from_histogram`` from rows. ``cells`` holds each row's bin index, ``2 * rank + label``."""
    bin_idx = np.arange(0, 2 * n_ranks * len(sizes), 2 * n_ranks).repeat(sizes)
    bin_idx += cells
    histogram = np.zeros(2 * n_ranks * len(sizes), np.int32)
    np.add.at(histogram, bin_idx, np.int32(1))
    return _runs_from_histogram(histogram)


def _sorted_runs(
    cells: np.ndarray, sizes: np.ndarray, n_ranks: int
) -> tuple[np.ndarray, ...]:
    """Sort-based version of ``_counted_runs``, for nodes with fewer rows than the column has distinct values."""
    n_bits = (2 * n_ranks).bit_length()
    node_ids = np.arange(
        len(sizes), dtype=np.uint32 if len(sizes) << n_bits < 2**32 else np.uint64
    )
    keys = (node_ids << n_bits).repeat(sizes)
    keys |= cells
    keys.sort()
    is_run_end = np.ones(len(keys), bool)
    np.greater(keys[1:] ^ keys[:-1], 1, out=is_run_end[:-1])
    (run_ends,) = is_run_end.nonzero()
    cum_pos = (keys.astype(np.int32) & 1).cumsum(dtype=np.int32)
    return (
        (_take_unchecked(keys, run_ends) & (1 << n_bits) - 1) >> 1,
        run_ends + 1,
        _take_unchecked(cum_pos, run_ends),
    )


class TreeBuilder:
    """Builds decision trees on one labelled dataset with fixed parameters."""

    def __init__(
        self, cases: Cases, labels: np.ndarray, params: TreeParams, seed: int
    ) -> None:
        self.cases = cases
        self.labels = labels.astype(np.uint8)
        self.growth = params
        self.seed = seed
        n_features = len(cases.column)
        features_per_split = (
            n_features**0.5
            if params.max_features == "sqrt"
            else n_features * params.max_features
        )
        self.n_tried = max(1, int(features_per_split))
        self.feature_keys = splitmix64(np.arange(n_features)) | 1
        self.by_class = np.argsort(self.labels, kind="stable")

        # Pack each row's label with its feature index (categorical columns) or rank (numeric columns) into a bin index.
        numeric, categorical = np.split(cases.values, [cases.n_numeric])
        feature_offsets = cases.n_numeric + _start_offsets(np.intp(cases.n_categories))
        category_bins = (
            2 * (categorical.astype(np.int32) + np.int32(feature_offsets[:, None]))
            + self.labels
        )
        self.category_cells = [
            _downcast(bins) for bins in compress(category_bins, cases.n_categories)
        ]
        self.distinct = [np.unique(column) for column in numeric]
        ranks = map(np.searchsorted, self.distinct, numeric)
        self.rank_cells = [_downcast(2 * rank + self.labels) for rank in ranks]

        # Histogram layout: the category bins, followed by a range of bins for each numeric column.
        bin_offsets = 2 * np.cumsum([n_features, *map(len, self.distinct)])
        self.spans = [slice(*bounds) for bounds in pairwise(bin_offsets)]
        self.n_cells = bin_offsets[-1]
        numeric_bins = (
            _downcast(bins + offset)
            for bins, offset in zip(self.rank_cells, bin_offsets[:-1], strict=True)
        )
        bins_by_column = np.array(
            [*self.category_cells, *numeric_bins], np.min_scalar_type(self.n_cells)
        )
        self.row_cells = bins_by_column.reshape(-1, cases.n_rows).T.copy()
        self.tallied_rows = max(
            _TALLIED_ROWS, self.n_cells // max(1, 2 * len(cases.values))
        )

    def _tally(self, rows: np.ndarray) -> np.ndarray:
        histogram = np.zeros(self.n_cells, np.int32)
        np.add.at(histogram, self.row_cells.take(rows, axis=0).ravel(), np.int32(1))
        return histogram

    def _inherit(
        self, nodes: _Nodes, is_large: np.ndarray, parents: np.ndarray | None
    ) -> None:
        """Set the histograms of large nodes. Only the smaller sibling is scanned; the other uses histogram subtraction."""
        end_offsets = nodes.sizes.cumsum()

        @cache
        def build_histogram(node: int) -> np.ndarray:
            return self._tally(
                nodes.rows[end_offsets[node] - nodes.sizes[node] : end_offsets[node]]
            )

        for node in np.flatnonzero(is_large).tolist():
            sibling = (node + len(is_large) // 2) % len(is_large)
            if parents is not None and nodes.sizes[sibling] < nodes.sizes[node]:
                nodes.tally[node] = parents[min(node, sibling)] - build_histogram(
                    sibling
                )
            else:
                nodes.tally[node] = build_histogram(node)

    def _merit(
        self, n_left: np.ndarray, n_pos_left: np.ndarray, node_totals: np.ndarray
    ) -> np.ndarray:
        """Score splits by Gini decrease, up to a per-node factor. ``node_totals`` comes from ``_Nodes.totals``."""
        n_rows, n_pos, extra_weight = node_totals
        n_right = n_rows - n_left
        scores = np.square(n_pos_left * n_rows - n_left * n_pos)
        too_small = np.minimum(n_left, n_right) < self.growth.min_samples_leaf
        if self.growth.class_weight:
            n_left = n_left + extra_weight * n_pos_left
            n_right = n_right + extra_weight * (n_pos - n_pos_left)
        scores /= n_left * n_right + too_small
        np.putmask(scores, too_small, NO_SPLIT)
        return scores

    def _random_cut(
        self, column: int, nodes: _Nodes, chosen: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return a uniform random threshold in each chosen node's value range, with left row and positive counts."""
        fractions = (
            splitmix64(nodes.key[chosen] + self.feature_keys[column]) >> 11
        ).view(np.int64) * 2.0**-53

        def sample_thresholds(low: np.ndarray, high: np.ndarray) -> np.ndarray:
            thresholds = ((1 - fractions) * low + fractions * high).astype(np.float32)
            return np.where(thresholds < high, thresholds, low)

        if nodes.tally[0] is None:
            values = nodes.gather(self.cases.values[column], chosen)
            sizes = nodes.sizes[chosen]
            class_offsets = _start_offsets(nodes.counts.take(chosen, axis=0).ravel())
            thresholds = sample_thresholds(
                np.minimum.reduceat(values, class_offsets[::2]),
                np.maximum.reduceat(values, class_offsets[::2]),
            )
            n_left = np.add.reduceat(
                values <= thresholds.repeat(sizes), class_offsets, dtype=np.int32
            )
        else:
            histogram = (
                nodes.tallied(self.spans[column], chosen)
                .view(np.int64)
                .reshape(len(chosen), -1)
            )
            values = self.distinct[column]
            is_present = histogram != 0
            thresholds = sample_thresholds(
                values[is_present.argmax(axis=1)],
                values[::-1][is_present[:, ::-1].argmax(axis=1)],
            )
            n_left = histogram.sum(axis=1, where=values <= thresholds[:, None]).view(
                np.int32
            )
        return thresholds, n_left[::2] + n_left[1::2], n_left[1::2]

    def _best_cut(
        self, column: int, nodes: _Nodes, chosen: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each chosen node's best threshold, midway between two values, with left row and positive counts."""
        sizes = nodes.sizes[chosen]
        n_ranks = len(self.distinct[column])
        if nodes.tally[0] is None:
            bins = nodes.gather(self.rank_cells[column], chosen)
            find_runs = (
                _counted_runs if len(chosen) * n_ranks <= len(bins) else _sorted_runs
            )
            ranks, run_ends, cum_pos = find_runs(bins, sizes, n_ranks)
        else:
            ranks, run_ends, cum_pos = _runs_from_histogram(
                nodes.tallied(self.spans[column], chosen)
            )

        # There is one candidate split after each run of equal values; a node's last candidate is never valid.
        node_offsets = _start_offsets(sizes).astype(run_ends.dtype)
        run_offsets = run_ends.searchsorted(node_offsets, "right")
        n_runs = np.append(run_offsets[1:], len(run_ends)) - run_offsets
        cum_pos = (
            cum_pos
            - _start_offsets(nodes.counts[chosen, 1]).astype(np.int32).repeat(n_runs)
        ).astype(np.float32)
        n_left = (run_ends - node_offsets.repeat(n_runs)).astype(np.float32)
        scores = self._merit(
            n_left, cum_pos, nodes.totals.take(chosen, axis=1).repeat(n_runs, axis=1)
        )

        (best_idx,) = (
            scores == np.maximum.reduceat(scores, run_offsets).repeat(n_runs)
        ).nonzero()
        best_idx = best_idx[best_idx.searchsorted(run_offsets)]
        low, high = self.distinct[column][
            ranks.take(best_idx + [[0], [1]], mode="clip") % n_ranks
        ]
        midpoint = np.maximum(low / 2 + high / 2, low)
        return (
            np.where(midpoint < high, midpoint, low),
            n_left[best_idx],
            cum_pos[best_idx],
        )

    def _offers(
        self, nodes: _Nodes, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the score and threshold of a candidate split for each entry of ``features`` (one row per node)."""
        n_features = len(self.feature_keys)
        n_nodes = len(features)
        node_offsets = np.arange(n_nodes) * n_features
        if nodes.tally[0] is None:
            histogram = np.zeros(2 * n_features * n_nodes, np.int32)
            bin_offsets = (2 * node_offsets).repeat(nodes.sizes)
            for bins in self.category_cells:
                np.add.at(
                    histogram,
                    _take_unchecked(bins, nodes.rows) + bin_offsets,
                    np.int32(1),
                )
        else:
            histogram = nodes.tallied(slice(2 * n_features), slice(None))
        counts = (
            _take_unchecked(histogram.view(np.int64), features + node_offsets[:, None])
            .view(np.int32)
            .astype(np.float32)
        )
        thresholds = _take_unchecked(self.cases.ceiling, features) - 0.5
        n_pos_left = counts[:, 1::2].copy()
        n_left = counts[:, ::2] + n_pos_left

        numeric_idx = np.flatnonzero(features < self.cases.n_numeric)
        idx_by_column = np.full((self.cases.n_numeric, n_nodes), -1)
        idx_by_column[features.take(numeric_idx), numeric_idx // features.shape[1]] = (
            numeric_idx
        )
        find_threshold = self._random_cut if self.growth.random_cuts else self._best_cut
        for column, node_mask in enumerate(idx_by_column >= 0):
            if len(chosen := node_mask.nonzero()[0]):
                flat_idx = idx_by_column[column][chosen]
                (
                    thresholds.ravel()[flat_idx],
                    n_left.ravel()[flat_idx],
                    n_pos_left.ravel()[flat_idx],
                ) = find_threshold(column, nodes, chosen)
        return self._merit(n_left, n_pos_left, nodes.totals[:, :, None]), thresholds

    def _split(self, nodes: _Nodes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each node's split feature (or ``LEAF``), threshold and weighted Gini decrease.

        Each node shuffles the features and takes the best split among the first ``n_tried``. If none is valid, it falls
        back to the first remaining feature with a valid split. Either all nodes must have a histogram, or none.
        """
        sort_keys = (nodes.key[:, None] * self.feature_keys).view(
            np.int64
        ) >> 32 << 32 | np.arange(len(self.feature_keys))
        order = np.sort(sort_keys, axis=1) & 2**32 - 1
        feature = np.zeros(len(order), np.intp)
        threshold = np.zeros(len(order))
        score = np.full(len(order), NO_SPLIT)
        for features, select_best in (
            (order[:, : self.n_tried], True),
            (order[:, self.n_tried :], False),
        ):
            if (features := features[(is_unsplit := score < 0)]).size:
                scores, thresholds = self._offers(nodes.only(is_unsplit), features)
                split_idx = np.arange(len(features)), (
                    scores if select_best else scores >= 0
                ).argmax(axis=1)
                feature[is_unsplit], threshold[is_unsplit], score[is_unsplit] = (
                    features[split_idx],
                    thresholds[split_idx],
                    scores[split_idx],
                )
        weight = nodes.counts[:, 0] + nodes.odds * nodes.counts[:, 1]
        return (
            np.where(score >= 0, feature, LEAF),
            threshold,
            2 * nodes.odds**2 * np.maximum(score, 0) / weight,
        )

    def _roots(self, tree_ids: Sequence[int]) -> _Nodes:
        n_rows, samples = self.cases.n_rows, [self.by_class] * len(tree_ids)
        if self.growth.bootstrap:
            bootstrap_draws = (
                np.random.default_rng([self.seed, tree_id]).integers(
                    n_rows, size=n_rows
                )
                for tree_id in tree_ids
            )
            samples = [
                self.by_class.take(np.sort(indices)) for indices in bootstrap_draws
            ]
        counts = np.array(
            [np.bincount(self.labels.take(sample), minlength=2) for sample in samples]
        )
        counts_by_weighting = {
            None: [1, 1],
            "balanced": np.bincount(self.labels, minlength=2),
            "balanced_subsample": counts,
        }
        n_neg, n_pos = (
            np.broadcast_to(counts_by_weighting[self.growth.class_weight], counts.shape)
            .clip(1)
            .T
        )
        keys = splitmix64(splitmix64(np.array([self.seed])) + np.uint64(tree_ids))
        histograms = np.full(len(tree_ids), None)
        return _Nodes(
            np.concatenate(samples),
            counts,
            np.arange(len(tree_ids)),
            keys,
            n_neg / n_pos,
            histograms,
        )

    def grow(
        self,
        tree_ids: Sequence[int],
        max_depths: np.ndarray,
        eval_cases: Cases | None = None,
    ) -> tuple[TreeBatch, np.ndarray]:
        """Build the trees with the given IDs and return them with the weighted Gini decrease at each node.

        If the trees will only score ``eval_cases``, nodes that none of those rows reach are left unsplit.
        """
        nodes, parent_histograms, order, levels = (
            self._roots(tree_ids),
            None,
            np.arange(len(tree_ids)),
            [],
        )
        if eval_cases:
            eval_nodes, eval_rows = np.indices(
                (len(tree_ids), eval_cases.n_rows)
            ).reshape(2, -1)
        for depth in count():
            n_neg, n_pos = nodes.counts.T
            is_splittable = (
                (n_neg > 0)
                & (n_pos > 0)
                & (nodes.sizes >= 2 * self.growth.min_samples_leaf)
            )
            is_splittable &= depth < max_depths[nodes.tree]
            if eval_cases:
                is_splittable &= np.bincount(eval_nodes, minlength=len(order)) > 0
            feature = np.full(len(order), LEAF, np.int32)
            threshold, gain = np.zeros(len(order), np.float32), np.zeros(len(order))
            is_large = is_splittable & (nodes.sizes >= self.tallied_rows)
            self._inherit(nodes, is_large, parent_histograms)
            for group_mask in (is_large, is_splittable & ~is_large):
                n_batches = min(
                    group_mask.sum(),
                    math.ceil(
                        group_mask.sum()
                        * len(self.feature_keys)
                        / _SPLIT_CANDIDATES_PER_BATCH
                    ),
                )
                for batch in range(n_batches):
                    batch_mask = group_mask & (group_mask.cumsum() % n_batches == batch)
                    feature[batch_mask], threshold[batch_mask], gain[batch_mask] = (
                        self._split(nodes.only(batch_mask))
                    )
            probability = (nodes.odds * n_pos / (nodes.odds * n_pos + n_neg)).astype(
                np.float32
            )
            levels.append(
                [
                    array[order]
                    for array in (nodes.tree, feature, threshold, probability, gain)
                ]
            )

            is_internal = feature != LEAF
            if not is_internal.any():
                break
            left_children = _start_offsets(is_internal)[order[is_internal[order]]]
            order = np.column_stack(
                [left_children, left_children + len(left_children)]
            ).ravel()
            if eval_cases:
                is_active = _take_unchecked(is_internal, eval_nodes)
                eval_nodes = eval_nodes[is_active]
                eval_rows = eval_rows[is_active]
                values = _take_unchecked(
                    eval_cases.values,
                    _take_unchecked(
                        eval_cases.column[feature] * eval_cases.n_rows, eval_nodes
                    )
                    + eval_rows,
                )
                goes_right = (values > _take_unchecked(threshold, eval_nodes)) & (
                    values <= _take_unchecked(eval_cases.ceiling[feature], eval_nodes)
                )
                eval_nodes = (
                    _take_unchecked(_start_offsets(is_internal), eval_nodes)
                    + len(left_children) * goes_right
                )
            nodes, parent_histograms = (
                nodes.only(is_internal).children(
                    self.cases, feature[is_internal], threshold[is_internal]
                ),
                nodes.tally[is_internal],
            )
        tree_idx, *arrays = map(np.concatenate, zip(*levels, strict=True))
        tree_order = np.argsort(tree_idx, kind="stable")
        *node_arrays, gain = (array[tree_order] for array in arrays)
        return TreeBatch(np.array(tree_ids), np.bincount(tree_idx), *node_arrays), gain
