"""Counting the values of large nodes changes no tree."""

from dataclasses import astuple

import numpy as np
import pytest

from holdfast.learning import trees
from holdfast.learning.settings import EXTRA_TREES, RANDOM_FOREST, ForestSetting


@pytest.mark.parametrize("family", [RANDOM_FOREST, EXTRA_TREES])
def test_large_nodes_get_the_same_cuts_without_sorting_their_rows(family, monkeypatch):
    rng = np.random.default_rng(0)
    values = np.float32(
        [rng.integers(n_values, size=30_000) for n_values in (1, 2, 40, 200, 5)]
    )
    labels = rng.random(30_000) < values[2] * values[3] / 8000
    grower = trees.TreeBuilder(
        trees.Cases(values, [5]),
        labels,
        ForestSetting(family, 3, 6, 100, 0.6, "balanced").growth,
        0,
    )

    def grown(**replaced):
        with monkeypatch.context() as patch:
            for name, value in replaced.items():
                patch.setattr(trees, name, value)
            found, gains = grower.grow(range(3), np.full(3, 6))
        return [part.tolist() for part in (*astuple(found), gains)]

    counted = grown(_sorted_runs=lambda *_: pytest.fail("a large node was sorted"))
    assert counted == grown(_counted_runs=trees._sorted_runs)


@pytest.mark.parametrize("family", [RANDOM_FOREST, EXTRA_TREES])
@pytest.mark.parametrize(
    ("max_features", "class_weight"), [("sqrt", None), (0.8, "balanced")]
)
def test_nodes_that_inherit_their_tallies_give_the_same_trees_from_fewer_reads(
    family, max_features, class_weight, monkeypatch
):
    rng = np.random.default_rng(0)
    values = np.float32(
        [rng.integers(n_values, size=20_000) for n_values in (1, 2, 120, 900, 5, 3)]
    )
    labels = rng.random(20_000) < values[2] * values[3] / 108_000
    growth = ForestSetting(family, 3, None, 2, max_features, class_weight).growth
    gather, reads = trees._Nodes.gather, []

    def watched(nodes, column, chosen):
        reads.append(nodes.sizes[chosen].max())
        return gather(nodes, column, chosen)

    def grown():
        grower = trees.TreeBuilder(trees.Cases(values, [5, 3]), labels, growth, 0)
        found, gains = grower.grow(range(3), np.array([3, 9, np.inf]))
        return [part.tolist() for part in (*astuple(found), gains)]

    monkeypatch.setattr(trees._Nodes, "gather", watched)
    inherited = grown()
    assert max(reads) < 500
    monkeypatch.setattr(trees, "_TALLIED_ROWS", np.inf)
    assert inherited == grown()


def test_a_column_without_categories_is_not_counted_as_a_category_of_its_neighbour():
    places = np.arange(2000) % 3
    cases = trees.Cases(np.float32([places, np.full(2000, -1)]), [3, 0])
    grower = trees.TreeBuilder(
        cases, places == 2, ForestSetting(EXTRA_TREES, 1, 1, 1, 1.0).growth, 0
    )
    stump, _ = grower.grow([0], np.ones(1))
    assert (stump.feature[0], stump.probability[1:].tolist()) == (2, [0, 1])
