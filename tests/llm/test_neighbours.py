"""Tests for nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest

from holdfast.llm.neighbours import build_neighbour_graph, measure_recall, search_graph
from holdfast.sources.tables import create_local_table
from tests.llm import brute_force
from tests.llm.corpus import with_conflicting_columns


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        create_local_table(spark, rows, "vec_id long, embedding array<double>")
    )


def collect_neighbours_by_query(neighbours_df) -> dict[int, list[tuple[int, float]]]:
    neighbours = {}
    for row in sorted(neighbours_df.collect()):
        neighbours.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row["rank"] == len(neighbours[row.query_id])
    return neighbours


def test_narrow_beam_search_across_shards_reaches_90_percent_recall(spark):
    vectors = dict(enumerate(np.random.default_rng(0).normal(size=(3000, 10)).tolist()))
    embeddings_df = make_embeddings_df(spark, vectors.items())
    graph = build_neighbour_graph(embeddings_df, degree=8, shard_rows=1500)
    queries_df = embeddings_df.filter("vec_id % 50 = 0")
    neighbours = collect_neighbours_by_query(
        search_graph(graph, queries_df, 5, beam=12)
    )
    ground_truth = brute_force.nearest_neighbours(vectors, range(0, 3000, 50), 5)

    hits = [
        (dict(ground_truth[query]).get(vec_id), score)
        for query in ground_truth
        for vec_id, score in neighbours[query]
    ]
    recall = np.mean([true_score is not None for true_score, _ in hits])
    assert graph.n_shards == 2 and len(hits) == 300 and recall >= 0.9
    assert all(
        score == pytest.approx(true_score, abs=1e-14)
        for true_score, score in hits
        if true_score is not None
    )
    assert measure_recall(graph, queries_df, 5, beam=12) == pytest.approx(recall)


def test_search_handles_duplicates_ties_and_invalid_vectors(spark):
    duplicates = [(vec_id, [1.0, 0.0]) for vec_id in range(100, 400)]
    other_valid = [(1, [0.0, 2.0]), (1, [0.0, 2.0]), (2, [0.0, 1e300]), (3, [3.0, 4.0])]
    other_valid += [(4, [1.0, 2.0, 2.0]), (5, [0.0, 0.0, 1.0])]
    invalid = [
        (6, None),
        (7, []),
        (8, [0.0, 0.0]),
        (9, [1.0, None]),
        (10, [math.nan, 1.0]),
        (11, [math.inf, 1.0]),
    ]
    embeddings_df = make_embeddings_df(
        spark, [*duplicates, *other_valid, *invalid, (None, [0.0, 1.0]), (12, [7.0])]
    )
    neighbours = collect_neighbours_by_query(
        search_graph(
            build_neighbour_graph(embeddings_df), embeddings_df, 3, block_rows=100
        )
    )

    assert neighbours.keys() == {1, 2, 3, 4, 5, *range(100, 400)}
    assert neighbours[101] == [(100, 1.0), (102, 1.0), (103, 1.0)] and neighbours[
        399
    ] == [(100, 1.0), (101, 1.0), (102, 1.0)]
    assert neighbours[1] == [(2, 1.0), (3, pytest.approx(0.8)), (100, 0.0)]
    assert neighbours[4] == [(5, pytest.approx(2 / 3))]


def test_empty_input_returns_no_neighbours(spark):
    empty_df = make_embeddings_df(spark, [])
    assert search_graph(build_neighbour_graph(empty_df), empty_df, 5).collect() == []
