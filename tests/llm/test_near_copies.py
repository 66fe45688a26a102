"""Tests for the Jaccard similarity join and connected components against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import pairwise

import pytest

from holdfast.llm import jobs, jobs_sql, near_copies
from holdfast.llm.components import connected_components
from holdfast.llm.near_copies import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from holdfast.sources.tables import create_local_table
from tests.llm import brute_force
from tests.llm.corpus import make_documents_df, prose
from tests.support import assert_matches_sql, assert_same_rows, collect_by_key


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = prose(rng, rng.randrange(2), "de").split()
    return " ".join(words)


def make_edge_case_texts() -> list[str | None]:
    """Build clusters around the threshold, an edit chain, and shared-passage, tiny-vocabulary, short and unusual texts."""
    rng = random.Random(1)
    passage = prose(rng, 60)
    long_text = prose(rng, 20_000, "ru")
    unique_words = [f"w{i}" for i in range(30)]
    texts = [
        None,
        "",
        " \n",
        "one",
        "ONE",
        "one two",
        " one\ttwo ",
        "two one",
        "É",
        "é",
        long_text,
        apply_random_edits(rng, long_text, 100),
    ]
    for length in (3, 6, 12, 25, 50, 90, 90, 200):
        original = prose(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randrange(4))
            for _ in range(60 if length == 90 else 10)
        ]
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    texts += [f"{passage} {prose(rng, rng.randrange(20))}" for _ in range(40)]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 30))) for _ in range(60)]
    return texts + [" ".join(unique_words[:end]) for end in range(30)]


@pytest.mark.parametrize(
    ("similarity", "count_links", "group_members"),
    [
        (SimilarityConfig(3, 90), True, 512),
        (SimilarityConfig(5, 80), True, 7),
        (SimilarityConfig(3, 90), False, 3),
    ],
)
def test_near_duplicates_match_brute_force(
    spark, similarity, count_links, group_members
):
    texts = make_edge_case_texts()
    shingle_sets = [
        brute_force.shingles(text, similarity.shingle_words) for text in texts
    ]
    pairs = brute_force.similar_pairs(shingle_sets, similarity.percent)
    n_links = Counter(node for pair in pairs for node in pair)
    roots = brute_force.smallest_reachable(range(len(shingle_sets)), pairs)
    expected = [
        (i, len(shingles), roots[i], roots[i] == i, n_links[i])
        for i, shingles in enumerate(shingle_sets)
    ]
    result_df = find_near_duplicates(
        make_documents_df(spark, enumerate(texts)),
        similarity,
        count_links,
        group_members,
    )
    assert len(pairs) > 500
    assert_same_rows(
        result_df.drop("row_key").collect(),
        [row if count_links else row[:-1] for row in expected],
    )


def test_large_cluster_avoids_comparing_all_group_pairs(spark, monkeypatch):
    original = prose(random.Random(0), 200)
    open_groups = near_copies._open_groups
    pair_counts = []

    def spy_open_groups(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return open_groups(pairs_df, *args)

    monkeypatch.setattr(near_copies, "_open_groups", spy_open_groups)
    result_df = find_near_duplicates(
        make_documents_df(spark, [(i, f"{original} {i}") for i in range(2000)]),
        group_members=20,
    )
    assert result_df.groupBy("component_id").count().collect() == [(0, 2000)]
    assert sum(pair_counts) < 2 * 100


def test_keeps_one_row_per_component_with_null_or_duplicate_ids(spark):
    first, second, third = (prose(random.Random(seed), 60) for seed in range(3))
    rows = [
        (None, first),
        (5, f"{first} more"),
        (5, f"{first} more"),
        (6, first),
        (6, second),
        (7, None),
        (8, ""),
    ]
    docs = make_documents_df(spark, [*rows, (None, third), (None, third)])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_same_rows(
        [row[:2] for row in deduplicated_df.collect()],
        [rows[1], *rows[4:], (None, third)],
    )


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [*pairwise(path), *((150, leaf) for leaf in range(100, 200)), (300, 300)]
    roots = collect_by_key(
        connected_components(create_local_table(spark, edges, "node long, other long")),
        "node",
        "root",
    )
    assert roots == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(range(101, 200), 100)


def test_job_counts_links_per_document(spark, tmp_path):
    # Synthetic texts: a chain with dissimilar endpoints, a duplicate of its first text, and two singletons.
    texts = [
        *(" ".join(f"w{i}" for i in range(length)) for length in (100, 108, 116, 100)),
        "alone",
        None,
    ]
    make_documents_df(spark, enumerate(texts)).select("doc_id", "text").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = jobs.find_near_duplicate_components(spark, str(tmp_path))
    assert collect_by_key(result_df, "doc_id", "n_links") == {
        0: 2,
        1: 3,
        2: 1,
        3: 2,
        4: 0,
        5: 0,
    }


def test_job_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        jobs.find_near_duplicate_components(spark, sample_dir),
        sample_dir,
        jobs_sql.NEAR_DUPLICATE_COMPONENTS_SQL,
    )
