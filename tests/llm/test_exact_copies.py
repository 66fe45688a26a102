"""Test exact deduplication against dictionary-based and SQL reference implementations."""

import random
from collections import defaultdict

import pytest

from holdfast.llm import jobs, jobs_sql
from holdfast.llm.exact_copies import (
    drop_exact_duplicates,
    find_exact_duplicates,
    merge_sorted_runs,
)
from tests.llm import brute_force
from tests.llm.corpus import make_documents_df
from tests.support import assert_matches_sql, assert_same_rows


@pytest.mark.parametrize(("keep_largest", "bits_per_level"), [(True, 1), (False, 3)])
def test_finds_duplicate_groups_for_any_merge_tree_shape(
    spark, keep_largest, bits_per_level
):
    rng = random.Random(0)
    long_text = "long " * 100_000
    texts = [
        None,
        "",
        " ",
        "É",
        "é",
        "Éa",
        "ÉA",
        *["hot", "HOT"] * 20,
        *(f"text {i}" for i in range(80)),
    ]
    rows = [(doc_id, rng.choice(texts)) for doc_id in range(-100, 200)]
    rows += [
        rows[0],
        (None, "hot"),
        (None, "alone"),
        (None, "Alone"),
        (-(2**63), "hot"),
    ]
    rows += [(300, long_text), (301, f"{long_text}!")]
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[brute_force.ascii_lower(text)].append(doc_id)
    expected = []
    for text, ids in groups.items():
        keep_id = (max if keep_largest else min)(
            (member_id for member_id in ids if member_id is not None), default=None
        )
        expected += [
            (
                member_id,
                keep_id,
                len(ids),
                member_id == keep_id,
                brute_force.sha256(text),
            )
            for member_id in ids
        ]

    actual_df = find_exact_duplicates(
        make_documents_df(spark, rows, 11),
        keep_largest,
        bits_per_level=bits_per_level,
        run_length=40,
    )
    assert_same_rows(actual_df.drop("row_key").collect(), expected)


def test_merges_equal_digests_only_when_length_and_witness_match(spark):
    entry_type = "struct<text: struct<digest: binary, n_bytes: int, witness: long>, rank: long, n_rows: long>"
    verification_keys = [(5, 1), (5, 1), (5, 2), (6, 1)]
    rows = [
        (holder_id, 0, [((b"same", *key), 9 - holder_id, 1)])
        for holder_id, key in enumerate(verification_keys)
    ]
    runs_df = spark.createDataFrame(
        rows, f"holder int, digest_range long, run array<{entry_type}>"
    )
    (merged,) = merge_sorted_runs(runs_df, n_holders=4, bits_per_level=1).collect()
    assert [tuple(entry)[1:] for entry in merged.run] == [(8, 2), (7, 1), (6, 1)]


def test_keeps_exactly_one_row_per_text(spark):
    rows = [
        (1, "a"),
        (2, "A"),
        (2, "a"),
        (2, "a"),
        (2, "b"),
        (None, "c"),
        (None, "c"),
        (3, None),
        (4, ""),
        (5, "d"),
    ]
    docs_df = make_documents_df(spark, rows)
    deduplicated_df = drop_exact_duplicates(docs_df, keep_largest=True)
    assert deduplicated_df.dtypes == docs_df.dtypes
    actual = [
        (row.doc_id, row.text.lower(), row.kept) for row in deduplicated_df.collect()
    ]
    assert_same_rows(
        actual,
        [
            (*row, "kept")
            for row in [(2, "a"), (2, "b"), (None, "c"), (4, ""), (5, "d")]
        ],
    )


def test_empty_input_returns_no_groups(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        jobs.find_exact_duplicate_groups(spark, sample_dir),
        sample_dir,
        jobs_sql.EXACT_DUPLICATE_GROUPS_SQL,
    )
