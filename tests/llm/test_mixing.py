"""Tests for corpus mixing: targets against a reference implementation, and the mixed corpus against its ledger."""

import random
from collections import Counter

import pytest

from holdfast.llm.mixing import round_robin_weights, named_weights, plan_mix
from tests.llm import brute_force
from tests.llm.corpus import make_documents_df, prose


def make_corpus() -> list[tuple]:
    rng = random.Random(0)
    sources = (
        ["hot"] * 150
        + ["Zeta"] * 40
        + ["éta"] * 30
        + ["tiny"] * 2
        + ["small"] * 18
        + [None] * 25
    )
    rows = [
        (doc_id, prose(rng, rng.randint(1, 40)), "en", source)
        for doc_id, source in enumerate(sources)
    ]
    return [
        *rows,
        (900, None, None, "void"),
        (901, " \n", None, "hot"),
        (902, "\tlong text " * 4000, None, "hot"),
    ]


def test_each_source_meets_its_word_target_exactly(spark):
    rows = make_corpus()
    source_by_doc_id = {row[0]: row[3] for row in rows}
    source_sizes = Counter()
    for _, text, _, source in rows:
        source_sizes[source] += len(brute_force.words(text))
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    targets = brute_force.source_word_targets(
        source_sizes, {source: 1 + i % 3 for i, source in enumerate(sorted_sources)}
    )
    assert (
        targets["tiny"] == 3 * source_sizes["tiny"]
        and targets["hot"] < source_sizes["hot"]
    )

    docs = make_documents_df(spark, rows)
    mix = plan_mix(docs, round_robin_weights([1, 2, 3]))
    ledger = mix.ledger().collect()
    words_by_source = Counter()
    assert len(ledger) == len(rows)
    for row in ledger:
        source = source_by_doc_id[row.doc_id]
        epochs = int(targets[source] // max(source_sizes[source], 1))
        assert (row.source_size, row.target) == (
            source_sizes[source],
            pytest.approx(targets[source]),
        )
        assert epochs * row.size <= row.taken <= min(epochs + 1, 3) * row.size
        words_by_source[source] += row.taken
    assert words_by_source == Counter(
        {source: int(target + 0.5) for source, target in targets.items()}
    )

    mixed_df = mix.apply(docs)
    texts = {row[0]: row[1] for row in rows}
    words_by_doc_id = Counter()
    assert mixed_df.dtypes == docs.dtypes
    for row in mixed_df.collect():
        assert (
            texts[row.doc_id].startswith(row.text)
            and row.n_chars == len(row.text)
            and row.key == "key"
        )
        words_by_doc_id[row.doc_id] += len(brute_force.words(row.text))
    assert words_by_doc_id == {row.doc_id: row.taken for row in ledger if row.taken}

    reordered_ledger_df = plan_mix(
        make_documents_df(spark, rows[::-1], 5), round_robin_weights([1, 2, 3])
    ).ledger()
    assert sorted(reordered_ledger_df.collect()) == sorted(ledger)


def test_duplicate_rows_are_truncated_equally_and_unweighted_sources_are_dropped(spark):
    docs = make_documents_df(
        spark,
        [(None, "one two three four", None, None)] * 5
        + [(1, "not wanted", None, "spam")] * 5,
    )
    mix = plan_mix(docs, named_weights({None: 1}))
    assert Counter((row.target, row.taken) for row in mix.ledger().collect()) == {
        (30.0, 6): 5,
        (0.0, 0): 5,
    }
    assert Counter(row.text for row in mix.apply(docs).collect()) == {
        "one two three four": 5,
        "one two": 5,
    }


def test_empty_input_returns_empty_mix(spark):
    mix = plan_mix(make_documents_df(spark, []), round_robin_weights([1]))
    assert (
        mix.ledger().collect() == []
        and mix.apply(make_documents_df(spark, [])).collect() == []
    )


def test_negative_weights_are_rejected():
    with pytest.raises(ValueError, match="negative"):
        named_weights({"web": -1})
