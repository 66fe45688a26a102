"""Test the hidden Markov language model against path enumeration, a unigram baseline and held-out text."""

import math
import random
from itertools import pairwise, product

import numpy as np
import pytest

from holdfast.llm import hidden_markov, jobs
from holdfast.llm.hidden_markov import (
    END,
    FIRST_WORD,
    UNSEEN,
    Chain,
    fit_hidden_markov_model,
    score_texts,
)
from tests.llm import brute_force
from tests.llm.corpus import make_documents_df, prose
from tests.support import assert_same_rows, collect_by_key, read_input


@pytest.mark.parametrize("tokens_at_once", [1, 6, 100])
def test_likelihoods_and_expected_counts_match_path_enumeration(
    tokens_at_once, monkeypatch
):
    monkeypatch.setattr("holdfast.llm.hidden_markov.TOKENS_AT_ONCE", tokens_at_once)
    monkeypatch.setattr("holdfast.llm.hidden_markov._TOKENS_ADDED", 4)
    rng = np.random.default_rng(0)
    sequences = [[1, 0], [2, 3, 1, 2, 0], [0], [3, 3, 0]]
    chain = Chain(
        rng.dirichlet(np.ones(3)),
        rng.dirichlet(np.ones(3), 3),
        rng.dirichlet(np.ones(4), 3).T,
    )
    likelihoods = []
    expected = np.zeros(3 * (1 + 3 + 4))
    for sequence in sequences:
        weighted_counts = np.zeros_like(expected)
        counts = Chain.view(weighted_counts, 3)
        for path in product(range(3), repeat=len(sequence)):
            transitions, emissions = list(pairwise(path)), list(
                zip(sequence, path, strict=True)
            )
            path_prob = chain.start[path[0]] * math.prod(
                chain.moves[transition] for transition in transitions
            )
            path_prob *= math.prod(chain.emissions[emission] for emission in emissions)
            for count_array, indices in zip(
                counts, (path[:1], transitions, emissions), strict=True
            ):
                for index in indices:
                    count_array[index] += path_prob
        likelihoods.append(counts.start.sum())
        expected += weighted_counts / likelihoods[-1]

    tokens_and_offsets = (np.concatenate(sequences), np.array([0, 2, 7, 8, 11]))
    actual = np.zeros_like(expected)
    chain.add_expected_counts(Chain.view(actual, 3), *tokens_and_offsets)
    assert chain.log10_likelihoods(*tokens_and_offsets) == pytest.approx(
        np.log10(likelihoods)
    )
    assert actual == pytest.approx(expected)


def test_single_state_model_matches_unigram_model_on_edge_cases(spark):
    rng = random.Random(0)
    training_texts = [
        *(prose(rng, 50) for _ in range(20)),
        None,
        "",
        "Twice É",
        "Twice É",
        prose(rng, 30_000),
    ]
    texts = [*training_texts[-6:], " \t\n", "never seen", "TWICE é th\x0bing"]
    model = fit_hidden_markov_model(
        make_documents_df(spark, [(1, text) for text in training_texts]), 1, n_passes=1
    )
    scored_df = score_texts(
        make_documents_df(spark, [(None, text) for text in texts]),
        model,
        keep=["doc_id", "row", "score"],
    )
    expected = [
        (None, "row", *row) for row in brute_force.unigram_scores(training_texts, texts)
    ]
    rows = scored_df.collect()
    assert_same_rows([row[:-1] for row in rows], expected)
    assert [row.score for row in rows] == pytest.approx(
        [row.base_score for row in rows], rel=1e-6
    )


def test_hidden_states_distinguish_rare_words_in_large_vocabulary(spark):
    # Synthetic corpus: 70,000 words that occur five times each, and two that occur once.
    common_texts = [
        " ".join(f"w{i}" for i in range(start, start + 100))
        for start in range(0, 70_000, 100)
    ]
    model = fit_hidden_markov_model(
        make_documents_df(spark, enumerate([*common_texts * 5, "first w1", "w2 last"])),
        4,
        n_passes=1,
    )
    rows = collect_by_key(
        score_texts(
            make_documents_df(
                spark, enumerate(["first w1 w2 last", "last w1 w2 first"])
            ),
            model,
        ),
        "doc_id",
    )
    assert rows[0].base_score == pytest.approx(rows[1].base_score, abs=1e-9)
    assert rows[0].score != pytest.approx(rows[1].score, abs=1e-9)


def test_distributed_em_pass_matches_single_matrix_reference(spark, monkeypatch):
    for name, n_bytes in {
        "BLOCK_BYTES": 1000,
        "SHARD_BYTES": 3000,
        "WAVE_BYTES": 3000,
    }.items():
        monkeypatch.setattr(f"holdfast.llm.hidden_markov.{name}", n_bytes)
    rng = random.Random(0)
    texts = [*(prose(rng, 40, lang) for lang in ["en", "de"] * 15), None]
    docs_df = make_documents_df(spark, enumerate(texts))
    one_pass_model, two_pass_model = (
        fit_hidden_markov_model(docs_df, 3, n_passes=n_passes) for n_passes in (1, 2)
    )
    shards = (
        one_pass_model.vocabulary.table.join(one_pass_model.state_counts, "shard")
        .orderBy("shard")
        .toArrow()
    )
    words = b" ".join(shards["words"].to_pylist()).decode().split()
    word_to_id = {word: i for i, word in enumerate(words, FIRST_WORD)}

    def encode_batch(batch):
        sequences = [
            [*(word_to_id.get(word, UNSEEN) for word in brute_force.words(text)), END]
            for text in batch
        ]
        return np.concatenate(sequences), np.cumsum([0, *map(len, sequences)])

    chain = one_pass_model.estimate.with_words(shards, np.float64)
    counts = Chain(*map(np.zeros_like, chain))
    chain.add_expected_counts(counts, *encode_batch(texts))
    occupancy = counts.emissions.sum(axis=0) + 1
    start = counts.start + 0.1
    transitions = counts.moves + 0.1
    emissions = counts.emissions + 0.1 * occupancy / occupancy.sum()
    chain = Chain(
        start / start.sum(),
        transitions / transitions.sum(axis=1, keepdims=True),
        emissions / emissions.sum(axis=0),
    )
    texts.append(f"never seen {texts[0]}")
    actual = collect_by_key(
        score_texts(make_documents_df(spark, enumerate(texts)), two_pass_model),
        "doc_id",
        "score",
    )
    assert actual == pytest.approx(
        dict(enumerate(chain.log10_likelihoods(*encode_batch(texts)))), rel=1e-6
    )


def test_block_spanning_batches_fetches_each_word_once_without_shuffling_word_table(
    spark, monkeypatch
):
    original_fetch = hidden_markov._fetch
    fetch_calls = []

    def spy_on_fetch(*args):
        fetched_df = original_fetch(*args)
        n_bytes = sum(len(row.counts) for row in fetched_df.collect())
        fetch_calls.append(
            (
                n_bytes,
                "Exchange"
                in fetched_df._jdf.queryExecution().executedPlan().toString(),
            )
        )
        return fetched_df

    monkeypatch.setattr(hidden_markov, "_fetch", spy_on_fetch)
    docs_df = spark.range(25_000, numPartitions=1).selectExpr(
        "concat('word', id % 7) AS text"
    )
    fit_hidden_markov_model(docs_df, 2, n_passes=1)
    assert fetch_calls == [(7 * 2 * 4, False)]


def test_empty_training_set_leaves_all_tokens_out_of_vocabulary(spark):
    model = fit_hidden_markov_model(make_documents_df(spark, []), n_passes=1)
    assert score_texts(make_documents_df(spark, []), model).collect() == []
    row = score_texts(make_documents_df(spark, [(1, "two words")]), model).first()
    assert row[:5] == (1, 3, 0, 0, pytest.approx(0)) and row.score < 0


def test_hmm_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    rows = collect_by_key(jobs.score_document_likelihoods(spark, sample_dir), "doc_id")
    texts = {row["doc_id"]: row["text"] for row in read_input(sample_dir, "documents")}
    expected = brute_force.unigram_scores(
        (texts[doc_id] for doc_id in texts if not rows[doc_id].held_out), texts.values()
    )
    assert np.array([rows[doc_id][2:6] for doc_id in texts]) == pytest.approx(
        np.array(expected), rel=1e-12
    )
    held_out = [row for row in rows.values() if row.held_out]
    assert (
        0.95 * sum(row.base_score for row in held_out)
        < sum(row.score for row in held_out)
        < 0
    )
