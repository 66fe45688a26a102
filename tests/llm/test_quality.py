"""Tests for the quality classifier: text statistics, rule extraction from trees, and accuracy on held-out labels."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from holdfast.llm import jobs
from holdfast.llm.lasso import fit_lasso_logistic
from holdfast.llm.quality import drop_low_quality, fit_rule_ensemble, score_quality
from holdfast.llm.text_statistics import compute_statistics
from holdfast.llm.tree_rules import Split, iter_decision_paths
from holdfast.sources.tables import create_local_table
from tests.llm.corpus import make_documents_df, get_optimized_plan, prose
from tests.support import collect_by_key, read_input

LABELS_SCHEMA = "doc_id long, quality int"


def junk(rng: random.Random, n_words: int) -> str:
    """Generate low-quality text: either uppercase with exclamation marks or a single repeated word."""
    return rng.choice(
        [prose(rng, n_words).upper().replace(" ", "!! "), f"{prose(rng, 1)} " * n_words]
    )


def test_statistics_match_hand_computed_values():
    stats, *empty_stats = compute_statistics(
        pa.array(["Go go go NOW!!\n\n42 | end.\nGo go go NOW!!", "", None])
    ).to_pylist()
    totals = {
        "word_length": 29,
        "letterless_words": 2,
        "shouted_words": 2,
        "capitalised_words": 4,
        "short_words": 6,
    }
    totals |= {
        "numeric_words": 1,
        "symbol_words": 1,
        "sentence_ends": 1,
        "punctuation_runs": 2,
    }
    totals |= {"repeated_words": 5, "doubled_words": 2, "repeated_pairs": 3}
    expected = {name: total / 11 for name, total in totals.items()}
    assert stats == pytest.approx(
        {"n_words": 11, "line_length": 37 / 3, "repeated_lines": 1 / 3, **expected}
    )
    assert not any(value for row in empty_stats for value in row.values())


def test_rule_keeps_only_tightest_lower_and_upper_bounds():
    paths = list(iter_decision_paths(Split("x", 5.0, Split("x", 2.0, 0.0, 1.0), 1.0)))
    below, above = ("x", False, 5.0), ("x", True, 5.0)
    assert paths == [
        (below,),
        (("x", False, 2.0),),
        (below, ("x", True, 2.0)),
        (above,),
    ]


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    indicators = rng.random((2000, 12)) < 0.4
    indicators[:, 3] = ~indicators[:, 0]
    labels = rng.random(2000) < 1 / (
        1 + np.exp(1 - indicators[:, :3] @ [3.0, -2.0, 1.0])
    )
    intercept, weights = fit_lasso_logistic(indicators, labels.astype(float), 0.02)
    residuals = labels - 1 / (1 + np.exp(-intercept - indicators @ weights))
    gradient = residuals @ indicators / 2000
    active = weights != 0
    assert (
        abs(residuals.mean()) < 1e-6
        and np.abs(gradient).max() < 0.02 + 1e-6
        and not active[4:].any()
    )
    assert gradient[active] == pytest.approx(0.02 * np.sign(weights[active]), abs=1e-6)


def test_sparse_ensemble_fit_on_capped_sample_scores_every_row(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, (prose if doc_id % 3 else junk)(rng, rng.randint(20, 200)))
        for doc_id in range(300)
    ]
    rows += [
        *((doc_id, None) for doc_id in range(300, 360, 3)),
        (None, "no id"),
        rows[1],
    ]
    label_rows = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(2000)] + [
        (1, 1),
        (2, None),
        (4, 7),
        (None, 0),
    ]
    labels_df = create_local_table(spark, label_rows, LABELS_SCHEMA)
    model = fit_rule_ensemble(
        make_documents_df(spark, rows), labels_df, max_fit_rows=200, n_trees=6
    )
    assert 0 < len(model.weights) < 30 and " if " in model.describe()[0]
    assert (
        fit_rule_ensemble(
            make_documents_df(spark, rows[::-1], 5),
            labels_df,
            max_fit_rows=200,
            n_trees=6,
        )
        == model
    )

    clean_texts = [prose(rng, 80), prose(rng, 150)] * 2
    docs = make_documents_df(
        spark,
        [
            (None, text)
            for text in [*clean_texts, junk(rng, 80), junk(rng, 50_000), "", None]
        ],
    )
    scored_df = score_quality(docs, model)
    for row in scored_df.collect():
        (stats,) = compute_statistics(pa.array([row.text], pa.string())).to_pylist()
        matched_rules = [
            rule
            for rule in model.weights
            if all((stats[name] > bound) == above for name, above, bound in rule)
        ]
        assert row.score == pytest.approx(
            1
            / (
                1
                + math.exp(
                    -model.intercept - sum(map(model.weights.get, matched_rules))
                )
            )
        )
        assert row.predicted == (row.text in clean_texts)
    filtered_df = drop_low_quality(docs, model)
    assert sorted((row.text, row.score) for row in filtered_df.collect()) == sorted(
        (text, "score") for text in clean_texts
    )
    assert (
        get_optimized_plan(scored_df).count("statistics(")
        == get_optimized_plan(filtered_df).count("statistics(")
        == 1
    )


def test_score_falls_back_to_base_rate_when_a_class_is_missing(spark):
    docs = make_documents_df(spark, [(1, "text"), (2, "more")])
    empty_df = make_documents_df(spark, [])
    labels_df = create_local_table(spark, [(1, 1), (2, 1)], LABELS_SCHEMA)
    assert score_quality(
        docs, fit_rule_ensemble(docs, labels_df)
    ).first().score == pytest.approx(0.75)
    assert (
        score_quality(docs, fit_rule_ensemble(empty_df, labels_df)).first().score == 0.5
    )


def test_held_out_accuracy_exceeds_95_percent(spark, sample_dir):
    rows = collect_by_key(jobs.score_document_quality(spark, sample_dir), "doc_id")
    labels = [
        label
        for label in read_input(sample_dir, "labels")
        if rows[label["doc_id"]].held_out
    ]
    assert (
        len(labels) > 50
        and np.mean(
            [rows[label["doc_id"]].predicted == label["quality"] for label in labels]
        )
        > 0.95
    )
