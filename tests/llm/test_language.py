"""Test language identification: the lattice against enumeration, and the model on held-out and edge-case texts."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from holdfast.llm import jobs
from holdfast.llm.language import fit_language_identifier, identify_languages
from holdfast.llm.lattice import Lattice
from holdfast.llm.pieces import PieceIndex
from tests.llm.corpus import SYLLABLES, make_documents_df, get_optimized_plan, prose
from tests.support import collect_by_key, read_input

PIECES = [b" ", b"a", b"b", b" a", b"ab", b"ba", b"aba", b" ab", b"bb"]


def enumerate_segmentations(text: bytes) -> list[list[int]]:
    if not text:
        return [[]]
    prefixes = [
        (piece_id, piece)
        for piece_id, piece in enumerate(PIECES)
        if text.startswith(piece)
    ]
    return [
        [piece_id, *rest]
        for piece_id, piece in prefixes
        for rest in enumerate_segmentations(text[len(piece) :])
    ]


@pytest.mark.parametrize("stretch", [6, 7, 256])
def test_lattice_likelihoods_and_expected_counts_match_enumeration(
    stretch, monkeypatch
):
    monkeypatch.setattr("holdfast.llm.lattice.STRETCH_BYTES", stretch)
    words = [
        "a",
        "abab",
        "ababab",
        "babbaba",
        "bb",
        "abababababa",
        "ababbababaabababab",
        "a" * 20,
    ]
    word_counts = np.array([3, 1, 4, 2, 5, 1, 2, 6])
    piece_probs = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)))
    lattice = Lattice(PieceIndex(dict(enumerate(PIECES)), 256), pa.array(words))

    likelihoods, expected = [], Counter()
    for word, count in zip(words, word_counts, strict=True):
        segmentations = [
            (piece_ids, math.prod(piece_probs[piece_ids]))
            for piece_ids in enumerate_segmentations(f" {word}".encode())
        ]
        likelihoods.append(sum(prob for _, prob in segmentations))
        for piece_ids, prob in segmentations:
            for piece_id in piece_ids:
                expected[piece_id] += count * prob / likelihoods[-1]
    assert lattice.log_likelihoods(np.log(piece_probs)[:, None])[:, 0] == pytest.approx(
        np.log(likelihoods)
    )
    assert lattice.expected_counts(np.log(piece_probs), word_counts) == pytest.approx(
        [expected[i] for i in range(9)]
    )


def test_lattice_covers_all_segmentations_of_very_long_word():
    # With probability 1/2 each for "a" and "aa", the likelihood of a long run of letters converges to 2/3.
    lattice = Lattice(
        PieceIndex(dict(enumerate([b" ", b"a", b"aa"])), 256), pa.array(["a" * 200_001])
    )
    log_probs = np.log([1, 0.5, 0.5])
    assert lattice.log_likelihoods(log_probs[:, None])[0, 0] == pytest.approx(
        math.log(2 / 3)
    )
    assert lattice.expected_counts(log_probs, np.ones(1)) @ [0, 1, 2] == pytest.approx(
        200_001
    )


def test_empty_lattice_returns_no_likelihoods():
    lattice = Lattice(
        PieceIndex(dict(enumerate(PIECES)), 256), pa.array([], pa.string())
    )
    assert lattice.log_likelihoods(np.zeros((len(PIECES), 2))).shape == (0, 2)


def test_predicts_language_or_undetermined_for_unseen_and_edge_case_texts(spark):
    rng = random.Random(0)
    training_rows = [
        (None, prose(rng, 30, lang), lang) for lang in SYLLABLES for _ in range(5)
    ]
    training_rows += [
        training_rows[0],
        (1, None, "en"),
        (2, "", "de"),
        (3, prose(rng, 900, "ru"), None),
        (4, "th" * 3000, "en"),
    ]
    model = fit_language_identifier(
        make_documents_df(spark, training_rows),
        [syllable.encode() for syllable in SYLLABLES["en"]],
    )

    expected = {prose(rng, 4, lang).upper(): lang for lang in SYLLABLES}
    expected |= {None: "und", "": "und", "12 ½ … !?": "und", "keit" * 100_000: "de"}
    expected[f"{prose(rng, 2000, 'en')} {prose(rng, 30_000, 'ru')}"] = "ru"
    predictions_df = identify_languages(
        make_documents_df(spark, [(7, text, "fr") for text in expected] * 2), model
    )
    rows = predictions_df.collect()
    assert (
        len(rows) == 2 * len(expected)
        and {row.text: row.lang_pred for row in rows} == expected
    )
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 < row.score <= 1
        for row in rows
    )
    assert (
        rows[0].weight == "weight"
        and get_optimized_plan(predictions_df).count("predict(") == 1
    )


def test_breaks_language_ties_alphabetically(spark):
    docs_df = make_documents_df(
        spark, [(1, "same words", "nb"), (2, "same words", "da")], 1
    )
    rows = identify_languages(docs_df, fit_language_identifier(docs_df, [])).collect()
    assert [(row.lang_pred, row.score) for row in rows] == [
        ("da", pytest.approx(0.5))
    ] * 2


def test_predicts_undetermined_when_training_set_is_empty(spark):
    model = fit_language_identifier(make_documents_df(spark, []), [])
    assert identify_languages(make_documents_df(spark, []), model).isEmpty()
    assert (
        identify_languages(make_documents_df(spark, [(1, "words")]), model)
        .first()
        .lang_pred
        == "und"
    )


def test_identifies_languages_of_held_out_documents(spark, sample_dir):
    rows = collect_by_key(jobs.predict_document_languages(spark, sample_dir), "doc_id")
    labels = {row["doc_id"]: row["lang"] for row in read_input(sample_dir, "documents")}
    is_correct = [
        row.lang_pred == labels[doc_id] for doc_id, row in rows.items() if row.held_out
    ]
    assert (
        rows.keys() == labels.keys()
        and len(is_correct) > 200
        and np.mean(is_correct) > 0.98
    )
