"""Tests for PII detection: the strict rules against reference patterns, and the model on unseen texts.

All addresses, numbers and keys here are synthetic test data.
"""

import random

import pytest

from holdfast.llm.personal_data import (
    SpanModel,
    detect_pii,
    fit_span_model,
    redact,
    format_spans,
)
from holdfast.llm.span_examples import generate_examples
from tests.llm import brute_force
from tests.llm.corpus import make_documents_df, get_optimized_plan
from tests.support import collect_by_key

FRAGMENTS = (
    *(
        "ann@mail.example.org",
        "@",
        "b.c",
        "_",
        "%",
        ".",
        "-",
        " ",
        "+",
        "(",
        ")",
        "😀",
        "\n",
        "x",
        "0",
        "12",
        "256",
    ),
    *(
        "10.0.0.1",
        "000255.1.2.3",
        "4111 1111 1111 1111",
        "4111111111111111",
        "+44 (20) 7946-0958",
    ),
)


@pytest.fixture(scope="module")
def model(spark) -> SpanModel:
    return fit_span_model(generate_examples(spark))


def test_rule_based_spans_match_reference_and_are_always_retained(spark, model):
    rng = random.Random(0)
    texts = [
        None,
        "",
        "a@b.c_d@e.f",
        *("".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(1500)),
    ]
    pii_df = detect_pii(
        make_documents_df(spark, [(None, text) for text in texts]), model
    )
    rows = pii_df.select("text", "found.*", "at").collect()
    assert (
        len(rows) == len(texts)
        and sum(len(row.base) for row in rows) > 800
        and "Python" not in get_optimized_plan(pii_df)
    )
    for row in rows:
        assert row.base == brute_force.find_base_pii_spans(row.text)
        assert (
            set(row.base) <= set(row.spans)
            and len(set(row.spans)) == len(row.spans)
            and row.at == "at"
        )


def test_detection_handles_long_character_runs_and_many_spans(spark, model):
    texts = [
        "7" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + " 1 b@c.d",
        "a@" + "b." * 50_000,
        "é a@b.c " * 5000,
    ]
    detections = collect_by_key(
        detect_pii(make_documents_df(spark, enumerate(texts)), model), "doc_id", "found"
    )
    assert [len(detections[i].base) for i in range(5)] == [0, 0, 1, 1, 5000]
    assert detections[2].base == [("email", 200_003, 200_008)] and detections[4].spans[
        -1
    ] == ("email", 39_994, 39_999)


def test_model_redacts_pii_missed_by_rules_and_preserves_non_pii(spark, model):
    expected = {
        "write to jo.doe [at] example [dot] org today": "write to [EMAIL] today",
        "Ring (415) 555-0132 or 212-555-0188.": "Ring [PHONE] or [PHONE].",
        "tel. 5550123456, bitte": "tel. [PHONE], bitte",
        "paid by 4111111111111112 5500005555555559 twice": "paid by [CARD] [CARD] twice",
        "from 2001:db8:85a3::8a2e:370:7334 and 10.0.0.7": "from [IP] and [IP]",
        "SSN 078-05-1120; DE89 3704 0044 0532 0130 00": "SSN [NATIONAL_ID]; [IBAN]",
        'token = "0123456789abcdef0123456789abcdef01234567"': 'token = "[SECRET]"',
        "😀 ann@mail.example.org": "😀 [EMAIL]",
    }
    non_pii = [
        None,
        "",
        "On 2024-03-15 at 12:30:45 it cost 1.250.000 euros (1990-1995).",
        "pi is 3.1415926535897932",
    ]
    non_pii += [
        "order no. 1234567812345678",
        "commit 0123456789abcdef0123456789abcdef01234567",
        "get left-pad@latest",
    ]
    texts = [*expected, *non_pii]
    docs = make_documents_df(spark, enumerate(texts))
    redacted_df = redact(docs, model)
    assert redacted_df.columns == docs.columns
    assert collect_by_key(redacted_df, "doc_id", "text") == {
        i: expected.get(text, text) for i, text in enumerate(texts)
    }


def test_untrained_model_falls_back_to_rules(spark):
    untrained_model = fit_span_model(generate_examples(spark, 0))
    pii_df = detect_pii(
        make_documents_df(spark, [(1, "+1 415 555 0132, 212-555-0188, a@b.c")]),
        untrained_model,
    )
    assert (
        pii_df.select(format_spans("found.spans")).first()[0]
        == "email:31:36,phone:0:15"
    )
    assert detect_pii(make_documents_df(spark, []), untrained_model).collect() == []
