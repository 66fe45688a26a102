"""Test the token automaton against brute-force BPE, and the codec against the tokenizers library."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from holdfast.llm import jobs
from holdfast.llm.batches import lengths_to_offsets
from holdfast.llm.bpe import BpeCodec, TokenAutomaton, decode_ids, encode_texts
from holdfast.llm.pieces import get_vocabulary_path
from tests.llm import brute_force
from tests.llm.corpus import make_documents_df
from tests.support import assert_same_rows, read_input

EDGE_CASE_TEXTS = [
    *(
        "",
        " \t\r\n",
        "It's THEY'RE we'll'd",
        "é ́ İstanbul ΟΔΟΣ ǅ",
        "a b c\x1c\x85d\x00",
        "12,345.6 ½",
    ),
    *(
        "x<|endoftext|>y <|startoftext|><|ENDOFTEXT|>",
        "日本語😀👩‍👩‍👧",
        "a" * 3001,
        "!" * 257,
        "the the " * 50_000,
    ),
]


@pytest.fixture(scope="module", params=[jobs.TOKENIZER, "byte_bpe_50k.json"])
def both(request) -> tuple[BpeCodec, Tokenizer]:
    path = get_vocabulary_path(request.param)
    return BpeCodec(path), Tokenizer.from_file(path)


@pytest.mark.parametrize("seed", range(30))
def test_automaton_matches_brute_force_bpe(seed):
    rng = random.Random(seed)
    vocab = [(0,), (1,)]
    merges = []
    while len(merges) < 8:
        left, right = rng.choices(
            range(len(vocab)), [1 / len(piece) ** 2 for piece in vocab], k=2
        )
        if vocab[left] + vocab[right] not in vocab:
            merges.append((left, right, len(vocab)))
            vocab.append(vocab[left] + vocab[right])
    automaton = TokenAutomaton([0, 1], merges)

    words = [word for length in range(9) for word in product((0, 1), repeat=length)]
    tokens, offsets = automaton.encode(
        np.array([symbol for word in words for symbol in word]),
        lengths_to_offsets([*map(len, words)]),
    )
    encoded = [word_tokens.tolist() for word_tokens in np.split(tokens, offsets[1:-1])]
    assert encoded == [brute_force.apply_bpe_merges(word, merges) for word in words]
    for first, second in product(range(len(vocab)), repeat=2):
        merged = brute_force.apply_bpe_merges(vocab[first] + vocab[second], merges)
        assert automaton.accepts([first, second]) == (merged == [first, second])


def test_rejects_merge_of_tokens_not_yet_defined():
    with pytest.raises(ValueError, match="made before"):
        TokenAutomaton([0, 1], [(2, 0, 3), (0, 1, 2)])


@settings(deadline=None, max_examples=60, database=None)
@given(st.lists(st.text() | st.text("ab' s\n<|>1é", max_size=30), max_size=8))
def test_encode_and_decode_match_reference_tokenizer(both, texts):
    codec, reference = both
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == expected
    assert codec.decode(ids).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


def test_encodes_and_decodes_edge_case_rows_on_spark(spark, both):
    codec, reference = both
    docs_df = make_documents_df(
        spark, [(None, text) for text in [None, None, *EDGE_CASE_TEXTS]]
    )
    encoded_df = encode_texts(docs_df, codec, keep=["doc_id", "text", "ids", "row"])
    rows = decode_ids(encoded_df, codec).collect()
    assert encoded_df.columns == ["doc_id", "text", "row", "ids"] and len(
        rows
    ) == 2 + len(EDGE_CASE_TEXTS)
    for row in rows:
        assert row.ids == reference.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == reference.decode(row.ids, skip_special_tokens=False)
    assert (
        encode_texts(make_documents_df(spark, []), codec, decode=True).collect() == []
    )


def test_decode_skips_invalid_token_ids(both):
    codec, reference = both
    decoded = codec.decode(
        pa.array([[320, -1, None, 10**6, 321], None], pa.list_(pa.int32()))
    )
    assert decoded.to_pylist() == [reference.decode([320, 321]), ""]


def test_token_digest_job_matches_reference_tokenizer(spark, sample_dir):
    reference = Tokenizer.from_file(get_vocabulary_path(jobs.TOKENIZER))
    expected = []
    for row in read_input(sample_dir, "documents"):
        ids = reference.encode(row["text"], add_special_tokens=False).ids
        digests = map(
            brute_force.sha256,
            [" ".join(map(str, ids)), reference.decode(ids, skip_special_tokens=False)],
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert_same_rows(jobs.compute_token_digests(spark, sample_dir).collect(), expected)
