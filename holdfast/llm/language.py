"""Language identification using unigram models over a fixed, public vocabulary of subword pieces.

Each language has its own distribution over pieces. A text's likelihood is the product of its piece probabilities,
summed over all segmentations. Pieces do not cross word boundaries, so the sum factorises and the forward algorithm
runs once per distinct word in a batch. The probabilities are fitted by expectation maximisation (EM) on the word counts
of all training texts.
"""

import base64
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.batches import (
    SLICE_BYTES,
    EncodedWords,
    as_binary,
    limit_arrow_batch_size,
    broadcast,
    flatten_bytes,
    split_words,
    sum_partitions,
    sum_segments,
    chunk_texts,
    slice_text_batches,
)
from holdfast.llm.lattice import Lattice
from holdfast.llm.pieces import PieceIndex
from holdfast.llm.scratch import stored_briefly

UNDETERMINED = "und"

# Interpolation weights for smoothing each language's distribution with the pooled and uniform distributions.
POOLED_SHARE, UNIFORM_SHARE = 0.02, 0.001

_LETTERS_ONLY = np.uint8(
    [byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)]
)


def read_pieces(path: str) -> list[bytes]:
    """Read the pieces from a byte-level rank file, where each line has a Base64-encoded piece and its rank."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines())
    return [base64.b64decode(fields[0]) for fields in lines if fields]


def _extract_words(texts: pa.Array) -> EncodedWords:
    """Split texts into lowercase words. ASCII digits and punctuation carry little signal, so they act as delimiters."""
    text_bytes, offsets = flatten_bytes(pc.utf8_lower(texts))
    return split_words(
        as_binary(_LETTERS_ONLY.take(text_bytes), offsets).view(pa.string())
    )


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted model. ``log_pieces`` has shape (pieces, languages), so it does not grow with the corpus."""

    languages: Sequence[str]
    log_priors: np.ndarray
    log_pieces: np.ndarray
    index: PieceIndex

    def predict(self, texts: pa.Array) -> pa.StructArray:
        language_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            words = _extract_words(texts)
            word_log_probs = Lattice(self.index, words.distinct).log_likelihoods(
                self.log_pieces
            )
            log_joint = np.stack(
                [
                    sum_segments(col.take(words.codes), words.offsets)
                    for col in word_log_probs.T
                ],
                axis=1,
            )
            has_letters = np.asarray(
                pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
            )
            log_joint = log_joint[has_letters] + self.log_priors
            language_ids[has_letters] = log_joint.argmax(axis=1)
            scores[has_letters] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(language_ids)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["lang_pred", "score"]
        )


def _count_words_by_language(
    labelled_docs: DataFrame, languages: Sequence[str]
) -> DataFrame:
    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, 4 * SLICE_BYTES):
            for language in batch["lang"].unique():
                words = _extract_words(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                )
                language_ids = np.full(
                    len(words.distinct), languages.index(language.as_py()), np.int32
                )
                yield pa.record_batch(
                    {
                        "language": language_ids,
                        "word": words.distinct,
                        "n": words.counts(),
                    }
                )

    partial_counts = labelled_docs.mapInArrow(
        count_words, "language int, word string, n long"
    )
    return partial_counts.groupBy("language", "word").agg(F.sum("n").alias("n"))


def _reestimate(
    word_counts: DataFrame, index_bc: Broadcast, log_pieces: np.ndarray
) -> np.ndarray:
    """Run one EM iteration and return the updated piece log probabilities."""
    shape = log_pieces.shape
    log_pieces_bc = broadcast(word_counts.sparkSession, log_pieces.T.copy())

    def accumulate_counts(total: np.ndarray, batch: pa.RecordBatch) -> None:
        for language in batch["language"].unique().to_pylist():
            group = batch.filter(pc.equal(batch["language"], language))
            lattice = Lattice(index_bc.value, group["word"])
            total.reshape(shape)[:, language] += lattice.expected_counts(
                log_pieces_bc.value[language], np.asarray(group["n"])
            )

    counts = (
        sum_partitions(
            word_counts, log_pieces.size, np.float64, accumulate_counts
        ).reshape(shape)
        + 1e-12
    )
    per_language = counts / counts.sum(axis=0)
    pooled = counts.sum(axis=1, keepdims=True) / counts.sum()
    return np.log(
        (1 - POOLED_SHARE - UNIFORM_SHARE) * per_language
        + POOLED_SHARE * pooled
        + UNIFORM_SHARE / len(counts)
    )


def fit_language_identifier(
    docs: DataFrame, pieces: Iterable[bytes], n_passes: int = 3
) -> LanguageIdentifier:
    """Fit a language identifier on the ``text`` of every row in ``docs`` with a non-null ``lang``.

    Rows are not deduplicated. All 256 single bytes are added to ``pieces`` so that any text can be segmented. If there
    are no labelled rows, the model has no languages and always predicts ``und``.
    """
    limit_arrow_batch_size(docs.sparkSession)
    vocabulary = sorted(
        {*filter(None, pieces), *(bytes([byte]) for byte in range(256))}
    )
    index = PieceIndex(dict(enumerate(vocabulary)), 256)
    labelled_docs = docs.filter(F.col("lang").isNotNull()).select("lang", "text")
    doc_counts = dict(labelled_docs.groupBy("lang").count().collect())
    languages = sorted(doc_counts)
    log_priors = np.log(
        [doc_counts[language] / sum(doc_counts.values()) for language in languages]
    )
    log_pieces = np.full((len(vocabulary), len(languages)), -np.log(len(vocabulary)))
    if languages:
        index_bc = broadcast(docs.sparkSession, index)
        with stored_briefly(
            _count_words_by_language(labelled_docs, languages), "language-words"
        ) as word_counts:
            for _ in range(n_passes):
                log_pieces = _reestimate(word_counts, index_bc, log_pieces)
    return LanguageIdentifier(languages, log_priors, log_pieces, index)


def identify_languages(docs: DataFrame, model: LanguageIdentifier) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its posterior probability ``score`` to every row.

    Prediction uses only ``text`` and requires no shuffle. Texts that are null or contain no letters get ``und`` with a
    score of 0. Ties resolve to the first language by name. Existing ``lang_pred`` and ``score`` columns are
    overwritten, and all other columns pass through.
    """
    limit_arrow_batch_size(docs.sparkSession)
    model_bc = broadcast(docs.sparkSession, model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [model_bc.value.predict(texts[chunk]) for chunk in chunk_texts(texts)]
        )

    prediction = predict("text")
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )
