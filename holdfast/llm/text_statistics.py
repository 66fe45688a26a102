"""Language-agnostic document statistics for distinguishing prose from low-quality text."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.llm.batches import (
    lengths_to_offsets,
    split_words,
    sum_segments,
    chunk_texts,
)

# Each pattern defines a statistic: the fraction of a text's words that match it.
WORD_PATTERNS = {
    "letterless_words": r"^\PL+$",
    "shouted_words": r"^\P{Ll}*\p{Lu}\P{Ll}*$",
    "capitalised_words": r"^\p{Lu}",
    "short_words": r"^\pL{1,3}$",
    "numeric_words": r"\pN",
    "symbol_words": r"[\pS#%&*@_\\]",
    "sentence_ends": r"[.?。]$",
    "punctuation_runs": "["
    + "".join(f"\\{char}" for char in string.punctuation)
    + "]{2}",
}
STATISTICS = (
    "n_words",
    "word_length",
    *WORD_PATTERNS,
    "repeated_words",
    "doubled_words",
    "repeated_pairs",
    "line_length",
    "repeated_lines",
)


def _count_duplicates(
    codes: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> np.ndarray:
    """Count the duplicate items in each text, excluding first occurrences."""
    n_codes = int(codes.max(initial=0)) + 1
    keys = np.sort(text_ids * n_codes + codes)
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] // n_codes, minlength=n_texts)


def _word_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    vocabulary, codes, offsets = split_words(texts)
    codes, n_words = codes.astype(np.int64), np.diff(offsets)
    text_ids = np.repeat(np.arange(len(texts)), n_words)
    same_text = text_ids[1:] == text_ids[:-1]
    bigrams = codes[:-1] * len(vocabulary) + codes[1:]
    word_features = {
        name: pc.match_substring_regex(vocabulary, pattern)
        for name, pattern in WORD_PATTERNS.items()
    }
    word_features["word_length"] = pc.utf8_length(vocabulary)
    totals = {
        name: sum_segments(np.asarray(values).take(codes), offsets, np.int64)
        for name, values in word_features.items()
    }
    totals["repeated_words"] = _count_duplicates(codes, text_ids, len(texts))
    totals["doubled_words"] = np.bincount(
        text_ids[1:][same_text & (codes[1:] == codes[:-1])], minlength=len(texts)
    )
    totals["repeated_pairs"] = _count_duplicates(
        bigrams[same_text], text_ids[1:][same_text], len(texts)
    )
    return {
        "n_words": n_words,
        **{name: total / np.maximum(n_words, 1) for name, total in totals.items()},
    }


def _line_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    line_lists = pc.split_pattern(texts.fill_null(""), "\n")
    lines = pc.ascii_trim_whitespace(line_lists.flatten())
    lengths = np.asarray(pc.utf8_length(lines))
    offsets = lengths_to_offsets(np.asarray(line_lists.value_lengths()))
    non_empty = lengths > 0
    n_lines = np.maximum(sum_segments(non_empty, offsets), 1)
    text_ids = np.repeat(np.arange(len(texts)), np.diff(offsets))
    n_duplicates = _count_duplicates(
        np.asarray(lines.dictionary_encode().indices)[non_empty],
        text_ids[non_empty],
        len(texts),
    )
    return {
        "line_length": sum_segments(lengths, offsets) / n_lines,
        "repeated_lines": n_duplicates / n_lines,
    }


def compute_statistics(texts: pa.Array) -> pa.StructArray:
    """Compute ``STATISTICS`` per text. All but ``n_words`` are per-word or per-line means; all are 0 for empty text."""
    stats = _word_statistics(texts) | _line_statistics(texts)
    return pa.StructArray.from_arrays(
        [pa.array(stats[name], pa.float64()) for name in STATISTICS], STATISTICS
    )


def text_statistics(text: Column | str) -> Column:
    """Return a struct column of ``STATISTICS``, treating null text as empty."""

    @F.arrow_udf(", ".join(f"{name} double" for name in STATISTICS))
    def statistics(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute_statistics(texts[chunk]) for chunk in chunk_texts(texts)]
        )

    return statistics(text)
