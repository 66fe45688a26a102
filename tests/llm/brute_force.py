"""The slow and obvious way to each exact result."""

import hashlib
import math
import re
import string
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from itertools import combinations

import numpy as np

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

BASE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def shingles(text: str | None, n_words: int) -> set[tuple[str, ...]]:
    found = words(text)
    return {
        tuple(found[at : at + n_words])
        for at in range(max(1, len(found) - n_words + 1))
    } - {()}


def similar_pairs(sets: Sequence[set], percent: int) -> list[tuple[int, int]]:
    def similar(left: set, right: set) -> bool:
        n_shared = len(left & right)
        return n_shared > 0 and 100 * n_shared >= percent * (
            len(left) + len(right) - n_shared
        )

    return [
        (i, j)
        for i, j in combinations(range(len(sets)), 2)
        if similar(sets[i], sets[j])
    ]


def smallest_reachable(
    nodes: Iterable[int], pairs: Iterable[tuple[int, int]]
) -> dict[int, int]:
    component = {node: {node} for node in nodes}
    for left, right in pairs:
        if component[left] is not component[right]:
            merged = component[left] | component[right]
            component.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in component.items()}


def unigram_scores(
    training: Iterable[str | None], texts: Iterable[str | None]
) -> list[tuple[int, int, int, float]]:
    """For each text: its tokens, the known ones, the training tokens, and its smoothed log10 probability."""
    counts = Counter(token for text in training for token in [*words(text), None])
    everything = counts.total() + 0.1 * (len(counts) + 1)
    n_trained, scores = counts.total(), []
    for text in texts:
        seen = [counts[token] for token in [*words(text), None]]
        score = sum(math.log10((count + 0.1) / everything) for count in seen)
        scores.append((len(seen), sum(map(bool, seen)), n_trained, score))
    return scores


def source_word_targets(
    sizes: Mapping[str | None, int], weights: Mapping[str | None, float]
) -> dict[str | None, float]:
    """All words shared by weight, with the excess over three epochs shared again until there is none."""
    full: dict[str | None, float] = {}
    while True:
        left = sum(sizes.values()) - sum(full.values())
        weight = sum(weights[source] for source in sizes if source not in full)
        shares = {
            source: left * weights[source] / weight
            for source in sizes
            if source not in full
        }
        above = {
            source: 3.0 * sizes[source]
            for source, share in shares.items()
            if share > 3 * sizes[source]
        }
        if not above:
            return full | shares
        full |= above


def nearest_neighbours(
    vectors: Mapping[int, Sequence[float]], queries: Iterable[int], k: int
) -> dict[int, list[tuple]]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float64)
    found = {}
    for query_id in queries:
        query = np.float64(vectors[query_id])
        cosines = (
            (matrix * query).sum(axis=1)
            / np.linalg.norm(matrix, axis=1)
            / np.linalg.norm(query)
        )
        order = [
            at for at in np.lexsort((ids, -cosines))[: k + 1] if ids[at] != query_id
        ][:k]
        found[query_id] = [(int(ids[at]), float(cosines[at])) for at in order]
    return found


def _is_valid_match(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return all(
            len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255
            for part in value.split(".")
        )
    if kind == "card":
        checksum = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 13 <= len(digits) <= 19 and checksum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def find_base_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, pattern in BASE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if _is_valid_match(kind, match[0])
    ]


def apply_bpe_merges(
    symbols: Sequence[int], merges: Iterable[tuple[int, int, int]]
) -> list[int]:
    """Apply each merge in turn, from left to right."""
    tokens = list(symbols)
    for left, right, product in merges:
        at = 0
        while at + 1 < len(tokens):
            if tokens[at : at + 2] == [left, right]:
                tokens[at : at + 2] = [product]
            at += 1
    return tokens
