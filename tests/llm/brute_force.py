"""Brute-force Python reference implementations of the exact operators."""

import re
import string
from collections import Counter
from fractions import Fraction
from itertools import combinations

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE if lower else {}),
    )


def compute_quality_metrics(text: str | None) -> tuple[int, int, int, int, int]:
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) for the text."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def without_repeats(
    texts: dict[int, str | None], width: int
) -> dict[int, tuple[list[tuple[int, int]], bytes]]:
    """Deduplicate substrings across documents and return each document's removed spans and remaining bytes."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [
            data[start : start + width] for start in range(len(data) - width + 1)
        ]
        duplicate_mask = bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen:
                duplicate_mask[start : start + width] = b"\1" * width
        seen.update(windows)
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        result[doc_id] = spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
    return result


def shingle_set(text: str | None, width: int) -> set[tuple[str, ...]]:
    tokens = words(text, lower=True)
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def find_similar_pairs(
    shingle_sets: dict[int, set], threshold: float
) -> dict[tuple[int, int], float]:
    """Return the Jaccard similarity of each pair that meets the threshold, keyed by (smaller ID, larger ID)."""
    min_similarity = Fraction(str(threshold))
    similar_pairs = {}
    for left, right in combinations(sorted(shingle_sets), 2):
        if not shingle_sets[left].isdisjoint(shingle_sets[right]):
            similarity = Fraction(
                len(shingle_sets[left] & shingle_sets[right]),
                len(shingle_sets[left] | shingle_sets[right]),
            )
            if similarity >= min_similarity:
                similar_pairs[left, right] = float(similarity)
    return similar_pairs


def groups(
    texts: dict[int, str | None], width: int, threshold: float
) -> list[tuple[int, int, int]]:
    """Cluster near-duplicates into connected components and return (doc_id, n_shingles, component_id) rows."""
    shingle_sets = {doc_id: shingle_set(text, width) for doc_id, text in texts.items()}
    components = {doc_id: {doc_id} for doc_id in texts}
    for left, right in find_similar_pairs(shingle_sets, threshold):
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingle_sets[doc_id]), min(components[doc_id])) for doc_id in texts
    ]
