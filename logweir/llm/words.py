"""Whitespace tokenization. A word is a maximal run of characters other than space and U+0009 to U+000D."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from logweir.llm.arrays import lengths_to_offsets, to_python_list

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


class Words(NamedTuple):
    """Dictionary-encoded words of a batch of texts, in order. Each has a row index and a code into ``vocabulary``."""

    rows: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array
    per_text: np.ndarray

    @property
    def offsets(self) -> np.ndarray:
        return lengths_to_offsets(self.per_text)

    def total(self, values_by_code: np.ndarray | pa.Array) -> np.ndarray:
        """Sum the values of each text's words, given one value per vocabulary entry."""
        return np.bincount(
            self.rows,
            np.asarray(values_by_code, np.float64)[self.codes],
            len(self.per_text),
        )


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace without allocating a Python object per word."""
    tokens = pc.ascii_split_whitespace(texts)
    flat_tokens = tokens.flatten()
    is_word = pc.greater(pc.binary_length(flat_tokens), 0)
    row_ids = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    encoded = flat_tokens.filter(is_word).dictionary_encode()
    return Words(
        row_ids,
        encoded.indices.to_numpy(),
        encoded.dictionary,
        np.bincount(row_ids, minlength=len(texts)),
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_python_list(strings.cast(pa.binary()))),
        np.uint64,
        len(strings),
    )
