"""Byte-pair encoding and decoding with the vocabulary and merges of a ``tokenizers`` JSON file.

This module implements merging and decoding. All but the simplest words are split by the file's own normalizer and
pre-tokenizer, so that differences between Unicode versions cannot change token ids.
"""

import json
import re
from array import array
from collections.abc import Sequence
from heapq import heapify, heappop, heappush
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from logweir.llm.arrays import to_list_array, lengths_to_offsets, to_python_list
from logweir.llm.batches import broadcast_model, map_rows, sanitize_text

# Each worker caches token ids for up to this many short words, which takes about 110 MB.
_REMEMBERED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 24

# Matches a word with its leading whitespace. No pre-token from a supported tokenizer spans two matches.
_WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SPACED_WORD = re.compile(f"[{_WHITE_SPACE}]*+[^{_WHITE_SPACE}]++|[{_WHITE_SPACE}]++")

# Most words contain only lowercase Latin letters. These need no normalization and form a single pre-token.
_PLAIN_WORD = re.compile(" ?[a-zß-öø-ÿ]+")

# ASCII punctuation after a letter starts a new pre-token, unless it is an apostrophe.
_PUNCTUATION_AFTER_LETTER = re.compile("[!-&(-/:-@](?<=[A-Za-z].)")

# Normalizer and pre-tokenizer steps that are known not to cross the word boundaries defined above.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SUPPORTED_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False},
)


def _byte_characters() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, otherwise the next code point from U+0100."""
    fallback_code_points = iter(range(256, 512))
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != 32
            else next(fallback_code_points)
        )
        for byte in range(256)
    ]


def _steps(component: dict | None, key: str) -> list[dict]:
    if component is None:
        return []
    return (
        [step for child in component[key] for step in _steps(child, key)]
        if key in component
        else [component]
    )


def _is_supported(spec: dict) -> bool:
    model = spec["model"]
    steps = _steps(spec["normalizer"], "normalizers") + _steps(
        spec["pre_tokenizer"], "pretokenizers"
    )
    options = [
        model.get(k) for k in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    options += [
        token[k]
        for token in spec["added_tokens"]
        for k in ("single_word", "lstrip", "rstrip", "normalized")
    ]
    return (
        model["type"] == "BPE"
        and not any(options)
        and [step["type"] for step in steps[-1:]] == ["ByteLevel"]
        and all(
            any(supported.items() <= step.items() for supported in _SUPPORTED_STEPS)
            for step in steps
        )
        and (spec["decoder"] or {}).get("type") in (None, "ByteLevel")
    )


def merge_symbols(
    symbols: list[int], ranks: Sequence[dict[int, int]], merged_ids: Sequence[int]
) -> list[int]:
    """Apply BPE merges to ``symbols`` in O(n log n), lowest rank first, breaking ties from left to right.

    ``ranks[a][b]`` is the rank of merging a with b, and ``merged_ids[rank]`` is the result. The symbols form a doubly
    linked list, and a heap holds the rank and position of each adjacent pair. Heap entries made stale by a merge are
    deleted lazily: they are skipped when popped, since the pair at their position no longer has their rank.
    """
    size = len(symbols)
    # None marks symbols removed by a merge, and the end of the list.
    symbols = [*symbols, None]
    prev_pos = list(range(-1, size))
    next_pos = list(range(1, size + 1))
    pair_ranks = list(map(dict.get, map(ranks.__getitem__, symbols[:-1]), symbols[1:]))
    # Pack each entry into one integer, rank * size + pos, since integers compare faster than tuples.
    heap = [
        rank * size + pos for pos, rank in enumerate(pair_ranks) if rank is not None
    ]
    heapify(heap)
    while heap:
        entry = heappop(heap)
        rank, pos = entry // size, entry % size
        if pair_ranks[pos] != rank:
            continue
        left, removed = prev_pos[pos], next_pos[pos]
        symbols[pos] = symbol = merged_ids[rank]
        symbols[removed] = pair_ranks[removed] = None
        next_pos[pos] = right = next_pos[removed]
        prev_pos[right] = pos
        pair_ranks[pos] = rank = ranks[symbol].get(symbols[right])
        if rank is not None:
            heappush(heap, rank * size + pos)
        if left >= 0:
            pair_ranks[left] = rank = ranks[symbols[left]].get(symbol)
            if rank is not None:
                heappush(heap, rank * size + left)
    return [symbol for symbol in symbols if symbol is not None]


class _WordIdCache(dict):
    """A cache of packed token ids by word, computed on first lookup."""

    def __init__(self, model: dict, tokenizer: Tokenizer):
        vocabulary = model["vocab"]
        word_suffix = model["end_of_word_suffix"] or ""
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._drops_spaces = not self._pieces(" ")
        self._inner = [vocabulary[char] for char in _byte_characters()]
        self._final = [vocabulary[char + word_suffix] for char in _byte_characters()]
        self._merged = [vocabulary[left + right] for left, right in pairs]
        self._ranks = [{} for _ in range(max(vocabulary.values()) + 1)]
        for rank, (left, right) in enumerate(pairs):
            self._ranks[vocabulary[left]][vocabulary[right]] = rank

    def _pieces(self, word: str) -> list[str]:
        normalized = (
            word if self._normalizer is None else self._normalizer.normalize_str(word)
        )
        return [
            normalized[start:stop]
            for _, (start, stop) in self._pre_tokenizer.pre_tokenize_str(normalized)
        ]

    def _merge(self, pre_token: str) -> bytes:
        data, byte_to_id = pre_token.encode(), self._inner
        symbols = [byte_to_id[byte] for byte in data]
        symbols[-1] = self._final[data[-1]]
        return array("i", merge_symbols(symbols, self._ranks, self._merged)).tobytes()

    def of_text(self, text: str) -> bytes:
        if not self._drops_spaces:
            return b"".join(map(self.__getitem__, _SPACED_WORD.findall(text)))
        # This tokenizer drops spaces, so inserting more preserves the ids and increases fast-path and cache hits.
        spaced_text = _PUNCTUATION_AFTER_LETTER.sub(r" \g<0>", text).replace("\n", " ")
        return b"".join(map(self.__getitem__, spaced_text.split(" ")))

    def __missing__(self, word: str) -> bytes:
        if _PLAIN_WORD.fullmatch(word):
            packed = self._merge(word)
        else:
            packed = b"".join(
                [
                    self[s] if _PLAIN_WORD.fullmatch(s) else self._merge(s)
                    for s in self._pieces(word)
                ]
            )
        if len(self) >= _REMEMBERED_WORDS:
            # Evict the newest entries, since common words tend to be cached first.
            for key in list(islice(reversed(self), _REMEMBERED_WORDS // 10)):
                del self[key]
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = packed
        return packed


class Codec:
    """A byte-level BPE tokenizer with an optional end-of-word suffix. Unsupported files raise ``ValueError``."""

    def __init__(self, path: str | Path):
        spec_json = Path(path).read_text(encoding="utf-8")
        spec = json.loads(spec_json)
        if not _is_supported(spec):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        model, decoder = spec["model"], spec["decoder"]
        self._word_ids = _WordIdCache(model, Tokenizer.from_str(spec_json))
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        # Without a decoder, tokens decode to their raw vocabulary strings, separated by spaces.
        char_to_byte = {char: byte for byte, char in enumerate(_byte_characters())}
        id_to_token = {
            i: bytes(map(char_to_byte.get, tok)) if decoder else tok
            for tok, i in model["vocab"].items()
        }
        id_to_token |= {i: tok for tok, i in self._added.items()}
        self._strings = pa.array(
            [id_to_token.get(i) for i in range(max(id_to_token) + 2)], pa.binary()
        )
        self._separator = b"" if decoder else b" "

    def _encode_text(self, text: str) -> bytes:
        parts = enumerate(self._added_pattern.split(text))
        return b"".join(
            array("i", [self._added[part]]) if i % 2 else self._word_ids.of_text(part)
            for i, part in parts
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        packed = list(map(self._encode_text, to_python_list(texts)))
        ids = np.frombuffer(b"".join(packed), np.int32)
        return to_list_array(
            lengths_to_offsets(list(map(len, packed))) // ids.itemsize, ids
        )

    def decode(self, id_lists: pa.Array) -> list[str]:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._strings) - 1
        tokens = self._strings.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        rows = pc.list_parent_indices(id_lists).filter(tokens.is_valid())
        token_lists = to_list_array(
            lengths_to_offsets(np.bincount(rows, minlength=len(id_lists))),
            tokens.drop_null(),
        )
        return [
            text.decode(errors="replace")
            for text in to_python_list(pc.binary_join(token_lists, self._separator))
        ]


def encode(
    docs: DataFrame,
    tokenizer_path: str | Path,
    keep: Sequence[str] = ("doc_id",),
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize ``text``, returning the ``keep`` columns and ``token_ids`` that match the ``tokenizers`` library.

    Special tokens are not added, but are recognized if they appear in the text. ``with_decoded`` also adds the
    ``decoded`` column (see ``decode``) in the same pass. Null or empty text produces no ids, and there is no limit on
    text or word length. Rows are encoded independently, so duplicate rows and null ids pass through. Columns not in
    ``keep`` are dropped, and output columns replace kept columns of the same name. Empty input gives empty output.
    """
    codec = broadcast_model(docs.sparkSession, Codec(tokenizer_path))

    def bpe_encode(texts: pa.Array) -> list:
        ids = codec.value.encode(texts)
        return [ids, codec.value.decode(ids)] if with_decoded else [ids]

    return map_rows(
        docs,
        keep,
        [sanitize_text()],
        bpe_encode,
        "token_ids array<int>" + ", decoded string" * with_decoded,
    )


def decode(
    encoded: DataFrame, tokenizer_path: str | Path, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and ``decoded``, the concatenated vocabulary strings of each row's ``token_ids``.

    Special tokens are preserved. Null and unknown ids are skipped, a null list decodes to an empty string, and
    invalid UTF-8 is replaced with U+FFFD. Rows and columns are handled as in ``encode``.
    """
    codec = broadcast_model(encoded.sparkSession, Codec(tokenizer_path))

    def bpe_decode(ids: pa.Array) -> list:
        return [codec.value.decode(ids)]

    return map_rows(encoded, keep, [col("token_ids")], bpe_decode, "decoded string")
