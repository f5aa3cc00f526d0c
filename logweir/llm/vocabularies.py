"""Loading of pretrained tokenizer vocabularies. Files are used as published; no training happens here."""

import os
from base64 import b64decode
from pathlib import Path

import numpy as np
import tiktoken

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Pre-tokenization regex used by the published byte-level BPE vocabularies.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def vocabulary_file(name: str, directory: str | None = None) -> Path:
    """Return the path of a file in ``directory`` (default: $TOKENIZER_DIR). Executors do not need access to it."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise RuntimeError(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}"
        )
    return Path(directory, name)


class ByteTokenizer:
    """Tokenizer for a tiktoken rank file. Tokens concatenate to the input bytes, so lengths determine offsets."""

    def __init__(self, path: str | Path, pattern: str = BYTE_LEVEL_PATTERN):
        ranks = {
            b64decode(token): int(rank)
            for token, rank in map(bytes.split, Path(path).read_bytes().splitlines())
        }
        self._encoding = tiktoken.Encoding(
            Path(path).stem, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        self.token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.token_bytes[list(ranks.values())] = list(map(len, ranks))
        self.spelling_order = np.array([ranks[token] for token in sorted(ranks)])

    def encode(self, text: str) -> np.ndarray:
        return self._encoding.encode_to_numpy(text, disallowed_special=())
