"""Token counts per field or section, computed by tokenizing the whole document once.

Tokenizing each section separately would count tokens the model never sees, since BPE merges cross section boundaries.
"""

from collections.abc import Sequence
from pathlib import Path
from typing import Literal, get_args

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat_ws,
    inline,
    lit,
    split,
    struct,
    transform,
    when,
)

from logweir.llm.arrays import (
    to_list_array,
    flat_bytes,
    list_lengths,
    lengths_to_offsets,
    segment_ids,
    to_python_list,
    concat_ranges,
)
from logweir.llm.batches import broadcast_model, map_rows, quoted, sanitize_text
from logweir.llm.vocabularies import ByteTokenizer

BoundaryRule = Literal["first_character", "last_character"]

_COUNTS_SCHEMA = "section_no int, section string, start bigint, stop bigint, n_tokens bigint, n_crossing bigint, doc_tokens bigint"


def line_sections(column: str = "text") -> Column:
    """Build one section per line, including its newline. Sections are named ``line``, or ``blank`` for empty lines."""

    def to_section(line: Column) -> Column:
        name = when(line == "", "blank").otherwise("line")
        return struct(name.alias("name"), (F.length(line) + 1).alias("length"))

    return transform(split(sanitize_text(column), "\n"), to_section)


def join_fields(
    records: DataFrame, fields: Sequence[str], separator: str = "\n"
) -> DataFrame:
    """Concatenate ``fields`` into ``text`` (nulls as empty) and set ``sections`` to each field plus its separator."""
    texts = [sanitize_text(field) for field in fields]
    lengths = (F.length(text) + len(separator) for text in texts)
    sections = (
        struct(lit(field).alias("name"), length.alias("length"))
        for field, length in zip(fields, lengths)
    )
    return records.withColumns(
        {"text": concat_ws(separator, *texts), "sections": array(*sections)}
    )


def _token_spans(
    tokenizer: ByteTokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text offsets and each token's first and last index, in characters of the concatenated texts."""
    byte_offsets, data = flat_bytes(texts)
    char_offsets = lengths_to_offsets((data & 0xC0) != 0x80)
    token_ids = np.concatenate(
        [tokenizer.encode(text) for text in to_python_list(texts)]
    )
    boundaries = lengths_to_offsets(tokenizer.token_bytes[token_ids])
    return (
        char_offsets[byte_offsets],
        char_offsets[boundaries[:-1] + 1] - 1,
        char_offsets[boundaries[1:]] - 1,
    )


def _fill_missing_sections(sections: pa.Array) -> pa.Array:
    """Fill rows that have no sections with a single maximum-length section covering the whole text."""
    default_sections = pa.array(
        [[{"name": "", "start": 0, "length": 2**31 - 1}]], sections.type
    )
    indices = np.where(
        list_lengths(sections) > 0, np.arange(len(sections)), len(sections)
    )
    return pa.concat_arrays([sections, default_sections]).take(indices)


def _count_section_tokens(
    tokenizer: ByteTokenizer, texts: pa.Array, sections: pa.Array, rule: BoundaryRule
) -> pa.Array:
    """Count tokens per section. Token starts and ends are both sorted, so overlaps are counted by binary search."""
    text_offsets, first_chars, last_chars = _token_spans(tokenizer, texts)
    section_counts = list_lengths(sections)
    flattened = sections.flatten()
    row_ids = segment_ids(section_counts)
    fields = dict(zip((field.name for field in flattened.type), flattened.flatten()))
    text_lengths = np.diff(text_offsets)[row_ids]
    lengths = np.maximum(fields["length"].fill_null(0).to_numpy(), 0)
    if "start" in fields:
        starts = fields["start"].fill_null(0).to_numpy().astype(np.int64)
    else:
        section_offsets = lengths_to_offsets(lengths)
        starts = (
            section_offsets[:-1]
            - section_offsets[lengths_to_offsets(section_counts)[row_ids]]
        )
    starts, stops = np.clip(starts, 0, text_lengths), np.clip(
        starts + lengths, 0, text_lengths
    )
    spans = text_offsets[row_ids] + np.stack([starts, stops])
    n_started = np.searchsorted(first_chars, spans)
    n_ended = np.searchsorted(last_chars, spans)
    n_overlapping = (n_started[1] - n_ended[0]) * (stops > starts)
    n_contained = np.maximum(n_ended[1] - n_started[0], 0)
    token_bounds = n_started if rule == "first_character" else n_ended
    counts = {
        "section_no": concat_ranges(
            np.ones(len(section_counts), np.int64), section_counts
        ),
        "section": fields["name"],
        "start": starts,
        "stop": stops,
        "n_tokens": token_bounds[1] - token_bounds[0],
        "n_crossing": n_overlapping - n_contained,
        "doc_tokens": np.diff(np.searchsorted(first_chars, text_offsets))[row_ids],
    }
    return to_list_array(
        lengths_to_offsets(section_counts),
        pa.StructArray.from_arrays(list(counts.values()), list(counts)),
    )


def count_tokens(
    docs: DataFrame,
    sections: Column,
    tokenizer_path: str | Path,
    rule: BoundaryRule = "last_character",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize each ``text`` once with a tiktoken rank file and count the tokens in each of its ``sections``.

    ``sections`` is an array of structs with a ``name``, a ``length`` in characters and an optional 0-based ``start``;
    without starts, sections are contiguous. ``rule`` assigns a token that crosses a boundary to the section of its
    first or last character. The latter suits vocabularies that attach a space to the following word. Counts for
    sections that cover a text without overlap therefore sum exactly to ``doc_tokens``.

    Returns one row per section: the ``keep`` columns, a 1-based ``section_no``, ``section``, ``start``, ``stop``,
    ``n_tokens``, ``n_crossing`` (tokens only partly inside the section) and ``doc_tokens``. Requires no shuffle.

    Null text is treated as empty, and there is no length limit. A row without sections gets one, named "", covering
    its whole text. Spans are clipped to the text, and a null start or length defaults to 0. Overlapping or duplicate
    sections, duplicate rows and rows without an id are counted independently. Columns not in ``keep`` are dropped,
    and a result column replaces a kept column of the same name. Empty input produces empty output.
    """
    if rule not in get_args(BoundaryRule):
        raise ValueError(f"rule must be one of {get_args(BoundaryRule)}, not {rule!r}")
    tokenizer = broadcast_model(docs.sparkSession, ByteTokenizer(tokenizer_path))

    def count_batch(texts: pa.Array, spans: pa.Array) -> list:
        return [
            _count_section_tokens(
                tokenizer.value, texts, _fill_missing_sections(spans), rule
            )
        ]

    counts = map_rows(
        docs,
        keep,
        [sanitize_text(), sections],
        count_batch,
        f"n_tokens array<struct<{_COUNTS_SCHEMA}>>",
    )
    result_columns = counts.schema["n_tokens"].dataType.elementType.names
    return counts.select(
        *(
            quoted(name)
            for name in counts.columns
            if name.lower() not in result_columns
        ),
        inline("n_tokens"),
    )
