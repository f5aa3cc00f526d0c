"""Rule-based quality filtering. Texts are measured once, and policies and ablations read only the failure bitmask."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from logweir.llm.batches import map_rows, sanitize_text
from logweir.llm.words import Words, split_words

_REPEAT_WINDOW_WORDS = 8

MEASUREMENTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letter_words",
    "n_capital_words",
    "top_word_count",
)


@dataclass(frozen=True)
class Rule:
    """A SQL predicate on ``MEASUREMENTS`` that sets one failure ``bit``. Stored results rely on bits never being reused."""

    bit: int
    name: str
    fails_if: str


RULES = (
    Rule(0, "too_few_words", "n_words < 20"),
    Rule(1, "repeated_passages", "100 * n_repeat_words > 30 * n_words"),
    Rule(2, "symbol_heavy", "100 * n_symbols > 25 * n_words"),
    Rule(3, "repeated_lines", "100 * n_dup_lines > 50 * n_lines"),
    Rule(4, "odd_word_length", "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
    Rule(5, "few_letters", "100 * n_letter_words < 60 * n_words"),
    Rule(6, "shouting", "100 * n_capital_words > 60 * n_words"),
    Rule(7, "one_word_dominates", "100 * top_word_count > 35 * n_words"),
)


@dataclass(frozen=True)
class Policy:
    """A versioned filter that rejects documents with any ``fatal`` failure or more than ``tolerated`` warnings."""

    version: int
    fatal: tuple[str, ...]
    warnings: tuple[str, ...] = ()
    tolerated: int = 0


BASE_POLICY = Policy(1, fatal=("too_few_words", "repeated_passages"))
CURRENT_POLICY = Policy(
    2,
    fatal=(
        *BASE_POLICY.fatal,
        "symbol_heavy",
        "few_letters",
        "shouting",
        "one_word_dominates",
    ),
    warnings=("repeated_lines", "odd_word_length"),
    tolerated=1,
)


def _encode_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Assign a unique integer code to each distinct (left, right) pair."""
    return pd.factorize(
        left.astype(np.int64) * (int(right.max(initial=0)) + 1) + right
    )[0]


def _count_repeated_words(words: Words, doc_word_codes: np.ndarray) -> np.ndarray:
    """Count the words covered by repeated n-grams in each text. Each pass prunes unique n-grams and doubles n."""
    n_words = len(doc_word_codes)
    text_ends = words.offsets[1:][words.rows]
    starts = np.arange(n_words)
    codes = doc_word_codes
    width = 1
    while True:
        is_repeated = np.bincount(codes)[codes] > 1
        starts = starts[is_repeated]
        codes = codes[is_repeated]
        if width == _REPEAT_WINDOW_WORDS:
            break
        code_at = np.full(n_words + width, -1)
        code_at[starts] = codes
        can_extend = (code_at[starts + width] >= 0) & (
            starts + 2 * width <= text_ends[starts]
        )
        starts = starts[can_extend]
        codes = _encode_pairs(codes[can_extend], code_at[starts + width])
        width = 2 * width
    is_covered = np.zeros(n_words, bool)
    for offset in range(_REPEAT_WINDOW_WORDS):
        is_covered[starts + offset] = True
    return np.bincount(words.rows[is_covered], minlength=len(words.per_text))


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count the non-blank lines in each text, and how many of them duplicate an earlier line."""
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    has_word = pc.and_not(
        pc.greater(pc.binary_length(lines), 0), pc.ascii_is_space(lines)
    )
    rows = pc.list_parent_indices(lines_by_text).filter(has_word).to_numpy()
    codes = _encode_pairs(
        rows, lines.filter(has_word).dictionary_encode().indices.to_numpy()
    )
    is_duplicate = pd.Index(codes).duplicated()
    return np.bincount(rows, minlength=len(texts)), np.bincount(
        rows[is_duplicate], minlength=len(texts)
    )


def _compute_measurements(texts: pa.Array) -> list[np.ndarray]:
    words = split_words(texts)
    doc_word_codes = _encode_pairs(words.rows, words.codes)
    top_word_count = np.zeros(len(texts), np.int64)
    np.maximum.at(
        top_word_count, words.rows, np.bincount(doc_word_codes)[doc_word_codes]
    )
    n_lines, n_dup_lines = _count_lines(texts)
    measurements = {
        "n_words": words.per_text,
        "word_chars": words.total(pc.utf8_length(words.vocabulary)),
        "n_symbols": words.total(
            pc.count_substring_regex(words.vocabulary, "[#*$%&|<>]")
        ),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": _count_repeated_words(words, doc_word_codes),
        "n_lines": n_lines,
        "n_letter_words": words.total(
            pc.match_substring_regex(words.vocabulary, r"\pL")
        ),
        "n_capital_words": words.total(pc.utf8_is_upper(words.vocabulary)),
        "top_word_count": top_word_count,
    }
    return [measurements[name].astype(np.int64) for name in MEASUREMENTS]


def mask_of(names: Sequence[str], rules: Sequence[Rule] = RULES) -> int:
    """Return the bitmask for the named rules."""
    bit_by_name = {rule.name: rule.bit for rule in rules}
    if unknown := set(names) - set(bit_by_name):
        raise ValueError(f"unknown rules: {sorted(unknown)}")
    return sum(1 << bit_by_name[name] for name in set(names))


def with_failures(measurements: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Compute the ``failures`` bitmask from the measurements. Can also backfill stored results with new rules."""
    bits = [rule.bit for rule in rules]
    if len(set(bits)) < len(bits) or not set(bits) <= set(range(63)):
        raise ValueError("each rule needs a bit of its own, from 0 to 62")
    flags = (when(expr(rule.fails_if), 1 << rule.bit).otherwise(0) for rule in rules)
    return measurements.withColumn(
        "failures", reduce(lambda a, b: a.bitwiseOR(b), flags, lit(0).cast("bigint"))
    )


def evaluate_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's ``keep`` columns, the ``MEASUREMENTS`` of its full ``text``, and its ``failures`` bitmask.

    ``word_chars`` counts the code points in words, ``n_symbols`` the characters in ``#*$%&|<>``, ``n_dup_lines``
    the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the words covered by 8-grams that
    occur more than once in the text, including the first occurrence.

    A null or empty text has all measurements set to 0 and fails ``too_few_words``. Rows are evaluated independently,
    so duplicates and null ids pass through. Columns not in ``keep`` are dropped, and output columns replace ``keep``
    columns of the same name. Empty input returns an empty DataFrame.
    """
    schema = ", ".join(f"{name} bigint" for name in MEASUREMENTS)
    return with_failures(
        map_rows(docs, keep, [sanitize_text()], _compute_measurements, schema), rules
    )


def passes_policy(
    failures: Column, policy: Policy, rules: Sequence[Rule] = RULES
) -> Column:
    """Return a boolean column that is true where the ``failures`` bitmask passes ``policy``."""
    fatal, warnings = (
        failures.bitwiseAND(mask_of(names, rules))
        for names in (policy.fatal, policy.warnings)
    )
    return (fatal == 0) & (bit_count(warnings) <= policy.tolerated)


def apply_policy(
    rule_results: DataFrame,
    policy: Policy = CURRENT_POLICY,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Add the ``kept`` flag and the ``policy_version`` that produced it."""
    is_kept = passes_policy(col("failures"), policy, rules)
    return rule_results.withColumns(
        {"kept": is_kept, "policy_version": lit(policy.version)}
    )


def ablations(
    rule_results: DataFrame,
    policy: Policy = CURRENT_POLICY,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """For each ``rule``, count the failing documents, and the documents and words that disabling it would recover.

    ``always_with`` and ``ever_with`` are the bitwise AND and OR of the failing documents' masks; both are null if no
    document fails. The input is pre-aggregated to one row per distinct mask. Empty input returns an empty DataFrame.
    """
    mask_counts = rule_results.groupBy("failures").agg(
        count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    rule_structs = (
        struct(
            lit(rule.name).alias("rule"),
            lit(1 << rule.bit).cast("bigint").alias("flag"),
        )
        for rule in rules
    )
    failures, flag = col("failures"), col("flag")
    fails_rule = failures.bitwiseAND(flag) != 0
    is_regained = ~passes_policy(failures, policy, rules) & passes_policy(
        failures.bitwiseAND(bitwise_not(flag)), policy, rules
    )
    return (
        mask_counts.select("*", inline(array(*rule_structs)))
        .groupBy("rule")
        .agg(
            F.sum(when(fails_rule, col("docs")).otherwise(0)).alias("failing_docs"),
            F.sum(when(is_regained, col("docs")).otherwise(0)).alias("regained_docs"),
            F.sum(when(is_regained, col("words")).otherwise(0)).alias("regained_words"),
            bit_and(when(fails_rule, failures)).alias("always_with"),
            bit_or(when(fails_rule, failures)).alias("ever_with"),
        )
    )
