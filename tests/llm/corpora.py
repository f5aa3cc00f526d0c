"""Small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = "ka lo mi ne su ta ri po ve da gu zé ñu".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One two",
    "one TWO",
    "a\x00b \x1c c\u00a0d\u2003e\u0085f",
    "ΣΊΣΥΦΟΣ İstanbul ǅ e\u0301 😀😀 漢字かな",
    "same line\nsame line\n \n \nsame line\r\nsame line",
    "again " * 40,
    "x" * 3000,
]


def generate_prose(n_words: int, seed: int) -> str:
    """Generate sentences of random pseudo-words. Different seeds produce texts with almost no overlap."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0] for word in words
    ).strip()


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Return the text with up to ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def documents(
    spark: SparkSession, texts: list[str | None] | dict[int, str | None]
) -> DataFrame:
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return make_documents_df(spark, list(rows))


def make_documents_df(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns whose names collide with an operator's output or intermediate columns."""
    return df.withColumns(
        {
            name: lit("clash")
            for name in (*column_names, "c0", "c1", "block", "_salt", "odd.name")
        }
    )
