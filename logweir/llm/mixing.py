"""Mix sources to target weights using weighted sampling without replacement (Efraimidis and Spirakis, 2006).

Uses only built-in Spark functions. The text is scanned once; later steps work on a few numeric columns per document.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    get,
    greatest,
    isnan,
    least,
    lit,
    log,
    map_from_arrays,
    octet_length,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from logweir.llm.words import WORD_PATTERN
from logweir.operators.lookups import lookup_join
from logweir.operators.sequences import with_running_totals
from logweir.sources.workspace import materialize

# Maps a source's name and zero-based index (sources sorted by code point, nulls last) to its weight.
SourceWeights = Callable[[Column, Column], Column]


def cyclic_weights(weights: Sequence[float]) -> SourceWeights:
    """Assign ``weights`` to sources in round-robin order."""
    return lambda source, index: get(
        lit([float(w) for w in weights]), (index % len(weights)).cast("int")
    )


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> SourceWeights:
    """Look up weights by source name, falling back to ``default`` for unlisted or null sources."""

    def get_weight(source: Column, index: Column) -> Column:
        weight_map = map_from_arrays(
            lit(list(weights)), lit([float(w) for w in weights.values()])
        )
        return coalesce(
            try_element_at(weight_map.cast("map<string,double>"), source),
            lit(float(default)),
        )

    return get_weight


def word_count(text: Column) -> Column:
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("bigint")


def plain_text_weight(text: Column) -> Column:
    """Return a cheap quality weight in (0, 1]: 1 for plain prose, 0.5 for one run of symbols per 50 bytes."""
    symbol_runs = regexp_count(text, lit("[#*$%&|<>]+|!!+"))
    return coalesce(
        1 / (1 + 50 * try_divide(symbol_runs, octet_length(text))), lit(1.0)
    )


def _sampling_key(quality: Column, seed: int) -> Column:
    """Draw an exponential sort key with rate ``quality``. Taking the smallest keys samples in proportion to quality."""
    uniform = (shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 12) + 0.5) / float(
        1 << 52
    )
    return when((quality > 0) & ~isnan(quality), -log(uniform) / quality).otherwise(
        float("inf")
    )


def _allocate_budget(
    sources_df: DataFrame, budget_share: float, max_epochs: float
) -> Column:
    """Allocate the budget by weight, cap each source, and redistribute the excess until no source exceeds its cap."""
    size = col("source_size")
    weight = col("weight")
    cap = size * float(max_epochs)
    is_capped = lit(False)
    prev_n_capped = -1
    target = lit(0.0)
    while True:
        remaining_budget, uncapped_weight, n_capped = sources_df.agg(
            F.sum(size) * float(budget_share)
            - F.sum(when(is_capped, size).otherwise(0)) * float(max_epochs),
            F.sum(when(~is_capped, weight)),
            count_if(is_capped),
        ).first()
        if not uncapped_weight:
            return when(is_capped, cap).otherwise(0.0)
        if n_capped <= prev_n_capped:
            return least(target, cap)
        target = weight * max(remaining_budget, 0.0) / uncapped_weight
        prev_n_capped = n_capped
        is_capped = target > cap


def mix_sources(
    docs: DataFrame,
    weights: SourceWeights,
    budget_share: float = 1.0,
    max_epochs: float = 2.0,
    size: Column | None = None,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    The budget, ``budget_share`` times the corpus size, is allocated to sources by ``weights``, with each capped at
    ``max_epochs`` times its own size. A source first contributes as many full ``epochs`` as fit in its ``target``.
    To fill the remainder, its documents are sorted by an exponential key scaled by ``quality`` and selected while
    their midpoint still fits, so the total is within half a document of the target. ``size`` defaults to the word
    count and ``quality`` to ``plain_text_weight``. The sort is evenly range-partitioned regardless of source skew.

    Returns one row per input row: ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``epochs``, ``copies``
    and ``taken`` (``copies`` times ``size``). Results are deterministic for a given ``seed`` under any partitioning.

    Null is treated as a separate source. Null or empty text has size 0 and is included only in full epochs. Documents
    with null or non-positive quality sort last, and ties are broken by ``doc_id``. Duplicate rows are all counted, and
    rows with a null id share one random draw. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    if budget_share < 0 or max_epochs < 0:
        raise ValueError("budget_share and max_epochs must not be negative")
    size = (
        word_count(col("text"))
        if size is None
        else greatest(size.cast("bigint"), lit(0))
    )
    quality = (
        plain_text_weight(col("text")) if quality is None else quality.cast("double")
    )
    doc_stats_df = materialize(
        docs.select(
            "doc_id",
            col("source").isNull().alias("is_unnamed"),
            coalesce(col("source").cast("string"), lit("")).alias("name"),
            size.alias("size"),
            quality.alias("quality"),
        )
    )
    source_keys = ["is_unnamed", "name"]
    source = when(~col("is_unnamed"), col("name"))
    sources_df = doc_stats_df.groupBy(source_keys).agg(
        F.sum("size").alias("source_size")
    )
    sources_df = with_running_totals(
        sources_df, source_keys, place=lit(1), source_end=col("source_size")
    )
    sources_df = sources_df.withColumn(
        "weight", greatest(weights(source, col("place") - 1), lit(0.0))
    )
    sources_df = sources_df.select(
        *source_keys,
        "source_size",
        (col("source_end") - col("source_size")).alias("source_start"),
        _allocate_budget(sources_df, budget_share, max_epochs).alias("target"),
    )
    keyed_df = doc_stats_df.withColumn("key", _sampling_key(col("quality"), seed))
    cumulative_df = with_running_totals(
        keyed_df, [*source_keys, "key", "doc_id", "size"], end=col("size")
    )
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    midpoint = col("end") - col("source_start") - col("size") / 2
    is_sampled = (col("size") > 0) & (
        midpoint < col("target") - epochs * col("source_size")
    )
    copies = epochs + is_sampled.cast("bigint")
    return lookup_join(cumulative_df, sources_df, source_keys).select(
        "doc_id",
        source.alias("source"),
        "size",
        "source_size",
        "target",
        epochs.alias("epochs"),
        copies.alias("copies"),
        (copies * col("size")).alias("taken"),
    )


def apply_mix(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Repeat each row of ``docs`` according to its ``copies`` count in ``mix``.

    Rows with the same join key (``doc_id``, ``source``) are indistinguishable and all get that key's maximum count.
    """
    join_key = struct("doc_id", col("source").cast("string").alias("source")).alias(
        "key"
    )
    copies_df = materialize(
        mix.filter("copies > 0").groupBy(join_key).agg(F.max("copies").alias("copies"))
    )
    joined_df = lookup_join(
        docs.select(join_key, struct("*").alias("row")), copies_df, ["key"]
    )
    return joined_df.select("row", explode(sequence(lit(1), "copies"))).select("row.*")
