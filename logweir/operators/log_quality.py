"""Data quality metrics for raw logs: delivery lag, envelope schema drift and recurring reject patterns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    inline,
    regexp_extract,
    regexp_replace,
    struct,
    when,
)

from logweir.functions.json_text import json_skeleton
from logweir.functions.json_walk import nested_members
from logweir.functions.times import DAY, seconds_between, utc_day
from logweir.operators.log_parsing import (
    BAD_ENVELOPE,
    BAD_INTEGER,
    BAD_TIMESTAMP,
    LENIENT,
    parse_payloads,
)

# Applied in order to a payload. Well-formed fields become placeholders so that malformed ones stand out.
_FIELD_MASKS = (
    (r"\A[\p{XDigit}.:]{3,}+(?= )", "ADDR"),
    (r"(?<=\AADDR - )(?!- )\S++(?= )", "USER"),
    (r"\[\d\d?/\w{3}/\d{4}(?::\d\d?){3} (?:Z|[+-][\d:]++)\]", "[TIME]"),
    (r'(?U)(?<=\] )"\S++ \S++ \S+"(?= |\z)', '"REQUEST"'),
    (r'(?<=" )[+-]?\d++ [+-]?\d++(?= |\z)', "STATUS BYTES"),
    (r'(?<= )"(?!REQUEST")[^"]*+"(?!\S)', '"TEXT"'),
    (r'(?<= )(["\[])[^"\]]*+\z', "$1CUT"),
)

# Applied in order to any text: numbers become 9, words become w and consecutive words collapse into one.
_TOKEN_MASKS = (
    (r"\d++", "9"),
    (
        r"(?<!\p{L})(?!(?:ADDR|USER|TIME|REQUEST|STATUS|BYTES|TEXT|CUT|JSON)\b)\p{L}++",
        "w",
    ),
    (r"w(?:[ _-]w)++", "w"),
    (r"\r", r"\\r"),
    (r"\n", r"\\n"),
)

# Applied in order to a line with a malformed envelope. The truncation point and other fields are masked as noise.
_ENVELOPE_MASKS = (
    (r'(?s)\A\{".*(?<![}\s])\s*\z|\A\{"\z', "{CUT"),
    (r'(?s)\A\{(?=").*?"textPayload"\s*:\s*([{\[]|[\w.-]++).*', '{"TEXT": $1}'),
    (r'(?s)\A\{"(?!TEXT": ).*', "{JSON}"),
    (r"(?s)\A\[\{.*", "[JSON]"),
)


def compute_delivery_lag(requests: DataFrame) -> DataFrame:
    """Compute exact percentiles of the lag in seconds between a request and its ``delivered_at``, per request day.

    Percentiles come from a histogram with one row per distinct lag, which avoids sorting each day's requests.
    """
    histogram = requests.groupBy(
        utc_day("time_local").alias("log_day"),
        seconds_between("time_local", "delivered_at").alias("lag"),
    ).agg(count("*").alias("lines"))
    day_window = Window.partitionBy("log_day")
    cumulative = histogram.withColumns(
        {
            "so_far": F.sum("lines").over(day_window.orderBy("lag")),
            "in_day": F.sum("lines").over(day_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(when(col("so_far") * 100 >= col("in_day") * percent, col("lag")))

    return cumulative.groupBy("log_day").agg(
        F.sum("lines").alias("requests"),
        percentile(50).alias("median_lag"),
        percentile(99).alias("p99_lag"),
        F.max("lag").alias("max_lag"),
        F.sum(when(col("lag") > DAY, col("lines")).otherwise(0)).alias("over_one_day"),
    )


def envelope_key_profile(lines: DataFrame) -> DataFrame:
    """Return the line count and first and last delivery time for each envelope key and JSON type.

    Lines are pre-aggregated by JSON skeleton, so only a few distinct documents need to be traversed.
    """
    skeletons = lines.groupBy(json_skeleton("line_text").alias("skeleton")).agg(
        count("*").alias("lines"),
        F.min("delivered_at").alias("first"),
        F.max("delivered_at").alias("last"),
    )
    members = skeletons.select(
        "lines", "first", "last", inline(nested_members("skeleton"))
    )
    return members.groupBy("pointer", "json_type").agg(
        F.sum("lines").alias("line_count"),
        F.min("first").alias("first_delivered"),
        F.max("last").alias("last_delivered"),
    )


def _apply_masks(text: Column, masks: tuple[tuple[str, str], ...]) -> Column:
    for pattern, replacement in masks:
        text = regexp_replace(text, pattern, replacement)
    return text


def mine_reject_patterns(rejects: DataFrame) -> DataFrame:
    """Group rejected lines by reason and masked pattern, with an example and the count the lenient grammar recovers.

    For an invalid integer or timestamp, the pattern (``shape``) covers only the affected fields.
    """
    reason = col("rejected_as")
    text = col("raw_text")
    renamed = rejects.withColumnRenamed("reason", "rejected_as")
    reparsed = parse_payloads(
        renamed.withColumn("payload", when(reason != BAD_ENVELOPE, text)), LENIENT
    )
    relevant_text = (
        when(reason == BAD_ENVELOPE, _apply_masks(text, _ENVELOPE_MASKS + _FIELD_MASKS))
        .when(
            reason == BAD_INTEGER,
            regexp_extract(text, r'\] "\S* \S* \S*" (\S* \S*) "', 1),
        )
        .when(reason == BAD_TIMESTAMP, regexp_extract(text, r"- (\[[^\]]*\])", 1))
        .otherwise(_apply_masks(text, _FIELD_MASKS))
    )
    example = F.min(struct("file_path", "line_no", "raw_text"))
    return reparsed.groupBy(
        reason.alias("reason"), _apply_masks(relevant_text, _TOKEN_MASKS).alias("shape")
    ).agg(
        count("*").alias("lines"),
        count_if(col("reason").isNull()).alias("recoverable_lines"),
        count_distinct("file_path").alias("files"),
        example["file_path"].alias("example_file"),
        example["line_no"].alias("example_line"),
        example["raw_text"].alias("example_text"),
    )
