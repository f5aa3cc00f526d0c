"""Content analytics: requested paths, referrers, file types and query parameters."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    first,
    grouping,
    lit,
    row_number,
    when,
)

from logweir.functions.columns import most_frequent, total
from logweir.functions.requests import is_success
from logweir.functions.times import utc_day
from logweir.functions.urls import (
    file_extension,
    query_parameter,
    query_pieces,
    site_path,
    url_host,
    url_path,
)
from logweir.operators.lookups import lookup_join
from logweir.operators.rows import drop_nulls, with_evaluated
from logweir.sources.workspace import materialize

_DECIMAL_PATTERN = r"\A[0-9]+(?:\.[0-9]+)?\z"


def top_paths_daily(logs: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` most requested paths per UTC day, with client counts and share of daily requests.

    The first scan only counts requests. Distinct clients are then counted for just the top paths, which avoids
    shuffling every combination of day, path and client.
    """
    requests = drop_nulls(logs, "time_local", "request_url").select(
        utc_day("time_local").alias("log_day"),
        url_path("request_url").alias("request_path"),
        "remote_addr",
    )
    keys = ["log_day", "request_path"]
    # The daily total is the row with a null path. It sorts first, and each task keeps only its local top rows.
    counts = requests.groupingSets([keys, ["log_day"]], *keys).agg(
        count("*").alias("requests")
    )
    rank_window = Window.partitionBy("log_day").orderBy(
        desc("requests"), asc_nulls_first("request_path")
    )
    top_paths = materialize(
        counts.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n + 1)
        .withColumn("day_share", col("requests") / first("requests").over(rank_window))
        .filter(col("place") > 1)
    )
    top_path_requests = lookup_join(requests, top_paths, keys, "semi")
    client_counts = top_path_requests.groupBy(keys).agg(
        count_distinct("remote_addr").alias("client_count")
    )
    return top_paths.join(client_counts, keys).select(
        "log_day",
        (col("place") - 1).alias("path_rank"),
        "request_path",
        "requests",
        "client_count",
        "day_share",
    )


def aggregate_referrer_hosts(logs: DataFrame, site: str) -> DataFrame:
    """Aggregate traffic by referrer host, excluding ``site``, with each host's most frequent landing path."""
    referrals = with_evaluated(
        drop_nulls(logs, "http_referer"), "referrer_host", url_host("http_referer")
    )
    referrals = referrals.filter(col("referrer_host") != site.lower()).withColumn(
        "path", url_path("request_url")
    )
    # Group by landing path and by client in a single scan; each grouping set leaves the other's column null.
    grouping_sets = [["referrer_host", "path"], ["referrer_host", "remote_addr"]]
    counts = referrals.groupingSets(
        grouping_sets, "referrer_host", "path", "remote_addr"
    ).agg(count("*").alias("rows"), (grouping("path") == 0).alias("by_path"))
    return counts.groupBy("referrer_host").agg(
        F.sum(when(col("by_path"), col("rows"))).alias("requests"),
        count("remote_addr").alias("client_count"),
        most_frequent("path", "rows").alias("top_landing_path"),
    )


def get_internal_referrals(logs: DataFrame, site: str, status: int) -> DataFrame:
    """Return requests with the given ``status`` and a referrer on ``site``, adding ``from_path`` and ``to_path``."""
    referrals = drop_nulls(logs, "request_url").filter(
        (col("status") == status) & col("http_referer").startswith(f"https://{site}/")
    )
    return referrals.withColumns(
        {
            "from_path": site_path("http_referer", site),
            "to_path": url_path("request_url"),
        }
    )


def find_broken_links(logs: DataFrame, site: str) -> DataFrame:
    """Find internal links on ``site`` that return 404. ``ever_served`` distinguishes removed pages from typos."""
    links = (
        get_internal_referrals(logs, site, status=404)
        .groupBy("from_path", "to_path")
        .agg(
            count("*").alias("requests"),
            count_distinct("remote_addr").alias("client_count"),
            F.min("time_local").alias("first_seen"),
            F.max("time_local").alias("last_seen"),
        )
    )
    served = logs.filter(is_success()).select(
        url_path("request_url").alias("to_path"), lit(True).alias("ever_served")
    )
    # A broken footer link produces one row per page, so the join must be able to split a skewed ``to_path`` key.
    joined = lookup_join(
        materialize(links),
        materialize(served.distinct()),
        ["to_path"],
        "left",
        spread_by="from_path",
    )
    return joined.select(*links.columns, "ever_served").fillna({"ever_served": False})


def compute_gzip_savings(logs: DataFrame) -> DataFrame:
    """Compute the bytes saved by compression and the bytes sent uncompressed, per file extension."""
    ratio = col("gzip_ratio")
    size = col("body_bytes_sent")
    is_compressed = coalesce(
        ratio.rlike(_DECIMAL_PATTERN) & ratio.rlike("[1-9]"), lit(False)
    )
    responses = drop_nulls(logs, "request_url", "body_bytes_sent").withColumn(
        "compressed", is_compressed
    )
    return responses.groupBy(file_extension("request_url").alias("extension")).agg(
        count("*").alias("requests"),
        count_if("compressed").alias("compressed_requests"),
        total(when(~col("compressed"), size)).alias("plain_bytes"),
        total(when(col("compressed"), size * (ratio.try_cast("double") - 1))).alias(
            "saved_bytes"
        ),
    )


def explode_query_parameters(
    requests: DataFrame, url_column: str = "request_url"
) -> DataFrame:
    """Explode each query string into one row per parameter, with its decoded ``parameter_name`` and ``value``."""
    exploded = requests.withColumn("_piece", explode(query_pieces(url_column)))
    parameter = query_parameter("_piece")
    return exploded.withColumns(
        {"parameter_name": parameter["name"], "value": parameter["value"]}
    ).drop("_piece")


def query_parameter_usage(logs: DataFrame) -> DataFrame:
    """Return the occurrence count, distinct value count and most frequent value of each query parameter."""
    query_params = explode_query_parameters(
        logs.filter(col("request_url").contains("?"))
    )
    value_counts = query_params.groupBy("parameter_name", "value").agg(
        count("*").alias("times")
    )
    return value_counts.groupBy("parameter_name").agg(
        F.sum("times").alias("occurrences"),
        count("*").alias("distinct_values"),
        most_frequent("value", "times").alias("top_value"),
        F.max("times").alias("top_count"),
    )
