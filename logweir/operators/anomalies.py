"""Unsupervised anomaly detection on daily client activity, without fixed thresholds."""

import math
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    col,
    count_if,
    element_at,
    floor,
    get,
    greatest,
    lit,
    log2,
    when,
)

from logweir.functions.requests import is_client_error, is_present, is_auth_error
from logweir.functions.times import MINUTE, time_slot_index, utc_day
from logweir.functions.urls import API_PREFIX
from logweir.operators.rows import drop_nulls
from logweir.sources.workspace import materialize

# Log-scale binning bounds each histogram to a few hundred bins, regardless of the data.
_BINS_PER_DOUBLING = 4

# Smooth rates with this many normal pseudo-requests so that a single unusual request does not look anomalous.
_PRIOR_REQUESTS = 10

_SUSPICIOUS_URL_PATTERN = r"[^\w/.,?&=+%~-]|\.\.|//|%(?!\p{XDigit}{2})"


def _anomaly_signal_aggregates() -> dict[str, Column]:
    url = col("request_url")
    status = col("status")
    return {
        "missing_pages": count_if(status == 404),
        "refusals": count_if(is_auth_error()),
        "other_client_errors": count_if(
            is_client_error() & ~is_auth_error() & (status != 404)
        ),
        "writes": count_if(~col("http_method").isin("GET", "HEAD")),
        "unreferred_pages": count_if(
            ~is_present("http_referer") & ~url.startswith(API_PREFIX)
        ),
        "odd_urls": count_if(url.rlike(_SUSPICIOUS_URL_PATTERN)),
        "bytes_sent": F.sum(greatest("body_bytes_sent", lit(0))),
    }


def _tail_surprisal(bin_index: Column, histogram: Counter) -> Column:
    """Return -log2 of the fraction of values in this bin or higher."""
    surprisals, tail_count = [], histogram.total()
    for lower_bin in range(max(histogram, default=-1) + 1):
        surprisals.append(math.log2(histogram.total() / tail_count))
        tail_count -= histogram[lower_bin]
    return get(lit(surprisals or [0.0]), bin_index)


def compute_anomaly_scores(logs: DataFrame) -> DataFrame:
    """Score each IP address and UTC day by the upper-tail probabilities of its signals (ECOD; Li et al., 2022).

    The signals are the daily request count, peak requests per minute, and suspicious activity per 100 requests.
    Using rates keeps a busy but legitimate proxy from scoring high on every signal. ``anomaly_score`` is the sum
    of the signals' surprisals in bits, and ``main_signal`` names the largest contributor.
    """
    aggregates = _anomaly_signal_aggregates()
    minute_stats = (
        drop_nulls(logs, "remote_addr", "time_local")
        .groupBy(
            "remote_addr",
            utc_day("time_local").alias("log_day"),
            time_slot_index("time_local", MINUTE),
        )
        .agg(
            F.count("*").alias("rows"),
            *(expr.alias(name) for name, expr in aggregates.items()),
        )
    )
    daily_stats = materialize(
        minute_stats.groupBy("remote_addr", "log_day").agg(
            F.sum("rows").alias("requests"),
            F.max("rows").alias("busiest_minute"),
            *(F.sum(name).alias(name) for name in aggregates),
        )
    )
    signals = {name: col(name) for name in ("requests", "busiest_minute")}
    signals |= {
        name: col(name) / (col("requests") + _PRIOR_REQUESTS) * 100
        for name in aggregates
    }
    bins = {
        name: floor(log2(value + 1) * _BINS_PER_DOUBLING).cast("int")
        for name, value in signals.items()
    }

    histograms = {name: Counter() for name in signals}
    binned = daily_stats.withColumns(bins).unpivot([], list(bins), "signal", "bin")
    for name, bin_index, count in binned.groupBy("signal", "bin").count().collect():
        histograms[name][bin_index] = count

    surprisals = daily_stats.withColumn(
        "bits",
        array(*(_tail_surprisal(bins[name], histograms[name]) for name in signals)),
    )
    top_signal = element_at(
        lit(list(signals)), array_position("bits", array_max("bits")).cast("int")
    )
    return surprisals.select(
        *daily_stats.columns,
        aggregate("bits", lit(0.0), lambda acc, x: acc + x).alias("anomaly_score"),
        when(array_max("bits") > 0, top_signal).alias("main_signal"),
    )
