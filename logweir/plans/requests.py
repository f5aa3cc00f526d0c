"""Queries on the typed requests in ``access_logs``."""

import secrets

from pyspark.sql import DataFrame, SparkSession

from logweir.jobs import log_upkeep
from logweir.operators import (
    abuse,
    anomalies,
    audience,
    client_models,
    content,
    forecast,
    journeys,
    log_tables,
    site_graph,
    sketches,
    snapshot_history,
    traffic,
    url_templates,
)
from logweir.sources.datasets import read_table
from logweir.sources.workspace import new_scratch_path

# Default hostname of the site that produced the logs.
DEFAULT_SITE = "www.site.example"

# Maps each sign-up funnel stage's output column to its URL path.
SIGN_UP_FUNNEL = {
    "entered": "/pricing",
    "reached_second": "/signup",
    "completed": "/welcome",
}

# Used when the caller provides no secret, in which case tokens are consistent only within this process.
_PROCESS_SECRET = secrets.token_bytes(32)


def _read_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_logs")


def escape_apostrophes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Escape apostrophes in each request's method, URL, protocol and user agent."""
    return log_tables.with_escaped_apostrophes(_read_logs(spark, data_dir))


def access_log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the log table by day, deduplicating identical rows."""
    return log_upkeep.compact(
        _read_logs(spark, data_dir), new_scratch_path(spark, "compacted")
    )


def anonymized_log_export(
    spark: SparkSession, data_dir: str, secret: bytes = _PROCESS_SECRET
) -> DataFrame:
    """Export anonymized logs for sharing, without full IP addresses, usernames or query strings."""
    return log_upkeep.export_anonymized(
        _read_logs(spark, data_dir), new_scratch_path(spark, "export"), secret
    )


def round_to_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests and bytes by timestamp rounded to the nearest minute."""
    return traffic.aggregate_minute_totals(_read_logs(spark, data_dir))


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests, clients, bytes and errors by hour, with a rolling 24-hour request count."""
    return traffic.aggregate_hourly_traffic(_read_logs(spark, data_dir))


def traffic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of traffic totals over day, method and status."""
    return traffic.build_traffic_cube(_read_logs(spark, data_dir))


def outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods with a high server error rate."""
    return traffic.outage_episodes(_read_logs(spark, data_dir))


def traffic_snapshot_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all five-minute snapshots of cumulative bytes per method."""
    return snapshot_history.backfill_traffic_snapshots(_read_logs(spark, data_dir))


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest an hourly request forecast on the last three days, training on the preceding days."""
    return forecast.backtest_forecast(_read_logs(spark, data_dir))


def top_paths_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most requested paths per day."""
    return content.top_paths_daily(_read_logs(spark, data_dir))


def referrer_hosts(
    spark: SparkSession, data_dir: str, site: str = DEFAULT_SITE
) -> DataFrame:
    """Aggregate traffic by external referrer host, with each host's top landing page."""
    return content.aggregate_referrer_hosts(_read_logs(spark, data_dir), site)


def broken_links(
    spark: SparkSession, data_dir: str, site: str = DEFAULT_SITE
) -> DataFrame:
    """Find internal pages that link to missing pages."""
    return content.find_broken_links(_read_logs(spark, data_dir), site)


def gzip_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bytes saved by compression and bytes sent uncompressed, per file type."""
    return content.compute_gzip_savings(_read_logs(spark, data_dir))


def query_parameter_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate usage statistics per query parameter."""
    return content.query_parameter_usage(_read_logs(spark, data_dir))


def url_template_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer route templates for the site and each service from all logged URLs."""
    return url_templates.mine_url_templates(_read_logs(spark, data_dir))


def subnet_bandwidth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank client subnets by bytes sent, with the cumulative share."""
    return audience.rank_subnets_by_bandwidth(_read_logs(spark, data_dir))


def agent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by user agent product and major version."""
    return audience.aggregate_user_agents(_read_logs(spark, data_dir))


def client_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each daily cohort of new client IPs."""
    return audience.compute_client_retention(_read_logs(spark, data_dir))


def client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each visitor's requests, returning the entry page, exit page and volume per session."""
    return journeys.sessionize(_read_logs(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute visitors' next-page transitions from each path."""
    return journeys.compute_page_transitions(_read_logs(spark, data_dir))


def page_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the visitors per day who reach each stage of the sign-up funnel within an hour."""
    return journeys.page_funnel(_read_logs(spark, data_dir), SIGN_UP_FUNNEL)


def failed_request_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and how soon each server error was followed by a successful retry."""
    return journeys.find_failed_request_retries(_read_logs(spark, data_dir))


def client_rate_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client IP's peak 60-second request rate and its requests over the rate limit."""
    return abuse.compute_peak_rates(_read_logs(spark, data_dir))


def scanner_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect client IPs that probe for missing files or attempt injection attacks, per day."""
    return abuse.detect_scanners(_read_logs(spark, data_dir))


def approx_active_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and rolling seven-day distinct clients from one stored sketch per day."""
    table = log_upkeep.client_sketch_table(
        spark, new_scratch_path(spark, "client-sketches")
    )
    log_upkeep.merge_into_client_sketches(table, _read_logs(spark, data_dir), "history")
    return sketches.estimate_active_clients(table.read())


def approx_size_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of response size per day and status."""
    return sketches.estimate_size_percentiles(_read_logs(spark, data_dir))


def approx_heavy_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter URLs that account for at least 0.5% of all requests."""
    return sketches.find_frequent_urls(_read_logs(spark, data_dir))


def page_rank(
    spark: SparkSession, data_dir: str, site: str = DEFAULT_SITE
) -> DataFrame:
    """Compute PageRank over the link graph built from referrers."""
    return site_graph.page_rank(_read_logs(spark, data_dir), site)


def page_link_depth(
    spark: SparkSession, data_dir: str, site: str = DEFAULT_SITE
) -> DataFrame:
    """Compute each page's link depth from the home page."""
    return site_graph.compute_page_link_depth(_read_logs(spark, data_dir), site)


def visitor_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of client IPs linked by shared accounts."""
    return site_graph.find_visitor_components(_read_logs(spark, data_dir))


def bot_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each client IP's bot probability with a classifier trained on ``bot_labels``."""
    return client_models.classify_bots(
        _read_logs(spark, data_dir), read_table(spark, data_dir, "bot_labels")
    )


def client_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group client IPs into five clusters by behaviour."""
    return client_models.cluster_clients(_read_logs(spark, data_dir))


def client_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily anomaly scores per client IP and identify which behaviour was anomalous."""
    return anomalies.compute_anomaly_scores(_read_logs(spark, data_dir))
