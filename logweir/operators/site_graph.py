"""Graphs derived from access logs: pages linked by referers, and IP addresses linked by shared accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from logweir.functions.requests import is_present
from logweir.functions.urls import STATIC_PREFIX
from logweir.operators import graphs
from logweir.operators.content import get_internal_referrals
from logweir.operators.rows import drop_nulls
from logweir.sources.workspace import materialize


def build_page_links(logs: DataFrame, site: str) -> DataFrame:
    """Build the edges between different pages of ``site``, weighted by the number of successful referrals."""
    referrals = get_internal_referrals(logs, site, status=200).filter(
        (col("from_path") != col("to_path")) & ~col("to_path").startswith(STATIC_PREFIX)
    )
    return referrals.groupBy(
        col("from_path").alias("source"), col("to_path").alias("target")
    ).agg(count("*").alias("weight"))


def page_rank(logs: DataFrame, site: str) -> DataFrame:
    """Compute each page's weighted PageRank and in-degree."""
    return graphs.compute_page_rank(build_page_links(logs, site)).withColumnRenamed(
        "node", "page_path"
    )


def compute_page_link_depth(
    logs: DataFrame, site: str, home_path: str = "/"
) -> DataFrame:
    """Compute each page's link depth from ``home_path`` and its shortest-path predecessor; null if unreachable."""
    depths = graphs.find_shortest_paths(build_page_links(logs, site), home_path)
    return depths.withColumnsRenamed({"node": "page_path", "via": "via_path"})


def find_visitor_components(logs: DataFrame) -> DataFrame:
    """Find connected components of IP addresses that share accounts, each identified by its minimum address."""
    signed_in = drop_nulls(logs, "remote_addr", "remote_user").filter(
        is_present("remote_user")
    )
    user_addresses = materialize(
        signed_in.select("remote_addr", "remote_user").distinct()
    )
    # Link each of an account's addresses to one hub address, rather than creating an edge for every pair.
    hubs = materialize(
        user_addresses.groupBy("remote_user").agg(F.min("remote_addr").alias("node"))
    )
    edges = user_addresses.join(hubs, "remote_user").select(
        col("remote_addr").alias("left"), col("node").alias("right")
    )
    user_counts = hubs.groupBy("node").agg(count("*").alias("users"))
    members = materialize(
        graphs.find_connected_components(edges).join(user_counts, "node", "left")
    )
    components = members.groupBy("label").agg(
        F.min("node").alias("group_addr"),
        count("*").alias("address_count"),
        F.sum("users").alias("user_count"),
    )
    return members.join(materialize(components), "label").select(
        col("node").alias("remote_addr"), "group_addr", "address_count", "user_count"
    )
