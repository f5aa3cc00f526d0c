"""Tests that evaluate the trained models on held-out data."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from logweir.operators.anomalies import compute_anomaly_scores
from logweir.operators.client_models import classify_bots, cluster_clients
from logweir.operators.forecast import backtest_forecast
from logweir.plans import requests as queries
from logweir.schemas import BOT_LABELS
from logweir.sources.datasets import read_table
from tests.brute_force.logs import extract_url_path
from tests.builders import make_dataframe, logs, request
from tests.comparing import assert_rows_equal, records, collect_rows, read_table_records


def compute_roc_auc(positives, negatives):
    return float(np.mean(np.sign(np.subtract.outer(positives, negatives))) + 1) / 2


def test_classifier_detects_bots_in_held_out_addresses(spark, sample_dir):
    labels = {
        row["remote_addr"]: row["is_bot"]
        for row in read_table_records(sample_dir, "bot_labels")
    }
    rows = collect_rows(queries.bot_classifier(spark, sample_dir))
    addresses = {
        row["remote_addr"] for row in read_table_records(sample_dir, "access_logs")
    } - {None}
    assert sorted(row[0] for row in rows) == sorted(addresses)
    scores = defaultdict(list)
    for address, split, score, predicted in rows:
        label = labels.get(address)
        assert split == (
            "unlabelled"
            if label is None
            else "test" if address[-1] in "012" else "train"
        )
        assert 0 <= score <= 1 and predicted == (score >= 0.5)
        scores[split, label].append(score)
    assert compute_roc_auc(scores["test", True], scores["test", False]) >= 0.85


def test_held_out_labels_do_not_leak_into_training(spark, data_dir):
    requests_df = read_table(spark, data_dir, "access_logs")
    labels_df = read_table(spark, data_dir, "bot_labels")
    flipped_labels_df = labels_df.withColumn(
        "is_bot", col("is_bot") != col("remote_addr").rlike("[012]$")
    )
    assert_rows_equal(
        classify_bots(requests_df, flipped_labels_df),
        collect_rows(classify_bots(requests_df, labels_df)),
    )


@pytest.mark.parametrize("labels", [[], [("a", False)], [("a", True)]])
def test_bot_score_is_constant_with_fewer_than_two_classes(spark, labels):
    requests_df = logs(spark, [request(remote_addr="a"), {"remote_addr": "b"}])
    (score,) = {
        row["bot_score"]
        for row in records(
            classify_bots(requests_df, make_dataframe(spark, labels, BOT_LABELS))
        )
    }
    assert 0 < score < 1


def test_classifier_runs_in_session_with_observed_metrics(spark):
    session = spark.newSession()
    session.range(1).observe(Observation(), F.count("*")).collect()
    requests_df = logs(
        session,
        [request(remote_addr="a", request_url="/robots.txt"), request(remote_addr="b")],
    )
    scored_df = classify_bots(
        requests_df, make_dataframe(session, [("a", True), ("b", False)], BOT_LABELS)
    )
    assert_rows_equal(
        scored_df.select("remote_addr", "predicted_bot"), [("a", True), ("b", False)]
    )


def test_clustering_converges_with_low_within_cluster_variance(spark, data_dir):
    requests_by_address = defaultdict(list)
    for row in read_table_records(data_dir, "access_logs"):
        requests_by_address[row["remote_addr"]].append(row)

    def compute_features(rows):
        counts = [
            sum(row["status"] in range(400, 500) for row in rows),
            sum(row["http_method"] == "GET" for row in rows),
            sum(row["http_referer"] not in (None, "", "-") for row in rows),
            len({extract_url_path(row["request_url"]) for row in rows} - {None}),
        ]
        return [count / len(rows) for count in counts]

    result_df = queries.client_clusters(spark, data_dir)
    assert_rows_equal(
        result_df.drop("cluster_no"),
        [
            (address, *compute_features(rows))
            for address, rows in requests_by_address.items()
            if address is not None
        ],
    )
    matrix = np.array([row[1:] for row in collect_rows(result_df)])
    points = matrix[:, :4]
    clusters = matrix[:, 4].astype(int)
    assert set(clusters) == set(range(5))
    distances = np.linalg.norm(
        points[:, None]
        - [points[clusters == cluster].mean(axis=0) for cluster in range(5)],
        axis=2,
    )
    assigned_distances = distances[np.arange(len(points)), clusters]
    assert (assigned_distances - distances.min(axis=1)).max() <= 0.05
    assert (assigned_distances**2).sum() <= 0.3 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("kinds", [1, 2, 5, 6])
def test_cluster_count_is_capped_by_distinct_points(spark, kinds):
    addresses = [
        f"{group}{suffix}"
        for group in range(kinds)
        for suffix in "ab"
        for _ in range(group + 1)
    ]
    clustered_df = cluster_clients(
        logs(spark, [request(remote_addr=address) for address in addresses])
    )
    pairs = set(collect_rows(clustered_df.select("path_variety", "cluster_no")))
    assert len(pairs) == kinds
    assert {cluster for _, cluster in pairs} == set(range(min(kinds, 5)))


def test_injected_abusive_clients_rank_among_top_anomalies(spark, sample_dir):
    injected_requests = [
        request(n, remote_addr="guesser", status=401, http_method="POST")
        for n in range(300)
    ]
    injected_requests += [
        request(n * 7, remote_addr="prober", status=404, request_url=f"/../{n}")
        for n in range(200)
    ]
    injected_requests += [
        request(
            remote_addr="quiet", http_referer="https://a.example/", body_bytes_sent=None
        )
    ]
    requests_df = read_table(spark, sample_dir, "access_logs").unionByName(
        logs(spark, injected_requests)
    )
    ranking = [
        row["remote_addr"]
        for row in records(
            compute_anomaly_scores(requests_df).orderBy(desc("anomaly_score"))
        )
    ]
    assert {"guesser", "prober"} <= set(ranking[: len(ranking) // 100])
    assert ranking.index("quiet") > len(ranking) * 0.9
    busiest_address = (
        requests_df.groupBy("remote_addr")
        .count()
        .orderBy(desc("count"))
        .first()
        .remote_addr
    )
    assert ranking.index(busiest_address) > max(
        ranking.index("guesser"), ranking.index("prober")
    )


def test_every_client_day_has_an_anomaly_score(spark, data_dir):
    client_day_counts = Counter(
        (row["remote_addr"], row["time_local"].date())
        for row in read_table_records(data_dir, "access_logs")
        if row["time_local"] and row["remote_addr"] is not None
    )
    scored_df = queries.client_anomaly_scores(spark, data_dir).filter(
        "anomaly_score >= 0"
    )
    assert_rows_equal(
        scored_df.select("remote_addr", "log_day", "requests"),
        [(*key, n) for key, n in client_day_counts.items()],
    )


def test_forecast_outperforms_seasonal_naive_baseline(spark, sample_dir):
    timestamps = filter(
        None,
        (row["time_local"] for row in read_table_records(sample_dir, "access_logs")),
    )
    counts = Counter(
        timestamp.replace(minute=0, second=0, microsecond=0) for timestamp in timestamps
    )
    held_out_hours = [max(counts) - timedelta(hours=offset) for offset in range(72)]
    result_df = queries.traffic_forecast(spark, sample_dir)
    assert_rows_equal(
        result_df.drop("forecast_requests"),
        [(hour, counts[hour], counts[hour - timedelta(7)]) for hour in held_out_hours],
    )
    actual, baseline, forecast = np.array(
        [row[1:] for row in collect_rows(result_df)]
    ).T
    assert forecast.min() >= 0
    assert np.mean((forecast - actual) ** 2) < 0.8 * np.mean((baseline - actual) ** 2)


def test_held_out_hours_do_not_leak_into_forecast(spark):
    steady_requests = [
        request(hour * 3600) for hour in range(240) for _ in range(1 + hour % 24 // 12)
    ]
    burst_requests = [request(200 * 3600)] * 50
    forecast_df = backtest_forecast(
        logs(spark, steady_requests + burst_requests)
    ).select("forecast_requests")
    assert_rows_equal(forecast_df, [(1.0,), (2.0,)] * 36)


def test_forecast_captures_weekly_seasonality(spark):
    hours = [
        hour for hour in range(3 * 168) for _ in range(21 if hour % 168 == 150 else 1)
    ]
    for _, actual, _, forecast in collect_rows(
        backtest_forecast(logs(spark, [request(hour * 3600) for hour in hours]))
    ):
        assert forecast == pytest.approx(actual)


@pytest.mark.parametrize("hours, rows", [(239, 0), (240, 72), (500_000, 72)])
def test_forecast_requires_one_week_of_training_data(spark, hours, rows):
    forecast_df = backtest_forecast(
        logs(spark, [request(0), request((hours - 1) * 3600), request(None)])
    )
    assert (
        forecast_df.filter(
            "forecast_requests >= 0 AND NOT isnan(forecast_requests)"
        ).count()
        == rows
    )
