"""Client behaviour models: bot classification and client segmentation."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    count,
    count_distinct,
    count_if,
    exp,
    lit,
    log,
    log1p,
    pmod,
    right,
    when,
    zeroifnull,
)

from logweir.functions.requests import (
    is_injection_attempt,
    is_bot_agent,
    is_client_error,
    is_present,
    is_auth_error,
)
from logweir.functions.times import HOUR, MINUTE, time_slot_index
from logweir.functions.urls import API_PREFIX, STATIC_PREFIX, url_path
from logweir.operators.rows import drop_nulls
from logweir.sources.workspace import cached, materialize


def _fraction_where(condition: Column) -> Column:
    return count_if(condition) / count("*")


def _build_bot_features(logs: DataFrame) -> DataFrame:
    """Build a feature array per IP address from its requests. No feature is derived from the address itself."""
    url = col("request_url")
    status = col("status")
    method = col("http_method")
    features = [
        log(count("*")),
        approx_count_distinct(url_path(url), rsd=0.1) / count("*"),
        log1p(
            zeroifnull(
                F.max(time_slot_index("time_local", MINUTE))
                - F.min(time_slot_index("time_local", MINUTE))
            )
        ),
        _fraction_where(pmod(time_slot_index("time_local", HOUR), lit(24)) < 6),
        _fraction_where(is_bot_agent("http_user_agent")),
        _fraction_where(col("http_user_agent").contains("(")),
        _fraction_where(is_present("http_referer")),
        _fraction_where(is_present("remote_user")),
        _fraction_where(is_present("gzip_ratio")),
        _fraction_where(url.startswith(STATIC_PREFIX)),
        _fraction_where(url.startswith(API_PREFIX)),
        _fraction_where(url == "/robots.txt"),
        _fraction_where(is_injection_attempt(url)),
        _fraction_where(method == "POST"),
        _fraction_where(method == "HEAD"),
        _fraction_where(status == 404),
        _fraction_where(is_auth_error()),
    ]
    return (
        drop_nulls(logs, "remote_addr")
        .groupBy("remote_addr")
        .agg(array(*features).alias("numbers"))
    )


def _with_bot_score(clients: DataFrame, training_data: DataFrame) -> DataFrame:
    with cached(training_data) as examples:
        n_bots, n_humans = examples.agg(
            count_if("is_bot"), count_if(~col("is_bot"))
        ).first()
        if not n_bots or not n_humans:
            return clients.withColumn(
                "bot_score", lit((n_bots + 1) / (n_bots + n_humans + 3))
            )
        estimator = LogisticRegression(regParam=0.01, tol=1e-4, maxIter=100)
        model = estimator.fit(
            examples.withColumn("label", col("is_bot").cast("double"))
        )
    # Avoid ``transform``: it serializes the model with its session, which fails once the session has observed metrics.
    terms = (
        col("numbers")[index] * weight
        for index, weight in enumerate(model.coefficients.toArray().tolist())
    )
    return clients.withColumn(
        "bot_score", 1 / (1 + exp(-(sum(terms) + model.intercept)))
    )


def classify_bots(
    logs: DataFrame, labels: DataFrame, holdout_suffixes: str = "012"
) -> DataFrame:
    """Score every IP address with a logistic regression trained on the reviewed ``labels``.

    Labelled addresses whose last character is in ``holdout_suffixes`` form the "test" subset and are excluded from
    training. If either class has no training examples, every address is scored with the smoothed bot rate.
    """
    clients = materialize(_build_bot_features(logs)).withColumn(
        "features", array_to_vector(col("numbers"))
    )
    labels = drop_nulls(labels, "is_bot")
    is_held_out = right("remote_addr", lit(1)).isin(*holdout_suffixes)
    scored = _with_bot_score(
        clients, clients.join(labels.filter(~is_held_out), "remote_addr")
    )
    # Round off floating-point noise from the nondeterministic order in which tasks sum gradients.
    score = F.round("bot_score", 6)
    return scored.join(labels, "remote_addr", "left").select(
        "remote_addr",
        when(col("is_bot").isNull(), "unlabelled")
        .when(is_held_out, "test")
        .otherwise("train")
        .alias("subset"),
        score.alias("bot_score"),
        (score >= 0.5).alias("predicted_bot"),
    )


def cluster_clients(logs: DataFrame, n_clusters: int = 5, seed: int = 0) -> DataFrame:
    """Cluster IP addresses with k-means on four request ratio features.

    Produces ``n_clusters`` non-empty clusters, or fewer only if there are fewer distinct feature vectors. Many
    addresses share a vector, so the model is fitted on the distinct vectors, weighted by count.
    """
    features = {
        "error_share": _fraction_where(is_client_error()),
        "get_share": _fraction_where(col("http_method") == "GET"),
        "referer_share": _fraction_where(is_present("http_referer")),
        "path_variety": count_distinct(url_path("request_url")) / count("*"),
    }
    by_address = drop_nulls(logs, "remote_addr").groupBy("remote_addr")
    clients = materialize(
        by_address.agg(*(feature.alias(name) for name, feature in features.items()))
    )
    feature_vector = array_to_vector(array(*features))
    weighted_points = materialize(clients.groupBy(*features).count())
    k = min(n_clusters, weighted_points.count())
    if k < 2:
        return clients.withColumn("cluster_no", lit(0))
    # The default k-means|| initialization can yield too few centroids on small inputs; random initialization cannot.
    for attempt in range(20):
        init_mode = "random" if attempt else "k-means||"
        estimator = KMeans(
            k=k,
            weightCol="count",
            initMode=init_mode,
            tol=2e-3,
            maxIter=500,
            seed=seed + attempt,
        )
        model = estimator.setPredictionCol("cluster_no").fit(
            weighted_points.withColumn("features", feature_vector)
        )
        if all(model.summary.clusterSizes):
            return model.transform(clients.withColumn("features", feature_vector)).drop(
                "features"
            )
    raise RuntimeError(f"no seeding gave {k} non-empty clusters")
