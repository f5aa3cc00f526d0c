"""Select the current version of each service's API spec and diff consecutive versions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, struct, when

from logweir.functions.times import HOUR
from logweir.operators.lookups import filter_by_keys, lookup_join
from logweir.operators.rows import drop_nulls
from logweir.operators.sequences import with_previous
from logweir.operators.spec_structure import (
    parameter_columns,
    filter_readable_documents,
    with_parameters,
    with_searches,
)
from logweir.sources.workspace import materialize

_VERSION_ORDER = ("published_at", "spec_id")
_PARAMETER_KEY = ("api_path", "api_method", "parameter_in", "parameter_name")


def get_latest_per_service(versions: DataFrame) -> DataFrame:
    """Return each service's latest ``spec_id``, breaking ties by highest ID. The spec text is not shuffled."""
    return versions.groupBy("service").agg(
        F.max(struct(*_VERSION_ORDER))["spec_id"].alias("spec_id")
    )


def get_current_documents(specs: DataFrame) -> DataFrame:
    """Return each service's latest parseable spec. Older versions are parsed only if the latest fails to parse."""

    def get_documents(versions: DataFrame) -> DataFrame:
        return filter_by_keys(specs, materialize(versions.select("spec_id")))

    versions = drop_nulls(specs, "service").select("service", *_VERSION_ORDER)
    latest = materialize(with_searches(get_documents(get_latest_per_service(versions))))
    current = filter_readable_documents(latest).select(specs.columns)
    failed_services = latest.filter("path_count IS NULL").select("service")
    if failed_services.isEmpty():
        return current
    fallbacks = filter_readable_documents(
        with_searches(
            get_documents(lookup_join(versions, failed_services, ["service"], "semi"))
        )
    )
    return current.unionByName(get_documents(get_latest_per_service(fallbacks)))


def diff_versions(specs: DataFrame) -> DataFrame:
    """Return the named parameters "added", "removed" or "changed" between consecutive parseable versions.

    A parameter is "changed" if its type or required flag differs. If a version lists a parameter twice, the
    last entry is used.
    """
    documents = filter_readable_documents(with_parameters(drop_nulls(specs, "service")))
    documents = materialize(documents.select("service", *_VERSION_ORDER, "parameters"))
    lagged = with_previous(
        documents.drop("parameters"), ["service"], _VERSION_ORDER, ["spec_id"], HOUR
    )
    pair_key = ["spec_id", "service", "previous_spec_id"]
    version_pairs = drop_nulls(
        lagged.withColumn("previous_spec_id", col("previous.spec_id")),
        "previous_spec_id",
    )
    exploded_pairs = version_pairs.select(
        *pair_key, explode(array("previous_spec_id", "spec_id")).alias("side_id")
    )
    parameters = (
        exploded_pairs.join(
            documents.select(col("spec_id").alias("side_id"), "parameters"), "side_id"
        )
        .withColumn("parameter", explode("parameters"))
        .withColumns(parameter_columns(col("parameter")))
    )
    entry = struct("list_index", "schema_type", "is_required")
    is_new = col("side_id") == col("spec_id")
    compared = (
        drop_nulls(parameters, "parameter_name")
        .groupBy(*pair_key, *_PARAMETER_KEY)
        .agg(
            F.max(when(~is_new, entry)).alias("old"),
            F.max(when(is_new, entry)).alias("new"),
        )
    )
    old, new = col("old"), col("new")
    change_kind = (
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(old.dropFields("list_index") != new.dropFields("list_index"), "changed")
    )
    changes = compared.select(
        "spec_id",
        *_PARAMETER_KEY,
        "service",
        "previous_spec_id",
        change_kind.alias("change_kind"),
        old["schema_type"].alias("old_type"),
        new["schema_type"].alias("new_type"),
        old["is_required"].alias("old_required"),
        new["is_required"].alias("new_required"),
    )
    return drop_nulls(changes, "change_kind")
